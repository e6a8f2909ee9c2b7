"""What changed between two versions of a table, record by record and field by field."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprofile.functions.columns import col


def record_changes(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """(record, change, column_name, old_value, new_value) for every difference between two versions of a table.

    A record is identified by the ``key`` columns and given as JSON; nulls in a key
    equal each other, and repeated rows are one record. ``change`` is ``added`` or
    ``removed``, with the whole record as JSON in the value column of the version that
    holds it, or for one field of a record in both versions ``filled`` (null before),
    ``emptied`` (null now) or ``altered``. Values are given as text. A column that one
    version lacks counts as null there. If one version holds several different rows
    for a key, one of them, always the same, stands for the record.

    Records are compared by digest first. Only those that differ are read in full and
    shuffled, so comparing two nearly equal deliveries moves few of their values.
    """
    columns = list(dict.fromkeys([*old.columns, *new.columns]))
    keys = [f" key {i}" for i in range(len(key))]
    types = dict(new.dtypes) | dict(old.dtypes)
    # Hashes skip nulls, so each value comes with the mark of being null.
    digest = F.xxhash64(*(part for c in columns for part in (col(c).isNull(), col(c))))

    def version(df: DataFrame, is_new: bool) -> DataFrame:
        full = df.select(*(col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in columns))
        return full.select(
            *(col(k).alias(name) for k, name in zip(key, keys)), digest.alias("digest"), F.lit(is_new).alias("is_new"),
            F.struct(*map(col, columns)).alias("row"),
        )

    both = version(old, False).unionByName(version(new, True))
    of = lambda is_new, value: F.when(F.col("is_new") == is_new, value)
    changed = (
        both.groupBy(*map(col, keys)).agg(F.max(of(False, F.col("digest"))).alias("before"), F.max(of(True, F.col("digest"))).alias("now"))
        .where(~F.col("before").eqNullSafe(F.col("now")))
        .select(*(col(k).alias(f"changed{k}") for k in keys), "before", "now")
    )
    same_key = reduce(lambda a, b: a & b, (col(k).eqNullSafe(col(f"changed{k}")) for k in keys))
    pairs = (
        both.join(changed, same_key & (F.col("digest") == F.when(F.col("is_new"), F.col("now")).otherwise(F.col("before"))))
        .groupBy(*map(col, keys))
        .agg(F.first(of(False, F.col("row")), ignorenulls=True).alias("old"), F.first(of(True, F.col("row")), ignorenulls=True).alias("new"))
    )
    difference = lambda change, column, before, now: F.struct(
        change.alias("change"), F.lit(column).cast("string").alias("column_name"), before.alias("old_value"), now.alias("new_value")
    )
    fields = []
    for c in (c for c in columns if c not in key):
        before, now = F.col("old")[c], F.col("new")[c]
        change = F.when(before.eqNullSafe(now), None).when(before.isNull(), "filled").when(now.isNull(), "emptied").otherwise("altered")
        fields.append(difference(change, c, before.cast("string"), now.cast("string")))
    whole = difference(F.when(F.col("old").isNull(), "added").otherwise("removed"), None, F.to_json("old"), F.to_json("new"))
    found = F.when(F.col("old").isNull() | F.col("new").isNull(), F.array(whole))
    if fields:
        found = found.otherwise(F.filter(F.array(*fields), lambda f: f["change"].isNotNull()))
    record = F.to_json(F.struct(*(col(name).alias(k) for k, name in zip(key, keys))), {"ignoreNullFields": "false"})
    return pairs.select(record.alias("record"), F.inline(found))
