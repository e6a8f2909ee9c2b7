"""How far one column of a table determines another, for all pairs of columns at once."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprofile.functions.columns import quote_name
from sparkprofile.functions.frames import small_frame
from sparkprofile.session import fresh_dir

#: Pairs of columns whose values one task counts together; a task's memory grows with them.
PAIRS_AT_ONCE = 8

_PAIR = T.StructType().add("pair", "integer").add("table_name", "string").add("column_a", "string").add("column_b", "string")


def _value(field: T.StructField) -> str:
    name = quote_name(field.name)
    return name if isinstance(field.dataType, T.LongType) else f"xxhash64({name})"


def column_dependencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, determinant, dependent, rows, consistent_rows, strength) for every ordered pair of text or bigint columns.

    ``rows`` counts the rows where both are not null; ``consistent_rows`` those that
    can be kept so that every value of the determinant goes with one value of the
    dependent, its most frequent one; ``strength`` is their ratio.

    Each table's rows are counted by pair of columns and pair of values, first within
    each task. A task counts PAIRS_AT_ONCE pairs of columns, so that its memory does not
    grow with their number, and reads only the columns of those; both directions and all strengths then follow
    from these counts, so neither a frequent value nor repeated rows burden a task.
    What is stored grows with the number of column pairs times their distinct value
    pairs. Texts are compared by 64-bit hashes of the whole value.
    """
    pairs, cells = [], None
    for table, df in tables.items():
        usable = [f for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.LongType))]
        entries = []
        for a, b in combinations(usable, 2):
            both = f"{quote_name(a.name)} is not null and {quote_name(b.name)} is not null"
            entries.append(f"if({both}, named_struct('pair', {len(pairs)}, 'a', {_value(a)}, 'b', {_value(b)}), null)")
            pairs.append((len(pairs), table, a.name, b.name))
        for at in range(0, len(entries), PAIRS_AT_ONCE):
            counted = ", ".join(entries[at : at + PAIRS_AT_ONCE])
            part = df.select(F.expr(f"explode(array({counted}))").alias("cell")).where("cell is not null").select("cell.*")
            part = part.groupBy("pair", "a", "b").agg(F.count("*").alias("n"))
            cells = part if cells is None else cells.unionByName(part)
    spark = next(iter(tables.values())).sparkSession
    every = small_frame(spark, pairs, _PAIR)
    sides = lambda one, other, flag: every.select("pair", F.lit(flag).alias("by_a"), "table_name", F.col(one).alias("determinant"), F.col(other).alias("dependent"))
    ordered = sides("column_a", "column_b", True).unionByName(sides("column_b", "column_a", False))
    if cells is None:
        best = ordered.select("pair", "by_a", F.lit(0).alias("rows"), F.lit(0).alias("consistent_rows")).where("false")
    else:
        path = fresh_dir(spark, "value-pairs")
        cells.write.parquet(path)
        best = (
            spark.read.parquet(path)
            .selectExpr("pair", "n", "inline(array(struct(true as by_a, a as value), struct(false as by_a, b as value)))")
            .groupBy("pair", "by_a", "value").agg(F.sum("n").alias("rows"), F.max("n").alias("most"))
            .groupBy("pair", "by_a").agg(F.sum("rows").alias("rows"), F.sum("most").alias("consistent_rows"))
        )
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return ordered.join(best, ["pair", "by_a"], "left").select(
        "table_name", "determinant", "dependent", count("rows"), count("consistent_rows"), (F.col("consistent_rows") / F.col("rows")).alias("strength")
    )
