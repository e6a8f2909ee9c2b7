"""Data-quality profiles of whole tables: per-column profiles, null rates, rare
values, spelling variants, exact duplicates and key uniqueness.

Each profile reads its table once. Per-column results are computed by a single
wide aggregation and reshaped to one row per column with a generator, so the
cost does not grow with the number of columns beyond the aggregation itself.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprofile.functions.columns import col
from sparkprofile.session import cut_lineage


def _is_number(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.IntegralType, T.FractionalType))


def _is_atomic(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.ArrayType, T.MapType, T.StructType))


def _typed_keys(f: T.StructField):
    """(text, integer, floating) key fields identifying a value of a column exactly.

    Integers, dates and timestamps (as instants) group as bigint, floating
    numbers as double (0.0 and -0.0 are one value, as in Spark's grouping),
    everything else as text; numbers never go through text formatting.
    Nested columns group on presence only.
    """
    c, t = col(f.name), f.dataType
    none_s, none_l, none_d = F.lit(None).cast("string"), F.lit(None).cast("bigint"), F.lit(None).cast("double")
    if isinstance(t, T.IntegralType):
        return none_s, c.cast("bigint"), none_d
    if isinstance(t, T.TimestampType):
        return none_s, F.unix_micros(c), none_d
    if isinstance(t, T.DateType):
        return none_s, F.unix_date(c).cast("bigint"), none_d
    if isinstance(t, T.FractionalType) and not isinstance(t, T.DecimalType):
        return none_s, none_l, F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
    if isinstance(t, T.BinaryType):
        return F.hex(c), none_l, none_d
    if _is_atomic(t):
        return c.cast("string"), none_l, none_d
    return F.when(c.isNotNull(), F.lit("")), none_l, none_d


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, data_type, rows, non_null, distinct_values, min_value, max_value).

    One scan and one shuffle for all columns: every row is unpivoted into one
    (column, value) element per column, grouped by (column, value) with partial
    aggregation, and the per-value counts are folded into per-column figures.
    Values keep their identity exactly (strings by code points, numbers by
    value, timestamps as instants). Nested columns report non-null counts only.
    A zero-weight seed per column keeps every column present for an empty table.
    """
    fields = df.schema.fields
    names = F.array(*[F.lit(f.name) for f in fields])
    types = F.array(*[F.lit(f.dataType.simpleString()) for f in fields])
    elements, seeds = [], []
    for i, f in enumerate(fields):
        ks, kl, kd = _typed_keys(f)
        elements.append(
            F.struct(F.lit(i).alias("i"), ks.alias("ks"), kl.alias("kl"), kd.alias("kd"), F.lit(1).alias("w"))
        )
        seeds.append(
            F.struct(
                F.lit(i).alias("i"), F.lit(None).cast("string").alias("ks"),
                F.lit(None).cast("bigint").alias("kl"), F.lit(None).cast("double").alias("kd"),
                F.lit(0).alias("w"),
            )
        )
    stacked = df.select(F.inline(F.array(*elements))).unionByName(
        df.sparkSession.range(1).select(F.inline(F.array(*seeds)))
    )
    per_value = stacked.groupBy("i", "ks", "kl", "kd").agg(F.sum("w").alias("c"))
    has_value = F.col("ks").isNotNull() | F.col("kl").isNotNull() | F.col("kd").isNotNull()
    number = F.coalesce(F.col("kd"), F.col("kl").cast("double"))
    atomic = F.array(*[F.lit(_is_atomic(f.dataType)) for f in fields])
    numeric = F.array(*[F.lit(_is_number(f.dataType)) for f in fields])
    per_column = per_value.groupBy("i").agg(
        F.sum("c").alias("rows"),
        F.coalesce(F.sum(F.when(has_value, F.col("c"))), F.lit(0)).alias("non_null"),
        F.count(F.when(has_value & (F.col("c") > 0), 1)).alias("distinct_values"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
    )
    position = F.col("i") + 1
    is_numeric = F.element_at(numeric, position)
    return per_column.select(
        F.lit(table).alias("table_name"),
        F.element_at(names, position).alias("column_name"),
        F.element_at(types, position).alias("data_type"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("non_null").cast("bigint").alias("non_null"),
        F.when(F.element_at(atomic, position), F.col("distinct_values")).cast("bigint").alias("distinct_values"),
        F.when(is_numeric, F.col("min_value")).cast("double").alias("min_value"),
        F.when(is_numeric, F.col("max_value")).cast("double").alias("max_value"),
    )


def column_null_rates(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, rows, null_count, null_fraction) for every top-level column.

    Only a null column value counts: an empty string, an empty array or a
    struct whose fields are null is not null.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.when(col(name).isNull(), 1)).alias(f"n{i}") for i, name in enumerate(df.columns)]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.col("_rows").cast("bigint").alias("rows"),
            F.col(f"n{i}").cast("bigint").alias("null_count"),
            F.when(F.col("_rows") > 0, F.col(f"n{i}") / F.col("_rows")).alias("null_fraction"),
        )
        for i, name in enumerate(df.columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def value_shares(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``share`` = count / total count of the rows with the same ``keys``.

    Totals (one row per key) are joined back. Both sides are stored first: Spark
    splits a hot key only if neither side of the join is an aggregate on it.
    """
    histograms = cut_lineage(histograms)
    totals = cut_lineage(histograms.groupBy(*keys).agg(F.sum("count").alias("_total")))
    return histograms.join(totals, list(keys)).withColumn(
        "share", F.col("count") / F.col("_total")
    ).drop("_total")


def rare_values(histograms: DataFrame, threshold: float = 0.005) -> DataFrame:
    """Values whose share of their subtype's non-null rows is below ``threshold``.

    Input: (subtype, value, count). Output adds ``share``.
    """
    return value_shares(histograms, ["subtype"]).where(F.col("share") < F.lit(threshold))


@F.pandas_udf(T.StringType())
def nfkc_normal_form(values: pd.Series) -> pd.Series:
    """NFKC, lower case, trimmed, inner white-space runs collapsed to one space."""
    return values.map(
        lambda v: None if v is None else " ".join(unicodedata.normalize("NFKC", v).lower().split())
    )


def spelling_variants(histograms: DataFrame, normal_form=nfkc_normal_form) -> DataFrame:
    """Values spelled several ways that agree once normalised.

    Input: (subtype, value, count) with one row per distinct raw value. The
    normal form is computed once per distinct value (not per row). Output:
    (subtype, normal_form, spellings, rows) for normal forms reached by more
    than one raw value; spellings are sorted by code point.
    """
    normalised = histograms.withColumn("normal_form", normal_form(F.col("value")))
    return (
        normalised.groupBy("subtype", "normal_form")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sort_array(F.collect_list("value")).alias("spellings"),
            F.sum("count").cast("bigint").alias("rows"),
        )
        .where(F.col("_n") > 1)
        .select("subtype", "normal_form", "spellings", "rows")
    )


def duplicate_rows(df: DataFrame, table: str) -> DataFrame:
    """(table_name, rows, distinct_rows, repeated_rows, most_copies) over whole rows.

    Rows are equal when every column is equal (nulls equal nulls, arrays element
    by element). One grouping on all columns, partial aggregation first, so a
    row repeated a third of the table is counted inside each task before the
    shuffle.
    """
    copies = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.max("_copies"), F.lit(1)).cast("bigint").alias("most_copies"),
    ).select(
        F.lit(table).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "most_copies",
    )


def key_uniqueness(df: DataFrame, table: str, key: str | None = None) -> DataFrame:
    """(table_name, key_column, null_keys, distinct_keys, repeated_keys, conflicting_keys).

    The key is the first column unless given. Rows are first reduced to distinct
    rows with their copy counts (a hash aggregation over all columns, partial in
    every task), then to keys with their number of distinct versions and rows; a
    key conflicts when it has two or more distinct versions. Both steps are
    hash aggregations, so a key or row repeated a third of the table is combined
    inside each task before any shuffle.
    """
    key = key or df.columns[0]
    copies = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = copies.groupBy(col(key).alias("_k")).agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows")
    )
    not_null = F.col("_k").isNotNull()
    return per_key.agg(
        F.coalesce(F.sum(F.when(~not_null, F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.when(not_null, 1)).cast("bigint").alias("distinct_keys"),
        F.count(F.when(not_null & (F.col("_rows") > 1), 1)).cast("bigint").alias("repeated_keys"),
        F.count(F.when(not_null & (F.col("_versions") > 1), 1)).cast("bigint").alias("conflicting_keys"),
    ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "*")


def numeric_stats_by_group(df: DataFrame, value: str, group: str) -> DataFrame:
    """(group_value, rows, n, min, max, mean) of a numeric property per group value.

    Null group values form one group; a hot group is pre-aggregated in every
    task before the shuffle.
    """
    v = col(value).cast("double")
    return df.groupBy(col(group).cast("string").alias("group_value")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(v).cast("bigint").alias("n"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).alias("mean"),
    )


def reference_coverage(refs: DataFrame, targets: DataFrame) -> DataFrame:
    """How many references resolve to a target key, per referencing column.

    ``refs`` has (table_name, column_name, key) with one row per referencing
    row; ``targets`` has a ``key`` column. References are first reduced to one
    row per distinct key (partial aggregation absorbs a key held by a third of
    the rows), then joined once to the distinct target keys; adaptive execution
    broadcasts the target side when its measured size allows and otherwise
    shuffles both sides by key. Output: (table_name, column_name, rows,
    non_null, resolved_rows, orphan_rows, distinct_keys, orphan_keys).
    """
    per_key = refs.groupBy("table_name", "column_name", "key").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    known = targets.where(F.col("key").isNotNull()).select("key").distinct().withColumn(
        "_known", F.lit(True)
    )
    joined = per_key.join(known, "key", "left")
    has_key = F.col("key").isNotNull()
    resolved = has_key & F.col("_known").isNotNull()
    orphan = has_key & F.col("_known").isNull()
    return joined.groupBy("table_name", "column_name").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(has_key, F.col("_rows"))), F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce(F.sum(F.when(resolved, F.col("_rows"))), F.lit(0)).cast("bigint").alias("resolved_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(has_key, 1)).cast("bigint").alias("distinct_keys"),
        F.count(F.when(orphan, 1)).cast("bigint").alias("orphan_keys"),
    )


def value_lengths(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, non_null, min_length, max_length, avg_length, empty_values,
    padded_values) for string columns, one aggregation over the table.

    Lengths are in characters; a padded value starts or ends with white space.
    """
    aggs = []
    for i, name in enumerate(columns):
        c = col(name)
        n = F.length(c)
        aggs += [
            F.count(c).alias(f"nn{i}"),
            F.min(n).alias(f"mn{i}"),
            F.max(n).alias(f"mx{i}"),
            F.avg(n).alias(f"av{i}"),
            F.count(F.when(c == "", 1)).alias(f"e{i}"),
            F.count(F.when(c.rlike(r"^\s|\s$"), 1)).alias(f"p{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.col(f"nn{i}").cast("bigint").alias("non_null"),
            F.col(f"mn{i}").cast("int").alias("min_length"),
            F.col(f"mx{i}").cast("int").alias("max_length"),
            F.col(f"av{i}").alias("avg_length"),
            F.col(f"e{i}").cast("bigint").alias("empty_values"),
            F.col(f"p{i}").cast("bigint").alias("padded_values"),
        )
        for i, name in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*rows)))
