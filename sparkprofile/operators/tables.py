"""Profiles of flat tables: row counts, histograms, pair histograms, statistics, top values.

Every operator shares one scan among all requests on the same table: requested
columns are stacked into (property, value) rows with a generator and grouped
once, so N histogram requests cost one pass and one shuffle instead of N. All
keyed aggregations are partial + final hash aggregations, which absorbs hot keys
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprofile.functions.columns import col
from sparkprofile.functions.frames import small_frame

NUMERIC_TYPES = {"long": "bigint", "float": "float", "double": "double"}


def declared_numeric_type(type_name: str) -> str:
    """Spark type of a declared numeric type name (Long, Float or Double, any case)."""
    key = type_name.strip().lower()
    if key not in NUMERIC_TYPES:
        raise ValueError(f"unknown numeric type {type_name!r}; expected Long, Float or Double")
    return NUMERIC_TYPES[key]


def row_count(df: DataFrame) -> DataFrame:
    """Single row ``row_count``: every row counts, repeats and all-null rows included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def row_counts(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """(concept, row_count) per listed table, in list order; a repeated name appears once."""
    seen: dict[str, DataFrame] = {}
    for name, df in tables:
        seen.setdefault(name, df)
    parts = [
        row_count(df).select(
            F.lit(name).alias("concept"), F.col("row_count"), F.lit(i).alias("_order")
        )
        for i, (name, df) in enumerate(seen.items())
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("_order").drop("_order")


def _stack(df: DataFrame, items: Sequence[tuple[str, Sequence[Column]]], names: Sequence[str]):
    """Stack several column tuples per row into rows of (label, *names)."""
    structs = [
        F.struct(F.lit(label).alias("label"), *[c.alias(n) for c, n in zip(cols, names)])
        for label, cols in items
    ]
    return df.select(F.inline(F.array(*structs)))


def histograms(df: DataFrame, properties: Sequence[str]) -> DataFrame:
    """(property, value, count) for several properties of one table in one pass.

    Values are compared exactly as stored and emitted as strings; nulls are
    dropped; the empty string is a value; repeated rows count every time.
    """
    if len(properties) == 1:
        (p,) = properties
        return (
            df.where(col(p).isNotNull())
            .groupBy(col(p).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(p).alias("property"), "value", "count")
        )
    stacked = _stack(df, [(p, [col(p).cast("string")]) for p in properties], ["value"])
    return (
        stacked.where(F.col("value").isNotNull())
        .groupBy(F.col("label").alias("property"), "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def histogram(df: DataFrame, prop: str) -> DataFrame:
    """(value, count), most frequent first, ties by value."""
    return (
        histograms(df, [prop])
        .select("value", "count")
        .orderBy(F.desc("count"), F.asc("value"))
    )


def pair_histograms(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(pair, value_1, value_2, count) for several property pairs of one table in one pass.

    Only observed pairs with both sides non-null; ``pair`` is 'p1|p2'.
    """
    if len(pairs) == 1:
        ((a, b),) = pairs
        return (
            df.where(col(a).isNotNull() & col(b).isNotNull())
            .groupBy(col(a).cast("string").alias("value_1"), col(b).cast("string").alias("value_2"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(f"{a}|{b}").alias("pair"), "value_1", "value_2", "count")
        )
    stacked = _stack(
        df,
        [(f"{a}|{b}", [col(a).cast("string"), col(b).cast("string")]) for a, b in pairs],
        ["value_1", "value_2"],
    )
    return (
        stacked.where(F.col("value_1").isNotNull() & F.col("value_2").isNotNull())
        .groupBy(F.col("label").alias("pair"), "value_1", "value_2")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def pair_histogram(df: DataFrame, a: str, b: str) -> DataFrame:
    """(value_1, value_2, count), most frequent first, ties by the values."""
    return (
        pair_histograms(df, [(a, b)])
        .select("value_1", "value_2", "count")
        .orderBy(F.desc("count"), "value_1", "value_2")
    )


def numeric_value(df: DataFrame, prop: str, as_type: str | None, nulls: str) -> Column:
    """The property cast to its declared type, then to double; nulls skipped or zeroed.

    A value that does not convert (for example text in a raw column) becomes
    null instead of failing the whole profile.
    """
    c = col(prop)
    if as_type is not None:
        c = c.try_cast(declared_numeric_type(as_type))
    c = c.try_cast("double")
    if nulls == "zero":
        return F.coalesce(c, F.lit(0.0))
    if nulls != "skip":
        raise ValueError(f"nulls must be 'skip' or 'zero', not {nulls!r}")
    return c


def numeric_stats(
    df: DataFrame,
    properties: Sequence[str],
    as_types: Sequence[str | None] | None = None,
    nulls: str = "skip",
) -> DataFrame:
    """(property, n, min, max, mean, variance) for numeric properties of one table.

    One aggregation computes all statistics of all properties in a single pass.
    ``variance`` is the population variance (divide by n). With ``nulls='zero'``
    a null counts as 0.0 (null-as-zero semantics, as in unboxed numeric readers).
    """
    as_types = list(as_types) if as_types is not None else [None] * len(properties)
    aggs = []
    for i, (p, t) in enumerate(zip(properties, as_types)):
        v = numeric_value(df, p, t, nulls)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.var_pop(v).alias(f"var{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(p).alias("property"),
            F.col(f"n{i}").cast("bigint").alias("n"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"var{i}").alias("variance"),
        )
        for i, p in enumerate(properties)
    ]
    return wide.select(F.inline(F.array(*rows)))


def _summarised(count: int, k: int):
    """For each of ``count`` double columns, one row with a task's count, sum, squared deviations, extremes and k largest values."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, spread = np.zeros(count, np.int64), np.zeros(count), np.zeros(count)
        least, largest = [None] * count, [np.zeros(0)] * count
        with np.errstate(invalid="ignore", over="ignore"):
            for batch in batches:
                for i, column in enumerate(batch.columns):
                    values = column.drop_null().to_numpy(zero_copy_only=False)
                    size = len(values)
                    if not size:
                        continue
                    added = values.sum()
                    spread[i] += np.square(values - added / size).sum()
                    if n[i]:
                        spread[i] += (added / size - total[i] / n[i]) ** 2 * size * n[i] / (size + n[i])
                    n[i] += size
                    total[i] += added
                    # NaN is larger than any number, in Spark and in numpy's order.
                    least[i] = float(np.fmin.reduce(values if least[i] is None else np.append(values, least[i])))
                    best = np.partition(values, size - k)[size - k :] if size > k else values
                    largest[i] = np.sort(np.concatenate([largest[i], best]))[-k:]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(range(count), pa.int32()), pa.array(n), pa.array(total), pa.array(spread), pa.array(least, pa.float64()),
                pa.array([v.tolist() for v in largest], pa.list_(pa.float64())),
            ],
            names=["i", "n", "total", "spread", "least", "largest"],
        )

    return summarise


def _task_summaries(df: DataFrame, properties: Sequence[str], as_types: Sequence[str | None] | None, k: int, nulls: str) -> DataFrame:
    """(i, n, total, spread, least, largest): one row for each task and i-th property, whatever the size of the table.

    Spark's own way to the largest values sorts all of them in every task; here a
    task keeps k values of each property while its batches pass.
    """
    as_types = list(as_types) if as_types is not None else [None] * len(properties)
    values = df.select(*(numeric_value(df, p, t, nulls).alias(f"v{i}") for i, (p, t) in enumerate(zip(properties, as_types))))
    return values.mapInArrow(
        _summarised(len(properties), k), "i int, n long, total double, spread double, least double, largest array<double>"
    )


def _name_of(properties: Sequence[str]) -> Column:
    return F.array(*map(F.lit, properties))[F.col("i")].alias("property")


def top_values(
    df: DataFrame,
    properties: Sequence[str],
    as_types: Sequence[str | None] | None = None,
    k: int = 10,
    nulls: str = "skip",
) -> DataFrame:
    """(property, rank, value): the k largest values of each property, duplicates kept.

    These are the largest values, not the most frequent ones. Each task passes on
    at most k values of a property, so neither sorting nor shuffling grows with the table.
    """
    w = Window.partitionBy("i").orderBy(F.desc("value"))
    return (
        _task_summaries(df, properties, as_types, k, nulls).select("i", F.explode("largest").alias("value"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(_name_of(properties), "rank", "value")
    )


def basic_stats(
    df: DataFrame,
    properties: Sequence[str],
    as_types: Sequence[str | None] | None = None,
    k: int = 10,
    nulls: str = "skip",
) -> DataFrame:
    """(property, n, min, max, mean, variance, top_values) for numeric properties.

    The table is read once: tasks summarise their rows, and what is shuffled is one
    row for each task and property. A property without values has count 0, an empty
    list and nulls otherwise.
    """
    tasks = _task_summaries(df, properties, as_types, k, nulls)
    # Also for a table without any file, and so without a task.
    every = small_frame(df.sparkSession, [(i,) for i in range(len(properties))], T.StructType().add("i", "integer"))
    none = every.select("i", F.lit(0).cast("long").alias("n"), *(F.lit(0.0).alias(c) for c in ("total", "spread")),
                        F.lit(None).cast("double").alias("least"), F.array().cast("array<double>").alias("largest"))
    own = Window.partitionBy("i")
    mean = F.try_divide(F.sum("total").over(own), F.sum("n").over(own))
    off = F.coalesce(F.try_divide("total", "n") - F.col("mean"), F.lit(0.0))
    largest = F.sort_array(F.flatten(F.collect_list("largest")), asc=False)
    return (
        tasks.select(none.columns).unionByName(none).withColumn("mean", mean).withColumn("off", off)
        .groupBy("i", "mean").agg(
            F.sum("n").alias("n"), F.min("least").alias("min"), F.get(largest, F.lit(0)).alias("max"),
            F.try_divide(F.sum(F.col("spread") + F.col("n") * F.col("off") * F.col("off")), F.sum("n")).alias("variance"),
            F.slice(largest, 1, k).alias("top_values"),
        )
        .select(_name_of(properties), "n", "min", "max", "mean", "variance", "top_values")
    )
