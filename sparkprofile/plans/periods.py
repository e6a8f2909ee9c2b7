"""Distinct values of longer periods from stored monthly profiles.

A month's profile of a property is its number of values and a sketch of the
distinct ones, filed in the run history. Sketches merge, so a quarter, a year or
the whole time needs the stored months only, and a value that several of them
hold counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprofile.functions.columns import col
from sparkprofile.functions.time import utc_month_text
from sparkprofile.plans import history as hist
from sparkprofile.session import fresh_dir
from sparkprofile.sources.catalog import Dataset

DISTINCT_VALUES = "DistinctValues"
#: (table, time column, properties) profiled by default.
PROFILED = (
    ("insider_transaction", "filed_at", ("accession_no", "insider_id", "footnote")),
    ("institutional_investment", "filed_at", ("investor_id",)),
    ("market_sentiment", "published_at", ("snippet",)),
)
#: 2**14 registers: a standard error of 0.8%.
SKETCH_BITS = 14


def _instant(month: str) -> F.Column:
    return F.to_timestamp(F.concat(F.expr(month), F.lit("-01T00:00:00Z")))


def monthly_distinct_profiles(df: DataFrame, table: str, time_col: str, properties: Sequence[str]) -> DataFrame:
    """One run per UTC calendar month with rows, stamped with its first instant: number and sketch of each property's values.

    Rows without a time are left out. The table is scanned once; each task sends one
    sketch per month and property.
    """
    months = df.where(col(time_col).isNotNull()).groupBy(utc_month_text(col(time_col)).alias("month")).agg(
        *(F.count(col(p)).alias(f"n{i}") for i, p in enumerate(properties)),
        *(F.hll_sketch_agg(col(p).cast("string"), SKETCH_BITS).alias(f"s{i}") for i, p in enumerate(properties)),
    )
    rows = [
        F.struct(F.lit(p).alias("property"), F.col(f"n{i}").alias("n"), F.col(f"s{i}").alias("sketch")) for i, p in enumerate(properties)
    ]
    text = lambda name: F.lit(None).cast("string").alias(name)
    kinds = F.explode(F.array(F.lit("sketch"), F.lit(hist.MARKER))).alias("metric")
    filed = F.col("metric") == "sketch"
    return months.select(_instant("month").alias("run_ts"), F.inline(F.array(*rows))).select("*", kinds).select(
        F.lit(DISTINCT_VALUES).alias("query"), F.concat(F.lit(f"{table}_"), "property").alias("subtype"), "run_ts",
        F.lit(table).alias("concept"), "property", "metric", text("key_1"), text("key_2"),
        F.when(filed, F.col("n").cast("double")).alias("value"), F.when(filed, F.base64("sketch")).alias("value_text"),
    )


def periods_from_months(history: DataFrame) -> DataFrame:
    """(subtype, period, period_start, non_null, approx_distinct) for months, quarters, years and the whole time."""
    months = history.where((F.col("query") == DISTINCT_VALUES) & (F.col("metric") == "sketch")).select(
        "subtype", utc_month_text(F.col("run_ts")).alias("month"), F.col("value").cast("long").alias("n"), F.unbase64("value_text").alias("sketch")
    )
    starts = {
        "month": "month",
        "quarter": "concat(left(month, 5), lpad(cast(3 * ((cast(right(month, 2) as int) - 1) div 3) + 1 as string), 2, '0'))",
        "year": "concat(left(month, 5), '01')",
        "all": "''",
    }
    periods = F.array(*(F.struct(F.lit(p).alias("period"), F.expr(start).alias("start")) for p, start in starts.items()))
    return (
        months.select("subtype", "month", "n", "sketch", F.inline(periods))
        .groupBy("subtype", "period", "start")
        .agg(F.min("month").alias("first"), F.sum("n").alias("non_null"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"))
        .select("subtype", "period", _instant("if(period = 'all', first, start)").alias("period_start"), "non_null", "approx_distinct")
    )


def period_profiles_from_months(
    spark: SparkSession, root: str, profiled: Sequence[tuple[str, str, Sequence[str]]] = PROFILED, out: str | None = None
) -> DataFrame:
    """File the monthly profiles of every property in a history under ``out`` and merge them into longer periods."""
    ds, history_root = Dataset(spark, root), f"{out.rstrip('/') if out else fresh_dir(spark, 'periods')}/history"
    for table, time_col, properties in profiled:
        ds.check(table, time_col, *properties)
        hist.write_history(monthly_distinct_profiles(ds.table(table), table, time_col, properties), history_root)
    return periods_from_months(hist.read_history(spark, history_root))
