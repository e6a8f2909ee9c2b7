"""Profiles over calendar time and scale: histograms per quarter, monthly volumes and
null rates, filing lateness, year-over-year statistics and powers-of-ten bins.
All calendar buckets are UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkprofile.functions.columns import col
from sparkprofile.functions.time import utc_month_text, utc_quarter_text, utc_year

MICROS_PER_DAY = 86_400_000_000


def histogram_by_quarter(df: DataFrame, prop: str, time_col: str) -> DataFrame:
    """(quarter, value, count): the histogram of ``prop`` per UTC quarter ('YYYY-Qn')."""
    return (
        df.where(col(prop).isNotNull())
        .groupBy(
            utc_quarter_text(col(time_col)).alias("quarter"),
            col(prop).cast("string").alias("value"),
        )
        .agg(F.count(F.lit(1)).alias("count"))
    )


def monthly_volume(df: DataFrame, time_col: str, key: str) -> DataFrame:
    """(month, rows, distinct_keys) per UTC month 'YYYY-MM' of ``time_col`` (null month kept)."""
    return df.groupBy(utc_month_text(col(time_col)).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(col(key)).cast("bigint").alias("distinct_keys"),
    )


def lateness_days(start: str, end: str):
    """Whole days from ``start`` to ``end``, rounded down (negative when end is earlier)."""
    diff = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("bigint")


# Lateness buckets, in order: label and inclusive day range.
LATENESS_BUCKETS = (("0-2", 0, 2), ("3-30", 3, 30), ("31-365", 31, 365))


def lateness_bucket(days):
    expr = F.when(days < 0, "negative")
    for label, lo, hi in LATENESS_BUCKETS:
        expr = expr.when((days >= lo) & (days <= hi), label)
    return expr.otherwise("over 365")


def filing_lateness(df: DataFrame, event: str, filed: str) -> DataFrame:
    """(year, bucket, rows, share, max_days): lateness of filings per year of the event.

    The year totals are taken over the per-(year, bucket) aggregate, a handful of
    rows per year.
    """
    days = lateness_days(event, filed)
    grouped = (
        df.select(utc_year(col(event)).alias("year"), days.alias("_d"))
        .groupBy("year", lateness_bucket(F.col("_d")).alias("bucket"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.max("_d").alias("max_days"))
    )
    w = Window.partitionBy("year")
    return grouped.select(
        F.col("year").cast("int").alias("year"),
        "bucket",
        "rows",
        (F.col("rows") / F.sum("rows").over(w)).alias("share"),
        F.col("max_days").cast("bigint").alias("max_days"),
    )


def yearly_stats(df: DataFrame, value: str, time_col: str) -> DataFrame:
    """(year, n, mean, max) per UTC year of ``time_col``; null times dropped, null values skipped."""
    v = col(value).cast("double")
    return (
        df.where(col(time_col).isNotNull())
        .groupBy(utc_year(col(time_col)).cast("int").alias("year"))
        .agg(F.count(v).cast("bigint").alias("n"), F.avg(v).alias("mean"), F.max(v).alias("max"))
    )


def with_mean_change(per_year: DataFrame, keys) -> DataFrame:
    """Add ``mean_change``: this year's mean minus the previous listed year's, per ``keys``.

    The window runs over the per-year rows of each key (one row per year).
    """
    w = Window.partitionBy(*keys).orderBy("year")
    return per_year.withColumn("mean_change", F.col("mean") - F.lag("mean").over(w))


def monthly_null_rates(df: DataFrame, time_col: str, columns) -> DataFrame:
    """(month, column_name, rows, null_count, null_fraction, change) per UTC month.

    One grouped aggregation by month counts the nulls of every column; the
    change from the previous listed month runs over the per-month rows of
    each column (one row per month).
    """
    per_month = df.groupBy(utc_month_text(col(time_col)).alias("month")).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    long = per_month.select(
        "month",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("_rows").cast("bigint").alias("rows"),
                        F.col(f"_n{i}").cast("bigint").alias("null_count"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        ),
    ).withColumn("null_fraction", F.col("null_count") / F.col("rows"))
    w = Window.partitionBy("column_name").orderBy(F.asc_nulls_first("month"))
    return long.withColumn("change", F.col("null_fraction") - F.lag("null_fraction").over(w))


def power_of_ten_bins(values: DataFrame) -> DataFrame:
    """(bin, lower, values, total) of the ``v`` column over powers-of-ten bins.

    A positive value v >= 1 falls in [10^d, 10^(d+1)) where d + 1 is the number
    of digits of its integer part; values in (0, 1) form bin '(0,1)', zero
    'zero' and negatives 'negative'. Digit counting keeps the bin edges exact.
    """
    v = F.col("v")
    # Integer digits of v; beyond decimal(38) (no realistic amount) the bin is open-ended.
    digits = F.length(F.floor(v).try_cast("decimal(38,0)").cast("string"))
    lower = F.when(v >= 1, F.pow(F.lit(10.0), digits - 1))
    label = (
        F.when(v < 0, F.lit("negative"))
        .when(v == 0, F.lit("zero"))
        .when(v < 1, F.lit("(0,1)"))
        .otherwise(F.coalesce(F.concat(F.lit("1e"), (digits - 1).cast("string")), F.lit("1e38+")))
    )
    return (
        values.where(v.isNotNull())
        .groupBy(label.alias("bin"), lower.alias("lower"))
        .agg(F.count(F.lit(1)).alias("values"), F.sum(v).alias("total"))
    )
