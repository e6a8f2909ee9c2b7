"""Run history views: backfilling dated runs, looking a run up, the newest runs,
and comparing two runs value by value.

Histories are written with :mod:`sparkprofile.plans.history`; every view reads
the stored runs back (never recomputes them) and filters on the partition
columns so that only the requested runs are scanned.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprofile.functions.columns import col
from sparkprofile.functions.frames import empty_frame
from sparkprofile.functions.time import utc_month_text, utc_wallclock, utc_year
from sparkprofile.plans import history as hist
from sparkprofile.plans.suite import (
    HISTOGRAM,
    HistogramRequest,
    PairRequest,
    Suite,
    profile,
)
from sparkprofile.session import cut_lineage, fresh_dir
from sparkprofile.sources.catalog import Dataset


def yearly_histogram_runs(
    df: DataFrame,
    table: str,
    time_col: str,
    prop: str,
    truncate_to_seconds: bool = False,
    period: str = "year",
    stamp_at_end: bool = False,
) -> DataFrame:
    """Metrics of one histogram run per UTC calendar year (or month) of ``time_col``.

    A period's run holds the exact histogram of ``prop`` over that period's rows
    and is stamped with the period's latest ``time_col`` (optionally truncated to
    whole seconds), or with ``stamp_at_end`` with the first instant after its month.
    Rows with a null time are left out. Every period with a row
    gets a marker, so a period whose values are all null is still an (empty) run.
    The table is read once: values and run times both come from stored counts.
    """
    t = col(time_col)
    bucket = utc_year(t) if period == "year" else utc_month_text(t)
    base = df.where(t.isNotNull()).select(
        bucket.alias("_year"), t.alias("_t"), col(prop).cast("string").alias("_v")
    )
    stamp = F.max("_t")
    if truncate_to_seconds:
        stamp = F.date_trunc("second", stamp)
    if stamp_at_end:
        following = F.add_months(F.to_date(F.date_format(utc_wallclock(stamp), "yyyy-MM-01")), 1)
        stamp = F.to_timestamp(F.concat(following.cast("string"), F.lit("T00:00:00Z")))
    counts = cut_lineage(
        base.groupBy("_year", "_v").agg(F.count(F.lit(1)).alias("_n"), F.max("_t").alias("_t"))
    )
    runs = counts.groupBy("_year").agg(stamp.alias("run_ts"))
    subtype = f"{table}_{prop}"
    # One row per calendar year: a small side that adaptive execution broadcasts.
    values = counts.where(F.col("_v").isNotNull()).join(runs, "_year").select(
        F.lit(HISTOGRAM).alias("query"),
        F.lit(subtype).alias("subtype"),
        "run_ts",
        F.lit(table).alias("concept"),
        F.lit(prop).alias("property"),
        F.lit("count").alias("metric"),
        F.col("_v").alias("key_1"),
        F.lit(None).cast("string").alias("key_2"),
        F.col("_n").cast("double").alias("value"),
        F.col("_n").cast("string").alias("value_text"),
    )
    markers = hist.marker_rows(
        runs.select(F.lit(HISTOGRAM).alias("query"), F.lit(subtype).alias("subtype"), "run_ts")
    )
    return values.unionByName(markers)


def stored_runs(spark: SparkSession, history_root: str) -> DataFrame:
    """(query, subtype, run_date, run_time, value_rows, total) of every stored run."""
    h = hist.read_history(spark, history_root)
    is_value = F.col("metric") != hist.MARKER
    return (
        h.groupBy("query", "subtype", "run_date", "run_time")
        .agg(
            F.count(F.when(is_value, 1)).cast("bigint").alias("value_rows"),
            F.coalesce(
                F.sum(F.when(is_value, F.col("value_text").cast("bigint"))), F.lit(0)
            ).cast("bigint").alias("total"),
        )
        .orderBy("query", "subtype", "run_date", "run_time")
    )


def history_backfill(
    spark: SparkSession,
    root: str,
    table: str = "funding_round",
    time_col: str = "announced_on",
    prop: str = "type",
    out: str | None = None,
) -> DataFrame:
    """File one histogram run per calendar year into a history; list the stored runs."""
    history_root = f"{out.rstrip('/') if out else fresh_dir(spark, 'backfill')}/history"
    ds = Dataset(spark, root)
    ds.check(table, time_col, prop)
    hist.write_history(yearly_histogram_runs(ds.table(table), table, time_col, prop), history_root)
    return stored_runs(spark, history_root)


def run_of_year(spark: SparkSession, history_root: str, query: str, subtype: str, year: int):
    """The run time (as ISO text, UTC) of the newest run of a query stamped in ``year``."""
    h = hist.read_history(spark, history_root).where(
        (F.col("query") == query)
        & (F.col("subtype") == subtype)
        & (F.col("metric") == hist.MARKER)
        & (F.year("run_date") == year)
    )
    row = h.agg(
        F.date_format(utc_wallclock(F.max("run_ts")), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("ts")
    ).first()
    return None if row is None or row["ts"] is None else row["ts"] + "Z"


def query_output(
    spark: SparkSession, history_root: str, query: str, subtype: str, run_ts: datetime | str | None
) -> DataFrame:
    """(value, count) stored for one run; an unknown run gives no rows."""
    if run_ts is None:
        return empty_frame(spark, "value string, count bigint")
    return (
        hist.read_run(spark, history_root, query, subtype, run_ts)
        .select(F.col("key_1").alias("value"), F.col("value_text").cast("bigint").alias("count"))
        .orderBy(F.desc("count"), F.asc("value"))
    )


def console_query_output(
    spark: SparkSession,
    root: str,
    year: int = 2014,
    out: str | None = None,
) -> DataFrame:
    """Stored output of the yearly funding-round type histogram for one year's run."""
    out = out.rstrip("/") if out else fresh_dir(spark, "console")
    history_backfill(spark, root, out=out)
    history_root = f"{out}/history"
    subtype = "funding_round_type"
    ts = run_of_year(spark, history_root, HISTOGRAM, subtype, year)
    return query_output(spark, history_root, HISTOGRAM, subtype, ts)


def console_latest_outputs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every stored value of the newest run of each histogram in a two-table history."""
    out = out.rstrip("/") if out else fresh_dir(spark, "console")
    history_root = f"{out}/history"
    ds = Dataset(spark, root)
    ds.check("funding_round", "announced_on", "type")
    ds.check("market_sentiment", "published_at", "category")
    runs = yearly_histogram_runs(
        ds.table("funding_round"), "funding_round", "announced_on", "type"
    ).unionByName(
        yearly_histogram_runs(
            ds.table("market_sentiment"), "market_sentiment", "published_at", "category",
            truncate_to_seconds=True,
        )
    )
    hist.write_history(runs, history_root)
    return hist.latest_runs(hist.read_history(spark, history_root)).select(
        "query",
        "subtype",
        "run_ts",
        F.col("key_1").alias("value"),
        F.col("value_text").cast("bigint").alias("count"),
    )


def compare_stored_runs(
    spark: SparkSession, history_root: str, query: str, subtype: str, before_ts, after_ts
) -> DataFrame:
    """(value, old_count, new_count, delta, status) between two stored histogram runs."""
    def run(ts):
        if ts is None:
            return empty_frame(spark, "key_1 string, n bigint")
        return hist.read_run(spark, history_root, query, subtype, ts).select(
            "key_1", F.col("value_text").cast("bigint").alias("n")
        )

    cmp = hist.compare_runs(run(before_ts), run(after_ts), ["key_1"], value="n")
    return cmp.select(
        F.col("key_1").alias("value"),
        F.col("old_value").alias("old_count"),
        F.col("new_value").alias("new_count"),
        F.col("delta").cast("bigint").alias("delta"),
        "status",
    )


def console_compare_runs(
    spark: SparkSession,
    root: str,
    before_year: int = 2015,
    after_year: int = 2016,
    out: str | None = None,
) -> DataFrame:
    """Compare the yearly market-sentiment category histograms of two years."""
    out = out.rstrip("/") if out else fresh_dir(spark, "console")
    history_root = f"{out}/history"
    ds = Dataset(spark, root)
    ds.check("market_sentiment", "published_at", "category")
    hist.write_history(
        yearly_histogram_runs(
            ds.table("market_sentiment"), "market_sentiment", "published_at", "category",
            truncate_to_seconds=True,
        ),
        history_root,
    )
    subtype = "market_sentiment_category"
    before = run_of_year(spark, history_root, HISTOGRAM, subtype, before_year)
    after = run_of_year(spark, history_root, HISTOGRAM, subtype, after_year)
    return compare_stored_runs(spark, history_root, HISTOGRAM, subtype, before, after)


def share_drift(df: DataFrame, time_col: str, prop: str, before_year: int, after_year: int):
    """(value, old_share, new_share, share_change) between two calendar years.

    Shares are a value's count over its year's total (0 where absent). One pass
    and one shuffle: both years' counts and totals come from one aggregation.
    """
    t = col(time_col)
    year = utc_year(t)
    v = col(prop).cast("string")
    base = df.where(t.isNotNull() & v.isNotNull() & year.isin(before_year, after_year)).select(
        year.alias("_y"), v.alias("value")
    )
    counts = base.groupBy("value").agg(
        F.count(F.when(F.col("_y") == before_year, 1)).alias("_old"),
        F.count(F.when(F.col("_y") == after_year, 1)).alias("_new"),
    )
    # Year totals as scalar subqueries over the per-value counts.
    old_total = counts.agg(F.sum("_old")).scalar()
    new_total = counts.agg(F.sum("_new")).scalar()
    shares = counts.select(
        "value",
        F.when(old_total > 0, F.col("_old") / old_total).otherwise(0.0).alias("old_share"),
        F.when(new_total > 0, F.col("_new") / new_total).otherwise(0.0).alias("new_share"),
    )
    return shares.select(
        "value", "old_share", "new_share", (F.col("new_share") - F.col("old_share")).alias("share_change")
    )


def histogram_drift(
    spark: SparkSession,
    root: str,
    table: str = "funding_round",
    time_col: str = "announced_on",
    prop: str = "type",
    before_year: int = 2015,
    after_year: int = 2016,
) -> DataFrame:
    """Share of each value in two years' histograms and the change between them."""
    ds = Dataset(spark, root)
    ds.check(table, time_col, prop)
    return share_drift(ds.table(table), time_col, prop, before_year, after_year)


# Requests profiled on both snapshots by the end-to-end comparison.
COMPARE_SUITE = Suite(
    histograms=(
        HistogramRequest("insider_transaction", "transaction_code"),
        HistogramRequest("market_sentiment", "polarity"),
        HistogramRequest("education_record", "degree"),
    ),
    pairs=(PairRequest("market_sentiment", "category", "polarity"),),
    row_counts=("insider_transaction", "market_sentiment", "funding_round", "education_record"),
)

_IDENTITY = ["query", "subtype", "concept", "property", "metric", "key_1", "key_2"]


def profile_and_compare(
    spark: SparkSession,
    before: Dataset,
    after: Dataset,
    before_ts: datetime | str,
    after_ts: datetime | str,
    suite: Suite = COMPARE_SUITE,
    out: str | None = None,
) -> DataFrame:
    """Profile two snapshots as two runs, store both, compare the stored runs.

    Returns (query, subtype, added, removed, changed, unchanged): how many keys
    of each (query, sub-type) are in each status.
    """
    history_root = f"{out.rstrip('/') if out else fresh_dir(spark, 'compare')}/history"
    hist.write_history(profile(before, suite, before_ts), history_root)
    hist.write_history(profile(after, suite, after_ts), history_root)
    h = hist.read_history(spark, history_root).where(F.col("metric") != hist.MARKER)

    def run(ts):
        return h.where(hist.run_filter(None, None, ts)).select(*_IDENTITY, "value_text")

    cmp = hist.compare_runs(run(before_ts), run(after_ts), _IDENTITY, value="value_text")
    return (
        cmp.groupBy("query", "subtype")
        .agg(
            *[
                F.count(F.when(F.col("status") == s, 1)).cast("bigint").alias(s)
                for s in ("added", "removed", "changed", "unchanged")
            ]
        )
        .orderBy("query", "subtype")
    )


def metric_anomalies(history: DataFrame, min_runs: int = 6, k: float = 3.0) -> DataFrame:
    """Runs whose metric value falls outside the range learned from earlier runs.

    For every metric identity (query, sub-type, concept, property, metric and
    keys) the baseline is the mean and population standard deviation of the
    values of all earlier runs; a run alerts when at least ``min_runs`` earlier
    runs exist and its value lies more than ``k`` deviations from the mean. A
    value missing from a run is not a value. The window runs per metric
    identity over its runs, so its size is the length of the history, not the
    size of the data.
    """
    ident = ["query", "subtype", "concept", "property", "metric", "key_1", "key_2"]
    values = history.where(F.col("metric") != hist.MARKER).where(F.col("value").isNotNull())
    w = Window.partitionBy(*ident).orderBy("run_ts").rowsBetween(Window.unboundedPreceding, -1)
    scored = values.select(
        *ident,
        "run_ts",
        "value",
        F.count("value").over(w).alias("baseline_runs"),
        F.avg("value").over(w).alias("baseline_mean"),
        F.stddev_pop("value").over(w).alias("baseline_std"),
    )
    low = F.col("baseline_mean") - F.lit(k) * F.col("baseline_std")
    high = F.col("baseline_mean") + F.lit(k) * F.col("baseline_std")
    return (
        scored.where(F.col("baseline_runs") >= min_runs)
        .where((F.col("value") < low) | (F.col("value") > high))
        .select(
            *ident,
            "run_ts",
            "value",
            "baseline_runs",
            "baseline_mean",
            "baseline_std",
            low.alias("low"),
            high.alias("high"),
            F.when(F.col("value") > high, "above").otherwise("below").alias("direction"),
        )
    )


# Monthly histogram runs the anomaly alerts learn from: (table, time column, property).
ANOMALY_RUNS = (
    ("insider_transaction", "filed_at", "transaction_code"),
    ("market_sentiment", "published_at", "polarity"),
    ("funding_round", "announced_on", "type"),
)


def metric_anomaly_alerts(
    spark: SparkSession,
    root: str,
    runs=ANOMALY_RUNS,
    out: str | None = None,
    min_runs: int = 6,
    k: float = 3.0,
) -> DataFrame:
    """Backfill monthly histogram runs into a history, then alert on outlying values."""
    history_root = f"{out.rstrip('/') if out else fresh_dir(spark, 'anomalies')}/history"
    ds = Dataset(spark, root)
    parts = []
    for table, time_col, prop in runs:
        ds.check(table, time_col, prop)
        parts.append(
            yearly_histogram_runs(ds.table(table), table, time_col, prop, True, period="month")
        )
    hist.write_history(union_all(parts), history_root)
    return metric_anomalies(hist.read_history(spark, history_root), min_runs, k)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- The same results stated in SQL (DuckDB dialect), used as test oracles ---

STORED_YEARLY_RUNS_SQL = """
WITH b AS (
  SELECT year(announced_on AT TIME ZONE 'UTC') AS y, announced_on AT TIME ZONE 'UTC' AS t, type
  FROM funding_round WHERE announced_on IS NOT NULL
),
r AS (SELECT y, max(t) AS ts, count(DISTINCT type) AS value_rows, count(type) AS total FROM b GROUP BY y)
SELECT 'Histogram' AS query, 'funding_round_type' AS subtype, CAST(ts AS DATE) AS run_date,
       strftime(ts, '%H-%M-%S') AS run_time, value_rows, total
FROM r ORDER BY run_date
"""

YEAR_RUN_OUTPUT_SQL = """
SELECT type AS value, count(*) AS count FROM funding_round
WHERE year(announced_on AT TIME ZONE 'UTC') = 2014 AND type IS NOT NULL
GROUP BY type ORDER BY count DESC, value
"""

NEWEST_RUNS_SQL = """
WITH f AS (SELECT announced_on AT TIME ZONE 'UTC' AS t, type AS v FROM funding_round WHERE announced_on IS NOT NULL),
fy AS (SELECT max(year(t)) AS y FROM f),
fr AS (SELECT max(t) AS ts FROM f WHERE year(t) = (SELECT y FROM fy)),
m AS (SELECT published_at AT TIME ZONE 'UTC' AS t, category AS v FROM market_sentiment WHERE published_at IS NOT NULL),
my AS (SELECT max(year(t)) AS y FROM m),
mr AS (SELECT date_trunc('second', max(t)) AS ts FROM m WHERE year(t) = (SELECT y FROM my))
SELECT 'Histogram' AS query, 'funding_round_type' AS subtype, (SELECT ts FROM fr) AS run_ts, v AS value,
       count(*) AS count
FROM f WHERE year(t) = (SELECT y FROM fy) AND v IS NOT NULL GROUP BY v
UNION ALL
SELECT 'Histogram', 'market_sentiment_category', (SELECT ts FROM mr), v, count(*)
FROM m WHERE year(t) = (SELECT y FROM my) AND v IS NOT NULL GROUP BY v
"""

YEAR_OVER_YEAR_COMPARISON_SQL = """
WITH a AS (
  SELECT category AS value, count(*) AS n FROM market_sentiment
  WHERE year(published_at AT TIME ZONE 'UTC') = 2015 AND category IS NOT NULL GROUP BY 1
),
b AS (
  SELECT category AS value, count(*) AS n FROM market_sentiment
  WHERE year(published_at AT TIME ZONE 'UTC') = 2016 AND category IS NOT NULL GROUP BY 1
)
SELECT coalesce(a.value, b.value) AS value, a.n AS old_count, b.n AS new_count, b.n - a.n AS delta,
       CASE WHEN a.value IS NULL THEN 'added' WHEN b.value IS NULL THEN 'removed'
            WHEN a.n = b.n THEN 'unchanged' ELSE 'changed' END AS status
FROM a FULL OUTER JOIN b ON a.value = b.value
"""

SHARE_DRIFT_SQL = """
WITH c AS (
  SELECT type AS value,
         count(*) FILTER (WHERE year(announced_on AT TIME ZONE 'UTC') = 2015) AS o,
         count(*) FILTER (WHERE year(announced_on AT TIME ZONE 'UTC') = 2016) AS n
  FROM funding_round
  WHERE type IS NOT NULL AND announced_on IS NOT NULL
    AND year(announced_on AT TIME ZONE 'UTC') IN (2015, 2016)
  GROUP BY type
)
SELECT value,
       CASE WHEN sum(o) OVER () > 0 THEN o / sum(o) OVER () ELSE 0.0 END AS old_share,
       CASE WHEN sum(n) OVER () > 0 THEN n / sum(n) OVER () ELSE 0.0 END AS new_share,
       (CASE WHEN sum(n) OVER () > 0 THEN n / sum(n) OVER () ELSE 0.0 END)
         - (CASE WHEN sum(o) OVER () > 0 THEN o / sum(o) OVER () ELSE 0.0 END) AS share_change
FROM c
"""
