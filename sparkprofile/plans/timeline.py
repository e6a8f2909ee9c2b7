"""Histogram values followed through all runs of a history.

The summary is stored and extended: a call reads only the runs filed since the
last one. If a run that the summary already holds was replaced, the runs of that
sub-type are read again, since a peak cannot be taken back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprofile.functions.frames import empty_frame
from sparkprofile.operators.versions import CurrentTable
from sparkprofile.plans import history as hist
from sparkprofile.plans.console import yearly_histogram_runs
from sparkprofile.plans.suite import HISTOGRAM
from sparkprofile.session import fresh_dir
from sparkprofile.sources.catalog import Dataset

#: (table, time column, property) whose monthly histograms are followed by default.
MONTHLY_PROPERTIES = (
    ("insider_transaction", "filed_at", "transaction_code"),
    ("insider_transaction", "filed_at", "insider_role"),
    ("market_sentiment", "published_at", "category"),
    ("institutional_investment", "filed_at", "form_type"),
    ("subsidiary_metric", "period_end", "metric_currency"),
)

#: A row with ``filing`` stands for a run that the summary holds, one without for a value.
_SUMMARY = "subtype string, value string, first_run timestamp, last_run timestamp, runs long, peak_count long, total long, filing string"


def extend_timeline(spark: SparkSession, history_root: str, summary: CurrentTable) -> DataFrame:
    """Bring ``summary`` up to date with the history and return the timeline.

    One row per sub-type and value stored in any current histogram run: the first
    and the last run with it, how many have it, how many the sub-type has in all,
    its greatest count in one run and the sum of its counts.
    """
    filed = hist.current_runs(spark, history_root).where(F.col("query") == HISTOGRAM)
    known = summary.read() if summary.exists() else empty_frame(spark, _SUMMARY)
    run = ["subtype", "run_ts", "filing"]
    held = known.where("filing is not null").select("subtype", F.col("first_run").alias("run_ts"), "filing")
    replaced = held.join(filed, run, "left_anti").select("subtype").distinct()
    kept = known.join(replaced, "subtype", "left_anti")
    new = filed.join(held.join(replaced, "subtype", "left_anti"), run, "left_anti")
    counts = hist.read_history(spark, history_root, new).where(F.col("metric") == "count").select(
        "subtype", F.col("key_1").alias("value"), F.col("run_ts").alias("first_run"), F.col("run_ts").alias("last_run"),
        F.lit(1).cast("long").alias("runs"), F.col("value_text").cast("long").alias("peak_count"), F.col("value_text").cast("long").alias("total"),
    )
    values = kept.where("filing is null").drop("filing").unionByName(counts).groupBy("subtype", "value").agg(
        F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run"), F.sum("runs").alias("runs"),
        F.max("peak_count").alias("peak_count"), F.sum("total").alias("total"),
    )
    runs = filed.select("subtype", F.col("run_ts").alias("first_run"), "filing")
    summary.write(values.unionByName(runs, allowMissingColumns=True))
    rows = summary.read()
    filings = rows.where("filing is not null").groupBy("subtype").agg(F.count("*").alias("runs_filed"))
    return rows.where("filing is null").join(filings, "subtype").select(
        "subtype", "value", "first_run", "last_run", "runs", "runs_filed", "peak_count", "total"
    )


def history_value_timeline(
    spark: SparkSession, root: str, properties: Sequence[tuple[str, str, str]] = MONTHLY_PROPERTIES, out: str | None = None
) -> DataFrame:
    """File one histogram run per calendar month and property, and follow every value through the runs.

    Runs are stamped with the first instant after their month. Every property is
    filed by a call of its own in one history under ``out``.
    """
    work = out.rstrip("/") if out else fresh_dir(spark, "timeline")
    ds = Dataset(spark, root)
    for table, time_col, prop in properties:
        ds.check(table, time_col, prop)
        monthly = yearly_histogram_runs(ds.table(table), table, time_col, prop, period="month", stamp_at_end=True)
        hist.write_history(monthly, f"{work}/history")
    return extend_timeline(spark, f"{work}/history", CurrentTable(spark, f"{work}/timeline"))


VALUE_TIMELINE_SQL = """
WITH rows AS (
  SELECT 'insider_transaction_transaction_code' AS subtype, transaction_code AS value, filed_at AS t FROM insider_transaction
  UNION ALL SELECT 'insider_transaction_insider_role', insider_role, filed_at FROM insider_transaction
  UNION ALL SELECT 'market_sentiment_category', category, published_at FROM market_sentiment
  UNION ALL SELECT 'institutional_investment_form_type', form_type, filed_at FROM institutional_investment
  UNION ALL SELECT 'subsidiary_metric_metric_currency', metric_currency, period_end FROM subsidiary_metric),
runs AS (
  SELECT subtype, value, date_trunc('month', t AT TIME ZONE 'UTC') + INTERVAL 1 MONTH AS run_ts, count(*) AS n
  FROM rows WHERE t IS NOT NULL GROUP BY ALL),
filed AS (SELECT subtype, count(DISTINCT run_ts) AS runs_filed FROM runs GROUP BY 1)
SELECT subtype, value, min(run_ts), max(run_ts), count(*), any_value(runs_filed), max(n), CAST(sum(n) AS BIGINT)
FROM runs JOIN filed USING (subtype) WHERE value IS NOT NULL GROUP BY subtype, value
"""
