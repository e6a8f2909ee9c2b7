"""The result history: every run's metrics, partitioned by query, sub-type, date and time.

Each filing writes its metrics as Parquet to a folder of its own and then adds a
small commit record that names the runs in it. A run's current version is the one
in its newest committed filing, so filing a run again replaces exactly that run,
results that were opened before stay readable as they were, and a filing that
breaks off is never seen. Each (query, sub-type) of a run carries one marker row
(``metric = 'run'``), so an empty run still exists, replaces an older version of
itself and is found as the newest run. The history is always read back with an
explicit schema, so partition values such as '007' keep their text.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprofile.functions.frames import empty_frame
from sparkprofile.functions.time import utc_date_text, utc_time_text
from sparkprofile.sources.fs import is_committed, list_children

METRIC_FIELDS = [
    T.StructField("query", T.StringType(), True),
    T.StructField("subtype", T.StringType(), True),
    T.StructField("run_ts", T.TimestampType(), True),
    T.StructField("concept", T.StringType(), True),
    T.StructField("property", T.StringType(), True),
    T.StructField("metric", T.StringType(), True),
    T.StructField("key_1", T.StringType(), True),
    T.StructField("key_2", T.StringType(), True),
    T.StructField("value", T.DoubleType(), True),
    T.StructField("value_text", T.StringType(), True),
]
METRICS_SCHEMA = T.StructType(METRIC_FIELDS)
METRIC_COLUMNS = [f.name for f in METRIC_FIELDS]

PARTITION_COLUMNS = ["query", "subtype", "run_date", "run_time"]

HISTORY_SCHEMA = T.StructType(
    [f for f in METRIC_FIELDS if f.name not in ("query", "subtype")]
    + [
        T.StructField("query", T.StringType(), True),
        T.StructField("subtype", T.StringType(), True),
        T.StructField("run_date", T.DateType(), True),
        T.StructField("run_time", T.StringType(), True),
    ]
)

COMMIT_SCHEMA = T.StructType(
    [f for f in HISTORY_SCHEMA if f.name in PARTITION_COLUMNS + ["run_ts"]] + [T.StructField("filing", T.StringType(), True)]
)

MARKER = "run"


def as_utc(run_ts: datetime | str) -> datetime:
    """A run time as an aware UTC datetime."""
    if isinstance(run_ts, str):
        text = run_ts.replace("Z", "+00:00")
        run_ts = datetime.fromisoformat(text)
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    return run_ts.astimezone(timezone.utc)


def ts_literal(run_ts: datetime | str) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    return F.to_timestamp(F.lit(as_utc(run_ts).strftime("%Y-%m-%dT%H:%M:%S.%fZ")))


def marker_rows(metrics: DataFrame) -> DataFrame:
    """One 'run' row per (query, subtype, run_ts) present in ``metrics``."""
    return (
        metrics.select("query", "subtype", "run_ts")
        .distinct()
        .select(
            "query",
            "subtype",
            "run_ts",
            F.lit(None).cast("string").alias("concept"),
            F.lit(None).cast("string").alias("property"),
            F.lit(MARKER).alias("metric"),
            F.lit(None).cast("string").alias("key_1"),
            F.lit(None).cast("string").alias("key_2"),
            F.lit(None).cast("double").alias("value"),
            F.lit(None).cast("string").alias("value_text"),
        )
    )


def write_filing(metrics: DataFrame, root: str) -> str:
    """Write the metrics of one or more runs as a new filing, not yet visible; returns its name."""
    filing = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    out = metrics.select(*METRIC_COLUMNS).select(
        "*",
        utc_date_text(F.col("run_ts")).alias("run_date"),
        utc_time_text(F.col("run_ts")).alias("run_time"),
    )
    # Rebalance by the partition columns: adaptive execution packs each run
    # folder's rows into few right-sized files and splits a very large
    # sub-type over several tasks instead of one.
    out.hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(*PARTITION_COLUMNS).parquet(f"{root}/runs/filing={filing}")
    return filing


def commit_filing(spark: SparkSession, root: str, filing: str) -> None:
    """Make the runs of a filing the current ones, all at once."""
    written = spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/runs/filing={filing}")
    runs = written.groupBy(*PARTITION_COLUMNS).agg(F.max("run_ts").alias("run_ts"))
    runs.coalesce(1).write.parquet(f"{root}/commits/filing={filing}")


def write_history(metrics: DataFrame, root: str) -> None:
    """Store the metrics of one or more runs, replacing those runs if they exist.

    ``metrics`` must already hold its marker rows (see :func:`marker_rows`).
    """
    commit_filing(metrics.sparkSession, root, write_filing(metrics, root))


def newest_filing(spark: SparkSession, root: str) -> str | None:
    """The name of the last filing that was committed; names ascend with time."""
    folders = [name for name, _ in list_children(spark, f"{root}/commits") if name.startswith("filing=")]
    return next((f.removeprefix("filing=") for f in reversed(folders) if is_committed(spark, f"{root}/commits/{f}")), None)


def _up_to(spark: SparkSession, path: str, schema: T.StructType, filing: str) -> DataFrame:
    # Spark takes two scans of one folder for the same, whatever files they found; the condition keeps
    # results apart that were opened at different times and meet in one query.
    return spark.read.schema(schema).option("basePath", path).parquet(path).where(F.col("filing") <= filing)


def current_runs(spark: SparkSession, root: str) -> DataFrame:
    """(query, subtype, run_date, run_time, run_ts, filing) of every run's current version."""
    newest = newest_filing(spark, root)
    if newest is None:
        return empty_frame(spark, COMMIT_SCHEMA)
    # Two runs within a second share a folder name, and the later filing replaces both.
    commits = _up_to(spark, f"{root}/commits", COMMIT_SCHEMA, newest)
    latest = commits.groupBy(*PARTITION_COLUMNS).agg(F.max(F.struct("filing", "run_ts")).alias("latest"))
    return latest.select(*PARTITION_COLUMNS, "latest.run_ts", "latest.filing")


def read_history(spark: SparkSession, root: str, runs: DataFrame | None = None) -> DataFrame:
    """The current version of all runs, or of ``runs``, with the explicit schema (empty if nothing was stored).

    The commit records are a small table, so the join with them only opens the
    folders of current filings.
    """
    newest = newest_filing(spark, root)
    if newest is None:
        return empty_frame(spark, HISTORY_SCHEMA)
    keys = [*PARTITION_COLUMNS, "filing"]
    stored = _up_to(spark, f"{root}/runs", T.StructType([*HISTORY_SCHEMA.fields, COMMIT_SCHEMA["filing"]]), newest)
    current = (current_runs(spark, root) if runs is None else runs).select(*keys)
    return stored.join(current, keys, "left_semi").select(*HISTORY_SCHEMA.fieldNames())


def run_filter(query: str | None, subtype: str | None, run_ts: datetime | str) -> Column:
    """Predicate selecting one stored run; the partition columns let Spark prune."""
    ts = as_utc(run_ts)
    cond = (
        (F.col("run_date") == F.lit(ts.strftime("%Y-%m-%d")).cast("date"))
        & (F.col("run_time") == ts.strftime("%H-%M-%S"))
        & (F.col("run_ts") == ts_literal(ts))
    )
    if query is not None:
        cond = cond & (F.col("query") == query)
    if subtype is not None:
        cond = cond & (F.col("subtype") == subtype)
    return cond


def read_run(
    spark: SparkSession, root: str, query: str, subtype: str | None, run_ts: datetime | str
) -> DataFrame:
    """Console view one: the stored rows of one run (marker rows excluded)."""
    return (
        read_history(spark, root)
        .where(run_filter(query, subtype, run_ts))
        .where(F.col("metric") != MARKER)
    )


def latest_runs(history: DataFrame) -> DataFrame:
    """Console view two: every row of the newest run of each (query, subtype).

    The newest run is the greatest ``run_ts`` as an instant, found from the
    marker rows (one per run), so an empty newest run is still newest and hides
    older ones. The per-subtype maxima are a small table joined back by a
    semi-join on the partition columns, so that only the newest runs are read.
    """
    run = ["run_ts", "run_date", "run_time"]
    newest = (
        history.where(F.col("metric") == MARKER)
        .groupBy("query", "subtype")
        .agg(F.max(F.struct(*run)).alias("newest"))
        .select("query", "subtype", "newest.*")
    )
    return history.where(F.col("metric") != MARKER).join(
        newest, ["query", "subtype", *run], "left_semi"
    )


def compare_runs(
    before: DataFrame,
    after: DataFrame,
    keys: list[str],
    value: str = "value",
    tolerance: float | None = None,
) -> DataFrame:
    """Console view three: keys plus old/new value, delta and status.

    Status is 'added' (only after), 'removed' (only before), 'changed' or
    'unchanged'. Keys match null-safely and exactly. With ``tolerance`` two
    values closer than it count as unchanged (for fractional metrics).
    """
    b = before.select(*[F.col(k).alias(f"_b_{k}") for k in keys], F.col(value).alias("old_value"),
                      F.lit(True).alias("_in_before"))
    a = after.select(*[F.col(k).alias(f"_a_{k}") for k in keys], F.col(value).alias("new_value"),
                     F.lit(True).alias("_in_after"))
    cond = None
    for k in keys:
        c = F.col(f"_b_{k}").eqNullSafe(F.col(f"_a_{k}"))
        cond = c if cond is None else cond & c
    joined = b.join(a, cond, "full_outer")
    in_b = F.col("_in_before").isNotNull()
    in_a = F.col("_in_after").isNotNull()
    old, new = F.col("old_value"), F.col("new_value")
    if tolerance is None:
        same = old.eqNullSafe(new)
    else:
        same = old.eqNullSafe(new) | (F.abs(new - old) <= F.lit(tolerance))
    status = (
        F.when(in_a & ~in_b, "added")
        .when(in_b & ~in_a, "removed")
        .when(same, "unchanged")
        .otherwise("changed")
    )
    if isinstance(before.schema[value].dataType, T.NumericType):
        delta = new - old
    else:
        delta = F.try_subtract(new.try_cast("double"), old.try_cast("double"))
    return joined.select(
        *[F.coalesce(F.col(f"_b_{k}"), F.col(f"_a_{k}")).alias(k) for k in keys],
        old,
        new,
        delta.alias("delta"),
        status.alias("status"),
    )
