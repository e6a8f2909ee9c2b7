"""Suites, the run history and its three views."""

import pytest
from pyspark.sql import functions as F
from sparkprofile.plans import history as hist
from sparkprofile.sources.catalog import Dataset
RUN = "2024-01-01T00:00:00Z"


def _metrics(spark, rows):
    return spark.createDataFrame(rows, hist.METRICS_SCHEMA)


def _run(spark, run_ts, values):
    from datetime import datetime, timezone

    ts = datetime.fromisoformat(run_ts.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
    rows = [("Histogram", "t_p", ts, "t", "p", "count", k, None, float(v), str(v)) for k, v in values.items()]
    m = _metrics(spark, rows) if rows else spark.createDataFrame([], hist.METRICS_SCHEMA)
    seed = spark.range(1).select(F.lit("Histogram").alias("query"), F.lit("t_p").alias("subtype"),
                                 hist.ts_literal(run_ts).alias("run_ts"))
    return m.unionByName(hist.marker_rows(seed))


def test_history_replace_lookup_latest_and_compare(spark, workdir):
    root = f"{workdir}/history"
    hist.write_history(_run(spark, "2020-01-01T00:00:00Z", {"a": 1, "b": 2}), root)
    hist.write_history(_run(spark, "2021-01-01T00:00:00Z", {"a": 1, "c": 3}), root)
    # Rewriting a run replaces it and leaves the other runs alone.
    hist.write_history(_run(spark, "2021-01-01T00:00:00Z", {"a": 5, "c": 3}), root)
    got = {r.key_1: r.value for r in hist.read_run(spark, root, "Histogram", "t_p", "2021-01-01T00:00:00Z").collect()}
    assert got == {"a": 5.0, "c": 3.0}
    assert hist.read_run(spark, root, "Histogram", "t_p", "2019-01-01T00:00:00Z").count() == 0
    latest = {r.key_1 for r in hist.latest_runs(hist.read_history(spark, root)).collect()}
    assert latest == {"a", "c"}
    before = hist.read_run(spark, root, "Histogram", "t_p", "2020-01-01T00:00:00Z")
    after = hist.read_run(spark, root, "Histogram", "t_p", "2021-01-01T00:00:00Z")
    status = {r.key_1: r.status for r in hist.compare_runs(before, after, ["key_1"]).collect()}
    assert status == {"a": "changed", "b": "removed", "c": "added"}
    same = {r.status for r in hist.compare_runs(after, after, ["key_1"]).collect()}
    assert same == {"unchanged"}
    # An empty newest run is still the newest: it hides the older values.
    hist.write_history(_run(spark, "2022-01-01T00:00:00Z", {}), root)
    assert hist.latest_runs(hist.read_history(spark, root)).count() == 0


def test_run_lookup_prunes_partitions(spark, workdir):
    root = f"{workdir}/history"
    hist.write_history(_run(spark, "2020-01-01T00:00:00Z", {"a": 1}), root)
    plan = hist.read_run(spark, root, "Histogram", "t_p", "2020-01-01T00:00:00Z")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "run_date" in plan


def test_partition_text_is_kept(spark, workdir):
    root = f"{workdir}/history"
    rows = [("Histogram", "007", None, None, None, "count", "x", None, 1.0, "1")]
    m = _metrics(spark, rows).withColumn("run_ts", hist.ts_literal(RUN))
    hist.write_history(m, root)
    (r,) = hist.read_history(spark, root).collect()
    assert r.subtype == "007" and str(r.run_date) == "2024-01-01" and r.run_time == "00-00-00"


def test_backfill_twice_leaves_the_same_history(spark, sf0001, workdir):
    from sparkprofile.plans.console import history_backfill

    first = sorted(tuple(r) for r in history_backfill(spark, sf0001, out=workdir).collect())
    second = sorted(tuple(r) for r in history_backfill(spark, sf0001, out=workdir).collect())
    assert first == second and len(first) > 0
    total = sum(r[-1] for r in first)
    df = Dataset(spark, sf0001).table("funding_round")
    assert total == df.where(F.col("announced_on").isNotNull() & F.col("type").isNotNull()).count()


def test_metric_anomalies_flag_only_outlying_runs(spark):
    from datetime import datetime

    from sparkprofile.plans.console import metric_anomalies

    # Made-up monthly counts of one value: stable around 10, then a spike.
    counts = [10, 11, 9, 10, 10, 11, 9, 10, 100, 10]
    rows = []
    for month, value in enumerate(counts, start=1):
        ts = datetime(2020, month, 1)
        rows.append(("Histogram", "t_p", ts, "t", "p", "count", "a", None, float(value), str(value)))
        rows.append(("Histogram", "t_p", ts, None, None, "run", None, None, None, None))
    history = spark.createDataFrame(rows, hist.METRICS_SCHEMA)
    out = [(r.run_ts.month, r.direction, r.baseline_runs) for r in metric_anomalies(history, min_runs=6).collect()]
    assert out == [(9, "above", 8)]
    # With fewer earlier runs than required nothing is flagged.
    assert metric_anomalies(history, min_runs=9).count() == 0
