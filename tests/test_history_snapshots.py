"""Filings of the run history: replaced runs, unfinished filings, and values followed through runs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from sparkprofile.operators.versions import CurrentTable
from sparkprofile.plans import history as hist
from sparkprofile.plans.timeline import VALUE_TIMELINE_SQL, extend_timeline, history_value_timeline


def _run(spark, day, counts, subtype="t_p"):
    ts = datetime(2020, 1, day)
    rows = [("Histogram", subtype, ts, "t", "p", "count", k, None, float(n), str(n)) for k, n in counts.items()]
    marker = ("Histogram", subtype, ts, None, None, hist.MARKER, None, None, None, None)
    return spark.createDataFrame([*rows, marker], hist.METRICS_SCHEMA)


def _counts(df):
    return {r.key_1: int(r.value) for r in df.collect() if r.metric == "count"}


def test_opened_results_outlive_the_run_and_broken_filings_stay_hidden(spark, workdir):
    hist.write_history(_run(spark, 1, {"a": 1}), workdir)
    first = hist.read_history(spark, workdir)
    hist.write_history(_run(spark, 1, {"a": 2, "b": 1}), workdir)
    second = hist.read_history(spark, workdir)
    hist.write_filing(_run(spark, 1, {"z": 9}), workdir)  # breaks off before it is committed
    third = hist.read_history(spark, workdir)
    assert [_counts(x) for x in (first, second, third)] == [{"a": 1}, {"a": 2, "b": 1}, {"a": 2, "b": 1}]
    both = first.select(F.lit(1).alias("n"), "metric", "key_1", "value").unionByName(second.select(F.lit(2).alias("n"), "metric", "key_1", "value"))
    assert {(r.n, r.key_1, r.value) for r in both.where("metric = 'count'").collect()} == {(1, "a", 1), (2, "a", 2), (2, "b", 1)}
    assert third.where(F.col("metric") == hist.MARKER).count() == 1


def test_timeline_only_reads_new_runs_and_notices_replaced_ones(spark, workdir, monkeypatch):
    summary, read = CurrentTable(spark, f"{workdir}/timeline"), []
    plain = hist.read_history
    monkeypatch.setattr(hist, "read_history", lambda s, root, runs=None: read.append(runs.count()) or plain(s, root, runs))
    rows = lambda: {(r.subtype, r.value): (r.first_run.day, r.last_run.day, r.runs, r.runs_filed, r.peak_count, r.total)
                    for r in extend_timeline(spark, f"{workdir}/history", summary).collect()}
    assert rows() == {}
    for day, counts in ((2, {"a": 5}), (1, {"a": 1, "b": 2}), (3, {})):
        hist.write_history(_run(spark, day, counts), f"{workdir}/history")
    hist.write_history(_run(spark, 1, {"a": 7}, "other_p"), f"{workdir}/history")
    wanted = {("t_p", "a"): (1, 2, 2, 3, 5, 6), ("t_p", "b"): (1, 1, 1, 3, 2, 2), ("other_p", "a"): (1, 1, 1, 1, 7, 7)}
    assert rows() == wanted and rows() == wanted
    hist.write_history(_run(spark, 4, {"b": 1}), f"{workdir}/history")
    assert rows()["t_p", "b"] == (1, 4, 2, 4, 2, 3)
    hist.write_history(_run(spark, 2, {"b": 1}), f"{workdir}/history")
    assert rows()["t_p", "a"] == (1, 1, 1, 4, 1, 1)
    assert read == [0, 4, 0, 1, 4]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_timeline_matches_sql(spark, data_dir, folder):
    assert_same_rows(history_value_timeline(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", VALUE_TIMELINE_SQL)
