"""Keyed operators with one key holding a third of the rows: exact results, and
partial aggregation before every shuffle."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sparkprofile.operators import quality, versions
from sparkprofile.operators.estimates import heavy_hitters
from sparkprofile.operators.graph import connected_components, row_star_edges
from sparkprofile.operators.tables import histograms, top_values

N = 30000


@pytest.fixture(scope="module")
def skewed(spark):
    # Key 7 holds a third of the rows; the rest are spread over 5000 keys.
    return spark.range(N).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 5000 + 100).alias("k"),
        (F.col("id") % 97).cast("double").alias("v"),
        (F.lit(datetime(2015, 1, 1)) + F.make_interval(secs=F.col("id"))).alias("t"),
    )


def _exchanges_follow_partial_aggregation(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = [line.strip() for line in plan.splitlines()]
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = " ".join(lines[i + 1:i + 4])
            assert "partial_" in below or "HashAggregate" in below or "SortAggregate" in below, below


def test_histogram_of_hot_key(spark, skewed):
    h = histograms(skewed.select(F.col("k").cast("string").alias("k")), ["k"])
    counts = {r.value: r["count"] for r in h.collect()}
    assert counts["7"] == N // 3 and sum(counts.values()) == N
    _exchanges_follow_partial_aggregation(h)


def test_key_uniqueness_with_hot_key(spark, skewed):
    (r,) = quality.key_uniqueness(skewed, "t").collect()
    assert r.distinct_keys == 5001 and r.conflicting_keys == 5001 and r.null_keys == 0


def test_latest_versions_with_hot_key(spark, skewed):
    latest = versions.latest_versions(skewed, "k", "t")
    hot = latest.where(F.col("k") == 7).collect()
    assert len(hot) == 1 and hot[0].t == datetime(2015, 1, 1) + timedelta(seconds=N - 3)
    assert latest.count() == 5001


def test_heavy_hitter_and_top_values_with_hot_key(spark, skewed):
    hh = {r.value: r.est_count for r in heavy_hitters(skewed, {"k": "k"}).collect()}
    assert hh == {7: N // 3}
    tops = [r.value for r in top_values(skewed, ["v"]).orderBy("rank").collect()]
    assert tops == [96.0] * 10


def test_components_with_a_giant_component(spark):
    # One group of 3000 names and many pairs: the large group becomes one star.
    giant = [[f"g{i:05d}" for i in range(j, j + 50)] for j in range(0, 3000, 49)]
    pairs = [[f"p{i}", f"q{i}"] for i in range(500)]
    df = spark.createDataFrame([(g,) for g in giant + pairs], "names array<string>")
    nodes = df.select(F.explode("names").alias("node"))
    labels = connected_components(nodes, row_star_edges(df, F.col("names")))
    sizes = {r.component: r["count"] for r in labels.groupBy("component").count().collect()}
    assert sizes["g00000"] == len({n for g in giant for n in g})
    assert len(sizes) == 501


def test_shares_split_a_dominant_key(spark):
    from sparkprofile.operators.quality import value_shares

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = spark.range(60000, numPartitions=8).selectExpr(
            "IF(id < 50000, 'hot', concat('k', id % 50)) AS key", "uuid() AS value", "1L AS count"
        )
        shares = value_shares(rows, ["key"])
        hot = shares.where("key = 'hot'")
        assert shares.count() == 60000 and hot.where("abs(share - 1 / 50000) < 1e-12").count() == 50000
        shares.collect()
        assert "skew=true" in shares._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
