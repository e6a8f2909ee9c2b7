"""Flat-table operators on small hand-built rows, including odd rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprofile.operators.tables import (
    basic_stats,
    declared_numeric_type,
    histogram,
    histograms,
    numeric_stats,
    pair_histogram,
    row_counts,
    top_values,
)

ROUNDS = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("round_date_quarter", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)


@pytest.fixture(scope="module")
def rounds(spark):
    rows = [
        ("seed", "Q1", 10.0),
        ("seed", "Q1", 10.0),
        ("angel", None, 40.0),
        (None, "Q2", None),
    ]
    return spark.createDataFrame(rows, ROUNDS)


def test_row_counts_keep_list_order_and_drop_repeats(spark, rounds):
    empty = spark.createDataFrame([], ROUNDS)
    out = row_counts([("b", rounds), ("a", empty), ("b", rounds)]).collect()
    assert [(r.concept, r.row_count) for r in out] == [("b", 4), ("a", 0)]


def test_histogram_drops_nulls_and_sorts(spark, rounds):
    out = [tuple(r) for r in histogram(rounds, "type").collect()]
    assert out == [("seed", 2), ("angel", 1)]


def test_histogram_keeps_exact_spellings(spark):
    df = spark.createDataFrame([("MBA",), ("mba",), (" MBA",), ("",), ("",), (None,)], "degree string")
    out = dict(tuple(r) for r in histogram(df, "degree").collect())
    assert out == {"MBA": 1, "mba": 1, " MBA": 1, "": 2}


def test_histogram_of_dotted_column_name(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "`a.b` int")
    out = dict(tuple(r) for r in histogram(df, "a.b").collect())
    assert out == {"1": 2, "2": 1}


def test_histograms_share_one_pass(spark, rounds):
    out = {(r.property, r.value): r["count"] for r in histograms(rounds, ["type", "round_date_quarter"]).collect()}
    assert out == {("type", "seed"): 2, ("type", "angel"): 1, ("round_date_quarter", "Q1"): 2,
                   ("round_date_quarter", "Q2"): 1}


def test_pair_histogram_drops_pairs_with_a_null_side(spark, rounds):
    out = [tuple(r) for r in pair_histogram(rounds, "type", "round_date_quarter").collect()]
    assert out == [("seed", "Q1", 2)]


def test_numeric_stats_skip_nulls(spark, rounds):
    (r,) = numeric_stats(rounds, ["amount"]).collect()
    assert (r.n, r["min"], r["max"], r.mean, r.variance) == (3, 10.0, 40.0, 20.0, 200.0)


def test_numeric_stats_null_as_zero(spark, rounds):
    (r,) = numeric_stats(rounds, ["amount"], nulls="zero").collect()
    assert (r.n, r["min"], r["max"], r.mean, r.variance) == (4, 0.0, 40.0, 15.0, 225.0)


def test_numeric_stats_of_empty_table(spark):
    (r,) = numeric_stats(spark.createDataFrame([], ROUNDS), ["amount"]).collect()
    assert r.n == 0 and r["min"] is None and r.mean is None and r.variance is None


def test_top_values_are_largest_with_duplicates(spark, rounds):
    out = [(r.rank, r.value) for r in top_values(rounds, ["amount"]).orderBy("rank").collect()]
    assert out == [(1, 40.0), (2, 10.0), (3, 10.0)]
    zeros = [r.value for r in top_values(rounds, ["amount"], nulls="zero").orderBy("rank").collect()]
    assert zeros == [40.0, 10.0, 10.0, 0.0]


def test_top_values_limit_to_k(spark):
    df = spark.range(100).select(F.col("id").cast("double").alias("v"))
    out = [r.value for r in top_values(df, ["v"], k=10).orderBy("rank").collect()]
    assert out == [float(x) for x in range(99, 89, -1)]


def test_basic_stats_first_top_value_is_max(spark, rounds):
    (r,) = basic_stats(rounds, ["amount"]).collect()
    assert r.top_values == [40.0, 10.0, 10.0] and r.top_values[0] == r["max"]


def test_basic_stats_of_many_tasks_match_sparks_own(spark):
    """Values far from zero, so that a careless variance would lose its digits; one task has no rows."""
    df = spark.range(0, 20_000, 1, 7).selectExpr("1e9 + sin(id) * 10 as a", "if(id % 3 = 0, null, id) as b", "cast(null as double) as c").unionByName(
        spark.createDataFrame([], "a double, b long, c double")
    )
    want = {r.property: r for r in numeric_stats(df, ["a", "b", "c"]).collect()}
    for r in basic_stats(df, ["a", "b", "c"], k=3).collect():
        for name in ("n", "min", "max", "mean", "variance"):
            expected = want[r.property][name]
            assert r[name] == (expected if expected is None else pytest.approx(expected, rel=1e-9)), (r.property, name)
        assert r.top_values == [v[0] for v in df.selectExpr(r.property).dropna().orderBy(F.desc(r.property)).limit(3).collect()]
    twice = basic_stats(df, ["b", "b"]).collect()
    assert [(r.property, r.n) for r in twice] == [("b", want["b"].n)] * 2
    plan = basic_stats(spark.range(9).select("id"), ["id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Range (0, 9") == 1


def test_basic_stats_with_nan_infinity_and_no_rows(spark):
    df = spark.createDataFrame([(float("nan"), 1.0), (2.0, float("inf")), (1.0, 3.0)], "a double, b double")
    got = {r.property: r for r in basic_stats(df, ["a", "b"]).collect()}
    assert got["a"]["min"] == 1.0 and str(got["a"]["max"]) == "nan" and str(got["a"].top_values) == "[nan, 2.0, 1.0]"
    assert (got["b"]["min"], got["b"]["max"], got["b"]["mean"]) == (1.0, float("inf"), float("inf"))
    assert [tuple(r) for r in basic_stats(df.limit(0), ["a"]).collect()] == [("a", 0, None, None, None, None, [])]


def test_declared_types_are_case_insensitive_and_checked():
    assert declared_numeric_type("long") == "bigint"
    assert declared_numeric_type("DOUBLE") == "double"
    with pytest.raises(ValueError):
        declared_numeric_type("Integer")


def test_long_declared_type_casts_before_statistics(spark):
    df = spark.createDataFrame([("7",), ("9",)], "shares string")
    (r,) = numeric_stats(df, ["shares"], ["Long"]).collect()
    assert (r.n, r["min"], r["max"]) == (2, 7.0, 9.0)


def test_histogram_sums_to_non_null_count(spark, sf001):
    df = spark.read.parquet(f"{sf001}/funding_round.parquet")
    total = sum(r["count"] for r in histogram(df, "type").collect())
    assert total == df.where(F.col("type").isNotNull()).count()


def test_malformed_numbers_count_as_missing(spark):
    # Made-up raw text values: one number, one not.
    df = spark.createDataFrame([("12",), ("n/a",), (None,)], "shares string")
    (r,) = numeric_stats(df, ["shares"], ["Long"]).collect()
    assert (r.n, r["min"], r["max"]) == (1, 12.0, 12.0)
