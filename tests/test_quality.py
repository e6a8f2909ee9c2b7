"""Quality profiles and versioned tables on hand-built rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sparkprofile.operators import quality, versions

ROWS = [
    (1, "a", [1, 2]),
    (1, "a", [1, 2]),
    (1, "b", None),
    (2, None, [3]),
    (None, "c", []),
    (None, "c", []),
]
SCHEMA = "k bigint, s string, arr array<int>"


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_duplicate_rows_compare_whole_rows(df):
    (r,) = quality.duplicate_rows(df, "t").collect()
    assert (r.rows, r.distinct_rows, r.repeated_rows, r.most_copies) == (6, 4, 2, 2)


def test_key_uniqueness_separates_copies_from_conflicts(df):
    (r,) = quality.key_uniqueness(df, "t").collect()
    assert (r.key_column, r.null_keys, r.distinct_keys, r.repeated_keys, r.conflicting_keys) == ("k", 2, 2, 1, 1)


def test_null_rates_count_only_null_values(df):
    out = {r.column_name: (r.null_count, r.null_fraction) for r in quality.column_null_rates(df, "t").collect()}
    assert out["arr"] == (1, 1 / 6) and out["s"] == (1, 1 / 6) and out["k"] == (2, 2 / 6)


def test_column_profile(df):
    out = {r.column_name: r for r in quality.column_profile(df, "t").collect()}
    assert (out["k"].non_null, out["k"].distinct_values, out["k"].min_value, out["k"].max_value) == (4, 2, 1.0, 2.0)
    assert out["s"].distinct_values == 3 and out["s"].min_value is None
    assert out["arr"].distinct_values is None


def test_spelling_variants_use_nfkc(spark):
    # Full-width letters and a no-break space normalise to the plain spelling.
    h = spark.createDataFrame(
        [("t", "Seed", 3), ("t", "ＳＥＥＤ", 1), ("t", "seed ", 2), ("t", "M.B.A.", 1), ("t", "MBA", 1)],
        "subtype string, value string, count bigint",
    )
    out = [(r.normal_form, r.spellings, r.rows) for r in quality.spelling_variants(h).collect()]
    assert out == [("seed", ["Seed", "seed ", "ＳＥＥＤ"], 6)]


def test_rare_values(spark):
    h = spark.createDataFrame([("t", "common", 999), ("t", "rare", 4), ("t", "edge", 5)],
                              "subtype string, value string, count bigint")
    total = 1008
    out = {r.value: r.share for r in quality.rare_values(h).collect()}
    assert out == {"rare": 4 / total, "edge": 5 / total}


def test_numeric_stats_by_group_keeps_null_group(spark):
    d = spark.createDataFrame([("x", 1.0), ("x", None), (None, 3.0)], "g string, v double")
    out = {r.group_value: (r.rows, r.n, r.mean) for r in quality.numeric_stats_by_group(d, "v", "g").collect()}
    assert out == {"x": (2, 1, 1.0), None: (1, 1, 3.0)}


VERSION_SCHEMA = "id bigint, amount double, updated_at timestamp"
V = [
    (1, 10.0, datetime(2014, 1, 1)),
    (1, 10.0, datetime(2014, 1, 1)),
    (1, None, datetime(2015, 6, 1)),
    (2, 5.0, datetime(2016, 1, 1)),
    (3, 7.0, datetime(2014, 3, 1)),
    (3, 8.0, datetime(2016, 3, 1)),
]


def test_upsert_batches_equal_one_pass_and_are_idempotent(spark, workdir):
    rows = spark.createDataFrame(V, VERSION_SCHEMA)
    one = versions.CurrentTable(spark, f"{workdir}/one")
    versions.upsert_latest(one, rows, "id", "updated_at")
    two = versions.CurrentTable(spark, f"{workdir}/two")
    early = F.col("updated_at") < F.lit("2015-01-01").cast("timestamp")
    versions.upsert_latest(two, rows.where(early), "id", "updated_at")
    versions.upsert_latest(two, rows.where(~early), "id", "updated_at")
    versions.upsert_latest(two, rows.where(~early), "id", "updated_at")
    a = sorted(tuple(r) for r in one.read().collect())
    b = sorted(tuple(r) for r in two.read().collect())
    assert a == b == [(1, None, datetime(2015, 6, 1)), (2, 5.0, datetime(2016, 1, 1)), (3, 8.0, datetime(2016, 3, 1))]


def test_amendments_report_first_and_last_amount(spark):
    rows = spark.createDataFrame(V, VERSION_SCHEMA)
    out = {r.id: (r.versions, r.first_amount, r.last_amount) for r in
           versions.amendments(rows, "id", "updated_at", "amount").collect()}
    assert out == {1: (2, 10.0, None), 3: (2, 7.0, 8.0)}


def test_column_profile_of_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    out = {r.column_name: (r.rows, r.non_null, r.distinct_values, r.min_value) for r in
           quality.column_profile(empty, "t").collect()}
    assert out == {"k": (0, 0, 0, None), "s": (0, 0, 0, None), "arr": (0, 0, None, None)}


def test_column_profile_treats_signed_zero_as_one_value(spark):
    d = spark.createDataFrame([(0.0,), (-0.0,), (1.5,), (None,)], "v double")
    (r,) = quality.column_profile(d, "t").collect()
    assert (r.rows, r.non_null, r.distinct_values, r.max_value) == (4, 3, 2, 1.5)


def test_interrupted_version_is_never_current(spark, workdir):
    import os

    rows = spark.createDataFrame(V, VERSION_SCHEMA)
    table = versions.CurrentTable(spark, f"{workdir}/cur")
    versions.upsert_latest(table, rows, "id", "updated_at")
    # A version folder without a success marker, as a failed write would leave it.
    os.makedirs(f"{workdir}/cur/version=000002")
    assert table.read().count() == 3
    versions.upsert_latest(table, rows, "id", "updated_at")
    assert sorted(os.listdir(f"{workdir}/cur")) == ["version=000001", "version=000002", "version=000003"]
    assert table.read().count() == 3


def test_power_of_ten_bins_have_exact_edges(spark):
    from sparkprofile.operators.temporal import power_of_ten_bins

    vals = [0.5, 1.0, 9.999, 10.0, 999.0, 1000.0, 0.0, -3.0, None]
    d = spark.createDataFrame([(v,) for v in vals], "v double")
    out = {r.bin: (r.lower, r["values"]) for r in power_of_ten_bins(d).collect()}
    assert out == {"(0,1)": (None, 1), "1e0": (1.0, 2), "1e1": (10.0, 1), "1e2": (100.0, 1),
                   "1e3": (1000.0, 1), "zero": (None, 1), "negative": (None, 1)}


def test_monthly_null_rates_and_change(spark):
    from sparkprofile.operators.temporal import monthly_null_rates

    d = spark.createDataFrame(
        [(datetime(2015, 1, 3), "a"), (datetime(2015, 1, 9), None), (datetime(2015, 2, 1), None), (None, "b")],
        "t timestamp, s string",
    )
    out = {(r.month, r.column_name): (r.rows, r.null_count, r.change) for r in monthly_null_rates(d, "t", ["s"]).collect()}
    assert out[("2015-01", "s")][:2] == (2, 1) and out[("2015-02", "s")] == (1, 1, 0.5)
    assert out[(None, "s")][:2] == (1, 0)
