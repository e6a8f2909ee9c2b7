"""Results that come from stored counts and sketches: only changed files are read, longer periods need no table."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import duckdb_rows
from sparkprofile.plans import history as hist
from sparkprofile.plans.periods import PROFILED, monthly_distinct_profiles, period_profiles_from_months, periods_from_months
from sparkprofile.sources.catalog import Dataset

RUN = "2024-01-01T00:00:00Z"


def _write(spark, path, rows):
    """One Parquet file of made-up rows; a column is named like one of the library's own."""
    spark.createDataFrame(rows, "part string, b string, n double").toPandas().to_parquet(path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_are_near_the_exact_numbers(spark, data_dir, folder):
    got = {(r.subtype, r.period, r.period_start): r for r in period_profiles_from_months(spark, f"{data_dir}/{folder}").collect()}
    wanted = {}
    for table, time_col, properties in PROFILED:
        for prop in properties:
            for period in ("month", "quarter", "year", "all"):
                start = f"date_trunc('{period}', {time_col} AT TIME ZONE 'UTC')" if period != "all" else f"(SELECT date_trunc('month', min({time_col}) AT TIME ZONE 'UTC') FROM {table})"
                sql = f"SELECT {start}, count({prop}), count(DISTINCT {prop}) FROM {table} WHERE {time_col} IS NOT NULL GROUP BY 1"
                wanted |= {(f"{table}_{prop}", period, ts): (n, d) for ts, n, d in duckdb_rows(f"{data_dir}/{folder}", sql)}
    assert got.keys() == wanted.keys()
    assert all(got[k].non_null == n and abs(got[k].approx_distinct - d) <= 0.05 * d for k, (n, d) in wanted.items())


def test_filing_months_again_changes_nothing(spark, sf0001, workdir):
    monthly = monthly_distinct_profiles(Dataset(spark, sf0001).table("market_sentiment"), "market_sentiment", "published_at", ["snippet"])
    results = []
    for part in (monthly, monthly.where(F.month("run_ts") > 6), monthly.where(F.month("run_ts") <= 6)):
        hist.write_history(part, workdir)
        results.append(sorted(map(tuple, periods_from_months(hist.read_history(spark, workdir)).collect())))
    assert results[0] == results[1] == results[2]
