"""Physical plans: pushdown, one scan per table, group limits and no Python evaluation."""

import pytest

from sparkprofile.operators.tables import histograms, top_values
from sparkprofile.sources.catalog import Dataset


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df):
    """The adaptive plan as executed (shared shuffles show up as reused exchanges)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_single_histogram_pushes_not_null_to_the_scan(spark, sf001):
    df = Dataset(spark, sf001).table("funding_round")
    plan = _plan(histograms(df, ["type"]))
    assert "PushedFilters: [IsNotNull(type)]" in plan
    assert "ReadSchema: struct<type:string>" in plan


def test_top_values_limit_each_group_before_the_shuffle(spark, sf001):
    df = Dataset(spark, sf001).table("insider_transaction")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(top_values(df, ["shares", "price_per_share"]))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan


LAZY_QUERIES = [
    "table_profiles.column_profile", "table_profiles.column_null_rates", "table_profiles.rare_values",
    "table_profiles.duplicate_rows", "table_profiles.key_uniqueness", "table_profiles.numeric_stats_by_group",
    "table_profiles.histogram_by_quarter", "table_profiles.pair_histogram_shares",
    "table_profiles.filing_lateness_profile", "table_profiles.monthly_row_volume", "table_profiles.stats_drift",
    "table_profiles.top_values_by_table", "table_profiles.amendment_report", "table_profiles.key_coverage",
    "table_profiles.value_length_profile", "table_profiles.monthly_null_rate_drift",
    "document_profiles.distinct_entity_names", "document_profiles.entity_name_top",
    "document_profiles.entity_name_case_variants", "document_profiles.empty_and_null_arrays",
    "document_profiles.annotation_type_shares", "document_profiles.annotator_throughput",
    "document_profiles.annotation_total_mismatch", "document_profiles.annotator_runtime_model",
    "estimates.approx_distinct_values", "estimates.approx_quantiles", "estimates.approx_heavy_hitters",
    "estimates.sampled_histogram", "estimates.log_bin_histogram", "console.histogram_drift",
]
