"""Approximate, iterative and Python-normalised queries on the real tables, checked
against brute-force computations over the same Parquet files."""

import os
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from oracle import duckdb_rows
from sparkprofile.plans import estimates, table_profiles


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path


def _values(root, sql):
    return [r[0] for r in duckdb_rows(root, sql)]


def test_approx_distinct_values_within_five_percent(spark, root):
    got = {r.subtype: r.approx_distinct for r in estimates.approx_distinct_values(spark, root).collect()}
    exact = dict(duckdb_rows(root, """
        SELECT 'insider_transaction_accession_no', count(DISTINCT accession_no) FROM insider_transaction
        UNION ALL SELECT 'insider_transaction_insider_id', count(DISTINCT insider_id) FROM insider_transaction
        UNION ALL SELECT 'insider_transaction_footnote', count(DISTINCT footnote) FROM insider_transaction
        UNION ALL SELECT 'market_sentiment_snippet', count(DISTINCT snippet) FROM market_sentiment
        UNION ALL SELECT 'institutional_investment_investor_id', count(DISTINCT investor_id) FROM institutional_investment
    """))
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_approx_quantiles_rank_bounds(spark, root):
    sources = {
        "insider_transaction_shares": "SELECT shares FROM insider_transaction WHERE shares IS NOT NULL",
        "insider_transaction_price_per_share":
            "SELECT price_per_share FROM insider_transaction WHERE price_per_share IS NOT NULL",
        "funding_round_amount": "SELECT amount FROM funding_round WHERE amount IS NOT NULL",
        "annotated_doc_runningTimeMS": "SELECT instrumentationInfo.runningTimeMS FROM annotated_doc "
                                       "WHERE instrumentationInfo.runningTimeMS IS NOT NULL",
    }
    data = {k: np.sort(np.array(_values(root, q), dtype=float)) for k, q in sources.items()}
    for r in estimates.approx_quantiles(spark, root).collect():
        arr = data[r.subtype]
        n = len(arr)
        if n == 0:
            assert r.value is None
            continue
        assert r.value in set(arr.tolist())
        assert np.searchsorted(arr, r.value, "left") <= (r.p + 0.01) * n
        assert np.searchsorted(arr, r.value, "right") >= (r.p - 0.01) * n


def test_heavy_hitters_bounds(spark, root):
    got = defaultdict(dict)
    for r in estimates.approx_heavy_hitters(spark, root).collect():
        got[r.subtype][r.value] = r.est_count
    sources = {
        "insider_transaction_company_id": "SELECT company_id FROM insider_transaction WHERE company_id IS NOT NULL",
        "insider_transaction_insider_id": "SELECT insider_id FROM insider_transaction WHERE insider_id IS NOT NULL",
        "market_sentiment_company_id": "SELECT company_id FROM market_sentiment WHERE company_id IS NOT NULL",
    }
    for label, q in sources.items():
        counts = Counter(_values(root, q))
        n = sum(counts.values())
        for value, c in counts.items():
            if c >= 0.01 * n:
                assert value in got[label]
            if c < 0.005 * n:
                assert value not in got[label]
        for value, est in got[label].items():
            assert abs(est - counts[value]) <= 0.001 * n


def test_sample_does_not_depend_on_how_files_are_split(spark, root):
    setting = "spark.sql.files.maxPartitionBytes"
    whole = spark.conf.get(setting)
    found = []
    try:
        for size in (whole, "64k"):
            spark.conf.set(setting, size)
            found.append(sorted(tuple(r) for r in estimates.sampled_histogram(spark, root).collect()))
    finally:
        spark.conf.set(setting, whole)
    assert found[0] and found[0] == found[1]


def test_sampled_histogram_scales_its_sample(spark, root):
    a = sorted(tuple(r) for r in estimates.sampled_histogram(spark, root).collect())
    b = sorted(tuple(r) for r in estimates.sampled_histogram(spark, root).collect())
    assert a == b
    exact = Counter(_values(root, "SELECT transaction_code FROM insider_transaction WHERE transaction_code IS NOT NULL"))
    for value, sampled, est in a:
        assert est == round(sampled / 0.05) and sampled <= exact[value]
        if exact[value] >= 20000:
            assert abs(est - exact[value]) <= 0.1 * exact[value]


def _clip(values, k=3.0):
    kept = np.array(values, dtype=float)
    total, passes = len(kept), 0
    while True:
        m, s = kept.mean(), kept.std()
        inside = np.abs(kept - m) <= k * s
        if inside.all():
            return passes, len(kept), total - len(kept)
        kept, passes = kept[inside], passes + 1


def test_sigma_clipping_matches_brute_force(spark, root):
    out = {(r.concept, r.property): r for r in estimates.sigma_clipped_outliers(spark, root).collect()}
    for (table, prop), r in out.items():
        vals = _values(root, f"SELECT {prop} FROM {table} WHERE {prop} IS NOT NULL")
        passes, kept, removed = _clip(vals)
        assert (r.passes, r.kept_n, r.removed_n) == (passes, kept, removed)


def _nfkc(v):
    return " ".join(unicodedata.normalize("NFKC", v).lower().split())


def test_spelling_variants_match_python_normalisation(spark, root):
    got = {(r.subtype, r.normal_form): (r.spellings, r.rows)
           for r in table_profiles.value_spelling_variants(spark, root).collect()}
    want = {}
    for table, prop in table_profiles.SPELLING_PROPERTIES:
        groups = defaultdict(Counter)
        for value, count in duckdb_rows(root, f"SELECT {prop}, count(*) FROM {table} WHERE {prop} IS NOT NULL GROUP BY 1"):
            groups[_nfkc(value)][value] += count
        for form, spellings in groups.items():
            if len(spellings) > 1:
                want[(f"{table}_{prop}", form)] = (sorted(spellings), sum(spellings.values()))
    assert got == want
