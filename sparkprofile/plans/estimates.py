"""Approximate and robust estimates over the concept tables and collections.

Each function takes a SparkSession and a dataset root and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprofile.functions.columns import col
from sparkprofile.functions.frames import small_frame
from sparkprofile.operators import estimates
from sparkprofile.sources.catalog import FILE_ENDINGS, Dataset

# Fraction and seed of the sampled histogram.
SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 20240630


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _column(ds: Dataset, table: str, path: str):
    """A (possibly nested, dot-separated) column of a table, checked to exist."""
    top = path.split(".")[0]
    ds.check(table, top)
    if "." in path:
        first, *rest = path.split(".")
        c = col(first)
        for part in rest:
            c = c.getField(part)
        return c
    return col(path)


def _per_table(ds: Dataset, properties: Sequence[tuple[str, str]]):
    grouped: dict[str, dict[str, object]] = {}
    for table, path in properties:
        label = f"{table}_{path.split('.')[-1]}"
        grouped.setdefault(table, {})[label] = _column(ds, table, path)
    return grouped


def approx_distinct_values(
    spark: SparkSession,
    root: str,
    properties: Sequence[tuple[str, str]] = (
        ("insider_transaction", "accession_no"),
        ("insider_transaction", "insider_id"),
        ("insider_transaction", "footnote"),
        ("market_sentiment", "snippet"),
        ("institutional_investment", "investor_id"),
    ),
) -> DataFrame:
    """HyperLogLog++ distinct-value estimates, one pass per table."""
    ds = Dataset(spark, root)
    return _union(
        [estimates.approx_distinct(ds.table(t), cols) for t, cols in _per_table(ds, properties).items()]
    )


QUANTILE_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_quantiles(
    spark: SparkSession,
    root: str,
    properties: Sequence[tuple[str, str]] = (
        ("insider_transaction", "shares"),
        ("insider_transaction", "price_per_share"),
        ("funding_round", "amount"),
        ("annotated_doc", "instrumentationInfo.runningTimeMS"),
    ),
    probabilities: Sequence[float] = QUANTILE_PROBABILITIES,
) -> DataFrame:
    """Sketch percentiles with bounded rank error, one pass per table."""
    ds = Dataset(spark, root)
    return _union(
        [
            estimates.approx_quantiles(ds.table(t), cols, probabilities)
            for t, cols in _per_table(ds, properties).items()
        ]
    )


def approx_heavy_hitters(
    spark: SparkSession,
    root: str,
    properties: Sequence[tuple[str, str]] = (
        ("insider_transaction", "company_id"),
        ("insider_transaction", "insider_id"),
        ("market_sentiment", "company_id"),
    ),
    support: float = 0.01,
) -> DataFrame:
    """Values holding about ``support`` of a property's non-null rows or more, one pass per table."""
    ds = Dataset(spark, root)
    grouped: dict[str, dict[str, str]] = {}
    for table, prop in properties:
        ds.check(table, prop)
        grouped.setdefault(table, {})[f"{table}_{prop}"] = f"CAST(`{prop}` AS BIGINT)"
    return _union([estimates.heavy_hitters(ds.table(t), columns, support) for t, columns in grouped.items()])


def sampled_histogram(
    spark: SparkSession,
    root: str,
    table: str = "insider_transaction",
    prop: str = "transaction_code",
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Histogram estimated from a seeded Bernoulli sample of rows.

    Rows of a Parquet table are drawn by file name and place in the file, so the
    same seed gives the same sample however Spark splits the files.
    """
    ds = Dataset(spark, root)
    c = _column(ds, table, prop)
    row_id = None
    if ds.path(table).endswith(FILE_ENDINGS["parquet"]):
        row_id = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return estimates.sampled_histogram(ds.table(table), c.cast("string"), fraction, seed, row_id)


CLIP_SCHEMA = T.StructType(
    [
        T.StructField("concept", T.StringType()),
        T.StructField("property", T.StringType()),
        T.StructField("passes", T.IntegerType()),
        T.StructField("kept_n", T.LongType()),
        T.StructField("kept_mean", T.DoubleType()),
        T.StructField("kept_std", T.DoubleType()),
        T.StructField("removed_n", T.LongType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
    ]
)


def sigma_clipped_outliers(
    spark: SparkSession,
    root: str,
    properties: Sequence[tuple[str, str]] = (
        ("funding_round", "amount"),
        ("acquisition", "acquisition_price"),
        ("institutional_investment", "amount"),
    ),
    k: float = 3.0,
) -> DataFrame:
    """Repeated three-sigma clipping per property: clipped statistics and thresholds.

    The result has one row per property; it is built from the few numbers each
    clipping loop returns.
    """
    ds = Dataset(spark, root)
    labelled = []
    for i, (table, prop) in enumerate(properties):
        c = _column(ds, table, prop)
        labelled.append(ds.table(table).select(F.lit(str(i)).alias("label"), c.cast("double").alias("v")))
    values = _union(labelled)
    result = estimates.sigma_clip_many(values, k)
    rows = []
    for i, (table, prop) in enumerate(properties):
        r = result.get(str(i)) or dict(passes=0, kept_n=0, kept_mean=None, kept_std=None,
                                       removed_n=0, low=None, high=None)
        rows.append(
            (table, prop, r["passes"], r["kept_n"], r["kept_mean"], r["kept_std"],
             r["removed_n"], r["low"], r["high"])
        )
    return small_frame(spark, rows, CLIP_SCHEMA)


def numeric_bin_histogram(
    spark: SparkSession,
    root: str,
    properties: Sequence[tuple[str, str]] = (
        ("funding_round", "amount"),
        ("acquisition", "acquisition_price"),
        ("institutional_investment", "amount"),
        ("annotated_doc", "instrumentationInfo.runningTimeMS"),
    ),
    bins: int = 10,
) -> DataFrame:
    """Equal-width histogram of each numeric property (occupied bins only)."""
    ds = Dataset(spark, root)
    parts = []
    for table, path in properties:
        c = _column(ds, table, path)
        h = estimates.equal_width_histogram(ds.table(table).select(c.cast("double").alias("v")), bins)
        parts.append(h.select(F.lit(f"{table}_{path.split('.')[-1]}").alias("subtype"), "*"))
    return _union(parts)


def _bin_sql(table: str, expr: str, label: str, bins: int = 10) -> str:
    return (
        f"SELECT '{label}' AS subtype, bin, lo + bin * ((hi - lo) / {bins}) AS lower, "
        f"lo + (bin + 1) * ((hi - lo) / {bins}) AS upper, count(*) AS count FROM ("
        f"SELECT CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((x - lo) / (hi - lo) * {bins}) AS INTEGER), {bins - 1}) END AS bin, lo, hi "
        f"FROM (SELECT CAST({expr} AS DOUBLE) AS x FROM {table} WHERE {expr} IS NOT NULL), "
        f"(SELECT min(CAST({expr} AS DOUBLE)) AS lo, max(CAST({expr} AS DOUBLE)) AS hi FROM {table})"
        f") GROUP BY bin, lo, hi"
    )


EQUAL_WIDTH_BINS_SQL = "\nUNION ALL ".join(
    [
        _bin_sql("funding_round", "amount", "funding_round_amount"),
        _bin_sql("acquisition", "acquisition_price", "acquisition_acquisition_price"),
        _bin_sql("institutional_investment", "amount", "institutional_investment_amount"),
        _bin_sql("annotated_doc", "instrumentationInfo.runningTimeMS", "annotated_doc_runningTimeMS"),
    ]
)


def log_bin_histogram(
    spark: SparkSession,
    root: str,
    properties: Sequence[tuple[str, str]] = (
        ("funding_round", "amount"),
        ("acquisition", "acquisition_price"),
        ("institutional_investment", "amount"),
        ("insider_transaction", "shares"),
        ("insider_transaction", "price_per_share"),
    ),
) -> DataFrame:
    """Counts and sums of skewed amounts over powers-of-ten bins (with zero and negative bins)."""
    from sparkprofile.operators.temporal import power_of_ten_bins

    ds = Dataset(spark, root)
    parts = []
    for table, path in properties:
        c = _column(ds, table, path)
        bins = power_of_ten_bins(ds.table(table).select(c.cast("double").alias("v")))
        parts.append(bins.select(F.lit(f"{table}_{path}").alias("subtype"), "*"))
    return _union(parts)


def _log_bins_sql(table: str, column: str) -> str:
    return (
        f"SELECT '{table}_{column}' AS subtype, bin, lower, count(*) AS values, sum(x) AS total FROM ("
        f"SELECT x, CASE WHEN x < 0 THEN 'negative' WHEN x = 0 THEN 'zero' WHEN x < 1 THEN '(0,1)' "
        f"ELSE '1e' || CAST(length(CAST(CAST(floor(x) AS DECIMAL(38,0)) AS VARCHAR)) - 1 AS VARCHAR) END AS bin, "
        f"CASE WHEN x >= 1 THEN pow(10.0, length(CAST(CAST(floor(x) AS DECIMAL(38,0)) AS VARCHAR)) - 1) END AS lower "
        f"FROM (SELECT CAST({column} AS DOUBLE) AS x FROM {table} WHERE {column} IS NOT NULL)) GROUP BY bin, lower"
    )


LOG_BINS_SQL = "\nUNION ALL ".join(
    _log_bins_sql(t, c)
    for t, c in (
        ("funding_round", "amount"),
        ("acquisition", "acquisition_price"),
        ("institutional_investment", "amount"),
        ("insider_transaction", "shares"),
        ("insider_transaction", "price_per_share"),
    )
)
