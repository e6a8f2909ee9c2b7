"""Whole-dataset quality profiles over the concept tables.

Each function takes a SparkSession and a dataset root, reads the tables it
needs once, and returns a DataFrame. Defaults cover the financial concept
tables; every function also accepts its own table or property list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprofile.operators import quality, temporal, versions
from sparkprofile.operators.tables import histograms, pair_histograms, top_values
from sparkprofile.schemas import ALL_TABLES, CONCEPT_TABLES, EVENT_TIME, TABLE_SCHEMAS
from sparkprofile.session import fresh_dir
from sparkprofile.sources.catalog import Dataset


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _by_table(properties: Sequence[tuple[str, ...]]) -> dict[str, list[tuple[str, ...]]]:
    grouped: dict[str, list[tuple[str, ...]]] = {}
    for item in properties:
        grouped.setdefault(item[0], []).append(tuple(item[1:]))
    return grouped


def subtype_histograms(ds: Dataset, properties: Sequence[tuple[str, str]]) -> DataFrame:
    """(subtype, value, count) for (table, property) requests, one scan per table."""
    parts = []
    for table, props in _by_table(properties).items():
        names = [p for (p,) in props]
        ds.check(table, *names)
        parts.append(
            histograms(ds.table(table), names).select(
                F.concat(F.lit(f"{table}_"), F.col("property")).alias("subtype"), "value", "count"
            )
        )
    return _union(parts)


def column_profile(
    spark: SparkSession, root: str, tables: Sequence[str] = CONCEPT_TABLES
) -> DataFrame:
    """Rows, non-null, distinct, min and max of every top-level column of every table."""
    ds = Dataset(spark, root)
    return _union([quality.column_profile(ds.table(t), t) for t in tables])


def column_null_rates(
    spark: SparkSession, root: str, tables: Sequence[str] = ALL_TABLES
) -> DataFrame:
    """Null count and fraction of every top-level column (nested columns included)."""
    ds = Dataset(spark, root)
    return _union([quality.column_null_rates(ds.table(t), t) for t in tables])


RARE_VALUE_PROPERTIES = (
    ("subsidiary_metric", "metric_category"),
    ("subsidiary_metric", "metric_currency"),
    ("education_record", "degree"),
    ("funding_round", "type"),
    ("ipo_event", "ipo_status"),
    ("market_sentiment", "polarity"),
)


def rare_values(
    spark: SparkSession,
    root: str,
    properties: Sequence[tuple[str, str]] = RARE_VALUE_PROPERTIES,
    threshold: float = 0.005,
) -> DataFrame:
    """Values whose share of a property's non-null rows is below the threshold."""
    h = subtype_histograms(Dataset(spark, root), properties)
    return quality.rare_values(h, threshold).select("subtype", "value", "count", "share").orderBy(
        "subtype", "count", "value"
    )


SPELLING_PROPERTIES = (
    ("funding_round", "type"),
    ("education_record", "degree"),
    ("market_sentiment", "category"),
    ("market_sentiment", "polarity"),
    ("subsidiary_metric", "metric_category"),
    ("insider_transaction", "insider_role"),
    ("insider_transaction", "security_title"),
)


def value_spelling_variants(
    spark: SparkSession,
    root: str,
    properties: Sequence[tuple[str, str]] = SPELLING_PROPERTIES,
) -> DataFrame:
    """Raw values that agree after NFKC, case folding and white-space normalisation."""
    h = subtype_histograms(Dataset(spark, root), properties)
    return quality.spelling_variants(h)


def duplicate_rows(spark: SparkSession, root: str, tables: Sequence[str] = ALL_TABLES) -> DataFrame:
    """Exact repeated rows per table, all columns (nested ones included) compared."""
    ds = Dataset(spark, root)
    return _union([quality.duplicate_rows(ds.table(t), t) for t in tables])


def key_uniqueness(spark: SparkSession, root: str, tables: Sequence[str] = ALL_TABLES) -> DataFrame:
    """Whether each table's first column identifies its rows; copies versus conflicts."""
    ds = Dataset(spark, root)
    return _union([quality.key_uniqueness(ds.table(t), t) for t in tables])


def numeric_stats_by_group(
    spark: SparkSession,
    root: str,
    requests: Sequence[tuple[str, str, str]] = (
        ("funding_round", "amount", "type"),
        ("subsidiary_metric", "metric_value", "metric_name"),
    ),
) -> DataFrame:
    """Statistics of a numeric property per value of a string property of the same table."""
    ds = Dataset(spark, root)
    parts = []
    for table, value, group in requests:
        ds.check(table, value, group)
        parts.append(
            quality.numeric_stats_by_group(ds.table(table), value, group).select(
                F.lit(f"{table}_{value}_by_{group}").alias("subtype"), "*"
            )
        )
    return _union(parts)


def histogram_by_quarter(
    spark: SparkSession,
    root: str,
    table: str = "insider_transaction",
    prop: str = "transaction_code",
    time_col: str = "transaction_date",
) -> DataFrame:
    """Histogram of a property per UTC calendar quarter of a time column."""
    ds = Dataset(spark, root)
    ds.check(table, prop, time_col)
    return temporal.histogram_by_quarter(ds.table(table), prop, time_col)


def pair_histogram_shares(
    spark: SparkSession,
    root: str,
    requests: Sequence[tuple[str, str, str]] = (
        ("market_sentiment", "category", "polarity"),
        ("insider_transaction", "transaction_code", "acquired_disposed"),
    ),
) -> DataFrame:
    """Pair histograms with each pair's share of its first value's rows."""
    ds = Dataset(spark, root)
    parts = []
    for table, pairs in _by_table(requests).items():
        for a, b in pairs:
            ds.check(table, a, b)
        ph = pair_histograms(ds.table(table), pairs)
        parts.append(
            ph.select(
                F.concat(F.lit(f"{table}_"), F.regexp_replace("pair", r"\|", "_")).alias("subtype"),
                "value_1",
                "value_2",
                "count",
            )
        )
    return quality.value_shares(_union(parts), ["subtype", "value_1"]).select(
        "subtype", "value_1", "value_2", "count", "share"
    )


def filing_lateness_profile(
    spark: SparkSession,
    root: str,
    table: str = "insider_transaction",
    event: str = "transaction_date",
    filed: str = "filed_at",
) -> DataFrame:
    """Rows per lateness bucket and year of trade, with shares and the worst lateness."""
    ds = Dataset(spark, root)
    ds.check(table, event, filed)
    return temporal.filing_lateness(ds.table(table), event, filed)


def monthly_row_volume(
    spark: SparkSession, root: str, event_time: dict[str, str] | None = None
) -> DataFrame:
    """Rows and distinct keys per table and UTC month of its event time."""
    ds = Dataset(spark, root)
    parts = []
    for table, time_col in (event_time or EVENT_TIME).items():
        ds.check(table, time_col)
        df = ds.table(table)
        parts.append(
            temporal.monthly_volume(df, time_col, df.columns[0]).select(
                F.lit(table).alias("table_name"), "*"
            )
        )
    return _union(parts)


def stats_drift(
    spark: SparkSession,
    root: str,
    requests: Sequence[tuple[str, str, str]] = (
        ("funding_round", "amount", "announced_on"),
        ("acquisition", "acquisition_price", "announced_on"),
    ),
) -> DataFrame:
    """Count, mean and max per year of a numeric property and the change of the mean."""
    ds = Dataset(spark, root)
    parts = []
    for table, value, time_col in requests:
        ds.check(table, value, time_col)
        parts.append(
            temporal.yearly_stats(ds.table(table), value, time_col).select(
                F.lit(table).alias("concept"), F.lit(value).alias("property"), "*"
            )
        )
    return temporal.with_mean_change(_union(parts), ["concept", "property"]).select(
        "concept", "property", "year", "n", "mean", "max", "mean_change"
    )


TOP_VALUE_TABLES = (
    "insider_transaction",
    "funding_round",
    "institutional_investment",
    "acquisition",
    "market_sentiment",
    "subsidiary_metric",
    "ipo_event",
)


def numeric_columns(df: DataFrame) -> list[str]:
    """Top-level integer or floating columns that are not ids (ids end in '_id')."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.IntegralType, T.FractionalType)) and not f.name.endswith("_id")
    ]


def top_values_by_table(
    spark: SparkSession, root: str, tables: Sequence[str] = TOP_VALUE_TABLES, k: int = 10
) -> DataFrame:
    """The k largest values of every numeric non-id column of every table, duplicates kept."""
    ds = Dataset(spark, root)
    parts = []
    for t in tables:
        df = ds.table(t)
        cols = numeric_columns(df)
        if cols:
            parts.append(
                top_values(df, cols, k=k).select(
                    F.lit(t).alias("table_name"),
                    F.col("property").alias("column_name"),
                    F.col("rank").cast("int").alias("rank"),
                    "value",
                )
            )
    return _union(parts)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def histogram_every_string_column(
    spark: SparkSession,
    root: str,
    tables: Sequence[str] = CONCEPT_TABLES,
    out: str | None = None,
) -> DataFrame:
    """Histogram of every string column of every table, one scan per table.

    The result can be as large as the input, so it is written as a distributed
    Parquet table (partitioned by table) and read back, never gathered.
    """
    ds = Dataset(spark, root)
    parts = []
    for t in tables:
        df = ds.table(t)
        cols = string_columns(df)
        if cols:
            parts.append(
                histograms(df, cols).select(
                    F.lit(t).alias("table_name"),
                    F.col("property").alias("column_name"),
                    "value",
                    "count",
                )
            )
    path = f"{out.rstrip('/') if out else fresh_dir(spark, 'string_histograms')}/histograms"
    (
        _union(parts)
        .hint("rebalance", "table_name", "column_name")
        .write.mode("overwrite")
        .partitionBy("table_name")
        .parquet(path)
    )
    return spark.read.parquet(path).select("table_name", "column_name", "value", "count")


DEDUPE_TABLES = (
    "insider_transaction",
    "funding_round",
    "institutional_investment",
    "acquisition",
    "market_sentiment",
    "subsidiary_metric",
    "education_record",
    "ipo_event",
)


def dedupe_concept_tables(
    spark: SparkSession,
    root: str,
    tables: Sequence[str] = DEDUPE_TABLES,
    out: str | None = None,
) -> DataFrame:
    """Write a de-duplicated copy of each table; report rows before and after.

    Rerunning with the same ``out`` replaces the copies.
    """
    out = out.rstrip("/") if out else fresh_dir(spark, "dedupe")
    ds = Dataset(spark, root)
    parts = []
    for t in tables:
        df = ds.table(t)
        path = f"{out}/{t}"
        df.distinct().write.mode("overwrite").parquet(path)
        before = df.agg(F.count(F.lit(1))).scalar()
        after = spark.read.parquet(path).agg(F.count(F.lit(1))).scalar()
        parts.append(
            spark.range(1).select(
                F.lit(t).alias("table_name"),
                before.alias("rows_before"),
                after.alias("rows_after"),
            )
        )
    return _union(parts)


def latest_round_version(
    spark: SparkSession,
    root: str,
    split_at: str = "2015-01-01T00:00:00Z",
    out: str | None = None,
) -> DataFrame:
    """Current funding-round table: the latest version of every round.

    Loads incrementally as a pipeline would: versions updated before
    ``split_at`` first, then the rest upserted into the stored table.
    """
    ds = Dataset(spark, root)
    rounds = ds.table("funding_round")
    table = versions.CurrentTable(
        spark, f"{out.rstrip('/') if out else fresh_dir(spark, 'current')}/funding_round"
    )
    cut = F.to_timestamp(F.lit(split_at))
    early = F.coalesce(F.col("updated_at") < cut, F.lit(False))
    versions.upsert_latest(table, rounds.where(early), "funding_round_id", "updated_at")
    versions.upsert_latest(table, rounds.where(~early), "funding_round_id", "updated_at")
    return table.read().select(*rounds.columns)


def amendment_report(spark: SparkSession, root: str) -> DataFrame:
    """Funding rounds with two or more versions and how their amount changed."""
    ds = Dataset(spark, root)
    return versions.amendments(ds.table("funding_round"), "funding_round_id", "updated_at", "amount")


# --- The same results stated in SQL (DuckDB dialect), used as test oracles ---


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.IntegralType, T.FractionalType))


def _column_profile_sql(tables: Sequence[str]) -> str:
    parts = []
    for t in tables:
        for f in TABLE_SCHEMAS[t].fields:
            c = _q(f.name)
            num = _is_numeric(f.dataType)
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                f"'{f.dataType.simpleString()}' AS data_type, count(*) AS rows, "
                f"count({c}) AS non_null, count(DISTINCT {c}) AS distinct_values, "
                f"{f'CAST(min({c}) AS DOUBLE)' if num else 'CAST(NULL AS DOUBLE)'} AS min_value, "
                f"{f'CAST(max({c}) AS DOUBLE)' if num else 'CAST(NULL AS DOUBLE)'} AS max_value "
                f"FROM {t}"
            )
    return "\nUNION ALL ".join(parts)


def _null_rates_sql(tables: Sequence[str]) -> str:
    parts = []
    for t in tables:
        for f in TABLE_SCHEMAS[t].fields:
            c = _q(f.name)
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                f"count(*) - count({c}) AS null_count, "
                f"CASE WHEN count(*) > 0 THEN (count(*) - count({c})) / count(*) END AS null_fraction "
                f"FROM {t}"
            )
    return "\nUNION ALL ".join(parts)


def _duplicate_rows_sql(tables: Sequence[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS rows, "
        f"count(*) AS distinct_rows, CAST(coalesce(sum(c), 0) - count(*) AS BIGINT) AS repeated_rows, "
        f"coalesce(max(c), 1) AS most_copies FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL)"
        for t in tables
    )


def _key_uniqueness_sql(tables: Sequence[str]) -> str:
    parts = []
    for t in tables:
        key = _q(TABLE_SCHEMAS[t].fields[0].name)
        parts.append(
            f"SELECT '{t}' AS table_name, '{TABLE_SCHEMAS[t].fields[0].name}' AS key_column, "
            f"CAST(coalesce(sum(k.n) FILTER (WHERE k.k IS NULL), 0) AS BIGINT) AS null_keys, "
            f"count(*) FILTER (WHERE k.k IS NOT NULL) AS distinct_keys, "
            f"count(*) FILTER (WHERE k.k IS NOT NULL AND k.n > 1) AS repeated_keys, "
            f"count(*) FILTER (WHERE k.k IS NOT NULL AND v.versions > 1) AS conflicting_keys "
            f"FROM (SELECT {key} AS k, count(*) AS n FROM {t} GROUP BY 1) k "
            f"JOIN (SELECT {key} AS k, count(*) AS versions FROM (SELECT DISTINCT * FROM {t}) GROUP BY 1) v "
            f"ON k.k IS NOT DISTINCT FROM v.k"
        )
    return "\nUNION ALL ".join(parts)


def _top_values_sql(tables: Sequence[str]) -> str:
    parts = []
    for t in tables:
        for f in TABLE_SCHEMAS[t].fields:
            if not _is_numeric(f.dataType) or f.name.endswith("_id"):
                continue
            c = _q(f.name)
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, CAST(rank AS INTEGER) AS rank, value "
                f"FROM (SELECT CAST({c} AS DOUBLE) AS value, row_number() OVER (ORDER BY {c} DESC) AS rank "
                f"FROM {t} WHERE {c} IS NOT NULL) WHERE rank <= 10"
            )
    return "\nUNION ALL ".join(parts)


def _string_histograms_sql(tables: Sequence[str]) -> str:
    parts = []
    for t in tables:
        for f in TABLE_SCHEMAS[t].fields:
            if isinstance(f.dataType, T.StringType):
                c = _q(f.name)
                parts.append(
                    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {c} AS value, "
                    f"count(*) AS count FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
                )
    return "\nUNION ALL ".join(parts)


def _dedupe_sql(tables: Sequence[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_before, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_after"
        for t in tables
    )


COLUMN_PROFILE_SQL = _column_profile_sql(CONCEPT_TABLES)
COLUMN_NULL_RATES_SQL = _null_rates_sql(ALL_TABLES)
DUPLICATE_ROWS_SQL = _duplicate_rows_sql(ALL_TABLES)
KEY_UNIQUENESS_SQL = _key_uniqueness_sql(ALL_TABLES)
TOP_VALUES_BY_TABLE_SQL = _top_values_sql(TOP_VALUE_TABLES)
STRING_HISTOGRAMS_SQL = _string_histograms_sql(CONCEPT_TABLES)
DEDUPED_ROW_COUNTS_SQL = _dedupe_sql(DEDUPE_TABLES)

RARE_VALUES_SQL = """
WITH h AS (
  SELECT 'subsidiary_metric_metric_category' AS subtype, metric_category AS value, count(*) AS count
    FROM subsidiary_metric WHERE metric_category IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'subsidiary_metric_metric_currency', metric_currency, count(*)
    FROM subsidiary_metric WHERE metric_currency IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'education_record_degree', degree, count(*)
    FROM education_record WHERE degree IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'funding_round_type', type, count(*) FROM funding_round WHERE type IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'ipo_event_ipo_status', ipo_status, count(*) FROM ipo_event WHERE ipo_status IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'market_sentiment_polarity', polarity, count(*)
    FROM market_sentiment WHERE polarity IS NOT NULL GROUP BY 2
),
s AS (SELECT *, count / sum(count) OVER (PARTITION BY subtype) AS share FROM h)
SELECT subtype, value, count, share FROM s WHERE share < 0.005
ORDER BY subtype, count, value
"""

NUMERIC_STATS_BY_GROUP_SQL = """
SELECT 'funding_round_amount_by_type' AS subtype, type AS group_value, count(*) AS rows,
       count(amount) AS n, min(amount) AS min, max(amount) AS max, avg(amount) AS mean
FROM funding_round GROUP BY type
UNION ALL
SELECT 'subsidiary_metric_metric_value_by_metric_name', metric_name, count(*), count(metric_value),
       min(metric_value), max(metric_value), avg(metric_value)
FROM subsidiary_metric GROUP BY metric_name
"""

QUARTERLY_HISTOGRAM_SQL = """
SELECT strftime(transaction_date AT TIME ZONE 'UTC', '%Y') || '-Q'
         || CAST(quarter(transaction_date AT TIME ZONE 'UTC') AS VARCHAR) AS quarter,
       transaction_code AS value, count(*) AS count
FROM insider_transaction WHERE transaction_code IS NOT NULL GROUP BY 1, 2
"""

PAIR_SHARES_SQL = """
WITH p AS (
  SELECT 'market_sentiment_category_polarity' AS subtype, category AS value_1, polarity AS value_2,
         count(*) AS count
  FROM market_sentiment WHERE category IS NOT NULL AND polarity IS NOT NULL GROUP BY 2, 3
  UNION ALL
  SELECT 'insider_transaction_transaction_code_acquired_disposed', transaction_code, acquired_disposed, count(*)
  FROM insider_transaction WHERE transaction_code IS NOT NULL AND acquired_disposed IS NOT NULL GROUP BY 2, 3
)
SELECT subtype, value_1, value_2, count,
       count / sum(count) OVER (PARTITION BY subtype, value_1) AS share
FROM p
"""

FILING_LATENESS_SQL = """
WITH d AS (
  SELECT CAST(year(transaction_date AT TIME ZONE 'UTC') AS INTEGER) AS year,
         CAST(floor((epoch_us(filed_at) - epoch_us(transaction_date)) / 86400000000.0) AS BIGINT) AS days
  FROM insider_transaction
),
b AS (
  SELECT year, days,
         CASE WHEN days < 0 THEN 'negative' WHEN days <= 2 THEN '0-2' WHEN days <= 30 THEN '3-30'
              WHEN days <= 365 THEN '31-365' ELSE 'over 365' END AS bucket
  FROM d
)
SELECT year, bucket, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share, max(days) AS max_days
FROM b GROUP BY year, bucket
"""

MONTHLY_VOLUME_SQL = """
SELECT 'insider_transaction' AS table_name, strftime(filed_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*) AS rows, count(DISTINCT transaction_id) AS distinct_keys FROM insider_transaction GROUP BY 2
UNION ALL SELECT 'funding_round', strftime(announced_on AT TIME ZONE 'UTC', '%Y-%m'), count(*),
       count(DISTINCT funding_round_id) FROM funding_round GROUP BY 2
UNION ALL SELECT 'institutional_investment', strftime(filed_at AT TIME ZONE 'UTC', '%Y-%m'), count(*),
       count(DISTINCT investment_id) FROM institutional_investment GROUP BY 2
UNION ALL SELECT 'acquisition', strftime(announced_on AT TIME ZONE 'UTC', '%Y-%m'), count(*),
       count(DISTINCT acquisition_id) FROM acquisition GROUP BY 2
UNION ALL SELECT 'market_sentiment', strftime(published_at AT TIME ZONE 'UTC', '%Y-%m'), count(*),
       count(DISTINCT sentiment_id) FROM market_sentiment GROUP BY 2
UNION ALL SELECT 'subsidiary_metric', strftime(period_end AT TIME ZONE 'UTC', '%Y-%m'), count(*),
       count(DISTINCT metric_id) FROM subsidiary_metric GROUP BY 2
UNION ALL SELECT 'ipo_event', strftime(filed_on AT TIME ZONE 'UTC', '%Y-%m'), count(*),
       count(DISTINCT ipo_id) FROM ipo_event GROUP BY 2
"""

STATS_DRIFT_SQL = """
WITH y AS (
  SELECT 'funding_round' AS concept, 'amount' AS property,
         CAST(year(announced_on AT TIME ZONE 'UTC') AS INTEGER) AS year,
         count(amount) AS n, avg(amount) AS mean, max(amount) AS max
  FROM funding_round WHERE announced_on IS NOT NULL GROUP BY 3
  UNION ALL
  SELECT 'acquisition', 'acquisition_price', CAST(year(announced_on AT TIME ZONE 'UTC') AS INTEGER),
         count(acquisition_price), avg(acquisition_price), max(acquisition_price)
  FROM acquisition WHERE announced_on IS NOT NULL GROUP BY 3
)
SELECT concept, property, year, n, mean, max,
       mean - lag(mean) OVER (PARTITION BY concept, property ORDER BY year) AS mean_change
FROM y
"""

LATEST_VERSIONS_SQL = """
SELECT DISTINCT funding_round_id, company_id, type, round_date_quarter, amount, currency,
       announced_on AT TIME ZONE 'UTC' AS announced_on, lead_investor_id, investor_count,
       updated_at AT TIME ZONE 'UTC' AS updated_at
FROM (
  SELECT * FROM funding_round
  QUALIFY updated_at = max(updated_at) OVER (PARTITION BY funding_round_id)
)
"""

AMENDMENTS_SQL = """
SELECT funding_round_id, count(DISTINCT updated_at) AS versions,
       min(updated_at) AT TIME ZONE 'UTC' AS first_updated_at,
       max(updated_at) AT TIME ZONE 'UTC' AS last_updated_at,
       arg_min_null(amount, updated_at) AS first_amount, arg_max_null(amount, updated_at) AS last_amount
FROM funding_round GROUP BY funding_round_id
HAVING count(DISTINCT updated_at) >= 2
"""


# Columns that refer to the company list: (table, column).
COMPANY_REFERENCES = (
    ("insider_transaction", "company_id"),
    ("funding_round", "company_id"),
    ("institutional_investment", "company_id"),
    ("acquisition", "acquirer_company_id"),
    ("acquisition", "target_company_id"),
    ("market_sentiment", "company_id"),
    ("subsidiary_metric", "bank_company_id"),
    ("ipo_event", "company_id"),
)


def key_coverage(
    spark: SparkSession,
    root: str,
    references: Sequence[tuple[str, str]] = COMPANY_REFERENCES,
    target: tuple[str, str] = ("company", "company_id"),
) -> DataFrame:
    """Share of each referencing column's rows whose key exists in the target table."""
    ds = Dataset(spark, root)
    parts = []
    for table, column in references:
        ds.check(table, column)
        parts.append(
            ds.table(table).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("bigint").alias("key"),
            )
        )
    ds.check(*target)
    targets = ds.table(target[0]).select(F.col(target[1]).cast("bigint").alias("key"))
    return quality.reference_coverage(_union(parts), targets)


KEY_COVERAGE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count({c}) AS non_null, "
    f"count(*) FILTER (WHERE {c} IN (SELECT company_id FROM company)) AS resolved_rows, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT company_id FROM company)) AS orphan_rows, "
    f"count(DISTINCT {c}) AS distinct_keys, "
    f"count(DISTINCT {c}) FILTER (WHERE {c} NOT IN (SELECT company_id FROM company)) AS orphan_keys "
    f"FROM {t}"
    for t, c in COMPANY_REFERENCES
)


def value_length_profile(
    spark: SparkSession, root: str, tables: Sequence[str] = CONCEPT_TABLES
) -> DataFrame:
    """Character lengths of every string column: extremes, mean, empty and padded values."""
    ds = Dataset(spark, root)
    parts = []
    for t in tables:
        df = ds.table(t)
        cols = string_columns(df)
        if cols:
            parts.append(quality.value_lengths(df, t, cols))
    return _union(parts)


def _value_lengths_sql(tables: Sequence[str]) -> str:
    parts = []
    for t in tables:
        for f in TABLE_SCHEMAS[t].fields:
            if isinstance(f.dataType, T.StringType):
                c = _q(f.name)
                parts.append(
                    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count({c}) AS non_null, "
                    f"CAST(min(length({c})) AS INTEGER) AS min_length, "
                    f"CAST(max(length({c})) AS INTEGER) AS max_length, avg(length({c})) AS avg_length, "
                    f"count(*) FILTER (WHERE {c} = '') AS empty_values, "
                    f"count(*) FILTER (WHERE regexp_matches({c}, '^\\s|\\s$')) AS padded_values FROM {t}"
                )
    return "\nUNION ALL ".join(parts)


VALUE_LENGTHS_SQL = _value_lengths_sql(CONCEPT_TABLES)


def monthly_null_rate_drift(
    spark: SparkSession, root: str, event_time: dict[str, str] | None = None
) -> DataFrame:
    """Null fraction of every column per UTC month of event time, and its monthly change.

    A sudden change in one column's null fraction points at a loading regression.
    """
    ds = Dataset(spark, root)
    parts = []
    for table, time_col in (event_time or EVENT_TIME).items():
        ds.check(table, time_col)
        df = ds.table(table)
        parts.append(
            temporal.monthly_null_rates(df, time_col, df.columns).select(F.lit(table).alias("table_name"), "*")
        )
    return _union(parts)


def _null_rate_drift_sql(event_time: dict[str, str]) -> str:
    parts = []
    for t, tc in event_time.items():
        for f in TABLE_SCHEMAS[t].fields:
            c = _q(f.name)
            parts.append(
                f"SELECT '{t}' AS table_name, strftime({_q(tc)} AT TIME ZONE 'UTC', '%Y-%m') AS month, "
                f"'{f.name}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_count "
                f"FROM {t} GROUP BY 2"
            )
    body = "\nUNION ALL ".join(parts)
    return (
        f"WITH m AS ({body}) SELECT table_name, month, column_name, rows, null_count, "
        f"null_count / rows AS null_fraction, null_count / rows - lag(null_count / rows) OVER "
        f"(PARTITION BY table_name, column_name ORDER BY month ASC NULLS FIRST) AS change FROM m"
    )


NULL_RATE_DRIFT_SQL = _null_rate_drift_sql(EVENT_TIME)
