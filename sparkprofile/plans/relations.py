"""What the tables say about themselves and each other: keys, references, dependent columns and coverage of companies."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprofile.functions.columns import col, entity_names, normal_form_simple
from sparkprofile.operators.dependencies import column_dependencies
from sparkprofile.operators.keys import minimal_keys
from sparkprofile.operators.references import column_references
from sparkprofile.schemas import CONCEPT_TABLES, ENTITY_TYPES, TABLE_SCHEMAS
from sparkprofile.sources.catalog import Dataset

#: Concepts that a company is covered by: name of the count, table, and the column with the company.
COMPANY_REFERENCES = (
    ("insider_trades", "insider_transaction", "company_id"),
    ("funding_rounds", "funding_round", "company_id"),
    ("holdings", "institutional_investment", "company_id"),
    ("acquisitions", "acquisition", "acquirer_company_id"),
    ("sentiments", "market_sentiment", "company_id"),
    ("bank_metrics", "subsidiary_metric", "bank_company_id"),
    ("ipos", "ipo_event", "company_id"),
)


def property_dependencies(spark: SparkSession, root: str, tables: Sequence[str] = CONCEPT_TABLES) -> DataFrame:
    """How far each text or id column of every table determines each other one; see :func:`column_dependencies`."""
    ds = Dataset(spark, root)
    return column_dependencies({t: ds.table(t) for t in tables})


def key_discovery(spark: SparkSession, root: str, tables: Sequence[str] = CONCEPT_TABLES) -> DataFrame:
    """Every minimal set of columns that identifies the rows of a table; see :func:`minimal_keys`."""
    ds = Dataset(spark, root)
    return minimal_keys({t: ds.table(t) for t in tables})


def reference_discovery(spark: SparkSession, root: str, tables: Sequence[str] = (*CONCEPT_TABLES, "fused_entity_doc")) -> DataFrame:
    """Which columns and entity names share values, and how far one covers the other; see :func:`column_references`."""
    ds = Dataset(spark, root)
    return column_references({t: ds.table(t) for t in tables})


def company_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For every company, how many records of each concept and how many documents refer to it.

    Records count once by the first column of their table. A document refers to a
    company if it names an organisation like it, case and outer white space aside.
    All references are made distinct by company and record before they are counted,
    so a company with many of them is spread over all tasks, and the company list is
    only joined with finished counts.
    """
    ds = Dataset(spark, root)
    references = None
    for concept, table, company in COMPANY_REFERENCES:
        df = ds.table(table)
        part = df.where(col(company).isNotNull() & col(df.columns[0]).isNotNull()).select(
            F.lit(concept).alias("concept"), col(company).alias("company_id"), col(df.columns[0]).alias("record")
        )
        references = part if references is None else references.unionByName(part)
    counts = references.distinct().groupBy("company_id").agg(
        *(F.count_if(F.col("concept") == concept).alias(concept) for concept, _, _ in COMPANY_REFERENCES)
    )
    docs = ds.table("fused_entity_doc")
    names = entity_names(docs, "OrganizationEntity")
    mentions = docs.select("doc_id", F.explode(F.array().cast("array<string>") if names is None else names).alias("name"))
    documents = (
        mentions.select("doc_id", normal_form_simple(F.col("name")).alias("name")).where("doc_id is not null and name is not null").distinct()
        .groupBy("name").agg(F.count("*").alias("documents"))
    )
    company = ds.table("company").select("company_id", "company_name", normal_form_simple(F.col("company_name")).alias("name"))
    columns = [*(c for c, _, _ in COMPANY_REFERENCES), "documents"]
    found = company.join(counts, "company_id", "left").join(documents, "name", "left").select(
        "company_id", "company_name", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in columns)
    )
    return found.withColumn("concepts_covered", sum((F.col(c) > 0).cast("int") for c in columns))


def _dependency_sql(table: str) -> str:
    names = [f.name for f in TABLE_SCHEMAS[table].fields if isinstance(f.dataType, (T.StringType, T.LongType))]
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS t, '{a}' AS a, '{b}' AS b, coalesce(CAST(sum(s) AS BIGINT), 0) AS n, coalesce(CAST(sum(m) AS BIGINT), 0) AS c, sum(m) / sum(s) AS r"
        f" FROM (SELECT x, sum(k) AS s, max(k) AS m FROM (SELECT {a} AS x, {b} AS y, count(*) AS k FROM {table}"
        f" WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL) GROUP BY x)"
        for a, b in permutations(names, 2)
    )


DEPENDENCIES_SQL = "\nUNION ALL\n".join(map(_dependency_sql, CONCEPT_TABLES))

def _column_values_sql(table: str) -> list[str]:
    plain = [
        f"SELECT '{table}' AS t, '{f.name}' AS c, '{f.dataType.simpleString()}' AS k, CAST({f.name} AS VARCHAR) AS v FROM {table}"
        for f in TABLE_SCHEMAS[table].fields if isinstance(f.dataType, (T.StringType, T.LongType))
    ]
    names = [e for e in ENTITY_TYPES if e in TABLE_SCHEMAS[table].fieldNames()]
    return plain + [f"SELECT '{table}', '{e}.name', 'string', unnest({e}).name FROM {table}" for e in names]


REFERENCES_SQL = f"""
WITH held AS (SELECT DISTINCT * FROM ({" UNION ALL ".join(q for t in (*CONCEPT_TABLES, "fused_entity_doc") for q in _column_values_sql(t))}) WHERE v IS NOT NULL),
sizes AS (SELECT t, c, count(*) AS n FROM held GROUP BY ALL)
SELECT a.t, a.c, b.t, b.c, max(n), count(*), count(*) / max(n)
FROM held a JOIN held b ON a.k = b.k AND a.v = b.v AND (a.t <> b.t OR a.c <> b.c) JOIN sizes s ON s.t = a.t AND s.c = a.c
GROUP BY a.t, a.c, b.t, b.c
"""

_NORMAL = r"lower(regexp_replace({}, '^[\s\p{{Z}}\x0b\x85]+|[\s\p{{Z}}\x0b\x85]+$', '', 'g'))"

COMPANY_COVERAGE_SQL = f"""
WITH mentions AS (SELECT doc_id, unnest(OrganizationEntity).name AS name FROM fused_entity_doc),
documents AS (SELECT {_NORMAL.format('name')} AS name, count(DISTINCT doc_id) AS documents FROM mentions WHERE name IS NOT NULL GROUP BY 1),
counts AS (
  SELECT company_id, company_name,
    {", ".join(f"(SELECT count(DISTINCT t.{TABLE_SCHEMAS[table].fields[0].name}) FROM {table} t WHERE t.{column} = c.company_id) AS {name}" for name, table, column in COMPANY_REFERENCES)},
    coalesce((SELECT documents FROM documents d WHERE d.name = {_NORMAL.format('c.company_name')}), 0) AS documents
  FROM company c)
SELECT *, {" + ".join(f"CAST({c} > 0 AS INTEGER)" for c in [*(n for n, _, _ in COMPANY_REFERENCES), "documents"])} AS concepts_covered FROM counts
"""
