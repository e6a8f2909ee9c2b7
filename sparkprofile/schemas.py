"""Declared schemas of the concept tables and document collections.

Jobs read input with these schemas instead of inferring types from the data,
so that an all-null or always-empty field keeps its true type and a scan costs
one pass instead of two.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_I = T.IntegerType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The five entity types of a fused document collection, each an array of
# records with a ``name`` field.
ENTITY_TYPES = (
    "GenericEntity",
    "GenericRelationship",
    "LocationEntity",
    "OrganizationEntity",
    "PersonEntity",
)

ENTITY_ELEMENT = T.StructType([T.StructField("name", _S, True)])
ENTITY_ARRAY = T.ArrayType(ENTITY_ELEMENT, True)

ANNOTATION_ELEMENT = T.StructType(
    [
        T.StructField("annotationType", _S, True),
        T.StructField("numAnnotations", _L, True),
    ]
)

INSTRUMENTATION_INFO = T.StructType(
    [
        T.StructField("runningTimeMS", _L, True),
        T.StructField("numAnnotationsTotal", _L, True),
        T.StructField("documentSizeChars", _L, True),
        T.StructField("numAnnotationsPerType", T.ArrayType(ANNOTATION_ELEMENT, True), True),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "company": _schema(
        ("company_id", _L), ("company_name", _S), ("ticker", _S), ("sector", _S),
        ("country", _S), ("founded_year", _I),
    ),
    "insider_transaction": _schema(
        ("transaction_id", _L), ("accession_no", _S), ("company_id", _L), ("insider_id", _L),
        ("insider_role", _S), ("security_title", _S), ("transaction_code", _S),
        ("acquired_disposed", _S), ("direct_or_indirect_ownership", _S), ("shares", _D),
        ("price_per_share", _D), ("transaction_date", _TS), ("filed_at", _TS), ("footnote", _S),
    ),
    "funding_round": _schema(
        ("funding_round_id", _L), ("company_id", _L), ("type", _S), ("round_date_quarter", _S),
        ("amount", _D), ("currency", _S), ("announced_on", _TS), ("lead_investor_id", _L),
        ("investor_count", _I), ("updated_at", _TS),
    ),
    "institutional_investment": _schema(
        ("investment_id", _L), ("investor_id", _L), ("company_id", _L), ("report_quarter", _S),
        ("form_type", _S), ("shares", _L), ("amount", _D), ("filed_at", _TS),
    ),
    "acquisition": _schema(
        ("acquisition_id", _L), ("acquirer_company_id", _L), ("target_company_id", _L),
        ("target_name", _S), ("acquisition_price", _D), ("price_currency", _S),
        ("announced_on", _TS), ("status", _S),
    ),
    "market_sentiment": _schema(
        ("sentiment_id", _L), ("company_id", _L), ("category", _S), ("polarity", _S),
        ("score", _D), ("published_at", _TS), ("snippet", _S),
    ),
    "subsidiary_metric": _schema(
        ("metric_id", _L), ("bank_company_id", _L), ("subsidiary_name", _S),
        ("metric_category", _S), ("metric_name", _S), ("metric_value", _D),
        ("metric_currency", _S), ("period_end", _TS),
    ),
    "education_record": _schema(
        ("education_id", _L), ("person_id", _L), ("degree", _S), ("institution", _S),
        ("graduation_year", _I),
    ),
    "ipo_event": _schema(
        ("ipo_id", _L), ("company_id", _L), ("ipo_status", _S), ("exchange", _S),
        ("offer_price", _D), ("shares_offered", _L), ("filed_on", _TS), ("priced_on", _TS),
    ),
    "fused_entity_doc": T.StructType(
        [T.StructField("doc_id", _L, True), T.StructField("source_file", _S, True)]
        + [T.StructField(name, ENTITY_ARRAY, True) for name in ENTITY_TYPES]
    ),
    "annotated_doc": T.StructType(
        [
            T.StructField("doc_id", _L, True),
            T.StructField("source_file", _S, True),
            T.StructField("instrumentationInfo", INSTRUMENTATION_INFO, True),
        ]
    ),
}

# Flat concept tables, in the order the profiling suites list them.
CONCEPT_TABLES = (
    "company",
    "insider_transaction",
    "funding_round",
    "institutional_investment",
    "acquisition",
    "market_sentiment",
    "subsidiary_metric",
    "education_record",
    "ipo_event",
)

# Nested document collections.
DOCUMENT_COLLECTIONS = ("fused_entity_doc", "annotated_doc")

ALL_TABLES = CONCEPT_TABLES + DOCUMENT_COLLECTIONS

# Event-time column of each concept table that has one.
EVENT_TIME = {
    "insider_transaction": "filed_at",
    "funding_round": "announced_on",
    "institutional_investment": "filed_at",
    "acquisition": "announced_on",
    "market_sentiment": "published_at",
    "subsidiary_metric": "period_end",
    "ipo_event": "filed_on",
}


def declared_schema(name: str) -> T.StructType | None:
    """The declared schema of a known table, or None for tables we do not declare."""
    return TABLE_SCHEMAS.get(name)
