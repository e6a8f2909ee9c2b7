"""Scans, schema discovery and part-file compaction."""

from sparkprofile.sources.catalog import (
    Dataset,
    UnknownPropertyError,
    UnknownTableError,
    read_table,
)
from sparkprofile.sources.json_scan import (
    infer_json_schema,
    read_concept,
    read_documents,
    read_json_lines,
)
from sparkprofile.sources.schema_report import schema_fields, schema_report

__all__ = [
    "Dataset",
    "UnknownPropertyError",
    "UnknownTableError",
    "infer_json_schema",
    "read_concept",
    "read_documents",
    "read_json_lines",
    "read_table",
    "schema_fields",
    "schema_report",
]
