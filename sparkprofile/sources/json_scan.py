"""JSON Lines scans of concept tables and nested document collections.

A declared schema makes the scan a single pass and keeps the true types of
empty, null and absent fields. Malformed lines are kept visible in a corrupt
record column instead of failing the job (Spark's PERMISSIVE mode); blank lines
produce no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkprofile.sources.fs import is_directory

CORRUPT_COLUMN = "corrupt_record"


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    corrupt_column: str | None = CORRUPT_COLUMN,
) -> DataFrame:
    """Read JSON Lines files (plain or compressed) under ``path``.

    With a schema and a corrupt column, each malformed line becomes a row whose
    data columns are null and whose corrupt column holds the raw line.
    When ``path`` is a folder only its ``part*`` files are read, so markers, log
    folders and stray files are ignored; a single file is read as it is.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if is_directory(spark, path):
        reader = reader.option("pathGlobFilter", "part*")
    if schema is not None:
        if corrupt_column and corrupt_column not in schema.fieldNames():
            schema = T.StructType(
                list(schema.fields) + [T.StructField(corrupt_column, T.StringType(), True)]
            )
        reader = reader.schema(schema)
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.json(path)


def read_concept(
    spark: SparkSession, root: str, concept: str, schema: T.StructType | None = None
) -> DataFrame:
    """Concept table ``<root>/<concept>_table.json`` (inferred when no schema is given)."""
    return read_json_lines(spark, f"{root.rstrip('/')}/{concept}_table.json", schema)


def read_documents(
    spark: SparkSession, root: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Document collection ``<root>/<name>.json``; no corrupt column unless malformed."""
    return read_json_lines(spark, f"{root.rstrip('/')}/{name}.json", schema, corrupt_column=None)


def infer_json_schema(spark: SparkSession, path: str) -> T.StructType:
    """Infer a schema from all lines of a JSON Lines folder (distributed inference)."""
    reader = spark.read.option("samplingRatio", "1.0")
    if is_directory(spark, path):
        reader = reader.option("pathGlobFilter", "part*")
    return reader.json(path).schema


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(value): the raw lines of a JSON Lines file, or of the ``part*`` files of a folder; blank ones are left out."""
    reader = spark.read
    if is_directory(spark, path):
        reader = reader.option("pathGlobFilter", "part*")
    return reader.text(path).where("trim(value) <> ''")
