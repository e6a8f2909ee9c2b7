"""Schema discovery: a collection's schema as one row per field at every depth, from metadata or from every stored line."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprofile.functions.frames import small_frame

SCHEMA_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("collection", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
        T.StructField("depth", T.IntegerType(), False),
    ]
)


def _struct_inside(dtype: T.DataType) -> T.StructType | None:
    """The struct reached through any number of array levels, if any."""
    while isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    return dtype if isinstance(dtype, T.StructType) else None


def schema_fields(schema: T.StructType) -> Iterator[tuple[str, str, bool, int]]:
    """(path, short SQL type, nullable, depth) for every field, depth first.

    Fields of a struct held in an array are listed under the array's path with
    no extra segment; each struct level entered adds one to the depth.
    """

    def walk(struct: T.StructType, prefix: str, depth: int):
        for f in struct.fields:
            path = f"{prefix}.{f.name}" if prefix else f.name
            yield path, f.dataType.simpleString(), bool(f.nullable), depth
            inner = _struct_inside(f.dataType)
            if inner is not None:
                yield from walk(inner, path, depth + 1)

    yield from walk(schema, "", 1)


def schema_report(spark: SparkSession, schemas: Sequence[tuple[str, T.StructType]]) -> DataFrame:
    """One row per collection and field path, ordered by collection then path.

    Works on schema metadata only; the schemas themselves come from the scans
    (declared, or inferred by Spark's distributed JSON inference).
    """
    rows = [
        (name, path, dtype, nullable, depth)
        for name, schema in schemas
        for path, dtype, nullable, depth in schema_fields(schema)
    ]
    return small_frame(spark, sorted(rows), SCHEMA_REPORT_SCHEMA)


SCHEMA_DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("type_before", T.StringType(), True),
        T.StructField("type_after", T.StringType(), True),
        T.StructField("status", T.StringType(), False),
    ]
)


def compare_schemas(spark: SparkSession, before: T.StructType, after: T.StructType) -> DataFrame:
    """(path, type_before, type_after, status) for every field path of either schema.

    Status is 'added', 'removed', 'type_changed' or 'same'. Works on schema
    metadata; the schemas come from Spark's inference over all the data.
    """
    b = {path: dtype for path, dtype, _, _ in schema_fields(before)}
    a = {path: dtype for path, dtype, _, _ in schema_fields(after)}
    rows = []
    for path in sorted(set(b) | set(a)):
        tb, ta = b.get(path), a.get(path)
        if tb is None:
            status = "added"
        elif ta is None:
            status = "removed"
        elif tb != ta:
            status = "type_changed"
        else:
            status = "same"
        rows.append((path, tb, ta, status))
    return small_frame(spark, rows, SCHEMA_DRIFT_SCHEMA)


_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}
#: Paths a task counts before it hands them on; only data used as field names gets there.
_COUNTED_PATHS = 100_000


def _count_values(value, path: str, found: Counter) -> None:
    """Count what lies below an object or array by (path, kind); elements share the path of their array."""
    open_ = [(value, path)]
    while open_:
        value, path = open_.pop()
        if isinstance(value, list):
            open_ += [(v, path) for v in value if isinstance(v, (dict, list))]
            continue
        for name, inner in value.items():
            if inner is not None:
                own = f"{path}.{name}" if path else name
                found[own, _KINDS[type(inner)]] += 1
                if isinstance(inner, (dict, list)):
                    open_.append((inner, own))


def _counted_kinds(batches):
    columns = ["path", "kind", "occurrences", "documents"]
    rows = lambda occurrences, documents: pa.RecordBatch.from_pylist(
        [dict(zip(columns, (*key, n, documents[key]))) for key, n in occurrences.items()],
        pa.schema([("path", pa.string()), ("kind", pa.string()), ("occurrences", pa.int64()), ("documents", pa.int64())]),
    )
    occurrences, documents = Counter(), Counter()
    for batch in batches:
        for line in batch.column(0).to_pylist():
            try:
                document = json.loads(line)
            except (ValueError, RecursionError):
                continue
            if isinstance(document, dict):
                found = Counter()
                _count_values(document, "", found)
                occurrences.update(found)
                documents.update(found.keys())
        if len(occurrences) > _COUNTED_PATHS:
            yield rows(occurrences, documents)
            occurrences, documents = Counter(), Counter()
    yield rows(occurrences, documents)


def discover_json_fields(lines: DataFrame) -> DataFrame:
    """(path, kind, occurrences, documents) of every field in ``lines``, a table of one column with a JSON object in each row.

    No schema is assumed: a path that holds several kinds of value has a row for
    each. Fields of objects in an array stand under the array's path; array elements
    have no row of their own, nor have nulls. ``documents`` counts the lines with at
    least one such value. Lines that are no JSON object count for nothing; of a
    repeated field name in one object the last value counts. Every task adds up its
    own lines, so little more than the schema itself is shuffled.
    """
    return (
        lines.mapInArrow(_counted_kinds, "path string, kind string, occurrences long, documents long")
        .groupBy("path", "kind").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
    )
