"""Small DataFrames of known rows, built on the JVM side.

Used for results that are a handful of values computed from metadata or from
a few aggregated numbers (schema reports, clipping results). Building them as
one SQL expression avoids shipping Python objects to executors and never needs
Python worker processes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sql_literal(value) -> str:
    """SQL text of a Python scalar (None, bool, int, float or str)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "CAST('NaN' AS DOUBLE)"
        if math.isinf(value):
            return "CAST('Infinity' AS DOUBLE)" if value > 0 else "CAST('-Infinity' AS DOUBLE)"
        return repr(value) + "D"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return "'" + text + "'"


def small_frame(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """A DataFrame of ``rows`` with ``schema``, built from literals on the JVM side."""
    if not rows:
        return spark.range(0).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
    structs = []
    for row in rows:
        fields = ", ".join(
            f"'{f.name}', CAST({sql_literal(v)} AS {f.dataType.simpleString()})"
            for f, v in zip(schema.fields, row)
        )
        structs.append(f"named_struct({fields})")
    return spark.range(1).select(F.expr(f"inline(array({', '.join(structs)}))"))


def empty_frame(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """An empty DataFrame with ``schema`` (a StructType or 'name type, ...' text)."""
    if isinstance(schema, str):
        cols = [part.strip().split(None, 1) for part in schema.split(",")]
        return spark.range(0).selectExpr(*[f"CAST(NULL AS {t}) AS `{n}`" for n, t in cols])
    return small_frame(spark, [], schema)
