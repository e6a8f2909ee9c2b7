"""Scalar column helpers.

All of them build Catalyst expressions, so they run inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote_name(name: str) -> str:
    """Backtick-quote a column name so that a dot is read literally, not as nesting."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A top-level column addressed literally by name."""
    return F.col(quote_name(name))


def array_length_or_zero(c: Column) -> Column:
    """Length of an array, counting a null array as 0."""
    return F.coalesce(F.array_size(c), F.lit(0))


def entity_names(df: DataFrame, entity_type: str) -> Column | None:
    """Array of the ``name`` fields of one entity-type column, or None if unusable.

    A collection read with inference may hold an absent field, an all-null field
    (typed string) or an always-empty array (typed array<string>); those carry no
    names and yield None, so callers treat them as empty.
    """
    if entity_type not in df.columns:
        return None
    dtype = df.schema[entity_type].dataType
    if not isinstance(dtype, T.ArrayType):
        return None
    element = dtype.elementType
    if isinstance(element, T.StructType) and "name" in element.fieldNames():
        return F.transform(col(entity_type), lambda e: e["name"].cast("string"))
    return None


def entity_length(df: DataFrame, entity_type: str) -> Column:
    """Array length of an entity-type column, 0 when null, absent or not an array."""
    if entity_type not in df.columns:
        return F.lit(0)
    if not isinstance(df.schema[entity_type].dataType, T.ArrayType):
        return F.lit(0)
    return array_length_or_zero(col(entity_type))


def normal_form_simple(c: Column) -> Column:
    """Lower case with leading and trailing white space removed, no-break spaces included."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def number_text(c: Column) -> Column:
    """A double as the shortest text that reads back as the same value.

    Spark's cast to string follows the JVM rendering: at least one fractional
    digit ('10.0') and scientific form ('1.2345E7') at or above 10^7 or below
    10^-3.
    """
    return c.cast("double").cast("string")
