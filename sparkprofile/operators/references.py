"""Which columns hold values of which others, for all columns of all tables at once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprofile.functions.columns import quote_name
from sparkprofile.functions.frames import empty_frame, small_frame

#: Columns whose membership one 64-bit number holds.
_WORD = 64
_COLUMN = T.StructType().add("id", "integer").add("table_name", "string").add("column_name", "string")
_RESULT = (
    "from_table string, from_column string, to_table string, to_column string, "
    "distinct_values bigint, matched_values bigint, coverage double"
)


def _comparable(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.LongType, T.StringType))


def _cell(column: int, value: str, dtype: T.DataType) -> str:
    """A value with the bit of its column; texts are held by two independent 64-bit hashes."""
    is_text = isinstance(dtype, T.StringType)
    a, b = (f"xxhash64({value})", f"xxhash64(1, {value})") if is_text else (value, "0L")
    return (
        f"if({value} is null, null, named_struct('is_text', {str(is_text).lower()}, 'a', {a}, 'b', {b}, "
        f"'word', {column // _WORD}, 'bit', shiftleft(1L, {column % _WORD})))"
    )


def column_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(from_table, from_column, to_table, to_column, distinct_values, matched_values, coverage).

    One row for every ordered pair of columns of one type (text or bigint) that share
    a value. ``distinct_values`` counts the values of the first column, ``matched_values``
    those that the second holds too, ``coverage`` is their ratio. Text and bigint fields
    of the structs in an array column take part as ``<array>.<field>``. Nulls are no
    values; texts are compared exactly.

    Each table is scanned once. A value is reduced to the set of columns that hold it,
    first within each task, so a value in a third of all rows costs one row per task.
    All pairs then follow from how often each set occurs, never from pairs of rows.
    """
    columns, cells = [], None
    for table, df in tables.items():
        single, repeated = [], []
        for f in df.schema.fields:
            name = quote_name(f.name)
            if _comparable(f.dataType):
                single.append(_cell(len(columns), name, f.dataType))
                columns.append((len(columns), table, f.name))
            elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
                for inner in filter(lambda i: _comparable(i.dataType), f.dataType.elementType.fields):
                    value = _cell(len(columns), f"element.{quote_name(inner.name)}", inner.dataType)
                    repeated.append(f"coalesce(transform({name}, element -> {value}), array())")
                    columns.append((len(columns), table, f"{f.name}.{inner.name}"))
        if single or repeated:
            every = ", ".join([f"array({', '.join(single)})", *repeated])
            part = df.select(F.expr(f"explode(concat({every}))").alias("cell")).where("cell is not null").select("cell.*")
            cells = part if cells is None else cells.unionByName(part)
    spark = next(iter(tables.values())).sparkSession
    if cells is None:
        return empty_frame(spark, _RESULT)

    words = [f"word_{i}" for i in range((len(columns) - 1) // _WORD + 1)]
    holders = cells.groupBy("is_text", "a", "b").agg(
        *(F.expr(f"bit_or(if(word = {i}, bit, 0L))").alias(w) for i, w in enumerate(words))
    )
    members = F.expr(
        f"filter(sequence(0, {len(columns) - 1}), c -> getbit(array({', '.join(words)})[cast(c div {_WORD} as int)], c % {_WORD}) = 1)"
    )
    shared = (
        holders.groupBy(*words).agg(F.count("*").alias("n")).select("n", members.alias("members"))
        .select("n", "members", F.explode("members").alias("id")).select("n", "id", F.explode("members").alias("other"))
        .groupBy("id", "other").agg(F.sum("n").alias("n"))
        .groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("other", "n"))).alias("shared"))
        .select("id", F.col("shared")[F.col("id")].alias("distinct_values"), F.explode("shared").alias("other", "matched_values"))
        .where("id != other")
    )
    names = small_frame(spark, columns, _COLUMN)
    side = lambda key, prefix: names.select(
        F.col("id").alias(key), F.col("table_name").alias(f"{prefix}_table"), F.col("column_name").alias(f"{prefix}_column")
    )
    return shared.join(side("id", "from"), "id").join(side("other", "to"), "other").select(
        "from_table", "from_column", "to_table", "to_column", "distinct_values", "matched_values",
        (F.col("matched_values") / F.col("distinct_values")).alias("coverage"),
    )
