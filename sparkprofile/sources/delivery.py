"""Loading a raw JSON Lines delivery: typed tables, and a quarantine for lines that break the declared schema.

Each table is read once and written once, as a new version with one folder for
each outcome: loaded lines as typed columns, rejected lines as they came. A
version becomes current when it is complete, so a load that is run again replaces
the earlier one and a load that breaks off changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprofile.functions.columns import col
from sparkprofile.functions.frames import small_frame
from sparkprofile.operators.versions import CurrentTable
from sparkprofile.sources.json_scan import CORRUPT_COLUMN, read_lines

LOADED = "loaded"
#: Columns beside the declared fields. The space in front keeps them apart from any field's name.
_OUTCOME, _LINE = T.StructField(" outcome", T.StringType()), T.StructField(" line", T.StringType())
#: What can become of a line; the first that applies counts.
OUTCOMES = ("malformed", "missing_key", "wrong_type", LOADED)


def _is_text(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(True))


def checked_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Every line (``value``) with its outcome, its typed fields as ``record``, and the line itself if it was rejected.

    A line is ``malformed`` unless it is one complete JSON object; the first field
    of ``schema`` is the key. A text field takes strings only. Null and absent fields
    other than the key are no fault, fields that are not declared are left out.
    """
    declared = T.StructType([*schema.fields, T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    key = schema.fields[0].name
    at = lambda name: F.variant_get("tree", "$[\"" + name.replace("\\", "\\\\").replace("\"", "\\\"") + "\"]", "variant")
    is_object = F.schema_of_variant("tree").startswith("OBJECT")
    fits = F.col(f"record.{CORRUPT_COLUMN}").isNull()
    for name in texts:
        fits = fits & _is_text(at(name))
    outcome = (
        F.when(F.col("tree").isNull() | ~is_object, OUTCOMES[0])
        .when(at(key).isNull() | F.is_variant_null(at(key)), OUTCOMES[1])
        .when(~fits, OUTCOMES[2])
        .otherwise(LOADED)
    )
    return (
        lines.select(
            "value", F.try_parse_json("value").alias("tree"),
            F.from_json("value", declared, {"columnNameOfCorruptRecord": CORRUPT_COLUMN, "mode": "PERMISSIVE"}).alias("record"),
        )
        .withColumn("outcome", outcome)
        .select("outcome", F.when(F.col("outcome") != LOADED, F.col("value")).alias("line"), "record")
    )


def load_delivery(spark: SparkSession, source: str, target: str, schemas: Mapping[str, T.StructType]) -> DataFrame:
    """Load ``<source>/<table>_table.json`` of every table in ``schemas`` under ``target``.

    Returns (table_name, outcome, lines), four rows a table. See :func:`loaded_table`
    and :func:`quarantined_lines` for what was written.
    """
    counts = None
    for name, schema in schemas.items():
        checked = checked_lines(read_lines(spark, f"{source.rstrip('/')}/{name}_table.json"), schema)
        fields = [F.when(F.col("outcome") == LOADED, F.col("record")[f.name]).alias(f.name) for f in schema.fields]
        stored = CurrentTable(spark, f"{target.rstrip('/')}/{name}")
        stored.write(checked.select(F.col("line").alias(_LINE.name), F.col("outcome").alias(_OUTCOME.name), *fields), (_OUTCOME.name,))
        part = stored.read(T.StructType([_OUTCOME])).groupBy(col(_OUTCOME.name).alias("outcome")).agg(F.count("*").alias("lines")).select(F.lit(name).alias("table_name"), "*")
        counts = part if counts is None else counts.unionByName(part)
    every = small_frame(spark, [(t, o) for t in schemas for o in OUTCOMES], T.StructType().add("table_name", "string").add("outcome", "string"))
    return every.join(counts, ["table_name", "outcome"], "left").select("table_name", "outcome", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))


def loaded_table(spark: SparkSession, target: str, name: str, schema: T.StructType) -> DataFrame:
    """The typed rows of one loaded table."""
    stored = CurrentTable(spark, f"{target.rstrip('/')}/{name}").read(T.StructType([*schema.fields, _OUTCOME]))
    return stored.where(col(_OUTCOME.name) == LOADED).drop(_OUTCOME.name)


def quarantined_lines(spark: SparkSession, target: str, name: str) -> DataFrame:
    """(table_name, outcome, line): the rejected lines of one table, unchanged."""
    stored = CurrentTable(spark, f"{target.rstrip('/')}/{name}").read(T.StructType([_LINE, _OUTCOME]))
    return stored.where(col(_OUTCOME.name) != LOADED).select(
        F.lit(name).alias("table_name"), col(_OUTCOME.name).alias("outcome"), col(_LINE.name).alias("line")
    )
