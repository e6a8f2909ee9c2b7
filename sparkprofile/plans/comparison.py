"""Comparison of two deliveries of the concept tables, before the new one is accepted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprofile.operators.changes import record_changes
from sparkprofile.schemas import CONCEPT_TABLES
from sparkprofile.session import fresh_dir
from sparkprofile.sources.catalog import Dataset

#: Columns that identify a record, where the first column alone does not.
RECORD_KEYS = {"funding_round": ("funding_round_id", "updated_at")}


def delivery_changes(
    spark: SparkSession, old: Dataset, new: Dataset, tables: Sequence[str] = CONCEPT_TABLES, out: str | None = None
) -> DataFrame:
    """(table_name, change, column_name, records): how many records were added, removed or changed in each column.

    Every single change is written below ``out`` (Parquet, one folder for each table)
    with the record it belongs to and the old and new value; the counts are read from
    there. See :func:`record_changes` for the columns.
    """
    out = out or fresh_dir(spark, "delivery-changes")
    changes = None
    for name in tables:
        before = old.table(name)
        part = record_changes(before, new.table(name), RECORD_KEYS.get(name, before.columns[:1])).select(F.lit(name).alias("table_name"), "*")
        changes = part if changes is None else changes.unionByName(part)
    changes.write.partitionBy("table_name").parquet(out)
    return (
        spark.read.schema(changes.schema).parquet(out)
        .groupBy("table_name", "change", "column_name").agg(F.count("*").alias("records"))
    )
