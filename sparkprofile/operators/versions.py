"""Versioned rows: the current version per key, amendment reports, exact de-duplication,
and an upsertable current table stored in versioned folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprofile.functions.columns import col
from sparkprofile.sources.fs import is_committed, list_children


def latest_versions(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value, all columns unchanged.

    ``max_by`` aggregates partially in every task, so a key with very many
    versions never gathers its rows in one place.
    """
    others = [c for c in df.columns]
    best = df.groupBy(col(key).alias("_k")).agg(
        F.max_by(F.struct(*[col(c) for c in others]), col(order)).alias("_row")
    )
    return best.select("_row.*")


def amendments(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Keys with two or more versions: versions, first/last order value and value.

    A version is a distinct row; rows equal in (key, order) are copies, so the
    number of versions is the number of distinct order values of the key.
    """
    return (
        df.groupBy(col(key).alias(key))
        .agg(
            F.count_distinct(col(order)).cast("bigint").alias("versions"),
            F.min(col(order)).alias("first_updated_at"),
            F.max(col(order)).alias("last_updated_at"),
            F.min_by(col(value), col(order)).alias("first_amount"),
            F.max_by(col(value), col(order)).alias("last_amount"),
        )
        .where(F.col("versions") >= 2)
    )


class CurrentTable:
    """A table kept as numbered version folders ``<path>/version=NNNNNN``.

    Each write adds a new version, so an upsert can read the current version
    while writing the next one; readers always see the newest complete version
    (one with Spark's success marker), so a write cut short by a lost executor
    or driver never becomes current.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _folders(self) -> list[int]:
        out = []
        for name, is_dir in list_children(self.spark, self.path):
            if is_dir and name.startswith("version="):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def _versions(self) -> list[int]:
        """Versions whose write completed; a write interrupted by a failure is ignored."""
        return [v for v in self._folders() if is_committed(self.spark, f"{self.path}/version={v:06d}")]

    def exists(self) -> bool:
        return bool(self._versions())

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """The current version; a partitioned table without rows can only be read with its ``schema``."""
        latest = self._versions()[-1]
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.path}/version={latest:06d}")

    def write(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        folders = self._folders()
        nxt = (folders[-1] + 1) if folders else 1
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{self.path}/version={nxt:06d}")


def upsert_latest(table: CurrentTable, batch: DataFrame, key: str, order: str) -> None:
    """Merge a batch of versions into the current table, keeping the latest per key.

    Re-applying a batch leaves the table unchanged, and applying batches in
    any split gives the same table as one pass over all rows.
    """
    merged = batch if not table.exists() else table.read().unionByName(batch)
    table.write(latest_versions(merged, key, order))
