"""Running incremental profiles with Structured Streaming.

Sources are folders where files of a table arrive; progress and state live in a
checkpoint folder, so a stopped query restarts where it left off and never
counts a file twice. Results are published by epoch-idempotent sinks:

* ``snapshot`` sinks write the complete, updated result of every micro-batch to
  ``<out>/epoch=<n>``; a retried epoch overwrites its own folder, and readers
  take the newest epoch.
* ``upsert`` sinks append the rows changed in a micro-batch under
  ``<out>/epoch=<n>``; readers keep the newest row per key.

State is kept in the RocksDB state store, which spills to local disk and is
snapshotted to the checkpoint, so large state does not have to fit in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprofile.functions.frames import empty_frame
from sparkprofile.sources.fs import is_committed, list_children

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of files arriving in ``folder`` (declared schema, no inference)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def _epoch_path(out: str, epoch_id: int) -> str:
    return f"{out.rstrip('/')}/epoch={epoch_id:012d}"


def snapshot_sink(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer publishing the full result of each epoch (idempotent per epoch)."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_epoch_path(out, epoch_id))

    return write


def upsert_sink(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer appending each epoch's changed rows (idempotent per epoch)."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_epoch_path(out, epoch_id))

    return write


def _epochs(spark: SparkSession, out: str) -> list[str]:
    """Published epoch folders whose write completed."""
    return [
        name
        for name, is_dir in list_children(spark, out)
        if is_dir and name.startswith("epoch=") and is_committed(spark, f"{out.rstrip('/')}/{name}")
    ]


def read_snapshot(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The newest published snapshot (empty with ``schema`` before the first epoch)."""
    epochs = _epochs(spark, out)
    if not epochs:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(f"{out.rstrip('/')}/{max(epochs)}")


def read_upserts(spark: SparkSession, out: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The newest row per key over all published epochs."""
    if not _epochs(spark, out):
        return empty_frame(spark, schema)
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    root = out.rstrip("/")
    paths = [f"{root}/{name}" for name in _epochs(spark, out)]
    rows = spark.read.schema(full).option("basePath", root).parquet(*paths)
    latest = rows.groupBy(*keys).agg(F.max("epoch").alias("epoch"))
    return rows.join(latest, [*keys, "epoch"], "left_semi").select(*schema.fieldNames())


def run_available(
    stream: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "complete",
    file_sink: tuple[str, str] | None = None,
    name: str | None = None,
) -> None:
    """Process every file available now, then stop (restartable from ``checkpoint``).

    Either ``sink`` (a foreachBatch function) or ``file_sink`` (format, path) for
    Spark's exactly-once file sink.
    """
    use_rocksdb_state(stream.sparkSession)
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if file_sink is not None:
        fmt, path = file_sink
        writer = writer.format(fmt).option("path", path)
    else:
        writer = writer.foreachBatch(sink)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
