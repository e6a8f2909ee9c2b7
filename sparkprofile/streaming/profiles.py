"""Incremental profiles over arriving files.

Each function reads a folder of arriving files as a stream, keeps its running
aggregates in the checkpointed state store, publishes after every micro-batch,
and returns the newest published result. Calling it again after more files
arrive continues from the checkpoint. The aggregations are the batch
operators' own expressions, so the final result equals the batch profile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprofile.functions.columns import col, entity_length
from sparkprofile.functions.frames import empty_frame
from sparkprofile.functions.time import utc_day
from sparkprofile.operators.documents import info_field
from sparkprofile.schemas import ENTITY_TYPES, TABLE_SCHEMAS
from sparkprofile.sources.fs import path_exists
from sparkprofile.streaming.runner import (
    read_snapshot,
    read_stream,
    read_upserts,
    run_available,
    snapshot_sink,
    upsert_sink,
)


def _paths(work: str) -> tuple[str, str]:
    work = work.rstrip("/")
    return f"{work}/checkpoint", f"{work}/out"


def _publish(spark: SparkSession, agg: DataFrame, keys: Sequence[str], work: str, publish: str):
    """Run a keyed streaming aggregation and return its newest published result.

    ``publish='snapshot'`` writes the complete result after every micro-batch;
    ``publish='changes'`` writes only the keys a micro-batch changed (update
    mode), which keeps each batch's output proportional to what changed when
    the state is very large; readers then keep the newest row per key.
    """
    checkpoint, out = _paths(work)
    if publish == "snapshot":
        run_available(agg, checkpoint, snapshot_sink(out))
        return read_snapshot(spark, out, agg.schema)
    if publish == "changes":
        run_available(agg, checkpoint, upsert_sink(out), output_mode="update")
        return read_upserts(spark, out, agg.schema, list(keys))
    raise ValueError(f"publish must be 'snapshot' or 'changes', not {publish!r}")


def _with_every(spark: SparkSession, result: DataFrame, key: str, names: Sequence[str], value: str) -> DataFrame:
    """One row per listed name; names without rows count 0."""
    listed = spark.range(1).select(F.explode(F.array(*map(F.lit, names))).alias(key))
    return listed.join(result, key, "left").select(key, F.coalesce(value, F.lit(0).cast("bigint")).alias(value))


def stream_row_counts(
    spark: SparkSession, sources: dict[str, str], work: str, fmt: str = "parquet"
) -> DataFrame:
    """(concept, row_count) of several tables whose files arrive in their own folders."""
    streams = []
    for name, folder in sources.items():
        s = read_stream(spark, folder, TABLE_SCHEMAS[name], fmt)
        streams.append(s.select(F.lit(name).alias("concept")))
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    counts = union.groupBy("concept").agg(F.count(F.lit(1)).alias("row_count"))
    checkpoint, out = _paths(work)
    run_available(counts, checkpoint, snapshot_sink(out))
    return _with_every(spark, read_snapshot(spark, out, counts.schema), "concept", list(sources), "row_count")


def stream_histogram(
    spark: SparkSession, folder: str, table: str, prop: str, work: str, fmt: str = "parquet",
    publish: str = "snapshot",
) -> DataFrame:
    """(value, count): the exact histogram of ``prop``, published after every micro-batch."""
    s = read_stream(spark, folder, TABLE_SCHEMAS[table], fmt)
    h = (
        s.where(col(prop).isNotNull())
        .groupBy(col(prop).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _publish(spark, h, ["value"], work, publish)


def stream_pair_histogram(
    spark: SparkSession, folder: str, table: str, a: str, b: str, work: str, fmt: str = "parquet",
    publish: str = "snapshot",
) -> DataFrame:
    """(value_1, value_2, count): the exact pair histogram, published after every micro-batch."""
    s = read_stream(spark, folder, TABLE_SCHEMAS[table], fmt)
    h = (
        s.where(col(a).isNotNull() & col(b).isNotNull())
        .groupBy(col(a).cast("string").alias("value_1"), col(b).cast("string").alias("value_2"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _publish(spark, h, ["value_1", "value_2"], work, publish)


def stream_entity_totals(
    spark: SparkSession, folder: str, work: str, types: Sequence[str] = ENTITY_TYPES,
    fmt: str = "parquet",
) -> DataFrame:
    """(entity_type, instances): running sums of entity array lengths per type."""
    s = read_stream(spark, folder, TABLE_SCHEMAS["fused_entity_doc"], fmt)
    per_row = s.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(t).alias("entity_type"), entity_length(s, t).alias("n"))
                    for t in types
                ]
            )
        )
    )
    totals = per_row.groupBy("entity_type").agg(F.sum("n").cast("bigint").alias("instances"))
    checkpoint, out = _paths(work)
    run_available(totals, checkpoint, snapshot_sink(out))
    return _with_every(spark, read_snapshot(spark, out, totals.schema), "entity_type", types, "instances")


def stream_instrumentation_summary(
    spark: SparkSession, folder: str, work: str, fmt: str = "parquet"
) -> DataFrame:
    """One row: records and the totals and means of running time, annotations and size."""
    s = read_stream(spark, folder, TABLE_SCHEMAS["annotated_doc"], fmt)
    ms, ann, chars = (
        info_field("runningTimeMS"),
        info_field("numAnnotationsTotal"),
        info_field("documentSizeChars"),
    )
    # Sums and non-null counts are kept as state; means are derived from them.
    state = s.agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(ms).alias("total_ms"), F.count(ms).alias("n_ms"),
        F.sum(ann).alias("total_annotations"), F.count(ann).alias("n_annotations"),
        F.sum(chars).alias("total_chars"), F.count(chars).alias("n_chars"),
    )
    checkpoint, out = _paths(work)
    run_available(state, checkpoint, snapshot_sink(out))
    raw = read_snapshot(spark, out, state.schema)
    zero = F.lit(0).cast("bigint")

    def mean(total, n):
        return F.when(F.col(n) > 0, F.col(total) / F.col(n))

    return raw.select(
        F.col("records").cast("bigint").alias("records"),
        F.coalesce(F.col("total_ms"), zero).alias("total_ms"),
        mean("total_ms", "n_ms").alias("avg_ms"),
        F.coalesce(F.col("total_annotations"), zero).alias("total_annotations"),
        mean("total_annotations", "n_annotations").alias("avg_annotations"),
        F.coalesce(F.col("total_chars"), zero).alias("total_chars"),
        mean("total_chars", "n_chars").alias("avg_chars"),
    )


def stream_annotation_totals(
    spark: SparkSession, folder: str, work: str, fmt: str = "parquet", publish: str = "snapshot"
) -> DataFrame:
    """(annotation_type, instances): running sums per exact annotation type (null a group)."""
    s = read_stream(spark, folder, TABLE_SCHEMAS["annotated_doc"], fmt)
    totals = (
        s.select(F.inline(info_field("numAnnotationsPerType")))
        .groupBy(F.col("annotationType").alias("annotation_type"))
        .agg(F.coalesce(F.sum("numAnnotations"), F.lit(0).cast("bigint")).alias("instances"))
    )
    return _publish(spark, totals, ["annotation_type"], work, publish)


def stream_compaction(spark: SparkSession, folder: str, dst: str, work: str) -> DataFrame:
    """Copy every line of part files arriving in ``folder`` into right-sized files under ``dst``.

    Each micro-batch is rebalanced to the advisory partition size and written to
    its own epoch folder (replaced if the epoch is retried), so every line lands
    exactly once even across stops and restarts. Returns the destination's lines.
    """
    lines = (
        spark.readStream.format("text")
        .option("pathGlobFilter", "part*")
        .option("lineSep", "\n")
        .load(folder)
    )

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.hint("rebalance").write.mode("overwrite").option("lineSep", "\n").text(
            f"{dst.rstrip('/')}/epoch={epoch_id:012d}"
        )

    checkpoint, _ = _paths(work)
    run_available(lines, checkpoint, write, output_mode="append")
    if not path_exists(spark, dst):
        return empty_frame(spark, "line string")
    return spark.read.option("lineSep", "\n").text(dst).select(F.col("value").alias("line"))


LATE_AFTER_DAYS = 30


def stream_daily_filings(
    spark: SparkSession,
    folder: str,
    work: str,
    late_after_days: int = LATE_AFTER_DAYS,
    fmt: str = "parquet",
) -> DataFrame:
    """(trade_day, on_time, late): trades per UTC trade day, split by filing delay.

    Every micro-batch writes its own counts by day (replaced if it is retried),
    and reading adds them up. So the result is exact in any order of arrival,
    however late a trade is, and no state grows with the days seen.
    """
    s = read_stream(spark, folder, TABLE_SCHEMAS["insider_transaction"], fmt)
    late = (
        F.unix_micros(F.col("filed_at")) - F.unix_micros(F.col("transaction_date"))
    ) > F.lit(late_after_days * 86_400_000_000)
    trades = s.where(F.col("transaction_date").isNotNull()).select(
        utc_day(F.col("transaction_date")).alias("trade_day"), late.alias("is_late")
    )
    checkpoint, out = _paths(work)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.groupBy("trade_day").agg(
            F.count(F.when(~F.col("is_late"), 1)).alias("on_time"),
            F.count(F.when(F.col("is_late"), 1)).alias("late"),
        ).write.mode("overwrite").parquet(f"{out}/epoch={epoch_id:012d}")

    run_available(trades, checkpoint, write, output_mode="append")
    schema = "trade_day date, on_time bigint, late bigint"
    if not path_exists(spark, out):
        return empty_frame(spark, schema)
    return (
        spark.read.schema(schema).parquet(out).groupBy("trade_day")
        .agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))
    )


def stream_dedup(
    spark: SparkSession,
    folder: str,
    table: str,
    key: str,
    dst: str,
    work: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Deliver each key once: drop repeated keys and append new rows to a Parquet table.

    Seen keys live in the checkpointed state store; the file sink commits each
    micro-batch exactly once, so a restart never emits a row twice.
    """
    s = read_stream(spark, folder, TABLE_SCHEMAS[table], fmt)
    checkpoint, _ = _paths(work)
    run_available(s.dropDuplicates([key]), checkpoint, output_mode="append", file_sink=("parquet", dst))
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(dst)
