"""Intermediate tables in the cluster's shared folder, and a filter of fixed size."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprofile.session import fresh_dir

#: Folders written since the innermost :func:`stored_result` began, or None outside of one.
_WORKING: ContextVar[list[str] | None] = ContextVar("working_tables", default=None)

#: Bits of the filter that :func:`likely_in` broadcasts: 2**24 bits in 2**18 rows.
FILTER_BITS = 24


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The written table survives the loss of executors, is computed once however
    often it is read, and lets Spark split a hot key when it is joined.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    if _WORKING.get() is not None:
        _WORKING.get().append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_result(spark: SparkSession, make: Callable[[], DataFrame], label: str) -> DataFrame:
    """Like :func:`stored`, for what ``make`` returns; the tables that ``make`` stored on the way are deleted after it."""
    working: list[str] = []
    outer = _WORKING.set(working)
    path = fresh_dir(spark, label)
    try:
        df = make()
        df.write.parquet(path)
    finally:
        _WORKING.reset(outer)
        for folder in working:
            made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            made.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(made, True)
    return spark.read.schema(df.schema).parquet(path)


def row_locator(*columns: str) -> Column:
    """A 64-bit value that finds a row again in a second scan of the same table."""
    return F.xxhash64(*columns)


def located_rows(docs: DataFrame) -> DataFrame:
    """(locator, row): every row of ``docs`` (doc_id, text and any others) packed, so that no name can clash."""
    return docs.select(row_locator("doc_id", "text").alias("locator"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))


def likely_in(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` (long) may be in ``keys``; none that is in ``keys`` is lost.

    A bitmap with one bit per hash value spares the later exact join most of the
    rows it would shuffle. The broadcast bitmap has at most 2**18 rows whatever
    the size of ``keys``; with very many keys it only lets more rows through.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << FILTER_BITS))
    bits = (
        keys.select(slot(F.col(column)).alias("_slot"))
        .groupBy(F.shiftright("_slot", 6).alias("_word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(_slot % 64 as int)))").alias("_bits"))
    )
    return (
        df.withColumn("_slot", slot(F.col(column)))
        .withColumn("_word", F.shiftright("_slot", 6))
        .join(F.broadcast(bits), "_word")
        .where(F.expr("(shiftrightunsigned(_bits, cast(_slot % 64 as int)) & 1L) = 1L"))
        .drop("_word", "_slot", "_bits")
    )
