"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 11


def sampled(df: DataFrame, key: str, rows: int, by: str | None = None) -> DataFrame:
    """About ``rows`` rows of ``df`` (of each value of ``by``) by a hash of ``key``; all if there are fewer.

    The same rows are drawn whatever the partitioning. Rows with null in ``by``
    are left out.
    """
    draw = F.pmod(F.xxhash64(F.lit(SEED), key), F.lit(1 << 30)) / float(1 << 30)
    if by is None:
        return df.where(draw < rows / max(1, df.count()))
    counts = df.where(F.col(by).isNotNull()).groupBy(by).count()
    share = F.broadcast(counts.select(F.col(by).alias("_by"), (F.lit(float(rows)) / F.col("count")).alias("_share")))
    return df.join(share, F.col(by) == F.col("_by")).where(draw < F.col("_share")).drop("_by", "_share")
