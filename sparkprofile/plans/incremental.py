"""A suite run again after a delivery changed, reading only the files that are new or replaced.

The counts behind a suite's results add up over files, so they are kept for each
input file. A run counts the files it doesn't know, by name, size and modification
time, and adds up the counts of all files that are there now; what it kept of
replaced or removed files is passed over. Nothing that was kept is written again.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprofile.plans.suite import Suite, TablePlan, profile, shared_aggregate
from sparkprofile.sources.catalog import Dataset
from sparkprofile.sources.fs import list_data_files, path_exists

_FILE = "concat_ws(' ', _metadata.file_name, _metadata.file_size, unix_millis(_metadata.file_modification_time))"


def _kept_counts(dataset: Dataset, table: str, plan: TablePlan, nulls: str, kept: str) -> DataFrame:
    """The table's counts from those of its files; counts and keeps the ones that are missing first."""
    spark, home = dataset.spark, f"{kept.rstrip('/')}/{table}-{sha256(repr((plan, nulls)).encode()).hexdigest()[:16]}"
    files = {f"{name} {size} {time}": name for name, size, time in list_data_files(spark, dataset.path(table))}
    known = path_exists(spark, f"{home}/files")
    missing = files.keys() - ({r.part for r in spark.read.parquet(f"{home}/files").select("part").collect()} if known else set())
    if missing or not known:
        batch = uuid.uuid4().hex
        rows = dataset.files(table, sorted(files[f] for f in missing)) if missing else dataset.table(table)
        shared_aggregate(rows, plan, nulls, _FILE).write.parquet(f"{home}/counts/batch={batch}")
        # The list of its files makes a batch count; one that broke off has none.
        spark.createDataFrame([(f,) for f in sorted(missing)], "part string").coalesce(1).write.parquet(f"{home}/files/batch={batch}")
    now = spark.createDataFrame([(f,) for f in sorted(files)], "part string")
    batches = spark.read.parquet(f"{home}/files")
    counts = spark.read.parquet(f"{home}/counts").join(batches.select("batch").distinct(), "batch", "left_semi")
    # Rows without a file have no weight; they make the results of an empty table exist.
    current = counts.join(now, "part", "left_semi").unionByName(counts.where("part is null"))
    return current.groupBy("kind", "label", "v1", "v2", "num").agg(F.sum("cnt").alias("cnt"))


def incremental_profile(spark: SparkSession, root: str, suite: Suite, run_ts: datetime | str, kept: str) -> DataFrame:
    """The same metrics as :func:`sparkprofile.plans.suite.profile`, for tables that are folders of files under ``root``.

    ``kept`` is the folder with the counts of earlier runs; one run writes to it at a time.
    """
    dataset = Dataset(spark, root)
    return profile(dataset, suite, run_ts, lambda table, plan: _kept_counts(dataset, table, plan, suite.nulls, kept))
