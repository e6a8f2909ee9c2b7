"""End to end: JSON part files -> compaction -> JSON scan -> two profile runs ->
history -> newest runs, comparison and a tab-separated report."""

import gzip
import json
import os
from pyspark.sql import types as T

SCHEMA = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("amount", T.DoubleType())]
)
# Invented funding rounds, with a null, an empty string, padding and a repeat.
BEFORE = [
    {"type": "seed", "amount": 10.0},
    {"type": "seed", "amount": 10.0},
    {"type": "angel", "amount": 40.0},
    {"type": " seed", "amount": None},
    {"type": "", "amount": 5.0},
    {"amount": 1.0},
]
AFTER = BEFORE + [{"type": "series-a", "amount": 100.0}, {"type": "angel", "amount": 3.0}]


def _write_parts(folder, rows):
    os.makedirs(folder, exist_ok=True)
    half = len(rows) // 2
    with open(os.path.join(folder, "part-00000"), "w") as fh:
        fh.write("".join(json.dumps(r) + "\n" for r in rows[:half]))
    with gzip.open(os.path.join(folder, "part-00001.gz"), "wt") as fh:
        fh.write("".join(json.dumps(r) + "\n" for r in rows[half:]))
    open(os.path.join(folder, "_SUCCESS"), "w").close()


def test_repartitioning_changes_no_count(spark, sf0001):
    from sparkprofile.operators.tables import histograms

    df = spark.read.parquet(f"{sf0001}/insider_transaction.parquet")
    a = sorted(tuple(r) for r in histograms(df, ["transaction_code", "insider_role"]).collect())
    b = sorted(tuple(r) for r in histograms(df.repartition(37), ["transaction_code", "insider_role"]).collect())
    assert a == b
