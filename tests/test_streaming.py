"""Incremental profiles over files arriving in waves, with restarts from the checkpoint."""

from datetime import datetime

from pyspark.sql import functions as F

from sparkprofile.operators.tables import histogram
from sparkprofile.schemas import TABLE_SCHEMAS
from sparkprofile.streaming import profiles


def _waves(df, n):
    tagged = df.withColumn("_w", F.abs(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])) % n)
    return [tagged.where(F.col("_w") == i).drop("_w") for i in range(n)]


def test_stream_histogram_survives_restarts(spark, sf0001, workdir):
    df = spark.read.schema(TABLE_SCHEMAS["insider_transaction"]).parquet(f"{sf0001}/insider_transaction.parquet")
    src = f"{workdir}/src"
    result = None
    for wave in _waves(df, 3):
        wave.write.mode("append").parquet(src)
        result = profiles.stream_histogram(spark, src, "insider_transaction", "transaction_code", f"{workdir}/run")
    # Running again with no new files changes nothing (no file is counted twice).
    again = profiles.stream_histogram(spark, src, "insider_transaction", "transaction_code", f"{workdir}/run")
    want = sorted(tuple(r) for r in histogram(df, "transaction_code").collect())
    assert sorted(tuple(r) for r in result.collect()) == want
    assert sorted(tuple(r) for r in again.collect()) == want


def test_stream_dedup_delivers_each_key_once(spark, sf0001, workdir):
    df = spark.read.schema(TABLE_SCHEMAS["insider_transaction"]).parquet(f"{sf0001}/insider_transaction.parquet")
    src, dst = f"{workdir}/src", f"{workdir}/dst"
    for wave in _waves(df, 2):
        wave.write.mode("append").parquet(src)
        out = profiles.stream_dedup(spark, src, "insider_transaction", "transaction_id", dst, f"{workdir}/run")
    # Copies arriving again in a later file are dropped too.
    df.limit(5).write.mode("append").parquet(src)
    out = profiles.stream_dedup(spark, src, "insider_transaction", "transaction_id", dst, f"{workdir}/run")
    assert out.count() == df.select("transaction_id").distinct().count()
    assert out.groupBy("transaction_id").count().where("count > 1").count() == 0


def test_stream_daily_filings_split_on_time_and_late(spark, workdir):
    rows = [
        (1, datetime(2015, 1, 1), datetime(2015, 1, 2)),
        (2, datetime(2015, 1, 1), datetime(2015, 3, 1)),
        (3, datetime(2015, 1, 2), datetime(2015, 1, 3)),
        (3, datetime(2015, 1, 2), datetime(2015, 1, 3)),
    ]
    schema = TABLE_SCHEMAS["insider_transaction"]
    df = spark.createDataFrame(rows, "transaction_id bigint, transaction_date timestamp, filed_at timestamp")
    full = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schema.fields])
    src = f"{workdir}/src"
    full.coalesce(1).write.parquet(src)
    out = {str(r.trade_day): (r.on_time, r.late) for r in profiles.stream_daily_filings(spark, src, f"{workdir}/run").collect()}
    assert out == {"2015-01-01": (1, 1), "2015-01-02": (2, 0)}


def test_stream_compaction_keeps_every_line_once(spark, workdir):
    src, dst = f"{workdir}/src", f"{workdir}/dst"
    lines = [f"line {i}" for i in range(50)] + ["line 1"]
    spark.createDataFrame([(x,) for x in lines[:20]], "value string").write.text(src)
    profiles.stream_compaction(spark, src, dst, f"{workdir}/run")
    spark.createDataFrame([(x,) for x in lines[20:]], "value string").write.mode("append").text(src)
    out = profiles.stream_compaction(spark, src, dst, f"{workdir}/run")
    assert sorted(r.line for r in out.collect()) == sorted(lines)


def test_stream_histogram_publishing_only_changes(spark, sf0001, workdir):
    df = spark.read.schema(TABLE_SCHEMAS["insider_transaction"]).parquet(f"{sf0001}/insider_transaction.parquet")
    src = f"{workdir}/src"
    for wave in _waves(df, 3):
        wave.write.mode("append").parquet(src)
        result = profiles.stream_histogram(spark, src, "insider_transaction", "transaction_code",
                                           f"{workdir}/run", publish="changes")
    want = sorted(tuple(r) for r in histogram(df, "transaction_code").collect())
    assert sorted(tuple(r) for r in result.collect()) == want


def test_daily_filings_do_not_depend_on_arrival_order(spark, workdir):
    schema = TABLE_SCHEMAS["insider_transaction"]
    src, out = f"{workdir}/src", None
    for year in (2016, 2016, 2012):
        day = spark.createDataFrame([(datetime(year, 1, 1), datetime(year, 1, 2))], "transaction_date timestamp, filed_at timestamp")
        day.select(*[F.col(f.name) if f.name in day.columns else F.lit(None).cast(f.dataType).alias(f.name)
                     for f in schema.fields]).write.mode("append").parquet(src)
        out = profiles.stream_daily_filings(spark, src, f"{workdir}/run")
    assert sorted((r.trade_day.year, r.on_time, r.late) for r in out.collect()) == [(2012, 1, 0), (2016, 2, 0)]
