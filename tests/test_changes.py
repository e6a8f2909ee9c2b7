"""Changes between two versions of a table against hand-written values."""

import json

from sparkprofile.operators.changes import record_changes
from sparkprofile.plans.comparison import delivery_changes
from sparkprofile.sources.catalog import Dataset


def test_every_kind_of_change(spark):
    schema = "id long, day string, name string, `a.b` double"
    old = spark.createDataFrame([(1, "m", "x", 1.0), (1, "m", "x", 1.0), (1, "t", None, 1.0), (2, "m", "x", None), (3, "m", "gone", None), (None, "m", "x", 0.0)], schema)
    new = spark.createDataFrame([(1, "m", "x ", None), (1, "t", "", 1.0), (2, "m", "x", None), (4, "m", "new", 2.0), (None, "m", "y", 0.0)], schema)
    got = {(json.loads(r.record)["id"], json.loads(r.record)["day"], r.change, r.column_name, r.old_value, r.new_value) for r in record_changes(old, new, ["id", "day"]).collect()}
    assert got == {
        (1, "m", "altered", "name", "x", "x "), (1, "m", "emptied", "a.b", "1.0", None), (1, "t", "filled", "name", None, ""),
        (3, "m", "removed", None, '{"id":3,"day":"m","name":"gone"}', None),
        (4, "m", "added", None, None, '{"id":4,"day":"m","name":"new","a.b":2.0}'),
        (None, "m", "altered", "name", "x", "y"),
    }
    assert record_changes(old, old.unionByName(old), ["id", "day"]).count() == 0
    assert record_changes(old.limit(0), old, ["id"]).where("change = 'added'").count() == 4


def test_values_that_move_between_columns_and_new_columns(spark):
    old = spark.createDataFrame([(1, None, "x")], "id long, a string, b string")
    new = spark.createDataFrame([(1, "x", None, 7)], "id long, a string, b string, c long")
    got = sorted(tuple(r)[1:] for r in record_changes(old, new, ["id"]).collect())
    assert got == [("emptied", "b", "x", None), ("filled", "a", None, "x"), ("filled", "c", None, "7")]


def test_delivery_is_written_and_counted(spark, workdir):
    rows = lambda *values: spark.createDataFrame(list(values), "funding_round_id long, updated_at string, type string")
    old = Dataset.from_frames(spark, {"funding_round": rows((1, "2014", "a"), (1, "2015", "b"), (2, "2014", "a"))})
    new = Dataset.from_frames(spark, {"funding_round": rows((1, "2014", "a"), (1, "2015", "c"), (2, "2014", "c"))})
    counts = delivery_changes(spark, old, new, ["funding_round"], f"{workdir}/changes")
    assert [tuple(r) for r in counts.collect()] == [("funding_round", "altered", "type", 2)]
    assert spark.read.parquet(f"{workdir}/changes").where("new_value = 'c'").count() == 2
