"""Scans, schema reports and compaction of part-file folders."""

import gzip
import os

import pytest
from pyspark.sql import types as T

from sparkprofile.schemas import TABLE_SCHEMAS
from sparkprofile.sources.json_scan import infer_json_schema, read_json_lines
from sparkprofile.sources.schema_report import compare_schemas, schema_fields, schema_report


def _part_folder(root, name, lines_plain, lines_gz):
    folder = os.path.join(root, name)
    os.makedirs(os.path.join(folder, "_logs"), exist_ok=True)
    with open(os.path.join(folder, "part-0"), "w") as fh:
        fh.write("".join(x + "\n" for x in lines_plain))
    with gzip.open(os.path.join(folder, "part-1.gz"), "wt") as fh:
        fh.write("".join(x + "\n" for x in lines_gz))
    for extra in ("_SUCCESS", "notes", os.path.join("_logs", "log.txt")):
        with open(os.path.join(folder, extra), "w") as fh:
            fh.write("not data\n")
    return folder


def test_permissive_scan_keeps_malformed_lines(spark, workdir):
    folder = os.path.join(workdir, "t")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0"), "w") as fh:
        # A malformed line and a blank line, made up for the test.
        fh.write('{"sentiment_id": 1, "category": " Moat "}\n{broken\n\n{"sentiment_id": 2}\n')
    df = read_json_lines(spark, folder, TABLE_SCHEMAS["market_sentiment"])
    rows = sorted(df.collect(), key=lambda r: (r.sentiment_id is None, r.sentiment_id or 0))
    assert [r.sentiment_id for r in rows] == [1, 2, None]
    assert rows[0].category == " Moat " and rows[0].corrupt_record is None
    assert rows[2].corrupt_record == "{broken"


def test_declared_nested_schema_keeps_types_of_empty_and_absent_fields(spark, workdir):
    folder = os.path.join(workdir, "d")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0"), "w") as fh:
        fh.write('{"doc_id": 1, "instrumentationInfo": {"numAnnotationsPerType": []}}\n{"doc_id": 2}\n')
    df = read_json_lines(spark, folder, TABLE_SCHEMAS["annotated_doc"], corrupt_column=None)
    assert df.schema == TABLE_SCHEMAS["annotated_doc"]
    inferred = infer_json_schema(spark, folder)
    assert inferred["instrumentationInfo"].dataType["numAnnotationsPerType"].dataType == T.ArrayType(T.StringType())


def test_schema_fields_paths_and_depths():
    fields = {p: (t, d) for p, t, _, d in schema_fields(TABLE_SCHEMAS["annotated_doc"])}
    assert fields["instrumentationInfo.numAnnotationsPerType.annotationType"] == ("string", 3)
    assert fields["instrumentationInfo.numAnnotationsPerType"][1] == 2
    assert fields["doc_id"] == ("bigint", 1)
    ent = {p: d for p, _, _, d in schema_fields(TABLE_SCHEMAS["fused_entity_doc"])}
    assert ent["PersonEntity.name"] == 2


def test_schema_report_and_drift(spark):
    report = schema_report(spark, [("annotated_doc", TABLE_SCHEMAS["annotated_doc"])]).collect()
    assert [r.path for r in report] == sorted(r.path for r in report)
    before = TABLE_SCHEMAS["annotated_doc"]
    after = T.StructType([f for f in before.fields if f.name != "source_file"]
                         + [T.StructField("extra", T.StringType())])
    drift = {r.path: r.status for r in compare_schemas(spark, before, after).collect()}
    assert drift["source_file"] == "removed" and drift["extra"] == "added" and drift["doc_id"] == "same"


def test_single_json_file_is_read_as_it_is(spark, workdir):
    path = os.path.join(workdir, "rounds.json")
    with open(path, "w") as fh:
        fh.write('{"sentiment_id": 7}\n')
    df = read_json_lines(spark, path, TABLE_SCHEMAS["market_sentiment"])
    assert [r.sentiment_id for r in df.collect()] == [7]


def test_small_frames_keep_types_and_awkward_text(spark):
    from sparkprofile.functions.frames import empty_frame, small_frame

    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.DoubleType()),
                           T.StructField("c", T.BooleanType()), T.StructField("d", T.IntegerType())])
    rows = [("it's \\ 'quoted'", 1.5, True, 3), (None, None, None, None), ("x", float("nan"), False, -1)]
    out = small_frame(spark, rows, schema).collect()
    assert out[0] == ("it's \\ 'quoted'", 1.5, True, 3) and out[1] == (None, None, None, None)
    assert out[2].b != out[2].b
    assert small_frame(spark, [], schema).schema == schema or small_frame(spark, [], schema).count() == 0
    assert empty_frame(spark, "value string, count bigint").dtypes == [("value", "string"), ("count", "bigint")]
