"""Every stage of the corpus pipeline on whole tables with odd rows, and on an empty table."""

import collections
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkprofile.session import shared_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def stages(spark, sf0001, odd_documents, tmp_path_factory):
    """Name of each stage with the rows it was given and those it returned, as lists."""
    folder = str(tmp_path_factory.mktemp("tables"))
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    # Made-up ids keep the odd rows apart from the others.
    odd = odd_documents.where("length(text) < 1000 or text is null").withColumn("doc_id", F.col("doc_id") + 1_000_000).select(COLUMNS)
    documents.select(COLUMNS).unionByName(odd).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    given, found = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{folder}/{name}"
        stage(spark, given, folder).write.parquet(path)
        kept = spark.read.parquet(path)
        found[name] = (given.collect(), kept.collect())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == COLUMNS
        given = kept
    return found


def test_good_documents_stay_and_bad_ones_go(spark, sf001):
    """On a table with enough labels to learn from."""
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    ids = {r.doc_id for r in corpus_pipeline.keep_good_documents(spark, documents, sf001).collect()}
    labels = spark.read.parquet(f"{sf001}/labels.parquet").join(documents, "doc_id").select("doc_id", "quality").collect()
    share = lambda quality: sum(r.doc_id in ids for r in labels if r.quality == quality) / sum(r.quality == quality for r in labels)
    assert share(1) >= 0.9 and share(0) <= 0.2


def test_the_classifier_returns_rows_as_they_were(stages):
    given, kept = stages["quality classifier"]
    assert kept and not collections.Counter(map(tuple, kept)) - collections.Counter(map(tuple, given))


def test_no_line_stands_in_two_documents(stages):
    given, kept = stages["line dedup"]
    lines = collections.Counter(line for r in kept for line in set((r.text or "").split("\n")) if line.strip())
    assert lines and max(lines.values()) == 1
    assert set(lines) <= {line for r in given for line in (r.text or "").split("\n")}
    assert all(r.n_chars == len(r.text) for r in kept if r.text is not None)


def test_one_document_of_each_group_stays(stages):
    given, kept = stages["near-duplicate documents"]
    shingles = lambda r: frozenset(zip(*((r.text or "").lower().split()[i:] for i in range(5))))
    sets = [s for s in map(shingles, kept) if s]
    assert not any(len(a & b) >= 0.85 * len(a | b) for i, a in enumerate(sets) for b in sets[:i])
    # Whatever went has a like among the documents given.
    gone = collections.Counter(map(tuple, given)) - collections.Counter(map(tuple, kept))
    assert not collections.Counter(map(tuple, kept)) - collections.Counter(map(tuple, given))
    every = [shingles(r) for r in given]
    for row in gone:
        own = frozenset(zip(*(row[1].lower().split()[i:] for i in range(5))))
        assert sum(len(own & s) >= 0.8 * len(own | s) for s in every) > 1


def test_the_mix_repeats_documents_up_to_three_times(stages):
    given, mixed = stages["source mixing"]
    times, copies = collections.Counter(map(tuple, mixed)), collections.Counter(map(tuple, given))
    assert mixed and all(n <= 3 * copies[row] for row, n in times.items())


def test_sequences_are_filled_without_gaps(stages):
    _, pieces = stages["packing"]
    sequences = collections.defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024


def test_an_empty_table_and_no_working_tables_left(spark, sf0001, no_documents, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    folder = f"{shared_dir(spark)}/sparkprofile"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    made = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert made == {name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES}
