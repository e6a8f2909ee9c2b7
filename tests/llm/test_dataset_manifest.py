"""The manifest against a plain tree over sorted rows."""

import hashlib

from pyspark.sql import functions as F

from sparkprofile.llm.dataset_manifest import COLUMNS, dataset_manifest, folded, proof_digest

LEAST = -(2**63)


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def _tree(nodes):
    """(root, siblings of every node up to it)."""
    below, proofs = [[i] for i in range(len(nodes))], [""] * len(nodes)
    while len(nodes) > 1:
        for at, own in enumerate(below):
            run = at // 8 * 8
            for i in own:
                proofs[i] += "".join(nodes[run:at] + nodes[at + 1 : run + 8])
        below = [sum(below[i : i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [_digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def _plain_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append((LEAST if row["doc_id"] is None else row["doc_id"], _leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaf for _, leaf in sorted(groups[g])]) for g in names]
    root, upper = _tree([subroot for subroot, _ in trees])
    return sorted(
        (number, leaf, subroot, root, _digest(own + above))
        for g, (subroot, proofs), above in zip(names, trees, upper)
        for (number, leaf), own in zip(sorted(groups[g]), proofs)
    )


def _manifest(docs, **options):
    rows = dataset_manifest(docs, **options).select(
        "*", proof_digest("proof").alias("digest"), folded("leaf", "proof").alias("from_leaf"), folded("received_leaf", "proof").alias("from_received")
    ).collect()
    assert all(r.from_leaf == r.root for r in rows)
    return rows


def _compared(docs):
    found = _manifest(docs)
    assert sorted((LEAST if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, r.digest) for r in found) == _plain_manifest(
        [r.asDict() for r in docs.collect()]
    )


def test_documents_match_the_plain_tree(spark, sf0001):
    _compared(spark.read.parquet(f"{sf0001}/documents.parquet"))


def test_odd_rows_match_the_plain_tree(odd_documents):
    """Null and repeated ids, equal rows, and ids at the ends of a bitmap's word."""
    more = odd_documents.limit(1).select(*[F.explode(F.expr("array(-1L, 63L, 64L, 127L, 9223372036854775807L, -9223372036854775808L)")).alias("doc_id")], *odd_documents.columns[1:])
    _compared(odd_documents.unionByName(more))


def test_a_lone_row_and_an_empty_table(odd_documents, no_documents):
    _compared(odd_documents.where("doc_id = 1"))
    assert _manifest(no_documents) == []


def test_only_changed_rows_of_another_copy_fail(odd_documents):
    received = {"text": F.when(F.col("doc_id") == 2, F.lit("made up for the test")).otherwise(F.col("text"))}
    assert {r.doc_id for r in _manifest(odd_documents, received=received) if r.from_received != r.root} == {2}
