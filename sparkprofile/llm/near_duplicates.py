"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

A document is the set of its word shingles. Its signature has ``COORDINATES``
coordinates, each the least value of one hash function over the set; two sets
with Jaccard similarity s agree in a share s of the coordinates on average.

Documents are posted under their (coordinate, value) pairs. A pair counts as a
candidate if at least ``MATCHES`` coordinates agree. Two signatures that agree
so often share a posting among any COORDINATES - MATCHES + 1 of their own, so
each document is only posted under that many of its pairs, the rarest in the
corpus first (the prefix), and pairs that occur once are skipped altogether.
The matches of a candidate are then counted on the full signatures, and the
link is confirmed on the full shingle sets of the texts.

At similarity 0.8 the number of agreeing coordinates is binomial (48, 0.8);
fewer than 27 agree with a probability of about 4e-5.

Groups of copies never meet as all pairs:

* documents with equal sets are one node from the start;
* in each posting list, every node is first compared with two heads only, which
  joins groups of near copies;
* lists whose nodes are all connected by then are done. In the others, the nodes
  outside the list's largest component are attached to that component. Their
  agreeing coordinates with its nodes and each other are counted by merging
  posting lists, in blocks of bounded size, which tells the nodes that have a
  candidate. Those are counted again on their full shingle sets. This gives exact
  similarities and emits links only, so no link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprofile.llm.storage import likely_in, located_rows, row_locator, stored
from sparkprofile.llm.text_arrays import Runs, column_texts, joined, mix, word_hashes
from sparkprofile.operators.graph import connected_components

COORDINATES = 48
MATCHES = 27
SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Nodes on either side of a block in which coordinates or shingles are counted.
BLOCK_TEXTS = 2000

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, COORDINATES + 1001, dtype=np.uint64))


def shingle_sets(texts: Iterable[str | None], size: int) -> Iterator[list[np.ndarray]]:
    """For consecutive pieces of ``texts``: each text's sorted distinct shingle hashes.

    A text with fewer than ``size`` words has one shingle, the whole sequence;
    one without words has none. The case of A-Z is ignored.
    """
    for _, data, starts in joined(texts):
        words, firsts = word_hashes(data, fold_case=True)
        bounds = np.append(np.searchsorted(firsts, starts), len(words))
        runs = Runs(words)
        lo = np.arange(max(0, len(words) - size + 1))
        shingles = runs(lo, lo + size)
        sets = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= size:
                sets.append(np.unique(shingles[a : b - size + 1]))
            else:
                sets.append(runs(np.array([a]), np.array([b])) if b > a else shingles[:0])
        yield sets


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of COORDINATES 32-bit values for each (non-empty) set."""
    values = np.concatenate(sets)
    starts = np.zeros(len(sets), np.int64)
    np.cumsum([len(s) for s in sets[:-1]], out=starts[1:])
    found = np.empty((len(sets), COORDINATES), np.uint32)
    work = np.empty_like(values)
    for c in range(COORDINATES):
        np.multiply(values, _FACTORS[c], out=work)
        np.add(work, _SHIFTS[c], out=work)
        found[:, c] = np.minimum.reduceat(work, starts) >> np.uint64(32)
    return found


def _sketch(size: int):
    def sketch(batches):
        for batch in batches:
            counts, nodes, signatures = [], [], []
            for sets in shingle_sets(column_texts(batch.column("text")), size):
                full = [s for s in sets if len(s)]
                rows = iter(_signatures(full)) if full else iter(())
                for s in sets:
                    counts.append(len(s))
                    if len(s):
                        digest = np.array([mix(s).sum(), np.bitwise_xor.reduce(mix(s + np.uint64(1)))], np.uint64)
                        nodes.append(digest.tobytes())
                        signatures.append(next(rows).view(np.int32))
                    else:
                        nodes.append(None)
                        signatures.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("locator"),
                    pa.array(counts, pa.int64()),
                    pa.array(nodes, pa.binary()),
                    pa.array(signatures, pa.list_(pa.int32())),
                ],
                names=["doc_id", "locator", "n_shingles", "node", "signature"],
            )

    return sketch


def _similar(size: int, min_percent: int):
    def similar(batches):
        for batch in batches:
            kept = []
            at = 0
            lefts, rights = batch.column("text_a"), batch.column("text_b")
            left = (s for sets in shingle_sets(column_texts(lefts), size) for s in sets)
            # Heads of posting lists come many times in a row; their sets are made once.
            runs = [len(list(same)) for _, same in groupby(column_texts(rights))]
            right = (s for sets in shingle_sets((text for text, _ in groupby(column_texts(rights))), size) for s in sets)
            for a, b in zip(left, chain.from_iterable(map(repeat, right, runs))):
                common = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * common >= min_percent * (len(a) + len(b) - common):
                    kept.append(at)
                at += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(pa.array(kept, pa.int64())) for c in ("src", "dst")], names=["src", "dst"]
            )

    return similar


def _comparable(a: str, b: str, min_percent: int):
    """Whether the set sizes allow the similarity at all."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * min_percent


def _links(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, size: int, min_percent: int) -> DataFrame:
    """Those of ``pairs`` (src, dst) that agree in enough coordinates and whose full sets are similar."""
    side = lambda name: nodes.select(
        F.col("node").alias(name), F.col("signature").alias(f"sig_{name}"), F.col("locator").alias(f"loc_{name}")
    )
    agreeing = F.aggregate(
        F.zip_with("sig_src", "sig_dst", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x
    )
    candidates = stored(
        pairs.join(side("src"), "src").join(side("dst"), "dst").where(agreeing >= MATCHES)
        .select("src", "dst", "loc_src", "loc_dst"),
        "near-candidates",
    )
    wanted = candidates.select(F.explode(F.array("loc_src", "loc_dst")).alias("locator")).distinct()
    texts = stored(_texts(docs, wanted), "near-texts")
    text = lambda of, name: texts.select(F.col("locator").alias(of), F.col("text").alias(name))
    return stored(
        candidates.join(text("loc_src", "text_a"), "loc_src").join(text("loc_dst", "text_b"), "loc_dst")
        .select("src", "dst", "text_a", "text_b")
        .mapInArrow(_similar(size, min_percent), "src binary, dst binary"),
        "near-links",
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, locator, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the least doc_id that can be reached over links, the
    row's own included; ``kept`` marks the row that has it. Documents without
    words are linked with nothing. Repeated rows have equal sets, so they share
    a component and are all marked if their doc_id is its least. Rows without
    doc_id link like others but never name a component; one whose component
    has no doc_id at all is kept. Other columns are ignored.
    """
    return _grouped(docs, shingle_words, min_percent).drop("component")


def _grouped(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The rows of :func:`near_duplicates` with ``component``, which tells groups apart whatever their doc_ids; null without words."""
    docs = docs.select("doc_id", "text")
    sketches = stored(
        docs.withColumn("locator", row_locator("doc_id", "text")).mapInArrow(
            _sketch(shingle_words), "doc_id long, locator long, n_shingles long, node binary, signature array<int>"
        ),
        "near-sketches",
    )
    nodes = stored(
        sketches.where("n_shingles > 0").groupBy("node").agg(
            F.min("locator").alias("locator"), F.min("doc_id").alias("least_id"),
            F.first("n_shingles").alias("n"), F.first("signature").alias("signature"),
        ),
        "near-nodes",
    )
    lists = _posting_lists(nodes)
    heads = stored(
        lists.groupBy("post").agg(
            F.max_by("node", F.struct("weight", "node")).alias("central"),
            F.min_by("node", F.struct(F.xxhash64("node", F.col("post") % 4), "node")).alias("drawn"),
            F.count("*").alias("posted"),
        ).where("posted > 1").drop("posted"),
        "near-heads",
    )
    sizes = nodes.select(F.col("node").alias("dst"), F.col("n").alias("n_dst"))
    starred = (
        lists.join(heads, "post")
        .select("n", F.col("node").alias("src"), F.explode(F.array("central", "drawn")).alias("dst"))
        .where("src != dst").distinct()
        .join(sizes, "dst").where(_comparable("n", "n_dst", min_percent))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    )
    links = _links(docs, nodes, starred, shingle_words, min_percent)
    components = stored(connected_components(nodes.select("node"), links), "near-components")
    more = stored(_links_across(docs, nodes, lists, components, shingle_words, min_percent), "near-more-links")
    if not more.isEmpty():
        components = connected_components(nodes.select("node"), links.unionByName(more))
    labels = components.join(nodes.select("node", "least_id"), "node")
    least = stored(labels.groupBy("component").agg(F.min("least_id").alias("component_id")), "near-least")
    labels = stored(labels.join(least, "component").select("node", "component", "component_id"), "near-labels")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return sketches.drop("signature").join(labels, "node", "left").select(
        "doc_id", "locator", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"), "component"
    )


def _posting_lists(nodes: DataFrame) -> DataFrame:
    """(post, node, n, weight): each node under the rarest of its coordinate-value pairs, as many as the prefix needs."""
    posts = nodes.select(
        "node", "n",
        F.explode(F.transform("signature", lambda v, c: F.shiftleft(c.cast("long"), 32) + v.cast("long"))).alias("post"),
    )
    counts = stored(posts.groupBy("post").agg(F.count("*").alias("posted")).where("posted > 1"), "near-counts")
    prefix = COORDINATES - MATCHES + 1
    # Pairs that occur once come first in the order of rarity; they take up places but cannot match.
    places = F.lit(prefix - COORDINATES) + F.size("ranked")
    return stored(
        posts.join(counts, "post").groupBy("node", "n")
        .agg(F.sort_array(F.collect_list(F.struct("posted", "post"))).alias("ranked"))
        .where(places > 0)
        .withColumn("weight", F.aggregate("ranked", F.lit(0).cast("long"), lambda sum, p: sum + p["posted"]))
        .select("node", "n", "weight", F.explode(F.slice("ranked", F.lit(1), places)).alias("p"))
        .select(F.col("p.post").alias("post"), "node", "n", "weight"),
        "near-lists",
    )


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(locator, text) for the distinct locators in ``wanted``."""
    located = docs.select(row_locator("doc_id", "text").alias("locator"), "text")
    # An inner join: a semi join would be moved below the filter and shuffle every text.
    return likely_in(located, wanted, "locator").join(wanted, "locator").dropDuplicates(["locator"])


def _merged(block: pa.Table, sets: list[np.ndarray], enough) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of a block: an attached row and one of another component that has ``enough`` in common with it.

    The elements' posting lists are merged for each attached row; ``enough(common, i)``
    judges the counts of all rows against row i.
    """
    _, elements = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum([len(s) for s in sets])
    order = np.argsort(elements, kind="stable")
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    bounds = np.append(0, np.cumsum(np.bincount(elements)))
    _, components = np.unique(np.array(block.column("component").to_pylist(), dtype=object), return_inverse=True)
    src, dst = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in np.flatnonzero(block.column("attached").to_numpy()):
        own = elements[ends[i] - len(sets[i]) : ends[i]]
        common = np.zeros(len(sets), np.int64)
        for part in range(0, len(own), 4096):
            lists = [rows[bounds[e] : bounds[e + 1]] for e in own[part : part + 4096]]
            common += np.bincount(np.concatenate(lists), minlength=len(sets))
        dst.append(np.flatnonzero(enough(common, i) & (components != components[i])))
        src.append(np.full(len(dst[-1]), i))
    return np.concatenate(src), np.concatenate(dst)


def _colliding(min_percent: int):
    """Nodes of a block that agree with another component's node in enough coordinates."""

    def colliding(block: pa.Table) -> pa.Table:
        signatures = np.array(block.column("signature").to_pylist(), np.int32).view(np.uint32)
        sets = list((np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)) + signatures)
        n = block.column("n").to_numpy()
        comparable = lambda i: np.minimum(n, n[i]) * 100 >= np.maximum(n, n[i]) * min_percent
        pairs = _merged(block, sets, lambda common, i: (common >= MATCHES) & comparable(i))
        return pa.table({"node": block.column("node").take(pa.array(np.unique(np.concatenate(pairs))))})

    return colliding


def _linked(size: int, min_percent: int):
    """Links of a block's attached texts to its other texts, from the full shingle sets."""

    def linked(block: pa.Table) -> pa.Table:
        sets = [s for group in shingle_sets(column_texts(block.column("text")), size) for s in group]
        sizes = np.array([len(s) for s in sets])
        src, dst = _merged(block, sets, lambda common, i: 100 * common >= min_percent * (sizes + sizes[i] - common))
        return pa.table({"src": block.column("node").take(pa.array(src)), "dst": block.column("node").take(pa.array(dst))})

    return linked


def _cells(members: DataFrame) -> DataFrame:
    """(cell, node, component, attached): every attached node of a group meets each node of the group in some cell.

    ``members`` is (largest, node, component, attached). A cell takes up to about
    BLOCK_TEXTS attached nodes and as many others; small groups share cells.
    """
    blocks = stored(
        members.groupBy("largest").agg(F.count("*").alias("n"), F.count_if("attached").alias("n_attached"))
        .select("largest", "n", *(F.ceil(F.col(c) / BLOCK_TEXTS).cast("int").alias(p) for c, p in (("n_attached", "owns"), ("n", "others")))),
        "near-blocks",
    )
    shared = int(max(1, (blocks.where("others = 1").agg(F.sum("n")).first()[0] or 0) // BLOCK_TEXTS))
    part = lambda parts: F.pmod(F.xxhash64("node"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    rows = members.join(blocks, "largest")
    asking = rows.where("attached").withColumn("own", part("owns")).withColumn("other", every("others"))
    asked = rows.withColumn("attached", F.lit(False)).withColumn("other", part("others")).withColumn("own", every("owns"))
    cell = F.when(F.col("others") == 1, F.pmod(F.xxhash64("largest"), F.lit(shared))).otherwise(F.xxhash64("largest", "own", "other"))
    return (
        asking.unionByName(asked).withColumn("cell", cell)
        .groupBy("cell", "node", "component").agg(F.max("attached").alias("attached"))
    )


def _links_across(
    docs: DataFrame, nodes: DataFrame, lists: DataFrame, components: DataFrame, size: int, min_percent: int
) -> DataFrame:
    """Links (src, dst) between nodes of one posting list that are not connected yet."""
    labelled = stored(lists.select("post", "node").join(components, "node"), "near-labelled")
    sizes = labelled.groupBy("post", "component").agg(F.count("*").alias("members"))
    open_lists = stored(
        sizes.groupBy("post").agg(F.count("*").alias("n_components"), F.max_by("component", F.struct("members", "component")).alias("largest"))
        .where("n_components > 1").select("post", "largest"),
        "near-open",
    )
    # A component's nodes in open lists, and the nodes attached to it, meet in its cells.
    members = stored(
        labelled.join(open_lists, "post").select("largest", "node", "component").distinct()
        .withColumn("attached", F.col("component") != F.col("largest")),
        "near-attached",
    )
    # Most nodes share single coordinates only: the signatures tell which texts are worth reading.
    colliding = stored(
        _cells(members).join(nodes.select("node", "n", "signature"), "node")
        .groupBy("cell").applyInArrow(_colliding(min_percent), "node binary").distinct(),
        "near-colliding",
    )
    close = stored(members.join(colliding, "node"), "near-close")
    rows = stored(_cells(close).join(nodes.select("node", "locator"), "node"), "near-cells")
    found = _texts(docs, rows.select("locator").distinct())
    return (
        rows.join(found, "locator").select("cell", "node", "component", "attached", "text")
        .groupBy("cell").applyInArrow(_linked(size, min_percent), "src binary, dst binary").distinct()
    )


def representatives(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, one of each group, with all columns.

    Of repeated rows, and of several kept rows of one group that share a doc_id,
    one stays. Documents without words belong to no group and all stay.
    """
    found = _grouped(docs, **options).where("kept")
    single = found.where("n_shingles > 0").groupBy("component").agg(F.min("locator").alias("locator"), F.lit(False).alias("all"))
    empty = found.where("n_shingles = 0").groupBy("locator").agg(F.lit(True).alias("all"))
    kept = stored(single.drop("component").unionByName(empty), "near-kept")
    return (
        located_rows(docs).join(kept, "locator")
        .withColumn("copy", F.expr("row_number() over (partition by locator order by locator)"))
        .where(F.col("all") | (F.col("copy") == 1)).select("row.*")
    )
