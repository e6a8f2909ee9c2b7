"""Nearest neighbours by inner product with an inverted multi-index.

Vectors are cut in two halves, and each half is quantised with a codebook of its
own; a pair of centroids is a cell. For a query, cells are visited in the order
of the summed distance of its halves to the two centroids, found with a heap,
until they hold as many entries as the search needs. Those entries are then
ranked on the original vectors.

How many entries a search needs depends on how the data cluster. It is measured:
on a bounded sample, exact neighbours are looked up in the visiting order, and
the searches visit the share of entries that would have found ``RECALL`` of them.

Codebooks, cell counts and sample have bounded sizes. Cells are laid out in
shards of about ``SHARD_ENTRIES`` entries: small cells share one, a large cell is
spread over several. Queries go to the shards of the cells they visit, in parts
of about ``SHARD_QUERIES``, so no task gets more however hot a cell is.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkprofile.llm.samples import sampled
from sparkprofile.llm.storage import stored

NEIGHBOURS = 20
#: Vectors to fit codebooks and the visited share on, and queries among them.
SAMPLE_ROWS, SAMPLE_QUERIES = 10_000, 200
RECALL = 0.97
CELL_ENTRIES = 64
MAX_CENTROIDS = 1024
SHARD_ENTRIES, SHARD_QUERIES = 4096, 20_000
#: Queries that look up their cells in one task, at least.
LOOKUP_QUERIES = 200


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of the two halves, entries by cell, and the share of entries that a search visits."""

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray
    share: float

    @property
    def half(self) -> int:
        return self.first.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return _closest(vectors[:, : self.half], self.first) * len(self.second) + _closest(vectors[:, self.half :], self.second)

    def visits(self, query: np.ndarray, entries: float) -> list[int]:
        """Cells by summed distance of the halves until they hold ``entries`` entries."""
        sides = [_distances(q[None], book)[0] for q, book in ((query[: self.half], self.first), (query[self.half :], self.second))]
        orders = [np.argsort(d, kind="stable") for d in sides]
        near = [d[o].tolist() for d, o in zip(sides, orders)]
        heap, seen, found, held = [(near[0][0] + near[1][0], 0, 0)], {(0, 0)}, [], 0
        while heap and held < entries:
            _, i, j = heapq.heappop(heap)
            cell = int(orders[0][i]) * len(self.second) + int(orders[1][j])
            if self.counts[cell]:
                found.append(cell)
                held += int(self.counts[cell])
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(near[0]) and b < len(near[1]) and (a, b) not in seen:
                    seen.add((a, b))
                    heapq.heappush(heap, (near[0][a] + near[1][b], a, b))
        return found


def _distances(vectors: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (book**2).sum(axis=1) - 2 * vectors @ book.T


def _closest(vectors: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.concatenate([_distances(vectors[i : i + 4096], book).argmin(axis=1) for i in range(0, len(vectors), 4096)] or [np.zeros(0, np.int64)])


def _codebook(vectors: np.ndarray, centroids: int, rounds: int = 12) -> np.ndarray:
    """k-means from evenly spaced distinct vectors."""
    distinct = np.unique(vectors, axis=0)
    book = distinct[np.linspace(0, len(distinct) - 1, min(centroids, len(distinct))).astype(int)]
    for _ in range(rounds):
        where = _closest(vectors, book)
        sums = np.zeros_like(book)
        np.add.at(sums, where, vectors)
        sizes = np.bincount(where, minlength=len(book))[:, None]
        book = np.where(sizes > 0, sums / np.maximum(sizes, 1), book)
    return book


def _visited_share(index: MultiIndex, sample: np.ndarray, neighbours: int) -> float:
    """Share of the sample that searches must visit to find RECALL of the exact neighbours."""
    halves = (sample[:, : index.half], index.first), (sample[:, index.half :], index.second)
    cells = [_closest(part, book) for part, book in halves]
    needed = []
    for q in np.unique(np.linspace(0, len(sample) - 1, min(SAMPLE_QUERIES, len(sample))).astype(int)):
        scores = sample @ sample[q]
        scores[q] = -np.inf
        best = np.argsort(-scores)[: min(neighbours, len(sample) - 1)]
        # Cells are visited by this sum, so what a search sees first are the entries with smaller ones.
        far = sum(_distances(part[q][None], book)[0][own] for (part, book), own in zip(halves, cells))
        needed.extend(np.searchsorted(np.sort(far), far[best], side="right") / len(sample))
    return float(np.quantile(needed, RECALL)) if needed else 1.0


def _taking_part(vector: Column) -> Column:
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, fine) & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_index(vectors: DataFrame, neighbours: int = NEIGHBOURS) -> MultiIndex:
    """Codebooks on a bounded sample of (vec_id, vector), and counts of all entries by cell."""
    n = vectors.count()
    sample = np.array([r.vector for r in sampled(vectors, "vec_id", SAMPLE_ROWS).orderBy("vec_id", "vector").collect()], dtype=float)
    if not len(sample):
        sample = np.array([r.vector for r in vectors.limit(1).collect()], dtype=float)
    centroids = int(min(MAX_CENTROIDS, max(1, round((n / CELL_ENTRIES) ** 0.5))))
    half = max(1, sample.shape[1] // 2)
    books = MultiIndex(_codebook(sample[:, :half], centroids), _codebook(sample[:, half:], centroids), np.zeros(0), 1.0)
    counts = np.zeros(len(books.first) * len(books.second), np.int64)
    for row in _with_cells(vectors, books).groupBy("cell").count().collect():
        counts[row["cell"]] = row["count"]
    return MultiIndex(books.first, books.second, counts, _visited_share(books, sample, neighbours))


def _with_cells(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    @F.pandas_udf("long")
    def cell(vector: pd.Series) -> pd.Series:
        return pd.Series(index.cells(np.stack(vector).astype(float)) if len(vector) else [], dtype="int64")

    return vectors.withColumn("cell", cell("vector"))


def _shards(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first shard, number of shards) of every cell."""
    before = np.cumsum(counts) - counts
    return before // SHARD_ENTRIES, np.maximum(1, -(-counts // SHARD_ENTRIES))


def _best(entry_cells, entry_ids, entries, visits, query_ids, queries, neighbours: int):
    """(query index, entry index, score) of each query's nearest entries among the cells it visits."""
    slices = {int(c): np.flatnonzero(entry_cells == c) for c in np.unique(entry_cells)}
    for at in range(0, len(queries), 256):
        block = queries[at : at + 256]
        scores = np.full((len(block), len(entries)), -np.inf)
        visitors: dict[int, list[int]] = {}
        for i, cells in enumerate(visits[at : at + 256]):
            for c in cells:
                visitors.setdefault(int(c), []).append(i)
        for c, rows in visitors.items():
            if c in slices:
                # einsum adds the products of every pair in the same order, so equal vectors tie exactly.
                scores[np.ix_(rows, slices[c])] = np.einsum("qd,ed->qe", block[rows], entries[slices[c]])
        scores[query_ids[at : at + 256, None] == entry_ids[None, :]] = -np.inf
        k = min(neighbours, len(entries))
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
        for i, row in enumerate(scores):
            near = np.flatnonzero((row >= least[i]) & (row > -np.inf))
            near = near[np.lexsort((entry_ids[near], -row[near]))][:k]
            yield np.full(len(near), at + i), near, row[near]


def nearest_vectors(
    table: DataFrame, queries: Column, neighbours: int = NEIGHBOURS, vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest rows of ``table`` for its rows where ``queries`` holds.

    Nearness is the largest inner product in double precision; ties go to the
    smaller vec_id. Rows with the query's vec_id are no candidates. Vectors that are
    null, zero, or hold null or non-finite components take no part, nor do those
    whose length differs from the most common one, or rows without vec_id. Of
    several queries with one vec_id the least vector counts; repeated candidates
    are listed each. Other columns are ignored.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    rows = table.where(F.col("vec_id").isNotNull() & _taking_part(F.col(vector))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("is_query")
    )
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return table.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == lengths["n"])
    index = fit_index(rows.select("vec_id", "vector"), neighbours)
    first, spread = _shards(index.counts)
    total = int(index.counts.sum())
    wanted = max(index.share * total, 4 * neighbours)
    asked = rows.where("is_query").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n_asked, cores = asked.count(), table.sparkSession.sparkContext.defaultParallelism
    parts = int(max(1, -(-n_asked * index.share // SHARD_QUERIES)))
    # The walk through the cells is the work here, not the few bytes of a query: a number keeps the tasks apart.
    asked = asked.repartition(max(1, min(n_asked // LOOKUP_QUERIES, 4 * cores)), "vec_id")

    def place(batches):
        for b in batches:
            cells = index.cells(np.stack(b["vector"]).astype(float)) if len(b) else np.zeros(0, np.int64)
            yield b.assign(cell=cells, shard=first[cells] + b["vec_id"].to_numpy() // 7 % spread[cells])

    def visit(batches):
        for b in batches:
            out = []
            for vec_id, v in zip(b["vec_id"], b["vector"]):
                by_shard: dict[int, list[int]] = {}
                for c in index.visits(np.asarray(v, float), wanted):
                    for s in range(int(first[c]), int(first[c] + spread[c])):
                        by_shard.setdefault(s, []).append(c)
                out += [(s, vec_id, v, cells) for s, cells in by_shard.items()]
            yield pd.DataFrame(out, columns=["shard", "query_id", "query", "cells"])

    def rank(entries: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(entries) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, query_ids = entries["vec_id"].to_numpy(), asked["query_id"].to_numpy()
        found = list(_best(
            entries["cell"].to_numpy(), ids, np.stack(entries["vector"]), asked["cells"].tolist(), query_ids, np.stack(asked["query"]), neighbours
        ))
        q, e, s = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[e], "score": s})

    placed = rows.select("vec_id", "vector").mapInPandas(place, "vec_id long, vector array<double>, cell long, shard long")
    visits = asked.mapInPandas(visit, "shard long, query_id long, query array<double>, cells array<long>").withColumn(
        "part", F.pmod(F.xxhash64("query_id"), F.lit(parts))
    )
    near = (
        placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))).groupBy("shard", "part")
        .cogroup(visits.groupBy("shard", "part")).applyInPandas(rank, "query_id long, vec_id long, score double")
    )
    place_of = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", place_of).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
