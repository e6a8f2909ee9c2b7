"""Packing documents into training sequences by bounded-space online best fit.

Pieces of documents arrive one by one. Each goes into the open sequence that it
fills best; a fixed number of sequences is open at a time, and when one more is
needed, the fullest closes. A bit set keyed by free space finds the best fit in
one step, so a task holds its open sequences' free space and one batch of
pieces, which are placed longest first.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprofile.llm.vocabularies import BYTE_BPE, byte_tokens, tokenizer_file

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 8192
END_OF_TEXT = 2
#: Bytes of ids that a task collects before it hands their pieces on, about.
BATCH_BYTES = 1 << 21

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class BestFit:
    """Assigns lengths to sequences of ``capacity`` tokens, at most ``open_limit`` open at once."""

    def __init__(self, capacity: int, open_limit: int):
        self.capacity, self.open_limit = capacity, open_limit
        self.used = 0
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._free_bits = 0
        self._n_open = 0

    def _take(self, free: int) -> int:
        found = self._by_free[free].pop()
        if not self._by_free[free]:
            self._free_bits &= ~(1 << free)
        self._n_open -= 1
        return found

    def add(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of ``length`` tokens."""
        fitting = self._free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.used
            self.used += 1
        if free > length:
            if self._n_open == self.open_limit:
                self._take((self._free_bits & -self._free_bits).bit_length() - 1)
            self._by_free[free - length].append(sequence)
            self._free_bits |= 1 << (free - length)
            self._n_open += 1
        return sequence, self.capacity - free


def _pieces(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 6
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    if with_ids:
        arrays.append(pa.array(columns[5], pa.binary()))
        names.append("ids")
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _tokenised(path: str, capacity: int, end_id: int, with_ids: bool):
    end = end_id.to_bytes(4, "little")

    def tokenise(batches):
        encode = byte_tokens(path)
        for batch in batches:
            rows, held = [], 0
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode.each(batch.column("text"))):
                ids += end
                n = len(ids) // 4
                start, stop, piece = 0, n % capacity or capacity, 0
                while start < n:
                    part = ids[4 * start : 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part), part if with_ids else None))
                    start, stop, piece = stop, stop + capacity, piece + 1
                held += len(ids)
                if held >= BATCH_BYTES:
                    yield _pieces(rows, with_ids)
                    rows, held = [], 0
            yield _pieces(rows, with_ids)

    return tokenise


def _packed(capacity: int, open_limit: int):
    def pack(batches):
        fit, first = BestFit(capacity, open_limit), TaskContext.get().partitionId() << 40
        for batch in batches:
            lengths = batch.column("length").to_pylist()
            placed = [(0, 0)] * len(lengths)
            for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
                placed[i] = fit.add(lengths[i])
            packed = pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )
            # A few at a time, so that the reader of the result holds little of it at once.
            yield from (packed.slice(at, 512) for at in range(0, len(lengths), 512))

    return pack


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
    end_id: int = END_OF_TEXT,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``sequence_tokens`` tokens.

    A document is its token ids and ``end_id``; null text is empty, so it still
    has one token. Only longer ones are cut, into full sequences and a first
    piece that may be shorter. Columns: doc_id, piece (from 0), start (ids before
    it), length, ids_crc32 (over little-endian unsigned 32-bit ids), ids (those
    bytes, unless ``with_ids`` is false), sequence_id and offset, gapless from 0.
    Repeated rows are packed each. ``vocabulary`` is the rank file of a
    byte-level vocabulary. Other columns are ignored.

    Pieces are dealt out by hash, in partitions as large as adaptive execution
    makes them, since every partition ends with a few sequences that are not full.
    """
    path = vocabulary or tokenizer_file(BYTE_BPE)
    piece = _PIECE + (", ids binary" if with_ids else "")
    return (
        docs.select("doc_id", "text")
        .mapInArrow(_tokenised(path, sequence_tokens, end_id, with_ids), piece)
        .withColumn("_order", F.xxhash64("doc_id", "piece", "ids_crc32"))
        .repartition("_order").sortWithinPartitions("_order").drop("_order")
        .mapInArrow(_packed(sequence_tokens, open_sequences), f"{piece}, sequence_id long, offset long")
    )
