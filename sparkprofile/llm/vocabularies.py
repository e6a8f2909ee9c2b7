"""Token ids of whole texts under public vocabularies, with a cache of words.

Byte-pair merges never cross the space before a word, so a text's ids are those
of its space-separated parts, one after the other, and a part that a task has
seen before costs one look-up. The cache is emptied when it is full.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE_BPE = "byte_bpe_50k.tiktoken"
PIECE_BPE = "piece_bpe_32k.model"
CACHED_PARTS = 500_000
#: Bytes of text whose different parts are looked up together, about.
PIECE_BYTES = 1 << 22

#: The split pattern that belongs to the byte-level vocabulary.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ADJOINING = re.compile(r"\s\s")
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
#: The same as _ADJOINING for Arrow, where ``\s`` means ASCII only.
_ADJOINING_ANY = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]{2}"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class KnownParts(dict):
    """Ids of text parts as little-endian integers of 16 or 32 bits; parts not seen yet are encoded on look-up."""

    def __init__(self, encode: Callable[[str], list[int]], kind: str = "I"):
        super().__init__()
        self._encode, self._kind = encode, kind

    def __missing__(self, part: str) -> bytes:
        ids = array(self._kind, self._encode(part)).tobytes()
        if len(part) < 100:
            self[part] = ids
        return ids

    def joined(self, parts: Iterable[str]) -> bytes:
        if len(self) > CACHED_PARTS:
            self.clear()
        return b"".join(map(self.__getitem__, parts))


class ByteTokens:
    """Ids of the byte-level vocabulary as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        encode = tiktoken.Encoding("byte_bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._encode = encode
        self._first = KnownParts(encode)
        self._rest = KnownParts(lambda part: encode(" " + part))
        self._opens = np.zeros(max(ranks.values()) + 1, bool)
        self._opens[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True

    def __call__(self, text: str) -> bytes:
        """The ids of ``text``. Control strings of the vocabulary are ordinary text."""
        # White space next to a space is merged across parts; only single spaces separate.
        parts = _BETWEEN.split(text) if _ADJOINING.search(text) else text.split(" ")
        return self._first.joined(parts[:1]) + self._rest.joined(parts[1:])

    def _learn(self, parts: list[str]) -> None:
        """Encode all parts that are not known yet as one text; a token that begins with a space begins a part."""
        if len(self._rest) > CACHED_PARTS:
            self._rest.clear()
        new = [p for p in parts if p not in self._rest and 0 < len(p) < 100 and p == p.strip()]
        if new:
            ids = np.array(self._encode(" " + " ".join(new)), np.uint32)
            begins = np.flatnonzero(self._opens[ids]) * 4
            if len(begins) == len(new):
                data = ids.astype("<u4").tobytes()
                self._rest.update(zip(new, map(data.__getitem__, map(slice, begins.tolist(), [*begins[1:].tolist(), len(data)]))))

    def each(self, column: pa.Array) -> Iterator[bytes]:
        """The ids of every text of a column; null is empty. Parts that repeat within a piece of the column are looked up once."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // PIECE_BYTES)) + 1
        for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(column)]):
            texts = pc.fill_null(column.slice(lo, hi - lo), "")
            merging = pc.match_substring_regex(texts, _ADJOINING_ANY)
            split = pc.split_pattern(pc.if_else(merging, "", texts), " ")
            parts = split.values.dictionary_encode()
            known = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
            self._learn(known)
            ids = pa.array(map(self._rest.__getitem__, known), pa.large_binary()).take(parts.indices)
            stops, data = np.frombuffer(ids.buffers()[1], np.int64), memoryview(ids.buffers()[2])
            bounds = split.offsets.to_numpy()
            for i, (whole, a, b) in enumerate(zip(merging.to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist())):
                if whole:
                    yield self(texts[i].as_py())
                else:
                    yield self._first.joined([split.values[a].as_py()]) + data[stops[a + 1] : stops[b]]


@lru_cache(maxsize=2)
def byte_tokens(path: str) -> ByteTokens:
    """The tokenizer of a file, loaded once per Python worker."""
    return ByteTokens(path)
