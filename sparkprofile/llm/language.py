"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. A group of three
letters is bound into one vector: the product of the three letters' vectors, the
first permuted twice and the second once, so order counts. A text's profile is
the sum of its groups' vectors, a language's prototype the sum of the unit
profiles of its training texts, and a text belongs to the language whose
prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprofile.llm.samples import sampled

DIMENSIONS = 512
#: Training texts a language, at most.
TRAINING_ROWS = 5_000
#: Sharpness of the scores: cosines are multiplied by it before they are made to sum to one.
SHARPNESS = 20.0
UNDETERMINED = "und"
_CACHED_GROUPS = 40_000
_PIECE = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_groups(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(codes, counts) of the three-letter groups of a text; all that is no letter is one gap.

    Long texts are counted piece by piece. Empty if the text has no letter.
    """
    found = []
    for at in range(0, len(text), _PIECE):
        piece = text[max(0, at - 2) : at + _PIECE]
        points = np.frombuffer(f" {piece} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        points[~_letters()[points]] = 0
        points = points[(points != 0) | np.append(True, points[:-1] != 0)]
        codes = points[:-2] << 42 | points[1:-1] << 21 | points[2:]
        if len(codes):
            found.append(np.unique(codes, return_counts=True))
    if len(found) < 2:
        return found[0] if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    codes, where = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
    return codes, np.bincount(where, np.concatenate([n for _, n in found])).astype(np.int64)


class Profiles:
    """Turns letter groups into profiles; keeps the vectors of groups it has seen."""

    def __init__(self, dimensions: int):
        self._dimensions = dimensions
        self._letters: dict[int, np.ndarray] = {}
        self._clear()

    def _clear(self) -> None:
        self._codes = np.zeros(0, np.int64)
        self._rows = np.zeros(0, np.int64)
        self._vectors = np.empty((_CACHED_GROUPS, self._dimensions), np.float32)

    def _letter(self, point: int) -> np.ndarray:
        if point not in self._letters:
            bits = np.random.Generator(np.random.PCG64(point)).integers(0, 2, self._dimensions, np.int8)
            self._letters[point] = bits * np.int8(2) - np.int8(1)
        return self._letters[point]

    def _bound(self, codes: np.ndarray) -> np.ndarray:
        sides = []
        for shift, turns in ((42, 2), (21, 1), (0, 0)):
            points, where = np.unique(codes >> shift & 0x1FFFFF, return_inverse=True)
            sides.append(np.stack([np.roll(self._letter(int(p)), turns) for p in points])[where])
        return (sides[0] * sides[1] * sides[2]).astype(np.float32)

    def _find(self, codes: np.ndarray) -> np.ndarray:
        """Rows of the groups' vectors, made now where they are new."""
        at = np.searchsorted(self._codes, codes)
        new = np.append(self._codes, -1)[at] != codes
        if not new.any():
            return self._rows[at]
        if len(self._codes) + int(new.sum()) > _CACHED_GROUPS:
            self._clear()
            return self._find(codes)
        rows = len(self._codes) + np.arange(int(new.sum()))
        self._vectors[rows] = self._bound(codes[new])
        self._rows = np.insert(self._rows, at[new], rows)
        self._codes = np.insert(self._codes, at[new], codes[new])
        return self._rows[np.searchsorted(self._codes, codes)]

    def __call__(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The profile as a unit vector."""
        total = np.zeros(self._dimensions, np.float32)
        for i in range(0, len(codes), 4096):
            total += counts[i : i + 4096].astype(np.float32) @ self._vectors[self._find(codes[i : i + 4096])]
        return total / max(float(np.linalg.norm(total)), 1e-9)


@lru_cache(maxsize=1)
def _profiles(dimensions: int) -> Profiles:
    return Profiles(dimensions)


def _bundled(dimensions: int):
    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                codes, counts = letter_groups(text)
                if len(codes):
                    sums.setdefault(lang, np.zeros(dimensions))
                    sums[lang] += _profiles(dimensions)(codes, counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            names=["lang", "sums"],
        )

    return bundle


def fit_prototypes(labelled: DataFrame, rows: int = TRAINING_ROWS, dimensions: int = DIMENSIONS) -> tuple[list[str], np.ndarray]:
    """(languages, unit prototypes) from rows (doc_id, text, lang); at most about ``rows`` texts a language.

    Rows without text or lang teach nothing.
    """
    texts = sampled(labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang"), "doc_id", rows, "lang")
    sums = (
        texts.select("text", "lang").mapInArrow(_bundled(dimensions), "lang string, sums array<double>")
        .select("lang", F.posexplode("sums").alias("at", "value"))
        .groupBy("lang", "at").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("sums"))
        .select("lang", F.transform("sums", lambda s: s["value"]).alias("sums")).orderBy("lang").collect()
    )
    prototypes = np.array([r.sums for r in sums]).reshape(len(sums), dimensions)
    return [r.lang for r in sums], prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)


def _predicted(languages: list[str], prototypes: np.ndarray):
    def predict(batches):
        for batch in batches:
            found, scores = [], []
            for text in batch.column("text").to_pylist():
                codes, counts = letter_groups(text or "")
                if not len(codes) or not languages:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                cosines = prototypes @ _profiles(prototypes.shape[1])(codes, counts)
                shares = np.exp(SHARPNESS * (cosines - cosines.max()))
                found.append(languages[int(cosines.argmax())])
                scores.append(float(1 / shares.sum()))
            rest = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=[*rest, "lang_pred", "score"],
            )

    return predict


def identify_languages(docs: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, score) for the whole text of every row of ``docs``.

    ``score`` is the language's share of all languages' scores, from 0 to 1. A text
    that is null or has no letter is ``und`` with score 0. Other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _predicted(languages, prototypes), "doc_id long, lang_pred string, score double"
    )
