"""Document quality by how well a text compresses with dictionaries of good and of bad texts.

Two Zstandard dictionaries are trained, one on blocks of good labelled texts and
one on blocks of bad ones. A text is cut into blocks, and each block compressed
with either dictionary. The difference of the total compressed sizes over their
sum is the text's evidence; a logistic curve, fitted on labelled texts that the
dictionaries have not seen, turns it into a score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprofile.llm.samples import sampled
from sparkprofile.llm.text_arrays import column_texts

BLOCK_BYTES = 512
DICTIONARY_BYTES = 65_536
LEVEL = 3
#: Labelled rows of each label to learn from, at most: half for the dictionaries, half for the curve.
TRAINING_ROWS = 3_000
#: Added to the sum of sizes, so that a few words are weak evidence.
_PRIOR_BYTES = 100


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good texts, and the logistic curve's slope and offset."""

    dictionaries: tuple[bytes, bytes]
    slope: float = 1.0
    offset: float = 0.0


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    found = []
    for content in dictionaries:
        data = zstandard.ZstdCompressionDict(content)
        data.precompute_compress(level=LEVEL)
        found.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False))
    return found


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "surrogatepass")
    return [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def evidence(text: str | None, dictionaries: tuple[bytes, bytes]) -> float:
    """Normalised difference of the compressed sizes, above 0 if the text is more like good ones; 0 if empty."""
    bad, good = _compressors(dictionaries)
    blocks = _blocks(text)
    with_bad = sum(len(bad.compress(b)) for b in blocks)
    with_good = sum(len(good.compress(b)) for b in blocks)
    return (with_bad - with_good) / (with_bad + with_good + _PRIOR_BYTES)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve by Newton's method with a weak pull to 0."""
    rows, weights, pull = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2), np.array([1e-4, 1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.diag(pull), rows.T @ (y - p) - pull * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def _sampled_blocks(batches):
    for batch in batches:
        blocks, labels = [], []
        for text, quality in zip(batch.column("text").to_pylist(), batch.column("quality").to_pylist()):
            own = _blocks(text)
            blocks += own
            labels += [quality] * len(own)
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary()), pa.array(labels, pa.int32())], names=["block", "quality"])


def _evidences(dictionaries):
    def measure(batches):
        for batch in batches:
            values = [evidence(t, dictionaries) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.float64()), batch.column("quality")], names=["evidence", "quality"])

    return measure


def _dictionary(blocks: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:  # too few blocks to train on; their text is a dictionary too
        return b"\n".join(sorted(blocks))[-DICTIONARY_BYTES:] or b"\n"


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, text, quality) of about ``rows`` documents of each label, for :func:`fit_quality`.

    The labels are sampled before the join, so they can be broadcast and no text is shuffled.
    """
    drawn = sampled(labels.select("doc_id", "quality"), "doc_id", rows, by="quality")
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def fit_quality(labelled: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from rows (doc_id, text, quality 0 or 1), at most about ``rows`` of each label.

    Rows with null text or quality teach nothing. With one label missing, every
    text scores near the share of the other.
    """
    texts = sampled(
        labelled.where("text is not null and quality in (0, 1)").select("doc_id", "text", F.col("quality").cast("int").alias("quality")),
        "doc_id", rows, "quality",
    ).withColumn("half", F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)))
    blocks = texts.where("half = 0").select("text", "quality").mapInArrow(_sampled_blocks, "block binary, quality int").collect()
    dictionaries = tuple(_dictionary(sorted(bytes(b.block) for b in blocks if b.quality == q)) for q in (0, 1))
    measured = texts.where("half = 1").select("text", "quality").mapInArrow(
        _evidences(dictionaries), "evidence double, quality int"
    ).collect()
    if not measured:
        return QualityModel(dictionaries)
    x, y = np.array([m.evidence for m in measured]), np.array([float(m.quality) for m in measured])
    return QualityModel(dictionaries, *_logistic(x, y))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1 (higher: better) for every whole text.

    Null and empty texts score what no evidence is worth. An existing column
    ``quality_score`` is replaced; all others pass through.
    """
    from pyspark.sql.types import DoubleType, StructType

    names = [c for c in docs.columns if c != "quality_score"]

    def score(batches):
        for batch in batches:
            z = np.array([model.slope * evidence(t, model.dictionaries) + model.offset for t in column_texts(batch.column("text"))])
            values = pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, "quality_score"])

    rows = docs.select(*names)
    return rows.mapInArrow(score, StructType([*rows.schema.fields]).add("quality_score", DoubleType()))
