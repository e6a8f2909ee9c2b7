"""Quality rules from counts of words and lines, and from how a public tokenizer splits a text.

Ordinary text of one language has steady characters per token, hardly any bytes
that the vocabulary lacks, and a steady variety of tokens. A text that passes the
base rules is rejected if one of the three lies far outside the band of its
language, or of its script where the language is not known. The bands come from
the quartiles over the distinct texts that pass the base rules, so no table of
languages is needed and a text with many copies does not set the band. Texts with
the same least hash of three words in a row count as one: copies always share it,
near copies mostly, others hardly ever. Measures of short texts vary more, so
their bands are wider.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprofile.llm.storage import stored
from sparkprofile.llm.text_arrays import Runs, joined, word_hashes
from sparkprofile.llm.vocabularies import PIECE_BPE, KnownParts, tokenizer_file

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A band ends so many interquartile ranges beyond the quartiles: the first, and the second over the root of the words.
BAND_WIDTH = (1.5, 12.0)
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
#: The least interquartile range, about that of ordinary texts: as a share of the median, but for the share of bytes.
LEAST_RANGES = {"chars_per_token": 0.02, "byte_share": 0.01, "token_entropy": 0.05}

#: First code points of runs of letters and the script they belong to.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
    (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
)
_FIRSTS = np.array([f for f, _ in SCRIPTS])
_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_MEASURED = "least_window long, script string, n_tokens long, chars_per_token double, byte_share double, token_entropy double"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NEW_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_SPACES = " \t\n\v\f\r"


class PieceTokens:
    """Ids of a sentence-piece vocabulary, as unsigned 16- or 32-bit integers, word by word."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        wide = self._model.vocab_size() > 1 << 16
        self._numbers = np.uint32 if wide else np.uint16
        self.is_byte = np.array([self._model.is_byte(i) for i in range(self._model.vocab_size())])
        self._words = KnownParts(self._model.encode, "I" if wide else "H")

    def __call__(self, text: str) -> np.ndarray:
        return np.frombuffer(self._words.joined(text.split()), self._numbers)


@lru_cache(maxsize=1)
def _piece_tokens(path: str) -> PieceTokens:
    return PieceTokens(path)


def main_script(text: str) -> str:
    """The script of most characters from U+0370 on, or latin if they are fewer than a third of all."""
    if text.isascii():
        return "latin"
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    far = points[points >= 0x0370]
    if 3 * len(far) < len(points):
        return "latin"
    return SCRIPTS[int(np.bincount(np.searchsorted(_FIRSTS, far, side="right") - 1).argmax())][1]


def repeated_words(windows: np.ndarray) -> int:
    """Words covered by three-word windows that occur twice or more."""
    if not len(windows):
        return 0
    _, where, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[where] > 1
    covered = np.zeros(len(windows) + 2, bool)
    for i in range(3):
        covered[i : i + len(windows)] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def _measured(path: str):
    def measure(batches):
        tokens = _piece_tokens(path)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = []
            for first, data, starts in joined(texts):
                words, firsts = word_hashes(data)
                bounds = np.append(np.searchsorted(firsts, starts), len(words))
                at = np.arange(max(0, len(words) - 2))
                windows = Runs(words)(at, at + 3)
                signed = windows.view(np.int64)
                ends = np.append(starts[1:], len(data) + 1) - 1
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    text, own = texts[first + i], data[starts[i] : ends[i]]
                    chars = int(_NEW_CHARACTER[own].sum()) - sum(text.count(s) for s in _SPACES)
                    ids = tokens(text)
                    n = len(ids)
                    share = np.bincount(ids)[np.unique(ids)] / n if n else np.ones(1)
                    rows.append((
                        int(b - a), chars, int(_SYMBOL[own].sum()), repeated_lines(text), repeated_words(windows[a : max(a, b - 2)]),
                        int(signed[a : b - 2].min()) if b - a > 2 else 0, main_script(text), n, chars / n if n else 0.0, float(tokens.is_byte[ids].mean()) if n else 0.0,
                        float(-(share * np.log2(share)).sum() / np.log2(max(n, 2))),
                    ))
            columns = list(zip(*rows)) or [()] * 11
            kinds = [pa.int64()] * 6 + [pa.string(), pa.int64()] + [pa.float64()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "lang", *(c.split()[0] for c in f"{_COUNTS}, {_MEASURED}".split(", "))],
            )

    return measure


def apply_quality_rules(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Counts, measures and verdict for the whole text of every row of ``docs`` (doc_id, text and, if known, lang).

    ``base_failed``: fewer than 50 words, or more than half of them in three-word
    windows that repeat. ``kept``: the text passes the base rules and each measure
    lies within the band of its language or script. Null text has no words, so it
    fails. Repeated rows are judged each; other columns are ignored.
    ``vocabulary`` is a sentence-piece model with byte fallback.
    """
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    rows = stored(
        docs.select("doc_id", lang.alias("lang"), "text")
        .mapInArrow(_measured(vocabulary or tokenizer_file(PIECE_BPE)), f"doc_id long, lang string, {_COUNTS}, {_MEASURED}")
        .withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"))
        .withColumn("band", F.coalesce("lang", F.concat(F.lit("script "), F.col("script")))),
        "quality-measures",
    )
    distinct = (
        rows.where("not base_failed").groupBy("band", "least_window")
        .agg(F.min(F.struct(F.xxhash64(*MEASURES), *MEASURES)).alias("drawn")).select("band", "drawn.*")
    )
    bands = stored(
        distinct.groupBy("band").agg(
            *(F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(f"{m}_band") for m in MEASURES)
        ),
        "quality-bands",
    )
    width = BAND_WIDTH[0] + BAND_WIDTH[1] / F.sqrt(F.greatest("n_words", F.lit(1)))
    inside = []
    for m in MEASURES:
        low, mid, high = (F.get(f"{m}_band", F.lit(i)) for i in range(3))
        room = width * F.greatest(high - low, F.lit(LEAST_RANGES[m]) * (1 if m == "byte_share" else mid))
        inside.append(F.col(m).between(low - room, high + room))
    return (
        rows.join(bands, "band", "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(reduce(lambda a, b: a & b, inside), F.lit(True)))
        .drop("least_window", *(f"{m}_band" for m in MEASURES))
    )
