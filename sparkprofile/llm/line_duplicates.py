"""Repeated lines across documents, up to one edited word, by a deletion-neighbourhood join.

A line is its sequence of words; in scripts written without spaces, such as
Chinese or Thai, every character is a word. Two lines are duplicates if they are equal, or
if both have ``MIN_FUZZY_WORDS`` words or more and one word inserted, deleted
or replaced turns one into the other. Of duplicates the earliest line stays;
the order is that of doc_id (null last), then of the lines in a document. A line
also goes if the earlier one it resembles goes itself, so of a chain of lines that
change word by word only the first stays.

The deletion neighbourhood of a line holds, for every place, the line without
the word at that place, and the line itself with a gap there. Two lines are
within one edit exactly if they share such a variant for one place and one
length, so each variant's earliest line stands for all its duplicates and no
pairs are formed within a group. To keep the neighbourhoods of lines that
resemble no other from being built at all, lines are first joined on halves:
one edit leaves either the first or the second half of a line as it was.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprofile.llm.storage import likely_in, located_rows, row_locator, stored
from sparkprofile.llm.text_arrays import Runs, column_texts, joined, mix, word_hashes

MIN_FUZZY_WORDS = 10

_LINE = "doc_id long, locator long, line int, hash_a long, hash_b long, halves array<long>"


#: Characters of scripts without spaces: Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def spaced(text: str | None) -> str:
    """``text`` with white space around every character that is a word of its own."""
    return text or "" if text is None or text.isascii() else _UNSPACED.sub(r" \g<0> ", text)


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _lines_of(data: np.ndarray, starts: np.ndarray):
    """(words, text index, line number, first word, end) of every line that has a word."""
    words, firsts = word_hashes(data)
    breaks = np.flatnonzero(data == 10)
    line_of_word = np.searchsorted(breaks, firsts)
    lo = np.flatnonzero(np.diff(line_of_word, prepend=-1))
    hi = np.append(lo[1:], len(words)).astype(np.int64) if len(lo) else lo
    lines = line_of_word[lo]
    first_lines = np.searchsorted(breaks, starts)
    text = np.searchsorted(first_lines, lines, side="right") - 1
    return words, text, lines - first_lines[text], lo, hi


def _cell(n: np.ndarray) -> np.ndarray:
    """Lengths rounded down so that neighbouring lengths mostly share a value."""
    step = 1 << np.maximum(0, np.floor(np.log2(np.maximum(n, 1))).astype(np.int64) - 2)
    return n // step * step


def _half_keys(runs: Runs, lo: np.ndarray, hi: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """Two keys a line: its first cell // 2 words, and its last words up to the cell's length."""
    head, size = cell // 2, cell.astype(np.uint64) << np.uint64(1)
    return np.stack(
        [mix(runs(lo, lo + head) ^ mix(size)), mix(runs(hi - (cell - head), hi) ^ mix(size + np.uint64(1)))], axis=1
    )


def _scan_lines(batches):
    for batch in batches:
        ids, locators = batch.column("doc_id"), batch.column("locator")
        for first, data, starts in joined(map(spaced, column_texts(batch.column("text")))):
            words, text, number, lo, hi = _lines_of(data, starts)
            runs, other = Runs(words), Runs(words, 1)
            n = hi - lo
            own, longer = _cell(n), _cell(n + 1)
            keys = np.concatenate([_half_keys(runs, lo, hi, own), _half_keys(runs, lo, hi, np.minimum(longer, n + 1))], axis=1) \
                if len(lo) else np.zeros((0, 4), np.uint64)
            wanted = np.stack([n >= MIN_FUZZY_WORDS] * 2 + [(n + 1 >= MIN_FUZZY_WORDS + 1) & (longer != own)] * 2, axis=1)
            offsets = np.zeros(len(lo) + 1, np.int32)
            np.cumsum(wanted.sum(axis=1), out=offsets[1:])
            take = pa.array(first + text)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(take), locators.take(take), pa.array(number.astype(np.int32)),
                    _longs(runs(lo, hi)), _longs(other(lo, hi)),
                    pa.ListArray.from_arrays(pa.array(offsets), _longs(keys[wanted])),
                ],
                names=["doc_id", "locator", "line", "hash_a", "hash_b", "halves"],
            )


def _neighbourhoods(batches):
    """Every variant of each line (one text a row) as a hashed key."""
    for batch in batches:
        for first, data, starts in joined(map(spaced, column_texts(batch.column("text"))), 1 << 16):
            words, firsts = word_hashes(data)
            bounds = np.append(np.searchsorted(firsts, starts), len(words))
            runs = Runs(words)
            keys, rows = [], []
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                place = np.arange(b - a + 1)
                before = runs(np.full(b - a + 1, a), a + place)
                for length, gap in ((b - a, 1), (b - a + 1, 0)):
                    at = place[: length]
                    after = runs(a + at + gap, np.full(length, b))
                    tag = mix(np.full(length, length, np.uint64) * np.uint64(1 << 32) + at.astype(np.uint64))
                    keys.append(mix(before[:length] ^ mix(after ^ tag)))
                    rows.append(np.full(length, first + i))
            take = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("place").take(take), _longs(np.concatenate(keys))], names=["place", "variant"]
            )


def one_edit_apart(a: list[str], b: list[str]) -> bool:
    """Whether at most one inserted, deleted or replaced word separates two word sequences."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _verified(batches):
    split = lambda text: spaced(text).encode("utf-8", "surrogatepass").split()
    for batch in batches:
        a, b = column_texts(batch.column("text")), column_texts(batch.column("earlier_text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("place").filter(pa.array([one_edit_apart(split(x), split(y)) for x, y in zip(a, b)], pa.bool_()))],
            names=["place"],
        )


def surviving_lines(docs: DataFrame) -> DataFrame:
    """(locator, lines): for each row of ``docs`` (doc_id, text) with lines that stay, their numbers from 0.

    Lines without a word are neither listed nor compared.
    """
    located = docs.select("doc_id", row_locator("doc_id", "text").alias("locator"), "text")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "locator", "line")
    distinct = stored(
        located.mapInArrow(_scan_lines, _LINE)
        .groupBy("hash_a", "hash_b").agg(F.min(place).alias("place"), F.max("halves").alias("halves"))
        .select("place", "halves"),
        "line-distinct",
    )
    halves = distinct.select("place", F.explode("halves").alias("half"))
    shared = stored(halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half"), "line-halves")
    close = stored(halves.join(shared, "half").select("place").distinct(), "line-close")
    by_text = close.groupBy(F.col("place.locator").alias("locator")).agg(F.collect_set("place").alias("places"))
    texts = stored(
        likely_in(located.select("locator", "text"), close.select("place.locator"), "locator")
        .join(by_text, "locator")
        .select(F.split("text", "\n").alias("split"), F.explode("places").alias("place"))
        .select("place", F.expr("split[place.line]").alias("text"))
        .dropDuplicates(["place"]),
        "line-texts",
    )
    variants = stored(texts.mapInArrow(_neighbourhoods, f"place {texts.schema['place'].dataType.simpleString()}, variant long"), "line-variants")
    heads = stored(
        variants.groupBy("variant").agg(F.min("place").alias("earlier"), F.count("*").alias("n"))
        .where("n > 1").select("variant", "earlier"),
        "line-heads",
    )
    pairs = likely_in(variants, heads, "variant").join(heads, "variant").where("earlier < place").select("place", "earlier").distinct()
    dropped = (
        pairs.join(texts, "place")
        .join(texts.select(F.col("place").alias("earlier"), F.col("text").alias("earlier_text")), "earlier")
        .select("place", "text", "earlier_text")
        .mapInArrow(_verified, f"place {texts.schema['place'].dataType.simpleString()}")
        .distinct()
    )
    return (
        distinct.select("place").join(stored(dropped, "line-dropped"), "place", "left_anti")
        .groupBy(F.col("place.locator").alias("locator")).agg(F.sort_array(F.collect_list("place.line")).alias("lines"))
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and two more columns: n_lines and n_dropped.

    ``n_lines`` counts a text's lines that have a word, ``n_dropped`` those taken
    out. Lines without a word stay where a line of the text stays, else they go
    too; null and wordless texts are left as they are. A repeated row (same
    doc_id and text) keeps no line but in one of its copies. All other columns
    pass through; existing columns of the two names are replaced.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = located_rows(docs.select(*(f"`{c}`" for c in names))).join(stored(surviving_lines(docs), "line-kept"), "locator", "left")
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    stay = F.when(F.expr("row_number() over (partition by locator order by locator)") == 1, F.col("lines"))
    text, n_stay = F.col("row.text"), F.size("stay")
    shorter = F.array_join(F.filter("split", lambda line, i: F.array_contains("stay", i) | ~has_word(line)), "\n")
    return (
        rows.withColumns({"stay": F.coalesce(stay, F.array().cast("array<int>")), "split": F.split("row.text", "\n")})
        .withColumn("n_lines", F.coalesce(F.size(F.filter("split", has_word)), F.lit(0)))
        .withColumn("n_lines", F.greatest("n_lines", F.lit(0)).cast("long"))
        .withColumn("new_text", F.when((F.col("n_lines") == n_stay), text).when(n_stay == 0, F.lit("")).otherwise(shorter))
        .select(
            *(F.col("new_text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in names),
            "n_lines", (F.col("n_lines") - n_stay).alias("n_dropped"),
        )
    )
