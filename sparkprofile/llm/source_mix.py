"""Mixing sources to target weights by fitting each source's budget of words.

Sources share as many words as the corpus has, by weight; a source's target
stops at ``max_repeats`` times its size and the excess goes to the others. A
target is met by taking every document of the source as often as it fits whole,
and one more copy of some documents for the rest, or several where single ones
don't add up to it. Which documents only depends
on their exact lengths, so the choice is made on the counts by length: most of
the rest goes to the lengths in proportion to their counts, and the last
``EXACT_WORDS`` words are fitted by a bounded knapsack over what is left. Within
a length, documents are drawn by a seeded hash.

A source's counts by length go to one task. n different lengths take n**2 / 2
words at least, so even 10**13 words have under five million of them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkprofile.llm.storage import located_rows, row_locator, stored

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 7
#: Words of a budget that are left to the knapsack.
EXACT_WORDS = 20_000
#: Parts that documents of one source and length are drawn in, so that no task ranks them all.
DRAWS = 256


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def knapsack(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """How many of each size to take so that their sum is as near below ``budget`` as can be.

    Bit b of an integer says whether the sum b can be reached. Each size is
    offered in lots of 1, 2, 4 ... copies; the search ends when the budget itself
    is reached.
    """
    taken = [0] * len(sizes)
    reach, mask, lots = 1, (1 << (budget + 1)) - 1, []
    for i, (size, count) in enumerate(zip(sizes, counts)):
        count, copies = min(count, budget // size), 1
        while count > 0 and not reach >> budget & 1:
            copies = min(copies, count)
            lots.append((i, copies, reach))
            reach |= reach << (size * copies) & mask
            count -= copies
            copies *= 2
    at = reach.bit_length() - 1
    for i, copies, before in reversed(lots):
        if not before >> at & 1:
            taken[i] += copies
            at -= sizes[i] * copies
    return taken


def fit_budget(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each size make up ``budget`` words, sizes in proportion to their counts."""
    total = sum(s * c for s, c in zip(sizes, counts))
    bulk = max(0, budget - EXACT_WORDS)
    taken, wanted, given = [], 0.0, 0
    for size, count in zip(sizes, counts):
        wanted += bulk * (size * count / total)
        n = min(count, max(0, int((wanted - given) // size)))
        given += n * size
        taken.append(n)
    left = [c - n for c, n in zip(counts, taken)]
    return [n + m for n, m in zip(taken, knapsack(sizes, left, budget - given))]


def _fit(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("size", ascending=False)
    sizes, counts, budget = group["size"].tolist(), group["n"].tolist(), int(group["budget"].iloc[0])
    extra = fit_budget(sizes, counts, budget)
    if group["room"].iloc[0] > 1 and sum(s * n for s, n in zip(sizes, extra)) < budget:
        extra = fit_budget(sizes, [n * int(group["room"].iloc[0]) for n in counts], budget)
    group = group.assign(extra=extra)
    return group.assign(each=group["extra"] // group["n"], extra=group["extra"] % group["n"])[["source_key", "size", "each", "extra"]]


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (source_key, source_size), keys in the order of the weights.

    If sources are ordered by the level at which they reach their limit, the
    common level of the others is the greatest of (words left) / (weights left).
    """
    order = Window.orderBy(F.col("source_key") == "", "source_key")
    levels = Window.orderBy(F.col("cap") / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(levels), F.lit(0))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (1 + (F.row_number().over(order) - 1) % len(weights)).cast("int")))
        .withColumn("cap", F.col("source_size") * max_repeats)
        .withColumn("level", (F.sum("source_size").over(every) - before("cap")) / (F.sum("weight").over(every) - before("weight")))
        .withColumn("target", F.least(F.col("cap").cast("double"), F.max("level").over(every) * F.col("weight")))
        .drop("weight", "cap", "level")
    )


def mixing_plan(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED
) -> DataFrame:
    """(doc_id, locator, size, source_size, target, repeats) for every row of ``docs`` (doc_id, text, source).

    ``repeats`` says how often the mix takes the row, from 0 to ``max_repeats``.
    Null is a source of its own, the last one. Documents without words are never
    taken. The same rows and seed give the same plan. If only some of several
    rows with the same doc_id and text are taken, any of them may be.
    """
    rows = stored(
        docs.select(
            "doc_id",
            row_locator("doc_id", "text").alias("locator"),
            F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"),
            word_count("text").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        ).withColumn("part", F.pmod("draw", F.lit(DRAWS))),
        "mix-rows",
    )
    cells = stored(rows.groupBy("source_key", "size", "part").agg(F.count("*").alias("n")), "mix-cells")
    targets = source_targets(
        cells.groupBy("source_key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, max_repeats
    )
    whole = F.when(F.col("source_size") > 0, F.least(F.lit(max_repeats), F.floor(F.round("target") / F.col("source_size"))))
    targets = stored(
        targets.withColumn("whole", F.coalesce(whole, F.lit(0)).cast("int"))
        .withColumn("budget", (F.round("target") - F.col("whole") * F.col("source_size")).cast("long")),
        "mix-targets",
    )
    extra = stored(
        cells.where("size > 0").groupBy("source_key", "size").agg(F.sum("n").alias("n"))
        .join(targets.where("budget > 0 and whole < %d" % max_repeats).selectExpr("source_key", "budget", f"{max_repeats} - whole as room"), "source_key")
        .groupBy("source_key").applyInPandas(_fit, "source_key string, size long, each long, extra long").where("each > 0 or extra > 0"),
        "mix-extra",
    )
    upto = F.sum("n").over(Window.partitionBy("source_key", "size").orderBy("part"))
    open_cells = stored(
        cells.join(extra, ["source_key", "size"]).withColumn("room", F.col("extra") - (upto - F.col("n")))
        .where("room > 0").select("source_key", "size", "part", "room", (F.col("room") >= F.col("n")).alias("all")),
        "mix-drawn",
    )
    drawn = rows.join(open_cells, ["source_key", "size", "part"])
    place = F.row_number().over(Window.partitionBy("source_key", "size", "part").orderBy("draw"))
    ranked = drawn.where("not all").withColumn("place", place).where("place <= room").drop("place")
    chosen = drawn.where("all").unionByName(ranked).groupBy("locator").agg(F.count("*").alias("copies"))
    # Rows that share doc_id and text share a locator: the first `copies` of them get the extra copy.
    copy = F.row_number().over(Window.partitionBy("locator").orderBy("draw"))
    return (
        rows.withColumn("copy", copy).join(stored(chosen, "mix-chosen"), "locator", "left").join(targets, "source_key")
        .join(extra.where("each > 0").select("source_key", "size", "each"), ["source_key", "size"], "left")
        .withColumn("more", (F.col("copy") <= F.coalesce("copies", F.lit(0))).cast("int") + F.coalesce("each", F.lit(0)))
        .select(
            "doc_id", "locator", "copy", "size", "source_size", "target",
            F.when(F.col("size") > 0, F.col("whole") + F.col("more")).otherwise(0).cast("int").alias("repeats"),
        )
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`mixing_plan` takes it, with the columns of ``docs``."""
    plan = mixing_plan(docs, **options).where("repeats > 0").groupBy("locator").agg(
        F.sort_array(F.collect_list("repeats"), asc=False).alias("repeats")
    )
    times = "coalesce(get(repeats, row_number() over (partition by locator order by locator) - 1), 0)"
    return (
        located_rows(docs).join(stored(plan, "mix-plan"), "locator")
        .withColumn("times", F.expr(times))
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("times"))))
        .select("row.*")
    )
