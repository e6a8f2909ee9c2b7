"""Minimal keys of tables: every smallest set of columns that tells all distinct rows apart.

A set of columns is no key if two distinct rows agree in all of them. So a key must
hold a column from each set of columns in which two rows differ, and the smallest sets
that do are the candidates. The search alternates between the two sides:

1. neighbours in a bounded sample, sorted by each column in turn, give many sets of
   columns in which two rows agree;
2. the candidates that follow are checked on all rows, all tables in one pass. Rows
   that share a candidate's values refute it and add to the agreeing sets.

It ends when no candidate is refuted. The sample only saves passes; it never decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprofile.functions.columns import quote_name
from sparkprofile.functions.frames import small_frame

#: About how many rows of each table are searched for agreeing neighbours.
SAMPLE_ROWS = 20_000
#: How many following rows a row is compared with in each order.
NEIGHBOURS = 20
#: About how many rows of the largest table a candidate is tried on before all rows are checked.
SCREENED_ROWS = 500_000
#: Pairs of rows that are looked up for each refuted candidate, at most; one is enough to refute it.
WITNESSES = 100

_RESULT = T.StructType().add("table_name", "string").add("key_columns", "string").add("width", "integer")


def smallest_hitting_sets(families: Iterable[int], width: int) -> set[int]:
    """All minimal sets of ``width`` elements that share one with every family; sets are bit masks."""
    found = {0}
    for family in sorted(set(families), key=int.bit_count):
        missed = {s for s in found if not s & family}
        found -= missed
        grown = {s | 1 << i for s in missed for i in range(width) if family >> i & 1}
        found |= {g for g in grown if not any(f & g == f for f in found)}
    return found


def _mask(flags: str) -> int:
    return int(flags[::-1], 2)


def _agreeing_neighbours(reach: int):
    """Sets of columns, as a text of 0 and 1, in which rows up to ``reach`` places apart in one sort order agree."""

    # Holds all it needs, so that executors need not have this package.
    def agreeing(rows: pa.Table) -> pa.Table:
        first = rows.column("first")[0].as_py()
        values = rows.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
        width = values.shape[1]
        order = np.lexsort([values[:, (first + i) % width] for i in reversed(range(width))])
        values = values[order]
        found = [np.zeros((0, width), bool)]
        for distance in range(1, min(reach, len(values) - 1) + 1):
            found.append(np.unique(values[distance:] == values[:-distance], axis=0))
        flags = ["".join("01"[int(x)] for x in row) for row in np.unique(np.concatenate(found), axis=0)]
        return pa.table({"t": pa.array([rows.column("t")[0].as_py()] * len(flags), pa.int32()), "agreeing": pa.array(flags, pa.string())})

    return agreeing


def _fingerprints(df: DataFrame, seed: int) -> list[str]:
    """SQL for a 64-bit hash of each column; null differs from every value."""
    return [f"xxhash64({seed}, {quote_name(c)} is null, {quote_name(c)})" for c in df.columns]


def _row(df: DataFrame) -> str:
    return f"xxhash64({', '.join(_fingerprints(df, 0) + _fingerprints(df, 1))})"


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _witnesses(tables: Mapping[int, DataFrame], candidates: Mapping[int, list[int]], share: int) -> DataFrame:
    """(t, agreeing): sets of columns in which two different rows with equal values of a candidate agree.

    Every candidate that such rows refute has at least one. Only one in ``share`` of
    the candidates' values is looked at; rows with equal values are looked at together.
    """
    values = []
    for t, keys in candidates.items():
        cells = _fingerprints(tables[t], 0)
        hashes = (f"xxhash64({', '.join(x for i, x in enumerate(cells) if key >> i & 1)})" for key in keys)
        values.append(tables[t].selectExpr(f"{t} as t", f"{_row(tables[t])} as r", f"posexplode(array({', '.join(hashes)})) as (n, h)"))
    # Copies of a row have one r, so they refute nothing.
    crowded = (
        _union(values).where(f"pmod(h, {share}L) = 0").groupBy("t", "n", "h").agg(F.min("r").alias("least"), F.max("r").alias("greatest"))
        .where("least < greatest")
        .withColumn("place", F.row_number().over(Window.partitionBy("t", "n").orderBy("h"))).where(F.col("place") <= WITNESSES)
        .select("t", "n", "place", F.explode(F.array("least", "greatest")).alias("r"))
    )
    rows = _union(
        tables[t].selectExpr(f"{t} as t", f"{_row(tables[t])} as r", *(f"array({', '.join(_fingerprints(tables[t], seed))}) as {c}" for seed, c in enumerate("vw")))
        for t in candidates
    )
    width = max(len(tables[t].columns) for t in candidates)
    same = [F.expr(f"if(coalesce(min(get(v, {i})) = max(get(v, {i})) and min(get(w, {i})) = max(get(w, {i})), false), '1', '0')") for i in range(width)]
    return rows.join(F.broadcast(crowded), ["t", "r"]).groupBy("t", "n", "place").agg(F.concat(*same).alias("agreeing")).select("t", "agreeing").distinct()


def minimal_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, key_columns, width) for every minimal key of every table with rows.

    Repeated rows count once. Nulls equal nulls, texts are compared exactly.
    ``key_columns`` holds the names in the table's column order, joined by commas.

    Candidates are first tried on about SCREENED_ROWS rows of the largest table, those
    with certain values of the candidate. Only what stands is checked on all rows,
    which shuffles one hash for every row and candidate. Each pass returns sets of
    columns to the driver, whose number depends on the columns and not on the rows.
    """
    spark = next(iter(tables.values())).sparkSession
    names, frames = list(tables), dict(enumerate(tables.values()))
    sizes = {r.t: r["n"] for r in _union(df.groupBy().agg(F.count("*").alias("n")).withColumn("t", F.lit(t)) for t, df in frames.items()).collect() if r["n"]}
    if not sizes:
        return small_frame(spark, [], _RESULT)
    widths = {t: len(frames[t].columns) for t in sizes}
    sample = _union(
        frames[t].where(f"pmod({_row(frames[t])}, {max(1, n // SAMPLE_ROWS)}L) = 0").selectExpr(f"{t} as t", f"array({', '.join(_fingerprints(frames[t], 0))}) as v")
        for t, n in sizes.items()
    ).distinct().selectExpr("t", "v", "explode(sequence(0, size(v) - 1)) as first")
    # Any two rows may agree in no column at all.
    agreeing = {t: {0} for t in sizes}
    for r in sample.groupBy("t", "first").applyInArrow(_agreeing_neighbours(NEIGHBOURS), "t int, agreeing string").distinct().collect():
        agreeing[r.t].add(_mask(r.agreeing))

    keys, screen = {t: set() for t in sizes}, max(1, max(sizes.values()) // SCREENED_ROWS)
    share = screen
    while True:
        candidates = {}
        for t, width in widths.items():
            largest = [a for a in agreeing[t] if not any(a != b and a & b == a for b in agreeing[t])]
            found = smallest_hitting_sets(((1 << width) - 1 & ~a for a in largest), width)
            if found != keys[t]:
                candidates[t] = sorted(found - keys[t])
        if not candidates:
            break
        seen = {t: set() for t in candidates}
        for r in _witnesses(frames, candidates, share).collect():
            seen[r.t].add(_mask(r.agreeing))
        standing = {t: {key for key in tried if not any(key & a == key for a in seen[t])} for t, tried in candidates.items()}
        for t in candidates:
            agreeing[t] |= seen[t]
            if share == 1:
                keys[t] |= standing[t]
        refuted = any(len(standing[t]) < len(tried) for t, tried in candidates.items())
        share = screen if refuted or share == 1 else 1

    found = [
        (names[t], [c for i, c in enumerate(tables[names[t]].columns) if key >> i & 1])
        for t in sorted(keys) for key in sorted(keys[t])
    ]
    return small_frame(spark, [(table, ",".join(columns), len(columns)) for table, columns in found], _RESULT)
