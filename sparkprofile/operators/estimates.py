"""Estimators: approximate distinct counts, quantiles and heavy hitters, sampled
histograms, iterative sigma clipping and least-squares runtime models.

All are single aggregations (or a short loop of them) over the data; only the
handful of resulting numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprofile.functions.frames import empty_frame

# Relative standard deviation for HyperLogLog++ distinct counts: 1% standard
# error keeps estimates well inside a 5% bound.
DEFAULT_RSD = 0.01
# Accuracy parameter of the quantile sketch: rank error at most 1/accuracy of n.
DEFAULT_QUANTILE_ACCURACY = 10_000

#: Blocks of values between a number and its double, when values are clipped.
BLOCKS_PER_OCTAVE = 256


def approx_distinct(df: DataFrame, columns: dict[str, Column], rsd: float = DEFAULT_RSD) -> DataFrame:
    """(subtype, approx_distinct) for labelled columns of one table, one pass."""
    wide = df.agg(
        *[F.approx_count_distinct(c, rsd).alias(f"d{i}") for i, c in enumerate(columns.values())]
    )
    rows = [
        F.struct(F.lit(label).alias("subtype"), F.col(f"d{i}").cast("bigint").alias("approx_distinct"))
        for i, label in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def approx_quantiles(
    df: DataFrame,
    columns: dict[str, Column],
    probabilities: Sequence[float],
    accuracy: int = DEFAULT_QUANTILE_ACCURACY,
) -> DataFrame:
    """(subtype, p, value): sketch-based percentiles; every value is a data value.

    With accuracy A the rank error is at most n / A. Null when a column has no
    values.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    wide = df.agg(
        *[
            F.percentile_approx(c.cast("double"), probs, accuracy).alias(f"q{i}")
            for i, c in enumerate(columns.values())
        ]
    )
    rows = []
    for i, label in enumerate(columns):
        for j, p in enumerate(probabilities):
            rows.append(
                F.struct(
                    F.lit(label).alias("subtype"),
                    F.lit(float(p)).alias("p"),
                    F.col(f"q{i}").getItem(j).cast("double").alias("value"),
                )
            )
    return wide.select(F.inline(F.array(*rows)))


def heavy_hitters(df: DataFrame, columns: dict[str, str], support: float = 0.01) -> DataFrame:
    """(subtype, value, est_count): values holding at least ``support`` of the non-null rows.

    ``columns`` maps labels to SQL expressions of one type. One pass finds all of
    them with a frequent-items sketch per expression. The sketch tracks so many
    values that a count is off by at most a hundredth of the threshold; values
    that this error could hide are reported too. A sketch holds a million values,
    so ``support`` must be 0.0003 or more.
    """
    if support < 0.0003:
        raise ValueError(f"support must be 0.0003 or more, not {support}")
    # The sketch's error is below 3.5 rows in as many as its table has places (4/3 of the tracked values or more).
    tracked = max(10_000, int(300 / support))
    most = int(1.1 / support) + 1
    wide = df.agg(
        *[F.expr(f"approx_top_k({c}, {most}, {tracked})").alias(f"top{i}") for i, c in enumerate(columns.values())],
        *[F.expr(f"count({c})").alias(f"n{i}") for i, c in enumerate(columns.values())],
    )
    found = F.array(*[
        F.struct(F.lit(label).alias("subtype"), F.col(f"top{i}").alias("top"), F.col(f"n{i}").alias("n"))
        for i, label in enumerate(columns)
    ])
    return (
        wide.select(F.inline(found))
        .select("subtype", "n", F.inline("top").alias("value", "est_count"))
        .where(F.col("value").isNotNull() & (F.col("est_count") >= F.lit(0.99 * support) * F.col("n")))
        .select("subtype", "value", F.col("est_count").cast("bigint").alias("est_count"))
    )


def sampled_histogram(
    df: DataFrame, column: Column, fraction: float, seed: int, row_id: Sequence[Column] | None = None
) -> DataFrame:
    """(value, sampled, est_count): histogram of a Bernoulli row sample scaled up.

    Each row enters the sample independently with probability ``fraction``. With
    ``row_id``, columns that identify a row, the seed alone decides the sample;
    without, the way Spark splits the input has a part in it.
    """
    if row_id is None:
        sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    else:
        draw = F.pmod(F.xxhash64(F.lit(seed), *row_id), F.lit(1 << 32)) / F.lit(float(1 << 32))
        sample = df.where(draw < fraction)
    return (
        sample.where(column.isNotNull())
        .groupBy(column.alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("sampled"))
        .select(
            "value",
            "sampled",
            F.round(F.col("sampled") / F.lit(fraction)).cast("bigint").alias("est_count"),
        )
    )


def _value_blocks(hist: DataFrame) -> dict:
    """{label: one row per block of close values} for a histogram (label, v, c).

    A block has its ``least`` and ``most`` value, the count ``n``, and the sums ``a`` of
    the differences from ``centre`` and ``b`` of their squares.
    """
    v, c = F.col("v"), F.col("c")
    block = F.signum(v) * F.floor(F.log2(F.abs(v) + 1) * BLOCKS_PER_OCTAVE)
    centre = F.signum("block") * (F.pow(F.lit(2.0), F.abs("block") / BLOCKS_PER_OCTAVE) - 1)
    d = v - F.col("centre")
    found = (
        hist.withColumn("block", block).withColumn("centre", centre)
        .groupBy("label", "centre")
        .agg(
            F.min("v").alias("least"), F.max("v").alias("most"), F.sum("c").alias("n"),
            F.sum(c * d).alias("a"), F.sum(c * d * d).alias("b"),
        )
        .toPandas()
    )
    return dict(iter(found.groupby("label")))


def sigma_clip_many(values: DataFrame, k: float = 3.0) -> dict:
    """Repeated k-sigma clipping of the ``v`` values of every ``label``, all labels at once.

    Each pass computes the mean m and population standard deviation s of the
    values still kept and removes those with |v - m| > k s (values exactly on a
    bound stay); passes repeat until one removes nothing, which must happen since
    every other pass removes a value. The values kept after
    several passes are those inside the intersection of all bounds so far.

    The values are first reduced to a persisted histogram of distinct values per
    label (one shuffle, partial aggregation), and the histogram to blocks of close
    values with their count, sum and sum of squares. A pass adds up the blocks that
    lie inside the bounds and only rereads the distinct values of the blocks that a
    bound cuts; the histogram is sorted, so Spark skips the rest of it. Blocks are
    ranges of a fixed relative width: there are at most BLOCKS_PER_OCTAVE * 2048 a
    label, whatever the number of rows, and they are kept on the driver. Sums are
    taken about a shift close to the mean (the previous pass's mean), which keeps
    the variance numerically stable. Labels that have converged drop out of later
    passes. Nulls and values that are not finite take no part.

    Returns {label: dict(passes, kept_n, kept_mean, kept_std, removed_n, low, high)}
    where low and high are the bounds of the last pass.
    """
    v, c = F.col("v"), F.col("c")
    hist = (
        values.where(F.abs(v) < float("inf"))
        .groupBy("label", "v")
        .agg(F.count(F.lit(1)).alias("c"))
        .sortWithinPartitions("label", "v")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        blocks = _value_blocks(hist)

        def moments(intervals: dict, shifts: dict):
            """Per label: n, mean and population std of the values inside its interval."""
            sums, aggs, cut_values = {}, [], F.lit(False)
            for i, (label, (lo, hi)) in enumerate(intervals.items()):
                shift = float(shifts.get(label, 0.0))
                own = blocks[label]
                whole = own if lo is None else own[(own["least"] >= lo) & (own["most"] <= hi)]
                off = whole["centre"] - shift
                sums[label] = [
                    int(whole["n"].sum()),
                    float((whole["a"] + whole["n"] * off).sum()),
                    float((whole["b"] + 2 * off * whole["a"] + whole["n"] * off * off).sum()),
                ]
                if lo is None:
                    continue
                cut = own[(own["least"] <= hi) & (own["most"] >= lo) & ((own["least"] < lo) | (own["most"] > hi))]
                for j, (least, most) in enumerate(zip(cut["least"], cut["most"])):
                    inside = (F.col("label") == F.lit(label)) & v.between(max(float(least), lo), min(float(most), hi))
                    d = v - F.lit(shift)
                    cut_values = cut_values | inside
                    aggs += [
                        F.struct(
                            F.lit(label).alias("label"),
                            F.sum(F.when(inside, c)).alias("n"),
                            F.sum(F.when(inside, c * d)).alias("a"),
                            F.sum(F.when(inside, c * d * d)).alias("b"),
                        ).alias(f"cut_{i}_{j}")
                    ]
            if aggs:
                for part in hist.where(cut_values).agg(*aggs).first():
                    for at, figure in enumerate(("n", "a", "b")):
                        sums[part["label"]][at] += part[figure] or 0
            out = {}
            for label, (n, a, b) in sums.items():
                if n == 0:
                    out[label] = (0, None, None)
                    continue
                mean_d = a / n
                out[label] = (n, float(shifts.get(label, 0.0)) + mean_d, max(b / n - mean_d * mean_d, 0.0) ** 0.5)
            return out

        labels = list(blocks)
        everything = {label: (None, None) for label in labels}
        # A first pass finds the means, a second takes moments about them.
        rough = moments(everything, {})
        current = moments(everything, {label: rough[label][1] or 0.0 for label in labels})
        totals = {label: current[label][0] for label in labels}
        state = {label: dict(lo=None, hi=None, passes=0, low=None, high=None) for label in labels}
        results = {}
        active = {label for label in labels if current[label][0] > 0}
        while active:
            proposal = {}
            for label in active:
                n, m, sd = current[label]
                low, high = m - k * sd, m + k * sd
                st = state[label]
                st["low"], st["high"] = low, high
                proposal[label] = (low if st["lo"] is None else max(st["lo"], low),
                                   high if st["hi"] is None else min(st["hi"], high))
            following = moments(proposal, {label: current[label][1] for label in active})
            for label in list(active):
                st = state[label]
                n, m, sd = current[label]
                if following[label][0] == n:
                    results[label] = dict(passes=st["passes"], kept_n=n, kept_mean=m, kept_std=sd,
                                          removed_n=totals[label] - n, low=st["low"], high=st["high"])
                    active.discard(label)
                else:
                    st["passes"] += 1
                    st["lo"], st["hi"] = proposal[label]
                    current[label] = following[label]
        return results
    finally:
        hist.unpersist()


def sigma_clip(values: DataFrame, k: float = 3.0) -> dict:
    """Repeated k-sigma clipping of the single ``v`` column of ``values`` (see sigma_clip_many)."""
    labelled = values.select(F.lit("v").alias("label"), F.col("v"))
    result = sigma_clip_many(labelled, k)
    return result.get("v", dict(passes=0, kept_n=0, kept_mean=None, kept_std=None,
                                removed_n=0, low=None, high=None))


def least_squares(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """One row (n, intercept, coef_1, coef_2, r2): OLS fit of y on x1 and x2.

    Solved from centred second moments (variances and covariances), which one
    numerically stable aggregation provides; no rows reach the driver. If x1 and
    x2 depend on each other linearly, y is fitted on the one that varies (x1 if
    both do) and the other's coefficient is 0.
    """
    m = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("my"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.var_pop(x1).alias("s11"), F.var_pop(x2).alias("s22"),
        F.covar_pop(x1, x2).alias("s12"),
        F.covar_pop(x1, y).alias("s1y"), F.covar_pop(x2, y).alias("s2y"),
        F.var_pop(y).alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    # Rounding leaves a determinant near 0 where the exact one is 0.
    dependent = det <= F.lit(1e-12) * F.col("s11") * F.col("s22")
    alone_1 = F.when(F.col("s11") > 0, F.col("s1y") / F.col("s11")).otherwise(0.0)
    alone_2 = F.when(F.col("s11") > 0, 0.0).when(F.col("s22") > 0, F.col("s2y") / F.col("s22")).otherwise(0.0)
    b1 = F.when(dependent, alone_1).otherwise(
        F.try_divide(F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y"), det)
    )
    b2 = F.when(dependent, alone_2).otherwise(
        F.try_divide(F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y"), det)
    )
    fitted = m.select(
        F.col("n").cast("bigint").alias("n"),
        (F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")).alias("intercept"),
        b1.alias("coef_1"),
        b2.alias("coef_2"),
        F.try_divide(b1 * F.col("s1y") + b2 * F.col("s2y"), F.col("syy")).alias("r2"),
    )
    return fitted


def equal_width_histogram(values: DataFrame, bins: int) -> DataFrame:
    """(bin, lower, upper, count) of the ``v`` column over ``bins`` equal-width bins.

    Bins span [min, max] of the non-null values; the maximum falls in the last
    bin, and when all values are equal they all fall in bin 0. Only occupied
    bins are returned. The two bounds are one global aggregation whose two
    numbers come back to the driver; the counts are one keyed aggregation.
    """
    v = F.col("v")
    base = values.where(v.isNotNull())
    bounds = base.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return empty_frame(values.sparkSession, "bin int, lower double, upper double, count bigint")
    width = (hi - lo) / bins
    if hi == lo:
        b = F.lit(0)
    else:
        b = F.least(F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)).cast("int"), F.lit(bins - 1))
    return base.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count")).select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        "count",
    )
