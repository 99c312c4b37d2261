"""Repeatable seed selection and random sampling of points.

Seeds are chosen by a hash of ``'<seed>:<id>'`` (lower-case hex MD5) and then by id, so the choice
does not depend on partitioning or on the order rows arrive in, and any engine with MD5 can
reproduce it. The chosen rows are at most k; they are gathered into one array row to check their
number and to number them, which keeps the check lazy and exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def seed_hash(seed: int, id_col: str = "id") -> F.Column:
    """Lower-case hex MD5 of ``'<seed>:<id>'``: a repeatable, engine-independent sort key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def _number_and_check(chosen: DataFrame, order: list[str], ok, message: str) -> DataFrame:
    """One array row of the chosen points sorted by the ``order`` columns, failing unless ``ok``;
    then one row per point with its 0-based position as ``cluster``."""
    fields = order + [c for c in ("x", "h", "id", "y") if c not in order]
    gathered = chosen.agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("rows"))
    checked = gathered.where(F.when(ok(F.col("rows")), F.lit(True))
                             .otherwise(F.raise_error(F.lit(message))))
    return (checked.select(F.posexplode("rows").alias("cluster", "p"))
            .select(F.col("cluster").cast("int"), "p.id", "p.x", "p.y"))


def sample_stratified(points: DataFrame, strata: Sequence[int], k: int = 45,
                      seed: int = 42) -> DataFrame:
    """(cluster, id, x, y): the first k/len(strata) points of every stratum (x value) in hash order,
    numbered by x, then hash, then id. Fails unless k is a multiple of the number of strata and
    every stratum has enough points. The per-stratum limit is applied inside each partition before
    the shuffle, so a stratum holding most points costs no more than a small one."""
    strata = list(strata)
    if k <= 0 or k % len(strata):
        raise ValueError(f"k={k} must be a positive multiple of the {len(strata)} strata")
    per = k // len(strata)
    ranked = points.select("id", "x", "y", seed_hash(seed).alias("h")).withColumn(
        "rn", F.row_number().over(Window.partitionBy("x").orderBy("h", "id")))
    chosen = ranked.where(F.col("rn") <= per)
    wanted = F.array(*[F.lit(s).cast("bigint") for s in strata])
    ok = lambda rows: (F.size(rows) == k) & F.forall(
        wanted, lambda s: F.size(F.filter(rows, lambda r: r["x"] == s)) == per)
    return _number_and_check(chosen, ["x", "h", "id"], ok, f"every stratum needs at least {per} points")


def sample_uniform(points: DataFrame, k: int = 45, seed: int = 42) -> DataFrame:
    """(cluster, id, x, y): the first k points in hash order, regardless of stratum. Fails when
    there are fewer than k points."""
    if k <= 0:
        raise ValueError("k must be positive")
    chosen = (points.select("id", "x", "y", seed_hash(seed).alias("h"))
              .orderBy("h", "id").limit(k))
    return _number_and_check(chosen, ["h", "id"], lambda rows: F.size(rows) == k,
                             f"need at least {k} points")


def _poisson_cdf(mean: float) -> list[float]:
    """Cumulative Poisson probabilities P(K <= k) for k = 0, 1, ... past the mean until the next
    term no longer changes the sum in double precision."""
    p = math.exp(-mean)
    cdf, k = [p], 0
    while True:
        k += 1
        p *= mean / k
        if k > mean and cdf[-1] + p == cdf[-1]:
            return cdf
        cdf.append(cdf[-1] + p)


def sample_with_replacement(points: DataFrame, fraction: float = 0.1, seed: int = 0,
                            key: str = "id") -> DataFrame:
    """Each point repeated K times, K ~ Poisson(fraction), so the sample holds about ``fraction``
    of the points, some more than once. K comes from a uniform number hashed from (seed, key), not
    from a random stream, so the same seed draws the same rows whatever the partitioning or row
    order; it is a narrow step with no shuffle."""
    if fraction < 0:
        raise ValueError("fraction must not be negative")
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    thresholds = F.array(*[F.lit(c) for c in _poisson_cdf(fraction)])
    draws = F.size(F.filter(thresholds, lambda c: c <= u))
    cols = points.columns
    return (points.select("*", draws.alias("_k")).where(F.col("_k") > 0)
            .select(F.explode(F.array_repeat(F.struct(*cols), F.col("_k"))).alias("_p"))
            .select(*[F.col(f"_p.{c}").alias(c) for c in cols]))
