"""Integer k-means over (x, y) points and the cluster report.

Points are first collapsed to distinct (x, y) with a weight: with x a language index times a
spread and y a score, there are far fewer distinct positions than points, and weighted integer
means give exactly the centroids the unweighted points would. Each update is then one small
distributed aggregation; only the k centroids pass through the driver.

An update assigns every point to its nearest centroid (ties to the lowest cluster) and moves each
centroid to the integer mean of its points, truncated toward zero; a centroid without points stays.
The shift of an update is the summed squared distance between old and new centroids. Fitting stops
after an update whose shift is below ``eta``, or after ``max_iter`` updates.

Every finished update is written to a state folder, so a stopped fit resumes from the last finished
update and reaches the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from corvid.functions.geometry import centroid_array_sql, nearest_centroid, squared_distance

def weighted_points(points: DataFrame) -> DataFrame:
    """(x, y, w): distinct positions with their number of points."""
    return points.groupBy("x", "y").agg(F.count("*").alias("w"))


def assign(points: DataFrame, centroids: Sequence[tuple[int, int]]) -> DataFrame:
    """Adds ``cluster`` (INT) and ``dist2`` (BIGINT) of the nearest centroid. Narrow: no shuffle."""
    near = nearest_centroid("x", "y", centroids)
    return points.withColumn("_near", near).select(
        "*", F.col("_near.cluster").cast("int").alias("cluster"),
        F.col("_near.dist2").alias("dist2")).drop("_near")


def cluster_means(weighted: DataFrame, centroids: Sequence[tuple[int, int]]) -> DataFrame:
    """(cluster, x, y): integer mean of the points nearest to each centroid, truncated toward zero;
    clusters without points have no row."""
    return (assign(weighted, centroids).groupBy("cluster")
            .agg(F.sum(F.col("x") * F.col("w")).alias("sx"), F.sum(F.col("y") * F.col("w")).alias("sy"),
                 F.sum("w").alias("sw"))
            .select("cluster", F.expr("sx div sw").alias("x"), F.expr("sy div sw").alias("y")))


def _old_centroids(spark: SparkSession, centroids: Sequence[tuple[int, int]]) -> DataFrame:
    """(cluster, ox, oy) from a literal array: a k-row table with no data shipped from Python."""
    return spark.range(1).select(F.expr(f"posexplode({centroid_array_sql(centroids)})").alias("cluster", "o")) \
        .select(F.col("cluster").cast("int").alias("cluster"), F.col("o.x").alias("ox"), F.col("o.y").alias("oy"))


def update_trace(weighted: DataFrame, centroids: Sequence[tuple[int, int]]) -> DataFrame:
    """(cluster, old_x, old_y, new_x, new_y, shift) of one update for all k clusters, lazily; a
    cluster without points keeps its centroid."""
    old = _old_centroids(weighted.sparkSession, centroids)
    moved = old.join(cluster_means(weighted, centroids), "cluster", "left").select(
        "cluster", F.col("ox").alias("old_x"), F.col("oy").alias("old_y"),
        F.coalesce("x", "ox").alias("new_x"), F.coalesce("y", "oy").alias("new_y"))
    return moved.withColumn("shift", squared_distance(F.col("old_x"), F.col("old_y"),
                                                      F.col("new_x"), F.col("new_y")))


def update_frame(weighted: DataFrame, centroids: Sequence[tuple[int, int]]) -> DataFrame:
    """(cluster, x, y) after one update, for all k clusters."""
    return update_trace(weighted, centroids).select("cluster", F.col("new_x").alias("x"),
                                                    F.col("new_y").alias("y"))


def update(weighted: DataFrame, centroids: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """New centroids after one update. Only the means of non-empty clusters (at most k rows) come
    back to the driver; empty clusters keep their centroid."""
    new = list(centroids)
    for r in cluster_means(weighted, centroids).collect():
        new[r["cluster"]] = (r["x"], r["y"])
    return new


class Fit(NamedTuple):
    centroids: list[tuple[int, int]]
    iterations: int
    converged: bool      # stopped because the shift fell below eta
    finished: bool       # reached a stopping rule (False only when stopped on request)


def _finished_trace(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Rows of the finished updates: one finished attempt per update (unfinished attempt folders
    hold no data files and are skipped by the reader)."""
    try:
        df = spark.read.parquet(f"{state_dir}/trace")
    except AnalysisException:
        return None
    if "iteration" not in df.columns:
        return None
    first = df.groupBy("iteration").agg(F.min("attempt").alias("attempt"))
    return df.join(first, ["iteration", "attempt"], "left_semi").drop("attempt")


def read_trace(spark: SparkSession, state_dir: str) -> list:
    """Finished updates recorded in ``state_dir`` (at most k rows per update), ordered by
    (iteration, cluster), up to the first missing update."""
    df = _finished_trace(spark, state_dir)
    if df is None:
        return []
    by_update: dict[int, list] = {}
    for r in df.orderBy("iteration", "cluster").collect():
        by_update.setdefault(r["iteration"], []).append(r)
    kept, update_no = [], 1
    while update_no in by_update:
        kept.extend(by_update[update_no])
        update_no += 1
    return kept


def fit(weighted: DataFrame, seeds: Sequence[tuple[int, int]], state_dir: str, eta: float = 20.0,
        max_iter: int = 120, stop_after: int | None = None) -> Fit:
    """Run updates from ``seeds`` (or from the last update recorded in ``state_dir``) until a
    stopping rule holds. ``stop_after`` ends this call after that many updates in total without
    finishing, which is how an interrupted run looks to the next call."""
    spark = weighted.sparkSession
    k = len(seeds)
    weighted = weighted.persist()  # small, reused by every update; rebuilt from its source if lost
    try:
        return _run_updates(spark, weighted, seeds, state_dir, k, eta, max_iter, stop_after)
    finally:
        weighted.unpersist()


def _trace_frame_of(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """The k trace rows of one update as a DataFrame, from one SQL VALUES list."""
    values = ", ".join(f"({c}, {ox}L, {oy}L, {nx}L, {ny}L, {sh}L)" for c, ox, oy, nx, ny, sh in rows)
    return spark.sql(f"SELECT CAST(cluster AS INT) AS cluster, old_x, old_y, new_x, new_y, shift "
                     f"FROM VALUES {values} AS t(cluster, old_x, old_y, new_x, new_y, shift)")


def _write_update(spark: SparkSession, state_dir: str, iteration: int, rows: list[tuple]) -> None:
    """Writes one update's rows under ``trace/iteration=<n>/attempt=<a>``. An attempt folder left
    unfinished by a stopped run is kept as it is; the next free attempt number is used instead."""
    frame = _trace_frame_of(spark, rows).coalesce(1)
    for attempt in count():
        try:
            frame.write.parquet(f"{state_dir}/trace/iteration={iteration}/attempt={attempt}")
            return
        except AnalysisException as e:
            if "PATH_ALREADY_EXISTS" not in str(e):
                raise


def _run_updates(spark: SparkSession, weighted: DataFrame, seeds: Sequence[tuple[int, int]],
                 state_dir: str, k: int, eta: float, max_iter: int, stop_after: int | None) -> Fit:
    """The update loop. Each update is one small aggregation collected to the driver (k rows); its
    trace rows are written by a single background writer, in order, while the next update runs.
    An update counts as finished once its trace folder is committed, so a stop at any point
    resumes from the last committed update and recomputes the rest identically."""
    done = read_trace(spark, state_dir)
    centroids, iteration, last_shift = list(seeds), 0, None
    if done:
        iteration = done[-1]["iteration"]
        last = [r for r in done if r["iteration"] == iteration]
        if len(last) != k:
            raise ValueError(f"update {iteration} in {state_dir} has {len(last)} of {k} clusters")
        centroids = [(r["new_x"], r["new_y"]) for r in sorted(last, key=lambda r: r["cluster"])]
        last_shift = sum(r["shift"] for r in last)
    pending = []
    with ThreadPoolExecutor(max_workers=1) as writer:
        try:
            while True:
                if last_shift is not None and (last_shift < eta or iteration >= max_iter):
                    return Fit(centroids, iteration, last_shift < eta, True)
                if stop_after is not None and iteration >= stop_after:
                    return Fit(centroids, iteration, False, False)
                new = update(weighted, centroids)
                iteration += 1
                rows = [(c, o[0], o[1], m[0], m[1], (o[0] - m[0]) ** 2 + (o[1] - m[1]) ** 2)
                        for c, (o, m) in enumerate(zip(centroids, new))]
                pending.append(writer.submit(_write_update, spark, state_dir, iteration, rows))
                centroids, last_shift = new, sum(r[-1] for r in rows)
        finally:
            for f in pending:
                f.result()


def fit_together(weighted: DataFrame, seeds: Sequence[Sequence[tuple[int, int]]], state_dir: str, eta: float = 20.0,
                 max_iter: int = 120) -> list[Fit]:
    """Like ``fit`` for several sets of seeds, all advancing in the same aggregate: every position counts for its nearest
    centroid of each unfinished fit. Clusters are numbered through all sets, so that one trace holds them all."""
    spark, weighted = weighted.sparkSession, weighted.persist()
    starts = [sum(map(len, seeds[:i])) for i in range(len(seeds))]
    centroids, updates, shifts = [list(s) for s in seeds], [0] * len(seeds), [eta] * len(seeds)

    def take_in(iteration: int, rows: Sequence[tuple]) -> None:
        """Rows (cluster, old x and y, new x and y, shift) of one update."""
        moved = {r[0]: r for r in rows}
        for i, start in enumerate(starts):
            own = [moved[start + c] for c in range(len(seeds[i])) if start + c in moved]
            if own:
                centroids[i], updates[i], shifts[i] = [(r[3], r[4]) for r in own], iteration, sum(r[5] for r in own)

    try:
        done: dict[int, list[tuple]] = {}
        for r in read_trace(spark, state_dir):
            done.setdefault(r["iteration"], []).append((r["cluster"], r["old_x"], r["old_y"], r["new_x"], r["new_y"], r["shift"]))
        for iteration, rows in done.items():
            take_in(iteration, rows)
        while going := [i for i in range(len(seeds)) if (not updates[i] or shifts[i] >= eta) and updates[i] < max_iter]:
            near = F.array(*[nearest_centroid("x", "y", centroids[i])["cluster"] + starts[i] for i in going])
            means = (weighted.select("x", "y", "w", F.explode(near).alias("cluster")).groupBy("cluster")
                     .agg(F.sum(F.col("x") * F.col("w")).alias("sx"), F.sum(F.col("y") * F.col("w")).alias("sy"), F.sum("w").alias("sw"))
                     .selectExpr("cluster", "sx div sw AS x", "sy div sw AS y").collect())      # a row per centroid
            new = {r["cluster"]: (r["x"], r["y"]) for r in means}
            rows = []
            for i in going:
                for c, (x, y) in enumerate(centroids[i], starts[i]):
                    to = new.get(c, (x, y))
                    rows.append((c, x, y, *to, (x - to[0])**2 + (y - to[1])**2))
            iteration = updates[going[0]] + 1
            _write_update(spark, state_dir, iteration, rows)
            take_in(iteration, rows)
        return [Fit(c, n, s < eta, True) for c, n, s in zip(centroids, updates, shifts)]
    finally:
        weighted.unpersist()


def total_distances(weighted: DataFrame, fits: Sequence[Sequence[tuple[int, int]]]) -> list[int]:
    """For each set of centroids, the squared distances of all points to their nearest one, added up."""
    sums = [F.coalesce(F.sum(nearest_centroid("x", "y", c)["dist2"] * F.col("w")), F.lit(0)).alias(str(i)) for i, c in enumerate(fits)]
    return list(weighted.agg(*sums).first())


def trace_frame(spark: SparkSession, state_dir: str) -> DataFrame:
    """(iteration, cluster, old_x, old_y, new_x, new_y, shift) for every recorded update."""
    return _finished_trace(spark, state_dir).select(
        F.col("iteration").cast("int"), "cluster", "old_x", "old_y", "new_x", "new_y", "shift")


def centroid_frame(spark: SparkSession, centroids: Sequence[tuple[int, int]]) -> DataFrame:
    """(cluster, x, y) of k centroids."""
    return _old_centroids(spark, centroids).select("cluster", F.col("ox").alias("x"), F.col("oy").alias("y"))


def cluster_report(weighted: DataFrame, centroids: Sequence[tuple[int, int]], spread: int,
                   languages: Sequence[str], compat: bool = False) -> DataFrame:
    """(cluster, lang, lang_percent, size, median_score) for every cluster with points.

    Default: lang is the most common language of the cluster (lowest index on ties) and
    lang_percent its true share. ``compat``: lang is that of the highest-scoring point (highest x
    on ties) and the share is computed in integers, so it is 100 or 0.
    median_score is the middle score; for an even size the two middle scores are averaged and
    truncated toward zero. All of it is computed on the weighted positions."""
    assigned = assign(weighted, centroids)
    per_lang = assigned.groupBy("cluster", "x").agg(F.sum("w").alias("n_lang"))
    overall = assigned.groupBy("cluster").agg(
        F.sum("w").alias("size"),
        F.percentile(F.col("y"), F.lit(0.5), F.col("w")).cast("bigint").alias("median_score"),
        F.max(F.struct("y", "x")).alias("top"))
    if compat:
        pick = overall.select("cluster", F.col("top.x").alias("x"))
    else:
        pick = (per_lang.groupBy("cluster").agg(F.max(F.struct("n_lang", (-F.col("x")).alias("nx"))).alias("d"))
                .select("cluster", (-F.col("d.nx")).alias("x")))
    chosen = pick.join(per_lang, ["cluster", "x"]).join(overall, "cluster")
    names = F.array(*[F.lit(n) for n in languages])
    lang = F.element_at(names, (F.col("x") / F.lit(spread)).cast("int") + 1)
    if compat:
        percent = (F.lit(100) * F.expr("n_lang div size")).cast("double")
    else:
        percent = F.lit(100.0) * F.col("n_lang") / F.col("size")
    return chosen.select("cluster", lang.alias("lang"), percent.alias("lang_percent"),
                         F.col("size").cast("bigint"), "median_score")


def distance_matrix(centroids: DataFrame) -> DataFrame:
    """(cluster_a, cluster_b, dist2) for every ordered pair of the k centroids. The k centroids are
    gathered into one array row (k is a parameter, not data-sized) and paired by exploding it."""
    allc = centroids.agg(F.collect_list(F.struct("cluster", "x", "y")).alias("c"))
    a = allc.select(F.explode("c").alias("a"), "c")
    pairs = a.select("a", F.explode("c").alias("b"))
    return pairs.select(F.col("a.cluster").alias("cluster_a"), F.col("b.cluster").alias("cluster_b"),
                        squared_distance(F.col("a.x"), F.col("a.y"), F.col("b.x"), F.col("b.y")).alias("dist2"))
