"""Approximate nearest neighbours by cosine, from balanced posting lists.

Centroids are fitted to a sample so that their lists come out about equally long. Every vector is filed
under its nearest centroid, and also under others that are nearly as near, so that neighbours across a
boundary are found from either side. A query finds its nearest centroids on a graph of centroids held in
memory and reads the lists whose distance is within a ratio of the nearest one's. Where the nearest lists are
too short to fill the result, the ratio counts from the list that fills it, if need be the last of all.
Scores are exact cosines of the original vectors.

Equal vectors are filed once, with the few smallest of their ids that any result can hold, and equal
queries are answered once. Long lists are dealt over several tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.llm.common import attach_per_key, keep
from corvid.session import read_table

SAMPLE = 50_000         # vectors that the centroids are fitted to, at most
LIST_LENGTH = 200       # vectors per list aimed at
MOST_LISTS = 16_384
FIT_ROUNDS = 12
EVENNESS = 0.05         # cosine taken off a centroid's score for each mean list length it holds
LINKS = 16              # of each centroid in the graph
BEAM = 32               # centroids a search on the graph keeps, and the most lists read unless more are needed
FILE_RATIO = 1.15       # file a vector where its distance is within this ratio of the nearest centroid's
MOST_COPIES = 4
SEARCH_RATIO = 1.5      # read the lists within this ratio
PART_LENGTH = 20_000    # vectors of one list in one task


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.sqrt((vectors.astype(np.float64)**2).sum(1, keepdims=True))).astype(np.float32)


class Centroids:
    """Unit vectors and for each the others it is linked to: its nearest, and the next in a ring, which keeps
    every centroid within reach."""

    def __init__(self, at: np.ndarray):
        self.at = at
        near = [np.argsort(-(at[i:i + 1024] @ at.T), 1, "stable")[:, :LINKS] for i in range(0, len(at), 1024)]
        self.links = np.concatenate((np.concatenate(near), ((np.arange(len(at)) + 1) % len(at))[:, None]), 1)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids of each unit vector and their distances, nearest first. All searches advance
        together: each keeps its best centroids and looks at their links until none of them changes."""
        width = min(BEAM, len(self.at))
        best = np.tile(np.linspace(0, len(self.at) - 1, width).astype(int), (len(queries), 1))
        while True:
            seen = np.sort(np.concatenate((best, self.links[best].reshape(len(best), -1)), 1), 1)
            score = np.einsum("qcd,qd->qc", self.at[seen], queries)
            score[:, 1:][seen[:, 1:] == seen[:, :-1]] = -np.inf
            top = np.argsort(-score, 1, "stable")[:, :width]
            found = np.take_along_axis(seen, top, 1)
            if (np.sort(found, 1) == np.sort(best, 1)).all():
                break
            best = found
        return found, np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(score, top, 1)))

    def ranked(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like ``search``, but all centroids."""
        score = queries @ self.at.T
        found = np.argsort(-score, 1, "stable")
        return found, np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(score, found, 1)))


def fit_centroids(vectors: np.ndarray, lists: int) -> Centroids:
    """Spherical k-means in which crowded centroids take new vectors less readily."""
    lists = max(1, min(lists, len(vectors)))
    at = vectors[np.linspace(0, len(vectors) - 1, lists).astype(int)].copy()
    held = np.zeros(lists)
    for _ in range(FIT_ROUNDS):
        owner = np.concatenate([(vectors[i:i + 4096] @ at.T - EVENNESS * held).argmax(1) for i in range(0, len(vectors), 4096)])
        held = 0.5 * held + 0.5 * np.bincount(owner, minlength=lists) * lists / len(vectors)
        sums = np.zeros((lists, vectors.shape[1]))
        np.add.at(sums, owner, vectors)
        length = np.sqrt((sums**2).sum(1))
        at = np.where(length[:, None] > 1e-9, sums / np.maximum(length, 1e-9)[:, None], at).astype(np.float32)
    return Centroids(at)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _filed(centroids: Centroids):
    """Vectors under their nearest centroid, marked as ``first``, and under those nearly as near."""
    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1024):
                rows = batch[i:i + 1024]
                found, away = centroids.search(unit(_matrix(rows["vector"])))
                near = away <= np.maximum(FILE_RATIO * away[:, :1], 1e-3)
                near[:, MOST_COPIES:] = False
                row, column = np.nonzero(near)
                yield pa.RecordBatch.from_arrays([pa.array(found[row, column], pa.int32()), pa.array(column == 0), rows["ids"].take(pa.array(row)),
                                                  rows["vector"].take(pa.array(row))], ["list", "first", "ids", "vector"])
    return filed


def _asked(centroids: Centroids, held: np.ndarray, enough: int):
    """Queries under every list they have to read. ``held`` has the ids filed first under each centroid; the
    lists read hold ``enough`` of them, or all there are."""
    def chosen(found: np.ndarray, away: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        last = np.minimum((held[found].cumsum(1) < enough).sum(1), found.shape[1] - 1)[:, None]    # the list that fills the result
        place = np.arange(found.shape[1])
        near = away <= np.maximum(SEARCH_RATIO * np.take_along_axis(away, last, 1), 1e-3)
        row, column = np.nonzero((place <= last) | near & (place < BEAM))
        return row, found[row, column]

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1024):
                rows = batch[i:i + 1024]
                queries = unit(_matrix(rows["vector"]))
                found, away = centroids.search(queries)
                short = held[found].sum(1) < enough
                for these, lists in ((~short, (found[~short], away[~short])), (short, centroids.ranked(queries[short]))):
                    row, of = chosen(*lists)
                    row = pa.array(np.flatnonzero(these)[row])
                    yield pa.RecordBatch.from_arrays([pa.array(of, pa.int32()), rows["query"].take(row), rows["vector"].take(row)],
                                                     ["of_list", "query", "vector"])
    return asked


def _scored(k: int):
    def scored(asked: pa.Table, filed: pa.Table) -> pa.Table:
        """The k best of one part of a list for each of its queries."""
        queries, vectors = (_matrix(t["vector"].combine_chunks()).astype(np.float64) for t in (asked, filed))
        lengths = np.sqrt((vectors**2).sum(1))
        own = np.sqrt((queries**2).sum(1))
        names, out = asked["query"].to_pylist(), []
        for i, q in enumerate(queries):
            rough = vectors @ q / lengths
            kth = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
            close = np.flatnonzero(rough >= kth - 1e-9 * own[i])
            exact = (vectors[close] * q).sum(1) / (lengths[close] * own[i])
            out += zip([names[i]] * len(close), close, exact)
        rows = pa.array([r for _, r, _ in out], pa.int64())
        return pa.table({"query": pa.array([q for q, _, _ in out], pa.int64()), "ids": filed["ids"].take(rows),
                         "score": pa.array([s for _, _, s in out], pa.float64())})
    return scored


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k nearest of ``vectors`` (vec_id, embedding) for every row of ``queries`` (the same), without the
    row itself: query_id, rank from 1, vec_id and score, ties going to the smaller id.

    Rows take no part if their id or vector is null, if the vector is zero or holds anything but finite
    numbers, or if its length isn't the most frequent one. An empty table gives an empty result."""
    sound = ("vec_id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x)"
             " AND abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)")
    unsigned_zeros = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + 0.0)
    plain = lambda df: df.where(sound).select(F.col("vec_id").cast("long"), unsigned_zeros.alias("vector"))
    width = plain(vectors).groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    result = "query_id long, rank int, vec_id long, score double"
    if not width:
        return spark.createDataFrame([], result)
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    groups = lambda df, most: (df.withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= most)
                               .groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")))
    rows = plain(vectors).where(F.size("vector") == width["width"])
    index = keep(spark, groups(rows, k + 1), "distinct-vectors")
    wanted = plain(queries).where(F.size("vector") == width["width"])
    distinct = keep(spark, wanted.groupBy("vector").agg(F.count("*").alias("copies"))
                    .withColumn("query", F.monotonically_increasing_id()), "query-vectors")

    count = index.count()
    sample = index.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    centroids = fit_centroids(unit(_matrix(sample)), min(MOST_LISTS, -(-count // LIST_LENGTH)))
    filed = keep(spark, index.mapInArrow(_filed(centroids), "list int, first boolean, ids array<long>, vector array<double>"), "posting-lists")
    parts = keep(spark, filed.groupBy("list").agg(F.ceil(F.count("*") / PART_LENGTH).cast("int").alias("parts"),      # a row per centroid
                                                  F.sum(F.when(F.col("first"), F.size("ids")).otherwise(0)).alias("held")), "list-lengths")
    lengths = parts.select("list", "held").toArrow()
    held = np.zeros(len(centroids.at), np.int64)
    held[lengths["list"].to_numpy()] = lengths["held"].to_numpy()
    asked = (distinct.select("query", "vector")
             .mapInArrow(_asked(centroids, held, k + 1), "of_list int, query long, vector array<double>"))      # one may be the query itself

    asked = (asked.join(F.broadcast(parts), F.col("of_list") == F.col("list"))
             .select("of_list", "query", "vector", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("of_part")))
    filed = (filed.join(F.broadcast(parts), "list")
             .select("list", "ids", "vector", F.pmod(F.xxhash64("ids"), "parts").cast("int").alias("part")))
    found = (asked.groupBy("of_list", "of_part").cogroup(filed.groupBy("list", "part"))
             .applyInArrow(_scored(k + 1), "query long, ids array<long>, score double"))

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = (found.select("query", "score", F.explode("ids").alias("vec_id")).distinct()
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
             .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found")))
    answers = keep(spark, distinct.join(found, "query").select("vector", "copies", "found"), "answers")
    return (attach_per_key(wanted, answers, "vector", "copies", "vec_id", "answer").where("answer IS NOT NULL")
            .select(F.col("vec_id").alias("query_id"), F.col("answer.found").alias("found"))
            .select("query_id", F.posexplode(F.slice(F.filter("found", lambda x: x.vec_id != F.col("query_id")), 1, k)).alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(spark, vectors, vectors.where("vec_id % 50 = 0"))
