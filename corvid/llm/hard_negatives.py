"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

An anchor's positives are the best-scoring rows of its own label. Each positive opens a window of scores for
negatives, and the windows of one anchor overlap. Their upper limits cut the scores into slots that don't:
slot i holds what lies below the i highest limits, but not below the next one. Every task keeps the k best
negatives of each slot. As slots are in order of score, a positive's negatives are those of its slot followed
by those of all lower slots, cut off after k and at the window's lower limit.

Scores are exact integers. Every anchor meets every row; anchors pass in blocks of a fixed size, and each
block is one job over all rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.llm.common import keep

ANCHORS = 4096          # of one block
ROWS = 256              # scored at a time
SCALE = 256             # components count in whole steps of 1 / SCALE
LARGEST = 1 << 26       # steps of a component, so that scores fit 64 bits


@dataclass(frozen=True)
class Mining:
    """How many positives an anchor has and how many negatives each of them; negatives score from ``lowest`` to
    ``highest`` percent of the positive's score."""
    positives: int = 5
    negatives: int = 10
    lowest: int = 30
    highest: int = 90


@dataclass
class Block:
    """Anchors in memory. ``limits``: 100 times the upper limits of each one's windows, highest first, and
    ``least``: 100 times the lowest of all lower limits; without them, all scores are one slot."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    limits: np.ndarray | None = None
    least: np.ndarray | None = None

    def slots(self, scores: np.ndarray) -> np.ndarray:
        """The slot of each score (rows by anchors), 0 where no window holds it."""
        if self.limits is None:
            return np.ones(scores.shape, np.int8)
        slot = (100 * scores[:, :, None] <= self.limits).sum(2, dtype=np.int8)
        slot[100 * scores < self.least] = 0
        return slot


def _products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors; floating point where it holds them."""
    if np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) * rows.shape[1] < 2**53:
        return (rows.astype(float) @ anchors.astype(float).T).astype(np.int64)
    return rows @ anchors.T


def _first(found: np.ndarray, k: int) -> np.ndarray:
    """Of rows (anchor, slot, score, id), the k best per anchor and slot, ties to the smaller id."""
    found = found[np.lexsort((found[:, 3], -found[:, 2], found[:, 1], found[:, 0]))]
    group = np.flatnonzero(np.append(True, (found[1:, :2] != found[:-1, :2]).any(1))) if len(found) else np.zeros(0, int)
    place = np.arange(len(found)) - np.repeat(group, np.diff(np.append(group, len(found))))
    return found[place < k]


def _best(block: Block, alike: bool, k: int):
    """The k best rows of every slot in one task, of the anchor's label (``alike``) or of others."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 4), np.int64)
        slots = 1 if block.limits is None else block.limits.shape[1]
        kth = np.full((len(block.ids), slots + 1), np.iinfo(np.int64).min)      # scores below this can't enter a slot
        for batch in batches:
            ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            vectors = batch["vector"].flatten().to_numpy().reshape(len(ids), -1)
            for i in range(0, len(ids), ROWS):
                part = slice(i, i + ROWS)
                scores = _products(vectors[part], block.vectors)
                slot = block.slots(scores)
                fits = ((labels[part, None] == block.labels) == alike) & (ids[part, None] != block.ids) & (slot > 0)
                row, anchor = np.nonzero(fits & (scores >= kth[np.arange(len(block.ids)), slot]))
                if not len(row):
                    continue
                new = np.stack([anchor, slot[row, anchor], scores[row, anchor], ids[part][row]], 1)
                held = _first(np.concatenate((held, new)), k)
                full = np.flatnonzero(np.bincount(held[:, 0] * (slots + 1) + held[:, 1], minlength=kth.size) == k)
                last = np.searchsorted(held[:, 0] * (slots + 1) + held[:, 1], full, "right") - 1
                kth.ravel()[full] = held[last, 2]
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.ids[held[:, 0]]), pa.array(held[:, 1], pa.int32()), pa.array(held[:, 3]), pa.array(held[:, 2])],
            ["anchor_id", "slot", "vec_id", "score"])
    return best


def _in_steps(vectors: DataFrame) -> DataFrame:
    steps = F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")))
    return (vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0")
            .where(f"forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < {LARGEST // SCALE})")
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), steps.alias("vector")))


def mine(spark: SparkSession, vectors: DataFrame, anchors: DataFrame, how: Mining = Mining()) -> DataFrame:
    """Hard negatives for each of ``anchors`` among ``vectors`` (both vec_id, label, embedding and any others):
    anchor_id, positive_id, rank from 1, negative_id, positive_score and negative_score. Best scores come first,
    ties to the smaller id.

    Rows take no part if their id, label or vector is null, if the vector is empty, holds anything but finite
    numbers or components of 2**18 and more, or if its length isn't the most frequent one. An anchor's own id
    is never its positive or negative. Rows that repeat fill a place each, anchors that repeat count once, with
    their smallest label and vector. An anchor without positives or negatives gives no row, nor does an empty table."""
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows = keep(spark, _in_steps(vectors), "vectors-in-steps")
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if not width:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == width["width"])
    asked = keep(spark, _in_steps(anchors).where(F.size("vector") == width["width"]).groupBy("vec_id")
                 .agg(F.min(F.struct("label", "vector")).alias("a")).select("vec_id", "a.*"), "anchors")
    blocks = -(-asked.count() // ANCHORS)
    best = lambda by, k: Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    top = lambda found, by, k: found.withColumn("place", F.row_number().over(best(by, k))).where(F.col("place") <= k)
    kind = "anchor_id long, slot int, vec_id long, score long"

    mined = spark.createDataFrame([], result)
    for number in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).orderBy("vec_id").toArrow()
        if not len(part):
            continue
        block = Block(part["vec_id"].to_numpy(), part["label"].to_numpy(),
                      part["vector"].combine_chunks().flatten().to_numpy().reshape(len(part), -1))
        positives = keep(spark, top(rows.mapInArrow(_best(block, True, how.positives), kind), ["anchor_id"], how.positives)
                         .select("anchor_id", "place", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        chosen = positives.toArrow()      # a few per anchor of the block
        at, place = np.searchsorted(block.ids, chosen["anchor_id"].to_numpy()), chosen["place"].to_numpy() - 1
        score = chosen["positive_score"].to_numpy()
        block.limits = np.full((len(part), how.positives), np.iinfo(np.int64).min)
        block.limits[at, place] = how.highest * score
        block.least = np.full(len(part), np.iinfo(np.int64).max)
        np.minimum.at(block.least, at, how.lowest * score)
        slots = (top(rows.mapInArrow(_best(block, False, how.negatives), kind), ["anchor_id", "slot"], how.negatives)
                 .groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("slot", "place", "vec_id", "score"))).alias("slots")))
        own = F.filter(F.slice(F.filter("slots", lambda n: n.slot >= F.col("positives.place")), 1, how.negatives),
                       lambda n: 100 * n.score >= how.lowest * F.col("positive_score"))
        mined = mined.union(keep(spark, positives.alias("positives").join(slots, "anchor_id")
                                 .select("anchor_id", "positive_id", "positive_score", F.posexplode(own).alias("rank", "n"))
                                 .select("anchor_id", "positive_id", (F.col("rank") + 1).alias("rank"), F.col("n.vec_id").alias("negative_id"),
                                         "positive_score", F.col("n.score").alias("negative_score")), "hard-negatives"))
    return mined
