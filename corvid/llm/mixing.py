"""Mixing sources to target weights by repeating or thinning their documents.

Every source gets a share of the corpus's words by its weight. No document is repeated more than
``most`` times, so a source too small for its share stops at that multiple of its size and the excess
goes to the others by weight. A document is then taken floor(rate) times, and once more with the
probability left over, decided by a hash of its id and a seed, so that a rerun takes the same copies.
As a few long documents can move a small source far from its target, every source uses the one of
``SEEDS`` seeds whose draw lands nearest to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.llm.common import WORD, attach_per_key, keep
from corvid.session import read_table

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
SEEDS = 32


def words_in(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """One row per source of ``sized`` (source, size): source, source_size, documents and target.

    Sources in code point order, null last, take ``weights`` in turn. With sources ordered by how soon
    they reach their limit, every prefix of stopped sources gives the others a common number of words
    per unit of weight; the largest of these is where no target is above its limit any more. The
    windows run over one row per source, never over documents."""
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(ordered) - 1) % len(weights) + 1)
    by_limit = Window.orderBy("limit_rate", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
            .withColumn("weight", weight)
            .withColumn("limit", most * F.col("source_size"))
            .withColumn("limit_rate", F.col("limit") / F.col("weight"))
            .withColumn("rate", (F.sum("source_size").over(everything)
                                 - F.coalesce(F.sum("limit").over(before), F.lit(0)))
                        / F.sum("weight").over(onwards))
            .withColumn("rate", F.max("rate").over(everything))
            .select("source", "source_size", "documents",
                    F.least(F.col("limit").cast("double"), F.col("rate") * F.col("weight")).alias("target")))


def copies_of(rate: Column, seed: Column) -> Column:
    """floor(rate), plus one with the probability that remains, by a hash of doc_id and the seed."""
    draw = F.xxhash64("doc_id", seed.cast("int")).bitwiseAND(F.lit(2**53 - 1)) / F.lit(float(2**53))
    return F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` (doc_id, source, mix_size) with their row of ``sources`` in mix_source and the rate in
    mix_rate."""
    found = attach_per_key(rows.withColumn("_spread", F.xxhash64("doc_id", "mix_size")),
                           sources, "source", "documents", "_spread", "mix_source").drop("_spread")
    size = F.col("mix_source.source_size")
    return found.withColumn("mix_rate", F.when(size > 0, F.col("mix_source.target") / size).otherwise(0.0))


def plan_mix(spark: SparkSession, sized: DataFrame, weights: Sequence[float] = WEIGHTS,
             most: int = MOST_REPEATS) -> DataFrame:
    """The stored rows of ``source_targets`` for ``sized`` (doc_id, source, mix_size), with each source's seed."""
    targets = keep(spark, source_targets(sized.withColumnRenamed("mix_size", "size"), weights, most), "source-targets")
    taken = [F.sum(F.col("mix_size") * copies_of(F.col("mix_rate"), F.lit(s))) for s in range(SEEDS)]
    missed = F.array(*[F.abs(t - F.first("mix_source.target")) for t in taken])
    seeds = (_with_source(sized, targets).groupBy("source").agg(missed.alias("missed"))
             .select(F.col("source").alias("of"), (F.array_position("missed", F.array_min("missed")) - 1).alias("seed")))
    planned = targets.join(seeds, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    return keep(spark, planned, "source-seeds")


def mix_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` (doc_id, source, mix_size and any others) with mix_source, its row of ``plan_mix``, and
    mix_copies. Rows with the same id are taken or left together; documents without a source form one
    source; where there are no words, targets are 0 and nothing is copied."""
    return (_with_source(rows, sources)
            .withColumn("mix_copies", copies_of(F.col("mix_rate"), F.col("mix_source.seed"))))


def mixed_documents(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                    most: int = MOST_REPEATS) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) with each row as often as the mix takes it and its
    columns as they were. Null texts have no words."""
    rows = docs.select("doc_id", "source", words_in("text").alias("mix_size"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("mix_row"))
    sized = keep(spark, rows.select("doc_id", "source", "mix_size"), "text-sizes")
    mixed = mix_sources(rows, plan_mix(spark, sized, weights, most)).where("mix_copies > 0")
    return mixed.select("mix_row", F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int")))).select("mix_row.*")


def mix_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all documents takes: doc_id, size, source_size,
    target (the source's) and taken."""
    docs = read_table(spark, data_dir, "documents")
    sized = keep(spark, docs.select("doc_id", "source", words_in("text").alias("mix_size")), "text-sizes")
    return mix_sources(sized, plan_mix(spark, sized)).select(
        "doc_id", F.col("mix_size").alias("size"), "mix_source.source_size", "mix_source.target",
        (F.col("mix_size") * F.col("mix_copies")).cast("long").alias("taken"))
