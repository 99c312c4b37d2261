"""Prepares a corpus for language-model training: ``run(spark, data_dir)`` takes the documents through all
``STAGES``, storing what each one leaves before the next begins.

A stage takes (spark, docs, data_dir) and returns a DataFrame. All but the last return the columns of
documents (doc_id, text, lang, source, n_chars), whatever else the table holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm import byte_pairs, line_quality, mixing, ngram_join, secrets
from corvid.llm.common import free_name, number_rows, rows_without, settle
from corvid.llm.tokenizers import read_vocabulary
from corvid.session import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose lines are mostly good, by a classifier fitted to the labelled ones among them. Null and empty
    texts are judged as one empty line."""
    model = line_quality.learn_line_quality(docs, read_table(spark, data_dir, "labels"))
    score = free_name(docs, "score")
    return line_quality.score_documents(docs, model, score).where(F.col(score) >= 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its five-word n-grams. Every row
    is a document of its own, also where ids repeat or are missing; texts without words are all kept."""
    row = free_name(docs, "row")
    numbered = number_rows(spark, docs, row)

    def others_of_groups() -> DataFrame:
        groups = ngram_join.group_similar(spark, numbered.select(F.col(row).alias("doc_id"), "text"), ngram_join.Similarity(words=5, percent=80))
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row))
        firsts = (groups.select(F.col("doc_id").alias(row), "component_id").join(numbered.select(row, "doc_id"), row)
                  .groupBy("component_id").agg(first.alias("first")).select(f"first.{row}"))
        return groups.select(F.col("doc_id").alias(row)).join(firsts, row, "left_anti")

    return rows_without(numbered, settle(spark, "near-duplicates", others_of_groups), row).drop(row)


def replace_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret replaced by its kind. Null and empty texts stay as they are."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights. Texts without words count
    nothing, and are repeated or left out at their source's rate."""
    return mixing.mixed_documents(spark, docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, n_tokens and tokens (little-endian 32-bit ids) of every document; null and empty texts have none."""
    encoded = byte_pairs.encode_texts(spark, docs, read_vocabulary(), chunk_bytes=6 << 20)
    return encoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", replace_secrets),
    ("source mix", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's result. What a stage leaves is dropped once the next one's result is stored. Empty tables
    give an empty result."""
    def after(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, data_dir, "documents")
        *earlier, (name, stage) = stages
        return settle(spark, f"corpus-{name.replace(' ', '-')}", lambda: stage(spark, after(earlier), data_dir))

    return after(STAGES)
