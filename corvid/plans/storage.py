"""Jobs that store the typed postings in different layouts and formats and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.operators import postings as P
from corvid.plans.qa import land_postings
from corvid.session import read_table, run_folder
from corvid.sources import files
from corvid.sources.postings import POSTING_SCHEMA, postings


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings(read_table(spark, data_dir, "post_lines"))


def postings_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed postings written as CSV with a header and read back with the fixed schema."""
    out = out_dir or run_folder(spark, "postings_csv")
    return files.csv_roundtrip(_postings(spark, data_dir), POSTING_SCHEMA, f"{out}/csv")


def postings_hash_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         n_files: int = 16) -> DataFrame:
    """Typed postings stored in ``n_files`` files placed by a hash of the id, read back."""
    out = out_dir or run_folder(spark, "postings_hash")
    return files.hash_layout(_postings(spark, data_dir), "id", n_files, f"{out}/postings")


def postings_range_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          n_files: int = 16) -> DataFrame:
    """Typed postings stored in ``n_files`` files of contiguous id ranges, read back."""
    out = out_dir or run_folder(spark, "postings_range")
    return files.range_layout(_postings(spark, data_dir), "id", n_files, f"{out}/postings")


def join_bucketed_questions_answers(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                    n_buckets: int = 16) -> DataFrame:
    """Questions stored bucketed by id and answers bucketed by parent id, with the same bucket
    count, then joined from storage: matching buckets are read together, with no shuffle."""
    out = out_dir or run_folder(spark, "bucketed_qa")
    typed = land_postings(spark, data_dir, out)
    q_name = files.save_table(P.questions(typed).select("id", "tag", "score"), f"{out}/questions",
                              "questions", bucket_by="id", n_buckets=n_buckets)
    a_name = files.save_table(P.answers(typed).select("id", "parent_id", "score"), f"{out}/answers",
                              "answers", bucket_by="parent_id", n_buckets=n_buckets)
    q, a = spark.table(q_name), spark.table(a_name)
    return q.join(a, q["id"] == a["parent_id"]).select(
        q["id"].alias("qid"), q["tag"], q["score"].alias("question_score"),
        a["id"].alias("answer_id"), a["score"].alias("answer_score"))


def postings_jdbc_range(spark: SparkSession, data_dir: str, url: str, table: str = "postings",
                        lo: int = 100000000, hi: int = 199999999, slices: int = 8,
                        properties: dict | None = None) -> DataFrame:
    """Copy the postings to a database table at ``url`` and read back ``lo <= id <= hi`` in
    parallel id slices. Needs a database the caller provides."""
    return files.jdbc_range_copy(_postings(spark, data_dir), url, table, "id", lo, hi, slices, properties)
