"""Questions, answers and how they relate.

Questions are postings of type 1 and answers of type 2; other types take no part. An answer belongs
to the question whose id equals its ``parent_id``; a null parent matches nothing.

One question may hold a large share of all answers. Operators whose result is per question
aggregate the answers by ``parent_id`` first: the aggregate is combined map-side, so the hot
question reaches the join as one row. Operators that must keep every answer row (pairs, the
answer-side outer join) rely on adaptive execution to split the hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from corvid.operators.terms import LANGUAGES, term_array


def questions(postings: DataFrame) -> DataFrame:
    """Postings of type 1."""
    return postings.where("posting_type = 1")


def answers(postings: DataFrame) -> DataFrame:
    """Postings of type 2."""
    return postings.where("posting_type = 2")


def _per_question(postings: DataFrame, **results: str) -> DataFrame:
    """One row per id of a question or an answer's parent: ``id``, ``asked`` (the question exists), ``answered``
    and ``results``, SQL aggregates over tag and score of the question and answer_id and answer_score of the
    answers. Both sides meet in one aggregate, combined before its shuffle. Repeated rows change no
    maximum, so ``postings`` may hold them."""
    sides = postings.where("posting_type IN (1, 2)").selectExpr(
        "IF(posting_type = 1, id, parent_id) AS id", "posting_type = 1 AS is_question",
        "IF(posting_type = 1, tag, NULL) AS tag", "IF(posting_type = 1, score, NULL) AS score",
        "IF(posting_type = 2, id, NULL) AS answer_id", "IF(posting_type = 2, score, NULL) AS answer_score")
    return sides.where("id IS NOT NULL").groupBy("id").agg(
        F.max("is_question").alias("asked"), F.max(~F.col("is_question")).alias("answered"),
        *[F.expr(sql).alias(name) for name, sql in results.items()])


def answer_stats_by_question(postings: DataFrame) -> DataFrame:
    """(qid, n_answers, high_score, sum_score) over answers with a parent id."""
    return (answers(postings).where(F.col("parent_id").isNotNull())
            .groupBy(F.col("parent_id").alias("qid"))
            .agg(F.count("*").alias("n_answers"), F.max("score").alias("high_score"),
                 F.sum("score").alias("sum_score")))


def join_questions_answers(postings: DataFrame) -> DataFrame:
    """(qid, tag, question_score, answer_id, answer_score): one row per answer that belongs to a
    question."""
    q = questions(postings).select(F.col("id").alias("qid"), "tag",
                                   F.col("score").alias("question_score"))
    a = answers(postings).select(F.col("parent_id").alias("qid"), F.col("id").alias("answer_id"),
                                 F.col("score").alias("answer_score"))
    return q.join(a, "qid").select("qid", "tag", "question_score", "answer_id", "answer_score")


def group_postings(postings: DataFrame) -> DataFrame:
    """(qid, tag, answers): every answered question with all its answers as (id, score) ascending
    by id. Answers are gathered before the join, which then sees one row per question. A very popular
    question makes one large row; the pair form of ``join_questions_answers`` is the one to store at scale."""
    gathered = (answers(postings).where("parent_id IS NOT NULL").groupBy(F.col("parent_id").alias("qid"))
                .agg(F.sort_array(F.collect_list(F.struct("id", "score"))).alias("answers")))
    return questions(postings).select(F.col("id").alias("qid"), "tag").join(gathered, "qid")


def high_score(postings: DataFrame) -> DataFrame:
    """(id, tag, high_score): best answer score of every answered question."""
    return (_per_question(postings, tag="max(tag)", high_score="max(answer_score)")
            .where("asked AND answered").select("id", "tag", "high_score"))


def best_answer_per_question(postings: DataFrame) -> DataFrame:
    """(qid, answer_id, score): the top-scoring answer of every answered question, ties to the
    smallest answer id. The winner is an ordinary max over (score, -id), combined map-side."""
    best = "max(IF(is_question, NULL, struct(answer_score AS score, -answer_id AS neg_id)))"
    return (_per_question(postings, best=best).where("asked AND answered")
            .select(F.col("id").alias("qid"), (-F.col("best.neg_id")).alias("answer_id"), "best.score"))


def rank_answers_per_question(postings: DataFrame, folder: str, ranges: int | None = None,
                              rows_per_range: int = 4_000_000) -> DataFrame:
    """(qid, answer_id, score, rank): rank 1 is the best answer of its question; ties by id.

    A rank is a position in the order (question, score descending, answer id), so it is computed
    the way a distributed sort works, without any window over a whole question:

    1. the answers that belong to a question are stored under ``folder``, then range-partitioned
       on that order, so a question with very many answers spans many ranges; every row is stored
       again with the index of its range (the stored copy keeps the range assignment fixed if any
       later stage is recomputed); the number of ranges grows with the answers so that no range
       holds more than ``rows_per_range`` of them;
    2. each row's position within its (range, question) comes from a window over that pair, which
       is never larger than one range;
    3. the answers of the same question in earlier ranges are added from per-(range, question)
       counts, a table with one row per range a question touches.
    """
    spark = postings.sparkSession
    q = questions(postings).select(F.col("id").alias("qid"))
    (answers(postings).select(F.col("parent_id").alias("qid"), F.col("id").alias("answer_id"), "score")
     .join(q, "qid", "left_semi").write.parquet(f"{folder}/answers"))
    # stored first: sampling the range bounds then reads this copy instead of parsing the input again
    a = spark.read.parquet(f"{folder}/answers")
    if ranges is None:
        # enough ranges that none holds more than rows_per_range answers (the count of a stored
        # Parquet table comes from its file footers)
        configured = spark.conf.get("spark.sql.shuffle.partitions", "200")
        ranges = max(int(configured) if configured.isdigit() else 200,
                     -(-a.count() // rows_per_range))
    (a.repartitionByRange(ranges, F.col("qid"), F.col("score").desc(), F.col("answer_id"))
     .select("qid", "answer_id", "score", F.spark_partition_id().alias("part"))
     .write.parquet(f"{folder}/answers_by_range"))
    laid = spark.read.parquet(f"{folder}/answers_by_range")
    pos = F.row_number().over(Window.partitionBy("part", "qid").orderBy(F.desc("score"), "answer_id"))
    placed = laid.select("qid", "answer_id", "score", "part", pos.alias("pos"))
    before = (laid.groupBy("part", "qid").agg(F.count("*").alias("n"))
              .select("part", "qid", F.coalesce(F.sum("n").over(
                  Window.partitionBy("qid").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)).alias("n_before")))
    return (placed.join(before, ["part", "qid"])
            .select("qid", "answer_id", "score", (F.col("n_before") + F.col("pos")).cast("int").alias("rank")))


def answered_questions(postings: DataFrame) -> DataFrame:
    """(id, tag, score) of questions with at least one answer."""
    return _per_question(postings, tag="max(tag)", score="max(score)").where("asked AND answered").select("id", "tag", "score")


def unanswered_questions(postings: DataFrame) -> DataFrame:
    """(id, tag, score) of questions no answer belongs to."""
    return _per_question(postings, tag="max(tag)", score="max(score)").where("asked AND NOT answered").select("id", "tag", "score")


def orphan_answers(postings: DataFrame) -> DataFrame:
    """(id, parent_id, score) of answers whose parent is null or names no question."""
    q = questions(postings).select(F.col("id").alias("parent_id"))
    return answers(postings).select("id", "parent_id", "score").join(q, "parent_id", "left_anti") \
        .select("id", "parent_id", "score")


def questions_with_answer_stats(postings: DataFrame) -> DataFrame:
    """(id, tag, n_answers, high_score) for every question; 0 and null when unanswered."""
    stats = answer_stats_by_question(postings).select(F.col("qid").alias("id"), "n_answers",
                                                      "high_score")
    return (questions(postings).select("id", "tag").join(stats, "id", "left")
            .select("id", "tag", F.coalesce("n_answers", F.lit(0)).alias("n_answers"), "high_score"))


def answers_with_question(postings: DataFrame) -> DataFrame:
    """(answer_id, parent_id, score, has_question, question_tag) for every answer."""
    q = questions(postings).select(F.col("id").alias("parent_id"), F.col("tag").alias("question_tag"),
                                   F.lit(True).alias("has_question"))
    return (answers(postings).select(F.col("id").alias("answer_id"), "parent_id", "score")
            .join(q, "parent_id", "left")
            .select("answer_id", "parent_id", "score",
                    F.coalesce("has_question", F.lit(False)).alias("has_question"), "question_tag"))


def accepted_answer_check(postings: DataFrame) -> DataFrame:
    """(qid, accepted_answer, accepted_found, n_answers) for every question that names an accepted
    answer: whether an answer with that id belongs to the question, and how many answers it has.
    The lookup joins on the (question, answer) pair, which is unique, so a question with very
    many answers is no hot key; the answer count comes from the per-question aggregate."""
    q = (questions(postings).where(F.col("accepted_answer").isNotNull())
         .select(F.col("id").alias("qid"), "accepted_answer"))
    pairs = (answers(postings).where(F.col("parent_id").isNotNull())
             .select(F.col("parent_id").alias("qid"), F.col("id").alias("accepted_answer"))
             .distinct().withColumn("accepted_found", F.lit(True)))
    counts = answer_stats_by_question(postings).select("qid", "n_answers")
    return (q.join(pairs, ["qid", "accepted_answer"], "left").join(counts, "qid", "left")
            .select("qid", "accepted_answer",
                    F.coalesce("accepted_found", F.lit(False)).alias("accepted_found"),
                    F.coalesce("n_answers", F.lit(0)).alias("n_answers")))


def tag_counts(postings: DataFrame) -> DataFrame:
    """(tag, n): questions per tag exactly as written; untagged questions form the null row."""
    return questions(postings).groupBy("tag").agg(F.count("*").alias("n"))


def score_stats_by_tag(postings: DataFrame) -> DataFrame:
    """(tag, n, sum_score, min_score, max_score, mean_score) of question scores per tag."""
    return questions(postings).groupBy("tag").agg(
        F.count("*").alias("n"), F.sum("score").alias("sum_score"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"),
        (F.sum("score") / F.count("*")).alias("mean_score"))


def tag_mean_answer_score(postings: DataFrame) -> DataFrame:
    """(tag, n_answers, mean_answer_score) over answers that belong to a question. Answers are
    summed per question first, so the join sees one row per question."""
    stats = answer_stats_by_question(postings)
    q = questions(postings).select(F.col("id").alias("qid"), "tag")
    return (q.join(stats, "qid").groupBy("tag")
            .agg(F.sum("n_answers").alias("n_answers"), F.sum("sum_score").alias("s"))
            .select("tag", "n_answers", (F.col("s") / F.col("n_answers")).alias("mean_answer_score")))


def answer_score_totals(postings: DataFrame) -> DataFrame:
    """One row: n, total (0 if none), max_score (0 if none), mean, var_pop of all answer scores."""
    s = F.col("score")
    return answers(postings).agg(
        F.count("*").alias("n"), F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.max(s), F.lit(0)).cast("bigint").alias("max_score"),
        F.avg(s).alias("mean"), F.var_pop(s).alias("var_pop"))


def top_answers(postings: DataFrame, k: int = 10) -> DataFrame:
    """(rank, id, parent_id, score): the k highest-scoring answers, ties by id."""
    order = [F.desc("score"), F.asc("id")]
    top = answers(postings).select("id", "parent_id", "score").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "id", "parent_id", "score")


def tag_index(tag: F.Column, languages: Sequence[str] = LANGUAGES) -> F.Column:
    """0-based position of ``tag`` in ``languages`` when it equals one exactly, else null."""
    return F.nullif(F.array_position(term_array(languages), tag), F.lit(0)) - 1


def question_vectors(postings: DataFrame, spread: int = 50000,
                     languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """(id, x, y): x = language index * spread, y = best answer score, for answered questions whose
    tag is one of the languages."""
    if spread <= 0:
        raise ValueError("spread must be positive")
    idx = tag_index(F.col("tag"), languages)
    return (high_score(postings).where(idx.isNotNull())
            .select("id", (idx.cast("bigint") * F.lit(spread)).alias("x"), F.col("high_score").alias("y")))
