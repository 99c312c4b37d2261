"""Whole-job invariants and plan shapes on the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from corvid.operators import terms as TM, text as T
from corvid.plans import languages, messages, qa, time_use, words


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_cluster_sizes_add_up_to_the_points(spark, small, scratch):
    n_points = qa.question_vectors(spark, small).count()
    report = qa.cluster_questions(spark, small, out_dir=f"{scratch}/a").collect()
    assert sum(r["size"] for r in report) == n_points and len(report) <= 45
    assert [r["median_score"] for r in report] == sorted(r["median_score"] for r in report)


def test_small_spread_uses_uniform_seeds(spark, small, scratch):
    n_points = qa.question_vectors(spark, small, spread=100).count()
    report = qa.cluster_questions(spark, small, out_dir=f"{scratch}/b", spread=100).collect()
    assert sum(r["size"] for r in report) == n_points
    seeds = spark.read.parquet(f"{scratch}/b/seeds").orderBy("cluster").collect()
    want = qa.sample_seeds_uniform(spark, small, spread=100).orderBy("cluster").collect()
    assert [tuple(r) for r in seeds] == [tuple(r) for r in want]


def test_results_do_not_depend_on_partitioning(spark, small):
    books = spark.read.parquet(os.path.join(small, "book_lines.parquet"))
    a = sorted(T.word_count(books).collect())
    b = sorted(T.word_count(books.repartition(7, "file_name")).collect())
    c = sorted(T.word_count(books.coalesce(1)).collect())
    assert a == b == c


def test_rankings_agree_without_zero_rows(spark, small):
    full = {r["lang"]: r["n_articles"] for r in languages.rank_languages(spark, small).collect() if r["n_articles"] > 0}
    index = {r["lang"]: r["n_articles"] for r in languages.rank_languages_from_index(spark, small).collect()}
    fused = {r["lang"]: r["n_articles"] for r in languages.rank_languages_fused(spark, small).collect()}
    assert full == index == fused


def test_report_routes_agree(spark, small, scratch):
    a = time_use.time_use_report(spark, small, out_dir=f"{scratch}/r").collect()
    b = time_use.time_use_report_sql(spark, small).collect()
    c = time_use.catalog_time_use_table(spark, small, out_dir=f"{scratch}/c").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b] == [tuple(r) for r in c]


LAZY_JOBS = [qa.join_questions_answers, qa.high_score, qa.best_answer_per_question, qa.orphan_answers,
             qa.questions_left_answers, qa.answers_right_questions, qa.tag_mean_answer_score,
             qa.question_vectors, qa.sample_seeds_stratified, qa.nearest_centroid,
             words.word_count, words.book_only_tokens, words.shared_vocabulary,
             languages.term_article_pairs, languages.language_cooccurrence,
             time_use.time_use_summary, time_use.activity_minutes_long, messages.names_by_location]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_plans_stay_in_the_jvm_and_pair_nothing(spark, small, job):
    df = job(spark, small) if job is not words.word_count else T.word_count(
        spark.read.parquet(os.path.join(small, "book_lines.parquet")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_language_ranking_scans_the_articles_once(spark, small):
    from corvid.sources.articles import articles
    arts = articles(spark.read.parquet(os.path.join(small, "wiki_lines.parquet")))
    plan = TM.rank_terms(arts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_scans_read_only_needed_columns(spark, small):
    summary = time_use.time_use_summary(spark, small)
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert "file_name" not in plan.split("ReadSchema:")[1].split("\n")[0]
    count = qa.tag_counts(spark, small)
    assert count.select(F.sum("n")).collect()[0][0] == qa.questions_left_answers(spark, small).count()


def test_cluster_job_resumes_after_a_stop(spark, small, scratch):
    whole = [tuple(r) for r in qa.cluster_questions(spark, small, out_dir=f"{scratch}/whole").collect()]
    with pytest.raises(RuntimeError, match="stopped after update 2"):
        qa.cluster_questions(spark, small, out_dir=f"{scratch}/part", stop_after=2)
    resumed = [tuple(r) for r in qa.cluster_questions(spark, small, out_dir=f"{scratch}/part").collect()]
    assert resumed == whole
    updates = spark.read.parquet(f"{scratch}/part/state/trace").select("iteration").distinct().count()
    assert updates == spark.read.parquet(f"{scratch}/whole/state/trace").select("iteration").distinct().count()
