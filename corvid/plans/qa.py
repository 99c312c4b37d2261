"""Jobs over the Q&A dump (``post_lines``): typed postings, question/answer relations, score
statistics, points for clustering, seeds, integer k-means and the cluster report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from corvid.operators import clustering, postings as P, sampling
from corvid.operators.terms import LANGUAGES
from corvid.functions.rows import rows_where
from corvid.plans import stored
from corvid.session import read_table, run_folder
from corvid.sources.postings import (POSTING_COLUMNS, POSTINGS_CTE_SQL as _CTE,
                                     parse_posting_lines, posting_rows, postings)


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings(read_table(spark, data_dir, "post_lines"))


def _posting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return posting_rows(read_table(spark, data_dir, "post_lines"))


# --- ingest -------------------------------------------------------------------------------------

def land_posting_lines(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Parses the dump once into ``<out>/lines``, partitioned by ``accepted``: rejected lines keep their line
    id and text (``accepted=false``), accepted ones their typed fields, which are returned with repeated
    lines as repeated rows. A rerun reuses the table."""
    def landing() -> DataFrame:
        parsed = parse_posting_lines(read_table(spark, data_dir, "post_lines"))
        return parsed.select("line_id", F.when(~F.col("accepted"), F.col("line")).alias("line"),
                             *POSTING_COLUMNS, "accepted")
    landed = stored(spark, f"{out}/lines", landing, "accepted", data_dir)
    return landed.where(F.col("accepted").cast("boolean")).select(*POSTING_COLUMNS)


def land_postings(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The distinct typed postings, stored in ``<out>/postings`` from the lines that ``land_posting_lines``
    keeps."""
    landed = land_posting_lines(spark, data_dir, out)
    return stored(spark, f"{out}/postings", landed.distinct, made_from=data_dir)


def rejected_postings(spark: SparkSession, out: str) -> DataFrame:
    """(line_id, line) of the lines ``land_postings`` could not parse."""
    return spark.read.parquet(f"{out}/lines").where(~F.col("accepted").cast("boolean")).select("line_id", "line")


def ingest_postings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the dump into typed postings, stored in ``<out>/postings``; rejected lines are kept
    with their line id in ``<out>/lines/accepted=false``."""
    out = out_dir or run_folder(spark, "ingest_postings")
    return land_postings(spark, data_dir, out)


def post_lines_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, line) of the dump lines that do not parse as postings."""
    parsed = parse_posting_lines(read_table(spark, data_dir, "post_lines"))
    return rows_where(parsed, ~F.col("accepted"), ["line_id", "line"])


def preview_postings(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n raw lines in landing order (smallest line ids)."""
    return read_table(spark, data_dir, "post_lines").orderBy("line_id").limit(n).select("line_id", "line")


def drop_null_postings(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                       how: str = "any") -> DataFrame:
    """Typed postings without a null in the chosen columns (default: the tag)."""
    return _postings(spark, data_dir).na.drop(how=how, subset=columns or ["tag"])


def fill_null_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed postings with missing accepted-answer and parent ids set to -1."""
    return _postings(spark, data_dir).na.fill({"accepted_answer": -1, "parent_id": -1}) \
        .select(*POSTING_COLUMNS)


# --- relations between questions and answers ---------------------------------------------------

def join_questions_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(qid, tag, question_score, answer_id, answer_score) for every answer of a question."""
    return P.join_questions_answers(_postings(spark, data_dir))


def group_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(qid, tag, answers): every answered question with its answers ascending by id."""
    return P.group_postings(_postings(spark, data_dir))


def high_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, tag, high_score): best answer score of every answered question."""
    return P.high_score(_posting_rows(spark, data_dir))


def best_answer_per_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """(qid, answer_id, score): top answer per question, ties to the smallest id."""
    return P.best_answer_per_question(_posting_rows(spark, data_dir))


def answers_ranked_per_question(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every answer of a question with its rank by score (ties by id); the range-partitioned
    answers the ranking is computed from are stored under ``out_dir``."""
    out = out_dir or run_folder(spark, "answers_ranked")
    return P.rank_answers_per_question(_postings(spark, data_dir), out)


def answered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, tag, score) of questions with at least one answer."""
    return P.answered_questions(_posting_rows(spark, data_dir))


def unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, tag, score) of questions without an answer."""
    return P.unanswered_questions(_posting_rows(spark, data_dir))


def orphan_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, parent_id, score) of answers whose parent is empty or not a question."""
    return P.orphan_answers(_postings(spark, data_dir))


def questions_left_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, tag, n_answers, high_score) for every question, unanswered ones included."""
    return P.questions_with_answer_stats(_postings(spark, data_dir))


def answers_right_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(answer_id, parent_id, score, has_question, question_tag) for every answer."""
    return P.answers_with_question(_postings(spark, data_dir))


def accepted_answer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions naming an accepted answer, with whether that answer belongs to them."""
    return P.accepted_answer_check(_postings(spark, data_dir))


# --- statistics -------------------------------------------------------------------------------

def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tag, n): questions per tag as written."""
    return P.tag_counts(_postings(spark, data_dir))


def score_stats_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tag, n, sum_score, min_score, max_score, mean_score) of question scores."""
    return P.score_stats_by_tag(_postings(spark, data_dir))


def tag_mean_answer_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tag, n_answers, mean_answer_score) over answers that belong to a question."""
    return P.tag_mean_answer_score(_postings(spark, data_dir))


def answer_score_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n, mean, var_pop) of all answer scores."""
    return P.answer_score_totals(_postings(spark, data_dir)).select("n", "mean", "var_pop")


def score_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """(total): sum of all answer scores, 0 when there is none."""
    return P.answer_score_totals(_postings(spark, data_dir)).select("total")


def score_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """(max_score): largest answer score, 0 when there is none."""
    return P.answer_score_totals(_posting_rows(spark, data_dir)).select("max_score")


def score_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(total, n) of all answer scores in one pass."""
    return P.answer_score_totals(_postings(spark, data_dir)).select("total", "n")


def top_answers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """(rank, id, parent_id, score) of the k highest-scoring answers, ties by id."""
    return P.top_answers(_postings(spark, data_dir), k)


# --- points, seeds and clustering -------------------------------------------------------------

def question_vectors(spark: SparkSession, data_dir: str, spread: int = 50000) -> DataFrame:
    """(id, x, y): language index times spread and best answer score of answered questions."""
    return P.question_vectors(_posting_rows(spark, data_dir), spread)


def questions_per_language(spark: SparkSession, data_dir: str, spread: int = 50000) -> DataFrame:
    """(lang, n_points, median_score, max_score) per language with points. The exact median keeps
    one counter per distinct score, so it is combined map-side like the other aggregates."""
    pts = P.question_vectors(_posting_rows(spark, data_dir), spread)
    names = F.array(*[F.lit(n) for n in LANGUAGES])
    return (pts.groupBy("x").agg(F.count("*").alias("n_points"),
                                 F.median("y").cast("bigint").alias("median_score"),
                                 F.max("y").alias("max_score"))
            .select(F.element_at(names, (F.col("x") / spread).cast("int") + 1).alias("lang"),
                    "n_points", "median_score", "max_score"))


def _strata(spread: int) -> list[int]:
    return [i * spread for i in range(len(LANGUAGES))]


def sample_points_with_replacement(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                                   seed: int = 0) -> DataFrame:
    """A Poisson sample of the points, about ``fraction`` of them, repeatable per seed."""
    return sampling.sample_with_replacement(question_vectors(spark, data_dir), fraction, seed)


def sample_seeds_stratified(spark: SparkSession, data_dir: str, k: int = 45, seed: int = 42,
                            spread: int = 50000) -> DataFrame:
    """(cluster, id, x, y): k/15 seeds per language chosen by hash order."""
    return sampling.sample_stratified(question_vectors(spark, data_dir, spread), _strata(spread), k, seed)


def sample_seeds_uniform(spark: SparkSession, data_dir: str, k: int = 45, seed: int = 42,
                         spread: int = 50000) -> DataFrame:
    """(cluster, id, x, y): k seeds chosen by hash order regardless of language."""
    return sampling.sample_uniform(question_vectors(spark, data_dir, spread), k, seed)


def _seed_list(seeds: DataFrame) -> list[tuple[int, int]]:
    rows = sorted(seeds.select("cluster", "x", "y").collect(), key=lambda r: r["cluster"])
    return [(r["x"], r["y"]) for r in rows]


def _stored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points, stored so that choosing seeds and using them parse the dump once."""
    return stored(spark, f"{run_folder(spark, 'points')}/points", lambda: question_vectors(spark, data_dir))


def nearest_centroid(spark: SparkSession, data_dir: str, k: int = 45, seed: int = 42) -> DataFrame:
    """(id, cluster, dist2): every point's nearest stratified seed."""
    pts = _stored_points(spark, data_dir)
    seeds = _seed_list(sampling.sample_stratified(pts, _strata(50000), k, seed))
    return clustering.assign(pts, seeds).select("id", "cluster", "dist2")


def kmeans_step(spark: SparkSession, data_dir: str, k: int = 45, seed: int = 42) -> DataFrame:
    """(cluster, x, y) after one update from the stratified seeds."""
    pts = _stored_points(spark, data_dir)
    seeds = _seed_list(sampling.sample_stratified(pts, _strata(50000), k, seed))
    return clustering.update_frame(clustering.weighted_points(pts), seeds)


def _fit(spark: SparkSession, data_dir: str, out: str, spread: int, k: int, seed: int, eta: float,
         max_iter: int, stop_after: int | None):
    """Stages of the clustering job, each stored under ``out`` so a rerun with the same folder
    resumes: landed lines (rejected ones kept apart), points, weighted positions, seeds, then the
    updates."""
    typed = land_posting_lines(spark, data_dir, out)
    made_from = f"{data_dir} spread={spread} k={k} seed={seed}"
    points = stored(spark, f"{out}/points", lambda: P.question_vectors(typed, spread), made_from=made_from)
    weighted = stored(spark, f"{out}/weighted_points", lambda: clustering.weighted_points(points), made_from=made_from)

    def seeds_frame() -> DataFrame:
        pts = points
        if spread < 500:
            return sampling.sample_uniform(pts, k, seed)
        return sampling.sample_stratified(pts, _strata(spread), k, seed)

    seeds = _seed_list(stored(spark, f"{out}/seeds", seeds_frame, made_from=made_from))
    result = clustering.fit(weighted, seeds, f"{out}/state", eta, max_iter, stop_after)
    if result.finished:
        stored(spark, f"{out}/centroids", lambda: clustering.centroid_frame(spark, result.centroids),
               made_from=f"{made_from} eta={eta} max_iter={max_iter}")
    return weighted, result


def kmeans_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 45,
               seed: int = 42, eta: float = 20.0, max_iter: int = 120,
               stop_after: int | None = None) -> DataFrame:
    """(cluster, x, y): final centroids of integer k-means from the stratified seeds, written to
    ``<out>/centroids``. Rerunning with the same ``out_dir`` resumes after the last finished
    update."""
    out = out_dir or run_folder(spark, "kmeans_fit")
    _, result = _fit(spark, data_dir, out, 50000, k, seed, eta, max_iter, stop_after)
    return clustering.centroid_frame(spark, result.centroids)


def kmeans_fit_uniform(spark: SparkSession, data_dir: str, out_dir: str | None = None, spread: int = 100, k: int = 45,
                       seed: int = 42, eta: float = 20.0, max_iter: int = 120, stop_after: int | None = None) -> DataFrame:
    """Like ``kmeans_fit`` where languages lie close together (``spread`` below 500), from seeds chosen regardless of
    language."""
    if spread >= 500:
        raise ValueError("seeds are chosen by language from a spread of 500 on")
    _, result = _fit(spark, data_dir, out_dir or run_folder(spark, "kmeans_fit_uniform"), spread, k, seed, eta, max_iter, stop_after)
    return clustering.centroid_frame(spark, result.centroids)


def kmeans_trace(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 45,
                 seed: int = 42, eta: float = 20.0, max_iter: int = 120) -> DataFrame:
    """(iteration, cluster, old_x, old_y, new_x, new_y, shift) of every update of the fit."""
    out = out_dir or run_folder(spark, "kmeans_trace")
    _fit(spark, data_dir, out, 50000, k, seed, eta, max_iter, None)
    return clustering.trace_frame(spark, f"{out}/state")


def choose_cluster_count(spark: SparkSession, data_dir: str, out_dir: str | None = None, ks: Sequence[int] = (15, 30, 45, 60),
                         seed: int = 42, eta: float = 20.0, max_iter: int = 120) -> DataFrame:
    """(k, updates, converged, total_dist2) for several cluster counts: how many updates the fit from the stratified seeds
    took, whether the last one moved less than ``eta``, and the squared distances of all points to their nearest
    centroid. Each k has to be a multiple of the number of languages. A rerun with the same ``out_dir`` resumes."""
    ks = sorted(set(ks))
    if not ks or any(k <= 0 or k % len(LANGUAGES) for k in ks):
        raise ValueError(f"every k must be a positive multiple of {len(LANGUAGES)}")
    out = out_dir or run_folder(spark, "choose_cluster_count")
    typed = land_posting_lines(spark, data_dir, out)
    points = stored(spark, f"{out}/points", lambda: P.question_vectors(typed, 50000), made_from=data_dir)
    weighted = stored(spark, f"{out}/weighted_points", lambda: clustering.weighted_points(points), made_from=data_dir)
    seeds = [_seed_list(stored(spark, f"{out}/seeds-{k}", lambda: sampling.sample_stratified(points, _strata(50000), k, seed),
                               made_from=f"{data_dir} {seed=}")) for k in ks]
    fits = clustering.fit_together(weighted, seeds, f"{out}/state-{'-'.join(map(str, ks))}", eta, max_iter)
    totals = clustering.total_distances(weighted, [f.centroids for f in fits])
    return spark.createDataFrame([(k, f.iterations, f.converged, t) for k, f, t in zip(ks, fits, totals)],
                                 "k int, updates int, converged boolean, total_dist2 long")


def centroid_distance_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(cluster_a, cluster_b, dist2) between every ordered pair of final centroids."""
    return clustering.distance_matrix(kmeans_fit(spark, data_dir, out_dir))


def _report(spark: SparkSession, data_dir: str, out: str, spread: int, k: int, seed: int,
            eta: float, max_iter: int, compat: bool, stop_after: int | None) -> DataFrame:
    weighted, result = _fit(spark, data_dir, out, spread, k, seed, eta, max_iter, stop_after)
    if not result.finished:
        raise RuntimeError(f"stopped after update {result.iterations}; rerun with out_dir={out}")
    order = ["median_score", "cluster"]
    report = clustering.cluster_report(weighted, result.centroids, spread, LANGUAGES, compat)
    return stored(spark, f"{out}/report", lambda: report.orderBy(*order).coalesce(1),
                  made_from=f"{data_dir} {spread=} {k=} {seed=} {eta=} {max_iter=} {compat=}").orderBy(*order)


def cluster_questions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      spread: int = 50000, k: int = 45, seed: int = 42, eta: float = 20.0,
                      max_iter: int = 120, stop_after: int | None = None) -> DataFrame:
    """From the raw dump to the cluster report: (cluster, lang, lang_percent, size, median_score)
    where lang is the cluster's most common language and lang_percent its share. Malformed lines
    are kept in ``<out>/lines/accepted=false``, final centroids in ``<out>/centroids`` and the report, ordered
    by median score then cluster, in ``<out>/report``."""
    out = out_dir or run_folder(spark, "cluster_questions")
    return _report(spark, data_dir, out, spread, k, seed, eta, max_iter, False, stop_after)


def cluster_report_compat(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          spread: int = 50000, k: int = 45, seed: int = 42, eta: float = 20.0,
                          max_iter: int = 120) -> DataFrame:
    """The cluster report with the language of each cluster's top-scoring point and an integer
    (all-or-nothing) percentage."""
    out = out_dir or run_folder(spark, "cluster_report_compat")
    return _report(spark, data_dir, out, spread, k, seed, eta, max_iter, True, None)


# --- reference SQL (DuckDB dialect) over the raw post_lines table ------------------------------


# The 15 languages with their 0-based index, as SQL rows.
_LANGS_SQL = "_langs(lang, i) AS (VALUES " + ", ".join(
    f"('{name}', {i})" for i, name in enumerate(LANGUAGES)) + ")"

POST_LINES_REJECTED_SQL = "WITH " + _CTE + """
SELECT line_id, line FROM _post_typed
WHERE NOT coalesce(n_fields >= 5 AND posting_type IS NOT NULL AND id IS NOT NULL AND score IS NOT NULL
                   AND (f3 = '' OR accepted_answer IS NOT NULL) AND (f4 = '' OR parent_id IS NOT NULL), false)"""

PREVIEW_POSTINGS_SQL = "SELECT line_id, line FROM post_lines ORDER BY line_id LIMIT 20"

DROP_NULL_POSTINGS_SQL = "WITH " + _CTE + "SELECT * FROM postings WHERE tag IS NOT NULL"

FILL_NULL_POSTINGS_SQL = "WITH " + _CTE + """
SELECT posting_type, id, coalesce(accepted_answer, -1) AS accepted_answer,
       coalesce(parent_id, -1) AS parent_id, score, tag FROM postings"""

QUESTION_ANSWER_PAIRS_SQL = "WITH " + _CTE + """
SELECT q.id AS qid, q.tag, q.score AS question_score, a.id AS answer_id, a.score AS answer_score
FROM questions q JOIN answers a ON a.parent_id = q.id"""

HIGH_SCORE_SQL = "WITH " + _CTE + """
SELECT q.id, q.tag, max(a.score) AS high_score
FROM questions q JOIN answers a ON a.parent_id = q.id GROUP BY q.id, q.tag"""

BEST_ANSWER_SQL = "WITH " + _CTE + """
SELECT qid, answer_id, score FROM (
  SELECT q.id AS qid, a.id AS answer_id, a.score,
         row_number() OVER (PARTITION BY q.id ORDER BY a.score DESC, a.id) AS r
  FROM questions q JOIN answers a ON a.parent_id = q.id) WHERE r = 1"""

RANKED_ANSWERS_SQL = "WITH " + _CTE + """
SELECT q.id AS qid, a.id AS answer_id, a.score,
       CAST(row_number() OVER (PARTITION BY q.id ORDER BY a.score DESC, a.id) AS INTEGER) AS rank
FROM questions q JOIN answers a ON a.parent_id = q.id"""

ANSWERED_QUESTIONS_SQL = "WITH " + _CTE + """
SELECT id, tag, score FROM questions q
WHERE EXISTS (SELECT 1 FROM answers a WHERE a.parent_id = q.id)"""

UNANSWERED_QUESTIONS_SQL = "WITH " + _CTE + """
SELECT id, tag, score FROM questions q
WHERE NOT EXISTS (SELECT 1 FROM answers a WHERE a.parent_id = q.id)"""

ORPHAN_ANSWERS_SQL = "WITH " + _CTE + """
SELECT id, parent_id, score FROM answers a
WHERE NOT EXISTS (SELECT 1 FROM questions q WHERE q.id = a.parent_id)"""

QUESTIONS_WITH_ANSWER_STATS_SQL = "WITH " + _CTE + """
SELECT q.id, q.tag, count(a.id) AS n_answers, max(a.score) AS high_score
FROM questions q LEFT JOIN answers a ON a.parent_id = q.id GROUP BY q.id, q.tag"""

ANSWERS_WITH_QUESTION_SQL = "WITH " + _CTE + """
SELECT a.id AS answer_id, a.parent_id, a.score, q.id IS NOT NULL AS has_question, q.tag AS question_tag
FROM answers a LEFT JOIN questions q ON q.id = a.parent_id"""

ACCEPTED_ANSWER_CHECK_SQL = "WITH " + _CTE + """
SELECT q.id AS qid, q.accepted_answer,
       EXISTS (SELECT 1 FROM answers a WHERE a.parent_id = q.id AND a.id = q.accepted_answer) AS accepted_found,
       (SELECT count(*) FROM answers a WHERE a.parent_id = q.id) AS n_answers
FROM questions q WHERE q.accepted_answer IS NOT NULL"""

TAG_COUNTS_SQL = "WITH " + _CTE + "SELECT tag, count(*) AS n FROM questions GROUP BY tag"

SCORE_STATS_BY_TAG_SQL = "WITH " + _CTE + """
SELECT tag, count(*) AS n, CAST(sum(score) AS BIGINT) AS sum_score, min(score) AS min_score,
       max(score) AS max_score, avg(score) AS mean_score
FROM questions GROUP BY tag"""

TAG_MEAN_ANSWER_SCORE_SQL = "WITH " + _CTE + """
SELECT q.tag, count(*) AS n_answers, avg(a.score) AS mean_answer_score
FROM questions q JOIN answers a ON a.parent_id = q.id GROUP BY q.tag"""

ANSWER_SCORE_MOMENTS_SQL = "WITH " + _CTE + """
SELECT count(*) AS n, avg(score) AS mean, var_pop(score) AS var_pop FROM answers"""

ANSWER_SCORE_SUM_SQL = "WITH " + _CTE + """
SELECT CAST(coalesce(sum(score), 0) AS BIGINT) AS total FROM answers"""

ANSWER_SCORE_MAX_SQL = "WITH " + _CTE + """
SELECT coalesce(max(score), 0) AS max_score FROM answers"""

ANSWER_SCORE_SUM_COUNT_SQL = "WITH " + _CTE + """
SELECT CAST(coalesce(sum(score), 0) AS BIGINT) AS total, count(*) AS n FROM answers"""

TOP_ANSWERS_SQL = "WITH " + _CTE + """
SELECT CAST(row_number() OVER (ORDER BY score DESC, id) AS INTEGER) AS rank, id, parent_id, score
FROM answers ORDER BY score DESC, id LIMIT 10"""

_POINTS_CTE = _CTE + ", " + _LANGS_SQL + """,
points AS (
  SELECT q.id, CAST(l.i AS BIGINT) * 50000 AS x, max(a.score) AS y
  FROM questions q JOIN answers a ON a.parent_id = q.id JOIN _langs l ON l.lang = q.tag
  GROUP BY q.id, l.i
)
"""

QUESTION_VECTORS_SQL = "WITH " + _POINTS_CTE + "SELECT id, x, y FROM points"

QUESTIONS_PER_LANGUAGE_SQL = "WITH " + _POINTS_CTE + """
SELECT l.lang, count(*) AS n_points, CAST(trunc(median(p.y)) AS BIGINT) AS median_score,
       max(p.y) AS max_score
FROM points p JOIN _langs l ON CAST(l.i AS BIGINT) * 50000 = p.x GROUP BY l.lang"""

_STRATIFIED_SEEDS_CTE = _POINTS_CTE + """,
seeds AS (
  SELECT CAST(row_number() OVER (ORDER BY x, h, id) - 1 AS INTEGER) AS cluster, id, x, y FROM (
    SELECT id, x, y, h, row_number() OVER (PARTITION BY x ORDER BY h, id) AS r
    FROM (SELECT id, x, y, md5('42:' || CAST(id AS VARCHAR)) AS h FROM points))
  WHERE r <= 3
)
"""

STRATIFIED_SEEDS_SQL = "WITH " + _STRATIFIED_SEEDS_CTE + "SELECT * FROM seeds"

_UNIFORM_SEEDS = """
SELECT CAST(row_number() OVER (ORDER BY h, id) - 1 AS INTEGER) AS cluster, id, x, y
FROM (SELECT id, x, y, md5('42:' || CAST(id AS VARCHAR)) AS h FROM points)
ORDER BY h, id LIMIT 45"""

UNIFORM_SEEDS_SQL = "WITH " + _POINTS_CTE + _UNIFORM_SEEDS

NEAREST_SEED_SQL = "WITH " + _STRATIFIED_SEEDS_CTE + """
SELECT p.id, CAST(min([(p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y), s.cluster])[2] AS INTEGER) AS cluster,
       min((p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y)) AS dist2
FROM points p, seeds s GROUP BY p.id"""

KMEANS_STEP_SQL = "WITH " + _STRATIFIED_SEEDS_CTE + """,
assigned AS (
  SELECT p.id, p.x, p.y,
         min([(p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y), s.cluster])[2] AS cluster
  FROM points p, seeds s GROUP BY p.id, p.x, p.y
),
means AS (
  SELECT cluster, CAST(sum(x) AS BIGINT) // count(*) AS x, CAST(sum(y) AS BIGINT) // count(*) AS y
  FROM assigned GROUP BY cluster
)
SELECT s.cluster, coalesce(m.x, s.x) AS x, coalesce(m.y, s.y) AS y
FROM seeds s LEFT JOIN means m ON m.cluster = s.cluster"""

# Integer k-means as a recursive query: the state is one row per update holding the list of
# centroids ([x, y], list position = cluster + 1) and the update's total shift.
_UPDATES_CTE = """,
km(iteration, cents, shift) AS (
  SELECT 0, (SELECT list([x, y] ORDER BY cluster) FROM seeds), CAST(NULL AS BIGINT)
  UNION ALL
  SELECT km.iteration + 1, nxt.cents, nxt.shift
  FROM km, LATERAL (
    SELECT list([nx, ny] ORDER BY i) AS cents,
           CAST(sum((nx - km.cents[i][1]) * (nx - km.cents[i][1])
                    + (ny - km.cents[i][2]) * (ny - km.cents[i][2])) AS BIGINT) AS shift
    FROM (
      SELECT r.i, coalesce(m.mx, km.cents[r.i][1]) AS nx, coalesce(m.my, km.cents[r.i][2]) AS ny
      FROM range(1, len(km.cents) + 1) r(i) LEFT JOIN (
        SELECT c, CAST(sum(x) // count(*) AS BIGINT) AS mx, CAST(sum(y) // count(*) AS BIGINT) AS my
        FROM (SELECT list_min(list_transform(range(1, len(km.cents) + 1), lambda j:
                       [(p.x - km.cents[j][1]) * (p.x - km.cents[j][1])
                        + (p.y - km.cents[j][2]) * (p.y - km.cents[j][2]), j]))[2] AS c, p.x, p.y
              FROM points p)
        GROUP BY c) m ON m.c = r.i)
  ) nxt
  WHERE (km.shift IS NULL OR km.shift >= 20) AND km.iteration < 120
),
final AS (
  SELECT CAST(i - 1 AS INTEGER) AS cluster, cents[i][1] AS x, cents[i][2] AS y
  FROM (SELECT cents FROM km ORDER BY iteration DESC LIMIT 1), range(1, 46) r(i)
),
assigned AS (
  SELECT p.x, p.y, min([(p.x - f.x) * (p.x - f.x) + (p.y - f.y) * (p.y - f.y), f.cluster])[2] AS cluster
  FROM points p, final f GROUP BY p.id, p.x, p.y
),
per_lang AS (SELECT cluster, x, count(*) AS n_lang FROM assigned GROUP BY cluster, x),
overall AS (
  SELECT cluster, count(*) AS size, CAST(trunc(median(y)) AS BIGINT) AS median_score,
         max([y, x])[2] AS top_x
  FROM assigned GROUP BY cluster
)
"""

_KMEANS_CTE = _STRATIFIED_SEEDS_CTE + _UPDATES_CTE

KMEANS_FIT_SQL = "WITH RECURSIVE " + _KMEANS_CTE + "SELECT cluster, x, y FROM final"

KMEANS_FIT_UNIFORM_SQL = ("WITH RECURSIVE " + _POINTS_CTE.replace("* 50000", "* 100") + ", seeds AS (" + _UNIFORM_SEEDS + ")"
                          + _UPDATES_CTE + "SELECT cluster, x, y FROM final")

KMEANS_TRACE_SQL = "WITH RECURSIVE " + _KMEANS_CTE + """
SELECT CAST(b.iteration AS INTEGER) AS iteration, CAST(i - 1 AS INTEGER) AS cluster,
       a.cents[i][1] AS old_x, a.cents[i][2] AS old_y, b.cents[i][1] AS new_x, b.cents[i][2] AS new_y,
       (a.cents[i][1] - b.cents[i][1]) * (a.cents[i][1] - b.cents[i][1])
       + (a.cents[i][2] - b.cents[i][2]) * (a.cents[i][2] - b.cents[i][2]) AS shift
FROM km a JOIN km b ON b.iteration = a.iteration + 1, range(1, 46) r(i)"""

CENTROID_DISTANCES_SQL = "WITH RECURSIVE " + _KMEANS_CTE + """
SELECT a.cluster AS cluster_a, b.cluster AS cluster_b,
       (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS dist2
FROM final a, final b"""

CLUSTER_REPORT_SQL = "WITH RECURSIVE " + _KMEANS_CTE + """,
dominant AS (SELECT cluster, min([-n_lang, x])[2] AS x FROM per_lang GROUP BY cluster)
SELECT CAST(o.cluster AS INTEGER) AS cluster, l.lang, 100.0 * p.n_lang / o.size AS lang_percent,
       o.size, o.median_score
FROM overall o JOIN dominant d ON d.cluster = o.cluster
JOIN per_lang p ON p.cluster = o.cluster AND p.x = d.x
JOIN _langs l ON CAST(l.i AS BIGINT) * 50000 = d.x"""

CLUSTER_REPORT_AS_CODED_SQL = "WITH RECURSIVE " + _KMEANS_CTE + """
SELECT CAST(o.cluster AS INTEGER) AS cluster, l.lang,
       CAST(100 * (p.n_lang // o.size) AS DOUBLE) AS lang_percent, o.size, o.median_score
FROM overall o JOIN per_lang p ON p.cluster = o.cluster AND p.x = o.top_x
JOIN _langs l ON CAST(l.i AS BIGINT) * 50000 = o.top_x"""

GROUPED_POSTINGS_SQL = "WITH " + _CTE + """
SELECT q.id AS qid, q.tag, list(struct_pack(id := a.id, score := a.score) ORDER BY a.id, a.score) AS answers
FROM questions q JOIN answers a ON a.parent_id = q.id GROUP BY q.id, q.tag"""
