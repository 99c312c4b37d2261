"""Jobs over the article dump (``wiki_lines``): parsing articles and ranking programming languages
by how many articles mention them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from corvid.functions.text import tokens_sql
from corvid.operators import terms as TM
from corvid.operators.keywords import keywords, words_per_text
from corvid.operators.search import best_matches, search_hits, words_of
from corvid.plans import stored
from corvid.session import read_table, run_folder
from corvid.sources.articles import (ARTICLES_CTE_SQL, ARTICLES_SQL, articles,
                                     ingest_articles as parse_articles, parse_article_lines)


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles(read_table(spark, data_dir, "wiki_lines"))


def ingest_articles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(article_id, title, text), stored in ``<out>/lines/accepted=true``; lines without the title marker
    go to ``<out>/lines/accepted=false`` with their line id."""
    out = out_dir or run_folder(spark, "ingest_articles")
    lines = parse_article_lines(read_table(spark, data_dir, "wiki_lines"))
    kept = lambda name: F.when(F.col("accepted"), F.col(name)).alias(name)
    (lines.select("line_id", F.when(~F.col("accepted"), F.col("line")).alias("line"), kept("title"), kept("text"), "accepted")
     .write.partitionBy("accepted").parquet(f"{out}/lines"))
    return (spark.read.parquet(f"{out}/lines").where(F.col("accepted").cast("boolean"))
            .select(F.col("line_id").alias("article_id"), "title", "text"))


def wiki_lines_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, line) of the dump lines that are not articles (no title marker, too short)."""
    return parse_articles(read_table(spark, data_dir, "wiki_lines")).rejected


def rank_languages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(lang, n_articles, rank) for all 15 languages, zeros included; ties keep list order.
    The dump is parsed once into ``<out>/lines``: the languages that each article mentions and, under
    ``accepted=false``, the lines without the title marker. The ranking is stored in ``<out>/ranking``."""
    out = out_dir or run_folder(spark, "rank_languages")
    lines = parse_article_lines(read_table(spark, data_dir, "wiki_lines"))
    (lines.select("line_id", F.when(~F.col("accepted"), F.col("line")).alias("line"), "accepted",
                  F.when(F.col("accepted"), TM.mentioned_terms(F.col("text"), TM.LANGUAGES)).alias("terms"))
     .write.partitionBy("accepted").parquet(f"{out}/lines"))
    mentions = spark.read.parquet(f"{out}/lines").select(F.explode("terms").alias("term"))
    ranking = TM.rank_counts(spark, TM.count_pairs(mentions)).select(F.col("term").alias("lang"), "n_articles", "rank")
    ranking.coalesce(1).write.parquet(f"{out}/ranking")
    return spark.read.parquet(f"{out}/ranking").orderBy("rank")


def filter_mentions(spark: SparkSession, data_dir: str, term: str = "Java") -> DataFrame:
    """(article_id, title) of the articles whose text has ``term`` as a token."""
    return TM.filter_mentions(_articles(spark, data_dir), term).select("article_id", "title")


def term_article_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(lang, article_id) for every language and article mentioning it."""
    return TM.term_article_pairs(_articles(spark, data_dir)).select(F.col("term").alias("lang"), "article_id")


def language_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """(lang, article_ids): ascending ids of the articles mentioning each mentioned language."""
    pairs = TM.term_article_pairs(_articles(spark, data_dir))
    return TM.term_index(pairs).select(F.col("term").alias("lang"), F.col("ids").alias("article_ids"))


def rank_languages_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentioned languages ranked by the size of their index entry, ties by name. The entries are
    counted as pairs, so no language's articles meet in one row."""
    counts = TM.count_pairs(TM.term_article_pairs(_articles(spark, data_dir)))
    return TM.rank_mentioned_terms(counts).select(F.col("term").alias("lang"), "n_articles", "rank")


def rank_languages_fused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking of mentioned languages counted in one pass, without building the index."""
    counts = TM.term_counts(_articles(spark, data_dir))
    return TM.rank_mentioned_terms(counts).select(F.col("term").alias("lang"), "n_articles", "rank")


def language_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """(lang_a, lang_b, n_articles): articles mentioning both of two languages."""
    return TM.term_cooccurrence(_articles(spark, data_dir)).select(
        F.col("term_a").alias("lang_a"), F.col("term_b").alias("lang_b"), "n_articles")


def language_occurrences(spark: SparkSession, data_dir: str, term: str = "Scala") -> DataFrame:
    """(term, n_articles): articles mentioning one term; 0 when none does."""
    return TM.term_occurrences(_articles(spark, data_dir), term)


def article_keywords(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """(article_id, rank, word, tf, df, score): the k words that characterize each article best. How often each word
    occurs in each article is stored in ``<out>/words``."""
    words = stored(spark, f"{out_dir or run_folder(spark, 'article_keywords')}/words", lambda: words_per_text(_articles(spark, data_dir)),
                   made_from=data_dir)
    return keywords(words, k)


def search_articles(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    searches: Sequence[str] = ("Java Scala", "Python MATLAB", "Haskell Clojure"), k: int = 10) -> DataFrame:
    """(search, rank, article_id, title, score): the k most relevant articles of each search, which have at least one of its
    words in their text. All searches share one pass over the texts; what it finds is stored in ``<out>/hits``."""
    words = words_of(searches)
    hits = stored(spark, f"{out_dir or run_folder(spark, 'search_articles')}/hits",
                  lambda: search_hits(_articles(spark, data_dir).select("article_id", "title", "text"), words), made_from=f"{data_dir} words={words}")
    return best_matches(hits, searches, k)


# --- reference SQL (DuckDB dialect) over the raw wiki_lines table ------------------------------

_MENTIONS_CTE = ARTICLES_CTE_SQL + ", _langs(lang, i) AS (VALUES " + ", ".join(
    f"('{name}', {i})" for i, name in enumerate(TM.LANGUAGES)) + f"""),
_mentions AS (
  SELECT l.lang, l.i, a.article_id, a.title
  FROM articles a JOIN _langs l ON list_contains({tokens_sql('a.text')}, l.lang)
)
"""

INGEST_ARTICLES_SQL = ARTICLES_SQL

WIKI_LINES_REJECTED_SQL = "WITH " + ARTICLES_CTE_SQL + """
SELECT line_id, line FROM _art_lines WHERE NOT (m >= 14 AND n >= m + 30)"""

RANK_LANGUAGES_SQL = "WITH " + _MENTIONS_CTE + """
SELECT lang, n_articles, CAST(row_number() OVER (ORDER BY n_articles DESC, i) AS INTEGER) AS rank
FROM (SELECT l.lang, l.i, count(m.article_id) AS n_articles
      FROM _langs l LEFT JOIN _mentions m ON m.lang = l.lang GROUP BY l.lang, l.i)"""

MENTIONS_JAVA_SQL = "WITH " + _MENTIONS_CTE + \
    "SELECT article_id, title FROM _mentions WHERE lang = 'Java'"

LANGUAGE_ARTICLE_PAIRS_SQL = "WITH " + _MENTIONS_CTE + "SELECT lang, article_id FROM _mentions"

RANK_MENTIONED_LANGUAGES_SQL = "WITH " + _MENTIONS_CTE + """
SELECT lang, n_articles, CAST(row_number() OVER (ORDER BY n_articles DESC, lang) AS INTEGER) AS rank
FROM (SELECT lang, count(*) AS n_articles FROM _mentions GROUP BY lang)"""

LANGUAGE_COOCCURRENCE_SQL = "WITH " + _MENTIONS_CTE + """
SELECT a.lang AS lang_a, b.lang AS lang_b, count(*) AS n_articles
FROM _mentions a JOIN _mentions b ON a.article_id = b.article_id AND a.i < b.i
GROUP BY a.lang, b.lang"""

SCALA_OCCURRENCES_SQL = "WITH " + _MENTIONS_CTE + """
SELECT 'Scala' AS term, count(*) AS n_articles FROM _mentions WHERE lang = 'Scala'"""

LANGUAGE_INDEX_SQL = "WITH " + _MENTIONS_CTE + """
SELECT lang, list(article_id ORDER BY article_id) AS article_ids FROM _mentions GROUP BY lang"""

ARTICLE_KEYWORDS_SQL = "WITH " + ARTICLES_CTE_SQL + """,
_words AS (SELECT article_id, unnest(string_split(text, ' ')) AS word FROM articles),
_tf AS (SELECT article_id, word, count(*) AS tf FROM _words WHERE word != '' GROUP BY article_id, word),
_df AS (SELECT word, count(*) AS df FROM _tf GROUP BY word),
_scored AS (SELECT article_id, word, tf, df, round(tf * ln((SELECT count(*) FROM articles) / df), 6) AS score FROM _tf JOIN _df USING (word))
SELECT article_id, CAST(row_number() OVER (PARTITION BY article_id ORDER BY score DESC, word) AS INTEGER) AS rank, word, tf, df, score
FROM _scored QUALIFY rank <= 10"""

SEARCH_ARTICLES_SQL = "WITH " + ARTICLES_CTE_SQL + """,
_asked(search) AS (VALUES ('Java Scala'), ('Python MATLAB'), ('Haskell Clojure')),
_terms AS (SELECT search, unnest(string_split(search, ' ')) AS word FROM _asked),
_texts AS (SELECT row_number() OVER () AS r, article_id, title, list_filter(string_split(text, ' '), lambda w: w != '') AS w FROM articles),
_all AS (SELECT count(*) AS n, avg(len(w)) AS mean FROM _texts),
_tf AS (
  SELECT search, word, r, article_id, title, len(w) AS len, len(list_filter(w, lambda x: x = word)) AS tf
  FROM _texts JOIN _terms ON list_contains(w, word)
),
_df AS (SELECT search, word, count(*) AS df FROM _tf GROUP BY search, word),
_scored AS (
  SELECT search, r, article_id, title, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * len / mean)), 6) AS score
  FROM _tf JOIN _df USING (search, word), _all GROUP BY search, r, article_id, title
)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, article_id, title) AS INTEGER) AS rank, article_id, title, score
FROM _scored QUALIFY rank <= 10"""
