"""Jobs over plain text lines (``book_lines``), some also against article bodies (``wiki_lines``):
tokens, word counts, searches, set operations and text file formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from corvid.functions.text import tokens_sql
from corvid.operators import text as T
from corvid.operators.phrases import neighbour_counts, phrases
from corvid.plans import stored
from corvid.session import read_table, run_folder
from corvid.sources import files
from corvid.sources.articles import ARTICLES_CTE_SQL, articles


def _books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines")


def _article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles(read_table(spark, data_dir, "wiki_lines"))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, pos, token) for every token of every book line."""
    return T.tokenize_lines(_books(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(word, n) over all book lines. The counts are stored once as Parquet under ``<out>/counts``
    and written from there as ``(word,n)`` text lines to ``<out>/text``; the write fails if that
    folder already exists."""
    out = out_dir or run_folder(spark, "word_count")
    T.word_count(_books(spark, data_dir)).write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    files.write_pairs_as_text(counts, f"{out}/text")
    return counts


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """(rank, word, n) of the k most frequent tokens."""
    return T.top_words(T.word_count(_books(spark, data_dir)), k)


def book_phrases(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 100) -> DataFrame:
    """(rank, first, second, n, score) of the k strongest phrases: neighbouring words that occur together more often than
    their single frequencies explain. The counts of all pairs are stored in ``<out>/pairs``."""
    counts = stored(spark, f"{out_dir or run_folder(spark, 'book_phrases')}/pairs", lambda: neighbour_counts(_books(spark, data_dir)),
                    made_from=data_dir)
    return phrases(counts, k)


def grep_lines(spark: SparkSession, data_dir: str, needle: str = "Java") -> DataFrame:
    """(line_id, line) of the lines containing ``needle`` as literal text."""
    return T.grep_lines(_books(spark, data_dir), needle).select("line_id", "line")


def split_lines_by_pattern(spark: SparkSession, data_dir: str, pattern: str = r"\s+") -> DataFrame:
    """(line_id, parts): each line split at a regular expression."""
    return T.split_lines(_books(spark, data_dir), pattern)


def key_lines_by_first_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, first_word, line) for every line."""
    return T.key_lines_by_first_word(_books(spark, data_dir))


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct line texts."""
    return T.distinct_values(_books(spark, data_dir), "line")


def shared_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tokens found both in the book lines and in the article texts."""
    return T.shared_vocabulary(_books(spark, data_dir), "line", _article_texts(spark, data_dir), "text")


def book_only_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, pos, token) of book token occurrences whose token no article uses."""
    occurrences = T.tokenize_lines(_books(spark, data_dir))
    return T.tokens_not_in(occurrences, _article_texts(spark, data_dir), "text") \
        .select("line_id", "pos", "token")


def union_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source, source_id, body): every book line and every article body, duplicates kept."""
    books = _books(spark, data_dir).select(F.lit("book").alias("source"),
                                           F.col("line_id").alias("source_id"), F.col("line").alias("body"))
    arts = _article_texts(spark, data_dir).select(F.lit("article").alias("source"),
                                                  F.col("article_id").alias("source_id"), F.col("text").alias("body"))
    return books.unionByName(arts)


def gzip_text_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Book lines written as gzip-compressed text files and read back."""
    out = out_dir or run_folder(spark, "gzip_text")
    return files.text_roundtrip(_books(spark, data_dir), "line", f"{out}/text", "gzip")


def word_counts_sequence_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts stored as a SequenceFile (text key, integer value) and read back."""
    out = out_dir or run_folder(spark, "word_counts_seq")
    return files.sequence_file_roundtrip(spark, T.word_count(_books(spark, data_dir)), f"{out}/seq")


def word_counts_hadoop_format(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              output_format: str = files.SEQUENCE_OUTPUT_FORMAT,
                              input_format: str = files.SEQUENCE_INPUT_FORMAT) -> DataFrame:
    """Word counts stored through a pluggable Hadoop output format and read back through its input format."""
    out = out_dir or run_folder(spark, "word_counts_fmt")
    return files.hadoop_format_roundtrip(spark, T.word_count(_books(spark, data_dir)), f"{out}/kv",
                                         output_format, input_format)


# --- reference SQL (DuckDB dialect) over the raw book_lines and wiki_lines tables --------------

_BOOK_TOKENS_CTE = f"""
_book_tokens AS (
  SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
  FROM (SELECT line_id, {tokens_sql('line')} AS t FROM book_lines)
)
"""
_ARTICLE_VOCABULARY_CTE = ARTICLES_CTE_SQL + f""",
_article_tokens AS (SELECT DISTINCT unnest({tokens_sql('text')}) AS token FROM articles)
"""

BOOK_TOKENS_SQL = "WITH " + _BOOK_TOKENS_CTE + "SELECT line_id, pos, token FROM _book_tokens"

BOOK_WORD_COUNT_SQL = "WITH " + _BOOK_TOKENS_CTE + \
    "SELECT token AS word, count(*) AS n FROM _book_tokens GROUP BY token"

BOOK_TOP_WORDS_SQL = "WITH " + _BOOK_TOKENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT token AS word, count(*) AS n FROM _book_tokens GROUP BY token)
ORDER BY n DESC, word LIMIT 20"""

BOOK_PHRASES_SQL = """
WITH _lines AS (SELECT list_filter(string_split(line, ' '), lambda w: w != '') AS w FROM book_lines),
_pairs AS (SELECT unnest(w[:-2]) AS first, unnest(w[2:]) AS second FROM _lines WHERE len(w) > 1),
_n AS (SELECT first, second, CAST(count(*) AS DOUBLE) AS n FROM _pairs GROUP BY first, second),
_all AS (SELECT *, sum(n) OVER (PARTITION BY first) AS a, sum(n) OVER (PARTITION BY second) AS b, sum(n) OVER () AS p FROM _n),
_cells AS (
  SELECT first, second, n, unnest([n, a - n, b - n, p - a - b + n]) AS o,
         unnest([a * b / p, a * (p - b) / p, (p - a) * b / p, (p - a) * (p - b) / p]) AS e
  FROM _all WHERE n * p > a * b
),
_scored AS (
  SELECT first, second, CAST(n AS BIGINT) AS n, round(2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END), 3) AS score
  FROM _cells GROUP BY first, second, n
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, first, second) AS INTEGER) AS rank, first, second, n, score
FROM _scored QUALIFY rank <= 100"""

GREP_JAVA_SQL = "SELECT line_id, line FROM book_lines WHERE strpos(line, 'Java') > 0"

FIRST_WORD_SQL = "SELECT line_id, split_part(line, ' ', 1) AS first_word, line FROM book_lines"

DISTINCT_BOOK_LINES_SQL = "SELECT DISTINCT line FROM book_lines"

SHARED_VOCABULARY_SQL = "WITH " + _BOOK_TOKENS_CTE + ", " + _ARTICLE_VOCABULARY_CTE + """
SELECT DISTINCT token FROM _book_tokens
INTERSECT SELECT token FROM _article_tokens"""

BOOK_ONLY_TOKENS_SQL = "WITH " + _BOOK_TOKENS_CTE + ", " + _ARTICLE_VOCABULARY_CTE + """
SELECT b.line_id, b.pos, b.token FROM _book_tokens b
WHERE NOT EXISTS (SELECT 1 FROM _article_tokens a WHERE a.token = b.token)"""

UNION_TEXT_SQL = "WITH " + ARTICLES_CTE_SQL + """
SELECT 'book' AS source, line_id AS source_id, line AS body FROM book_lines
UNION ALL SELECT 'article', article_id, text FROM articles"""

BOOK_LINES_SQL = "SELECT line FROM book_lines"

# JVM's \s: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_SPLIT_SQL = r"""
SELECT line_id, CASE WHEN line = '' THEN [''] ELSE list_slice(parts, 1, CASE
         WHEN list_position(list_reverse(list_transform(parts, lambda x: x <> '')), true) IS NULL THEN 0
         ELSE len(parts) - list_position(list_reverse(list_transform(parts, lambda x: x <> '')), true) + 1 END)
       END AS parts
FROM (SELECT line_id, line, regexp_split_to_array(line, '[ \t\n\x0B\f\r]+') AS parts FROM book_lines)
"""
