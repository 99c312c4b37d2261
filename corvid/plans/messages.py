"""Jobs over short-message JSON lines (``tweet_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from corvid.functions.text import tokens_sql
from corvid.operators import text as T
from corvid.operators.returns import return_curve
from corvid.operators.terms import LANGUAGES
from corvid.session import read_table, run_folder
from corvid.sources import files
from corvid.sources.tweets import (ISO_UTC, TWEET_COLUMNS, first_copy_per_id, ingest_tweets as parse_tweets,
                                   parse_tweet_lines)
from corvid.streaming.mentions import read_mention_counts, start_mention_counts


NESTED_MESSAGE_SCHEMA = ("tweet_id BIGINT, created_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
                         "user STRUCT<name: STRING, location: STRING>, text STRING")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_tweets(read_table(spark, data_dir, "tweet_lines")).rows


def ingest_tweets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed row per message id, stored in ``<out>/messages``; unparseable lines go to
    ``<out>/lines/accepted=false`` with their line id."""
    out = out_dir or run_folder(spark, "ingest_tweets")
    lines = parse_tweet_lines(read_table(spark, data_dir, "tweet_lines"))
    (lines.withColumn("line", F.when(~F.col("accepted"), F.col("line")))
     .write.partitionBy("accepted").parquet(f"{out}/lines"))
    accepted = spark.read.parquet(f"{out}/lines").where(F.col("accepted").cast("boolean"))
    first_copy_per_id(accepted).select(*TWEET_COLUMNS).write.parquet(f"{out}/messages")
    return spark.read.parquet(f"{out}/messages")


def messages_json_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Messages stored as nested JSON lines (the user as an object with name and location) and read
    back with a fixed nested schema; the nested fields are selected flat again."""
    out = out_dir or run_folder(spark, "messages_json")
    nested = _messages(spark, data_dir).select(
        "tweet_id", "created_at", "received_at",
        F.struct(F.col("user_name").alias("name"), F.col("location")).alias("user"), "text")
    back = files.json_roundtrip(nested, NESTED_MESSAGE_SCHEMA, f"{out}/json")
    return back.select("tweet_id", "created_at", "received_at", F.col("user.name").alias("user_name"),
                       F.col("user.location").alias("location"), "text")


def tweet_lines_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, line) of the message lines that are not a JSON object with an integer id and a
    UTC creation time."""
    return parse_tweets(read_table(spark, data_dir, "tweet_lines")).rejected


def tweet_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, n): tokens of the texts of all distinct messages."""
    return T.word_count(_messages(spark, data_dir), "text")


def names_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """(location, names): distinct user names per location, sorted. Names are deduplicated per
    (location, name) first, so a busy location reaches the final step as distinct names only."""
    pairs = _messages(spark, data_dir).select("location", "user_name").distinct()
    return pairs.groupBy("location").agg(F.sort_array(F.collect_list("user_name")).alias("names"))


def language_mentions_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(day, lang, n_messages): messages that mention a language, by the day they were created. The lines are taken in as a
    stream; a further call with the same ``out_dir`` takes in what has landed since."""
    out = out_dir or run_folder(spark, "language_mentions")
    lines = f"{data_dir.rstrip('/')}/tweet_lines.[p]arquet"       # a stream takes a plain path for a folder, a pattern also for a file
    for query in start_mention_counts(spark, lines, out):
        query.awaitTermination()
    return read_mention_counts(spark, out).withColumnRenamed("term", "lang")


def user_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """(days, at_risk, returned, away_share): how long users stay away before they post again, estimated with those who
    haven't returned yet (Kaplan-Meier). Messages without a user name don't count."""
    return return_curve(_messages(spark, data_dir).where("user_name IS NOT NULL"), "user_name", "created_at")


# --- reference SQL (DuckDB dialect) over the raw tweet_lines table -----------------------------

_MESSAGES_CTE = f"""
_parsed AS (
  SELECT line_id, received_at, line,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
  FROM tweet_lines
),
_typed AS (
  SELECT line_id, line, received_at,
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.id' AS BIGINT) END AS tweet_id,
    CASE WHEN regexp_full_match(j->>'$.created_at', '{ISO_UTC.strip('^$')}')
         THEN TRY_CAST(replace(replace(j->>'$.created_at', 'T', ' '), 'Z', '') AS TIMESTAMP) END AS created_at,
    j->>'$.user.name' AS user_name, j->>'$.user.location' AS location, j->>'$.text' AS text
  FROM _parsed
),
messages AS (
  SELECT tweet_id, created_at, received_at, user_name, location, text FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY received_at, line_id) AS r
    FROM _typed WHERE tweet_id IS NOT NULL AND created_at IS NOT NULL) WHERE r = 1
)
"""

MESSAGES_SQL = "WITH " + _MESSAGES_CTE + "SELECT * FROM messages"

TWEET_LINES_REJECTED_SQL = "WITH " + _MESSAGES_CTE + \
    "SELECT line_id, line FROM _typed WHERE tweet_id IS NULL OR created_at IS NULL"

MESSAGE_WORD_COUNT_SQL = "WITH " + _MESSAGES_CTE + f"""
SELECT word, count(*) AS n FROM (SELECT unnest({tokens_sql('text')}) AS word FROM messages)
GROUP BY word"""

NAMES_BY_LOCATION_SQL = "WITH " + _MESSAGES_CTE + """
SELECT location, coalesce(list_sort(list_distinct(list(user_name))), []) AS names
FROM messages GROUP BY location"""

LANGUAGE_MENTIONS_SQL = "WITH " + _MESSAGES_CTE + f"""
SELECT CAST(created_at AS DATE) AS day, lang, count(*) AS n_messages
FROM (SELECT created_at, unnest(list_distinct({tokens_sql('text')})) AS lang FROM messages)
WHERE lang IN (""" + ", ".join(f"'{name}'" for name in LANGUAGES) + ") GROUP BY day, lang"

USER_RETURN_CURVE_SQL = "WITH " + _MESSAGES_CTE + """,
_active AS (SELECT DISTINCT user_name, CAST(created_at AS DATE) AS day FROM messages WHERE user_name IS NOT NULL),
_waits AS (
  SELECT lead(day) OVER (PARTITION BY user_name ORDER BY day) - day AS ended, (SELECT max(day) FROM _active) - day AS open FROM _active
),
_lengths AS (SELECT ended AS days, count(*) AS returned FROM _waits WHERE ended IS NOT NULL GROUP BY ended),
_risk AS (SELECT days, returned, (SELECT count(*) FROM _waits WHERE coalesce(ended, open) >= days) AS at_risk FROM _lengths)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned, product(1 - returned / at_risk) OVER (ORDER BY days) AS away_share FROM _risk"""
