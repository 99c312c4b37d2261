"""Short-message JSON lines -> one typed row per message id.

Lines are parsed with a fixed nested schema. A line is accepted when it is a JSON object whose
``id`` is an integer and whose ``created_at`` is an ISO-8601 UTC time (``YYYY-MM-DDTHH:MM:SS[.f]Z``; other
ways to write UTC, such as ``+00:00``, are rejected).
The user's name and location are flattened. When a message lands several times (redeliveries, late
copies), the copy with the smallest ``received_at``, then smallest ``line_id``, is kept; that choice
is an ordinary aggregate, so it is computed map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from corvid.functions.rows import rows_where
from corvid.sources import Parsed

TWEET_JSON_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("created_at", StringType()),
    StructField("user", StructType([
        StructField("name", StringType()),
        StructField("location", StringType()),
    ])),
    StructField("text", StringType()),
])

ISO_UTC = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)Z$"

TWEET_COLUMNS = ["tweet_id", "created_at", "received_at", "user_name", "location", "text"]


def utc_text_to_timestamp(text) -> F.Column:
    """ISO-8601 UTC text -> TIMESTAMP_NTZ wall time; null when malformed or not a real time."""
    part = lambda i: F.regexp_extract(text, ISO_UTC, i)
    return F.when(text.rlike(ISO_UTC), F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), part(6).cast("decimal(16,6)")))


def parse_tweet_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and an ``accepted`` flag."""
    # Strict JSON. A line is read as the first element of an array whose second one holds the line's hash: whatever
    # follows the object in the line keeps that from being an array of these two.
    mark = F.xxhash64("line").alias("mark")
    listed = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit(',{"id":'), F.col("mark").cast("string"), F.lit("}]")),
                         ArrayType(TWEET_JSON_SCHEMA), {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    parsed = (lines.select("line_id", "received_at", "line", mark)
              .select("line_id", "received_at", "line", "mark", F.when(F.ltrim("line", F.lit(" \t\r\n")).startswith("{"), listed).alias("all"))
              .select("line_id", "received_at", "line",
                      F.when((F.size("all") == 2) & (F.get("all", F.lit(1))["id"] == F.col("mark")), F.get("all", F.lit(0))).alias("m")))
    created = utc_text_to_timestamp(F.col("m.created_at"))
    return parsed.select(
        "line_id", "line",
        F.col("m.id").alias("tweet_id"), created.alias("created_at"), "received_at",
        F.col("m.user.name").alias("user_name"), F.col("m.user.location").alias("location"),
        F.col("m.text").alias("text"),
    ).withColumn("accepted", F.col("tweet_id").isNotNull() & F.col("created_at").isNotNull())


def first_copy_per_id(parsed: DataFrame) -> DataFrame:
    """One row per tweet id: the earliest received copy, ties to the smallest line id."""
    first = F.min(F.struct("received_at", "line_id", "created_at", "user_name", "location", "text"))
    return (parsed.groupBy("tweet_id").agg(first.alias("f"))
            .select("tweet_id", "f.created_at", "f.received_at", "f.user_name", "f.location",
                    "f.text"))


def ingest_tweets(lines: DataFrame) -> Parsed:
    """One typed row per message id, and the rejected lines."""
    parsed = parse_tweet_lines(lines)
    fields = ["tweet_id", "created_at", "received_at", "user_name", "location", "text", "line_id"]
    rows = first_copy_per_id(rows_where(parsed, "accepted", fields))
    rejected = rows_where(parsed, ~F.col("accepted"), ["line_id", "line"])
    return Parsed(rows, rejected)
