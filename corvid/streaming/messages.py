"""Ingest short-message JSON lines continuously as their landing files arrive.

The parsing is the batch reader's (``corvid.sources.tweets``). The stream stores every accepted copy of
a message, however late it lands, and keeps no state; ``read_messages`` picks one copy of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from corvid.functions.rows import rows_where
from corvid.sources.tweets import TWEET_COLUMNS, first_copy_per_id, parse_tweet_lines

TWEET_LINES_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("received_at", TimestampNTZType()),
    StructField("line", StringType()),
])


def message_stream(spark: SparkSession, lines_dir: str,
                   max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(messages, rejected) as streaming DataFrames over the Parquet files landing in
    ``lines_dir``."""
    reader = spark.readStream.schema(TWEET_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parsed = parse_tweet_lines(reader.parquet(lines_dir))
    messages = rows_where(parsed, "accepted", [*TWEET_COLUMNS, "line_id"])
    rejected = rows_where(parsed, ~F.col("accepted"), ["line_id", "line"])
    return messages, rejected


def start_message_ingest(spark: SparkSession, lines_dir: str, out_dir: str,
                         available_now: bool = False,
                         interval: str = "1 minute") -> list[StreamingQuery]:
    """Start two queries appending messages to ``<out>/messages`` and rejected lines to
    ``<out>/rejected``, with their progress kept under ``<out>/_progress`` so a restarted query
    continues where it stopped. ``available_now`` processes what has landed and stops."""
    messages, rejected = message_stream(spark, lines_dir)
    queries = []
    for name, df in (("messages", messages), ("rejected", rejected)):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{out_dir}/{name}")
                  .option("checkpointLocation", f"{out_dir}/_progress/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        queries.append(writer.start())
    return queries


def read_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The messages stored so far, each once: the copy that was received first."""
    return first_copy_per_id(spark.read.parquet(f"{out_dir}/messages"))
