"""corvid: batch text, Q&A and time-use analytics as composable Spark DataFrame jobs.

Layout:
  functions/  column expressions (tokenizing, number parsing, distances, labels)
  sources/    readers that turn raw landing lines into typed tables, and file sinks
  operators/  DataFrame -> DataFrame building blocks (joins, aggregates, k-means, reports)
  plans/      end-to-end jobs over a folder of Parquet tables, one function per report
  streaming/  incremental (Structured Streaming) variants of the landing readers
"""

__all__ = ["session"]
