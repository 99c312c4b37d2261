"""Selecting rows by a condition computed from expensive parsing expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def rows_where(df: DataFrame, cond: Column | str, columns: Sequence[str]) -> DataFrame:
    """The rows of ``df`` where ``cond`` holds, projected to ``columns``.

    Written as a generator of zero or one row per input row instead of a filter. The optimizer
    pushes a filter below the projections that compute its condition and inlines them, so parsing
    expressions (splits, JSON decoding, regular expressions) would run once for the filter and
    again for the output; a generator is not crossed, so they run once."""
    cond = F.col(cond) if isinstance(cond, str) else cond
    picked = F.when(cond, F.array(F.struct(*[F.col(c) for c in columns]))).otherwise(F.array())
    return df.select(F.explode(picked).alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in columns])
