"""Readers that turn raw landing lines into typed tables, and the file formats the jobs write."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class Parsed(NamedTuple):
    """Result of parsing raw lines: typed rows, and the lines that could not be parsed
    (``line_id``, ``line``), kept apart rather than dropped or failing the job."""

    rows: DataFrame
    rejected: DataFrame
