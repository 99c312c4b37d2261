"""End-to-end jobs. Each public function takes a SparkSession and the folder holding the Parquet
tables (``<folder>/<table>.parquet``) and returns a DataFrame; jobs that store results also take
an output folder, defaulting to a fresh folder under ``spark.checkpoint.dir``."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _missing(e: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in ((e.getCondition() if hasattr(e, "getCondition") else e.getErrorClass()) or "")


def _free(spark: SparkSession, path: str) -> bool:
    """Whether nothing lies at ``path``."""
    try:
        spark.read.text(path)
    except AnalysisException as e:
        return _missing(e)
    return False


def _made_from(spark: SparkSession, marker: str) -> str | None:
    """What a finished table was made from, or None when its marker isn't there or isn't finished."""
    try:
        rows = spark.read.schema("made_from STRING").parquet(marker).collect()
    except AnalysisException as e:
        if _missing(e):
            return None
        raise
    return rows[0]["made_from"] if rows else None


def stored(spark: SparkSession, path: str, build: Callable[[], DataFrame],
           partition_by: str | None = None, made_from: str = "") -> DataFrame:
    """The table at ``path``, building and writing it first when no finished copy exists. Reading
    it back cuts the lineage, so later stages (and reruns with the same folder) restart from here.

    A table is finished once its marker, a one-row table at ``<path>.done``, has been written after
    it. The marker holds ``made_from``, the job's input and parameters; a rerun with others raises
    ValueError instead of returning a table that doesn't fit. Nothing is ever overwritten: a folder
    left unfinished by a stopped run stays, and the table goes to ``<path>.attempt<n>``."""
    for attempt in count():
        where = path if attempt == 0 else f"{path}.attempt{attempt}"
        made = _made_from(spark, f"{where}.done")
        if made is not None:
            if made != made_from:
                raise ValueError(f"{where} was made from {made!r}, not {made_from!r}; use another folder")
            return spark.read.parquet(where)
        if not _free(spark, where) or not _free(spark, f"{where}.done"):
            continue
        writer = build().write
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(where)
        spark.range(1).select(F.lit(made_from).alias("made_from")).coalesce(1).write.parquet(f"{where}.done")
        return spark.read.parquet(where)
