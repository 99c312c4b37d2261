"""Pieces that several operations share: word and stored-table conventions and a join that keeps a
frequent key from landing in one task."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.session import run_folder

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# A key is frequent when it holds more than one in FREQUENT of all rows, so fewer than FREQUENT keys
# can be frequent at any input size.
FREQUENT = 1000

BROADCAST_KEYS = 1 << 20    # numbers that are sent to all executors, at most; more take an ordinary join


_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)     # folders of the result being settled


def keep(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back, which
    cuts its lineage: later stages never repeat its work, also after the loss of an executor."""
    folder = _new_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def _new_folder(spark: SparkSession, name: str) -> str:
    folder = run_folder(spark, name)
    if (steps := _steps.get()) is not None:
        steps.append(folder)
    return folder


def settle(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Keep what ``build`` returns, then drop the tables that it kept on the way."""
    made: list[str] = []
    outer = _steps.set(made)
    try:
        result = build()
        _steps.reset(outer)
        return keep(spark, result, name)
    finally:
        if _steps.get() is made:
            _steps.reset(outer)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def keep_bucketed(spark: SparkSession, df: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``keep``, with the files split into as many buckets by ``key`` as shuffles have partitions, so that
    a join or grouping by it reads the table where it lies. The catalog holds the table's name only until
    it is read."""
    folder = _new_folder(spark, name)
    table = folder.rpartition("/")[2].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", folder).saveAsTable(table)
    kept = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return kept


def row_hash_split(key: str, parts: int) -> Column:
    """The fold, 0 to ``parts`` - 1, of a row: the CRC-32 of the key written as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def attach_per_key(rows: DataFrame, per_key: DataFrame, key: str, count: str, spread: str, into: str) -> DataFrame:
    """``rows`` with a struct column ``into``: the row of ``per_key`` (a stored table with one row per
    key, null included, and the key's number of rows in ``count``) for its key, or null.

    Frequent keys (fewer than ``FREQUENT``) are joined by broadcast, so none has to meet in one task.
    The others go through an ordinary join; there, rows that have found their frequent key take part
    under their ``spread`` column, which matches nothing and deals them out evenly."""
    name = F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit(""))
    total = per_key.agg(F.sum(count)).first()[0] or 0
    by, found, first = (free_name(rows, n) for n in ("key", "found", "frequent"))
    table = per_key.select(name.alias(by), F.struct(*per_key.columns).alias(found))
    frequent = F.col(f"{found}.{count}") * FREQUENT > total
    return (rows.withColumn(by, name)
            .join(F.broadcast(table.where(frequent).withColumnRenamed(found, first)), by, "left")
            .withColumn(by, F.when(F.col(first).isNull(), F.col(by))
                        .otherwise(F.concat(F.lit("+"), F.col(spread).cast("string"))))
            .join(table.where(~frequent), by, "left")
            .withColumn(into, F.coalesce(first, found))
            .drop(by, first, found))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def number_rows(spark: SparkSession, rows: DataFrame, into: str) -> DataFrame:
    """``rows`` with a number of its own for each in the column ``into``, the same whenever they are read again. Rows of a
    Parquet table have the number of their file and their place in it; others are stored first."""
    path, place, number = (free_name(rows, n) for n in ("path", "place", "number"))
    if rows._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation":
        with suppress(AnalysisException):       # not Parquet
            placed = rows.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(place))
            files = sorted(r[0] for r in placed.select(path).distinct().collect())      # which Spark's driver lists anyway
            numbers = spark.createDataFrame(list(enumerate(files)), f"{number} long, {path} string")
            return (placed.join(F.broadcast(numbers), path)
                    .select(*[F.col(f"`{c}`") for c in rows.columns], (F.shiftleft(number, 36) + F.col(place)).alias(into)))
    return keep(spark, rows.withColumn(into, F.monotonically_increasing_id()), "numbered-rows")


def rows_without(rows: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    """``rows`` but for those whose ``key`` is in ``gone``, a stored table of numbers. Rows stay where they are as long as
    ``gone`` is small."""
    return rows.join(F.broadcast(gone) if gone.count() <= BROADCAST_KEYS else gone, key, "left_anti")
