"""File formats and layouts the jobs write and read back.

Every writer takes a folder that must not exist yet (Spark's default save mode fails otherwise), so
a job never overwrites or mixes with earlier output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import islice
from struct import pack

from pyspark.serializers import NoOpSerializer
from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.types import StructType

SEQUENCE_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
SEQUENCE_INPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"
TEXT_WRITABLE = "org.apache.hadoop.io.Text"
LONG_WRITABLE = "org.apache.hadoop.io.LongWritable"


def write_pairs_as_text(df: DataFrame, path: str, key: str = "word", value: str = "n") -> None:
    """One text line ``(key,value)`` per row, as part files in a new folder."""
    df.select(F.format_string("(%s,%d)", F.col(key), F.col(value)).alias("value")).write.text(path)


def text_roundtrip(df: DataFrame, col: str, path: str, compression: str | None = "gzip") -> DataFrame:
    """Write one string column as text lines (compressed) into a new folder; read them back as
    ``line``. Gzip files cannot be split, so each file is read by one task: keep files many and
    small by writing from many partitions."""
    spark = df.sparkSession
    writer = df.select(F.col(col).alias("value")).write
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
    return spark.read.text(path).select(F.col("value").alias("line"))


_CSV_EXACT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Read-side stand-in for a quoted empty field: the reader would otherwise turn it into null, like
# an unquoted empty field (which is how nulls are written).
_EMPTY_MARK = "\u0001"


# Timestamps in JSON text keep microseconds (the default format keeps milliseconds only).
_JSON_TIME = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
              "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def json_roundtrip(df: DataFrame, schema: StructType | str, path: str) -> DataFrame:
    """Write rows as JSON lines (nested structs stay nested) into a new folder and read them back
    with a fixed schema, so nothing is inferred from the values."""
    df.write.options(**_JSON_TIME).json(path)
    return df.sparkSession.read.schema(schema).options(mode="FAILFAST", **_JSON_TIME).json(path)


def csv_roundtrip(df: DataFrame, schema: StructType, path: str) -> DataFrame:
    """Write as CSV with a header into a new folder and read it back with a fixed schema. Spaces
    around values are kept, empty strings come back empty and nulls null."""
    df.write.options(header="true", **_CSV_EXACT).csv(path)
    back = (df.sparkSession.read.schema(schema)
            .options(header="true", mode="FAILFAST", enforceSchema="false", emptyValue=_EMPTY_MARK,
                     **_CSV_EXACT).csv(path))
    return back.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string" else F.col(f.name) for f in schema.fields])


def hash_layout(df: DataFrame, key: str, n_files: int, path: str) -> DataFrame:
    """Store in ``n_files`` files placed by a hash of ``key`` (all rows of a key share a file)."""
    df.repartition(n_files, F.col(key)).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def range_layout(df: DataFrame, key: str, n_files: int, path: str) -> DataFrame:
    """Store in ``n_files`` files, each one contiguous, non-overlapping range of ``key``; bounds come
    from a sample so the files are about the same size."""
    df.repartitionByRange(n_files, F.col(key)).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _typed_pairs(rows: Iterator[Row]) -> Iterator[bytes]:
    """Batches of (text, 64-bit integer) in pickle's format. Python's own pickler writes small integers as 32-bit ones, and
    Hadoop would store each under the type it came with."""
    while batch := list(islice(rows, 1000)):
        pairs = []
        for key, n in batch:
            text = key.encode()
            pairs.append(b"X" + pack("<I", len(text)) + text + b"\x8a\x08" + pack("<q", n) + b"\x86")
        yield b"\x80\x02](" + b"".join(pairs) + b"e."


def write_key_values(pairs: DataFrame, path: str, output_format: str = SEQUENCE_OUTPUT_FORMAT) -> None:
    """Store (string, bigint) rows without nulls in a new folder through a Hadoop output format class, as Text and
    LongWritable. The rows cross into Python once, at the file boundary only."""
    context = pairs.sparkSession.sparkContext
    pickled = pairs.rdd.mapPartitions(_typed_pairs)._reserialize(NoOpSerializer())
    context._jvm.PythonRDD.saveAsNewAPIHadoopFile(pickled._jrdd, True, path, output_format, TEXT_WRITABLE, LONG_WRITABLE, None, None,
                                                  context._jvm.java.util.HashMap())


def sequence_file_roundtrip(spark: SparkSession, pairs: DataFrame, path: str,
                            key: str = "word", value: str = "n") -> DataFrame:
    """Store (key, value) pairs as a Hadoop SequenceFile with text keys and long values and read them back."""
    write_key_values(pairs.select(key, F.col(value).cast("bigint")), path)
    back = spark.sparkContext.sequenceFile(path, TEXT_WRITABLE, LONG_WRITABLE)
    return spark.createDataFrame(back, f"{key} STRING, {value} BIGINT")


def hadoop_format_roundtrip(spark: SparkSession, pairs: DataFrame, path: str,
                            output_format: str = SEQUENCE_OUTPUT_FORMAT,
                            input_format: str = SEQUENCE_INPUT_FORMAT,
                            key: str = "word", value: str = "n") -> DataFrame:
    """Store (key, value) pairs through a pluggable Hadoop output format class and read them back
    through the matching input format class."""
    write_key_values(pairs.select(key, F.col(value).cast("bigint")), path, output_format)
    back = spark.sparkContext.newAPIHadoopFile(path, input_format, TEXT_WRITABLE, LONG_WRITABLE)
    return spark.createDataFrame(back, f"{key} STRING, {value} BIGINT")


def save_table(df: DataFrame, path: str, name_hint: str, bucket_by: str | None = None,
               n_buckets: int = 16) -> str:
    """Save as a named catalog table stored at ``path``; optionally bucketed (and sorted) by a key
    so joins on that key read matching buckets without a shuffle. Returns the table name."""
    name = f"{name_hint}_{uuid.uuid4().hex[:10]}"
    writer = df.write.format("parquet").option("path", path)
    if bucket_by:
        writer = writer.bucketBy(n_buckets, bucket_by).sortBy(bucket_by)
    writer.saveAsTable(name)
    return name


def jdbc_range_copy(df: DataFrame, url: str, table: str, key: str, lo: int, hi: int,
                    slices: int = 8, properties: dict | None = None) -> DataFrame:
    """Copy rows into a database table, then read back ``lo <= key <= hi`` in ``slices`` parallel
    range reads. The range reader's bounds only split the work, so the range is also filtered."""
    props = dict(properties or {})
    df.write.jdbc(url, table, mode="errorifexists", properties=props)
    back = df.sparkSession.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                                     numPartitions=slices, properties=props)
    return back.where(F.col(key).between(lo, hi))
