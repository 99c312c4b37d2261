"""Wide survey CSV lines -> one typed record per respondent.

Every file starts with the same header line (``line_no`` 1). The first column is the respondent id
(a string; surrounding double quotes are removed) and every other column is a number, typed as
double. A data line is accepted when it has exactly as many fields as the header and every number
parses; other lines are rejected and kept apart with their ``line_id``. Every accepted line is a
record of its own, repeated or not.

Records stay narrow while they are parsed: the id plus one array of the numeric
values in header order. Wide surveys have hundreds of columns, and one array column is far cheaper
to move, hash and compare than hundreds of columns. ``Survey.col`` resolves a column name to its
array element, and ``Survey.rows`` gives the wide table when one is wanted.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from corvid.functions.numbers import first_then_decimals
from corvid.functions.rows import rows_where


class Survey(NamedTuple):
    records: DataFrame     # (<id column>, values ARRAY<DOUBLE>) with values in header order
    rejected: DataFrame    # line_id, line
    columns: list[str]     # header names in order

    def col(self, name: str) -> Column:
        """The column ``name`` of a record: the id, or the matching element of ``values``."""
        i = self.columns.index(name)
        return F.col(self.columns[0]) if i == 0 else F.col("values")[i - 1]

    @property
    def rows(self) -> DataFrame:
        """The wide table: the id as string and every other column as double."""
        return self.records.select(*[self.col(c).alias(c) for c in self.columns])


def survey_header(lines: DataFrame) -> list[str]:
    """Column names from the header line that starts every file. Fails when files disagree on the
    header or it repeats a name."""
    heads = (lines.where(F.col("line_no") == 1).select("line").distinct().limit(2).collect())
    if len(heads) != 1:
        raise ValueError(f"expected one header line shared by all files, found {len(heads)}")
    names = heads[0]["line"].split(",")
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"repeated column names in header: {repeated}")
    return names


def parse_survey_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Every data line as (line_id, line, <id column>, values, accepted)."""
    n = len(columns)
    data = lines.where(F.col("line_no") > 1).select("line_id", "line", F.split("line", ",", -1).alias("_f"))
    # Each line is checked with one pattern covering all fields; only well-formed lines are cast.
    well_formed = F.col("line").rlike(first_then_decimals(n - 1))
    typed = data.select(
        "line_id", "line", well_formed.alias("_wf"),
        F.regexp_replace(F.get(F.col("_f"), 0), r'^"(.*)"$', "$1").alias(columns[0]),
        F.when(well_formed, F.transform(F.slice("_f", 2, n - 1),
                                        lambda x: F.trim(x, F.lit(" \t")).try_cast("double"))).alias("values"))
    ok = (F.col("_wf") & (F.col(columns[0]) != "")
          & F.forall("values", lambda v: v.isNotNull()))
    return typed.select("line_id", "line", columns[0], "values", F.coalesce(ok, F.lit(False)).alias("accepted"))


def ingest_survey(lines: DataFrame, columns: list[str] | None = None) -> Survey:
    """Typed respondent records and rejected lines of survey CSV lines."""
    columns = columns or survey_header(lines)
    checked = parse_survey_lines(lines, columns)
    records = rows_where(checked, "accepted", [columns[0], "values"])
    rejected = rows_where(checked, ~F.col("accepted"), ["line_id", "line"])
    return Survey(records, rejected, columns)


def land_survey(lines: DataFrame, path: str) -> Survey:
    """Like ``ingest_survey``, with the lines parsed once into a new folder: records under ``accepted=true``,
    rejected lines under ``accepted=false``."""
    columns = survey_header(lines)
    kept = lambda name: F.when(F.col("accepted"), F.col(name)).alias(name)
    (parse_survey_lines(lines, columns)
     .select("line_id", F.when(~F.col("accepted"), F.col("line")).alias("line"), kept(columns[0]), kept("values"), "accepted")
     .write.partitionBy("accepted").parquet(path))
    landed = lines.sparkSession.read.parquet(path)
    accepted = F.col("accepted").cast("boolean")
    return Survey(landed.where(accepted).select(columns[0], "values"), landed.where(~accepted).select("line_id", "line"), columns)


def read_wide_csv(spark, path: str) -> Survey:
    """Survey records straight from CSV files that start with a header line. The files are read as
    text lines and typed by the same rules as the landing lines; ``line_id`` is the position of a
    line in the scan, good for pointing at rejected lines. Header lines are recognised by their
    text, so every file may carry one; files whose header differs raise ValueError."""
    raw = spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"),
                                       F.col("value").alias("line"))
    header = raw.limit(1).collect()
    if not header:
        raise ValueError(f"no lines in {path}")
    head = header[0]["line"]
    other = raw.where((F.substring_index("line", ",", 1) == head.split(",")[0]) & (F.col("line") != head)).limit(1).collect()
    if other:
        raise ValueError(f"files in {path} have different headers, such as {other[0]['line'][:200]!r}")
    lines = raw.select("line_id", F.when(F.col("line") == head, 1).otherwise(2).alias("line_no"), "line")
    return ingest_survey(lines, survey_header(lines))
