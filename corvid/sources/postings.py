"""Q&A dump lines -> typed postings.

Each line is ``posting_type,id,accepted_answer,parent_id,score[,tag]`` with no quoting. The line is
split at every comma and trailing empty fields are dropped. It is accepted when at least five
fields remain, fields 1, 2 and 5 are integers and fields 3 and 4 are empty or integers; the tag is
field 6 exactly as written. Fields after the sixth are ignored. Everything else is rejected and
kept apart with its ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from corvid.functions.numbers import INTEGER_FIELD
from corvid.functions.rows import rows_where
from corvid.sources import Parsed

POSTING_SCHEMA = StructType([
    StructField("posting_type", IntegerType()),
    StructField("id", LongType()),
    StructField("accepted_answer", LongType()),
    StructField("parent_id", LongType()),
    StructField("score", LongType()),
    StructField("tag", StringType()),
])
POSTING_COLUMNS = [f.name for f in POSTING_SCHEMA.fields]


# A whole well-formed line (after trailing empty fields are dropped): integer, integer, optional
# integer, optional integer, integer, then optionally a comma and anything (the tag and ignored
# fields). Integers are decimal with an optional sign, optionally padded with blanks.
_INT = INTEGER_FIELD
POSTING_LINE_PATTERN = f"(?s)^{_INT},{_INT},(?:{_INT})?,(?:{_INT})?,{_INT}(?:,.*)?$"


def parse_posting_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds the six typed posting columns of ``POSTING_SCHEMA`` and an ``accepted`` flag to every
    line.

    One anchored pattern checks the shape of the whole line; only then are the fields cast to the
    schema's types (a cast that overflows gives null and rejects the line). The line is split once,
    in its own projection, so the split is not repeated for every field."""
    body = F.rtrim(F.col(line_col), F.lit(","))     # drops trailing empty fields
    split = lines.select("*", body.rlike(POSTING_LINE_PATTERN).alias("_wf"),
                         F.split(body, ",", -1).alias("_f"))
    field = lambda i: F.get(F.col("_f"), i)
    typed_fields = []
    for i, f in enumerate(POSTING_SCHEMA.fields[:5]):
        cast = F.trim(field(i), F.lit(" \t")).try_cast(f.dataType)
        typed_fields.append(F.when(F.col("_wf") & (field(i) != ""), cast).alias(f.name))
    typed = split.select("*", *typed_fields, field(5).alias("tag"))
    ok = (F.col("_wf")
          & F.col("posting_type").isNotNull() & F.col("id").isNotNull() & F.col("score").isNotNull()
          & ((field(2) == "") | F.col("accepted_answer").isNotNull())
          & ((field(3) == "") | F.col("parent_id").isNotNull()))
    return typed.select(*lines.columns, *POSTING_COLUMNS, F.coalesce(ok, F.lit(False)).alias("accepted"))


def ingest_postings(lines: DataFrame) -> Parsed:
    """Typed postings (one row per distinct record) and the rejected lines."""
    parsed = parse_posting_lines(lines)
    rows = rows_where(parsed, "accepted", POSTING_COLUMNS).distinct()
    rejected = rows_where(parsed, ~F.col("accepted"), ["line_id", "line"])
    return Parsed(rows, rejected)


def postings(lines: DataFrame) -> DataFrame:
    """Just the typed postings of ``ingest_postings``. Filters on them stay above the deduplication, so that
    the question side and the answer side of a job share one parse and one shuffle."""
    return rows_where(ingest_postings(lines).rows, F.lit(True), POSTING_COLUMNS)


def posting_rows(lines: DataFrame) -> DataFrame:
    """The typed postings with repeated lines as repeated rows, for results that repeats can't change."""
    return rows_where(parse_posting_lines(lines), "accepted", POSTING_COLUMNS)


# Reference SQL (DuckDB dialect) for the typed postings, as common table expressions defining
# ``postings``, ``questions`` and ``answers`` over the raw ``post_lines`` table.
POSTINGS_CTE_SQL = r"""
_post_fields AS (
  SELECT line_id, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM post_lines
),
_post_typed AS (
  SELECT line_id, line, len(f) AS n_fields, f[3] AS f3, f[4] AS f4,
    CASE WHEN regexp_full_match(f[1], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[1], ' ' || chr(9)) AS INTEGER) END AS posting_type,
    CASE WHEN regexp_full_match(f[2], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[2], ' ' || chr(9)) AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(f[3], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[3], ' ' || chr(9)) AS BIGINT) END AS accepted_answer,
    CASE WHEN regexp_full_match(f[4], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[4], ' ' || chr(9)) AS BIGINT) END AS parent_id,
    CASE WHEN regexp_full_match(f[5], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[5], ' ' || chr(9)) AS BIGINT) END AS score,
    f[6] AS tag
  FROM _post_fields
),
postings AS (
  SELECT DISTINCT posting_type, id, accepted_answer, parent_id, score, tag
  FROM _post_typed
  WHERE n_fields >= 5 AND posting_type IS NOT NULL AND id IS NOT NULL AND score IS NOT NULL
    AND (f3 = '' OR accepted_answer IS NOT NULL) AND (f4 = '' OR parent_id IS NOT NULL)
),
questions AS (SELECT * FROM postings WHERE posting_type = 1),
answers AS (SELECT * FROM postings WHERE posting_type = 2)
"""

TYPED_POSTINGS_SQL = "WITH " + POSTINGS_CTE_SQL + "SELECT * FROM postings"
