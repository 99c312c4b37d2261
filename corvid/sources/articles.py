"""Article dump lines -> (article_id, title, text).

A line is ``<prefix><title></title><text><body><suffix>`` where the prefix and suffix have fixed
lengths (14 and 16 characters by default). The title ends at the first marker; a later marker
inside the body stays in the text. Lines without a marker after the prefix, or too short to hold
the suffix, are rejected. Nothing is trimmed or unescaped. Positions count Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from corvid.functions.rows import rows_where
from corvid.sources import Parsed

TITLE_END_MARKER = "</title><text>"


def parse_article_lines(lines: DataFrame, prefix_len: int = 14, suffix_len: int = 16,
                        id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Every line as (line_id, line, accepted, title, text)."""
    line = F.col(line_col)
    m = F.instr(line, TITLE_END_MARKER) - 1          # 0-based marker position, -1 when absent
    n = F.length(line)
    body_start = m + len(TITLE_END_MARKER)           # 0-based
    ok = (m >= prefix_len) & (n >= body_start + suffix_len)
    return lines.select(
        F.col(id_col).alias("line_id"), line.alias("line"), ok.alias("accepted"),
        line.substr(F.lit(prefix_len + 1), m - prefix_len).alias("title"),
        line.substr(body_start + 1, n - suffix_len - body_start).alias("text"))


def ingest_articles(lines: DataFrame, prefix_len: int = 14, suffix_len: int = 16,
                    id_col: str = "line_id", line_col: str = "line") -> Parsed:
    """(article_id, title, text) rows and rejected lines of an article dump."""
    parsed = parse_article_lines(lines, prefix_len, suffix_len, id_col, line_col)
    rows = rows_where(parsed, "accepted", ["line_id", "title", "text"]).withColumnRenamed("line_id", "article_id")
    rejected = rows_where(parsed, ~F.col("accepted"), ["line_id", "line"])
    return Parsed(rows, rejected)


def articles(lines: DataFrame) -> DataFrame:
    """Just the parsed articles of ``ingest_articles``."""
    return ingest_articles(lines).rows


# Reference SQL (DuckDB dialect): a common table expression defining ``articles`` over the raw
# ``wiki_lines`` table with the default prefix and suffix lengths.
ARTICLES_CTE_SQL = """
_art_lines AS (
  SELECT line_id, line, instr(line, '</title><text>') - 1 AS m, length(line) AS n FROM wiki_lines
),
articles AS (
  SELECT line_id AS article_id, substring(line, 15, m - 14) AS title,
         substring(line, m + 15, n - 16 - (m + 14)) AS text
  FROM _art_lines WHERE m >= 14 AND n >= m + 30
)
"""

ARTICLES_SQL = "WITH " + ARTICLES_CTE_SQL + "SELECT * FROM articles"
