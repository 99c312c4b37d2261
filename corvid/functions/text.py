"""Splitting text the way the JVM's ``String.split`` does.

JVM ``split`` keeps leading and inner empty pieces but drops trailing ones; an empty input gives
one empty piece and an input made only of separators gives none. Spark's ``split`` keeps trailing
empty pieces, so these helpers trim them.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Pieces of ``text`` between single spaces (U+0020), trailing empty pieces dropped.

    ``'a  b '`` gives ``['a', '', 'b']``, ``' a'`` gives ``['', 'a']``, ``''`` gives ``['']`` and
    ``'   '`` gives ``[]``. Tabs and other characters stay inside tokens.
    """
    s = _col(text)
    trimmed = F.rtrim(s)  # rtrim without a set removes U+0020 only
    return (F.when(s == "", F.array(F.lit("")))
             .when(trimmed == "", F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, " ", -1)))


def split_pattern(text: Column | str, pattern: str) -> Column:
    """Pieces of ``text`` between matches of the regular expression ``pattern``, with trailing
    empty pieces dropped; an empty input gives ``['']`` and an input made only of matches ``[]``."""
    s = _col(text)
    parts = F.split(s, pattern, -1)
    # 1-based position, counted from the end, of the last non-empty piece; 0 when all are empty.
    last_from_end = F.array_position(F.transform(F.reverse(parts), lambda p: p != ""), True)
    keep = F.when(last_from_end == 0, F.lit(0)).otherwise(F.size(parts) - last_from_end + 1)
    return F.when(s == "", F.array(F.lit(""))).otherwise(F.slice(parts, F.lit(1), keep))


def first_word(text: Column | str) -> Column:
    """Text before the first space, or the whole text when it has none."""
    return F.substring_index(_col(text), " ", 1)


def tokens_sql(expr: str) -> str:
    """Reference SQL (DuckDB dialect) for ``tokens`` applied to the SQL expression ``expr``."""
    return (f"(CASE WHEN ({expr}) = '' THEN [''] WHEN rtrim({expr}, ' ') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({expr}, ' '), ' ') END)")
