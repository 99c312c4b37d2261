"""Token-level operators over lines of text.

A token is a piece of text between single spaces (see ``corvid.functions.text.tokens``). Tokens are
compared as exact strings: case, punctuation, tabs and Unicode form all matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from corvid.functions.text import first_word, split_pattern, tokens


def tokenize_lines(lines: DataFrame, id_col: str = "line_id", text_col: str = "line") -> DataFrame:
    """One row per token: (id, pos, token), pos 0-based within the line. Narrow: no shuffle."""
    return lines.select(F.col(id_col), F.posexplode(tokens(F.col(text_col))).alias("pos", "token"))


def all_tokens(texts: DataFrame, text_col: str) -> DataFrame:
    """One row per token occurrence, single column ``token``."""
    return texts.select(F.explode(tokens(F.col(text_col))).alias("token"))


def word_count(texts: DataFrame, text_col: str = "line") -> DataFrame:
    """(word, n): occurrences of every distinct token. The count is combined map-side before the
    shuffle, so a very common word costs one row per partition, not one per occurrence."""
    return all_tokens(texts, text_col).groupBy(F.col("token").alias("word")).agg(F.count("*").alias("n"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """(rank, word, n): the k most frequent words, ties by word in code-point order. Each partition
    keeps its own k best before the final merge, so only k rows per partition move."""
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select(F.row_number().over(w).alias("rank"), "word", "n")


def grep_lines(lines: DataFrame, needle: str, text_col: str = "line") -> DataFrame:
    """Lines that contain ``needle`` as literal, case-sensitive text."""
    return lines.where(F.col(text_col).contains(F.lit(needle)))


def split_lines(lines: DataFrame, pattern: str = r"\s+", id_col: str = "line_id",
                text_col: str = "line") -> DataFrame:
    """(id, parts): each line split at every match of a regular expression, trailing empty pieces
    dropped."""
    return lines.select(F.col(id_col), split_pattern(F.col(text_col), pattern).alias("parts"))


def key_lines_by_first_word(lines: DataFrame, id_col: str = "line_id",
                            text_col: str = "line") -> DataFrame:
    """(id, first_word, line): each line keyed by the text before its first space."""
    return lines.select(F.col(id_col), first_word(F.col(text_col)).alias("first_word"),
                        F.col(text_col))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of one column (deduplicated map-side before the shuffle)."""
    return df.select(col).distinct()


def vocabulary(texts: DataFrame, text_col: str) -> DataFrame:
    """Distinct tokens of a text column (deduplicated map-side before the shuffle)."""
    return all_tokens(texts, text_col).distinct()


def shared_vocabulary(left_texts: DataFrame, left_col: str, right_texts: DataFrame,
                      right_col: str) -> DataFrame:
    """Distinct tokens found on both sides."""
    return vocabulary(left_texts, left_col).intersect(vocabulary(right_texts, right_col))


def tokens_not_in(occurrences: DataFrame, other_texts: DataFrame, other_col: str) -> DataFrame:
    """Token occurrences (rows with a ``token`` column) whose token never occurs in ``other_texts``.
    The other side is reduced to its distinct vocabulary first; the anti join keeps every
    occurrence, and adaptive execution splits the partitions of very common tokens."""
    return occurrences.join(vocabulary(other_texts, other_col), "token", "left_anti")
