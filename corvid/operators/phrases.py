"""Phrases: pairs of neighbouring words that occur together more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from corvid.operators.keywords import with_totals


def neighbour_counts(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """(first, second, n): how often two words follow each other in a line. Words are the non-empty pieces between single
    spaces."""
    words = lines.select(F.filter(F.split(text_col, " ", -1), lambda w: w != "").alias("first"))
    pairs = words.where(F.size("first") > 1).select("first", F.slice("first", 2, F.size("first")).alias("second"))
    return (pairs.select(F.inline(F.arrays_zip("first", "second"))).where("second IS NOT NULL")
            .groupBy("first", "second").agg(F.count("*").alias("n")))


def association(n: Column, first: Column, second: Column, pairs: int) -> Column:
    """The log-likelihood ratio of two words being neighbours: ``n`` of ``pairs`` are this pair, ``first`` begin with its
    first word and ``second`` end with its second one.

    All four cells of the table differ from their expected counts by the same number, so each logarithm is taken of
    that difference over the expected count, which stays exact where a cell is close to what is expected."""
    n, first, second, total = (c.cast("double") for c in (n, first, second, F.lit(pairs)))
    excess = n - first * second / total
    cells = ((n, first * second, excess), (first - n, first * (total - second), -excess), (second - n, (total - first) * second, -excess),
             (total - first - second + n, (total - first) * (total - second), excess))
    terms = [F.when(seen > 0, seen * F.log1p(more * total / expected)).otherwise(0.0) for seen, expected, more in cells]
    return 2 * (terms[0] + terms[1] + terms[2] + terms[3])


def phrases(counts: DataFrame, k: int = 100) -> DataFrame:
    """(rank, first, second, n, score): the k pairs with the highest association among those that occur more often than
    their words' frequencies explain. ``counts`` is a stored table of ``neighbour_counts``."""
    pairs = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rows = with_totals(with_totals(counts, "first", F.sum("n"), "n_first"), "second", F.sum("n"), "n_second")
    exact = lambda c: c.cast("decimal(19,0)")
    often = exact(F.col("n")) * exact(F.lit(pairs)) > exact(F.col("n_first")) * exact(F.col("n_second"))
    score = F.round(association(F.col("n"), F.col("n_first"), F.col("n_second"), pairs), 3)
    order = [F.desc("score"), "first", "second"]
    best = rows.where(often).select("first", "second", "n", score.alias("score")).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "first", "second", "n", "score")
