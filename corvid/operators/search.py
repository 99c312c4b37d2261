"""Searching texts for several words, the most relevant texts first (BM25)."""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import DataFrame, Window, functions as F

SATURATION = 1.2        # how soon further occurrences of a word stop counting
LENGTH_WEIGHT = 0.75    # how much a text's length tells against it


def words_of(searches: Sequence[str]) -> list[str]:
    """The distinct words of all searches, sorted."""
    return sorted({word for search in searches for word in search.split(" ") if word})


def search_hits(texts: DataFrame, words: Sequence[str], text_col: str = "text") -> DataFrame:
    """``texts`` with ``length``, the number of words, and ``hits``, how often each of ``words`` occurs, instead of the text."""
    found = F.filter(F.split(text_col, " ", -1), lambda w: w != "")
    short = texts.withColumn("length", F.size(found)).withColumn(text_col, F.filter(found, lambda w: w.isin(list(words))))
    times = lambda word: F.size(F.filter(text_col, lambda w: w == word))
    return short.withColumn("hits", F.array(*map(times, words)).cast("array<int>")).drop(text_col)


def best_matches(hits: DataFrame, searches: Sequence[str], k: int = 10, id_col: str = "article_id") -> DataFrame:
    """(search, rank) and the columns of ``hits``, a stored table of ``search_hits`` for ``words_of(searches)``, with score:
    each search's k most relevant texts, ties by id. The order of a search's words changes nothing."""
    words = words_of(searches)
    known = hits.agg(F.count("*").alias("n"), F.avg("length").alias("mean"),
                     F.array(*[F.count_if(F.col("hits")[i] > 0) for i in range(len(words))]).cast("array<long>").alias("having")).first()
    rarity = [log(1 + (known["n"] - df + 0.5) / (df + 0.5)) for df in known["having"]]
    damping = SATURATION * (1 - LENGTH_WEIGHT) + SATURATION * LENGTH_WEIGHT * F.col("length") / F.lit(known["mean"] or 1.0)
    scored = []
    for search in dict.fromkeys(searches):
        score, places = F.lit(0.0), [words.index(word) for word in words_of([search])]
        for i in places:
            times = F.col("hits")[i]
            score = score + rarity[i] * (SATURATION + 1) * times / (times + damping)
        scored.append(F.struct(F.lit(search).alias("search"), F.when(score > 0, F.round(score, 6)).alias("score")))
    others = [c for c in hits.columns if c not in ("hits", "length")]
    found = hits.select(*others, F.inline(F.array(*scored))).where("score IS NOT NULL")
    best = Window.partitionBy("search").orderBy(F.desc("score"), id_col, *[c for c in others if c != id_col])
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("search", "rank", *others, "score"))
