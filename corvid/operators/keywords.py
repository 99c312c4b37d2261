"""Words that characterize a text: frequent in it, rare in the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# A word is common when it has more than one in COMMON of all rows; so there are fewer than COMMON.
COMMON = 1000


def words_per_text(texts: DataFrame, id_col: str = "article_id", text_col: str = "text") -> DataFrame:
    """(id, word, tf): how often each non-empty piece between single spaces occurs in a text. The empty word stands
    for the text itself and occurs once in each, so that texts without words count too."""
    words = F.array_append(F.filter(F.split(text_col, " ", -1), lambda w: w != ""), F.lit(""))
    return texts.select(F.col(id_col), F.explode(words).alias("word")).groupBy(id_col, "word").agg(F.count("*").alias("tf"))


def with_totals(rows: DataFrame, word: str, total: Column, into: str) -> DataFrame:
    """``rows``, a stored table, with the aggregate ``total`` over all rows that have the same ``word``. Common words are
    joined by broadcast, so that their rows don't meet in one task."""
    totals = rows.groupBy(word).agg(total.alias(into), (F.count("*") * COMMON > rows.count()).alias("is_common"))
    common, others = (totals.where(which).drop("is_common") for which in ("is_common", "NOT is_common"))
    common = F.broadcast(common)
    rare = rows.join(common.select(word), word, "left_anti").join(others, word)
    return rows.join(common, word).unionByName(rare)


def with_text_counts(words: DataFrame) -> DataFrame:
    """``words``, a stored table of ``words_per_text``, with df, the number of texts that have the word."""
    return with_totals(words, "word", F.count("*"), "df")


def keywords(words: DataFrame, k: int = 10, id_col: str = "article_id") -> DataFrame:
    """(id, rank, word, tf, df, score): the k words of each text with the highest tf * ln(N / df), N being the number of
    texts, ties by word. ``words`` is a stored table of ``words_per_text``."""
    n = words.where("word = ''").count()
    scored = with_text_counts(words.where("word != ''")).withColumn("score", F.round(F.col("tf") * F.ln(F.lit(n) / F.col("df")), 6))
    best = Window.partitionBy(id_col).orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(id_col, "rank", "word", "tf", "df", "score"))
