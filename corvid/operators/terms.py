"""Which articles mention which terms, and rankings of terms by article count.

An article mentions a term when one of the tokens of its text equals the term exactly. Terms are
matched as literal strings, never as patterns, so ``C++`` and ``C#`` need no escaping. The term list
is small and is shipped inside the expression; each article is tokenized once for all terms and only
(term, article) pairs leave the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from corvid.functions.text import tokens

# The 15 programming languages ranked by the term jobs; list order is the language index 0-14.
LANGUAGES = ["JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS",
             "Objective-C", "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy"]


def _check_terms(terms: Sequence[str]) -> list[str]:
    terms = list(terms)
    if not terms or any(not t for t in terms):
        raise ValueError("terms must be a non-empty list of non-empty strings")
    if len(set(terms)) != len(terms):
        raise ValueError("terms must not repeat")
    return terms


def term_array(terms: Sequence[str]) -> F.Column:
    """A literal array of the terms, after checking they are non-empty and distinct."""
    return F.array(*[F.lit(t) for t in _check_terms(terms)])


def mentioned_terms(text: F.Column, terms: Sequence[str]) -> F.Column:
    """Distinct terms among the tokens of ``text``."""
    return F.array_intersect(tokens(text), term_array(terms))


def term_table(spark: SparkSession, terms: Sequence[str]) -> DataFrame:
    """(position, term) for a term list, 0-based."""
    return spark.range(1).select(F.posexplode(term_array(terms)).alias("position", "term"))


def filter_mentions(articles: DataFrame, term: str, text_col: str = "text") -> DataFrame:
    """Articles whose text has a token equal to ``term``."""
    return articles.where(F.array_contains(tokens(F.col(text_col)), F.lit(term)))


def term_article_pairs(articles: DataFrame, terms: Sequence[str] = LANGUAGES,
                       id_col: str = "article_id", text_col: str = "text") -> DataFrame:
    """(term, article id) for every article mentioning a term, each pair once. The terms are matched
    inside the scan with no shuffle; ``vocabulary_article_pairs`` suits lists of many thousands."""
    return articles.select(F.explode(mentioned_terms(F.col(text_col), terms)).alias("term"),
                           F.col(id_col))


def vocabulary_article_pairs(articles: DataFrame, vocabulary: DataFrame, id_col: str = "article_id",
                             text_col: str = "text") -> DataFrame:
    """(term, article id) as above for a table of distinct terms (column ``term``) of any length: a
    join with each article's distinct tokens."""
    tokens_of = articles.select(F.explode(F.array_distinct(tokens(F.col(text_col)))).alias("term"), F.col(id_col))
    return tokens_of.join(vocabulary.select("term"), "term").select("term", id_col)


def term_counts(articles: DataFrame, terms: Sequence[str] = LANGUAGES, text_col: str = "text") -> DataFrame:
    """(term, n_articles) for mentioned terms only. Combined map-side, so the shuffle carries at
    most one row per term per partition."""
    return count_pairs(articles.select(F.explode(mentioned_terms(F.col(text_col), terms)).alias("term")))


def count_pairs(pairs: DataFrame) -> DataFrame:
    """(term, n_articles): the length of each term's index entry, without building it."""
    return pairs.groupBy("term").agg(F.count("*").alias("n_articles"))


def term_occurrences(articles: DataFrame, term: str, text_col: str = "text") -> DataFrame:
    """(term, n_articles): articles mentioning one term; 0 when none does."""
    hit = F.array_contains(tokens(F.col(text_col)), F.lit(term))
    return articles.agg(F.count_if(hit).alias("n_articles")).select(
        F.lit(term).alias("term"), "n_articles")


def rank_terms(articles: DataFrame, terms: Sequence[str] = LANGUAGES,
               text_col: str = "text") -> DataFrame:
    """(term, n_articles, rank) for every term, zero counts included. Ties keep list order."""
    return rank_counts(articles.sparkSession, term_counts(articles, terms, text_col), terms)


def rank_counts(spark: SparkSession, counts: DataFrame, terms: Sequence[str] = LANGUAGES) -> DataFrame:
    """(term, n_articles, rank) for every term from the counts of those mentioned."""
    table = term_table(spark, terms).join(counts, "term", "left")
    w = Window.orderBy(F.desc("n_articles"), F.asc("position"))
    return (table.select("term", "position", F.coalesce("n_articles", F.lit(0)).alias("n_articles"))
            .select("term", "n_articles", F.row_number().over(w).alias("rank")))


def rank_mentioned_terms(counts: DataFrame) -> DataFrame:
    """(term, n_articles, rank) from counts of mentioned terms; ties broken by term."""
    w = Window.orderBy(F.desc("n_articles"), F.asc("term"))
    return counts.select("term", "n_articles", F.row_number().over(w).alias("rank"))


def term_index(pairs: DataFrame, id_col: str = "article_id") -> DataFrame:
    """(term, ids): the sorted ids of the articles that mention each term. The id list of a term is
    one row, so it grows with the corpus; ``term_article_pairs`` is the form to store at scale."""
    return pairs.groupBy("term").agg(F.sort_array(F.collect_list(id_col)).alias("ids"))


def rank_terms_from_index(index: DataFrame) -> DataFrame:
    """(term, n_articles, rank) from an index: the size of each term's id list, ties by term."""
    return rank_mentioned_terms(index.select("term", F.size("ids").cast("bigint").alias("n_articles")))


def term_cooccurrence(articles: DataFrame, terms: Sequence[str] = LANGUAGES,
                      text_col: str = "text") -> DataFrame:
    """(term_a, term_b, n_articles) for every pair of different terms mentioned together, term_a
    earlier in the list. Pairs are formed inside each article from its mentioned terms, which are at
    most len(terms) values, so no join or per-group pairing is needed."""
    terms = _check_terms(terms)
    ordered = term_array(terms)
    positions = F.array_sort(F.transform(mentioned_terms(F.col(text_col), terms),
                                         lambda t: F.array_position(ordered, t)))
    pairs = F.filter(F.flatten(F.transform(positions, lambda a: F.transform(
        positions, lambda b: F.struct(a.alias("a"), b.alias("b"))))), lambda p: p["a"] < p["b"])
    return (articles.select(F.explode(pairs).alias("p"))
            .groupBy("p.a", "p.b").agg(F.count("*").alias("n_articles"))
            .select(F.element_at(ordered, F.col("a").cast("int")).alias("term_a"),
                    F.element_at(ordered, F.col("b").cast("int")).alias("term_b"), "n_articles"))
