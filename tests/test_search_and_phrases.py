"""Phrases, article searches, return curves and comparisons of the sexes on rows small enough to check by hand."""

from math import log, sqrt

import pytest

from corvid.operators import keywords as K
from corvid.operators.phrases import neighbour_counts, phrases
from corvid.operators.returns import return_curve
from corvid.operators.search import best_matches, search_hits, words_of
from corvid.operators.survey import gender_gap


@pytest.mark.parametrize("common", [1, 1000])       # all words joined apart, or almost none
def test_phrases_of_few_lines(spark, scratch, monkeypatch, common):
    monkeypatch.setattr(K, "COMMON", common)
    lines = spark.createDataFrame([("new  york",), ("new york ",), ("a b",), ("a c",), ("alone",), ("",), ("  ",)], "line string")
    neighbour_counts(lines).write.parquet(f"{scratch}/pairs")
    found = [tuple(r) for r in phrases(spark.read.parquet(f"{scratch}/pairs")).collect()]
    mild = round(2 * (log(2) + log(2 / 3) + 2 * log(4 / 3)), 3)
    assert found == [(1, "new", "york", 2, round(8 * log(2), 3)), (2, "a", "b", 1, mild), (3, "a", "c", 1, mild)]
    assert phrases(spark.read.parquet(f"{scratch}/pairs").limit(0)).count() == 0


def test_searches_ignore_word_order_and_repeats(spark):
    texts = spark.createDataFrame([(1, "Java Scala"), (2, "Java  Java x"), (3, "java, Scala."), (4, ""), (5, "Java Scala")], "article_id long, text string")
    searches = ["Java Scala", "Scala Java Java", "none", " "]
    hits = search_hits(texts, words_of(searches))
    found = {}
    for r in best_matches(hits, searches, 2).collect():
        found.setdefault(r["search"], []).append((r["rank"], r["article_id"], r["score"]))
    assert set(found) == set(searches[:2]) and sorted(found["Java Scala"]) == sorted(found["Scala Java Java"])
    assert [f[:2] for f in sorted(found["Java Scala"])] == [(1, 1), (2, 5)]
    assert best_matches(hits.limit(0), searches).count() == 0


def test_waits_that_have_not_ended_count_as_at_risk(spark):
    events = spark.createDataFrame([("a", "2024-01-01 23:00:00"), ("a", "2024-01-02 01:00:00"), ("a", "2024-01-02 05:00:00"), ("a", "2024-01-05 00:00:00"),
                                    ("b", "2024-01-03 12:00:00"), ("c", "2024-01-05 10:00:00")], "who string, at string").selectExpr("who", "CAST(at AS timestamp_ntz) AS at")
    found = {r["days"]: tuple(r)[1:] for r in return_curve(events, "who", "at").collect()}      # b waits for 2 days, a and c for none
    assert found == {1: (3, 1, pytest.approx(2 / 3)), 3: (1, 1, 0.0)}
    assert return_curve(events.limit(0), "who", "at").count() == 0


def test_sexes_are_compared_where_both_have_two_rows(spark):
    rows = [("working", sex, age, hours, 1.0, 0.0) for sex, age, hours in
            (("male", "young", 1.0), ("male", "young", 3.0), ("female", "young", 5.0), ("female", "young", 9.0), ("male", "elder", 2.0))]
    found = {(r["age"], r["activity"]): tuple(r)[3:] for r in gender_gap(
        spark.createDataFrame(rows, "working string, sex string, age string, primary_needs double, work double, other double")).collect()}
    assert len(found) == 6 and found["young", "primary_needs"] == (2, 2, 2.0, 7.0, pytest.approx(sqrt(5)), round(-5 / sqrt(5), 4))
    assert found["young", "work"] == (2, 2, 1.0, 1.0, 0.0, None) and found["elder", "work"] == (1, 0, 1.0, None, None, None)
