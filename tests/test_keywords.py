"""Keywords where some words are common enough to be joined apart."""

from math import log

from corvid.operators import keywords as K


def test_common_and_rare_words(spark, scratch, monkeypatch):
    monkeypatch.setattr(K, "COMMON", 5)
    texts = [(i, f"the  the {'x' * (i % 4)} w{i}") for i in range(12)] + [(12, ""), (13, "   ")]
    words = K.words_per_text(spark.createDataFrame(texts, "article_id long, text string"))
    words.write.parquet(f"{scratch}/words")
    found = {}
    for r in K.keywords(spark.read.parquet(f"{scratch}/words"), 2).collect():
        found.setdefault(r.article_id, {})[r["rank"]] = (r.word, r.tf, r.df, r.score)
    assert found[4] == {1: ("w4", 1, 1, round(log(14), 6)), 2: ("the", 2, 12, round(2 * log(14 / 12), 6))}
    assert found[5] == {1: ("w5", 1, 1, round(log(14), 6)), 2: ("x", 1, 3, round(log(14 / 3), 6))}
    assert set(found) == set(range(12))
