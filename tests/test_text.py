
from corvid.functions.text import first_word, split_pattern, tokens
from corvid.operators import terms as TM, text as T


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_id BIGINT, line STRING")


def test_tokens_follow_jvm_split_rules(spark):
    df = _lines(spark, ["a  b ", " a", "", "  ", "x\ty", "a  b"])
    got = [r[0] for r in df.orderBy("line_id").select(tokens("line")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty"], ["a ", "b"]]


def test_split_pattern_drops_trailing_empty_pieces(spark):
    df = _lines(spark, ["a b\tc  ", " a", "", " \t ", "abc"])
    got = [r[0] for r in df.orderBy("line_id").select(split_pattern("line", r"\s+")).collect()]
    assert got == [["a", "b", "c"], ["", "a"], [""], [], ["abc"]]


def test_first_word(spark):
    df = _lines(spark, ["The cat", " lead", "", "single", "a\tb c"])
    got = [r[0] for r in df.orderBy("line_id").select(first_word("line")).collect()]
    assert got == ["The", "", "", "single", "a\tb"]


def test_tokenize_lines_positions_and_roundtrip(spark):
    df = _lines(spark, ["a  b ", "", "   ", "x"])
    rows = sorted(T.tokenize_lines(df).collect())
    assert rows == [(0, 0, "a"), (0, 1, ""), (0, 2, "b"), (1, 0, ""), (3, 0, "x")]


def test_word_count_counts_exact_strings(spark):
    df = _lines(spark, ["The the the,", "the", "", "Café Café"])
    got = dict(T.word_count(df).collect())
    assert got == {"The": 1, "the": 2, "the,": 1, "": 1, "Café": 1, "Café": 1}


def test_top_words_orders_by_count_then_code_points(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("Z", 2), ("c", 5)], "word STRING, n BIGINT")
    assert [tuple(r) for r in T.top_words(counts, 3).collect()] == [(1, "c", 5), (2, "Z", 2), (3, "a", 2)]


def _articles(spark, texts):
    return spark.createDataFrame([(i, f"t{i}", t) for i, t in enumerate(texts)],
                                 "article_id BIGINT, title STRING, text STRING")


def test_mentions_are_whole_case_sensitive_tokens(spark):
    arts = _articles(spark, ["Java, JavaScript java C++"])
    got = sorted(r["term"] for r in TM.term_article_pairs(arts).collect())
    assert got == ["C++", "JavaScript"]


def test_rank_keeps_zero_terms_and_list_order(spark):
    arts = _articles(spark, ["Java Java"])
    ranked = TM.rank_terms(arts, ["Perl", "Java", "CSS"]).orderBy("rank").collect()
    assert [tuple(r) for r in ranked] == [("Java", 1, 1), ("Perl", 0, 2), ("CSS", 0, 3)]
    fused = TM.rank_mentioned_terms(TM.term_counts(arts, ["Perl", "Java", "CSS"])).collect()
    assert [tuple(r) for r in fused] == [("Java", 1, 1)]


def test_rankings_agree_on_small_corpus(spark):
    arts = _articles(spark, ["Scala", "Java Scala", "Groovy Erlang", "Haskell Java", "Java"])
    terms = ["Scala", "Java", "Groovy", "Haskell", "Erlang"]
    full = {r["term"]: r["n_articles"] for r in TM.rank_terms(arts, terms).collect()}
    assert full == {"Java": 3, "Scala": 2, "Groovy": 1, "Haskell": 1, "Erlang": 1}
    index = TM.term_index(TM.term_article_pairs(arts, terms))
    assert {r["term"]: r["ids"] for r in index.collect()}["Scala"] == [0, 1]
    from_index = TM.rank_terms_from_index(index).orderBy("rank").collect()
    assert [r["term"] for r in from_index] == ["Java", "Scala", "Erlang", "Groovy", "Haskell"]


def test_cooccurrence_counts_each_article_once(spark):
    arts = _articles(spark, ["Java Scala Java", "Scala Java", "Java"])
    got = {(r["term_a"], r["term_b"]): r["n_articles"] for r in TM.term_cooccurrence(arts).collect()}
    assert got == {("Java", "Scala"): 2}


def test_term_occurrences_zero_when_absent(spark):
    arts = _articles(spark, ["Java", "Scala,"])
    assert tuple(TM.term_occurrences(arts, "Scala").collect()[0]) == ("Scala", 0)


def test_bad_term_lists_are_rejected(spark):
    import pytest
    for bad in ([], ["Java", "Java"], ["", "Java"]):
        with pytest.raises(ValueError):
            TM.term_array(bad)


def test_book_only_tokens_partition_the_occurrences(spark):
    books = _lines(spark, ["a b c", "c d", ""])
    arts = _articles(spark, ["b c", "x"])
    only = sorted(tuple(r) for r in T.tokens_not_in(T.tokenize_lines(books), arts, "text")
                  .select("line_id", "pos", "token").collect())
    assert only == [(0, 0, "a"), (1, 1, "d"), (2, 0, "")]
    shared = sorted(r[0] for r in T.shared_vocabulary(books, "line", arts, "text").collect())
    assert shared == ["b", "c"]


def test_long_term_lists_use_a_broadcast_join_with_the_same_result(spark):
    arts = _articles(spark, ["Java Scala Java", "C++ x", "", "  Go", "Java,"])
    terms = ["Java", "Scala", "C++", "Go", "Perl"]
    literal = sorted(tuple(r) for r in TM.term_article_pairs(arts, terms).collect())
    joined = TM.vocabulary_article_pairs(arts, spark.createDataFrame([(t,) for t in terms], "term STRING"))
    assert sorted(tuple(r) for r in joined.collect()) == literal
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted(TM.count_pairs(joined).collect()) == sorted(TM.term_counts(arts, terms).collect())


def _jvm_split(s, pattern):
    """Plain-Python model of JVM String.split with no limit (for the patterns used here)."""
    import re
    if s == "":
        return [""]
    parts = re.split(pattern, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_splitting_matches_a_plain_model_on_random_strings(spark):
    import random
    rnd = random.Random(11)
    alphabet = ["a", "b", " ", " ", "\t", "\n", "é", ","]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(400)]
    texts += ["", " ", "  ", "\t", " a", "a ", "a  b"]
    df = spark.createDataFrame(list(enumerate(texts)), "line_id BIGINT, line STRING")
    got = df.select("line_id", tokens("line").alias("t"), split_pattern("line", r"\s+").alias("w")).collect()
    for r in got:
        s = texts[r["line_id"]]
        assert r["t"] == _jvm_split(s, " "), repr(s)
        assert r["w"] == _jvm_split(s, r"[ \t\n\x0b\f\r]+"), repr(s)
