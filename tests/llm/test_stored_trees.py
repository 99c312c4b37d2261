"""Trees that are stored, edited and stored again, against counts of the whole texts."""

import random
from time import perf_counter

from corvid.llm import token_trees as T
from corvid.llm.tokenizers import read_vocabulary, split_words

WORDS = ["the", "you're", "a", "\n\n", "77", "x" * 30, "é", "don't", "  ", "end."]


def random_edits(rng, text, n):
    cuts = sorted(rng.sample(range(len(text) + 1), min(2 * n, len(text) + 1) // 2 * 2))
    return [(a, b if rng.random() < 0.7 else a, rng.choice(["", " ", "'", "l", "re x", "new words here", "\n"])) for a, b in zip(cuts[::2], cuts[1::2])]


def test_many_edits_at_once(monkeypatch):
    counts, rng = T.WordCounts(read_vocabulary().encode), random.Random(8)
    for segment in (1, 2, 64):
        monkeypatch.setattr(T, "SEGMENT", segment)
        for _ in range(400):
            text = " ".join(rng.choices(WORDS, k=rng.randint(0, 40)))
            tree = T.TokenTree.of(text, counts)
            for _ in range(3):
                edits = random_edits(rng, text, rng.randint(1, 8))
                text = T.apply_edits(text, tree, edits)
                assert tree.total == sum(counts[w] for w in split_words(text)) and tree.chars[1] == len(text)
                tree = T.TokenTree(*tree.stored().values(), counts)


def test_a_second_run_encodes_only_what_was_edited(spark, scratch, monkeypatch):
    rng, vocabulary = random.Random(9), read_vocabulary()
    texts = {i: " ".join(rng.choices(WORDS, k=3000)) for i in range(12)} | {12: None, 13: ""}
    docs = spark.createDataFrame([(i, t, "kept") for i, t in texts.items()], "doc_id long, text string, edits string")
    T.plant_trees(docs, vocabulary).write.parquet(f"{scratch}/first")
    for run, into in (("first", "second"), ("second", "third")):
        edits = [(i, *e) for i in (0, 3, 12) for e in (random_edits(rng, texts[i], 3) if texts[i] else [(0, 0, "added text")])]
        found = T.edit_texts(spark.read.parquet(f"{scratch}/{run}"), spark.createDataFrame(edits, "doc_id long, start int, end int, new string"), vocabulary)
        found.drop("chars_encoded").write.parquet(f"{scratch}/{into}")
        for r in found.collect():
            if r.doc_id in (0, 3, 12):
                old, at, parts = texts[r.doc_id] or "", 0, []
                for _, a, b, new in [e for e in edits if e[0] == r.doc_id]:
                    parts += [old[at:a], new]
                    at = b
                texts[r.doc_id] = "".join(parts) + old[at:]
                assert 0 < r.chars_encoded < 4000
            else:
                assert r.chars_encoded == 0
            assert r.text == texts[r.doc_id] and r.edits == "kept"
            assert sum(r.tree.tokens) == sum(len(vocabulary.encode(w)) for w in split_words(r.text or ""))


def test_many_edits_of_a_long_text_take_time_in_proportion():
    counts, took = T.WordCounts(read_vocabulary().encode), []
    for n in (4000, 32000):
        text = "some words here and there, 12 " * n
        tree, start = T.TokenTree.of(text, counts), perf_counter()
        T.apply_edits(text, tree, [(i * 30 + 5, i * 30 + 10, "edit") for i in range(n)])
        took.append(perf_counter() - start)
    assert took[1] < 24 * took[0]
