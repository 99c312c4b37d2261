"""Each operation against a plain version of it, on small made-up rows with nulls, repeats and ties."""
import base64
import gzip
import glob
import hashlib
import itertools
import json
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from corvid.llm import (byte_pairs, language_mixture, line_quality, mixing, nearest_vectors, ngram_join, quality_rules,
                        token_trees, tokenizers, web_archives)
from corvid.llm.common import keep

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, word string"


def made_up(n=120, seed=3):
    """Texts of random words, some of them null, empty, very long, repeated or with a few words changed."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    texts = [None, "", " \n\t", "one", "one two", "One TWO", "x" * 3000, "a b " * 4000]
    while len(texts) < n:
        text = [rng.choice(words) for _ in range(rng.randint(3, 150))]
        texts.append(" ".join(text))
        for _ in range(rng.choice([0, 0, 1, 4])):
            copy = list(text)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("\n".join([" ".join(copy[:9]), " ".join(copy[9:])]))
    return texts


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", None if i % 5 == 0 else f"s{i % 4}", len(t or ""), "clash", "clash")
                                  for i, t in enumerate(texts)], DOCS)


def groups_by_hand(texts, words, percent):
    sets = {}
    for i, text in enumerate(texts):
        w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j:j + words]) for j in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_texts_form_the_same_groups_as_all_pairs(spark, words, percent):
    texts = made_up()
    found = ngram_join.group_similar(spark, documents(spark, texts), ngram_join.Similarity(words, percent))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == groups_by_hand(texts, words, percent)


def test_near_duplicates_are_dropped_row_by_row(spark):
    text = {c: " ".join(f"{c}{i}" for i in range(40)) for c in "abcde"}
    rows = [(1, text["a"]), (0, text["a"] + " more"), (1, text["b"]), (2, text["c"]), (2, text["c"]), (None, text["d"]), (None, text["d"]),
            (None, text["e"]), (3, text["e"]), (4, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = Counter(map(tuple, corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()))
    assert left == Counter([rows[1], rows[2], rows[3], rows[5], rows[8], rows[9], rows[10]])


def test_encoding_equals_the_library_and_decodes_to_the_text(spark):
    texts = [*made_up(40), "it's 12,5 %　a\x1c\x85b  c \n\n d", "'S don't ", "日本語 😀"]
    vocabulary = tokenizers.read_vocabulary()
    library = tiktoken.Encoding("test", pat_str=tokenizers.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    encoded = keep(spark, byte_pairs.encode_texts(spark, documents(spark, texts), vocabulary), "encoded")
    rows = encoded.select("doc_id", "tokens", byte_pairs.decode_tokens("tokens", vocabulary)).collect()
    assert len(rows) == len(texts)
    for i, tokens, decoded in rows:
        assert np.frombuffer(tokens, "<u4").tolist() == library.encode_ordinary(texts[i] or "")
        assert bytes(decoded).decode() == (texts[i] or "")


def test_token_trees_follow_random_edits():
    vocabulary, rng = tokenizers.read_vocabulary(), random.Random(1)
    counts = token_trees.WordCounts(vocabulary.encode)
    for text in made_up(60):
        text = text or ""
        tree = token_trees.TokenTree.of(text, counts)
        for _ in range(5):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 5, 400]))
            new = rng.choice(["", " ", "\n", "'s", "x y", "9" * 9, " the cat" * 90])
            text = text[:start] + new + text[end:]
            tree.edit(text, [(start, end, new)])
            assert tree.total == sum(counts[w] for w in tokenizers.split_words(text))


def test_token_trees_follow_edits_at_every_segment_boundary(monkeypatch):
    monkeypatch.setattr(token_trees, "SEGMENT", 1)
    counts, rng = token_trees.WordCounts(tokenizers.read_vocabulary().encode), random.Random(2)
    pieces = ["'", "r", "e", "l", "v", "you", " ", " ", "\n", "7", "."]
    for text in ["you'r", "a \n b", *("".join(rng.choices(pieces, k=9)) for _ in range(300))]:
        for start in range(len(text) + 1):
            for end in {start, min(start + 2, len(text))}:
                for new in ("", "e", "l", " ", "\n", "'", "x y"):
                    tree = token_trees.TokenTree.of(text, counts)
                    edited = token_trees.apply_edits(text, tree, [(start, end, new)])
                    now = token_trees.TokenTree.of(edited, counts)
                    assert tree.total == now.total, (text, start, end, new)


@pytest.mark.parametrize("block, per_archive", [(4 << 20, 64), (600, 2)])
def test_archives_give_back_every_page(spark, monkeypatch, block, per_archive):
    monkeypatch.setattr(web_archives, "BLOCK_BYTES", block)
    monkeypatch.setattr(web_archives, "BLOCKS_PER_ARCHIVE", per_archive)
    html = ["<p>é</p>", None, "", "same", "same", "a\r\n\r\nb\x00", "z" * 200_000, "same"]
    pages = spark.createDataFrame([(10 - i, None if i == 2 else f"http://h/{i} x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    from corvid.session import run_folder
    folder = run_folder(spark, "test-archives")
    web_archives.write_streamed_archives(web_archives.warc_records(spark, pages), f"{folder}/a")
    web_archives.normalise_archives(spark, f"{folder}/a", f"{folder}/b")
    first, want = {}, set()
    for i, h in sorted((10 - i, (h or "").encode()) for i, h in enumerate(html)):
        digest = base64.b32encode(hashlib.sha1(h).digest()).decode()
        source = first.setdefault(digest, i)
        want.add((i, len(h), digest, "response" if source == i else "revisit", None if source == i else source))
    assert {tuple(r) for r in web_archives.read_archives(spark, f"{folder}/b").collect()} == want
    at = folder.removeprefix("file:")
    for path in glob.glob(f"{at}/b/archive=*"):
        data, index = (open(glob.glob(f"{path}/part={p}/part*")[0], "rb").read() for p in ("records", "index"))
        for line in map(json.loads, gzip.decompress(index).splitlines()):
            record = gzip.decompress(data[line["offset"]:line["offset"] + line["length"]])
            assert record.startswith(b"WARC/1.1") and line["record"].encode() in record


def test_mix_reaches_targets_within_the_repeat_limit(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 30), ["big", "big", "big", "mid", "small", None][i % 6] if i > 20 else "tiny") for i in range(1500)]
    docs = spark.createDataFrame([*rows, (9999, None, "empty")], "doc_id long, text string, source string")
    sized = keep(spark, docs.select("doc_id", "source", mixing.words_in("text").alias("mix_size")), "sizes")
    plan = {r["source"]: r for r in mixing.plan_mix(spark, sized).collect()}
    size, weight = {s: p["source_size"] for s, p in plan.items()}, dict(zip(["big", "empty", "mid", "small", "tiny", None], [1, 2, 3] * 2))
    target = dict.fromkeys(size, 0.0)
    while (left := sum(size.values()) - sum(target.values())) > 1e-6:        # share out, stop, share out the excess
        free = [s for s in size if target[s] < 3 * size[s] - 1e-9]
        target |= {s: min(3 * size[s], target[s] + left * weight[s] / sum(weight[x] for x in free)) for s in free}
    assert {s: pytest.approx(t, abs=1e-3) for s, t in target.items()} == {s: p["target"] for s, p in plan.items()}
    taken = Counter()
    copies = mixing.mixed_documents(spark, docs).collect()
    for r in copies:
        taken[r["source"]] += len(WORDS.findall(r["text"] or ""))
    assert all(abs(taken[s] - t) <= 0.03 * t + 30 for s, t in target.items())
    assert max(Counter(r["doc_id"] for r in copies).values()) <= 3


def test_statistics_equal_plain_counts_and_rules_find_bad_texts(spark):
    texts = [*made_up(), *["fine words here and there in a row\n" * 2 + " ".join(map(str, range(i, i + 90))) for i in range(60)],
             *[" ".join(f"w{j}$$" for j in range(i, i + 80)) for i in range(60)]]
    labels = spark.createDataFrame([(i, 0 if "$$" in (t or "") else 1) for i, t in enumerate(texts)], "doc_id long, quality int")
    for r in quality_rules.judge_documents(spark, documents(spark, texts), labels).collect():
        text = texts[r["doc_id"]] or ""
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert r["kept"] == (not r["base_failed"] and "$$" not in text)


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(20, 8)), 30, 0) + 0.1 * rng.normal(size=(600, 8))
    vectors[100:160] = vectors[100]                     # one vector many times: ties go to the smaller id
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_vectors.nearest(spark, table, table.where("vec_id % 50 = 0 OR vec_id > 999")).collect()
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    right = 0
    for q in range(0, 600, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        want = np.lexsort((np.arange(600), -near))[:5].tolist()
        right += len(set(want) & {r["vec_id"] for r in found if r["query_id"] == q})
    assert len(found) == 60 and right >= 54
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 100] == [101, 102, 103, 104, 105]
    assert nearest_vectors.nearest(spark, table.limit(0), table).count() == 0


def test_equal_queries_share_an_answer(spark, monkeypatch):
    from corvid.llm import common
    vectors = [(i, [1.0, -0.0 if i % 2 else 0.0]) for i in range(30)] + [(i, [float(i), 1.0]) for i in range(30, 40)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    for frequent in (1, 1000):          # no vector counts as frequent, or all do
        monkeypatch.setattr(common, "FREQUENT", frequent)
        found = {}
        for r in nearest_vectors.nearest(spark, table, table).collect():
            found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
        assert all(found[i] == dict(enumerate([x for x in range(6) if x != i][:5], 1)) for i in range(30)) and len(found) == 40


def test_short_lists_dont_shorten_results(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "LIST_LENGTH", 1)          # every vector is alone in its list
    vectors = np.random.default_rng(6).normal(size=(60, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    for rows, hits in ((60, 5), (4, 3)):
        some = table.where(f"vec_id < {rows}")
        assert Counter(r["query_id"] for r in nearest_vectors.nearest(spark, some, some).collect()) == dict.fromkeys(range(rows), hits)


def test_marginals_equal_all_labellings():
    rng = np.random.default_rng(5)
    first = np.array([0, 1, 5, 7])
    good, link = rng.normal(size=10) * 3, rng.normal(size=(2, 2)) * 2
    want, pairs = np.zeros(10), np.zeros((2, 2))
    for a, b in zip(first, [*first[1:], 10]):
        total = 0.0
        for states in itertools.product((0, 1), repeat=b - a):
            steps = list(zip(states, states[1:]))
            weight = np.exp(sum(good[a + i] for i, s in enumerate(states) if s) + sum(link[s] for s in steps))
            total += weight
        for states in itertools.product((0, 1), repeat=b - a):
            steps = list(zip(states, states[1:]))
            weight = np.exp(sum(good[a + i] for i, s in enumerate(states) if s) + sum(link[s] for s in steps)) / total
            want[a:b] += weight * np.array(states)
            for s in steps:
                pairs[s] += weight
    found, found_pairs = line_quality.marginals(good, link, first)
    assert np.allclose(found, want) and np.allclose(found_pairs, pairs)


def test_fitting_takes_whole_texts_up_to_a_number_of_lines(spark):
    docs = spark.createDataFrame([(i, "a\n" * (50 if i == 3 else i % 4)) for i in range(20)] + [(20, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(21)] + [(4, 1)], "doc_id long, quality int")
    size = {i: i % 4 + 1 for i in range(20)} | {3: 51, 20: 1}
    everything = {r["doc_id"]: r["good"] for r in line_quality.choose_labelled(docs, labels, 100, 1000).collect()}
    assert everything == {i: i % 2 for i in range(21) if i != 4}
    few = [r["doc_id"] for r in line_quality.choose_labelled(docs, labels, 100, 30).collect()]
    assert 26 < sum(size[i] for i in few) <= 30 and 3 not in few
    assert line_quality.choose_labelled(docs, labels, 7, 1000).count() == 7


def likeliest_language(segments):
    """The mixture of one text by plain loops: all languages first, then fewer as long as that is no loss."""
    def fit(chosen, weights):
        for _ in range(language_mixture.ROUNDS):
            parts = [[weights[j] * np.exp(s[j] - max(s)) if j in chosen else 0.0 for j in range(len(s))] for s in segments]
            weights = [sum(p[j] / sum(p) for p in parts) / len(segments) for j in range(len(weights))]
        return weights, sum(np.log(sum(weights[j] * np.exp(s[j] - max(s)) for j in chosen)) for s in segments)

    chosen = set(range(len(segments[0])))
    weights, fitness = fit(chosen, [1 / len(chosen)] * len(chosen))
    penalty = language_mixture.PENALTY * 0.5 * np.log(len(segments) + 1)
    while len(chosen) > 1:
        fewer = chosen - {min(chosen, key=lambda j: weights[j])}
        start = [weights[j] + 1e-6 if j in fewer else 0.0 for j in range(len(weights))]
        tried, fits = fit(fewer, [x / sum(start) for x in start])
        if fits < fitness - penalty:
            break
        chosen, weights, fitness = fewer, tried, fits
    return weights


def test_mixtures_equal_plain_loops():
    rng = np.random.default_rng(8)
    lengths = [1, 2, 9, 30]
    texts = [rng.normal(size=(n, 4)) * 2 + 4 * np.eye(4)[rng.integers(0, 2 if n > 9 else 4, n)] for n in lengths]
    found = language_mixture.mixture(np.concatenate(texts).astype(np.float32), np.cumsum([0, *lengths[:-1]]))
    for text, weights in zip(texts, found):
        assert np.allclose(weights, likeliest_language(text.astype(np.float32).astype(float).tolist()), atol=1e-5)
    assert (found[-1] > 0).sum() == 2


def test_models_learn_and_empty_tables_pass(spark):
    texts = [("the cat and the dog were on the hill " * 3, "en"), ("le chat et le chien sur la colline " * 3, "fr")] * 20
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(texts)], "doc_id long, text string, lang string")
    languages = language_mixture.learn_languages(docs)
    asked = spark.createDataFrame([(0, "the dog and the cat"), (1, "le chien et le chat"), (2, None), (3, "12 !")], "doc_id long, text string")
    rows = {r["doc_id"]: r["lang_pred"] for r in language_mixture.identify_languages(asked, languages).collect()}
    assert rows == {0: "en", 1: "fr", 2: "und", 3: "und"}

    bad = spark.createDataFrame([(i, "SPAM!! " * 9 if i % 2 else "A calm line of text.\nAnd one more.") for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, (i + 1) % 2) for i in range(0, 40)], "doc_id long, quality int")
    model = line_quality.learn_line_quality(bad, labels)
    assert all((r["quality_score"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in line_quality.score_documents(bad, model).collect())

    none, no_labels = documents(spark, ["x"]).limit(0), labels.limit(0)
    assert language_mixture.identify_languages(none, language_mixture.learn_languages(none)).count() == 0
    assert line_quality.score_documents(bad, line_quality.learn_line_quality(bad, no_labels)).count() == 60
    assert ngram_join.group_similar(spark, none).count() == 0
    assert byte_pairs.encode_texts(spark, none, tokenizers.read_vocabulary()).count() == 0
    assert mixing.mixed_documents(spark, none).count() == 0
    assert quality_rules.judge_documents(spark, none, no_labels).count() == 0
