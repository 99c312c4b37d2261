"""The Pitman-Yor language model against a plain version that keeps its restaurants in dictionaries."""

from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest

from corvid.llm import exchange, pitman_yor as P
from corvid.llm.byte_text import hashes, mixed

KIND = "doc_id long, text string, learn boolean, score string"


def texts(n=60):
    random = np.random.default_rng(1)
    words = [f"w{int(i)}" for i in random.zipf(1.4, 6000) % 150]
    return [(i, " ".join(words[i * 40:i * 40 + int(random.integers(1, 40))]), i % 5 > 0, "s") for i in range(n)]


def tokens(text):
    return [*"".join(c.lower() if c.isascii() else c for c in text or "").split(), None]


def name(word):
    data = np.frombuffer((word or "").encode(), np.uint8)
    return P.END if word is None else hashes(data, np.array([0]), np.array([len(data)]))[0]


def plain_scores(rows, sweeps, kept):
    """Scores, and the sum of all words' probabilities after one of them."""
    pairs, single = Counter(), Counter()
    for _, text, learn, _ in rows:
        if learn:
            all_ = tokens(text)
            single.update(all_)
            pairs.update(zip([None, *all_], all_))
    draw = lambda n, weight, d, seed: int(P.tables_for(np.array([n]), np.array([weight]), d, np.array([seed], np.uint64))[0])
    share = lambda counts: P._discount(sum(n == 1 for n in counts.values()), sum(n == 2 for n in counts.values()))
    seed = lambda u, w, k: mixed(np.array([name(u)]) * np.uint64(3) + name(w))[0] + np.uint64(k)
    d, samples, chance, opened = share(pairs), [], None, None
    for k in range(sweeps + 1):
        tables = {(u, w): 1 if n == 1 or not k else draw(n, (1 + d * opened[u]) * chance(w), d, seed(u, w, k)) for (u, w), n in pairs.items()}
        sent, now = Counter(), defaultdict(int)
        for (u, w), t in tables.items():
            sent[w] += t
            now[u] += t
        weight = (1 + own * sum(above.values())) / (len(single) + 1) if k else None
        above = {w: draw(n, weight, own, name(w) + np.uint64(k)) if k else 1 for w, n in sent.items()}
        own = share(sent)
        rest, total = (1 + own * sum(above.values())) / (len(single) + 1), 1 + sum(sent.values())
        chance = lambda w, s=sent, a=above, o=own, r=rest, m=total: (s.get(w, 0) - o * a.get(w, 0) + r) / m
        opened = now
        after = lambda u, w, t=tables, n=now, c=chance: (pairs[u, w] - d * t.get((u, w), 0) + (1 + d * n[u]) * c(w)) / (1 + single[u])
        samples.append(after)
    mean = lambda u, w: sum(f(u, w) for f in samples[-kept:]) / kept
    scores = {i: sum(log10(mean(u, w)) for u, w in zip([None, *tokens(text)], tokens(text))) for i, text, _, _ in rows}
    return scores, single, sum(mean("w1", w) for w in [*single, "never seen"])


@pytest.mark.parametrize("chunk,task", [(1 << 21, 1 << 20), (100, 64)])
def test_scores_equal_the_plain_model(spark, monkeypatch, chunk, task):
    monkeypatch.setattr(P, "CHUNK_TOKENS", chunk)
    monkeypatch.setattr(exchange, "TASK_KEYS", task)
    rows = texts()
    scores, single, whole = plain_scores(rows, 3, 2)
    found = {r.doc_id: r for r in P.score_texts(spark, spark.createDataFrame(rows, KIND).repartition(3)).collect()}
    assert whole == pytest.approx(1) and len(found) == len(rows)
    n = sum(single.values())
    for i, text, _, _ in rows:
        r, all_ = found[i], tokens(text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(all_), sum(single[w] > 0 for w in all_), n)
        assert r.base_score == pytest.approx(sum(log10((single[w] + 0.1) / (n + 0.1 * (len(single) + 1))) for w in all_))
        assert r.score == pytest.approx(scores[i])


def test_tables_follow_the_weight_of_seatings():
    """All seatings of a few customers, weighed by the restaurant's rule."""
    def seatings(sizes, n, weight):
        if not n:
            yield len(sizes), weight
            return
        yield from seatings((*sizes, 1), n - 1, weight * 0.7)
        for i, size in enumerate(sizes):
            yield from seatings((*sizes[:i], size + 1, *sizes[i + 1:]), n - 1, weight * (size - 0.6))
    found = P.tables_for(np.full(200_000, 6), np.full(200_000, 0.7), 0.6, np.arange(200_000, dtype=np.uint64))
    weights = np.zeros(7)
    for tables, weight in seatings((), 6, 1.0):
        weights[tables] += weight
    assert np.bincount(found, minlength=7) / len(found) == pytest.approx(weights / weights.sum(), abs=0.005)


def test_many_customers_take_tables_like_one_by_one():
    random, n, d, weight = np.random.default_rng(2), 3000, 0.5, 2.0
    found = P.tables_for(np.full(2000, n), np.full(2000, weight), d, np.arange(2000, dtype=np.uint64))
    tables = P.tables_for(np.full(2000, P.EXACT), np.full(2000, weight), d, np.arange(2000, dtype=np.uint64)).astype(float)
    for seated in range(P.EXACT, n):
        tables += random.random(2000) < weight / (weight + seated - d * tables)
    assert found.min() >= 1 and found.mean() == pytest.approx(tables.mean(), rel=0.03)


def test_odd_rows(spark):
    score = lambda rows: [r.asDict() for r in P.score_texts(spark, spark.createDataFrame(rows, KIND)).orderBy("doc_id").collect()]
    assert score([]) == []
    nothing = score([(1, "a b", False, None), (None, None, None, None)])
    assert [r["n_tokens"] for r in nothing] == [1, 3] and all(r["train_tokens"] == r["n_known"] == r["score"] == 0 for r in nothing)
    found = score([(1, "A\tb\n", True, None), (1, "a b", True, None), (2, "", True, None), (3, None, False, None), (4, "é " * 5000, False, None)])
    assert found[0]["score"] == found[1]["score"] and found[2]["score"] == found[3]["score"]
    assert [r["n_tokens"] for r in found] == [3, 3, 1, 1, 5001] and found[0]["train_tokens"] == 7
