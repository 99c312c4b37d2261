import os

import pytest

from corvid.operators import clustering as C, postings as P, sampling
from corvid.operators.terms import LANGUAGES
from corvid.plans import qa


def _postings(spark, rows):
    return spark.createDataFrame(rows, "posting_type INT, id BIGINT, accepted_answer BIGINT, "
                                       "parent_id BIGINT, score BIGINT, tag STRING")


def _points(spark, xy):
    return spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(xy)], "id BIGINT, x BIGINT, y BIGINT")


def test_scores_and_points_from_postings(spark):
    rows = [(1, 1, None, None, 0, "Java"), (1, 2, None, None, 0, "JavaScript"),
            (1, 3, None, None, 0, "PHP"), (1, 4, None, None, 0, "Java"),
            (1, 11, None, None, 0, "Scala"), (1, 12, None, None, 0, "java"),
            (1, 13, None, None, 0, "Java PHP"), (1, 14, None, None, 0, None),
            (3, 20, None, None, 0, "Java")]
    answers = {1: [1, 5, 10], 2: [2, 4, 6], 3: [8, 10, 12], 4: [20, 30, 40], 12: [3], 13: [3], 14: [3]}
    aid = 100
    for q, scores in answers.items():
        for s in scores:
            rows.append((2, aid, None, q, s, None))
            aid += 1
    rows += [(2, 200, None, None, 99, None), (2, 201, None, 999, 98, None), (2, 202, None, 20, 97, None)]
    posts = _postings(spark, rows)
    hs = {r["id"]: r["high_score"] for r in P.high_score(posts).collect()}
    assert hs == {1: 10, 2: 6, 3: 12, 4: 40, 12: 3, 13: 3, 14: 3}
    pts = sorted(tuple(r) for r in P.question_vectors(posts, 50000, ["JavaScript", "Java", "PHP"]).collect())
    assert pts == [(1, 50000, 10), (2, 0, 6), (3, 100000, 12), (4, 50000, 40)]
    assert sorted(r["id"] for r in P.orphan_answers(posts).collect()) == [200, 201, 202]
    assert sorted(r["id"] for r in P.unanswered_questions(posts).collect()) == [11]


def test_fixture_converges_in_two_updates(spark, scratch):
    pts = _points(spark, [(50000, 10), (0, 6), (100000, 12), (50000, 40)])
    weighted = C.weighted_points(pts)
    seeds = [(0, 6), (50000, 10), (100000, 12)]
    fit = C.fit(weighted, seeds, f"{scratch}/state")
    assert fit.centroids == [(0, 6), (50000, 25), (100000, 12)]
    assert fit.iterations == 2 and fit.converged
    shifts = {}
    for r in C.trace_frame(spark, f"{scratch}/state").collect():
        shifts[r["iteration"]] = shifts.get(r["iteration"], 0) + r["shift"]
    assert shifts == {1: 225, 2: 0}
    report = sorted(tuple(r) for r in C.cluster_report(weighted, fit.centroids, 50000,
                                                        ["JavaScript", "Java", "PHP"]).collect())
    assert report == [(0, "JavaScript", 100.0, 1, 6), (1, "Java", 100.0, 2, 25), (2, "PHP", 100.0, 1, 12)]


def test_restart_resumes_from_last_finished_update(spark, scratch):
    import random
    rnd = random.Random(7)
    pts = _points(spark, [(50000 * rnd.randint(0, 2), rnd.randint(-50, 500)) for _ in range(300)])
    weighted = C.weighted_points(pts)
    seeds = [(0, 0), (0, 100), (50000, 0), (50000, 100), (100000, 0), (100000, 100)]
    whole = C.fit(weighted, seeds, f"{scratch}/whole", eta=1)
    part = C.fit(weighted, seeds, f"{scratch}/parts", eta=1, stop_after=1)
    assert not part.finished and part.iterations == 1
    resumed = C.fit(weighted, seeds, f"{scratch}/parts", eta=1)
    assert resumed.finished and resumed.centroids == whole.centroids
    assert resumed.iterations == whole.iterations
    again = C.fit(weighted, seeds, f"{scratch}/parts", eta=1)
    assert again.centroids == whole.centroids and again.iterations == whole.iterations


def test_shift_equal_to_eta_is_not_converged(spark, scratch):
    # one update moves one centroid by exactly sqrt(20); eta 20 needs another update
    pts = _points(spark, [(2, 4)])
    fit = C.fit(C.weighted_points(pts), [(0, 0)], f"{scratch}/state", eta=20, max_iter=5)
    assert fit.iterations == 2 and fit.centroids == [(2, 4)]


def test_means_truncate_and_ties_go_to_lowest_cluster(spark):
    pts = _points(spark, [(0, -3), (0, -4)])
    assert C.update(C.weighted_points(pts), [(0, 0), (0, 0)]) == [(0, -3), (0, 0)]
    far = _points(spark, [(0, 0), (700000, 0)])
    d = {r["id"]: r["dist2"] for r in C.assign(far, [(0, 0)]).collect()}
    assert d == {0: 0, 1: 490000000000}


def test_report_modes_differ_on_mixed_cluster(spark):
    weighted = C.weighted_points(_points(spark, [(0, 1), (0, 2), (1, 9)]))
    default = C.cluster_report(weighted, [(0, 0)], 1, LANGUAGES).collect()[0]
    assert (default["lang"], round(default["lang_percent"], 2), default["size"]) == ("JavaScript", 66.67, 3)
    compat = C.cluster_report(weighted, [(0, 0)], 1, LANGUAGES, compat=True).collect()[0]
    assert (compat["lang"], compat["lang_percent"]) == ("Java", 0.0)


def test_median_truncates_toward_zero(spark):
    for ys, want in [([1, 2], 1), ([-4, -3], -3), ([5, 1, 3], 3), ([7], 7)]:
        weighted = C.weighted_points(_points(spark, [(0, y) for y in ys]))
        assert C.cluster_report(weighted, [(0, 0)], 50000, LANGUAGES).collect()[0]["median_score"] == want


def test_second_fixture_report(spark):
    pts = _points(spark, [(450000, 39), (500000, 31), (500000, 55), (150000, 1), (150000, 2),
                          (150000, 10), (150000, 22)])
    rows = C.cluster_report(C.weighted_points(pts), [(500000, 13), (150000, 10)], 50000, LANGUAGES)
    got = {r["lang"]: (round(r["lang_percent"], 2), r["size"], r["median_score"]) for r in rows.collect()}
    assert got == {"Python": (100.0, 4, 6), "Scala": (66.67, 3, 39)}
    compat = C.cluster_report(C.weighted_points(pts), [(500000, 13), (150000, 10)], 50000, LANGUAGES, True)
    assert {r["lang"]: r["lang_percent"] for r in compat.collect()}["Scala"] == 0.0


def test_distance_matrix_is_symmetric(spark):
    cents = C.centroid_frame(spark, [(0, 0), (3, 4), (6, 8)])
    d = {(r["cluster_a"], r["cluster_b"]): r["dist2"] for r in C.distance_matrix(cents).collect()}
    assert len(d) == 9 and d[(0, 1)] == d[(1, 0)] == 25 and d[(2, 2)] == 0 and d[(0, 2)] == 100


def test_seed_sampling_checks(spark):
    pts = _points(spark, [(0, i) for i in range(5)] + [(50000, i) for i in range(2)])
    with pytest.raises(ValueError):
        sampling.sample_stratified(pts, [0, 50000], k=3)
    with pytest.raises(Exception, match="stratum"):
        sampling.sample_stratified(pts, [0, 50000], k=6).collect()
    ok = sampling.sample_stratified(pts, [0, 50000], k=4).orderBy("cluster").collect()
    assert [r["x"] for r in ok] == [0, 0, 50000, 50000] and [r["cluster"] for r in ok] == [0, 1, 2, 3]
    with pytest.raises(Exception):
        sampling.sample_uniform(pts, k=8).collect()
    uni = sampling.sample_uniform(pts, k=7).collect()
    assert sorted(r["id"] for r in uni) == list(range(7))


def test_sample_with_replacement_is_repeatable(spark):
    pts = _points(spark, [(0, i) for i in range(2000)]).repartition(4)
    a = sorted(tuple(r) for r in sampling.sample_with_replacement(pts, 0.1, 0).collect())
    b = sorted(tuple(r) for r in sampling.sample_with_replacement(pts.repartition(7), 0.1, 0).collect())
    assert a == b and abs(len(a) - 200) <= 4 * 200 ** 0.5 + 1
    assert len(set(a)) < len(a)          # with replacement: some points drawn twice
    other = sorted(tuple(r) for r in sampling.sample_with_replacement(pts, 0.1, 1).collect())
    assert other != a


def test_sample_draw_counts_follow_the_fraction(spark):
    pts = _points(spark, [(0, i) for i in range(20000)])
    for fraction in (0.1, 1.5):
        n = sampling.sample_with_replacement(pts, fraction, 5).count()
        want = fraction * 20000
        assert abs(n - want) <= 4 * want ** 0.5 + 1


def test_answer_totals_on_empty_and_negative_input(spark):
    empty = _postings(spark, [(1, 1, None, None, 5, "Java")])
    row = P.answer_score_totals(empty).collect()[0]
    assert (row["n"], row["total"], row["max_score"], row["mean"], row["var_pop"]) == (0, 0, 0, None, None)
    neg = _postings(spark, [(2, 2, None, None, -5, None), (2, 3, None, 9, -2, None), (3, 4, None, 1, 50, None)])
    row = P.answer_score_totals(neg).collect()[0]
    assert (row["n"], row["total"], row["max_score"], row["mean"], row["var_pop"]) == (2, -7, -2, -3.5, 2.25)


def test_tag_statistics_keep_null_and_spelling(spark, scratch):
    rows = [(1, 1, None, None, 5, "Java"), (1, 2, None, None, 1, "java"), (1, 3, None, None, -1, None),
            (1, 4, None, None, 3, None), (1, 5, None, None, 2, " Java"), (2, 6, None, 3, 10, None),
            (2, 7, None, 4, 20, None), (2, 8, None, 99, 1000, None)]
    posts = _postings(spark, rows)
    assert {r["tag"]: r["n"] for r in P.tag_counts(posts).collect()} == {"Java": 1, "java": 1, None: 2, " Java": 1}
    means = {r["tag"]: (r["n_answers"], r["mean_answer_score"]) for r in P.tag_mean_answer_score(posts).collect()}
    assert means == {None: (2, 15.0)}
    ranked = {r["answer_id"]: r["rank"] for r in P.rank_answers_per_question(
        _postings(spark, [(1, 1, None, None, 0, None)] + [(2, 10 + i, None, 1, s, None)
                                                          for i, s in enumerate([5, 7, 5, 9, 7])]),
        f"{scratch}/rank").collect()}
    assert ranked == {13: 1, 11: 2, 14: 3, 10: 4, 12: 5}
    best = P.best_answer_per_question(_postings(spark, [(1, 1, None, None, 0, None), (2, 30, None, 1, 4, None),
                                                        (2, 20, None, 1, 4, None), (2, 40, None, 1, -1, None)]))
    assert [tuple(r) for r in best.collect()] == [(1, 20, 4)]


def test_rank_spans_many_ranges_for_one_question(spark, scratch):
    import random
    rnd = random.Random(3)
    rows = [(1, 1, None, None, 0, None), (1, 2, None, None, 0, None)]
    scores = {}
    for i in range(3000):
        qid = 1 if i % 10 else 2          # question 1 holds nine tenths of the answers
        sc = rnd.randint(-3, 3)
        rows.append((2, 100 + i, None, qid, sc, None))
        scores.setdefault(qid, []).append((-sc, 100 + i))
    want = {aid: r + 1 for q, lst in scores.items() for r, (_, aid) in enumerate(sorted(lst))}
    got = P.rank_answers_per_question(_postings(spark, rows), f"{scratch}/rank", ranges=16)
    assert {r["answer_id"]: r["rank"] for r in got.collect()} == want
    parts = spark.read.parquet(f"{scratch}/rank/answers_by_range").where("qid = 1").select("part").distinct().count()
    assert parts > 8


def test_unfinished_update_folder_is_kept_and_skipped(spark, scratch):
    import os
    pts = _points(spark, [(50000, 10), (0, 6), (100000, 12), (50000, 40)])
    weighted = C.weighted_points(pts)
    seeds = [(0, 6), (50000, 10), (100000, 12)]
    state = f"{scratch}/state"
    first = C.fit(weighted, seeds, state, stop_after=1)
    # an update folder left unfinished by a stopped writer: no data files, only temporary output
    os.makedirs(f"{state}/trace/iteration=2/attempt=0/_temporary/0")
    done = C.fit(weighted, seeds, state)
    assert first.iterations == 1 and done.iterations == 2 and done.centroids == [(0, 6), (50000, 25), (100000, 12)]
    assert os.path.isdir(f"{state}/trace/iteration=2/attempt=0/_temporary")
    assert sorted(r["iteration"] for r in C.trace_frame(spark, state).collect()) == [1, 1, 1, 2, 2, 2]


def test_rank_range_count_follows_the_answer_count(spark, scratch):
    rows = [(1, 1, None, None, 0, None)] + [(2, 100 + i, None, 1, i % 5, None) for i in range(3000)]
    got = P.rank_answers_per_question(_postings(spark, rows), f"{scratch}/rank", rows_per_range=100)
    ranks = sorted(r["rank"] for r in got.collect())
    assert ranks == list(range(1, 3001))
    parts = spark.read.parquet(f"{scratch}/rank/answers_by_range").select("part").distinct().count()
    assert parts >= 25


def test_fits_advance_together_like_alone(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.001")
    found = {r["k"]: r for r in qa.choose_cluster_count(spark, path, f"{scratch}/all", ks=(45, 15)).collect()}
    assert set(found) == {15, 45}
    for k, row in found.items():
        weighted, alone = qa._fit(spark, path, f"{scratch}/{k}", 50000, k, 42, 20.0, 120, None)
        assert (row["updates"], row["converged"]) == (alone.iterations, alone.converged)
        points = [tuple(p) for p in weighted.collect()]
        assert row["total_dist2"] == sum(w * min((x - a)**2 + (y - b)**2 for a, b in alone.centroids) for x, y, w in points)
    again = qa.choose_cluster_count(spark, path, f"{scratch}/all", ks=(15, 45)).collect()
    assert {r["k"]: r for r in again} == found
