"""Hard negatives against a comparison of all rows."""

from math import floor

import numpy as np
import pytest

from corvid.llm import hard_negatives as H

KIND = "vec_id long, label int, embedding array<float>, slot string"


def expected(rows, how):
    rows = [(i, label, [floor(256 * x) for x in v]) for i, label, v, _ in rows]
    out = []
    for a, label, v in rows:
        if a % 10:
            continue
        scored = sorted((-sum(map(int.__mul__, v, w)), i, l) for i, l, w in rows if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:how.positives]:
            fits = [x for x in scored if x[2] != label and how.lowest * -s <= 100 * -x[0] <= how.highest * -s]
            out += [(a, p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(fits[:how.negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("block,how", [(4096, H.Mining()), (3, H.Mining(4, 3, 10, 95))])
def test_windows_hold_the_best_of_all_rows(spark, monkeypatch, block, how):
    monkeypatch.setattr(H, "ANCHORS", block)
    monkeypatch.setattr(H, "ROWS", 16)
    random = np.random.default_rng(3)
    middle = random.normal(size=(4, 6))
    rows = [(i, int(random.integers(3)), [float(np.float32(x)) for x in middle[i % 4] + random.normal(size=6) / 2], "s") for i in range(150)]
    rows += [(i, i % 3, rows[20][2], "s") for i in range(200, 240)]       # equal vectors, so equal scores
    df = spark.createDataFrame(rows, KIND).repartition(6)
    assert sorted(map(tuple, H.mine(spark, df, df.where("vec_id % 10 = 0"), how).collect())) == expected(rows, how)


def test_odd_rows_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(1, 0, [1.0, 0.0]), (2, 0, [1.0, 0.5]), (3, 1, [0.5, 0.0]), (4, None, [0.5, 0.0]), (5, 1, None), (6, 1, [nan, 1.0]),
           (7, 1, [0.5, None]), (8, 1, [0.5, inf]), (9, 1, []), (10, 1, [0.5, 0.0, 0.0]), (None, 1, [0.5, 0.0]), (11, 1, [0.0, 0.0])]
    df = spark.createDataFrame([(*r, "s") for r in odd], KIND)
    assert [tuple(r) for r in H.mine(spark, df, df.where("vec_id = 1")).collect()] == [(1, 2, 1, 3, 65536, 32768)]
    again = df.where("vec_id = 1").union(df.where("vec_id = 1"))
    assert H.mine(spark, df, again).count() == 1
    assert H.mine(spark, df.limit(0), df).count() == 0 and H.mine(spark, df, df.limit(0)).count() == 0
