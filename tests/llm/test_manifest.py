"""The Merkle manifest against a plain construction, with blocks small enough that trees take several rounds."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from corvid.llm import merkle

KIND = "key long, group string, leaf string, extra string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and for each node the siblings of every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 3 * 3
            paths[i].append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 3])))
            at[i] = place // 3
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for key, group, leaf, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(group, []).append((key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    below = {g: tree([leaf for _, leaf in groups[g]]) for g in names}
    root, above = tree([below[g][0] for g in names])
    return sorted((key, leaf, below[g][0], root, own + above[i]) for i, g in enumerate(names)
                  for (key, leaf), own in zip(groups[g], below[g][1]))


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_is_the_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3**levels)
    rows = [(i, "big", h(str(i)), "x") for i in range(83)]
    rows += [(i, f"s{i % 5}", h("s", str(i)), None) for i in range(100, 117)]
    rows += [(7, None, h("alone"), "y"), (1, "é", h("a"), ""), (2, "z", h("b"), ""), (2, "z", h("c"), "")]
    found = merkle.build_manifest(spark, spark.createDataFrame(rows, KIND).repartition(5)).withColumn("to", merkle.folded("leaf", "path"))
    found = found.collect()
    got = sorted((r.row.key, r.leaf, r.subroot, r.root, [(s.left, s.right) for s in r.path]) for r in found)
    assert got == expected(rows)
    assert all(r.to == r.root for r in found)
    assert sorted(str(r.row.extra) for r in found) == sorted(str(r[3]) for r in rows)


def test_changed_rows_do_not_fold_to_the_root(spark):
    rows = spark.createDataFrame([(i, "a", h(str(i)), h(str(i if i % 2 else -i))) for i in range(1, 20)], KIND)
    found = merkle.build_manifest(spark, rows).withColumn("ok", merkle.folded("row.extra", "path") == F.col("root")).collect()
    assert {r.row.key for r in found if r.ok} == set(range(1, 20, 2))


def test_odd_rows(spark):
    assert merkle.build_manifest(spark, spark.createDataFrame([], KIND)).count() == 0
    [one] = merkle.build_manifest(spark, spark.createDataFrame([(None, None, h("x"), None)], KIND)).collect()
    assert one.leaf == one.subroot == one.root == h("x") and one.path == []
    same = merkle.build_manifest(spark, spark.createDataFrame([(None, "a", h("x"), None)] * 4, KIND)).collect()
    assert len(same) == 4 and {r.root for r in same} == {h(h(h("x") * 3), h(h("x")))}


def test_row_digest_separates_values(spark):
    rows = spark.createDataFrame([("ab", None, 1), ("a", "b", 12), (None, "é", None)], "x string, y string, n long")
    found = [r[0] for r in rows.select(merkle.row_digest([F.col(c) for c in rows.columns])).collect()]
    assert found == [h("2:ab-1:1"), h("1:a1:b2:12"), h("-2:é-")]
