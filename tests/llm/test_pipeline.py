"""All stages of the corpus pipeline on small tables."""

from glob import glob

import numpy as np
import pytest

import corpus_pipeline
from corvid.llm.common import number_rows
from corvid.session import shared_folder

KIND = "doc_id long, text string, lang string, source string, n_chars int, score string, row int, mix_size int, redacted string"
# Made up for the test: random strings like those of real credentials.
KEYS = ["aK9xQ2mZ7pL4vB8nR1tY", "ghp_x7Rk29LmQa81ZvTn53BcYd60WsEf", "7f3a9c0d5e1b8264af70c3d9", "zR8+Kq/3vTn5Xw1LmB7yPd2QfGh6JsAc"]


def land(spark, folder, rows):
    spark.createDataFrame(rows, KIND).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 20)) for i in range(40) if rows], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


def test_pipeline_keeps_one_clean_copy(spark, scratch):
    random = np.random.default_rng(5)
    prose = lambda: " ".join(f"word{int(i)} of" for i in random.integers(0, 5000, 40)) + ".\n"
    rows = [(i, prose(), "en", f"s{i % 2}", 9, "u", i, i, "u") for i in range(20)]
    rows += [(i, "$$$ ### BUY!!! " * 20, "en", "s0", 9, None, None, None, None) for i in range(20, 40)]
    rows += [(100 + i, rows[i][1], "en", "s1", 9, None, None, None, None) for i in range(5)] + [(3, rows[3][1], "en", "s1", 9, None, None, None, None)]
    rows += [(200, None, None, None, None, None, None, None, None), (None, prose(), "en", "s0", 9, None, None, None, None)]
    land(spark, scratch, rows)
    before = set(glob(f"{shared_folder(spark).removeprefix('file:')}/corvid/*"))
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == [c.split()[0] for c in KIND.split(", ")]
    kept = {r.doc_id: r for r in docs.collect()}
    assert not set(kept) & set(range(20, 40)) and not set(kept) & set(range(100, 105)) and len(set(kept) & set(range(20))) > 5
    assert all(r.mix_size == r.doc_id and r.score == r.redacted == "u" for i, r in kept.items() if i is not None and i < 20)
    made = set(glob(f"{shared_folder(spark).removeprefix('file:')}/corvid/*"))
    result = corpus_pipeline.run(spark, scratch)
    assert result.columns == ["doc_id", "n_tokens", "tokens"] and {r.doc_id for r in result.collect()} == set(kept)
    assert len(set(glob(f"{shared_folder(spark).removeprefix('file:')}/corvid/*")) - made) == 1 and made > before


def test_pipeline_of_no_documents(spark, scratch):
    land(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_rows_of_files_keep_their_numbers(spark, scratch):
    land(spark, scratch, [(i, str(i), *[None] * 7) for i in range(50)])
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    first, again = ({r.doc_id: r["no"] for r in df.select("doc_id", "no").collect()} for df in
                    (number_rows(spark, docs, "no"), number_rows(spark, docs, "no").repartition(3)))
    assert first == again and len(set(first.values())) == 50
    assert number_rows(spark, docs.union(docs), "no").select("no").distinct().count() == 100
