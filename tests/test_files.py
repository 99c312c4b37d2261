import glob
import os

import pytest
from pyspark.sql import functions as F

from corvid.sources import files
from corvid.sources.postings import POSTING_SCHEMA


def _postings(spark):
    rows = [(1, 1, None, None, 5, " Java "), (2, 2, None, 1, -3, None), (1, 3, 7, None, 0, ""),
            (1, 4, None, None, 1, 'say "hi", ok'), (2, 5, None, None, 2, "Java PHP")]
    return spark.createDataFrame(rows, POSTING_SCHEMA)


def test_csv_roundtrip_keeps_spaces_nulls_and_empty(spark, scratch):
    df = _postings(spark)
    back = files.csv_roundtrip(df, POSTING_SCHEMA, f"{scratch}/csv")
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])


def test_hash_layout_places_each_id_in_one_file(spark, scratch):
    df = spark.range(1000).select(F.lit(1).alias("posting_type"), F.col("id"))
    path = f"{scratch}/hash"
    files.hash_layout(df.union(df), "id", 4, path)
    parts = glob.glob(f"{path}/part-*")
    assert len(parts) == 4
    seen = {}
    for p in parts:
        for r in spark.read.parquet(p).select("id").distinct().collect():
            assert r["id"] not in seen
            seen[r["id"]] = p
    assert len(seen) == 1000


def test_range_layout_files_hold_disjoint_ranges(spark, scratch):
    df = spark.range(5000).select(F.col("id"))
    path = f"{scratch}/range"
    back = files.range_layout(df, "id", 8, path)
    parts = glob.glob(f"{path}/part-*")
    assert len(parts) == 8 and back.count() == 5000
    spans = sorted(spark.read.parquet(p).agg(F.min("id"), F.max("id")).collect()[0] for p in parts)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_gzip_text_roundtrip_keeps_odd_lines(spark, scratch):
    lines = ["", "  padded  ", "tab\there", "Café 数据", "", "last "]
    df = spark.createDataFrame([(x,) for x in lines], "line STRING")
    back = files.text_roundtrip(df, "line", f"{scratch}/gz", "gzip")
    assert sorted(r["line"] for r in back.collect()) == sorted(lines)
    assert glob.glob(f"{scratch}/gz/*.gz")


def test_pairs_as_text_and_existing_folder(spark, scratch):
    counts = spark.createDataFrame([("a,b", 2), ("", 1), ("(x)", 3)], "word STRING, n BIGINT")
    files.write_pairs_as_text(counts, f"{scratch}/text")
    got = sorted(r["value"] for r in spark.read.text(f"{scratch}/text").collect())
    assert got == ["((x),3)", "(,1)", "(a,b,2)"]
    with pytest.raises(Exception):
        files.write_pairs_as_text(counts, f"{scratch}/text")


def test_sequence_and_hadoop_format_roundtrips(spark, scratch):
    counts = spark.createDataFrame([("a", 2), ("", 1), ("été", 3)], "word STRING, n BIGINT")
    seq = files.sequence_file_roundtrip(spark, counts, f"{scratch}/seq")
    assert sorted(seq.collect()) == sorted(counts.collect())
    kv = files.hadoop_format_roundtrip(spark, counts, f"{scratch}/kv")
    assert sorted(kv.collect()) == sorted(counts.collect())
    assert os.path.exists(f"{scratch}/seq/_SUCCESS")


def test_bucketed_tables_join_without_shuffle(spark, scratch):
    q = spark.range(100).select(F.col("id"), F.lit("Java").alias("tag"), F.lit(1).cast("bigint").alias("score"))
    a = spark.range(300).select((F.col("id") + 1000).alias("id"), (F.col("id") % 100).alias("parent_id"),
                                F.lit(2).cast("bigint").alias("score"))
    qn = files.save_table(q, f"{scratch}/q", "q", bucket_by="id", n_buckets=4)
    an = files.save_table(a, f"{scratch}/a", "a", bucket_by="parent_id", n_buckets=4)
    qt, at = spark.table(qn), spark.table(an)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # force the bucket-aligned merge join
    try:
        joined = qt.join(at, qt["id"] == at["parent_id"])
        assert joined.count() == 300
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_stored_keeps_unfinished_folder_and_uses_next_attempt(spark, scratch):
    from corvid.plans import stored
    path = f"{scratch}/table"
    os.makedirs(f"{path}/_temporary/0")   # what a stopped write leaves behind
    built = []
    df = stored(spark, path, lambda: built.append(1) or spark.range(3))
    assert sorted(r["id"] for r in df.collect()) == [0, 1, 2] and built == [1]
    assert os.path.isdir(f"{path}/_temporary/0") and os.path.isdir(f"{path}.attempt1")
    again = stored(spark, path, lambda: built.append(2) or spark.range(5))
    assert again.count() == 3 and built == [1]


def test_stored_rebuilds_what_was_never_finished_and_refuses_other_parameters(spark, scratch):
    from corvid.plans import stored
    path = f"{scratch}/numbers"
    spark.range(100).repartition(4).write.parquet(path)         # data files, but no marker of a finished write
    assert stored(spark, path, lambda: spark.range(7), made_from="seed=1").count() == 7
    assert stored(spark, path, lambda: spark.range(9), made_from="seed=1").count() == 7
    with pytest.raises(ValueError, match="seed=1"):
        stored(spark, path, lambda: spark.range(9), made_from="seed=2")


def test_key_values_are_long_whatever_their_size(spark, scratch):
    rows = [("small", 1), ("", -7), ("é", 2**31 - 1), ("large", 2**31), ("larger", 2**62), ("least", -2**63)]
    files.write_key_values(spark.createDataFrame(rows, "word string, n long").repartition(2), f"{scratch}/kv")
    heads = [open(f, "rb").read(200) for f in glob.glob(f"{scratch}/kv/part-*")]
    assert heads and all(b"hadoop.io.LongWritable" in head for head in heads)
    found = spark.sparkContext.sequenceFile(f"{scratch}/kv").collect()
    assert sorted(found) == sorted(rows)
