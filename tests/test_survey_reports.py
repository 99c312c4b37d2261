import pytest
from pyspark.sql import functions as F

from corvid.operators import survey as S
from corvid.plans import time_use


def test_column_families_first_match_wins():
    assert [S.column_family(c) for c in ["t180101", "t180301", "t180501", "t181201", "t500101", "teage",
                                         "t010101", "t050101", "t020101"]] == \
        ["primary", "primary", "work", "other", None, None, "primary", "work", "other"]


def _rows(spark, data):
    cols = ["tucaseid", "telfs", "tesex", "teage", "t010101", "t050101", "t020101"]
    return spark.createDataFrame(data, ", ".join(f"{c} {'STRING' if c == 'tucaseid' else 'DOUBLE'}"
                                                 for c in cols)), cols


def test_labels_and_employable_filter(spark):
    ages = [14, 15, 22, 22.5, 23, 55, 56]
    data = [(f"a{i}", 1.0, 1.0, float(a), 0.0, 0.0, 0.0) for i, a in enumerate(ages)]
    data += [(f"t{s}", float(s), 2.0, 30.0, 0.0, 0.0, 0.0) for s in [1, 2, 3, 4, 5, -1]]
    df, cols = _rows(spark, data)
    got = {r["tucaseid"]: (r["working"], r["sex"], r["age"]) for r in S.time_use_summary(df, cols).collect()}
    assert [got[f"a{i}"][2] for i in range(7)] == ["elder", "young", "young", "elder", "active", "active", "elder"]
    assert [got.get(f"t{s}", (None,))[0] for s in [1, 2, 3, 4, 5, -1]] == \
        ["working", "working", "not working", "not working", None, "not working"]
    assert got["t1"][1] == "female" and got["a0"][1] == "male"


def test_grouped_reports(spark):
    data = [("r1", 1.0, 1.0, 30.0, 0.0, 480.0, 0.0), ("r2", 1.0, 1.0, 30.0, 0.0, 540.0, 0.0)]
    df, cols = _rows(spark, data)
    summary = S.time_use_summary(df, cols)
    one = S.time_use_grouped(summary).collect()
    assert len(one) == 1 and one[0]["work"] == 8.5
    assert S.time_use_grouped_sql(summary).collect()[0]["work"] == 8.5
    assert S.time_use_grouped(summary, decimals=0).collect()[0]["work"] == 9.0
    by_values = S.time_use_grouped_by_values(summary).collect()
    assert sorted(r["work_key"] for r in by_values) == [8.0, 9.0]


def test_wide_rows_and_empty_family(spark):
    n = 450
    cols = ["tucaseid", "telfs", "tesex", "teage"] + [f"t01{i:04d}" for i in range(n)]
    df = spark.range(3).select(F.col("id").cast("string").alias("tucaseid"), F.lit(1.0).alias("telfs"),
                               F.lit(2.0).alias("tesex"), F.lit(40.0).alias("teage"),
                               *[F.lit(1.0).alias(c) for c in cols[4:]])
    rows = S.time_use_summary(df, cols).collect()
    assert len(rows) == 3 and rows[0]["primary_needs"] == n / 60 and rows[0]["work"] == 0.0


def test_long_form_and_recode(spark):
    df, cols = _rows(spark, [("r1", -1.0, -3.0, 30.0, 60.0, 120.0, 30.0)])
    long = sorted(tuple(r) for r in S.activity_minutes_long(df, cols).collect())
    assert long == [("r1", "other", "t020101", 30.0), ("r1", "primary", "t010101", 60.0),
                    ("r1", "work", "t050101", 120.0)]
    assert tuple(S.recode_missing(df).collect()[0]) == ("r1", None, None, 30.0)


def test_a_huge_value_does_not_stop_the_report(spark, scratch):
    lines = ["tucaseid,telfs,tesex,teage,t010101,t050101", "1,1,1,30,60,1e13", "2,1,1,30,60,0", "3,1,2,30,1e300,6", "4,x,1,30,0,0"]
    spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(lines, 1)], "line_id long, file_name string, line_no int, line string") \
        .write.parquet(f"{scratch}/survey_lines.parquet")
    out = f"{scratch}/out"
    found = {r.sex: (r.primary_needs, r.work) for r in time_use.time_use_report(spark, scratch, out).collect()}
    assert found == {"male": (1.0, pytest.approx(1e13 / 120)), "female": (pytest.approx(1e300 / 60), 0.1)}
    assert [r.line_id for r in spark.read.parquet(f"{out}/lines").where("accepted = 'false'").collect()] == [5]
