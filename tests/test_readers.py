import datetime as dt

import pytest

from corvid.sources.articles import ingest_articles
from corvid.sources.postings import ingest_postings
from corvid.sources.survey import ingest_survey, survey_header
from corvid.sources.tweets import ingest_tweets


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_id BIGINT, line STRING")


def test_postings_fields_and_rejects(spark):
    # made-up dump lines for the test, several deliberately malformed
    lines = _lines(spark, [
        "2,2,,1,5,",            # trailing empty tag -> null
        "2,3,,1,5",             # five fields -> null tag
        "1,4,,,3,Java,PHP",     # seventh field ignored
        "2,x,,1,5,",            # bad id
        "posting_type,id,accepted,parent,score,tag",
        "",
        "2;9;;5;1",
        "1, 10 ,,,-7, Python",  # padded integers accepted, tag kept as written
        "1,11,,,99999999999999999999,Java",  # score beyond 64 bits
        "1,12,,,3,java",
        "1,12,,,3,java",        # exact repeat counts once
        "1,13,,abc,3,Java",     # bad parent
        "1,14,,,3,,Scala",      # empty sixth field before a seventh
    ])
    parsed = ingest_postings(lines)
    rows = sorted(tuple(r) for r in parsed.rows.collect())
    assert rows == [
        (1, 4, None, None, 3, "Java"),
        (1, 10, None, None, -7, " Python"),
        (1, 12, None, None, 3, "java"),
        (1, 14, None, None, 3, ""),
        (2, 2, None, 1, 5, None),
        (2, 3, None, 1, 5, None),
    ]
    assert sorted(r["line_id"] for r in parsed.rejected.collect()) == [3, 4, 5, 6, 8, 11]


def test_articles_envelope_lengths(spark):
    # made-up article lines for the test, some without a usable title marker
    lines = _lines(spark, ["<page><title>Abc</title><text>a < b & Java</text></page>",
                           "no marker here", "", "<page> <title></title><text>",
                           "<page> <title>T</title><text>x </title><text> y</text>  </page>"])
    custom = ingest_articles(lines, prefix_len=13, suffix_len=14).rows.orderBy("article_id").collect()
    assert (custom[0]["title"], custom[0]["text"]) == ("Abc", "a < b & Java")
    default = ingest_articles(lines)
    got = {r["article_id"]: (r["title"], r["text"]) for r in default.rows.collect()}
    assert got == {0: ("bc", "a < b & Ja"), 4: ("T", "x </title><text> y")}
    assert sorted(r["line_id"] for r in default.rejected.collect()) == [1, 2, 3]


def _survey(spark, rows):
    return spark.createDataFrame([(i, f, n, line) for i, (f, n, line) in enumerate(rows)],
                                 "line_id BIGINT, file_name STRING, line_no INT, line STRING")


HEADER = "tucaseid,telfs,tesex,teage,t010101,t050101,t180501"


def test_survey_typing_rejects_and_repeats(spark):
    # made-up survey lines for the test, two deliberately malformed
    lines = _survey(spark, [
        ("a.csv", 1, HEADER), ("b.csv", 1, HEADER),
        ("a.csv", 2, '"0001",1,1,30,60,120.0,0'),
        ("a.csv", 3, "0002,1,2,40,NA,0,0"),      # non-numeric value
        ("a.csv", 4, "0003,1,2,40,0"),           # cut short
        ("b.csv", 2, "0001,1,1,30,60,120,0"),    # the same respondent landing again
        ("b.csv", 3, "0004,-1,-3,85,15.0,0,30"),
    ])
    assert survey_header(lines) == HEADER.split(",")
    sv = ingest_survey(lines)
    rows = sorted(tuple(r) for r in sv.rows.collect())
    assert rows == [("0001", 1.0, 1.0, 30.0, 60.0, 120.0, 0.0)] * 2 + [("0004", -1.0, -3.0, 85.0, 15.0, 0.0, 30.0)]
    assert sorted(r["line_id"] for r in sv.rejected.collect()) == [3, 4]


def test_survey_header_checks(spark):
    with pytest.raises(ValueError):
        survey_header(_survey(spark, [("a.csv", 1, "id,x,x")]))
    with pytest.raises(ValueError):
        survey_header(_survey(spark, [("a.csv", 1, "id,x"), ("b.csv", 1, "id,y")]))


def test_tweets_first_copy_and_rejects(spark):
    t = dt.datetime
    # made-up messages for the test
    rows = [
        (0, t(2026, 1, 2), '{"id": 1, "created_at": "2026-01-01T10:00:00Z", "user": {"name": "Ana", "location": "Oslo"}, "text": "hi \\u00e9"}'),
        (1, t(2026, 1, 1, 12), '{"id": 1, "created_at": "2026-01-01T10:00:00Z", "user": {"name": "Ana", "location": " oslo"}, "text": "first"}'),
        (2, t(2026, 1, 1, 12), '{"id": 1, "created_at": "2026-01-01T10:00:00Z", "user": null, "text": "tie"}'),
        (3, t(2026, 1, 3), '{"id": 2, "created_at": "2026-01-01T10:00:00Z", "text": "no user", "retweets": 3}'),
        (4, t(2026, 1, 3), '{"id": 3, "created_at": "2026-02-30T10:00:00Z", "text": "bad day"}'),
        (5, t(2026, 1, 3), '{"id": "4", "created_at": "2026-01-01T10:00:00Z", "text": "string id"}'),
        (6, t(2026, 1, 3), '{"id": 5, "created_at": "2026-01-01T10:00'),
        (7, t(2026, 1, 3), "{'id': 6, 'created_at': '2026-01-01T10:00:00Z', 'text': 'single quotes'}"),
        (8, t(2026, 1, 3), '{"id": 7, "created_at": "2026-01-01T10:00:00Z", "text": "x"} trailing'),
        (9, t(2026, 1, 3), '  {"id": 8, "created_at": "2026-01-01T10:00:00Z", "text": "padded"}  '),
    ]
    lines = spark.createDataFrame(rows, "line_id BIGINT, received_at TIMESTAMP_NTZ, line STRING")
    parsed = ingest_tweets(lines)
    got = {r["tweet_id"]: tuple(r) for r in parsed.rows.collect()}
    assert got[1] == (1, t(2026, 1, 1, 10), t(2026, 1, 1, 12), "Ana", " oslo", "first")
    assert got[2] == (2, t(2026, 1, 1, 10), t(2026, 1, 3), None, None, "no user")
    assert set(got) == {1, 2, 8}
    assert sorted(r["line_id"] for r in parsed.rejected.collect()) == [4, 5, 6, 7, 8]


def test_wide_csv_files_read_like_landing_lines(spark, scratch):
    from corvid.sources.survey import read_wide_csv
    folder = f"{scratch}/csv"
    import os
    os.makedirs(folder)
    # two made-up survey files, each with its header
    with open(f"{folder}/a.csv", "w") as f:
        f.write(HEADER + "\n" + '"0001",1,1,30,60,120.0,0\n' + "0002,1,2,40,NA,0,0\n")
    with open(f"{folder}/b.csv", "w") as f:
        f.write(HEADER + "\n" + "0001,1,1,30,60,120,0\n" + "0004,-1,-3,85,15.0,0,30\n")
    sv = read_wide_csv(spark, folder)
    assert sv.columns == HEADER.split(",")
    assert sorted(r["tucaseid"] for r in sv.rows.collect()) == ["0001", "0001", "0004"]
    assert [r["line"] for r in sv.rejected.collect()] == ["0002,1,2,40,NA,0,0"]


def _posting_model(line):
    """Plain-Python reading of the posting-line rules: split at commas, drop trailing empty
    fields, five or more fields, integers in 1, 2 and 5, empty-or-integer in 3 and 4."""
    import re
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 5:
        return None
    def integer(text, bits):
        if not re.fullmatch(r"[ \t]*[+-]?[0-9]+[ \t]*", text):
            return None
        v = int(text.strip(" \t"))
        return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None
    ptype, pid, score = integer(fields[0], 32), integer(fields[1], 64), integer(fields[4], 64)
    acc = None if fields[2] == "" else integer(fields[2], 64)
    par = None if fields[3] == "" else integer(fields[3], 64)
    if ptype is None or pid is None or score is None:
        return None
    if (fields[2] != "" and acc is None) or (fields[3] != "" and par is None):
        return None
    return (ptype, pid, acc, par, score, fields[5] if len(fields) > 5 else None)


def test_posting_parse_matches_a_plain_model_on_random_lines(spark):
    import random
    from corvid.sources.postings import parse_posting_lines
    rnd = random.Random(5)
    # made-up field values for the test, many of them deliberately malformed
    values = ["1", "2", "7", "-3", "+4", " 12", "5 ", "\t6", "0", "", "", "x", "1.5", "1e3",
              "99999999999999999999", "2147483648", "-9223372036854775808", "Java", " Python", "a b"]
    lines = [",".join(rnd.choice(values) for _ in range(rnd.randint(0, 8))) + rnd.choice(["", ",", ",,"])
             for _ in range(600)]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id BIGINT, line STRING")
    cols = ["posting_type", "id", "accepted_answer", "parent_id", "score", "tag"]
    for r in parse_posting_lines(df).collect():
        want = _posting_model(lines[r["line_id"]])
        got = tuple(r[c] for c in cols) if r["accepted"] else None
        assert got == want, repr(lines[r["line_id"]])


def test_survey_and_article_parsers_match_plain_models(spark):
    import random
    import re
    rnd = random.Random(9)
    header = "tucaseid,telfs,tesex,t010101"
    # made-up survey values for the test, some deliberately malformed
    ids = ["0001", '"0002"', '"0003', "", "00 4"]
    nums = ["1", "2.5", "-3", "15.0", ".5", "1e2", " 7", "NA", "", "--", "1O", "+4", "3."]
    rows = [("f.csv", 1, header)]
    for i in range(300):
        n = rnd.choice([3, 4, 4, 4, 5])
        rows.append(("f.csv", i + 2, ",".join([rnd.choice(ids)] + [rnd.choice(nums) for _ in range(n - 1)])))
    lines = spark.createDataFrame([(i, f, n, l) for i, (f, n, l) in enumerate(rows)],
                                  "line_id BIGINT, file_name STRING, line_no INT, line STRING")
    sv = ingest_survey(lines)

    def model(line):
        f = line.split(",")
        rid = re.sub(r'^"(.*)"$', r"\1", f[0])
        num = r"[ \t]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t]*"
        if len(f) != 4 or rid == "" or not all(re.fullmatch(num, x) for x in f[1:]):
            return None
        return (rid,) + tuple(float(x.strip(" \t")) for x in f[1:])

    want = {m for m in (model(l) for _, _, l in rows[1:]) if m is not None}
    assert {tuple(r) for r in sv.rows.collect()} == want
    rejected = {r["line_id"] for r in sv.rejected.collect()}
    assert rejected == {i for i, (_, n, l) in enumerate(rows) if n > 1 and model(l) is None}

    # made-up article lines for the test
    parts = ["<page> <title>", "T", "</title><text>", "body", "</text>  </page>", "x", ""]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 6))) for _ in range(300)]
    arts = ingest_articles(spark.createDataFrame(list(enumerate(texts)), "line_id BIGINT, line STRING"))

    def art_model(line):
        m = line.find("</title><text>")
        if m < 14 or len(line) < m + 30:
            return None
        return line[14:m], line[m + 14:len(line) - 16]

    got = {r["article_id"]: (r["title"], r["text"]) for r in arts.rows.collect()}
    assert got == {i: art_model(t) for i, t in enumerate(texts) if art_model(t) is not None}


def test_message_lines_hold_exactly_one_object(spark):
    from corvid.sources.tweets import parse_tweet_lines
    one = '{"id": 1, "created_at": "2026-01-01T10:00:00Z", "text": "a\u2028b\u0085c"}'     # made up for the test
    lines = [one, f" {one} ", f"{one} {one}", f"{one}, {one}", one + " x}", f"[{one}]", ""]
    rows = spark.createDataFrame([(i, None, x) for i, x in enumerate(lines)], "line_id long, received_at timestamp_ntz, line string")
    assert [r["line_id"] for r in parse_tweet_lines(rows).where("accepted").orderBy("line_id").collect()] == [0, 1]


def test_tags_may_hold_any_separator_of_lines(spark):
    from corvid.sources.postings import postings
    tags = ["a\u2028b", "a\u2029b", "a\u0085b"]
    rows = spark.createDataFrame([(i, f"1,{i},,,3,{t}") for i, t in enumerate(tags)], "line_id long, line string")
    assert sorted(r["tag"] for r in postings(rows).collect()) == sorted(tags)


def test_wide_files_with_many_columns_and_unlike_headers(spark, scratch):
    import pytest
    from corvid.sources.survey import ingest_survey, read_wide_csv
    names = ",".join(["id", *[f"c{i}" for i in range(1500)]])
    lines = spark.createDataFrame([(0, 1, names), (1, 2, ",".join(["7"] + ["1.5"] * 1500))], "line_id long, line_no int, line string")
    assert ingest_survey(lines).records.count() == 1
    for i, text in enumerate(["id,a,b\n1,2,3", "id,b,a\n1,2,3"]):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{scratch}/wide/{i}")
    with pytest.raises(ValueError, match="different headers"):
        read_wide_csv(spark, f"{scratch}/wide/*")


def test_mean_hours_do_not_depend_on_the_order_of_rows(spark):
    from itertools import permutations
    from corvid.operators.survey import time_use_grouped
    for order in list(permutations([288, 250, 288, 42, 17]))[::13]:
        rows = spark.createDataFrame([("w", "s", "a", m / 60, m / 60, m / 60) for m in order],
                                     "working string, sex string, age string, primary_needs double, work double, other double").coalesce(1)
        assert time_use_grouped(rows).first()["work"] == 3.0


def test_anything_after_a_message_object_is_rejected(spark):
    """Made-up message lines; white space that JSON allows may stand around the object."""
    whole = '{"id": %d, "created_at": "2026-01-01T10:00:00Z", "text": "}]"}'
    lines = [whole % 0, f"\t{whole % 1}", f" \r{whole % 2}\t", f"{whole % 3}] junk", f"{whole % 4}],[1", f"{whole % 5},{whole % 5}",
             f"{whole % 6} 7", f"[{whole % 7}]", f"{whole % 8},", f" {whole % 9}", '{"id": NaN, "created_at": "2026-01-01T10:00:00Z"}']
    df = spark.createDataFrame([(i, None, line) for i, line in enumerate(lines)], "line_id long, received_at timestamp_ntz, line string")
    found = ingest_tweets(df)
    assert sorted(r.tweet_id for r in found.rows.collect()) == [0, 1, 2]
    assert sorted(r.line_id for r in found.rejected.collect()) == list(range(3, 11))
