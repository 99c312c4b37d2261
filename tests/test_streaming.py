import datetime as dt
from corvid.streaming.messages import TWEET_LINES_SCHEMA, read_messages, start_message_ingest


def _land(spark, folder, rows):
    spark.createDataFrame(rows, TWEET_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stream_keeps_first_copy_and_sets_bad_lines_apart(spark, scratch):
    t = dt.datetime
    landing = f"{scratch}/landing"
    # made-up messages for the test
    msg = '{"id": %d, "created_at": "2026-01-01T10:00:00Z", "user": {"name": "N%d", "location": "X"}, "text": "t %d"}'
    _land(spark, landing, [(0, t(2026, 1, 1, 10), msg % (1, 1, 1)), (1, t(2026, 1, 1, 11), msg % (2, 2, 2)),
                           (2, t(2026, 1, 1, 11), "{broken")])
    out = f"{scratch}/out"
    for q in start_message_ingest(spark, landing, out, available_now=True):
        q.awaitTermination(120)
    # a redelivery of message 1 and a new message land later
    _land(spark, landing, [(3, t(2026, 1, 2, 9), msg % (1, 1, 1)), (4, t(2026, 1, 2, 9), msg % (3, 3, 3))])
    for q in start_message_ingest(spark, landing, out, available_now=True):
        q.awaitTermination(120)
    # a message from long before lands weeks behind the others
    _land(spark, landing, [(5, t(2026, 3, 1, 9), msg % (5, 5, 5)), (6, t(2026, 1, 1, 12), msg % (4, 4, 4))])
    for q in start_message_ingest(spark, landing, out, available_now=True):
        q.awaitTermination(120)
    got = {r["tweet_id"]: r["received_at"] for r in read_messages(spark, out).collect()}
    assert got == {1: t(2026, 1, 1, 10), 2: t(2026, 1, 1, 11), 3: t(2026, 1, 2, 9),
                   4: t(2026, 1, 1, 12), 5: t(2026, 3, 1, 9)}
    assert [r["line_id"] for r in spark.read.parquet(f"{out}/rejected").collect()] == [2]
