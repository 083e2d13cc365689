"""Streaming jobs over small landing folders the tests write themselves.

Rating lines below are made up for the tests.
"""

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
from reelvox.streaming import reviews as SV

DAY = 86_400


def _land(folder: str, name: str, rows: list[tuple], stamp: float) -> None:
    table = pa.table({
        "user_id": pa.array([r[0] for r in rows], pa.int64()),
        "movie_id": pa.array([r[1] for r in rows], pa.int64()),
        "rating": pa.array([r[2] for r in rows], pa.string()),
        "ts": pa.array([r[3] for r in rows], pa.int64()),
        "file": pa.array([name] * len(rows), pa.string()),
    })
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    os.utime(path, (stamp, stamp))


def test_aspect_sentiment_stream_counts(spark):
    root = tempfile.mkdtemp(prefix="reelvox-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    # Made-up opinions: one blank text, one null aspect, mixed case labels.
    table = pa.table({
        "review_id": pa.array([1, 2, 3, 4], pa.int64()),
        "review": pa.array(["tốt", "  ", "ồn", "ok"], pa.string()),
        "category": pa.array(["GENERAL"] * 4, pa.string()),
        "aspect": pa.array(["ROOMS", "ROOMS", "rooms", None], pa.string()),
        "sentiment": pa.array(["Positive", "positive", "positive", "negative"], pa.string()),
    })
    pq.write_table(table, os.path.join(landing, "reviews.parquet"))
    SV.start_aspect_sentiment_counts(spark, landing, root).awaitTermination()
    got = [tuple(r) for r in SV.aspect_sentiment_counts_table(spark, root).collect()]
    assert got == [("rooms", "positive", 2)]


def test_update_log_snapshots_do_not_change_the_current_table(spark):
    from reelvox.streaming.sinks import UpdateLog

    root = tempfile.mkdtemp(prefix="reelvox-test-")
    schema = "word STRING, frequency BIGINT"
    plain = UpdateLog(os.path.join(root, "plain"), ["word"], schema, snapshot_every=0)
    snapped = UpdateLog(os.path.join(root, "snapped"), ["word"], schema, snapshot_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 3), ("c", 2)], [("a", 5)]]
    for batch_id, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schema)
        plain.write_batch(df, batch_id)
        snapped.write_batch(df, batch_id)
        # Replaying a batch after a restart rewrites the same rows.
        snapped.write_batch(df, batch_id)
    expected = {("a", 5), ("b", 3), ("c", 2)}
    assert {tuple(r) for r in plain.current(spark).collect()} == expected
    assert {tuple(r) for r in snapped.current(spark).collect()} == expected
    assert os.path.isdir(os.path.join(root, "snapped", "snapshot", "batch=3"))


def _landed(rows_per_file: list[list[tuple]]) -> tuple[str, str]:
    root = tempfile.mkdtemp(prefix="reelvox-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    for number, rows in enumerate(rows_per_file):
        _land(landing, f"r{number}", rows, time.time() - 1000 + number)
    return root, landing


def _batches(*path: str) -> list[str]:
    return sorted(n for n in os.listdir(os.path.join(*path)) if n.startswith("batch="))


def test_waiting_review_files_share_a_batch(spark):
    root = tempfile.mkdtemp(prefix="reelvox-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    for number in range(4):  # made-up reviews
        table = pa.table({"review_id": pa.array([number], pa.int64()), "review": ["phòng tốt"], "category": ["GENERAL"],
                          "aspect": ["ROOMS"], "sentiment": ["positive"]})
        pq.write_table(table, os.path.join(landing, f"reviews_{number}.parquet"))
    SV.start_review_tokens(spark, landing, spark.createDataFrame([("tốt",)], "word string"), root).awaitTermination()
    assert [n for n in os.listdir(os.path.join(root, "checkpoint", "commits")) if n.isdigit()] == ["0"]
    assert sorted(tuple(r)[:2] for r in SV.review_tokens_table(spark, root).collect()) == [(n, "phòng") for n in range(4)]
