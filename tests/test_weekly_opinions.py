"""Weekly opinions over posting notices that arrive late, twice and across a stop. All rows are made up for the tests."""

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq

from reelvox.sources.tables import HOTEL_REVIEWS
from reelvox.streaming import posts

MONDAY = 1_546_819_200  # 2019-01-07
WEEK = 7 * 86_400


def _land(folder, number, rows):
    path = os.path.join(folder, f"posts_{number}.parquet")
    pq.write_table(pa.table({"review_id": pa.array([r[0] for r in rows], pa.int64()),
                             "posted_at": pa.array([r[1] for r in rows], pa.int64()),
                             "file": [f"posts_{number}"] * len(rows)}), path)
    os.utime(path, (time.time() - 1000 + number,) * 2)


def test_first_notices_count_and_late_ones_do_not(spark):
    opinions = [(i, "text", "GENERAL", aspect, sentiment) for i in range(1, 9)
                for aspect, sentiment in (("ROOMS", "Positive"), ("rooms", "negative "), ("POOL", "negative"), (None, "positive"))]
    opinions += [(1, "text", "GENERAL", "ROOMS", "Positive"), (2, " ", "GENERAL", "POOL", "positive")]
    reviews = spark.createDataFrame(opinions, HOTEL_REVIEWS)
    root = tempfile.mkdtemp(prefix="reelvox-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    run = lambda: posts.start_weekly_aspect_sentiment(spark, landing, reviews, root).awaitTermination()
    # The first file has no late notices. Review 1 counts in its first week although it is posted again.
    _land(landing, 0, [(1, MONDAY + 5), (1, MONDAY + WEEK), (2, MONDAY + 2 * WEEK), (3, None), (99, MONDAY)])
    # The first week ended a week before the latest time so far: review 4 is late, review 5 is not.
    _land(landing, 1, [(4, MONDAY + WEEK - 1), (5, MONDAY + WEEK), (1, MONDAY + 2 * WEEK), (3, MONDAY + 4 * WEEK - 1)])
    run()
    assert {r.week for r in posts.closed_weeks(spark, root).collect()} == {dt.date(2019, 1, 7), dt.date(2019, 1, 14)}
    # After a stop: review 4 may still come in time, review 5 is known, and review 6 is late.
    _land(landing, 2, [(4, MONDAY + 3 * WEEK), (5, MONDAY + 3 * WEEK), (6, MONDAY + WEEK)])
    run()
    run()
    found = {(r.week, r.aspect): tuple(r)[2:] for r in posts.weekly_aspect_sentiment_table(spark, root, reviews).collect()}
    week = lambda n: dt.date(2019, 1, 7) + dt.timedelta(days=7 * n)
    assert found == {(week(0), "rooms"): (3, 2, 0), (week(0), "pool"): (1, 0, 1),
                     (week(1), "rooms"): (2, 1, 0), (week(1), "pool"): (1, 0, 1),
                     (week(2), "rooms"): (2, 1, 0), (week(2), "pool"): (1, 0, 1),
                     (week(3), "rooms"): (4, 2, 0), (week(3), "pool"): (2, 0, 2)}


def test_waiting_files_share_a_batch(spark):
    reviews = spark.createDataFrame([(i, "text", "GENERAL", "ROOMS", "positive") for i in range(6)], HOTEL_REVIEWS)
    root = tempfile.mkdtemp(prefix="reelvox-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    for number in range(6):  # each a week later than the one before
        _land(landing, number, [(number, MONDAY + number * WEEK), (0, MONDAY + number * WEEK)])
    posts.start_weekly_aspect_sentiment(spark, landing, reviews, root).awaitTermination()
    assert [n for n in os.listdir(os.path.join(root, "counted")) if n.startswith("batch=")] == ["batch=0"]
    found = posts.weekly_aspect_sentiment_table(spark, root, reviews).collect()
    assert sorted(r.n_opinions for r in found) == [1] * 6
