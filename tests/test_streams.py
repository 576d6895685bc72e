"""Streams land every row exactly once, across restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from reviewhouse.plans import activity, incremental
from reviewhouse.schemas import RAW_CHECKIN, RAW_REVIEW, RAW_TIP
from reviewhouse.sources.store import TableStore
from reviewhouse.streaming import jobs as streams


def _land(spark, rows, schema, landing, start):
    for i, chunk in enumerate(rows, start=start):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{landing}/batch-{i:04d}")


def _counts(df):
    return Counter(str(tuple(r)) for r in df.collect())


def test_checkin_stream_survives_restart_and_a_replayed_batch(spark, tmp_path):
    batches = [
        [("b1", "2020-01-01 10:00:00, 2020-01-01 11:00:00"), ("b2", "2020-01-02 09:00:00, junk")],
        [("b1", "2020-01-01 12:00:00"), ("b3", None)],
        [("b2", "2020-01-02 10:00:00, 2020-01-03"), ("b1", "")],
        [("b1", "2020-01-01 10:00:00, 2020-01-01 11:00:00")],
    ]
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    store = TableStore(spark, str(tmp_path / "store"), fresh=True)
    _land(spark, batches[:2], RAW_CHECKIN, landing, 0)
    streams.daily_checkins_stream(spark, landing, store, checkpoint).awaitTermination()
    # A stop after the sink committed batch 1 but before the stream recorded
    # it: the restarted query runs batch 1 again with the same id.
    for marker in ("1", ".1.crc"):
        path = os.path.join(checkpoint, "commits", marker)
        if os.path.exists(path):
            os.remove(path)
    _land(spark, batches[2:], RAW_CHECKIN, landing, 2)
    streams.daily_checkins_stream(spark, landing, store, checkpoint).awaitTermination()
    every = spark.createDataFrame([row for chunk in batches for row in chunk], RAW_CHECKIN)
    assert _counts(incremental.read_daily_checkins(store)) == _counts(activity.daily_checkins_valid(every))


def test_review_stream_lands_each_review_once(spark, tmp_path):
    day = dt.datetime(2021, 3, 1)
    late = dt.datetime(2019, 1, 1)
    first = [("r1", "u1", "b1", day, 5, 1, 1, 1), ("r2", "u2", "b1", day, 4, 0, None, 0)]
    second = [("r1", "u1", "b1", day, 5, 1, 1, 1), ("r3", "u1", "b2", late, 3, 0, 0, 0), ("r4", "u3", "b2", None, 2, 0, 0, 0)]
    third = [("r4", "u3", "b2", None, 2, 0, 0, 0), ("r2", "u2", "b1", day, 4, 0, None, 0)]
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    store = TableStore(spark, str(tmp_path / "store"), fresh=True)
    _land(spark, [first, second], RAW_REVIEW, landing, 0)
    streams.review_landing_stream(spark, landing, store, checkpoint).awaitTermination()
    _land(spark, [third], RAW_REVIEW, landing, 2)
    streams.review_landing_stream(spark, landing, store, checkpoint).awaitTermination()
    stored = sorted(r.review_id for r in store.read("reviews").collect())
    assert stored == ["r1", "r2", "r3", "r4"]


def test_two_streams_share_a_store(spark, tmp_path):
    date = dt.datetime(2020, 1, 1)
    store = TableStore(spark, str(tmp_path / "store"), fresh=True)
    location = spark.createDataFrame([("b1", 1)], "business_id string, geolocation_id long")
    for i in range(2):
        reviews, tips = str(tmp_path / f"reviews{i}"), str(tmp_path / f"tips{i}")
        _land(spark, [[(f"r{i}", "u1", "b1", date, 5, 0, 0, 0)]], RAW_REVIEW, reviews, 0)
        _land(spark, [[("u1", "b1", "1", "2020-01-01", "same text")]], RAW_TIP, tips, 0)
        streams.review_landing_stream(spark, reviews, store, str(tmp_path / f"rc{i}")).awaitTermination()
        streams.clean_tips_stream(spark, tips, location, store, str(tmp_path / f"tc{i}")).awaitTermination()
    assert sorted(r.review_id for r in store.read("reviews").collect()) == ["r0", "r1"]
    assert store.read("tips").select("tip_id").distinct().count() == store.read("tips").count() == 2


def test_business_year_stream_counts_each_review_once_across_a_replay(spark, tmp_path):
    d1, d2 = dt.datetime(2020, 5, 1), dt.datetime(2021, 2, 1)
    batches = [
        [("r1", "u1", "b1", d1, 5, 0, 0, 0), ("r2", "u2", "b1", d1, None, 0, 0, 0)],
        [("r3", "u1", "b1", d2, 3, 0, 0, 0), ("r1", "u1", "b1", d1, 5, 0, 0, 0)],
        [("r4", "u3", "b2", None, 4, 0, 0, 0), ("r5", "u3", "b2", d2, 2, 0, 0, 0)],
    ]
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    store = TableStore(spark, str(tmp_path / "store"), fresh=True)
    _land(spark, batches[:2], RAW_REVIEW, landing, 0)
    streams.business_year_stream(spark, landing, store, checkpoint).awaitTermination()
    for marker in ("1", ".1.crc"):
        path = os.path.join(checkpoint, "commits", marker)
        if os.path.exists(path):
            os.remove(path)
    _land(spark, batches[2:], RAW_REVIEW, landing, 2)
    streams.business_year_stream(spark, landing, store, checkpoint).awaitTermination()
    got = {(r.business_id, r.year): (r.review_count, r.stars) for r in streams.review_partials_table(store).collect()}
    assert got == {("b1", 2020): (2, 5.0), ("b1", 2021): (1, 3.0), ("b2", 2021): (1, 2.0)}


def test_a_new_checkpoint_at_an_old_path_is_a_new_stream(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), fresh=True)
    date = dt.datetime(2020, 1, 1)
    checkpoint = tmp_path / "checkpoint"
    for i in range(2):
        landing = str(tmp_path / f"landing{i}")
        _land(spark, [[(f"r{i}", "u1", "b1", date, 5, 0, 0, 0)]], RAW_REVIEW, landing, 0)
        streams.review_landing_stream(spark, landing, store, str(checkpoint)).awaitTermination()
        checkpoint.rename(tmp_path / f"old{i}")
    assert sorted(r.review_id for r in store.read("reviews").collect()) == ["r0", "r1"]
