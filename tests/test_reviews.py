"""Visits: where one ends and the next begins. The events are made up for the test."""

import datetime as dt

from adtally import schemas
from adtally.operators import sequences
from adtally.plans import reviews
from tests.test_hand_cases import _uuid_at


def test_visits_of_robots_are_found_like_those_of_others(spark, scratch, monkeypatch):
    seconds = [*range(0, 20000, 700), 23000, 23000, 25000, 60000]
    rows = []
    for i, (uid, second) in enumerate([("robot", s) for s in seconds] + [("guest", s) for s in seconds[:3]]):
        known = {"create_time": _uuid_at(dt.datetime(2024, 1, 1) + dt.timedelta(seconds=second), i), "ts": "2024-01-01 09:00:00", "job_id": i % 5, "custom_track": "click", "uid": uid}
        rows.append(tuple(known.get(f.name) for f in schemas.TRACKING))
    spark.createDataFrame(rows, schemas.TRACKING).write.parquet(f"{scratch}/tracking.parquet")
    whole = sorted(reviews.visitor_sessions(spark, scratch).collect())
    assert [(v.uid, v.events, v.jobs) for v in whole] == [("guest", 3, 3), ("robot", 29, 5), ("robot", 2, 2), ("robot", 1, 1), ("robot", 1, 1)]
    monkeypatch.setattr(sequences, "FEW", 10)
    assert sorted(reviews.visitor_sessions(spark, scratch).collect()) == whole


def test_quiet_visitors_are_shuffled_once_for_both_steps(spark, capsys):
    seen = spark.createDataFrame([("a", dt.datetime(2024, 1, 1), "click", 1)], "uid string, event_time timestamp, custom_track string, job_id long")
    reviews.visits(seen, 1800, None).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_a_visit_ends_after_a_pause_longer_than_the_gap(spark, scratch):
    start = dt.datetime(2024, 1, 1, 9)
    events = [("exact", 0, "click"), ("exact", 1800, "qualified"), ("over", 0, "click"), ("over", 1801, "click"), ("over", 3601, "conversion"), ("", 0, "click"), (None, 0, "click")]
    rows = []
    for i, (uid, second, kind) in enumerate(events):
        known = {"create_time": _uuid_at(start + dt.timedelta(seconds=second), i), "ts": "2024-01-01 09:00:00", "job_id": i, "custom_track": kind, "uid": uid}
        rows.append(tuple(known.get(f.name) for f in schemas.TRACKING))
    spark.createDataFrame(rows, schemas.TRACKING).write.parquet(f"{scratch}/tracking.parquet")
    visits = reviews.visitor_sessions(spark, scratch).orderBy("uid", "session_start").collect()
    assert [(v.uid, (v.session_end - v.session_start).seconds, v.events, v.clicks, v.applications, v.jobs) for v in visits] == [
        ("exact", 1800, 2, 1, 1, 2), ("over", 0, 1, 1, 0, 1), ("over", 1800, 2, 1, 0, 2)
    ]
