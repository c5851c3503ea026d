"""Hand-computed cases for UUID decoding, the hourly rollup and the job topic.

All rows below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adtally import schemas
from adtally.functions.eventtime import is_time_uuid, uuid_event_time
from adtally.operators import jobs
from adtally.plans import hourly
from tests.compare import assert_same_rows


def test_uuid_vectors(spark):
    cases = [
        ("13814000-1dd2-11b2-8000-000000000001", dt.datetime(1970, 1, 1, 0, 0, 0)),
        ("1334f4c0-1dd2-11b2-8000-000000000001", dt.datetime(1969, 12, 31, 23, 59, 59)),
        ("86788ff6-a88c-11ee-8000-000000000001", dt.datetime(2024, 1, 1, 9, 59, 59)),
        ("86789000-a88c-11ee-8000-000000000001", dt.datetime(2024, 1, 1, 10, 0, 0)),
        ("C232AB00-9414-11EC-B3C8-9F6BDECED846", dt.datetime(2022, 2, 22, 19, 22, 22)),
        ("00000000-0000-4000-8000-000000000000", None),
        ("87709834-1615-41f1-8882", None),
        ("n/a", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "create_time STRING")
    got = df.select("create_time", uuid_event_time().alias("t"), is_time_uuid().alias("ok")).collect()
    by_key = {r["create_time"]: (r["t"], r["ok"]) for r in got}
    for c, expected in cases:
        assert by_key[c][0] == expected, c
        assert by_key[c][1] == (expected is not None), c


def _uuid_at(ts: dt.datetime, node: int) -> str:
    """A version-1 UUID whose timestamp is ``ts`` (UTC)."""
    epoch = dt.datetime(1582, 10, 15)
    delta = ts - epoch
    ticks = (delta.days * 86400 + delta.seconds) * 10_000_000 + delta.microseconds * 10
    h = f"{ticks:015x}"
    return f"{h[7:15]}-{h[3:7]}-1{h[0:3]}-8000-{node:012x}"


def tracking_rows(spark):
    day = dt.datetime(2024, 1, 1)

    def at(hh, mm, ss=0, us=0):
        return day.replace(hour=hh, minute=mm, second=ss, microsecond=us)

    rows = [
        (_uuid_at(at(9, 0), 1), "2024-01-01 09:00:00", 1, "click", 1, 10, 100, 5),
        (_uuid_at(at(9, 30), 2), "2024-01-01 09:30:00", 1, "click", 4, 10, 100, 5),
        (_uuid_at(at(9, 59, 59, 999999), 3), "2024-01-01 09:59:59", 1, "click", None, 10, 100, 5),
        (_uuid_at(at(9, 15), 4), "2024-01-01 09:15:00", 1, "conversion", 7, 10, 100, 5),
        (_uuid_at(at(10, 0), 5), "2024-01-01 10:00:00", 1, "qualified", None, 10, 100, 5),
        (_uuid_at(at(10, 5), 6), "2024-01-01 10:05:00", 2, "unqualified", None, 20, None, None),
        (_uuid_at(at(10, 10), 7), "2024-01-01 10:10:00", 1, "click", 2, 99, 100, 5),
        (_uuid_at(at(10, 15), 8), "2024-01-01 10:15:00", None, "click", 3, 10, 100, 5),
        (_uuid_at(at(10, 20), 9), "2024-01-01 10:20:00", 1, "Click", 3, 10, 100, 5),
        (_uuid_at(at(10, 25), 10), None, 1, "click", 3, 10, 100, 5),
        (_uuid_at(at(11, 0), 11), "2024-01-01 08:00:00", 3, "click", 3, 30, 300, 5),
        ("junk", "2024-01-01 10:30:00", 1, "click", 3, 10, 100, 5),
        (_uuid_at(at(12, 0), 13), "2024-01-01 12:00:00", 1, "view", 3, 10, 100, 5),
    ]
    # an exact repeat of the first click counts once
    rows.append(rows[0])
    narrow = spark.createDataFrame(
        rows,
        "create_time STRING, ts STRING, job_id BIGINT, custom_track STRING, bid INT, "
        "campaign_id BIGINT, group_id BIGINT, publisher_id BIGINT",
    )
    missing = [f for f in schemas.TRACKING.fields if f.name not in narrow.columns]
    return narrow.select(
        *[F.col(f.name) if f.name in narrow.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.TRACKING.fields]
    ) if missing else narrow


def topic_rows(spark):
    ts = dt.datetime(2024, 1, 1)
    values = [
        '{"id":1,"company_id":7,"campaign_id":10,"group_id":100,"title":"x"}',
        '{"id":2,"company_id":8,"campaign_id":20,"group_id":null}',
        '{"id":3,"company_id":9,"campaign_id":30,"group_id":300}',
        '{"id":3,"company_id":9,"campaign_id":30,"group_id":300}',
        '{"id":4,"company_id":"x","campaign_id":40}',
        '{"id":"5","company_id":2}',
        '{"schema":{},"payload":{"id":6}}',
        "junk",
        None,
        '{"id":7,"company_id":1',
    ]
    rows = [
        (None, v.encode() if v is not None else None, "jobs", 0, i, ts + dt.timedelta(seconds=i), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, schemas.TOPIC)


def test_hourly_metrics_hand_case(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    out = hourly.hourly_metrics_frame(tracking_rows(spark), topic_rows(spark)).drop("updated_at")
    d = dt.date(2024, 1, 1)
    expected = [
        (1, d, 9, 5, 7, 10, 100, 0, 0, 1, 3, 1.67, 5, "Cassandra"),
        (1, d, 10, 5, 7, 10, 100, 0, 1, 0, 0, 0.0, 0, "Cassandra"),
        (1, d, 10, 5, None, 99, 100, 0, 0, 0, 1, 2.0, 2, "Cassandra"),
        (2, d, 10, 0, None, 20, 0, 1, 0, 0, 0, 0.0, 0, "Cassandra"),
        (3, d, 11, 5, 9, 30, 300, 0, 0, 0, 1, 3.0, 3, "Cassandra"),
    ]
    assert_same_rows(out.collect(), expected, "hourly_metrics hand case")


def test_increment_bounds_use_stored_time(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    out = hourly.hourly_metrics_frame(
        tracking_rows(spark), topic_rows(spark), since="2024-01-01 10:00:00", until="2024-01-01 23:00:00"
    )
    assert sorted((r["job_id"], r["hours"]) for r in out.collect()) == [(1, 10), (1, 10), (2, 10)]


def test_job_topic_outcomes(spark):
    topic = topic_rows(spark)
    dim = {r["job_id"]: (r["company_id"], r["campaign_id"], r["group_id"]) for r in jobs.job_dimension(topic).collect()}
    assert dim == {1: (7, 10, 100), 2: (8, 20, None), 3: (9, 30, 300), 4: (None, 40, None)}
    outcomes = {r["outcome"]: r["messages"] for r in jobs.feed_outcomes(topic).collect()}
    assert outcomes == {"null_value": 1, "unparsable": 2, "no_id": 2, "superseded": 1, "kept": 4}


def test_latest_image_across_partitions(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [
        (None, b'{"id":1,"company_id":1,"campaign_id":1,"group_id":1}', "jobs", 0, 9, base, 0),
        (None, b'{"id":1,"company_id":2,"campaign_id":1,"group_id":1}', "jobs", 1, 2, base + dt.timedelta(hours=1), 0),
        (None, b'{"id":2,"company_id":3,"campaign_id":1,"group_id":1}', "jobs", 2, 5, base + dt.timedelta(hours=2), 0),
        (None, b'{"id":2,"company_id":4,"campaign_id":1,"group_id":1}', "jobs", 2, 6, base, 0),
    ]
    topic = spark.createDataFrame(rows, schemas.TOPIC)
    dim = {r["job_id"]: r["company_id"] for r in jobs.job_dimension(topic).collect()}
    # id 1 spans two partitions: the later timestamp wins; id 2 stays in one: the higher offset wins
    assert dim == {1: 2, 2: 4}


def test_text_behind_a_job_image_makes_it_invalid(spark):
    image = '{"id":2,"company_id":1}'
    bad = [image + "] junk", image + "]", image + '],{"id":5}', image + "," + image, image + "}", image + ',"more":{}', image + " x", "[" + image + "]", image[:-1]]
    rows = [(None, v.encode(), "jobs", 0, i, dt.datetime(2024, 1, 1), 0) for i, v in enumerate([*bad, f" {image} "])]
    topic = spark.createDataFrame(rows, schemas.TOPIC)
    outcomes = {r["outcome"]: r["messages"] for r in jobs.feed_outcomes(topic).collect()}
    assert outcomes == {"null_value": 0, "unparsable": len(bad), "no_id": 0, "superseded": 0, "kept": 1}
