"""Text-to-type parsing helpers, on made-up values."""

from __future__ import annotations

import datetime as dt

from adtally.functions.conform import blank_to_null, parse_date, parse_timestamp, round_half_up_long
from adtally.functions.eventtime import format_time


def test_parse_timestamp_shapes(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    values = [
        ("2026-03-01 09:05:07", dt.datetime(2026, 3, 1, 9, 5, 7)),
        ("2026-03-01 09:05:07.123456", dt.datetime(2026, 3, 1, 9, 5, 7, 123456)),
        ("01/03/2026 9:05", dt.datetime(2026, 3, 1, 9, 5)),
        ("01/03/2026 19:05", dt.datetime(2026, 3, 1, 19, 5)),
        ("2026-03-01", dt.datetime(2026, 3, 1)),
        ("", None),
        ("n/a", None),
        ("2026-13-01", None),
        (None, None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in values], "t STRING")
    got = [r[0] for r in df.select(parse_timestamp(blank_to_null("t"))).collect()]
    assert got == [e for _, e in values]


def test_parse_date_shapes(spark):
    values = [("2026-03-01", dt.date(2026, 3, 1)), ("01/03/2026", dt.date(2026, 3, 1)), ("03-01-2026", None), (None, None)]
    df = spark.createDataFrame([(v,) for v, _ in values], "d STRING")
    assert [r[0] for r in df.select(parse_date("d")).collect()] == [e for _, e in values]


def test_half_up_and_text_time(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(4.5,), (4.49,), (0.5,), (None,)], "x DOUBLE")
    assert [r[0] for r in df.select(round_half_up_long("x")).collect()] == [5, 4, 1, None]
    ts = spark.createDataFrame([(dt.datetime(2026, 3, 1, 9, 5, 7, 999999),)], "t TIMESTAMP")
    assert ts.select(format_time("t")).first()[0] == "2026-03-01 09:05:07"


def test_freshness_edges(spark):
    from adtally import schemas
    from adtally.operators import marks

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # made-up rows for the test: one decodable key at 2024-01-01 10:00:00
    tracking = spark.createDataFrame([("86789000-a88c-11ee-8000-000000000001",), ("junk",)], "create_time STRING")
    no_events = spark.createDataFrame([], "create_time STRING")
    empty_report = spark.createDataFrame([], schemas.HOURLY_METRICS)
    written = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 0, 0, 500000),)], "updated_at TIMESTAMP")
    row = marks.freshness(tracking, empty_report).first()
    assert row["source_high_water"] == dt.datetime(2024, 1, 1, 10) and row["sink_high_water"] is None and row["run"]
    assert marks.freshness(no_events, empty_report).first()["run"] is False
    same = marks.freshness(tracking, written).first()
    assert same["sink_high_water"] == dt.datetime(2024, 1, 1, 10) and same["run"] is False and same["lag_seconds"] == 0
    assert marks.mark_text(marks.sink_high_water(empty_report)).first()["mark"] == "0001-01-01 00:00:00"
