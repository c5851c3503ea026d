"""Property checks: exact half-up mean bids, and counts that add up to the accepted events."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtally.operators import events, rollup
from adtally.plans import hourly
from adtally.sources.tables import read_job_topic, read_tracking


def half_up(spend: int, clicks: int) -> float:
    """spend / clicks rounded half-up to 2 places, in exact decimal arithmetic."""
    if clicks == 0:
        return 0.0
    cents = (Decimal(spend * 100) / Decimal(clicks)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return float(cents / 100)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**6)), min_size=1, max_size=40))
def test_mean_bid_rounds_half_up_exactly(spark, pairs):
    df = spark.createDataFrame(pairs, "spend_hour BIGINT, clicks BIGINT")
    got = [r["bid_set"] for r in df.select(rollup.mean_bid().alias("bid_set")).collect()]
    assert got == [half_up(s, c) for s, c in pairs]


def test_ties_round_up(spark):
    df = spark.createDataFrame([(23, 40), (1, 8), (5, 3), (1, 200)], "spend_hour BIGINT, clicks BIGINT")
    got = [r[0] for r in df.select(rollup.mean_bid()).collect()]
    assert got == [0.58, 0.13, 1.67, 0.01]


def test_counts_add_up_to_accepted_events(spark, data_dir):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = os.path.join(data_dir, "odd")
    tracking = read_tracking(spark, root)
    m = hourly.hourly_metrics_frame(tracking, read_job_topic(spark, root))
    total = m.agg(
        F.sum(F.col("clicks") + F.col("conversion") + F.col("qualified_application") + F.col("disqualified_application"))
    ).first()[0]
    assert total == events.accepted_events(tracking).count()
    clicks = events.accepted_events(tracking).where(F.col("custom_track") == "click")
    spend = clicks.agg(F.sum(F.coalesce("bid", F.lit(0)))).first()[0]
    assert m.agg(F.sum("spend_hour")).first()[0] == spend


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2**60 - 1), st.integers(0, 2**48 - 1), st.booleans()), min_size=1, max_size=50))
def test_uuid_time_matches_python_uuid(spark, cases):
    import datetime as dt
    import uuid

    rows = []
    for ticks, node, upper in cases:
        u = uuid.UUID(
            fields=(ticks & 0xFFFFFFFF, (ticks >> 32) & 0xFFFF, ((ticks >> 48) & 0x0FFF) | 0x1000, 0x80, 0, node)
        )
        text = str(u).upper() if upper else str(u)
        seconds = (u.time - 0x01B21DD213814000) // 10_000_000
        rows.append((text, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)))
    df = spark.createDataFrame([(t,) for t, _ in rows], "create_time STRING")
    got = [r[0] for r in df.select(events.uuid_event_time()).collect()]
    assert got == [e for _, e in rows]
