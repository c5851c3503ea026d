"""Jobs about visitors, owners and forecasts, on small logs that the tests make up."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally import schemas
from adtally.operators import sequences
from adtally.plans import billing, forecasts, listings
from adtally.streaming import ingest, matches
from tests.test_hand_cases import _uuid_at

DAY = dt.datetime(2024, 3, 1)
FIELDS = "create_time string, ts string, job_id long, custom_track string, bid int, campaign_id long, group_id long, publisher_id long, uid string"


def log(spark, events):
    """The event log of (hours after the start, type, job, visitor, publisher, bid, campaign, group); the last four may be left out."""
    rows = []
    for i, (hours, kind, job, uid, *rest) in enumerate(events):
        publisher, bid, campaign, group = [*rest, *(1, 0, 10, 100)[len(rest):]]
        at = DAY + dt.timedelta(hours=hours)
        rows.append((_uuid_at(at, i + 1), str(at), job, kind, bid, campaign, group, publisher, uid))
    frame = spark.createDataFrame(rows, FIELDS)
    return frame.select(*(F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.TRACKING.fields))


def stored(scratch, events, name="tracking"):
    events.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_events_stay_with_the_company_of_their_time(spark, scratch):
    events = [(-5, "click", 1, "a", 1, 2), (1, "click", 1, "a", 1, 3), (10, "click", 1, "a", 1, 4), (10.5, "conversion", 1, "b"), (30, "click", 1, "a", 1, 5), (2, "click", 1, "a", 1, 6, 99), (3, "click", 2, "a", 1, 7)]
    images = [(0, 7, 0, 1), (0, 8, 0, 2), (10, 9, 1, 0), (11, 9, 1, 1), (30, 7, 0, 3)]
    topic = [(None, f'{{"id":1,"company_id":{c},"campaign_id":10,"group_id":100}}'.encode(), "jobs", p, o, DAY + dt.timedelta(hours=h), 0) for h, c, p, o in images]
    root = stored(scratch, log(spark, events))
    stored(scratch, spark.createDataFrame(topic, schemas.TOPIC), "job_feed")
    found = {(r.company_id, r.dates.day): (r.clicks, r.spend, r.conversion) for r in billing.company_at_event_time(spark, root).collect()}
    assert found == {(8, 29): (1, 2, 0), (8, 1): (1, 3, 0), (9, 1): (1, 4, 1), (7, 2): (1, 5, 0), (None, 1): (2, 13, 0)}
    cube = billing.spend_cube(spark, root).collect()
    assert [(r.clicks, r.spend) for r in cube if r.all_companies and r.all_campaigns and r.all_groups and r.all_dates] == [(6, 27)]
    # by the current image, campaign 99 and job 2 have no company
    assert {(r.company_id, r.spend) for r in cube if not r.all_companies and r.all_campaigns and r.all_groups and r.all_dates} == {(7, 14), (None, 13)}


def test_repeated_clicks_are_credited_once_the_pause_is_over(spark, scratch):
    events = [
        (0, "click", 1, "a", 1, 5), (1, "click", 1, "a", 1, 3), (23, "click", 1, "a", 1, 2), (24, "click", 1, "a", 1, 4), (47, "click", 1, "a", 1, 1),
        (1, "click", 2, "a", 1, 9), (2, "click", 1, None, 1, 1), (2, "click", 1, None, 1, 1), (3, "click", 1, "", 1, 1),
        # in one second the dearer click comes first, then the smaller campaign
        (5, "click", 3, "b", 1, 1, 10), (5, "click", 3, "b", 1, 6, 12), (5, "click", 3, "b", 1, 6, 11), (6, "click", 3, "b", 1, None, 10),
    ]
    found = {(r.campaign_id, r.dates.day): tuple(r)[2:] for r in billing.repeat_click_credit(spark, stored(scratch, log(spark, events))).collect()}
    assert found == {(10, 1): (9, 23, 4, 6), (10, 2): (2, 5, 1, 1), (11, 1): (1, 6, 0, 0), (12, 1): (1, 6, 1, 6)}


def test_previous_values_cross_spans(spark):
    rng = np.random.default_rng(1)
    rows = [(int(k), DAY + dt.timedelta(minutes=int(m)), i, None if i % 3 else i) for i, (k, m) in enumerate(zip(rng.integers(0, 3, 300), rng.integers(0, 2000, 300)))]
    frame = spark.createDataFrame(rows, "k int, at timestamp, i int, v int")
    found = {r.i: r.before for r in sequences.with_previous(frame, ["k"], "at", [F.col("i")], F.col("v"), "before").collect()}
    last = {}
    for k, _, i, v in sorted(rows):
        assert found[i] == last.get(k)
        last[k] = v if v is not None else last.get(k)


def test_forecast_beats_the_day_before_and_ignores_later_days(spark, data_dir):
    found = forecasts.publisher_click_forecast(spark, os.path.join(data_dir, "sf0.1")).toPandas()
    clicks = found.pivot_table(index="dates", columns=["publisher_id", "hours"], values="clicks", aggfunc="first").astype(float)
    assert len(found) == found.publisher_id.nunique() * 24 * 8 and (found.forecast >= 0).all()
    assert found.clicks.isna().sum() == found.publisher_id.nunique() * 24
    forecast = found.pivot_table(index="dates", columns=["publisher_id", "hours"], values="forecast")
    tested = sorted(clicks.dropna().index)[1:]
    naive = ((clicks.shift(1) - clicks).loc[tested] ** 2).sum().sum()
    assert ((forecast - clicks).loc[tested] ** 2).sum().sum() < 0.8 * naive
    days = np.random.default_rng(3).poisson(5, (20, 24)).astype(float)
    assert (forecasts.hourly_forecast(days)[:15] == forecasts.hourly_forecast(days[:14])).all()


def test_search_ranks_by_words_and_breaks_ties_by_key(spark):
    docs = spark.createDataFrame([(3, "Night driver"), (1, "driver NIGHT"), (2, "cook"), (4, "driver driver driver day"), (5, "")], "id long, text string")
    index = listings.inverted_index(docs, "id", F.col("text"))
    queries = spark.createDataFrame([("Driver, night!",), ("night driver",), ("baker",), ("Cook",)], "query string")
    found = defaultdict(list)
    for r in listings.best_matches(queries, index, "id", 2).orderBy("query", "rank").collect():
        found[r.query].append(r.id)
    assert found == {"Driver, night!": [1, 3], "night driver": [1, 3], "Cook": [2]}


def test_matches_are_found_once_across_restarts_in_any_order(spark, scratch):
    events = [(h, "click", 1, "a", 5) for h in (0, 1, 200)] + [(10, "conversion", 1, "a"), (168, "conversion", 1, "a"), (9, "conversion", 2, "a"), (9, "conversion", 1, "b")]
    frame = log(spark, events).persist()
    conversions, clicks = frame.where("custom_track = 'conversion'"), frame.where("custom_track = 'click'")
    for part in (conversions, clicks, clicks):
        # the second delivery of the clicks repeats them exactly
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        stream = ingest.read_tracking_stream(spark, f"{scratch}/log")
        ingest.run_until_caught_up([matches.start_click_matches(stream, f"{scratch}/out", f"{scratch}/checkpoint")])
    found = spark.read.schema(matches.MATCHES).parquet(f"{scratch}/out").collect()
    hours = lambda t: (t - DAY).total_seconds() / 3600
    assert sorted((hours(r.click_time), hours(r.conversion_time)) for r in found) == [(0, 10), (0, 168), (1, 10), (1, 168)]
    assert {r.publisher_id for r in found} == {5}


def test_matches_are_dealt_to_as_many_tasks_as_they_need(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"common word{i % 7} word{i % 3}") for i in range(60)], "id long, text string")
    index = listings.inverted_index(docs, "id", F.col("text"))
    titles = spark.createDataFrame([("Common word1",), ("word2 word5",), ("absent",)], "query string")
    whole = sorted(listings.best_matches(titles, index, "id", 4).collect())
    monkeypatch.setattr(listings, "MATCHES", 10)
    dealt = []
    repartition = type(index).repartition
    monkeypatch.setattr(type(index), "repartition", lambda frame, n, *by: dealt.append(n) or repartition(frame, n, *by))
    assert sorted(listings.best_matches(titles, index, "id", 4).collect()) == whole and len(whole) == 8
    assert dealt[0] >= 6
