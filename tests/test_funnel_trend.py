"""The funnel's daily history: near the exact counts, and the same however the clicks arrive."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import journeys
from shoplens.plans import clicks, expected_sql, maintain
from shoplens.plans.tables import ShopTables
from shoplens.sources.store import Store
from tests.compare import duck


@pytest.mark.parametrize("feeds", ["feeds_small", "feeds_odd"])
def test_near_exact_counts_and_equal_after_late_clicks(spark, request, scratch_dir, feeds):
    src = request.getfixturevalue(feeds)
    exact = {(day, stage): counts for day, stage, *counts in duck(src).execute(expected_sql.FUNNEL_TREND_SQL).fetchall()}
    whole = {(r["day"], r["stage"]): [r["sessions"], r["customers"]] for r in clicks.funnel_trend(spark, src).collect()}
    assert whole.keys() == exact.keys()
    for key, counts in exact.items():
        assert all(abs(got - want) <= max(2, want / 20) and (want or not got) for got, want in zip(whole[key], counts))

    store, since = Store(spark, os.path.join(scratch_dir, "store")), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    t = ShopTables(spark, src)
    early = t.feeds.click_feed.where(F.col("received_at") < since).select("event_id")
    maintain.add_funnel_days(store, t.events.join(early, t.events.event_seq == early.event_id, "left_semi"))
    for _ in range(2):  # a repeated step changes nothing
        parts = clicks.funnel_trend(spark, src, store.root, since)
    assert {(r["day"], r["stage"]): [r["sessions"], r["customers"]] for r in parts.collect()} == whole


def test_large_counts_do_not_depend_on_the_batches(spark):
    """Made-up clicks: enough sessions on one day that the sketches estimate."""
    day = dt.date(2026, 1, 5)
    events = spark.range(200_000).select(
        F.concat(F.lit("s"), "id").alias("session_id"), (F.col("id") % 50_000).cast("string").alias("customer_id"),
        F.lit("page_view").alias("action_type"), F.lit(dt.datetime(2026, 1, 5, 12)).alias("event_time"))
    halves = [events.where(F.col("session_id") < "s3").coalesce(1), events.where(F.col("session_id") >= "s2")]
    once = journeys.merge_funnel_days(journeys.funnel_days(events.coalesce(1)))
    twice = journeys.merge_funnel_days(journeys.funnel_days(halves[0]).union(journeys.funnel_days(halves[1])))
    got = [journeys.funnel_trend(s, day, day).where("stage = 'page_view'").first() for s in (once, twice)]
    assert got[0] == got[1]
    assert abs(got[0]["sessions"] - 200_000) < 10_000 and abs(got[0]["customers"] - 50_000) < 2_500
