"""Clickstream, session and fraud jobs over a folder of shop feeds.

Each job is a function of ``(spark, feeds_dir)`` plus parameters with their
standard values, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.values import utc
from shoplens.operators import clickstream, fraud, journeys
from shoplens.plans import maintain
from shoplens.plans.tables import AS_OF, ShopTables
from shoplens.session import shared_folder
from shoplens.sources.store import Store

# Arrival cut-off splitting stored buckets from newly arrived events.
EXTEND_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
BOT_CUSTOMER = "23"
BOT_SESSION = "sess-bot-0001"


def normalize_events(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Leniently cleaned clickstream, one row per event."""
    return ShopTables(spark, feeds_dir).events


def validate_events(spark: SparkSession, feeds_dir: str, store_dir: str | None = None) -> DataFrame:
    """Strict screening of every clickstream row with a reason for each rejection.

    Rejected rows are written to the ``quarantine`` table at ``store_dir`` (default: a new
    folder in the checkpoint folder).
    """
    clicks = ShopTables(spark, feeds_dir).feeds.click_feed
    maintain.quarantine_clicks(Store(spark, store_dir or shared_folder(spark, "screened-clicks")), clicks)
    return clickstream.validate_events(clicks)


def live_events(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The accepted live events that feed the streaming jobs."""
    return ShopTables(spark, feeds_dir).live_events


def seed_sessions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One empty bucket per (customer, session) of the sessions feed."""
    return ShopTables(spark, feeds_dir).seeded_sessions


def bucket_sessions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Nested session buckets over all cleaned events and seeded sessions."""
    return ShopTables(spark, feeds_dir).buckets


def flatten_sessions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Session buckets unnested back to one row per recorded event."""
    return clickstream.flatten_sessions(ShopTables(spark, feeds_dir).buckets)


def extend_session_buckets(spark: SparkSession, feeds_dir: str,
                           cutoff: dt.datetime = EXTEND_CUTOFF, store_dir: str | None = None) -> DataFrame:
    """Buckets stored from events that arrived before ``cutoff``, extended with the rest.

    With ``store_dir``, the stored buckets (created from the early events when
    absent) are merged with the later events; merged events are never added twice.
    """
    t = ShopTables(spark, feeds_dir)
    events = clickstream.normalize_events(t.feeds.click_feed, t.feeds.session_feed, t.as_of,
                                          keep_arrival=True)
    early = F.col("received_at") < utc(cutoff)
    old = events.where(early).drop("received_at")
    new = events.where(~early).drop("received_at")
    stored = clickstream.bucket_sessions(old, t.seeded_sessions)
    if store_dir:
        store = Store(spark, store_dir)
        if not store.exists("user_sessions"):
            maintain.seed_stored_sessions(store, t.seeded_sessions)
            maintain.extend_stored_buckets(store, old, load=0)
        maintain.extend_stored_buckets(store, new)
        return store.read("user_sessions")
    # The ids alone say what is merged already: cleaning and linking those events again would move them all.
    applied = t.feeds.click_feed.where(early).select(F.col("event_id").alias("event_seq"))
    return clickstream.extend_session_buckets(stored, new, applied=applied)


def expire_sessions(spark: SparkSession, feeds_dir: str, as_of: dt.datetime = AS_OF,
                    ttl_seconds: int = 2_592_000, store_dir: str | None = None) -> DataFrame:
    """Buckets still within the retention period at ``as_of`` (the stored ones too)."""
    if store_dir:
        maintain.expire_stored_sessions(Store(spark, store_dir), as_of, ttl_seconds)
    return clickstream.expire_sessions(ShopTables(spark, feeds_dir).buckets, as_of, ttl_seconds)


def session_stats(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per-session owner, totals, time range and per-action counts."""
    return clickstream.session_stats(ShopTables(spark, feeds_dir).events)


def funnel(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Conversion funnel over the four actions."""
    return clickstream.funnel(ShopTables(spark, feeds_dir).events)


def approx_funnel(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The funnel with approximate distinct session counts."""
    return clickstream.approx_funnel(ShopTables(spark, feeds_dir).events)


def funnel_trend(spark: SparkSession, feeds_dir: str, store_dir: str | None = None, since: dt.datetime | None = None,
                 first_day: dt.date = dt.date(2025, 1, 1), last_day: dt.date = dt.date(2026, 6, 30), days: int = 30) -> DataFrame:
    """Sessions and customers (estimates) reaching each funnel stage in the 30 days up to each day.

    A sketch per day is stored at ``store_dir`` (default: a new folder in the checkpoint folder). With
    ``since`` only clicks received from then on are read and merged into the stored days.
    """
    store = Store(spark, store_dir or shared_folder(spark, "funnel-days"))
    t = ShopTables(spark, feeds_dir)
    events = clickstream.normalize_events(t.feeds.click_feed, t.feeds.session_feed, t.as_of, keep_arrival=True)
    maintain.add_funnel_days(store, events if since is None else events.where(F.col("received_at") >= utc(since)))
    return journeys.funnel_trend(store.read("funnel_days"), first_day, last_day, days)


def cart_abandonment(spark: SparkSession, feeds_dir: str, limit: int = 20) -> DataFrame:
    """Most recent sessions with a cart add and no checkout."""
    return clickstream.cart_abandonment(ShopTables(spark, feeds_dir).events, limit)


def session_cart_products(spark: SparkSession, feeds_dir: str, limit: int = 1000) -> DataFrame:
    """Busiest sessions with cart activity and the products added."""
    return clickstream.session_cart_products(ShopTables(spark, feeds_dir).events, limit)


def lookup_session(spark: SparkSession, feeds_dir: str, customer_id: str = BOT_CUSTOMER,
                   session_id: str = BOT_SESSION) -> DataFrame:
    """One session bucket by customer and session id."""
    return clickstream.lookup_session(ShopTables(spark, feeds_dir).buckets, customer_id, session_id)


def lookup_session_stats(spark: SparkSession, feeds_dir: str,
                         session_id: str = BOT_SESSION) -> DataFrame:
    """The statistics of one session."""
    return clickstream.lookup_session_stats(session_stats(spark, feeds_dir), session_id)


def cart_totals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Cart contents per session from cart adds, capped at stock."""
    t = ShopTables(spark, feeds_dir)
    return clickstream.cart_totals(t.events, t.catalog)


def velocity_hits(spark: SparkSession, feeds_dir: str, threshold: int = 10,
                  window_seconds: int = 60) -> DataFrame:
    """Fraud velocity rule over the cleaned clickstream."""
    return fraud.velocity_hits(ShopTables(spark, feeds_dir).events, threshold, window_seconds)


def flag_sessions(spark: SparkSession, feeds_dir: str, store_dir: str | None = None) -> DataFrame:
    """Session buckets with the velocity-hit flag set (on the stored ones too)."""
    t = ShopTables(spark, feeds_dir)
    if store_dir:
        maintain.flag_stored_sessions(Store(spark, store_dir), fraud.velocity_hits(t.events))
    flagged = fraud.flag_sessions(t.buckets, fraud.velocity_hits(t.events))
    return flagged.select("customer_id", "session_id", "event_count", "flagged")


def alert_records(spark: SparkSession, feeds_dir: str, store_dir: str | None = None) -> DataFrame:
    """One fraud alert per velocity hit (appended once to the stored alerts, if given)."""
    hits = velocity_hits(spark, feeds_dir)
    if store_dir:
        maintain.record_alerts(Store(spark, store_dir), hits)
    return fraud.alert_records(hits)


def recent_alerts(spark: SparkSession, feeds_dir: str, limit: int = 20) -> DataFrame:
    """The newest fraud alerts."""
    return fraud.recent_alerts(alert_records(spark, feeds_dir), limit)
