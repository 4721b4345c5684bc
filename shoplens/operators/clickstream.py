"""Clickstream: event cleaning, session buckets, session statistics, funnel, carts.

The flat event table (event_seq, customer_id, session_id, action_type, product_id,
event_time) is the primary form. Session buckets nest a session's events into one
row; analytics stay on the flat events, where a very busy session is still spread
over many tasks by Spark's partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.values import MONEY, id_text, utc

# The four action types the store records, in funnel order.
ACTIONS = ["page_view", "add_to_cart", "checkout", "purchase"]

EVENT_STRUCT = "struct<action_type:string,product_id:string,timestamp:timestamp>"
EVENTS_ARRAY = f"array<{EVENT_STRUCT}>"
BUCKET_COLUMNS = ["customer_id", "session_id", "events", "event_count", "start_time",
                  "end_time", "flagged"]
STATS_COLUMNS = ["session_id", "customer_id", "total_events", "first_event_time", "last_event_time", "event_counts"]
UNKNOWN_CUSTOMER = "unknown"


def session_owners(session_feed: DataFrame) -> DataFrame:
    """Per session_id, the numerically lowest non-null customer id (as given)."""
    return (session_feed.where(F.col("customer_id").isNotNull())
            .groupBy("session_id")
            .agg(F.min_by("customer_id", F.col("customer_id").try_cast(T.DecimalType(38, 0)))
                 .alias("_owner")))


def _with_owner(events: DataFrame, session_feed: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    owners = owners if owners is not None else session_owners(session_feed)
    return (events.join(owners, "session_id", "left")
            .withColumn("customer_id", F.coalesce(F.col("_owner"), F.lit(UNKNOWN_CUSTOMER)))
            .drop("_owner"))


def normalize_events(click_feed: DataFrame, session_feed: DataFrame,
                     as_of: dt.datetime | str, keep_arrival: bool = False) -> DataFrame:
    """Lenient cleaning: one row per event id, four action types, owner from sessions.

    The lower-cased type is kept when it is one of the four actions; anything else
    (remove_from_cart, other words, padded text, null) becomes page_view. A missing
    event time is ``as_of``. ``keep_arrival`` also keeps ``received_at``.
    """
    lowered = F.lower(F.col("event_type"))
    # Rows sharing an event id are identical copies, so ``distinct`` removes
    # redeliveries with a hash aggregation that filters on any column pass through. It
    # follows the join, which has brought the copies together: events move once for both.
    events = click_feed.select(
        F.col("event_id").alias("event_seq"), "session_id",
        F.when(lowered.isin(ACTIONS), lowered).otherwise(F.lit("page_view")).alias("action_type"),
        id_text(F.col("product_id")).alias("product_id"),
        F.coalesce(F.col("event_time"), utc(as_of)).alias("event_time"),
        *(["received_at"] if keep_arrival else []))
    cols = ["event_seq", "customer_id", "session_id", "action_type", "product_id", "event_time"]
    return _with_owner(events, session_feed).select(*cols, *(["received_at"] if keep_arrival else [])).distinct()


def validate_events(click_feed: DataFrame) -> DataFrame:
    """Strict screening as the live endpoint applies it, with a reason per rejection.

    Only the exact four action names pass (case-sensitive, untrimmed). A null or
    empty session id is replaced by an id derived from the event id. A streaming
    input is expected to be deduplicated already (within its watermark).
    """
    typ = F.col("event_type")
    reason = (F.when(typ.isNull(), F.lit("missing_action"))
              .when(~typ.isin(ACTIONS), F.lit("invalid_action")))
    session = F.when(F.col("session_id").isNull() | (F.col("session_id") == ""),
                     F.concat(F.lit("sess-gen-"), F.col("event_id").cast("string"))) \
        .otherwise(F.col("session_id"))
    judged = click_feed.select(
        F.col("event_id").alias("event_seq"), session.alias("session_id"),
        typ.alias("action_type"), reason.isNull().alias("accepted"),
        reason.alias("reject_reason"))
    return judged if click_feed.isStreaming else judged.distinct()


def quarantine(validated: DataFrame) -> DataFrame:
    """The rejected rows of ``validate_events`` with their reason."""
    return validated.where(~F.col("accepted"))


def live_events(click_feed: DataFrame, session_feed: DataFrame,
                owners: DataFrame | None = None, keep_arrival: bool = True) -> DataFrame:
    """Accepted live events with owner, product and time (arrival time when missing).

    Works on a batch or a streaming ``click_feed``; the session owners are a static
    lookup either way (``owners``, when given, is a precomputed ``session_owners``).
    """
    accepted = click_feed.where(F.col("event_type").isin(ACTIONS)).select(
        F.col("event_id").alias("event_seq"), "session_id",
        F.col("event_type").alias("action_type"),
        id_text(F.col("product_id")).alias("product_id"),
        F.coalesce(F.col("event_time"), F.col("received_at")).alias("event_time"),
        "received_at")
    owned = _with_owner(accepted, session_feed, owners).select(
        "event_seq", "customer_id", "session_id", "action_type", "product_id", "event_time",
        *(["received_at"] if keep_arrival else []))
    return owned if click_feed.isStreaming else owned.distinct()


def seed_sessions(session_feed: DataFrame) -> DataFrame:
    """One empty, unflagged bucket per distinct (customer, session) of the sessions feed."""
    pairs = session_feed.select(
        F.coalesce(F.col("customer_id"), F.lit(UNKNOWN_CUSTOMER)).alias("customer_id"),
        "session_id").distinct()
    return pairs.select(
        "customer_id", "session_id", F.array().cast(EVENTS_ARRAY).alias("events"),
        F.lit(0).cast("bigint").alias("event_count"),
        F.lit(None).cast("timestamp").alias("start_time"),
        F.lit(None).cast("timestamp").alias("end_time"),
        F.lit(False).alias("flagged"))


def _nest(events: DataFrame, *also: str) -> DataFrame:
    """Group flat events into (customer, session) lists ordered by (time, seq)."""
    grouped = events.groupBy("customer_id", "session_id", *also).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("event_time").alias("t"), F.col("event_seq").alias("s"),
            "action_type", "product_id"))).alias("_sorted"),
        F.count(F.lit(1)).alias("event_count"),
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"))
    return grouped.select(
        "customer_id", "session_id", *also, F.col("_sorted")[0]["s"].alias("first_event_seq"),
        F.transform("_sorted", lambda e: F.struct(
            e["action_type"].alias("action_type"), e["product_id"].alias("product_id"),
            e["t"].alias("timestamp"))).cast(EVENTS_ARRAY).alias("events"),
        "event_count", "start_time", "end_time")


def bucket_sessions(events: DataFrame, seeded: DataFrame | None = None) -> DataFrame:
    """Nested session buckets over flat events, plus empty seeded pairs."""
    nested = _nest(events).withColumn("flagged", F.lit(False))
    if seeded is None:
        return nested.select(*BUCKET_COLUMNS)
    only_seeded = seeded.join(nested.select("customer_id", "session_id"),
                              ["customer_id", "session_id"], "left_anti")
    return nested.select(*BUCKET_COLUMNS).unionByName(only_seeded.select(*BUCKET_COLUMNS))


def session_parts(events: DataFrame, *also: str) -> DataFrame:
    """Session buckets per period and load, over events with ``part`` (their period) and ``load``.

    ``also`` names columns that follow from the session and are kept.
    """
    return _nest(events, "part", "load", *also).withColumn("flagged", F.lit(False))


def flag_parts(flagged: DataFrame) -> DataFrame:
    """Rows without events that flag these sessions in these periods (``part``)."""
    return flagged.select(
        "customer_id", "session_id", "part", F.lit(0).alias("load"), F.array().cast(EVENTS_ARRAY).alias("events"),
        F.lit(0).cast("bigint").alias("event_count"), F.lit(True).alias("flagged"))


def join_session_parts(rows: DataFrame) -> DataFrame:
    """Whole session buckets from those of each period.

    Events that a later load brought follow those stored before, and don't move the start.
    """
    pieces = F.array_sort(F.collect_list(F.struct("load", "part", "events")))
    joined = rows.groupBy("customer_id", "session_id").agg(
        F.flatten(F.transform(pieces, lambda piece: piece["events"])).alias("events"),
        F.sum("event_count").alias("event_count"),
        F.min(F.when(F.col("start_time").isNotNull(), F.struct("load", "start_time"))).alias("_start"),
        F.max("end_time").alias("end_time"), F.bool_or("flagged").alias("flagged"))
    return joined.withColumn("start_time", F.col("_start.start_time")).select(*BUCKET_COLUMNS)


def flatten_sessions(buckets: DataFrame) -> DataFrame:
    """One row per recorded event of each bucket; empty buckets give no row."""
    return buckets.select("customer_id", "session_id", F.posexplode("events").alias("pos", "e")) \
        .select("customer_id", "session_id", F.col("pos").cast("int"),
                F.col("e.action_type").alias("action_type"),
                F.col("e.product_id").alias("product_id"),
                F.col("e.timestamp").alias("event_time"))


def extend_session_buckets(stored: DataFrame, new_events: DataFrame,
                           applied: DataFrame | None = None) -> DataFrame:
    """Append newly arrived events to stored buckets.

    New events of a pair are appended in (event_time, event_seq) order after the
    stored list; the count grows, end_time moves forward, start_time and flagged
    stay (an empty bucket takes its start from the new events). ``applied`` lists
    event_seq values already merged; they are skipped, so a rerun adds nothing.
    """
    if applied is not None:
        new_events = new_events.join(applied.select("event_seq"), "event_seq", "left_anti")
    fresh = _nest(new_events).select(
        F.col("customer_id").alias("_customer"), F.col("session_id").alias("_session"), F.col("events").alias("_new"),
        F.col("event_count").alias("_new_count"), F.col("start_time").alias("_new_start"),
        F.col("end_time").alias("_new_end"))
    merged = stored.join(fresh, F.col("customer_id").eqNullSafe(F.col("_customer"))
                         & F.col("session_id").eqNullSafe(F.col("_session")), "full_outer")
    empty = F.array().cast(EVENTS_ARRAY)
    return merged.select(
        F.coalesce("customer_id", "_customer").alias("customer_id"),
        F.coalesce("session_id", "_session").alias("session_id"),
        F.concat(F.coalesce("events", empty), F.coalesce("_new", empty)).alias("events"),
        (F.coalesce("event_count", F.lit(0)) + F.coalesce("_new_count", F.lit(0)))
        .cast("bigint").alias("event_count"),
        F.coalesce("start_time", "_new_start").alias("start_time"),
        F.greatest("end_time", "_new_end").alias("end_time"),
        F.coalesce("flagged", F.lit(False)).alias("flagged"))


def expire_sessions(buckets: DataFrame, as_of: dt.datetime | str,
                    ttl_seconds: int = 2_592_000) -> DataFrame:
    """Drop buckets whose last activity is more than ``ttl_seconds`` before ``as_of``."""
    cutoff = utc(as_of) - F.make_dt_interval(secs=F.lit(ttl_seconds))
    return buckets.where(F.col("end_time").isNull() | (F.col("end_time") >= cutoff))


def _action_counts() -> list:
    return [F.count_if(F.col("action_type") == a).alias(f"_n_{a}") for a in ACTIONS]


def _counts_map() -> F.Column:
    pairs = []
    for a in ACTIONS:
        pairs += [F.lit(a), F.col(f"_n_{a}")]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v > 0)


def _earliest_customer() -> F.Column:
    return F.min_by("customer_id", F.struct("event_time", "event_seq"))


def stats_parts(buckets: DataFrame) -> DataFrame:
    """Session statistics of each row of ``session_parts``, without moving any."""
    def count(action: str) -> F.Column:
        return F.size(F.filter("events", lambda e: e["action_type"] == action)).cast("bigint").alias(f"_n_{action}")

    per = buckets.where(F.col("event_count") > 0).select(
        "part", "session_id", "customer_id", F.col("event_count").alias("total_events"),
        F.col("start_time").alias("first_event_time"), F.col("end_time").alias("last_event_time"), "first_event_seq", *map(count, ACTIONS))
    return per.select("part", *STATS_COLUMNS[:-1], _counts_map().alias("event_counts"), "first_event_seq")


def join_stats_parts(rows: DataFrame) -> DataFrame:
    """Whole session statistics from those of each period and load."""
    per = rows.groupBy("session_id").agg(
        F.min_by("customer_id", F.struct("first_event_time", "first_event_seq")).alias("customer_id"),
        F.sum("total_events").alias("total_events"),
        F.min("first_event_time").alias("first_event_time"), F.max("last_event_time").alias("last_event_time"),
        *[F.sum(F.coalesce(F.col("event_counts")[a], F.lit(0))).alias(f"_n_{a}") for a in ACTIONS])
    return per.select(*STATS_COLUMNS[:-1], _counts_map().alias("event_counts"))


def session_stats(events: DataFrame) -> DataFrame:
    """Per session: owner of its earliest event, totals, time range, per-action counts."""
    per = events.groupBy("session_id").agg(
        _earliest_customer().alias("customer_id"),
        F.count(F.lit(1)).alias("total_events"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        *_action_counts())
    return per.select(*STATS_COLUMNS[:-1], _counts_map().alias("event_counts"))


def _rate(count: F.Column, base: F.Column) -> F.Column:
    divisor = F.when(base == 0, F.lit(1)).otherwise(base).cast(T.DecimalType(20, 0))
    return F.round(count.cast(T.DecimalType(20, 0)) * 100 / divisor, 2).cast("double")


def _stages(totals: DataFrame) -> DataFrame:
    """Four (stage, count, conversion_rate) rows from a one-row table of counts."""
    stacked = totals.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("stage"), F.coalesce(F.col(a), F.lit(0)).cast("bigint").alias("count"))
        for a in ACTIONS])), F.coalesce(F.col("page_view"), F.lit(0)).alias("_base"))
    return stacked.select("stage", "count", _rate(F.col("count"), F.col("_base")).alias("conversion_rate"))


def funnel(events: DataFrame) -> DataFrame:
    """Sessions reaching each action, and each stage's rate against page-view sessions.

    Stages are independent. Sessions are first reduced to four flags (combined
    map-side), then counted in one global aggregate.
    """
    flags = events.groupBy("session_id").agg(*[
        F.bool_or(F.col("action_type") == a).alias(a) for a in ACTIONS])
    totals = flags.agg(*[F.count_if(F.col(a)).alias(a) for a in ACTIONS])
    return _stages(totals)


def approx_funnel(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The funnel with HyperLogLog++ distinct session counts (one pass, mergeable)."""
    totals = events.agg(*[
        F.approx_count_distinct(F.when(F.col("action_type") == a, F.col("session_id")), rsd)
        .alias(a) for a in ACTIONS])
    return _stages(totals)


def funnel_snapshot(funnel_rows: DataFrame, computed_at: dt.datetime | str) -> DataFrame:
    return funnel_rows.withColumn("computed_at", utc(computed_at))


def _session_summary(events: DataFrame) -> DataFrame:
    return events.groupBy("session_id").agg(
        _earliest_customer().alias("customer_id"),
        F.count(F.lit(1)).alias("event_count"),
        F.max("event_time").alias("last_activity"),
        F.bool_or(F.col("action_type") == "add_to_cart").alias("_added"),
        F.bool_or(F.col("action_type") == "checkout").alias("_checked_out"))


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Sessions with a cart add and no checkout (purchase alone counts)."""
    return _session_summary(events).where(F.col("_added") & ~F.col("_checked_out")).drop("_added", "_checked_out")


def cart_abandonment(events: DataFrame, limit: int = 20) -> DataFrame:
    """The most recent abandoned carts."""
    return (abandoned_carts(events)
            .orderBy(F.col("last_activity").desc(), F.col("session_id").asc())
            .limit(limit)
            .select("session_id", "customer_id", "event_count", "last_activity"))


def session_cart_products(events: DataFrame, limit: int = 1000) -> DataFrame:
    """Busiest sessions with cart adds and the sorted set of products added.

    A cart add without a product contributes a null, placed first.
    """
    add = F.col("action_type") == "add_to_cart"
    per = events.groupBy("session_id").agg(
        _earliest_customer().alias("customer_id"),
        F.count(F.lit(1)).alias("event_count"),
        F.bool_or(add).alias("_added"),
        F.bool_or(add & F.col("product_id").isNull()).alias("_null_add"),
        F.collect_set(F.when(add, F.col("product_id"))).alias("_set"))
    nulls = F.when(F.col("_null_add"), F.array(F.lit(None).cast("string"))) \
        .otherwise(F.array().cast("array<string>"))
    return (per.where("_added")
            .orderBy(F.col("event_count").desc(), F.col("session_id").asc())
            .limit(limit)
            .select("session_id", "customer_id",
                    F.concat(nulls, F.array_sort("_set")).alias("products"), "event_count"))


def product_interest(events: DataFrame) -> DataFrame:
    """Per product, the sessions that viewed it, carted it and bought it.

    Sessions are reduced to one row per product first, so a product in a large share of all
    events is counted in many tasks.
    """
    stages = {"page_view": "view_sessions", "add_to_cart": "cart_sessions", "purchase": "purchase_sessions"}
    per = events.where("product_id is not null").groupBy("product_id", "session_id").agg(
        *[F.bool_or(F.col("action_type") == action).alias(name) for action, name in stages.items()])
    return per.groupBy("product_id").agg(*[F.count_if(name).alias(name) for name in stages.values()])


def customer_activity(events: DataFrame) -> DataFrame:
    """Per customer: sessions, cart adds and the time last seen."""
    per = events.groupBy("customer_id", "session_id").agg(
        F.count_if(F.col("action_type") == "add_to_cart").alias("_adds"), F.max("event_time").alias("_last"))
    return per.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sessions"), F.sum("_adds").alias("cart_adds"),
                                          F.max("_last").alias("last_seen"))


def lookup_session(buckets: DataFrame, customer_id: str, session_id: str) -> DataFrame:
    """The bucket whose customer and session ids both match exactly."""
    return buckets.where((F.col("customer_id") == customer_id) & (F.col("session_id") == session_id))


def lookup_session_stats(stats: DataFrame, session_id: str) -> DataFrame:
    return stats.where(F.col("session_id") == session_id)


def cart_totals(events: DataFrame, products: DataFrame) -> DataFrame:
    """Cart per session from cart adds: quantities capped at stock, count, subtotal."""
    adds = events.where((F.col("action_type") == "add_to_cart") & F.col("product_id").isNotNull())
    per_product = (adds.groupBy("session_id", "product_id").agg(F.count(F.lit(1)).alias("_adds"))
                   .join(products.select("product_id", "unit_price", "stock_quantity"), "product_id")
                   .withColumn("_qty", F.least(F.col("_adds"), F.col("stock_quantity").cast("bigint"))))
    return per_product.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("distinct_products"),
        F.sum("_qty").cast("bigint").alias("item_count"),
        F.sum(F.col("_qty") * F.col("unit_price")).cast(MONEY).alias("subtotal"))
