"""Store maintenance: the steps that change stored tables after the full load.

Each function takes a ``Store`` and the rows to apply. Facts are stored first, once per key,
and what follows from them is worked out again for the periods they touch. A step that was
stopped can therefore be run again, and a repeated step changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators import accounts, allocation, catalog, changes, clickstream, customers, fraud, journeys, orders
from shoplens.session import saved
from shoplens.sources.store import PART, STORE_KEYS, UNDATED, Store, gather, period_before, period_of

UPDATE_COLUMNS = ["update_id", "order_id", "status", "total_usd", "updated_at"]
SESSION_KEYS = ["customer_id", "session_id"]


# Change events ---------------------------------------------------------------
def seed_outbox(store: Store, outbox_feed: DataFrame) -> None:
    """Add the feed's change events (one per event id) to the stored outbox."""
    store.append_new("outbox", _text_ids(outbox_feed).distinct())


def _text_ids(events: DataFrame) -> DataFrame:
    return events.withColumn("event_id", F.col("event_id").cast("string"))


def claim_outbox(store: Store, batch_size: int = 50) -> DataFrame:
    """Claim the oldest unprocessed events and mark them processed.

    The claimed rows are saved before they are marked, so the returned batch does not change.
    """
    claimed = saved(changes.claim_outbox(store.read("outbox"), batch_size))
    store.upsert("outbox", claimed.withColumn("processed", F.lit(True)))
    return claimed


def summarize_changes(store: Store, arrived: DataFrame) -> None:
    """Add change events to the customers' order totals and mark them processed.

    An event counts once, however often it is delivered: totals are kept per period of
    the events, and each period is summed up from its stored events.
    """
    batch = saved(_text_ids(arrived).distinct().withColumn("processed", F.lit(True)))
    if batch.isEmpty():
        return
    store.upsert("outbox", batch)
    parts = store.parts_of(store.placed("outbox", batch))
    events = store.rows("outbox", parts)
    facts = changes.order_created_facts(events.drop(PART)).withColumn(PART, period_of(F.col("created_at")))
    store.replace_parts("customer_order_summary", changes.fold_summary(facts, PART), parts)


# Clicks ----------------------------------------------------------------------
def refresh_sessions(store: Store, parts: Iterable[str], rule: tuple[int, int] | None = None, load: int = 0) -> None:
    """Work out session buckets and statistics of these periods again from the stored events.

    With ``rule`` (threshold, window in seconds) the velocity rule is applied too: each hit has
    one stored alert and flags its session, and a hit that a late event overturns is
    withdrawn. Flags set for other reasons stay. Events of loads before ``load`` count in the
    windows but are no hits themselves.
    """
    parts = set(parts)
    before = store.rows("user_sessions", parts).where("flagged").select(*SESSION_KEYS, "load", PART)
    if rule:
        old_hits = store.rows("velocity_hits", parts)
        before = before.join(old_hits.select(*SESSION_KEYS, PART), [*SESSION_KEYS, PART], "left_anti")
        hits = saved(_hits_of_parts(store, parts, *rule, load))
        before = before.select(*SESSION_KEYS, PART).union(hits.select(*SESSION_KEYS, PART))
    # Flags are rows of their own: joined with the buckets, many of them would move all events again.
    flags = clickstream.flag_parts(saved(before.select(*SESSION_KEYS, PART).distinct()))
    buckets = clickstream.session_parts(gather(store.rows("events", parts), "session_id"), "share").drop("share")
    store.replace_parts("user_sessions", buckets.unionByName(flags, allowMissingColumns=True), parts, gathered=True)
    store.replace_parts("session_stats", clickstream.stats_parts(store.rows("user_sessions", parts)), parts, gathered=True)
    if rule:
        seen = store.rows("alerts", parts).where("acknowledged").select("event_seq", F.lit(True).alias("_seen"))
        alerts = fraud.alert_records(hits).join(saved(seen), "event_seq", "left")
        store.replace_parts("alerts", alerts.withColumn("acknowledged", F.col("_seen").isNotNull()), parts)
        store.replace_parts("velocity_hits", hits, parts)


def _hits_of_parts(store: Store, parts: set[str], threshold: int, window_seconds: int, load: int) -> DataFrame:
    """The velocity hits of these periods, windows that reach into the period before included."""
    reach = range(-(-window_seconds // 86_400) + 1)
    events = store.rows("events", {period_before(store.spark, part, n) for part in parts for n in reach})
    hits = fraud.velocity_hits(events, threshold, window_seconds)
    if load:
        hits = hits.join(store.rows("events", parts).where(F.col("load") >= load).select("event_seq"), "event_seq", "left_semi")
    return hits.withColumn(PART, period_of(F.col("event_time"))).where(F.col(PART).isin(list(parts)))


def track_events(store: Store, arrived: DataFrame, rule: tuple[int, int] | None = None, load: int = 0) -> None:
    """Store live events and bring their periods' sessions, statistics and alerts up to date.

    Events may come late, twice or in any order. Only the periods they fall in are read, and with
    ``rule`` those that their windows reach. Live events on top of loaded ones have a higher ``load``:
    only they raise alerts.
    """
    batch = store.placed("events", arrived.distinct().withColumn("load", F.lit(load)))
    begins = store.is_empty("events")
    if begins:  # what is stored then is the batch
        store.append_new("events", batch, gathered=True)
    batch = store.rows("events") if begins else saved(batch)
    parts = set(store.parts_of(batch))
    if parts:
        if not begins:
            store.append_new("events", batch)
        if rule:  # an event just before a period's end counts in windows after it
            window_end = F.timestamp_micros(F.unix_micros("event_time") + rule[1] * 1_000_000)
            parts |= set(store.parts_of(batch.select(period_of(window_end).alias(PART))))
        refresh_sessions(store, parts, rule, load)


def stale_session_parts(store: Store) -> list[str]:
    """Periods whose buckets or statistics lack stored events, as after a stopped load."""
    stored = store.rows("events").groupBy(PART).agg(F.count(F.lit(1)).alias("n"))
    for table, count in [("user_sessions", "event_count"), ("session_stats", "total_events")]:
        held = store.rows(table).groupBy(PART).agg(F.sum(count).alias(table))
        stored = stored.join(held, PART, "left")
    return [row[PART] for row in stored.collect() if not row["n"] == row["user_sessions"] == row["session_stats"]]


def unseen_clicks(store: Store, clicks: DataFrame) -> DataFrame:
    """The clicks whose events are not stored yet, found by their ids before anything else is moved."""
    if store.is_empty("events"):
        return clicks
    stored = store.rows("events").select(F.col("event_seq").alias("event_id"))
    dated = clicks.withColumn(PART, period_of(F.col("event_time")))
    unseen = saved(dated.select("event_id", PART).join(stored, "event_id", "left_anti"))
    # Clicks of periods without a new one needn't be moved.
    return dated.where(F.col(PART).isin(store.parts_of(unseen))).drop(PART).join(unseen.drop(PART), "event_id", "left_semi")


def extend_stored_buckets(store: Store, new_events: DataFrame, load: int = 1, unseen: bool = False) -> None:
    """Store new events and merge them into their buckets; events stored before are skipped.

    In each bucket the events of this ``load`` follow those of earlier ones. ``unseen`` events, those
    of ``unseen_clicks``, are not looked up again.
    """
    numbered = new_events.withColumn("load", F.lit(load))
    if unseen:
        store.append("events", numbered)
    else:
        store.append_new("events", numbered, gathered=True)
    refresh_sessions(store, stale_session_parts(store))


def seed_stored_sessions(store: Store, seeded: DataFrame) -> None:
    """Store an empty bucket per session; the periods of its events add to it."""
    seeds = seeded.withColumns({"load": F.lit(0), "first_event_seq": F.lit(None).cast("bigint"), PART: F.lit(UNDATED)})
    if not store.is_empty("user_sessions"):
        held = store.rows("user_sessions", [UNDATED]).select(*SESSION_KEYS)
        seeds = seeds.join(held, SESSION_KEYS, "left_anti")
    store.append("user_sessions", seeds)


def record_alerts(store: Store, hits: DataFrame) -> None:
    """Append one alert per hit; hits already alerted add nothing."""
    store.append_new("alerts", fraud.alert_records(hits))


def flag_stored_sessions(store: Store, hits: DataFrame) -> None:
    """Set ``flagged`` on the stored buckets with a hit; flags are never cleared."""
    hits = saved(hits.select(*SESSION_KEYS, period_of(F.col("event_time")).alias(PART)).distinct())
    flagged = store.rows("user_sessions", store.parts_of(hits)).join(hits, [*SESSION_KEYS, PART], "left_semi")
    store.upsert("user_sessions", saved(flagged.withColumn("flagged", F.lit(True))))


def expire_stored_sessions(store: Store, as_of: dt.datetime, ttl_seconds: int = 2_592_000) -> None:
    """Remove the stored buckets idle for more than ``ttl_seconds``; only their periods are written."""
    parts = store.rows("user_sessions")
    ends = parts.groupBy(*SESSION_KEYS).agg(F.max("end_time").alias("end_time"))
    kept = clickstream.expire_sessions(ends, as_of, ttl_seconds)
    gone = saved(parts.select(*SESSION_KEYS, PART).join(kept, SESSION_KEYS, "left_anti"))
    parts = store.parts_of(gone)
    store.replace_parts("user_sessions", store.rows("user_sessions", parts).join(
        gone.select(*SESSION_KEYS).distinct(), SESSION_KEYS, "left_anti"), parts)


def add_funnel_days(store: Store, new_events: DataFrame) -> None:
    """Merge new events into the stored daily funnel sketches; only the periods they fall in are written."""
    new = saved(journeys.funnel_days(new_events).withColumn(PART, period_of(F.col("day").cast("timestamp_ntz").cast("timestamp"))))
    parts = store.parts_of(new)
    both = store.rows("funnel_days", parts).unionByName(new)
    store.replace_parts("funnel_days", journeys.merge_funnel_days(both, PART), parts)


def quarantine_clicks(store: Store, clicks: DataFrame) -> None:
    """Store rejected clicks with their reason, once each."""
    store.append_new("quarantine", clickstream.quarantine(clickstream.validate_events(clicks).distinct()))


# Users -----------------------------------------------------------------------
def append_placeholders(store: Store, customer_rows: DataFrame, order_feed: DataFrame) -> None:
    """Add a placeholder user for every order buyer the stored users lack."""
    store.append_new("users", customers.resolve_customers(customer_rows, order_feed))


def register_stored_accounts(store: Store, signups: DataFrame) -> DataFrame:
    """Screen sign-ups against the stored users and append the accepted ones."""
    screened = saved(accounts.validate_accounts(signups, store.read("users")))
    new_users = screened.where("accepted").select(
        F.lit(None).cast("string").alias("customer_id"), "username", "email", "display_name",
        F.lit(None).cast("string").alias("country_code"), F.lit(None).cast("boolean").alias("opt_in_status"),
        F.lit("customer").alias("role"), F.lit(False).alias("is_placeholder"))
    store.append_new("users", new_users)
    return screened


def promote_stored_admin(store: Store, username: str) -> None:
    """Give one stored user the admin role; an unknown username raises."""
    user = store.read("users").where(F.col("username") == username)
    if user.isEmpty():
        raise ValueError(f"unknown username: {username!r}")
    store.upsert("users", saved(user.withColumn("role", F.lit("admin"))))


def erase_customers(store: Store, customer_ids: list[str]) -> None:
    """Remove customers, their orders and those orders' lines; audit rows stay.

    Lines go first and customers last, so that a stopped run still finds what is left to remove.
    """
    gone = F.col("customer_id").isin(list(customer_ids))
    gone_orders = saved(store.rows("orders").where(gone).select("order_id", PART))
    parts = store.parts_of(gone_orders)
    lines = store.rows("order_items", parts).join(gone_orders.select("order_id"), "order_id", "left_anti")
    store.replace_parts("order_items", lines, parts)
    store.replace_parts("orders", store.rows("orders", parts).where(~F.coalesce(gone, F.lit(False))), parts)
    parts = store.parts_of(store.rows("users").where(gone))
    store.replace_parts("users", store.rows("users", parts).where(~F.coalesce(gone, F.lit(False))), parts)


# Orders and stock ------------------------------------------------------------
def with_order_part(lines: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Rows that name an order, with the partition of its period."""
    return lines.join(order_rows.select("order_id", period_of(F.col("order_date")).alias(PART)), "order_id")


def upsert_stored_orders(store: Store, updates: DataFrame) -> None:
    """Apply order updates to the stored orders and keep the audit log in line with them.

    Updates may arrive in any order. The periods of the orders they name are worked out again
    from the orders' first state and all their updates, so a late update takes its place among
    those applied before and corrects the log rows after it. Updates of orders that are
    not stored are ignored.
    """
    named = saved(updates.select(*UPDATE_COLUMNS).distinct().join(
        store.rows("orders").select("order_id", PART), "order_id"))
    parts = store.parts_of(named)
    if not parts:
        return
    stored = store.rows("orders", parts)
    store.append_new("order_origins", stored.join(named.select("order_id"), "order_id", "left_semi"))
    store.append_new("order_updates", named)
    origins = store.rows("order_origins", parts)
    history = store.rows("order_updates", parts).drop(PART)
    places = origins.select("order_id", PART)
    log = orders.audit_order_changes(origins, history).join(places, "order_id")
    store.replace_parts("order_audit_log", log, parts)
    updated = saved(orders.apply_order_updates(origins, history).join(places, "order_id"))
    store.upsert("orders", updated)


def stale_stock_parts(store: Store) -> list[str]:
    """Periods whose sold units lack stored order lines, as after a stopped load."""
    sold = store.rows("order_items").groupBy(PART).agg(F.sum("quantity").alias("sold"))
    held = store.rows("sold_units").groupBy(PART).agg(F.sum("units").alias("held"))
    parts = sold.join(held, PART, "full").where(~F.col("sold").eqNullSafe(F.col("held")))
    return [row[PART] for row in parts.collect()]


def refresh_stock(store: Store, parts: Iterable[str]) -> None:
    """Bring the products' stock in line with the lines sold in these periods."""
    parts = list(parts)
    sold = store.rows("order_items", parts).groupBy("product_id", PART).agg(F.sum("quantity").alias("units"))
    store.replace_parts("sold_units", sold.where("product_id is not null"), parts)
    taken = store.read("sold_units").withColumnRenamed("units", "quantity")
    full = store.read("products").withColumn("stock_quantity", F.lit(catalog.DEFAULT_STOCK))
    store.replace_parts("products", allocation.stock_after_allocation(full, taken), [UNDATED])


def admit_orders(store: Store, new_orders: DataFrame, new_items: DataFrame, customer_rows: DataFrame,
                 created_at: dt.datetime) -> DataFrame:
    """Admit a batch of new orders against the stored stock.

    Adds placeholder users for unknown buyers, writes accepted orders and their lines, deducts
    their quantities from stored stock once, and appends one order_created event per accepted
    order. Orders already stored are skipped, so a repeated batch changes nothing. Stock is
    changed last: a stopped batch is judged again against the stock it first met. Returns
    the admission verdict per new order.
    """
    parts = store.parts_of(store.placed("orders", new_orders))
    fresh = saved(new_orders.join(store.rows("orders", parts).select("order_id"), "order_id", "left_anti"))
    append_placeholders(store, customer_rows, fresh)
    placed = _admit(store, fresh, saved(with_order_part(new_items, fresh)), created_at)
    refresh_stock(store, parts)
    return placed


def _admit(store: Store, fresh: DataFrame, lines: DataFrame, created_at: dt.datetime | Column) -> DataFrame:
    """Judge new orders and write what the accepted ones bring, except for the stock they take."""
    placed = saved(allocation.place_orders(fresh, lines.drop(PART), saved(store.read("products"))))
    accepted = placed.where("accepted")
    confirmed = saved(fresh.select("order_id", "customer_id", "order_date")
                      .join(accepted.select("order_id", "total_amount", "status"), "order_id"))
    store.append_new("order_items", lines.join(accepted.select("order_id"), "order_id", "left_semi"))
    store.append_new("judged_items", lines)
    store.append_new("outbox", orders.order_created_events(confirmed, created_at))
    store.append_new("orders", confirmed)
    return placed


def admit_requests(store: Store, arrived: DataFrame, customer_rows: DataFrame) -> None:
    """Admit order requests in arrival order against the stock that earlier ones left.

    Orders, lines, placeholder users, change events and verdicts are written first and the
    stock last, so a stopped batch is judged again against the stock it first met. A
    redelivered request is skipped.
    """
    # Padded ids sort like the numbers, which settles requests of the same moment.
    named = store.placed("request_verdicts", arrived.distinct().select(
        "request_id", F.concat(F.lit("request-"), F.lpad(F.col("request_id").cast("string"), 19, "0")).alias("order_id"),
        F.col("customer_id").cast("string").alias("customer_id"), "items", "received_at",
        F.col("received_at").alias("order_date")))
    batch = saved(named)
    parts = store.parts_of(batch)
    fresh = saved(store.missing("request_verdicts", batch).drop(PART))
    if not fresh.isEmpty():
        lines = saved(with_order_part(orders.requested_lines(fresh), fresh))
        products = saved(store.read("products"))
        placed = _admit(store, fresh, lines, F.col("order_date"))
        accepted = placed.where("accepted")
        append_placeholders(store, customer_rows, accepted)
        reasons = orders.refusals_in_turn(fresh, lines.drop(PART), products, accepted.select("order_id"))
        store.append_new("request_verdicts", fresh.select("request_id", "order_id", "customer_id", "received_at")
                         .join(placed.select("order_id", "accepted", "total_amount"), "order_id")
                         .join(reasons.withColumnRenamed("reason", "reject_reason"), "order_id", "left"))
    if parts:
        refresh_stock(store, parts)


def settle_requests(store: Store, arrived: DataFrame, customer_rows: DataFrame) -> None:
    """Admit order requests and add the accepted ones to the customers' order totals at once."""
    admit_requests(store, arrived, customer_rows)
    # The change events of accepted requests carry the time of the request.
    parts = store.parts_of(arrived.select(period_of(F.col("received_at")).alias(PART)))
    summarize_changes(store, store.rows("outbox", parts).where(~F.col("processed")).drop(PART))
