"""Stored-table steps: repeated or resumed runs leave the same tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import clickstream, fraud, orders
from shoplens.plans import load, maintain
from shoplens.plans.tables import ShopTables
from shoplens.sources.store import STORE_SCHEMAS, Store
from tests.compare import rows_of_spark


def test_ingest_twice_and_after_a_stop(spark, feeds_small, scratch_dir):
    store_dir = os.path.join(scratch_dir, "store")
    first = {r["table_name"]: r["rows_written"] for r in load.ingest(spark, feeds_small, store_dir).collect()}
    store = Store(spark, store_dir)
    snapshot = {t: rows_of_spark(store.read(t)) for t in load.LOAD_TABLES}
    again = {r["table_name"]: (r["rows_before"], r["rows_after"])
             for r in load.reingest(spark, feeds_small, store_dir).collect()}
    assert all(before == after == first[t] for t, (before, after) in again.items())
    assert {t: rows_of_spark(store.read(t)) for t in load.LOAD_TABLES} == snapshot


def test_ingest_skips_an_absent_feed(spark, feeds_small, scratch_dir):
    feeds = os.path.join(scratch_dir, "partial")
    os.makedirs(feeds)
    for name in ["customer_feed", "product_feed", "order_feed"]:
        os.symlink(os.path.join(feeds_small, f"{name}.parquet"), os.path.join(feeds, f"{name}.parquet"))
    got = {r["table_name"]: r["rows_written"] for r in load.ingest(spark, feeds).collect()}
    assert got["events"] == 0 and got["user_sessions"] == 0 and got["order_items"] == 0
    assert got["users"] > 0 and got["orders"] > 0


def test_claims_take_consecutive_batches(spark, feeds_small, scratch_dir):
    store = Store(spark, os.path.join(scratch_dir, "store"))
    outbox = ShopTables(spark, feeds_small).feeds.outbox_feed
    maintain.seed_outbox(store, outbox)
    maintain.seed_outbox(store, outbox)
    first = [int(r["event_id"]) for r in maintain.claim_outbox(store, 5).collect()]
    second = [int(r["event_id"]) for r in maintain.claim_outbox(store, 5).collect()]
    pending = (outbox.dropDuplicates(["event_id"]).where(~F.col("processed"))
               .orderBy("created_at", "event_id").limit(10).collect())
    assert first + second == [r["event_id"] for r in pending]
    processed = {int(r["event_id"]) for r in store.read("outbox").where("processed").collect()}
    assert set(first + second) <= processed


def test_alerts_flags_and_expiry(spark, feeds_small, scratch_dir):
    store_dir = os.path.join(scratch_dir, "store")
    load.ingest(spark, feeds_small, store_dir)
    store = Store(spark, store_dir)
    t = ShopTables(spark, feeds_small)
    hits = fraud.velocity_hits(t.events, 3, 21600)
    maintain.record_alerts(store, hits)
    maintain.record_alerts(store, hits)
    assert store.count("alerts") == hits.count() > 0
    maintain.flag_stored_sessions(store, hits)
    flagged = {(r["customer_id"], r["session_id"]) for r in store.read("user_sessions").where("flagged").collect()}
    assert flagged == {(r["customer_id"], r["session_id"]) for r in hits.collect()}
    before = store.count("user_sessions")
    maintain.expire_stored_sessions(store, dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc))
    assert store.count("user_sessions") == clickstream.expire_sessions(
        t.buckets, dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)).count() < before


def test_extending_buckets_twice_adds_nothing(spark, feeds_small, scratch_dir):
    store = Store(spark, os.path.join(scratch_dir, "store"))
    t = ShopTables(spark, feeds_small)
    maintain.seed_stored_sessions(store, t.seeded_sessions)
    maintain.extend_stored_buckets(store, t.events)
    maintain.extend_stored_buckets(store, t.events)
    got = store.read("user_sessions")
    assert got.agg(F.sum("event_count")).first()[0] == t.events.count()
    assert rows_of_spark(got) == rows_of_spark(t.buckets)


def test_admitting_the_same_orders_twice_takes_stock_once(spark, feeds_small, scratch_dir):
    store = Store(spark, os.path.join(scratch_dir, "store"))
    t = ShopTables(spark, feeds_small)
    store.replace("products", t.catalog)
    when = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    placed = maintain.admit_orders(store, t.orders, t.order_items, t.customers, when)
    stock = rows_of_spark(store.read("products"))
    maintain.admit_orders(store, t.orders, t.order_items, t.customers, when)
    assert rows_of_spark(store.read("products")) == stock
    accepted = placed.where("accepted").count()
    assert store.count("orders") == accepted == store.count("outbox")
    taken = store.read("order_items").agg(F.sum("quantity")).first()[0]
    left = store.read("products").agg(F.sum(F.col("stock_quantity"))).first()[0]
    assert left == 1000 * t.catalog.count() - taken


def test_user_changes(spark, feeds_small, scratch_dir):
    store = Store(spark, os.path.join(scratch_dir, "store"))
    t = ShopTables(spark, feeds_small)
    maintain.append_placeholders(store, t.customers, t.feeds.order_feed)
    maintain.append_placeholders(store, t.customers, t.feeds.order_feed)
    assert store.count("users") == t.users.count()
    screened = maintain.register_stored_accounts(store, t.feeds.signup_feed)
    assert store.count("users") == t.users.count() + screened.where("accepted").count()
    maintain.promote_stored_admin(store, "user_1")
    assert [r["username"] for r in store.read("users").where("role = 'admin'").collect()] == ["user_1"]
    try:
        maintain.promote_stored_admin(store, "no such user")
        raise AssertionError("an unknown user must be reported")
    except ValueError:
        pass
    store.replace("orders", t.orders)
    store.replace("order_items", maintain.with_order_part(t.sold, t.orders))
    maintain.erase_customers(store, ["17"])
    assert store.read("orders").where("customer_id = '17'").count() == 0
    assert store.read("order_items").join(t.orders.where("customer_id = '17'"), "order_id").count() == 0
    maintain.upsert_stored_orders(store, t.feeds.order_updates)
    once = rows_of_spark(store.read("orders"))
    maintain.upsert_stored_orders(store, t.feeds.order_updates)
    assert rows_of_spark(store.read("orders")) == once


def test_jobs_with_a_store_match_their_results(spark, feeds_small, scratch_dir):
    from shoplens.plans import clicks, shop
    store_dir = os.path.join(scratch_dir, "store")
    first = [r["event_id"] for r in shop.claim_outbox(spark, feeds_small, 3, store_dir).collect()]
    second = [r["event_id"] for r in shop.claim_outbox(spark, feeds_small, 3, store_dir).collect()]
    assert len(first) == len(second) == 3 and not set(first) & set(second)
    extended = clicks.extend_session_buckets(spark, feeds_small, store_dir=store_dir)
    again = clicks.extend_session_buckets(spark, feeds_small, store_dir=store_dir)
    pure = clicks.extend_session_buckets(spark, feeds_small)
    assert rows_of_spark(extended) == rows_of_spark(again) == rows_of_spark(pure)
    placed = shop.place_orders(spark, feeds_small, store_dir=store_dir)
    assert rows_of_spark(placed) == rows_of_spark(shop.place_orders(spark, feeds_small))


class Stopped(Exception):
    pass


class StoppingStore(Store):
    """A store whose job is stopped after a number of writes."""
    writes_left = 0

    def _write(self, *args):
        super()._write(*args)
        self.writes_left -= 1
        if self.writes_left == 0:
            raise Stopped


WHEN = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name", ["admit", "erase", "update", "extend", "track", "summarize", "load"])
def test_a_stopped_step_can_be_repeated(spark, feeds_small, scratch_dir, name):
    t = ShopTables(spark, feeds_small)
    half = t.events.where("event_seq % 2 = 0")
    step = {
        "admit": lambda store: maintain.admit_orders(store, t.orders, t.order_items, t.customers, WHEN),
        "erase": lambda store: maintain.erase_customers(store, ["17"]),
        "update": lambda store: maintain.upsert_stored_orders(store, t.feeds.order_updates),
        "extend": lambda store: maintain.extend_stored_buckets(store, t.events),
        "track": lambda store: maintain.track_events(store, t.events.where("event_seq % 3 > 0"), (3, 21600)),
        "summarize": lambda store: maintain.summarize_changes(store, t.feeds.outbox_feed),
        "load": lambda store: load.load(spark, t, store, 1),
    }[name]

    def filled(folder):
        store = StoppingStore(spark, os.path.join(scratch_dir, folder))
        store.replace("products", t.catalog)
        if name in ("erase", "update"):
            store.replace("users", t.users)
            store.replace("orders", t.orders)
            store.replace("order_items", maintain.with_order_part(t.sold, t.orders))
        if name in ("extend", "track", "load"):
            maintain.extend_stored_buckets(store, half, 0)
        return store

    def tables(store):
        return {name: rows_of_spark(store.read(name)) for name in STORE_SCHEMAS if store.exists(name)}

    clean, broken = filled("clean"), filled("broken")
    before = tables(broken)
    step(clean)
    for writes in range(1, 20):
        broken.writes_left = writes
        try:
            step(broken)
            break
        except Stopped:
            continue
    assert writes > 2 and before != tables(clean) == tables(broken)


def test_a_step_writes_only_the_periods_it_touches(spark, feeds_small, scratch_dir):
    t = ShopTables(spark, feeds_small)
    store = Store(spark, scratch_dir)
    old, new = (t.events.where(f"event_time {side} '2026-05-01'") for side in ("<", ">="))
    maintain.track_events(store, old, (10, 60))

    def files():
        return {os.path.join(folder, name) for folder, _, names in os.walk(scratch_dir) for name in names if "part=" in folder}

    before = files()
    maintain.track_events(store, new, (10, 60))
    assert {f for f in before - files() if "part=2026-04" not in f and "part=2026-05" not in f} == set()
    assert rows_of_spark(store.read("session_stats")) == rows_of_spark(clickstream.session_stats(t.events))


def test_erasing_a_customer_keeps_new_accounts(spark, feeds_small, scratch_dir):
    t = ShopTables(spark, feeds_small)
    store = Store(spark, scratch_dir)
    store.replace("users", t.users)
    store.replace("orders", t.orders)
    accepted = maintain.register_stored_accounts(store, t.feeds.signup_feed).where("accepted").count()
    maintain.erase_customers(store, ["17"])
    assert accepted > 0 and store.read("users").where("customer_id is null").count() == accepted
    assert store.read("users").where("customer_id = '17'").count() == 0
    kept = orders.cascade_delete(store.read("users"), t.orders, t.sold, ["23"])
    assert kept["customers"].where("customer_id is null").count() == accepted


def test_a_flag_outlives_the_next_event_of_its_session(spark, feeds_small, scratch_dir):
    t = ShopTables(spark, feeds_small)
    store = Store(spark, scratch_dir)
    first = t.events.where("event_seq % 2 = 0")
    maintain.track_events(store, first, (10, 60))
    flagged = fraud.velocity_hits(first, 2, 21600)  # a stricter rule, applied by hand
    maintain.flag_stored_sessions(store, flagged)
    maintain.track_events(store, t.events, (10, 60))
    keys = {(r["customer_id"], r["session_id"]) for r in store.read("user_sessions").where("flagged").collect()}
    expected = flagged.union(fraud.velocity_hits(t.events, 10, 60))
    assert keys == {(r["customer_id"], r["session_id"]) for r in expected.collect()} and keys


def test_extending_after_a_load_and_rebuilding(spark, feeds_small, scratch_dir):
    from shoplens.plans import clicks
    load.ingest(spark, feeds_small, scratch_dir)
    store = Store(spark, scratch_dir)
    events = store.count("events")
    clicks.extend_session_buckets(spark, feeds_small, store_dir=scratch_dir)
    assert store.read("user_sessions").agg(F.sum("event_count")).first()[0] == events == store.count("events")
    store.replace("snapshot_rfm_segments", store.read("users").limit(3))
    assert store.count("snapshot_rfm_segments") == 3
    load.rebuild_store(spark, feeds_small, scratch_dir)
    assert store.count("events") == events
    for table in ["outbox", "order_audit_log", "alerts", "customer_order_summary", "funnel_metrics", "snapshot_rfm_segments"]:
        assert store.exists(table) and store.count(table) == 0


def test_updates_in_any_order_and_parts(spark, feeds_small, scratch_dir):
    t = ShopTables(spark, feeds_small)
    updates = t.feeds.order_updates
    store = Store(spark, scratch_dir)
    store.replace("orders", t.orders)
    for part in [2, 0, 1, 2]:
        maintain.upsert_stored_orders(store, updates.where(F.col("update_id") % 3 == part))
    assert rows_of_spark(store.read("order_audit_log")) == rows_of_spark(orders.audit_order_changes(t.orders, updates))
    assert rows_of_spark(store.read("orders")) == rows_of_spark(
        orders.apply_order_updates(t.orders, updates).drop("last_updated_at"))


def test_a_second_load_with_grown_feeds(spark, feeds_small, scratch_dir):
    got = {r["table_name"]: tuple(r)[1:] for r in load.ingest_increment(spark, feeds_small, scratch_dir).collect()}
    store = Store(spark, scratch_dir)
    t = ShopTables(spark, feeds_small)
    from shoplens.plans import clicks
    assert rows_of_spark(store.read("user_sessions")) == rows_of_spark(clicks.extend_session_buckets(spark, feeds_small))
    for table, whole in {"users": t.users, "orders": t.orders, "events": t.events,
                         "session_stats": clickstream.session_stats(t.events)}.items():
        stored = store.read(table)
        assert rows_of_spark(stored.select(*[c for c in stored.columns if c != "load"])) == rows_of_spark(whole)
        before, added, _ = got[table]
        assert 0 < before < before + added == whole.count() or table == "users"
    sold = {r["product_id"]: r["n"] for r in store.read("order_items").groupBy("product_id").agg(F.sum("quantity").alias("n")).collect()}
    assert all(r["stock_quantity"] == 1000 - sold.get(r["product_id"], 0) >= 0 for r in store.read("products").collect())
    again = load.ingest_increment(spark, feeds_small, scratch_dir).collect()
    assert all(r["rows_added"] == r["rows_changed"] == 0 for r in again)


def test_first_events_are_stored_and_summed_up_where_they_are(spark, feeds_small, scratch_dir, monkeypatch):
    t, moved = ShopTables(spark, feeds_small), {}
    write = Store._write

    def noted(store, table, placed, mode, gathered=False):
        moved[table] = not gathered
        write(store, table, placed, mode, gathered)

    monkeypatch.setattr(Store, "_write", noted)
    store = Store(spark, scratch_dir)
    maintain.track_events(store, t.events, (3, 21600))
    assert not (moved["events"] or moved["user_sessions"] or moved["session_stats"])
    stats = clickstream.stats_parts(store.rows("user_sessions"))
    assert "Exchange" not in stats._jdf.queryExecution().executedPlan().toString()
    assert rows_of_spark(store.read("session_stats")) == rows_of_spark(clickstream.session_stats(t.events))


def test_a_second_load_cleans_new_clicks_only(spark, feeds_small, scratch_dir):
    t, store = ShopTables(spark, feeds_small), Store(spark, scratch_dir)
    clicks = t.feeds.click_feed
    assert maintain.unseen_clicks(store, clicks).count() == clicks.count()
    maintain.extend_stored_buckets(store, t.events.where("event_seq % 3 > 0"), 0)
    unseen = maintain.unseen_clicks(store, clicks)
    assert rows_of_spark(unseen) == rows_of_spark(clicks.where("event_id % 3 = 0"))


def test_a_second_load_stores_new_clicks_where_they_are(spark, feeds_small, scratch_dir, monkeypatch):
    t, moved = ShopTables(spark, feeds_small), []
    store, write = Store(spark, scratch_dir), Store._write
    maintain.extend_stored_buckets(store, t.events.where("event_seq % 3 > 0"), 0)

    def noted(store, table, placed, mode, gathered=False):
        if table == "events":
            moved.append(not gathered)
        write(store, table, placed, mode, gathered)

    monkeypatch.setattr(Store, "_write", noted)
    load.bring_in(t, store, 1)
    assert moved == [False]
    assert rows_of_spark(store.read("events").drop("load")) == rows_of_spark(t.events)
