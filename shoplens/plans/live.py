"""Streaming jobs run over a feed folder until every file present has been consumed.

Each job is a function of ``(spark, feeds_dir)``: it brings the store at ``store_dir``
(default: a new folder in the cluster's checkpoint folder) up to date and returns the
resulting table. Started again with the same ``store_dir`` it picks up only new files.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import clickstream
from shoplens.plans import load, maintain
from shoplens.plans.tables import ShopTables
from shoplens.session import shared_folder
from shoplens.sources.store import Store
from shoplens.streaming import jobs

# Cart adds after at least 10 events of their session within 60 seconds are suspicious.
RULE = (10, 60)
# Clicks received before this are loaded, later ones arrive live.
LIVE_SINCE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _store(spark: SparkSession, store_dir: str | None) -> Store:
    return Store(spark, store_dir or shared_folder(spark, "live-store"))


def stream_session_buckets(spark: SparkSession, feeds_dir: str, store_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Session buckets kept current from the live click stream."""
    store = _store(spark, store_dir)
    jobs.finish(jobs.start_tracking(store, feeds_dir, max_files_per_trigger))
    return store.read("user_sessions").select(*clickstream.BUCKET_COLUMNS)


def stream_session_stats(spark: SparkSession, feeds_dir: str, store_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-session statistics kept current from the live click stream."""
    store = _store(spark, store_dir)
    jobs.finish(jobs.start_tracking(store, feeds_dir, max_files_per_trigger))
    return store.read("session_stats")


def stream_velocity_hits(spark: SparkSession, feeds_dir: str, store_dir: str | None = None,
                         max_files_per_trigger: int | None = None, threshold: int = RULE[0],
                         window_seconds: int = RULE[1]) -> DataFrame:
    """Velocity hits of the live click stream, final once late events settle."""
    store = _store(spark, store_dir)
    jobs.finish(jobs.start_tracking(store, feeds_dir, max_files_per_trigger, (threshold, window_seconds)))
    return store.read("velocity_hits")


def stream_alerts(spark: SparkSession, feeds_dir: str, store_dir: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for the live velocity hits; the hit sessions end flagged in the buckets."""
    store = _store(spark, store_dir)
    jobs.finish(jobs.start_tracking(store, feeds_dir, max_files_per_trigger, RULE))
    return store.read("alerts")


def live_clickstream(spark: SparkSession, feeds_dir: str, store_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The whole live tracking job; returns the row count of each stored table."""
    store = _store(spark, store_dir)
    jobs.finish(jobs.start_quarantine(store, feeds_dir, max_files_per_trigger),
                jobs.start_tracking(store, feeds_dir, max_files_per_trigger, RULE))
    rows = [(sink, store.count(sink)) for sink in ["quarantine", "user_sessions", "session_stats", "alerts"]]
    return spark.createDataFrame(rows, "sink string, row_count bigint")


def stream_customer_summary(spark: SparkSession, feeds_dir: str, store_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The per-customer order summary kept current from the outbox stream."""
    store = _store(spark, store_dir)
    jobs.finish(jobs.start_customer_summary(store, feeds_dir, max_files_per_trigger))
    return store.read("customer_order_summary")


def stream_audit_log(spark: SparkSession, feeds_dir: str, store_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The order audit log kept current from the stream of order updates, late ones included.

    The feed's orders are stored first if the store has none.
    """
    store = _store(spark, store_dir)
    if not store.exists("orders"):
        store.replace("orders", ShopTables(spark, feeds_dir).orders)
    jobs.finish(jobs.start_order_updates(store, feeds_dir, max_files_per_trigger))
    return store.read("order_audit_log")


def stream_order_admission(spark: SparkSession, feeds_dir: str, store_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Order requests admitted as they arrive against the live stock, all or nothing.

    Accepted orders, their lines, new buyers, stock and change events are stored batch by
    batch. The catalogue is stored first if the store has none. Returns the verdicts.
    """
    store, t = _store(spark, store_dir), ShopTables(spark, feeds_dir)
    store.append_new("products", t.catalog)
    jobs.finish(jobs.start_order_requests(store, feeds_dir, maintain.saved(t.customers), max_files_per_trigger))
    return store.read("request_verdicts").drop("received_at")


def live_store(spark: SparkSession, feeds_dir: str, store_dir: str | None = None,
               max_files_per_trigger: int | None = None, since: dt.datetime = LIVE_SINCE) -> DataFrame:
    """The whole live shop: a full load, then clicks, order requests and order updates on the same tables.

    Clicks received before ``since`` are loaded and later ones tracked live. Accepted requests sell
    from the stock that the load left. Returns the totals of the stored tables by name.
    """
    store, t = _store(spark, store_dir), ShopTables(spark, feeds_dir)
    load.bring_in(ShopTables(spark, feeds_dir, feeds=load.feeds_before(spark, feeds_dir, since, orders_too=False)), store)
    clicks = [jobs.start_quarantine(store, feeds_dir, max_files_per_trigger, since),
              jobs.start_tracking(store, feeds_dir, max_files_per_trigger, RULE, since)]
    # Requests and updates both write the orders table, so one follows the other.
    jobs.finish(jobs.start_order_requests(store, feeds_dir, maintain.saved(t.customers), max_files_per_trigger, summarize=True))
    jobs.finish(jobs.start_order_updates(store, feeds_dir, max_files_per_trigger), *clicks)
    return store_totals(store)


def store_totals(store: Store) -> DataFrame:
    """Row counts and key figures of the stored tables, one row per metric."""
    def total(metric: str, table: str, value: F.Column) -> DataFrame:
        return store.read(table).agg(F.coalesce(value, F.lit(0)).cast("bigint").alias("value")).select(F.lit(metric).alias("metric"), "value")

    tables = ["users", "orders", "order_items", "events", "user_sessions", "alerts", "order_audit_log", "customer_order_summary"]
    rows = [total(table, table, F.count(F.lit(1))) for table in tables] + [
        total("stock_units", "products", F.sum("stock_quantity")),
        total("flagged_sessions", "user_sessions", F.count_if("flagged")),
        total("processed_events", "outbox", F.count_if("processed")),
        total("page_view_sessions", "events", F.count_distinct(F.when(F.col("action_type") == "page_view", F.col("session_id"))))]
    return reduce(DataFrame.unionByName, rows)
