"""Full load of the shop feeds into the stored tables, and the analytics refresh.

The load reads six feeds with declared schemas, cleans and links them, allocates
stock, nests the clickstream into session buckets and writes seven tables. Only rows with
new keys are added, and only the periods they fall in are written. A run that was stopped
part way can be run again and ends as one uninterrupted run would.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.values import parse_utc_time, utc
from shoplens.operators import allocation, clickstream, customers, sales
from shoplens.plans import maintain
from shoplens.plans.tables import AS_OF, ShopTables
from shoplens.session import ensure_checkpoint_dir, shared_folder
from shoplens.sources.feeds import FEED_SCHEMAS, Feeds
from shoplens.sources.store import PART, STORE_SCHEMAS, Store

# Before this the first of two loads sees orders and clicks.
INCREMENT_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Tables the full load writes, in the order it writes them.
LOAD_TABLES = ["users", "products", "orders", "order_items", "user_sessions", "session_stats",
               "events"]

# Demo load: first rows taken from each feed (products are all kept), and the
# column giving each feed's source order.
DEMO_LIMITS = {"customer_feed": 2000, "order_feed": 3000, "session_feed": 10000,
               "click_feed": 40000}
SOURCE_ORDER = {"customer_feed": "line_no", "product_feed": "line_no", "order_feed": "order_id",
                "session_feed": "line_no", "click_feed": "event_id"}

# Analytics snapshots the scheduled refresh replaces.
SNAPSHOTS = ["rfm_segments", "segment_counts", "market_basket", "top_products",
             "sales_by_category", "funnel_snapshot", "cart_abandonment", "session_stats"]


class FeedSet:
    """Feeds given as DataFrames (for example cut to their first rows)."""

    def __init__(self, frames: dict[str, DataFrame]):
        self._frames = frames

    def __getattr__(self, feed: str) -> DataFrame:
        frames = self.__dict__["_frames"]
        if feed not in frames:
            raise AttributeError(feed)
        return frames[feed]


def _report(spark: SparkSession, store: Store, tables: list[str]) -> DataFrame:
    rows = [(name, store.count(name)) for name in tables]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def load(spark: SparkSession, t: ShopTables, store: Store, number: int = 0) -> DataFrame:
    """``bring_in`` the feeds' new rows and report the tables' row counts."""
    bring_in(t, store, number)
    return _report(spark, store, LOAD_TABLES)


def bring_in(t: ShopTables, store: Store, number: int = 0) -> None:
    """Bring the feeds' new rows into ``store``.

    Stored rows stay. New order lines compete for the stock that is left, and lines refused
    before stay refused. New events extend the stored session buckets: those of the load with
    the higher ``number`` come after the others. Run a stopped load again with its own number.
    """
    order_rows = maintain.saved(t.orders)  # several steps look orders up

    def sell() -> None:
        store.append_new("products", t.catalog)
        lines = maintain.saved(store.missing("judged_items", maintain.with_order_part(t.order_items, order_rows)))
        sold = allocation.sold_lines(lines, order_rows, maintain.saved(store.read("products")))
        store.append_new("order_items", maintain.with_order_part(sold, order_rows))
        store.append_new("judged_items", lines)
        maintain.refresh_stock(store, maintain.stale_stock_parts(store))

    def track() -> None:
        maintain.seed_stored_sessions(store, t.seeded_sessions)
        clicks = maintain.unseen_clicks(store, t.feeds.click_feed)
        events = clickstream.normalize_events(clicks, t.feeds.session_feed, t.as_of)
        maintain.extend_stored_buckets(store, events, number, unseen=True)

    # Independent tables are written by concurrent Spark jobs.
    _in_parallel([
        lambda: store.append_new("users", t.users),
        lambda: store.append_new("orders", order_rows),
        sell,
        track,
    ])


def _in_parallel(steps: list) -> None:
    """Run independent write steps as concurrent Spark jobs; re-raise the first error."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def ingest(spark: SparkSession, feeds_dir: str, store_dir: str | None = None,
           as_of: dt.datetime = AS_OF, fmt: str = "parquet") -> DataFrame:
    """Full load of ``feeds_dir`` into the store at ``store_dir`` (default: a new folder
    in the checkpoint folder); returns table_name and rows_written."""
    store = Store(spark, store_dir or shared_folder(spark, "shop-store"))
    return load(spark, ShopTables(spark, feeds_dir, as_of, fmt), store)


def reingest(spark: SparkSession, feeds_dir: str, store_dir: str | None = None,
             as_of: dt.datetime = AS_OF) -> DataFrame:
    """Load twice into one store; the second run must add, change or duplicate nothing."""
    store = Store(spark, store_dir or shared_folder(spark, "shop-store"))
    first = {r["table_name"]: r["rows_written"]
             for r in load(spark, ShopTables(spark, feeds_dir, as_of), store).collect()}
    second = {r["table_name"]: r["rows_written"]
              for r in load(spark, ShopTables(spark, feeds_dir, as_of), store).collect()}
    rows = [(name, first[name], second[name]) for name in LOAD_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def feeds_before(spark: SparkSession, feeds_dir: str, cutoff: dt.datetime, orders_too: bool = True) -> FeedSet:
    """The feeds as they were at ``cutoff``: clicks received and, if ``orders_too``, orders dated before it."""
    full = Feeds(spark, feeds_dir)
    frames = {feed: getattr(full, feed) for feed in FEED_SCHEMAS}
    if orders_too:
        frames["order_feed"] = full.order_feed.where(parse_utc_time(F.col("order_time")) < utc(cutoff))
    frames["click_feed"] = full.click_feed.where(F.col("received_at") < utc(cutoff))
    return FeedSet(frames)


# What identifies a row of each loaded table.
REPORT_KEYS = {"users": ["customer_id"], "products": ["product_id"], "orders": ["order_id"], "order_items": ["item_id"],
               "user_sessions": ["customer_id", "session_id"], "session_stats": ["session_id"], "events": ["event_seq"]}


def row_marks(store: Store, table: str) -> DataFrame:
    """The keys of a loaded table's rows, each with a number (``row``) that changes with the row.

    Only rows of the same key are compared, so 64 bits tell them apart. A session's number is put
    together from those of its periods, so that its events needn't be.
    """
    rows, keys = store.rows(table), REPORT_KEYS[table]
    mark = F.xxhash64(F.to_json(F.struct(*rows.columns)))
    if table not in ("user_sessions", "session_stats"):
        return rows.select(*keys, PART, mark.alias("row"))
    if table == "session_stats":
        return rows.groupBy(*keys).agg(F.bit_xor(mark).alias("row"))
    events = F.when(F.col("event_count") > 0, F.xxhash64("load", PART, "events"))
    return rows.groupBy(*keys).agg(F.xxhash64(F.bit_xor(events), F.bool_or("flagged")).alias("row"))


def _growth(before: DataFrame, after: DataFrame, table: str) -> tuple[int, int, int]:
    """The rows before, and how many were added and changed since, by their ``row_marks``."""
    old, new = before, after
    if PART in before.columns:  # a row never leaves its partition, so those that are as they were are passed over
        def summed(rows: DataFrame) -> set:
            return {tuple(row) for row in rows.groupBy(PART).agg(F.count(F.lit(1)), F.bit_xor("row")).collect()}

        touched = [part for part, *_ in summed(after) - summed(before)]
        old, new = (rows.where(F.col(PART).isin(touched)).drop(PART) for rows in (before, after))
    both = new.join(old.withColumnRenamed("row", "old"), REPORT_KEYS[table], "left")
    added, changed = both.agg(F.count_if(F.col("old").isNull()), F.count_if(F.col("old") != F.col("row"))).first()
    return before.count(), added, changed


def ingest_increment(spark: SparkSession, feeds_dir: str, store_dir: str | None = None,
                     cutoff: dt.datetime = INCREMENT_CUTOFF, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Load the feeds as they were at ``cutoff``, then the grown feeds; report what the second load did.

    Returns table_name, rows_before, rows_added and rows_changed. Run again on the same
    store, both loads find their rows stored and change nothing.
    """
    store = Store(spark, store_dir or shared_folder(spark, "shop-store"))

    bring_in(ShopTables(spark, feeds_dir, as_of, feeds=feeds_before(spark, feeds_dir, cutoff)), store)
    before = {table: maintain.saved(row_marks(store, table)) for table in LOAD_TABLES}
    bring_in(ShopTables(spark, feeds_dir, as_of), store, number=1)
    report = [(table, *_growth(before[table], row_marks(store, table), table)) for table in LOAD_TABLES]
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_added bigint, rows_changed bigint")


def demo_feeds(spark: SparkSession, feeds_dir: str, limits: dict[str, int] | None = None) -> FeedSet:
    """The feeds cut to their first rows; order lines only of the sampled orders."""
    limits = DEMO_LIMITS if limits is None else limits
    full = Feeds(spark, feeds_dir)
    frames = {}
    for feed in FEED_SCHEMAS:
        df = getattr(full, feed)
        if feed in limits:
            df = customers.head_sample(df, limits[feed], SOURCE_ORDER[feed])
        frames[feed] = df
    frames["order_line_feed"] = full.order_line_feed.join(
        frames["order_feed"].select("order_id").distinct(), "order_id", "left_semi")
    return FeedSet(frames)


def ingest_demo(spark: SparkSession, feeds_dir: str, store_dir: str | None = None,
                as_of: dt.datetime = AS_OF) -> DataFrame:
    """The full load restricted to the first rows of each feed."""
    store = Store(spark, store_dir or shared_folder(spark, "shop-store"))
    t = ShopTables(spark, feeds_dir, as_of, feeds=demo_feeds(spark, feeds_dir))
    return load(spark, t, store)


def rebuild_store(spark: SparkSession, feeds_dir: str, store_dir: str | None = None,
                  as_of: dt.datetime = AS_OF) -> DataFrame:
    """Empty every stored table, then run the full load.

    Tables that the load doesn't write exist afterwards and are empty.
    """
    store = Store(spark, store_dir or shared_folder(spark, "shop-store"))
    for table in [*STORE_SCHEMAS, *filter(store.exists, [f"snapshot_{name}" for name in SNAPSHOTS])]:
        store.replace(table, store.rows(table).limit(0))
    return load(spark, ShopTables(spark, feeds_dir, as_of), store)


def snapshot_frames(t: ShopTables) -> dict[str, DataFrame]:
    """The analytics snapshots of one set of feeds, by snapshot name."""
    rfm = customers.rfm_segments(t.orders, t.as_of)
    return {
        "rfm_segments": rfm,
        "segment_counts": customers.segment_counts(rfm),
        "market_basket": sales.market_basket(t.sold, t.catalog, 10),
        "top_products": sales.top_products(t.sold, t.catalog, 10),
        "sales_by_category": sales.sales_by_category(t.sold, t.catalog),
        "funnel_snapshot": clickstream.funnel_snapshot(clickstream.funnel(t.events), t.as_of),
        "cart_abandonment": clickstream.cart_abandonment(t.events, 20),
        "session_stats": clickstream.session_stats(t.events),
    }


def refresh_analytics(spark: SparkSession, feeds_dir: str, store_dir: str | None = None,
                      as_of: dt.datetime = AS_OF) -> DataFrame:
    """Recompute the analytics snapshots and replace each whole.

    An empty session_stats result keeps the stored one. Returns snapshot and
    rows_written (the rows the snapshot holds afterwards).
    """
    store = Store(spark, store_dir or shared_folder(spark, "shop-store"))
    t = ShopTables(spark, feeds_dir, as_of)
    ensure_checkpoint_dir(spark)
    t.__dict__["events"] = t.events.checkpoint()
    t.__dict__["sold"] = t.sold.checkpoint()
    frames = snapshot_frames(t)

    def refresh(name: str) -> None:
        table = f"snapshot_{name}"
        if name == "session_stats" and frames[name].isEmpty() and store.exists(table):
            return
        store.replace(table, frames[name])

    # The snapshots are independent: replace them with concurrent Spark jobs.
    _in_parallel([lambda name=name: refresh(name) for name in frames])
    rows = [(name, store.count(f"snapshot_{name}")) for name in frames]
    return spark.createDataFrame(rows, "snapshot string, rows_written bigint")


def funnel_snapshot(spark: SparkSession, feeds_dir: str, store_dir: str | None = None,
                    computed_at: dt.datetime = AS_OF) -> DataFrame:
    """Compute the funnel, stamp it and replace the stored funnel table; return it."""
    store = Store(spark, store_dir or shared_folder(spark, "shop-store"))
    t = ShopTables(spark, feeds_dir)
    store.replace("funnel_metrics",
                  clickstream.funnel_snapshot(clickstream.funnel(t.events), computed_at))
    return store.read("funnel_metrics")


def stored_rows(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """Read one stored table."""
    return Store(spark, store_dir).read(table)

