"""Catalogue, customer and order jobs over a folder of shop feeds.

Each job is a function of ``(spark, feeds_dir)`` plus parameters with their
standard values, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import accounts, allocation, catalog, changes, customers, orders, quality
from shoplens.plans import maintain
from shoplens.plans.tables import ShopTables
from shoplens.sources.feeds import Feeds
from shoplens.sources.store import Store


# Customers -------------------------------------------------------------------
def head_sample(spark: SparkSession, feeds_dir: str, n: int = 2000) -> DataFrame:
    """The first ``n`` rows of the customer export in source order."""
    return customers.head_sample(Feeds(spark, feeds_dir).customer_feed, n)


def normalize_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One cleaned user and customer record per exported customer id."""
    return ShopTables(spark, feeds_dir).customers


def resolve_customers(spark: SparkSession, feeds_dir: str, store_dir: str | None = None) -> DataFrame:
    """Exported customers plus a placeholder for each unknown order buyer.

    With ``store_dir``, the placeholders are appended to the stored users.
    """
    t = ShopTables(spark, feeds_dir)
    if store_dir:
        maintain.append_placeholders(Store(spark, store_dir), t.customers, t.feeds.order_feed)
    return t.users


# Catalogue -------------------------------------------------------------------
def normalize_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The cleaned catalogue with the default starting stock."""
    return ShopTables(spark, feeds_dir).catalog


def search_products(spark: SparkSession, feeds_dir: str, category: str | None = "electronics",
                    search: str | None = "SMART") -> DataFrame:
    """Catalogue search by category and free text (case-insensitive)."""
    return catalog.search_products(ShopTables(spark, feeds_dir).catalog, category, search)


def lookup_products(spark: SparkSession, feeds_dir: str,
                    ids: tuple[str, ...] = ("7", "1", "99999", "7")) -> DataFrame:
    """Product records by id; unknown ids give no row."""
    return catalog.lookup_products(ShopTables(spark, feeds_dir).catalog, list(ids))


def page_products(spark: SparkSession, feeds_dir: str, page: int = 2, limit: int = 20) -> DataFrame:
    """One page of the whole catalogue by product id."""
    everything = catalog.search_products(ShopTables(spark, feeds_dir).catalog, None, None)
    return catalog.page_products(everything, page, limit)


def list_categories(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct catalogue categories in ascending order."""
    return catalog.list_categories(ShopTables(spark, feeds_dir).catalog)


# Orders ----------------------------------------------------------------------
def normalize_orders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Order headers with parsed dates and source totals."""
    return ShopTables(spark, feeds_dir).orders


def normalize_order_items(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Order lines of known orders."""
    return ShopTables(spark, feeds_dir).order_items


def allocate_lines(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load-time stock allocation of every order line, in order sequence."""
    return ShopTables(spark, feeds_dir).allocation


def validate_orders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each order judged alone against the starting stock."""
    t = ShopTables(spark, feeds_dir)
    return orders.validate_orders(t.orders, t.order_items, t.catalog)


def price_orders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Catalogue-priced totals of the valid orders."""
    t = ShopTables(spark, feeds_dir)
    valid = orders.validate_orders(t.orders, t.order_items, t.catalog).where("valid")
    lines = t.order_items.join(valid.select("order_id"), "order_id", "left_semi")
    return orders.price_orders(lines, t.catalog)


def order_detail(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Order headers with their stored lines nested."""
    t = ShopTables(spark, feeds_dir)
    return orders.order_detail(t.orders, t.sold, t.catalog)


def recent_orders(spark: SparkSession, feeds_dir: str, page: int = 1, limit: int = 20) -> DataFrame:
    """One page of all orders, newest first."""
    return orders.recent_orders(ShopTables(spark, feeds_dir).orders, page, limit)


def apply_order_updates(spark: SparkSession, feeds_dir: str, store_dir: str | None = None) -> DataFrame:
    """Orders after merging the update feed (latest non-null value per field).

    With ``store_dir``, the stored orders are updated and the audit log appended.
    """
    t = ShopTables(spark, feeds_dir)
    if store_dir:
        maintain.upsert_stored_orders(Store(spark, store_dir), t.feeds.order_updates)
    return orders.apply_order_updates(t.orders, t.feeds.order_updates)


def audit_order_changes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Audit log rows produced by applying the update feed."""
    t = ShopTables(spark, feeds_dir)
    return orders.audit_order_changes(t.orders, t.feeds.order_updates)


def busiest_audited_order(audit_log: DataFrame) -> str | None:
    """The order with the most audit rows (ties by order id), or None."""
    row = (audit_log.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("order_id")).first())
    return row["order_id"] if row else None


def audit_trail(spark: SparkSession, feeds_dir: str, order_id: str | None = None) -> DataFrame:
    """One order's change history, oldest first (default: the most changed order)."""
    log = audit_order_changes(spark, feeds_dir)
    if order_id is None:
        order_id = busiest_audited_order(log) or ""
    return orders.audit_trail(log, order_id)


def cascade_delete(spark: SparkSession, feeds_dir: str,
                   customer_ids: tuple[str, ...] = ("17",), store_dir: str | None = None) -> DataFrame:
    """Erase customers with their orders and lines; report rows before and after.

    With ``store_dir``, the stored users, orders and order items are rewritten.
    """
    t = ShopTables(spark, feeds_dir)
    if store_dir:
        maintain.erase_customers(Store(spark, store_dir), list(customer_ids))
    audit = orders.audit_order_changes(t.orders, t.feeds.order_updates)
    kept = orders.cascade_delete(t.users, t.orders, t.sold, list(customer_ids))
    before = {"customers": t.users, "orders": t.orders, "order_items": t.sold,
              "order_audit_log": audit}
    after = dict(kept, order_audit_log=audit)
    return row_counts(spark, [(name, before[name], after[name]) for name in before],
                      ["rows_before", "rows_after"])


def row_counts(spark: SparkSession, tables: list[tuple], columns: list[str]) -> DataFrame:
    """A small report table: one row per table name with the row counts of its frames."""
    rows = [(name, *[frame.count() for frame in frames]) for name, *frames in tables]
    schema = "table_name string, " + ", ".join(f"{c} bigint" for c in columns)
    return spark.createDataFrame(rows, schema)


def deduct_inventory(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Catalogue stock after the orders accepted by batch admission."""
    t = ShopTables(spark, feeds_dir)
    placed = allocation.place_orders(t.orders, t.order_items, t.catalog)
    accepted_lines = t.order_items.join(placed.where("accepted").select("order_id"),
                                        "order_id", "left_semi")
    return orders.deduct_inventory(t.catalog, accepted_lines)


def place_orders(spark: SparkSession, feeds_dir: str, store_dir: str | None = None) -> DataFrame:
    """Batch order admission: all-or-nothing, in order sequence, priced when accepted.

    With ``store_dir``, orders are admitted against the stored stock (the catalogue
    when none is stored): placeholders, orders, lines, stock and outbox are written.
    """
    t = ShopTables(spark, feeds_dir)
    if store_dir:
        store = Store(spark, store_dir)
        store.append_new("products", t.catalog)
        return maintain.admit_orders(store, t.orders, t.order_items, t.customers, t.as_of)
    return allocation.place_orders(t.orders, t.order_items, t.catalog)


def order_events(spark: SparkSession, feeds_dir: str, created_at=None) -> DataFrame:
    """One order_created change event per order accepted by batch admission."""
    t = ShopTables(spark, feeds_dir)
    placed = allocation.place_orders(t.orders, t.order_items, t.catalog).where("accepted")
    accepted = (t.orders.select("order_id", "order_date")
                .join(placed.select("order_id", "customer_id", "total_amount", "status"), "order_id"))
    events = orders.order_created_events(accepted, created_at or t.as_of)
    return events.select("aggregate_id", "event_type", "payload", "created_at", "processed")


# Accounts --------------------------------------------------------------------
def validate_accounts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sign-up requests screened in submission order against the loaded users."""
    t = ShopTables(spark, feeds_dir)
    return accounts.validate_accounts(t.feeds.signup_feed, t.users)


def register_accounts(spark: SparkSession, feeds_dir: str, store_dir: str | None = None) -> DataFrame:
    """The loaded users plus the accepted sign-ups (appended to the store, if given)."""
    t = ShopTables(spark, feeds_dir)
    if store_dir:
        maintain.register_stored_accounts(Store(spark, store_dir), t.feeds.signup_feed)
    return accounts.register_accounts(t.users, accounts.validate_accounts(t.feeds.signup_feed, t.users))


def promote_admin(spark: SparkSession, feeds_dir: str, username: str = "user_1",
                  store_dir: str | None = None) -> DataFrame:
    """Every user, with ``username`` promoted to admin (in the store too, if given)."""
    if store_dir:
        maintain.promote_stored_admin(Store(spark, store_dir), username)
    return accounts.promote_admin(register_accounts(spark, feeds_dir), username)


# Change feed -----------------------------------------------------------------
def customer_order_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per-customer order totals folded from the order_created change events."""
    return changes.customer_order_summary(Feeds(spark, feeds_dir).outbox_feed)


def claim_outbox(spark: SparkSession, feeds_dir: str, batch_size: int = 50,
                 store_dir: str | None = None) -> DataFrame:
    """The next batch of unprocessed change events.

    With ``store_dir``, the feed's events are added to the stored outbox, the batch
    is claimed from it and marked processed, so the next call returns the next batch.
    """
    outbox = Feeds(spark, feeds_dir).outbox_feed
    if store_dir:
        store = Store(spark, store_dir)
        maintain.seed_outbox(store, outbox)
        return maintain.claim_outbox(store, batch_size)
    return changes.claim_outbox(outbox, batch_size)


# Data quality ----------------------------------------------------------------
def check_constraints(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Violations of the store's key, reference, null and value rules in the raw feeds."""
    f = Feeds(spark, feeds_dir)
    return quality.check_constraints(f.customer_feed, f.product_feed, f.order_feed,
                                     f.order_line_feed, f.session_feed, f.click_feed)
