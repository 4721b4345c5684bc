"""The cleaned, linked shop tables derived from one folder of feeds.

``ShopTables`` builds each table lazily as a DataFrame (nothing runs until an
action), so a job pays only for the tables it touches, and the same cleaning rules
feed the batch queries, the full load and the streaming jobs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import allocation, catalog, clickstream, customers, orders
from shoplens.sources.feeds import Feeds

# Reference instant of the stored analytics (RFM recency, event defaults, expiry).
AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


class ShopTables:
    def __init__(self, spark: SparkSession, feeds_dir: str, as_of: dt.datetime = AS_OF,
                 fmt: str = "parquet", feeds: Feeds | None = None):
        self.spark = spark
        self.feeds_dir = feeds_dir
        self.as_of = as_of
        self.feeds = feeds or Feeds(spark, feeds_dir, fmt)

    # Catalogue and customers -------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        """normalize_products: every product with the starting stock."""
        return catalog.normalize_products(self.feeds.product_feed)

    @cached_property
    def customers(self) -> DataFrame:
        return customers.normalize_customers(self.feeds.customer_feed)

    @cached_property
    def users(self) -> DataFrame:
        """resolve_customers: the export plus placeholder buyers."""
        return customers.resolve_customers(self.customers, self.feeds.order_feed)

    # Orders ------------------------------------------------------------------
    @cached_property
    def orders(self) -> DataFrame:
        return orders.normalize_orders(self.feeds.order_feed)

    @cached_property
    def order_items(self) -> DataFrame:
        """normalize_order_items: lines of known orders."""
        return orders.normalize_order_items(self.feeds.order_line_feed, self.feeds.order_feed)

    @cached_property
    def allocation(self) -> DataFrame:
        return allocation.allocate_lines(self.order_items, self.orders, self.catalog)

    @cached_property
    def sold(self) -> DataFrame:
        """The accepted lines of the load-time allocation (stored order items)."""
        return allocation.sold_lines(self.order_items, self.orders, self.catalog)

    @cached_property
    def products(self) -> DataFrame:
        """The catalogue after the load's allocation took its stock."""
        return allocation.stock_after_allocation(self.catalog, self.sold)

    # Clickstream -------------------------------------------------------------
    @cached_property
    def events(self) -> DataFrame:
        """normalize_events: leniently cleaned clickstream, one row per event."""
        return clickstream.normalize_events(self.feeds.click_feed, self.feeds.session_feed,
                                            self.as_of)

    @cached_property
    def live_events(self) -> DataFrame:
        return clickstream.live_events(self.feeds.click_feed, self.feeds.session_feed)

    @cached_property
    def seeded_sessions(self) -> DataFrame:
        return clickstream.seed_sessions(self.feeds.session_feed)

    @cached_property
    def buckets(self) -> DataFrame:
        """bucket_sessions: nested session buckets over all events and seeded pairs."""
        return clickstream.bucket_sessions(self.events, self.seeded_sessions)
