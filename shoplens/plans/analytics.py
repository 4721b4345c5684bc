"""Sales and customer analytics jobs over a folder of shop feeds.

Each job is a function of ``(spark, feeds_dir)`` plus its parameters with their
standard values, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import catalog, clickstream, customers, fraud, journeys, orders, sales
from shoplens.plans.tables import AS_OF, ShopTables


def rfm_segments(spark: SparkSession, feeds_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """RFM quartile scores and segment per ordering customer (all statuses count)."""
    return customers.rfm_segments(ShopTables(spark, feeds_dir).orders, as_of)


def segment_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers per RFM segment."""
    return customers.segment_counts(rfm_segments(spark, feeds_dir))


def top_customers(spark: SparkSession, feeds_dir: str, n: int = 15) -> DataFrame:
    """The customers with the highest RFM total score."""
    return customers.top_customers(rfm_segments(spark, feeds_dir), n)


def market_basket(spark: SparkSession, feeds_dir: str, top_n: int = 10) -> DataFrame:
    """Product pairs most often sold in the same order (over the allocated lines)."""
    t = ShopTables(spark, feeds_dir)
    return sales.market_basket(t.sold, t.catalog, top_n)


def top_products(spark: SparkSession, feeds_dir: str, limit: int = 10) -> DataFrame:
    """Best sellers by units sold, revenue at today's catalogue price."""
    t = ShopTables(spark, feeds_dir)
    return sales.top_products(t.sold, t.catalog, limit)


def sales_by_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct orders, units and revenue per category of the sold lines."""
    t = ShopTables(spark, feeds_dir)
    return sales.sales_by_category(t.sold, t.catalog)


def order_lines(spark: SparkSession, feeds_dir: str, limit: int = 1000) -> DataFrame:
    """Newest sold lines with their order, buyer country and product."""
    t = ShopTables(spark, feeds_dir)
    return orders.order_lines(t.sold, t.orders, t.users, t.catalog, limit)


def stock_bands(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stock band of every product after the load's allocation."""
    return catalog.stock_bands(ShopTables(spark, feeds_dir).products)


def dashboard_kpis(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One row: customers analysed, page-view sessions, alerts shown, pairs shown."""
    t = ShopTables(spark, feeds_dir)
    rfm = customers.rfm_segments(t.orders, t.as_of)
    fun = clickstream.funnel(t.events)
    alerts = fraud.recent_alerts(fraud.alert_records(fraud.velocity_hits(t.events)), 20)
    pairs = sales.market_basket(t.sold, t.catalog, 10)
    parts = (rfm.select(F.lit("customers_analysed").alias("k"), F.lit(1).alias("v"))
             .unionByName(fun.where(F.col("stage") == "page_view")
                          .select(F.lit("page_view_sessions").alias("k"), F.col("count").alias("v")))
             .unionByName(alerts.select(F.lit("alerts_shown").alias("k"), F.lit(1).alias("v")))
             .unionByName(pairs.select(F.lit("pairs_shown").alias("k"), F.lit(1).alias("v"))))
    return parts.agg(*[
        F.coalesce(F.sum(F.when(F.col("k") == k, F.col("v"))), F.lit(0)).cast("bigint").alias(k)
        for k in ["customers_analysed", "page_view_sessions", "alerts_shown", "pairs_shown"]])


def product_performance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every product from interest to sale."""
    t = ShopTables(spark, feeds_dir)
    return sales.product_performance(t.catalog, t.allocation, clickstream.product_interest(t.events))


def customer_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every customer's segment, spend, browsing, abandoned carts and fraud hits."""
    t = ShopTables(spark, feeds_dir)
    return customers.customer_profile(t.users, customers.rfm_segments(t.orders, t.as_of), clickstream.customer_activity(t.events),
                                      clickstream.abandoned_carts(t.events), fraud.velocity_hits(t.events))


def recommend_products(spark: SparkSession, feeds_dir: str, top_n: int = 10) -> DataFrame:
    """What is most often bought together with the products each customer owns."""
    t = ShopTables(spark, feeds_dir)
    return sales.recommend_products(t.sold, t.orders, t.catalog, top_n)


def attribute_orders(spark: SparkSession, feeds_dir: str, lookback_seconds: int = 2_592_000) -> DataFrame:
    """Every order with the browsing session that led to it."""
    t = ShopTables(spark, feeds_dir)
    return journeys.attribute_orders(t.orders, t.events, t.sold, lookback_seconds)


def cart_reminders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One reminder per opted-in customer whose latest abandoned cart still holds something to buy."""
    t = ShopTables(spark, feeds_dir)
    return journeys.cart_reminders(t.users, t.products, t.orders, t.events, t.sold)
