"""Data-quality report over the raw feeds: the store's key, reference, null and value rules.

Each feed is scanned once for all of its own rules (one aggregation), and each
reference rule is one anti-join; the report is the union of those small results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _report(table: str, agg_row: DataFrame, rules: list[str]) -> DataFrame:
    """Turn a one-row aggregate with one column per rule into (table, rule, violations) rows."""
    return agg_row.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                 F.col(f"`{rule}`").cast("bigint").alias("violations")) for rule in rules])))


def _dupes(key) -> F.Column:
    return F.count(F.lit(1)) - F.count_distinct(key)


def _orphans(child: DataFrame, child_key, parent: DataFrame, parent_key: str,
             table: str, rule: str) -> DataFrame:
    keys = child.select(child_key.alias("_k")).where(F.col("_k").isNotNull())
    parents = parent.select(F.col(parent_key).cast("string").alias("_k"))
    missing = keys.join(parents, "_k", "left_anti")
    return missing.agg(F.count(F.lit(1)).alias(rule)).transform(lambda d: _report(table, d, [rule]))


def check_constraints(customer_feed: DataFrame, product_feed: DataFrame, order_feed: DataFrame,
                      order_line_feed: DataFrame, session_feed: DataFrame,
                      click_feed: DataFrame) -> DataFrame:
    """One row per (table, rule) with the number of violating rows (0 included)."""
    parts = [
        _report("customer_feed", customer_feed.agg(
            _dupes(F.col("customer_id")).alias("primary_key:customer_id"),
            F.count_if(F.col("email").isNull()).alias("not_null:email"),
            F.count_if(F.length("country") > 3).alias("max_length_3:country")),
            ["primary_key:customer_id", "not_null:email", "max_length_3:country"]),
        _report("product_feed", product_feed.agg(
            _dupes(F.col("product_id")).alias("primary_key:product_id")),
            ["primary_key:product_id"]),
        _report("order_feed", order_feed.agg(
            _dupes(F.col("order_id")).alias("primary_key:order_id"),
            F.count_if(F.col("order_time").isNull()).alias("not_null:order_time")),
            ["primary_key:order_id", "not_null:order_time"]),
        _report("order_line_feed", order_line_feed.agg(
            F.count_if(F.col("product_id").isNull()).alias("not_null:product_id"),
            F.count_if(F.col("quantity").isNull()).alias("not_null:quantity"),
            F.count_if(F.col("quantity") <= 0).alias("positive:quantity")),
            ["not_null:product_id", "not_null:quantity", "positive:quantity"]),
        _report("session_feed", session_feed.agg(
            _dupes(F.struct("session_id", "customer_id")).alias("unique:session_id+customer_id")),
            ["unique:session_id+customer_id"]),
        _report("click_feed", click_feed.agg(_dupes(F.col("event_id")).alias("primary_key:event_id")),
                ["primary_key:event_id"]),
        _orphans(order_feed, F.col("customer_id").cast("string"), customer_feed, "customer_id",
                 "order_feed", "foreign_key:customer_id"),
        _orphans(order_line_feed, F.col("order_id"), order_feed, "order_id",
                 "order_line_feed", "foreign_key:order_id"),
        _orphans(order_line_feed, F.col("product_id").cast("string"), product_feed, "product_id",
                 "order_line_feed", "foreign_key:product_id"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
