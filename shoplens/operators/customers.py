"""Customers: cleaning the export, placeholder buyers, RFM segmentation.

Every operator takes and returns DataFrames and reads no clock: ``as_of`` is passed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ranking import exact_tiles
from shoplens.functions.values import MONEY, utc, whole_days_between
from shoplens.session import ensure_checkpoint_dir

USER_COLUMNS = ["customer_id", "username", "email", "display_name", "country_code",
                "opt_in_status", "role"]

# RFM segment names with the lowest total score (r + f + m, 3..12) that earns them,
# best first; anything below the last threshold is 'Lost'.
SEGMENT_THRESHOLDS = [
    (10, "Champions"),
    (8, "Loyal Customers"),
    (6, "Potential Loyalists"),
    (4, "At Risk"),
]
LOWEST_SEGMENT = "Lost"


def head_sample(feed: DataFrame, n: int, order_col: str = "line_no") -> DataFrame:
    """The first ``n`` rows of a feed in source order (``order_col`` ascending)."""
    return feed.orderBy(F.col(order_col).asc()).limit(n)


def first_rows(feed: DataFrame, key: str, order_col: str = "line_no") -> DataFrame:
    """One row per ``key``: the row with the lowest ``order_col``.

    Written as a ``min_by`` aggregation so Spark combines map-side before the
    shuffle; a key repeated many times costs one row per map task, not a sort.
    """
    others = [c for c in feed.columns if c != key]
    picked = feed.groupBy(key).agg(
        F.min_by(F.struct(*others), F.col(order_col)).alias("_first"))
    return picked.select(key, *[F.col(f"_first.{c}").alias(c) for c in others])


def normalize_customers(customer_feed: DataFrame) -> DataFrame:
    """One user and customer record per customer id, defaults for missing fields.

    The lowest ``line_no`` wins for a repeated id. Email and name are kept as given;
    null ones get ``user<id>@example.com`` and ``User <id>``. The country code is the
    first three characters of the country, ``XX`` when it is null or empty. Opt-in is
    true only for the text ``true`` in any case.
    """
    first = first_rows(customer_feed, "customer_id")
    cid = F.col("customer_id").cast("string")
    return first.select(
        cid.alias("customer_id"),
        F.concat(F.lit("user_"), cid).alias("username"),
        F.coalesce(F.col("email"), F.concat(F.lit("user"), cid, F.lit("@example.com"))).alias("email"),
        F.coalesce(F.col("name"), F.concat(F.lit("User "), cid)).alias("display_name"),
        F.when(F.col("country").isNull() | (F.col("country") == ""), F.lit("XX"))
         .otherwise(F.substring(F.col("country"), 1, 3)).alias("country_code"),
        F.coalesce(F.lower(F.col("marketing_opt_in")) == "true", F.lit(False)).alias("opt_in_status"),
        F.lit("customer").alias("role"),
    )


def resolve_customers(customers: DataFrame, order_buyers: DataFrame) -> DataFrame:
    """Customers plus a placeholder record for every buyer the export lacks.

    ``customers`` is the output of ``normalize_customers``; ``order_buyers`` has a
    ``customer_id`` column (text or number). A known customer keeps its own row.
    """
    buyers = order_buyers.select(F.col("customer_id").cast("string").alias("customer_id")) \
        .where(F.col("customer_id").isNotNull()).distinct()
    missing = buyers.join(customers.select("customer_id"), "customer_id", "left_anti")
    cid = F.col("customer_id")
    placeholders = missing.select(
        cid,
        F.concat(F.lit("user_"), cid).alias("username"),
        F.concat(F.lit("user"), cid, F.lit("@ecommerce.local")).alias("email"),
        F.concat(F.lit("Customer "), cid).alias("display_name"),
        F.lit("XX").alias("country_code"),
        F.lit(True).alias("opt_in_status"),
        F.lit("customer").alias("role"),
        F.lit(True).alias("is_placeholder"),
    )
    return customers.select(*USER_COLUMNS, F.lit(False).alias("is_placeholder")) \
        .unionByName(placeholders)


def segment_of(total_score) -> F.Column:
    expr = None
    for threshold, name in SEGMENT_THRESHOLDS:
        expr = (F.when(total_score >= threshold, F.lit(name)) if expr is None
                else expr.when(total_score >= threshold, F.lit(name)))
    return expr.otherwise(F.lit(LOWEST_SEGMENT))


def rfm_segments(orders: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Recency, frequency and spend quartiles per customer with an order.

    ``orders`` has customer_id, order_date and total_amount (every status counts).
    Scores are exact quartiles (``NTILE(4)`` semantics, 4 is best), each ordering
    ending with customer_id so ties are broken the same way on every run. The
    quartiles are computed by ``exact_tiles`` with range-partitioned ranking, never
    through a single partition.
    """
    base = (orders.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("monetary"))
        .withColumn("recency_days",
                    F.coalesce(whole_days_between(F.col("_last"), utc(as_of)), F.lit(0)))
        .withColumn("_undated", F.col("_last").isNull()))
    # The per-customer table feeds a count, a sample and three rankings: write it
    # once to the shared checkpoint folder instead of re-aggregating the orders.
    ensure_checkpoint_dir(orders.sparkSession)
    base = base.checkpoint(eager=True)
    cid = F.col("customer_id")
    scored = exact_tiles(base, {
        # recency descending, with undated customers first (worst)
        "r_score": [F.when(F.col("_undated"), 0).otherwise(1), -F.col("recency_days"), cid],
        "f_score": [F.col("frequency"), cid],
        "m_score": [F.col("monetary"), cid],
    }, 4)
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return scored.select(
        "customer_id", F.col("recency_days").cast("int"), "frequency", "monetary",
        "r_score", "f_score", "m_score", total.cast("int").alias("total_score"),
        segment_of(total).alias("segment"))


def segment_counts(rfm: DataFrame) -> DataFrame:
    """Customers per RFM segment (only segments that occur)."""
    return rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))


def top_customers(rfm: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` customers with the highest total score, ties by customer_id."""
    return rfm.orderBy(F.col("total_score").desc(), F.col("customer_id").asc()).limit(n)


def customer_profile(users: DataFrame, segments: DataFrame, activity: DataFrame, carts: DataFrame, hits: DataFrame) -> DataFrame:
    """One profile per customer: segment and spend, browsing, abandoned carts and fraud hits.

    Every side is counted per customer before it is joined. Missing counts are 0.
    """
    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias(name))

    spend = segments.select("customer_id", "segment", F.col("frequency").cast("bigint").alias("total_orders"),
                            F.col("monetary").alias("total_spent"))
    joined = users.select("customer_id", "country_code")
    for side in [spend, activity, counted(carts, "abandoned_carts"), counted(hits, "fraud_hits")]:
        joined = joined.join(side, "customer_id", "left")
    counts = ["total_orders", "sessions", "cart_adds", "abandoned_carts", "fraud_hits"]
    return joined.select("customer_id", "country_code", "segment", F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
                         F.coalesce(F.col("total_spent"), F.lit(0)).cast("decimal(18,2)").alias("total_spent"),
                         *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts[1:]], "last_seen")
