"""Change feed: the order outbox and the per-customer order summary it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.values import MONEY, parse_utc_time

# Fields of an order_created payload, read as text and converted explicitly.
ORDER_CREATED_PAYLOAD = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("total_amount", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("status", T.StringType()),
])

ENCLOSED_PAYLOAD = T.StructType([T.StructField("p", ORDER_CREATED_PAYLOAD), T.StructField("end", T.IntegerType())])

SUMMARY_COLUMNS = ["customer_id", "total_orders", "total_spent", "last_order_date", "last_updated"]


def order_created_facts(outbox: DataFrame) -> DataFrame:
    """Usable order_created events as (event_id, customer_id, amount, order_date, created_at).

    Other event types, null or malformed payloads and payloads without a customer
    are dropped. A missing amount counts 0; amounts round half up to cents.
    """
    events = outbox.distinct()
    payload = F.col("payload")
    # The parser stops at the end of the first value. Inside an object and inside a list, text
    # after it becomes an error, a missing end or a second element.
    enclosed = F.from_json(F.concat(F.lit('{"p":'), payload, F.lit(',"end":1}')), ENCLOSED_PAYLOAD, {"mode": "PERMISSIVE"})
    alone = F.size(F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>")) == 1
    parsed = (events.where((F.col("event_type") == "order_created") & payload.rlike(r"^\s*\{") & alone)
              .select("event_id", "created_at", enclosed.alias("e")).where("e.end = 1")
              .select("event_id", "created_at", F.col("e.p").alias("p")))
    return parsed.where(F.col("p.customer_id").isNotNull()).select(
        "event_id",
        F.col("p.customer_id").alias("customer_id"),
        F.coalesce(F.round(F.col("p.total_amount").try_cast(T.DecimalType(38, 10)), 2).cast(MONEY),
                   F.lit(0).cast(MONEY)).alias("amount"),
        parse_utc_time(F.col("p.order_date")).alias("order_date"),
        "created_at")


def fold_summary(facts: DataFrame, *also: str) -> DataFrame:
    """Absolute per-customer totals from order facts (one row per event id)."""
    return facts.groupBy("customer_id", *also).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("amount").cast(MONEY).alias("total_spent"),
        F.max("order_date").alias("last_order_date"),
        F.max("created_at").alias("last_updated"))


def customer_order_summary(outbox: DataFrame) -> DataFrame:
    """Orders, spend, latest order date and latest event time per customer.

    Every distinct order_created event counts once, processed or not, so a
    redelivered event never counts twice.
    """
    return fold_summary(order_created_facts(outbox)).select(*SUMMARY_COLUMNS)


def join_summaries(rows: DataFrame) -> DataFrame:
    """One summary per customer from summaries of different events, such as those of each period."""
    return rows.groupBy("customer_id").agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_spent").cast(MONEY).alias("total_spent"),
        F.max("last_order_date").alias("last_order_date"),
        F.max("last_updated").alias("last_updated"))


def claim_outbox(outbox: DataFrame, batch_size: int = 50) -> DataFrame:
    """The oldest unprocessed events (by created_at, event_id), whatever their type."""
    pending = outbox.where(~F.col("processed")).distinct()
    # Numeric ids come in numeric order, also where they are stored as text.
    return (pending.orderBy("created_at", F.col("event_id").try_cast("bigint"), "event_id").limit(batch_size)
            .select("event_id", "aggregate_id", "event_type", "payload", "created_at"))
