"""Customer journeys: the session behind an order, reminders of abandoned carts, the funnel over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ranking import running_sums
from shoplens.functions.values import MONEY
from shoplens.operators.clickstream import ACTIONS, UNKNOWN_CUSTOMER, abandoned_carts
from shoplens.session import saved

# Sorts orders after the events of the same moment.
_LAST = 2**63 - 1
# 2^14 registers: a standard error of 0.8 % of the count.
SKETCH_BITS = 14


def _day(time: str) -> Column:
    return F.floor(F.unix_micros(time) / 86_400_000_000).cast("int")


def attribute_orders(orders: DataFrame, events: DataFrame, sold: DataFrame, lookback_seconds: int = 2_592_000) -> DataFrame:
    """Each order with the session its buyer was last seen in before it.

    The session is that of the buyer's latest event at most ``lookback_seconds`` before the order.
    ``session_events`` counts the session's events up to the order, ``carted_products`` the
    order's sold products that were put in the cart there by then. Orders without a date or such
    an event have no session and zeros.

    Events and orders of a customer form one timeline, on which each order takes the latest event
    before it: no order is paired with all events of its buyer. Timelines are cut into days, so
    that neither a reseller nor a scripted session fills one task.
    """
    # Four steps below read the events: they are cleaned and linked once.
    events = saved(events.select("event_seq", "customer_id", "session_id", "action_type", "product_id", "event_time"))
    dated = orders.where(F.col("order_date").isNotNull())
    seen = events.where(F.col("customer_id") != UNKNOWN_CUSTOMER).select(
        "customer_id", F.col("event_time").alias("_time"), F.col("event_seq").alias("_seq"), F.lit(None).cast("string").alias("order_id"),
        F.struct("event_time", "event_seq", "session_id").alias("_event"))
    bought = dated.select("customer_id", F.col("order_date").alias("_time"), F.lit(_LAST).alias("_seq"), "order_id",
                          F.lit(None).cast(seen.schema["_event"].dataType).alias("_event"))
    line = running_sums(seen.union(bought).withColumn("_day", _day("_time")), "customer_id", "_day",
                        [F.col("_time"), F.col("_seq")], ["_event"], how="max")
    last = F.col("_event_through")
    traced = saved(line.where(F.col("order_id").isNotNull())
              .where(F.unix_micros(last["event_time"]) >= F.unix_micros("_time") - lookback_seconds * 1_000_000)
              .select("order_id", F.col("_time").alias("_ordered"), last["session_id"].alias("session_id"),
                      last["event_time"].alias("last_event_time")))

    steps = events.select("session_id", F.col("event_time").alias("_time"), F.lit(0).alias("_seq"), F.lit(None).cast("string").alias("order_id"),
                          F.lit(1).cast("bigint").alias("_n"))
    asked = traced.select("session_id", F.col("_ordered").alias("_time"), F.lit(1).alias("_seq"), "order_id", F.lit(0).cast("bigint").alias("_n"))
    counted = running_sums(steps.union(asked).withColumn("_day", _day("_time")), "session_id", "_day",
                           [F.col("_time"), F.col("_seq")], ["_n"])
    counted = counted.where(F.col("order_id").isNotNull()).select("order_id", F.col("_n_through").alias("session_events"))

    added = (events.where((F.col("action_type") == "add_to_cart") & F.col("product_id").isNotNull())
             .groupBy("session_id", "product_id").agg(F.min("event_time").alias("_added")))
    carted = (sold.select("order_id", "product_id").distinct().join(traced, "order_id").join(added, ["session_id", "product_id"])
              .where(F.col("_added") <= F.col("_ordered")).groupBy("order_id").agg(F.count(F.lit(1)).alias("carted_products")))
    return (orders.join(traced, "order_id", "left").join(counted, "order_id", "left").join(carted, "order_id", "left")
            .select("order_id", "customer_id", "order_date", "session_id", "last_event_time",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["session_events", "carted_products"]]))


def cart_reminders(users: DataFrame, products: DataFrame, orders: DataFrame, events: DataFrame, sold: DataFrame) -> DataFrame:
    """What the latest abandoned cart of each opted-in customer still holds that they can buy.

    ``products`` have the stock that is left. Products out of stock, or bought by the customer
    since, are left out; a cart without any other gives no reminder, and no older one takes its place.
    """
    latest = F.min_by(F.struct("session_id", "last_activity"), F.struct(-F.unix_micros("last_activity"), F.col("session_id")))
    carts = (abandoned_carts(events).groupBy("customer_id").agg(latest.alias("_cart"))
             .join(users.where("opt_in_status").select("customer_id", "email"), "customer_id")
             .select("customer_id", "email", "_cart.*"))
    adds = (events.where(F.col("action_type") == "add_to_cart").groupBy("session_id", "product_id").agg(F.count(F.lit(1)).alias("_adds")))
    held = (carts.join(adds, "session_id").join(products.where(F.col("stock_quantity") > 0), "product_id"))
    bought = (sold.join(orders.where(F.col("order_date").isNotNull()), "order_id")
              .groupBy("customer_id", "product_id").agg(F.max("order_date").alias("_bought")))
    open_items = (held.join(bought, ["customer_id", "product_id"], "left")
                  .where(F.col("_bought").isNull() | (F.col("_bought") <= F.col("last_activity")))
                  .withColumn("quantity", F.least("_adds", "stock_quantity").cast("int")))
    # A cart lists each product once, so its items are at most the catalogue.
    return (open_items.groupBy("customer_id", "email", "session_id", "last_activity")
            .agg(F.array_sort(F.collect_list(F.struct("product_id", "name", "unit_price", "quantity"))).alias("items"),
                 F.sum(F.col("unit_price") * F.col("quantity")).cast(MONEY).alias("cart_value")))


def funnel_days(events: DataFrame) -> DataFrame:
    """Sketches of the distinct sessions and customers per UTC day and action.

    Sketches of the same day can be merged, and an event that is added twice changes nothing.
    """
    known = F.when(F.col("customer_id") != UNKNOWN_CUSTOMER, F.col("customer_id"))
    return (events.groupBy(F.date_from_unix_date(_day("event_time")).alias("day"), "action_type")
            .agg(F.hll_sketch_agg("session_id", SKETCH_BITS).alias("sessions"), F.hll_sketch_agg(known, SKETCH_BITS).alias("customers")))


def merge_funnel_days(sketches: DataFrame, *also: str) -> DataFrame:
    """One row per day and action from those of several loads."""
    return sketches.groupBy("day", "action_type", *also).agg(
        F.hll_union_agg("sessions").alias("sessions"), F.hll_union_agg("customers").alias("customers"))


def funnel_trend(sketches: DataFrame, first_day: dt.date, last_day: dt.date, days: int = 30) -> DataFrame:
    """Sessions and customers reaching each stage in the ``days`` days up to each day, from daily sketches.

    Someone active on several days counts once. The work depends on the number of days, not of events.
    """
    first, last = F.lit(first_day), F.lit(last_day)
    begin, end = F.greatest("day", first), F.least(F.date_add("day", days - 1), last)
    reached = (sketches.where((F.col("day") <= last) & (F.date_add("day", days - 1) >= first))
               .withColumn("day", F.explode(F.sequence(begin, end))))
    # A sketch that was never merged is estimated in another way: merging each with itself
    # makes the estimates independent of how the events arrived.
    counts = merge_funnel_days(reached).select(
        "day", F.col("action_type").alias("stage"),
        *[F.hll_sketch_estimate(F.hll_union(c, c)).alias(c) for c in ["sessions", "customers"]])
    calendar = (sketches.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
                .withColumn("stage", F.explode(F.array(*map(F.lit, ACTIONS)))))
    return calendar.join(counts, ["day", "stage"], "left").fillna(0, ["sessions", "customers"])
