"""Orders: cleaning, validation, pricing, details, paging, updates and audit log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ranking import running_sums
from shoplens.functions.values import MONEY, money, money_text, parse_utc_time, utc
from shoplens.session import ensure_checkpoint_dir

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "status"]

# JSON text of an order's time in change-feed payloads.
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def normalize_orders(order_feed: DataFrame, status: str = "confirmed") -> DataFrame:
    """Order headers: one per order id, parsed UTC date, source total, fixed status.

    Repeated rows of an order are copies, so any one of them stands for it. A date
    that does not parse is null and the order is kept; a null total is 0 and the
    total is never recomputed from lines.
    """
    # Rows sharing an order id are identical copies: ``distinct`` removes them.
    return order_feed.distinct().select(
        "order_id",
        F.col("customer_id").cast("string").alias("customer_id"),
        parse_utc_time(F.col("order_time")).alias("order_date"),
        F.coalesce(money(F.col("total_usd")), F.lit(0).cast(MONEY)).alias("total_amount"),
        F.lit(status).alias("status"),
    )


def normalize_order_items(order_line_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Lines of known orders, product id as text, a missing quantity read as 1."""
    known = order_feed.select("order_id")
    return order_line_feed.join(known, "order_id", "left_semi").select(
        "item_id", "order_id",
        F.col("product_id").cast("string").alias("product_id"),
        F.coalesce(F.col("quantity"), F.lit(1)).cast("int").alias("quantity"),
    )


def validate_orders(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Judge each order alone against the stock snapshot; name the first failure.

    Precedence: ``empty`` (no line); then the first line by item_id that the
    request check fails (unknown product, or quantity above stock); then the first
    line the store check fails (quantity below 1, or the product's total over the
    order's lines above stock). Two aggregations, per (order, product) then per
    order, so Spark combines partial results before each shuffle.
    """
    stock = products.select("product_id", F.col("stock_quantity").alias("_stock"))
    return judge_lines(orders, items.join(stock, "product_id", "left"))


def judge_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``validate_orders`` over lines that carry the stock they meet in ``_stock``."""
    item = F.col("item_id")
    request_reason = (F.when(F.col("_stock").isNull(), F.lit("unknown_product"))
                      .when(F.col("quantity") > F.col("_stock"), F.lit("insufficient_stock")))
    per_product = lines.groupBy("order_id", "product_id").agg(
        F.min(F.when(request_reason.isNotNull(), F.struct(item.alias("i"), request_reason.alias("r"))))
        .alias("_request"),
        F.min(F.when(F.col("quantity") < 1, F.struct(item.alias("i"), F.lit("bad_quantity").alias("r"))))
        .alias("_bad_qty"),
        F.min(item).alias("_first"),
        F.sum("quantity").alias("_total"),
        F.max("_stock").alias("_stock"),
    )
    over_stock = F.when(F.col("_stock").isNotNull() & (F.col("_total") > F.col("_stock")),
                        F.struct(F.col("_first").alias("i"), F.lit("insufficient_stock").alias("r")))
    per_product = per_product.select(
        "order_id", "_request",
        F.least(F.col("_bad_qty"), over_stock).alias("_store"))
    per_order = per_product.groupBy("order_id").agg(
        F.min("_request").alias("_request"), F.min("_store").alias("_store"),
        F.lit(True).alias("_has_lines"))
    judged = orders.select("order_id").join(per_order, "order_id", "left")
    reason = (F.when(F.col("_has_lines").isNull(), F.lit("empty"))
              .otherwise(F.coalesce(F.col("_request.r"), F.col("_store.r"))))
    return judged.select("order_id", reason.isNull().alias("valid"), reason.alias("reason"))


def price_orders(items: DataFrame, products: DataFrame) -> DataFrame:
    """Line totals at catalogue price; order total is their sum rounded to cents.

    ``items`` holds the lines of the orders to price.
    """
    priced = items.join(products.select("product_id", "unit_price"), "product_id")
    return priced.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.round(F.sum(F.col("unit_price") * F.col("quantity")), 2).cast(MONEY).alias("total_amount"))


def order_detail(orders: DataFrame, stored_items: DataFrame, products: DataFrame) -> DataFrame:
    """Order headers with their stored lines nested, sorted by item_id.

    A line's unit_price is the catalogue price, 0 for an unknown product; an order
    without stored lines has an empty list.
    """
    priced = stored_items.join(products.select("product_id", "unit_price"), "product_id", "left")
    nested = priced.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct(
        "item_id", "product_id", "quantity",
        F.coalesce(F.col("unit_price"), F.lit(0).cast(MONEY)).alias("unit_price")))).alias("items"))
    empty = F.array().cast("array<struct<item_id:bigint,product_id:string,quantity:int,"
                           "unit_price:decimal(18,2)>>")
    return orders.select(*ORDER_COLUMNS).join(nested, "order_id", "left") \
        .withColumn("items", F.coalesce(F.col("items"), empty))


def recent_orders(orders: DataFrame, page: int = 1, limit: int = 20) -> DataFrame:
    """One page of orders, newest first (undated first), with the total count."""
    from shoplens.operators.catalog import validate_page
    validate_page(page, limit)
    total = orders.count()
    return (orders.orderBy(F.col("order_date").desc_nulls_first(), F.col("order_id").asc())
            .offset((page - 1) * limit).limit(limit)
            .select(*ORDER_COLUMNS, F.lit(total).cast("bigint").alias("total_count")))


def order_lines(stored_items: DataFrame, orders: DataFrame, customers: DataFrame,
                products: DataFrame, limit: int = 1000) -> DataFrame:
    """Newest sold lines joined with order, buyer country and product (inner joins).

    The newest ``limit`` lines are picked right after the order join (which gives
    the sort key), and only those are joined with buyers and products. If every one
    of them finds both partners, they are the answer; otherwise the full join runs.
    """
    newest = [F.col("order_date").desc_nulls_first(), F.col("order_id").asc(), F.col("item_id").asc()]
    cols = ["item_id", "order_id", "customer_id", "country_code", "product_id",
            "category", "unit_price", "quantity", "total_amount", "order_date"]
    dated = (stored_items.select("item_id", "order_id", "product_id", "quantity")
             .join(orders.select("order_id", "customer_id", "total_amount", "order_date"), "order_id"))

    def partners(df: DataFrame) -> DataFrame:
        return (df.join(customers.select("customer_id", "country_code"), "customer_id")
                .join(products.select("product_id", "category", "unit_price"), "product_id"))

    top = dated.orderBy(*newest).limit(limit)
    ensure_checkpoint_dir(stored_items.sparkSession)
    top = top.checkpoint()
    found = partners(top).checkpoint()
    if found.count() == top.count():
        return found.orderBy(*newest).select(*cols)
    return partners(dated).orderBy(*newest).limit(limit).select(*cols)


def deduct_inventory(products: DataFrame, accepted_items: DataFrame) -> DataFrame:
    """Stock after subtracting the quantities of accepted lines, once."""
    taken = accepted_items.groupBy("product_id").agg(F.sum("quantity").alias("_taken"))
    return products.join(taken, "product_id", "left").select(
        "product_id",
        (F.col("stock_quantity") - F.coalesce(F.col("_taken"), F.lit(0))).cast("int")
        .alias("stock_quantity"))


def requested_lines(requests: DataFrame) -> DataFrame:
    """The items of order requests as order lines; a null quantity is 0.

    Line ids follow the list order. They are negative, so they never meet those of exported orders.
    """
    items = requests.select("request_id", "order_id", F.posexplode("items").alias("_at", "_item"))
    return items.select((F.lit(-1_000_000) * F.col("request_id") - 1_000_000 + F.col("_at")).alias("item_id"), "order_id",
                        F.col("_item.product_id").alias("product_id"),
                        F.coalesce(F.col("_item.quantity"), F.lit(0)).alias("quantity"))


def refusals_in_turn(orders: DataFrame, lines: DataFrame, products: DataFrame, accepted: DataFrame) -> DataFrame:
    """order_id and reason of the refused orders, each judged against the stock it met.

    ``accepted`` holds the ids of the accepted orders, whose lines took stock in
    (order_date, order_id) order.
    """
    timed = (lines.join(orders.select("order_id", F.unix_micros("order_date").alias("_us")), "order_id")
             .join(accepted.select("order_id", F.lit(True).alias("_sold")), "order_id", "left")
             .join(products.select("product_id", F.col("stock_quantity").alias("_start")), "product_id", "left")
             .withColumn("_day", F.floor(F.col("_us") / 86_400_000_000))
             .withColumn("_taken", F.when(F.col("_sold"), F.col("quantity")).otherwise(0)))
    known = running_sums(timed.where("_start is not null"), "product_id", "_day",
                         [F.col("_us"), F.col("order_id"), F.col("item_id")], ["_taken"])
    met = known.withColumn("_stock", F.col("_start") - F.col("_taken_through") + F.col("_taken")).drop("_taken_through")
    unknown = timed.where("_start is null").withColumn("_stock", F.lit(None).cast("bigint"))
    refused = orders.join(accepted, "order_id", "left_anti")
    return judge_lines(refused, met.unionByName(unknown)).select("order_id", "reason")


def order_created_events(accepted_orders: DataFrame, created_at: dt.datetime | str | Column) -> DataFrame:
    """One unprocessed ``order_created`` change event per accepted order.

    The payload is JSON with order_id, customer_id (text), total_amount (number with
    two decimals), order_date (UTC text with microseconds, or null) and status.
    ``event_id`` is derived from the order id, so writing the same orders again
    yields the same events.
    """
    payload = F.to_json(
        F.struct("order_id", "customer_id", "total_amount", "order_date", "status"),
        {"ignoreNullFields": "false", "timestampFormat": PAYLOAD_TIME_FORMAT, "timeZone": "UTC"})
    return accepted_orders.select(
        F.sha2(F.concat(F.lit("order_created:"), F.col("order_id")), 256).alias("event_id"),
        F.col("order_id").alias("aggregate_id"),
        F.lit("order_created").alias("event_type"),
        payload.alias("payload"),
        (created_at if isinstance(created_at, Column) else utc(created_at)).alias("created_at"),
        F.lit(False).alias("processed"),
    )


def _applicable_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per update id, for orders that exist."""
    return updates.distinct().join(orders.select("order_id"), "order_id",
                                                      "left_semi")


def apply_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into orders: per field, the latest non-null value wins.

    "Latest" is the (updated_at, update_id) order. A per-order aggregation of
    ``max(struct(updated_at, update_id, value))`` over non-null values, so a much
    updated order is combined map-side. Replaying the same updates changes nothing.
    """
    upd = _applicable_updates(orders, updates)
    stamp = [F.col("updated_at").alias("t"), F.col("update_id").alias("u")]
    latest = upd.groupBy("order_id").agg(
        F.max(F.when(F.col("status").isNotNull(), F.struct(*stamp, F.col("status").alias("v"))))
        .alias("_status"),
        F.max(F.when(F.col("total_usd").isNotNull(),
                     F.struct(*stamp, money(F.col("total_usd")).alias("v")))).alias("_total"),
        F.max("updated_at").alias("last_updated_at"))
    return orders.join(latest, "order_id", "left").select(
        "order_id", "customer_id", "order_date",
        F.coalesce(F.col("_total.v"), F.col("total_amount")).alias("total_amount"),
        F.coalesce(F.col("_status.v"), F.col("status")).alias("status"),
        "last_updated_at")


def audit_order_changes(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Audit rows for applied updates: status changes, and amounts changed with them.

    Each update is compared with the order as it stood just before it: the latest
    earlier non-null value per field, else the order's own value. "Latest earlier"
    is a running maximum of (updated_at, update_id, value) over (order, day), so a
    heavily updated order is spread over its days rather than one task.
    """
    upd = _applicable_updates(orders, updates).join(
        orders.select("order_id", F.col("status").alias("_status0"),
                      F.col("total_amount").alias("_total0")), "order_id")
    stamp = [F.col("updated_at").alias("t"), F.col("update_id").alias("u")]
    amount = money(F.col("total_usd"))
    steps = (upd.withColumn("_amount", amount)
             .withColumn("_day", F.floor(F.unix_micros("updated_at") / 86_400_000_000).cast("bigint"))
             .withColumn("_st", F.when(F.col("status").isNotNull(),
                                       F.struct(*stamp, F.col("status").alias("v"))))
             .withColumn("_am", F.when(F.col("_amount").isNotNull(),
                                       F.struct(*stamp, F.col("_amount").alias("v")))))
    steps = running_sums(steps, "order_id", "_day", [F.col("updated_at"), F.col("update_id")],
                         ["_st", "_am"], suffix="_before", how="max", inclusive=False)
    steps = (steps.withColumn("_old_status", F.coalesce(F.col("_st_before.v"), F.col("_status0")))
             .withColumn("_old_total", F.coalesce(F.col("_am_before.v"), F.col("_total0")))
             .withColumn("_new_status", F.coalesce(F.col("status"), F.col("_old_status")))
             .withColumn("_new_total", F.coalesce(F.col("_amount"), F.col("_old_total"))))
    status_changed = ~F.col("_old_status").eqNullSafe(F.col("_new_status"))
    total_changed = ~F.col("_old_total").eqNullSafe(F.col("_new_total"))
    logged = steps.where(status_changed).select(
        "update_id", "order_id", "updated_at",
        F.filter(F.array(
            F.struct(F.lit("status").alias("field_name"),
                     F.col("_old_status").alias("old_value"),
                     F.col("_new_status").alias("new_value")),
            F.when(total_changed, F.struct(
                F.lit("total_amount").alias("field_name"),
                money_text(F.col("_old_total")).alias("old_value"),
                money_text(F.col("_new_total")).alias("new_value")))),
            lambda x: x.isNotNull()).alias("_fields"))
    return logged.select("update_id", "order_id", F.inline("_fields"), "updated_at") \
        .select("update_id", "order_id", "field_name", "old_value", "new_value",
                F.lit("system").alias("changed_by"), F.col("updated_at").alias("changed_at"))


def audit_trail(audit_log: DataFrame, order_id: str) -> DataFrame:
    """One order's audit rows, oldest first, status before amount."""
    return (audit_log.where(F.col("order_id") == order_id)
            .orderBy("changed_at", "update_id", "field_name")
            .select("update_id", "field_name", "old_value", "new_value", "changed_at"))


def cascade_delete(customers: DataFrame, orders: DataFrame, order_items: DataFrame,
                   customer_ids: list[str]) -> dict[str, DataFrame]:
    """Erase customers with their orders and those orders' lines (audit rows stay).

    Rows without a customer id, such as new accounts, belong to nobody else and stay.
    """
    erased = F.coalesce(F.col("customer_id").isin(list(customer_ids)), F.lit(False))
    kept_customers = customers.where(~erased)
    kept_orders = orders.where(~erased)
    gone_orders = orders.where(erased).select("order_id")
    kept_items = order_items.join(gone_orders, "order_id", "left_anti")
    return {"customers": kept_customers, "orders": kept_orders, "order_items": kept_items}
