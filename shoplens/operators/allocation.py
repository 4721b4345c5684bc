"""Load-time stock allocation: lines take stock one by one in order sequence.

A line is accepted when its product is known, its quantity is at least 1 and the
product's remaining stock covers it; a line that does not fit takes nothing and a
later, smaller line may still fit. This is a sequential fold per product, not a
running sum, so it is computed in three distributed steps:

1. Candidates. Remaining stock never rises, so once a line of quantity ``q`` is
   skipped every later line of quantity ``q`` for that product is skipped too, and
   at most ``stock // q`` lines of quantity ``q`` can ever be accepted. The first
   ``stock // q`` lines per (product, quantity) therefore hold every accepted line:
   at most ``stock * H(stock)`` rows per product (about 7,500 for a stock of
   1,000), whatever the product's popularity. The ``row_number() <= K`` filter is
   applied per map task before the shuffle (window group limit), so a hot product
   ships no more than K rows per task.
2. Fold. The bounded candidates of each product are replayed in order in one
   pandas task per product (``applyInPandas``).
3. Remaining stock after every line. A two-level prefix sum: accepted quantities
   are summed per (product, day), carried across days per product (at most one row
   per product and day), and summed within each (product, day) in line order. A hot
   product is spread over its days instead of landing in one task.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.ranking import running_sums
from shoplens.session import saved

# Line order: order_date ascending with null dates last, order_id, item_id.
_NO_DATE_DAY = 2**62

_FOLD_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("_accepted", T.BooleanType()),
])


def _fold_product(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one product's candidate lines in order and accept those that fit."""
    pdf = pdf.sort_values(["_day", "_date_us", "order_id", "item_id"], kind="mergesort")
    remaining = int(pdf["_stock"].iloc[0])
    accepted = []
    for qty in pdf["quantity"].to_numpy():
        qty = int(qty)
        if qty <= remaining:
            remaining -= qty
            accepted.append(True)
        else:
            accepted.append(False)
    return pd.DataFrame({"item_id": pdf["item_id"].to_numpy(), "_accepted": accepted})


def _line_order() -> list:
    return [F.col("_date_us").asc_nulls_last(), F.col("order_id").asc(), F.col("item_id").asc()]


def _decide_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All lines with their product's stock and order time, and the ids of the accepted ones."""
    # The joined lines feed both the fold and the running sums: write them once.
    lines = saved(items.select("item_id", "order_id", "product_id", "quantity")
                  .join(orders.select("order_id", "order_date"), "order_id", "left")
                  .join(products.select("product_id", F.col("stock_quantity").alias("_stock")),
                        "product_id", "left")
                  .withColumn("_date_us", F.unix_micros("order_date"))
                  .withColumn("_day", F.coalesce(F.floor(F.col("_date_us") / 86_400_000_000),
                                                 F.lit(_NO_DATE_DAY)).cast("bigint"))
                  .drop("order_date"))
    valid_lines = lines.where(F.col("_stock").isNotNull() & (F.col("quantity") >= 1)
                              & (F.col("quantity") <= F.col("_stock")))

    # Products whose valid demand fits their stock accept every valid line; only
    # the oversold ones need the ordered replay.
    demand = valid_lines.groupBy("product_id").agg(F.sum("quantity").alias("_demand"),
                                                   F.max("_stock").alias("_s"))
    oversold = demand.where(F.col("_demand") > F.col("_s")).select("product_id")
    max_stock = products.agg(F.max("stock_quantity")).first()[0] or 0
    per_qty = Window.partitionBy("product_id", "quantity").orderBy(*_line_order())
    candidates = (valid_lines.join(oversold, "product_id", "left_semi")
                  .withColumn("_rn", F.row_number().over(per_qty))
                  .where(F.col("_rn") <= F.lit(int(max_stock)))
                  .where(F.col("_rn") * F.col("quantity") <= F.col("_stock"))
                  .select("product_id", "item_id", "order_id", "quantity", "_stock",
                          "_day", "_date_us"))
    folded = candidates.groupBy("product_id").applyInPandas(_fold_product, _FOLD_SCHEMA)
    fits = valid_lines.join(oversold, "product_id", "left_anti").select("item_id")
    # At most ``stock`` accepted lines per product: a small table, written once.
    accepted_ids = saved(folded.where("_accepted").select("item_id").unionByName(fits)
                         .withColumn("accepted", F.lit(True)))
    return lines, accepted_ids


def sold_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The lines that ``allocate_lines`` accepts: the stored order items.

    Remaining stock after each line isn't needed here, so no running sums are computed.
    """
    lines, accepted_ids = _decide_lines(items, orders, products)
    return (lines.join(accepted_ids, "item_id", "left_semi")
            .select("item_id", "order_id", "product_id", "quantity"))


def allocate_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Accept or skip every order line against the products' stock, in order sequence.

    ``items``: item_id, order_id, product_id, quantity. ``orders``: order_id,
    order_date. ``products``: product_id, stock_quantity (the starting stock).
    Returns item_id, order_id, product_id, quantity, accepted and stock_after (the
    product's remaining stock once the line is visited; null for unknown products).
    """
    lines, accepted_ids = _decide_lines(items, orders, products)
    marked = (lines.join(accepted_ids, "item_id", "left")
              .withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(False)))
              .withColumn("_taken", F.when(F.col("accepted"), F.col("quantity")).otherwise(0)))
    known = running_sums(marked.where(F.col("_stock").isNotNull()), "product_id", "_day",
                         _line_order(), ["_taken"])
    with_stock = known.withColumn("stock_after",
                                  (F.col("_stock") - F.col("_taken_through")).cast("int"))
    unknown = marked.where(F.col("_stock").isNull()).withColumn("stock_after", F.lit(None).cast("int"))
    cols = ["item_id", "order_id", "product_id", "quantity", "accepted", "stock_after"]
    return with_stock.select(*cols).unionByName(unknown.select(*cols))


def stock_after_allocation(products: DataFrame, sold: DataFrame) -> DataFrame:
    """Products with their starting stock minus the accepted quantities."""
    taken = sold.groupBy("product_id").agg(F.sum("quantity").alias("_taken"))
    return (products.join(taken, "product_id", "left")
            .withColumn("stock_quantity",
                        (F.col("stock_quantity") - F.coalesce(F.col("_taken"), F.lit(0))).cast("int"))
            .drop("_taken"))


def _slice_ends(lines: DataFrame, least_lines: int) -> list[int]:
    """Times that cut the contested lines into slices to admit one after the other.

    While the stock lasts, a slice asks for about an eighth of it. Later ones grow by a quarter of
    what came before, since few of their orders still find stock.
    """
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.sum("_q").alias("q"), F.max("_stock").alias("s"))
    count, asked, stock = per_product.agg(F.sum("n"), F.sum("q"), F.sum("s")).first()
    if not count or count <= least_lines:
        return []
    step = max(stock / asked / 8, least_lines / count)
    shares, share = [], step
    while share < 1:
        shares.append(share)
        share += max(step, share / 4)
    return sorted(set(map(int, lines.approxQuantile("_time", shares, 0.001))))


def place_orders(orders: DataFrame, items: DataFrame, products: DataFrame, slice_lines: int = 50_000) -> DataFrame:
    """Batch order admission: orders compete for stock in sequence, all or nothing.

    Orders are visited by order_date (null last), then order_id. An order that fails
    ``validate_orders`` is rejected with that reason. A valid order is accepted when
    each of its products' total quantity fits the stock left by the earlier accepted
    orders; otherwise it is rejected for ``insufficient_stock`` and takes nothing.

    Only products whose valid demand exceeds their stock can refuse an order, so
    orders without such a product are accepted at once. The rest are settled in
    rounds over the oversold products' lines: a pending order is rejected when a line
    exceeds the stock that accepted orders left, and accepted when every line fits even
    if all earlier pending orders were accepted. An accepted order left room for every earlier
    pending one, so it can't turn one of them away. The earliest pending order always
    settles, so the rounds end with the sequential answer.

    Orders join the rounds slice by slice in their sequence (of ``slice_lines`` lines or more), when
    most earlier ones are settled. By then much of the stock is gone: lines that exceed it are
    dropped where they are read, and no round moves the orders that are yet to come. Running totals
    per product use the two-level (product, day) prefix sum, over the days that the stock left can
    reach only. Tables with a row per oversold product are broadcast.
    """
    from shoplens.operators.orders import price_orders, validate_orders

    verdict = saved(validate_orders(orders, items, products))
    valid_ids = verdict.where("valid").select("order_id")
    stock = products.select("product_id", F.col("stock_quantity").alias("_stock"))
    demand = saved(items.join(valid_ids, "order_id", "left_semi")
                   .groupBy("order_id", "product_id").agg(F.sum("quantity").alias("_q"))
                   .join(stock, "product_id"))
    oversold = saved(demand.groupBy("product_id").agg(F.sum("_q").alias("_demand"), F.max("_stock").alias("_stock"))
                     .where(F.col("_demand") > F.col("_stock")).select("product_id", "_stock"))
    contested = saved(demand.join(F.broadcast(oversold.select("product_id")), "product_id", "left_semi")
                      .join(orders.select("order_id", F.unix_micros("order_date").alias("_date_us")), "order_id")
                      .withColumn("_time", F.coalesce("_date_us", F.lit(_NO_DATE_DAY)))
                      .withColumn("_day", F.coalesce(F.floor(F.col("_date_us") / 86_400_000_000),
                                                     F.lit(_NO_DATE_DAY)).cast("bigint"))
                      .withColumn("_lines", F.count(F.lit(1)).over(Window.partitionBy("order_id"))))
    ends = [*_slice_ends(contested, slice_lines), None]
    order_key = [F.col("_time").asc(), F.col("order_id").asc()]
    whole = Window.partitionBy("order_id")

    def complete(lines: DataFrame) -> DataFrame:
        """The lines of orders that have all their lines here."""
        return lines.withColumn("_here", F.count(F.lit(1)).over(whole)).where(F.col("_here") == F.col("_lines")).drop("_here")

    contested, left = contested.drop("_stock", "_date_us"), oversold
    pending, accepted_ids, start, waiting = contested.limit(0), [contested.select("order_id").limit(0)], None, 0
    earlier_days = Window.partitionBy("product_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    while ends or waiting:
        if ends and waiting <= slice_lines:
            end = ends.pop(0)
            arriving = contested if start is None else contested.where(F.col("_time") > start)
            pending, start = pending.union(arriving if end is None else arriving.where(F.col("_time") <= end)), end
        pending = saved(complete(pending.join(F.broadcast(left), "product_id").where(F.col("_q") <= F.col("_stock"))))
        waiting = pending.count()
        if not waiting:
            pending = contested.limit(0)
            continue
        # Lines of later days than these come after more units than there are.
        reach = (pending.groupBy("product_id", "_day").agg(F.sum("_q").alias("_day_q"), F.max("_stock").alias("_s"))
                 .withColumn("_before", F.coalesce(F.sum("_day_q").over(earlier_days), F.lit(0)))
                 .where(F.col("_before") < F.col("_s"))
                 .groupBy("product_id").agg(F.max("_day").alias("_last_day")))
        near = pending.join(F.broadcast(reach), "product_id").where(F.col("_day") <= F.col("_last_day")).drop("_last_day")
        accepted = saved(complete(running_sums(near, "product_id", "_day", order_key, ["_q"])
                                  .where(F.col("_q_through") <= F.col("_stock"))).select("order_id", "product_id", "_q"))
        accepted_ids.append(accepted.select("order_id"))
        taken = accepted.groupBy("product_id").agg(F.sum("_q").alias("_taken"))
        left = saved(left.join(F.broadcast(taken), "product_id", "left")
                     .select("product_id", (F.col("_stock") - F.coalesce("_taken", F.lit(0))).alias("_stock")))
        waiting -= accepted.count()
        pending = pending.join(accepted.select("order_id"), "order_id", "left_anti").select(*contested.columns)

    refused = (contested.select("order_id").distinct().join(reduce(DataFrame.union, accepted_ids), "order_id", "left_anti")
               .withColumn("_refused", F.lit(True)))
    judged = (orders.select("order_id", "customer_id").join(verdict, "order_id")
              .join(refused, "order_id", "left"))
    reason = (F.when(~F.col("valid"), F.col("reason"))
              .when(F.col("_refused").isNotNull(), F.lit("insufficient_stock")))
    judged = judged.withColumn("reject_reason", reason)
    accepted_lines = items.join(judged.where(F.col("reject_reason").isNull()).select("order_id"),
                                "order_id", "left_semi")
    priced = price_orders(accepted_lines, products).select("order_id", "total_amount")
    return (judged.join(priced, "order_id", "left")
            .select("order_id", "customer_id",
                    F.col("reject_reason").isNull().alias("accepted"),
                    F.when(F.col("reject_reason").isNull(), F.lit("confirmed"))
                     .otherwise(F.lit("rejected")).alias("status"),
                    "reject_reason",
                    F.when(F.col("reject_reason").isNull(), F.col("total_amount")).alias("total_amount")))
