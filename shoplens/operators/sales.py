"""Sales analytics over sold lines: product pairs, best sellers, category sales."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.ranking import global_rank
from shoplens.functions.values import MONEY
from shoplens.session import ensure_checkpoint_dir

# Recommendations: pairs and sold lines in one block, and scores that a task holds at once.
PAIRS_PER_BLOCK = 4_000_000
LINES_PER_BLOCK = 4_000_000
SCORES_AT_ONCE = 2_000_000


def pair_counts(sold: DataFrame) -> DataFrame:
    """How often every two products were sold in the same order (see ``market_basket``)."""
    per_order = (sold.where(F.col("product_id").isNotNull())
                 .groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n")))
    a = per_order.select("order_id", F.col("product_id").alias("product_a"), F.col("n").alias("na"))
    b = per_order.select("order_id", F.col("product_id").alias("product_b"), F.col("n").alias("nb"))
    return (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b")
            .agg(F.sum(F.col("na") * F.col("nb")).cast("bigint").alias("pair_count")))


def market_basket(sold: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Product pairs most often bought in the same order.

    Every two sold lines of an order whose product ids satisfy a < b (as binary
    text) count once, so a product on two lines counts twice with each partner and
    never pairs with itself. Lines are first reduced to (order, product, lines), and
    a pair contributes the product of its two line counts: the self-join then grows
    with the distinct products per order, not with repeated lines.
    """
    if not 1 <= top_n <= 50:
        raise ValueError("top_n must be between 1 and 50")
    top = pair_counts(sold).orderBy(F.col("pair_count").desc(), "product_a", "product_b").limit(top_n)
    names = products.select("product_id", "name")
    return (top.join(names.select(F.col("product_id").alias("product_a"),
                                  F.col("name").alias("name_a")), "product_a", "left")
            .join(names.select(F.col("product_id").alias("product_b"),
                               F.col("name").alias("name_b")), "product_b", "left")
            .select("product_a", "name_a", "product_b", "name_b", "pair_count"))


def top_products(sold: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """Best sellers by units, with revenue at today's catalogue price."""
    if not 1 <= limit <= 50:
        raise ValueError("limit must be between 1 and 50")
    units = sold.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("total_sold"))
    return (units.join(products.select("product_id", "name", "category", "unit_price"), "product_id")
            .withColumn("total_revenue", (F.col("unit_price") * F.col("total_sold")).cast(MONEY))
            .orderBy(F.col("total_sold").desc(), F.col("product_id").asc())
            .limit(limit)
            .select("product_id", "name", "category", "unit_price", "total_sold", "total_revenue"))


def sales_by_category(sold: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct orders, units and revenue per category (case kept)."""
    lines = sold.join(products.select("product_id", "category", "unit_price"), "product_id")
    return lines.groupBy("category").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast(MONEY).alias("total_revenue"))


def product_performance(products: DataFrame, judged_lines: DataFrame, interest: DataFrame) -> DataFrame:
    """One row per product, from interest to sale: sessions, units sold and refused, revenue, stock left.

    ``products`` have their starting stock, ``judged_lines`` come from ``allocate_lines`` and
    ``interest`` from ``product_interest``.
    """
    quantity = F.col("quantity").cast("bigint")
    lines = judged_lines.groupBy("product_id").agg(
        F.sum(F.when(F.col("accepted"), quantity)).alias("units_sold"),
        F.sum(F.when(~F.col("accepted") & (quantity >= 1), quantity)).alias("units_refused"))
    counts = ["view_sessions", "cart_sessions", "purchase_sessions", "units_sold", "units_refused"]
    joined = (products.join(interest, "product_id", "left").join(lines, "product_id", "left")
              .withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in counts}))
    return joined.select("product_id", "name", "category", *counts[:4],
                         (F.col("units_sold") * F.col("unit_price")).cast(MONEY).alias("revenue"), "units_refused",
                         (F.col("stock_quantity") - F.col("units_sold")).cast("int").alias("stock_quantity"))


def recommend_products(sold: DataFrame, orders: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """The products most often sold together with those a customer owns, best first.

    A product's score adds up its pair counts with every owned product. Products that the customer
    owns are never suggested.

    The scores are the product of two sparse matrices: customers by owned products, and products by
    partners. Both are cut into blocks, of customers and of partners, and each task multiplies two
    blocks. It gives back the best products of its customers only, so the scores themselves, many
    times the size of the input, are never shuffled.
    """
    if not 1 <= top_n <= 50:
        raise ValueError("top_n must be between 1 and 50")
    context = sold.sparkSession.sparkContext
    ensure_checkpoint_dir(sold.sparkSession)
    # Numbers in the order of the product ids take their place.
    known = sold.where(F.col("product_id").isNotNull())
    codes = global_rank(known.select("product_id").distinct(), [F.col("product_id")], "code").select(
        "product_id", F.col("code").cast("int").alias("code")).checkpoint()
    lines = known.join(codes, "product_id").select("order_id", F.col("code").alias("product_id")).checkpoint()
    pairs = pair_counts(lines).checkpoint()
    partner_blocks = -(-2 * pairs.count() // PAIRS_PER_BLOCK) or 1
    n_lines = lines.count()
    customer_blocks = max(-(-n_lines // LINES_PER_BLOCK), 1,
                          min(n_lines // 50_000, -(-3 * context.defaultParallelism // partner_blocks)))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition(customer_blocks * partner_blocks, "customers", "partners").groupBy("customers", "partners")

    owned = (lines.join(orders.select("order_id", "customer_id"), "order_id")
             .groupBy("customer_id").agg(F.collect_set("product_id").alias("owned"))
             .withColumn("customers", F.pmod(F.xxhash64("customer_id"), F.lit(customer_blocks)).cast("int"))
             .withColumn("partners", every(partner_blocks)))
    partners = (pairs.select(F.inline(F.array(
                    F.struct(F.col("product_a").alias("owned"), F.col("product_b").alias("partner"), "pair_count"),
                    F.struct(F.col("product_b").alias("owned"), F.col("product_a").alias("partner"), "pair_count"))))
                .groupBy("owned", F.pmod("partner", F.lit(partner_blocks)).alias("partners"))
                .agg(F.collect_list(F.struct("partner", "pair_count")).alias("pairs"))
                .withColumn("customers", every(customer_blocks)))
    scores = dealt(owned).cogroup(dealt(partners)).applyInArrow(
        best_partners(top_n), "customer_id string, code int, score bigint")
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "code")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_n)
            .join(codes, "code").join(products.select("product_id", "name"), "product_id", "left")
            .select("customer_id", "rank", "product_id", "name", "score"))


def best_partners(top_n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Multiply a block of customers with a block of partners; keep each customer's ``top_n`` best."""
    def multiply(customers: pa.Table, partners: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if customers.num_rows and partners.num_rows:
            lists, held = _lists(partners["pairs"]), _lists(customers["owned"])
            by_product = np.argsort(partners["owned"].to_numpy())
            products = partners["owned"].to_numpy()[by_product]
            at = np.minimum(np.searchsorted(products, held[1]), len(products) - 1)
            row = by_product[at]
            sizes = np.where(products[at] == held[1], np.diff(lists[0])[row], 0)
            partner, count = (lists[1].field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            # An owned product joins its scores with a count of 0 and is left out at the end.
            work = np.concatenate([[0], np.cumsum(sizes + 1)])[held[0]]
            first = 0
            while first < customers.num_rows:
                last = max(first + 1, int(np.searchsorted(work, work[first] + SCORES_AT_ONCE, "right")) - 1)
                part = slice(held[0][first], held[0][last])
                customer = np.repeat(np.arange(last - first), np.diff(held[0][first:last + 1]))
                took = sizes[part]
                entry = np.arange(took.sum()) + np.repeat(lists[0][row[part]] - np.cumsum(took) + took, took)
                who, what, score = _top(np.concatenate([np.repeat(customer, took), customer]),
                                        np.concatenate([partner[entry], held[1][part]]),
                                        np.concatenate([count[entry], np.zeros(len(customer), np.int64)]), top_n)
                found.append((who + first, what, score))
                first = last
        who, what, score = map(np.concatenate, zip(*found))
        return pa.table({"customer_id": customers["customer_id"].take(pa.array(who)).cast(pa.string()),
                         "code": pa.array(what, pa.int32()), "score": pa.array(score, pa.int64())})
    return multiply


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray | pa.Array]:
    """Where each list begins and ends, and the entries of all of them."""
    lists = column.combine_chunks()
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    entries = lists.flatten()
    return ends, entries if pa.types.is_struct(entries.type) else entries.to_numpy(zero_copy_only=False).astype(np.int64)


def _top(customer: np.ndarray, product: np.ndarray, count: np.ndarray, top_n: int) -> tuple[np.ndarray, ...]:
    """Add up the counts per customer and product; keep each customer's best, without those that hold a 0."""
    width = int(product.max()) + 1
    key = customer * width + product
    order = np.argsort(key)
    key, count = key[order], count[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    key, score = key[starts], np.where(np.minimum.reduceat(count, starts) > 0, np.add.reduceat(count, starts), 0)
    key, score = key[score > 0], score[score > 0]
    # Products are in order already, and a stable sort leaves them so.
    customer, best = key // width, score.max(initial=0)
    order = np.argsort(customer * (best + 1) + best - score, kind="stable")
    begins = np.searchsorted(customer, customer)
    kept = order[np.arange(len(order)) - begins < top_n]
    return customer[kept], key[kept] % width, score[kept]
