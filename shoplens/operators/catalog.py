"""Product catalogue: cleaning, search, lookup, paging, categories and stock bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.values import MONEY, money
from shoplens.operators.customers import first_rows

PRODUCT_COLUMNS = ["product_id", "name", "category", "unit_price", "stock_quantity"]

# A name ends in a model number when white space and digits close it.
TRAILING_NUMBER = r"\s+\d+\z"

DEFAULT_STOCK = 1000

# Stock level bands: (lowest stock for the band, band name), highest first.
STOCK_BANDS = [(100, "high"), (20, "medium")]
LOWEST_BAND = "low"


def normalize_products(product_feed: DataFrame, stock: int = DEFAULT_STOCK) -> DataFrame:
    """Clean the catalogue: first row per id, model number stripped, defaults filled."""
    first = first_rows(product_feed, "product_id")
    pid = F.col("product_id")
    raw_name = F.coalesce(F.col("name"), F.concat(F.lit("Product "), pid))
    return first.select(
        pid,
        F.regexp_replace(raw_name, TRAILING_NUMBER, "").alias("name"),
        F.coalesce(F.col("category"), F.lit("Uncategorized")).alias("category"),
        F.coalesce(money(F.col("price_usd")), F.lit(0).cast(MONEY)).alias("unit_price"),
        F.lit(stock).cast("int").alias("stock_quantity"),
    )


def _lower(text: F.Column) -> F.Column:
    """Lower case character by character, whatever stands around a character."""
    return F.lower(F.translate(text, "\u03a3\u0130", "\u03c3i"))  # capital sigma, dotted capital I


def _contains_pattern(value: str) -> F.Column:
    """LIKE pattern for "contains value, ignoring case" where % and _ stay wildcards.

    Backslash is LIKE's escape character, so a literal backslash is doubled.
    """
    escaped = value.replace("\\", "\\\\")
    return F.concat(F.lit("%"), _lower(F.lit(escaped)), F.lit("%"))


def search_products(products: DataFrame, category: str | None = None,
                    search: str | None = None) -> DataFrame:
    """Case-insensitive category filter AND match on product id or name.

    An empty or missing argument means no filter.
    """
    out = products
    if category:
        out = out.where(F.like(_lower(F.col("category")), _contains_pattern(category)))
    if search:
        pattern = _contains_pattern(search)
        out = out.where(F.like(_lower(F.col("product_id")), pattern)
                        | F.like(_lower(F.col("name")), pattern))
    return out


def lookup_products(products: DataFrame, ids: list[str]) -> DataFrame:
    """Products whose id is one of ``ids``; unknown ids give no row."""
    return products.where(F.col("product_id").isin(sorted(set(ids))))


def validate_page(page: int, limit: int, max_limit: int = 100) -> None:
    if page < 1:
        raise ValueError("page must be at least 1")
    if not 1 <= limit <= max_limit:
        raise ValueError(f"limit must be between 1 and {max_limit}")


def page_products(products: DataFrame, page: int = 1, limit: int = 20) -> DataFrame:
    """One page of products by id, with the total before paging and the page count."""
    validate_page(page, limit)
    total = products.count()
    pages = -(-total // limit)
    return (products.orderBy(F.col("product_id").asc())
            .offset((page - 1) * limit).limit(limit)
            .withColumn("total_count", F.lit(total).cast("bigint"))
            .withColumn("total_pages", F.lit(pages).cast("bigint")))


def list_categories(products: DataFrame) -> DataFrame:
    """Distinct categories, ascending; case variants are distinct values."""
    return products.select("category").distinct().orderBy("category")


def stock_band(stock) -> F.Column:
    expr = None
    for lowest, name in STOCK_BANDS:
        expr = (F.when(stock >= lowest, F.lit(name)) if expr is None
                else expr.when(stock >= lowest, F.lit(name)))
    return expr.otherwise(F.lit(LOWEST_BAND))


def stock_bands(products: DataFrame) -> DataFrame:
    """Stock band per product: high (>= 100), medium (>= 20) or low."""
    return products.select("product_id", "stock_quantity",
                           stock_band(F.col("stock_quantity")).alias("band"))
