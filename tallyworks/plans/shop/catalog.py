"""Views of the product catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyworks.functions.text import contains_text
from tallyworks.operators.grouping import first_per_key


def stock_list(products: DataFrame) -> DataFrame:
    """Return each product's name, price and stock level, including out-of-stock products."""
    return products.select("product_id", "product_name", "price", "stock")


def available_products(products: DataFrame) -> DataFrame:
    """Return products with positive stock, including those with less than one unit."""
    return products.filter(col("stock") > 0).select("product_id", "product_name")


def deduplicate_products_by_name(products: DataFrame) -> DataFrame:
    """Return the lowest-id product per name (the one used for sales) and the number of products with that name."""
    return first_per_key(
        stock_list(products),
        ["product_name"],
        "product_id",
        count("*").alias("n_products"),
    )


def search_products(products: DataFrame, text: str) -> DataFrame:
    """Return products whose name contains ``text``. Matching is case-insensitive for ASCII letters only."""
    return stock_list(products).filter(contains_text(col("product_name"), text))
