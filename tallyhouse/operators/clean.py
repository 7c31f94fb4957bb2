"""Sales that reports can rely on: valid versions with repaired categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import sale_day
from tallyhouse.functions.text import folded_key
from tallyhouse.operators.catalog import flatten_catalog
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import latest_per_key

# Which version of a sale is valid: the greatest by these columns, NULL lowest.
VALID_VERSION_ORDER = ("received_at", "price", "quantity", "sale_date", "product_category",
                       "product_name", "customer_id")
# A sale without one of these can't be reported.
NEEDED = ("sale_day", "quantity", "price", "category_key")


def valid_sales(sales: DataFrame) -> DataFrame:
    """The valid version of each sale: one row per transaction id."""
    return latest_per_key(sales, "transaction_id", VALID_VERSION_ORDER)


def product_categories(catalog: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each known product and the folded categories that it is listed or stocked under."""
    listed = flatten_catalog(catalog).select("product_category", "product_name")
    stocked = inventory.select("product_category", "product_name")
    return (listed.unionByName(stocked)
            .where("product_category is not null and product_name is not null")
            .groupBy(F.col("product_name").alias("known_product"))
            .agg(F.collect_set(folded_key("product_category")).alias("categories")))


def judged_sales(sales: DataFrame, catalog: DataFrame, inventory: DataFrame) -> DataFrame:
    """The valid sales with sale_day, category_key and missing, the names of what they lack.

    The category typed at the till counts if the product is known under it.  Otherwise the
    product's category is taken, if it has only one.
    """
    known = product_categories(catalog, inventory)
    typed, categories = folded_key("product_category"), F.col("categories")
    category = F.when(F.array_contains(categories, typed), typed).when(
        F.size(categories) == 1, F.get(categories, F.lit(0)))
    with_keys = lookup_join(valid_sales(sales), known, ["product_name"], ["known_product"],
                            "left").select(
        *sales.columns, sale_day("sale_date").alias("sale_day"), category.alias("category_key"))
    missing = [F.when(F.col(name).isNull(), F.lit(name)) for name in NEEDED]
    return with_keys.withColumn("missing", F.array_compact(F.array(*missing)))
