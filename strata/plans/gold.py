"""Silver to gold: the star schema of customers, products and sales.

Dimensions carry dense surrogate keys (see :mod:`strata.operators.numbering`); the
fact replaces natural keys with them. All three must come from one silver snapshot,
because keys are renumbered whenever the data change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import match_key, prefer_source
from strata.operators.numbering import number_rows
from strata.operators.relational import (
    DEFAULT_BROADCAST_MAX_ROWS,
    checked_broadcast,
    current_versions,
    enrich,
    fits_broadcast,
    hot_keys,
    lookup_keys,
)
from strata.plans import model as M
from strata.session import checkpoint_dir

CUSTOMER_COLUMNS = [
    "customer_id", "customer_number", "first_name", "last_name", "birth_date",
    "country", "marital_status", "gender", "create_date",
]
PRODUCT_COLUMNS = [
    "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance", "product_cost", "product_line", "product_start_date",
]
FACT_COLUMNS = [
    "order_number", "product_key", "customer_key", "order_date", "shipping_date",
    "due_date", "sales_amount", "quantity", "price",
]


@dataclass(frozen=True)
class Dimension:
    """A numbered dimension and its exact row count (the largest surrogate key)."""

    rows: DataFrame
    count: int


def customers_with_erp(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers left-joined to ERP demographics and locations on the customer number.

    A customer without ERP rows keeps NULL birth date and country; an ERP id that
    repeats gives one row per combination.
    """
    number = "__customer_number"  # one column for both joins, so that customers are shuffled once
    demo = demographics.select(match_key("cid").alias(number), F.col("cid").alias("demo_cid"), "bdate", "gen")
    loc = locations.select(match_key("cid").alias(number), F.col("cid").alias("loc_cid"), "cntry")
    keyed = customers.drop("dwh_create_date").withColumn(number, match_key("cst_key"))
    return keyed.join(demo, number, "left").join(loc, number, "left").drop(number)


def _repeats(df: DataFrame, key: str, *attributes: str) -> DataFrame:
    """How often each key, in match form, occurs with each combination of attributes."""
    return df.groupBy(match_key(key).alias(f"{key}_match"), *attributes).agg(F.count(F.lit(1)).alias(f"{key}_rows"))


def customer_countries(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """cst_id, cntry and copies: how many customer dimension rows have both.

    Repeated ERP ids are counted per table and the counts multiplied, so their
    combinations are never built.
    """
    demo = _repeats(demographics.withColumnRenamed("cid", "demo"), "demo")
    loc = _repeats(locations.withColumnRenamed("cid", "loc"), "loc", "cntry")
    key = match_key("cst_key")
    joined = customers.join(demo, key == demo["demo_match"], "left").join(loc, key == loc["loc_match"], "left")
    copies = F.coalesce("demo_rows", F.lit(1)) * F.coalesce("loc_rows", F.lit(1))
    return joined.groupBy("cst_id", "cntry").agg(F.sum(copies).alias("copies"))


def customer_copies(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """cst_id and copies: how many customer dimension rows it has."""
    return customer_countries(customers, demographics, locations).groupBy("cst_id").agg(F.sum("copies").alias("copies"))


def unknown_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer ids in sales that no customer has (cst_id). Each id is compared once, however often it bought."""
    return sales.select(F.col("sls_cust_id").alias("cst_id")).dropna().distinct().join(
        customers.select("cst_id"), "cst_id", "left_anti")


def uncommon_customers(sales: DataFrame, customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """cst_id and copies of the customers with several dimension rows and, with 0 copies, of the unknown ones in sales.

    All other customers have one row, so reports that show none needn't join them.
    """
    return customer_copies(customers, demographics, locations).filter("copies > 1").unionByName(
        unknown_customers(sales, customers).withColumn("copies", F.lit(0).cast("long")))


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """prd_key in match form, cat and copies: how many product dimension rows have both."""
    cats = _repeats(categories, "id", "cat")
    joined = current_versions(products, "prd_end_dt").join(cats, match_key("cat_id") == cats["id_match"], "left")
    return joined.groupBy(match_key("prd_key").alias("prd_key"), "cat").agg(
        F.sum(F.coalesce("id_rows", F.lit(1))).alias("copies"))


def unkeyed_sales(sales: DataFrame, customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  products: DataFrame, categories: DataFrame) -> DataFrame:
    """The rows of the sales fact for reports that show no keys, without numbering the dimensions.

    ``customer_key`` is a text that tells the customer dimension's rows apart, and ``category`` is
    that of the line's product.
    """
    def each(rows: DataFrame) -> DataFrame:
        return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))

    buyers = each(customer_copies(customers, demographics, locations)).select(
        "cst_id", F.concat_ws(":", "cst_id", "copy").alias("customer_key"))
    items = each(product_categories(products, categories)).select("prd_key", F.col("cat").alias("category"))
    return (sales.join(items, match_key("sls_prd_key") == items["prd_key"], "left")
            .join(buyers, sales["sls_cust_id"] == buyers["cst_id"], "left")
            .select(F.col("sls_ord_num").alias("order_number"), "customer_key", "category",
                    F.col("sls_order_dt").alias("order_date"), F.col("sls_quantity").alias("quantity"),
                    F.col("sls_sales").alias("sales_amount")))


def sales_with_product(sales: DataFrame, customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                       products: DataFrame, categories: DataFrame) -> DataFrame:
    """The rows of the sales fact with their product's line and category, for reports that show no customers.

    Customers matter here only if they have several dimension rows, which repeat their sales. Those are
    few, so the sales lines stay where they are and needn't meet every customer.
    """
    checkpoint_dir(sales.sparkSession)
    repeated = customer_copies(customers, demographics, locations).filter("copies > 1").checkpoint()
    cats = _repeats(categories, "id", "cat")
    items = current_versions(products, "prd_end_dt").join(cats, match_key("cat_id") == cats["id_match"], "left").select(
        match_key("prd_key").alias("number"), F.col("cat").alias("category"), F.col("prd_line").alias("product_line"),
        F.explode(F.sequence(F.lit(1), F.coalesce("id_rows", F.lit(1)))).alias("nth")).checkpoint()
    lines = sales.join(checked_broadcast(items), match_key("sls_prd_key") == items["number"], "left").join(
        checked_broadcast(repeated), sales["sls_cust_id"] == repeated["cst_id"], "left")
    return lines.select(
        F.col("sls_ord_num").alias("order_number"), "category", "product_line", F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"), F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1)))).alias("copy")).drop("copy")


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension's business columns, before numbering."""
    joined = customers_with_erp(customers, demographics, locations)
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("bdate").alias("birth_date"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "gen", M.UNKNOWN).alias("gender"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> Dimension:
    """Customer dimension, keyed 1..N by customer id, then the other columns (NULLs first)."""
    rows, n = number_rows(customer_rows(customers, demographics, locations),
                          CUSTOMER_COLUMNS, "customer_key")
    return Dimension(rows, n)


def current_catalog(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Open product versions left-joined to their category row (silver columns)."""
    cats = categories.select(F.col("id").alias("cat_key"), "cat", "subcat", "maintenance")
    current = current_versions(products, "prd_end_dt").drop("prd_end_dt", "dwh_create_date")
    return enrich(current, cats, "cat_id", "cat_key").drop("cat_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension's business columns, before numbering."""
    return current_catalog(products, categories).select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("product_start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> Dimension:
    """Product dimension, keyed 1..N by start date, then product number, then the rest."""
    order = ["product_start_date", "product_number"] + [
        c for c in PRODUCT_COLUMNS if c not in ("product_start_date", "product_number")
    ]
    rows, n = number_rows(product_rows(products, categories), order, "product_key")
    return Dimension(rows.select("product_key", *PRODUCT_COLUMNS), n)


def fact_sales(
    sales: DataFrame,
    products: Dimension,
    customers: Dimension,
    broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Sales lines with the surrogate keys of their current product and their customer.

    The order date plays no part in choosing the product version. Orphans keep a NULL
    key; a natural key repeated in a dimension multiplies the line. If a dimension is too
    large to broadcast, the hot products and customers are found in one pass before both joins.
    """
    sizes = (products.count, customers.count)
    shuffled = any(fits_broadcast(sales, broadcast_max_rows, n) is False for n in sizes)
    hot = hot_keys(sales, ["sls_prd_key", "sls_cust_id"]) if shuffled else {}
    with_product = lookup_keys(sales, products.rows, "sls_prd_key", "product_number",
                               "product_key", broadcast_max_rows, products.count, hot.get("sls_prd_key"))
    with_customer = lookup_keys(with_product, customers.rows, "sls_cust_id", "customer_id",
                                "customer_key", broadcast_max_rows, customers.count, hot.get("sls_cust_id"))
    return _fact_columns(with_customer)


def fact_without_customer(sales: DataFrame, products: Dimension, customers: DataFrame) -> DataFrame:
    """The sales fact's lines whose customer is missing or unknown. The other lines needn't meet their customer."""
    checkpoint_dir(sales.sparkSession)
    unknown = unknown_customers(sales, customers).checkpoint()
    lines = sales.join(checked_broadcast(unknown), sales["sls_cust_id"] == unknown["cst_id"], "left").filter(
        "sls_cust_id IS NULL OR cst_id IS NOT NULL")
    with_product = lookup_keys(lines, products.rows, "sls_prd_key", "product_number", "product_key", dim_rows=products.count)
    return _fact_columns(with_product.withColumn("customer_key", F.lit(None).cast("long")))


def _fact_columns(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
