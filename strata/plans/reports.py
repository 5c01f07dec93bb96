"""Sales reports: customer behaviour, product performance, monthly trends, sales by country
and category, a sales forecast, customer retention, gross margin, and products bought together.

Reports that show surrogate keys read the gold star schema. The others read silver tables,
as numbering the dimensions would change nothing in them.

Every report aggregates the fact first (partial aggregation in each task, so a hot
customer or product costs no more than any other) and only then joins the
dimension attributes onto the much smaller aggregate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.cleanse import match_key
from strata.operators.numbering import number_rows
from strata.operators.relational import DEFAULT_BROADCAST_MAX_ROWS, checked_broadcast, current_versions, enrich, lookup_keys
from strata.session import checkpoint_dir

# Sketches of 2**16 registers: the relative error of a distinct count is about 0.4%, and
# small counts are kept exactly.
SKETCH_BITS = 16


def _attributes(dim: DataFrame, key: str, cols: list[str], dim_rows: int | None,
                broadcast_max_rows: int | None) -> DataFrame:
    slim = dim.select(F.col(key).alias("__dim_key"), *cols)
    return checked_broadcast(slim, broadcast_max_rows, dim_rows)


def customer_behavior(fact: DataFrame, dim_customers: DataFrame, dim_rows: int | None = None,
                      broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Per customer key in the fact (NULL one group): orders, units, sales, first and last order."""
    per_customer = fact.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("sales_amount").cast("long").alias("sales"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    attrs = _attributes(dim_customers, "customer_key", ["customer_number", "country"],
                        dim_rows, broadcast_max_rows)
    joined = per_customer.join(attrs, per_customer["customer_key"] == attrs["__dim_key"], "left")
    return joined.select(
        "customer_key", "customer_number", "country", "orders", "units", "sales",
        "first_order_date", "last_order_date",
    )


def product_performance(sales: DataFrame, uncommon: DataFrame, dim_products: DataFrame, dim_rows: int | None = None,
                        broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Per product key in the sales fact (NULL one group): orders, buyers, units and sales.

    Reads silver sales. ``uncommon`` has the customers without exactly one dimension row, and how
    many they have (see :func:`strata.plans.gold.uncommon_customers`). Orders and buyers are made
    distinct apart from each other, with no more columns than each needs.
    """
    checkpoint_dir(sales.sparkSession)
    few = checked_broadcast(uncommon.checkpoint(), broadcast_max_rows)
    lines = lookup_keys(sales, dim_products, "sls_prd_key", "product_number", "product_key", broadcast_max_rows, dim_rows).join(
        few, F.col("sls_cust_id") == F.col("cst_id"), "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    weight = F.greatest("copies", F.lit(1))  # a line without a customer stays
    per_product = lines.groupBy("product_key", "sls_ord_num").agg(
        F.sum(F.col("sls_quantity") * weight).alias("units"), F.sum(F.col("sls_sales") * weight).alias("sales")).groupBy(
        "product_key").agg(F.count("sls_ord_num").alias("orders"), F.sum("units").alias("units"), F.sum("sales").alias("sales"))
    buyers = lines.filter("sls_cust_id IS NOT NULL AND copies > 0").select(
        F.col("product_key").alias("bought"), "sls_cust_id", "copies").distinct().groupBy("bought").agg(F.sum("copies").alias("buyers"))
    attrs = _attributes(dim_products, "product_key", ["product_number", "category", "subcategory"],
                        dim_rows, broadcast_max_rows)
    joined = per_product.join(buyers, per_product["product_key"].eqNullSafe(buyers["bought"]), "left").join(
        attrs, per_product["product_key"] == attrs["__dim_key"], "left")
    return joined.select(
        "product_key", "product_number", "category", "subcategory", "orders", F.coalesce("buyers", F.lit(0)).alias("buyers"),
        "units", "sales",
    )


def _order_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("order_month", F.trunc("order_date", "month"))


def sales_trends(fact: DataFrame) -> DataFrame:
    """Per calendar month of order date (NULL one group): orders, buyers, units, sales."""
    return _order_month(fact).groupBy("order_month").agg(
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_key").alias("buyers"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("sales_amount").cast("long").alias("sales"),
    )


def sales_trends_approx(fact: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """:func:`sales_trends` with sketched distinct counts, in one pass over the fact.

    Exact distinct counts shuffle every distinct (month, order) pair; sketches are merged in
    each task first, so the shuffle carries one per month and task.
    """
    def distinct(c: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, sketch_bits)).cast("long")

    return _order_month(fact).groupBy("order_month").agg(
        distinct("order_number").alias("orders"),
        distinct("customer_key").alias("buyers"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("sales_amount").cast("long").alias("sales"),
    )


def sales_forecast(fact: DataFrame, as_of: date, months: int = 6, years: int = 3) -> DataFrame:
    """Expected sales per product category for the next ``months`` months, the one of ``as_of`` first.

    A category's forecast is its mean sales per day over the last ``years`` years (or since its
    first sale), times the days of the month and the season: how far that calendar month lay
    above the mean of the same years in all categories together. One category's months vary
    too much by chance to have a season of their own. Only orders before the month of ``as_of``
    count; a category that last sold earlier than those years gets 0.
    """
    checkpoint_dir(fact.sparkSession)
    start = as_of.replace(day=1)
    since = start.replace(year=start.year - years, day=1)
    sold = _order_month(fact.filter(F.col("order_date") < F.lit(start))).groupBy("category", "order_month").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("sales")).checkpoint()  # few rows, read twice below
    recent = F.when(F.col("order_month") >= F.lit(since), F.col("sales")).otherwise(0)
    days = F.datediff(F.lit(start), F.greatest(F.lit(since), F.min("order_month")))
    rates = sold.groupBy("category").agg((F.sum(recent) / days).alias("per_day"))

    calendar = fact.sparkSession.range(-12 * years, months).select(
        F.add_months(F.lit(start), F.col("id").cast("int")).alias("month")).withColumn("days", F.dayofmonth(F.last_day("month")))
    total = sold.groupBy("order_month").agg(F.sum("sales").alias("sales"))
    past = calendar.filter(F.col("month") < F.lit(start)).join(total, F.col("month") == F.col("order_month"), "left")
    per_day = F.coalesce(F.sum("sales"), F.lit(0)) / F.sum("days")
    seasons = past.groupBy(F.month("month").alias("nth")).agg(per_day.alias("in_month")).withColumn(
        "season", F.col("in_month") / F.nullif(F.avg("in_month").over(Window.partitionBy()), F.lit(0.0)))
    ahead = calendar.filter(F.col("month") >= F.lit(start)).join(seasons, F.month("month") == F.col("nth"))
    forecast = F.col("per_day") * F.col("days") * F.coalesce("season", F.lit(1.0))
    return rates.join(F.broadcast(ahead)).select(  # one row per month ahead
        "category", F.col("month").alias("order_month"), F.greatest(forecast, F.lit(0.0)).alias("forecast"))


def sales_by_country_category(
    fact: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    customer_rows: int | None = None,
    product_rows: int | None = None,
    broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Lines and total sales amount per (customer country, product category).

    The category is joined first, as products are few, and the fact reduced to one row per
    customer and category; the country is joined onto those rows, and they are summed again.
    A NULL key matches no dimension row, so its country or category is NULL.
    """
    categories = dim_products.select(F.col("product_key").alias("__dim_key"), "category")
    per_customer = enrich(fact.select("customer_key", "product_key", "sales_amount"), categories, "product_key", "__dim_key",
                          broadcast_max_rows=broadcast_max_rows, lookup_rows=product_rows).groupBy("customer_key", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("total_sales"),
    )
    countries = _attributes(dim_customers, "customer_key", ["country"], customer_rows, broadcast_max_rows)
    return per_customer.join(countries, per_customer["customer_key"] == countries["__dim_key"], "left").groupBy(
        "country", "category").agg(F.sum("lines").alias("lines"), F.sum("total_sales").alias("total_sales"))


def sales_by_country_category_unkeyed(sales: DataFrame, countries: DataFrame, categories: DataFrame) -> DataFrame:
    """:func:`sales_by_country_category` from silver sales, without building the star schema.

    ``countries`` and ``categories`` say how many dimension rows each customer has per
    country and each product number per category (see :mod:`strata.plans.gold`). Sales are
    first reduced to one row per customer and product, and weighted by those counts.
    """
    pairs = sales.groupBy("sls_cust_id", match_key("sls_prd_key").alias("number")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("sales"))
    c, p = countries.withColumnRenamed("copies", "c_rows"), categories.withColumnRenamed("copies", "p_rows")
    joined = pairs.join(c, pairs["sls_cust_id"] == c["cst_id"], "left").join(p, F.col("number") == p["prd_key"], "left")
    copies = F.coalesce("c_rows", F.lit(1)) * F.coalesce("p_rows", F.lit(1))
    return joined.groupBy(F.col("cntry").alias("country"), F.col("cat").alias("category")).agg(
        F.sum(F.col("lines") * copies).alias("lines"), F.sum(F.col("sales") * copies).alias("total_sales"))


def customer_retention(sales: DataFrame, customers: DataFrame,
                       broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in each later one.

    Reads silver sales lines with an order date and a known customer. ``orders`` counts
    distinct order numbers, so repeated lines change nothing.
    """
    checkpoint_dir(sales.sparkSession)
    month = F.trunc("sls_order_dt", "month")
    orders = sales.select("sls_cust_id", month.alias("month"), "sls_ord_num").filter("month is not null").distinct()
    # One row per customer, whatever they ordered; a customer with very many orders is spread when they meet.
    first = sales.groupBy(F.col("sls_cust_id").alias("buyer")).agg(F.min(month).alias("cohort_month")).join(
        customers, F.col("buyer") == customers["cst_id"], "left_semi").checkpoint()
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = enrich(orders, first, "sls_cust_id", "buyer", "inner", broadcast_max_rows).groupBy(
        "cohort_month", since.alias("months_since")).agg(
        F.count_distinct("sls_cust_id").alias("customers"), F.count_distinct("sls_ord_num").alias("orders"))
    # Everybody of a cohort orders in its first month.
    size = F.first("customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "customers", "orders",
        (F.col("customers") / F.col("cohort_size")).alias("retention"))


def gross_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost and margin per month and product line, at the cost valid on the order date.

    Silver sales are first summed per product number and day. Those days and the starts of
    the product's versions then lie in one timeline, where each day takes the last version
    started; a product's timeline has at most two rows a day, however many lines it sold.
    Lines before any version, or without a product or date, have no product line and cost.
    """
    days = sales.groupBy(match_key("sls_prd_key").alias("number"), F.col("sls_order_dt").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("sales"), F.sum("sls_quantity").alias("units"))
    versions = products.filter("prd_key is not null and prd_start_dt is not null").groupBy(
        match_key("prd_key").alias("number"), F.col("prd_start_dt").alias("day")).agg(
        F.max(F.struct("prd_id", "prd_cost", "prd_line")).alias("version"))
    timeline = Window.partitionBy("number").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.filter("number is not null").unionByName(versions, allowMissingColumns=True).withColumn(
        "version", F.last("version", ignorenulls=True).over(timeline)).filter("lines is not null")
    dated = known.unionByName(days.filter("number is null"), allowMissingColumns=True)
    return dated.groupBy(F.trunc("day", "month").alias("order_month"),
                         F.col("version.prd_line").alias("product_line")).agg(
        F.sum("lines").alias("lines"), F.sum("sales").alias("sales"),
        F.sum(F.col("units") * F.col("version.prd_cost")).alias("cost"),
    ).withColumn("margin", F.col("sales") - F.col("cost"))


def products_bought_together(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of current products that occur in the same order, and how much more often than chance.

    Reads silver tables. ``lift`` is 1 where two products meet as often as if orders were
    filled independently. Repeated lines and product versions change nothing. Products are
    numbered in the order of their text, so baskets and pairs carry numbers only.
    """
    current = current_versions(products, "prd_end_dt").select(match_key("prd_key").alias("product")).dropna().distinct()
    numbered, known = number_rows(current, ["product"], "number")
    places = numbered.select(F.col("number").cast("int").alias("place"), "product")
    baskets = sales.select(F.col("sls_ord_num").alias("order"), match_key("sls_prd_key").alias("product")).filter(
        "order is not null").join(checked_broadcast(places, known_rows=known), "product").groupBy("order").agg(
        F.array_sort(F.collect_set("place")).alias("basket"))
    pairs = baskets.select("basket", F.posexplode("basket").alias("at", "a")).select(
        "a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("orders"))
    # Place 0, which no product has, counts all orders.
    single = baskets.select(F.explode(F.concat(F.array(F.lit(0)), "basket")).alias("place")).groupBy("place").agg(
        F.count(F.lit(1)).alias("n"))
    n = single.filter("place = 0").select("n").scalar()
    named = single.join(places, "place")
    return (pairs.join(checked_broadcast(named.toDF("a", "orders_a", "product_a"), known_rows=known), "a")
            .join(checked_broadcast(named.toDF("b", "orders_b", "product_b"), known_rows=known), "b")
            .select("product_a", "product_b", "orders", "orders_a", "orders_b",
                    (F.col("orders") * n / (F.col("orders_a") * F.col("orders_b"))).alias("lift")))
