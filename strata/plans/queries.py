"""Named warehouse queries over a folder of source tables.

Each function takes a Spark session and a folder holding the six source tables as
``{table}.parquet`` (read as the bronze layer), and returns a DataFrame. Silver and
gold are computed in memory with the as-of instant :data:`strata.plans.model.PINNED_AS_OF`
and ``on_error="null"``, so a rerun over the same files gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from strata.plans import gold as G
from strata.plans import model as M
from strata.plans import reports as R
from strata.plans import silver as S
from strata.plans.warehouse import Gold, Layer, build_gold, cleanse, read_parquet_layer

AS_OF = M.PINNED_AS_OF
ON_ERROR = "null"


def _bronze(spark: SparkSession, folder: str) -> Layer:
    return read_parquet_layer(spark, folder)


def _silver(spark: SparkSession, folder: str) -> Layer:
    return cleanse(_bronze(spark, folder), AS_OF, ON_ERROR)


def _layers(spark: SparkSession, folder: str) -> tuple[Layer, Layer]:
    bronze = _bronze(spark, folder)
    return bronze, cleanse(bronze, AS_OF, ON_ERROR)


def _gold(spark: SparkSession, folder: str) -> Gold:
    return build_gold(_silver(spark, folder))


# ---- silver tables ------------------------------------------------------------------

def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    return S.clean_customers(_bronze(spark, folder).crm_cust_info, AS_OF)


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    return S.clean_products(_bronze(spark, folder).crm_prd_info, AS_OF)


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    return S.clean_sales(_bronze(spark, folder).crm_sales_details, AS_OF, ON_ERROR)


def silver_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return S.clean_demographics(_bronze(spark, folder).erp_cust_az12, AS_OF)


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    return S.clean_locations(_bronze(spark, folder).erp_loc_a101, AS_OF)


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    return S.clean_categories(_bronze(spark, folder).erp_px_cat_g1v2, AS_OF)


# ---- gold model ---------------------------------------------------------------------

def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    silver = _silver(spark, folder)
    return G.dim_customers(silver.crm_cust_info, silver.erp_cust_az12, silver.erp_loc_a101).rows


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    silver = _silver(spark, folder)
    return G.dim_products(silver.crm_prd_info, silver.erp_px_cat_g1v2).rows


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder).fact_sales


def current_product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    silver = _silver(spark, folder)
    return G.current_catalog(silver.crm_prd_info, silver.erp_px_cat_g1v2)


# ---- reports ------------------------------------------------------------------------

def sales_by_country_category(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return R.sales_by_country_category_unkeyed(
        s.crm_sales_details,
        G.customer_countries(s.crm_cust_info, s.erp_cust_az12, s.erp_loc_a101),
        G.product_categories(s.crm_prd_info, s.erp_px_cat_g1v2),
    )


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    silver = _silver(spark, folder)
    return R.customer_retention(silver.crm_sales_details, silver.crm_cust_info)


def gross_margin(spark: SparkSession, folder: str) -> DataFrame:
    silver = _silver(spark, folder)
    return R.gross_margin(silver.crm_sales_details, silver.crm_prd_info)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    silver = _silver(spark, folder)
    return R.products_bought_together(silver.crm_sales_details, silver.crm_prd_info)


def customer_behavior(spark: SparkSession, folder: str) -> DataFrame:
    g = _gold(spark, folder)
    return R.customer_behavior(g.fact_sales, g.dim_customers.rows, g.dim_customers.count)


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    products = G.dim_products(s.crm_prd_info, s.erp_px_cat_g1v2)
    uncommon = G.uncommon_customers(s.crm_sales_details, s.crm_cust_info, s.erp_cust_az12, s.erp_loc_a101)
    return R.product_performance(s.crm_sales_details, uncommon, products.rows, products.count)


def _unkeyed_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return G.unkeyed_sales(s.crm_sales_details, s.crm_cust_info, s.erp_cust_az12, s.erp_loc_a101,
                           s.crm_prd_info, s.erp_px_cat_g1v2)


def _sales_with_product(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return G.sales_with_product(s.crm_sales_details, s.crm_cust_info, s.erp_cust_az12, s.erp_loc_a101,
                                s.crm_prd_info, s.erp_px_cat_g1v2)


def sales_trends(spark: SparkSession, folder: str) -> DataFrame:
    return R.sales_trends(_unkeyed_sales(spark, folder))


def sales_trends_approx(spark: SparkSession, folder: str) -> DataFrame:
    return R.sales_trends_approx(_unkeyed_sales(spark, folder))


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return R.sales_forecast(_sales_with_product(spark, folder), AS_OF.date())


# ---- quality checks -----------------------------------------------------------------
