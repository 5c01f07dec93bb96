"""Warehouse snapshots: the six tables of one layer, and the gold model built on them."""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.functions.cleanse import OnError
from strata.operators.relational import DEFAULT_BROADCAST_MAX_ROWS
from strata.plans import gold, model as M, silver


@dataclass(frozen=True)
class Layer:
    """The six warehouse tables of one layer (bronze or silver)."""

    crm_cust_info: DataFrame
    crm_prd_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_az12: DataFrame
    erp_loc_a101: DataFrame
    erp_px_cat_g1v2: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


@dataclass(frozen=True)
class Gold:
    """The star schema: two numbered dimensions and the fact, from one silver snapshot."""

    dim_customers: gold.Dimension
    dim_products: gold.Dimension
    fact_sales: DataFrame


def read_parquet_layer(spark: SparkSession, folder: str) -> Layer:
    """Read ``{folder}/{table}.parquet`` for the six tables with their declared bronze schemas."""
    return Layer(**{
        name: spark.read.schema(M.BRONZE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
        for name in M.SOURCE_TABLES
    })


def cleanse(bronze: Layer, as_of: datetime, on_error: OnError = "raise") -> Layer:
    """The silver layer computed from the bronze one (lazy; nothing is written)."""
    return Layer(**{
        name: silver.clean_table(name, df, as_of, on_error) for name, df in bronze.items()
    })


def build_gold(silver_layer: Layer, broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS) -> Gold:
    """Number both dimensions and key the fact, all from the same silver snapshot."""
    customers = gold.dim_customers(silver_layer.crm_cust_info, silver_layer.erp_cust_az12,
                                   silver_layer.erp_loc_a101)
    products = gold.dim_products(silver_layer.crm_prd_info, silver_layer.erp_px_cat_g1v2)
    fact = gold.fact_sales(silver_layer.crm_sales_details, products, customers, broadcast_max_rows)
    return Gold(customers, products, fact)
