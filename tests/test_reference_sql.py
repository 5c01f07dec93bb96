"""Every named query against its independently written DuckDB SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from compare import as_multiset, duckdb_over, spark_rows
from strata.plans import queries

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_fact_with_shuffled_lookups_matches_reference_sql(spark, tables_root, folder):
    from strata.plans import gold
    from strata.plans.reference_sql import FACT_SALES_SQL
    from strata.plans.warehouse import cleanse, read_parquet_layer

    path = tables_root / folder
    silver = cleanse(read_parquet_layer(spark, str(path)), queries.AS_OF, "null")
    products = gold.dim_products(silver.crm_prd_info, silver.erp_px_cat_g1v2)
    customers = gold.dim_customers(silver.crm_cust_info, silver.erp_cust_az12, silver.erp_loc_a101)
    fact = gold.fact_sales(silver.crm_sales_details, products, customers, broadcast_max_rows=0)
    expected = duckdb_over(path).execute(FACT_SALES_SQL).fetchall()
    assert as_multiset(spark_rows(fact)) == as_multiset(expected)
