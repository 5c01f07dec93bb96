"""The star schema as views over the silver tables.

The views store no rows: whoever reads them sees what the silver tables hold at that moment,
and pays for building the star schema each time. Stored tables (``jobs.publish_gold``) are the
better choice where gold is read more often than silver changes.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from strata.plans import gold as G
from strata.plans import model as M
from strata.sources.tables import Warehouse, create_layers

#: Customer ids that are numbered together, in one task.
IDS_TOGETHER = 100_000

CUSTOMERS_VIEW = """
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
       c.cst_lastname AS last_name, d.bdate AS birth_date, l.cntry AS country,
       c.cst_marital_status AS marital_status,
       coalesce(nullif(c.cst_gndr, '{unknown}'), d.gen, '{unknown}') AS gender, c.cst_create_date AS create_date
FROM {silver}.crm_cust_info c
LEFT JOIN {silver}.erp_cust_az12 d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
LEFT JOIN {silver}.erp_loc_a101 l ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))"""

PRODUCTS_VIEW = """
SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
       c.cat AS category, c.subcat AS subcategory, c.maintenance, p.prd_cost AS product_cost,
       p.prd_line AS product_line, p.prd_start_dt AS product_start_date
FROM {silver}.crm_prd_info p
LEFT JOIN {silver}.erp_px_cat_g1v2 c ON upper(rtrim(p.cat_id)) = upper(rtrim(c.id))
WHERE p.prd_end_dt IS NULL"""

SALES_VIEW = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price
FROM {silver}.crm_sales_details s
LEFT JOIN {gold}.dim_products p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
LEFT JOIN {gold}.dim_customers c ON s.sls_cust_id = c.customer_id"""


def numbered(rows: str, bucket: str, order: list[str], key: str) -> str:
    """SQL that numbers the rows of a query from 1 on, in the order of the columns ``order``.

    Rows are numbered within their ``bucket``, an expression that rises with the order, and the
    sizes of the buckets before are added, so no task sorts the whole table.
    """
    columns = ", ".join(order)
    return f"""
WITH members AS (SELECT *, {bucket} AS bucket FROM ({rows})),
sizes AS (SELECT bucket, count(*) AS n FROM members GROUP BY bucket),
starts AS (SELECT bucket AS start_bucket, sum(n) OVER (ORDER BY bucket) - n AS earlier FROM sizes)
SELECT earlier + row_number() OVER (PARTITION BY bucket ORDER BY {columns}) AS {key}, {{columns}}
FROM members JOIN starts ON bucket <=> start_bucket"""


def publish_gold_views(spark: SparkSession, wh: Warehouse) -> None:
    """Create or replace the views dim_customers, dim_products and fact_sales in the gold layer.

    Stored tables of these names leave the catalog; their files stay.
    """
    create_layers(spark, wh, ("silver", "gold"))
    names = {"silver": wh.database("silver"), "gold": wh.database("gold"), "unknown": M.UNKNOWN}
    dated = ["product_start_date", "product_number"]
    customers = numbered(CUSTOMERS_VIEW, f"floor(customer_id / {IDS_TOGETHER})", G.CUSTOMER_COLUMNS, "customer_key")
    products = numbered(PRODUCTS_VIEW, "product_start_date",
                        dated + [c for c in G.PRODUCT_COLUMNS if c not in dated], "product_key")
    for name, sql, columns in ((M.DIM_CUSTOMERS, customers, G.CUSTOMER_COLUMNS), (M.DIM_PRODUCTS, products, G.PRODUCT_COLUMNS),
                               (M.FACT_SALES, SALES_VIEW, [])):
        view = wh.table("gold", name)
        if spark.catalog.tableExists(view) and spark.catalog.getTable(view).tableType != "VIEW":
            spark.sql(f"DROP TABLE {view}")
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {sql.format(columns=', '.join(columns), **names)}")
