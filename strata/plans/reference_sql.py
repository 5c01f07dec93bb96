"""Reference SQL for the named queries, written independently of the DataFrame code.

Each constant is a complete DuckDB query over the six source tables registered as
views under their own names (``crm_cust_info`` and so on). The test suite runs both
engines on the same files and compares the rows. Queries whose result is an estimate
or a side effect (approximate trends, load jobs) have no entry here.

Conventions that differ from Spark: text is trimmed with ``trim(x, ' ')`` so only
spaces go, NULL ordering is spelled out, and integer division is ``//`` behind an
explicit zero test.
"""

from __future__ import annotations

AS_OF_DATE = "DATE '2026-01-01'"
AS_OF_TS = "TIMESTAMP '2026-01-01 00:00:00'"


def _yyyymmdd(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR {c} = 0 OR length(CAST({c} AS VARCHAR)) <> 8 THEN NULL "
        f"ELSE CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


SILVER_CUSTOMERS_SQL = f"""
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
            ELSE 'Unknown' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
            ELSE 'Unknown' END AS cst_gndr,
       cst_create_date,
       {AS_OF_TS} AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
                    cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                    cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS pick
  FROM crm_cust_info WHERE cst_id IS NOT NULL
) WHERE pick = 1
"""

SILVER_PRODUCTS_SQL = f"""
SELECT prd_id,
       replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       substr(prd_key, 7) AS prd_key,
       trim(prd_nm, ' ') AS prd_nm,
       CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Sales' WHEN 'T' THEN 'Touring' ELSE 'Unknown' END AS prd_line,
       prd_start_dt,
       CAST(lead(prd_start_dt) OVER (
              PARTITION BY upper(rtrim(prd_key, ' '))
              ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST,
                       prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST,
                       prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST) - 1 AS DATE) AS prd_end_dt,
       {AS_OF_TS} AS dwh_create_date
FROM crm_prd_info
"""

SILVER_SALES_SQL = f"""
SELECT upper(trim(sls_ord_num, ' ')) AS sls_ord_num,
       upper(trim(sls_prd_key, ' ')) AS sls_prd_key,
       sls_cust_id,
       {_yyyymmdd('sls_order_dt')} AS sls_order_dt,
       {_yyyymmdd('sls_ship_dt')} AS sls_ship_dt,
       {_yyyymmdd('sls_due_dt')} AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                      OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price
                 THEN abs(CAST(sls_quantity AS BIGINT)) * abs(CAST(sls_price AS BIGINT))
                 ELSE sls_sales END AS INTEGER) AS sls_sales,
       CAST(CASE WHEN sls_quantity IS NULL OR sls_quantity <= 0
                 THEN CASE WHEN sls_price = 0 THEN NULL
                           ELSE abs(CAST(sls_sales AS BIGINT)) // abs(CAST(sls_price AS BIGINT)) END
                 ELSE sls_quantity END AS INTEGER) AS sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN CASE WHEN sls_quantity = 0 THEN NULL
                           ELSE abs(CAST(sls_sales AS BIGINT)) // abs(CAST(sls_quantity AS BIGINT)) END
                 ELSE sls_price END AS INTEGER) AS sls_price,
       {AS_OF_TS} AS dwh_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate < DATE '1900-01-01' OR bdate > {AS_OF_DATE} THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
            ELSE 'Unknown' END AS gen,
       {AS_OF_TS} AS dwh_create_date
FROM erp_cust_az12
"""

def _country(c: str) -> str:
    n = f"upper(trim({c}, ' '))"
    return (
        f"CASE WHEN {c} IS NULL OR trim({c}, ' ') = '' THEN 'Unknown' "
        f"WHEN {n} IN ('DE', 'GERMANY') THEN 'Germany' "
        f"WHEN {n} IN ('USA', 'UNITED STATES', 'US') THEN 'United States' "
        f"WHEN {n} = 'AUSTRALIA' THEN 'Australia' "
        f"WHEN {n} IN ('UNITED KINGDOM', 'UK') THEN 'United Kingdom' "
        f"WHEN {n} = 'CANADA' THEN 'Canada' "
        f"WHEN {n} = 'FRANCE' THEN 'France' "
        f"ELSE trim({c}, ' ') END"
    )


SILVER_LOCATIONS_SQL = f"""
SELECT replace(cid, '-', '') AS cid,
       {_country('cntry')} AS cntry,
       {AS_OF_TS} AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = f"""
SELECT CASE WHEN upper(trim(id, ' ')) = 'CO_PD' THEN 'CO_PE' ELSE upper(trim(id, ' ')) END AS id,
       trim(cat, ' ') AS cat,
       trim(subcat, ' ') AS subcat,
       CASE WHEN upper(trim(maintenance, ' ')) IN ('Y', 'YES') THEN 'Yes'
            WHEN upper(trim(maintenance, ' ')) IN ('N', 'NO') THEN 'No'
            ELSE 'Unknown' END AS maintenance,
       {AS_OF_TS} AS dwh_create_date
FROM erp_px_cat_g1v2
"""

_SILVER_CTES = f"""
s_customers AS ({SILVER_CUSTOMERS_SQL}),
s_products AS ({SILVER_PRODUCTS_SQL}),
s_sales AS ({SILVER_SALES_SQL}),
s_demographics AS ({SILVER_DEMOGRAPHICS_SQL}),
s_locations AS ({SILVER_LOCATIONS_SQL}),
s_categories AS ({SILVER_CATEGORIES_SQL})
"""

_K = "upper(rtrim({}, ' '))"

_CUSTOMERS_WITH_ERP = f"""
SELECT c.*, d.bdate, d.gen, l.cntry
FROM s_customers c
LEFT JOIN s_demographics d ON {_K.format('c.cst_key')} = {_K.format('d.cid')}
LEFT JOIN s_locations l ON {_K.format('c.cst_key')} = {_K.format('l.cid')}
"""

_CURRENT_CATALOG = f"""
SELECT p.prd_id, p.cat_id, p.prd_key, p.prd_nm, p.prd_cost, p.prd_line, p.prd_start_dt,
       k.cat, k.subcat, k.maintenance
FROM s_products p
LEFT JOIN s_categories k ON {_K.format('p.cat_id')} = {_K.format('k.id')}
WHERE p.prd_end_dt IS NULL
"""

_GOLD_CTES = f"""{_SILVER_CTES},
g_dim_customers AS (
  SELECT CAST(row_number() OVER (
           ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
                    last_name NULLS FIRST, birth_date NULLS FIRST, country NULLS FIRST,
                    marital_status NULLS FIRST, gender NULLS FIRST, create_date NULLS FIRST)
         AS BIGINT) AS customer_key, *
  FROM (SELECT cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name,
               cst_lastname AS last_name, bdate AS birth_date, cntry AS country,
               cst_marital_status AS marital_status,
               coalesce(nullif(cst_gndr, 'Unknown'), gen, 'Unknown') AS gender,
               cst_create_date AS create_date
        FROM ({_CUSTOMERS_WITH_ERP}))
),
g_dim_products AS (
  SELECT CAST(row_number() OVER (
           ORDER BY product_start_date NULLS FIRST, product_number NULLS FIRST,
                    product_id NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST,
                    category NULLS FIRST, subcategory NULLS FIRST, maintenance NULLS FIRST,
                    product_cost NULLS FIRST, product_line NULLS FIRST)
         AS BIGINT) AS product_key, *
  FROM (SELECT prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name,
               cat_id AS category_id, cat AS category, subcat AS subcategory, maintenance,
               prd_cost AS product_cost, prd_line AS product_line, prd_start_dt AS product_start_date
        FROM ({_CURRENT_CATALOG}))
),
g_fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
  FROM s_sales s
  LEFT JOIN g_dim_products p ON {_K.format('s.sls_prd_key')} = {_K.format('p.product_number')}
  LEFT JOIN g_dim_customers c ON s.sls_cust_id = c.customer_id
)
"""

# ---- silver tables ------------------------------------------------------------------

SILVER_TABLES_SQL = {
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_sales": SILVER_SALES_SQL,
    "silver_demographics": SILVER_DEMOGRAPHICS_SQL,
    "silver_locations": SILVER_LOCATIONS_SQL,
    "silver_categories": SILVER_CATEGORIES_SQL,
}

# ---- gold model ---------------------------------------------------------------------

DIM_CUSTOMERS_SQL = f"WITH {_GOLD_CTES} SELECT * FROM g_dim_customers"
DIM_PRODUCTS_SQL = f"WITH {_GOLD_CTES} SELECT * FROM g_dim_products"
FACT_SALES_SQL = f"WITH {_GOLD_CTES} SELECT * FROM g_fact_sales"
CURRENT_PRODUCT_CATALOG_SQL = f"WITH {_SILVER_CTES} {_CURRENT_CATALOG}"

# ---- reports ------------------------------------------------------------------------

SALES_BY_COUNTRY_CATEGORY_SQL = f"""
WITH {_GOLD_CTES}
SELECT c.country, p.category, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM g_fact_sales f
LEFT JOIN g_dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN g_dim_products p ON f.product_key = p.product_key
GROUP BY c.country, p.category
"""

CUSTOMER_BEHAVIOR_SQL = f"""
WITH {_GOLD_CTES},
agg AS (
  SELECT customer_key, CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
         CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(sales_amount) AS BIGINT) AS sales,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM g_fact_sales GROUP BY customer_key
)
SELECT a.customer_key, c.customer_number, c.country, a.orders, a.units, a.sales,
       a.first_order_date, a.last_order_date
FROM agg a LEFT JOIN g_dim_customers c ON a.customer_key = c.customer_key
"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH {_GOLD_CTES},
agg AS (
  SELECT product_key, CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
         CAST(count(DISTINCT customer_key) AS BIGINT) AS buyers,
         CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(sales_amount) AS BIGINT) AS sales
  FROM g_fact_sales GROUP BY product_key
)
SELECT a.product_key, p.product_number, p.category, p.subcategory, a.orders, a.buyers,
       a.units, a.sales
FROM agg a LEFT JOIN g_dim_products p ON a.product_key = p.product_key
"""

SALES_TRENDS_SQL = f"""
WITH {_GOLD_CTES}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS buyers,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(sales_amount) AS BIGINT) AS sales
FROM g_fact_sales GROUP BY 1
"""

# ---- bronze checks ------------------------------------------------------------------

CHECK_BRONZE_CUSTOMER_IDS_SQL = """
SELECT cst_id, CAST(count(*) AS BIGINT) AS row_count FROM crm_cust_info
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
"""

CHECK_BRONZE_FIRST_NAME_SPACES_SQL = """
SELECT cst_firstname FROM crm_cust_info WHERE cst_firstname <> trim(cst_firstname, ' ')
"""

CHECK_BRONZE_LAST_NAME_SPACES_SQL = """
SELECT cst_lastname FROM crm_cust_info WHERE cst_lastname <> trim(cst_lastname, ' ')
"""

PROFILE_BRONZE_MARITAL_STATUS_SQL = "SELECT DISTINCT cst_marital_status FROM crm_cust_info"

CHECK_BRONZE_PRODUCT_IDS_SQL = """
SELECT prd_id, CAST(count(*) AS BIGINT) AS row_count FROM crm_prd_info
GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
"""

CHECK_BRONZE_PRODUCT_NAME_SPACES_SQL = "SELECT prd_nm FROM crm_prd_info WHERE prd_nm <> trim(prd_nm, ' ')"

CHECK_BRONZE_PRODUCT_COST_SQL = "SELECT prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0"

PROFILE_BRONZE_PRODUCT_LINE_SQL = "SELECT DISTINCT prd_line FROM crm_prd_info"

CHECK_BRONZE_PRODUCT_DATES_SQL = "SELECT * FROM crm_prd_info WHERE prd_end_dt < prd_start_dt"

CHECK_BRONZE_DUE_DATES_SQL = """
SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8
   OR sls_due_dt > 20500101 OR sls_due_dt < 19000101
"""

PREVIEW_SALES_REPAIRS_SQL = f"""
WITH repaired AS ({SILVER_SALES_SQL.replace('FROM crm_sales_details', '''FROM crm_sales_details
WHERE CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price
   OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0''')})
SELECT sls_sales, sls_quantity, sls_price FROM repaired
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
"""

CHECK_BIRTH_DATE_RANGE_SQL = f"""
SELECT bdate FROM erp_cust_az12
WHERE bdate < DATE '1924-01-01' OR bdate > {AS_OF_DATE}
ORDER BY bdate DESC
"""

PREVIEW_GENDER_MAPPING_SQL = """
SELECT DISTINCT gen,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
            ELSE 'Unknown' END AS gen_standard
FROM erp_cust_az12
"""

PREVIEW_COUNTRY_MAPPING_SQL = f"""
SELECT DISTINCT cntry, {_country('cntry')} AS cntry_standard FROM erp_loc_a101
"""

PROFILE_BRONZE_CATEGORY_CAT_SQL = "SELECT DISTINCT cat FROM erp_px_cat_g1v2"
PROFILE_BRONZE_CATEGORY_SUBCAT_SQL = "SELECT DISTINCT subcat FROM erp_px_cat_g1v2"
PROFILE_BRONZE_CATEGORY_MAINTENANCE_SQL = "SELECT DISTINCT maintenance FROM erp_px_cat_g1v2"

# ---- reference checks (NOT IN with SQL's NULL rules) -----------------------------------

CHECK_DEMOGRAPHICS_ORPHANS_SQL = f"""
WITH {_SILVER_CTES}
SELECT cid AS raw_cid,
       CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
       bdate, gen
FROM erp_cust_az12
WHERE {_K.format("CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END")}
      NOT IN (SELECT {_K.format('cst_key')} FROM s_customers)
"""

CHECK_LOCATION_ORPHANS_SQL = f"""
WITH {_SILVER_CTES}
SELECT replace(cid, '-', '') AS cid, cntry FROM erp_loc_a101
WHERE {_K.format("replace(cid, '-', '')")} NOT IN (SELECT {_K.format('cst_key')} FROM s_customers)
"""

CHECK_UNUSED_CATEGORIES_SQL = f"""
WITH {_SILVER_CTES}
SELECT * FROM erp_px_cat_g1v2
WHERE {_K.format('id')} NOT IN (SELECT {_K.format('cat_id')} FROM s_products)
"""

CHECK_UNKNOWN_PRODUCT_CATEGORIES_SQL = f"""
WITH {_SILVER_CTES}
SELECT * FROM s_products
WHERE {_K.format('cat_id')} NOT IN (SELECT {_K.format('id')} FROM erp_px_cat_g1v2)
"""

CHECK_SILVER_UNUSED_CATEGORIES_SQL = f"""
WITH {_SILVER_CTES}
SELECT * FROM s_categories
WHERE {_K.format('id')} NOT IN (SELECT {_K.format('cat_id')} FROM s_products)
"""

# ---- silver checks ------------------------------------------------------------------

PROFILE_SILVER_COUNTRIES_SQL = f"WITH {_SILVER_CTES} SELECT DISTINCT cntry FROM s_locations"

CHECK_LOCATION_KEY_FORMAT_SQL = f"""
WITH {_SILVER_CTES}
SELECT cid FROM s_locations
WHERE upper(cid) LIKE 'NAS%' OR length(rtrim(cid, ' ')) <> 10
"""

CHECK_SILVER_MAINTENANCE_SPACES_SQL = f"""
WITH {_SILVER_CTES}
SELECT DISTINCT maintenance FROM s_categories WHERE maintenance <> trim(maintenance, ' ')
"""

CHECK_SILVER_CUSTOMER_IDS_SQL = f"""
WITH {_SILVER_CTES}
SELECT cst_id, CAST(count(*) AS BIGINT) AS row_count FROM s_customers
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
"""

CHECK_SILVER_FIRST_NAME_SPACES_SQL = f"""
WITH {_SILVER_CTES}
SELECT cst_firstname FROM s_customers WHERE cst_firstname <> trim(cst_firstname, ' ')
"""

CHECK_SILVER_LAST_NAME_SPACES_SQL = f"""
WITH {_SILVER_CTES}
SELECT cst_lastname FROM s_customers WHERE cst_lastname <> trim(cst_lastname, ' ')
"""

PROFILE_SILVER_MARITAL_STATUS_SQL = f"WITH {_SILVER_CTES} SELECT DISTINCT cst_marital_status FROM s_customers"

CHECK_SILVER_PRODUCT_IDS_SQL = f"""
WITH {_SILVER_CTES}
SELECT prd_id, CAST(count(*) AS BIGINT) AS row_count FROM s_products
GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
"""

CHECK_SILVER_PRODUCT_NAME_SPACES_SQL = f"""
WITH {_SILVER_CTES}
SELECT prd_nm FROM s_products WHERE prd_nm <> trim(prd_nm, ' ')
"""

CHECK_SILVER_PRODUCT_COST_SQL = f"""
WITH {_SILVER_CTES}
SELECT prd_cost FROM s_products WHERE prd_cost IS NULL OR prd_cost < 0
"""

PROFILE_SILVER_PRODUCT_LINE_SQL = f"WITH {_SILVER_CTES} SELECT DISTINCT prd_line FROM s_products"

CHECK_SILVER_PRODUCT_DATES_SQL = f"""
WITH {_SILVER_CTES}
SELECT * FROM s_products WHERE prd_end_dt < prd_start_dt
"""

CHECK_SILVER_SALES_AMOUNT_SQL = f"""
WITH {_SILVER_CTES}
SELECT * FROM s_sales
WHERE CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price
"""

CHECK_BRONZE_ORDER_DATES_SQL = CHECK_BRONZE_DUE_DATES_SQL.replace("sls_due_dt", "sls_order_dt")

CHECK_BRONZE_SHIP_DATES_SQL = CHECK_BRONZE_DUE_DATES_SQL.replace("sls_due_dt", "sls_ship_dt")

CHECK_SILVER_SALES_DATE_ORDER_SQL = f"""
WITH {_SILVER_CTES}
SELECT * FROM s_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""

# ---- gold checks --------------------------------------------------------------------

CHECK_CUSTOMER_FANOUT_SQL = f"""
WITH {_SILVER_CTES}
SELECT cst_id, CAST(count(*) AS BIGINT) AS row_count FROM ({_CUSTOMERS_WITH_ERP})
GROUP BY cst_id HAVING count(*) > 1
"""

PREVIEW_GENDER_PRECEDENCE_SQL = f"""
WITH {_SILVER_CTES}
SELECT DISTINCT cst_gndr, gen, coalesce(nullif(cst_gndr, 'Unknown'), gen, 'Unknown') AS new_gen
FROM ({_CUSTOMERS_WITH_ERP})
ORDER BY cst_gndr NULLS FIRST, gen NULLS FIRST
"""

PROFILE_DIM_GENDER_SQL = f"WITH {_GOLD_CTES} SELECT DISTINCT gender FROM g_dim_customers"

CHECK_PRODUCT_FANOUT_SQL = f"""
WITH {_SILVER_CTES}
SELECT {_K.format('prd_key')} AS prd_key, CAST(count(*) AS BIGINT) AS row_count
FROM ({_CURRENT_CATALOG})
GROUP BY 1 HAVING count(*) > 1
"""

PRODUCT_FANOUT_SALES_IMPACT_SQL = f"""
WITH {_SILVER_CTES},
fanout AS (
  SELECT {_K.format('prd_key')} AS product_number, count(*) AS current_rows
  FROM ({_CURRENT_CATALOG}) GROUP BY 1 HAVING count(*) > 1
),
sales AS (
  SELECT {_K.format('sls_prd_key')} AS product_number, count(*) AS sales_lines,
         sum(sls_sales) AS sales_amount
  FROM s_sales GROUP BY 1
)
SELECT f.product_number, CAST(f.current_rows AS BIGINT) AS current_rows,
       CAST(coalesce(s.sales_lines, 0) AS BIGINT) AS sales_lines,
       CAST(s.sales_amount AS BIGINT) AS sales_amount,
       CAST(coalesce(s.sales_lines, 0) * (f.current_rows - 1) AS BIGINT) AS extra_fact_lines,
       CAST(s.sales_amount * (f.current_rows - 1) AS BIGINT) AS extra_sales_amount
FROM fanout f LEFT JOIN sales s ON f.product_number IS NOT DISTINCT FROM s.product_number
"""

CHECK_FACT_ORPHANS_SQL = f"WITH {_GOLD_CTES} SELECT * FROM g_fact_sales WHERE product_key IS NULL"

CHECK_FACT_CUSTOMER_ORPHANS_SQL = f"WITH {_GOLD_CTES} SELECT * FROM g_fact_sales WHERE customer_key IS NULL"


CUSTOMER_RETENTION_SQL = f"""
WITH {_GOLD_CTES},
o AS (SELECT d.customer_id, f.order_number, date_trunc('month', f.order_date)::DATE AS m
      FROM g_fact_sales f JOIN g_dim_customers d USING (customer_key) WHERE f.order_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort_month FROM o GROUP BY 1),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, m)::INTEGER AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_number) AS orders,
       count(DISTINCT customer_id) / any_value(cohort_size) AS retention
FROM o JOIN c USING (customer_id) JOIN z USING (cohort_month) GROUP BY cohort_month, m"""

GROSS_MARGIN_SQL = f"""
WITH {_SILVER_CTES},
l AS (SELECT row_number() OVER () AS line, * FROM s_sales),
v AS (SELECT l.line, p.prd_line, p.prd_cost, row_number() OVER (PARTITION BY l.line ORDER BY p.prd_start_dt DESC,
             p.prd_id DESC NULLS LAST, p.prd_cost DESC NULLS LAST, p.prd_line DESC NULLS LAST) AS nth
      FROM l JOIN s_products p ON {_K.format("l.sls_prd_key")} = {_K.format("p.prd_key")}
                              AND p.prd_start_dt <= l.sls_order_dt)
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, prd_line AS product_line, count(*) AS lines,
       sum(sls_sales) AS sales, sum(sls_quantity::BIGINT * prd_cost) AS cost,
       sum(sls_sales) - sum(sls_quantity::BIGINT * prd_cost) AS margin
FROM l LEFT JOIN (SELECT * FROM v WHERE nth = 1) USING (line) GROUP BY 1, 2"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_GOLD_CTES},
i AS MATERIALIZED (SELECT DISTINCT f.order_number AS o, {_K.format("d.product_number")} AS p
      FROM g_fact_sales f JOIN g_dim_products d USING (product_key) WHERE f.order_number IS NOT NULL),
s AS (SELECT p, count(*) AS n FROM i GROUP BY 1),
t AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders
      FROM i a JOIN i b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2)
SELECT product_a, product_b, orders, a.n AS orders_a, b.n AS orders_b,
       orders * (SELECT count(DISTINCT o) FROM i) / (a.n * b.n) AS lift
FROM t JOIN s a ON a.p = product_a JOIN s b ON b.p = product_b"""

# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_sales": SILVER_SALES_SQL,
    "silver_demographics": SILVER_DEMOGRAPHICS_SQL,
    "silver_locations": SILVER_LOCATIONS_SQL,
    "silver_categories": SILVER_CATEGORIES_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "fact_sales": FACT_SALES_SQL,
    "current_product_catalog": CURRENT_PRODUCT_CATALOG_SQL,
    "sales_by_country_category": SALES_BY_COUNTRY_CATEGORY_SQL,
    "customer_behavior": CUSTOMER_BEHAVIOR_SQL,
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "gross_margin": GROSS_MARGIN_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "sales_trends": SALES_TRENDS_SQL,
}

# ---- customer analytics -------------------------------------------------------------

TIME_TO_NEXT_ORDER_SQL = f"""
WITH dates AS (SELECT DISTINCT sls_cust_id AS c, sls_order_dt AS d FROM ({SILVER_TABLES_SQL['silver_sales']})
               WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
first AS (SELECT c, min(d) AS f FROM dates GROUP BY c),
waits AS (SELECT year(f) AS y, min(d) IS NOT NULL AS back,
                 date_diff('day', f, coalesce(min(d), (SELECT max(d) FROM dates))) AS n
          FROM first LEFT JOIN dates ON dates.c = first.c AND d > f GROUP BY first.c, f),
steps AS (SELECT y, n, count(*) AS returned, (SELECT count(*) FROM waits w WHERE w.y = s.y AND w.n >= s.n) AS at_risk
          FROM waits s WHERE back GROUP BY y, n)
SELECT y::INT AS first_order_year, n::INT AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY y ORDER BY n) AS share_waiting
FROM steps"""

CUSTOMER_SCORES_SQL = f"""
WITH c AS (SELECT sls_cust_id AS customer_id, max(sls_order_dt) AS last_order_date,
                  count(DISTINCT sls_ord_num) AS orders, coalesce(sum(sls_sales), 0)::BIGINT AS sales
           FROM ({SILVER_TABLES_SQL['silver_sales']})
           WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY sls_cust_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS recency,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency,
       1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER () AS monetary
FROM c"""

SUGGEST_PRODUCT_NUMBERS_SQL = f"""
WITH known AS (SELECT DISTINCT upper(rtrim(prd_key, ' ')) AS k FROM ({SILVER_TABLES_SQL['silver_products']}) WHERE prd_key IS NOT NULL),
lines AS (SELECT sls_prd_key AS p, count(*) AS lines, sum(sls_sales)::BIGINT AS sales
          FROM ({SILVER_TABLES_SQL['silver_sales']})
          WHERE sls_prd_key IS NOT NULL AND sls_prd_key NOT IN (SELECT k FROM known) GROUP BY p),
near AS (SELECT p, k, levenshtein(p, k) AS d FROM lines, known WHERE levenshtein(p, k) <= 2
         QUALIFY d = min(d) OVER (PARTITION BY p))
SELECT lines.p AS product_number, k AS suggestion, d::INT AS distance, lines, sales FROM lines LEFT JOIN near USING (p)"""

PRODUCTS_WITH_SAME_BUYERS_SQL = f"""
WITH {_GOLD_CTES},
bought AS (SELECT DISTINCT upper(rtrim(product_number, ' ')) AS product, customer_id AS buyer
           FROM g_fact_sales JOIN g_dim_products USING (product_key) JOIN g_dim_customers USING (customer_key)
           WHERE product_number IS NOT NULL),
sizes AS (SELECT product, count(*) AS n FROM bought GROUP BY product),
pairs AS (SELECT a.product, b.product AS similar_product, count(*) AS common_buyers
          FROM bought a JOIN bought b ON a.buyer = b.buyer AND a.product <> b.product GROUP BY ALL)
SELECT p.product, (row_number() OVER (PARTITION BY p.product ORDER BY common_buyers / (a.n + b.n - common_buyers) DESC,
                                      similar_product))::INT AS rank,
       similar_product, common_buyers, common_buyers / (a.n + b.n - common_buyers) AS overlap
FROM pairs p JOIN sizes a ON a.product = p.product JOIN sizes b ON b.product = similar_product
QUALIFY rank <= 10"""
