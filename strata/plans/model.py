"""The sales warehouse's data model: table names, layer schemas and code tables.

Only this module and the other ``plans`` modules know the warehouse's column names;
the generic operators take names and rules as arguments.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import types as T

# The six source extracts, in load order: three from the CRM, three from the ERP.
CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"
SOURCE_TABLES = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)

# Published gold objects.
DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"
GOLD_OBJECTS = (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES)

LAYERS = ("bronze", "silver", "gold")

# Reports and the published example queries are pinned to one as-of instant so that
# reruns give identical rows; pass ``as_of`` to the jobs to choose another.
PINNED_AS_OF = datetime(2026, 1, 1, 0, 0, 0)

# The source system limits every text value to this many characters.
TEXT_WIDTH = 50


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """Nullable struct from ``"name type, ..."`` with simple type names (no JVM needed)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name], True))
    return T.StructType(fields)


BRONZE_SCHEMAS: dict[str, T.StructType] = {
    CUSTOMERS: _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    PRODUCTS: _schema(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt date, prd_end_dt date"
    ),
    SALES: _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    DEMOGRAPHICS: _schema("cid string, bdate date, gen string"),
    LOCATIONS: _schema("cid string, cntry string"),
    CATEGORIES: _schema("id string, cat string, subcat string, maintenance string"),
}


def silver_schema(bronze: T.StructType, table: str) -> T.StructType:
    """Silver columns of ``table``: the bronze ones with the cleansing changes.

    Every table gains ``dwh_create_date``; products gain ``cat_id`` as their second
    column; the three sales dates become real dates.
    """
    fields = list(bronze.fields)
    if table == PRODUCTS:
        fields.insert(1, T.StructField("cat_id", T.StringType(), True))
    if table == SALES:
        dates = {"sls_order_dt", "sls_ship_dt", "sls_due_dt"}
        fields = [T.StructField(f.name, T.DateType(), True) if f.name in dates else f for f in fields]
    fields.append(T.StructField("dwh_create_date", T.TimestampNTZType(), True))
    return T.StructType(fields)


SILVER_SCHEMAS: dict[str, T.StructType] = {
    name: silver_schema(schema, name) for name, schema in BRONZE_SCHEMAS.items()
}

# Code tables. Inputs are compared after upper(trim(value)); the values below are
# the ones the source systems use, mapped to their business labels.

# Customer marital status codes.
MARITAL_STATUS = {"S": "Single", "M": "Married"}

# CRM gender codes (single letters only; spelled-out words are not accepted here).
CRM_GENDER = {"F": "Female", "M": "Male"}

# Product line codes.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Sales", "T": "Touring"}

# ERP gender: letters and spelled-out words.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# ERP country codes and names; unmapped values pass through trimmed.
COUNTRY = {
    "DE": "Germany",
    "GERMANY": "Germany",
    "USA": "United States",
    "UNITED STATES": "United States",
    "US": "United States",
    "AUSTRALIA": "Australia",
    "UNITED KINGDOM": "United Kingdom",
    "UK": "United Kingdom",
    "CANADA": "Canada",
    "FRANCE": "France",
}

# Maintenance flag.
MAINTENANCE = {"Y": "Yes", "YES": "Yes", "N": "No", "NO": "No"}

# Category ids that the ERP spells differently from the product keys.
CATEGORY_ID_FIXES = {"CO_PD": "CO_PE"}

# The prefix some ERP customer ids carry before the CRM customer number.
ERP_ID_PREFIX = "NAS"

# Birth dates before this day are impossible; dates after the as-of day too.
OLDEST_BIRTH_DATE = date(1900, 1, 1)

UNKNOWN = "Unknown"
