"""Bronze to silver: the cleansing of each of the six source tables.

Each function is a pure transform from the bronze DataFrame to the silver one, ending
with the load timestamp ``dwh_create_date``. Only customers change the row count;
sales and the three ERP tables are one projection each (no shuffle); customers need
one aggregation and products one window, both keyed by the business key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import (
    OnError,
    decode,
    fill_default,
    normalize_key,
    null_outside,
    parse_int_date,
    product_number,
    remap_key,
    repair_measures,
    split_category,
    standardize,
    strip_prefix,
    strip_separator,
    trim_text,
)
from strata.operators.relational import drop_null_keys
from strata.operators.windows import derive_validity, latest_per_key
from strata.plans import model as M


def load_timestamp(as_of: datetime):
    """The ``dwh_create_date`` column: one as-of instant for every row of a run."""
    return F.lit(as_of).cast("timestamp_ntz").alias("dwh_create_date")


def clean_customers(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Drop rows without id, keep the newest row per ``cst_id``, trim names, decode codes.

    The newest row has the latest ``cst_create_date`` (NULL loses); remaining ties go to
    the row sorting first by the other columns. ``cst_key`` and the date are untouched.
    """
    latest = latest_per_key(drop_null_keys(raw, ["cst_id"]), ["cst_id"], "cst_create_date")
    return latest.select(
        "cst_id",
        "cst_key",
        trim_text("cst_firstname").alias("cst_firstname"),
        trim_text("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", M.MARITAL_STATUS).alias("cst_marital_status"),
        decode("cst_gndr", M.CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
        load_timestamp(as_of),
    )


def clean_products(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Split the key, trim the name, default the cost, decode the line, rebuild end dates.

    Validity is rebuilt on the raw, unsplit key, before the split: a product that moved
    to another category prefix therefore keeps one open version per prefix.
    """
    versioned = derive_validity(raw, "prd_key", "prd_start_dt", "prd_end_dt")
    return versioned.select(
        "prd_id",
        split_category("prd_key").alias("cat_id"),
        product_number("prd_key").alias("prd_key"),
        trim_text("prd_nm").alias("prd_nm"),
        fill_default("prd_cost", 0).cast("int").alias("prd_cost"),
        decode("prd_line", M.PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt",
        "prd_end_dt",
        load_timestamp(as_of),
    )


def clean_sales(raw: DataFrame, as_of: datetime, on_error: OnError = "raise") -> DataFrame:
    """Normalize keys, parse the three ``yyyyMMdd`` dates and repair the measures.

    One projection, no shuffle. The three repairs read the raw row (see
    :func:`strata.functions.repair_measures`). With ``on_error="raise"`` an impossible
    date or a zero divisor fails the job; with ``"null"`` it gives NULL.
    """
    sales, quantity, price = repair_measures("sls_sales", "sls_quantity", "sls_price", on_error)
    return raw.select(
        normalize_key("sls_ord_num").alias("sls_ord_num"),
        normalize_key("sls_prd_key").alias("sls_prd_key"),
        "sls_cust_id",
        parse_int_date("sls_order_dt", on_error, "order date").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt", on_error, "ship date").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt", on_error, "due date").alias("sls_due_dt"),
        sales.alias("sls_sales"),
        quantity.alias("sls_quantity"),
        price.alias("sls_price"),
        load_timestamp(as_of),
    )


def clean_demographics(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Strip the ``NAS`` id prefix, null impossible birth dates and decode gender."""
    return raw.select(
        strip_prefix("cid", M.ERP_ID_PREFIX).alias("cid"),
        null_outside("bdate", M.OLDEST_BIRTH_DATE, as_of.date()).alias("bdate"),
        decode("gen", M.ERP_GENDER).alias("gen"),
        load_timestamp(as_of),
    )


def clean_locations(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Remove dashes from ids and standardize country names."""
    return raw.select(
        strip_separator("cid", "-").alias("cid"),
        standardize("cntry", M.COUNTRY).alias("cntry"),
        load_timestamp(as_of),
    )


def clean_categories(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Normalize and remap category ids, trim names and decode the maintenance flag."""
    return raw.select(
        remap_key("id", M.CATEGORY_ID_FIXES).alias("id"),
        trim_text("cat").alias("cat"),
        trim_text("subcat").alias("subcat"),
        decode("maintenance", M.MAINTENANCE).alias("maintenance"),
        load_timestamp(as_of),
    )


def clean_table(name: str, raw: DataFrame, as_of: datetime, on_error: OnError = "raise") -> DataFrame:
    """Silver form of bronze table ``name``."""
    if name == M.SALES:
        return clean_sales(raw, as_of, on_error)
    return _CLEANERS[name](raw, as_of)


_CLEANERS = {
    M.CUSTOMERS: clean_customers,
    M.PRODUCTS: clean_products,
    M.DEMOGRAPHICS: clean_demographics,
    M.LOCATIONS: clean_locations,
    M.CATEGORIES: clean_categories,
}
