"""Gold that follows silver: views over current data, and deliveries added to a loaded warehouse."""

from __future__ import annotations

import uuid

import pytest

from compare import as_multiset, duckdb_over, spark_rows
from strata.operators import windows
from strata.plans import jobs, views
from strata.plans import model as M
from strata.plans.reference_sql import DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL, FACT_SALES_SQL
from strata.sources.tables import Warehouse, create_layers, full_refresh

GOLD_SQL = {M.DIM_CUSTOMERS: DIM_CUSTOMERS_SQL, M.DIM_PRODUCTS: DIM_PRODUCTS_SQL, M.FACT_SALES: FACT_SALES_SQL}


@pytest.fixture()
def warehouse(scratch) -> Warehouse:
    return Warehouse(scratch, f"t{uuid.uuid4().hex[:10]}")


def check_gold(spark, wh, folder) -> None:
    con = duckdb_over(folder)
    for name, sql in GOLD_SQL.items():
        assert as_multiset(spark_rows(spark.table(wh.table("gold", name)))) == as_multiset(con.execute(sql).fetchall()), name


@pytest.mark.parametrize("ids_together", [7, views.IDS_TOGETHER])
def test_views_show_what_silver_holds_now(spark, tables_root, warehouse, monkeypatch, ids_together):
    monkeypatch.setattr(views, "IDS_TOGETHER", ids_together)
    folder = tables_root / "sf0.001"
    jobs.create_layer_tables(spark, warehouse)
    views.publish_gold_views(spark, warehouse)
    assert all(spark.table(warehouse.table("gold", name)).isEmpty() for name in M.GOLD_OBJECTS)
    jobs.adopt_bronze(spark, warehouse, {n: f"{folder}/{n}.parquet" for n in M.SOURCE_TABLES})
    jobs.load_silver(spark, warehouse, jobs.Run(M.PINNED_AS_OF), "null")
    check_gold(spark, warehouse, folder)


def test_added_delivery_equals_a_full_refresh(spark, tables_root, warehouse):
    folder = tables_root / "sf0.001"
    bronze = {n: spark.read.schema(M.BRONZE_SCHEMAS[n]).parquet(f"{folder}/{n}.parquet") for n in M.SOURCE_TABLES}
    late = {M.CUSTOMERS: "cst_create_date >= '2022-01-01'", M.PRODUCTS: "prd_start_dt >= '2022-01-01'",
            M.SALES: "sls_order_dt >= 20240101", M.LOCATIONS: "cntry LIKE '%e%'"}
    create_layers(spark, warehouse, ("bronze",))
    for name, rows in bronze.items():
        full_refresh(spark, warehouse, "bronze", name, rows.filter(f"NOT coalesce({late.get(name, 'false')}, false)"))
    jobs.load_silver(spark, warehouse, jobs.Run(M.PINNED_AS_OF), "null")
    delivery = {name: bronze[name].filter(rule) for name, rule in late.items()}
    for _ in range(2):  # once more, as after a stop
        run = jobs.Run(M.PINNED_AS_OF)
        jobs.add_delivery(spark, warehouse, delivery, "second", run, "null")
        check_gold(spark, warehouse, folder)
        audit = jobs.audit_rows(spark, warehouse, run)
        assert audit.count() == audit.select("layer", "table_name").distinct().count() == 11


def test_copies_of_a_version_are_rebuilt_in_lots(spark, monkeypatch):
    rows = [("A", d, None, 1) for d in ["2024-01-01"] * 7 + ["2024-03-01"] * 5]
    versions = spark.createDataFrame(rows, "k string, s string, e date, n int").selectExpr("k", "date(s) s", "e", "n")
    whole = as_multiset(spark_rows(windows.derive_validity(versions, "k", "s", "e")))
    monkeypatch.setattr(windows, "COPIES_AT_ONCE", 2)
    assert as_multiset(spark_rows(windows.derive_validity(versions, "k", "s", "e"))) == whole and len(whole) == 12
