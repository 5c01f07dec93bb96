"""Physical-plan properties that matter at scale, read from ``explain`` output."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from strata.plans import gold, queries, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(tables_root):
    return str(tables_root / "sf0.001")


@pytest.mark.parametrize("name", [
    "silver_customers", "silver_products", "silver_sales", "silver_demographics", "silver_locations",
    "silver_categories", "dim_customers", "dim_products", "fact_sales", "sales_by_country_category",
    "customer_behavior", "product_performance", "sales_trends", "sales_trends_approx",
    
])
def test_no_python_evaluation_and_no_single_partition(spark, folder, name):
    text = plan_text(getattr(queries, name)(spark, folder))
    assert not any(node in text for node in PYTHON_NODES), name
    plan, _, subqueries = text.partition("===== Subqueries =====")
    assert "SinglePartition" not in plan, name
    # A one-row summary of another table: one partial count per task meets in one partition.
    assert subqueries.count("Arguments: SinglePartition") <= subqueries.count("Functions [2]: [partial_count"), name


@pytest.mark.parametrize("name", ["silver_sales", "silver_demographics", "silver_locations", "silver_categories"])
def test_row_level_cleansing_does_not_shuffle(spark, folder, name):
    assert "Exchange" not in plan_text(getattr(queries, name)(spark, folder))


def test_customer_dedup_combines_before_the_shuffle_and_pushes_the_filter(spark, folder):
    text = plan_text(queries.silver_customers(spark, folder))
    assert "PushedFilters: [IsNotNull(cst_id)]" in text
    assert text.index("Exchange") > text.index("Scan parquet") or "Partial" in text or \
        text.count("SortAggregate") + text.count("HashAggregate") >= 2


def test_fact_never_shuffles_the_sales_lines(spark, folder):
    tree = plan_text(queries.fact_sales(spark, folder)).split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 2
    assert "Exchange" not in tree.replace("BroadcastExchange", "")


@pytest.mark.parametrize("name", ["sales_forecast", "product_performance"])
def test_reports_without_customers_meet_few_of_them(spark, folder, name, monkeypatch):
    # Too many customers to broadcast: the sales lines still aren't dealt out by customer.
    monkeypatch.setattr(gold.fact_sales, "__defaults__", (10,))
    monkeypatch.setattr("strata.plans.warehouse.build_gold.__defaults__", (10,))
    text = plan_text(getattr(queries, name)(spark, folder))
    assert "hashpartitioning(sls_cust_id" not in text and "hashpartitioning(__strata_join_key" not in text


def test_product_pairs_are_counted_by_number(spark, folder):
    # Neither order lines nor pairs are dealt out with product texts.
    assert "hashpartitioning(product" not in plan_text(queries.products_bought_together(spark, folder))


def test_stored_report_deals_out_categories_not_products(spark):
    fact = spark.createDataFrame([(1, 1, 5), (1, 2, 6), (None, 2, 1), (2, None, None)], "customer_key long, product_key long, sales_amount int")
    customers = spark.createDataFrame([(1, "Norway"), (2, "Chile")], "customer_key long, country string")
    products = spark.createDataFrame([(1, "Tents"), (2, "Tents")], "product_key long, category string")
    report = reports.sales_by_country_category(fact, customers, products, 2, 2)
    assert {tuple(r) for r in report.collect()} == {
        ("Norway", "Tents", 2, 11), (None, "Tents", 1, 1), ("Chile", None, 1, None)}
    text = plan_text(report)
    dealt = [line for line in text.splitlines() if "hashpartitioning(customer_key" in line]
    assert dealt and not any("product_key" in line for line in dealt)


def largest_method(df) -> int:
    """Bytes of the largest method that Spark generates for ``df``; the JVM leaves those over 8,000 uncompiled."""
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="codegen")
    return max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", out.getvalue()))


def test_forecast_reads_the_sales_once(spark, folder):
    assert plan_text(queries.sales_forecast(spark, folder)).count("crm_sales_details") == 0  # only the monthly sums are left
