"""Customer and product analytics against SQL, brute force and the errors they allow."""

from __future__ import annotations

import datetime as dt
from itertools import product

import pytest

from compare import duckdb_over
from strata.operators.matching import nearest_keys
from strata.plans import queries, reports
from strata.plans.reference_sql import (
    DIM_PRODUCTS_SQL,
    FACT_SALES_SQL,
)

SALES_SCHEMA = "sls_cust_id bigint, sls_order_dt date, sls_prd_key string"


def test_nearest_keys_match_all_pairs(spark):
    words = ["".join(w) for n in range(5) for w in product("ab", repeat=n)] + ["ééé", "é", "abcdef", "badcfe"]

    def distance(a: str, b: str) -> int:
        if not a or not b:
            return len(a) + len(b)
        return min(distance(a[1:], b) + 1, distance(a, b[1:]) + 1, distance(a[1:], b[1:]) + (a[0] != b[0]))

    known, unknown = words[::3], [*words[1::3], None, words[1]]
    want = set()
    for u in {*unknown} - {None}:
        near = [(distance(u, k), k) for k in known]
        least = min(near)[0]
        want |= {(u, k, d) for d, k in near if d == least} if least <= 2 else {(u, None, None)}
    rows = [spark.createDataFrame([(w,) for w in side], "k string") for side in (unknown, known)]
    assert set(map(tuple, nearest_keys(*rows).collect())) == want


def _most_rows(plan) -> int:
    """The rows of the step with the most rows in a plan that has run."""
    while (kind := plan.getClass().getSimpleName()) == "AdaptiveSparkPlanExec" or kind.endswith("QueryStageExec"):
        plan = plan.executedPlan() if kind == "AdaptiveSparkPlanExec" else plan.plan()
    rows = plan.metrics().get("numOutputRows")
    below = plan.children()
    return max([rows.get().value() if rows.isDefined() else 0, *(_most_rows(below.apply(i)) for i in range(below.size()))])


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_forecast_is_nearer_than_last_year(spark, tables_root, folder):
    rows = duckdb_over(tables_root / folder).execute(f"""
        SELECT category, date_trunc('month', order_date)::DATE, coalesce(sum(sales_amount), 0)::DOUBLE
        FROM ({FACT_SALES_SQL}) f LEFT JOIN ({DIM_PRODUCTS_SQL}) p USING (product_key) GROUP BY 1, 2""").fetchall()
    actual = {(category, month): sales for category, month, sales in rows}
    got = queries.sales_forecast(spark, str(tables_root / folder)).collect()
    assert {(r.category, r.order_month.month) for r in got} == {
        (c, n) for c, m in actual if m and m.year < 2026 for n in range(1, 7)} and len(got) % 6 == 0

    def error(forecast) -> float:
        return sum(abs(forecast(r) - actual.get((r.category, r.order_month), 0)) for r in got)

    assert error(lambda r: r.forecast) <= error(lambda r: actual.get((r.category, r.order_month.replace(year=2025)), 0))


def test_forecast_follows_the_season_and_ignores_later_orders(spark):
    # Made-up sales: one a day, twice as much in June, and orders after the forecast's start.
    days = spark.range(1096).selectExpr("'A' category", "date_add(date'2023-01-01', int(id)) order_date").selectExpr(
        "*", "if(month(order_date) = 6, 20, 10) sales_amount")
    later = spark.sql("SELECT 'A' category, date'2026-02-01' order_date, 1000000 sales_amount UNION ALL SELECT 'B', date'2010-05-05', 7")
    got = {(r.category, r.order_month.month): r.forecast for r in reports.sales_forecast(days.unionByName(later), dt.date(2026, 1, 1)).collect()}
    assert got["A", 6] / 30 == pytest.approx(2 * got["A", 1] / 31, rel=1e-9) and got["A", 1] == pytest.approx(310, rel=0.01)
    assert len(got) == 12 and got["B", 3] == 0
