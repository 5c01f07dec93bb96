"""Row-level operators on small tables built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.numbering import number_rows
from strata.operators.quality import check_primary_key
from strata.operators.relational import enrich, not_in
from strata.operators.windows import derive_validity, latest_per_key
from strata.plans import gold, silver

AS_OF = dt.datetime(2026, 1, 1)


def test_not_in_follows_sql_null_rules(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    cases = {
        "clean": ([(1,)], [2]),
        "null on the right": ([(1,), (None,)], []),
        "empty right": ([], [1, 2, None]),
    }
    for label, (right_rows, expected) in cases.items():
        right = spark.createDataFrame(right_rows, "k int")
        got = sorted((r[0] for r in not_in(left, "k", right, "k").collect()), key=lambda v: (v is None, v))
        assert got == expected, label


def test_not_in_compares_string_keys_ignoring_case_and_trailing_spaces(spark):
    left = spark.createDataFrame([("ab",), ("AB  ",), (" ab",), ("cd",)], "k string")
    right = spark.createDataFrame([("AB",)], "k string")
    assert sorted(r[0] for r in not_in(left, "k", right, "k").collect()) == [" ab", "cd"]


def test_primary_key_check_reports_repeats_and_any_null(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    got = sorted((tuple(r) for r in check_primary_key(df, ["k"]).collect()), key=str)
    assert got == [(1, 2), (None, 1)]


def test_latest_per_key_prefers_dated_rows_and_breaks_ties(spark):
    rows = [
        (1, "b", dt.date(2020, 1, 1)),
        (1, "z", dt.date(2021, 1, 1)),
        (1, "a", None),
        (2, "y", dt.date(2020, 5, 5)),
        (2, "x", dt.date(2020, 5, 5)),
        (2, None, dt.date(2020, 5, 5)),
        (3, "q", None),
    ]
    df = spark.createDataFrame(rows, "k int, v string, d date")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "d").collect())
    assert got == [(1, "z", dt.date(2021, 1, 1)), (2, None, dt.date(2020, 5, 5)), (3, "q", None)]


def test_latest_per_key_with_a_hot_key(spark):
    # one key holds most rows; the newest one must still win
    rows = [(7, f"r{i}", dt.date(2000, 1, 1) + dt.timedelta(days=i % 500)) for i in range(5000)]
    rows += [(8, "only", dt.date(1999, 1, 1))]
    df = spark.createDataFrame(rows, "k int, v string, d date").repartition(8)
    got = dict((r[0], (r[1], r[2])) for r in latest_per_key(df, ["k"], "d").collect())
    newest = [f"r{i}" for i in range(5000) if i % 500 == 499]
    assert got[7] == (min(newest), dt.date(2000, 1, 1) + dt.timedelta(days=499))
    assert got[8] == ("only", dt.date(1999, 1, 1))


def test_validity_from_next_start(spark):
    rows = [
        (10, "AA-P1", dt.date(2020, 1, 1), None),
        (11, "aa-p1  ", dt.date(2020, 3, 1), dt.date(1990, 1, 1)),
        (20, "BB-P2", dt.date(2020, 1, 1), None),
        (21, "BB-P2", dt.date(2020, 1, 1), None),
        (30, "CC-P3", None, None),
        (31, "CC-P3", dt.date(2021, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, "id int, key string, start date, stop date")
    got = {r[0]: r[3] for r in derive_validity(df, "key", "start", "stop").collect()}
    assert got == {10: dt.date(2020, 2, 29), 11: None, 20: dt.date(2019, 12, 31), 21: None,
                   30: dt.date(2020, 12, 31), 31: None}


def test_dense_keys_equal_a_global_row_number(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, 1, 2, 3, 5, 8]), rng.choice([None, "a", "b", "C", "é"]), rng.randint(0, 3))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    order = ["a", "b", "c"]
    expected = df.withColumn(
        "k", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order]))
    )
    for parts in (1, 3, 16):
        keyed, n = number_rows(df.repartition(parts), order, "k", partitions=parts)
        assert n == len(rows)
        got = sorted(tuple(r) for r in keyed.select("k", *order).collect())
        want = sorted(tuple(r) for r in expected.select("k", *order).collect())
        assert got == want


def test_dense_keys_of_an_empty_frame(spark):
    keyed, n = number_rows(spark.createDataFrame([], "a int"), ["a"], "k")
    assert n == 0 and keyed.count() == 0


def test_enrich_matches_keys_ignoring_case_and_trailing_spaces(spark):
    facts = spark.createDataFrame([("p1",), ("P1 ",), ("p2",), (None,)], "k string")
    dims = spark.createDataFrame([("P1", 1), ("P1", 2)], "dk string, v int")
    got = sorted((tuple(r) for r in enrich(facts, dims, "k", "dk").select("k", "v").collect()), key=str)
    assert got == sorted([("p1", 1), ("p1", 2), ("P1 ", 1), ("P1 ", 2), ("p2", None), (None, None)], key=str)


def test_customer_dedup_and_gold_joins(spark):
    # made-up customers: one superseded row, one undated row, one without id
    customers = spark.createDataFrame([
        (1, "CM01", "Ann ", "Lee", "m", " f", dt.date(2020, 1, 1)),
        (1, "CM01", "Ann", "Lee", "S", "F", dt.date(2021, 1, 1)),
        (1, "CM01", "Old", "Lee", "S", "F", None),
        (None, "CM09", "No", "Id", "S", "M", dt.date(2021, 1, 1)),
        (2, "CM02", "Bo", "Ng", "M", None, dt.date(2021, 6, 1)),
    ], "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
       "cst_marital_status string, cst_gndr string, cst_create_date date")
    demo = spark.createDataFrame([("NASCM01", dt.date(1980, 1, 1), "F"), ("cm02", None, "Male")],
                                 "cid string, bdate date, gen string")
    locs = spark.createDataFrame([("CM-01", "DE"), ("CM-01", "Germany")], "cid string, cntry string")
    s_cust = silver.clean_customers(customers, AS_OF)
    rows = s_cust.collect()
    assert sorted((r.cst_id, r.cst_firstname, r.cst_marital_status) for r in rows) == \
        [(1, "Ann", "Single"), (2, "Bo", "Married")]
    dim = gold.dim_customers(s_cust, silver.clean_demographics(demo, AS_OF), silver.clean_locations(locs, AS_OF))
    got = sorted((r.customer_key, r.customer_id, r.country, r.gender, r.birth_date) for r in dim.rows.collect())
    assert got == [(1, 1, "Germany", "Female", dt.date(1980, 1, 1)),
                   (2, 1, "Germany", "Female", dt.date(1980, 1, 1)),
                   (3, 2, None, "Male", None)]
    assert dim.count == 3


def test_key_coverage_reports_both_directions(spark):
    from strata.operators.quality import check_key_coverage

    cats = spark.createDataFrame([("AB_CD",), ("XX_XX",)], "id string")
    prods = spark.createDataFrame([("ab_cd ",), ("ZZ_ZZ",)], "cat_id string")
    got = sorted(tuple(r) for r in check_key_coverage(cats, "id", prods, "cat_id", "category", "product").collect())
    assert got == [("category", "XX_XX"), ("product", "ZZ_ZZ")]


def test_split_key_keeps_the_key_position(spark):
    from strata.functions import product_number, split_category
    from strata.operators.relational import split_key

    df = spark.createDataFrame([(1, "AB-CD-P1", "x")], "id int, key string, name string")
    out = split_key(df, "key", {"cat_id": split_category("key"), "key": product_number("key")})
    assert out.columns == ["id", "cat_id", "key", "name"]
    assert tuple(out.first()) == (1, "AB_CD", "P1", "x")


def test_validity_matches_a_lead_window_with_copies_ties_and_a_hot_key(spark):
    rng = random.Random(5)
    keys = ["HOT"] * 600 + ["hot  ", "Hot"] * 50 + [f"K{i}" for i in range(200)] + [None] * 30
    days = [None] + [dt.date(2020, 1, 1) + dt.timedelta(days=d) for d in range(40)]
    rows = [(rng.randint(0, 60), k, rng.choice(days), rng.choice([None, "a", "b"])) for k in keys]
    rows += rows[:150]  # exact copies
    df = spark.createDataFrame(rows, "id int, key string, start date, note string").repartition(7)
    window = Window.partitionBy(F.upper(F.rtrim("key"))).orderBy(
        *[F.col(c).asc_nulls_first() for c in ("start", "id", "key", "note")])
    want = df.withColumn("stop", F.date_sub(F.lead("start").over(window), 1))
    got = derive_validity(df.withColumn("stop", F.lit(None).cast("date")), "key", "start", "stop")
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_shuffled_lookup_spreads_null_keys_and_keeps_every_row(spark):
    rows = [(None, i) for i in range(300)] + [("p1", 1), ("P1 ", 2), ("p2", 3)]
    facts = spark.createDataFrame(rows, "k string, n int")
    dims = spark.createDataFrame([("P1", 10), ("P1", 11), (None, 12)], "dk string, v int")
    shuffled = enrich(facts, dims, "k", "dk", broadcast_max_rows=1)
    broadcast = enrich(facts, dims, "k", "dk", broadcast_max_rows=100)
    want = sorted(map(tuple, broadcast.select("k", "n", "v").collect()), key=str)
    assert sorted(map(tuple, shuffled.select("k", "n", "v").collect()), key=str) == want
    assert len(want) == 300 + 2 + 2 + 1


def test_shuffled_lookup_salts_hot_keys_and_keeps_every_pair(spark):
    from strata.operators.relational import hot_keys

    rows = [("hot", i) for i in range(2000)] + [(f"k{i % 50}", i) for i in range(500)] + [(None, 1)]
    facts = spark.createDataFrame(rows, "k string, n int").repartition(5)
    dims = spark.createDataFrame([("HOT", 1), ("hot ", 2), ("k1", 3), ("k7", 4)], "dk string, v int")
    assert "HOT" in hot_keys(facts, ["k"])["k"]
    salted = enrich(facts, dims, "k", "dk", broadcast_max_rows=0)
    plain = enrich(facts, dims, "k", "dk", broadcast_max_rows=100)
    want = sorted(map(tuple, plain.select("k", "n", "v").collect()), key=str)
    assert sorted(map(tuple, salted.select("k", "n", "v").collect()), key=str) == want
    assert len(want) == 2000 * 2 + 500 + 1


def test_customer_retention_is_the_same_when_customers_are_too_many_to_broadcast(spark, tables_root):
    from strata.plans import queries, reports

    folder = str(tables_root / "odd")
    silver = queries.silver_sales(spark, folder), queries.silver_customers(spark, folder)
    spread = reports.customer_retention(*silver, broadcast_max_rows=0)
    wanted = {tuple(r) for r in queries.customer_retention(spark, folder).collect()}
    assert wanted and {tuple(r) for r in spread.collect()} == wanted


def test_customers_are_shuffled_once_to_meet_both_erp_tables(spark):
    customers = spark.createDataFrame([(1, "A1", None), (2, None, None)], "cst_id int, cst_key string, dwh_create_date timestamp")
    demographics = spark.createDataFrame([("a1 ", None, "Male"), (None, None, "Female")], "cid string, bdate date, gen string")
    locations = spark.createDataFrame([("A1", "France"), ("A1", "Italy")], "cid string, cntry string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = gold.customers_with_erp(customers, demographics, locations)
        plan = joined._jdf.queryExecution().sparkPlan().toString(), joined._jdf.queryExecution().executedPlan().toString()
        rows = sorted((r.cst_id, r.gen, r.cntry) for r in joined.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows == [(1, "Male", "France"), (1, "Male", "Italy"), (2, None, None)]
    assert plan[0].count("SortMergeJoin") == 2 and plan[1].count("Exchange hashpartitioning") == 3
