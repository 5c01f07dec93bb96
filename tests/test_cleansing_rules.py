"""Edge cases of the column rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    decode,
    fill_default,
    null_outside,
    parse_int_date,
    prefer_source,
    product_number,
    remap_key,
    repair_measures,
    split_category,
    standardize,
    strip_prefix,
    strip_separator,
)
from strata.plans import model as M

REPAIRS = [
    # raw amount, quantity, price -> repaired amount, quantity, price
    ((20, 2, 10), (20, 2, 10)),
    ((None, 2, 10), (20, 2, 10)),
    ((-20, 2, 10), (20, 2, 10)),
    ((25, 2, 10), (20, 2, 10)),
    ((20, None, 10), (20, 2, 10)),
    ((25, 2, None), (25, 2, 12)),
    ((20, 2, -10), (20, 2, 10)),
    ((30, 2, -10), (20, 2, 15)),
    ((20, 0, 10), (0, 2, 10)),
    ((20, 2, 0), (0, 2, 10)),
    ((-20, 2, None), (None, 2, 10)),
    ((None, 2, None), (None, 2, None)),
    ((20, 0, 0), (0, None, None)),
]


def test_measure_repairs_read_the_raw_row(spark):
    df = spark.createDataFrame([r for r, _ in REPAIRS], "s int, q int, p int")
    s, q, p = repair_measures("s", "q", "p", on_error="null")
    got = [tuple(r) for r in df.select(s, q, p).collect()]
    assert got == [e for _, e in REPAIRS]


def test_zero_divisor_fails_when_asked_to_raise(spark):
    df = spark.createDataFrame([(20, 0, 0)], "s int, q int, p int")
    s, q, p = repair_measures("s", "q", "p", on_error="raise")
    with pytest.raises(Exception, match="zero divisor"):
        df.select(s, q, p).collect()


def test_int_dates(spark):
    values = [20240229, 20600101, 0, 1234, 202401011, None, 20230231, -2023011]
    df = spark.createDataFrame([(v,) for v in values], "d int")
    got = [r[0] for r in df.select(parse_int_date("d", "null")).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(2060, 1, 1), None, None, None, None, None, None]
    for bad in (20230231, -2023011):
        one = spark.createDataFrame([(bad,)], "d int")
        with pytest.raises(Exception, match="impossible"):
            one.select(parse_int_date("d", "raise", "order date")).collect()


def _one(spark, values, rule, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(rule(F.col("c"))).collect()]


def test_code_tables(spark):
    assert _one(spark, [" f", "Female", "", None], lambda c: decode(c, M.CRM_GENDER)) == \
        ["Female", "Unknown", "Unknown", "Unknown"]
    assert _one(spark, [" male ", "X", None], lambda c: decode(c, M.ERP_GENDER)) == \
        ["Male", "Unknown", "Unknown"]
    assert _one(spark, ["us", "  ", None, " peru ", "FR", "Österreich"],
                lambda c: standardize(c, M.COUNTRY)) == \
        ["United States", "Unknown", "Unknown", "peru", "FR", "Österreich"]
    assert _one(spark, [" co_pd", "ab_cd", None], lambda c: remap_key(c, M.CATEGORY_ID_FIXES)) == \
        ["CO_PE", "AB_CD", None]


def test_key_splitting(spark):
    assert _one(spark, ["AB-CD-PR-01", "AB", None], split_category) == ["AB_CD", "AB", None]
    assert _one(spark, ["AB-CD-PR-01", "AB", None], product_number) == ["PR-01", "", None]
    assert _one(spark, ["NASCU01", "NASNAS1", "NAS", " NAS1", "nasCU01"],
                lambda c: strip_prefix(c, "NAS")) == ["CU01", "NAS1", "", " NAS1", "CU01"]
    assert _one(spark, ["CU-00-01"], lambda c: strip_separator(c, "-")) == ["CU0001"]


def test_defaults_and_bounds(spark):
    assert _one(spark, [None, -5], lambda c: fill_default(c, 0), "int") == [0, -5]
    days = [dt.date(1899, 12, 31), dt.date(2026, 1, 2), dt.date(1900, 1, 1), dt.date(1910, 6, 1),
            dt.date(2026, 1, 1)]
    assert _one(spark, days, lambda c: null_outside(c, dt.date(1900, 1, 1), dt.date(2026, 1, 1)),
                "date") == [None, None, dt.date(1900, 1, 1), dt.date(1910, 6, 1), dt.date(2026, 1, 1)]


def test_gender_precedence(spark):
    df = spark.createDataFrame([("Male", "Female"), ("Unknown", "Female"), ("Unknown", None)],
                               "a string, b string")
    assert [r[0] for r in df.select(prefer_source("a", "b")).collect()] == ["Male", "Female", "Unknown"]


def test_int_dates_match_a_format_parse_by_brute_force(spark):
    import random

    rng = random.Random(11)
    values = list(range(19991125, 20010310)) + [rng.randint(-99_999_999, 999_999_999) for _ in range(50_000)]
    values += [0, None, 10_000_101, 99_991_231, 99_999_999, 10_000_000, -1_000_000, -9_999_999,
               20_240_229, 20_230_229, 21_000_229, 20_000_229]
    df = spark.createDataFrame([(v,) for v in values], "d int")
    d = F.col("d")
    by_format = F.when(d.isNotNull() & (d != 0) & (F.length(d.cast("string")) == 8),
                       F.try_to_date(d.cast("string"), "yyyyMMdd"))
    assert df.filter(~F.equal_null(parse_int_date("d", "null"), by_format)).count() == 0


@pytest.mark.parametrize("mode", ["raise", "null"])
def test_null_amount_over_zero_is_null_in_both_modes(spark, mode):
    row = spark.createDataFrame([(None, 0, 0)], "s int, q int, p int")
    s, q, p = repair_measures("s", "q", "p", on_error=mode)
    got = row.select(s.alias("s"), q.alias("q"), p.alias("p")).first()
    assert (got.q, got.p) == (None, None)
