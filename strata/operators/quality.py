"""Data-quality checks. Each returns a DataFrame of violations (empty means pass) or,
for the previews and profiles, the rows a person reads to judge a rule."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import repair_measures, trim_text
from strata.operators.relational import count_by, not_in


def check_primary_key(df: DataFrame, keys: Sequence[str], name: str = "row_count") -> DataFrame:
    """Keys that repeat, and the NULL key if it occurs at all, with their row counts."""
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    return count_by(df, list(keys), name).filter((F.col(name) > 1) | any_null)


def padded(c: str) -> Column:
    """Text that differs from its trimmed form (U+0020 only); NULL passes, as in every rule."""
    return F.col(c) != trim_text(c)


def missing_or_negative(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) < 0)


def wrong_int_date(c: str, lo: int = 19000101, hi: int = 20500101) -> Column:
    """``yyyyMMdd`` integers that are <= 0, not 8 characters long, or outside ``[lo, hi]``."""
    v = F.col(c)
    return (v <= 0) | (F.length(v.cast("string")) != 8) | (v > hi) | (v < lo)


def suspect_measures(amount: str, qty: str, price: str) -> Column:
    """Measures that are NULL, <= 0 or inconsistent."""
    s, q, p = F.col(amount), F.col(qty), F.col(price)
    return (F.coalesce(wrong_amount(amount, qty, price), F.lit(False))
            | s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0))


def wrong_amount(amount: str, qty: str, price: str) -> Column:
    s, q, p = (F.col(x).cast("long") for x in (amount, qty, price))
    return s != q * p


def wrong_key_format(c: str, length: int, bad_prefix: str) -> Column:
    v = F.col(c)
    return F.upper(v).startswith(bad_prefix.upper()) | (F.length(F.rtrim(v)) != length)


def check_whitespace(df: DataFrame, c: str, distinct: bool = False) -> DataFrame:
    """Values that differ from their trimmed form (U+0020 only), compared exactly."""
    out = df.filter(padded(c)).select(c)
    return out.distinct() if distinct else out


def check_non_negative(df: DataFrame, c: str) -> DataFrame:
    """Negative or NULL values; zero passes."""
    return df.filter(missing_or_negative(c)).select(c)


def check_date_order(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows that end before they start; a NULL in either passes."""
    return df.filter(F.col(end) < F.col(start))


def check_int_date(df: DataFrame, c: str, lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """``yyyyMMdd`` integers that are <= 0, not 8 characters long, or outside ``[lo, hi]``.

    A NULL passes; zero is shown as NULL. Whether the value spells a real date plays
    no part.
    """
    return df.filter(wrong_int_date(c, lo, hi)).select(F.nullif(F.col(c), F.lit(0)).alias(c))


def check_date_range(df: DataFrame, c: str, lo, hi) -> DataFrame:
    """Dates before ``lo`` or after ``hi`` (both bounds pass), newest first; NULL passes."""
    v = F.col(c)
    return df.filter((v < F.lit(lo)) | (v > F.lit(hi))).select(c).orderBy(v.desc())


def preview_repairs(df: DataFrame, amount: str, qty: str, price: str, on_error="null") -> DataFrame:
    """Rows whose raw measures are NULL, <= 0 or inconsistent, shown repaired, sorted by them."""
    new_s, new_q, new_p = repair_measures(amount, qty, price, on_error)
    return (
        df.filter(suspect_measures(amount, qty, price))
        .select(new_s.alias(amount), new_q.alias(qty), new_p.alias(price))
        .orderBy(F.col(amount).asc_nulls_first(), F.col(qty).asc_nulls_first(),
                 F.col(price).asc_nulls_first())
    )


def check_amount(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Rows where amount differs from quantity times price; any NULL passes."""
    return df.filter(wrong_amount(amount, qty, price))


def preview_mapping(df: DataFrame, c: str, rule: Callable[[Column], Column], name: str) -> DataFrame:
    """Distinct pairs of raw value and the value ``rule`` turns it into."""
    return df.select(F.col(c), rule(F.col(c)).alias(name)).distinct()


def check_key_format(df: DataFrame, c: str, length: int, bad_prefix: str) -> DataFrame:
    """Keys that start with ``bad_prefix`` (any case) or whose length, ignoring trailing
    spaces, is not ``length``. NULL passes."""
    return df.filter(wrong_key_format(c, length, bad_prefix)).select(c)


def check_references(df: DataFrame, key: Column | str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose key is ``NOT IN`` the parent's keys (SQL semantics, see ``not_in``)."""
    return not_in(df, key, parent, parent_key)


def check_key_coverage(left: DataFrame, left_key: str, right: DataFrame, right_key: str,
                       left_side: str = "left", right_side: str = "right") -> DataFrame:
    """Keys of either side that the other side lacks, as ``(side, key)`` rows.

    Each direction is a ``NOT IN`` test with SQL's NULL rules (see ``not_in``).
    """
    unused = not_in(left, left_key, right, right_key).select(
        F.lit(left_side).alias("side"), F.col(left_key).cast("string").alias("key"))
    unknown = not_in(right, right_key, left, left_key).select(
        F.lit(right_side).alias("side"), F.col(right_key).cast("string").alias("key"))
    return unused.unionByName(unknown)


def check_orphans(fact: DataFrame, key: str) -> DataFrame:
    """Fact rows that found no dimension row (NULL surrogate key)."""
    return fact.filter(F.col(key).isNull())
