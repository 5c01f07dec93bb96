"""Cleansing rules as Column expressions.

Every function takes and returns ``pyspark.sql.Column`` objects (or column names),
so a whole table's cleansing is one ``select`` that Catalyst compiles into a single
code-generated projection: no shuffle, no Python worker.

Text trimming removes U+0020 spaces only; tabs and other whitespace are data.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

OnError = Literal["raise", "null"]

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Remove leading and trailing spaces (U+0020 only)."""
    return F.trim(_col(c))


def normalize_key(c: Column | str) -> Column:
    """Trim and upper-case an identifier: ``upper(trim(c))``."""
    return F.upper(F.trim(_col(c)))


def match_key(c: Column | str) -> Column:
    """Comparison form of a string key: equal keys ignore letter case and trailing spaces.

    Joins, anti joins and groupings on business keys use this form on both sides, so
    ``'AA-bb-p1  '`` and ``'aa-BB-P1'`` are the same key while the stored values keep
    their original text.
    """
    return F.upper(F.rtrim(_col(c)))


def _grouped(mapping: Mapping[str, str]) -> dict[str, list[str]]:
    """Invert ``code -> label`` into ``label -> [codes]``, keeping first-seen order."""
    by_label: dict[str, list[str]] = {}
    for code, label in mapping.items():
        by_label.setdefault(label, []).append(code)
    return by_label


def decode(c: Column | str, mapping: Mapping[str, str], default: str = "Unknown") -> Column:
    """Map codes to labels after ``upper(trim(c))``; anything else, NULL included, is ``default``.

    ``mapping`` is ``{code: label}`` with upper-case codes, e.g. ``{"F": "Female"}``.
    """
    norm = normalize_key(c)
    expr = None
    for label, codes in _grouped(mapping).items():
        cond = norm.isin(codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def standardize(c: Column | str, mapping: Mapping[str, str], blank: str = "Unknown") -> Column:
    """Like :func:`decode`, but unmapped values pass through trimmed with their case kept.

    Only an empty (after trimming) or NULL value takes ``blank``.
    """
    norm = normalize_key(c)
    expr = F.when(norm.isNull() | (norm == F.lit("")), F.lit(blank))
    for label, codes in _grouped(mapping).items():
        expr = expr.when(norm.isin(codes), F.lit(label))
    return expr.otherwise(trim_text(c))


def remap_key(c: Column | str, overrides: Mapping[str, str]) -> Column:
    """Normalize a key with ``upper(trim(c))``, then replace known wrong ids."""
    norm = normalize_key(c)
    expr = None
    for wrong, right in overrides.items():
        cond = norm == F.lit(wrong)
        expr = F.when(cond, F.lit(right)) if expr is None else expr.when(cond, F.lit(right))
    return norm if expr is None else expr.otherwise(norm)


def split_category(c: Column | str, width: int = 5) -> Column:
    """Category id of a product key: its first ``width`` characters with ``-`` read as ``_``."""
    return F.replace(F.substring(_col(c), 1, width), F.lit("-"), F.lit("_"))


def product_number(c: Column | str, start: int = 7) -> Column:
    """Product number of a product key: the characters from position ``start`` on.

    Empty when the key is shorter; no trimming.
    """
    return F.substr(_col(c), F.lit(start))


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any letter case; otherwise keep ``c`` exactly."""
    col = _col(c)
    return F.when(
        F.upper(F.substring(col, 1, len(prefix))) == F.lit(prefix.upper()),
        F.substr(col, F.lit(len(prefix) + 1)),
    ).otherwise(col)


def strip_separator(c: Column | str, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``; nothing else changes."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def fill_default(c: Column | str, value) -> Column:
    """Replace NULL with ``value``; every other value, negative ones included, is kept."""
    return F.coalesce(_col(c), F.lit(value))


def parse_int_date(c: Column | str, on_error: OnError = "raise", name: str | None = None) -> Column:
    """Turn a ``yyyyMMdd`` integer into a date.

    NULL, 0, or a value whose decimal text is not 8 characters long gives NULL. A value
    that passes that test but spells no calendar date (``20230231``, ``-2023011``)
    fails the job with ``on_error="raise"`` and gives NULL with ``on_error="null"``.

    The digits are split with integer arithmetic, which is about three times cheaper than a
    date-format parse. The expression is kept short, as a filter on several dates repeats it
    and the JVM doesn't compile methods beyond 8,000 bytes.
    """
    if on_error not in ("raise", "null"):
        raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")
    v, zero = _col(c), F.lit(0)
    year = F.call_function("div", v, F.lit(10_000)).cast("int")
    month = (F.call_function("div", v, F.lit(100)) % F.lit(100)).cast("int")
    day = (v % F.lit(100)).cast("int")
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)  # NULL if there is no such day
    parsed = F.when(v.between(F.lit(10_000_000), F.lit(99_999_999)), midnight.cast("date"))
    if on_error == "null":
        return parsed
    eight_characters = v.between(F.lit(10_000_000), F.lit(99_999_999)) | v.between(F.lit(-9_999_999), F.lit(-1_000_000))
    impossible = F.raise_error(F.concat(F.lit(f"impossible {name or 'date'}: "), v.cast("string"))).cast("date")
    return F.coalesce(parsed, F.when(eight_characters, impossible))


def null_outside(c: Column | str, lo, hi) -> Column:
    """Keep values within ``[lo, hi]`` (both bounds valid); anything outside becomes NULL."""
    col = _col(c)
    return F.when(col.between(F.lit(lo), F.lit(hi)), col)


def _fit_int(value: Column, on_error: OnError, what: str) -> Column:
    """Narrow a bigint result to int: NULL or an error when it does not fit."""
    fits = value.between(F.lit(_INT_MIN), F.lit(_INT_MAX))
    if on_error == "null":
        return F.when(fits, value.cast("int"))
    return (
        F.when(value.isNotNull() & ~fits,
               F.raise_error(F.lit(f"{what} does not fit in int")).cast("int"))
        .otherwise(value.cast("int"))
    )


def repair_measures(
    amount: Column | str,
    quantity: Column | str,
    price: Column | str,
    on_error: OnError = "raise",
) -> tuple[Column, Column, Column]:
    """Repair a sales line's amount, quantity and price from the raw values.

    All three read the raw row, never each other's results, so use the returned
    columns in one ``select``:

    * amount = ``|qty| * |price|`` when the amount is NULL, ``<= 0`` or differs from
      ``qty * price`` (an unknown comparison keeps the amount), else the amount;
    * quantity = ``|amount| div |price|`` when it is NULL or ``<= 0``, else kept;
    * price = ``|amount| div |qty|`` when it is NULL or ``<= 0``, else kept.

    Products are computed in 64 bits, so the consistency test cannot overflow. A zero
    divisor, or a result beyond the int range, fails the job with ``on_error="raise"``
    and gives NULL with ``on_error="null"``. NULL operands give NULL.
    """
    if on_error not in ("raise", "null"):
        raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")
    s, q, p = (_col(x).cast("long") for x in (amount, quantity, price))
    inconsistent = F.coalesce(s != q * p, F.lit(False))
    bad_amount = s.isNull() | (s <= F.lit(0)) | inconsistent
    new_amount = F.when(bad_amount, F.abs(q) * F.abs(p)).otherwise(s)
    new_qty = F.when(q.isNull() | (q <= F.lit(0)),
                     _truncating_div(F.abs(s), F.abs(p), on_error, "quantity")).otherwise(q)
    new_price = F.when(p.isNull() | (p <= F.lit(0)),
                       _truncating_div(F.abs(s), F.abs(q), on_error, "price")).otherwise(p)
    return (
        _fit_int(new_amount, on_error, "repaired amount"),
        _fit_int(new_qty, on_error, "repaired quantity"),
        _fit_int(new_price, on_error, "repaired price"),
    )


def _truncating_div(num: Column, den: Column, on_error: OnError, what: str) -> Column:
    """``num div den`` for non-negative bigints; a zero divisor gives NULL or, for a
    known ``num``, fails the job.

    The remainder is subtracted first, so the quotient is an exact multiple and the
    division is exact for any operand below 2**53.
    """
    quotient = ((num - num % den) / den).cast("long")
    if on_error == "null":
        return F.when(den != F.lit(0), quotient)
    return F.when(
        num.isNotNull() & (den == F.lit(0)),
        F.raise_error(F.lit(f"zero divisor while repairing {what}")).cast("long"),
    ).otherwise(quotient)


def prefer_source(primary: Column | str, fallback: Column | str, unknown: str = "Unknown") -> Column:
    """The primary value unless it is ``unknown`` or NULL; then the fallback; then ``unknown``."""
    return F.coalesce(F.nullif(_col(primary), F.lit(unknown)), _col(fallback), F.lit(unknown))
