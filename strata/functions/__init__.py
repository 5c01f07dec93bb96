"""Column functions: every rule here is a built-in Spark expression, so it stays
inside whole-stage code generation and never leaves the JVM."""

from strata.functions.cleanse import (
    decode,
    fill_default,
    match_key,
    normalize_key,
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
    trim_text,
)

__all__ = [
    "decode",
    "fill_default",
    "match_key",
    "normalize_key",
    "null_outside",
    "parse_int_date",
    "prefer_source",
    "product_number",
    "remap_key",
    "repair_measures",
    "split_category",
    "standardize",
    "strip_prefix",
    "strip_separator",
    "trim_text",
]
