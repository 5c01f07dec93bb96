"""Relational operators: lookups, null-aware anti joins, counting, profiling.

String business keys are compared in :func:`strata.functions.match_key` form on both
sides (letter case and trailing spaces ignored); numeric keys compare as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.cleanse import match_key

_JOIN_KEY = "__strata_join_key"
_JOIN_SALT = "__strata_join_salt"

# Lookup tables at or below this many rows are shipped whole to every task, so the
# big side of the join is never shuffled. Above it the join is a shuffle join, which
# adaptive execution splits where a key is hot.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


def key_expr(df: DataFrame, c: Column | str) -> Column:
    """The comparison form of a key column of ``df``: ``match_key`` for strings."""
    if isinstance(c, str):
        is_string = isinstance(df.schema[c].dataType, T.StringType)
        return match_key(df[c]) if is_string else df[c]
    is_string = isinstance(df.select(c).schema.fields[0].dataType, T.StringType)
    return match_key(c) if is_string else c


def split_key(df: DataFrame, c: str, parts: Mapping[str, Column]) -> DataFrame:
    """Replace key column ``c`` by named parts computed from it, e.g.
    ``{"cat_id": split_category(...), "prd_key": product_number(...)}``; the parts take
    the key's position."""
    out = []
    for name in df.columns:
        if name == c:
            out.extend(col.alias(part) for part, col in parts.items())
        elif name not in parts:
            out.append(F.col(name))
    return df.select(*out)


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Remove rows that have no business key."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.filter(cond)


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Rows whose validity is still open (NULL end)."""
    return df.filter(F.col(end).isNull())


def fits_broadcast(df: DataFrame, max_rows: int | None, known_rows: int | None = None) -> bool | None:
    """Whether ``df`` holds at most ``max_rows`` rows (counted unless ``known_rows`` is
    given); ``None`` when no limit is set and the optimizer should decide."""
    if max_rows is None:
        return None
    rows = known_rows if known_rows is not None else df.count()
    return rows <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS,
                      known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcasting only if it holds at most ``max_rows`` rows.

    The size is checked, never assumed: ``known_rows`` is used when the caller already
    knows the count, else the rows are counted. ``max_rows=None`` leaves the choice to
    the optimizer's own size estimate.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, known_rows) else df


# Rows whose join key is NULL can never match; in a shuffle join they are spread over
# this many partitions instead of all hashing to the one that holds NULL.
NULL_KEY_SPREAD = 64

# In a shuffle join, a key holding at least this share of the big side's rows is hot:
# its rows are spread over HOT_KEY_SPREAD partitions and its lookup rows copied to each.
HOT_KEY_SHARE = 0.01
HOT_KEY_SPREAD = 32


def hot_keys(df: DataFrame, keys: Sequence[str], share: float = HOT_KEY_SHARE) -> dict[str, list]:
    """Per key column, in comparison form, the keys holding at least ``share`` of the rows, in
    one pass (Spark's frequent-items sketch: every such key is found, a few others may be
    too). At most about ``1 / share`` keys each; NULL is left out."""
    # One-element lists, as the sketch takes no NULL.
    found = df.select(*[F.array(key_expr(df, k)).alias(k) for k in keys]).stat.freqItems(list(keys), share).first()
    return {k: [item[0] for item in items or [] if item[0] is not None] for k, items in zip(keys, found or [])}


def _salted_join(df: DataFrame, lookup: DataFrame, left_key: Column, right_key: Column,
                 how: str, hot: list) -> DataFrame:
    """Shuffle join on the key plus a salt: NULL keys and hot keys are spread by a hash
    of the row, and lookup rows of hot keys are copied once per salt value."""
    row_hash = F.xxhash64(*df.columns)
    is_hot = left_key.isin(hot) if hot else F.lit(False)
    salt = (
        F.when(left_key.isNull(), F.pmod(row_hash, F.lit(NULL_KEY_SPREAD)))
        .when(is_hot, F.pmod(row_hash, F.lit(HOT_KEY_SPREAD)))
        .otherwise(F.lit(0))
    )
    # Two plain columns, as they take less room in the shuffle than a struct.
    left = df.withColumn(_JOIN_KEY, left_key).withColumn(_JOIN_SALT, salt.cast("int"))
    right_hot = right_key.isin(hot) if hot else F.lit(False)
    salts = F.when(right_hot, F.sequence(F.lit(0), F.lit(HOT_KEY_SPREAD - 1))).otherwise(F.array(F.lit(0)))
    right = (lookup.filter(right_key.isNotNull()).withColumn(_JOIN_KEY, right_key)
             .withColumn(_JOIN_SALT, F.explode(salts)))
    return left.join(right, on=[_JOIN_KEY, _JOIN_SALT], how=how).drop(_JOIN_KEY, _JOIN_SALT)


def enrich(
    df: DataFrame,
    lookup: DataFrame,
    left_on: str,
    right_on: str,
    how: str = "left",
    broadcast_max_rows: int | None = None,
    lookup_rows: int | None = None,
    hot: list | None = None,
) -> DataFrame:
    """Join attribute columns of ``lookup`` onto ``df`` where ``left_on`` matches ``right_on``.

    A left join by default: rows without a match keep NULL attributes, and a key that
    repeats in the lookup gives one row per match. The lookup's key column is kept;
    other column names must not clash with ``df``'s.

    With a row limit, a lookup within it is broadcast. One over it is joined by
    shuffling both sides; then, for a left or inner join, rows of ``df`` with a NULL
    key (which match nothing) and rows with a hot key (see :func:`hot_keys`) are spread
    over many partitions by a hash of the row, and the lookup rows of hot keys are
    copied to each, so no key sends a large share of the rows to one task. ``hot`` names
    the hot keys if the caller has found them already.
    """
    broadcast = fits_broadcast(lookup, broadcast_max_rows, lookup_rows)
    left_key, right_key = key_expr(df, left_on), key_expr(lookup, right_on)
    if broadcast is False and how in ("left", "inner"):
        hot = hot_keys(df, [left_on]).get(left_on, []) if hot is None else hot
        return _salted_join(df, lookup, left_key, right_key, how, hot)
    left = df.withColumn(_JOIN_KEY, left_key)
    right = lookup.withColumn(_JOIN_KEY, right_key)
    if broadcast:
        right = F.broadcast(right)
    return left.join(right, on=_JOIN_KEY, how=how).drop(_JOIN_KEY)


def lookup_keys(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    surrogate: str,
    broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS,
    dim_rows: int | None = None,
    hot: list | None = None,
) -> DataFrame:
    """Add ``dim``'s surrogate key to each fact row by its natural key.

    Orphan facts stay with a NULL key; a natural key that repeats in the dimension
    gives one fact row per dimension row. Only the two key columns of the dimension
    travel, and the dimension is broadcast when its checked size allows.
    """
    slim = dim.select(F.col(dim_key).alias("__dim_natural"), F.col(surrogate))
    return enrich(fact, slim, fact_key, "__dim_natural", "left",
                  broadcast_max_rows, dim_rows, hot).drop("__dim_natural")


def not_in(df: DataFrame, key: Column | str, other: DataFrame, other_key: Column | str) -> DataFrame:
    """Rows of ``df`` whose key is ``NOT IN`` the keys of ``other``, with SQL semantics.

    * ``other`` empty: every row is returned, NULL keys included;
    * ``other`` holds a NULL key: nothing is returned;
    * otherwise rows whose key is NULL or matches are removed.

    A one-row summary of ``other`` (row and NULL counts), a subquery of the same job, picks the
    case; the membership test itself is a ``left_anti`` join against the distinct keys of
    ``other`` (reduced in each task first), which may be a shuffle join: Spark's own null-aware
    ``NOT IN`` would always broadcast ``other``, whatever its size.
    """
    keys = other.select(key_expr(other, other_key).alias(_JOIN_KEY))
    missing = F.col(_JOIN_KEY).isNull()
    state = keys.agg(F.when(F.count(F.lit(1)) == 0, "empty").when(F.count_if(missing) > 0, "null").otherwise(
        "keys")).scalar()
    left = df.withColumn(_JOIN_KEY, key_expr(df, key))
    return (
        left.filter((state == "empty") | ((state == "keys") & ~missing))
        .join(keys.distinct(), on=_JOIN_KEY, how="left_anti")
        .drop(_JOIN_KEY)
    )


def count_by(df: DataFrame, keys: Sequence[Column | str], name: str = "row_count") -> DataFrame:
    """Rows per key, NULL being one group. Partial counts are combined before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The value domain of one or more columns, NULL included, compared exactly."""
    return df.select(*cols).distinct()
