"""Per-key operators: newest row per key and validity periods of versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.relational import key_expr

_PICK = "__strata_pick"
_GROUP = "__strata_group"
_START = "__strata_start"
_ROW = "__strata_row"
_COPIES = "__strata_copies"
_LOT = "__strata_lot"
_LAST = "__strata_last"
_NEXT = "__strata_next"
_END = "__strata_end"
_BLOCK_GROUP = "__strata_block_group"
_BLOCK_START = "__strata_block_start"

#: Copies of one row that are rebuilt from one array.
COPIES_AT_ONCE = 10_000


def _descending_key(df: DataFrame, c: str) -> Column:
    """A value that sorts ascending in the opposite order of column ``c``."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, T.DateType):
        return -F.unix_date(F.col(c))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(F.col(c).cast("timestamp"))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return -F.col(c).cast("double")
    if isinstance(dtype, T.DecimalType):
        return -F.col(c)
    if isinstance(dtype, T.IntegralType):
        return -F.col(c).cast("decimal(20,0)")
    raise TypeError(f"latest_per_key orders by dates, timestamps or numbers, not {dtype}")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest_by: str,
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per key: the greatest ``newest_by``; a NULL loses to any value.

    Ties go to the row that sorts first by ``tiebreak`` (default: every other column in
    schema order), ascending with NULLs first; exact copies collapse into one row.

    This is an aggregate (``min`` of a row struct) rather than a ranking window, so each
    task first reduces its own rows per key and only one candidate per key and task
    crosses the shuffle: a key holding a large share of the rows costs no more than
    any other.
    """
    rest = [c for c in df.columns if c not in keys and c != newest_by]
    order = list(tiebreak) if tiebreak is not None else rest
    carried = order + [c for c in rest if c not in order]
    pick = F.struct(
        F.col(newest_by).isNull().alias("__missing"),
        _descending_key(df, newest_by).alias("__newest_desc"),
        *[F.col(c).alias(f"__t{i}") for i, c in enumerate(carried)],
        F.col(newest_by).alias("__newest"),
    )
    reduced = df.groupBy(*keys).agg(F.min(pick).alias(_PICK))
    out = {k: F.col(k) for k in keys}
    out[newest_by] = F.col(f"{_PICK}.__newest")
    for i, c in enumerate(carried):
        out[c] = F.col(f"{_PICK}.__t{i}")
    return reduced.select(*[out[c].alias(c) for c in df.columns])


def derive_validity(
    df: DataFrame,
    key: str,
    start: str,
    end: str,
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild each version's end date from the next version's start.

    Versions are grouped by ``key`` (compared ignoring letter case and trailing spaces
    for strings) and ordered by ``start`` (NULLs first), then ``tiebreak`` (default:
    every other column in schema order, the raw key and the stated end included)
    ascending with NULLs first. The end is the next version's start minus one day;
    the last version, or one followed by a NULL start, is open (NULL). Any stated end
    date is discarded.

    This equals ``lead(start)`` over the group, computed without putting a whole group
    into one task:

    * exact copies collapse into one row with a copy count (combined in each task);
    * per (key, start) block, only the block's last version is followed by a later
      start; every other version ends the day before its own start;
    * the next start is a ``lead`` over the distinct (key, start) blocks, whose number
      per key is bounded by the number of distinct dates, not by the rows;
    * the copies are rebuilt in lots of at most :data:`COPIES_AT_ONCE`, so a row repeated
      any number of times needs no long array; of the copies of a block's last version, one
      takes the next start and the others end the day before their own start.
    """
    rest = [c for c in df.columns if c != start]
    order = list(tiebreak) if tiebreak is not None else rest
    carried = order + [c for c in rest if c not in order]
    row = F.struct(*[F.col(c).alias(f"__t{i}") for i, c in enumerate(carried)])
    versions = (
        df.select(key_expr(df, key).alias(_GROUP), F.col(start).alias(_START), row.alias(_ROW))
        .groupBy(_GROUP, _START, _ROW)
        .agg(F.count(F.lit(1)).alias(_COPIES))
    )
    blocks = (
        versions.groupBy(_GROUP, _START)
        .agg(F.max(_ROW).alias(_LAST))
        .withColumn(_NEXT, F.lead(_START).over(
            Window.partitionBy(_GROUP).orderBy(F.col(_START).asc_nulls_first())))
        .select(F.col(_GROUP).alias(_BLOCK_GROUP), F.col(_START).alias(_BLOCK_START), _LAST, _NEXT)
    )
    joined = versions.join(
        blocks,
        versions[_GROUP].eqNullSafe(blocks[_BLOCK_GROUP]) & versions[_START].eqNullSafe(blocks[_BLOCK_START]),
    )
    day_before = F.date_sub(F.col(_START), 1)
    lots = joined.withColumn(_LOT, F.explode(F.sequence(F.lit(0), F.floor((F.col(_COPIES) - 1) / COPIES_AT_ONCE))))
    size = F.least(F.lit(COPIES_AT_ONCE), F.col(_COPIES) - F.col(_LOT) * COPIES_AT_ONCE).cast("int")
    ends = F.when(
        F.col(_ROW).eqNullSafe(F.col(_LAST)) & (F.col(_LOT) == 0),
        F.concat(F.array_repeat(day_before, size - 1), F.array(F.date_sub(F.col(_NEXT), 1))),
    ).otherwise(F.array_repeat(day_before, size))
    expanded = lots.select(_START, _ROW, F.explode(ends).alias(_END))
    position = {c: i for i, c in enumerate(carried)}
    out = []
    for c in df.columns:
        if c == start:
            out.append(F.col(_START).alias(c))
        elif c == end:
            out.append(F.col(_END).alias(c))
        else:
            out.append(F.col(f"{_ROW}.__t{position[c]}").alias(c))
    return expanded.select(*out)
