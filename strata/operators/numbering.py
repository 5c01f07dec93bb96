"""Dense surrogate keys 1..N in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead:

1. range-partition the rows on the full ordering and sort within each partition
   (Spark samples the ordering to choose balanced, ordered ranges);
2. checkpoint the result to the shared checkpoint folder, which fixes each row's
   partition and position, so a lost executor recomputes nothing differently;
3. count the rows of each partition (one small row per partition reaches the driver)
   and turn the counts into running offsets;
4. the key is the partition's offset plus the row's position within the partition,
   read from ``monotonically_increasing_id`` (partition index in the upper bits,
   position in the lower 33 bits).

Exact duplicates of the full ordering are interchangeable, so any placement of them
gives the same set of rows and keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

_POSITION_BITS = 33


def _orders(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str,
                partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add a bigint column ``name`` numbering the rows 1..N in ``order``.

    Strings in ``order`` sort ascending with NULLs first; pass Columns for other
    directions. Returns the numbered DataFrame (first column ``name``) and N, so a
    caller can size later joins against it without counting again.
    """
    checkpoint_dir(df.sparkSession)
    sort_exprs = _orders(order)
    ranged = (
        df.repartitionByRange(partitions, *sort_exprs) if partitions
        else df.repartitionByRange(*sort_exprs)
    )
    fixed = ranged.sortWithinPartitions(*sort_exprs).checkpoint(eager=True)
    sizes = {
        row["p"]: row["n"]
        for row in fixed.groupBy(F.spark_partition_id().alias("p"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    n_parts = max(sizes) + 1 if sizes else 0
    offsets, total = [], 0
    for p in range(n_parts):
        offsets.append(total)
        total += sizes.get(p, 0)
    row_id = F.monotonically_increasing_id()
    part = F.shiftright(row_id, _POSITION_BITS)
    position = row_id.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets or [0]]),
                          (part + 1).cast("int"))
    keyed = fixed.select((offset + position + F.lit(1)).cast("long").alias(name), *fixed.columns)
    return keyed, total
