"""Work over shards: runs of whole documents, in table order, of bounded length.

A shard fits in one task with everything found in it, however large the table. Counts over
the whole corpus go back to the documents by shard: each shard asks once for every key that
its documents hold, so a key in a third of all documents moves once per shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

#: A shard ends with the document that brings it to this many characters.
SHARD_CHARS = 16_000_000
#: Rows that go to Spark at once; they may hold long lists.
BATCH_ROWS = 2_000


def map_shards(texts: DataFrame, rows_of: Callable[[int, list, list[str]], Iterator[tuple]], schema: str,
               shard_chars: int = SHARD_CHARS) -> DataFrame:
    """Map whole shards of ``texts`` (an id and a text column): ``rows_of`` gets a shard's number,
    ids and texts and yields output tuples in the order of ``schema``. Numbers are unique, not
    consecutive, and stay the same when a task runs again over the same files."""
    target = texts.sparkSession.createDataFrame([], schema).schema
    arrow = to_arrow_schema(target)

    def shards(stream: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list, list[str]]]:
        shard, ids, found, chars = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in stream:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(doc_id)
                found.append(text)
                chars += len(text)
                if chars >= shard_chars:
                    yield shard, ids, found
                    shard, ids, found, chars = shard + 1, [], [], 0
        if ids:
            yield shard, ids, found

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(stream):
            out = []
            for row in rows_of(*shard):
                out.append(row)
                if len(out) == BATCH_ROWS:
                    yield pack(out)
                    out = []
            if out:
                yield pack(out)

    return texts.mapInArrow(batches, target)


def join_totals(rows: DataFrame, keys: Column, totals: DataFrame, finish: Callable[[pa.Table, pa.Table], pa.Table],
                schema: str) -> DataFrame:
    """Finish the ``rows`` of each shard with the corpus totals of the keys they hold.

    ``keys`` is the list column of ``rows`` with a document's keys; ``totals`` has one row per
    ``key``. ``finish`` gets a shard's rows and, as a second table, the totals of its keys.
    """
    asked = rows.select(F.col("shard").alias("asked_by"), F.explode(keys).alias("key")).distinct()
    known = asked.join(totals, "key")
    return rows.groupBy("shard").cogroup(known.groupBy("asked_by")).applyInArrow(finish, schema)
