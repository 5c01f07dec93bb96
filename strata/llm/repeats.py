"""Removing long passages that occur more than once, by comparing hashes of windows in buckets.

No suffixes are sorted: only whether two of them tie matters here, not their order. Two suffixes tie if they share their first :data:`WINDOW` bytes, and a tie makes those bytes
repeated. Comparing every suffix that far would move each text hundreds of times, so only a
cover sample is named: positions such that two tying suffixes always have one at the same
small distance. A difference cover has that property for all pairs of suffixes. Here only
tying ones matter, so the sample is taken by content, the least 8-byte hash within
:data:`REACH` bytes, which needs one position in 64 instead of one in 12.

The name of a sample position is a hash of the bytes that all suffixes before it share. It
is their bucket, and buckets are resolved one by one:

* a bucket with one name has one suffix, or a stretch without a tie;
* if a bucket's stretches are the same from end to end, all of their suffixes tie;
* only where they differ, around the ends of a repeated passage, are suffixes told apart
  one by one, each by the name of its whole window.

Names are 64-bit hashes within a bucket of another 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from strata.llm.common import map_rows, written

WINDOW, REACH = 400, 128
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sample_positions(data: bytes, window: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of suffixes with the same sample position: first and last start, position."""
    starts = len(data) - window + 1
    if starts < 1:
        none = np.zeros(0, np.int64)
        return none, none, none
    grams = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)) * _MULTIPLIER
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least[:starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.flatnonzero(at[1:] != at[:-1]) + 1
    first = np.concatenate([[0], change])
    return first, np.concatenate([change - 1, [starts - 1]]), at[first]


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id and text, with a key that tells rows with a null or repeated id apart."""
    text = F.coalesce(docs[text_col], F.lit(""))
    return docs.select(F.xxhash64(docs[id_col], text).alias("doc"), docs[id_col].alias("doc_id"), text.alias("text"))


def _stretches(texts: DataFrame, window: int, reach: int) -> DataFrame:
    """bucket, name, doc, start, n (suffixes) and times of every stretch of every text.

    A stretch that its own text repeats is listed once in its bucket, as two; its other
    occurrences are known to tie and go to a bucket of the document's own. So a bucket
    holds no more rows than there are documents and names in it.
    """
    from xxhash import xxh3_64_intdigest as name

    shared = window - reach + 1
    schema = StructType([StructField(c, LongType()) for c in ("bucket", "name", "doc")]
                        + [StructField(c, IntegerType()) for c in ("start", "n", "times")])

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for doc, text in zip(*[c.to_pylist() for c in batch.columns]):
                data = text.encode("utf-8", "surrogatepass")
                first, last, at = sample_positions(data, window, reach)
                if not len(first):
                    continue
                lead = (at - first).tolist()
                buckets = np.array([name(data[p:p + shared]) for p in at.tolist()], np.uint64).view(np.int64)
                names = np.array([name(data[a:b + window], seed=c) for a, b, c in zip(
                    first.tolist(), last.tolist(), lead)], np.uint64).view(np.int64)
                _, one, which, times = np.unique(buckets ^ names * 3, return_index=True, return_inverse=True,
                                                 return_counts=True)
                times = np.minimum(times, 2)[which]
                again = np.ones(len(first), bool)
                again[one] = False
                buckets[again] = names[again] = doc
                yield pa.RecordBatch.from_arrays([
                    pa.array(buckets), pa.array(names), pa.array(np.full(len(first), doc)),
                    pa.array(first.astype(np.int32)), pa.array((last - first + 1).astype(np.int32)),
                    pa.array(times.astype(np.int32))],
                    names=schema.names)

    return texts.select("doc", "text").mapInArrow(batches, schema)


def _windows(texts: DataFrame, open_stretches: DataFrame, window: int) -> DataFrame:
    """bucket, name, doc and start of every suffix in the given stretches."""
    from xxhash import xxh3_64_intdigest as name

    def rows(cols: list) -> Iterator[tuple]:
        for doc, _, text, stretches in zip(*cols):
            data = text.encode("utf-8", "surrogatepass")
            for s in stretches:
                for i in range(s["start"], s["start"] + s["n"]):
                    value = name(data[i:i + window])
                    yield s["bucket"], value - (value >> 63 << 64), doc, i

    wanted = open_stretches.groupBy("doc").agg(F.collect_list(F.struct("bucket", "start", "n")).alias("stretches"))
    # All columns, as in the join that cuts the texts: Spark then shuffles them once for both.
    return map_rows(texts.join(wanted, "doc"), rows, "bucket bigint, name bigint, doc bigint, start int")


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(starts) - 1]])
    return list(zip(starts[new].tolist(), ends[last].tolist()))


def remove_repeats(docs: DataFrame, window: int = WINDOW, reach: int = REACH, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Remove each byte that lies in a ``window``-byte string which also starts elsewhere.

    Texts are UTF-8 bytes, a null text has none, strings never cross documents, and overlapping
    occurrences count. All occurrences go, the first one too. Returns doc_id, n_bytes,
    n_removed, spans (start and end of each removed run) and kept, the remaining bytes. A row
    that is repeated repeats its whole text; an empty table gives no rows.
    """
    if window < reach + 8:
        raise ValueError("window must exceed reach by 8 bytes or more")
    texts = _keyed(docs, id_col, text_col)
    bucket, name = Window.partitionBy("bucket"), Window.partitionBy("bucket", "name")
    shared = written(_stretches(texts, window, reach).withColumns({
        "rows": F.sum("times").over(bucket), "alike": F.sum("times").over(name),
        "nth": F.row_number().over(name.orderBy("doc", "start")),
    }).filter("rows > 1"), "shared")
    tied = shared.filter("alike > 1").select("doc", "start", "n")
    # In a bucket of several names, the first stretch of each stands for all that are like it.
    windows = _windows(texts, shared.filter("alike < rows AND nth = 1"), window)
    single = windows.withColumn("rows", F.count(F.lit(1)).over(name)).filter("rows > 1").select(
        "doc", "start", F.lit(1).alias("n"))
    spans = tied.union(single).groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("found"))

    def cut(cols: list) -> Iterator[tuple]:
        for doc_id, text, found in zip(*cols):
            data = text.encode("utf-8", "surrogatepass")
            merged = []
            if found:
                starts = np.array([s["start"] for s in found])
                merged = merge_spans(starts, starts + np.array([s["n"] for s in found]) - 1 + window)
            edges = [0, *(x for span in merged for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            yield (doc_id, len(data), len(data) - len(kept), [{"start": a, "end": b} for a, b in merged], kept)

    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_rows(texts.join(spans, "doc", "left").select("doc_id", "text", "found"), cut,
                    f"doc_id {kind}, n_bytes bigint, n_removed bigint, spans array<struct<start: int, end: int>>, "
                    "kept binary")
