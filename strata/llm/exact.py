"""Exact deduplication by content-defined chunk recipes.

Each text is cut where its own bytes say so, each chunk gets a digest as its identifier,
and the ordered list of identifiers is the text's recipe. Texts are equal when their recipes
are: only recipes are grouped and joined, never the long texts. The identifiers are verified
against the chunks' bytes, of which each task sends every distinct one once. If two different
chunks share a digest, all recipes are made again with longer digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import keep_rows, map_rows, row_key, text_rows, written

#: A cut falls after 8 bytes whose hash has this many leading zero bits: about every 2 KB.
CUT_BITS = 11
MAX_CHUNK = 16_384
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunks_of(data: bytes) -> list[bytes]:
    """``data`` cut at content-defined places, and after :data:`MAX_CHUNK` bytes without one."""
    if len(data) <= 8:
        return [data] if data else []
    windows = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    cuts = np.flatnonzero((windows * _MULTIPLIER) >> np.uint64(64 - CUT_BITS) == 0) + 8
    out, start = [], 0
    for end in [*cuts.tolist(), len(data)]:
        while end - start > MAX_CHUNK:
            out.append(data[start:start + MAX_CHUNK])
            start += MAX_CHUNK
        if end > start:
            out.append(data[start:end])
            start = end
    return out


def normalised(text: str) -> bytes:
    """UTF-8 with A to Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower()


def _digest(chunk: bytes, size: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=size).digest()


def recipes(docs: DataFrame, digest_bytes: int) -> DataFrame:
    """doc_id, key (of the row), text_sha256 and the recipe (its chunks' digests, joined in order)."""
    def rows(cols: list) -> Iterator[tuple]:
        for doc_id, text, key in zip(*cols):
            data = normalised(text)
            recipe = b"".join(_digest(c, digest_bytes) for c in chunks_of(data))
            yield doc_id, key, hashlib.sha256(data).hexdigest(), recipe

    keyed = docs.withColumn("key", row_key(docs["doc_id"], docs["text"]))
    kind = keyed.schema["doc_id"].dataType.simpleString()
    return map_rows(keyed, rows, f"doc_id {kind}, key string, text_sha256 string, recipe binary")


def _digests_are_unique(docs: DataFrame, digest_bytes: int) -> bool:
    """Whether no two different chunks share a digest, by comparing the chunks themselves."""
    def rows(cols: list) -> Iterator[tuple]:
        sent = set()
        for text in cols[1]:
            for chunk in chunks_of(normalised(text)):
                if chunk not in sent:
                    sent.add(chunk)
                    yield _digest(chunk, digest_bytes), chunk

    chunks = map_rows(docs, rows, "digest binary, chunk binary")
    shared = chunks.groupBy("digest").agg(F.count_distinct("chunk").alias("n")).filter("n > 1")
    return shared.isEmpty()


def _groups(docs: DataFrame, id_col: str, text_col: str, digest_bytes: int) -> DataFrame:
    """The columns of :func:`exact_groups`, and each row's key."""
    texts = text_rows(docs, id_col, text_col)
    while not _digests_are_unique(texts, digest_bytes):
        digest_bytes *= 2
    numbered = recipes(texts, digest_bytes).withColumn("row", F.monotonically_increasing_id())
    rows = written(numbered, "recipes")
    groups = rows.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, "recipe").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256", "key")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest_bytes: int = 16) -> DataFrame:
    """One row per document with its group of equal texts (letters A to Z in any case).

    Returns doc_id, keep_id (largest id of the group), group_size, kept and text_sha256 of the
    lower-cased text. A null text is an empty one, and all empty texts are equal. Of rows that
    repeat the largest id, exactly one is kept; a null id ranks lowest. An empty table gives no
    rows, and other columns are ignored.
    """
    return _groups(docs, id_col, text_col, digest_bytes).drop("key")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were. Different texts
    under one id all stay."""
    kept = _groups(docs, id_col, text_col, 16).filter("kept")
    return keep_rows(docs, kept.select("key"), id_col, text_col)
