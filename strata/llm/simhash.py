"""Near-duplicate groups by SimHash fingerprints and an inverted index of their bytes.

Two 64-bit fingerprints that differ in at most two bits differ in at most two of their eight
bytes, so they share at least six bytes at the same positions. The index therefore has a
posting list for every choice of that many positions and the bytes there: two fingerprints
meet in a list exactly when their count of shared positional bytes reaches the minimum.
Fingerprints that meet none are done. The rest are verified bit by bit: two of them are
within two bits exactly when some value is within one bit of both, so each is listed under
the 65 values around it. Such a list can't hold more than 65 fingerprints, however many
near copies a text has, and no pairs are written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import keep_rows, map_rows, row_key, text_rows, written
from strata.llm.components import connected_components

HASH_SEED = 42
BLOCK = 50_000


def simhash(text: str, shingle_words: int) -> int:
    """64-bit fingerprint: bit by bit what most of the text's word shingles have in XXH64."""
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        part = words[start:start + BLOCK + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """doc_id, key (of the row) and the fingerprint as a signed 64-bit integer."""
    def rows(cols: list) -> Iterator[tuple]:
        for doc_id, text, key in zip(*cols):
            yield doc_id, key, _signed(simhash(text, shingle_words))

    texts = text_rows(docs, id_col, text_col)
    keyed = texts.withColumn("key", row_key(texts["doc_id"], texts["text"]))
    kind = keyed.schema["doc_id"].dataType.simpleString()
    return map_rows(keyed, rows, f"doc_id {kind}, key string, fingerprint bigint")


def _signed(value: int) -> int:
    return value - (value >> 63 << 64)


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all within ``max_bits``."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    masks = [_signed(sum(0xFF << 8 * i for i in range(8) if i not in open_bytes))
             for open_bytes in combinations(range(8), max_bits)]
    fp = F.col("fingerprint")
    distinct = prints.select("fingerprint").distinct()
    lists = F.array(*[F.struct(F.lit(i).alias("positions"), fp.bitwiseAND(F.lit(m)).alias("bytes"))
                      for i, m in enumerate(masks)])
    posting = distinct.select(fp, F.explode(lists).alias("list")).groupBy("list").agg(
        F.collect_list("fingerprint").alias("found"))
    met = posting.filter(F.size("found") > 1).select(F.explode("found").alias("fingerprint")).distinct()
    around = F.array(fp, *[fp.bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)])
    lists = met.select(fp, F.explode(around).alias("centre")).groupBy("centre").agg(
        F.collect_list("fingerprint").alias("found")).filter(F.size("found") > 1)
    if max_bits < 2:  # then the centre itself must be one of the two
        lists = lists.filter(F.array_contains("found", F.col("centre")) & F.lit(max_bits == 1))
    return lists.select(F.array_min("found").alias("b"), F.explode("found").alias("a"))


def _groups(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str,
            text_col: str) -> tuple[DataFrame, DataFrame]:
    """Each row's doc_id and fingerprint; and each fingerprint with ``first``, the row of its
    group with the smallest id."""
    prints = written(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    labels = connected_components(near_links(prints, max_bits))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    first = prints.groupBy("fingerprint").agg(F.min(row).alias("first"))
    labelled = written(first.join(labels, first["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "labels")
    firsts = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return prints, labelled.drop("first").join(firsts, "component")


def near_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document with its group of near copies.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest id that can be
    reached over fingerprints at most ``max_bits`` apart. Words are split at ASCII white
    space and A to Z count as lower case; a text with fewer words than a shingle is one
    shingle, and texts without words, null ones too, share fingerprint zero. Repeated rows
    stay, null ids never name a group unless it has no other, and an empty table gives none.
    """
    prints, groups = _groups(docs, shingle_words, max_bits, id_col, text_col)
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest id. Groups
    that share an id each keep their row."""
    _, groups = _groups(docs, shingle_words, max_bits, id_col, text_col)
    return keep_rows(docs, groups.select("first.key"), id_col, text_col)
