"""Token ids in Parquet files that allow selective reads.

Documents lie in ascending id over the files, so a file's row groups and pages hold narrow
id ranges: a filter on ``doc_id`` skips the rest by the page index, and reading ``n_tokens``
alone touches no token page. Token ids are dictionary-encoded, about two bytes each before
compression; the other columns rise steadily and are delta-encoded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.llm.common import map_rows, text_rows
from strata.llm.tokens import default_tokenizer, word_ids

ROW_GROUP_BYTES, PAGE_BYTES = 32 << 20, 256 << 10
_PLAIN_COLUMNS = ("doc_id", "shard", "shard_start", "n_tokens")


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write every document's token ids and ``end_id`` to Parquet files in ascending id order.

    Columns: doc_id, shard (number of the file), shard_start (ids before the document in it),
    n_tokens and tokens. A null or empty text is the end id alone, null ids come first, rows
    that repeat an id lie side by side, and an empty table gives files without rows.
    """
    texts = text_rows(docs, id_col, text_col)
    source, end = tokenizer or default_tokenizer(), np.array([end_id], "<u4").tobytes()
    written = {"ids": 0}  # each task starts from its own copy

    def rows(cols: list) -> Iterator[tuple]:
        shard, encode = TaskContext.get().partitionId(), word_ids(source).encode
        for doc_id, text in zip(*cols):
            ids = np.frombuffer(encode(text) + end, "<i4")
            yield doc_id, shard, written["ids"], len(ids), ids
            written["ids"] += len(ids)

    kind = texts.schema["doc_id"].dataType.simpleString()
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    writer = map_rows(ordered, rows, f"doc_id {kind}, shard int, shard_start bigint, n_tokens bigint, "
                                     "tokens array<int>").write
    for column in _PLAIN_COLUMNS:
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
    (writer.option("parquet.writer.version", "PARQUET_2_0").option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES).option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and tokens."""
    files = spark.read.parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    before = files.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return files.join(before, "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "tokens")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace tokens by ids_crc32, the CRC-32 of the ids as little-endian 32-bit integers."""
    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            lists = batch["tokens"]
            ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield batch.drop_columns("tokens").append_column("ids_crc32", pa.array(sums, pa.int64()))

    fields = [f for f in tokens.schema if f.name != "tokens"]
    return tokens.mapInArrow(batches, StructType([*fields, StructField("ids_crc32", LongType())]))
