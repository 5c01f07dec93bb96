"""What the corpus operators share: reading tables, written intermediates, Arrow maps."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from strata.session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path not used before, in the folder that all executors share."""
    return f"{checkpoint_dir(spark)}/strata-llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again: computed once, read
    many times by column, and safe when executors are lost."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, as ``doc_id`` and ``text``; a null text is empty."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def map_rows(df: DataFrame, rows: Callable[[list], Iterator[tuple]], schema: str) -> DataFrame:
    """Arrow map over batches: ``rows`` gets a batch's columns as Python lists and yields
    output tuples in the order of ``schema``. Batches go out every few thousand rows, so
    a task holds one input batch and a bounded output batch."""
    target = df.sparkSession.createDataFrame([], schema).schema
    arrow = to_arrow_schema(target)

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack(out: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(col, f.type) for col, f in zip(zip(*out), arrow)], schema=arrow)

        for batch in stream:
            out = []
            for row in rows([c.to_pylist() for c in batch.columns]):
                out.append(row)
                if len(out) == 20_000:
                    yield pack(out)
                    out = []
            if out:
                yield pack(out)

    return df.mapInArrow(batches, target)


def ascii_lower(c: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(c, UPPER, LOWER)


def row_key(id_col: Column, text_col: Column) -> Column:
    """A key of a row's id and text, the same for repeated rows only. A null text is an empty one."""
    text = F.coalesce(text_col, F.lit(""))
    parts = [F.xxhash64(text), F.octet_length(text), id_col]  # a null id leaves its part out
    return F.concat_ws(":", *[c.cast("string") for c in parts])


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows of ``docs`` whose :func:`row_key` is in ``kept`` (one column, ``key``); of rows that
    repeat both id and text, one stays. Both sides meet by key, so each text moves once."""
    joined = docs.withColumn("__key", row_key(docs[id_col], docs[text_col])).join(
        kept.select(F.col("key").alias("__key")).distinct(), "__key", "left_semi")
    nth = joined.withColumn("__nth", F.row_number().over(Window.partitionBy("__key").orderBy("__key")))
    return nth.filter("__nth = 1").select(*docs.columns)
