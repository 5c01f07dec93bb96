"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import exact, mixture, packing, simhash, toxicity
from strata.llm.common import new_folder, read_table, text_rows


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned lexicon finds toxic."""
    lexicon = toxicity.learn_lexicon(text_rows(docs, "doc_id", "text"), read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, lexicon)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact.drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that each source nears its target weight, in random order."""
    return mixture.mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill training sequences of 2048 tokens."""
    return packing.packed_sequences(packing.pack(docs, size=2048, end_id=0, with_ids=True))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table of ``sf_dir``; each one's result is written
    to the shared folder and read again by the next, so a lost executor repeats one stage at most."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
