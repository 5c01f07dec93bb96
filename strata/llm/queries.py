"""The corpus operators over a folder of Parquet tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import alignment, exact, mixing, mixture, packing, ranking, repeats, simhash, warc
from strata.llm import toxicity as tox
from strata.llm.common import new_folder, read_table, text_rows
from strata.llm.token_files import read_token_files, with_checksums, write_token_files


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    return simhash.near_groups(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and which of them stays."""
    return exact.exact_groups(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that each source nears its target weight, shuffled."""
    return mixture.mix_sources(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    return packing.pack(read_table(spark, folder, "documents"), size=2048, end_id=0)


def toxic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, by a lexicon learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    lexicon = tox.learn_lexicon(text_rows(docs, "doc_id", "text"), read_table(spark, folder, "labels"))
    return tox.toxicity(docs, lexicon)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files and return what the files hold, by document."""
    path = new_folder(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), path, end_id=2)
    return with_checksums(read_token_files(spark, path))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, index the archives, and return the captures that the index lists."""
    archives, index = new_folder(spark, "warc"), new_folder(spark, "warc-index")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    warc.index_archives(spark, archives, index)
    return warc.read_index(spark, index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that repeat."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"), window=400)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weight of their terms."""
    index = ranking.index_documents(read_table(spark, folder, "documents"))
    return ranking.search(index, read_table(spark, folder, "benchmark"), k=10)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability; a seventh of the documents is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return mixing.score_texts(read_table(spark, folder, "documents"), held_out)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers fit each other in each document."""
    return alignment.align_tokenizers(read_table(spark, folder, "documents"))
