"""Jobs over the tables of one folder; each takes ``(spark, tables_dir)`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from testpulse.llm import (decontaminate, embedding_dedup, jaccard_join, licenses, packing, repeated_text, resampling, sharding,
                           spelling_variants, toxicity, warc)
from testpulse.llm.tables import shared_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, one row per piece, with a checksum of its ids."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more to each other, grouped."""
    return embedding_dedup.near_duplicates(_table(spark, folder, "embeddings"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, reworded or not."""
    return decontaminate.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into 24 shards of equal row counts: size and checksum of each text, as it lies there.

    The size is that of the UTF-8 bytes and a header of 8 bytes.
    """
    text = F.coalesce("text", F.lit(""))
    return sharding.shard_documents(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to an archive and read back: size and digest of each payload, and which records are revisits."""
    return warc.archived(_table(spark, folder, "pages"), shared_path(spark, "archives")).drop("intact")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Usual licence notices found in documents."""
    return licenses.find_licenses(_table(spark, folder, "documents"), licenses.notices(spark))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that also start earlier."""
    return repeated_text.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned outside a held-out quarter of the labels."""
    return toxicity.score_held_out(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of 0.9 or more of their word trigrams."""
    return jaccard_join.similar_groups(_table(spark, folder, "documents"), words=3, percent=90)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words and word pairs are like the benchmark's."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def word_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the documents that occur three times or more, each with the form it is a variant of."""
    return spelling_variants.group_variants(spelling_variants.count_words(_table(spark, folder, "documents"))).select(
        "word", "form", "root", "n", "n_near", "form_n")
