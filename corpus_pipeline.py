"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes what its predecessor kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from testpulse.llm import decontaminate, jaccard_join, packing, repeated_text, toxicity
from testpulse.llm.queries import tokenizer_file
from testpulse.llm.tables import stored

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below ``TOXIC_FROM``, learned from all labels."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.scores(model)(F.col("text"))["score"] < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies; repeated rows go too."""
    groups = jaccard_join.similar_groups(docs)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier document holds."""
    return repeated_text.remove_repeats(docs).withColumn("text", F.col("kept_text")).withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontaminate.contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_file())


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("repeated text", cut_repeats),
          ("decontamination", drop_contaminated), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each one's result is written before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
