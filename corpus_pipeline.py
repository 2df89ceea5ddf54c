"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, decides on all of them
and hands on a table with the same columns; the last one gives the packed pieces.
Stages are written as Parquet in the cluster's shared folder and read back, so a lost
executor costs no more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmarket.llm import bpe, jaccard_join, line_dedup, neighbour_quality, packing, quality_rules
from postmarket.llm.components import limit_batches, stored


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents whose labelled neighbours vote them good."""
    limit_batches(spark)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return neighbour_quality.good_documents(docs, labels)


def apply_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents that no quality rule rejects."""
    limit_batches(spark)
    return quality_rules.passing_documents(docs)


def delete_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deletes passages that an earlier document holds; a document left without words goes."""
    limit_batches(spark)
    found = line_dedup.without_repeats(docs)
    changed = F.col("removed_lines") > 0
    left = found.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    length = F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length).select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    limit_batches(spark)
    return jaccard_join.one_of_each_group(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the remaining documents' tokens into sequences, with the ids of each piece."""
    limit_batches(spark)
    return packing.pack_documents(docs, bpe.read_ranks(), with_ids=True)


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("line dedup", delete_repeats),
    ("similar documents", drop_similar),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
