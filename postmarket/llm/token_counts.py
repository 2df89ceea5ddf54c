"""Token counts per document without materialising ids.

Each distinct pre-token is encoded once per Python worker and only its number of
ids is kept; a document's count is the sum over its own pre-token frequencies.
The table of counts stays with the worker instead of being shuffled: invented
words make it grow with the corpus, and joining it through a shuffle would move
more bytes than the texts hold.

A null text counts as empty and has no tokens. Each row is counted on its own,
so repeated rows and ids give repeated results. Texts are never truncated.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmarket.llm import bpe

TOKEN_LIMIT = 512


def token_count(text: Column, ranks: bytes) -> Column:
    """The number of ids of each text."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counts = bpe.pre_token_counts(ranks)
        return pd.Series([counts.total(counts.frequencies(text)) if text else 0 for text in texts],
                         dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document and whether it exceeds the token limit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), bpe.read_ranks()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
