"""Choosing the labelled rows from which the text classifiers learn.

One fold of ids is held out: its labels are never read in training, so they can
measure a classifier. From the rest, a bounded number of rows per label is
chosen by a hash of the id, whatever the order or partitioning of the tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(doc_id: Column) -> Column:
    """Whether the row's label is kept for measuring."""
    return F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT_FOLD


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label`` of the rows that training may read, one per id."""
    return (labels.select("doc_id", F.col(label).cast("int").alias("label"))
            .where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
            .groupBy("doc_id").agg(F.max("label").alias("label")))


def training_texts(docs: DataFrame, labels: DataFrame, label: str,
                   rows_per_label: Mapping[int, int]) -> DataFrame:
    """``doc_id, data, label`` of the chosen training rows; data is the text in UTF-8.

    The ids are chosen on the narrow label table, so only their texts are moved.
    Rows with a null id or label are left out, and a repeated label row counts once.
    """
    known = known_labels(labels, label)
    chosen = None
    for value, rows in rows_per_label.items():
        some = (known.where(F.col("label") == value)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
        chosen = some if chosen is None else chosen.unionByName(some)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("data"))
    # At most the asked-for number of ids and labels, so their size is bounded.
    return texts.join(F.broadcast(chosen), "doc_id")
