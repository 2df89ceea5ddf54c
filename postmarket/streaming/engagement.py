"""Instagram engagement kept current as posts are collected.

Posts arrive as Parquet files in any order. Every micro-batch is added to the
append-only store of ``postmarket.operators.incremental`` under its batch number, so a
batch that Spark repeats after a failure changes nothing, and a post counts however
late its file arrives. ``read_rollup`` and ``read_top_posts`` there give the weekly
rollup and the above-average posts as they stand; the latter moves with the companies'
means without any stored match being rewritten.

A store belongs to one checkpoint: the batch numbers of another would start anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postmarket.operators import incremental
from postmarket.schemas import INSTAGRAM_POSTS
from postmarket.session import ANY_FILE_AGE


def read_post_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Instagram post files of a folder as a stream, oldest file first."""
    return (spark.readStream.schema(INSTAGRAM_POSTS)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("maxFileAge", ANY_FILE_AGE)
            .parquet(folder))


def start_post_store(stream: DataFrame, store: str, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Add every micro-batch of posts to ``store`` and write the weeks that it changed.

    With ``available_now`` the stream stops when all posts are read.
    """

    def add(batch: DataFrame, number: int) -> None:
        incremental.add_batch(batch, store, str(number))
        incremental.write_changed_weeks(batch.sparkSession, store, str(number))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
