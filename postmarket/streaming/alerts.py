"""Alerts for Instagram posts far above their company's recent level of likes.

Posts arrive as a stream in the order of collection. The state of a company is the likes of
its latest posts, so it stays small however long the stream runs. Ids are remembered for
good, since a copy of a post may arrive at any time; this state lies on disk. An alert is
appended once and never changes, and a restart continues from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# The level is the mean of so many latest posts; it takes the least number to judge a post.
RECENT_POSTS = 20
MIN_RECENT_POSTS = 5
TIMES_ABOVE = 3

COLUMNS = ["company", "id", "at", "likesCount", "recent_posts", "recent_mean"]


def watch_company(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The alerts among a company's new posts; keeps the likes of the latest ones as state."""
    recent = list(state.get[0]) if state.exists else []
    rows = []
    for post in pd.concat(list(parts)).sort_values(["at", "id"]).itertuples():
        if len(recent) >= MIN_RECENT_POSTS and post.likesCount * len(recent) > TIMES_ABOVE * sum(recent):
            rows.append((key[0], post.id, post.at, post.likesCount, len(recent), sum(recent) / len(recent)))
        recent = [*recent[1 - RECENT_POSTS:], int(post.likesCount)]
    state.update((recent,))
    yield pd.DataFrame(rows, columns=COLUMNS)


def start_alerts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append alerts to the Parquet folder ``out``; with ``available_now`` stop when all is read."""
    posts = (stream.where("likesCount IS NOT NULL")
             .select("company", "id", F.unix_micros(F.col("scraped_at").cast("timestamp")).alias("at"),
                     "likesCount").dropDuplicates(["id"]))
    alerts = posts.groupBy("company").applyInPandasWithState(
        watch_company, "company string, id long, at long, likesCount long, recent_posts int, "
                       "recent_mean double", "likes array<long>", "append", GroupStateTimeout.NoTimeout)
    writer = alerts.select("company", "id", F.timestamp_micros("at").alias("scraped_at"), "likesCount",
                           "recent_posts", "recent_mean").writeStream.format("parquet").option(
        "path", out).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
