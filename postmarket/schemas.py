"""Declared table schemas and the per-platform rollup specs.

A platform spec says which column holds the post time, which column is the post
id, and which engagement counts are rolled up under which output names. One
rollup function serves every platform through these specs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

COMPANIES = T.StructType([
    T.StructField("company", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("instagram_user", T.StringType()),
    T.StructField("twitter_user", T.StringType()),
    T.StructField("tiktok_user", T.StringType()),
    T.StructField("drop_first_bar", T.BooleanType()),
])

STOCK_BARS = T.StructType([
    T.StructField("company", T.StringType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("AdjClose", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
])

INSTAGRAM_POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("shortCode", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("ownerUsername", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("likesCount", T.LongType()),
    T.StructField("commentsCount", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("caption", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("scraped_at", T.TimestampNTZType()),
])

TWEETS = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("company", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("reply_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("quote_count", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
])

TIKTOK_POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("company", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("createTimeISO", T.StringType()),
    T.StructField("diggCount", T.LongType()),
    T.StructField("playCount", T.LongType()),
    T.StructField("shareCount", T.LongType()),
    T.StructField("commentCount", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("music", T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("original", T.BooleanType()),
    ])),
    T.StructField("scraped_at", T.TimestampNTZType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "companies": COMPANIES,
    "stock_bars": STOCK_BARS,
    "instagram_posts": INSTAGRAM_POSTS,
    "tweets": TWEETS,
    "tiktok_posts": TIKTOK_POSTS,
    "export_lines": EXPORT_LINES,
}


@dataclass(frozen=True)
class Platform:
    """How one post table is read and rolled up.

    ``metrics`` pairs each source count column with the name it takes in the
    weekly output (``<prefix><Name>CountSum`` and ``<prefix><Name>Count<mean_suffix>``).
    """

    name: str
    table: str
    id_col: str
    time_col: str
    prefix: str
    mean_suffix: str
    metrics: tuple[tuple[str, str], ...]

    @property
    def count_cols(self) -> list[str]:
        return [src for src, _ in self.metrics]

    def sum_name(self, label: str) -> str:
        return f"{self.prefix}{label}CountSum"

    def mean_name(self, label: str) -> str:
        return f"{self.prefix}{label}Count{self.mean_suffix}"

    @property
    def output_cols(self) -> list[str]:
        return ([self.sum_name(lbl) for _, lbl in self.metrics]
                + [self.mean_name(lbl) for _, lbl in self.metrics])


INSTAGRAM = Platform(
    name="instagram", table="instagram_posts", id_col="id", time_col="timestamp",
    prefix="insta", mean_suffix="Avg",
    metrics=(("likesCount", "Like"), ("commentsCount", "Comment")),
)

TWITTER = Platform(
    name="twitter", table="tweets", id_col="tweet_id", time_col="created_at",
    prefix="twitter", mean_suffix="Mean",
    metrics=(("view_count", "View"), ("reply_count", "Reply"), ("retweet_count", "Retweet"),
             ("favorite_count", "Like"), ("quote_count", "Quote")),
)

TIKTOK = Platform(
    name="tiktok", table="tiktok_posts", id_col="id", time_col="createTimeISO",
    prefix="tt", mean_suffix="Avg",
    metrics=(("diggCount", "Like"), ("playCount", "Play"), ("shareCount", "Share"),
             ("commentCount", "Comment")),
)

PLATFORMS = {p.name: p for p in (INSTAGRAM, TWITTER, TIKTOK)}

LABEL_COLS = ["highChange", "aboveAvgVol"]

# Export header names used by the original weekly CSV files, for callers that
# still read them (the misspelt like-sum and the long price-label name).
LEGACY_HEADERS = {
    "instaLikeCountSum": "instaLkeCountSum",
    "highChange": "highChange (above 6% change)",
}
