"""Per-post engagement against the company mean, matched to the same day's bar.

Means are taken per company over all valid posts before any filter or join, as
whole-history statistics. They are one row per company and are broadcast back
onto the posts after a size check, so posts are not shuffled by company (a
company may hold a large share of all posts). The post-to-bar join is an equi-join on
(company, Date); adaptive execution picks its strategy from runtime sizes and
splits skewed days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmarket.functions import measures
from postmarket.operators import joins, market, posts
from postmarket.schemas import INSTAGRAM

POST_COLS = ("ownerUsername", "timestamp", "likesCount", "commentsCount")

DAILY_COLUMNS = ["company", "id", "ownerUsername", "timestamp", "likesCount", "commentsCount",
                 "percent_likes_dev", "percent_comments_dev", "Date", "Volume",
                 "Change_Price", "Change_Volume"]


def valid_instagram(raw: DataFrame) -> DataFrame:
    """Instagram posts, each id once, with a usable post day."""
    return posts.valid_posts(raw, INSTAGRAM, POST_COLS)


def company_means(raw: DataFrame) -> DataFrame:
    """Per-company means from raw posts, over a narrow repeat removal.

    Only the id, company and the two counts take part in the repeat removal
    behind the means, so that shuffle carries none of the post texts.
    """
    return engagement_means(posts.valid_posts(raw, INSTAGRAM, ["likesCount", "commentsCount"]))


def engagement_means(valid: DataFrame) -> DataFrame:
    """Per company: number of valid posts and mean likes and comments (nulls skipped)."""
    return valid.groupBy("company").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("likesCount").alias("m_likes"),
        F.avg("commentsCount").alias("m_comments"),
    )


def with_deviation(valid: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Add the company means and signed percent deviations of likes and comments."""
    means = engagement_means(valid) if means is None else means
    return (joins.join_small(valid, means.select("company", "m_likes", "m_comments"), "company")
            .withColumn("percent_likes_dev", measures.percent_deviation("likesCount", "m_likes"))
            .withColumn("percent_comments_dev",
                        measures.percent_deviation("commentsCount", "m_comments")))


def is_above_average():
    """Likes and comments both strictly above the company means; a null fails."""
    return ((F.col("likesCount") > F.col("m_likes"))
            & (F.col("commentsCount") > F.col("m_comments"))).eqNullSafe(True)


def above_average(deviated: DataFrame) -> DataFrame:
    return deviated.filter(is_above_average())


def above_average_count(deviated: DataFrame) -> DataFrame:
    """Per company: valid posts and how many are above average (0 kept)."""
    return deviated.groupBy("company").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(is_above_average()).cast("long").alias("above"),
    )


def bar_moves(raw_bars: DataFrame) -> DataFrame:
    """Distinct bars with their price move (basis points) and volume deviation (percent)."""
    bars = market.distinct_bars(raw_bars.select("company", "Date", "Open", "Close", "Volume"))
    return market.with_bar_moves(bars)


def market_summary(moves: DataFrame) -> DataFrame:
    """Per company: distinct bar dates, mean volume, mean price move, mean volume deviation."""
    return moves.groupBy("company").agg(
        F.count(F.lit(1)).alias("bars"),
        F.avg("Volume").alias("avg_volume"),
        F.avg("Change_Price").alias("avg_change_price"),
        F.avg("Change_Volume").alias("avg_change_volume"),
    )


def post_market(deviated: DataFrame, moves: DataFrame) -> DataFrame:
    """Join posts to their company's bar on the post day; posts without one drop out."""
    day_moves = moves.select("company", F.col("Date"), "Volume", "Change_Price", "Change_Volume")
    joined = deviated.join(day_moves, (deviated["company"] == day_moves["company"])
                           & (deviated["post_day"] == day_moves["Date"]))
    return joined.select(deviated["company"], "id", "ownerUsername", "timestamp", "likesCount",
                         "commentsCount", "percent_likes_dev", "percent_comments_dev",
                         "Date", "Volume", "Change_Price", "Change_Volume")


def deviated_posts(raw_posts: DataFrame) -> DataFrame:
    """Valid posts with their company means and percent deviations."""
    return with_deviation(valid_instagram(raw_posts), company_means(raw_posts))


def daily_post_market(raw_posts: DataFrame, raw_bars: DataFrame) -> DataFrame:
    return post_market(deviated_posts(raw_posts), bar_moves(raw_bars))


def daily_top_post_market(raw_posts: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Only above-average posts; means are taken before the filter and the join."""
    return post_market(above_average(deviated_posts(raw_posts)), bar_moves(raw_bars))
