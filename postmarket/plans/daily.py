"""Daily queries: engagement against the company mean, and same-day market moves.

Means are whole-history figures per company, taken over every valid post
before any filter or join (posts on non-trading days count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postmarket.operators import daily
from postmarket.plans import common_sql as q
from postmarket.sources import tables


def _deviated(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.deviated_posts(tables.instagram_posts(spark, data_dir))


def engagement_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: valid posts and mean likes and comments over all of them."""
    return daily.company_means(tables.instagram_posts(spark, data_dir))


def engagement_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid post's signed percent deviation of likes and comments from the company mean."""
    return _deviated(spark, data_dir).select(
        "company", "id", "likesCount", "commentsCount", "percent_likes_dev", "percent_comments_dev")


def above_average_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose likes and comments both strictly exceed the company means."""
    return daily.above_average(_deviated(spark, data_dir)).select(
        "company", "id", "post_day", "likesCount", "commentsCount")


def above_average_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of above-average posts per company, zero kept."""
    return daily.above_average_count(_deviated(spark, data_dir)).select("company", "posts", "above")


def bar_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's price move in basis points and its volume deviation from the company mean."""
    return daily.bar_moves(tables.stock_bars(spark, data_dir)).select(
        "company", "Date", "Volume", "Change_Price", "Change_Volume")


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: bars, mean volume, mean price move and mean volume deviation."""
    return daily.market_summary(daily.bar_moves(tables.stock_bars(spark, data_dir)))


def daily_post_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid post with its deviation, beside that day's price and volume moves."""
    return daily.daily_post_market(tables.instagram_posts(spark, data_dir),
                                   tables.stock_bars(spark, data_dir))


def daily_top_post_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day price and volume moves for above-average posts only."""
    return daily.daily_top_post_market(tables.instagram_posts(spark, data_dir),
                                       tables.stock_bars(spark, data_dir))


ENGAGEMENT_MEANS_SQL = f"WITH {q.IG_DEV} SELECT company, posts, m_likes, m_comments FROM ig_means"

ENGAGEMENT_DEVIATION_SQL = f"""WITH {q.IG_DEV}
SELECT company, id, likesCount, commentsCount, percent_likes_dev, percent_comments_dev FROM ig_dev"""

ABOVE_AVERAGE_POSTS_SQL = f"""WITH {q.IG_DEV}
SELECT company, id, post_day, likesCount, commentsCount FROM ig_dev WHERE above"""

ABOVE_AVERAGE_COUNT_SQL = f"""WITH {q.IG_DEV}
SELECT company, count(*) AS posts, CAST(count(*) FILTER (WHERE above) AS BIGINT) AS above
FROM ig_dev GROUP BY company"""

BAR_MOVES_SQL = f"WITH {q.MOVES} SELECT * FROM moves"

MARKET_SUMMARY_SQL = f"""WITH {q.MOVES}
SELECT company, count(*) AS bars, avg("Volume") AS avg_volume, avg(Change_Price) AS avg_change_price,
       avg(Change_Volume) AS avg_change_volume
FROM moves GROUP BY company"""

DAILY_POST_MARKET_SQL = f"WITH {q.IG_DEV}, {q.MOVES} {q.DAILY_SELECT}"

DAILY_TOP_POST_MARKET_SQL = f"WITH {q.IG_DEV}, {q.MOVES} {q.DAILY_SELECT} WHERE d.above"

