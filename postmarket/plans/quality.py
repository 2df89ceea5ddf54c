"""Data-quality queries over the raw post and bar tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from postmarket.operators import posts, quality
from postmarket.plans import common_sql as q
from postmarket.schemas import INSTAGRAM, PLATFORMS
from postmarket.session import scratch_dir
from postmarket.sources import files, tables


def _raw(spark: SparkSession, data_dir: str, platform) -> DataFrame:
    return tables.platform_posts(spark, data_dir, platform)


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per platform and validation outcome (repeat, bad_time, null_metric, valid)."""
    return reduce(DataFrame.unionByName,
                  [quality.validation_counts(_raw(spark, data_dir, p), p) for p in PLATFORMS.values()])


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every platform whose time text has no usable day, with platform and reason."""
    return reduce(DataFrame.unionByName,
                  [quality.bad_time_rows(_raw(spark, data_dir, p), p) for p in PLATFORMS.values()])


def post_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count rows per outcome and write the unusable-time rows to a quarantine table."""
    out_dir = out_dir or scratch_dir(spark, "post_validation")
    files.write_partitioned_parquet(quarantine(spark, data_dir), f"{out_dir}/quarantine", ("platform",),
                                    spread_by=("company", "id"))
    return validation_counts(spark, data_dir)


def duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids occurring more than once in their table, per platform."""
    return reduce(DataFrame.unionByName,
                  [quality.duplicate_ids(_raw(spark, data_dir, p), p) for p in PLATFORMS.values()])


def late_post_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and platform: posts collected after their week had closed."""
    parts = []
    for p in PLATFORMS.values():
        valid = posts.valid_posts(_raw(spark, data_dir, p), p, ["scraped_at"])
        parts.append(quality.late_posts(valid, p))
    return reduce(DataFrame.unionByName, parts)


def bar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company data-quality figures for daily bars."""
    return quality.bar_quality(tables.stock_bars(spark, data_dir))


def engagement_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of Instagram likes per company."""
    raw = _raw(spark, data_dir, INSTAGRAM).select("company", "id", "likesCount")
    return quality.like_quantiles(raw.distinct())


def _outcome_sql(table: str, id_col: str, time_col: str, metrics: list[str], name: str) -> str:
    null_any = " OR ".join(f"{m} IS NULL" for m in metrics)
    return f"""
SELECT '{name}' AS platform, outcome, CAST(sum(n) AS BIGINT) AS rows FROM (
  SELECT CASE WHEN {q.day_expr(time_col)} IS NULL THEN 'bad_time'
              WHEN {null_any} THEN 'null_metric' ELSE 'valid' END AS outcome, 1 AS n
  FROM (SELECT DISTINCT {id_col}, {time_col}, {', '.join(metrics)} FROM {table})
  UNION ALL
  SELECT 'repeat', count(*) - 1 FROM {table} GROUP BY {id_col}
) GROUP BY outcome HAVING sum(n) > 0"""


POST_VALIDATION_SQL = " UNION ALL ".join([
    _outcome_sql("instagram_posts", "id", '"timestamp"', ["likesCount", "commentsCount"], "instagram"),
    _outcome_sql("tweets", "tweet_id", "created_at",
                 ["reply_count", "retweet_count", "favorite_count", "quote_count"], "twitter"),
    _outcome_sql("tiktok_posts", "id", "createTimeISO",
                 ["diggCount", "playCount", "shareCount", "commentCount"], "tiktok"),
])

DUPLICATE_POSTS_SQL = """
SELECT 'instagram' AS platform, id, any_value(company) AS company, count(*) AS copies
FROM instagram_posts GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'twitter', tweet_id, any_value(company), count(*) FROM tweets GROUP BY tweet_id HAVING count(*) >= 2
UNION ALL
SELECT 'tiktok', id, any_value(company), count(*) FROM tiktok_posts GROUP BY id HAVING count(*) >= 2"""


def _late_sql(table: str, id_col: str, time_col: str, name: str) -> str:
    return f"""
SELECT company, '{name}' AS platform, count(*) AS posts,
       count(*) FILTER (WHERE CAST(scraped_at AS DATE) > {q.week_expr('post_day')} + INTERVAL 6 DAY)
         AS late_posts,
       CAST(max(CAST(scraped_at AS DATE) - post_day) AS INTEGER) AS max_delay_days
FROM (SELECT DISTINCT company, {id_col}, scraped_at, {q.day_expr(time_col)} AS post_day FROM {table})
WHERE post_day IS NOT NULL GROUP BY company"""


LATE_POST_AUDIT_SQL = " UNION ALL ".join([
    _late_sql("instagram_posts", "id", '"timestamp"', "instagram"),
    _late_sql("tweets", "tweet_id", "created_at", "twitter"),
    _late_sql("tiktok_posts", "id", "createTimeISO", "tiktok"),
])

BAR_VALIDATION_SQL = """
WITH d AS (SELECT company, "Date", count(*) AS copies, any_value("Open") AS o, any_value("Volume") AS v
           FROM stock_bars GROUP BY company, "Date")
SELECT company, count(*) AS bars, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE o = 0) AS zero_open, count(*) FILTER (WHERE v = 0) AS zero_volume,
       count(*) FILTER (WHERE isodow("Date") IN (6, 7)) AS weekend_bars,
       min("Date") AS first_date, max("Date") AS last_date
FROM d GROUP BY company"""
