"""Post-level queries: listings, numbering, date rules and week keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmarket.functions import dates
from postmarket.operators import posts
from postmarket.plans import common_sql as q
from postmarket.schemas import INSTAGRAM, PLATFORMS, TWITTER
from postmarket.session import scratch_dir
from postmarket.sources import tables


def latest_post_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: the day of the latest valid tweet and the number of distinct valid tweets."""
    valid = posts.valid_posts(tables.tweets(spark, data_dir), TWITTER, [])
    return valid.groupBy("company").agg(F.max("post_day").alias("latest_day"),
                                        F.count(F.lit(1)).alias("tweets"))


def posts_oldest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid Instagram posts ordered by company, post day, then id."""
    valid = posts.valid_posts(tables.instagram_posts(spark, data_dir), INSTAGRAM,
                              ["likesCount", "commentsCount"])
    return (valid.select("company", "id", "post_day", "likesCount", "commentsCount")
            .orderBy("company", "post_day", "id"))


def posts_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tweets ordered by company, then newest post day and highest id first."""
    valid = posts.valid_posts(tables.tweets(spark, data_dir), TWITTER, ["favorite_count"])
    return (valid.select("company", "tweet_id", "post_day", "favorite_count")
            .orderBy(F.col("company").asc(), F.col("post_day").desc(), F.col("tweet_id").desc()))


def post_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts numbered 1, 2, ... within their company-week by day, time text, then id."""
    valid = posts.valid_posts(tables.instagram_posts(spark, data_dir), INSTAGRAM,
                              [INSTAGRAM.time_col])
    return posts.post_sequence(valid, INSTAGRAM, f"{scratch_dir(spark, 'post_sequence')}/positioned")


def post_date_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's day under the four date rules in use, to expose disagreements."""
    raw = tables.instagram_posts(spark, data_dir).select("id", "company", "timestamp")
    ts = F.col("timestamp")
    return raw.distinct().select(
        "id", "company", "timestamp",
        dates.post_day_iso(ts).alias("day_iso"),
        dates.post_day(ts).alias("day_prefix"),
        dates.post_day_epoch(ts).alias("day_epoch"),
        dates.post_day_zoned(ts, "America/New_York").alias("day_zoned"))


def post_week_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct post day over all platforms with its week keys and label."""
    days = [tables.platform_posts(spark, data_dir, p)
            .select(dates.post_day(p.time_col).alias("post_day"))
            for p in PLATFORMS.values()]
    day = F.col("post_day")
    return (reduce(DataFrame.unionByName, days).filter(day.isNotNull()).distinct()
            .select("post_day",
                    dates.week_start(day).alias("week"),
                    dates.week_end(day).alias("week_end"),
                    dates.iso_week(day).alias("iso_week"),
                    dates.iso_year(day).alias("iso_year"),
                    dates.calendar_year(day).alias("cal_year"),
                    dates.week_label(dates.week_start(day), dates.week_end(day)).alias("week_label")))


LATEST_POST_DATE_SQL = f"""WITH {q.TW_VALID}
SELECT company, max(post_day) AS latest_day, count(*) AS tweets FROM tw GROUP BY company"""

POSTS_OLDEST_FIRST_SQL = f"""WITH {q.IG_VALID}
SELECT company, id, post_day, likesCount, commentsCount FROM ig ORDER BY company, post_day, id"""

POSTS_NEWEST_FIRST_SQL = f"""WITH {q.TW_VALID}
SELECT company, tweet_id, post_day, favorite_count FROM tw
ORDER BY company, post_day DESC, tweet_id DESC"""

POST_SEQUENCE_SQL = f"""WITH {q.IG_VALID}
SELECT company, week, id,
       CAST(row_number() OVER (PARTITION BY company, week ORDER BY post_day, "timestamp", id) AS INTEGER)
         AS seq
FROM ig"""

POST_WEEK_KEYS_SQL = f"""WITH days AS (
  SELECT {q.day_expr('"timestamp"')} AS post_day FROM instagram_posts
  UNION SELECT {q.day_expr('created_at')} FROM tweets
  UNION SELECT {q.day_expr('createTimeISO')} FROM tiktok_posts
)
SELECT post_day, {q.week_expr('post_day')} AS week,
       CAST({q.week_expr('post_day')} + INTERVAL 6 DAY AS DATE) AS week_end,
       CAST(weekofyear(post_day) AS INTEGER) AS iso_week,
       CAST(isoyear(post_day) AS INTEGER) AS iso_year,
       CAST(year(post_day) AS INTEGER) AS cal_year,
       strftime({q.week_expr('post_day')}, '%Y-%m-%d') || '/' ||
         strftime(CAST({q.week_expr('post_day')} + INTERVAL 6 DAY AS DATE), '%Y-%m-%d') AS week_label
FROM days WHERE post_day IS NOT NULL"""

_TS = '"timestamp"'
POST_DATE_VARIANTS_SQL = f"""
SELECT id, company, {_TS},
       CASE WHEN regexp_full_match({_TS}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}Z')
            THEN CAST(try_strptime({_TS}, '%Y-%m-%dT%H:%M:%S.%gZ') AS DATE) END AS day_iso,
       {q.day_expr(_TS)} AS day_prefix,
       CASE WHEN regexp_full_match(substr({_TS}, 1, 19), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN CAST(try_strptime(substr({_TS}, 1, 19), '%Y-%m-%dT%H:%M:%S') AS DATE) END AS day_epoch,
       CASE WHEN regexp_matches({_TS}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}.*(Z|\\+00:00)$')
            THEN CAST((try_cast(regexp_replace({_TS}, '(Z|\\+00:00)$', '') AS TIMESTAMP) AT TIME ZONE 'UTC')
                      AT TIME ZONE 'America/New_York' AS DATE) END AS day_zoned
FROM (SELECT DISTINCT id, company, {_TS} FROM instagram_posts)"""
