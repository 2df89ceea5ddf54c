"""Queries keyed by ISO week number (years pooled) or ISO year and week, and coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmarket.functions import dates, measures
from postmarket.operators import market, posts
from postmarket.plans import common_sql as q
from postmarket.schemas import INSTAGRAM, TIKTOK, TWITTER
from postmarket.sources import tables

# The two metrics per platform of the seasonal engagement table.
SEASONAL_METRICS = {
    "instagram": ("likesCount", "commentsCount"),
    "twitter": ("retweet_count", "favorite_count"),
    "tiktok": ("diggCount", "commentCount"),
}

# The like-like and comment-like counts of the year-week engagement table.
YEAR_WEEK_METRICS = {
    "instagram": ("likesCount", "commentsCount"),
    "twitter": ("favorite_count", "reply_count"),
}


def _valid(spark: SparkSession, data_dir: str, platform, cols):
    return posts.valid_posts(tables.platform_posts(spark, data_dir, platform), platform, list(cols))


def _pair_rollup(valid: DataFrame, keys, a: str, b: str, names) -> DataFrame:
    sa, sb, ma, mb = names
    return valid.groupBy(*keys).agg(
        F.coalesce(F.sum(a), F.lit(0).cast("long")).cast("long").alias(sa),
        F.coalesce(F.sum(b), F.lit(0).cast("long")).cast("long").alias(sb),
        F.avg(a).alias(ma), F.avg(b).alias(mb))


def seasonal_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, platform and ISO week number (years pooled): two sums and two means."""
    parts = []
    for platform in (INSTAGRAM, TWITTER, TIKTOK):
        a, b = SEASONAL_METRICS[platform.name]
        valid = posts.with_week_number(_valid(spark, data_dir, platform, (a, b)))
        rolled = _pair_rollup(valid, ["company", "week_of_year"], a, b,
                              ("sum_a", "sum_b", "avg_a", "avg_b"))
        parts.append(rolled.select("company", F.lit(platform.name).alias("platform"),
                                   F.col("week_of_year").cast("int").alias("week_of_year"),
                                   "sum_a", "sum_b", "avg_a", "avg_b"))
    return reduce(DataFrame.unionByName, parts)


def year_week_engagement(spark: SparkSession, data_dir: str, year_rule: str = "iso") -> DataFrame:
    """Per company, platform, ISO year and ISO week: posts, like and comment sums and means."""
    parts = []
    for platform in (INSTAGRAM, TWITTER):
        a, b = YEAR_WEEK_METRICS[platform.name]
        valid = posts.with_iso_year_week(_valid(spark, data_dir, platform, (a, b)), year_rule=year_rule)
        rolled = valid.groupBy("company", "iso_year", "iso_week").agg(
            F.count(F.lit(1)).alias("posts"),
            F.coalesce(F.sum(a), F.lit(0).cast("long")).cast("long").alias("likes_sum"),
            F.avg(a).alias("likes_avg"),
            F.coalesce(F.sum(b), F.lit(0).cast("long")).cast("long").alias("comments_sum"),
            F.avg(b).alias("comments_avg"))
        parts.append(rolled.select("company", F.lit(platform.name).alias("platform"),
                                   F.col("iso_year").cast("int").alias("iso_year"),
                                   F.col("iso_week").cast("int").alias("iso_week"),
                                   "posts", "likes_sum", "likes_avg", "comments_sum", "comments_avg"))
    return reduce(DataFrame.unionByName, parts)


def seasonal_stock_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and ISO week number: date range, first close, volume sum and its flag."""
    prof = market.seasonal_stock_profile(tables.stock_bars(spark, data_dir))
    return prof.select("company", F.col("week_of_year").cast("int").alias("week_of_year"),
                       "startDate", "endDate", "Close", "weeklyVol", "aboveAvgVol")


def seasonal_volume_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose volume beats the mean daily volume of their ISO week number."""
    flags = market.seasonal_volume_flag(tables.stock_bars(spark, data_dir))
    return flags.withColumn("week_of_year", F.col("week_of_year").cast("int"))


def _seasonal_rollup(spark: SparkSession, data_dir: str, platform, names) -> DataFrame:
    a, b = SEASONAL_METRICS[platform.name]
    valid = posts.with_week_number(_valid(spark, data_dir, platform, (a, b)))
    return _pair_rollup(valid, ["company", "week_of_year"], a, b, names)


SEASONAL_NAMES = {
    "instagram": ("instaLikeCountSum", "instaCommentCountSum", "instaLikeCountAvg",
                  "instaCommentCountAvg"),
    "twitter": ("retweetCountSum", "favoriteCountSum", "retweetCountAvg", "favoriteCountAvg"),
    "tiktok": ("tiktokLikeCountSum", "tiktokCommentCountSum", "tiktokLikeCountAvg",
               "tiktokCommentCountAvg"),
}


def _seasonal_table(spark: SparkSession, data_dir: str, platforms) -> DataFrame:
    """The platforms' rollups and the stock profile, for week numbers present in all of them."""
    keys = ["company", "week_of_year"]
    rollups = [_seasonal_rollup(spark, data_dir, p, SEASONAL_NAMES[p.name]) for p in platforms]
    prof = market.seasonal_stock_profile(tables.stock_bars(spark, data_dir)).drop("weeklyVol")
    out = reduce(lambda left, right: left.join(right, keys), [*rollups, prof])
    return out.select("company", F.col("week_of_year").cast("int").alias("week_of_year"),
                      *[c for p in platforms for c in SEASONAL_NAMES[p.name]],
                      "startDate", "endDate", "Close", "aboveAvgVol")


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instagram and Twitter engagement and the stock profile by ISO week number, joined."""
    return _seasonal_table(spark, data_dir, [INSTAGRAM, TWITTER])


def tiktok_seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal feature table for week numbers that TikTok covers too, with its engagement."""
    return _seasonal_table(spark, data_dir, [INSTAGRAM, TWITTER, TIKTOK])


def year_week_features(spark: SparkSession, data_dir: str, year_rule: str = "iso") -> DataFrame:
    """Engagement per ISO year and week joined to the week's close range and signed rise flag."""
    keys = ["company", "iso_year", "iso_week"]
    ig = posts.weekly_rollup(posts.with_iso_year_week(
        _valid(spark, data_dir, INSTAGRAM, INSTAGRAM.count_cols), year_rule=year_rule),
        INSTAGRAM, "skip", keys)
    tw = posts.weekly_rollup(posts.with_iso_year_week(
        _valid(spark, data_dir, TWITTER, TWITTER.count_cols), year_rule=year_rule),
        TWITTER, "skip_null", keys)
    bars = market.distinct_bars(tables.stock_bars(spark, data_dir).select("company", "Date", "Close"))
    bars = posts.with_iso_year_week(bars, "Date", year_rule)
    rng = bars.groupBy(*keys).agg(
        F.min("Date").alias("startDate"), F.max("Date").alias("endDate"),
        F.min_by("Close", "Date").alias("startClose"), F.max_by("Close", "Date").alias("endClose"))
    rng = rng.withColumn("highChange", measures.threshold_flag(
        measures.relative_change("startClose", "endClose"), measures.PRICE_MOVE_THRESHOLD))
    out = ig.join(tw, keys).join(rng, keys)
    return out.select("company", F.col("iso_year").cast("int").alias("iso_year"),
                      F.col("iso_week").cast("int").alias("iso_week"),
                      *INSTAGRAM.output_cols, *TWITTER.output_cols,
                      "startDate", "endDate", "startClose", "endClose", "highChange")


def platform_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: weeks covered by each source and weeks reaching the 3- and 4-source tables.

    Every company of any input gets a row (0 for absent sources). Counting
    distinct weeks needs no repeat removal, so the posts go straight into a
    partial (company, week) aggregate; rows without a usable day keep their
    company with no week.
    """
    parts = []
    for platform, flag in ((INSTAGRAM, "ig"), (TWITTER, "tw"), (TIKTOK, "tt")):
        raw = tables.platform_posts(spark, data_dir, platform)
        week = dates.week_start(dates.post_day(platform.time_col))
        parts.append(raw.select("company", week.alias("week"), F.lit(flag).alias("src")))
    bars = market.labelled_bars(tables.stock_bars(spark, data_dir),
                                tables.companies(spark, data_dir), True, ())
    parts.append(bars.select("company", "week", F.lit("bar").alias("src")))
    parts.append(tables.companies(spark, data_dir).select(
        "company", F.lit(None).cast("date").alias("week"), F.lit("listed").alias("src")))
    per_week = (reduce(DataFrame.unionByName, parts).groupBy("company", "week")
                .agg(*[F.max(F.col("src") == s).alias(s) for s in ("ig", "tw", "tt", "bar")]))
    dated = F.col("week").isNotNull()
    ig, tw, tt, bar = (F.col(c) & dated for c in ("ig", "tw", "tt", "bar"))
    j3 = ig & tw & bar
    return per_week.groupBy("company").agg(
        F.count_if(ig).cast("long").alias("insta_weeks"),
        F.count_if(tw).cast("long").alias("twitter_weeks"),
        F.count_if(tt).cast("long").alias("tiktok_weeks"),
        F.count_if(bar).cast("long").alias("bar_weeks"),
        F.count_if(j3).cast("long").alias("j3_weeks"),
        F.count_if(j3 & tt).cast("long").alias("j4_weeks"))


def _pair_sql(src: str, a: str, b: str, keys: str, names=("sum_a", "sum_b", "avg_a", "avg_b")) -> str:
    sa, sb, ma, mb = names
    return (f"SELECT {keys}, CAST(coalesce(sum({a}), 0) AS BIGINT) AS {sa}, "
            f"CAST(coalesce(sum({b}), 0) AS BIGINT) AS {sb}, avg({a}) AS {ma}, avg({b}) AS {mb} "
            f"FROM {src} GROUP BY ALL")


SEASONAL_ENGAGEMENT_SQL = f"""WITH {q.IG_VALID}, {q.TW_VALID}, {q.TT_VALID}
SELECT * FROM ({_pair_sql('ig', 'likesCount', 'commentsCount',
                          "company, 'instagram' AS platform, CAST(weekofyear(post_day) AS INTEGER) AS week_of_year")})
UNION ALL SELECT * FROM ({_pair_sql('tw', 'retweet_count', 'favorite_count',
                          "company, 'twitter' AS platform, CAST(weekofyear(post_day) AS INTEGER) AS week_of_year")})
UNION ALL SELECT * FROM ({_pair_sql('tt', 'diggCount', 'commentCount',
                          "company, 'tiktok' AS platform, CAST(weekofyear(post_day) AS INTEGER) AS week_of_year")})"""

_YW_KEYS = ("CAST(isoyear(post_day) AS INTEGER) AS iso_year, "
            "CAST(weekofyear(post_day) AS INTEGER) AS iso_week")

YEAR_WEEK_ENGAGEMENT_SQL = f"""WITH {q.IG_VALID}, {q.TW_VALID}
SELECT company, 'instagram' AS platform, {_YW_KEYS}, count(*) AS posts,
       CAST(coalesce(sum(likesCount), 0) AS BIGINT) AS likes_sum, avg(likesCount) AS likes_avg,
       CAST(coalesce(sum(commentsCount), 0) AS BIGINT) AS comments_sum, avg(commentsCount) AS comments_avg
FROM ig GROUP BY ALL
UNION ALL
SELECT company, 'twitter' AS platform, {_YW_KEYS}, count(*) AS posts,
       CAST(coalesce(sum(favorite_count), 0) AS BIGINT), avg(favorite_count),
       CAST(coalesce(sum(reply_count), 0) AS BIGINT), avg(reply_count)
FROM tw GROUP BY ALL"""

_SEASONAL_BARS = f"""{q.BARS},
sb AS (SELECT *, CAST(weekofyear("Date") AS INTEGER) AS week_of_year FROM bars),
prof AS (
  SELECT company, week_of_year, min("Date") AS startDate, max("Date") AS endDate,
         arg_min("Close", "Date") AS "Close", CAST(sum("Volume") AS BIGINT) AS weeklyVol
  FROM sb GROUP BY company, week_of_year
),
prof_flag AS (
  SELECT *, CASE WHEN weeklyVol > avg(weeklyVol) OVER (PARTITION BY company) THEN 1 ELSE 0 END
              AS aboveAvgVol
  FROM prof
)"""

SEASONAL_STOCK_PROFILE_SQL = f"WITH {_SEASONAL_BARS} SELECT * FROM prof_flag"

SEASONAL_VOLUME_FLAG_SQL = f"""WITH {q.BARS},
sb AS (SELECT *, CAST(weekofyear("Date") AS INTEGER) AS week_of_year FROM bars),
a AS (SELECT company, week_of_year, avg("Volume") AS avgVol FROM sb GROUP BY ALL)
SELECT company, "Date", week_of_year, "Volume", avgVol,
       CASE WHEN "Volume" > avgVol THEN 1 ELSE 0 END AS aboveAvgVol
FROM sb JOIN a USING (company, week_of_year)"""

SEASONAL_FEATURES_SQL = f"""WITH {q.IG_VALID}, {q.TW_VALID}, {_SEASONAL_BARS},
i AS ({_pair_sql('ig', 'likesCount', 'commentsCount',
                 'company, CAST(weekofyear(post_day) AS INTEGER) AS week_of_year',
                 ('instaLikeCountSum', 'instaCommentCountSum', 'instaLikeCountAvg',
                  'instaCommentCountAvg'))}),
t AS ({_pair_sql('tw', 'retweet_count', 'favorite_count',
                 'company, CAST(weekofyear(post_day) AS INTEGER) AS week_of_year',
                 ('retweetCountSum', 'favoriteCountSum', 'retweetCountAvg', 'favoriteCountAvg'))})
SELECT company, week_of_year, instaLikeCountSum, instaCommentCountSum, instaLikeCountAvg,
       instaCommentCountAvg, retweetCountSum, favoriteCountSum, retweetCountAvg, favoriteCountAvg,
       startDate, endDate, "Close", aboveAvgVol
FROM i JOIN t USING (company, week_of_year) JOIN prof_flag USING (company, week_of_year)"""

TIKTOK_SEASONAL_FEATURES_SQL = f"""WITH {q.TT_VALID},
k AS ({_pair_sql('tt', 'diggCount', 'commentCount',
                 'company, CAST(weekofyear(post_day) AS INTEGER) AS week_of_year',
                 SEASONAL_NAMES["tiktok"])}),
f AS ({SEASONAL_FEATURES_SQL})
SELECT f.* EXCLUDE (startDate, endDate, "Close", aboveAvgVol),
       tiktokLikeCountSum, tiktokCommentCountSum, tiktokLikeCountAvg, tiktokCommentCountAvg,
       startDate, endDate, "Close", aboveAvgVol
FROM f JOIN k USING (company, week_of_year)"""

YEAR_WEEK_FEATURES_SQL = f"""WITH {q.IG_VALID}, {q.TW_VALID}, {q.BARS},
igk AS (SELECT * EXCLUDE (week), {_YW_KEYS} FROM ig),
twk AS (SELECT * EXCLUDE (week), {_YW_KEYS} FROM tw),
i AS (SELECT company, iso_year, iso_week,
             CAST(coalesce(sum(likesCount), 0) AS BIGINT) AS instaLikeCountSum,
             CAST(coalesce(sum(commentsCount), 0) AS BIGINT) AS instaCommentCountSum,
             avg(likesCount) AS instaLikeCountAvg, avg(commentsCount) AS instaCommentCountAvg
      FROM igk GROUP BY ALL),
t AS (SELECT company, iso_year, iso_week,
             CAST(sum(view_count) AS BIGINT) AS twitterViewCountSum,
             CAST(sum(reply_count) AS BIGINT) AS twitterReplyCountSum,
             CAST(sum(retweet_count) AS BIGINT) AS twitterRetweetCountSum,
             CAST(sum(favorite_count) AS BIGINT) AS twitterLikeCountSum,
             CAST(sum(quote_count) AS BIGINT) AS twitterQuoteCountSum,
             avg(view_count) AS twitterViewCountMean, avg(reply_count) AS twitterReplyCountMean,
             avg(retweet_count) AS twitterRetweetCountMean, avg(favorite_count) AS twitterLikeCountMean,
             avg(quote_count) AS twitterQuoteCountMean
      FROM twk GROUP BY ALL),
b AS (SELECT company, CAST(isoyear("Date") AS INTEGER) AS iso_year,
             CAST(weekofyear("Date") AS INTEGER) AS iso_week,
             min("Date") AS startDate, max("Date") AS endDate,
             arg_min("Close", "Date") AS startClose, arg_max("Close", "Date") AS endClose
      FROM bars GROUP BY ALL)
SELECT company, iso_year, iso_week, instaLikeCountSum, instaCommentCountSum, instaLikeCountAvg,
       instaCommentCountAvg, {q.TW_COLS}, startDate, endDate, startClose, endClose,
       CASE WHEN (endClose - startClose) / nullif(startClose, 0) > 0.06 THEN 1 ELSE 0 END AS highChange
FROM i JOIN t USING (company, iso_year, iso_week) JOIN b USING (company, iso_year, iso_week)"""

PLATFORM_COVERAGE_SQL = f"""WITH {q.BARS_DROPPED},
w AS (
  SELECT company, {q.week_expr(q.day_expr('"timestamp"'))} AS week, 'ig' AS src FROM instagram_posts
  UNION ALL SELECT company, {q.week_expr(q.day_expr('created_at'))}, 'tw' FROM tweets
  UNION ALL SELECT company, {q.week_expr(q.day_expr('createTimeISO'))}, 'tt' FROM tiktok_posts
  UNION ALL SELECT company, week, 'bar' FROM bars_kept
  UNION ALL SELECT company, NULL, 'listed' FROM companies
),
pw AS (SELECT company, week, bool_or(src = 'ig') AND week IS NOT NULL AS ig,
              bool_or(src = 'tw') AND week IS NOT NULL AS tw,
              bool_or(src = 'tt') AND week IS NOT NULL AS tt,
              bool_or(src = 'bar') AND week IS NOT NULL AS bar
       FROM w GROUP BY company, week)
SELECT company, count(*) FILTER (WHERE ig) AS insta_weeks, count(*) FILTER (WHERE tw) AS twitter_weeks,
       count(*) FILTER (WHERE tt) AS tiktok_weeks, count(*) FILTER (WHERE bar) AS bar_weeks,
       count(*) FILTER (WHERE ig AND tw AND bar) AS j3_weeks,
       count(*) FILTER (WHERE ig AND tw AND bar AND tt) AS j4_weeks
FROM pw GROUP BY company"""
