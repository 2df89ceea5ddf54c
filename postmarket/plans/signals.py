"""Does engagement run ahead of the stock? Lead and lag, a backtest, bursts, and what was known when.

Posts are summed per day, week or six-hour slot before a company's rows come together, so
what one task holds of a company is bounded by the time span and not by its posts.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmarket.functions import dates, measures
from postmarket.operators import market, posts
from postmarket.operators.quality import utc_day
from postmarket.plans import common_sql as q
from postmarket.schemas import INSTAGRAM, TIKTOK, TWITTER
from postmarket.sources import tables

LIKES = ((INSTAGRAM, "likesCount"), (TWITTER, "favorite_count"), (TIKTOK, "diggCount"))

# Sessions by which returns are moved against likes, and the pairs that a correlation needs.
LAGS = range(-10, 11)
MIN_PAIRS = 30
# How close two correlations count as equal.
TOLERANCE = 1e-9

# Weeks before a week that its engagement is compared with.
USUAL_WEEKS = 13

BURST_GAP_HOURS = 6
BURST_POSTS = 3


def lagged_correlation(likes: np.ndarray, returns: np.ndarray) -> tuple[float | None, float | None]:
    """Their correlation and its p-value under all rotations of the returns.

    A rotation keeps the returns' own pattern but breaks its link to the likes. Both are
    None below ``MIN_PAIRS`` pairs or if one side is constant.
    """
    n = len(likes)
    if n < MIN_PAIRS or np.ptp(likes) == 0 or np.ptp(returns) == 0:
        return None, None
    a, b = ((x - x.mean()) / (x.std() * np.sqrt(n)) for x in (likes, returns))
    # The products with every rotation at once, by the convolution theorem.
    rotated = np.fft.irfft(np.fft.rfft(a) * np.conj(np.fft.rfft(b)), n)
    corr = float(a @ b)
    return corr, float(np.mean(np.abs(rotated) >= abs(corr) - TOLERANCE))


def lead_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily likes with returns up to ten sessions earlier and later, with p-values.

    A positive lag pairs likes with later returns. A post counts for the first session on or
    after its day. Per company and platform, sessions run from the first to the last with a post.
    """
    daily = []
    for platform, column in LIKES:
        valid = posts.valid_posts(tables.platform_posts(spark, data_dir, platform), platform, [column])
        daily.append(valid.groupBy("company", "post_day").agg(
            F.coalesce(F.sum(column), F.lit(0)).cast("double").alias("likes"))
            .withColumn("platform", F.lit(platform.name)))
    sessions = market.distinct_bars(tables.stock_bars(spark, data_dir).select("company", "Date", "Close"))

    def profile(days: pd.DataFrame, bars: pd.DataFrame) -> pd.DataFrame:
        rows = []
        bars = bars.sort_values("Date")
        close, at = bars["Close"].to_numpy(float), pd.to_datetime(bars["Date"]).to_numpy()
        returns = np.full(len(close), np.nan)
        if len(close) > 1:
            np.divide(close[1:], close[:-1], out=returns[1:], where=close[:-1] != 0)
            returns -= 1
        for platform, own in days.groupby("platform"):
            day = pd.to_datetime(own["post_day"]).to_numpy()
            place = np.searchsorted(at, day)
            counts = (place < len(at)) & (day >= at[0]) if len(at) else np.zeros(len(day), bool)
            place, likes = place[counts], own["likes"].to_numpy()[counts]
            if not len(place):
                continue
            first, last = place.min(), place.max()
            series = np.bincount(place - first, likes, last - first + 1)
            for lag in LAGS:
                target = np.arange(first, last + 1) + lag
                fits = (target >= 0) & (target < len(returns))
                moved = returns[target[fits]]
                known = ~np.isnan(moved)
                if known.any():
                    corr, p_value = lagged_correlation(series[fits][known], moved[known])
                    rows.append((own["company"].iloc[0], platform, lag, int(known.sum()), corr, p_value))
        return pd.DataFrame(rows, columns=["company", "platform", "lag", "pairs", "corr", "p_value"])

    return (reduce(DataFrame.unionByName, daily).groupBy("company")
            .cogroup(sessions.groupBy("company"))
            .applyInPandas(profile, "company string, platform string, lag int, pairs long, corr double, "
                                    "p_value double"))


def engagement_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns in the week after, by how unusual each company's engagement was.

    A week's likes are divided by the mean of the 13 weeks before, as far as all of them had
    been collected by the week's end. Companies are sorted into thirds by this figure.
    """
    valid = posts.valid_posts(tables.instagram_posts(spark, data_dir), INSTAGRAM,
                              ["likesCount", "scraped_at"])
    # Late posts count from the week in which they were collected.
    sums = (valid.groupBy("company", "week", dates.week_start(utc_day("scraped_at")).alias("known"))
            .agg(F.coalesce(F.sum("likesCount"), F.lit(0)).alias("likes"), F.count(F.lit(1)).alias("posts")))
    seen = (sums.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(USUAL_WEEKS))))
            .withColumn("at", F.date_add("week", F.col("later") * 7)).where("known <= at"))
    own = F.col("later") == 0
    attention = (seen.groupBy("company", F.col("at").alias("week")).agg(
        F.sum(F.when(own, F.col("likes"))).alias("likes"), F.count_if(own).alias("seen"),
        F.coalesce(F.sum(F.when(~own, F.col("likes"))), F.lit(0)).alias("before"))
        .where("seen > 0 AND before > 0")
        .select("company", "week", (F.col("likes") / (F.col("before") / USUAL_WEEKS)).alias("attention")))
    closes = market.weekly_bars(tables.stock_bars(spark, data_dir), ("Close",)).groupBy(
        "company", "week").agg(F.max_by("Close", "Date").alias("close"))
    after = closes.select("company", F.date_sub("week", 7).alias("week"), F.col("close").alias("next"))
    returns = closes.join(after, ["company", "week"]).select(
        "company", "week", (F.try_divide("next", "close") - 1).alias("change")).where("change IS NOT NULL")
    by_week = Window.partitionBy("week")
    ranked = (attention.join(returns, ["company", "week"])
              .withColumn("rank", F.row_number().over(by_week.orderBy("attention", "company")))
              .withColumn("n", F.count(F.lit(1)).over(by_week)).where("n >= 3"))
    third = (F.floor(3 * (F.col("rank") - 1) / F.col("n")) + 1).cast("int")
    weeks = ranked.groupBy("week", third.alias("third")).agg(
        F.count(F.lit(1)).alias("companies"), F.avg("change").alias("mean_return"))
    so_far = Window.partitionBy("third").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return weeks.withColumn("growth", F.product(1 + F.col("mean_return")).over(so_far))


def engagement_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's Instagram engagement as it stood at the close of every later week.

    A row stands for a Sunday on which posts of the week became known, and covers all that
    were known by then.
    """
    valid = posts.valid_posts(tables.instagram_posts(spark, data_dir), INSTAGRAM,
                              ["likesCount", "commentsCount", "scraped_at"])
    added = valid.groupBy("company", "week", dates.week_end(utc_day("scraped_at")).alias("as_of")).agg(
        F.count(F.lit(1)).alias("posts"),
        *[f(c).alias(f"{c}_{name}") for c in ("likesCount", "commentsCount")
          for name, f in (("sum", F.sum), ("n", F.count))])
    so_far = (Window.partitionBy("company", "week").orderBy("as_of")
              .rowsBetween(Window.unboundedPreceding, 0))

    def total(c: str):
        return F.coalesce(F.sum(c).over(so_far), F.lit(0))

    return added.select(
        "company", "week", "as_of", total("posts").alias("posts"),
        total("likesCount_sum").alias("instaLikeCountSum"),
        total("commentsCount_sum").alias("instaCommentCountSum"),
        F.try_divide(total("likesCount_sum"), total("likesCount_n")).alias("instaLikeCountAvg"),
        F.try_divide(total("commentsCount_sum"), total("commentsCount_n")).alias("instaCommentCountAvg"))


def posting_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more posts at most six hours apart on any platform, and the returns after them.

    Returns run from the last close up to the burst's last day to the first and fifth session
    after it.
    """
    slot = BURST_GAP_HOURS * 3600
    found = []
    for platform, column in LIKES:
        head = F.substring(platform.time_col, 1, 19)
        time = F.when(head.rlike(dates.ISO_SECONDS_RE + "$"),
                      F.try_to_timestamp(F.concat(head, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
        found.append(tables.platform_posts(spark, data_dir, platform).select(
            "company", F.col(platform.id_col).alias("id"), F.unix_seconds(time).alias("time"),
            F.coalesce(column, F.lit(0)).alias("likes"), F.lit(platform.name).alias("platform"))
            .where("time IS NOT NULL").distinct())
    timed = reduce(DataFrame.unionByName, found)
    # Posts of one slot always belong together, so slots are joined into bursts instead of posts.
    names = [platform.name for platform, _ in LIKES]
    slots = timed.groupBy("company", F.floor(F.col("time") / slot).alias("slot")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("posts"),
        F.sum("likes").alias("likes"),
        *[F.max((F.col("platform") == name).cast("int")).alias(name) for name in names])
    in_order = Window.partitionBy("company").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > slot, F.lit(True)).cast("int")
    bursts = (slots.withColumn("begins", begins).withColumn("burst", F.sum("begins").over(in_order))
              .groupBy("company", "burst").agg(
                  F.min("first").alias("first"), F.max("last").alias("last"), F.sum("posts").alias("posts"),
                  reduce(lambda a, b: a + b, [F.max(name) for name in names]).alias("platforms"),
                  F.sum("likes").alias("likes"))
              .where(F.col("posts") >= BURST_POSTS)
              .withColumn("Date", F.date_from_unix_date(F.floor(F.col("last") / 86400).cast("int"))))
    by_day = Window.partitionBy("company").orderBy("Date")
    sessions = (market.distinct_bars(tables.stock_bars(spark, data_dir).select("company", "Date", "Close"))
                .select("company", "Date", F.struct(
                    "Close", F.lead("Close", 1).over(by_day).alias("after_1"),
                    F.lead("Close", 5).over(by_day).alias("after_5")).alias("session")))
    latest = F.last("session", ignorenulls=True).over(Window.partitionBy("company").orderBy(
        "Date", F.col("burst").isNotNull()).rowsBetween(Window.unboundedPreceding, 0))
    return (bursts.unionByName(sessions, allowMissingColumns=True).withColumn("session", latest)
            .where("burst IS NOT NULL")
            .select("company", F.timestamp_seconds("first").alias("burst_start"),
                    F.timestamp_seconds("last").alias("burst_end"), "posts", "platforms", "likes",
                    measures.relative_change("session.Close", "session.after_1").alias("return_1"),
                    measures.relative_change("session.Close", "session.after_5").alias("return_5")))


ENGAGEMENT_BACKTEST_SQL = f"""WITH {q.BARS},
p AS (SELECT DISTINCT company, id, likesCount, {q.day_expr('"timestamp"')} AS post_day,
             CAST(scraped_at AS TIMESTAMP) AS seen FROM instagram_posts),
ig AS (SELECT *, {q.week_expr('post_day')} AS week FROM p WHERE post_day IS NOT NULL),
w AS (SELECT DISTINCT company, week FROM ig),
a AS (SELECT w.company, w.week,
             sum(likesCount) FILTER (WHERE ig.week = w.week) AS own,
             count(*) FILTER (WHERE ig.week = w.week) AS n_own,
             sum(likesCount) FILTER (WHERE ig.week < w.week) AS before
      FROM w JOIN ig ON ig.company = w.company AND ig.week BETWEEN w.week - 91 AND w.week
                    AND ig.seen < w.week + 7 GROUP BY ALL),
c AS (SELECT company, week, arg_max("Close", "Date") AS c FROM bars GROUP BY ALL),
r AS (SELECT a.company, a.week, coalesce(own, 0) / (before / 13) AS attention, n.c / nullif(c.c, 0) - 1 AS ret
      FROM a JOIN c USING (company, week) JOIN c n ON n.company = a.company AND n.week = a.week + 7
      WHERE n_own > 0 AND before > 0 AND c.c <> 0),
k AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY attention, company) AS rank,
             count(*) OVER (PARTITION BY week) AS n FROM r),
t AS (SELECT week, CAST(floor(3 * (rank - 1) / n) + 1 AS INTEGER) AS third, count(*) AS companies,
             avg(ret) AS mean_return FROM k WHERE n >= 3 GROUP BY ALL)
SELECT *, product(1 + mean_return) OVER (PARTITION BY third ORDER BY week) AS growth FROM t"""

ENGAGEMENT_AS_KNOWN_SQL = f"""WITH
p AS (SELECT DISTINCT company, id, likesCount, commentsCount, {q.day_expr('"timestamp"')} AS post_day,
             {q.week_expr('CAST(scraped_at AS TIMESTAMP)')} + 6 AS as_of FROM instagram_posts),
ig AS (SELECT *, {q.week_expr('post_day')} AS week FROM p WHERE post_day IS NOT NULL),
s AS (SELECT DISTINCT company, week, as_of FROM ig)
SELECT s.company, s.week, s.as_of, count(*) AS posts,
       CAST(coalesce(sum(likesCount), 0) AS BIGINT) AS instaLikeCountSum,
       CAST(coalesce(sum(commentsCount), 0) AS BIGINT) AS instaCommentCountSum,
       avg(likesCount) AS instaLikeCountAvg, avg(commentsCount) AS instaCommentCountAvg
FROM s JOIN ig ON ig.company = s.company AND ig.week = s.week AND ig.as_of <= s.as_of
GROUP BY ALL"""

_TIMED = " UNION ALL ".join(
    f"""SELECT DISTINCT company, {key} AS id, '{name}' AS platform, coalesce({likes}, 0) AS likes,
        CASE WHEN regexp_matches({time}, '{dates.ISO_SECONDS_RE}')
             THEN try_strptime(substr({time}, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS t FROM {table}"""
    for name, table, key, likes, time in (
        ("instagram", "instagram_posts", "id", "likesCount", '"timestamp"'),
        ("twitter", "tweets", "tweet_id", "favorite_count", "created_at"),
        ("tiktok", "tiktok_posts", "id", "diggCount", "createTimeISO")))

POSTING_BURSTS_SQL = f"""WITH {q.BARS}, p AS ({_TIMED}),
g AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 6 HOUR THEN 0 ELSE 1 END AS begins
      FROM p WHERE t IS NOT NULL WINDOW w AS (PARTITION BY company ORDER BY t)),
n AS (SELECT *, sum(begins) OVER (PARTITION BY company ORDER BY t) AS burst FROM g),
b AS (SELECT company, min(t) AS burst_start, max(t) AS burst_end, count(*) AS posts,
             CAST(count(DISTINCT platform) AS INTEGER) AS platforms, CAST(sum(likes) AS BIGINT) AS likes
      FROM n GROUP BY company, burst HAVING count(*) >= 3),
s AS (SELECT company, "Date" AS d, "Close" AS c, lead("Close", 1) OVER w AS c1, lead("Close", 5) OVER w AS c5
      FROM bars WINDOW w AS (PARTITION BY company ORDER BY "Date"))
SELECT b.*, (c1 - c) / nullif(c, 0) AS return_1, (c5 - c) / nullif(c, 0) AS return_5
FROM b ASOF LEFT JOIN s ON b.company = s.company AND s.d <= CAST(b.burst_end AS DATE)"""
