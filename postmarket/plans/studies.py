"""Does engagement go with the market? Event study, correlations, and gaps in the daily bars.

One company's sessions are at most one row per trading day, so the windows over a
company's sessions hold a bounded number of rows; posts are reduced to days or weeks
before they meet the bars.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmarket.functions import dates, measures
from postmarket.operators import daily, market, posts
from postmarket.plans import common_sql as q
from postmarket.schemas import INSTAGRAM, TIKTOK, TWITTER
from postmarket.sources import tables

# Sessions after the event at which the return is measured.
HORIZONS = (0, 1, 5)

# Name of each weekly engagement figure, by platform and source column.
CORRELATED = (
    (INSTAGRAM, {"instagram_likes": "likesCount", "instagram_comments": "commentsCount"}),
    (TWITTER, {"twitter_likes": "favorite_count", "twitter_retweets": "retweet_count"}),
    (TIKTOK, {"tiktok_likes": "diggCount", "tiktok_plays": "playCount"}),
)


def post_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean returns after sessions with a standout Instagram post, beside all other sessions.

    A standout post beats its company's means in likes and comments and counts for the
    first session on or after its day. Returns run from the close before that session.
    """
    sessions = market.distinct_bars(
        tables.stock_bars(spark, data_dir).select("company", "Date", "Close"))
    standout_days = (daily.above_average(daily.deviated_posts(tables.instagram_posts(spark, data_dir)))
                     .select("company", F.col("post_day").alias("Date")).distinct())
    days = (sessions.withColumn("session", F.lit(True))
            .unionByName(standout_days.withColumn("standout", F.lit(True)), allowMissingColumns=True)
            .groupBy("company", "Date")
            .agg(F.max("Close").alias("Close"), F.max("session").alias("session"),
                 F.max("standout").alias("standout")))
    by_day = Window.partitionBy("company").orderBy("Date")
    # Each day belongs to the first session from it on; days before the first session to none.
    next_session = F.first(F.when(F.col("session"), F.col("Date")), ignorenulls=True).over(
        by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    started = F.max("session").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    events = (days.withColumn("at", next_session).withColumn("started", started)
              .where("started AND at IS NOT NULL")
              .groupBy("company", F.col("at").alias("Date"))
              .agg(F.max("Close").alias("Close"),
                   F.coalesce(F.max("standout"), F.lit(False)).alias("standout")))
    # The only Close of a group is that of its session.
    before = F.lag("Close").over(by_day)
    changes = events.select("company", "standout", F.array(*[
        measures.relative_change(before, F.lead("Close", h).over(by_day) if h else F.col("Close"))
        for h in HORIZONS]).alias("changes"))
    returns = changes.select("company", "standout", F.posexplode("changes").alias("place", "change"))
    horizon = F.element_at(F.array(*map(F.lit, HORIZONS)), F.col("place") + 1)
    counted = F.col("change").isNotNull()
    return (returns.groupBy("company", horizon.alias("horizon")).agg(
        F.count_if(counted & F.col("standout")).alias("standout_sessions"),
        F.count_if(counted & ~F.col("standout")).alias("other_sessions"),
        F.avg(F.when(F.col("standout"), F.col("change"))).alias("standout_return"),
        F.avg(F.when(~F.col("standout"), F.col("change"))).alias("other_return")))


def engagement_market_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and weekly engagement figure: its correlation with price move and volume.

    A correlation needs three weeks and variation on both sides; otherwise it is null.
    """
    weekly = []
    for platform, names in CORRELATED:
        valid = posts.valid_posts(tables.platform_posts(spark, data_dir, platform), platform,
                                  list(names.values()))
        sums = valid.groupBy("company", "week").agg(
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for name, c in names.items()])
        weekly.append(sums.unpivot(["company", "week"], list(names), "metric", "value"))
    bars = market.weekly_bar_stats(market.weekly_bars(tables.stock_bars(spark, data_dir),
                                                      ("Close", "Volume")))
    move = F.abs(measures.relative_change("startClose", "endClose"))
    bars = (bars.select("company", "week", move.alias("price"), F.col("weeklyVol").alias("volume"))
            .where("price IS NOT NULL"))

    def varies(c: str):
        return F.min(c) < F.max(c)

    def correlation(c: str):
        spread = F.stddev_pop("value") * F.stddev_pop(c)
        return F.when((F.count(F.lit(1)) >= 3) & varies("value") & varies(c),
                      F.try_divide(F.covar_pop("value", c), spread))

    return (reduce(DataFrame.unionByName, weekly).join(bars, ["company", "week"])
            .groupBy("company", "metric").agg(
                F.count(F.lit(1)).alias("weeks"), correlation("price").alias("corr_price"),
                correlation("volume").alias("corr_volume")))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and week: trading days expected from its exchange, and those without a bar.

    An exchange trades on every day on which one of its companies has a bar. A company
    is expected to trade from its first to its last bar. ``edge_missing`` marks weeks
    whose price move starts or ends on another day than the exchange's week does.
    """
    listed = tables.companies(spark, data_dir).select("company", "exchange").distinct()
    bars = (tables.stock_bars(spark, data_dir).select("company", "Date").join(listed, "company")
            .withColumn("week", dates.week_start("Date")))
    exchange_weeks = bars.groupBy("exchange", "week").agg(F.collect_set("Date").alias("days"))
    present = bars.groupBy("company", "week").agg(F.collect_set("Date").alias("present"))
    spans = bars.groupBy("company", "exchange").agg(F.min("Date").alias("first"),
                                                    F.max("Date").alias("last"))
    weeks = spans.withColumn("week", F.explode(F.sequence(
        dates.week_start("first"), dates.week_start("last"), F.expr("INTERVAL 7 DAYS"))))
    expected = F.array_sort(F.filter("days", lambda d: d.between(F.col("first"), F.col("last"))))
    found = (weeks.join(exchange_weeks, ["exchange", "week"])
             .join(present, ["company", "week"], "left")
             .select("company", "week", expected.alias("expected"),
                     F.coalesce("present", F.array().cast("array<date>")).alias("present"))
             .where(F.size("expected") > 0))
    n_expected = F.size("expected").cast("long")
    n_present = F.size(F.array_intersect("expected", "present")).cast("long")
    edges = (F.array_contains("present", F.element_at("expected", 1))
             & F.array_contains("present", F.element_at("expected", -1)))
    return found.select("company", "week", n_expected.alias("expected_bars"), n_present.alias("bars"),
                        (n_expected - n_present).alias("missing_bars"),
                        F.when(edges, 0).otherwise(1).alias("edge_missing"))


POST_EVENT_STUDY_SQL = f"""WITH {q.IG_VALID}, {q.BARS},
means AS (SELECT company, avg(likesCount) AS l, avg(commentsCount) AS c FROM ig GROUP BY company),
standout AS (SELECT DISTINCT ig.company, post_day FROM ig JOIN means USING (company)
             WHERE likesCount > l AND commentsCount > c),
s AS (SELECT company, "Date", "Close", lag("Date") OVER w AS prev_date, lag("Close") OVER w AS c0,
             "Close" AS h0, lead("Close", 1) OVER w AS h1, lead("Close", 5) OVER w AS h5
      FROM bars WINDOW w AS (PARTITION BY company ORDER BY "Date")),
e AS (SELECT s.*, EXISTS (SELECT 1 FROM standout o WHERE o.company = s.company
                          AND o.post_day <= s."Date"
                          AND (o.post_day > s.prev_date OR o.post_day = s."Date")) AS event FROM s),
r AS (SELECT company, event, 0 AS horizon, (h0 - c0) / nullif(c0, 0) AS ret FROM e
      UNION ALL SELECT company, event, 1, (h1 - c0) / nullif(c0, 0) FROM e
      UNION ALL SELECT company, event, 5, (h5 - c0) / nullif(c0, 0) FROM e)
SELECT company, horizon, count(ret) FILTER (WHERE event) AS standout_sessions,
       count(ret) FILTER (WHERE NOT event) AS other_sessions,
       avg(ret) FILTER (WHERE event) AS standout_return,
       avg(ret) FILTER (WHERE NOT event) AS other_return
FROM r GROUP BY company, horizon"""


def _metric_sql(source: str, name: str, column: str) -> str:
    return (f"SELECT company, week, '{name}' AS metric, coalesce(sum({column}), 0) AS v "
            f"FROM {source} GROUP BY company, week")


ENGAGEMENT_MARKET_CORRELATION_SQL = f"""WITH {q.IG_VALID}, {q.TW_VALID}, {q.TT_VALID}, {q.BARS},
m AS ({" UNION ALL ".join(_metric_sql(source, name, column)
                          for source, (_, names) in zip(("ig", "tw", "tt"), CORRELATED)
                          for name, column in names.items())}),
b AS (SELECT company, week, sum("Volume") AS vol,
             abs((arg_max("Close", "Date") - arg_min("Close", "Date"))
                 / nullif(arg_min("Close", "Date"), 0)) AS price
      FROM bars GROUP BY company, week)
SELECT company, metric, count(*) AS weeks,
       CASE WHEN count(*) >= 3 AND min(v) < max(v) AND min(price) < max(price)
            THEN corr(v, price) END AS corr_price,
       CASE WHEN count(*) >= 3 AND min(v) < max(v) AND min(vol) < max(vol)
            THEN corr(v, vol) END AS corr_volume
FROM m JOIN b USING (company, week) WHERE price IS NOT NULL GROUP BY company, metric"""

BAR_GAPS_SQL = f"""WITH {q.BARS},
b AS (SELECT DISTINCT bars.company, exchange, "Date", week
      FROM bars JOIN companies ON bars.company = companies.company),
span AS (SELECT company, exchange, min("Date") AS lo, max("Date") AS hi FROM b GROUP BY ALL),
d AS (SELECT DISTINCT exchange, "Date", week FROM b),
e AS (SELECT span.company, d.week, d."Date", b."Date" IS NOT NULL AS has
      FROM span JOIN d ON span.exchange = d.exchange AND d."Date" BETWEEN lo AND hi
      LEFT JOIN b ON b.company = span.company AND b."Date" = d."Date")
SELECT company, week, count(*) AS expected_bars, count(*) FILTER (WHERE has) AS bars,
       count(*) FILTER (WHERE NOT has) AS missing_bars,
       CASE WHEN arg_min(has, "Date") AND arg_max(has, "Date") THEN 0 ELSE 1 END AS edge_missing
FROM e GROUP BY company, week"""
