"""Weekly queries: platform rollups, stock labels and the weekly feature tables.

Every function takes a session and a folder of raw tables and returns a lazy
DataFrame. ``*_SQL`` constants state the same result in DuckDB SQL over views
named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmarket.functions import dates
from postmarket.operators import features, market, posts
from postmarket.plans import common_sql as q
from postmarket.schemas import INSTAGRAM, TIKTOK, TWITTER
from postmarket.sources import tables

# ---------------------------------------------------------------- rollups


def instagram_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sums (nulls skipped, 0 when all null) and means of Instagram likes and comments."""
    return posts.platform_weekly(tables.instagram_posts(spark, data_dir), INSTAGRAM, "skip")


def twitter_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sums and means of the five tweet counts, a missing count taken as 0."""
    return posts.platform_weekly(tables.tweets(spark, data_dir), TWITTER, "zero")


def twitter_weekly_skip_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly tweet sums and means with missing counts left out (all missing: null)."""
    return posts.platform_weekly(tables.tweets(spark, data_dir), TWITTER, "skip_null")


def tiktok_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sums (nulls skipped) and means of TikTok likes, plays, shares and comments."""
    return posts.platform_weekly(tables.tiktok_posts(spark, data_dir), TIKTOK, "skip")


INSTAGRAM_WEEKLY_SQL = f"WITH {q.IG_VALID}, {q.IG_WEEKLY} SELECT * FROM ig_weekly"
TWITTER_WEEKLY_SQL = f"WITH {q.TW_VALID}, {q.TW_WEEKLY_ZERO} SELECT * FROM tw_weekly"
TWITTER_WEEKLY_SKIP_NULLS_SQL = f"WITH {q.TW_VALID}, {q.TW_WEEKLY_SKIP_NULL} SELECT * FROM tw_weekly"
TIKTOK_WEEKLY_SQL = f"WITH {q.TT_VALID}, {q.TT_WEEKLY} SELECT * FROM tt_weekly"

# ---------------------------------------------------------------- bars and labels


def _bars(spark: SparkSession, data_dir: str, cols=("Close", "Volume")) -> DataFrame:
    return market.weekly_bars(tables.stock_bars(spark, data_dir), cols)


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares traded per company and trading week."""
    return (_bars(spark, data_dir, ("Volume",)).groupBy("company", "week")
            .agg(F.sum("Volume").cast("long").alias("weeklyVol")))


def volume_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks whose volume is strictly above the company's mean weekly volume (no bar dropped)."""
    return market.with_volume_label(weekly_volume(spark, data_dir))


def price_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks whose close moved more than 6% from first to last trading day, either way."""
    weekly = market.weekly_bar_stats(_bars(spark, data_dir))
    return market.with_price_label(weekly).select("company", "week", "percentChange", "highChange")


def price_label_summed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks whose summed signed day-to-day returns exceed 6%."""
    return market.summed_price_label(_bars(spark, data_dir, ("Close",)))


def stock_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical weekly price-move and volume labels, after the flagged first bars are dropped."""
    return market.stock_labels(tables.stock_bars(spark, data_dir), tables.companies(spark, data_dir))


def drop_first_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bars without the earliest bar of companies flagged to drop it."""
    bars = market.distinct_bars(tables.stock_bars(spark, data_dir)
                                .select("company", "Date", "Open", "Close", "Volume"))
    return market.drop_first_bar(bars, tables.companies(spark, data_dir))


def week_slice(spark: SparkSession, data_dir: str, week: str = "2023-03-13") -> DataFrame:
    """The closes of one week, given by its Monday, for every company."""
    monday = F.lit(week).cast("date")
    bars = tables.stock_bars(spark, data_dir).where(F.col("Date").between(monday, F.date_add(monday, 6)))
    return bars.select("company", "Date", "Close").distinct()


WEEK_SLICE_SQL = """SELECT DISTINCT company, "Date", "Close" FROM stock_bars
WHERE "Date" BETWEEN DATE '2023-03-13' AND DATE '2023-03-19'"""


def distinct_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct trading weeks of each company with their number of bars."""
    return (_bars(spark, data_dir, ()).groupBy("company", "week")
            .agg(F.count(F.lit(1)).alias("bars")))


def next_day_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's next close within the same week and the return to it."""
    return (market.with_next_day_return(_bars(spark, data_dir, ("Close",)))
            .select("company", "Date", "Close", "nextClose", "percentChange"))


def week_to_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running first trading date of the week and the bar's own date."""
    return market.week_to_date_bounds(_bars(spark, data_dir, ()))


def weekly_close_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First/last trading dates and closes of each week, flagging a signed rise above 6%."""
    return market.weekly_close_range(_bars(spark, data_dir))


WEEKLY_VOLUME_SQL = f"""WITH {q.BARS}
SELECT company, week, CAST(sum("Volume") AS BIGINT) AS weeklyVol FROM bars GROUP BY company, week"""

VOLUME_LABEL_SQL = f"""WITH {q.BARS},
w AS (SELECT company, week, CAST(sum("Volume") AS BIGINT) AS weeklyVol FROM bars GROUP BY company, week)
SELECT company, week, weeklyVol,
       CASE WHEN weeklyVol > avg(weeklyVol) OVER (PARTITION BY company) THEN 1 ELSE 0 END AS aboveAvgVol
FROM w"""

PRICE_LABEL_SQL = f"""WITH {q.BARS},
w AS (SELECT company, week, arg_min("Close", "Date") AS f, arg_max("Close", "Date") AS l
      FROM bars GROUP BY company, week)
SELECT company, week, abs((l - f) / nullif(f, 0)) AS percentChange,
       CASE WHEN abs((l - f) / nullif(f, 0)) > 0.06 THEN 1 ELSE 0 END AS highChange
FROM w"""

PRICE_LABEL_SUMMED_SQL = f"""WITH {q.BARS},
r AS (SELECT company, week,
             (lead("Close") OVER (PARTITION BY company, week ORDER BY "Date") - "Close")
               / nullif("Close", 0) AS ret
      FROM bars),
w AS (SELECT company, week, sum(ret) AS percentChange FROM r GROUP BY company, week)
SELECT company, week, percentChange,
       CASE WHEN percentChange > 0.06 THEN 1 ELSE 0 END AS highChange FROM w"""

STOCK_LABELS_SQL = f"WITH {q.LABELS} SELECT * FROM labels"

DROP_FIRST_BAR_SQL = f"""WITH {q.BARS_DROPPED}
SELECT company, "Date", "Open", "Close", "Volume" FROM bars_kept"""

DISTINCT_WEEKS_SQL = f"""WITH {q.BARS}
SELECT company, week, count(*) AS bars FROM bars GROUP BY company, week"""

NEXT_DAY_RETURN_SQL = f"""WITH {q.BARS},
n AS (SELECT company, "Date", "Close",
             lead("Close") OVER (PARTITION BY company, week ORDER BY "Date") AS nextClose
      FROM bars)
SELECT company, "Date", "Close", nextClose, (nextClose - "Close") / nullif("Close", 0) AS percentChange
FROM n"""

WEEK_TO_DATE_BOUNDS_SQL = f"""WITH {q.BARS}
SELECT company, "Date", week,
       min("Date") OVER (PARTITION BY company, week ORDER BY "Date"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS startDate,
       "Date" AS endDate
FROM bars"""

WEEKLY_CLOSE_RANGE_SQL = f"""WITH {q.BARS},
w AS (SELECT company, week, min("Date") AS startDate, max("Date") AS endDate,
             arg_min("Close", "Date") AS startClose, arg_max("Close", "Date") AS endClose
      FROM bars GROUP BY company, week)
SELECT company, week, startDate, endDate, startClose, endClose,
       CASE WHEN (endClose - startClose) / nullif(startClose, 0) > 0.06 THEN 1 ELSE 0 END AS highChange
FROM w"""

# ---------------------------------------------------------------- feature tables


def _canonical_parts(spark: SparkSession, data_dir: str):
    tw = posts.platform_weekly(tables.tweets(spark, data_dir), TWITTER, "zero")
    ig = posts.platform_weekly(tables.instagram_posts(spark, data_dir), INSTAGRAM, "skip")
    labels = stock_labels(spark, data_dir)
    return tw, ig, labels


def weekly_features_from(tweets: DataFrame, instagram: DataFrame, bars: DataFrame,
                         companies: DataFrame) -> DataFrame:
    """The weekly feature table from raw tweet, Instagram, bar and company tables."""
    tw = posts.platform_weekly(tweets, TWITTER, "zero")
    ig = posts.platform_weekly(instagram, INSTAGRAM, "skip")
    labels = market.stock_labels(bars, companies)
    return features.join_features([tw, ig], labels, [TWITTER, INSTAGRAM])


def weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and week: Twitter and Instagram engagement with the week's labels.

    Labels, and the mean weekly volume behind them, are computed over every bar
    week before the join; only weeks present in all three inputs remain.
    """
    return weekly_features_from(tables.tweets(spark, data_dir), tables.instagram_posts(spark, data_dir),
                                tables.stock_bars(spark, data_dir), tables.companies(spark, data_dir))


def weekly_features_all_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly feature table with TikTok engagement added (22 features, 2 labels)."""
    tw, ig, labels = _canonical_parts(spark, data_dir)
    tt = posts.platform_weekly(tables.tiktok_posts(spark, data_dir), TIKTOK, "skip")
    return features.join_features([tw, ig, tt], labels, [TWITTER, INSTAGRAM, TIKTOK])


def weekly_features_instagram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instagram weekly engagement with the week's labels: the classifier input."""
    ig = posts.platform_weekly(tables.instagram_posts(spark, data_dir), INSTAGRAM, "skip")
    return features.join_features([ig], stock_labels(spark, data_dir), [INSTAGRAM])


WEEKLY_FEATURES_SQL = f"""WITH {q.TW_VALID}, {q.TW_WEEKLY_ZERO}, {q.IG_VALID}, {q.IG_WEEKLY}, {q.LABELS}
SELECT company, week, {q.TW_COLS}, {q.IG_COLS}, highChange, aboveAvgVol
FROM tw_weekly JOIN ig_weekly USING (company, week) JOIN labels USING (company, week)"""

WEEKLY_FEATURES_ALL_PLATFORMS_SQL = f"""WITH {q.TW_VALID}, {q.TW_WEEKLY_ZERO}, {q.IG_VALID},
{q.IG_WEEKLY}, {q.TT_VALID}, {q.TT_WEEKLY}, {q.LABELS}
SELECT company, week, {q.TW_COLS}, {q.IG_COLS}, {q.TT_COLS}, highChange, aboveAvgVol
FROM tw_weekly JOIN ig_weekly USING (company, week) JOIN tt_weekly USING (company, week)
JOIN labels USING (company, week)"""

WEEKLY_FEATURES_INSTAGRAM_SQL = f"""WITH {q.IG_VALID}, {q.IG_WEEKLY}, {q.LABELS}
SELECT company, week, {q.IG_COLS}, highChange, aboveAvgVol
FROM ig_weekly JOIN labels USING (company, week)"""


def week_label_column(df: DataFrame) -> DataFrame:
    """Insert ``week_label`` ('Monday/Sunday') right after ``week``."""
    label = dates.week_label("week", dates.week_end("week")).alias("week_label")
    rest = [c for c in df.columns if c not in ("company", "week")]
    return df.select("company", "week", label, *rest)
