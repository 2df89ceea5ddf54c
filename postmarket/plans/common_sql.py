"""DuckDB SQL fragments shared by the reference SQL of the queries.

Each query that can state its result in plain SQL carries that SQL beside its
code; the tests run it in DuckDB over the same parquet tables (registered as
views under their table names) and compare it with the Spark result. The
fragments below are the common table expressions those statements start from.
"""

# A post day is the date in the first 10 characters of a post time.
DAY_RE = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}'"


def day_expr(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, {DAY_RE}) "
            f"THEN CAST(try_strptime(substr({col}, 1, 10), '%Y-%m-%d') AS DATE) END")


def week_expr(col: str) -> str:
    return f"CAST(date_trunc('week', {col}) AS DATE)"


# Instagram posts, each id once, with a usable day and its Monday.
IG_VALID = f"""
ig_raw AS (
  SELECT DISTINCT company, id, ownerUsername, "timestamp", likesCount, commentsCount,
         {day_expr('"timestamp"')} AS post_day
  FROM instagram_posts
),
ig AS (
  SELECT *, {week_expr('post_day')} AS week FROM ig_raw WHERE post_day IS NOT NULL
)"""

TW_VALID = f"""
tw_raw AS (
  SELECT DISTINCT company, tweet_id, view_count, reply_count, retweet_count, favorite_count,
         quote_count, created_at, {day_expr('created_at')} AS post_day
  FROM tweets
),
tw AS (
  SELECT *, {week_expr('post_day')} AS week FROM tw_raw WHERE post_day IS NOT NULL
)"""

TT_VALID = f"""
tt_raw AS (
  SELECT DISTINCT company, id, diggCount, playCount, shareCount, commentCount,
         {day_expr('createTimeISO')} AS post_day
  FROM tiktok_posts
),
tt AS (
  SELECT *, {week_expr('post_day')} AS week FROM tt_raw WHERE post_day IS NOT NULL
)"""

# Distinct bars with their Monday.
BARS = f"""
bars AS (
  SELECT DISTINCT company, "Date", "Open", "Close", "Volume", {week_expr('"Date"')} AS week
  FROM stock_bars
)"""

# Bars after the flagged companies lose their earliest bar.
BARS_DROPPED = BARS + """,
first_bars AS (
  SELECT b.company, min(b."Date") AS first_date
  FROM bars b JOIN companies c ON b.company = c.company AND c.drop_first_bar
  GROUP BY b.company
),
bars_kept AS (
  SELECT b.* FROM bars b LEFT JOIN first_bars f
    ON b.company = f.company AND b."Date" = f.first_date
  WHERE f.first_date IS NULL
)"""

# Canonical weekly labels over the kept bars.
LABELS = BARS_DROPPED + """,
bar_weeks AS (
  SELECT company, week, CAST(sum("Volume") AS BIGINT) AS weeklyVol,
         arg_min("Close", "Date") AS startClose, arg_max("Close", "Date") AS endClose
  FROM bars_kept GROUP BY company, week
),
labels AS (
  SELECT company, week,
         CASE WHEN abs((endClose - startClose) / nullif(startClose, 0)) > 0.06 THEN 1 ELSE 0 END
           AS highChange,
         CASE WHEN weeklyVol > avg(weeklyVol) OVER (PARTITION BY company) THEN 1 ELSE 0 END
           AS aboveAvgVol
  FROM bar_weeks
)"""

IG_WEEKLY = """
ig_weekly AS (
  SELECT company, week,
         CAST(coalesce(sum(likesCount), 0) AS BIGINT) AS instaLikeCountSum,
         CAST(coalesce(sum(commentsCount), 0) AS BIGINT) AS instaCommentCountSum,
         avg(likesCount) AS instaLikeCountAvg,
         avg(commentsCount) AS instaCommentCountAvg
  FROM ig GROUP BY company, week
)"""

TW_WEEKLY_ZERO = """
tw_weekly AS (
  SELECT company, week,
         CAST(sum(coalesce(view_count, 0)) AS BIGINT) AS twitterViewCountSum,
         CAST(sum(coalesce(reply_count, 0)) AS BIGINT) AS twitterReplyCountSum,
         CAST(sum(coalesce(retweet_count, 0)) AS BIGINT) AS twitterRetweetCountSum,
         CAST(sum(coalesce(favorite_count, 0)) AS BIGINT) AS twitterLikeCountSum,
         CAST(sum(coalesce(quote_count, 0)) AS BIGINT) AS twitterQuoteCountSum,
         avg(coalesce(view_count, 0)) AS twitterViewCountMean,
         avg(coalesce(reply_count, 0)) AS twitterReplyCountMean,
         avg(coalesce(retweet_count, 0)) AS twitterRetweetCountMean,
         avg(coalesce(favorite_count, 0)) AS twitterLikeCountMean,
         avg(coalesce(quote_count, 0)) AS twitterQuoteCountMean
  FROM tw GROUP BY company, week
)"""

TW_WEEKLY_SKIP_NULL = """
tw_weekly AS (
  SELECT company, week,
         CAST(sum(view_count) AS BIGINT) AS twitterViewCountSum,
         CAST(sum(reply_count) AS BIGINT) AS twitterReplyCountSum,
         CAST(sum(retweet_count) AS BIGINT) AS twitterRetweetCountSum,
         CAST(sum(favorite_count) AS BIGINT) AS twitterLikeCountSum,
         CAST(sum(quote_count) AS BIGINT) AS twitterQuoteCountSum,
         avg(view_count) AS twitterViewCountMean,
         avg(reply_count) AS twitterReplyCountMean,
         avg(retweet_count) AS twitterRetweetCountMean,
         avg(favorite_count) AS twitterLikeCountMean,
         avg(quote_count) AS twitterQuoteCountMean
  FROM tw GROUP BY company, week
)"""

TT_WEEKLY = """
tt_weekly AS (
  SELECT company, week,
         CAST(coalesce(sum(diggCount), 0) AS BIGINT) AS ttLikeCountSum,
         CAST(coalesce(sum(playCount), 0) AS BIGINT) AS ttPlayCountSum,
         CAST(coalesce(sum(shareCount), 0) AS BIGINT) AS ttShareCountSum,
         CAST(coalesce(sum(commentCount), 0) AS BIGINT) AS ttCommentCountSum,
         avg(diggCount) AS ttLikeCountAvg,
         avg(playCount) AS ttPlayCountAvg,
         avg(shareCount) AS ttShareCountAvg,
         avg(commentCount) AS ttCommentCountAvg
  FROM tt GROUP BY company, week
)"""

TW_COLS = ("twitterViewCountSum, twitterReplyCountSum, twitterRetweetCountSum, "
           "twitterLikeCountSum, twitterQuoteCountSum, twitterViewCountMean, "
           "twitterReplyCountMean, twitterRetweetCountMean, twitterLikeCountMean, "
           "twitterQuoteCountMean")
IG_COLS = "instaLikeCountSum, instaCommentCountSum, instaLikeCountAvg, instaCommentCountAvg"
TT_COLS = ("ttLikeCountSum, ttPlayCountSum, ttShareCountSum, ttCommentCountSum, "
           "ttLikeCountAvg, ttPlayCountAvg, ttShareCountAvg, ttCommentCountAvg")

# Bars with their daily moves (basis points and percent from the company mean volume).
MOVES = BARS + """,
mean_vol AS (SELECT company, avg("Volume") AS v FROM bars GROUP BY company),
moves AS (
  SELECT b.company, b."Date", b."Volume",
         abs((b."Close" - b."Open") / nullif(b."Open", 0) * 10000) AS Change_Price,
         abs((b."Volume" - m.v) / nullif(m.v, 0) * 100) AS Change_Volume
  FROM bars b JOIN mean_vol m USING (company)
)"""

# Instagram posts with the company means and deviations.
IG_DEV = IG_VALID + """,
ig_means AS (
  SELECT company, count(*) AS posts, avg(likesCount) AS m_likes, avg(commentsCount) AS m_comments
  FROM ig GROUP BY company
),
ig_dev AS (
  SELECT ig.*, m.m_likes, m.m_comments,
         (ig.likesCount - m.m_likes) / nullif(m.m_likes, 0) * 100 AS percent_likes_dev,
         (ig.commentsCount - m.m_comments) / nullif(m.m_comments, 0) * 100 AS percent_comments_dev,
         coalesce(ig.likesCount > m.m_likes AND ig.commentsCount > m.m_comments, false) AS above
  FROM ig JOIN ig_means m USING (company)
)"""

DAILY_SELECT = """
SELECT d.company, d.id, d.ownerUsername, d."timestamp", d.likesCount, d.commentsCount,
       d.percent_likes_dev, d.percent_comments_dev, m."Date", m."Volume",
       m.Change_Price, m.Change_Volume
FROM ig_dev d JOIN moves m ON d.company = m.company AND d.post_day = m."Date"
"""
