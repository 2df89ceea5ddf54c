"""A small hand-built company whose expected results are worked out by hand.

Made-up rows for the test. They cover a week that crosses the year end, the
Sunday/Monday boundary, a week whose view counts are all missing, a value
equal to its mean, a move of exactly 6%, a fall, weekend posts and a one-day
first week.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Row

from postmarket import schemas
from postmarket.plans import daily, weekly
from postmarket.session import scratch_dir

D = dt.date


def _rows(schema, values):
    names = schema.fieldNames()
    return [Row(**{n: v.get(n) for n in names}) for v in values]


@pytest.fixture(scope="module")
def acme_dir(spark):
    base = scratch_dir(spark, "worked_example")
    ts = dt.datetime(2023, 6, 1)
    tables = {
        "companies": [dict(company="acme", ticker="ACM", name="Acme", exchange="X",
                           listed_on=D(2000, 1, 1), instagram_user="acme", drop_first_bar=True)],
        "tweets": [
            dict(tweet_id=1, company="acme", author="a", view_count=100, reply_count=1,
                 retweet_count=2, favorite_count=10, quote_count=0,
                 created_at="2022-12-26T00:00:00.000Z", full_text="t", lang="en", scraped_at=ts),
            dict(tweet_id=2, company="acme", author="a", view_count=None, reply_count=3,
                 retweet_count=4, favorite_count=30, quote_count=2,
                 created_at="2023-01-01T23:59:59.000Z", full_text="t", lang="en", scraped_at=ts),
            dict(tweet_id=3, company="acme", author="a", view_count=None, reply_count=5,
                 retweet_count=0, favorite_count=7, quote_count=1,
                 created_at="2023-01-02T00:00:00.000Z", full_text="t", lang="en", scraped_at=ts),
            dict(tweet_id=4, company="acme", author="a", view_count=40, reply_count=0,
                 retweet_count=1, favorite_count=2, quote_count=0,
                 created_at="2023-01-10T12:00:00.000Z", full_text="t", lang="en", scraped_at=ts),
        ],
        "instagram_posts": [
            dict(id=i, shortCode=f"s{i}", company="acme", ownerUsername="acme", timestamp=t,
                 likesCount=lk, commentsCount=cm, type="Image", hashtags=[], scraped_at=ts)
            for i, t, lk, cm in [(11, "2022-12-27T09:00:00.000Z", 10, 1),
                                 (12, "2023-01-01T20:00:00.000Z", 70, 7),
                                 (13, "2023-01-03T08:00:00.000Z", 60, 6),
                                 (14, "2023-01-03T18:00:00.000Z", 40, 5),
                                 (15, "2023-01-17T10:00:00.000Z", 20, 1)]
        ],
        "tiktok_posts": [
            dict(id=21, company="acme", author="a", createTimeISO="2023-01-04T10:00:00.000Z",
                 diggCount=8, playCount=100, shareCount=1, commentCount=2, text="x", scraped_at=ts),
            dict(id=22, company="acme", author="a", createTimeISO="2023-01-08T10:00:00.000Z",
                 diggCount=4, playCount=300, shareCount=0, commentCount=5, text="x", scraped_at=ts),
        ],
        "stock_bars": [
            dict(company="acme", Date=d, Open=o, High=o, Low=o, Close=c, AdjClose=c, Volume=v)
            for d, o, c, v in [(D(2022, 12, 23), 100.0, 100.0, 10), (D(2022, 12, 27), 100.0, 100.0, 100),
                               (D(2022, 12, 30), 100.0, 90.0, 100), (D(2023, 1, 3), 80.0, 100.0, 150),
                               (D(2023, 1, 6), 100.0, 106.0, 150), (D(2023, 1, 9), 100.0, 100.0, 200),
                               (D(2023, 1, 13), 100.0, 110.0, 200)]
        ],
    }
    for name, values in tables.items():
        schema = schemas.TABLES[name]
        spark.createDataFrame(_rows(schema, values), schema).write.parquet(
            os.path.join(base, f"{name}.parquet"))
    return base


def _by_week(df, *cols):
    return {r.week: tuple(r[c] for c in cols) for r in df.collect()}


W = {"1219": D(2022, 12, 19), "1226": D(2022, 12, 26), "0102": D(2023, 1, 2),
     "0109": D(2023, 1, 9), "0116": D(2023, 1, 16)}


def test_weekly_rollups(spark, acme_dir):
    ig = _by_week(weekly.instagram_weekly(spark, acme_dir), "instaLikeCountSum", "instaLikeCountAvg")
    assert ig == {W["1226"]: (80, 40.0), W["0102"]: (100, 50.0), W["0116"]: (20, 20.0)}
    zero = _by_week(weekly.twitter_weekly(spark, acme_dir), "twitterViewCountSum", "twitterViewCountMean")
    assert zero == {W["1226"]: (100, 50.0), W["0102"]: (0, 0.0), W["0109"]: (40, 40.0)}
    skip = _by_week(weekly.twitter_weekly_skip_nulls(spark, acme_dir),
                    "twitterViewCountSum", "twitterViewCountMean")
    assert skip == {W["1226"]: (100, 100.0), W["0102"]: (None, None), W["0109"]: (40, 40.0)}
    tt = _by_week(weekly.tiktok_weekly(spark, acme_dir), "ttPlayCountSum", "ttPlayCountAvg")
    assert tt == {W["0102"]: (400, 200.0)}


def test_labels(spark, acme_dir):
    vol = _by_week(weekly.volume_label(spark, acme_dir), "weeklyVol", "aboveAvgVol")
    assert vol == {W["1219"]: (10, 0), W["1226"]: (200, 0), W["0102"]: (300, 1), W["0109"]: (400, 1)}
    price = _by_week(weekly.price_label(spark, acme_dir), "highChange")
    assert price == {W["1219"]: (0,), W["1226"]: (1,), W["0102"]: (0,), W["0109"]: (1,)}
    summed = _by_week(weekly.price_label_summed(spark, acme_dir), "highChange")
    assert summed == {W["1219"]: (0,), W["1226"]: (0,), W["0102"]: (0,), W["0109"]: (1,)}
    # After the first bar is dropped the mean weekly volume is 300.
    labels = _by_week(weekly.stock_labels(spark, acme_dir), "aboveAvgVol")
    assert labels == {W["1226"]: (0,), W["0102"]: (0,), W["0109"]: (1,)}


def test_feature_tables(spark, acme_dir):
    assert sorted(_by_week(weekly.weekly_features(spark, acme_dir))) == [W["1226"], W["0102"]]
    assert sorted(_by_week(weekly.weekly_features_all_platforms(spark, acme_dir))) == [W["0102"]]


def test_daily_figures(spark, acme_dir):
    means = daily.engagement_means(spark, acme_dir).first()
    assert (means.m_likes, means.m_comments) == (40.0, 4.0)
    assert daily.above_average_count(spark, acme_dir).first().above == 2
    assert daily.market_summary(spark, acme_dir).first().avg_volume == 130.0
    assert daily.daily_post_market(spark, acme_dir).count() == 3
    top = daily.daily_top_post_market(spark, acme_dir).collect()
    assert len(top) == 1 and top[0].likesCount == 60
    assert top[0].percent_likes_dev == 50.0 and top[0].percent_comments_dev == 50.0
    assert top[0].Change_Price == 2500.0
    assert abs(top[0].Change_Volume - 15.384615) < 1e-5
