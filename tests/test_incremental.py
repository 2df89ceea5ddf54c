"""The append-only post store on made-up rows: batches, repeats, late posts, retries, streams."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import Row

from postmarket import schemas
from postmarket.operators import incremental
from postmarket.plans import refresh
from postmarket.session import scratch_dir
from postmarket.streaming import engagement


def _posts(spark, rows, scraped=dt.datetime(2023, 6, 1)):
    names = schemas.INSTAGRAM_POSTS.fieldNames()
    out = []
    for i, ts, likes, comments in rows:
        values = dict(id=i, shortCode=f"s{i}", company="acme", ownerUsername="acme", timestamp=ts,
                      likesCount=likes, commentsCount=comments, type="Image", hashtags=[],
                      scraped_at=scraped)
        out.append(Row(**{n: values.get(n) for n in names}))
    return spark.createDataFrame(out, schemas.INSTAGRAM_POSTS)


def _weeks(rollup):
    return {r.week: tuple(r)[2:] for r in rollup.collect()}


def test_upsert_adds_to_changed_weeks_and_rewrites_nothing(spark):
    store = scratch_dir(spark, "upsert_test").removeprefix("file:")
    # Made-up posts for the test.
    first = _posts(spark, [(1, "2023-01-02T10:00:00.000Z", 10, None),
                           (2, "2023-01-03T10:00:00.000Z", 20, 4),
                           (3, "2023-01-10T10:00:00.000Z", 7, 7)])
    refresh.upsert_instagram_weekly(spark, first, store, "a")
    before = set(glob.glob(f"{store}/*/batch=a/**", recursive=True))

    batch = _posts(spark, [(2, "2023-01-03T10:00:00.000Z", 20, 4),      # already stored
                           (4, "2023-01-04T10:00:00.000Z", 30, None),   # late post, old week
                           (4, "2023-01-04T10:00:00.000Z", 30, None),   # repeated row
                           (5, "2023-02-06T10:00:00.000Z", None, 1),    # new week
                           (6, "bad time", 100, 100)])                  # no usable day
    want = {dt.date(2023, 1, 2): (60, 4, 20.0, 4.0), dt.date(2023, 1, 9): (7, 7, 7.0, 7.0),
            dt.date(2023, 2, 6): (0, 1, None, 1.0)}
    assert _weeks(refresh.upsert_instagram_weekly(spark, batch, store, "b")) == want
    assert set(glob.glob(f"{store}/*/batch=a/**", recursive=True)) == before
    # The same batch again, as a retry or as a later delivery, changes nothing.
    assert _weeks(refresh.upsert_instagram_weekly(spark, batch, store, "b")) == want
    assert _weeks(refresh.upsert_instagram_weekly(spark, batch, store, "c")) == want


def test_stream_resumes_counts_older_files_and_moves_matches_with_the_means(spark):
    base = scratch_dir(spark, "stream_test").removeprefix("file:")
    bars = spark.createDataFrame(
        [Row(company="acme", Date=dt.date(2023, 2, 27), Open=10.0, High=10.0, Low=10.0,
             Close=11.0, AdjClose=11.0, Volume=100)], schemas.STOCK_BARS)

    def arrive(rows, scraped):
        before = set(glob.glob(f"{base}/in/*.parquet"))
        _posts(spark, rows, scraped).write.mode("append").parquet(f"{base}/in")
        for file in set(glob.glob(f"{base}/in/*.parquet")) - before:
            os.utime(file, (scraped.timestamp(),) * 2)
        engagement.start_post_store(engagement.read_post_stream(spark, f"{base}/in"), f"{base}/store",
                                    f"{base}/checkpoint", available_now=True).awaitTermination()
        return [r.id for r in incremental.read_top_posts(spark, f"{base}/store", bars).collect()]

    # Made-up posts for the test: post 1 is above the means until post 3 arrives.
    first = [(1, "2023-02-27T10:00:00.000Z", 50, 5), (2, "2023-02-28T10:00:00.000Z", 10, 1)]
    assert arrive(first, dt.datetime(2023, 3, 1)) == [1]
    # Collected long before the first file, yet it arrives later and counts.
    assert arrive([(3, "2023-02-28T11:00:00.000Z", 500, 50), first[0]], dt.datetime(2021, 1, 1)) == []
    assert _weeks(incremental.read_rollup(spark, f"{base}/store")) == {
        dt.date(2023, 2, 27): (560, 56, 560 / 3, 56 / 3)}
