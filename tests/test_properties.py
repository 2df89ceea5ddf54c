"""Properties: results ignore row order and partitioning, companies are independent, and plans
read only what they need without Python in the data path."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postmarket.operators import daily as daily_ops
from postmarket.operators import market, posts
from postmarket import schemas
from postmarket.plans import daily, seasonal, weekly
from postmarket.schemas import INSTAGRAM, TWITTER
from postmarket.sources import tables

from .conftest import rows_of


def _same(a, b):
    ra, rb = sorted(rows_of(a.toPandas()), key=str), sorted(rows_of(b.toPandas()), key=str)
    assert ra == rb


def test_weekly_features_ignore_row_order_and_partitioning(spark, odd_dir):
    tw = tables.tweets(spark, odd_dir)
    ig = tables.instagram_posts(spark, odd_dir)
    bars = tables.stock_bars(spark, odd_dir)
    comp = tables.companies(spark, odd_dir)
    base = weekly.weekly_features_from(tw, ig, bars, comp)
    shuffled = weekly.weekly_features_from(
        tw.repartition(7).orderBy(F.rand(1)), ig.repartition(5).orderBy(F.rand(2)),
        bars.repartition(3).orderBy(F.rand(3)), comp.repartition(2))
    _same(base, shuffled)


def test_weekly_sums_add_up_to_totals(spark, odd_dir):
    valid = posts.valid_posts(tables.instagram_posts(spark, odd_dir), INSTAGRAM,
                              ["likesCount", "commentsCount"])
    total = valid.agg(F.sum("likesCount")).first()[0]
    weekly_total = weekly.instagram_weekly(spark, odd_dir).agg(F.sum("instaLikeCountSum")).first()[0]
    assert total == weekly_total


def test_adding_a_company_leaves_others_unchanged(spark, odd_dir):
    tw = tables.tweets(spark, odd_dir)
    ig = tables.instagram_posts(spark, odd_dir)
    bars = tables.stock_bars(spark, odd_dir)
    comp = tables.companies(spark, odd_dir)
    one = "brijobri"
    without = weekly.weekly_features_from(*(t.filter(F.col("company") != one) for t in (tw, ig, bars)), comp)
    full = weekly.weekly_features_from(tw, ig, bars, comp).filter(F.col("company") != one)
    _same(without, full)
    means_all = daily_ops.engagement_means(daily_ops.valid_instagram(ig)).filter(F.col("company") != one)
    means_without = daily_ops.engagement_means(daily_ops.valid_instagram(ig.filter(F.col("company") != one)))
    _same(means_all, means_without)


def test_daily_matches_ignore_partitioning(spark, odd_dir):
    ig = tables.instagram_posts(spark, odd_dir)
    bars = tables.stock_bars(spark, odd_dir)
    _same(daily_ops.daily_top_post_market(ig, bars),
          daily_ops.daily_top_post_market(ig.repartition(11), bars.repartition(1)))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [weekly.weekly_features, weekly.weekly_features_all_platforms,
                                   daily.daily_post_market, seasonal.year_week_features,
                                   seasonal.platform_coverage])
def test_no_python_in_the_data_path(spark, tiny_dir, query):
    plan = _plan(query(spark, tiny_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = _plan(weekly.weekly_features(spark, tiny_dir))
    assert "caption" not in plan and "hashtags" not in plan and "full_text" not in plan
    assert "AdjClose" not in plan and "High" not in plan


def test_company_filter_reaches_the_scan(spark, tiny_dir):
    tw = tables.tweets(spark, tiny_dir).filter(F.col("company") == "kirfisy")
    plan = _plan(posts.platform_weekly(tw, TWITTER, "zero"))
    assert "PushedFilters: [IsNotNull(company), EqualTo(company,kirfisy)]" in plan


def test_one_scan_per_weekly_rollup(spark, tiny_dir):
    plan = _plan(weekly.instagram_weekly(spark, tiny_dir))
    assert plan.count("FileScan parquet") == 1


def test_bars_shuffle_once_for_weekly_labels(spark, tiny_dir):
    wb = market.weekly_bars(tables.stock_bars(spark, tiny_dir), ("Close", "Volume"))
    plan = _plan(market.weekly_bar_stats(wb))
    assert plan.count("Exchange hashpartitioning") == 1


def test_results_hold_when_statistics_are_too_large_to_broadcast(spark, odd_dir):
    ig = tables.instagram_posts(spark, odd_dir)
    bars = tables.stock_bars(spark, odd_dir)
    expected = sorted(rows_of(daily_ops.daily_top_post_market(ig, bars).toPandas()), key=str)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = daily_ops.daily_top_post_market(ig, bars)
        assert "SortMergeJoin" in _plan(shuffled) and "BroadcastHashJoin" not in _plan(shuffled)
        assert sorted(rows_of(shuffled.toPandas()), key=str) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_means_follow_files_added_within_a_session(spark, tmp_path):
    path = str(tmp_path / "instagram_posts.parquet")

    def add(post_id: int, likes: int) -> None:
        row = spark.createDataFrame([("acme", post_id, "2023-01-04T10:00:00.000Z", likes, likes)],
                                    "company string, id long, timestamp string, likesCount long, "
                                    "commentsCount long")
        absent = [f for f in schemas.TABLES["instagram_posts"] if f.name not in row.columns]
        row.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in absent]) \
            .write.mode("append").parquet(path)

    def deviations() -> dict[int, float]:
        return {r.id: r.percent_likes_dev for r in
                daily.engagement_deviation(spark, str(tmp_path)).collect()}

    add(1, 10)
    add(2, 30)
    assert deviations() == {1: -50.0, 2: 50.0}
    add(3, 80)
    assert deviations() == {1: -75.0, 2: -25.0, 3: 100.0}
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
