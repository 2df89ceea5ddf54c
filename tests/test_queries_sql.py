"""Daily, post-level, seasonal and quality queries against their reference SQL."""

from __future__ import annotations

import pytest

from postmarket.plans import daily, posts, quality, seasonal, studies

from .conftest import assert_same_rows

CASES = [
    (daily.engagement_means, daily.ENGAGEMENT_MEANS_SQL),
    (daily.engagement_deviation, daily.ENGAGEMENT_DEVIATION_SQL),
    (daily.above_average_posts, daily.ABOVE_AVERAGE_POSTS_SQL),
    (daily.above_average_count, daily.ABOVE_AVERAGE_COUNT_SQL),
    (daily.bar_moves, daily.BAR_MOVES_SQL),
    (daily.market_summary, daily.MARKET_SUMMARY_SQL),
    (daily.daily_post_market, daily.DAILY_POST_MARKET_SQL),
    (daily.daily_top_post_market, daily.DAILY_TOP_POST_MARKET_SQL),
    (posts.latest_post_date, posts.LATEST_POST_DATE_SQL),
    (posts.posts_oldest_first, posts.POSTS_OLDEST_FIRST_SQL),
    (posts.posts_newest_first, posts.POSTS_NEWEST_FIRST_SQL),
    (posts.post_sequence, posts.POST_SEQUENCE_SQL),
    (posts.post_week_keys, posts.POST_WEEK_KEYS_SQL),
    (posts.post_date_variants, posts.POST_DATE_VARIANTS_SQL),
    (seasonal.seasonal_engagement, seasonal.SEASONAL_ENGAGEMENT_SQL),
    (seasonal.year_week_engagement, seasonal.YEAR_WEEK_ENGAGEMENT_SQL),
    (seasonal.seasonal_stock_profile, seasonal.SEASONAL_STOCK_PROFILE_SQL),
    (seasonal.seasonal_volume_flag, seasonal.SEASONAL_VOLUME_FLAG_SQL),
    (seasonal.seasonal_features, seasonal.SEASONAL_FEATURES_SQL),
    (seasonal.tiktok_seasonal_features, seasonal.TIKTOK_SEASONAL_FEATURES_SQL),
    (studies.post_event_study, studies.POST_EVENT_STUDY_SQL),
    (studies.engagement_market_correlation, studies.ENGAGEMENT_MARKET_CORRELATION_SQL),
    (studies.bar_gaps, studies.BAR_GAPS_SQL),
    (seasonal.year_week_features, seasonal.YEAR_WEEK_FEATURES_SQL),
    (seasonal.platform_coverage, seasonal.PLATFORM_COVERAGE_SQL),
    (quality.post_validation, quality.POST_VALIDATION_SQL),
    (quality.duplicate_posts, quality.DUPLICATE_POSTS_SQL),
    (quality.late_post_audit, quality.LATE_POST_AUDIT_SQL),
    (quality.bar_validation, quality.BAR_VALIDATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir)


ORDERED = [
    (posts.posts_oldest_first, posts.POSTS_OLDEST_FIRST_SQL),
    (posts.posts_newest_first, posts.POSTS_NEWEST_FIRST_SQL),
]


@pytest.mark.parametrize("query,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_listing_order(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir, ordered=True)


def test_post_sequence_independent_of_partition_count(spark, odd_dir):
    from postmarket.operators import posts as post_ops
    from postmarket.schemas import INSTAGRAM
    from postmarket.session import scratch_dir
    from postmarket.sources import tables

    valid = post_ops.valid_posts(tables.instagram_posts(spark, odd_dir), INSTAGRAM, ["timestamp"])
    many = post_ops.post_sequence(valid, INSTAGRAM, scratch_dir(spark, "seq_a"), num_partitions=13)
    one = post_ops.post_sequence(valid, INSTAGRAM, scratch_dir(spark, "seq_b"), num_partitions=1)
    assert many.exceptAll(one).count() == 0 and one.exceptAll(many).count() == 0


def test_calendar_year_rule_merges_new_year_week(spark, odd_dir):
    from pyspark.sql import functions as F

    from postmarket.operators import posts as post_ops

    days = spark.createDataFrame([("2023-01-01",), ("2023-12-31",), ("2022-12-31",)], "d string") \
        .select(F.to_date("d").alias("post_day"))
    iso = {tuple(r) for r in post_ops.with_iso_year_week(days).select("iso_year", "iso_week").collect()}
    cal = {tuple(r) for r in post_ops.with_iso_year_week(days, year_rule="calendar")
           .select("iso_year", "iso_week").collect()}
    assert iso == {(2022, 52), (2023, 52)}
    assert cal == {(2023, 52), (2022, 52)} and len(cal) == 2
    whole_iso = seasonal.year_week_engagement(spark, odd_dir)
    whole_cal = seasonal.year_week_engagement(spark, odd_dir, year_rule="calendar")
    assert whole_iso.agg(F.sum("posts")).first()[0] == whole_cal.agg(F.sum("posts")).first()[0]


def test_approximate_quantiles_are_within_one_percent_of_rank(spark, small_dir):
    import math

    from postmarket.plans import quality

    got = {r.company: r for r in quality.engagement_quantiles_approx(spark, small_dir).collect()}
    likes = (tables_distinct_likes(spark, small_dir).toPandas()
             .groupby("company")["likesCount"].apply(lambda s: sorted(s.tolist())))
    assert set(got) == set(likes.index)
    for company, values in likes.items():
        n = len(values)
        row = got[company]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (company, q, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (company, q, v)


def tables_distinct_likes(spark, data_dir):
    from postmarket.sources import tables

    raw = tables.instagram_posts(spark, data_dir).select("company", "id", "likesCount").distinct()
    return raw.filter("likesCount IS NOT NULL")
