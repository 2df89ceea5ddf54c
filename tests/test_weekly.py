"""Weekly rollups, stock labels and feature tables against their reference SQL."""

from __future__ import annotations

import pytest

from postmarket.plans import weekly

from .conftest import assert_same_rows

CASES = [
    (weekly.instagram_weekly, weekly.INSTAGRAM_WEEKLY_SQL),
    (weekly.twitter_weekly, weekly.TWITTER_WEEKLY_SQL),
    (weekly.twitter_weekly_skip_nulls, weekly.TWITTER_WEEKLY_SKIP_NULLS_SQL),
    (weekly.tiktok_weekly, weekly.TIKTOK_WEEKLY_SQL),
    (weekly.weekly_volume, weekly.WEEKLY_VOLUME_SQL),
    (weekly.volume_label, weekly.VOLUME_LABEL_SQL),
    (weekly.price_label, weekly.PRICE_LABEL_SQL),
    (weekly.price_label_summed, weekly.PRICE_LABEL_SUMMED_SQL),
    (weekly.stock_labels, weekly.STOCK_LABELS_SQL),
    (weekly.drop_first_bar, weekly.DROP_FIRST_BAR_SQL),
    (weekly.distinct_weeks, weekly.DISTINCT_WEEKS_SQL),
    (weekly.next_day_return, weekly.NEXT_DAY_RETURN_SQL),
    (weekly.week_to_date_bounds, weekly.WEEK_TO_DATE_BOUNDS_SQL),
    (weekly.weekly_close_range, weekly.WEEKLY_CLOSE_RANGE_SQL),
    (weekly.weekly_features, weekly.WEEKLY_FEATURES_SQL),
    (weekly.weekly_features_all_platforms, weekly.WEEKLY_FEATURES_ALL_PLATFORMS_SQL),
    (weekly.weekly_features_instagram, weekly.WEEKLY_FEATURES_INSTAGRAM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("query,sql", CASES[-3:], ids=[c[0].__name__ for c in CASES[-3:]])
def test_feature_tables_match_sql_on_tiny(spark, tiny_dir, query, sql):
    rows = assert_same_rows(query(spark, tiny_dir), sql, tiny_dir)
    assert rows
