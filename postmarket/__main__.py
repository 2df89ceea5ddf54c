"""Run one job from the command line.

    spark-submit --py-files postmarket.zip postmarket/__main__.py weekly_job \
        --data-dir s3a://bucket/tables --out-dir s3a://bucket/out/weekly [--companies acme,globex]
    python -m postmarket daily_job --data-dir /data/tables --out-dir /data/out/daily

Jobs that return a table (every query of ``postmarket.plans``) write it as
Parquet under ``--out-dir/result`` unless they wrote their own outputs there.
"""

from __future__ import annotations

import argparse

from postmarket.plans import (classifier, daily, ingest, jobs, posts, quality, seasonal, signals, studies,
                              weekly)
from postmarket.session import build_session

# Jobs that write their own outputs into --out-dir.
WRITING_JOBS = {
    "weekly_job": jobs.weekly_job,
    "weekly_job_summed": jobs.weekly_job_summed,
    "daily_job": jobs.daily_job,
    "daily_analysis": jobs.daily_analysis,
    "top_post_records": jobs.top_post_records,
    "export_ingest": ingest.export_ingest,
    "classifier_job": classifier.classifier_job,
    "label_accuracy": classifier.label_accuracy,
    "classifier_all_platforms": classifier.classifier_all_platforms,
    "classifier_twitter_instagram": classifier.classifier_twitter_instagram,
    "forecast_job": classifier.forecast_job,
    "walk_forward_accuracy": classifier.walk_forward_accuracy,
    "export_posts": jobs.export_posts,
}

# Queries whose result table is written to --out-dir/result.
TABLE_QUERIES = {
    name: getattr(module, name)
    for module, names in (
        (weekly, ["instagram_weekly", "twitter_weekly", "twitter_weekly_skip_nulls", "tiktok_weekly",
                  "weekly_volume", "volume_label", "price_label", "price_label_summed",
                  "stock_labels", "drop_first_bar", "distinct_weeks", "next_day_return",
                  "week_to_date_bounds", "weekly_close_range", "week_slice", "weekly_features",
                  "weekly_features_all_platforms", "weekly_features_instagram"]),
        (daily, ["engagement_means", "engagement_deviation", "above_average_posts",
                 "above_average_count", "bar_moves", "market_summary", "daily_post_market",
                 "daily_top_post_market"]),
        (seasonal, ["seasonal_engagement", "year_week_engagement", "seasonal_stock_profile",
                    "seasonal_volume_flag", "seasonal_features", "tiktok_seasonal_features",
                    "year_week_features", "platform_coverage"]),
        (signals, ["lead_lag_profile", "engagement_backtest", "engagement_as_known", "posting_bursts"]),
        (studies, ["post_event_study", "engagement_market_correlation", "bar_gaps"]),
        (quality, ["post_validation", "duplicate_posts", "late_post_audit", "bar_validation",
                   "engagement_quantiles_approx"]),
        (posts, ["latest_post_date", "posts_oldest_first", "posts_newest_first", "post_sequence",
                 "post_date_variants", "post_week_keys"]),
        (ingest, ["combine_accounts"]),
        (classifier, ["train_test_split", "label_datasets", "majority_class_rate",
                      "train_classifier", "training_loss", "model_round_trip", "score_weeks",
                      "accuracy"]),
    )
    for name in names
}


def main(argv: list[str] | None = None, spark=None) -> None:
    """Parse the arguments and run the job; a given session is used and left running."""
    parser = argparse.ArgumentParser(prog="postmarket", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted({**WRITING_JOBS, **TABLE_QUERIES}))
    parser.add_argument("--data-dir", required=True, help="folder of <table>.parquet inputs")
    parser.add_argument("--out-dir", required=True, help="output folder (new, or one this job owns)")
    parser.add_argument("--companies", default=None,
                        help="comma-separated companies to rebuild (weekly_job, daily_job)")
    args = parser.parse_args(argv)

    own_session = spark is None
    spark = spark or build_session()
    if args.job in WRITING_JOBS:
        kwargs = {}
        if args.companies and args.job in ("weekly_job", "daily_job"):
            kwargs["companies"] = [c.strip() for c in args.companies.split(",") if c.strip()]
        WRITING_JOBS[args.job](spark, args.data_dir, args.out_dir, **kwargs)
    else:
        TABLE_QUERIES[args.job](spark, args.data_dir).write.parquet(f"{args.out_dir}/result")
    if own_session:
        spark.stop()


if __name__ == "__main__":
    main()
