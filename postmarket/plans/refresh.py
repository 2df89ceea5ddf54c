"""Incremental upkeep of stored outputs: weekly rollup upserts and per-company refreshes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmarket.operators import incremental
from postmarket.plans import weekly
from postmarket.sources import files, tables


def upsert_instagram_weekly(spark: SparkSession, raw_batch: DataFrame, store: str,
                            batch: str) -> DataFrame:
    """Merge a batch of collected Instagram posts into a store and return the stored rollup.

    Stored rows are never rewritten; posts already counted are skipped, and late posts
    update their old weeks. A failed merge is repeated under the same ``batch`` name.
    """
    incremental.add_batch(raw_batch, store, batch)
    return incremental.read_rollup(spark, store)


def write_weekly_features(df: DataFrame, path: str) -> None:
    """Store a weekly feature table partitioned by company (only its companies replaced)."""
    files.write_partitioned_parquet(df, path, ("company",), spread_by=("week",))


def read_weekly_features(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select("company", *[c for c in df.columns if c != "company"])


def refresh_companies(spark: SparkSession, data_dir: str, companies: Sequence[str],
                      path: str) -> DataFrame:
    """Rebuild the weekly features of ``companies`` from all rows and replace only their partitions.

    A chosen company without rows has none stored afterwards.

    The company filter reaches every scan, so the rebuild reads only the chosen
    companies' rows. Other companies' stored rows stay as they were.
    """
    chosen = list(companies)

    def read(name: str) -> DataFrame:
        return tables.read_table(spark, data_dir, name).filter(F.col("company").isin(chosen))

    rebuilt = weekly.weekly_features_from(read("tweets"), read("instagram_posts"),
                                          read("stock_bars"), tables.companies(spark, data_dir))
    write_weekly_features(rebuilt, path)
    files.clear_gone_companies(rebuilt, path, "parquet", chosen)
    return read_weekly_features(spark, path)
