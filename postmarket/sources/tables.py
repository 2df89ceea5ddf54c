"""Read the raw tables of a data folder by their declared schemas.

Parquet binds columns by name, so handing the declared schema to the reader
keeps only the declared columns, fails on a type clash, and lets the scan prune
every column a plan does not use. A declared column that the files lack raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postmarket import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table of ``base_dir`` (``<base_dir>/<name>.parquet``) with its declared schema."""
    path, declared = table_path(base_dir, name), schemas.TABLES[name]
    stored = spark.read.parquet(path).columns
    missing = [c for c in declared.fieldNames() if c not in stored]
    if missing:
        raise ValueError(f"missing columns in {path}: {missing}")
    return spark.read.schema(declared).parquet(path)


def companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "companies")


def stock_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stock_bars")


def instagram_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "instagram_posts")


def tweets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tweets")


def tiktok_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tiktok_posts")


def export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "export_lines")


def platform_posts(spark: SparkSession, base_dir: str, platform: schemas.Platform) -> DataFrame:
    return read_table(spark, base_dir, platform.table)
