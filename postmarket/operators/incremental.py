"""An append-only store of Instagram posts and their weekly sums.

Each batch of collected posts adds two folders under its own name: ``posts`` with
the posts seen for the first time, by week, and ``sums`` with their sums and numbers
of values per company and week. Nothing stored is rewritten. A repeated post is found
by its id among the stored posts of its own week, however late the repeat comes.
Totals, and means as sum / count, are added up when the store is read.

Adding a batch again under its name replaces that batch's folders with the same rows,
so a run that failed halfway is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmarket.operators import daily, posts
from postmarket.schemas import INSTAGRAM

POSTS = ("company string, id long, ownerUsername string, timestamp string, likesCount long, "
         "commentsCount long, post_day date, batch string, week date")
SUMS = ("company string, week date, like_sum long, comment_sum long, like_n long, comment_n long, "
        "batch string")
TOTALS = ["like_sum", "comment_sum", "like_n", "comment_n"]


def _read(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{store}/{part}")


def read_posts(spark: SparkSession, store: str) -> DataFrame:
    """Every stored post, once."""
    return _read(spark, store, "posts", POSTS).drop("batch")


def _add(rows: DataFrame, path: str, by: tuple[str, ...] = ()) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*by).parquet(path))


def add_batch(raw_batch: DataFrame, store: str, batch: str) -> None:
    """Add the posts of a batch that the store does not hold yet, and their weekly sums."""
    spark = raw_batch.sparkSession
    # Makes the folder of a new store; an existing one stays as it is.
    spark.createDataFrame([], POSTS).write.mode("append").parquet(f"{store}/posts")
    found = posts.valid_posts(raw_batch, INSTAGRAM, daily.POST_COLS)
    others = _read(spark, store, "posts", POSTS).where(F.col("batch") != batch).select("week", "id")
    # Only the stored weeks that the batch touches are read.
    known = others.join(found.select("week").distinct(), "week", "left_semi")
    new = found.join(known, ["week", "id"], "left_anti")
    folder = f"{store}/posts/batch={batch}"
    _add(new.repartitionByRange("week", "id"), folder, ("week",))
    added = _read(spark, store, "posts", POSTS).where(F.col("batch") == batch)
    sums = added.groupBy("company", "week").agg(
        F.coalesce(F.sum("likesCount"), F.lit(0)).alias("like_sum"),
        F.coalesce(F.sum("commentsCount"), F.lit(0)).alias("comment_sum"),
        F.count("likesCount").alias("like_n"), F.count("commentsCount").alias("comment_n"))
    _add(sums, f"{store}/sums/batch={batch}")


def _totals(spark: SparkSession, store: str, *keys: str) -> DataFrame:
    return _read(spark, store, "sums", SUMS).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in TOTALS])


def _mean(total: str, n: str):
    return F.try_divide(F.col(total).cast("double"), F.col(n))


def read_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The weekly rollup of all stored posts (a mean without values is null)."""
    return _totals(spark, store, "company", "week").select(
        "company", "week",
        F.col("like_sum").alias("instaLikeCountSum"),
        F.col("comment_sum").alias("instaCommentCountSum"),
        _mean("like_sum", "like_n").alias("instaLikeCountAvg"),
        _mean("comment_sum", "comment_n").alias("instaCommentCountAvg"))


def write_changed_weeks(spark: SparkSession, store: str, batch: str) -> None:
    """The new state of the weeks that a batch changed, as ``<store>/changes/batch=<name>``."""
    changed = _read(spark, store, "sums", SUMS).where(F.col("batch") == batch).select("company", "week")
    _add(read_rollup(spark, store).join(changed, ["company", "week"]), f"{store}/changes/batch={batch}")


def read_means(spark: SparkSession, store: str) -> DataFrame:
    """Each company's mean likes and comments over all stored posts."""
    return _totals(spark, store, "company").select(
        "company", _mean("like_sum", "like_n").alias("m_likes"),
        _mean("comment_sum", "comment_n").alias("m_comments"))


def read_top_posts(spark: SparkSession, store: str, bars: DataFrame) -> DataFrame:
    """The stored posts above their company's means as they stand now, with their day's bar."""
    deviated = daily.with_deviation(read_posts(spark, store), read_means(spark, store))
    return daily.post_market(daily.above_average(deviated), daily.bar_moves(bars))
