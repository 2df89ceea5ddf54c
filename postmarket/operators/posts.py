"""Post cleaning and engagement rollups for Instagram, Twitter and TikTok.

Plan shape, chosen for skewed inputs (one company may hold a large share of
all posts): the post-day filter runs first, so it sits next to the scan; the
repeat removal shuffles on the post id, which spreads evenly whatever the
company mix; rollups then aggregate partially on the map side before the
(company, week) shuffle, so a hot company never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmarket.functions import dates
from postmarket.schemas import Platform

WEEK_KEY = ("company", "week")


def valid_posts(posts: DataFrame, platform: Platform, columns: Sequence[str] | None = None) -> DataFrame:
    """Each post id once, with a usable post day, ``post_day`` and ``week``.

    Copies of a post id are identical rows, so dropping unusable days before
    the repeat removal changes nothing in the result and keeps the filter
    beside the scan, and removing repeats is a ``distinct`` over the narrowed
    columns (the id among them): a hash aggregate that combines copies on the
    map side, where a keep-first on the id alone would sort the posts twice.
    ``columns`` narrows the rows before the shuffle (the time text is kept
    only when listed).
    """
    keep = list(dict.fromkeys(["company", platform.id_col,
                               *(columns if columns is not None else posts.columns)]))
    dated = (posts.select(*keep, dates.post_day(platform.time_col).alias("post_day"))
             .filter(F.col("post_day").isNotNull()))
    return dated.distinct().withColumn("week", dates.week_start("post_day"))


def _metric(src: str, policy: str) -> Column:
    x = F.col(src)
    return F.coalesce(x, F.lit(0).cast("long")) if policy == "zero" else x


def rollup_aggs(platform: Platform, policy: str = "skip",
                sum_names: Sequence[str] | None = None,
                mean_names: Sequence[str] | None = None,
                metrics: Sequence[str] | None = None) -> list[Column]:
    """Sum and mean expressions for a platform's counts under a null policy.

    ``zero`` counts a missing value as 0; ``skip`` skips nulls and gives a 0
    sum when all are null; ``skip_null`` skips nulls and gives null then.
    """
    pairs = [(src, lbl) for src, lbl in platform.metrics if metrics is None or src in metrics]
    sum_names = sum_names or [platform.sum_name(lbl) for _, lbl in pairs]
    mean_names = mean_names or [platform.mean_name(lbl) for _, lbl in pairs]
    sums, means = [], []
    for (src, _), s_name, m_name in zip(pairs, sum_names, mean_names):
        x = _metric(src, policy)
        total = F.sum(x)
        if policy == "skip":
            total = F.coalesce(total, F.lit(0).cast("long"))
        sums.append(total.cast("long").alias(s_name))
        means.append(F.avg(x).alias(m_name))
    return sums + means


def weekly_rollup(valid: DataFrame, platform: Platform, policy: str = "skip",
                  keys: Sequence[str] = WEEK_KEY) -> DataFrame:
    """One row per key with a post: sums then means of every count of the platform."""
    return valid.groupBy(*keys).agg(*rollup_aggs(platform, policy))


def platform_weekly(posts: DataFrame, platform: Platform, policy: str) -> DataFrame:
    """Weekly sums and means of one platform's raw posts."""
    return weekly_rollup(valid_posts(posts, platform, platform.count_cols), platform, policy)


def with_week_number(valid: DataFrame) -> DataFrame:
    """Add ``week_of_year`` (ISO week, years pooled)."""
    return valid.withColumn("week_of_year", dates.iso_week("post_day"))


def with_iso_year_week(valid: DataFrame, day: str = "post_day", year_rule: str = "iso") -> DataFrame:
    """Add ``iso_year`` and ``iso_week``: the ISO week and its week-numbering year.

    ``year_rule="calendar"`` pairs the ISO week with the calendar year instead,
    as older weekly files did; then 2023-01-01 (ISO week 52) shares its key
    with late December 2023.
    """
    year = dates.calendar_year(day) if year_rule == "calendar" else dates.iso_year(day)
    return valid.withColumn("iso_year", year).withColumn("iso_week", dates.iso_week(day))


def post_sequence(valid: DataFrame, platform: Platform, work_dir: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Number posts 1, 2, ... within (company, week) by day, time text, then id.

    A week of a hot company may hold a large share of all posts, so the
    numbering is not a window over (company, week). Instead the posts are
    range-partitioned and sorted on the full order (which splits a large week
    across tasks), each row takes its position inside its sorted partition, and
    a small table of per-partition group counts gives every (week, partition)
    piece the number of the week's posts in earlier partitions. The positioned
    rows are written once to ``work_dir`` (a new folder), so both passes see
    the same positions.
    """
    spark = valid.sparkSession
    order = ["company", "week", "post_day", platform.time_col, platform.id_col]
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    positioned = (valid.select(*order).repartitionByRange(parts, *order).sortWithinPartitions(*order)
                  .withColumn("_part", F.spark_partition_id())
                  .withColumn("_pos", F.monotonically_increasing_id()))
    positioned.write.parquet(work_dir)
    rows = spark.read.parquet(work_dir)

    earlier = (Window.partitionBy("company", "week").orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    pieces = (rows.groupBy("company", "week", "_part")
              .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    numbered = rows.join(pieces, ["company", "week", "_part"])
    seq = F.col("_pos") - F.col("_first") + F.col("_before") + F.lit(1)
    return numbered.select("company", "week", platform.id_col, seq.cast("int").alias("seq"))


def combine_accounts(*frames: DataFrame) -> DataFrame:
    """Pool posts of several accounts of a company by column name; repeats are kept."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out
