"""Daily stock bars: repeat removal, first-bar drop, weekly labels and windows.

Bars are one row per company and trading day over a fixed span, so one
company's bars in a week are at most seven rows. ``weekly_bars`` hash-partitions
the bars once by (company, week); the repeat removal, every weekly aggregate and
the within-week windows then reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmarket.functions import dates, measures
from postmarket.operators import joins

WEEK_KEY = ("company", "week")


def distinct_bars(bars: DataFrame) -> DataFrame:
    """Each (company, Date) once; repeated rows are identical copies."""
    return bars.dropDuplicates(["company", "Date"])


def weekly_bars(bars: DataFrame, columns: tuple[str, ...] = ("Open", "Close", "Volume")) -> DataFrame:
    """Distinct bars with ``week``, hash-partitioned by (company, week)."""
    cols = ["company", "Date", *columns]
    return (bars.select(*cols)
            .withColumn("week", dates.week_start("Date"))
            .repartition("company", "week")
            .dropDuplicates(["company", "week", "Date"]))


def drop_first_bar(bars: DataFrame, companies: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Remove the earliest bar of every company flagged ``drop_first_bar``.

    The flagged list and the per-company first dates hold one row per company,
    so both are broadcast after a size check; the bars keep their partitioning.
    ``source`` (the raw bars, repeats included) gives the first dates by a
    partial aggregate straight from the scan, without the bars' own shuffle.
    """
    flagged = companies.filter(F.col("drop_first_bar")).select("company").distinct()
    dates_of = (source if source is not None else bars).select("company", "Date")
    firsts = (joins.join_small(dates_of, flagged, "company", "left_semi")
              .groupBy("company").agg(F.min("Date").alias("Date")))
    return joins.join_small(bars, firsts, ["company", "Date"], "left_anti")


def labelled_bars(bars: DataFrame, companies: DataFrame | None, drop_first: bool = True,
                  columns: tuple[str, ...] = ("Close", "Volume")) -> DataFrame:
    """Distinct bars with ``week``; flagged companies lose their first bar when asked."""
    wb = weekly_bars(bars, columns)
    if drop_first and companies is not None:
        wb = drop_first_bar(wb, companies, source=bars)
    return wb


def weekly_bar_stats(wb: DataFrame) -> DataFrame:
    """Per (company, week): volume sum, first/last date and close, bar count."""
    return wb.groupBy(*WEEK_KEY).agg(
        F.sum("Volume").cast("long").alias("weeklyVol"),
        F.min("Date").alias("startDate"),
        F.max("Date").alias("endDate"),
        F.min_by("Close", "Date").alias("startClose"),
        F.max_by("Close", "Date").alias("endClose"),
        F.count(F.lit(1)).alias("bars"),
    )


def _company_window() -> Window:
    return Window.partitionBy("company")


def with_volume_label(weekly: DataFrame) -> DataFrame:
    """``aboveAvgVol``: the week's volume strictly above the company's mean weekly volume.

    The window runs over weekly rows, at most one per week of the fixed span
    per company, so a partition holds a bounded number of rows.
    """
    mean_vol = F.avg("weeklyVol").over(_company_window())
    return weekly.withColumn("aboveAvgVol", measures.threshold_flag("weeklyVol", mean_vol))


def with_price_label(weekly: DataFrame, threshold: float = measures.PRICE_MOVE_THRESHOLD) -> DataFrame:
    """``percentChange`` = abs first-to-last close change; ``highChange`` above the threshold."""
    pct = F.abs(measures.relative_change("startClose", "endClose"))
    return (weekly.withColumn("percentChange", pct)
            .withColumn("highChange", measures.threshold_flag("percentChange", threshold)))


def stock_labels(bars: DataFrame, companies: DataFrame | None, drop_first: bool = True,
                 threshold: float = measures.PRICE_MOVE_THRESHOLD) -> DataFrame:
    """Canonical weekly labels: abs first-to-last price move and above-average volume."""
    weekly = weekly_bar_stats(labelled_bars(bars, companies, drop_first))
    labelled = with_volume_label(with_price_label(weekly, threshold))
    return labelled.select("company", "week", "highChange", "aboveAvgVol")


def with_next_day_return(wb: DataFrame) -> DataFrame:
    """``nextClose`` within the same week and the return to it (null on the week's last bar)."""
    w = Window.partitionBy(*WEEK_KEY).orderBy("Date")
    nxt = F.lead("Close").over(w)
    return (wb.withColumn("nextClose", nxt)
            .withColumn("percentChange", measures.relative_change("Close", "nextClose")))


def summed_price_label(wb: DataFrame, threshold: float = measures.PRICE_MOVE_THRESHOLD) -> DataFrame:
    """Sum of a week's signed day-to-day returns and its flag; a steady fall is never flagged."""
    returns = with_next_day_return(wb)
    return (returns.groupBy(*WEEK_KEY)
            .agg(F.sum("percentChange").alias("percentChange"))
            .withColumn("highChange", measures.threshold_flag("percentChange", threshold)))


def summed_stock_labels(bars: DataFrame, threshold: float = measures.PRICE_MOVE_THRESHOLD) -> DataFrame:
    """Alternative labels: summed daily returns, no bar dropped, volume as canonical."""
    wb = weekly_bars(bars, ("Close", "Volume"))
    price = summed_price_label(wb, threshold).select(*WEEK_KEY, "highChange")
    volume = with_volume_label(wb.groupBy(*WEEK_KEY).agg(
        F.sum("Volume").cast("long").alias("weeklyVol"))).select(*WEEK_KEY, "aboveAvgVol")
    return price.join(volume, list(WEEK_KEY))


def week_to_date_bounds(wb: DataFrame) -> DataFrame:
    """Running first trading date of the week up to each bar, and the bar's own date."""
    w = (Window.partitionBy(*WEEK_KEY).orderBy("Date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return wb.select("company", "Date", "week",
                     F.first("Date").over(w).alias("startDate"),
                     F.last("Date").over(w).alias("endDate"))


def weekly_close_range(wb: DataFrame, threshold: float = measures.PRICE_MOVE_THRESHOLD) -> DataFrame:
    """First/last trading date and close of each week, flagging a signed rise above the threshold."""
    stats = weekly_bar_stats(wb)
    rise = measures.relative_change("startClose", "endClose")
    return stats.select("company", "week", "startDate", "endDate", "startClose", "endClose",
                        measures.threshold_flag(rise, threshold).alias("highChange"))


def with_bar_moves(bars: DataFrame) -> DataFrame:
    """``Change_Price`` (basis points) and ``Change_Volume`` (percent from the company mean).

    The mean volume is one row per company and is broadcast back after a size
    check, so the bars are not gathered by company.
    """
    mean_vol = bars.groupBy("company").agg(F.avg("Volume").alias("_mean_volume"))
    return (joins.join_small(bars, mean_vol, "company")
            .withColumn("Change_Price", measures.price_move_bp("Open", "Close"))
            .withColumn("Change_Volume", measures.volume_move_pct("Volume", "_mean_volume"))
            .drop("_mean_volume"))


def seasonal_stock_profile(bars: DataFrame) -> DataFrame:
    """Per ISO week number, years pooled: date range, first close and a volume-sum flag."""
    b = distinct_bars(bars.select("company", "Date", "Close", "Volume")) \
        .withColumn("week_of_year", dates.iso_week("Date"))
    stats = b.groupBy("company", "week_of_year").agg(
        F.min("Date").alias("startDate"),
        F.max("Date").alias("endDate"),
        F.min_by("Close", "Date").alias("Close"),
        F.sum("Volume").cast("long").alias("weeklyVol"),
    )
    mean_vol = F.avg("weeklyVol").over(_company_window())
    return stats.withColumn("aboveAvgVol", measures.threshold_flag("weeklyVol", mean_vol))


def seasonal_volume_flag(bars: DataFrame) -> DataFrame:
    """Flag each day whose volume beats the mean daily volume of its ISO week number, years pooled."""
    b = distinct_bars(bars.select("company", "Date", "Volume")) \
        .withColumn("week_of_year", dates.iso_week("Date"))
    avg_vol = b.groupBy("company", "week_of_year").agg(F.avg("Volume").alias("avgVol"))
    # At most 53 rows per company: broadcast back when the checked size allows.
    joined = joins.join_small(b, avg_vol, ["company", "week_of_year"])
    return joined.select("company", "Date", "week_of_year", "Volume", "avgVol",
                         measures.threshold_flag("Volume", "avgVol").alias("aboveAvgVol"))
