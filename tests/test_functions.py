"""Column functions on awkward values: post days, week keys, moves and flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postmarket.functions import dates, measures

D = dt.date


def _one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first().r


def test_post_day_rules(spark):
    day = dates.post_day(F.col("x"))
    assert _one(spark, day, "2023-01-04T10:00:00.000Z") == D(2023, 1, 4)
    assert _one(spark, day, "2021-06-08T15:41:40+00:00") == D(2021, 6, 8)
    for bad in ("2024/03/15", "Tue Mar 14 10:00:00 +0000 2023", "", "2023-02-30T00:00:00.000Z",
                "not a date", None):
        assert _one(spark, day, bad) is None, bad
    assert _one(spark, dates.post_day_iso(F.col("x")), "2021-06-08T15:41:40+00:00") is None
    assert _one(spark, dates.post_day_iso(F.col("x")), "2023-01-04T10:00:00.123Z") == D(2023, 1, 4)
    assert _one(spark, dates.post_day_epoch(F.col("x")), "2021-06-08T15:41:40+00:00") == D(2021, 6, 8)
    # 01:30 UTC is still the previous evening in New York.
    assert _one(spark, dates.post_day_zoned(F.col("x")), "2023-01-04T01:30:00.000Z") == D(2023, 1, 3)
    assert _one(spark, dates.post_day_zoned(F.col("x")), "2023-01-04T01:30:00+00:00") == D(2023, 1, 3)
    assert _one(spark, dates.post_day_zoned(F.col("x")), "2023-01-04") is None


def test_week_keys(spark):
    rows = spark.createDataFrame([(D(2020, 12, 31),), (D(2021, 1, 3),), (D(2023, 1, 1),),
                                  (D(2023, 1, 2),), (D(2024, 2, 29),)], "d date")
    got = {r.d: r for r in rows.select(
        "d", dates.week_start("d").alias("w"), dates.week_end("d").alias("e"),
        dates.iso_week("d").alias("iw"), dates.iso_year("d").alias("iy"),
        dates.week_label(dates.week_start("d"), dates.week_end("d")).alias("label")).collect()}
    assert (got[D(2020, 12, 31)].iw, got[D(2020, 12, 31)].iy) == (53, 2020)
    assert (got[D(2021, 1, 3)].iw, got[D(2021, 1, 3)].iy) == (53, 2020)
    assert (got[D(2023, 1, 1)].w, got[D(2023, 1, 1)].e) == (D(2022, 12, 26), D(2023, 1, 1))
    assert got[D(2023, 1, 2)].w == D(2023, 1, 2)
    assert got[D(2024, 2, 29)].label == "2024-02-26/2024-03-03"


def test_moves_and_flags(spark):
    df = spark.createDataFrame([(0.0, 5.0, 10, 0.0), (100.0, 106.0, 150, 130.0),
                                (80.0, 100.0, None, 130.0)],
                               "o double, c double, v bigint, m double")
    rows = df.select(measures.price_move_bp("o", "c").alias("bp"),
                     measures.volume_move_pct("v", "m").alias("vp"),
                     measures.threshold_flag(measures.relative_change("o", "c"), 0.06).alias("f"),
                     measures.percent_deviation("v", "m").alias("dev")).collect()
    assert rows[0].bp is None and rows[0].vp is None and rows[0].f == 0 and rows[0].dev is None
    # 100 -> 106 is exactly 6%: not above the threshold.
    assert rows[1].f == 0 and abs(rows[1].vp - 15.384615384) < 1e-6
    assert rows[2].bp == 2500.0 and rows[2].vp is None and rows[2].f == 1


def test_count_text(spark):
    cast = measures.cast_count(F.col("x"))
    assert _one(spark, cast, "19345.0") == 19345
    assert _one(spark, cast, "42") == 42
    for bad in ("1.2K", "", "-3", "1.5", None):
        assert _one(spark, cast, bad) is None, bad
    assert _one(spark, measures.floor_percent(F.lit(2), F.lit(3)), "x") == 66
