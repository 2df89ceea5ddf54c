"""Scans and sinks: CSV exports with awkward text, JSON Lines with nulls, per-company overwrite."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmarket.operators import columns
from postmarket.schemas import TWEETS
from postmarket.session import scratch_dir
from postmarket.sources import files, tables


def _local(spark, name):
    path = scratch_dir(spark, name).removeprefix("file:")
    os.makedirs(path)
    return path


def test_company_csv_scan_handles_bom_crlf_quotes_and_nulls(spark):
    root = _local(spark, "csv")
    # Made-up export rows for the test: BOM, CRLF, quoted numbers, an empty
    # view count, a quoted newline and extra and reordered columns.
    rows = {
        "acme": ['\ufeffcreated_at,view_count,reply_count,retweet_count,favorite_count,quote_count,'
                 'tweet_id,full_text,extra',
                 '2023-01-02T10:00:00.000Z,"100",1,2,3,0,11,"hello, ""world""",x',
                 '2023-01-03T10:00:00.000Z,,1,2,3,0,12,"two\r\nlines",y',
                 '2023-01-04T10:00:00.000Z,"19345.0",1,2,3,0,13,"x",z',
                 '2023-01-05T10:00:00.000Z,"1.2K",1,2,3,0,14,"x",z'],
        "globex": ['tweet_id,view_count,reply_count,retweet_count,favorite_count,quote_count,created_at,'
                   'full_text',
                   '21,"5",0,0,1,0,2023-02-01T00:00:00.000Z,plain'],
    }
    for company, lines in rows.items():
        os.makedirs(os.path.join(root, company))
        with open(os.path.join(root, company, "export.csv"), "w", encoding="utf-8", newline="") as fh:
            fh.write("\r\n".join(lines) + "\r\n")
    df = files.read_company_csv(spark, os.path.join(root, "*", "*.csv"), T_TWEETS)
    got = {r.tweet_id: r for r in df.collect()}
    assert set(got) == {11, 12, 13, 14, 21}
    assert got[13].view_count == 19345 and got[14].view_count is None
    assert got[11].company == "acme" and got[11].view_count == 100
    assert got[11].full_text == 'hello, "world"'
    assert got[12].view_count is None and got[12].full_text.replace("\r", "") == "two\nlines"
    assert got[21].company == "globex" and got[21].favorite_count == 1


T_TWEETS = T.StructType([f for f in TWEETS.fields
                         if f.name not in ("author", "lang", "scraped_at")])


def test_missing_declared_column_is_an_error(spark):
    df = spark.createDataFrame([("1",)], "tweet_id string")
    try:
        files.select_declared(df, TWEETS)
    except ValueError as err:
        assert "company" in str(err)
    else:
        raise AssertionError("a missing column must raise")


def test_json_lines_keep_nulls_and_round_trip(spark):
    path = os.path.join(_local(spark, "json"), "out")
    df = spark.createDataFrame(
        [("acme", 1, None, 2.5), ("acme", 2, "x", None), ("globex", 3, "y", 1.0)],
        "company string, id bigint, text string, score double")
    files.write_json_lines(df, path)
    back = files.read_json_records(spark, path, df.schema)
    assert sorted(tuple(r)[:4] for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    rec = back.filter(F.col("id") == 1).first().record
    assert rec == '{"company":"acme","id":1,"text":null,"score":2.5}'


def test_partition_overwrite_keeps_other_companies(spark):
    path = os.path.join(_local(spark, "parts"), "t")
    a = spark.createDataFrame([("acme", 1), ("globex", 2)], "company string, v int")
    files.write_partitioned_parquet(a, path)
    files.write_partitioned_parquet(spark.createDataFrame([("acme", 9)], "company string, v int"), path)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("company", "v").collect())
    assert got == [("acme", 9), ("globex", 2)]


def test_column_helpers(spark):
    df = spark.createDataFrame([("2023-01-02", 5, None)], "week string, instaLikeCountSum int, c int")
    assert "instaLkeCountSum" in columns.with_legacy_headers(df).columns
    filled = columns.fill_missing_counts(df, ["c"]).first()
    assert filled.c == 0


def test_exports_find_columns_per_file_and_name_a_missing_one(spark):
    root = _local(spark, "headers")
    # Made-up bars for the test: two files of one company with other column orders.
    texts = {"a.csv": "Date,Close,Volume\n2023-01-02,1.5,10\n",
             "b.csv": "note,Volume,Date,Close\n\"x, \"\"y\"\"\nz\",20,2023-01-03,2.5\n"}
    os.makedirs(os.path.join(root, "company=acme"))
    for name, text in texts.items():
        with open(os.path.join(root, "company=acme", name), "w", encoding="utf-8") as fh:
            fh.write(text)
    wanted = T.StructType([T.StructField("Close", T.DoubleType()), T.StructField("Volume", T.LongType())])
    got = files.read_company_csv(spark, f"{root}/company=*", wanted)
    assert sorted(map(tuple, got.collect())) == [("acme", 1.5, 10), ("acme", 2.5, 20)]
    with pytest.raises(ValueError, match="Open"):
        files.read_company_csv(spark, f"{root}/company=*", wanted.add("Open", T.DoubleType()))


def test_a_table_without_a_declared_column_is_an_error(spark, odd_dir):
    root = _local(spark, "narrow")
    spark.read.parquet(f"{odd_dir}/instagram_posts.parquet").drop("likesCount").write.parquet(
        f"{root}/instagram_posts.parquet")
    with pytest.raises(ValueError, match="likesCount"):
        tables.instagram_posts(spark, root)


def _company_exports(root, count):
    # Made-up bars for the test, one small export per company.
    for k in range(count):
        os.makedirs(os.path.join(root, "stock_bars", f"company=c{k:02d}"))
        with open(os.path.join(root, "stock_bars", f"company=c{k:02d}", "a.csv"), "w", encoding="utf-8") as fh:
            fh.write(f"Date,Open,Close,Volume\n2023-01-02,1.5,2.5,{k}\n")


def test_many_small_folders_are_written_by_several_tasks(spark):
    path = os.path.join(_local(spark, "folders"), "t")
    rows = spark.createDataFrame([(f"c{k:02d}", k) for k in range(40)], "company string, id int")
    files.write_partitioned_parquet(rows, path, spread_by=("id",))
    written = [r.path for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    assert len(written) == 40
    assert len({os.path.basename(name).split("-")[1] for name in written}) > 2


def test_whole_numbers_keep_their_value_however_they_are_written(spark):
    # Made-up counts for the test.
    texts = {"12": 12, "-3": -3, "+5": 5, " 7 ": 7, "007": 7, "19345.0": 19345, "8.": 8, "1.5": None,
             "1.2K": None, "": None, "\t4": None, "99999999999999999999": None}
    df = spark.createDataFrame([(t, t) for t in texts] + [("none", None)], "name string, n string")
    wanted = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
    got = {r.name: r.n for r in files.select_declared(df, wanted).collect()}
    assert got == texts | {"none": None}
