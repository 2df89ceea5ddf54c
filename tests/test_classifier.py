"""Weekly classifier: split sizes, datasets, storage round trip, scoring and learning."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from postmarket.operators import model
from postmarket.plans import classifier, weekly

from .conftest import assert_same_rows


def test_split_matches_sql_and_sizes(spark, tiny_dir):
    got = assert_same_rows(classifier.train_test_split(spark, tiny_dir),
                           classifier.TRAIN_TEST_SPLIT_SQL, tiny_dir)
    per = {}
    for company, _, split in got:
        per.setdefault(company, []).append(split)
    for splits in per.values():
        n = len(splits)
        assert n >= 5 and splits.count("test") == math.ceil(n / 5)


def test_label_datasets_and_majority_rate(spark, tiny_dir):
    assert_same_rows(classifier.label_datasets(spark, tiny_dir), classifier.LABEL_DATASETS_SQL,
                     tiny_dir)
    assert_same_rows(classifier.majority_class_rate(spark, tiny_dir),
                     classifier.MAJORITY_CLASS_RATE_SQL, tiny_dir)


def test_round_trip_predicts_the_same(spark, tiny_dir):
    rt = classifier.model_round_trip(spark, tiny_dir)
    rows = rt.collect()
    assert rows and all(r.prediction == r.reloaded_prediction for r in rows)
    test_rows = classifier.train_test_split(spark, tiny_dir).filter(F.col("split") == "test").count()
    assert len(rows) == test_rows


def test_accuracy_formula_and_job(spark, tiny_dir):
    acc = classifier.accuracy(spark, tiny_dir).collect()
    for r in acc:
        assert r.accuracy == (100 * r.correct) // r.test_rows
    job = classifier.classifier_job(spark, tiny_dir).collect()
    assert {r.company for r in job} == {r.company for r in acc}
    for r in job:
        assert r.accuracy == (100 * r.correct) // r.test_rows
        assert 50 <= r.majority_rate <= 100


def test_training_loss_has_every_epoch(spark, tiny_dir):
    loss = classifier.training_loss(spark, tiny_dir)
    per = loss.groupBy("company").agg(F.count(F.lit(1)).alias("n"), F.max("epoch").alias("m")).collect()
    assert per and all(r.n == r.m == 30 for r in per)


def test_network_learns_a_separable_set(spark):
    # Made-up rows for the test: label 1 exactly when the first feature is large.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(120):
        big = i % 2 == 0
        f1 = float(rng.normal(100 if big else 10, 3))
        rows.append(("acme", f"2020-01-{1 + i % 28:02d}", f1, float(rng.normal(5, 1)), 1.0, 2.0,
                     1 if big else 0))
    df = spark.createDataFrame(rows, "company string, week string, instaLikeCountSum double, "
                                     "instaCommentCountSum double, instaLikeCountAvg double, "
                                     "instaCommentCountAvg double, highChange int")
    models = model.train_models(df, "highChange", epochs=40)
    scored = model.score(df.withColumn("label", F.col("highChange")), models)
    acc = model.accuracy_table(scored).first()
    assert acc.accuracy >= 95


def test_label_accuracy_covers_both_labels(spark, tiny_dir):
    rows = classifier.label_accuracy(spark, tiny_dir).collect()
    split = classifier.train_test_split(spark, tiny_dir)
    tests = {r.company: r["count"] for r in split.filter(F.col("split") == "test")
             .groupBy("company").count().collect()}
    assert {(r.company, r.label_name) for r in rows} == {
        (c, lbl) for c in tests for lbl in ("highChange", "aboveAvgVol")}
    for r in rows:
        assert r.test_rows == tests[r.company]
        assert r.accuracy == (100 * r.correct) // r.test_rows


def test_copy_check_rejects_changed_weights(spark):
    schema = model.MODEL_SCHEMA
    row = ("acme", 4, 25, 2, 10, [0.0] * 4, [1.0] * 4, [0.1] * 100, [0.0] * 25, [0.2] * 50,
           [0.0, 0.0], [1.0])
    fitted = spark.createDataFrame([row], schema)
    classifier.check_copy_is_exact(fitted, spark.createDataFrame([row], schema))
    changed = list(row)
    changed[9] = [0.2] * 49 + [0.3]
    try:
        classifier.check_copy_is_exact(fitted, spark.createDataFrame([tuple(changed)], schema))
    except RuntimeError:
        pass
    else:
        raise AssertionError("changed weights must be caught")


def test_all_platform_classifier(spark, small_dir):
    rows = classifier.classifier_all_platforms(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert r.train_rows + r.test_rows >= 5
        assert r.test_rows == math.ceil((r.train_rows + r.test_rows) / 5)
        assert r.accuracy == (100 * r.correct) // r.test_rows
        assert 50 <= r.majority_rate <= 100
    assert len(classifier.ALL_PLATFORM_FEATURES) == 22


def test_training_is_reproducible_across_partitionings(spark, tiny_dir):
    split = classifier.split_table(spark, tiny_dir)
    train = split.filter(F.col("split") == "train")
    a = model.train_models(train, num_tasks=1).orderBy("company").collect()
    b = model.train_models(train.repartition(7), num_tasks=5).orderBy("company").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_forecast_is_tested_on_later_weeks_than_it_learns_from(spark, odd_dir, tmp_path):
    result = classifier.forecast_job(spark, odd_dir, str(tmp_path / "out"))
    split = spark.read.parquet(str(tmp_path / "out" / "split")).toPandas()
    labels = {(r.company, r.week): r.highChange
              for r in weekly.stock_labels(spark, odd_dir).collect()}
    for row in split.itertuples():
        assert labels[row.company, row.week + dt.timedelta(days=7)] == row.highChange
    rows = result.collect()
    assert rows
    for r in rows:
        mine = split[split.company == r.company]
        test = mine[mine.split == "test"]
        assert r.test_rows == len(test) == -(-len(mine) // 5)
        assert r.train_rows == len(mine) - len(test)
        assert r.first_test_week == test.week.min() > mine[mine.split == "train"].week.max()


def test_models_are_one_table_and_use_all_14_features(spark, odd_dir, tmp_path):
    result = classifier.classifier_twitter_instagram(spark, odd_dir, str(tmp_path / "out"))
    models = classifier.load_models(spark, str(tmp_path / "out" / "models"))
    assert {r.n_features for r in models.collect()} == {14}
    assert not list((tmp_path / "out" / "models").glob("*=*"))
    for r in result.collect():
        assert 0 <= r.correct <= r.test_rows and r.accuracy == 100 * r.correct // r.test_rows


def test_trained_models_cover_every_company_of_the_split(spark, tiny_dir):
    trained = {r.company: r for r in classifier.train_classifier(spark, tiny_dir).collect()}
    split = classifier.train_test_split(spark, tiny_dir).where("split = 'train'")
    assert {r["company"]: r["count"] for r in split.groupBy("company").count().collect()} == {
        company: r.train_rows for company, r in trained.items()}
    assert {(r.n_features, r.n_hidden, r.n_classes) for r in trained.values()} == {(4, 25, 2)}
    assert all(50 <= r.train_accuracy <= 100 for r in trained.values())
