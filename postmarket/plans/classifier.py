"""Weekly classifier queries: split, datasets, training, loss, storage, scoring, accuracy.

The input is the Instagram weekly feature table (four features and the two
weekly labels), or for ``classifier_all_platforms`` the 22 features of the
Twitter, Instagram and TikTok weekly table. Features and labels describe the
same week, so the model measures association within a week, not a forecast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmarket.functions import measures
from postmarket.operators import features, model
from postmarket.plans import weekly
from postmarket.schemas import INSTAGRAM, TIKTOK, TWITTER
from postmarket.session import scratch_dir
from postmarket.sources import files

SEED = 42


def split_table(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Weekly classifier rows of companies with at least 5 weeks, each marked train or test."""
    return model.split_rows(weekly.weekly_features_instagram(spark, data_dir), seed)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split per company: exactly ceil(n / 5) test weeks."""
    return split_table(spark, data_dir).select("company", "week", "split")


def label_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test rows for each company and each weekly label, on one shared split."""
    return model.label_datasets(split_table(spark, data_dir))


def majority_class_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and label: the share of the commoner class over all of the company's weeks."""
    return model.majority_rate(weekly.weekly_features_instagram(spark, data_dir))


def fitted_models(split: DataFrame, label: str = "highChange", **params) -> DataFrame:
    return model.train_models(split.filter(F.col("split") == "train"), label, seed=SEED, **params)


def save_models(models: DataFrame, path: str) -> None:
    """Store the fitted models of one run as one table, a row per company."""
    files.write_table(models, path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(model.MODEL_SCHEMA).parquet(path)


def prepare(spark: SparkSession, data_dir: str, out_dir: str | None = None,
            name: str = "classifier") -> tuple[DataFrame, DataFrame, str]:
    """Write the split rows and the fitted models once; return both read back and the folder.

    Later steps read these written tables instead of re-running the feature
    plan and the training, which also cuts the lineage at the model.
    """
    out = out_dir or scratch_dir(spark, name)
    files.write_table(split_table(spark, data_dir), f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    save_models(fitted_models(split), f"{out}/models")
    return split, load_models(spark, f"{out}/models"), out


def _test_rows(split: DataFrame) -> DataFrame:
    return (split.filter(F.col("split") == "test")
            .withColumn("label", F.col("highChange").cast("int")))


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one network per company on its training weeks; report shape and training accuracy."""
    split, models, _ = prepare(spark, data_dir, name="train_classifier")
    train = split.filter(F.col("split") == "train").withColumn("label", F.col("highChange"))
    acc = model.accuracy_table(model.score(train, models))
    return (models.select("company", "n_features", "n_hidden", "n_classes", "train_rows")
            .join(acc.select("company", F.col("accuracy").alias("train_accuracy")), "company"))


def training_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training loss after each epoch, per company."""
    _, models, _ = prepare(spark, data_dir, name="training_loss")
    return model.loss_table(models)


def score_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and true highChange for each held-out week."""
    split, models, _ = prepare(spark, data_dir, name="score_weeks")
    return model.score(_test_rows(split), models).select("company", "week", "label", "prediction")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy per company as a whole percent rounded down."""
    return model.accuracy_table(score_weeks(spark, data_dir))


def model_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the test weeks with the fitted models and with a copy loaded back from storage."""
    out = out_dir or scratch_dir(spark, "model_round_trip")
    split = split_table(spark, data_dir)
    files.write_table(split, f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    # The fitted models are kept in memory until they have scored, so the original scores
    # come from the very models that were saved, not from a second training run.
    fitted = fitted_models(split).persist()
    save_models(fitted, f"{out}/models")
    test = _test_rows(split)
    files.write_table(model.score(test, fitted).select("company", "week", "prediction"),
                      f"{out}/original")
    fitted.unpersist()
    original = spark.read.parquet(f"{out}/original")
    copy = load_models(spark, f"{out}/models")
    reloaded = model.score(test, copy).select("company", "week",
                                              F.col("prediction").alias("reloaded_prediction"))
    return original.join(reloaded, ["company", "week"])


MODEL_PARAMS = ("mean", "scale", "w1", "b1", "w2", "b2")


def check_copy_is_exact(fitted: DataFrame, copy: DataFrame) -> None:
    """Raise unless every reloaded model carries exactly the fitted weights.

    Scoring is a deterministic function of these arrays, so equal arrays give
    the same prediction on every row.
    """
    a = fitted.select("company", *[F.col(c).alias(f"a_{c}") for c in MODEL_PARAMS])
    b = copy.select("company", *[F.col(c).alias(f"b_{c}") for c in MODEL_PARAMS])
    same = F.lit(True)
    for c in MODEL_PARAMS:
        same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    if a.join(b, "company", "full").filter(~same).limit(1).count():
        raise RuntimeError("the reloaded models differ from the fitted ones")


def run_classifier(spark: SparkSession, rows: DataFrame, out: str,
                   features: Sequence[str] = model.FEATURES, label: str = "highChange") -> DataFrame:
    """Train per company on split rows, store and check the models, and score the test weeks.

    Writes ``<out>/split``, ``<out>/models``, ``<out>/loss`` and ``<out>/predictions`` (each
    test week's prediction beside its label), and checks that the reloaded models carry
    exactly the fitted weights, so they predict every week as the fitted ones do. Returns
    per company the split sizes, the first test week, the held-out accuracy and the
    majority-class rate of the test rows.
    """
    files.write_table(rows, f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    fitted = model.train_models(split.filter(F.col("split") == "train"), label, features,
                                seed=SEED).persist()
    save_models(fitted, f"{out}/models")
    stored = load_models(spark, f"{out}/models")
    files.write_table(model.loss_table(stored), f"{out}/loss")
    check_copy_is_exact(fitted, stored)
    fitted.unpersist()
    test = (split.filter(F.col("split") == "test")
            .withColumn("label", F.col(label).cast("int")))
    scored = model.score(test, stored, features)
    files.write_table(scored.select("company", "week", "label", "prediction"), f"{out}/predictions")
    per_company = spark.read.parquet(f"{out}/predictions").groupBy("company").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.min("week").alias("first_test_week"),
        F.count_if(F.col("prediction") == F.col("label")).cast("long").alias("correct"),
        F.count_if(F.col("label") == 1).cast("long").alias("_pos"))
    top = F.greatest("_pos", F.col("test_rows") - F.col("_pos"))
    return (stored.select("company", "train_rows").join(per_company, "company")
            .select("company", "train_rows", "test_rows", "first_test_week", "correct",
                    measures.floor_percent("correct", "test_rows").alias("accuracy"),
                    measures.floor_percent(top, "test_rows").alias("majority_rate")))


def _run_seeded(spark: SparkSession, table: DataFrame, out: str,
                features: Sequence[str] = model.FEATURES) -> DataFrame:
    return run_classifier(spark, model.split_rows(table, SEED), out, features).drop("first_test_week")


def classifier_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The weekly classifier on the four Instagram features: train, store, check, score.

    See ``run_classifier`` for the outputs; ``model_round_trip`` shows the
    reloaded models' predictions beside the fitted ones.
    """
    out = out_dir or scratch_dir(spark, "classifier_job")
    return _run_seeded(spark, weekly.weekly_features_instagram(spark, data_dir), out)


ALL_PLATFORM_FEATURES = features.feature_columns([TWITTER, INSTAGRAM, TIKTOK])


def classifier_all_platforms(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """The weekly classifier on all 22 Twitter, Instagram and TikTok features (22-25-2).

    Rows are the all-platform weekly feature table; otherwise as ``classifier_job``.
    """
    out = out_dir or scratch_dir(spark, "classifier_all_platforms")
    table = weekly.weekly_features_all_platforms(spark, data_dir)
    return _run_seeded(spark, table, out, ALL_PLATFORM_FEATURES)


def classifier_twitter_instagram(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """The weekly classifier on the 14 Twitter and Instagram features (14-25-2)."""
    out = out_dir or scratch_dir(spark, "classifier_twitter_instagram")
    return _run_seeded(spark, weekly.weekly_features(spark, data_dir), out,
                       features.feature_columns([TWITTER, INSTAGRAM]))


def forecast_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's Instagram engagement with the price-move label of the week after it."""
    labels = weekly.stock_labels(spark, data_dir).select(
        "company", F.date_sub("week", 7).alias("week"), "highChange")
    return weekly.instagram_weekly(spark, data_dir).join(labels, ["company", "week"])


def forecast_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast next week's price-move label from this week's Instagram engagement.

    One network per company learns from its earlier weeks alone and is tested on its
    latest fifth. The outputs are those of ``run_classifier``.
    """
    out = out_dir or scratch_dir(spark, "forecast_job")
    result = run_classifier(spark, model.split_latest(forecast_examples(spark, data_dir)), out)
    return result.select("company", "train_rows", "test_rows", "first_test_week", "majority_rate",
                         "correct", "accuracy")


# Training weeks that a cut-off needs, and lighter training, as each company is fitted many times.
WALK_FORWARD_MIN_TRAIN = 26
WALK_FORWARD_TRAINING = {"epochs": 15, "batch_size": 16, "learning_rate": 0.3}


def walk_forward_accuracy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The next-week forecast refitted every quarter on the past alone and tested on that quarter.

    Cut-offs are the first Mondays of the quarters. A cut-off learns from the weeks whose label
    was complete before it. Every test week's prediction is written to ``<out>/predictions``.
    """
    out = out_dir or scratch_dir(spark, "walk_forward")
    files.write_table(forecast_examples(spark, data_dir), f"{out}/examples")
    examples = spark.read.parquet(f"{out}/examples")

    def first_monday(quarter_day):
        return F.next_day(F.date_sub(F.trunc(quarter_day, "quarter"), 1), "Mon")

    week = F.col("week")
    earlier = first_monday(F.date_sub(F.trunc(week, "quarter"), 1))
    tests = examples.withColumn("cutoff", F.when(week >= first_monday(week), first_monday(week))
                                .otherwise(earlier))
    cutoffs = tests.select("company", "cutoff").distinct()
    # A label's week ends 13 days after the Monday of its features.
    past = examples.join(cutoffs, "company").where(F.date_add("week", 13) < F.col("cutoff"))
    enough = (past.groupBy("company", "cutoff").agg(
        F.count(F.lit(1)).alias("train_rows"), F.sum("highChange").alias("high"))
        .where(F.col("train_rows") >= WALK_FORWARD_MIN_TRAIN))
    # Each pair of company and cut-off has a model of its own.
    key = F.concat_ws("|", "cutoff", "company")
    models = f"{out}/models"
    save_models(model.train_models(past.join(enough.select("company", "cutoff"), ["company", "cutoff"])
                                   .withColumn("company", key), seed=SEED, **WALK_FORWARD_TRAINING), models)
    rows = tests.select(key.alias("company"), "week", *model.FEATURES, F.col("highChange").alias("label"))
    scored = model.score(rows, load_models(spark, models))
    files.write_table(scored.select(
        F.substring_index("company", "|", 1).cast("date").alias("cutoff"),
        F.expr("substr(company, 12)").alias("company"), "week", "label", "prediction"), f"{out}/predictions")
    common = F.when(2 * F.col("high") > F.col("train_rows"), 1).otherwise(0)
    return (spark.read.parquet(f"{out}/predictions").join(enough, ["company", "cutoff"])
            .groupBy("company", "cutoff", "train_rows").agg(
                F.count(F.lit(1)).alias("test_rows"),
                F.count_if(F.col("label") == common).alias("baseline_correct"),
                F.count_if(F.col("label") == F.col("prediction")).alias("correct"))
            .withColumn("accuracy", measures.floor_percent("correct", "test_rows")))


def label_accuracy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out accuracy per company for each weekly label, beside its majority-class rate.

    One network per company and label is fitted on the shared split; the
    models of both labels are stored under ``<out>/models/label_name=<label>``.
    """
    out = out_dir or scratch_dir(spark, "label_accuracy")
    files.write_table(split_table(spark, data_dir), f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    results = []
    for label in model.LABELS:
        path = f"{out}/models/label_name={label}"
        save_models(fitted_models(split, label), path)
        test = split.filter(F.col("split") == "test").withColumn("label", F.col(label).cast("int"))
        scored = model.score(test, load_models(spark, path))
        per_company = scored.groupBy("company").agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.count_if(F.col("prediction") == F.col("label")).cast("long").alias("correct"),
            F.count_if(F.col("label") == 1).cast("long").alias("_pos"))
        top = F.greatest("_pos", F.col("test_rows") - F.col("_pos"))
        results.append(per_company.select(
            "company", F.lit(label).alias("label_name"), "test_rows", "correct",
            measures.floor_percent("correct", "test_rows").alias("accuracy"),
            measures.floor_percent(top, "test_rows").alias("majority_rate")))
    return results[0].unionByName(results[1])


TRAIN_TEST_SPLIT_SQL_TEMPLATE = """
WITH f AS ({features}),
r AS (SELECT company, week,
             count(*) OVER (PARTITION BY company) AS n,
             row_number() OVER (PARTITION BY company
                                ORDER BY md5('{seed}' || '|' || company || '|' || CAST(week AS VARCHAR)), week)
               AS rk
      FROM f)
SELECT company, week, CASE WHEN rk <= ceil(n / 5) THEN 'test' ELSE 'train' END AS split
FROM r WHERE n >= 5"""

TRAIN_TEST_SPLIT_SQL = TRAIN_TEST_SPLIT_SQL_TEMPLATE.format(
    features=weekly.WEEKLY_FEATURES_INSTAGRAM_SQL, seed=SEED)

LABEL_DATASETS_SQL = f"""WITH s AS ({TRAIN_TEST_SPLIT_SQL}),
f AS ({weekly.WEEKLY_FEATURES_INSTAGRAM_SQL})
SELECT company, 'highChange' AS label_name, week, highChange AS label, split FROM s JOIN f USING (company, week)
UNION ALL
SELECT company, 'aboveAvgVol', week, aboveAvgVol, split FROM s JOIN f USING (company, week)"""

MAJORITY_CLASS_RATE_SQL = f"""WITH f AS ({weekly.WEEKLY_FEATURES_INSTAGRAM_SQL}),
u AS (SELECT company, 'highChange' AS label_name, highChange AS label FROM f
      UNION ALL SELECT company, 'aboveAvgVol', aboveAvgVol FROM f),
c AS (SELECT company, label_name, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives
      FROM u GROUP BY ALL)
SELECT company, label_name, rows, positives,
       CAST(floor(100 * greatest(positives, rows - positives) / rows) AS INTEGER) AS majority_rate
FROM c"""

# What walk_forward_accuracy gives without its model's hits.
WALK_FORWARD_BASELINE_SQL = f"""WITH l AS ({weekly.STOCK_LABELS_SQL}), i AS ({weekly.INSTAGRAM_WEEKLY_SQL}),
e AS (SELECT i.company, i.week, l.highChange AS y FROM i JOIN l ON l.company = i.company AND l.week = i.week + 7),
d AS (SELECT CAST(unnest(generate_series(DATE '2010-01-01', DATE '2040-01-01', INTERVAL 3 MONTH)) AS DATE) AS q),
c AS (SELECT q + CAST((8 - isodow(q)) % 7 AS INTEGER) AS cutoff FROM d),
n AS (SELECT cutoff, lead(cutoff) OVER (ORDER BY cutoff) AS following FROM c),
tr AS (SELECT company, cutoff, count(*) AS train_rows, sum(y) AS high
       FROM e JOIN n ON e.week + 13 < cutoff GROUP BY ALL HAVING count(*) >= 26)
SELECT company, cutoff, train_rows, count(*) AS test_rows,
       count(*) FILTER (WHERE y = CASE WHEN 2 * high > train_rows THEN 1 ELSE 0 END) AS baseline_correct
FROM tr JOIN n USING (cutoff) JOIN e USING (company)
WHERE e.week >= cutoff AND e.week < following GROUP BY ALL"""
