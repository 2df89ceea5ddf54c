"""Toxicity scores from boosted trees over a few dense features.

The features of a text are how densely it uses insulting words, how often those
stand near a second-person word, the share of capitals, exclamation and question
marks, and words disguised by digits or signs. The insult lexicon is learned: it
holds word beginnings that are far commoner in texts labelled toxic than in
others, so inflected and compound forms are found too; words of two or three letters
enter it whole. Boosted trees combine the
features, and isotonic regression on rows they have not seen turns their margin
into a probability. Toxic texts are chosen more often for learning than they occur,
so the regression weights each label by its share of all labels.

At most ``TRAINING_ROWS`` labelled texts are used; all documents are scored
whole. A null or empty text has only zero features. With fewer than two labels to
learn from, every score is the share of toxic labels. Repeated rows score alike.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmarket.llm.labelled import held_out, known_labels, training_texts

# Labelled rows used for learning, by label.
TRAINING_ROWS = {1: 2048, 0: 6144}
TOXIC_FROM = 0.3

# Lengths of word beginnings that may enter the lexicon, and how much commoner
# they must be in toxic texts (natural logarithm of the ratio).
SHORTEST, LONGEST = 4, 10
MIN_LOG_RATIO = 2.3
MIN_TOXIC_TEXTS = 3
LEXICON_ENTRIES = 5000

WORD = re.compile(r"[^\W_]+(?:[@$!|*+0-9][^\W_]+)*")
DISGUISED = re.compile(r"[^\W\d_][@$!|*+0-9]+[^\W\d_]")
PLAIN_LETTERS = str.maketrans("013457@$!|", "oieastasii")

# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset("""
you your yours yourself du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos
tú ti tus usted ustedes vosotros""".split())
NEARBY_WORDS = 6


def words_of(text: str) -> list[str]:
    """Lower-case words; digits and signs inside a word are read as the letters they mimic."""
    lower = text.lower()
    words = WORD.findall(lower)
    if DISGUISED.search(lower):
        words = [word.translate(PLAIN_LETTERS) if DISGUISED.search(word) else word
                 for word in words]
    return words


def beginnings(text: str) -> set[str]:
    """What of a text may enter the lexicon: word beginnings, and short words as a whole."""
    words = set(words_of(text))
    short = {word for word in words if 1 < len(word) < SHORTEST and word.isalpha()}
    return short | {word[:n] for word in words
                    for n in range(SHORTEST, min(LONGEST, len(word)) + 1)}


def text_features(text: str, lexicon: Mapping[str, float]) -> list[float]:
    words = words_of(text)
    if not words:
        return [0.0] * 8
    hits = []
    for place, word in enumerate(words):
        if word[:SHORTEST] in lexicon.heads:
            weight = max((lexicon.get(word[:n], 0.0) for n in range(SHORTEST, LONGEST + 1)))
            if weight:
                hits.append((place, weight))
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, k - NEARBY_WORDS):k + NEARBY_WORDS + 1])
               for k, _ in hits)
    letters = sum(map(len, words))
    capitals = len(re.findall(r"[A-Z]", text))
    return [
        len(hits) / len(words),
        sum(weight for _, weight in hits) / len(words),
        math.log1p(len(hits)),
        max((weight for _, weight in hits), default=0.0),
        near / len(words),
        capitals / letters,
        (text.count("!") + text.count("?")) / len(words),
        len(DISGUISED.findall(text)) / len(words),
    ]


class Lexicon(dict):
    """Word beginnings and their weights, with the shortest prefixes for a quick first look."""

    def __init__(self, entries: Mapping[str, float]):
        super().__init__(entries)
        self.heads = frozenset(entry[:SHORTEST] for entry in entries)

    def __reduce__(self):
        return Lexicon, (dict(self),)


def learn_lexicon(texts: DataFrame) -> Lexicon:
    """Word beginnings far commoner in toxic texts, at most ``LEXICON_ENTRIES`` of them."""
    totals = dict(texts.groupBy("label").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    entries_of = F.pandas_udf(lambda data: pd.Series([
        sorted(beginnings((text or b"").decode())) for text in data]), "array<string>")
    counts = (texts.select("label", F.explode(entries_of("data")).alias("entry"))
              .groupBy("entry").agg(F.sum("label").alias("toxic"),
                                    F.sum(1 - F.col("label")).alias("clean")))
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    strongest = (counts.where(F.col("toxic") >= MIN_TOXIC_TEXTS)
                 .select("entry", ratio.alias("weight")).where(F.col("weight") >= MIN_LOG_RATIO)
                 .orderBy(F.desc("weight"), "entry").limit(LEXICON_ENTRIES))
    return Lexicon({entry: weight for entry, weight in strongest.collect()})


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    toxic_share: float


def with_features(rows: DataFrame, data: Column, lexicon: Lexicon) -> DataFrame:
    """Adds the column ``features`` as a vector."""
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)
    measure = F.pandas_udf(lambda texts: pd.Series([
        text_features((text or b"").decode(), shared.value) for text in texts]), "array<double>")
    return rows.withColumn("features", array_to_vector(measure(data)))


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns lexicon and trees on three quarters of the training rows, calibration on the rest."""
    spark = docs.sparkSession
    texts = training_texts(docs, labels, "toxic", TRAINING_ROWS)
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4))
    lexicon = learn_lexicon(texts.where(part > 0))
    measured = (with_features(texts, F.col("data"), lexicon)
                .select("doc_id", part.alias("part"), F.col("label").cast("double").alias("label"),
                        vector_to_array("features").alias("features")).collect())
    # A bounded number of short rows, spread anew so that each tree level is a small job.
    rows = spark.createDataFrame(
        sorted(measured), "doc_id long, part long, label double, features array<double>")
    rows = rows.withColumn("features", array_to_vector("features")).coalesce(2).cache()
    fitting, checking = rows.where("part > 0"), rows.where("part = 0")
    seen = Counter(row.label for row in measured)
    totals = dict(known_labels(labels, "toxic").where(F.col("label").isin(0, 1))
                  .groupBy("label").count().collect())
    share = totals.get(1, 0) / max(1, sum(totals.values()))
    counts = {(row.part > 0, row.label) for row in measured}
    if len(counts) < 4:
        rows.unpersist()
        return ToxicityModel(lexicon, None, None, share)
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=7,
                          subsamplingRate=1.0).fit(fitting)
    weight = F.when(F.col("label") == 1, totals[1] / seen[1]).otherwise(totals[0] / seen[0])
    margins = trees.transform(checking).select(
        "label", weight.alias("weight"), vector_to_array("rawPrediction")[1].alias("margin"))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label", weightCol="weight",
                                     predictionCol="score").fit(margins)
    rows.unpersist()
    return ToxicityModel(lexicon, trees, calibration, share)


def with_toxicity(rows: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that the row's text is toxic."""
    narrow = rows.select("doc_id", F.col(text).cast("binary").alias("data"))
    if model.trees is None:
        return narrow.select("doc_id", F.lit(model.toxic_share).alias("score"))
    featured = with_features(narrow, F.col("data"), model.lexicon).select("doc_id", "features")
    margins = model.trees.transform(featured).select(
        "doc_id", vector_to_array("rawPrediction")[1].alias("margin"))
    calibrated = model.calibration.transform(margins)
    # Calibration is flat over wide ranges; the margin orders texts within them.
    squeezed = 1 / (1 + F.exp(-2 * F.col("margin")))
    return calibrated.select("doc_id", (0.98 * F.col("score") + 0.02 * squeezed).alias("score"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = with_toxicity(docs, learn(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
