"""Per-company weekly classifier: split, train, store, load and score.

The training rows of a company are its weekly feature rows (at most one per
week of the data's span), so each company's training set is small and
bounded, while the number of companies is not. Training therefore runs as one
grouped pandas task per company (``applyInPandas``): a network with one
sigmoid hidden layer and a softmax output, fitted with seeded mini-batch SGD
on standardised inputs. Companies train in parallel across the cluster.

A fitted model is a plain table row per company (standardisation, weights and
per-epoch loss as arrays), so storing and loading it is a Parquet write and
read. Scoring is pure Spark SQL over those arrays (higher-order functions), so
it runs inside the JVM without any Python per row.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmarket.functions import measures
from postmarket.operators import joins

FEATURES = ["instaLikeCountSum", "instaCommentCountSum", "instaLikeCountAvg", "instaCommentCountAvg"]
LABELS = ["highChange", "aboveAvgVol"]

MODEL_SCHEMA = ("company string, n_features int, n_hidden int, n_classes int, train_rows long, "
                "mean array<double>, scale array<double>, w1 array<double>, b1 array<double>, "
                "w2 array<double>, b2 array<double>, loss array<double>")


def split_rows(table: DataFrame, seed: int = 42, min_rows: int = 5,
               test_share_inverse: int = 5) -> DataFrame:
    """Add ``split`` ('train'/'test'): per company, exactly ceil(n / 5) test rows.

    Rows are ranked by the md5 of (seed, company, week), which is the same
    across runs and engines. Companies with fewer than ``min_rows`` rows are
    dropped. The window holds one company's weekly rows.
    """
    key = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("company"), F.col("week").cast("string")))
    by_company = Window.partitionBy("company")
    ranked = (table.withColumn("_n", F.count(F.lit(1)).over(by_company))
              .withColumn("_rank", F.row_number().over(by_company.orderBy(key, "week"))))
    test = F.col("_rank") <= F.ceil(F.col("_n") / F.lit(test_share_inverse))
    return (ranked.filter(F.col("_n") >= min_rows)
            .withColumn("split", F.when(test, "test").otherwise("train"))
            .drop("_n", "_rank"))


def split_latest(table: DataFrame, min_rows: int = 5, test_share_inverse: int = 5) -> DataFrame:
    """Add ``split``: per company, the latest ceil(n / 5) weeks are 'test', all earlier ones 'train'."""
    by_company = Window.partitionBy("company")
    ranked = (table.withColumn("_n", F.count(F.lit(1)).over(by_company))
              .withColumn("_rank", F.row_number().over(by_company.orderBy(F.desc("week")))))
    test = F.col("_rank") <= F.ceil(F.col("_n") / F.lit(test_share_inverse))
    return (ranked.filter(F.col("_n") >= min_rows)
            .withColumn("split", F.when(test, "test").otherwise("train"))
            .drop("_n", "_rank"))


def label_datasets(split: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """One row per company, label name and week, with that label's value and the split."""
    stacked = split.unpivot(["company", "week", "split"], list(labels), "label_name", "label")
    return stacked.select("company", "label_name", "week", F.col("label").cast("int"), "split")


def majority_rate(table: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Per company and label: rows, positives and the share of the commoner class (floor %)."""
    stacked = table.unpivot(["company", "week"], list(labels), "label_name", "label")
    counts = stacked.groupBy("company", "label_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).cast("long").alias("positives"))
    top = F.greatest("positives", F.col("rows") - F.col("positives"))
    return counts.withColumn("majority_rate", measures.floor_percent(top, "rows"))


def _company_seed(seed: int, company: str) -> int:
    return (seed * 1_000_003 + zlib.crc32(company.encode("utf-8"))) % (2 ** 32)


def fit_network(x: np.ndarray, y: np.ndarray, seed: int, n_hidden: int = 25, n_classes: int = 2,
                epochs: int = 30, batch_size: int = 4, learning_rate: float = 0.1) -> dict:
    """Fit a one-hidden-layer sigmoid network with softmax cross-entropy by mini-batch SGD.

    Inputs are standardised with the training mean and deviation. Returns the
    standardisation, the weights and the mean training loss after each epoch.
    """
    rng = np.random.default_rng(seed)
    mean = x.mean(axis=0)
    scale = x.std(axis=0)
    scale[scale == 0] = 1.0
    z = (x - mean) / scale
    d = z.shape[1]
    w1 = rng.uniform(-1, 1, (d, n_hidden)) / np.sqrt(d)
    b1 = rng.uniform(-1, 1, n_hidden) / np.sqrt(d)
    w2 = rng.uniform(-1, 1, (n_hidden, n_classes)) / np.sqrt(n_hidden)
    b2 = rng.uniform(-1, 1, n_classes) / np.sqrt(n_hidden)
    onehot = np.eye(n_classes)[y]

    def forward(a):
        h = 1.0 / (1.0 + np.exp(-(a @ w1 + b1)))
        o = h @ w2 + b2
        p = np.exp(o - o.max(axis=1, keepdims=True))
        return h, p / p.sum(axis=1, keepdims=True)

    losses = []
    for _ in range(epochs):
        order = rng.permutation(len(z))
        for start in range(0, len(z), batch_size):
            idx = order[start:start + batch_size]
            h, p = forward(z[idx])
            g_o = (p - onehot[idx]) / len(idx)
            g_h = (g_o @ w2.T) * h * (1 - h)
            w2 -= learning_rate * (h.T @ g_o)
            b2 -= learning_rate * g_o.sum(axis=0)
            w1 -= learning_rate * (z[idx].T @ g_h)
            b1 -= learning_rate * g_h.sum(axis=0)
        _, p = forward(z)
        losses.append(float(-np.log(np.clip(p[np.arange(len(y)), y], 1e-12, None)).mean()))
    return {"mean": mean, "scale": scale, "w1": w1, "b1": b1, "w2": w2, "b2": b2, "loss": losses}


def train_models(train_rows: DataFrame, label: str = "highChange", features: Sequence[str] = FEATURES,
                 seed: int = 42, n_hidden: int = 25, n_classes: int = 2, epochs: int = 30,
                 batch_size: int = 4, learning_rate: float = 0.1,
                 num_tasks: int | None = None) -> DataFrame:
    """One fitted model row per company (schema ``MODEL_SCHEMA``), from its training rows.

    A missing feature value counts as 0.
    """
    feats = list(features)
    rows = train_rows.select("company", "week",
                             *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in feats],
                             F.col(label).cast("int").alias("label"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week")
        company = str(pdf["company"].iloc[0])
        x = pdf[feats].to_numpy(dtype=float)
        y = pdf["label"].to_numpy(dtype=int)
        m = fit_network(x, y, _company_seed(seed, company), n_hidden, n_classes, epochs,
                        batch_size, learning_rate)
        return pd.DataFrame([{
            "company": company, "n_features": len(feats), "n_hidden": n_hidden,
            "n_classes": n_classes, "train_rows": len(pdf),
            "mean": m["mean"].tolist(), "scale": m["scale"].tolist(),
            "w1": m["w1"].reshape(-1).tolist(), "b1": m["b1"].tolist(),
            "w2": m["w2"].reshape(-1).tolist(), "b2": m["b2"].tolist(), "loss": m["loss"],
        }])

    # One task per group of companies, spread over the cluster: an explicit
    # repartition keeps adaptive execution from packing every company into one
    # Python task, and the grouping reuses this partitioning without a second shuffle.
    tasks = num_tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "company").groupBy("company").applyInPandas(fit, MODEL_SCHEMA)


def _score_columns(features: Sequence[str], n_hidden: int, n_classes: int) -> tuple[list, list, list]:
    """Standardised inputs, hidden activations and output scores as plain column arithmetic.

    The network is small and its shape fixed, so the forward pass unrolls into
    ordinary expressions that whole-stage code generation compiles, with no
    per-row lambda evaluation.
    """
    d, h, k = len(features), n_hidden, n_classes
    z = [((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.col("mean")[i]) / F.col("scale")[i])
         .alias(f"_z{i}") for i, c in enumerate(features)]
    hidden = []
    for j in range(h):
        pre = F.col("b1")[j]
        for i in range(d):
            pre = pre + F.col(f"_z{i}") * F.col("w1")[i * h + j]
        hidden.append((F.lit(1.0) / (F.lit(1.0) + F.exp(-pre))).alias(f"_h{j}"))
    out = []
    for c in range(k):
        o = F.col("b2")[c]
        for j in range(h):
            o = o + F.col(f"_h{j}") * F.col("w2")[j * k + c]
        out.append(o.alias(f"_o{c}"))
    return z, hidden, out


def score(rows: DataFrame, models: DataFrame, features: Sequence[str] = FEATURES,
          n_hidden: int = 25, n_classes: int = 2) -> DataFrame:
    """Add ``prediction``: the class with the highest score under the company's model.

    Models are one row per company (about 1.3 KB each) and are broadcast to
    the feature rows while their size in bytes allows.
    """
    z, hidden, out = _score_columns(features, n_hidden, n_classes)
    params = models.select("company", "mean", "scale", "w1", "b1", "w2", "b2")
    joined = joins.join_small(rows, params, "company")
    base = joined.columns
    scored = joined.select(*base, *z)
    scored = scored.select(*base, *hidden)
    scored = scored.select(*base, *out)
    outs = F.array(*[F.col(f"_o{c}") for c in range(n_classes)])
    prediction = (F.array_position(outs, F.array_max(outs)).cast("int") - 1).alias("prediction")
    keep = [c for c in base if c not in ("mean", "scale", "w1", "b1", "w2", "b2")]
    return scored.select(*keep, prediction)


def accuracy_table(scored: DataFrame, label: str = "label") -> DataFrame:
    """Per company: scored rows, correct predictions and floor(100 * correct / rows)."""
    return (scored.groupBy("company").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("prediction") == F.col(label)).cast("long").alias("correct"))
        .withColumn("accuracy", measures.floor_percent("correct", "test_rows")))


def loss_table(models: DataFrame) -> DataFrame:
    """Per company and epoch (from 1): mean training loss after that epoch."""
    return models.select("company", F.posexplode("loss").alias("pos", "loss")).select(
        "company", (F.col("pos") + 1).cast("int").alias("epoch"), "loss")
