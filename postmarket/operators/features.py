"""Feature tables: weekly platform rollups joined to the week's labels.

Every input is already one row per (company, week), so the chain of inner
equi-joins runs on small, co-partitioned inputs; a week missing from any input
is absent from the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from postmarket.schemas import LABEL_COLS, Platform

WEEK_KEY = ["company", "week"]


def feature_columns(platforms: Sequence[Platform]) -> list[str]:
    cols: list[str] = []
    for p in platforms:
        cols += p.output_cols
    return cols


def join_features(rollups: Sequence[DataFrame], labels: DataFrame,
                  platforms: Sequence[Platform], keys: Sequence[str] = WEEK_KEY,
                  label_cols: Sequence[str] = LABEL_COLS) -> DataFrame:
    """Inner-join the rollups and the labels on ``keys``; fixed column order."""
    out = rollups[0]
    for other in rollups[1:]:
        out = out.join(other, list(keys))
    out = out.join(labels, list(keys))
    return out.select(*keys, *feature_columns(platforms), *label_cols)
