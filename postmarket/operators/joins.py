"""Joining small per-key statistics back onto large tables.

Per-company figures (mean likes, mean volume, first bar, fitted model) hold one
row per company. They are written once to the cluster's shared folder and read
back, so Spark knows their size in bytes when it plans the join: it broadcasts
them while they are small, and otherwise shuffles both sides and splits the
partitions of hot keys. Every call computes the statistics anew from the files as
they are then, and nothing stays cached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from postmarket.session import scratch_dir


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str],
               how: str = "inner") -> DataFrame:
    """Join per-key statistics onto a large table; Spark chooses the strategy by their bytes."""
    path = scratch_dir(small.sparkSession, "statistics")
    small.write.parquet(path)
    return big.join(small.sparkSession.read.parquet(path), on, how)
