"""Column layout helpers for exports: renames, legacy headers, filled counts, week slices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmarket.schemas import LEGACY_HEADERS


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Give export columns common names (only those present are renamed)."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def with_legacy_headers(df: DataFrame) -> DataFrame:
    """Rename published columns to the header names older weekly CSV files used."""
    return rename_columns(df, LEGACY_HEADERS)


def fill_missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast counts to long first, then take a missing count as 0."""
    cast = df.select(*[F.col(c).cast("long").alias(c) if c in columns else F.col(c) for c in df.columns])
    return cast.na.fill(0, list(columns))
