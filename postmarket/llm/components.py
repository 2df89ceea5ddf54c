"""Tables kept between steps, a bounded filter for joins, and connected components by joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmarket.session import scratch_dir

# Keys fall into so many places at most, which bounds what ``possible_matches`` broadcasts.
FILTER_PLACES = 1 << 20
# Text that a Python worker is handed at once.
BATCH_BYTES = 8 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the cluster's shared folder and read back, which ends their lineage."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def limit_batches(spark: SparkSession) -> None:
    """Hands texts to Python workers in small batches, which bounds their memory for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def match_split(rows: DataFrame, key: Column, wanted: DataFrame,
                wanted_key: Column) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be among the wanted ones, and the rest, which have no match.

    Few rows without a match are among the first while the wanted ones are few. Used before a
    join, this keeps the other wide rows out of the shuffle.
    """
    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column, F.lit(5)), F.lit(FILTER_PLACES)).cast("int")

    places = wanted.select(place(wanted_key).alias("matching_place")).distinct()
    same = place(key) == places["matching_place"]
    return (rows.join(F.broadcast(places), same, "left_semi"),
            rows.join(F.broadcast(places), same, "left_anti"))


def possible_matches(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column) -> DataFrame:
    """The rows whose key may be among the wanted ones."""
    return match_split(rows, key, wanted, wanted_key)[0]


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (a, b): the smallest id reachable from it.

    Each round takes the smallest label among neighbours, then the label of that
    label, so that a chain shortens by half or more.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(
        F.least(F.min("b"), F.col("id")).alias("component")), "labels")
    while True:
        heard = (edges.join(labels, edges.b == labels.id).groupBy("a")
                 .agg(F.min("component").alias("heard")))
        nearer = stored(labels.join(heard, labels.id == heard.a).select(
            "id", F.col("component").alias("before"),
            F.least("component", "heard").alias("component")), "labels")
        jump = nearer.select(F.col("id").alias("component"), F.col("component").alias("further"))
        labels = stored(nearer.join(jump, "component").select(
            "id", "before", F.least("component", "further").alias("component")), "labels")
        if labels.where("component < before").isEmpty():
            return labels.select("id", "component")
        labels = labels.select("id", "component")
