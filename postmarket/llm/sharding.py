"""Assigning documents to shards so that linked ones meet and sizes stay equal.

Documents that share a link key are neighbours. Balanced label propagation starts from
shards chosen by a hash. In each round the documents of a key move to the shard where most
of them are, among those with room for all of them. If more ask for a shard than it can
take, a part chosen by a new hash moves and the others ask again, for as long as some key
fits somewhere. The rounds are Spark joins on the key between its blocks of documents that
started together; only sums per shard come to the driver.

At the end the shards are levelled so that their row counts differ by one at
most. Documents without neighbours move first, and members of linked groups only
when a group is larger than a shard or nothing else is left. Ranks for this come
from one range-partitioned sort, so a key that holds a third of all rows is spread
over many tasks.

Null texts count as empty. Rows are told apart by position, so repeated rows and
repeated or null ids each get a place of their own. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmarket.llm.components import stored

SHARDS = 8
# Blocks that a key's documents start in; a key with many rows is joined in so many parts.
BLOCKS = 64
# How finely the keys that ask for a shard are divided by their hash when not all can have it.
SLICES = 64


def _choice(*parts: Column) -> Column:
    """A number from 0 to 1 that depends on the given columns alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 30)) / (1 << 30)


def _accepted(wishes: DataFrame, room: list[int], turn: int) -> Column:
    """Which wishes (key, n, wish) come true without any shard taking more than its room.

    Takes the rows that the shards accept off ``room``.
    """
    asked = dict(wishes.groupBy("wish").agg(F.sum("n")).collect())
    number = _choice(F.col("key"), F.lit(turn))
    # In units of what fills the shard, so that each slice is small beside the room.
    filled = F.element_at(F.array(*[F.lit(max(1, asked.get(s, 0)) / max(1, room[s]))
                                    for s in range(len(room))]), F.col("wish") + 1)
    cut = F.least(F.floor(SLICES * number * filled), F.lit(4 * SLICES)).cast("int")
    slices = (wishes.groupBy("wish", cut.alias("slice"))
              .agg(F.sum("n").alias("n"), F.min(F.struct(number, "key", "n")).alias("first")).collect())
    accepted = F.lit(False)
    for s in range(len(room)):
        own = sorted((r for r in slices if r.wish == s), key=lambda r: r.slice)
        taken = 0
        for r in own:
            if r.n > room[s]:
                break
            room[s] -= r.n
            taken = r.slice + 1
        if taken:
            accepted = accepted | ((F.col("wish") == s) & (cut < taken))
        elif own:
            # Not even one slice fits whole, but every single key that asked does.
            room[s] -= own[0]["first"]["n"]
            accepted = accepted | ((F.col("wish") == s) & (F.col("key") == own[0]["first"]["key"]))
    return accepted


def propagate(blocks: DataFrame, shards: int, room: int) -> DataFrame:
    """``key, block, shard`` with all blocks of a key together, as long as any shard has room for them.

    ``blocks`` has the columns key, block, shard and n, the number of rows.
    """
    blocks = blocks.withColumn("settled", F.lit(False))
    left = [room] * shards
    turn = 0
    while True:
        free = F.array(*map(F.lit, left))

        def best(options: Column, votes) -> Column:
            """The option with most votes that has room for the whole key; equal ones by a hash."""
            fitting = F.filter(options, lambda o: F.element_at(free, o["shard"] + 1) >= F.col("n"))
            return F.array_max(F.transform(fitting, lambda o: F.struct(
                votes(o).alias("votes"), _choice(F.col("key"), o["shard"], F.lit(turn)).alias("draw"),
                o["shard"].alias("shard"))))["shard"]

        everywhere = F.array(*[F.struct(F.lit(s).alias("shard")) for s in range(shards)])
        votes = (blocks.where("NOT settled").groupBy("key", "shard").agg(F.sum("n").alias("n"))
                 .groupBy("key").agg(F.collect_list(F.struct("shard", "n")).alias("votes"),
                                     F.sum("n").alias("n")))
        wish = F.coalesce(best(F.col("votes"), lambda o: o["n"]), best(everywhere, lambda o: F.lit(0)))
        wishes = stored(votes.select("key", "n", wish.alias("wish")).where("wish IS NOT NULL"),
                        "shard-wishes")
        if wishes.isEmpty():
            return blocks.select("key", "block", "shard")
        moves = wishes.where(_accepted(wishes, left, turn)).select("key", F.col("wish").alias("to"))
        blocks = stored(blocks.join(moves, "key", "left").select(
            "key", "block", F.coalesce("to", "shard").alias("shard"), "n",
            (F.col("settled") | F.col("to").isNotNull()).alias("settled")), "shard-blocks")
        turn += 1


def balanced_shards(docs: DataFrame, key: Column, shards: int = SHARDS) -> DataFrame:
    """The rows with ``shard`` and ``slot``, their gapless place within the shard from 0.

    ``key`` links the rows that have equal values of it; null links with nothing.
    The rows are stored once, so they should be narrow. Columns of these names are replaced.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    named = docs.select(F.struct(*[docs[c] for c in columns]).alias("doc"), key.alias("key"),
                        F.monotonically_increasing_id().alias("row"))
    rows = stored(named.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(BLOCKS)).cast("int")),
                  "shard-rows")
    total = rows.count()
    blocks = rows.where("key IS NOT NULL").groupBy("key", "block").agg(F.count("*").alias("n"))
    linked = blocks.groupBy("key").agg(F.sum("n").alias("rows")).where("rows > 1").select("key")
    start = F.col("block") % shards
    homes = propagate(stored(blocks.join(linked, "key").withColumn("shard", start), "shard-blocks"),
                      shards, -(-total // shards))
    placed = rows.join(homes, ["key", "block"], "left").select(
        "doc", "row", F.col("shard").isNotNull().alias("linked"), "key",
        F.coalesce("shard", start).alias("shard"))
    return _levelled(placed, total, shards).select("doc.*", "shard", "slot")


def _levelled(placed: DataFrame, total: int, shards: int) -> DataFrame:
    """Moves the fewest rows that make the shards' row counts differ by one at most."""
    order = ["shard", "linked", "key", "row"]
    spread = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(spread.withColumn("place", F.monotonically_increasing_id()), "shard-order")
    # One row per task and shard: where the task's rows of the shard begin within the shard.
    runs = (ordered.groupBy("shard", F.shiftright("place", 33).alias("task"))
            .agg(F.min("place").alias("first"), F.count("*").alias("n")))
    before = Window.partitionBy("shard").orderBy("task")
    starts = runs.select("shard", "task", (F.sum("n").over(before) - F.col("n") - F.col("first"))
                         .alias("shift"))
    ranked = (ordered.withColumn("task", F.shiftright("place", 33))
              .join(starts, ["shard", "task"])
              .withColumn("rank", F.col("place") + F.col("shift")))

    counts = dict(runs.groupBy("shard").agg(F.sum("n")).collect())
    # The larger shards get the rows that do not divide evenly.
    by_size = sorted(range(shards), key=lambda s: (-counts.get(s, 0), s))
    quota = {s: total // shards + (place < total % shards) for place, s in enumerate(by_size)}
    surplus, spilled = F.lit(0).cast("long"), F.lit(0).cast("long")
    target, base = F.lit(None).cast("int"), F.lit(0).cast("long")
    leaving, arriving = 0, 0
    for s in range(shards):
        extra = counts.get(s, 0) - quota[s]
        if extra > 0:
            surplus = F.when(F.col("shard") == s, F.lit(extra)).otherwise(surplus)
            spilled = F.when(F.col("shard") == s, F.lit(leaving)).otherwise(spilled)
            leaving += extra
    moved = F.col("rank") + spilled  # place among all rows that leave their shard
    for s in range(shards):
        lacking = quota[s] - counts.get(s, 0)
        if lacking > 0:
            here = (moved >= arriving) & (moved < arriving + lacking)
            target = F.when(here, F.lit(s)).otherwise(target)
            base = F.when(here, F.lit(counts.get(s, 0) - arriving)).otherwise(base)
            arriving += lacking
    leaves = F.col("rank") < surplus
    return ranked.select(
        "doc", F.when(leaves, target).otherwise(F.col("shard")).alias("shard"),
        F.when(leaves, moved + base).otherwise(F.col("rank") - surplus).cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight, equal texts together, row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text, F.lit(3)).alias("text_hash"))
    placed = balanced_shards(docs, F.xxhash64("text_hash", "text_crc32", "size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
