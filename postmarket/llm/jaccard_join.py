"""Exact join of documents whose word-shingle sets have a Jaccard similarity of 0.8 or more.

The Jaccard distance is a metric, and the join uses it as one, in three steps.

1. Texts with equal sets become one class. A class can only have a partner if at most
   a fifth of its shingles occur in no other text. Each task sends half of its shingle
   hashes, those that are even, in packed blocks by hash range, and gets back how many
   of each document's are found nowhere else. Most documents end here.
2. For the others, pivots divide the space. A pivot is the set of one shingle: a
   document's nearest pivots are its own shingles, all others being at distance 1.
   Rare shingles come first, and a document is placed in the regions of so many of
   its first shingles that any partner must share one of them.
3. A region is joined recursively. A pivot document is compared with all others,
   which joins a group of near copies without comparing its pairs. Documents that
   are in one component already need no comparison, nor, by the triangle
   inequality, do two whose distances to the pivot differ by more than 0.2. A sketch
   of each set, one bit for an odd number of shingles per part of the hash space,
   gives a lower bound on how many shingles two sets differ in; only pairs that it
   leaves are written and compared. What remains goes on with more pivots, until no
   region holds two components.

Whole documents as pivots of the whole space would not divide it: unrelated texts
share no shingle and are all at distance 1, so every window would hold every text.

Texts without words have an empty set and no partners. Rows are told apart by id
and text, so rows that repeat an id with other texts each have their own partners.
A component is named by its smallest id; rows without an id can belong to it too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postmarket.llm.components import match_split, possible_matches, smallest_reachable, stored
from postmarket.llm.shingles import shingle_set

# A similarity of 4/5 or more links two documents; whole numbers keep the test exact.
SIMILAR, OF = 4, 5

# Shingles that a task gathers before it sends them, and about how many a hash range holds.
BLOCK_SHINGLES = 1 << 20
RANGE_SHINGLES = 1 << 21
# Bits of a set's sketch, kept as so many 64-bit numbers.
SKETCH_BITS = 9
SKETCH_LONGS = (1 << SKETCH_BITS) // 64
# Texts whose sets a task holds at once when it writes them out.
SETS_AT_ONCE = 256
BLOCK_COLUMNS = ["block", "range", "high", "low", "owners", "ids", "nobody"]
SEVERAL = 0xFFFFFFFF  # stands for the owners of a shingle that its block has more than once


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _described(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, n, digest``: each set's size and a digest that equal sets share."""

    @F.pandas_udf("n long, digest binary")
    def describe(texts: pd.Series) -> pd.DataFrame:
        # One set at a time: only its size and digest stay in memory.
        found = [(len(s), _digest(s)) for s in map(shingle_set, texts)]
        return pd.DataFrame(found, columns=["n", "digest"])

    found = docs.select("doc_id", _row_key().alias("row_key"),
                        describe(F.col("text").cast("binary")).alias("set"))
    return stored(found.select("doc_id", "row_key", "set.*"), "shingle-sets")


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each part of the hash space, whether the set has an odd number of shingles there.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    parts = np.bincount((shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64),
                        minlength=1 << SKETCH_BITS)
    return np.packbits((parts & 1).astype(np.uint8)).view(np.int64)


def _as_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``id, shingles, sketch`` of each text, a few at a time, as sets take more room than their texts."""
    for batch in batches:
        for start in range(0, len(batch), SETS_AT_ONCE):
            part = batch.iloc[start:start + SETS_AT_ONCE]
            sets = [shingle_set(data) for data in part["data"]]
            # Another text with the same row key by chance is left out.
            own = [_digest(s) == bytes(digest) for s, digest in zip(sets, part["digest"])]
            yield pd.DataFrame({"id": part["id"].to_numpy()[own], "shingles": [
                s.view(np.int64) for s, fits in zip(sets, own) if fits],
                "sketch": [sketch(s) for s, fits in zip(sets, own) if fits]})


def _missing_counts(docs: DataFrame, total: int) -> DataFrame:
    """``row_key, missing``: how many of a document's even shingles no other document has.

    A shingle is told apart by its hash range and 40 further bits, so about two in
    a million seem shared by chance. That can only let a document through to the
    exact steps.
    """
    bits = max(0, (total // (2 * RANGE_SHINGLES)).bit_length())

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids: list[int] = []
        sets: list[np.ndarray] = []
        number = TaskContext.get().partitionId() << 32

        def block() -> pd.DataFrame:
            hashes = np.concatenate(sets)
            owners = np.repeat(np.arange(len(sets), dtype=np.uint32), [len(s) for s in sets])
            order = np.argsort(hashes)
            hashes, owners = hashes[order], owners[order]
            first = np.diff(hashes, prepend=~hashes[:1]) != 0
            times = np.diff(np.flatnonzero(np.append(first, True)))
            several = np.repeat(times > 1, times)
            here = np.bincount(owners[several], minlength=len(sets))
            owners[several] = SEVERAL
            hashes, owners = hashes[first], owners[first]
            ranges = (hashes >> np.uint64(63 - bits)).astype(np.int64) >> 1
            cuts = np.flatnonzero(np.diff(ranges, prepend=-1, append=-1))
            rows = []
            for start, end in zip(cuts, cuts[1:]):
                part = hashes[start:end] << np.uint64(bits) if bits else hashes[start:end]
                owned, local = np.unique(owners[start:end], return_inverse=True)
                # The owners' places in the block's short list, and whether the last is nobody's.
                rows.append((number, int(ranges[start]), (part >> np.uint64(32)).astype(np.uint32).tobytes(),
                             (part >> np.uint64(24)).astype(np.uint8).tobytes(),
                             local.astype(np.uint16 if len(owned) < 1 << 16 else np.uint32).tobytes(),
                             owned.tobytes(),
                             bool(owned[-1] == SEVERAL)))
            # The row keys are long and do not compress, so they are sent once a block.
            # Counts start below zero, at what has been sent; at the end they tell what is missing.
            start = here - np.array([len(s) for s in sets])
            rows.append((number, int(ranges[0]) if len(ranges) else 0, None, start.astype(np.int64).tobytes(),
                         np.array(ids, np.int64).tobytes(),
                         np.arange(len(sets), dtype=np.uint32).tobytes(), False))
            return pd.DataFrame(rows, columns=BLOCK_COLUMNS)

        size = 0
        for batch in batches:
            for row_key, data in zip(batch["row_key"], batch["data"]):
                found = shingle_set(data)
                if len(found):
                    ids.append(int(row_key))
                    sets.append(found[found & np.uint64(1) == 0])
                    size += len(sets[-1]) + 1
                if size >= BLOCK_SHINGLES:
                    yield block()
                    ids, sets, size, number = [], [], 0, number + 1
        if sets:
            yield block()

    def count(blocks: pd.DataFrame) -> pd.DataFrame:
        back = []
        packed = blocks[blocks["high"].notna()]
        for row in blocks[blocks["high"].isna()].itertuples():
            back.append((row.block, row.ids, row.low, row.owners))
        if len(packed):
            keys = ((np.frombuffer(b"".join(packed["high"]), np.uint32).astype(np.uint64)
                     << np.uint64(8)) | np.frombuffer(b"".join(packed["low"]), np.uint8))
            order = np.argsort(keys)
            same = np.diff(keys[order]) == 0
            twice = np.zeros(len(keys), bool)
            twice[order] = np.append(same, False) | np.insert(same, 0, False)
            start = 0
            for row in packed.itertuples():
                size, own = len(row.low), np.frombuffer(row.ids, np.uint32)
                kind = np.uint16 if len(row.owners) == 2 * size else np.uint32
                owners = np.frombuffer(row.owners, kind)[twice[start:start + size]]
                found = np.bincount(owners, minlength=len(own))
                if row.nobody:
                    found[-1] = 0
                some = np.flatnonzero(found)
                back.append((row.block, own[some].tobytes(), found[some].astype(np.int64).tobytes(),
                             None))
                start += size
        return pd.DataFrame(back, columns=["block", "ids", "shared", "keys"])

    def add_up(parts: pd.DataFrame) -> pd.DataFrame:
        """The counts of one block's documents over all ranges."""
        keys = np.frombuffer(parts["keys"].dropna().iloc[0], np.int64)
        places = np.frombuffer(b"".join(parts["ids"]), np.uint32)
        shared = np.bincount(places, np.frombuffer(b"".join(parts["shared"]), np.int64), len(keys))
        return pd.DataFrame({"row_key": keys, "missing": -shared.astype(np.int64)})

    blocks = (docs.select(_row_key().alias("row_key"), F.col("text").cast("binary").alias("data"))
              .mapInPandas(send, "block long, range long, high binary, low binary, owners binary, "
                                 "ids binary, nobody boolean"))
    return (blocks.groupBy("range").applyInPandas(count, "block long, ids binary, shared binary, keys binary")
            .groupBy("block").applyInPandas(add_up, "row_key long, missing long")
            .groupBy("row_key").agg(F.min("missing").alias("missing")))


def _regions(sets: DataFrame) -> DataFrame:
    """``pivot, id, n, sketch, early, central``: each document in the regions of its rarest shingles.

    Of two partners of unequal size, the smaller one meets the larger among the first
    n/9 + 1 of its shingles already; ``early`` marks these regions.
    ``central`` is the mean number of texts that have its shingles. Of a group of near
    copies it is highest for the text that the others vary.
    """
    members = sets.select("id", "n", F.explode("shingles").alias("pivot"))
    common = members.groupBy("pivot").agg(F.count("*").alias("texts")).where("texts > 1")
    ordered = (members.join(common, "pivot").groupBy("id", "n")
               .agg(F.sort_array(F.collect_list(F.struct("texts", "pivot"))).alias("met"),
                    (F.sum("texts") / F.col("n")).alias("central")))
    # Partners lack at most n - 4/5 n of the shingles, so they meet in one of the first n/5 + 1.
    # Those that no other text has are rarest and come before the listed ones.
    alone = F.col("n") - F.size("met")
    places = F.floor(F.col("n") * (OF - SIMILAR) / OF) + 1 - alone
    early = F.col("place") + alone <= F.floor(F.col("n") * (OF - SIMILAR) / (OF + SIMILAR))
    return (ordered.withColumn("places", places.cast("int")).where("places > 0")
            .select("id", "n", "central", "met",
                    F.posexplode(F.slice("met", 1, F.col("places"))).alias("place", "region"))
            .select("region.pivot", "id", "n", early.alias("early"), "central")
            .join(sets.select("id", "sketch"), "id"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, both, of``: the size of the intersection and of the union of each pair."""
    one = possible_matches(sets, F.col("id"), pairs, F.col("a")).select(
        F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    two = possible_matches(sets, F.col("id"), pairs, F.col("b")).select(
        F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(one, "a").join(two, "b")
            .select("a", "b", both.alias("both"), F.size("of_a").alias("x"), F.size("of_b").alias("y"))
            .select("a", "b", "both", (F.col("x") + F.col("y") - F.col("both")).alias("of")))


def _links(sets: DataFrame) -> DataFrame:
    """``id, component`` of the documents that have a partner, ids being the smallest reachable."""
    spark = sets.sparkSession
    regions = stored(_regions(sets).withColumn("distance", F.lit(None).cast("double")), "regions")
    kept = ["pivot", "id", "n", "sketch", "early", "central"]
    links = spark.range(0).select(F.col("id").alias("a"), F.col("id").alias("b"))
    components = spark.range(0).select("id", F.col("id").alias("component"))
    pivots = 1
    while not regions.isEmpty():
        placed = regions.join(components, "id", "left").withColumn(
            "component", F.coalesce("component", "id"))
        mixed = (placed.groupBy("pivot").agg(F.min("component").alias("low"),
                                             F.max("component").alias("high"))
                 .where("low < high").select("pivot"))
        order = Window.partitionBy("pivot").orderBy(F.desc("central"), "id")
        active = stored(placed.join(mixed, "pivot"), "regions")
        chosen = (active.withColumn("place", F.row_number().over(order))
                  .where(F.col("place") <= pivots)
                  .select("pivot", F.col("id").alias("p"), F.col("n").alias("p_n"), "place",
                          F.col("early").alias("p_early"), F.col("component").alias("p_component"),
                          F.col("distance").alias("p_distance"), F.col("sketch").alias("p_sketch")))
        met = active.join(chosen, "pivot").where("id != p")
        # Sizes must be within 4/5 of each other, distances to an earlier pivot within 1/5.
        near = F.coalesce(F.abs(F.col("distance") - F.col("p_distance"))
                          <= (OF - SIMILAR) / OF + 1e-9, F.lit(True))
        in_time = (F.col("early") | (F.col("n") > F.col("p_n"))) & (
            F.col("p_early") | (F.col("n") < F.col("p_n")))
        # Sets of a and b shingles that are alike differ in (a + b) / 9 at most.
        differing = sum((F.bit_count(F.col("sketch")[k].bitwiseXOR(F.col("p_sketch")[k]))
                         for k in range(SKETCH_LONGS)), F.lit(0))
        alike = (OF + SIMILAR) * differing <= (OF - SIMILAR) * (F.col("n") + F.col("p_n"))
        pairs = (met.where((F.col("component") != F.col("p_component")) & near & in_time & alike
                           & (OF * F.least("n", "p_n") >= SIMILAR * F.greatest("n", "p_n")))
                 .select(F.least("id", "p").alias("a"), F.greatest("id", "p").alias("b")).distinct())
        compared = stored(_compared(stored(pairs, "pairs"), sets), "compared")
        found = compared.where(OF * F.col("both") >= SIMILAR * F.col("of")).select("a", "b")
        if not found.isEmpty():
            links = stored(links.union(found), "links")
            components = smallest_reachable(links)
        rest = active.join(chosen.select("pivot", F.col("p").alias("id")), ["pivot", "id"],
                           "left_anti").select(*kept, "distance")
        if pivots == 1:
            # Distances to the region's first pivot document serve all later comparisons.
            known = compared.select("a", "b", (1 - F.col("both") / F.col("of")).alias("measured"))
            rest = (rest.join(chosen.select("pivot", "p"), "pivot")
                    .withColumn("a", F.least("id", "p")).withColumn("b", F.greatest("id", "p"))
                    .join(known, ["a", "b"], "left")
                    .select(*kept, F.col("measured").alias("distance")))
        regions = stored(rest, "regions")
        pivots *= 8
    return components


def _grouped(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, n, stays`` for every row; ``stays`` is the first row of its component.

    The row with the smallest id is first, rows without an id come last. It is null for
    texts without words.
    """
    described = _described(docs)
    total = described.agg(F.sum("n")).first()[0] or 0
    # One row of equal sets stands for them all.
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    classes = stored(described.where("n > 0").groupBy("digest")
                     .agg(F.min(first).alias("stays"), F.first("n").alias("n"))
                     .withColumn("id", F.monotonically_increasing_id()), "classes")
    missing = _missing_counts(docs, total)
    hopeful = stored(
        classes.join(missing, classes.stays.row_key == missing.row_key)
        .where(OF * F.col("missing") <= (OF - SIMILAR) * F.col("n")).select("id", "digest", "row_key"),
        "hopeful")
    texts = docs.select(_row_key().alias("row_key"), F.col("text").cast("binary").alias("data"))
    sets = stored(
        possible_matches(texts, F.col("row_key"), hopeful, F.col("row_key"))
        .join(hopeful, "row_key").select("id", "digest", "data")
        .mapInPandas(_as_sets, "id long, shingles array<long>, sketch array<long>")
        .dropDuplicates(["id"]).withColumn("n", F.size("shingles")), "hopeful-sets")
    components = _links(sets)
    firsts = (components.join(classes, "id").groupBy("component")
              .agg(F.min("stays").alias("first_of_all")))
    grouped = (classes.join(components.join(firsts, "component"), "id", "left")
               .select("digest", F.coalesce("first_of_all", "stays").alias("stays")))
    return described.join(grouped, "digest", "left").select("doc_id", "row_key", "n", "stays")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (doc_id, text, ...)."""
    return _grouped(docs).select("doc_id", F.col("n").alias("n_shingles"),
                                 F.coalesce("stays.doc_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each group of similar ones, that with the smallest id, columns unchanged."""
    key = ["doc_id", "row_key"]
    stays = F.col("row_key").eqNullSafe(F.col("stays.row_key")) & F.col("doc_id").eqNullSafe(
        F.col("stays.doc_id"))
    marked = stored(_grouped(docs.select("doc_id", "text")).where("n > 0")
                    .groupBy(*key, stays.alias("stays")).agg(F.count("*").alias("times"))
                    .where("NOT stays OR times > 1"), "similar")
    keyed = docs.select("doc_id", _row_key().alias("row_key"),
                        F.struct(*[docs[c] for c in docs.columns]).alias("row"))

    def same(rows: DataFrame) -> Column:
        return (possible.row_key == rows.row_key) & possible.doc_id.eqNullSafe(rows.doc_id)

    # Most texts have nothing alike and need no shuffle.
    possible, others = match_split(keyed, F.col("row_key"), marked, F.col("row_key"))
    kept = others.union(possible.join(marked, same(marked), "left_anti"))
    # Of rows that repeat both id and text, one stays.
    repeated = marked.where("stays")
    if not repeated.isEmpty():
        kept = kept.union(possible.join(repeated, same(repeated), "left_semi").dropDuplicates(key))
    return kept.select("row.*")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and its group of near copies."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
