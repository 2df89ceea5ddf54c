"""A Merkle tree over a dataset, and the check of a received copy against it.

Each row is a leaf, the hash of its fields. The leaves of a source form a tree in the
order of their ids, with up to 16 children a node; the sources' roots form one more tree,
whose root stands for the whole dataset. Whoever holds the root can check a single row
with the hashes beside its path.

Trees are cut into aligned blocks of three levels, at most 4,096 nodes each, so no task
holds more, whatever a source's size. Blocks are hashed from the leaves up. On the way
down every block learns the hashes beside its own path to the root. A row that was
changed makes a new version of the tree: only the nodes above it are copied, first those
in its block and then those along the path above; all others are shared.

Null fields have a mark of their own, so null and empty text differ. Rows without an id
come first within their source; rows without a source form one that comes first. Rows
that repeat an id are ordered by their leaf; equal rows have a leaf each. An empty table
has no rows and no root.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmarket.llm.components import stored

CHILDREN_BITS = 4
CHILDREN = 1 << CHILDREN_BITS
BLOCK_LEVELS = 3
BLOCK_BITS = BLOCK_LEVELS * CHILDREN_BITS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(fields: Sequence[Column]) -> Column:
    """The hash of a row's fields, each with its length in bytes in front; ``-`` stands for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts]), 256)


def joined_hash(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


class Block:
    """The levels of an aligned block, from its lowest nodes to its top."""

    def __init__(self, digests: list[str], height: int):
        """``height`` is the number of levels between the nodes and the whole tree's root."""
        self.levels = [digests]
        for _ in range(min(height, BLOCK_LEVELS)):
            below = self.levels[-1]
            self.levels.append([joined_hash(below[k:k + CHILDREN])
                                for k in range(0, len(below), CHILDREN)])

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def beside(self, place: int) -> list[str]:
        """For each level from a node up, the joined hashes to the left and right of its path."""
        found = []
        for level in self.levels[:-1]:
            start = place & -CHILDREN
            found += ["".join(level[start:place]), "".join(level[place + 1:start + CHILDREN])]
            place >>= CHILDREN_BITS
        return found


def changed_path(digest: str, beside: Sequence[str]) -> str:
    """The root of the version in which a node is ``digest``; only its ancestors are new."""
    for left, right in zip(beside[::2], beside[1::2]):
        digest = joined_hash((left, digest, right))
    return digest


def _numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """The rows with ``place``, from 0 within their ``tree`` in the given order, and ``height``.

    Rows are sorted by ranges over all tasks, so a tree may span any number of them.
    """
    order = ["tree", *order]
    spread = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(spread.withColumn("at", F.monotonically_increasing_id()), name)
    task = F.shiftright("at", 33).alias("task")
    runs = ordered.groupBy("tree", task).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    height = F.expr(f"size(filter(sequence(0, 15), h -> shiftleft(1L, {CHILDREN_BITS} * h) < total))")
    starts = (runs.withColumn("total", F.sum("n").over(tree))
              .select("tree", "task", (before - F.col("first")).alias("shift"), height.alias("height")))
    return (ordered.withColumn("task", task).join(starts, ["tree", "task"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("task", "at", "shift"))


def _upper_levels(nodes: DataFrame) -> list[DataFrame]:
    """Tables of nodes (tree, place, digest, height), from the given ones up to one node a tree."""

    def fold(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        lowest = block.iloc[0]
        top = Block([digest.hex() for digest in block["digest"]], lowest["height"]).top
        return pd.DataFrame([(lowest["tree"], lowest["place"] >> BLOCK_BITS, bytes.fromhex(top),
                              max(0, lowest["height"] - BLOCK_LEVELS))],
                            columns=["tree", "place", "digest", "height"])

    levels = [nodes]
    while True:
        below = levels[-1].select("tree", "place", "digest", "height")
        above = below.groupBy("tree", F.shiftright("place", BLOCK_BITS).alias("block")).applyInPandas(
            fold, "tree string, place long, digest binary, height int")
        levels.append(stored(above, "manifest-nodes"))
        if levels[-1].where("height > 0").isEmpty():
            return levels


def _by_block(nodes: DataFrame, uppers: DataFrame, columns: str, rows_of) -> DataFrame:
    """Calls ``rows_of(nodes, block, upper)`` for each block with the row of ``uppers`` for it."""

    def each(below: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        below = below.sort_values("place", ignore_index=True)
        block = Block([digest.hex() for digest in below["digest"]], int(below["height"].iloc[0]))
        return rows_of(below, block, upper.iloc[0])

    return (nodes.groupBy("tree", F.shiftright("place", BLOCK_BITS).alias("block"))
            .cogroup(uppers.groupBy("tree", "place")).applyInPandas(each, columns))


def _paths(levels: Sequence[DataFrame], uppers: DataFrame) -> DataFrame:
    """``tree, place, beside, subroot`` of the lowest level's nodes.

    ``levels`` lack the level that ``uppers`` has these columns of, the one above them all.
    """

    def rows_of(below: pd.DataFrame, block: Block, upper: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"tree": below["tree"], "place": below["place"],
                             "beside": [[*block.beside(k), *upper["beside"]] for k in range(len(below))],
                             "subroot": upper["subroot"]})

    for nodes in reversed(levels):
        uppers = _by_block(nodes.select("tree", "place", "digest", "height"), uppers,
                           "tree string, place long, beside array<string>, subroot string", rows_of)
    return uppers


def verified_rows(docs: DataFrame, received: Column, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Every row of ``docs`` with its proof, and whether its received text belongs to the dataset.

    ``fields`` are the columns that a leaf covers: first the id, then the source, last the text.
    ``received`` is the text that is checked against the manifest of the original rows.

    Returns ``doc_id, leaf, subroot, root, proof_sha256`` of the original, the ``folded_root``
    that the received row leads to, and ``verified``, whether it equals the root.
    """
    doc_id, source, text = fields[0], fields[1], fields[-1]
    original = [docs[name] for name in fields]
    leaf = F.unhex(leaf_hash(original))
    changed = ~docs[text].eqNullSafe(received)
    leaves = stored(docs.select(
        docs[doc_id].cast("long").alias("doc_id"),
        # A mark in front tells a missing source from an empty one and sorts it first.
        F.coalesce(F.concat(F.lit("."), docs[source].cast("string")), F.lit("")).alias("tree"),
        leaf.alias("digest"),
        F.when(changed, F.unhex(leaf_hash([*original[:-1], received]))).alias("received"),
        F.monotonically_increasing_id().alias("row")), "manifest-leaves")
    # The row's number lets equal rows spread over tasks.
    ordered = _numbered(leaves, ["doc_id", "digest", "row"], "manifest-order")
    # As text, since numbers with nulls among them lose digits in pandas.
    levels = _upper_levels(ordered.withColumn("doc_id", F.col("doc_id").cast("string")))

    sources = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    source_levels = _upper_levels(_numbered(sources, ["source"], "manifest-sources"))
    top = source_levels[-1].select("tree", "place", F.array().cast("array<string>").alias("beside"),
                                   F.lit("").alias("subroot"))
    source_paths = _paths(source_levels[:-1], top)
    tops = (source_levels[0].join(source_paths, ["tree", "place"])
            .select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "beside",
                    F.lower(F.hex("digest")).alias("subroot")))
    uppers = stored(_paths(levels[1:-1], tops), "manifest-paths")

    def check(below: pd.DataFrame, block: Block, upper: pd.Series) -> pd.DataFrame:
        def rows() -> Iterator[tuple]:
            for place, (doc_id, digest, received) in enumerate(zip(
                    below["doc_id"], block.levels[0], below["received"])):
                beside = [*block.beside(place), *upper["beside"]]
                folded = root if received is None else changed_path(received.hex(), beside)
                yield doc_id, digest, upper["subroot"], root, joined_hash(beside), folded, folded == root

        root = changed_path(block.top, upper["beside"])
        return pd.DataFrame(rows(), columns=["doc_id", "leaf", "subroot", "root", "proof_sha256",
                                             "folded_root", "verified"])

    found = _by_block(levels[0], uppers,
                      "doc_id string, leaf string, subroot string, root string, proof_sha256 string, "
                      "folded_root string, verified boolean", check)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
