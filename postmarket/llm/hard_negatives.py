"""Hard negatives for contrastive training, found with bounds along a tree of anchors.

For each anchor vector the nearest vectors of its own label are its positives. Hard
negatives of a positive are the vectors of other labels whose similarity to the anchor is
close to the positive's, though clearly lower. Similarity is the inner product of vectors
rounded down to whole steps, so it is exact and ties are real.

Anchors are taken in blocks of bounded size, each against all vectors. The anchors of a
block form a minimum spanning tree. A vector's score at an anchor differs from that at
the anchor's parent by at most the edge's length times the vector's norm, so a parent's
scores bound those of its children. Only vectors whose bounds overlap a window that can
still change the result are scored again. Every task keeps the few best per window; the
best of all tasks are ranked at the end.

Rows take no part if their id, label or vector is null or a component is null or not
finite. Shorter vectors count as filled up with zeros. Of rows that repeat an id, the one
with the smallest label, then the smallest vector, counts. An anchor without positives,
or a positive without negatives in its window, has no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmarket.llm.components import stored

# Whole steps per unit of a component.
STEPS = 256
POSITIVES = 5
NEGATIVES = 3
# A negative's score lies between these percentages of the positive's.
WINDOW = (50, 95)

# Anchors in a block: with 64 components each, 2 MB are sent to the tasks.
ANCHORS_AT_ONCE = 4096
# Numbers of a task's vectors that are compared at once.
NUMBERS_AT_ONCE = 1 << 20


@dataclass
class AnchorTree:
    """Anchors and the steps of a walk over their spanning tree, parents before children.

    A step is an anchor's place, its parent's (-1 for the root), the distance between them,
    and whether it is the parent's last child, after which the parent's bounds can go.
    The child with most anchors below comes last, so few bounds are held at a time.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    steps: list[tuple[int, int, float, bool]]


def spanning_steps(vectors: np.ndarray) -> list[tuple[int, int, float, bool]]:
    """The walk over the minimum spanning tree of at least one vector."""
    points = vectors.astype(np.float64)
    count = len(points)
    parent, nearest = np.full(count, -1), np.full(count, np.inf)
    outside = np.ones(count, bool)
    joined, current = [], 0
    for _ in range(count):
        outside[current] = False
        joined.append(current)
        distance = np.sqrt(np.square(points - points[current]).sum(axis=1))
        closer = outside & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], current
        current = int(np.where(outside, nearest, np.inf).argmin())
    below = np.ones(count, np.int64)
    children: list[list[int]] = [[] for _ in range(count)]
    for k in reversed(joined[1:]):
        below[parent[k]] += below[k]
        children[parent[k]].append(k)
    steps, waiting = [], [(0, False)]
    while waiting:
        k, last = waiting.pop()
        steps.append((k, int(parent[k]), float(nearest[k]) if k else 0.0, last))
        largest_first = sorted(children[k], key=lambda child: -below[child])
        waiting += [(child, place == 0) for place, child in enumerate(largest_first)]
    return steps


def scores_in_reach(tree: AnchorTree, vectors: np.ndarray,
                    in_reach: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
                    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor the places and exact scores of the vectors that can matter to it.

    ``in_reach(anchor, low, high)`` tells them from bounds on all vectors' scores.
    """
    norms = np.sqrt(np.square(vectors.astype(np.float64)).sum(axis=1))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for anchor, parent, distance, last in tree.steps:
        if parent < 0:
            low, high = np.full(len(vectors), -np.inf), np.full(len(vectors), np.inf)
        else:
            low, high = bounds.pop(parent) if last else bounds[parent]
            # A little more than the exact reach makes up for rounding.
            reach = norms * (distance * (1 + 1e-9)) + 1e-3
            low, high = low - reach, high + reach
        matter = in_reach(anchor, low, high)
        places = np.flatnonzero(matter)
        if 2 * len(places) > len(vectors):
            # Scoring all is as fast as picking most, and gives the children closer bounds.
            scores = vectors @ tree.vectors[anchor]
            low = high = scores.astype(np.float64)
            scores = scores[places]
        else:
            scores = vectors[places] @ tree.vectors[anchor]
            low[places] = high[places] = scores
        bounds[anchor] = (low, high)
        yield anchor, places, scores.astype(np.int64)


def best_of(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores with their ids, equal scores by smaller id."""
    if len(scores) > count:
        enough = scores >= np.partition(scores, len(scores) - count)[len(scores) - count]
        scores, ids = scores[enough], ids[enough]
    order = np.lexsort((ids, -scores))[:count]
    return scores[order], ids[order]


class BestPerWindow:
    """The best vectors seen so far in each window of scores of each anchor.

    ``windows`` gives an anchor's place and the lowest and highest score allowed. With
    ``same_label`` only vectors of the anchor's label count, else only those of others.
    """

    def __init__(self, tree: AnchorTree, windows: list[tuple[int, float, float]], count: int,
                 same_label: bool):
        self.tree, self.count, self.same_label = tree, count, same_label
        self.windows = windows
        self.of_anchor: dict[int, list[int]] = {}
        for k, (anchor, _, _) in enumerate(windows):
            self.of_anchor.setdefault(anchor, []).append(k)
        none = np.zeros(0, np.int64)
        self.found = [(none, none)] * len(windows)

    def _lowest(self, k: int) -> float:
        """What a score must reach to enter the window's best."""
        scores = self.found[k][0]
        return max(self.windows[k][1], scores[-1]) if len(scores) == self.count else self.windows[k][1]

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        same = {label: labels == label for label in np.unique(self.tree.labels)}

        def in_reach(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            own = self.of_anchor.get(anchor)
            if not own:
                return np.zeros(len(ids), bool)
            fits = same[self.tree.labels[anchor]]
            return ((fits if self.same_label else ~fits) & (ids != self.tree.ids[anchor])
                    & (high >= min(map(self._lowest, own)))
                    & (low <= max(self.windows[k][2] for k in own)))

        for anchor, places, scores in scores_in_reach(self.tree, vectors, in_reach):
            for k in self.of_anchor.get(anchor, ()):
                inside = (scores >= self._lowest(k)) & (scores <= self.windows[k][2])
                if inside.any():
                    before = self.found[k]
                    self.found[k] = best_of(np.concatenate([before[0], scores[inside]]),
                                            np.concatenate([before[1], ids[places[inside]]]), self.count)


def _as_matrix(vectors: pa.Array, width: int, kind: type) -> np.ndarray:
    """Lists of numbers as rows, short ones filled up with zeros."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(vectors.offsets.to_numpy())
    if (sizes == width).all():
        return values.reshape(len(vectors), width).astype(kind)
    out = np.zeros((len(vectors), width), kind)
    out[np.repeat(np.arange(len(sizes)), sizes),
        np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _whole_steps(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, one per id, components in whole steps."""
    finite = F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = stored(usable.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(STEPS * x.cast("double"))).alias("vector")), "vectors")
    repeated = stored(rows.groupBy("vec_id").count().where("count > 1").select("vec_id"), "repeated-ids")
    if repeated.isEmpty():
        return rows
    one = (rows.join(repeated, "vec_id", "left_semi").groupBy("vec_id")
           .agg(F.min(F.struct("label", "vector")).alias("first")).select("vec_id", "first.*"))
    return stored(rows.join(repeated, "vec_id", "left_anti").union(one), "vectors")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """Ranked hard negatives for each positive of each anchor in ``vectors`` (vec_id, label, embedding).

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    ``is_anchor`` tells the anchors by their ``vec_id``.
    """
    spark = vectors.sparkSession
    rows = _whole_steps(vectors)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, longest, anchors = rows.agg(F.max(F.size("vector")), F.max(length),
                                       F.count_if(is_anchor)).first()
    if longest is not None and longest >= 2.0 ** 63:
        raise ValueError("the vectors' inner products exceed 64 bits")
    # Inner products are exact in floating point while they stay below 2 ** 53.
    kind = np.float64 if (longest or 0) < 2.0 ** 53 else np.int64
    blocks = -(-anchors // ANCHORS_AT_ONCE)

    def best(tree: AnchorTree, windows: list[tuple[int, float, float]], count: int,
             same_label: bool) -> DataFrame:
        """``window, id, score``: each window's best vectors in descending order, with their rank."""
        sent = spark.sparkContext.broadcast((tree, windows))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = BestPerWindow(*sent.value, count, same_label)
            step = max(1, NUMBERS_AT_ONCE // max(1, width))
            for batch in batches:
                for start in range(0, len(batch), step):
                    part = batch.slice(start, step)
                    found.add(part["vec_id"].to_numpy(), part["label"].to_numpy(),
                              _as_matrix(part["vector"], width, kind))
            sizes = [len(scores) for scores, _ in found.found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(sizes)), sizes)),
                 *(pa.array(np.concatenate([pair[k] for pair in found.found])) for k in (1, 0))],
                names=["window", "id", "score"])

        order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
        return (rows.mapInArrow(search, "window long, id long, score long")
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count))

    results = []
    for block in range(blocks):
        own = rows.where(is_anchor & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow()
        if not own.num_rows:
            continue
        own = own.combine_chunks().to_batches()[0]
        points = _as_matrix(own["vector"], width, kind)
        tree = AnchorTree(own["vec_id"].to_numpy(), own["label"].to_numpy(), points,
                          spanning_steps(points))
        everywhere = [(k, -np.inf, np.inf) for k in range(len(points))]
        # At most ``positives`` rows for each anchor of the block.
        pairs = [(r.window, r.id, r.score) for r in best(tree, everywhere, positives, True).collect()]
        if not pairs:
            continue
        low, high = window
        windows = [(k, -(-low * score // 100), high * score // 100) for k, _, score in pairs]
        anchor_places, positive_ids, positive_scores = zip(*pairs)
        names = spark.createDataFrame(pa.table({
            "window": np.arange(len(pairs)), "anchor_id": tree.ids[list(anchor_places)],
            "positive_id": positive_ids, "positive_score": positive_scores}))
        found = best(tree, windows, negatives, False).join(names, "window")
        results.append(stored(found.select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "hard-negatives"))
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found
