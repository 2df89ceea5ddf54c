"""Quality scores by similarity-weighted votes of labelled neighbours.

A text becomes a vector of term weights of three groups, which count alike. Its
words, and all runs of three letters, say what it is about and whether these are
words at all; both are hashed, so no vocabulary bounds them. The third group
describes its surface in any language: pairs of neighbouring character kinds
(letters by case, digits, white space, each punctuation mark), and words or lines
that repeat earlier ones. Terms weigh more the fewer labelled texts have them. A
truncated singular value decomposition of the labelled sample's terms gives the
latent space; every text is projected into it and compared by exact cosine, in
blocks, with all broadcast neighbours. The nearest ones vote with their labels,
weighted by similarity and so that both labels count alike.

Labels of at most ``max_neighbours`` texts are used, half of each label where
there are enough, chosen by a hash of their id: with 64 numbers each, that bounds
what is broadcast to 1 MB. All documents are scored whole.

A null or empty text has no terms; it is compared as a zero vector and gets the
lowest score. Rows without a label are never neighbours. Without labelled rows
every score is 0.5. Repeated rows get equal scores.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmarket.llm.labelled import held_out, training_texts

DIMENSIONS = 64
MAX_NEIGHBOURS = 4096
VOTERS = 24
# Texts whose terms and cosines are held at once; a block takes about 30 MB.
BLOCK_TEXTS = 256
GOOD_ENOUGH = 0.7


def _byte_kinds() -> np.ndarray:
    """Kinds of bytes: 0 lower case, 1 upper case, 2 digit, 3 space, 4 line end, 5 beyond
    ASCII, 6 control; punctuation marks follow with one kind each."""
    kinds = np.full(256, 6, np.int64)
    kinds[128:] = 5
    marks = [c for c in range(33, 127) if not chr(c).isalnum()]
    kinds[marks] = np.arange(7, 7 + len(marks))
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[32], kinds[10] = 0, 1, 2, 3, 4
    return kinds


KINDS = _byte_kinds()
N_KINDS = int(KINDS.max()) + 1
N_PAIRS = N_KINDS * N_KINDS
HASHED = 4096  # places for words, and as many for runs of letters
SURFACE = slice(0, N_PAIRS + 4)
WORDS = slice(SURFACE.stop, SURFACE.stop + HASHED)
LETTERS = slice(WORDS.stop, WORDS.stop + HASHED)
N_TERMS = LETTERS.stop


def letter_runs(data: bytes) -> np.ndarray:
    """The hashed place of every three neighbouring bytes."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    runs = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
    return (runs * np.uint32(2654435761)) >> np.uint32(20)


def term_weights(data: bytes) -> np.ndarray:
    """Square roots of term frequencies, so that one frequent term does not hide the rest."""
    weights = np.zeros(N_TERMS, np.float32)
    if not data:
        return weights
    kinds = KINDS[np.frombuffer(data, np.uint8)]
    pairs = np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_PAIRS)
    weights[:N_PAIRS] = pairs / max(1, len(data) - 1)
    words = data.split()
    if words:
        following = list(zip(words, words[1:]))
        lines = data.split(b"\n")
        weights[N_PAIRS:SURFACE.stop] = (
            sum(a == b for a, b in following) / len(words),
            1 - len(set(following)) / max(1, len(following)),
            1 - len(set(words)) / len(words),
            1 - len(set(lines)) / len(lines),
        )
    small = data.lower()
    words = small.split()
    if words:
        places = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % HASHED
        weights[WORDS] = np.bincount(places, minlength=HASHED) / len(words)
    if len(small) > 2:
        weights[LETTERS] = np.bincount(letter_runs(small), minlength=HASHED) / (len(small) - 2)
    return np.sqrt(weights)


def term_matrix(texts: Iterable[bytes | None]) -> np.ndarray:
    rows = [term_weights(data or b"") for data in texts]
    return np.stack(rows) if rows else np.zeros((0, N_TERMS), np.float32)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, length, out=np.zeros_like(matrix), where=length > 0)


class PackedRows:
    """Rows of terms kept without their zeros and given out in full, a block at a time."""

    def __init__(self, rows: Iterable[np.ndarray]):
        self.blocks = []
        rows = iter(rows)
        while some := list(islice(rows, BLOCK_TEXTS)):
            block = np.stack(some)
            present = block != 0
            self.blocks.append((np.packbits(present, axis=1), block[present]))

    def __iter__(self) -> Iterator[np.ndarray]:
        for packed, values in self.blocks:
            present = np.unpackbits(packed, axis=1, count=N_TERMS).view(bool)
            block = np.zeros(present.shape, np.float32)
            block[present] = values
            yield block

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return np.concatenate([block @ matrix for block in self])


def main_directions(rows: PackedRows, spread: np.ndarray, count: int) -> np.ndarray:
    """The first right singular vectors of the weighted rows, as columns, by subspace iteration."""
    weights = spread[:, None]
    width = min(count + 16, N_TERMS, sum(len(packed) for packed, _ in rows.blocks))
    found = np.random.default_rng(0).standard_normal((N_TERMS, width), np.float32)
    for _ in range(8):
        turned = weights * found
        found = np.linalg.qr(weights * sum(block.T @ (block @ turned) for block in rows))[0]
    # The directions within the subspace, longest first.
    _, _, turned = np.linalg.svd(rows.times(weights * found), full_matrices=False)
    return (found @ turned.T)[:, :count]


@dataclass
class NeighbourModel:
    """Labelled neighbours in latent space, and how texts get there."""

    basis: np.ndarray       # weighted terms by latent dimensions
    vectors: np.ndarray     # neighbours, unit length
    labels: np.ndarray

    def score(self, texts: Iterable[bytes | None]) -> np.ndarray:
        texts = list(texts)
        blocks = [self._block_scores(term_matrix(texts[start:start + BLOCK_TEXTS]))
                  for start in range(0, len(texts), BLOCK_TEXTS)]
        return np.concatenate(blocks) if blocks else np.zeros(0)

    def _block_scores(self, terms: np.ndarray) -> np.ndarray:
        if not len(self.vectors):
            return np.full(len(terms), 0.5)
        share = np.clip(self.labels.mean(), 1e-3, 1 - 1e-3)
        balance = np.where(self.labels == 1, 0.5 / share, 0.5 / (1 - share))
        k = min(VOTERS, len(self.vectors))
        cosine = unit_rows(terms @ self.basis) @ self.vectors.T
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        similar = np.take_along_axis(cosine, near, axis=1)
        # Distances shrink among near neighbours, so votes go by inverse distance.
        votes = balance[near] / (1.01 - similar)
        scores = (votes * self.labels[near]).sum(1) / votes.sum(1)
        scores[~terms.any(axis=1)] = 0.0
        return scores


def fit(terms: Iterable[np.ndarray], labels: Iterable[int]) -> NeighbourModel:
    """The latent space of the labelled texts' terms, with those texts as neighbours."""
    labels = np.asarray(list(labels), np.float32)
    if not len(labels):
        return NeighbourModel(np.zeros((N_TERMS, 0)), np.zeros((0, 0)), labels)
    rows = PackedRows(terms)
    # Terms that are rare in the sample tell more; a term seen nowhere gets no weight.
    seen = sum(np.count_nonzero(block, axis=0) for block in rows)
    squares = sum(np.square(block).sum(axis=0) for block in rows)
    spread = np.where(seen, np.log1p(len(labels) / np.maximum(seen, 1)), 0).astype(np.float32)
    for group in (SURFACE, WORDS, LETTERS):
        length = np.sqrt((squares[group] * np.square(spread[group])).sum() / len(labels))
        if length > 0:
            spread[group] /= length
    basis = spread[:, None] * main_directions(rows, spread, DIMENSIONS)
    return NeighbourModel(basis, unit_rows(rows.times(basis)), labels)


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality",
          max_neighbours: int = MAX_NEIGHBOURS) -> NeighbourModel:
    """Fits the model on a bounded sample of labelled rows outside the held-out fold."""
    half = max_neighbours // 2
    sample = training_texts(docs, labels, label, {0: half, 1: half})
    # Most terms are absent from a text, so the packed weights are small.
    terms_of = F.pandas_udf(lambda data: pd.Series([zlib.compress(term_weights(text or b""), 1)
                                                    for text in data]), "binary")
    rows = sample.select("doc_id", "label", terms_of("data")).collect()
    rows.sort(key=lambda row: row[0])  # the same model however the rows were spread
    terms = (np.frombuffer(zlib.decompress(row[2]), np.float32) for row in rows)
    return fit(terms, [row[1] for row in rows])


def quality_score(text: Column, model: NeighbourModel, spark: SparkSession) -> Column:
    """The share of the neighbours' votes that say the text is good, 0 to 1."""
    shared = spark.sparkContext.broadcast(model)
    return F.pandas_udf(lambda data: pd.Series(shared.value.score(data)), "double")(
        text.cast("binary"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = GOOD_ENOUGH) -> DataFrame:
    """The rows whose text scores at least the threshold, columns unchanged."""
    score = quality_score(F.col("text"), learn(docs, labels), docs.sparkSession)
    return docs.where(score >= threshold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), learn(docs, labels), spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_ENOUGH).cast("int"))
