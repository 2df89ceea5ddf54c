"""Removal of passages that repeat across documents, by aligning their lines.

Two documents overlap when they share consecutive lines of at least 50 words. Such
a run has a key of its own: the hash of the shortest run from a line that reaches 50
words. These keys are rare without any cut-off on frequency, and two documents
share one exactly when they share a passage. Each later document is paired with
the first holder of each of its keys, so a passage in a million documents gives a
million pairs and not their square.

A pair is aligned with patience diff: lines that occur once in both texts, in the
longest common order, are anchors that grow into blocks. Lines left over are aligned
again, so moved passages are found too. Common blocks of at least 50 words are
deleted from the later document. The first holder of a run keeps it, so no text
is lost from the corpus. Shorter repeats, such as licence lines, stay.

Lines compare without surrounding white space. Repeats within one document stay. A
null text stays null. The order of documents is that of their ids, then of a hash of
their texts; rows that repeat both are one document, and rows without an id are left as
they are.
"""

from __future__ import annotations

import bisect
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmarket.llm.components import match_split, stored
from postmarket.llm.shingles import WORD_WEIGHTS, mixed, word_hashes

MIN_WORDS = 50


def line_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash and the number of words of each line; a line without words has hash 0."""
    lines = data.split(b"\n")
    counts = np.array([len(line.split()) for line in lines], np.int64)
    words = word_hashes(data)
    hashes = np.zeros(len(lines), np.uint64)
    if len(words):
        # Words weigh by their place, so that a line with other word order has another hash.
        place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
        weighted = mixed(words + place.astype(np.uint64) * WORD_WEIGHTS[0])
        filled = counts > 0
        hashes[filled] = mixed(np.add.reduceat(weighted, (np.cumsum(counts) - counts)[filled]))
    return hashes, counts


def run_keys(hashes: np.ndarray, counts: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """For each line the hash of the shortest run from it with enough words, or 0 if none.

    Runs begin at a line with words; lines without words do not count.
    """
    keys = np.zeros(len(hashes), np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return keys
    reach = np.cumsum(counts[filled])
    ends = np.searchsorted(reach, reach - counts[filled] + min_words)
    complete = np.flatnonzero(ends < len(filled))
    # A polynomial over line hashes, as a difference of running sums moved to place 0.
    base, unbase = np.uint64(0xD1342543DE82EF95), np.uint64(pow(0xD1342543DE82EF95, -1, 2 ** 64))
    powers = np.cumprod(np.full(len(filled), base, np.uint64))
    back = np.cumprod(np.full(len(filled), unbase, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes[filled] * powers)])
    span = sums[ends[complete] + 1] - sums[complete]
    size = (ends[complete] - complete + 1).astype(np.uint64)
    keys[filled[complete]] = mixed(span * back[complete] + size)
    return keys


def patience_anchors(first: list[int], later: list[int]) -> list[tuple[int, int]]:
    """Places of lines that occur once in both, in the longest order common to both."""
    times = Counter(first)
    once_first = {line: k for k, line in enumerate(first) if times[line] == 1}
    times = Counter(later)
    pairs = [(once_first[line], k) for k, line in enumerate(later)
             if times[line] == 1 and line in once_first]
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for k, (place, _) in enumerate(pairs):
        pile = bisect.bisect_left(tops, place)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [place]
        piles[pile:pile + 1] = [k]
    chain = []
    k = piles[-1] if piles else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def repeated_lines(first: np.ndarray, later: np.ndarray, counts: np.ndarray,
                   min_words: int = MIN_WORDS) -> np.ndarray:
    """Places of the later text's lines that lie in common blocks of at least ``min_words``.

    The arguments are the line hashes of both texts and the word counts of the later one.
    """
    source = first[first != 0].tolist()
    places = np.flatnonzero(later)
    lines, words = later[places].tolist(), counts[places].tolist()
    taken = [False] * len(lines)

    def grow(a: int, b: int) -> bool:
        """Takes the block around a pair of equal lines if it has enough words."""
        low = 0
        while a > low and b > low and source[a - low - 1] == lines[b - low - 1]:
            low += 1
        high = 1
        while a + high < len(source) and b + high < len(lines) and source[a + high] == lines[b + high]:
            high += 1
        if sum(words[b - low:b + high]) < min_words:
            return False
        taken[b - low:b + high] = [True] * (low + high)
        return True

    found = True
    while found:
        found = False
        left = [line if not taken[k] else -1 - k for k, line in enumerate(lines)]
        for a, b in patience_anchors(source, left):
            if not taken[b]:
                found |= grow(a, b)
    # Blocks made only of lines that repeat have no anchor; their runs are looked up instead.
    known = dict(zip(lines, words))
    held = set(source)
    if any(not taken[k] and line in held for k, line in enumerate(lines)):
        source_counts = np.array([known.get(line, min_words) for line in source], np.int64)
        starts = {key: k for k, key in enumerate(
            run_keys(first[first != 0], source_counts, min_words).tolist())}
        for k, key in enumerate(run_keys(later[places], counts[places], min_words).tolist()):
            if key and not taken[k] and key in starts:
                grow(starts[key], k)
    return places[np.array(taken, bool)] if len(places) else places


def _document() -> Column:
    """Tells documents apart and orders them."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def overlaps(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc, lines``: the line numbers, from 0, to delete from each document that repeats text."""

    @F.pandas_udf("hashes binary, counts binary")
    def describe(texts: pd.Series) -> pd.DataFrame:
        found = [line_hashes(data or b"") for data in texts]
        return pd.DataFrame({"hashes": [h.tobytes() for h, _ in found],
                             "counts": [c.astype(np.int32).tobytes() for _, c in found]})

    @F.pandas_udf("array<long>")
    def keys_of(hashes: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(keys[keys != 0]).view(np.int64) for keys in (
            run_keys(np.frombuffer(h, np.uint64), np.frombuffer(c, np.int32).astype(np.int64),
                     min_words) for h, c in zip(hashes, counts))])

    @F.pandas_udf("array<int>")
    def align(first: pd.Series, later: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([repeated_lines(
            np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64),
            np.frombuffer(c, np.int32).astype(np.int64), min_words).astype(np.int32)
            for a, b, c in zip(first, later, counts)])

    texts = docs.where("doc_id IS NOT NULL").select(_document().alias("doc"), F.col("text").cast("binary")
                                                     .alias("data"))
    lines = stored(texts.select("doc", describe("data").alias("d")).select("doc", "d.*"),
                   "line-hashes")
    keys = stored(lines.select("doc", F.explode(keys_of("hashes", "counts")).alias("key")),
                  "run-keys")
    holders = (keys.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
               .where("first < last").select("key", "first"))
    pairs = stored(keys.join(holders, "key").where("doc > first").select("first", "doc")
                   .distinct(), "overlapping")
    # Rows that repeat a document have equal lines.
    lines = lines.join(pairs.select("doc").union(pairs.select("first")).distinct(), "doc", "left_semi") \
        .dropDuplicates(["doc"])
    of_first = lines.select(F.col("doc").alias("first"), F.col("hashes").alias("first_hashes"))
    aligned = (pairs.join(lines, "doc").join(of_first, "first")
               .select("doc", align("first_hashes", "hashes", "counts").alias("lines")))
    return aligned.groupBy("doc").agg(
        F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"))


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The rows with repeated passages deleted from ``text``, and ``removed_lines``.

    ``removed_lines`` is the number of deleted lines; a column of that name is replaced. Other
    columns stay as they are.
    """
    found = stored(overlaps(docs, min_words).where(F.size("lines") > 0), "repeated-lines")

    @F.pandas_udf("string")
    def shorten(texts: pd.Series, lines: pd.Series) -> pd.Series:
        out = []
        for text, places in zip(texts, lines):
            if text is not None and places is not None:
                drop = set(places)
                text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in drop)
            out.append(text)
        return pd.Series(out, dtype=object)

    columns = [c for c in docs.columns if c != "removed_lines"]
    rows = docs.select(_document().alias("doc"), F.struct(*[docs[c] for c in columns]).alias("row"))
    # A filter on the new text would otherwise run the function a second time, in more workers.
    shorten = shorten.asNondeterministic()
    # Only texts that can have repeats are shuffled and sent to Python.
    possible, others = match_split(rows, F.col("doc"), found, F.col("doc"))

    def returned(part: DataFrame, text: Column, removed: Column) -> DataFrame:
        return part.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns],
                           removed.cast("int").alias("removed_lines"))

    text = F.col("row")["text"]
    return returned(possible.join(found, "doc", "left"),
                    F.when(F.col("lines").isNull(), text).otherwise(shorten(text, "lines")),
                    F.coalesce(F.size("lines"), F.lit(0))
                    ).union(returned(others, text, F.lit(0)))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document holds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs)
