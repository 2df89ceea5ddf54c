"""Packing token streams into fixed-length training sequences of even cost.

A piece of n tokens costs ``n + n * n / QUADRATIC_SCALE``: a linear part for the
feed-forward layers and a quadratic one for attention within the piece. Pieces
are taken in descending length, each to the cheapest sequence that still has
room. When none has room for the whole piece, it is cut to fill the emptiest.

Every task packs its own documents in pools of about a million tokens, so no row
is shuffled, memory does not depend on the table's size, and at most one
sequence's worth of padding remains per pool. A lost task is simply run again.

A null or empty text still gives its end token. Repeated rows and repeated or
null ids are packed like any others. Documents of any length are cut into as
many pieces as they need.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmarket.llm import bpe

SEQUENCE_TOKENS = 2048
END_ID = 1
POOL_TOKENS = 1 << 20
# Piece length at which attention costs as much as everything else.
QUADRATIC_SCALE = 4096

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")


def assign(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places documents in as few sequences as hold them.

    Returns (document, start, length, sequence, offset) for each piece; the pieces
    of a document cover it without overlap, and a sequence has no gaps.
    """
    free = np.full(math.ceil(sum(lengths) / capacity), capacity)
    cost = np.zeros(len(free))
    placed = []
    whole = 0  # sequences filled by one full-length piece
    rests = []
    for document, length in enumerate(lengths):
        full = length // capacity
        placed += [(document, k * capacity, capacity, whole + k, 0) for k in range(full)]
        whole += full
        if length % capacity:
            rests.append((length % capacity, document, full * capacity))
    free[:whole] = 0
    for length, document, start in sorted(rests, key=lambda rest: -rest[0]):
        while length:
            room = free >= length
            target = int(np.where(room, cost, np.inf).argmin() if room.any() else free.argmax())
            size = min(length, int(free[target]))
            placed.append((document, start, size, target, capacity - int(free[target])))
            free[target] -= size
            cost[target] += size + size * size / QUADRATIC_SCALE
            start += size
            length -= size
    return placed


def pack_documents(docs: DataFrame, ranks: bytes, with_ids: bool = False,
                   capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: which tokens of which document lie where in which sequence.

    ``with_ids`` adds the piece's ids as ``ids``, four little-endian bytes each.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_sequence = TaskContext.get().partitionId() << 33
        pool: list[tuple[int | None, np.ndarray]] = []
        tokens = 0

        def packed() -> pd.DataFrame:
            nonlocal next_sequence
            rows = []
            for k, start, length, sequence, offset in assign([len(ids) for _, ids in pool],
                                                             capacity):
                doc_id, ids = pool[k]
                piece = ids[start:start + length].tobytes()
                rows.append((doc_id, start, length, zlib.crc32(piece), len(ids),
                             next_sequence + sequence, offset, *([piece] if with_ids else [])))
            next_sequence += math.ceil(tokens / capacity)
            frame = pd.DataFrame(rows, columns=names)
            return frame.astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(bpe.encode(ranks, text or ""), np.uint32(end_id)).astype("<u4")
                pool.append((None if pd.isna(doc_id) else int(doc_id), ids))
                tokens += len(ids)
                if tokens >= POOL_TOKENS:
                    yield packed()
                    pool, tokens = [], 0
        if pool:
            yield packed()

    schema = PIECE_SCHEMA + (", ids binary" if with_ids else "")
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, bpe.read_ranks())
