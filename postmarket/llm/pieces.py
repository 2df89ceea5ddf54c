"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds all pieces of a model. One pass over a text reports, at each
position, every piece that ends there; each continues the best segmentation up to
where it starts. Models built by merging (BPE) add a condition: a piece may follow
another only if merging the two texts together gives just these two pieces. A
segmentation whose neighbours all fit is the one that merging the whole text gives,
so the ids equal those of the SentencePiece library without a queue of merges.

No piece continues past the end of a word, so words are encoded one by one and
remembered. Characters that no piece covers become one piece per byte, and decoding
restores them. A null text encodes and decodes as empty. Texts are never cut.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

# Characters of encoded words, and pairs of pieces, remembered per Python worker; a full
# memory is emptied. Each word takes about 120 bytes more.
MAX_REMEMBERED = 1 << 24
MAX_PAIRS = 400_000
WORD_OVERHEAD = 40
# Longer words, such as encoded data or text without spaces, hardly ever come again.
MAX_WORD = 64

# What a character without a piece costs in a segmentation by scores.
UNKNOWN_COST = 100.0


class PieceCoder:
    """Encodes and decodes with the pieces (text, score) of one model.

    ``byte_ids`` maps byte values to the ids that stand for them. With ``merging``
    the result is that of merging neighbours by score; without, it is the
    segmentation with the highest sum of scores.
    """

    def __init__(self, pieces: dict[int, tuple[str, float]], byte_ids: dict[int, int],
                 merging: bool = True):
        import ahocorasick

        self.byte_ids, self.merging = byte_ids, merging
        self.texts = {k: text for k, (text, _) in pieces.items()}
        self.bytes_of = {k: value for value, k in byte_ids.items()}
        self.scores = {text: score for text, score in pieces.values()}
        self.automaton = ahocorasick.Automaton()
        for k, (text, score) in pieces.items():
            self.automaton.add_word(text, (len(text), k, score))
        self.automaton.make_automaton()
        self.words: dict[str, bytes] = {}
        self.size = 0
        self.fits: dict[tuple[int, int], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The text's pieces by merging the best-scored neighbours until none is a piece."""
        parts = list(text)
        while True:
            scored = [(self.scores[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                      if a + b in self.scores]
            if not scored:
                return parts
            k = -max(scored)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _follows(self, pair: tuple[int, int]) -> bool:
        """Whether merging the two pieces' joined text gives just these two."""
        if len(self.fits) >= MAX_PAIRS:
            self.fits.clear()
        a, b = self.texts[pair[0]], self.texts[pair[1]]
        known = self.fits[pair] = self.merged(a + b) == [a, b]
        return known

    def _word_ids(self, word: str) -> list[int]:
        # For each position: the best sum of scores up to it, and the last piece's length and id.
        # A character that no piece reaches stands alone, as id -1.
        size = len(word)
        best, lengths, ids = [None] * (size + 1), [1] * (size + 1), [-1] * (size + 1)
        best[0] = 0.0
        fits, merging = self.fits, self.merging
        for last, (length, k, score) in self.automaton.iter(word):
            start = last + 1 - length
            if best[start] is None:
                self._stand_alone(best, start)
            total = best[start] + score
            so_far = best[last + 1]
            if so_far is not None and total <= so_far:
                continue
            if merging and ids[start] >= 0:
                pair = (ids[start], k)
                known = fits.get(pair)
                if not (self._follows(pair) if known is None else known):
                    continue
            best[last + 1], lengths[last + 1], ids[last + 1] = total, length, k
        out: list[int] = []
        end = size
        while end:
            if ids[end] >= 0:
                out.append(ids[end])
            else:
                out += [self.byte_ids[b] for b in reversed(word[end - 1].encode())]
            end -= lengths[end]
        return out[::-1]

    @staticmethod
    def _stand_alone(best: list[float | None], end: int) -> None:
        start = end
        while best[start] is None:
            start -= 1
        for k in range(start + 1, end + 1):
            best[k] = best[k - 1] - UNKNOWN_COST

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, with the space that models put before its first word."""
        if not text:
            return np.zeros(0, np.uint32)
        found = WORD.findall(SPACE + text.replace(" ", SPACE))
        known, new = self.words, {}
        for word in set(found).difference(known):
            ids = np.array(self._word_ids(word), "<u4").tobytes()
            if len(word) > MAX_WORD:
                new[word] = ids
            else:
                known[word] = ids
                self.size += len(word) + WORD_OVERHEAD
        encoded = b"".join([known[word] if word in known else new[word] for word in found])
        if self.size > MAX_REMEMBERED:
            known.clear()
            self.size = 0
        return np.frombuffer(encoded, "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no valid text become replacement characters."""
        listed = ids.tolist()
        try:
            joined = "".join(map(self.texts.__getitem__, listed))
        except KeyError:  # some ids stand for bytes
            bytes_of = self.bytes_of
            parts = {k: bytes([bytes_of[k]]) if k in bytes_of else self.texts[k].encode()
                     for k in set(listed)}
            joined = b"".join([parts[k] for k in listed]).decode(errors="replace")
        return joined.replace(SPACE, " ").removeprefix(" ")


def read_model(path: str | None = None) -> bytes:
    """A model file's content, read where the job is started and sent to the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
              "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def coder(model: bytes) -> PieceCoder:
    """The coder for a model file's content, built once per Python worker."""
    import sentencepiece

    known = sentencepiece.SentencePieceProcessor(model_proto=model)
    special = {k for k in range(len(known)) if known.is_control(k) or known.is_unknown(k)
               or known.is_unused(k) or known.is_byte(k)}
    pieces = {k: (known.id_to_piece(k), known.get_score(k)) for k in range(len(known))
              if k not in special}
    bytes_of = {int(known.id_to_piece(k)[3:-1], 16): k for k in range(len(known))
                if known.is_byte(k)}
    return PieceCoder(pieces, bytes_of)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every document, a checksum of its ids, and whether decoding restores the text."""
    model = spark.sparkContext.broadcast(read_model())

    @F.pandas_udf("n_pieces long, ids_crc32 long, restored boolean")
    def measure(texts: pd.Series) -> pd.DataFrame:
        code = coder(model.value)
        rows = []
        for text in texts:
            ids = code.encode(text or "")
            rows.append((len(ids), zlib.crc32(ids.tobytes()), code.decode(ids) == (text or "")))
        return pd.DataFrame(rows, columns=["n_pieces", "ids_crc32", "restored"])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id", measure("text").alias("m")).select("doc_id", "m.*")
