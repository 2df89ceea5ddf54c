"""Byte-level BPE ids and counts from a file of ranked tokens.

The ids are those that the tokenizer definition with the same vocabulary gives;
its end-of-text string inside a text becomes its one special id.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

# How the vocabulary splits a text into pre-tokens before merging bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
# Takes a text as one pre-token.
ANYTHING = r"[\s\S]+"
SPECIAL_TOKEN = "<|endoftext|>"

# A space between two visible characters always starts a new pre-token.
WORD_START = re.compile(r"(?<=\S) (?=\S)")

# White space as the split pattern sees it, in runs too long for the pattern's own matcher.
LONG_WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")

# Characters of counted words remembered per Python worker; each word takes about 120 bytes
# more. A full memory is emptied, which costs time but changes no result.
MAX_REMEMBERED = 1 << 24
WORD_OVERHEAD = 60
# Longer words, such as encoded data or text without spaces, hardly ever come again.
MAX_WORD = 64


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content, read where the job is started and sent to the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
              "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN):
    """The encoder for a rank file's content, built once per Python worker."""
    import tiktoken

    tokens = {base64.b64decode(token): int(rank)
              for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranked", pat_str=pattern, mergeable_ranks=tokens,
                             special_tokens={SPECIAL_TOKEN: len(tokens)})


def _parts(text: str) -> Iterator[tuple[str, bool]]:
    """The text cut at very long white space, and whether a part is one pre-token by itself.

    The pattern makes one pre-token of white space up to the last character before a word,
    which goes with the word, or up to the end of the text.
    """
    start = 0
    for run in LONG_WHITE_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        yield text[start:run.start()], False
        yield text[run.start():end], True
        start = end
    yield text[start:], False


def encode(ranks: bytes, text: str) -> np.ndarray:
    """The ids of a whole text as unsigned 32-bit numbers."""
    found = [encoding(ranks, ANYTHING if single else SPLIT_PATTERN).encode_to_numpy(
        part, allowed_special="all") for part, single in _parts(text)]
    return (found[0] if len(found) == 1 else np.concatenate(found)).astype("<u4", copy=False)


class PreTokenCounts:
    """The number of ids of each distinct pre-token, counted when it is first met."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        self.known: dict[str, int] = {}
        self.size = 0

    def frequencies(self, text: str) -> Counter[str]:
        """How often each pre-token occurs in a text.

        Words joined by punctuation or line ends form one entry: they encode the
        same alone as in the text, which is all that counting needs.
        """
        head, *rest = WORD_START.split(text)
        found = Counter([" " + word for word in rest]) if rest else Counter()
        found[head] += 1
        return found

    def total(self, frequencies: Counter[str]) -> int:
        """Occurrences times ids, summed over a text's pre-tokens."""
        known, count_one = self.known, encoding(self.ranks).encode
        total = 0
        for word, times in frequencies.items():
            ids = known.get(word)
            if ids is None:
                if len(word) > MAX_WORD:
                    total += times * len(encode(self.ranks, word))
                    continue
                ids = len(count_one(word, allowed_special="all"))
                if self.size > MAX_REMEMBERED:
                    known.clear()
                    self.size = 0
                known[word] = ids
                self.size += len(word) + WORD_OVERHEAD
            total += times * ids
        return total


@lru_cache(maxsize=2)
def pre_token_counts(ranks: bytes) -> PreTokenCounts:
    return PreTokenCounts(ranks)
