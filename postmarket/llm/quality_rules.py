"""Rule-based quality filter, evaluated as a short-circuit cascade.

Each rule rejects a text on one measurement. On a small sample every rule is
timed and its share of rejected texts counted; the cascade then tries rules in
descending order of rejections per second, so most bad texts leave after one
cheap test. A text is kept only if no rule rejects it, so the order changes the
cost and never the verdict, and the sample may be any rows.

Words are maximal runs of characters other than ASCII white space. A null text
counts as empty; it has no words and is rejected by the length rule. Repeated
rows are judged alike, each on its own. A text of any length is measured whole.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters counted as symbols.
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))

# Rows on which rule cost and selectivity are estimated.
SAMPLE_ROWS = 500
# Longer texts are not sampled, so the sample holds 32 MB at most.
SAMPLE_BYTES = 1 << 16

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class TextMeasures:
    """Measurements of one UTF-8 text, each computed when first asked for."""

    def __init__(self, data: bytes):
        self.data = data

    def _count(self, characters: bytes) -> int:
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()  # bytes split on ASCII white space only

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        continuation = self._count(bytes(range(0x80, 0xC0)))
        return sum(map(len, self.words)) - continuation

    @cached_property
    def n_symbols(self) -> int:
        return self._count(SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.data.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words covered by a three-word window that occurs at least twice."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        times = Counter(windows)
        covered, reach = 0, 0
        for start, window in enumerate(windows):
            if times[window] > 1:
                covered += start + 3 - max(start, reach)
                reach = start + 3
        return covered

    @cached_property
    def upper_share(self) -> float:
        upper = self._count(UPPER)
        return upper / max(1, upper + self._count(LOWER))


@dataclass(frozen=True)
class Rule:
    """``rejects`` takes the measurements of one text and says whether it fails."""

    name: str
    rejects: Callable[[TextMeasures], bool]


def too_short(m: TextMeasures) -> bool:
    return m.n_words < 50


def repetitive(m: TextMeasures) -> bool:
    return 100 * m.n_repeat_words > 50 * m.n_words


def symbol_heavy(m: TextMeasures) -> bool:
    return 10 * m.n_symbols > m.n_words


def repeated_lines(m: TextMeasures) -> bool:
    return 2 * m.n_dup_lines > len(m.lines)


def mostly_capitals(m: TextMeasures) -> bool:
    return m.upper_share > 0.5


BASE_RULES = (Rule("too_short", too_short), Rule("repetitive", repetitive))
PRODUCTION_RULES = (
    *BASE_RULES,
    Rule("symbol_heavy", symbol_heavy),
    Rule("repeated_lines", repeated_lines),
    Rule("mostly_capitals", mostly_capitals),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule], text: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by rejections per second of work, estimated on a few rows.

    Every rule is timed on measurements of its own, so its cost includes what it
    has to compute itself. On an empty table the given order stays.
    """
    short = docs.select(F.col(text).cast("binary").alias("data")).where(
        F.coalesce(F.octet_length(text), F.lit(0)) <= SAMPLE_BYTES)
    # Taking the first rows reads only as many partitions as it needs.
    texts = [bytes(row.data or b"") for row in short.take(sample_rows)]
    gain = {}
    for rule in rules:
        start = time.perf_counter()
        rejected = sum(rule.rejects(TextMeasures(data)) for data in texts)
        gain[rule.name] = rejected / max(time.perf_counter() - start, 1e-9)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def judged(text: Column, rules: Sequence[Rule], measures: Sequence[str] = ()) -> Column:
    """A struct of the asked-for measurements and ``kept``, by the rules in their order."""
    rules, measures = list(rules), list(measures)
    fields = [T.StructField(name, T.LongType()) for name in measures]

    @F.pandas_udf(T.StructType([*fields, T.StructField("kept", T.BooleanType())]))
    def judge(column: pd.Series) -> pd.DataFrame:
        rows = []
        for data in column:
            m = TextMeasures(data or b"")
            kept = not any(rule.rejects(m) for rule in rules)
            rows.append((*(getattr(m, name) for name in measures), kept))
        return pd.DataFrame(rows, columns=[*measures, "kept"])

    return judge(text.cast("binary"))


def passing_documents(docs: DataFrame, rules: Sequence[Rule] = PRODUCTION_RULES,
                      text: str = "text") -> DataFrame:
    """The rows whose text no rule rejects, columns unchanged."""
    return docs.where(judged(F.col(text), order_rules(docs, rules, text))["kept"])


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rules = order_rules(docs, PRODUCTION_RULES)
    rows = docs.select("doc_id", judged(F.col("text"), rules, MEASURES).alias("m"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (rows.select("doc_id", "m.*")
            .select("doc_id", *MEASURES, base_failed.alias("base_failed"), "kept"))
