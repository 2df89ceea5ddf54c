"""The dataset manifest against a plain tree over all rows. All texts are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from postmarket.llm.merkle_manifest import verified_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place long"


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def plain_tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([hashed(*below[k:k + 16]) for k in range(0, len(below), 16)])
    return levels


def path(levels: list[list[str]], place: int) -> list[tuple[list[str], list[str]]]:
    found = []
    for level in levels[:-1]:
        start = place // 16 * 16
        found.append((level[start:place], level[place + 1:start + 16]))
        place //= 16
    return found


def expected(rows: list[tuple], received) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (
        r[0] is not None, r[0] or 0, leaf(r, r[4]))) for s in sources}
    trees = {s: plain_tree([leaf(r, r[4]) for r in members[s]]) for s in sources}
    top = plain_tree([trees[s][-1][0] for s in sources])
    out = []
    for place, source in enumerate(sources):
        for k, row in enumerate(members[source]):
            beside = path(trees[source], k) + path(top, place)
            digest = leaf(row, received(row[4]))
            for left, right in beside:
                digest = hashed(*left, digest, *right)
            out.append((row[0], leaf(row, row[4]), trees[source][-1][0], top[-1][0],
                        hashed(*(h for sides in beside for side in sides for h in side)), digest,
                        digest == top[-1][0]))
    return sorted(out, key=str)


def test_manifest_equals_a_plain_tree(spark):
    # One source spans two blocks, one has exactly 16 rows, one a single row, one no name.
    rows = [(k, "hot", "en", k % 7, f"Text {k}") for k in range(4200)]
    rows += [(9000 + k, "even", None, None, "É " * k) for k in range(16)]
    rows += [(k, f"s{k}", "de", 1, "Lone") for k in range(40)]
    rows += [(None, None, None, None, None), (None, "", "", 0, ""), (2 ** 60 + 1, None, "en", 3, "A"),
             (5, "twice", "en", 1, "Same"), (5, "twice", "en", 1, "Same"), (5, "twice", "en", 1, "other")]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA).repartition(5)
    found = verified_rows(docs, F.regexp_replace("text", "T", "t"))
    got = sorted((tuple(r) for r in found.collect()), key=str)
    assert got == expected(rows, lambda text: text and text.replace("T", "t"))
    assert {r[6] for r in got} == {True, False}


def test_empty_manifest(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert verified_rows(docs, F.col("text")).count() == 0
