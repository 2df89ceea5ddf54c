"""The corpus operators against plain Python on small tables with odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postmarket.llm import (bpe, exact_dedup, jaccard_join, line_dedup, neighbour_quality, packing,
                            pieces, quality_rules, sharding, token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, features string"
WORDS = [a + b for a in ("ba", "ko", "ti", "mu", "re", "so") for b in ("lan", "der", "vik", "no")]


def prose(seed: int, words: int, per_line: int = 12) -> str:
    picks = random.Random(seed)
    text = [picks.choice(WORDS) + str(picks.randint(0, 999)) for _ in range(words)]
    return "\n".join(" ".join(text[k:k + per_line]) for k in range(0, words, per_line))


def odd_texts() -> dict[int, str | None]:
    """Null, empty and blank texts, ties, copies, near copies and a very long text."""
    base = prose(1, 200)
    near = base.split(" ")
    near[40] = "changed"
    texts = {0: None, 1: "", 2: " \n\t ", 3: "one two", 4: "one  two", 5: base, 6: base,
             7: " ".join(near), 8: prose(2, 30000), 9: "é 日本語 😀 x\u0085y", 10: prose(3, 60),
             11: prose(4, 90) + "\n" + prose(3, 60) + "\n" + prose(5, 70), 12: "THE!! " * 80,
             13: "again and again " * 50, 14: "One two", 15: "<|endoftext|> a  b"}
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None, "s", None, "x") for k, t in odd_texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def data_dir(docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_dir(empty, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("nothing"))
    empty.write.parquet(f"{folder}/documents.parquet")
    return folder


def test_rule_measures(spark, data_dir):
    rows = {r.doc_id: r for r in quality_rules.rule_verdicts(spark, data_dir).collect()}
    assert len(rows) == len(odd_texts())
    for k, text in odd_texts().items():
        words = (text or "").encode().split()
        windows = list(zip(words, words[1:], words[2:]))
        times = defaultdict(int)
        for window in windows:
            times[window] += 1
        covered = {k + d for k, window in enumerate(windows) if times[window] > 1 for d in range(3)}
        assert (rows[k].n_words, rows[k].n_repeat_words) == (len(words), len(covered)), k
        assert rows[k].word_chars == sum(len(w.decode()) for w in words)
        assert not (rows[k].base_failed and rows[k].kept)
    assert rows[5].kept and not rows[12].kept and not rows[13].kept


def test_rule_order_does_not_change_verdicts(docs):
    def kept(rules):
        return {r[0] for r in docs.where(quality_rules.judged(F.col("text"), rules)["kept"])
                .select("doc_id").collect()}

    rules = list(quality_rules.PRODUCTION_RULES)
    assert kept(rules) == kept(rules[::-1])


def test_packing_covers_every_id_once(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"],
                                                     "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, bpe.read_ranks(), with_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        by_doc[r.doc_id].append((r.start, r.ids))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for k, text in odd_texts().items():
        ids = np.frombuffer(b"".join(part for _, part in sorted(by_doc[k])), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(empty, bpe.read_ranks()).count() == 0


def test_token_counts_equal_encoding(spark, data_dir):
    ranks = bpe.read_ranks()
    for r in token_counts.document_token_counts(spark, data_dir).collect():
        text = odd_texts()[r.doc_id] or ""
        assert r.n_tokens == len(bpe.encode(ranks, text)) and r.n_bytes == len(text.encode())


def test_pieces_equal_the_library_and_decode():
    import sentencepiece

    model = pieces.read_model()
    library, code = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.coder(model)
    for text in odd_texts().values():
        ids = code.encode(text or "")
        assert ids.tolist() == library.encode(text or "") and code.decode(ids) == (text or "")


def test_best_scores_without_merging():
    scores = {"a": -1.0, "b": -1.5, "ab": -2.0, "aba": -2.2, "ba": -3.0}
    code = pieces.PieceCoder(dict(enumerate(scores.items())), {}, merging=False)

    def best(text):
        return 0.0 if not text else max(
            scores[text[:n]] + best(text[n:]) for n in range(1, 4) if text[:n] in scores)

    listed = list(scores.values())
    for text in ("ab", "aba", "abab", "babaab", "aababba"):
        assert sum(listed[k] for k in code._word_ids(text)) == pytest.approx(best(text))


def test_exact_duplicates(spark, data_dir, empty_dir):
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(spark, data_dir).collect()}
    groups = defaultdict(list)
    for k, text in odd_texts().items():
        groups["".join((text or "").encode().decode().translate(
            dict.fromkeys(map(ord, exact_dedup.WHITE_SPACE), None)))].append((-len(text or ""), k))
    for members in groups.values():
        stays = min(members)[1]
        for _, k in members:
            assert (rows[k].keep_id, rows[k].group_size) == (stays, len(members))
            assert rows[k].kept == (k == stays)
    assert exact_dedup.exact_duplicates(spark, empty_dir).count() == 0


def test_exact_duplicates_take_in_later_files(spark, tmp_path):
    source, store = str(tmp_path / "documents.parquet"), str(tmp_path / "store")
    for rows in ([(1, "a b")], [(2, "ab"), (3, "a  b")]):
        spark.createDataFrame(rows, "doc_id long, text string").write.mode("append").parquet(source)
        exact_dedup.update_store(spark, source, store)
    found = exact_dedup.duplicates(spark, source, store).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == {(1, 3, 3), (2, 3, 3), (3, 3, 3)}


def test_exact_duplicates_take_in_old_files_that_arrive_later(spark, tmp_path):
    source, store = tmp_path / "documents.parquet", str(tmp_path / "store")
    for days, row in ((0, (1, "a b")), (30, (2, "ab")), (20000, (3, "a  b"))):
        before = set(source.glob("*.parquet"))
        spark.createDataFrame([row], "doc_id long, text string").coalesce(1) \
            .write.mode("append").parquet(str(source))
        for file in set(source.glob("*.parquet")) - before:
            os.utime(file, (time.time() - days * 86400,) * 2)
        exact_dedup.update_store(spark, str(source), store)
    found = exact_dedup.duplicates(spark, str(source), store).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == {(1, 3, 3), (2, 3, 3), (3, 3, 3)}


def test_shards_are_even_and_keep_groups_together(spark, data_dir, empty_dir):
    rows = sharding.sharded_documents(spark, data_dir).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[k]) for k in range(sharding.SHARDS)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(odd_texts())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    shard = {r.doc_id: r.shard for r in rows}
    assert shard[5] == shard[6] and shard[0] == shard[1]
    assert sharding.sharded_documents(spark, empty_dir).count() == 0


def test_a_group_larger_than_a_shard_is_split_evenly(spark):
    docs = spark.range(400).withColumn("text", F.when(F.col("id") < 200, "same").otherwise(
        F.col("id").cast("string")))
    rows = sharding.balanced_shards(docs, F.xxhash64("text")).groupBy("shard").count().collect()
    assert {r["count"] for r in rows} == {50}


def test_repeated_passages_leave_the_later_document(docs, empty):
    rows = {r.doc_id: r for r in line_dedup.without_repeats(docs).collect()}
    assert rows[10].text == odd_texts()[10]
    assert rows[11].text == prose(4, 90) + "\n" + prose(5, 70) and rows[11].removed_lines == 5
    assert rows[5].text == odd_texts()[5] and not rows[6].text
    assert rows[0].text is None and rows[3].text == "one two"
    assert line_dedup.without_repeats(empty).count() == 0


def test_similar_documents_equal_all_pairs(spark, docs, empty):
    texts = dict(odd_texts())
    for k in range(20, 60):  # a group of near copies that differ in up to 30 of 200 words
        words = prose(9, 200).split()
        for place in random.Random(k).sample(range(200), k % 8):
            words[place] = f"w{k}"
        texts[k] = " ".join(words)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in jaccard_join.similar_documents(rows).collect()}
    sets = {}
    for k, text in texts.items():
        words = (text or "").encode().lower().split()
        size = min(5, len(words))
        sets[k] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
    group = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert got == {k: (len(sets[k]), group[k]) for k in texts}
    assert jaccard_join.similar_documents(empty).count() == 0


def test_similar_documents_with_repeated_and_missing_ids(spark):
    def near(seed):
        return prose(seed, 200).replace(" ", " changed ", 1)

    one, two, three, four = (prose(seed, 200) for seed in (21, 22, 23, 24))
    rows = [(1, one), (1, two), (1, three), (5, near(21)), (6, near(22)), (7, near(23)),
            (8, four), (8, four), (8, near(24)), (None, four),
            (None, prose(25, 200)), (None, near(25)), (9, ""), (9, None), (10, prose(26, 200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {(r.doc_id, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {(1, 1), (5, 1), (6, 1), (7, 1), (8, 8), (None, 8), (None, None), (9, 9), (10, 10)}
    kept = [tuple(r) for r in jaccard_join.one_of_each_group(docs).collect()]
    assert len(kept) == 8
    assert set(kept) >= {(1, one), (1, two), (1, three), (9, ""), (9, None), (10, prose(26, 200))}
    assert [k for k, _ in kept].count(8) == 1 and [k for k, _ in kept].count(None) == 1


@pytest.fixture(scope="module")
def labelled(spark):
    """Prose, junk made of signs, and prose with a made-up insult."""
    texts, labels = [], []
    for k in range(400):
        junk, rude = k % 5 == 0, k % 4 == 1
        text = prose(k, 80)
        if junk:
            text = text.replace(" ", "### ")
        if rude:
            text += " you zorgface you zorghead zorgface"
        texts.append((k, text))
        labels.append((k, int(not junk), int(rude)))
    texts += [(1000, None), (1001, "")]
    return (spark.createDataFrame(texts, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def held_out_accuracy(scored, labels, label, threshold):
    rows = [r for r in scored.join(labels, "doc_id").collect()
            if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    return sum((r.score >= threshold) == (r[label] == 1) for r in rows) / len(rows)


def test_quality_neighbours_on_held_out_rows(spark, labelled):
    docs, labels = labelled
    model = neighbour_quality.learn(docs, labels)
    scored = docs.select("doc_id", neighbour_quality.quality_score(F.col("text"), model, spark)
                         .alias("score"))
    assert held_out_accuracy(scored, labels, "quality", 0.7) > 0.95
    assert {r.score for r in scored.where("doc_id >= 1000").collect()} == {0.0}
    nothing = neighbour_quality.learn(docs, labels.limit(0))
    assert nothing.score([b"text"]).tolist() == [0.5]


def test_quality_tells_words_apart_that_look_alike():
    # Made-up junk: prose with other letters, so only its words differ.
    letters = bytes.maketrans(b"abcdefghijklmnopqrstuvwxyz", b"qwfpgjluyarstdhneiozxcvbkm")
    good = [prose(k, 80).encode() for k in range(200)]
    junk = [text.translate(letters) for text in good]
    model = neighbour_quality.fit(neighbour_quality.term_matrix(good[:150] + junk[:150]),
                                  [1] * 150 + [0] * 150)
    assert min(model.score(good[150:])) > 0.7 and max(model.score(junk[150:])) < 0.3


def test_toxicity_on_held_out_rows(labelled):
    docs, labels = labelled
    scored = toxicity.with_toxicity(docs, toxicity.learn(docs, labels))
    assert scored.count() == docs.count()
    assert held_out_accuracy(scored, labels, "toxic", 0.3) > 0.95
    assert toxicity.with_toxicity(docs, toxicity.learn(docs, labels.limit(0))).count() == 402


def test_toxicity_is_a_probability_when_learning_from_more_toxic_rows(spark, monkeypatch):
    # One text in ten is labelled toxic, whatever it says; half of the chosen rows are.
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", {1: 60, 0: 60})
    docs = spark.createDataFrame([(k, "word " * 20 + "!" * (k * 7 % 5)) for k in range(1000)],
                                 "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    scored = toxicity.with_toxicity(docs, toxicity.learn(docs, labels))
    assert 0.04 < scored.agg(F.avg("score")).first()[0] < 0.2


def test_short_insults_count_as_whole_words(spark):
    # A made-up insult of three letters.
    rows = [(k % 2, (prose(k, 20) + " zog" * (k % 2)).encode()) for k in range(40)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "label int, data binary"))
    assert toxicity.text_features("a zog", lexicon)[0] == 0.5
    assert toxicity.text_features("a zogolan", lexicon)[0] == 0


LONG_WHITE_SPACE = ["a" + " " * 5_000_000 + "b", "a\n" + "\n" * 1_200_000 + "b  ", " " * 1_100_000,
                    "x" + " " * 7000 + "'s" + "\t" * 7000 + "<|endoftext|>" + " " * 7000]


def test_long_white_space_encodes_as_in_the_library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ranks = bpe.read_ranks()
    counts = bpe.PreTokenCounts(ranks)
    for text in [*LONG_WHITE_SPACE, *odd_texts().values()]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert bpe.encode(ranks, text or "").tolist() == ids
        assert counts.total(counts.frequencies(text or "")) == len(ids)


def test_remembered_words_are_bounded(monkeypatch):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED", 5000)
    ranks = bpe.read_ranks()
    counts = bpe.PreTokenCounts(ranks)
    for seed in range(9):
        text = prose(seed, 200) + " " + "x" * 9000
        assert counts.total(counts.frequencies(text)) == len(bpe.encode(ranks, text))
        assert sum(map(len, counts.known)) < 6000 and max(map(len, counts.known)) <= bpe.MAX_WORD


def test_repeats_of_rows_that_share_an_id(spark):
    passage = prose(3, 60)
    rows = [(1, passage, "a"), (5, prose(4, 40) + "\n" + passage, "b"), (5, prose(6, 96), "c"),
            (7, prose(8, 30), "d"), (7, prose(8, 30), "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_lines string")
    found = line_dedup.without_repeats(docs)
    assert found.columns == ["doc_id", "text", "removed_lines"]
    assert {tuple(r) for r in found.collect()} == {
        (1, passage, 0), (5, prose(4, 40), 5), (5, prose(6, 96), 0), (7, prose(8, 30), 0)}


def test_aligning_long_texts_takes_time_in_proportion():
    lines = np.random.default_rng(0).integers(1, 2 ** 63, 200_000).astype(np.uint64)
    first = np.concatenate([lines, lines[:10]])
    later = np.concatenate([lines[50_000:150_000], lines[:50_000] + np.uint64(1), lines[150_000:]])
    start = time.time()
    repeated = line_dedup.repeated_lines(first, later, np.full(len(later), 9))
    assert time.time() - start < 20
    assert repeated.tolist() == [*range(100_000), *range(150_000, 200_000)]


def test_repeats_equal_a_plain_search(spark):
    picks = random.Random(7)
    passages = [prose(k, 72) for k in range(6)]  # six lines of twelve words each
    texts = {k: "\n".join(picks.choice([picks.choice(passages), prose(100 + 9 * k + part, 24)])
                          for part in range(5)) for k in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.text for r in line_dedup.without_repeats(docs).collect()}
    seen: dict[tuple, int] = {}
    for k, text in texts.items():
        lines = text.split("\n")
        drop = set()
        for start in range(len(lines) - 4):  # five lines are the shortest run of 50 words
            run = tuple(lines[start:start + 5])
            if seen.setdefault(run, k) < k:
                drop.update(range(start, start + 5))
        assert got[k] == "\n".join(line for place, line in enumerate(lines) if place not in drop), k


def test_eight_groups_of_a_tenth_each_get_shards_of_their_own(spark):
    docs = spark.range(4000).select(F.when(F.col("id") < 3200, F.col("id") % 8).otherwise(F.col("id"))
                                    .alias("group"), F.lit("x").alias("shard"))
    rows = sharding.balanced_shards(docs, F.xxhash64("group"))
    assert rows.columns == ["group", "shard", "slot"]
    homes = rows.where("group < 8").groupBy("group").agg(F.count_distinct("shard")).collect()
    assert [n for _, n in homes] == [1] * 8
    assert {r["count"] for r in rows.groupBy("shard").count().collect()} == {500}


def test_groups_fill_shards_until_none_fits(spark):
    # Forty groups of 25 rows fill eight shards of 125 rows exactly.
    docs = spark.range(1000).select((F.col("id") % 40).alias("group"))
    rows = sharding.balanced_shards(docs, F.xxhash64("group"))
    homes = rows.groupBy("group").agg(F.count_distinct("shard").alias("n")).collect()
    assert [r.n for r in homes] == [1] * 40


def test_unlike_documents_with_a_common_opening(spark):
    opening = prose(50, 130)
    texts = {k: opening + "\n" + prose(60 + k // 2, 70).replace(" ", f" w{k % 2} ", 1) for k in range(120)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {k: k - k % 2 for k in texts}
