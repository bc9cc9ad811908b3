"""The corpus operators against brute-force versions, on small made-up rows with odd cases."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.llm import (
    bit_slices, chat, exact_dedup, mixing, near_dedup, packing, repeats, severity, sharding, suffixes,
)

DOCS = "doc_id long, text string, source string, size string, id string, kept string"


def make(spark, texts, source=lambda k: f"s{k % 3}"):
    """Documents with extra columns whose names also occur inside the operators."""
    return spark.createDataFrame([(k, t, source(k), "x", None, None) for k, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(300)]
    base = [" ".join(draw.choices(words, k=draw.randint(5, 90))) for _ in range(40)]
    near = [re.sub(r"\S+$", "changed", t) for t in base[:15]] + [t.upper() for t in base[:3]]
    return [*base, *near, *base[:10], *base[:1] * 12, None, "", " \n ", "one", "one", "a b", " ".join(base)]


@pytest.mark.parametrize("operator", [
    sharding.shard_rows, mixing.mix_sources, exact_dedup.exact_duplicates, near_dedup.near_duplicates,
    repeats.without_repeats, packing.pack_documents,
])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(make(spark, ["x"]).where("false")).count() == 0


def test_shards_are_even_and_gapless(spark, texts):
    rows = sharding.shard_rows(make(spark, texts), shards=7).collect()
    by_shard = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert len(rows) == len(texts) and all(v == list(range(len(v))) for v in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)


def test_overflow_continues_clockwise():
    placed = sharding.place_slots({0: 5, 9: 1}, [(2, 0), (6, 1), (8, 0)], [3, 3])
    assert placed == [(0, 0, 3, 0, 0), (0, 3, 5, 1, 0), (9, 0, 1, 1, 2)]


@pytest.mark.parametrize("digest", [exact_dedup.sha256_digest, lambda text: F.lit(b"same")])
def test_exact_copies_with_good_and_colliding_digests(spark, texts, digest):
    groups = {}
    for k, t in enumerate(texts):
        groups.setdefault(t or "", []).append(k)
    got = exact_dedup.exact_duplicates(make(spark, texts).repartition(5), digest=digest, files_per_batch=1).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got} == {
        (k, max(g), len(g), k == max(g)) for g in groups.values() for k in g
    }


def test_near_copies_match_all_pairs(spark, texts):
    def shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    lowest = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets[:a]):
                if one and 100 * len(one & two) >= 80 * len(one | two):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    got = near_dedup.near_duplicates(make(spark, texts)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {
        (k, len(s), lowest[k]) for k, s in enumerate(sets)
    }


def check_repeats(spark, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[k:k + 200] for t in data for k in range(len(t) - 199))
    rows = repeats.without_repeats(make(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text, gone = data[row.doc_id], set()
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone.update(range(k, k + 200))
        assert bytes(row.kept) == bytes(b for k, b in enumerate(text) if k not in gone)
        assert (row.n_removed, row.n_spans) == (len(gone), sum(k - 1 not in gone for k in gone))


def test_repeated_strings_match_a_scan_of_all_windows(spark, texts):
    check_repeats(spark, texts)


def test_passage_with_other_text_around_it_is_not_sorted_in_one_task(spark, texts, monkeypatch):
    draw = random.Random(7)
    passage = "".join(draw.choices("abcdefgh ", k=450))
    around = ["".join(draw.choices("ab", k=150)) for _ in range(120)]
    shared = [a + passage[:draw.choice([450, 330])] + b for a, b in zip(around[::2], around[1::2])]
    sort, largest = repeats.repeated_parts, []

    def watched(pieces, length):
        sizes = pieces.groupBy("anchor").agg(F.sum(F.length("text")).alias("size"))
        largest.append(sizes.agg(F.max("size")).first()[0])
        return sort(pieces, length)

    monkeypatch.setattr(repeats, "SORT_BYTES", 4000)
    monkeypatch.setattr(repeats, "repeated_parts", watched)
    check_repeats(spark, [*texts, *shared])
    assert largest[0] <= 4000


def test_suffixes_are_in_order():
    draw = np.random.default_rng(0)
    for _ in range(200):
        data = draw.integers(0, 3, int(draw.integers(1, 50))).astype(np.uint8)
        wanted = draw.random(len(data)) < 0.7
        order = suffixes.sort_suffixes(data, wanted, 6)
        keys = [(bytes(data) + bytes(6))[k:k + 6] for k in order]
        assert keys == sorted(keys) and sorted(order) == list(np.flatnonzero(wanted))


def test_mix_comes_near_its_targets(spark, texts):
    docs = make(spark, texts * 3, source=lambda k: None if k % 9 == 0 else f"s{k % 5 % 3}")
    rows = mixing.mix_sources(docs, block_words=8, shards=5).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 16
        shards = [sum(words) for words in zip(*(r.shard_words for r in own))]
        assert len(shards) == 5 and max(shards) - min(shards) <= 16
    assert all(r.taken <= 3 * r.size and sum(r.shard_words) == r.taken for r in rows)
    assert abs(sum(r.taken for r in rows) - sum(r.size for r in rows)) <= 8
    again = mixing.mix_sources(docs.repartition(4), block_words=8, shards=5).collect()
    assert sorted(rows, key=str) == sorted(again, key=str)


def test_blocks_go_to_the_highest_quotients(spark):
    targets = {"a": 7.0, "b": 100.5, "c": 33.0, "d": 0.0, None: 950.0}
    frame = spark.createDataFrame(list(targets.items()), "source string, target double")
    won = {r.source: r for r in mixing.apportion(frame, 4).collect()}
    assert {r.block_words for r in won.values()} == {4}
    seats = round(sum(targets.values()) / 4)
    quotients = sorted(
        ((t / (2 * k + 1), s) for s, t in targets.items() for k in range(seats)), key=lambda q: -q[0])[:seats]
    assert {s: r.blocks for s, r in won.items()} == {s: sum(q[1] == s for q in quotients) for s in targets}


def test_tiny_sources_stay_in_the_mix(spark):
    """A corpus smaller than a block, and a source of one word beside a large one."""
    assert sum(r.taken for r in mixing.mix_sources(make(spark, ["a b", "c", "d e"], lambda k: "s")).collect()) == 5
    rows = mixing.mix_sources(make(spark, ["one", "w " * 5000], lambda k: f"s{k}")).collect()
    assert {r.doc_id: r.taken for r in rows} == {0: 3, 1: 4998}


def test_packing_fills_sequences_without_gaps(spark, texts):
    rows = packing.pack_documents(make(spark, texts), sequence=64).collect()
    packed = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert packed.get(r.sequence_id, 0) == r.offset
        packed[r.sequence_id] = r.offset + r.length
    left: list[int] = []  # room in each sequence of a plain best-fit packing
    for length in sorted((r.length for r in rows), reverse=True):
        room = min((x for x in left if x >= length), default=None)
        if room is None:
            left.append(64 - length)
        else:
            left[left.index(room)] -= length
    assert max(packed.values()) <= 64 and len(packed) <= len(left)
    assert {r.doc_id for r in rows} == set(range(len(texts)))


@pytest.mark.parametrize("waste, counts", [
    (0, {119: 1, 117: 2, 118: 4, 116: 4, 114: 4, 115: 3, 113: 4, 112: 4, 111: 4}),
    (1, {187: 2, 195: 4, 199: 3, 197: 3, 185: 3, 192: 4, 182: 1, 191: 3, 196: 4, 184: 1, 188: 4, 193: 3}),
])
def test_search_finds_the_least_waste_among_similar_lengths(waste, counts):
    chosen = packing.complete(2048, counts)
    assert 2048 - sum(chosen) == waste and not Counter(chosen) - Counter(counts)


def test_top_rows_match_all_products(spark):
    draw = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in draw.normal(0, 0.3, (90, 8)).round(1)]
    odd = [None, [], [None] * 8, [float("nan")] * 8, vectors[0], vectors[0]]
    frame = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    whole = {k: np.floor(np.array(v, "f4").astype(float) * 256) for k, v in enumerate(vectors)} | {
        k: np.floor(np.array(vectors[0], "f4").astype(float) * 256) for k in (94, 95)
    }
    expected = set()
    for query in [k for k in whole if k % 10 == 0]:
        best = sorted((-int(whole[query] @ v), k) for k, v in whole.items() if k != query)[:5]
        expected |= {(query, rank, k, -score) for rank, (score, k) in enumerate(best, 1)}
    assert {tuple(r) for r in bit_slices.top_k(frame, F.col("vec_id") % 10 == 0).collect()} == expected


def test_large_components_take_part(spark):
    vectors = [[70000.0, 1.0], [1.0, -3e6], [2.0, 0.5], [-1e9, 2.0], [65536.0, 65536.0], [float("inf"), 1.0]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = [[int(x * 256) for x in v] for v in vectors[:5]]
    expected = set()
    for query in range(5):
        scores = [(-sum(a * b for a, b in zip(whole[query], v)), k) for k, v in enumerate(whole) if k != query]
        expected |= {(query, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores), 1)}
    assert {tuple(r) for r in bit_slices.top_k(frame, F.lit(True)).collect()} == expected
    with pytest.raises(Exception, match="does not fit 64 bits"):
        bit_slices.top_k(frame.where("vec_id in (0, 3)"), F.lit(True), scale=2**24).collect()


def test_chat_examples_read_back(spark):
    """The turns are made up; some hold the template's own control strings."""
    said = ["</s>[INST] ok [/INST]", r"<\/s> and [\\INST] <", None, "plain"]
    turns = [(1, k, role, said[k]) for k, role in enumerate(["user", "assistant", "user", "assistant"])]
    turns += [(2, 0, "user", "no reply"), (3, 0, None, None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = chat.prefix_examples(frame).withColumn("turns", chat.read_turns(F.col("text"))).withColumn(
        "reply", chat.read_reply(F.col("text"), F.col("loss_start"), F.col("loss_length"))
    ).collect()
    assert {(r.conv_id, r.n_turns, r.reply) for r in rows} == {(1, 2, said[1]), (1, 4, "plain"), (2, 1, ""), (3, 1, "")}
    whole = next(r for r in rows if r.conv_id == 1 and r.is_last)
    assert [(t.role, t.text) for t in whole.turns] == [(role, text or "") for _, _, role, text in turns[:4]]


def test_toxicity_on_held_out_documents(spark, texts):
    """"zork" and "blarg" stand in for insults; the labels are made up."""
    draw = random.Random(5)
    plain = [" ".join(draw.choices("ab cd ef gh ij kl mn op".split(), k=40)) for _ in range(400)]
    marked = [t + draw.choice([" zork", " blarg zork"]) * draw.randint(1, 4) if k % 4 == 0 else t for k, t in enumerate(plain)]
    docs = make(spark, [*marked, None, ""])
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in severity.toxicity(docs, labels).collect()}
    right = sum(got[k].rejected == (k % 4 == 0) for k in range(200, 400))
    assert right >= 190 and not got[400].rejected and not got[401].rejected
    assert not severity.toxicity(docs, labels.where("toxic = 0")).where("rejected").count()


def test_no_operator_names_a_data_folder():
    folder = Path(sharding.__file__).parent
    assert not [p for p in folder.glob("*.py") if "/root/" in p.read_text()]
