"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from stockflow.llm import ranked_search

DOCS = "doc_id long, text string, id string, query string, score string, digest string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def make(spark, rows):
    """Documents with extra columns whose names also occur inside the operator."""
    return spark.createDataFrame([(*row, "x", None, "y", "z") for row in rows], DOCS)


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, items, k=10):
    counted = [(i, Counter(terms(text))) for i, text in docs]
    counted = [(i, counts, sum(counts.values())) for i, counts in counted if counts]
    n_docs, length = len(counted), sum(n for _, _, n in counted)
    held = Counter(term for _, counts, _ in counted for term in counts)
    out = set()
    for item in {i for i, _ in items}:
        asked = {term for i, text in items if i == item for term in terms(text)}
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in asked}
        scores = {}
        for i, counts, n in counted:
            norm = 100 - 90 + (90 * n * n_docs) // length
            score = sum(w * (10**9 * counts[t] // (1000 * counts[t] + 8 * norm)) for t, w in weights.items())
            scores[i] = max(score, scores.get(i, 0))
        best = sorted((-score, i) for i, score in scores.items() if score > 0)[:k]
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    return out


def test_results_match_scores_of_all_documents(spark, monkeypatch):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdé1", k=draw.randint(1, 6))) for _ in range(400)]
    share = [1 / (k + 1) for k in range(400)]
    docs = [(k, draw.choice([" ", "-", ", "]).join(draw.choices(words, share, k=draw.randint(1, 200)))) for k in range(250)]
    docs += [(k, docs[7][1]) for k in range(300, 340)]  # more equal texts than results
    docs += [(k, docs[8][1] + f" own{k}") for k in range(340, 380)]
    docs += [(400, None), (401, ""), (402, "?! \n"), (403, " ".join(words) * 3), (5, docs[5][1]), (5, "abc " + docs[6][1])]
    items = [(k, " ".join(draw.choices(words, k=20)).upper()) for k in range(12)]
    items += [(20, docs[7][1]), (21, docs[8][1]), (22, None), (23, "..."), (24, "neverseen"), (25, words[0]),
              (26, words[1]), (26, words[200]), (None, words[3]), (27, "own341")]
    frame = spark.createDataFrame([(*item, "x") for item in items], "item_id long, text string, id string")
    got = ranked_search.ranked_search(make(spark, docs).repartition(4), frame)
    assert {tuple(r) for r in got.collect()} == expected(docs, items)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 1500)
    monkeypatch.setattr(ranked_search, "WIDEST", 512)  # long documents fill their signatures
    got = ranked_search.ranked_search(make(spark, docs).repartition(4), frame)
    assert {tuple(r) for r in got.collect()} == expected(docs, items)


def test_bounds_are_never_below_scores_and_leave_most_documents_out():
    draw = random.Random(1)
    words = [f"w{k}" for k in range(3000)]
    texts = [" ".join(draw.choices(words, k=120)).encode() for _ in range(512)]
    queries = ranked_search.Queries([(0, {w.encode() for w in words[:30]})])
    queries.weigh(np.full(len(queries.hashes), 20), len(texts), 120 * len(texts))
    counted = list(ranked_search.term_counts(texts))
    keys = [np.concatenate([h[c >= least] + seed for least, seed in zip(ranked_search.CLASSES, ranked_search._SEEDS)])
            for h, c, _ in counted]
    width, _, _, lengths, slices = ranked_search.slice_block(4096, [(k, b"", 120, own) for k, own in enumerate(keys)])
    bounds = queries.bounds(width, np.array(lengths), slices)[0]
    scores = np.array([queries.score(0, Counter(text.split()), 120) for text in texts])
    assert (bounds >= scores).all()
    assert (bounds >= np.sort(scores)[-10]).sum() < 40


def test_empty_tables_give_no_rows(spark):
    docs, items = make(spark, [(1, "x")]), spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert ranked_search.ranked_search(docs.where("false"), items).count() == 0
    assert ranked_search.ranked_search(docs, items.where("false")).count() == 0
    assert [tuple(r) for r in ranked_search.ranked_search(docs, items).collect()] == sorted(expected([(1, "x")], [(1, "x")]))
