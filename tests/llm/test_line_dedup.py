"""Removal of shared lines against a plain count of lines."""

from __future__ import annotations

import random
from collections import defaultdict

from stockflow.llm import line_dedup

DOCS = "doc_id long, text string, line string, position string, id string, key string, dropped string"
SPACES = " \t\n\v\f\r"


def make(spark, rows):
    """Documents with extra columns whose names also occur inside the operator."""
    return spark.createDataFrame([(k, t, "x", None, "y", None, "z") for k, t in rows], DOCS)


def expected(rows, length=20, documents=3):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACES))

    holders = defaultdict(set)
    for k, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)
    out = []
    for k, text in rows:
        lines = (text or "").split("\n")
        left = [
            line for line in lines
            if len(key(line)) < length or len(holders[key(line)]) < documents or k == max(holders[key(line)])
        ]
        out.append((k, len(lines), len(lines) - len(left), "\n".join(left)))
    return sorted(out)


def check(spark, rows):
    got = line_dedup.without_shared_lines(make(spark, rows).repartition(3))
    assert sorted(tuple(r) for r in got.collect()) == expected(rows)


def test_shared_lines_match_a_plain_count(spark, monkeypatch):
    draw = random.Random(4)
    common = ["".join(draw.choices("abcÉé ", k=draw.randint(15, 40))) for _ in range(30)]
    rows = []
    for k in range(80):
        own = ["".join(draw.choices("xyz", k=25)) for _ in range(3)]
        lines = [draw.choice(common) for _ in range(draw.randint(0, 12))] + own
        lines += [f"\t{common[0].upper()} \r", common[1], common[1], "", "short"][: draw.randint(0, 5)]
        rows.append((k, "\n".join(lines)))
    hot = [(k, f"the same line in very many documents\nown {k}") for k in range(100, 160)]
    odd = [(200, None), (201, ""), (202, "\n"), (203, "\n\n" + common[2] + "\n"), (3, rows[3][1]), (3, rows[4][1]),
           (204, "a long line in two documents"), (205, "a long line in two documents"), (-5, common[0])]
    check(spark, rows + hot + odd)
    # Few lines are hot here.
    monkeypatch.setattr(line_dedup, "HOT_SHARE", 20)
    check(spark, rows + hot + odd)


def test_an_empty_table_gives_no_rows(spark):
    assert line_dedup.without_shared_lines(make(spark, [(1, "x")]).where("false")).count() == 0
