"""Token totals after inserts, a delete, a revision and a repeated batch."""

from __future__ import annotations

import os

from stockflow.llm import token_counts as tc

DOCS = "doc_id long, text string, source string, lang string, tokens string"


def test_totals_follow_signed_changes(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def count(*rows):
        return tc.count_tokens(spark.createDataFrame([(*r, "x") for r in rows], DOCS), file)

    first = count((1, "a b c", "s", "en"), (2, "a", "s", "en"), (3, None, None, None), (4, "a b", "t", "de"))
    folder = str(tmp_path / "totals")
    assert tc.commit(tc.inserted(first), folder, "0")
    changes = tc.deleted(first.where("id = 4")).unionByName(
        tc.revised(first.where("id = 2"), count((2, "a b c d", "s", "fr")))
    )
    assert tc.commit(changes, folder, "1") and not tc.commit(changes, folder, "1")
    assert {tuple(r) for r in tc.totals(spark, folder).collect()} == {
        ("s", "en", "word_bpe_49k", 1, 3), ("s", "fr", "word_bpe_49k", 1, 4), (None, None, "word_bpe_49k", 1, 0),
    }
    assert tc.commit(tc.inserted(first.where("false")), folder, "2")
