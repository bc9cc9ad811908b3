"""Pieces of packed documents against the tokenizer's own ids."""

from __future__ import annotations

import os
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from stockflow.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def texts(spark, data_root):
    """Given documents and made-up ones with marks, cases and control strings that a tokenizer treats specially."""
    draw = random.Random(8)
    odd = ["Don't", "it's,", "A1b2", "x.y", "Ünï", "ÉCOLE!", "(see)", "...", "<|endoftext|>", "<|EndOfText|>", "end.", "é",
           " ", "İ", "K", "3,000", "a b", "I'LL", "'s", "日本語", "\x00", "\x1c"]
    made = [draw.choice([" ", "\n", "\t "]).join(draw.choices(odd, k=draw.randint(1, 40))) for _ in range(300)]
    given = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()
    return [*(row.text for row in given), *made, "", None]


def test_words_give_the_ids_of_whole_texts(tokenizer, texts, monkeypatch):
    monkeypatch.setattr(packing, "CACHE_WORDS", 500)  # so that old words are dropped and encoded again
    texts = [text or "" for text in texts]
    for at in range(0, len(texts), 50):
        got = packing.token_bytes([t.encode() for t in texts[at : at + 50]], tokenizer)
        for text, ids in zip(texts[at : at + 50], got, strict=True):
            want = tokenizer.encode(text, add_special_tokens=False).ids
            assert ids == struct.pack(f"<{len(want)}I", *want), text[:80]


def test_pieces_hold_the_documents_ids(spark, tokenizer, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = set()
    for number, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 256)):
            own = ids[start : start + 256]
            expected.add((number, piece, start, len(own), zlib.crc32(struct.pack(f"<{len(own)}I", *own))))
    got = packing.pack_documents(docs, sequence=256).select("doc_id", "piece", "start", "length", "ids_crc32")
    assert {tuple(r) for r in got.collect()} == expected
