"""Packing documents into training sequences by bin completion.

Documents are tokenized, and those longer than a sequence are cut into pieces.  Pieces of equal
length are interchangeable, so only the count of every length reaches Spark's driver, at most one
number per possible length.  There, sequences are filled one kind at a time: around the largest
length left, a branch-and-bound search completes the sequence with the least waste, starting from
the best-fit filling.  A filling is used as often as the counts allow.  Tasks then look up
the place of each piece by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tables import TEXTS_PER_BATCH, literal_table, running_total, stored

SEQUENCE = 2048
#: Fillings looked at for one sequence before the best so far is taken.
SEARCH_STEPS = 3000
#: Words whose ids a Python worker remembers, and as many older ones (about 50 MB each).
CACHE_WORDS = 250_000
#: Words encoded at once: the tokenizer's own result for a word takes far more memory than its ids.
WORDS_AT_ONCE = 2_000
_recent: dict[bytes, bytes] = {}
_older: dict[bytes, bytes] = {}
#: Between an ASCII letter and the punctuation mark that ends its word.
_MARKS = re.compile(rb"(?<=[a-z])(?=[.,;:!?][\x20\x09-\x0D])")


def complete(gap: int, counts: dict[int, int], steps: int = SEARCH_STEPS) -> list[int]:
    """Lengths that fill ``gap`` with the least waste, largest first.

    A single length equal to what is left dominates every other way to fill it.  A branch is
    dropped if even all its pieces, or as many of its largest as there is room for its
    smallest, would waste no less than the best filling so far.
    """
    lengths = sorted(counts)
    up_to = list(accumulate(length * counts[length] for length in lengths))
    best, waste = [], gap
    stack: list[tuple[int, int, list[int]]] = [(gap, gap, [])]
    while stack and waste and steps:
        steps -= 1
        left, largest, chosen = stack.pop()
        if left < waste:
            best, waste = chosen, left
        if counts.get(left, 0) > chosen.count(left) and left <= largest:
            return chosen + [left]
        at = bisect_right(lengths, min(left, largest)) - 1
        while at >= 0 and counts[lengths[at]] <= chosen.count(lengths[at]):
            at -= 1
        if at >= 0 and left - min(left, up_to[at], left // lengths[0] * lengths[at]) < waste:
            if lengths[at] > 1:
                stack.append((left, lengths[at] - 1, chosen))
            stack.append((left - lengths[at], lengths[at], [*chosen, lengths[at]]))
    return best


def fill_sequences(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int]]:
    """Places for every piece: (length, first, end, times, sequence_id, offset).

    Pieces ``first`` to ``end`` of a length go to the sequences from ``sequence_id`` on, one to
    each of ``times`` sequences, then again behind those.
    """
    left = {length: n for length, n in counts.items() if n}
    used: Counter[int] = Counter()
    places, number = [], 0
    while left:
        largest = max(left)
        rest = dict(left)
        rest[largest] -= 1
        filling = Counter([largest, *complete(sequence - largest, {k: n for k, n in rest.items() if n})])
        times = min(left[length] // n for length, n in filling.items())
        offset = 0
        for length, n in filling.items():
            places.append((length, used[length], used[length] + n * times, times, number, offset))
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
            offset += n * length
        number += times
    return places


def token_bytes(texts: list[bytes], tokenizer) -> list[bytes]:
    """Ids of each text as little-endian 32-bit numbers.

    The tokenizer ignores case and never joins text across white space or from a letter to a
    punctuation mark, so each distinct word is encoded once.  Texts that may hold the
    tokenizer's special tokens keep their case, which matters there.  When the memory of words
    is full, those used since it was last full stay.
    """
    global _recent, _older
    words = [
        text.split() if b"<|" in text else _MARKS.sub(b" ", text.lower()).split() for text in texts
    ]
    if len(_recent) > CACHE_WORDS:
        _recent, _older = {}, _recent
    new = set().union(*words).difference(_recent)
    known = new.intersection(_older)
    _recent.update((word, _older[word]) for word in known)
    new = list(new - known)
    for at in range(0, len(new), WORDS_AT_ONCE):
        part = new[at : at + WORDS_AT_ONCE]
        for word, coded in zip(part, tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)):
            ids = coded.ids
            _recent[word] = struct.pack(f"<{len(ids)}I", *ids)
    return [b"".join(map(_recent.__getitem__, text)) for text in words]


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence: int, end_id: int) -> DataFrame:
    """Tokenize every row of (id, text) and cut it: id, piece, start, length, ids_crc32."""
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.iloc[at : at + 500], []
                for key, ids in zip(part["id"], token_bytes(list(part["text"]), tokenizer)):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * sequence)):
                        own = ids[start : start + 4 * sequence]
                        rows.append((key, piece, start // 4, len(own) // 4, zlib.crc32(own)))
                yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    return docs.mapInPandas(cut, "id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
    sequence: int = SEQUENCE, end_id: int = 0,
) -> DataFrame:
    """Place every document in sequences of at most ``sequence`` tokens.

    A document is its token ids and ``end_id``.  Returns one row per piece: id, piece, start,
    length, ids_crc32, sequence_id, offset.  A null or empty text is one piece of length 1.  Ids
    are whole numbers; rows that repeat an id are packed each for itself.  Other columns are
    ignored; an empty table gives no rows.  ``tokenizer_file`` defaults to word_bpe_49k.json in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    pieces = stored(token_pieces(texts, file, sequence, end_id), "pack-pieces", TEXTS_PER_BATCH)
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = literal_table(
        docs.sparkSession, fill_sequences(counts, sequence),
        "size long, first long, end long, times long, base long, behind long",
    )
    ranked = running_total(pieces, ["length"], ["id", "piece", "ids_crc32"], F.lit(1), "rank")
    inside = (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    turn = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(places), inside).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
        (F.col("base") + turn % F.col("times")).alias("sequence_id"),
        (F.col("behind") + F.floor(turn / F.col("times")) * F.col("length")).alias("offset"),
    )
