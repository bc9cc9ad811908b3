"""Removal of long byte strings that occur more than once, by sorting suffixes.

Every string of LENGTH bytes contains an anchor, its 100-byte piece with the smallest hash.  Equal
strings have equal anchors, so only positions whose anchor occurs twice can start a repeated
string.  Neighbouring positions with the same anchor are kept together as one stretch of text.
Equal stretches are sorted once, with their count.  Stretches with the same anchor meet in
one task, which sorts their suffixes in two stages and compares neighbours: suffixes with LENGTH bytes
in common start a repeated string.  A passage that many texts share, each with other text around it, gives
an anchor more different stretches than a task can sort.  The strings of such an anchor are counted one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.hashing import chunks, mix, powers
from stockflow.llm.suffixes import repeated
from stockflow.llm.tables import sized, stored

LENGTH, ANCHOR = 200, 100
#: Bytes of stretches whose suffixes are sorted together.  An anchor with more has its strings counted instead.
SORT_BYTES = 1 << 19
#: Repeated strings up to which they are sent to every executor.
BROADCAST_STRINGS = 50_000
_PLACE = np.uint64((1 << 28) - 1)


def stretches(text: bytes, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of positions with the same anchor: (start, number of positions, anchor hash, hash of the stretch)."""
    data = np.frombuffer(text, np.uint8)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    pieces = mix((sums[anchor:] - sums[:-anchor]) * down[: len(data) - anchor + 1])
    lowest = (pieces & ~_PLACE) | np.arange(len(pieces), dtype=np.uint64)
    left, reach = length - anchor + 1, 1
    while reach * 2 <= left:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if reach < left:
        lowest = np.minimum(lowest[: len(lowest) - left + reach], lowest[left - reach :])
    at = (lowest & _PLACE).astype(np.int64)
    start = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    count = np.diff(np.append(start, len(at)))
    whole = mix((sums[start + count + length - 1] - sums[start]) * down[start] + count.astype(np.uint64))
    return start, count, pieces[at[start]].view(np.int64), whole.view(np.int64)


def all_stretches(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["id"].to_numpy()
            for first, part in chunks(list(batch["text"])):
                found = [
                    (np.full(len(runs[0]), keys[first + k]), *runs)
                    for k, text in enumerate(part) if len(text) >= length
                    for runs in [stretches(text, length, anchor)]
                ]
                if found:
                    names = ["id", "start", "count", "anchor", "stretch"]
                    yield pd.DataFrame({n: np.concatenate(c) for n, c in zip(names, zip(*found))})

    return docs.mapInPandas(cut, "id long, start int, count int, anchor long, stretch long")


def repeated_parts(pieces: DataFrame, length: int) -> DataFrame:
    """For each stretch, the runs of its positions that start a repeated string: anchor, stretch, from, to."""

    def find(group: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(group)
        data = np.frombuffer(b"".join(rows["text"]), np.uint8)
        count = rows["count"].to_numpy()
        first = np.concatenate([[0], np.cumsum(count + length - 1)])[:-1]
        owner = np.repeat(np.arange(len(rows)), count)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        wanted, often = np.zeros(len(data), bool), np.zeros(len(data), bool)
        wanted[first[owner] + place] = True
        often[first[owner] + place] = rows["copies"].to_numpy()[owner] > 1
        marks = repeated(data, wanted, often, length)[first[owner] + place]
        edge = np.concatenate([[True], (owner[1:] != owner[:-1]) | (marks[1:] != marks[:-1])])
        begin = np.flatnonzero(edge)
        end = np.append(begin[1:], len(owner)) - 1
        begin, end = begin[marks[begin]], end[marks[begin]]
        return pd.DataFrame({
            "anchor": rows["anchor"].to_numpy()[owner[begin]], "stretch": rows["stretch"].to_numpy()[owner[begin]],
            "from": place[begin], "to": place[end] + length,
        })

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by anchor; whole anchors are gathered up to SORT_BYTES."""
        waiting: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            anchors = batch["anchor"].to_numpy()
            ends = np.append(np.flatnonzero(np.diff(anchors)) + 1, len(batch))
            sizes = np.concatenate([[0], np.cumsum(batch["count"].to_numpy() + length - 1)])
            first = 0
            for begin, end in zip([0, *ends[:-1]], ends):
                fresh = begin > 0 or not waiting or waiting[-1]["anchor"].iloc[-1] != anchors[0]
                if fresh and size + sizes[begin] - sizes[first] >= SORT_BYTES:
                    yield find([*waiting, batch.iloc[first:begin]])
                    waiting, size, first = [], 0, begin
            waiting.append(batch.iloc[first:])
            size += sizes[-1] - sizes[first]
        if waiting:
            yield find(waiting)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        search, "anchor long, stretch long, from int, to int"
    )


def counted_parts(pieces: DataFrame, length: int) -> DataFrame:
    """The same as ``repeated_parts``, for anchors with any number of stretches.

    Strings are dealt by their own hash, and equal ones are merged before they are sent, so no
    task gets more of them for a larger anchor.  Only strings whose hash occurs twice are compared.
    """
    strings = pieces.select(
        "anchor", "stretch", "copies", "text", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("place")
    ).withColumn("text", F.substring("text", F.col("place") + 1, F.lit(length))).withColumn("hash", F.xxhash64("text"))
    twice = stored(strings.groupBy("hash").agg(F.sum("copies").alias("n")).where("n > 1").select("hash"), "repeats-hashes")
    likely = strings.join(sized(twice), "hash")
    equal = stored(
        likely.groupBy("hash", "text").agg(F.sum("copies").alias("n")).where("n > 1").select("hash", "text"),
        "repeats-strings",
    )
    found = likely.join(sized(equal, BROADCAST_STRINGS), ["hash", "text"]).groupBy("anchor", "stretch").agg(
        F.sort_array(F.collect_set("place")).alias("places")
    )
    first = F.array_except("places", F.transform("places", lambda place: place + 1))
    last = F.array_except("places", F.transform("places", lambda place: place - 1))
    return found.select("anchor", "stretch", F.explode(F.arrays_zip(first.alias("from"), last.alias("last"))).alias("run")).select(
        "anchor", "stretch", F.col("run.from").alias("from"), (F.col("run.last") + length).alias("to")
    )


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, anchor: int = ANCHOR
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns id, n_bytes, n_removed, n_spans (runs removed), kept (the bytes that stay), kept_sha256.
    Strings are compared on the input, within single texts only, the same text included.
    Null texts are empty.  Ids are whole numbers and must not repeat with different texts.
    Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    every = stored(all_stretches(texts, length, anchor), "repeats-stretches")
    twice = every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = stored(every.join(twice, "anchor"), "repeats-shared")
    kinds = shared.groupBy("anchor", "stretch", "count").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "start")).alias("at")
    )
    places = stored(kinds.groupBy(F.col("at.id").alias("id")).agg(
        F.collect_list(F.struct("anchor", "stretch", "count", "copies", F.col("at.start").alias("start"))).alias("places")
    ), "repeats-places")
    holders = texts.join(sized(places.select("id")), "id").dropDuplicates(["id"])
    pieces = stored(holders.join(places, "id").select("text", F.explode("places").alias("p")).select(
        "p.anchor", "p.stretch", "p.count", "p.copies",
        F.substring("text", F.col("p.start") + 1, F.col("p.count") + length - 1).alias("text"),
    ), "repeats-pieces")
    crowded = stored(pieces.groupBy("anchor").agg(F.sum(F.col("count") + length - 1).alias("size")).where(
        F.col("size") > SORT_BYTES
    ).select("anchor"), "repeats-crowded")
    parts = repeated_parts(pieces.join(sized(crowded), "anchor", "left_anti"), length)
    if not crowded.isEmpty():
        parts = parts.unionByName(counted_parts(pieces.join(sized(crowded), "anchor", "left_semi"), length))
    parts = stored(parts, "repeats-parts")
    spans = stored(shared.join(parts, ["anchor", "stretch"]).groupBy("id").agg(F.collect_set(
        F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))
    ).alias("spans")), "repeats-spans")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, own in zip(batch["id"], batch["text"], batch["spans"]):
                kept, at, runs = [], 0, 0
                for first, end in sorted((s["from"], s["to"]) for s in own):
                    if first > at or not runs:
                        kept.append(text[at:first])
                        runs += 1
                    at = max(at, end)
                left = b"".join([*kept, text[at:]])
                rows.append((key, len(text), len(text) - len(left), runs, left, hashlib.sha256(left).hexdigest()))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    touched = sized(spans.select("id"))
    cut = texts.join(touched, "id").join(spans, "id").mapInPandas(
        remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
    whole = texts.join(touched, "id", "left_anti").select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.col("text").alias("kept"), F.sha2("text", 256).alias("kept_sha256"),
    )
    return whole.unionByName(cut).withColumnRenamed("id", id_col)
