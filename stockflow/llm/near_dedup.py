"""Near-duplicate detection with b-bit MinHash.

Each document is a set of word shingles.  128 minima of random hash functions over the set
give 32 band keys of four minima each; documents that share a band key are candidates.  Only
the low four bits of every minimum are kept beside them, packed into 64 bytes.  Two equal sets
agree in all of them and unrelated ones in one of 16, so the corrected similarity is
``(agreement - 1/16) / (1 - 1/16)``, counted on the packed bits.  Candidates that look similar
are confirmed on their full sets.

A pair with similarity 0.8 shares no band with a probability below 1 in 10 million.

Groups of copies can be huge, so pairs within them are never all listed.  Equal sets are
represented by one document.  Then every document is confirmed with its most similar candidate,
which joins most of a group.
Components that are still apart but have similar members are gathered with their full sets, each
document once or a few times.  Every similar pair between them is confirmed where it is found, and
only the links that join two components are returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.components import components
from stockflow.llm.hashing import Words, chunks, mix
from stockflow.llm.tables import TEXTS_PER_BATCH, sized, stored

HASHES, BANDS, BITS = 128, 32, 4
#: Estimates below this aren't confirmed; it is five standard errors under 0.8.
LEAST_ESTIMATE = 0.6
#: Members of one bucket that a task compares with as many others.
TILE = 8192
#: Shingles of one cluster that a task holds, and as many others.
TILE_SHINGLES = 2**20
#: Partners that each document is confirmed with, round by round, before components are compared.
ROUNDS = (1,)

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _random.integers(0, 2**63, HASHES, dtype=np.uint64)
_PLACES = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW_BITS = np.uint64(0x1111111111111111)


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; ASCII letters count as lower case.

    A text with fewer than ``size`` words has its whole sequence of words as one shingle.
    """
    for _, part in chunks([text.lower() for text in texts]):
        words = Words(part)
        hashes = words.hashes()
        whole = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
        for k in range(size):
            whole += hashes[k : k + len(whole)] * _PLACES[k]
        whole = mix(whole)
        for first, end in zip(words.first[:-1], words.first[1:]):
            if end - first >= size:
                yield np.unique(whole[first : end - size + 1])
            elif end > first:
                short = (hashes[first:end] * _PLACES[: end - first]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(end - first)], np.uint64))
            else:
                yield whole[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    lowest = np.full(HASHES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096, None] * _FACTORS + _TERMS
        np.minimum(lowest, part.min(axis=0), out=lowest)
    return lowest


def pack(lowest: np.ndarray) -> bytes:
    """The low bits of the minima, after mixing, two to a byte."""
    low = (mix(lowest) & np.uint64(2**BITS - 1)).astype(np.uint8)
    return (low[::2] | low[1::2] << BITS).tobytes()


def estimates(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Collision-corrected similarity of one packed signature to many, by bit counts."""
    differ = one ^ many
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    agree = 1 - np.bitwise_count(differ & _LOW_BITS).sum(axis=1, dtype=np.int64) / HASHES
    return (agree - 2.0**-BITS) / (1 - 2.0**-BITS)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """id, n (size of the set), digest (of the set), packed, bands for every row of (id, text)."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, shingles in zip(batch["id"], shingle_sets(list(batch["text"]), size)):
                lowest = minima(shingles)
                bands = mix((lowest.reshape(BANDS, -1) * _PLACES[: HASHES // BANDS]).sum(axis=1, dtype=np.uint64))
                places = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                digest = np.array([mix(shingles).sum(dtype=np.uint64), np.bitwise_xor.reduce(shingles)], np.uint64)
                rows.append((key, len(shingles), digest.tobytes(), pack(lowest), places))
            yield pd.DataFrame(rows, columns=["id", "n", "digest", "packed", "bands"])

    return docs.mapInPandas(sign, "id long, n long, digest binary, packed binary, bands array<long>")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first : first + 500]
                sets = [np.sort(s.view(np.int64)) for s in shingle_sets(list(part["text"]), size)]
                yield pd.DataFrame({"id": part["id"].to_numpy(), "shingles": sets})

    return docs.mapInPandas(build, "id long, shingles array<long>")


PLACE = ["key", "row", "column"]


def in_tiles(members: DataFrame, tiles: Column) -> DataFrame:
    """Deal each group (``key``) to ``tiles`` parts and bring every two parts together once, as a tile."""
    mine = F.pmod(F.xxhash64("id"), F.col("_tiles")).cast("int")
    dealt = members.withColumn("_tiles", tiles.cast("int")).withColumn("_mine", mine).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
    placed = dealt.withColumn("row", F.least("_mine", "_other")).withColumn("column", F.greatest("_mine", "_other"))
    return placed.drop("_tiles", "_mine", "_other").repartition(*PLACE).sortWithinPartitions(*PLACE)


def each_tile(
    batches: Iterator[pd.DataFrame], compare: Callable[[pd.DataFrame], list[tuple]], names: list[str]
) -> Iterator[pd.DataFrame]:
    """Call ``compare`` for every tile; rows come sorted by tile, and one may continue in the next batch."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        place = batch[PLACE].to_numpy()
        cuts = np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1
        if rest and (place[0] == rest[-1][PLACE].to_numpy()[-1]).all():
            if not len(cuts):
                rest.append(batch)
                continue
            rest.append(batch.iloc[: cuts[0]])
            batch, cuts = batch.iloc[cuts[0] :], cuts[1:] - cuts[0]
        found = compare(pd.concat(rest)) if rest else []
        for first, end in zip([0, *cuts[:-1]], cuts):
            found += compare(batch.iloc[first:end])
        rest = [batch.iloc[cuts[-1] if len(cuts) else 0 :]]
        yield pd.DataFrame(found, columns=names)
    if rest:
        yield pd.DataFrame(compare(pd.concat(rest)), columns=names)


class Tile:
    """Documents compared with each other by their signatures."""

    def __init__(self, group: pd.DataFrame):
        self.packed = np.frombuffer(b"".join(group["packed"]), np.uint64).reshape(len(group), -1)
        self.ids, self.parts, self.size = (group[name].to_numpy() for name in ("id", "component", "n"))
        values, counts = np.unique(self.parts, return_counts=True)
        self.outside = np.flatnonzero(self.parts != values[counts.argmax()])

    def similar(self, k: int, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and estimates of the documents with other labels that look similar to the k-th.

        Sets whose sizes differ too much can't be similar.
        """
        others = np.flatnonzero(
            (labels != labels[k]) & (np.minimum(self.size, self.size[k]) * 100 >= np.maximum(self.size, self.size[k]) * 80))
        close = estimates(self.packed[k], self.packed[others])
        return others[close >= LEAST_ESTIMATE], close[close >= LEAST_ESTIMATE]


def divided_buckets(members: DataFrame) -> DataFrame:
    """The tiles of all buckets (key, id, component, n, packed) whose members lie in several components."""
    parts = members.groupBy("key").agg(
        F.count("*").alias("_members"), F.min("component").alias("_first"), F.max("component").alias("_last"))
    divided = members.join(parts.where("_first < _last").drop("_first", "_last"), "key")
    return in_tiles(divided, F.ceil(F.col("_members") / TILE)).drop("_members")


def likely_pairs(members: DataFrame, most: int) -> DataFrame:
    """Candidate pairs (a, b): each document with its ``most`` most similar ones of other components."""
    def compare(group: pd.DataFrame) -> list[tuple]:
        tile, found = Tile(group), []
        for k in tile.outside:
            others, close = tile.similar(k, tile.parts)
            best = np.lexsort((tile.ids[others], -close))[:most]
            found += [(tile.ids[k], tile.ids[others[at]], close[at]) for at in best]
        return found

    pairs = divided_buckets(members).mapInPandas(
        lambda batches: each_tile(batches, compare, ["a", "b", "estimate"]), "a long, b long, estimate double")
    best = Window.partitionBy("a").orderBy(F.col("estimate").desc(), "b")
    pairs = pairs.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def similar_components(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of components with similar members, enough to connect all such components."""
    def compare(group: pd.DataFrame) -> list[tuple]:
        tile, found = Tile(group), []
        labels = tile.parts.copy()
        for k in tile.outside:
            others, _ = tile.similar(k, labels)
            for label in np.unique(labels[others]):
                found.append((tile.parts[k], tile.parts[others[labels[others] == label][0]]))
                labels[labels == label] = labels[k]
        return found

    return divided_buckets(members).mapInPandas(
        lambda batches: each_tile(batches, compare, ["a", "b"]), "a long, b long").distinct()


def joining_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the components of each cluster, confirmed on full sets.

    ``members`` has key (the cluster), id, component, n, packed, shingles.  A tile returns only links
    that join two of its components, so always fewer than it has members.
    """
    def compare(group: pd.DataFrame) -> list[tuple]:
        tile, found = Tile(group), []
        sets, labels = list(group["shingles"]), tile.parts.copy()
        for k in tile.outside:
            others, _ = tile.similar(k, labels)
            if not len(others):
                continue
            starts = np.cumsum([0, *tile.size[others[:-1]]])
            theirs = np.concatenate([sets[other] for other in others])
            at = np.searchsorted(sets[k], theirs).clip(max=len(sets[k]) - 1)
            common = np.add.reduceat((sets[k][at] == theirs).astype(np.int64), starts)
            linked = others[common * 100 >= (tile.size[k] + tile.size[others] - common) * percent]
            for label in np.unique(labels[linked]):
                found.append((tile.ids[k], tile.ids[linked[labels[linked] == label][0]]))
                labels[labels == label] = labels[k]
        return found

    sizes = members.groupBy("key").agg(F.sum("n").alias("_shingles"))
    tiles = in_tiles(members.join(sized(sizes), "key"), F.ceil(F.col("_shingles") / TILE_SHINGLES)).drop("_shingles")
    return tiles.mapInPandas(lambda batches: each_tile(batches, compare, ["a", "b"]), "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document with the component of near copies that it belongs to.

    Two documents are linked if their sets of ``shingle_words``-word shingles have at least
    ``percent`` (80 or more) of their union in common.  Returns id, n_shingles, component_id (the
    smallest id reachable over links), kept (it is that id).  Null texts and texts without
    words have no shingles and are linked with nothing.  Ids are whole numbers; rows that repeat
    an id are one document each and share a component if their texts are alike.  Other columns are
    ignored; an empty table gives no rows.
    """
    if percent < 80:
        raise ValueError("the bands are made for similarities of 80 percent or more")
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    signed = stored(signatures(texts, shingle_words), "near-signatures", TEXTS_PER_BATCH)
    first = stored(signed.where("n > 0").groupBy("digest", "n").agg(F.min("id").alias("first")), "near-classes")
    single = signed.join(first.select(F.col("first").alias("id")).distinct(), "id", "left_semi").where("n > 0")
    keys = single.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stored(
        keys.join(shared, "key", "left_semi").join(single.select("id", "n", "packed"), "id"), "near-buckets"
    )
    wanted = stored(buckets.select("id").distinct(), "near-candidates")
    sets = full_sets(texts.join(sized(wanted), "id"), shingle_words).dropDuplicates(["id"])
    sets = stored(sets, "near-sets", TEXTS_PER_BATCH)

    links, found = None, buckets.select("id", F.col("id").alias("component")).distinct()
    for most in ROUNDS:
        pairs = stored(likely_pairs(buckets.join(found, "id"), most), "near-pairs")
        more = stored(confirmed(pairs, sets, percent), "near-links")
        links = more if links is None else links.unionByName(more)
        found = stored(with_components(wanted, links), "near-components")
    clusters = components(similar_components(buckets.join(found, "id")))
    clusters = stored(clusters.select(F.col("id").alias("component"), F.col("component").alias("key")), "near-clusters")
    apart = found.join(sized(clusters), "component").join(single.select("id", "n", "packed"), "id").join(sets, "id")
    links = links.unionByName(stored(joining_links(apart, percent), "near-joined", TEXTS_PER_BATCH))
    found = components(links)

    grouped = first.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        "digest", "n", F.coalesce("component", "first").alias("component")
    )
    return signed.join(grouped, ["digest", "n"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component", "id")).alias("kept"),
    )


def with_components(ids: DataFrame, links: DataFrame) -> DataFrame:
    """(id, component) for all ids; one without links is its own component."""
    return ids.join(components(links), "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("two"))
    common = F.size(F.array_intersect("one", "two"))
    return (
        pairs.join(one, "a").join(two, "b")
        .select("a", "b", common.alias("common"), (F.size("one") + F.size("two")).alias("both"))
        .where(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent)
        .select("a", "b")
    )
