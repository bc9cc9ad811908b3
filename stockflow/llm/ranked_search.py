"""Ranked lexical search on bit-sliced Bloom signatures.

Every document has a signature: a Bloom filter of its terms and, for terms that occur more often,
of (term, frequency class).  Signatures are stored by slice: slice ``i`` of a block is a bitmap
that says which of the block's documents have bit ``i`` set.  ANDing a few slices therefore tells for
a whole block which documents may hold a term, and never misses one that does.

The weights of a query's terms, summed over these bitmaps, bound each document's score from above.
The documents with the highest bounds are scored exactly first.  The k-th best of their scores
is a floor: only documents whose bound reaches it can be among the k best, and all of them
are scored exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.hashing import BETWEEN_TERMS, Words, chunks, mix
from stockflow.llm.tables import TEXTS_PER_BATCH, sized, stored

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Lowest frequency of each class of term frequencies; the last class has no upper end.
CLASSES = (1, 2, 4, 8)
#: Bits that a key sets, and bits of a signature for each of its keys.
BITS_SET, BITS_A_KEY = 3, 16
#: Narrowest and widest signature.  Longer documents fill theirs, which only raises their bounds.
NARROWEST, WIDEST = 2**8, 2**18
#: Bits of one index block.
BLOCK_BITS = 2**22
#: Index blocks sent to a Python worker at once.
BLOCKS_PER_BATCH = 16
#: Text of queries that is sent to every task at once.
QUERY_BYTES = 2**22
_SEEDS = np.array([mix(np.array([c], np.uint64))[0] for c in CLASSES])


def frequency_score(count, norm):
    """Whole-number weight of a term that occurs ``count`` times in a document with length norm ``norm``."""
    return (1_000_000_000 * count) // (1000 * count + 8 * norm)


def length_norm(length, documents: int, terms: int):
    return 10 + (90 * length * documents) // terms


def places(keys: np.ndarray, width: int) -> np.ndarray:
    """The slices (keys x BITS_SET) in which each key sets a bit."""
    spread = mix(keys)[:, None] >> (np.arange(BITS_SET, dtype=np.uint64) * np.uint64(21))
    return (spread & np.uint64(width - 1)).astype(np.int64)


def term_counts(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(hashes of the distinct terms, their frequencies, number of terms) for each text."""
    for _, part in chunks([text.lower() for text in texts]):
        words = Words(part, BETWEEN_TERMS)
        hashes, lengths = words.hashes(), np.diff(words.first)
        owner = np.repeat(np.arange(len(part)), lengths)
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])][: len(hashes)])
        counts = np.diff(np.r_[new, len(hashes)])
        ends = np.searchsorted(owner[new], np.arange(len(part) + 1))
        for first, end, length in zip(ends[:-1], ends[1:], lengths):
            yield hashes[new[first:end]], counts[first:end], int(length)


def slice_block(width: int, documents: list[tuple]) -> tuple:
    """One index block of documents (id, digest, length, keys)."""
    ids, digests, lengths, keys = zip(*documents)
    columns = -(-len(ids) // 8) * 8
    bits = np.zeros((width, columns), bool)
    for column, own in enumerate(keys):
        bits[places(own, width).ravel(), column] = True
    return width, list(ids), list(digests), list(lengths), np.packbits(bits, axis=1, bitorder="little").tobytes()


def signature_index(docs: DataFrame) -> DataFrame:
    """Index blocks of every row of (id, text) that has a term: width, ids, digests, lengths, slices."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["width", "ids", "digests", "lengths", "slices"]
        waiting: dict[int, list] = {}
        for batch in batches:
            texts = list(batch["text"])
            for key, text, (hashes, counts, length) in zip(batch["id"], texts, term_counts(texts)):
                if not length:
                    continue
                keys = np.concatenate([hashes[counts >= least] + seed for least, seed in zip(CLASSES, _SEEDS)])
                width = min(WIDEST, max(NARROWEST, 1 << (len(keys) * BITS_A_KEY - 1).bit_length()))
                same = waiting.setdefault(width, [])
                same.append((key, hashlib.blake2b(text, digest_size=16).digest(), length, keys))
                if len(same) * width >= BLOCK_BITS:
                    yield pd.DataFrame([slice_block(width, waiting.pop(width))], columns=names)
        for width, same in waiting.items():
            yield pd.DataFrame([slice_block(width, same)], columns=names)

    return docs.mapInPandas(
        build, "width int, ids array<long>, digests array<binary>, lengths array<long>, slices binary"
    )


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many rows of (id, text) each of the sorted term hashes occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        found = np.zeros(len(known), np.int64)
        for batch in batches:
            for hashes, _, _ in term_counts(list(batch["text"])):
                at = np.searchsorted(known, hashes).clip(max=len(known) - 1)
                found[at[known[at] == hashes]] += 1
        term = np.flatnonzero(found)
        yield pd.DataFrame({"term": term, "n": found[term]})

    counts = np.zeros(len(terms), np.int64)
    found = stored(docs.mapInPandas(count, "term long, n long"), "search-frequencies", TEXTS_PER_BATCH)
    for row in found.groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row.term] = row.n
    return counts


class Queries:
    """A block of queries with the weights of their terms, as sent to every task."""

    def __init__(self, items: list[tuple[int, set[bytes]]]):
        self.numbers = [number for number, _ in items]
        self.words = [sorted(terms) for _, terms in items]
        names = sorted(set().union(*self.words))
        hashes = Words([b" ".join(names)], BETWEEN_TERMS).hashes()
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self._place = {names[k]: at for at, k in enumerate(order)}
        self.terms = [np.array([self._place[word] for word in words], np.int64) for words in self.words]

    def weigh(self, frequencies: np.ndarray, documents: int, length: int) -> None:
        self.documents, self.length = documents, length
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * frequencies + 1))).astype(np.int64)
        # A term that no document holds adds nothing, so it needn't raise any bound.
        self.weights = np.where(frequencies > 0, weights, 0)

    def bounds(self, width: int, lengths: np.ndarray, slices: bytes) -> np.ndarray:
        """Upper bound of the score of every query (row) in every document of an index block."""
        index = np.frombuffer(slices, np.uint8).reshape(width, -1)
        norm = length_norm(lengths, self.documents, self.length)
        total = np.zeros((len(self.terms), len(lengths)), np.int64)
        before = np.zeros(len(lengths), np.int64)
        for k, seed in enumerate(_SEEDS):
            at = places(self.hashes + seed, width)
            held = reduce(np.bitwise_and, (index[at[:, bit]] for bit in range(BITS_SET)))
            most = frequency_score(CLASSES[k + 1] - 1, norm) if k + 1 < len(CLASSES) else np.full(len(norm), 1_000_000)
            for row, terms in enumerate(self.terms):
                bits = np.unpackbits(held[terms], axis=1, count=len(lengths), bitorder="little")
                total[row] += (self.weights[terms].astype(np.float64) @ bits).astype(np.int64) * (most - before)
            before = most
        return total

    def score(self, query: int, counts: Counter[bytes], length: int) -> int:
        norm = length_norm(length, self.documents, self.length)
        found = ((int(self.weights[self._place[word]]), counts[word]) for word in self.words[query] if word in counts)
        return sum(weight * frequency_score(count, norm) for weight, count in found)


def likely_documents(index: DataFrame, queries, floors: dict[int, int] | None, k: int) -> DataFrame:
    """(query, id, digest, bound) of documents whose bound reaches the query's floor.

    Without floors, the k highest bounds of every block.  Of equal texts only the k smallest
    ids are returned: the others can't be among the k best.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = queries.value
        least = None if floors is None else np.array([floors.get(number, 1) for number in range(len(asked.terms))])
        for batch in batches:
            for width, ids, digests, lengths, slices in batch.itertuples(index=False):
                bounds = asked.bounds(width, np.asarray(lengths, np.int64), slices)
                if least is None:
                    low = np.partition(bounds, -k, axis=1)[:, -k, None] if bounds.shape[1] > k else 1
                    query, place = np.nonzero(bounds >= np.maximum(low, 1))
                else:
                    query, place = np.nonzero(bounds >= least[:, None])
                yield pd.DataFrame({
                    "query": query, "id": np.asarray(ids)[place], "digest": [digests[p] for p in place],
                    "bound": bounds[query, place],
                })

    found = index.mapInPandas(search, "query long, id long, digest binary, bound long")
    copies = Window.partitionBy("query", "digest").orderBy("id")
    return found.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k).drop("copy")


def exact_scores(docs: DataFrame, wanted: DataFrame, queries) -> DataFrame:
    """(query, id, score) for the wanted pairs (query, id), from the documents' whole texts."""
    asked = stored(wanted.groupBy("id").agg(F.collect_set("query").alias("queries")), "search-wanted", BLOCKS_PER_BATCH)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, numbers in zip(batch["id"], batch["text"], batch["queries"]):
                terms = TERM.findall(text.lower())
                counts = Counter(terms)
                rows += [(number, key, queries.value.score(number, counts, len(terms))) for number in numbers]
            yield pd.DataFrame(rows, columns=["query", "id", "score"])

    found = docs.join(sized(asked, 100_000), "id").mapInPandas(score, "query long, id long, score long")
    return stored(found.where("score > 0").groupBy("query", "id").agg(F.max("score").alias("score")), "search-scores",
                  TEXTS_PER_BATCH)


def best(scores: DataFrame, order: Column, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query").orderBy(order.desc(), "id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k)


def ranked_search(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The k documents with the highest scores above 0 for every item.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.  A
    term's weight falls with the number of documents that hold it, and what it adds to a score
    grows with its frequency in the document and falls with the document's length.  Returns item_id, rank
    (from 1), id, score; equal scores are ranked by id.

    Null texts and texts without terms are no documents and match nothing.  Rows that repeat an
    item's id are one item with the terms of all.  Rows that repeat a document's id count each, and
    the best of them is ranked.  Document ids are whole numbers; other columns are ignored.
    Items are searched in blocks of a fixed size of text, so that what is sent to the tasks is bounded.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    index = stored(signature_index(texts), "search-index", TEXTS_PER_BATCH)
    size = index.agg(
        F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n))).first()
    asked = stored(items.groupBy(F.col(item_col).alias("item")).agg(
        F.collect_set(F.col(item_text_col).cast("binary")).alias("texts")), "search-items")
    length = F.aggregate("texts", F.lit(0).cast("long"), lambda total, text: total + F.length(text))
    blocks = (asked.agg(F.sum(length)).first()[0] or 0) // QUERY_BYTES + 1
    found = [
        search_items(texts, index, asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block), size, k)
        for block in range(blocks)
    ]
    return reduce(DataFrame.unionByName, found).select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"
    )


def search_items(texts: DataFrame, index: DataFrame, items: DataFrame, size, k: int) -> DataFrame:
    """The k best documents of one block of items: item, rank, id, score."""
    spark = texts.sparkSession
    numbered = stored(items.coalesce(1).withColumn("query", F.monotonically_increasing_id()), "search-queries")
    terms = {row["query"]: set(TERM.findall(b" ".join(map(bytes, row["texts"])).lower())) for row in numbered.collect()}
    queries = Queries([(number, terms[number]) for number in range(len(terms))])
    if not size[0] or not len(queries.hashes):
        return numbered.select("item", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("id"),
                               F.lit(0).cast("long").alias("score")).where("false")
    queries.weigh(document_frequencies(texts, queries.hashes), *size)
    shared = spark.sparkContext.broadcast(queries)
    first = best(likely_documents(index, shared, None, k), F.col("bound"), 3 * k)
    lowest = best(exact_scores(texts, first, shared), F.col("score"), k).where(F.col("rank") == k)
    floors = {row["query"]: row["score"] for row in lowest.collect()}
    scores = exact_scores(texts, likely_documents(index, shared, floors, k), shared)
    return best(scores, F.col("score"), k).join(
        F.broadcast(numbered.select("query", "item")), "query"
    ).select("item", "rank", "id", "score")
