"""Exact top-k search by inner product on a bit-sliced index.

Vectors of whole numbers are stored by bit: slice ``i`` of a component is a bitmap over all rows.
A query's scores come out as bitmaps too, by adding slices with bitwise adders.  Reading
the sums from the most significant slice downward leaves the rows that are surely among the
top k and a boundary of equal rows, which are settled by their exact scores and ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.tables import stored

#: Queries sent to every task at once.
QUERY_BLOCK = 4096
#: Rows that share one index block.
INDEX_ROWS = 32768
#: Bits of a component up to which rows share full index blocks; larger ones get smaller blocks of their own.
BLOCK_BITS = 24


def slices(rows: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps of ``rows - low`` by component and bit, and ``low``."""
    low = int(rows.min())
    width = max(1, (int(rows.max()) - low).bit_length())
    bits = ((rows - low).view(np.uint64)[:, :, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    flat = np.zeros((-(-len(rows) // 64) * 64, rows.shape[1] * width), np.uint8)
    flat[: len(rows)] = bits.reshape(len(rows), -1)
    packed = np.packbits(flat, axis=0, bitorder="little").T.copy().view(np.uint64)
    return packed.reshape(rows.shape[1], width, -1), low


def weighted_sum(index: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
    """Slices, lowest first, of the query's score of every row, up to a constant.

    Slice i of a component counts with every set bit j of the query's component at place
    i + j; for a negative component the slice is inverted.
    """
    size, width = np.abs(query), index.shape[1]
    top = max(1, int(size.max()).bit_length())
    sums, carried = [], []
    for place in range(width + top + len(query).bit_length()):
        planes = carried
        for bit in range(max(0, place - width + 1), min(top, place + 1)):
            chosen = np.flatnonzero(size >> bit & 1)
            if len(chosen):
                own = index[chosen, place - bit]
                planes = [*planes, own ^ np.where(query[chosen] < 0, ~np.uint64(0), np.uint64(0))[:, None]]
        rest = np.concatenate(planes) if planes else np.zeros((1, index.shape[2]), np.uint64)
        carried = []
        while len(rest) > 1:
            third = max(1, len(rest) // 3)
            a, b = rest[:third], rest[third : 2 * third]
            either = a ^ b
            if len(rest) == 2:
                carried.append(a & b)
                rest = either
            else:
                c = rest[2 * third : 3 * third]
                carried.append((a & b) | (either & c))
                rest = np.concatenate([either ^ c, rest[3 * third :]])
        sums.append(rest[0])
    return sums


def top_rows(sums: list[np.ndarray], present: np.ndarray, k: int) -> np.ndarray:
    """Numbers of at least k rows (all, if fewer) that hold the k highest sums, ties included."""
    sure, open_rows = np.zeros_like(present), present
    for plane in reversed(sums):
        high = open_rows & plane
        if int(np.bitwise_count(sure | high).sum()) >= k:
            open_rows = high
        else:
            sure, open_rows = sure | high, open_rows & ~plane
    return np.flatnonzero(np.unpackbits((sure | open_rows).view(np.uint8), bitorder="little"))


def largest(numbers: np.ndarray) -> int:
    return int(np.abs(numbers).max())


def exact_scores(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products, with whole numbers of any size where 64 bits may not hold a sum."""
    if len(rows) == 0 or len(query) * largest(rows) * largest(query) < 2**63:
        return rows @ query
    scores = rows.astype(object) @ query.astype(object)
    if max(map(abs, scores)) >= 2**63:
        raise OverflowError("an inner product does not fit 64 bits; use a smaller scale or smaller components")
    return scores.astype(np.int64)


def search_block(ids: np.ndarray, rows: np.ndarray, queries: list[tuple[int, np.ndarray]], k: int) -> pd.DataFrame:
    index, _ = slices(rows)
    everyone = np.packbits(np.arange(index.shape[2] * 64) < len(rows), bitorder="little").view(np.uint64)
    place = dict(zip(ids.tolist(), range(len(ids)))) if len(set(ids.tolist())) == len(ids) else None
    found = []
    for key, query in queries:
        if len(query) != rows.shape[1]:
            continue
        present = everyone.copy()
        for own in ([place[key]] if place and key in place else [] if place else np.flatnonzero(ids == key)):
            present[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        best = top_rows(weighted_sum(index, query), present, k)
        score = exact_scores(rows[best], query)
        first = np.lexsort((ids[best], -score))[:k]
        found.append((np.full(len(first), key), ids[best][first], score[first]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pd.DataFrame(dict(zip(("query_id", "id", "score"), columns)))


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, vector, *keep) with components floor(scale * x); unusable vectors are left out."""
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    too_large = F.raise_error(F.lit("a scaled component does not fit 64 bits; use a smaller scale")).cast("long")

    def scaled(x: Column) -> Column:
        product = x.cast("double") * scale
        return F.when(F.abs(product) < float(2**63), F.floor(product).cast("long")).otherwise(too_large)

    whole = F.when(usable, F.transform(vector_col, scaled))
    return vectors.select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), *keep).where(
        F.size("vector") > 0
    )


def top_k(
    vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """The k rows with the highest inner product for every row that the condition ``is_query`` picks.

    Components count as floor(scale * x).  Returns query_id, rank (from 1), id, score; ties go to the
    smaller id, and a row never finds its own id.  Vectors take no part if they are null or
    empty or have a component that is null or not finite.  A scaled component or a score that does
    not fit 64 bits is an error.  Vectors of another length than the query's aren't compared with it.  Rows that repeat an id are each a
    candidate; as queries, repeated ids count once.  Other columns are ignored.  Queries are sent to the
    tasks in blocks of a fixed size, and each task returns k rows for a query at most.
    """
    rows = stored(quantised(vectors, id_col, vector_col, scale), "slices-rows")
    queries = stored(
        quantised(vectors.where(is_query), id_col, vector_col, scale).dropDuplicates(["id"]), "slices-queries"
    )
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    spark, parts = vectors.sparkSession, []
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast([(r["id"], np.array(r["vector"], np.int64)) for r in own])

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            waiting: dict[tuple[int, int], list[tuple[int, np.ndarray]]] = {}
            for batch in batches:
                for key, vector in zip(batch["id"], batch["vector"]):
                    kind = len(vector), largest(vector).bit_length() // (BLOCK_BITS + 1)
                    same = waiting.setdefault(kind, [])
                    same.append((key, vector))
                    if len(same) == INDEX_ROWS // (kind[1] + 1):
                        yield search_rows(waiting.pop(kind), shared.value)
            for same in waiting.values():
                yield search_rows(same, shared.value)

        def search_rows(same: list[tuple[int, np.ndarray]], asked: list) -> pd.DataFrame:
            return search_block(np.array([i for i, _ in same]), np.stack([v for _, v in same]).astype(np.int64), asked, k)

        parts.append(rows.mapInPandas(search, "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k
    ).select("query_id", "rank", F.col("id").alias(id_col), "score")
