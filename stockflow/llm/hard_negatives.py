"""Hard negatives by threshold joins on an inverted index with norm bounds.

A threshold join finds the rows whose inner product with a query reaches the query's threshold.
Dimensions are taken in one order, those with the largest components first.  Of each row only
the first dimensions are indexed: those behind are left out as soon as their norm times that of
the query is below every threshold, because no row can be found by them alone.  Partial
scores are added up over the index, pairs that the remaining norms can't lift to the threshold are
dropped, and the others are scored exactly.

Thresholds start high, where the index is small, and are lowered for the queries whose windows
haven't been filled, until all are full or have reached their lower ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.bit_slices import exact_scores, quantised
from stockflow.llm.tables import stored

#: Queries sent to every task at once, and rows that share an index.
QUERY_BLOCK, INDEX_ROWS = 2048, 16384
#: Queries whose partial scores a task holds at once.
SCORED_TOGETHER = 128
#: Steps by which thresholds fall, as shares of the way from a window's upper end to its lower end.
STEPS = (0.1, 0.4, 1.0)
#: Room for rounding in partial scores and norms.
SLACK = 1e-9


class Index:
    """Inverted index of one block of rows for joins above a threshold.

    ``reach`` is the number of dimensions indexed of each row.  Rows are sorted by it, so the
    postings of a dimension are the first rows of the block.
    """

    def __init__(self, rows: np.ndarray, least: float):
        """``least`` is the lowest threshold divided by the norm of its query."""
        values = rows.astype(np.float64)
        self.order = np.argsort(-np.abs(values).max(axis=0), kind="stable")
        values = values[:, self.order]
        # rest[:, d] is the norm of the dimensions from d on.
        rest = np.sqrt(np.cumsum(values[:, ::-1] ** 2, axis=1)[:, ::-1])
        rest = np.hstack([rest, np.zeros((len(rows), 1))])
        reach = (rest * (1 + SLACK) >= least).sum(axis=1).clip(max=rows.shape[1]) if least > 0 else np.full(
            len(rows), rows.shape[1])
        self.rows = np.argsort(-reach, kind="stable")
        self.reach, self.values = reach[self.rows], values[self.rows]
        self.norm = rest[self.rows, 0]
        self.rest = rest[self.rows, self.reach]

    def candidates(self, queries: np.ndarray, least: np.ndarray) -> Iterator[np.ndarray]:
        """For every query the numbers of the rows that may score ``least`` or more."""
        asked = queries.astype(np.float64)[:, self.order]
        norms = np.sqrt(np.cumsum(asked[:, ::-1] ** 2, axis=1)[:, ::-1])
        norms = np.hstack([norms, np.zeros((len(asked), 1))])
        partial = np.zeros((len(asked), len(self.rows)))
        depths = np.unique(self.reach[self.reach > 0])
        for first, end in zip([0, *depths[:-1]], depths):
            postings = np.searchsorted(-self.reach, -first, side="left")
            partial[:, :postings] += asked[:, first:end] @ self.values[:postings, first:end].T
        for k, scores in enumerate(partial):
            bound = scores + self.rest * norms[k, self.reach] + SLACK * (self.norm * norms[k, 0] + 1)
            yield self.rows[np.flatnonzero(bound >= least[k])]


def best_in_window(ids: np.ndarray, scores: np.ndarray, low: int, high: int, k: int) -> list[tuple[int, int]]:
    """(id, score) of the k highest scores from low to high, ties by id."""
    inside = np.flatnonzero((scores >= low) & (scores <= high))
    first = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
    return list(zip(ids[first].tolist(), scores[first].tolist()))


def window_join(rows: DataFrame, windows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of every window: query, window, id, score.

    ``windows`` has query, window, vector, label, low, high: rows count whose score lies between
    low and high, ends included, and whose label is the query's (or another, if not ``same_label``).
    A query's own id never counts.  Windows are processed in blocks, and a task returns at most
    ``k`` rows for each.
    """
    spark = rows.sparkSession
    number = windows.select("query").distinct().count()
    blocks = -(-number // QUERY_BLOCK) or 1
    found = None
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).groupBy("query").agg(
            F.first("vector").alias("vector"), F.first("label").alias("label"),
            F.sort_array(F.collect_list(F.struct("window", "low", "high"))).alias("windows"),
        ).collect()
        asked = [(r.query, np.array(r.vector, np.int64), r.label, [tuple(w) for w in r.windows]) for r in own]
        shared = spark.sparkContext.broadcast(asked)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            waiting: dict[int, list] = {}
            for batch in batches:
                for row in zip(batch["id"], batch["label"], batch["vector"]):
                    same = waiting.setdefault(len(row[2]), [])
                    same.append(row)
                    if len(same) == INDEX_ROWS:
                        yield search_rows(waiting.pop(len(row[2])), shared.value)
            for same in waiting.values():
                yield search_rows(same, shared.value)

        def search_rows(same: list, asked: list) -> pd.DataFrame:
            ids, labels = (np.array([row[k] for row in same], np.int64) for k in (0, 1))
            vectors, out = np.stack([row[2] for row in same]).astype(np.int64), []
            asked = [q for q in asked if len(q[1]) == vectors.shape[1]]
            least = np.array([min(low for _, low, _ in q[3]) for q in asked], np.float64)
            norms = np.array([max(1.0, np.linalg.norm(q[1].astype(np.float64))) for q in asked])
            index = Index(vectors, float((least / norms).min())) if asked else None
            for at in range(0, len(asked), SCORED_TOGETHER):
                part = asked[at : at + SCORED_TOGETHER]
                near = index.candidates(np.stack([q[1] for q in part]), least[at : at + SCORED_TOGETHER])
                for (query, vector, label, ranges), chosen in zip(part, near):
                    chosen = chosen[((labels[chosen] == label) == same_label) & (ids[chosen] != query)]
                    scores = exact_scores(vectors[chosen], vector)
                    for window, low, high in ranges:
                        best = best_in_window(ids[chosen], scores, low, high, k)
                        out += [(query, window, *row) for row in best]
            return pd.DataFrame(out, columns=["query", "window", "id", "score"])

        part = stored(rows.mapInPandas(search, "query long, window long, id long, score long"), "negatives-found")
        shared.unpersist()
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("query", "window").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def filled_windows(rows: DataFrame, windows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Like :func:`window_join`, with thresholds that fall until each window has ``k`` rows."""
    done = None
    for step in STEPS:
        way = (F.col("high").cast("double") - F.col("low")) * step
        start = F.col("low") if step == 1 else F.greatest("low", F.ceil(F.col("high") - way).cast("long"))
        found = stored(window_join(rows, windows.withColumn("low", start), same_label, k), "negatives-step")
        full = found.groupBy("query", "window").count().where(F.col("count") >= k) if step < 1 else found
        full = full.select("query", "window").distinct()
        part = found.join(full, ["query", "window"], "left_semi")
        done = part if done is None else done.unionByName(part)
        if step < 1:
            windows = stored(windows.join(full, ["query", "window"], "left_anti"), "negatives-open")
    return done


def hard_negatives(
    vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = 256,
) -> DataFrame:
    """Rows of other labels that are nearly as similar to an anchor as its positives are.

    Anchors are the rows that the condition ``is_anchor`` picks, and an anchor's positives are the
    ``positives`` most similar other rows of its label.  For each of them come the ``negatives``
    most similar rows of other labels whose score is ``lowest`` to ``highest`` percent of the
    positive's.  Scores are inner products of components floor(scale * x); ties go to the smaller id.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows take no part if their label or vector is null or a component is null or not finite.
    Rows that repeat an id are each a candidate, and one of them is the anchor.
    Vectors of another length than the anchor's aren't compared with it.  Other columns are ignored.
    """
    plain = vectors.select(
        F.col(id_col).alias("_id"), F.col(vector_col).alias("_vector"), F.col(label_col).cast("long").alias("_label"),
        F.coalesce(is_anchor, F.lit(False)).alias("_anchor"),
    ).where("_id IS NOT NULL AND _label IS NOT NULL")
    rows = stored(quantised(plain, "_id", "_vector", scale, ("_label", "_anchor")).select(
        "id", "vector", F.col("_label").alias("label"), F.col("_anchor").alias("anchor")), "negatives-rows")
    anchors = stored(rows.where("anchor").groupBy(F.col("id").alias("query")).agg(
        F.min(F.struct("vector", "label")).alias("own")).select("query", "own.vector", "own.label"), "negatives-anchors")
    # No score is further from 0 than the product of the two norms.
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    longest = rows.agg(F.max(norm)).first()[0] or 0.0
    most = F.least(F.lit(float(2**62)), norm * longest * (1 + SLACK) + 1).cast("long")
    near = stored(filled_windows(
        rows, anchors.select("*", F.lit(0).cast("long").alias("window"), (-most).alias("low"), most.alias("high")),
        True, positives,
    ).select("query", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").cast("long").alias("window")),
        "negatives-positives")
    score = F.col("positive_score").cast("decimal(20,0)")
    windows = stored(
        near.join(anchors, "query").select(
            "query", "window", "vector", "label",
            F.ceil(score * lowest / 100).cast("long").alias("low"), F.floor(score * highest / 100).cast("long").alias("high"),
        ).where("low <= high"), "negatives-windows")
    found = filled_windows(rows, windows, False, negatives)
    return found.join(near, ["query", "window"]).select(
        F.col("query").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
