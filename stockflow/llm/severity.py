"""Toxicity severity by cumulative-link ordinal regression on sparse word features.

The severity grades 0 (clean) to K are ordered.  The model gives ``P(grade > k) =
sigmoid(score - threshold[k])``: all thresholds share one weight per feature, and they stay in
order by being learned as a first value and positive steps.  The expected severity is the
sum of these probabilities.

Features are hashed words and word beginnings of 3 to 5 bytes, each counting by its share of
the document's words, so that long and short documents compare.  Only features that are clearly
more or less common in documents above grade 0 get a weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.hashing import Words, chunks
from stockflow.llm.tables import sized, stored

FEATURES = 1 << 18
BEGINNINGS = (None, 3, 4, 5)
#: Labelled documents that the model is fitted on, at most, of each label.
FIT_ROWS = 2500
#: Scales shares of words to a range that suits gradient steps.
SCALE = 50.0
#: Standard errors by which a feature's share must differ.
LEAST_Z = 5.0
#: Documents expected to be at least this severe are rejected.
REJECT_AT = 0.5


def features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run of texts, the feature numbers (texts' words by beginnings) and word bounds."""
    for _, part in chunks([text.lower() for text in texts]):
        words = Words(part)
        numbers = [(words.hashes(n) + np.uint64(n or 0)) % np.uint64(FEATURES) for n in BEGINNINGS]
        yield np.array(numbers, np.int64).T.reshape(-1, len(BEGINNINGS)), words.first


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def scores(weights: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """The score of each text; 0 without words."""
    found = []
    for numbers, first in features(texts):
        sums = np.concatenate([[0.0], np.cumsum(weights[numbers].sum(axis=1))])
        found.append((sums[first[1:]] - sums[first[:-1]]) * SCALE / np.maximum(1, np.diff(first)))
    return np.concatenate(found) if found else np.zeros(0)


def telling(found: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray) -> np.ndarray:
    """Features whose share of documents differs by LEAST_Z standard errors between grade 0 and the rest."""
    n = [max(1, (grades == 0).sum()), max(1, (grades > 0).sum())]
    clean, other = counts = np.zeros((2, FEATURES), np.int64)
    for (own, _), grade in zip(found, grades):
        counts[int(grade > 0), own] += 1
    share = (clean + other) / len(grades)
    error = np.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]))
    return np.abs(other / n[1] - clean / n[0]) > LEAST_Z * np.maximum(error, 1e-9)


def fit(texts: list[bytes], grades: np.ndarray, steps: int = 150, rate: float = 0.05, shrink: float = 1e-4):
    """Weights and ordered thresholds, by gradient steps on the likelihood of the grades.

    Every grade has the same total weight, whatever its share of the sample.
    """
    found = []  # each text's features and their values
    for numbers, first in features(texts):
        for k in range(len(first) - 1):
            own, n = np.unique(numbers[first[k] : first[k + 1]], return_counts=True)
            found.append((own.astype(np.int32), (n * SCALE / max(1, first[k + 1] - first[k])).astype(np.float32)))
    tells = telling(found, grades)
    # Few features tell, so the others are dropped text by text, before the texts are joined.
    for k, (own, value) in enumerate(found):
        keep = tells[own]
        found[k] = own[keep], value[keep]
    row = np.repeat(np.arange(len(found)), [len(own) for own, _ in found])
    column, value = (np.concatenate(parts) for parts in zip(*found))
    del found
    top = int(grades.max())
    share = np.bincount(grades, minlength=top + 1)
    each = (1 / np.maximum(share, 1) / (share > 0).sum())[grades]
    weights, first, gaps = np.zeros(FEATURES), 1.0, np.zeros(max(0, top - 1))
    state = [np.zeros(FEATURES + top), np.zeros(FEATURES + top)]
    index = np.arange(len(grades))
    for step in range(1, steps + 1):
        thresholds = np.concatenate([[-np.inf], first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))]), [np.inf]])
        score = np.bincount(row, weights[column] * value, len(grades))
        above = sigmoid(score[:, None] - thresholds)  # P(grade >= k), 1 for k = 0 and 0 at the end
        above[:, 0], above[:, -1] = 1, 0
        slope = above * (1 - above)
        chance = np.maximum(above[index, grades] - above[index, grades + 1], 1e-9)
        low, high = slope[index, grades] / chance * each, slope[index, grades + 1] / chance * each
        pull = np.zeros(top + 2)
        np.add.at(pull, grades, low)
        np.add.at(pull, grades + 1, -high)
        pull = pull[1:-1]
        later = np.cumsum(pull[::-1])[::-1]
        change = np.concatenate([
            -np.bincount(column, (low - high)[row] * value, FEATURES) + shrink * weights,
            [pull.sum()], later[1:] * np.exp(gaps),
        ])
        state[0] = 0.9 * state[0] + 0.1 * change
        state[1] = 0.99 * state[1] + 0.01 * change**2
        move = rate * state[0] / (1 - 0.9**step) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights -= move[:FEATURES] * tells
        first -= move[FEATURES]
        gaps -= move[FEATURES + 1 :]
    return weights, first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])


def grade_toxic(texts: list[bytes], toxic: np.ndarray) -> np.ndarray:
    """Turn labels 0 and 1 into grades: 0 clean, 1 milder, 2 more severe than the median.

    The order among toxic documents is their score in a model of the labels alone.
    """
    grades = toxic.astype(np.int64)
    if 0 < grades.sum() < len(grades):
        weights, _ = fit(texts, grades, steps=60)
        severe = scores(weights, texts)
        grades[(grades == 1) & (severe > np.median(severe[grades == 1]))] = 2
    return grades


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """(text, toxic) of up to ``rows`` labelled documents of either label, drawn by a hash of the id."""
    drawn = []
    for toxic in (0, 1):
        own = labels.where(F.col("toxic") == toxic).select("id", "toxic").distinct()
        drawn.append(own.orderBy(F.xxhash64("id"), "id").limit(rows))
    return docs.join(sized(stored(drawn[0].unionByName(drawn[1]), "severity-sample")), "id").select("text", "toxic")


def toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", fit_rows: int = FIT_ROWS,
    reject_at: float = REJECT_AT,
) -> DataFrame:
    """Expected severity of every document: id, severity, p_toxic, p_severe, rejected.

    ``labels`` has the id column and ``toxic`` (0 or 1); the model is fitted in one task on at most
    ``fit_rows`` labelled documents of either kind.  Texts that are null or without words have
    severity 0 and are kept; so is everything if the labels don't hold both kinds.  Null labels
    are left out.  Rows that repeat an id are scored each for itself.  Other columns are ignored;
    an empty table gives no rows.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    sample = labelled_sample(texts, labels.select(F.col(id_col).alias("id"), "toxic"), fit_rows)

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        own = list(group["text"])
        order = sorted(range(len(own)), key=own.__getitem__)  # the same model on every run
        own, toxic = [own[k] for k in order], group["toxic"].to_numpy()[order]
        if len(set(toxic)) < 2:
            return pd.DataFrame({"weights": [b""], "thresholds": [b""]})
        weights, thresholds = fit(own, grade_toxic(own, toxic))
        return pd.DataFrame({"weights": [weights.astype("<f4").tobytes()], "thresholds": [thresholds.astype("<f8").tobytes()]})

    model = sample.groupBy().applyInPandas(learn, "weights binary, thresholds binary").collect()
    known = model and model[0]["weights"]
    shared = docs.sparkSession.sparkContext.broadcast((bytes(model[0]["weights"]), bytes(model[0]["thresholds"])) if known else None)

    def grade(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if shared.value:
            weights = np.frombuffer(shared.value[0], "<f4").astype(float)
            thresholds = np.frombuffer(shared.value[1], "<f8")
        for batch in batches:
            above = np.zeros((len(batch), 2))
            if shared.value:
                own = list(batch["text"])
                chances = sigmoid(scores(weights, own)[:, None] - thresholds)
                above[:, : chances.shape[1]] = chances
                above[[not text.strip() for text in own]] = 0
            yield pd.DataFrame({
                "id": batch["id"], "severity": above.sum(axis=1), "p_toxic": above[:, 0], "p_severe": above[:, 1],
            })

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(grade, f"id {kind}, severity double, p_toxic double, p_severe double").select(
        F.col("id").alias(id_col), "severity", "p_toxic", "p_severe", (F.col("severity") >= reject_at).alias("rejected")
    )
