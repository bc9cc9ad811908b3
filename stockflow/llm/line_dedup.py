"""Removing lines that many documents share.

Lines are exploded with their positions, normalised and hashed.  A key found in enough
documents is dropped everywhere but in the one document that keeps it.  What comes back to a
document is the list of its dropped positions, and the rest of its lines are joined in order.

A line may occur in a third of all documents.  Documents per key are counted in two steps, both
combined before their shuffle, and the keys with the most lines, whose number is bounded, are
sent to all tasks instead of being shuffled with their lines.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tables import sized, stored

SPACES = " \t\n\v\f\r"
#: A key with more than one in HOT_SHARE of all lines is hot, so there are fewer than HOT_SHARE of them.
HOT_SHARE = 10_000
KEY = ["key", "check"]


def stripped(line: Column) -> Column:
    return F.btrim(line, F.lit(SPACES))


def hashed_lines(texts: DataFrame, least_length: int) -> DataFrame:
    """One row per long line of (id, text): id, text_hash, position and 128 bits of hash of its key."""
    lines = texts.select("id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n", -1)))
    long = lines.select("id", "text_hash", F.col("pos").alias("position"), stripped(F.col("col")).alias("line")).where(
        F.length("line") >= least_length
    )
    folded = long.withColumn("line", F.translate("line", ascii_uppercase, ascii_lowercase))
    return folded.select(
        "id", "text_hash", "position", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("check")
    )


def dropped_lines(lines: DataFrame, least_documents: int) -> DataFrame:
    """The rows of a stored table of hashed lines whose keys are frequent, but for those that stay."""
    frequent = stored(
        lines.select(*KEY, "id").distinct().groupBy(*KEY).agg(F.count("*").alias("documents"), F.max("id").alias("keep_id"))
        .where(F.col("documents") >= least_documents), "line-keys")
    hot = F.col("documents") > lines.count() // HOT_SHARE
    found = lines.join(F.broadcast(frequent.where(hot)), KEY).unionByName(
        lines.join(sized(frequent.where(~hot)), KEY)
    )
    return found.where("id <> keep_id").select("id", "text_hash", "position")


def without_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_length: int = 20, least_documents: int = 3
) -> DataFrame:
    """Every document without the lines that it shares with others.

    A line's key is the line without white space at its ends and with A-Z in lower case.  Keys of
    at least ``least_length`` characters found in at least ``least_documents`` documents lose all
    their lines except in the document with the largest id.  Returns id, n_lines (before
    dropping), n_dropped, kept (the text that remains).  A null text counts as empty, which
    is one empty line.  Rows that repeat an id count as one document.  Ids are whole numbers;
    other columns are ignored, and an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lines = stored(hashed_lines(texts, least_length), "line-hashes")
    dropped = stored(dropped_lines(lines, least_documents), "line-dropped")
    marks = dropped.groupBy("id", "text_hash").agg(F.collect_set("position").alias("dropped"))
    marked = texts.withColumn("text_hash", F.xxhash64("text")).join(marks, ["id", "text_hash"], "left").select(
        "id", F.split("text", "\n", -1).alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"), "text"
    )
    left = F.array_join(F.filter("lines", lambda _, at: ~F.array_contains("dropped", at)), "\n")
    return marked.select(
        F.col("id").alias(id_col), F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.when(F.size("dropped") == 0, F.col("text")).otherwise(left).alias("kept"),
    )
