"""Stages of the corpus pipeline: each takes documents and returns those it keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import exact_dedup, mixing, near_dedup, packing, queries, severity
from stockflow.llm.tables import TEXTS_PER_BATCH, sized, stored


def keep_ids(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """The documents whose ids aren't in ``dropped``."""
    ids = sized(stored(dropped.select("doc_id").distinct(), name, TEXTS_PER_BATCH))
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are expected to be toxic, judged by a model of the labelled ones."""
    judged = severity.toxicity(docs, queries.table(spark, sf_dir, "labels"))
    return keep_ids(docs, judged.where("rejected"), "toxic")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the largest id."""
    return keep_ids(docs, exact_dedup.exact_duplicates(docs).where("NOT kept"), "exact-copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 percent of their five-word shingles, keep the one with the smallest id."""
    return keep_ids(docs, near_dedup.near_duplicates(docs).where("NOT kept"), "near-copies")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut documents so that sources weigh 1, 2, 3, 1, 2, 3 and so on.

    A document taken 2.5 times gives two rows with its whole text and one with the first half.
    Documents without words take no room and stay.  Rows that repeat an id are all taken as often
    as one of them.
    """
    taken = stored(mixing.mix_sources(docs).groupBy("doc_id").agg(
        F.max(F.struct("size", "taken")).alias("_mix")).select("doc_id", "_mix.*"), "mix-taken")
    taken = taken.select("doc_id", F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    copies = F.when(F.col("_size") == 0, F.lit(1)).otherwise(F.ceil(F.col("_taken") / F.col("_size"))).cast("int")
    left = F.col("_taken") - F.col("_copy") * F.col("_size")
    text = F.when(left >= F.col("_size"), F.col("text")).otherwise(mixing.first_words(F.col("text"), left))
    return (
        docs.join(sized(taken.withColumn("_copies", copies)), "doc_id")
        .where("_copies > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
        .withColumn("text", text)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*docs.columns)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    return packing.pack_documents(docs)
