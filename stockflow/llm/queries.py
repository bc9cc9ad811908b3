"""The corpus operators applied to a folder that holds the corpus tables as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import (
    bit_slices,
    chat,
    exact_dedup,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    ranked_search,
    repeats,
    severity,
    sharding,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 16 shards whose row counts differ by one at most."""
    return sharding.shard_rows(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document of identical text that stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    return mixing.mix_sources(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "blocks", "shard_words"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as examples and describe them by what the examples say when read back."""
    reply = chat.read_reply(F.col("text"), F.col("loss_start"), F.col("loss_length"))
    read = chat.prefix_examples(turns).select(
        "conv_id", F.length("text").cast("long").alias("chars"),
        F.when(F.col("is_last"), F.col("text")).alias("whole"),
        F.when(F.col("loss_length") > 0, F.struct("example", reply.alias("reply"))).alias("trained"),
    )
    lines = F.transform(
        chat.read_turns(F.col("whole")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    trained = F.array_join(F.transform(F.sort_array("trained"), lambda t: t["reply"]), "")
    return (
        read.groupBy("conv_id").agg(
            F.max("whole").alias("whole"), F.collect_list("trained").alias("trained"), F.sum("chars").alias("chars")
        )
        .select("conv_id", lines.alias("lines"), trained.alias("trained"), "chars")
        .select(
            "conv_id", F.size("lines").cast("long").alias("n_turns"),
            F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
            F.col("chars").alias("formatted_chars"),
        )
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 percent of their four-word shingles."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"), shingle_words=4)


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in as few sequences of 2048 tokens as possible."""
    return packing.pack_documents(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity severity of every document, from a model of the labelled ones."""
    return severity.toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows with the highest inner product for every fiftieth embedding."""
    return bit_slices.top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that occur elsewhere."""
    return repeats.without_repeats(table(spark, data_dir, "documents")).drop("kept")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most, by their common terms."""
    return ranked_search.ranked_search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without long lines that three or more documents share."""
    left = line_dedup.without_shared_lines(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
