"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A change adds a document's counts, takes them away, or does both with the old and new counts of a
revised document.  Each batch of changes is summed by group and committed as a folder
of its own, which appears whole or not at all; a batch that is committed again changes nothing.
Totals are sums over the committed batches, so no document is ever counted anew.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.packing import token_bytes
from stockflow.sources.sink import path_exists, rename_path

GROUP = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, source, lang, tokenizer, tokens) for every document; a null text has no tokens.

    The tokenizer's version is the name of its file.  Rows that repeat an id are counted each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                tokens = [len(ids) // 4 for ids in token_bytes(list(part["text"]), tokenizer)]
                yield part.drop(columns="text").assign(tokens=tokens)

    version = os.path.basename(tokenizer_file).rpartition(".")[0]
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), "source", "lang",
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    counted = texts.mapInPandas(count, "id long, source string, lang string, tokens long")
    return counted.select("id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def inserted(counts: DataFrame) -> DataFrame:
    return counts.select(*GROUP, F.lit(1).cast("long").alias("docs"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    return counts.select(*GROUP, F.lit(-1).cast("long").alias("docs"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents whose counts were ``before`` and are now ``after``."""
    return deleted(before).unionByName(inserted(after))


def commit(changes: DataFrame, folder: str, batch: str) -> bool:
    """Commit a batch of changes under its name; false if it was committed before."""
    spark, final = changes.sparkSession, f"{folder}/batch-{batch}"
    if path_exists(spark, final):
        return False
    staging = f"{folder}/_staging/{batch}-{uuid.uuid4().hex}"
    changes.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).write.parquet(staging)
    return rename_path(spark, staging, final)


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of every group that still has documents; null is a group of its own."""
    changes = spark.read.schema(
        "source string, lang string, tokenizer string, docs long, tokens long"
    ).parquet(f"{folder}/batch-*")
    return changes.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs <> 0")
