"""From raw documents to packed training sequences, in stages that each build on the last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.llm import queries, stages
from stockflow.llm.tables import stored

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("exact_dedup", stages.drop_exact_copies),
    ("near_dedup", stages.drop_near_copies),
    ("source_mix", stages.mix),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents; each one's result is stored before the next reads it."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
