"""Exact deduplication as a stream with disk-backed state.

Fingerprints of the documents arrive as a stream.  A keyed state in RocksDB keeps, for
every digest and without expiry, how often it was seen, the identifier of the document
that stays and the file that holds its text.  Whenever a digest is seen again, the full
bytes of the new text are compared with those of the document that stays; texts that
share a digest but differ are told apart by their bytes.  Only the files that hold such
texts are read again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tables import sized, stored
from stockflow.session import work_dir

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
KEPT = "keep_id long, group_size long, file string"
FILE = "_metadata.file_path"

#: The same result in SQL, for tables small enough to group by their texts.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def sha256_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def file_of(docs: DataFrame) -> Column:
    """The file that holds each row, or an empty text if ``docs`` isn't read straight from files."""
    try:
        return F.col(FILE) if docs.select(FILE).columns else F.lit("")
    except AnalysisException:
        return F.lit("")


def in_files(docs: DataFrame, files: list[str]) -> DataFrame:
    """The rows of ``docs`` in the named files; Spark skips all other files.  An empty name keeps all rows."""
    if "" in files:
        return docs
    return docs.where(F.col(FILE).isin(files) if files else F.lit(False))


def seen_digests(arrivals: DataFrame, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over the stored ``arrivals`` and return the state's last word per digest.

    Every batch writes the entries that it changed to a folder of its own, so a batch that
    is repeated after a failure replaces its own output.
    """
    spark = arrivals.sparkSession.newSession()
    for key in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        spark.conf.set(key, arrivals.sparkSession.conf.get(key))
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Between batches the state rests in the progress folder, not on the executors' disks.
    spark.conf.set("spark.sql.streaming.stateStore.unloadOnCommit", "true")
    reader = spark.readStream.schema(arrivals.schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = arrivals.inputFiles()[0].rpartition("/")[0]
    state = reader.parquet(source).groupBy("digest").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size"), F.max_by("file", "id").alias("file")
    )

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    state.writeStream.outputMode("update").foreachBatch(write).trigger(availableNow=True).option(
        "checkpointLocation", f"{folder}/progress"
    ).start().awaitTermination()
    changes = arrivals.sparkSession.read.schema(f"digest binary, {KEPT}").parquet(f"{folder}/changes")
    return changes.groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"),
        F.max_by("file", "group_size").alias("file"),
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    digest=sha256_digest, files_per_batch: int | None = None,
) -> DataFrame:
    """One row per document, naming the document of equal text that stays.

    Returns id, keep_id, group_size, kept, text_sha256.  The largest id of equal texts
    stays.  Texts are compared as they are; a null text counts as empty.  Other columns are
    ignored.  Ids are whole numbers; rows that repeat id and text are all marked kept.  An
    empty table gives no rows.  ``digest`` may be any function of the text.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    arrivals = stored(docs.select(
        F.col(id_col).cast("long").alias("id"), digest(text).alias("digest"),
        F.sha2(text, 256).alias("sha"), file_of(docs).alias("file"),
    ), "dedup-arrivals")
    if arrivals.isEmpty():
        known = arrivals.select("digest", F.col("id").alias("keep_id"), F.lit(1).alias("group_size"), "file")
    else:
        known = seen_digests(arrivals, work_dir(spark, "dedup-state"), files_per_batch)
    found = stored(arrivals.join(known.withColumnRenamed("file", "kept_file"), "digest"), "dedup-found")

    hits = found.where("group_size > 1 AND id < keep_id").select("id", "keep_id", "file", "kept_file")
    staying = hits.select(F.col("keep_id").alias("id"), "keep_id", F.col("kept_file").alias("file")).distinct()
    hits = stored(hits.drop("kept_file").unionByName(staying), "dedup-hits")
    # At most the names of the table's files, which Spark's driver lists for every scan.
    files = [row.file for row in hits.select("file").distinct().collect()]
    columns = F.col(id_col).cast("long").alias("id"), text.alias("text")
    again = in_files(docs, files).select(*columns).join(sized(hits.drop("file")), "id")
    kept = again.where("id = keep_id").select("keep_id", F.col("text").alias("kept_text")).dropDuplicates(["keep_id"])
    differ = stored(
        again.where("id < keep_id").join(kept, "keep_id").where("text <> kept_text").select("keep_id").distinct(),
        "dedup-differ",
    )
    result = found.select("id", "keep_id", "group_size", "sha")
    if not differ.isEmpty():
        mixed = found.join(differ, "keep_id", "left_semi").select("id")
        own = docs.select(*columns).join(mixed.distinct(), "id")
        groups = own.groupBy("text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        apart = own.join(groups, "text").select("id", "keep_id", "group_size", F.sha2("text", 256).alias("sha"))
        result = result.join(differ, "keep_id", "left_anti").select(*result.columns).unionByName(apart)
    return result.select(
        F.col("id").alias(id_col), "keep_id", F.col("group_size").cast("long"),
        (F.col("id") == F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256"),
    )
