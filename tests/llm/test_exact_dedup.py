"""Exact deduplication of documents stored in several files."""

from __future__ import annotations

from pathlib import Path

import pytest

from stockflow.llm.exact_dedup import exact_duplicates, file_of, in_files

SCHEMA = "doc_id long, text string"


@pytest.fixture
def folder(spark, tmp_path) -> str:
    """One file with a copy of a text, one with the text itself, one with a text of its own.

    The id 2 occurs twice, with two texts.
    """
    for rows in ([(1, "same"), (2, None)], [(3, "same"), (2, "")], [(4, "other"), (2, "second")]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    return str(tmp_path / "docs")


def test_copies_in_different_files_are_found(spark, folder):
    got = exact_duplicates(spark.read.schema(SCHEMA).parquet(folder))
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got.collect()) == [
        (1, 3, 2, False), (2, 2, 1, True), (2, 2, 2, True), (2, 2, 2, True), (3, 3, 2, True), (4, 4, 1, True),
    ]


def test_only_named_files_are_read(spark, folder):
    docs = spark.read.schema(SCHEMA).parquet(folder)
    files = {r.doc_id: r.file for r in docs.where("doc_id <> 2").select("doc_id", file_of(docs).alias("file")).collect()}
    # Deliberately corrupted, so that reading this file fails.
    Path(files[4].removeprefix("file:").replace("///", "/")).write_bytes(b"not a Parquet file")
    assert {r.doc_id for r in in_files(docs, [files[1], files[3]]).collect()} == {1, 2, 3}
    with pytest.raises(Exception, match="FAILED_READ_FILE|Parquet"):
        docs.collect()


def test_rows_from_elsewhere_have_no_file(spark):
    docs = spark.createDataFrame([(1, "a")], SCHEMA)
    assert docs.select(file_of(docs)).first()[0] == ""
    assert in_files(docs, [""]).count() == 1
