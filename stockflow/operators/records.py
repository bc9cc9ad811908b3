"""Record-level operators: decode topic records, give them a status, drop replays.

A decoded record has the columns

``topic, partition, offset, timestamp, city, product, qty, has_value``

where ``qty`` is the value's number (a change, a stock amount or a running
total, depending on the topic) and ``has_value`` is false for a tombstone.
``city`` and ``product`` are null together when the key does not decode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.json_codec import (
    KEY_FIELDS,
    canonical_int_text,
    canonical_key,
    closes_object,
    exact_numbers,
    json_string_member,
    parse_object,
    single_object,
    utf8_text,
    whole_int32,
)

KEY = ["city", "product"]
RECORD_ID = ["topic", "partition", "offset"]

# Decode statuses, from the first failing check to a clean record.
BAD_KEY = "bad_key"
TOMBSTONE = "tombstone"
BAD_VALUE = "bad_value"
OK = "ok"

# Value member holding the number, per topic table.
CHANGE_MEMBER = "change"
AMOUNT_MEMBER = "amount"


def decode_records(records: DataFrame, member: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode raw topic records into typed rows (see module docstring).

    ``keep`` names raw columns (such as ``key`` and ``value``) to pass through.

    Texts in the canonical shape (``{"city":"C","product":"P"}``,
    ``{"change":N}``) are read with string functions; only the others go
    through the strict JSON parse.  The work is staged in separate
    projections (text, fast path, parse, pick the object, read the members)
    so that each text is parsed at most once; Catalyst keeps projections
    apart when merging them would repeat an expensive expression.
    """
    ids = ["topic", "partition", "offset", "timestamp", *keep]
    texts = records.select(
        *ids, utf8_text("key").alias("_kt"), utf8_text("value").alias("_vt"),
        F.col("value").isNotNull().alias("has_value"),
    )
    fast = texts.select(
        *ids, "has_value", "_kt", "_vt",
        canonical_key(F.col("_kt")).alias("_kf"),
        canonical_int_text(F.col("_vt"), member).alias("_vf"),
    )
    slow_key = F.col("_kf").isNull()
    slow_value = F.col("_vf").isNull()
    texts = fast.select(
        *ids, "has_value", "_kf", "_vf",
        F.when(slow_key, F.col("_kt")).alias("_kt"), F.when(slow_value, exact_numbers(F.col("_vt"))).alias("_vt"),
    )
    parsed = texts.select(
        *ids, "has_value", "_kf", "_vf",
        parse_object(F.col("_kt"), KEY_FIELDS).alias("_kp"), closes_object(F.col("_kt")).alias("_kc"),
        parse_object(F.col("_vt"), {member: "string"}).alias("_vp"), closes_object(F.col("_vt")).alias("_vc"),
    )
    members = parsed.select(
        *ids, "has_value", "_kf", "_vf",
        single_object(F.col("_kp"), F.col("_kc")).alias("_ko"),
        single_object(F.col("_vp"), F.col("_vc"))[member].alias("_vn"),
    )
    city = F.coalesce(F.col("_kf.city"), json_string_member(F.col("_ko.city")))
    product = F.coalesce(F.col("_kf.product"), json_string_member(F.col("_ko.product")))
    key_ok = city.isNotNull() & product.isNotNull()
    typed = F.struct(
        F.when(key_ok, city).alias("city"),
        F.when(key_ok, product).alias("product"),
        F.coalesce(F.col("_vf").try_cast("int"), whole_int32(F.col("_vn"))).alias("qty"),
        F.col("has_value"),
    )
    # One output row per record through ``inline``: a later filter on the
    # decoded columns stops here instead of being pushed below the parse,
    # where it would repeat the whole decode.
    return members.select(*ids, F.inline(F.array(typed)))


def unique_records(decoded: DataFrame) -> DataFrame:
    """Collapse replayed deliveries: rows of one (partition, offset) are copies.

    Copies are identical, so their decoded columns are identical too and a
    hash distinct over the (narrow) decoded columns keeps one of each.  The
    shuffle spreads a hot key over many tasks because the offset is part of
    the hash.
    """
    return decoded.distinct()


def record_status(city: Column, has_value: Column, qty: Column) -> Column:
    """``bad_key``, ``tombstone``, ``bad_value`` or ``ok``, in that order of checks."""
    return (
        F.when(city.isNull(), F.lit(BAD_KEY))
        .when(~has_value, F.lit(TOMBSTONE))
        .when(qty.isNull(), F.lit(BAD_VALUE))
        .otherwise(F.lit(OK))
    )


def accepted(status: Column, read_as_table: bool) -> Column:
    """Whether a record takes part in results.

    A stream of deltas accepts only ``ok`` records.  A topic read as a table
    also accepts tombstones and undecodable values, because they delete the
    key's earlier value.
    """
    if read_as_table:
        return status != F.lit(BAD_KEY)
    return status == F.lit(OK)


def with_status(decoded: DataFrame, read_as_table: bool) -> DataFrame:
    """Add ``status`` and ``accepted`` columns to decoded records."""
    status = record_status(F.col("city"), F.col("has_value"), F.col("qty"))
    return decoded.withColumn("status", status).withColumn(
        "accepted", accepted(F.col("status"), read_as_table)
    )


def valid_changes(decoded: DataFrame) -> DataFrame:
    """Records that count as deltas: a decodable key and a decodable number."""
    return decoded.where(F.col("city").isNotNull() & F.col("qty").isNotNull())


def keyed_records(decoded: DataFrame) -> DataFrame:
    """Records with a decodable key; for a table topic a null ``qty`` deletes."""
    return decoded.where(F.col("city").isNotNull())
