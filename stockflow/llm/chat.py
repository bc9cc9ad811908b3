r"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and
only that reply is trained on.  A turn is written as ``<s>[INST]role[/INST]text</s>``.
Control strings inside roles and texts get a backslash after their bracket (``</s>`` becomes
``<\/s>``, ``<\/s>`` becomes ``<\\/s>``), which reading takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NAMED, CLOSE = "<s>[INST]", "[/INST]", "</s>"
_TAIL = r"/?s>|/?INST\]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(?=\\*(?:{_TAIL}))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*(?:{_TAIL}))", "$1")


def prefix_examples(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per assistant turn: the formatted text up to its end, and where its reply starts.

    Returns id, example (from 0), n_turns (turns in the text), text, loss_start (characters
    before the reply), loss_length, is_last.  A loss mask covers exactly the reply's text.
    A conversation that doesn't end with a reply gets one more row with loss_length 0, so
    that no turn is lost; skip it when training.  Null roles and texts count as empty.  Turns
    are ordered by number (null first), then role, then text; repeated rows stay repeated.
    Rows with a null id form one conversation.  Other columns are ignored; an empty table gives
    no rows.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    marked = F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"),
        F.concat(F.lit(OPEN), escape(t["role"]), F.lit(NAMED)).alias("head"),
        escape(t["text"]).alias("body"),
    ))
    end = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"), F.lit(0).alias("body"), F.lit("").alias("role"))
    places = F.aggregate("turns", F.array(end), lambda done, t: F.concat(done, F.array(F.struct(
        (F.element_at(done, -1)["n"] + 1).alias("n"),
        (F.element_at(done, -1)["end"] + F.length(t["head"]) + F.length(t["body"]) + len(CLOSE)).alias("end"),
        F.length(t["body"]).alias("body"), t["role"].alias("role"),
    ))))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "")
    return (
        turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn("turns", marked)
        .select("id", whole.alias("whole"), F.size("turns").alias("n_all"), places.alias("places"))
        .withColumn("places", F.filter(
            "places", lambda p: (p["n"] > 0) & ((p["role"] == "assistant") | (p["n"] == F.col("n_all")))
        ))
        .select("id", "whole", "n_all", F.posexplode("places").alias("example", "place"))
        .select(
            F.col("id").alias(id_col), "example", F.col("place.n").alias("n_turns"),
            F.substring("whole", F.lit(1), F.col("place.end")).alias("text"),
            (F.col("place.end") - len(CLOSE) - F.col("place.body")).alias("loss_start"),
            F.when(F.col("place.role") == "assistant", F.col("place.body")).otherwise(0).alias("loss_length"),
            (F.col("place.n") == F.col("n_all")).alias("is_last"),
        )
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    parts = F.split(text, CLOSE)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part: F.struct(
        unescape(F.substring_index(F.substring(part, len(OPEN) + 1, 2**31 - 1), NAMED, 1)).alias("role"),
        unescape(F.substring(part, F.locate(NAMED, part) + len(NAMED), F.length(part))).alias("text"),
    ))


def read_reply(text: Column, start: Column, length: Column) -> Column:
    """The text under an example's loss mask, unescaped."""
    return unescape(F.substring(text, start + 1, length))
