"""Conversations of typed content parts as one training text each.

A turn's content is a list of parts: text, image, audio or document. Text is written out; each
other part becomes a numbered placeholder, and its reference and token count are recorded beside
the text. Control strings all start with ``<|``, and that pair never survives in a text as it is,
so a formatted conversation can be taken apart again without loss. All of it is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
PART = "struct<type:string,text:string,uri:string,units:double>"
#: Tokens that a model takes for an image tile, a second of audio and a page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 700}


def escape(text: str | Column) -> Column:
    """Break up every ``<|`` with a backslash; one that is broken up already gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str | Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def text_content(text: str | Column) -> Column:
    """Content of a single text part; null counts as empty."""
    part = F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).cast("string").alias("uri"),
                    F.lit(None).cast("double").alias("units"))
    return F.array(part).cast(f"array<{PART}>")


def flatten_parts(content: str | Column, tokens_per_unit: dict[str, int] = TOKENS_PER_UNIT) -> tuple[Column, Column]:
    """Visit the parts in order: the text with placeholders, and the attachments with their token counts.

    A part of an unknown type is an attachment that takes no tokens. Null parts are skipped.
    """
    parts = F.filter(F.coalesce(content, F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull())
    is_text = lambda p: F.coalesce(p["type"], F.lit("text")) == "text"
    text = F.array_join(F.transform(parts, lambda p, i: F.when(is_text(p), escape(F.coalesce(p["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<|"), escape(p["type"]), F.lit(":"), i, F.lit("|>")))), "")
    rate = F.create_map(*[F.lit(x) for pair in tokens_per_unit.items() for x in pair])
    attached = F.transform(F.filter(F.transform(parts, lambda p, i: F.struct(i.alias("part"), p.alias("p"))), lambda x: ~is_text(x["p"])),
                           lambda x: F.struct(x["part"].alias("part"), x["p"]["type"].alias("type"), x["p"]["uri"].alias("uri"),
                                              F.ceil(F.coalesce(x["p"]["units"] * F.get(F.map_values(F.map_filter(
                                                  rate, lambda k, _: k == x["p"]["type"])), F.lit(0)), F.lit(0.0))).alias("tokens")))
    return text, attached


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 content_col: str = "content", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``id_col, formatted, loss_spans, attachments, attachment_tokens``.

    ``loss_spans`` are the start (from 0) and length, in code points of ``formatted``, of what the
    model learns to say: the content of each turn of ``trained_role``. An attachment's ``turn`` counts
    from 0 and its ``part`` is the number in its placeholder. Turns are taken in order of
    ``turn_col``, equal ones by role and text; repeated rows are repeated turns. Null roles and
    contents are empty; rows of a null id form one conversation. Other columns are ignored.
    """
    text, attached = flatten_parts(content_col)
    pieces = turns.select(F.col(id_col).alias("_id"), F.col(turn_col).alias("_turn"), F.coalesce(role_col, F.lit("")).alias("_role"),
                          text.alias("_text"), attached.alias("_attached"))
    pieces = (pieces.withColumn("_head", F.concat(F.lit(TURN), escape("_role"), F.lit(SAYS)))
              .withColumn("_length", F.length("_head") + F.length("_text") + len(END)))
    order = Window.partitionBy("_id").orderBy("_turn", "_role", "_text")
    placed = (pieces.withColumn("_n", F.row_number().over(order) - 1)
              .withColumn("_end", F.sum("_length").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    turn = F.struct("_n", F.concat("_head", "_text", F.lit(END)).alias("said"),
                    (F.col("_end") - len(END) - F.length("_text")).alias("start"), F.length("_text").cast("long").alias("length"),
                    (F.col("_role") == trained_role).alias("trained"), "_attached")
    whole = placed.groupBy("_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    spans = F.transform(F.filter("_turns", lambda t: t["trained"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    files = F.flatten(F.transform("_turns", lambda t: F.transform(t["_attached"], lambda a: F.struct(
        t["_n"].alias("turn"), a["part"].alias("part"), a["type"].alias("type"), a["uri"].alias("uri"), a["tokens"].alias("tokens")))))
    return (whole.select(F.col("_id").alias(id_col), F.array_join(F.transform("_turns", lambda t: t["said"]), "").alias("formatted"),
                         spans.alias("loss_spans"), files.alias("attachments"))
            .withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])))


def read_chats(formatted: str | Column = "formatted") -> Column:
    """Take a formatted conversation apart: an array of ``role`` and ``text``, as they were before escaping."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: F.endswith(t, F.lit(END)))
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, SAYS, 1)).alias("role"),
        unescape(F.substring(t, F.length(F.substring_index(t, SAYS, 1)) + len(SAYS) + 1,
                             F.length(t) - F.length(F.substring_index(t, SAYS, 1)) - len(SAYS) - len(END))).alias("text")))


def loss_text(formatted: str | Column = "formatted", spans: str | Column = "loss_spans") -> Column:
    """All text under the loss mask, as it was before escaping, with nothing between."""
    whole = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(whole, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
