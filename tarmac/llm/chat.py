"""Format conversations with text, image, audio and document parts for chat training.

A turn's content is a list of typed parts. Each part is visited in order: text is escaped, and any
other part becomes a placeholder while its reference and its token count are recorded. Turns are
framed by control strings that all start with ``<|``. Escaping puts a backslash behind every ``<``
and ``[``, so no control string, of this template or of another that uses such brackets, can come
from a text, and taking the backslashes out restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PART_TYPE = "array<struct<type:string,text:string,ref:string,units:int>>"
# Tokens that a placeholder stands for, per image tile, second of audio and document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<"), F.lit("<\\")), F.lit("["), F.lit("[\\"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<")), F.lit("[\\"), F.lit("["))


def text_part(text: Column) -> Column:
    """A content list that holds one text."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), nothing.alias("ref"), nothing.alias("units"))).cast(PART_TYPE)


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _visit(part: Column) -> Column:
    """What a part puts into the formatted text."""
    placeholder = F.lit("<|document|>")
    for kind in TOKENS_PER_UNIT:
        placeholder = F.when(part["type"] == kind, f"<|{kind}|>").otherwise(placeholder)
    return F.when(_is_text(part), escape(F.coalesce(part["text"], F.lit("")))).otherwise(placeholder)


def _attachment(part: Column) -> Column:
    """The reference and token count of a part that is not text; one unit if it states none."""
    per_unit = F.lit(TOKENS_PER_UNIT["document"])
    for kind, tokens in TOKENS_PER_UNIT.items():
        per_unit = F.when(part["type"] == kind, tokens).otherwise(per_unit)
    return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), (per_unit * F.coalesce(part["units"], F.lit(1))).cast("long").alias("tokens"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, parts).

    ``formatted`` is the training text; ``loss_spans`` are the (start, length) stretches of it, in
    characters from 0, that hold what the assistant says; ``attachments`` lists (type, ref, tokens)
    in the order of their placeholders, and ``attachment_tokens`` sums their tokens.

    Turns are ordered by number, nulls first, and rows of one number by role and content. Missing
    parts, texts and roles count as empty, parts of an unknown type as documents. Repeated rows
    are repeated turns. Other columns are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(TURN), escape(role), F.lit(TEXT))
    parts = F.coalesce("parts", F.array().cast(PART_TYPE))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), head.alias("head"),
        F.array_join(F.transform(parts, _visit), "").alias("content"),
        F.transform(F.filter(parts, lambda p: ~_is_text(p)), _attachment).alias("attachments"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content", F.to_json(F.struct("attachments")))
    length = F.length("head") + F.length("content") + len(END)
    start = F.coalesce(F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.length("head")
    placed = rows.select(
        "conv_id",
        F.struct(
            F.row_number().over(order).alias("nth"),
            F.concat("head", "content", F.lit(END)).alias("piece"),
            (F.col("role") == "assistant").alias("learned"),
            F.struct(start.alias("start"), F.length("content").cast("long").alias("length")).alias("span"),
            "attachments",
        ).alias("turn"),
    )
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    attachments = F.flatten("turns.attachments")
    return whole.select(
        "conv_id",
        F.array_join("turns.piece", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["span"]).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), placeholders left out."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda _, i: i > 0)

    def turn(piece: Column) -> Column:
        content = F.regexp_replace(F.substring_index(piece, TEXT, -1), r"<\|[a-z]+\|>", "")
        return F.struct(unescape(F.substring_index(piece, TEXT, 1)).alias("role"), unescape(content).alias("text"))

    return F.transform(pieces, turn)


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations and report, from the formatted text alone, what it holds.

    Per ``conv_id``: the number of turns, a SHA-256 of all roles and texts, the length and SHA-256
    of the text under the loss mask, and the length of the whole. Comparing the digests with
    those of the source shows that formatting loses nothing and trains on the right words.
    """
    out = format_conversations(conversations.withColumn("parts", text_part(F.col("text"))))
    turns = out.withColumn("said", read_turns(F.col("formatted")))
    learned = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    turns = turns.withColumn("learned", F.array_join(learned, ""))
    said = F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
