"""Training examples from chats: one for every assistant turn.

Each turn is written as ``<|role|>text</s>``.  The example of an assistant turn
holds all turns up to its end, and only the reply itself is trainable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Strings with a meaning in chat templates: <| |> <s> </s> [INST] [/INST]
_REST = {"<": r"(?:\||/?s>)", r"\[": r"/?INST\]", r"\|": ">"}


def _pattern(backslashes: str) -> str:
    return "|".join(f"{first}(?={backslashes}{rest})" for first, rest in _REST.items())


def escape_controls(text: Column) -> Column:
    r"""Break up control strings with a backslash after their first character.

    A control string that already holds backslashes there gets one more, which
    keeps the change reversible.
    """
    return F.regexp_replace(text, f"({_pattern(r'\\*')})", r"$1\\")


def unescape_controls(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_pattern(r'\\+')})\\", "$1")


def format_examples(conversations: DataFrame) -> DataFrame:
    """One row for each assistant turn: ``conv_id``, ``turn``, ``text``, ``reply_start``, ``reply_end`` and ``complete``.

    ``text`` holds all turns up to the end of this one.  The reply stands
    between the two positions (in characters, end exclusive), and all text
    before it is context.  ``complete`` marks the example that holds the whole
    conversation.  Where turns follow the last reply, or there is no reply,
    that is one more row with all turns, without ``turn`` and positions.

    Turns are ordered by turn number; rows without one come first, and equal
    numbers are ordered by role and text.  Repeated rows stay.  A null role or
    text counts as empty.  An empty table gives no rows.
    """
    turns = conversations.select(
        "conv_id",
        "turn",
        (F.coalesce("role", F.lit("")) == "assistant").alias("trainable"),
        F.concat(F.lit("<|"), escape_controls(F.coalesce("role", F.lit(""))), F.lit("|>")).alias("head"),
        F.concat(escape_controls(F.coalesce("text", F.lit(""))), F.lit("</s>")).alias("body"),
    ).withColumn("size", F.char_length("head") + F.char_length("body"))
    so_far = Window.partitionBy("conv_id").orderBy("turn", "head", "body").rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumn("end", F.sum("size").over(so_far).cast("int"))
    whole = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("end", "head", "body"))).alias("turns"),
        F.collect_list(F.when(F.col("trainable"), F.struct("end", "turn", (F.col("end") - F.char_length("body")).alias("reply_start")))).alias("replies"),
        F.max("end").alias("size"),
    )
    rest = F.array(F.struct(F.col("size").alias("end"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit(None).cast("int").alias("reply_start")))
    answered = F.exists("replies", lambda r: r["end"] == F.col("size"))
    each = whole.select(
        "conv_id",
        "size",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"])), "").alias("transcript"),
        F.explode(F.when(answered, F.col("replies")).otherwise(F.concat("replies", rest))).alias("example"),
    )
    return each.select(
        "conv_id",
        "example.turn",
        F.substring("transcript", F.lit(1), F.col("example.end")).alias("text"),
        "example.reply_start",
        F.when(F.col("example.reply_start").isNotNull(), F.col("example.end") - len("</s>")).alias("reply_end"),
        (F.col("example.end") == F.col("size")).alias("complete"),
    )


def example_digests(examples: DataFrame) -> DataFrame:
    """Read examples back and describe what each conversation holds.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    feed; ``loss_chars`` and ``loss_sha256`` cover the trainable text of all
    examples in order, and ``formatted_chars`` is the length of the longest one.
    """
    turns = F.filter(F.split("transcript", "</s>"), lambda t: t != "")
    role = lambda t: F.substring_index(F.substring(t, 3, 2**31 - 1), "|>", 1)
    text = lambda t: F.substring(t, F.locate("|>", t, 3) + 2, F.lit(2**31 - 1))
    line = lambda t: F.concat(unescape_controls(role(t)), F.lit("\n"), unescape_controls(text(t)), F.lit("\n"))
    reply = unescape_controls(F.substring("text", F.col("reply_start") + 1, F.col("reply_end") - F.col("reply_start")))
    # Of all examples, only the one with the whole conversation is kept as a text.
    read = examples.select("conv_id", F.when(F.col("complete"), F.col("text")).alias("transcript"), "reply_start", reply.alias("reply"))
    whole = read.groupBy("conv_id").agg(
        F.max("transcript").alias("transcript"),
        F.array_sort(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("reply_start", "reply")))).alias("replies"),
    )
    return whole.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, line), ""), 256).alias("turns_sha256"),
        F.array_join("replies.reply", "").alias("loss"),
        F.char_length("transcript").cast("long").alias("formatted_chars"),
        F.size("replies").cast("long").alias("n_examples"),
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
