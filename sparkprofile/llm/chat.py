"""Chat transcripts as training examples, one for every assistant turn.

Each assistant turn becomes an example of its own: all turns before it are the
context, and only its text is trainable. Turns after the last reply would be in
no example; they form one with no trainable text, so the examples hold every
turn of a conversation.

A turn is written ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and
a line feed. Within texts and roles, a backslash is put into every ``<|`` (and
one more where backslashes already stand between), so no text can contain a
control string, and taking one backslash out again gives the text back.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_START, _END = "<|im_start|>", "<|im_end|>\n"
_LINE_BREAK = "<|line|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _written(turn: Column) -> Column:
    role = F.replace(escaped(turn["role"]), F.lit("\n"), F.lit(_LINE_BREAK))
    return F.concat(F.lit(_START), role, F.lit("\n"), escaped(turn["text"]), F.lit(_END))


def chat_examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, target, formatted, loss_start, loss_length) for rows by turn (conv_id, turn, role, text).

    ``target`` is the place of the reply in its conversation, from 0, and null for
    the example that holds the turns after the last reply. The trainable text is
    the ``loss_length`` code points of ``formatted`` from ``loss_start`` (from 0).

    Turns are ordered by turn (null last), role and text; repeated rows are turns
    of their own. Null role or text is empty; rows without conv_id form one
    conversation. Other columns are ignored.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("last"), F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = (
        conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn("written", F.transform("turns", _written))
    )
    replies = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: F.get("turns", i)["role"] == "assistant")
    open_end = F.element_at("turns", -1)["role"] != "assistant"
    targets = F.concat("replies", F.when(open_end, F.array(F.lit(-1))).otherwise(F.array().cast("array<int>")))
    text = escaped(F.get("turns", F.col("at"))["text"])
    return (
        turns.withColumn("replies", replies)
        .withColumn("at", F.explode(targets))
        .withColumn("reply", F.col("at") >= 0)
        .withColumn("n", F.when(F.col("reply"), F.col("at") + 1).otherwise(F.size("turns")))
        .withColumn("formatted", F.array_join(F.slice("written", F.lit(1), F.col("n")), ""))
        .withColumn("loss_length", F.when(F.col("reply"), F.length(text)).otherwise(0).cast("long"))
        .select(
            "conv_id",
            F.when(F.col("reply"), F.col("at")).alias("target"),
            "formatted",
            F.when(F.col("reply"), F.length("formatted") - F.col("loss_length") - len(_END)).otherwise(0).cast("long").alias("loss_start"),
            "loss_length",
        )
    )


def read_back(examples: DataFrame) -> DataFrame:
    """(conv_id, turns, trained, formatted_chars): conversations as the examples hold them.

    ``turns`` are (role, text) of the longest example, ``trained`` is all
    trainable text in order, and ``formatted_chars`` the length of all examples.
    """
    loss = F.expr("substring(formatted, cast(loss_start as int) + 1, cast(loss_length as int))")
    longest = F.max(F.struct(F.length("formatted").alias("n"), "formatted"))["formatted"]
    part = F.struct(F.coalesce("target", F.lit(2**31 - 1)).alias("target"), unescaped(loss).alias("text"))
    role_and_text = lambda written: F.struct(
        unescaped(F.replace(F.substring_index(written, "\n", 1), F.lit(_LINE_BREAK), F.lit("\n"))).alias("role"),
        unescaped(F.substring(written, F.instr(written, "\n") + 1, F.length(written))).alias("text"),
    )
    turns = F.transform(
        F.filter(F.split("longest", r"<\|im_end\|>\n"), lambda w: w != ""),
        lambda w: role_and_text(F.substring(w, F.lit(len(_START) + 1), F.length(w))),
    )
    return (
        examples.groupBy("conv_id").agg(
            longest.alias("longest"), F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum(F.length("formatted")).cast("long").alias("formatted_chars"),
        )
        .select(
            "conv_id", turns.alias("turns"), F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("trained"), "formatted_chars"
        )
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Check sums of every conversation as read back from its examples: all turns, and the trainable text."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(chat_examples(conversations)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
