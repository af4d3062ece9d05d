"""Chat conversations as training text with a loss mask, in Spark expressions only.

Every conversation becomes one text. Adjacent turns of one role share a block::

    <|user|>first text<|+|>second text</s><|assistant|>answer</s>

Control strings inside a text or role are broken up with a backslash, and backslashes are
doubled, so a text can never open or close a turn and every text can be read back exactly.
The formatted text is kept in segments, each with or without loss: the loss falls on the
assistant's texts alone, not on markers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strings that a model's tokenizer or this template may treat as control tokens.
CONTROL_STRINGS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|", "|>"]
OPEN, NAMED, NEXT, CLOSE = "<|", "|>", "<|+|>", "</s>"
TRAINED_ROLE = "assistant"

_CONTROL_START = "|".join(
    "(?<=" + "".join(f"\\{c}" if not c.isalnum() else c for c in s[:1]) + ")(?="
    + "".join(f"\\{c}" if not c.isalnum() else c for c in s[1:]) + ")" for s in CONTROL_STRINGS)


def escape(text: Column) -> Column:
    """``text`` without any control string, so that :func:`unescape` gives it back."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL_START, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, segments)`` for every conversation of ``turns(conv_id, turn, role, text)``.

    ``segments`` is an array of ``(text, loss)``; joined, the texts are the formatted
    conversation. Turns are ordered by ``turn`` (null first), ties by role and text; repeated
    rows are repeated turns. A null text or role counts as empty. Rows without ``conv_id``
    form one conversation. Other columns are ignored; no rows give no conversations.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    starts = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (i == 1) | (
        F.element_at("turns", i)["role"] != F.element_at("turns", F.greatest(i - 1, F.lit(1)))["role"]))
    merged = sorted_turns.withColumn("starts", starts).withColumn("blocks", F.transform(
        "starts", lambda start, k: F.struct(
            F.element_at("turns", start)["role"].alias("role"),
            F.transform(F.slice("turns", start, F.coalesce(
                F.get("starts", k + 1), F.size("turns") + 1) - start), lambda t: t["text"]).alias("texts"))))
    return merged.select("conv_id", F.flatten(F.transform("blocks", _segments)).alias("segments"))


def _segments(block: Column) -> Column:
    """A block's segments: markers without loss, texts with loss where the role is trained."""
    def segment(text, loss):
        return F.struct(text.alias("text"), loss.alias("loss"))

    trained = block["role"] == TRAINED_ROLE
    texts = F.flatten(F.transform(block["texts"], lambda text, i: F.array(
        segment(F.when(i == 0, F.concat(F.lit(OPEN), escape(block["role"]), F.lit(NAMED)))
                .otherwise(F.lit(NEXT)), F.lit(False)),
        segment(escape(text), trained))))
    return F.concat(texts, F.array(segment(F.lit(CLOSE), F.lit(False))))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """The original texts that carry loss, joined in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")


def parse_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation, as they were before merging."""
    blocks = F.filter(F.split(formatted, CLOSE), lambda b: b != "")

    def turns(block):
        named = F.instr(block, NAMED)
        role = unescape(F.substring(block, F.lit(len(OPEN) + 1), named - len(OPEN) - 1))
        texts = F.split(F.substring(block, named + len(NAMED), F.length(block)), r"<\|\+\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and report, from the formatted text, what each one holds."""
    texts = format_conversations(turns).select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"),
        loss_text(F.col("segments")).alias("loss"))
    read = texts.withColumn("turns", parse_turns(F.col("formatted")))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
