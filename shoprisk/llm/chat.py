"""Conversations as training text, with a mask of what a model should learn to say.

Turns of one role in a row become one message.  A message looks like this, with a mark
between the texts of the turns that it joins:

    <|user|>first turn<|and|>second turn<|end|>

Text that looks like a mark gets one more backslash after its ``<``, so ``<|end|>`` in a turn
is written ``<\\|end|>``; a role does the same before its ``>``.  Nothing else changes, and taking the backslash away gives the turn
back.  Everything is built-in Spark expressions over one row per conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .running import bind, with_running

_AND, _END = "<|and|>", "<|end|>\n"
LEARNED_ROLE = "assistant"
BLOCK_CHARS = 1024  # a place in a text is found by counting from its block's start, not from the text's


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _messages(turns: Column) -> Column:
    """Join the texts of neighbouring turns that have the same role: cut where the role changes."""
    role = F.transform(turns, lambda turn: turn["role"])
    earlier = F.slice(F.concat(F.array(F.lit(None).cast("string")), role), F.lit(1), F.size(turns))
    changes = F.transform(F.arrays_zip(role.alias("role"), earlier.alias("earlier")),
                          lambda turn, i: F.when(~turn["role"].eqNullSafe(turn["earlier"]), i))
    starts = F.array_compact(changes)
    ends = F.concat(F.slice(starts, F.lit(2), F.size(starts)), F.array(F.size(turns)))
    return F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda own: F.struct(
        F.get(turns, own["start"])["role"].alias("role"),
        F.transform(F.slice(turns, own["start"] + 1, own["end"] - own["start"]), lambda turn: turn["text"]).alias("texts")))


def _pieces(message: Column) -> Column:
    """A message as pieces of text, each with whether a model should learn it."""
    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    texts = F.transform(message["texts"], lambda text, i: F.array(
        piece(F.when(i == 0, F.concat(F.lit("<|"), message["role"], F.lit("|>"))).otherwise(_AND), F.lit(False)),
        piece(text, message["role"] == LEARNED_ROLE)))
    return F.concat(F.flatten(texts), F.array(piece(F.lit(_END), F.lit(False))))


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, learned) for each conversation of ``turns`` (conv_id, turn, role, text).

    ``learned`` lists the parts of ``formatted`` under the loss mask, as the place of their
    first character, from 1, and their length: the assistant's texts without any marks.

    Turns are in the order of ``turn``, those without one last, ties by role and text; repeated
    rows are turns of their own.  A null role or text is empty.  Rows without ``conv_id`` belong
    to no conversation and are left out.  A conversation has to fit in one row.
    """
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNull().alias("late"), "turn",
                    F.regexp_replace(role, r"\|(\\*+)>", r"|\\$1>").alias("role"), text.alias("text"))
    listed = (turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
              .agg(F.array_sort(F.collect_list(turn)).alias("turns")))
    cut = (listed.select("conv_id", _messages(F.col("turns")).alias("messages"))
           .select("conv_id", F.flatten(F.transform("messages", _pieces)).alias("pieces")))
    cut = with_running(cut.withColumn("lengths", F.transform("pieces", lambda piece: F.length(piece["text"]))),
                       {"before": "lengths"}, 0, lambda a, b: a + b)
    placed = F.arrays_zip(F.col("pieces.learned").alias("learned"), F.col("lengths").alias("length"), F.col("before").alias("before"))
    return cut.select("conv_id", F.array_join("pieces.text", "").alias("formatted"),
                      F.transform(F.filter(placed, lambda p: p["learned"]), lambda p: F.struct(
                          (p["before"] + 1).alias("at"), p["length"].alias("length"))).alias("learned"))


def _role(message: Column) -> Column:
    return F.regexp_replace(unescape(F.regexp_extract(message, r"(?s)\A<\|(.*?)\|>", 1)), r"\|\\(\\*+)>", "|$1>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Add to the table that ``format_conversations`` gives what is read back from it: ``turns``
    as role and text, and ``learned_text``, all text under the loss mask, unescaped."""
    messages = F.transform(
        F.slice(F.split("formatted", r"<\|end\|>\n"), 1, F.size(F.split("formatted", r"<\|end\|>\n")) - 1),
        lambda m: F.struct(_role(m).alias("role"), F.split(F.regexp_replace(m, r"(?s)\A<\|.*?\|>", ""), r"<\|and\|>").alias("texts")))
    turns = F.flatten(F.transform(messages, lambda m: F.transform(
        m["texts"], lambda text: F.struct(m["role"].alias("role"), unescape(text).alias("text")))))

    def learned(blocks: Column) -> Column:
        """The parts under the mask, each cut from the few blocks that it lies in."""
        def cut(part: Column) -> Column:
            first = F.floor((part["at"] - 1) / BLOCK_CHARS).cast("int")
            last = F.floor((part["at"] + part["length"] - 1) / BLOCK_CHARS).cast("int")
            return F.substr(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""), part["at"] - first * BLOCK_CHARS, part["length"])
        return F.transform("learned", lambda part: unescape(cut(part)))

    blocks = F.regexp_extract_all("formatted", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    return formatted.select("*", turns.alias("turns"), F.array_join(bind(blocks, learned), "").alias("learned_text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and describe what was read: number and hash of the
    turns, length and hash of the text under the loss mask, and the length of the whole."""
    read = read_conversations(format_conversations(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned_text").cast("long").alias("loss_chars"),
                       F.sha2("learned_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
