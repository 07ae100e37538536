"""Chat transcripts rebuilt from an event log and rendered for training.

The log has one row per event: ``conv_id``, ``seq`` (order within the
conversation), ``message`` (which message it belongs to), ``role``, ``kind`` and
``text``.  A ``delta`` appends to the message, an ``edit`` replaces what the message
holds so far, and a ``regenerate`` throws it away and starts again with its own
text.  Messages are folded first and conversations second, so the events of a
long conversation spread over its messages.

Every message is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``.  Inside roles
and texts a backslash is doubled and ``<|`` becomes ``<\\|``, so no text can open or
close a turn, and ``read_back`` restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """``text`` without control strings; ``unescaped`` restores it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def rebuilt_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text): each message after its last edit or regeneration and the deltas that follow.

    Equal events count once, since logs may deliver an event twice.  Events with
    the same ``seq`` apply in the order of kind and text.  A null text is empty, an
    unknown or null kind appends, a null role is empty, and a null conversation or
    message is one of its own.  The role is that of the message's last event.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    log = (events.groupBy("conv_id", "message")
           .agg(F.sort_array(F.collect_set(event)).alias("log")))
    fresh = F.coalesce(F.array_max(F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i))), F.lit(0))
    kept = F.slice("log", fresh + 1, F.size("log"))
    return log.select("conv_id", "message", F.element_at("log", -1)["role"].alias("role"),
                      F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text"))


def formatted_chats(events: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, n_turns, ``formatted`` and ``loss_spans``.

    ``loss_spans`` are (start, length) in bytes of the UTF-8 of ``formatted``: the
    escaped text of each assistant message, which is what a model trains on.
    Messages stand in the order of ``message``, null first.
    """
    turn = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    parts = rebuilt_messages(events).select("conv_id", "message", "role", turn.alias("head"), escaped(F.col("text")).alias("body"))
    message = F.struct("message", F.concat("head", "body", F.lit(END)).alias("rendered"),
                       F.octet_length("head").cast("long").alias("head"), F.octet_length("body").cast("long").alias("body"),
                       (F.col("role") == "assistant").alias("loss"))
    chats = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("turns"))
    tail = len(END)
    state = F.aggregate(
        "turns", F.struct(F.lit(0).cast("long").alias("at"),
                          F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans")),
        lambda s, t: F.struct((s["at"] + t["head"] + t["body"] + tail).alias("at"), F.when(t["loss"], F.concat(
            s["spans"], F.array(F.struct((s["at"] + t["head"]).alias("start"), t["body"].alias("length")))))
            .otherwise(s["spans"]).alias("spans")))
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.array_join(F.transform("turns", lambda t: t["rendered"]), "").alias("formatted"),
                        state["spans"].alias("loss_spans"))


def read_back(formatted: str = "formatted") -> Column:
    """The turns of a formatted chat as an array of (role, text), with nothing escaped."""
    turns = F.split(F.col(formatted), r"<\|im_end\|>\n")
    inner = F.transform(F.slice(turns, 1, F.greatest(F.size(turns) - 1, F.lit(0))), lambda t: F.substr(t, F.lit(len(START) + 1)))
    role = lambda t: F.substring_index(t, "\n", 1)
    return F.transform(inner, lambda t: F.struct(
        F.regexp_replace(F.regexp_replace(role(t), r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"(?s)\\([^\n])", "$1").alias("role"),
        unescaped(F.substr(t, F.length(role(t)) + 2)).alias("text")))


def loss_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text under the loss mask of a formatted chat, in order and with nothing escaped."""
    raw = F.encode(F.col(formatted), "UTF-8")
    return F.array_join(F.transform(spans, lambda s: unescaped(F.decode(
        F.substr(raw, s["start"].cast("int") + 1, s["length"].cast("int")), "UTF-8"))), "")


def chat_digests(events: DataFrame) -> DataFrame:
    """Per conversation, what a reader of the formatted chats finds: turn and loss digests and lengths."""
    chats = formatted_chats(events)
    read = chats.select("conv_id", "formatted", read_back().alias("turns"), loss_text().alias("loss"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
