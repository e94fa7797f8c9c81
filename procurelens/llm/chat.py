"""Render conversations from their event logs into training text with a loss mask.

A log holds, per conversation, events in sequence: ``message`` starts a message, ``delta``
appends to it, ``edit`` replaces it and ``regenerate`` drops what it had so far. Events are
partitioned by conversation once; folding, rendering and the mask follow without another
shuffle. The rendered text is one value, so a conversation has to fit into one.

Each turn reads ``<|turn|>role<|text|>text<|end|>``. Control strings inside roles and texts, of
this template and of other common ones (``<s>``, ``</s>``, ``[INST]``, ``[/INST]``), get a backslash
behind their first character, behind any that are there, which ``unescape`` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_CONTROLS = r"(\||/?s>)", r"(/?INST\])"


def escape(text: Column) -> Column:
    """The text without any control string."""
    text = F.regexp_replace(text, r"<(\\*)" + _CONTROLS[0], r"<$1\\$2")
    return F.regexp_replace(text, r"\[(\\*)" + _CONTROLS[1], r"[$1\\$2")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    text = F.regexp_replace(text, r"<\\(\\*)" + _CONTROLS[0], r"<$1$2")
    return F.regexp_replace(text, r"\[\\(\\*)" + _CONTROLS[1], r"[$1$2")


def fold(events: DataFrame) -> DataFrame:
    """The final messages of the logs: conv_id, message, seq (of its first event), role and text.

    ``events`` has conv_id, message, seq, kind, role and text. A null text is empty; the role is that of the first
    event that names one; events of equal seq follow by kind, message before delta before edit, and then text.
    """
    kinds = F.when(F.col("kind") == "message", 0).when(F.col("kind") == "delta", 1).when(F.col("kind") == "edit", 2).otherwise(3)
    event = F.struct(F.col("seq"), kinds.alias("kind"), F.coalesce("text", F.lit("")).alias("text"), F.col("role"))
    resets = F.filter("events", lambda e: e["kind"] != 1)
    last = F.when(F.size(resets) > 0, F.element_at(resets, -1))
    kept = F.filter("events", lambda e: F.col("last").isNull() | ((e["kind"] == 1) & (e > F.col("last"))) | (e == F.col("last")))
    roles = F.filter("events", lambda e: e["role"].isNotNull())
    folded = events.repartition("conv_id").groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("events"))
    return folded.withColumn("last", last).select(
        "conv_id", "message", F.col("events")[0]["seq"].alias("seq"),
        F.when(F.size(roles) > 0, F.element_at(roles, 1)["role"]).alias("role"),
        F.array_join(F.transform(kept, lambda e: F.when(e["kind"] == 3, "").otherwise(e["text"])), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and turns (start, from, to, loss) in code points of formatted.

    Messages follow by seq (null first), role and text. Text from ``from`` up to ``to`` of turns with loss is what
    a model learns to write: the assistant's.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(TURN), escape(role), F.lit(TEXT))
    order = Window.partitionBy("conv_id").orderBy("seq", "role", "text", "message")
    rows = messages.select(
        "conv_id", F.row_number().over(order).alias("no"), (role == "assistant").alias("loss"),
        F.length(head).cast("long").alias("head"), F.concat(head, escape(F.col("text")), F.lit(END)).alias("piece"),
    )
    before = Window.partitionBy("conv_id").orderBy("no").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)))
    stop = F.col("start") + F.length("piece") - len(END)
    turn = F.struct("no", "start", (F.col("start") + F.col("head")).alias("from"), stop.alias("to"), "loss", "piece")
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.select(
        "conv_id", F.array_join("turns.piece", "").alias("formatted"),
        F.transform("turns", lambda t: F.struct(t["start"], t["from"], t["to"], t["loss"])).alias("turns"),
    )


def read_back(rendered: DataFrame) -> DataFrame:
    """What the rendered texts say: conv_id, messages (role, text), loss_text (all text under the mask) and formatted."""
    pieces = F.split("formatted", r"<\|end\|>")
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)

    def message(piece: Column) -> Column:
        parts = F.split(piece, r"<\|text\|>")
        return F.struct(unescape(F.substring(parts[0], len(TURN) + 1, 1 << 30)).alias("role"), unescape(parts[1]).alias("text"))

    def learnt(piece: Column, turn: Column) -> Column:
        text = F.substr(piece, (turn["from"] - turn["start"] + 1).cast("int"), (turn["to"] - turn["from"]).cast("int"))
        return F.when(turn["loss"], unescape(text)).otherwise("")

    return rendered.withColumn("pieces", pieces).select(
        "conv_id", F.transform("pieces", message).alias("messages"),
        F.array_join(F.zip_with("pieces", "turns", learnt), "").alias("loss_text"), "formatted",
    )


def digests(rendered: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of what ``read_back`` finds, per conversation."""
    said = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
    return read_back(rendered).select(
        "conv_id", F.size("messages").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of a table that has one final message per row: conv_id, turn, role, text.

    Every row is a turn, also where a turn's number repeats or is missing.
    """
    events = conversations.select(
        "conv_id", F.monotonically_increasing_id().alias("message"), F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text"
    )
    return digests(render(fold(events)))
