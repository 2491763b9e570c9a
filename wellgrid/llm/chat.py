"""Rebuild conversations from their event logs, and render them for training with a loss mask.

Uses only built-in Spark SQL functions. A rendered turn is
``<|im_start|>role<|im_sep|>text<|im_end|>``. Control strings in a role or text are escaped with a
backslash after their first character, and existing backslashes are doubled. This is reversible and
prevents message text from injecting a turn.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
# The prefix of this template's markers, plus the control strings of other common chat templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TURNS_PER_PART = 4096


def escape(text: Column) -> Column:
    control_pattern = "|".join(
        f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in CONTROL_STRINGS
    )
    return F.regexp_replace(text, rf"\\|{control_pattern}", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turn_to_part(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the conversation part index for a row's ``turn``. Null turns map to part 0."""
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    return F.expr(f"coalesce(turn div {turns_per_part}, 0)")


def fold_events(
    events_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay the event log and return the final state of each message.

    Returns ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``. Events have the
    same columns except ``part``, plus a sequence number ``seq`` and a ``kind``:

    - ``message`` creates a message with its initial text, and ``delta`` appends to it;
    - ``edit`` replaces the text, and ``regenerate`` resets it for subsequent deltas;
    - ``delete`` removes the message until a ``message``, ``edit`` or ``regenerate`` restores it.

    The log is partitioned by conversation, and each message's events are applied in ``seq`` order.
    Long conversations are split into parts of ``turns_per_part`` turns to limit partition skew.

    Duplicate events are applied once. A null ``seq`` sorts first, and ties are broken by kind, role
    and text. Events with an unknown or null kind are skipped. The last non-null role is used. Null
    texts and roles become empty strings, null ids are grouped like any other value, and other
    columns are ignored.
    """
    valid_events_df = events_df.filter(
        "kind IN ('message', 'delta', 'edit', 'regenerate', 'delete')"
    ).select(
        "conv_id",
        turn_to_part(turns_per_part).alias("part"),
        "turn",
        "message_id",
        F.struct("seq", "kind", "role", "text").alias("event"),
    )
    logs_df = (
        valid_events_df.repartition("conv_id", "part")
        .groupBy("conv_id", "part", "turn", "message_id")
        .agg(F.expr("sort_array(collect_set(event)) AS log"))
    )
    # Track the index of the event that starts the current text, to avoid copying text at each step.
    state_sql = """aggregate(log, named_struct('seen', 0, 'since', 1, 'live', true, 'role', ''),
        (state, event) -> named_struct(
            'seen', state.seen + 1,
            'since', if(event.kind = 'delta', state.since, state.seen + 1),
            'live', if(event.kind = 'delta', state.live, event.kind != 'delete'),
            'role', coalesce(event.role, state.role)))"""
    return (
        logs_df.selectExpr("*", f"inline(array({state_sql}))")
        .filter("live")
        .withColumn("text", F.expr("array_join(slice(log.text, since, seen), '')"))
        .select("conv_id", "part", "turn", "message_id", "role", "text")
    )


def render_conversations(
    messages_df: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Render final messages as rows of ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Concatenating the parts in order gives the full conversation. Turns are sorted by ``turn`` and
    then ``message_id``, nulls first. Each span holds the zero-based ``start`` and the ``length``,
    in UTF-8 bytes, of one ``trained_role`` text. Conversations without messages produce no rows.
    """
    role, text = (escape(F.coalesce(column, F.lit(""))) for column in ("role", "text"))
    turns_df = messages_df.select(
        "conv_id",
        "part",
        "turn",
        "message_id",
        F.col("role").eqNullSafe(trained_role).alias("trained"),
        F.concat(F.lit(START), role, F.lit(SEPARATOR)).alias("head"),
        text.alias("body"),
    )
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "message_id", "head", "body")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    length = F.octet_length("body")
    start = (
        F.sum(F.octet_length("head") + length + len(END)).over(running_window)
        - length
        - len(END)
    )
    turn_struct = F.struct(
        F.struct(start.cast("int").alias("start"), length.alias("length")).alias(
            "span"
        ),
        "trained",
        F.concat("head", "body", F.lit(END)).alias("rendered"),
    )
    return (
        turns_df.withColumn("turn", turn_struct)
        .groupBy("conv_id", "part")
        .agg(F.expr("sort_array(collect_list(turn)) AS turns"))
        .selectExpr(
            "conv_id",
            "part",
            "array_join(turns.rendered, '') AS formatted",
            "filter(turns, turn -> turn.trained).span AS loss_spans",
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a rendered conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header, body = (F.substring_index(turn, SEPARATOR, count) for count in (1, -1))
        role = F.substring_index(header, START, -1)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(END)), ""), parse_turn
    )


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def extract_spans(text_bytes: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: unescape(
                F.substring(text_bytes, span["start"] + 1, span["length"]).cast(
                    "string"
                )
            ),
        )

    # Bind the bytes to a lambda variable so Spark encodes the text once instead of once per span.
    return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]
