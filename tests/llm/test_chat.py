"""Tests for chat event folding and rendering. All turns and events are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.texts import with_conflicting_columns
from wellgrid.llm import chat

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def run_fold_events(spark, events, **options):
    events_df = with_conflicting_columns(
        spark.createDataFrame(events, EVENTS_SCHEMA), "part", "event", "log"
    )
    return chat.fold_events(events_df, **options)


def render_and_parse(messages_df):
    formatted = F.col("formatted")
    parts_df = chat.render_conversations(messages_df).select(
        "*",
        chat.parse_turns(formatted).alias("turns"),
        chat.extract_loss_span_texts(formatted, F.col("loss_spans")).alias("masked"),
    )
    return parts_df.orderBy("conv_id", "part").collect()


def test_renders_example_conversation_with_loss_spans(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 1, 0, 2, "message", "assistant", "Wha"),
        (1, 1, 0, 3, "delta", None, "t?"),
        (1, 0, 0, 4, "edit", None, "Héllo"),
        (1, 1, 0, 5, "regenerate", None, None),
        (1, 1, 0, 6, "delta", None, "Hi "),
        (1, 1, 0, 6, "delta", None, "Hi "),
        (1, 1, 0, 7, "delta", None, "</s>"),
        (1, 2, 0, 8, "message", "user", "oops"),
        (1, 2, 0, 9, "delete", None, None),
    ]
    (part,) = render_and_parse(run_fold_events(spark, events[::-1]))
    assert part.formatted == (
        "<|im_start|>user<|im_sep|>Héllo<|im_end|>"
        "<|im_start|>assistant<|im_sep|>Hi <\\/s><|im_end|>"
    )
    assert part.loss_spans == [(73, 8)] and part.masked == ["Hi </s>"]


def test_fold_events_matches_sequential_replay(spark):
    rng, events, state = random.Random(0), [], {}
    for seq in range(1500):
        key = (
            rng.choice([1, 2, 3, None]),
            rng.choice([*range(30), None]),
            rng.choice([0, None]),
        )
        kind = rng.choice(
            [
                "message",
                "delta",
                "delta",
                "delta",
                "edit",
                "regenerate",
                "delete",
                "typing",
                None,
            ]
        )
        role, text = rng.choice(["user", "assistant", None]), rng.choice(
            ["a", "bc ", "", None]
        )
        events += [(*key, seq, kind, role, text)] * rng.choice([1, 1, 2])
        if kind not in ("typing", None):
            is_active, old_role, old_text = state.get(key, (True, "", ""))
            update = (
                (is_active, old_text + (text or ""))
                if kind == "delta"
                else (kind != "delete", text or "")
            )
            state[key] = update[0], role or old_role, update[1]
    rng.shuffle(events)
    expected = [
        (*key, role, text)
        for key, (is_active, role, text) in state.items()
        if is_active
    ]
    assert_same_rows(
        run_fold_events(spark, events, turns_per_part=7).drop("part"), expected
    )


def test_null_and_tied_sequence_numbers_sort_deterministically(spark):
    events = [
        (1, 0, 0, 1, "delta", None, "c"),
        (1, 0, 0, 1, "delta", None, "b"),
        (1, 0, 0, None, "message", "user", "a"),
    ]
    assert_same_rows(
        run_fold_events(spark, events).select("role", "text"), [("user", "abc")]
    )


@pytest.mark.usefixtures("at_both_scales")
def test_escaping_prevents_turn_injection_in_long_conversation(spark):
    rng = random.Random(1)
    fragments = [
        *chat.CONTROL_STRINGS,
        chat.START,
        chat.SEPARATOR,
        chat.END,
        *"\\<|[$é😀\n ",
        "INST]",
        "s>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(600)
    ] + ["é" * 500_000]
    turns = [
        (rng.choice(["user", "assistant", texts[i - 1][:40]]), text)
        for i, text in enumerate(texts)
    ]
    events = [(1, i, 0, i, "message", *turn) for i, turn in enumerate(turns)]
    parts = render_and_parse(run_fold_events(spark, events, turns_per_part=100))
    assert len(parts) == 7
    assert [turn for part in parts for turn in part.turns] == turns
    assert [text for part in parts for text in part.masked] == [
        t for role, t in turns if role == "assistant"
    ]
    full_text = "".join(part.formatted for part in parts)
    assert [full_text.count(control) for control in chat.CONTROL_STRINGS] == [
        3 * len(turns)
    ] + [0] * 6


def test_handles_empty_log_and_uses_one_shuffle_without_python_udfs(spark):
    assert render_and_parse(run_fold_events(spark, [])) == []
    plan = get_physical_plan(
        chat.render_conversations(
            run_fold_events(spark, [(1, 0, 0, 0, "message", "user", "a")])
        )
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
