"""Lossless round-trip tests for chat templates. All conversations are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size, spark_partition_id

from millrace.llm.chat import format_conversations, compute_round_trip_digests
from millrace.llm.chat_templates import INSTRUCT, ChatTemplate, Message, parse_instruct
from tests.llm.corpus import LONG_TEXT, with_clashing_columns
from tests.support import collect_rows

TEXT_FRAGMENTS = [*INSTRUCT.control_strings, *"\\[]</sxy\n😀", "INST]"]
TRICKY_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)
MESSAGES = st.lists(
    st.builds(
        Message,
        st.sampled_from(["user", "assistant", "system"]) | TRICKY_TEXT,
        TRICKY_TEXT,
    )
)


@pytest.fixture
def turns(cluster):
    return lambda rows: cluster.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def conversation_digest(conv_id, *messages) -> tuple:
    full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for role, text in messages if role == "assistant")
    return (
        conv_id,
        len(messages),
        sha256(full_text.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def extract_span_texts(rendering) -> list[str | None]:
    spans = ((turn.text_start, turn.text_end) for turn in rendering.turns)
    return [
        None if start is None else rendering.formatted[start:end]
        for start, end in spans
    ]


@settings(database=None, deadline=None)
@given(MESSAGES)
def test_messages_round_trip_via_markers_and_spans(messages):
    rendering = INSTRUCT.render_and_locate(messages)
    assert rendering.rewritten_by is None
    assert parse_instruct(rendering.formatted) == messages
    assert [INSTRUCT.unescape(text) for text in extract_span_texts(rendering)] == [
        text for _, text in messages
    ]
    assert not any(
        control in text
        for text in extract_span_texts(rendering)
        for control in INSTRUCT.control_strings
    )
    assert (
        "".join(rendering.formatted[turn.start : turn.end] for turn in rendering.turns)
        == rendering.formatted
    )


def test_locates_spans_when_template_trims_or_omits_text():
    template = ChatTemplate(
        lambda messages: "".join(
            f"{r}: {t.strip()}\n" for r, t in messages if r != "system"
        ),
        (),
    )
    rendering = template.render_and_locate(
        [Message("system", "hidden"), Message("user", " user: "), Message("x", "")]
    )
    assert (extract_span_texts(rendering), rendering.rewritten_by) == (
        [None, "user:", ""],
        None,
    )
    assert rendering.turns[1].text_start == len("user: ")


def test_detects_rewrite_and_locates_spans_when_template_strips_prior_reasoning(turns):
    def render_without_prior_reasoning(messages):
        texts = [
            *(re.sub(r"\(.*\)", "", text) for _, text in messages[:-1]),
            messages[-1].text,
        ]
        return "".join(f"##{text}" for text in texts)

    rows = [
        (1, 0, "user", "a"),
        (1, 1, "assistant", "(hm)b"),
        (1, 2, "user", "c"),
        (1, 3, "assistant", "(so)d"),
    ]
    (part,) = format_conversations(
        turns(rows), ChatTemplate(render_without_prior_reasoning, ("##",))
    ).collect()
    assert (part.formatted, part.rewritten_by) == ("##a##b##c##(so)d", 2)
    assert [part.formatted[start:end] for start, end in part.loss_spans] == [
        "b",
        "(so)d",
    ]


def test_edge_case_turns_round_trip_in_order(turns):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "assistant", "twice"),
        (1, 5, "assistant", "twice"),
        (1, 5, "assistant", None),
        (1, -2, None, "</s>"),
        (None, 0, "assistant", LONG_TEXT),
    ]
    digests = collect_rows(
        compute_round_trip_digests(
            format_conversations(with_clashing_columns(turns(rows)))
        )
    )
    assert [row[:5] for row in digests] == [
        conversation_digest(None, ("assistant", LONG_TEXT)),
        conversation_digest(
            1,
            ("", "</s>"),
            ("assistant", ""),
            *[("assistant", "twice")] * 2,
            ("user", "last"),
        ),
    ]


@pytest.mark.parametrize("step", [0, 1, 10**15])
def test_splits_long_conversation_without_losing_turns(turns, step):
    messages = [("assistant", f"{index:04d}") for index in range(1000)]
    rows = [(1, index * step, *message) for index, message in enumerate(messages)]
    parts_df = format_conversations(
        turns([*rows, (2, 0, "user", "a"), (2, 10**9, "user", "b")]), max_turns=50
    )
    part_stats = collect_rows(
        parts_df.select(
            "conv_id", size("turns").alias("n"), spark_partition_id().alias("task")
        )
    )
    assert [row[:2] for row in part_stats] == [*[(1, 50)] * 20, (2, 2)]
    assert len({partition_id for *_, partition_id in part_stats}) > 4
    assert collect_rows(compute_round_trip_digests(parts_df))[0][
        :5
    ] == conversation_digest(1, *messages)


def test_parts_are_full_and_distributed_despite_duplicates_and_outlier_turn(turns):
    messages = [
        ("user", "first"),
        *[("assistant", "again")] * 1000,
        ("user", "late"),
        ("assistant", "unnumbered"),
    ]
    turn_numbers = [0, *[1] * 1000, 2**62, None]
    rows = [
        (None, turn_number, *message)
        for turn_number, message in zip(turn_numbers, messages)
    ]
    parts_df = format_conversations(turns(rows[::-1]), max_turns=50)
    part_stats = collect_rows(
        parts_df.select(
            "part", size("turns").alias("n"), spark_partition_id().alias("task")
        )
    )
    assert [row[:2] for row in part_stats] == list(enumerate([*[50] * 20, 3]))
    assert len({partition_id for *_, partition_id in part_stats}) > 4
    assert collect_rows(compute_round_trip_digests(parts_df))[0][
        :5
    ] == conversation_digest(None, *messages)


def test_empty_input_produces_no_parts(turns):
    assert compute_round_trip_digests(format_conversations(turns([]))).isEmpty()
