"""Test formatting, validating and parsing conversations. All turns are synthetic."""

import math
import random
from dataclasses import replace
from hashlib import sha256

import pytest
from xxhash import xxh64_intdigest

from ledgerloom.llm.chat import format_chats, summarize_rendered_chats, render
from ledgerloom.llm.chat_template import INSTRUCT_TEMPLATE
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import to_multiset, make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def digest(conv_id, turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript_sha, loss_sha = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript_sha, len(loss_text), loss_sha


def round_trip(turns_df, **options):
    return to_multiset(
        summarize_rendered_chats(render(format_chats(turns_df, **options))).drop(
            "formatted_chars"
        )
    )


def test_escapes_markers_and_limits_loss_to_assistant_turns(spark):
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, 1, "assistant", "\\</s>"), (1, 0, "user", "[/INST]🙂")],
    )
    (part,) = render(format_chats(turns_df)).collect()
    assert part.text == r"<s>[INST][\/INST]🙂[/INST][ANSWER]\\<\/s></s>"
    assert [part.text[start:end] for start, end in part.loss_spans] == [r"\\<\/s>"]
    (part_with_closing_loss,) = format_chats(
        turns_df, replace(INSTRUCT_TEMPLATE, train_on_closing=True)
    ).collect()
    assert [text for text, loss in part_with_closing_loss.segments if loss] == [
        r"\\<\/s>",
        "</s>",
    ]


@pytest.mark.parametrize("turns_per_part", [1, 2, 256])
def test_detects_invalid_role_transitions_across_part_boundaries(spark, turns_per_part):
    expected = {
        "suaua": ([], True),
        "uatta": ([], True),
        "uau": ([], False),
        "aua": ([(0, "assistant", None)], True),
        "uuas": ([(1, "user", "user"), (3, "system", "assistant")], False),
        "uxa": ([(1, "narrator", "user"), (2, "assistant", "narrator")], True),
    }
    rows = [
        (conv_id, t, ROLES[r], "")
        for conv_id, roles in enumerate(expected)
        for t, r in enumerate(roles)
    ]
    parts = sorted(
        format_chats(
            make_df(spark, TURNS_SCHEMA, rows), turns_per_part=turns_per_part
        ).collect()
    )
    for conv_id, (violations, is_complete) in enumerate(expected.values()):
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [
            violation for part in conv_parts for violation in part.violations
        ] == violations
        assert [part.is_complete for part in conv_parts] == [None] * (
            len(conv_parts) - 1
        ) + [is_complete]


def test_round_trips_arbitrary_texts_roles_and_long_conversations(spark):
    rng = random.Random(1)
    fragments = [*INSTRUCT_TEMPLATE.markers, *"\\\\[]<>/s\n🙂 ", "[INST", "$1"]

    def generate_text() -> str | None:
        return rng.choice(
            [*EDGE_CASE_TEXTS, *["".join(rng.choices(fragments, k=8))] * 20]
        )

    def generate_turn() -> tuple:
        return (
            rng.choice([*ROLES.values(), "assistant", generate_text()]),
            generate_text(),
        )

    chats = {
        conv_id: [generate_turn() for _ in range(rng.randint(1, 9))]
        for conv_id in range(200)
    }
    chats[None] = [generate_turn() for _ in range(3000)] + [
        ("assistant", "long</s>" * 200_000)
    ]
    rows = [
        (conv_id, 3 * t - 50, *turn)
        for conv_id, chat in chats.items()
        for t, turn in enumerate(chat)
    ]
    turns_df = with_clashing_columns(
        make_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))), "part", "turns"
    )
    assert round_trip(turns_df) == to_multiset(
        digest(conv_id, chat) for conv_id, chat in chats.items()
    )
    assert (
        format_chats(turns_df).selectExpr("max(size(segments))").first()[0] <= 5 * 256
    )


@pytest.mark.parametrize("turns_per_part", [3, 256])
def test_tied_duplicate_and_null_turns_sort_deterministically_into_bounded_parts(
    spark, turns_per_part
):
    tied_texts = sorted(
        "aabcd", key=lambda text: xxh64_intdigest(text.encode(), 42) ^ 2**63
    )
    chat = [
        (0, "assistant", "z"),
        *((0, "user", text) for text in tied_texts),
        (900, None, None),
    ]
    chat += [(None, "assistant", "last")] * 53
    turns_df = make_df(spark, TURNS_SCHEMA, [(1, *turn) for turn in reversed(chat)])
    expected = digest(1, [turn[1:] for turn in chat])
    assert round_trip(turns_df, turns_per_part=turns_per_part) == to_multiset(
        [expected]
    )
    assert format_chats(
        turns_df, INSTRUCT_TEMPLATE, turns_per_part
    ).count() == math.ceil(60 / turns_per_part)


def test_empty_input_returns_no_rows(spark):
    assert round_trip(make_df(spark, TURNS_SCHEMA, [])) == to_multiset([])


@pytest.mark.parametrize("begin", ["<", "a\\b", "[INST]", "[IN", "]]>", "NS"])
def test_rejects_ambiguous_markers(begin):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, begin=begin)
