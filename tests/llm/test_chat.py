"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re

import pytest

from tests.support import collect_sorted, get_executed_plan, collect_tuples
from tillhouse.llm.chat import (
    ChatTemplate,
    format_chats,
    messages_to_events,
    compute_transcript_digests,
)
from tillhouse.operators.frames import create_small_dataframe

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string, section string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_reconstructs_final_messages_from_out_of_order_events(spark):
    events = [
        (0, 1, 1, "message", "user", "helo"),
        (0, 1, 9, "edit", None, "hello"),
        (1, 2, 2, "message", "assistant", "Go"),
        (1, 2, 3, "delta", None, " away"),
        (1, 2, 10, "regenerate", None, None),
        (1, 2, 11, "delta", None, "Hi"),
        (1, 2, 11, "delta", None, "Hi"),
        (1, 2, 12, "typing", None, "ignored"),
        (1, 2, None, "delta", None, "!"),
        (2, 3, 13, "message", "user", "withdrawn"),
        (2, 3, 14, "delete", None, None),
        (2, 3, 15, "delta", None, "too late"),
        (3, 4, 16, "delta", "assistant", "no start"),
    ]
    random.Random(4).shuffle(events)
    rows = [*[(1, *event) for event in events], (2, 0, 1, 0, "delete", "user", None)]
    expected_text = (
        "<turn>user<text>hello</turn>\n"
        "<turn>assistant<text>Hi!</turn>\n"
        "<turn>assistant<text>no start</turn>\n"
    )
    loss_mask = [{"start": 50, "end": 53}, {"start": 82, "end": 90}]
    transcripts = format_chats(create_small_dataframe(spark, rows, EVENTS_SCHEMA))
    assert collect_sorted(transcripts) == [
        (1, 0, 1, 3, expected_text, loss_mask),
        (2, 0, 1, 0, "", []),
    ]
    plan = get_executed_plan(transcripts)
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[:]", "[/INST]")], ids=repr
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(5)
    fragments = [
        template.start,
        template.body,
        template.end,
        template.end[:1],
        "\\",
        "\n",
        "$1",
        "🧮",
    ]

    def generate_adversarial_text() -> str:
        return "".join(
            rng.choices([*fragments, template.end[1:], "word "], k=rng.randrange(6))
        )

    roles = ["user", "assistant", "assistant", None, template.body + "\\"]
    rows = [
        (
            conv_id,
            rng.choice([turn] * 9 + [None, 0]),
            rng.choice(roles),
            generate_adversarial_text() or None,
            "x",
        )
        for conv_id, num_turns in {1: 1, 2: 3, 3: 90, None: 5}.items()
        for turn in range(num_turns)
    ]
    rows += rows[:4]

    def compute_expected_digests(conv_id: int | None) -> tuple:
        turns = sorted(
            (t is None, t, r or "", x or "") for c, t, r, x, _ in rows if c == conv_id
        )
        loss_text = "".join(text for _, _, role, text in turns if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        return conv_id, len(turns), sha256(full_text), len(loss_text), sha256(loss_text)

    events = messages_to_events(create_small_dataframe(spark, rows, MESSAGES_SCHEMA))
    transcripts = format_chats(events, template, section_turns=8)
    digests = compute_transcript_digests(transcripts, template).drop("formatted_chars")
    assert collect_sorted(digests) == collect_sorted(
        map(compute_expected_digests, (1, 2, 3, None))
    )
    section_sizes = [
        n for (n,) in collect_tuples(transcripts.where("conv_id = 3").select("n_turns"))
    ]
    assert len(section_sizes) > 10 and max(section_sizes) < 25


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(start="###")
