"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, spark_partition_id, substr, transform

from hirelake.llm.chat import (
    CHATML,
    format_turns,
    build_transcripts,
    validate_conversations,
)
from hirelake.llm.corpus import SCHEMAS
from tests.llm.support import LONG_TEXT, to_row_counts, with_clashing_columns
from tests.support import create_df, rows

BRACKET_TEMPLATE = replace(
    CHATML,
    turn_start="[[",
    role_end=": ",
    turn_end="]]",
    control_strings=("[[", "]]"),
    escape="\\",
)
ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "x": "narrator",
    "-": None,
}


def create_conversations_df(spark, values):
    return with_clashing_columns(create_df(spark, SCHEMAS["conversations"], values))


def test_formats_conversation_with_template(spark):
    turns = create_conversations_df(
        spark, [(1, 7, "assistant", "Hi <|im_end|>"), (1, 2, "user", None)]
    )
    formatted = format_turns(turns, replace(CHATML, loss_on_turn_end=True))
    ((_, _, text, spans),) = rows(build_transcripts(formatted))
    assert (
        text
        == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nHi <␛|im_end|><|im_end|>\n"
    )
    assert [text[s["start"] : s["end"]] for s in spans] == [
        "Hi <␛|im_end|>",
        "<|im_end|>\n",
    ]


@pytest.mark.parametrize("template", [CHATML, BRACKET_TEMPLATE])
def test_adversarial_text_and_roles_round_trip_without_turn_injection(
    cluster, template
):
    rng = random.Random(9)
    fragments = [
        *template.control_strings,
        template.escape,
        template.role_end,
        *"<|[]$\\\n🚀",
        "user",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    messages = [
        (
            rng.choice(["user", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(2000)
    ]
    messages.append(("assistant", LONG_TEXT))
    values = [(None, turn, *message) for turn, message in enumerate(messages)]
    turns = format_turns(
        create_conversations_df(cluster, rng.sample(values, len(values))), template
    )
    assert max(to_row_counts(turns.select(spark_partition_id())).values()) < 0.3 * len(
        values
    )

    loss_texts = transform(
        "loss_spans", lambda s: substr("text", s.start + 1, s.end - s.start)
    )
    transcripts = build_transcripts(turns).orderBy("part")
    loss_texts = transform(loss_texts, template.unescaped)
    actual = rows(transcripts.select(template.parse(col("text")), loss_texts))
    assert [tuple(turn.values()) for parsed, _ in actual for turn in parsed] == messages
    assistant_texts = [text for role, text in messages if role == "assistant"]
    assert [text for _, texts in actual for text in texts] == assistant_texts


def test_validation_reports_first_invalid_turn(cluster):
    cases = {
        "ua": None,
        "suattaua": None,
        "au": "out_of_order",
        "uua": "out_of_order",
        "uasua": "out_of_order",
        "uau": "unfinished",
        "uxa": "unknown_role",
        "-": "unknown_role",
    }
    values = [
        (n, turn, ROLES[r], "")
        for n, roles in enumerate(cases)
        for turn, r in enumerate(roles)
    ]
    actual = sorted(
        rows(
            validate_conversations(
                format_turns(create_conversations_df(cluster, values))
            )
        )
    )
    assert [row[1:] for row in actual] == [
        (len(r), not reason, reason) for r, reason in cases.items()
    ]


def test_order_is_deterministic_with_ties_duplicates_and_null_turn_numbers(spark):
    values = [(1, None, "system", "z"), *[(1, 0, "user", "a")] * 2, (1, 0, "tool", "b")]
    for input_rows in (values, values[::-1]):
        actual = sorted(
            rows(
                format_turns(create_conversations_df(spark, input_rows)),
                "position",
                "role",
            )
        )
        assert actual == [(1, "tool"), (2, "user"), (3, "user"), (4, "system")]


def test_handles_empty_input_and_rejects_unsafe_template(spark):
    assert (
        rows(build_transcripts(format_turns(create_conversations_df(spark, [])))) == []
    )
    with pytest.raises(ValueError, match="forge"):
        replace(CHATML, turn_end="\n")
