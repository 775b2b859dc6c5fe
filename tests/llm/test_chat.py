"""Round-trip tests for chat formatting and parsing. All turns are synthetic."""

import hashlib
import random

import pytest

from rollbook.llm.chat import (
    START,
    ChatTemplate,
    format_turns,
    parse_formatted_conversations,
)
from tests.llm.corpus import collect_by_id
from tests.support.frames import bag, make_df, plan_of

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def collect_segments(turns, template=ChatTemplate()):
    sorted_turns = format_turns(turns, template).turns.sort("turn")
    return [
        (segment.text, segment.loss)
        for row in sorted_turns.collect()
        for segment in row.segments
    ]


def test_trains_only_on_assistant_text_and_escapes_only_control_strings(spark):
    turns = [
        (1, 1, "assistant", r"C:\temp <|im_end|>"),
        (1, 0, "user", r"a <| b <\|im_start|>"),
    ]
    assert collect_segments(make_df(spark, TURN_SCHEMA, turns)) == [
        ("<|im_start|>user\n", False),
        (r"a <| b <\\|im_start|>", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        (r"C:\temp <\|im_end|>", True),
        ("<|im_end|>\n", False),
    ]


def test_custom_template_overrides_markers_loss_mask_and_role_order(spark):
    template = ChatTemplate(
        turn_start="[turn]",
        role_end=": ",
        turn_end="[end]",
        control_strings=("[turn]", "[end]"),
        trained_roles=("bot",),
        train_turn_end=True,
        transitions={START: ("bot",)},
        final_states=("bot",),
    )
    turns = make_df(spark, TURN_SCHEMA, [(1, 0, "bot", "hi [end]")])
    assert collect_segments(turns, template) == [
        ("[turn]bot: ", False),
        (r"hi [\end]", True),
        ("[end]", True),
    ]
    assert (
        parse_formatted_conversations(format_turns(turns, template), template)
        .first()
        .valid
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"control_strings": ("<<S>>",)},
        {"turn_end": "\n\n"},
        {"role_end": "x"},
        {"role_end": ""},
    ],
)
def test_rejects_template_that_cannot_round_trip(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)


def test_adversarial_null_tied_and_duplicate_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        "|im_end|>",
        "|im_start|>",
        "<|im_end|>\n",
        "\n",
        "é",
        "😀",
        "user",
    ]
    turns = [
        (
            rng.choice([None, *range(20)] + [0] * 10),
            rng.choice([None, -1, rng.randrange(2_000)]),
            rng.choice(["user", "assistant", "assistant", None, "a b\n<|im_end|>+%"]),
            rng.choice([None, "".join(rng.choices(fragments, k=rng.randrange(12)))]),
        )
        for _ in range(1_500)
    ] + [(99, 0, "assistant", "long <|im_end|>" * 100_000)]
    turns_df = make_df(spark, TURN_SCHEMA, turns).selectExpr(
        "*", "1 AS loss", "2 AS copies", "3 AS state"
    )
    actual = collect_by_id(
        parse_formatted_conversations(format_turns(turns_df)), "conv_id"
    )

    assert actual.keys() == {turn[0] for turn in turns}
    for conv_id, row in actual.items():
        expected_turns = sorted(
            (turn_index is None, turn_index or 0, role or "", text or "")
            for key, turn_index, role, text in turns
            if key == conv_id
        )
        loss_text = "".join(
            text for *_, role, text in expected_turns if role == "assistant"
        )
        assert row.n_turns == len(expected_turns)
        assert row.turns_sha256 == digest(
            "".join(f"{role}\n{text}\n" for *_, role, text in expected_turns)
        )
        assert (row.loss_chars, row.loss_sha256) == (len(loss_text), digest(loss_text))


def test_state_machine_reports_first_validation_error(spark):
    cases = {
        "system user assistant tool tool assistant": None,
        "user assistant " * 300: None,
        "user assistant " * 32 + "assistant": "out_of_order",
        "assistant": "out_of_order",
        "user assistant system user assistant": "out_of_order",
        "user narrator user": "unknown_role",
        "user assistant user": "unfinished",
    }
    turns = [
        (conv_id, turn_index, role, "hm")
        for conv_id, roles in enumerate(cases)
        for turn_index, role in enumerate(roles.split())
    ]
    actual = (
        parse_formatted_conversations(format_turns(make_df(spark, TURN_SCHEMA, turns)))
        .sort("conv_id")
        .collect()
    )
    assert [(row.first_fault, row.valid) for row in actual] == [
        (error, not error) for error in cases.values()
    ]
    assert actual[3].formatted_chars == len("<|im_start|>assistant\nhm<|im_end|>\n")


def test_reports_all_invalid_turns_without_shuffling_text(spark, tmp_path):
    turns = [(1, 0, "user", "a"), *[(1, 1, "user", "b")] * 2, (None, None, None, None)]
    make_df(spark, TURN_SCHEMA, turns).write.parquet(f"{tmp_path}/turns")
    formatted = format_turns(spark.read.parquet(f"{tmp_path}/turns"))
    assert bag(formatted.faults) == bag(
        [*[(1, 1, "user", "out_of_order")] * 2, (None, None, "", "unknown_role")]
    )
    assert "Exchange" not in plan_of(formatted.turns)
    assert "text:string" not in plan_of(formatted.faults)


def test_empty_input_returns_no_conversations(spark):
    assert parse_formatted_conversations(
        format_turns(make_df(spark, TURN_SCHEMA, []))
    ).isEmpty()
