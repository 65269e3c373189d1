"""Tests for chat normalization and formatting. All chat turns in this file are synthetic."""

import hashlib
import json
import random

import pytest

from linesift.llm.chat_layouts import (
    Layout,
    TurnRule,
    normalize_turns,
    get_field_paths,
    fingerprint,
)
from linesift.llm.chat_template import (
    MARKDOWN,
    ChatTemplate,
    compute_chat_digests,
    format_chats,
    parse_chats,
)
from linesift.session import create_small_df
from tests.llm.corpus import to_sorted_tuples, add_conflicting_columns

SAMPLE_CONVERSATION = [("user", "hi"), ("assistant", "ho")]
RECORDS = {
    "messages": {
        "messages": [
            {"role": "user", "content": [{"text": "h"}, {"image": 1}, {"text": "i"}]},
            {"role": "assistant", "content": "ho"},
        ]
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "hi"},
            {"from": "gpt", "value": "ho"},
        ]
    },
    "parts": {
        "contents": [
            {"role": "user", "parts": [{"text": "hi"}]},
            {"role": "model", "parts": [{"text": "ho"}]},
        ]
    },
    "instruction": {"instruction": "hi", "input": None, "output": "ho", "id": 5},
    "prompt": {"prompt": "hi", "completion": "ho"},
    "question": {"question": "hi", "answer": "ho"},
}
EDGE_CASE_TURNS = [
    (1, 1, "assistant", "\\"),
    (1, 0, "user", None),
    (1, None, None, "last"),
    (1, 1, "assistant", "\\"),
    (1, 1, "User: \n### é", "a tie"),
    (None, 0, "assistant", "😀" * 100_000),
    (None, 1, "", ""),
]


def converted(spark, texts, **kwargs):
    records_df = add_conflicting_columns(
        create_small_df(spark, zip(texts), "record string")
    )
    rows_by_text = {
        row.record: row for row in normalize_turns(records_df, **kwargs).collect()
    }
    return [rows_by_text[text] for text in texts]


def create_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return add_conflicting_columns(create_small_df(spark, rows, schema))


def group_ordered_turns(rows) -> dict:
    chats = {}
    filled_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    for conv_id, _, role, text in sorted(
        filled_rows, key=lambda row: (row[1] is None, *row[1:])
    ):
        chats.setdefault(conv_id, []).append((role, text))
    return chats


def test_all_layouts_normalize_to_same_turns(spark):
    rows = converted(spark, list(map(json.dumps, RECORDS.values())))
    assert [(row.layout, row.turns) for row in rows] == [
        (name, SAMPLE_CONVERSATION) for name in RECORDS
    ]
    assert len({row.fingerprint for row in rows}) == len(RECORDS)


def test_fingerprint_depends_only_on_field_paths():
    paths = get_field_paths({"a": [{"b": 1}, {"c": None}], "d": "x"})
    assert paths == {"a", "a[]", "a[].b", "a[].c", "d"}
    assert fingerprint(paths) == fingerprint(
        get_field_paths({"d": 0, "a": [{"c": 2, "b": 3}]})
    )
    assert fingerprint(paths) != fingerprint(
        get_field_paths({"d": 0, "a": {"c": 2, "b": 3}})
    )


def test_malformed_or_unrecognized_records_are_kept_with_empty_turns(spark):
    rows = converted(
        spark, [None, "", "{broken", "[" * 100_000, "7", '{"chat": {"q": "hi"}}']
    )
    assert [(row.layout, row.turns, row.document) for row in rows] == [
        (None, [], "mine")
    ] * 6
    assert [row.fingerprint is None for row in rows] == [True] * 4 + [False] * 2


def test_supports_declarative_custom_layout(spark):
    layout = Layout("own", ("chat.q",), (TurnRule("user", ("chat.q", "chat.more[]")),))
    [row] = converted(
        spark, ['{"chat": {"q": "\\ud800", "more": [4, "x"]}}'], layouts=[layout]
    )
    assert row.turns == [("user", "?\n\n4\n\nx")]


def test_loss_mask_covers_only_assistant_text(spark):
    rows = [
        (1, turn, *message)
        for turn, message in enumerate([("user", "😀"), ("assistant", "###")])
    ]
    [chat] = format_chats(create_turns_df(spark, rows)).collect()
    assert chat.text == "### User: 😀</turn>\n### Assistant: #\\##</turn>\n"
    assert [chat.text[start:stop] for start, stop in chat.loss_spans] == ["#\\##"]


@pytest.mark.parametrize(
    "template", [MARKDOWN, ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")]
)
def test_escaping_prevents_turn_injection(spark, template):
    rng = random.Random(0)
    fragments = [
        *"\\\\##<\n: $",
        "Assistant: ",
        "/turn>",
        template.opener,
        template.closer,
    ]
    rows = EDGE_CASE_TURNS + [
        (
            2 + n // 4,
            n,
            SAMPLE_CONVERSATION[n % 2][0],
            "".join(rng.choices(fragments, k=n % 13)),
        )
        for n in range(800)
    ]
    parsed_rows = parse_chats(
        format_chats(create_turns_df(spark, rows), template), template
    ).collect()
    assert {row.conv_id: row.turns for row in parsed_rows} == group_ordered_turns(rows)
    for row in parsed_rows:
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )
        assert {row.text.count(control) for control in template.control_strings} == {
            len(row.turns)
        }


@pytest.mark.parametrize("turns_per_part", [1, 50, 4096])
def test_digests_are_independent_of_turns_per_part(spark, turns_per_part):
    def sha256(texts):
        return hashlib.sha256("".join(texts).encode()).hexdigest()

    rows = EDGE_CASE_TURNS + [
        (2, n, SAMPLE_CONVERSATION[n % 2][0], f"turn {n}") for n in range(500)
    ]
    formatted_df = format_chats(
        create_turns_df(spark, rows), turns_per_part=turns_per_part
    )
    expected = []
    for conv_id, turns in group_ordered_turns(rows).items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        chat_digest = sha256(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (conv_id, len(turns), chat_digest, len(loss_text), sha256(loss_text))
        )
    actual = compute_chat_digests(formatted_df).drop("formatted_chars").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert (
        max(row.text.count("</turn>") for row in formatted_df.collect())
        <= turns_per_part
    )


def test_empty_tables(spark):
    assert converted(spark, []) == []
    assert (
        compute_chat_digests(format_chats(create_turns_df(spark, []))).collect() == []
    )
