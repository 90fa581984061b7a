"""All conversations in this file are synthetic test data."""

import hashlib
import json
from random import Random

import pytest
from pyspark.sql import functions as F

from gaugehouse.llm.chat import (
    ChatTemplate,
    digest_conversations,
    format_conversations,
    turns_to_messages,
)
from gaugehouse.llm.content_parts import parse_json_parts
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import rows


def turns(spark, messages: list[tuple]):
    return with_clashing_columns(
        spark.createDataFrame(
            messages, "conv_id long, turn long, role string, text string"
        )
    )


def expected_digests(conversation: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in conversation)
    loss_text = "".join(text for role, text in conversation if role == "assistant")
    return (
        len(conversation),
        hashlib.sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


def round_trip_digests(spark, messages: list[tuple], **options) -> dict:
    segments = format_conversations(
        turns_to_messages(turns(spark, messages)), **options
    )
    return {row[0]: row[1:5] for row in rows(digest_conversations(segments))}


def test_content_parts_render_as_ordered_placeholders_with_uris_and_token_counts(spark):
    parts = [
        {"type": "text", "text": "<|image|>?"},
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "video", "uri": "d.mp4", "tokens": 7},
        {"type": "image", "width": -5},
    ]
    messages = turns(
        spark, [(1, 1, "assistant", "[1, 2] é"), (1, 0, "user", json.dumps(parts))]
    )
    formatted = format_conversations(
        messages.withColumn("parts", parse_json_parts(F.col("text")))
    )
    [row] = formatted.collect()
    assert row.formatted == (
        "<s>user<|says|><\\|image|>?\n<|image|>\n<|audio|>\n<|document|>\n<|document|>\n<|image|></s>"
        "<s>assistant<|says|>[1, 2] é</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["[1, 2] é"]
    assert list(map(tuple, row.attachments)) == [
        (0, "image", "a.png", 1024),
        (0, "audio", "b.wav", 50),
        (0, "document", "c.pdf", 1536),
        (0, "document", "d.mp4", 7),
        (0, "image", None, 256),
    ]
    assert (row.n_turns, row.n_tokens) == (
        2,
        3 + 1024 + 50 + 1536 + 7 + 256 + 3 + 2 * 4,
    )


def test_control_strings_in_text_and_roles_are_escaped_and_round_trip(spark):
    rng = Random(0)
    fragments = [
        *ChatTemplate().controls,
        *"<[\\\n🙂$",
        "s>",
        "/s>",
        "INST]",
        "|says|>",
        "<\\",
        "<|",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        n: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(7)
        ]
        for n in range(300)
    }
    messages = [
        (n, turn, *message)
        for n, conv in conversations.items()
        for turn, message in enumerate(conv, start=-3)
    ]
    assert round_trip_digests(spark, messages, turns_per_segment=2) == {
        n: expected_digests(conv) for n, conv in conversations.items()
    }


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = random_text(0, 200_000)
    messages = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    messages += [(1, 2, "assistant", long_text)] * 2 + [(None, 0, "assistant", "")]
    expected_turns = [
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("assistant", long_text),
        ("assistant", long_text),
        ("user", "last"),
    ]
    assert round_trip_digests(spark, messages) == {
        1: expected_digests(expected_turns),
        None: expected_digests([("assistant", "")]),
    }
    assert round_trip_digests(spark, []) == {}


def test_long_conversation_is_split_into_segments(spark):
    conversation = spark.range(10_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "'a' AS text"
    )
    sizes = [
        size
        for [size] in rows(
            format_conversations(turns_to_messages(conversation)), "n_turns"
        )
    ]
    assert max(sizes) == 128 and sum(sizes) == 10_000


def test_streams_only_conversations_too_long_for_one_row(spark):
    for n_turns, is_streamed in [(300, False), (9_000, True)]:
        conversation = spark.range(n_turns).selectExpr(
            "1 AS conv_id", "id AS turn", "'assistant' AS role"
        )
        messages = turns_to_messages(
            conversation.withColumn("text", F.expr("rpad(string(turn), 1000, 'a')"))
        )
        digests = digest_conversations(format_conversations(messages))
        assert [row[1:5] for row in rows(digests)] == [
            expected_digests([("assistant", f"{n:a<1000}") for n in range(n_turns)])
        ]
        assert (
            "MapInArrow" in digests._jdf.queryExecution().executedPlan().toString()
        ) == is_streamed


def test_streamed_and_aggregated_digests_match(spark):
    turns_by_conv = {
        1: [0, 1],
        2: [0, 128],
        3: [None, *range(-300, 300)],
        4: [*range(200), 7],
        None: [*range(200), None],
    }
    messages = [
        (conv_id, turn, ["user", "assistant"][index % 2], random_text(index, 3))
        for conv_id, turn_numbers in turns_by_conv.items()
        for index, turn in enumerate(turn_numbers)
    ]
    segments = format_conversations(turns_to_messages(turns(spark, messages)))
    streamed = digest_conversations(segments, max_gathered_chars=1_000)
    aggregated = digest_conversations(segments)
    assert streamed.dtypes == aggregated.dtypes and rows(streamed) == rows(aggregated)


def test_is_whole_is_true_only_for_single_segment_conversations(spark):
    turns_by_conv = {
        1: [0, 127],
        2: [127, 128],
        3: [None, None],
        4: [0, None],
        5: [500],
        None: [0, 128],
    }
    messages = [
        (conv_id, turn, "assistant", "a")
        for conv_id, turn_numbers in turns_by_conv.items()
        for turn in turn_numbers
    ]
    segments = rows(
        format_conversations(turns_to_messages(turns(spark, messages))),
        "conv_id",
        "is_whole",
        "n_turns",
    )
    assert [row for row in segments if row[1]] == [
        (1, True, 2),
        (3, True, 2),
        (5, True, 1),
    ]
    assert [row for row in segments if not row[1]] == [
        (conv_id, False, 1) for conv_id in (2, 2, 4, 4, None, None)
    ]
    assert round_trip_digests(spark, messages) == {
        n: expected_digests([("assistant", "a")] * len(turn_numbers))
        for n, turn_numbers in turns_by_conv.items()
    }


def test_template_rejects_unescapable_control_string():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(closing="END")
