"""All turns and attachments here are made up for the tests."""

import hashlib
import random

import pytest

from rowferry.llm.chat import PART_FIELDS, format_conversations
from rowferry.llm.chat_audit import audit_text_conversations, conversation_digests
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import collect_rows

PART_SCHEMA = ",".join(f"{name}:{data_type}" for name, data_type in PART_FIELDS.items())
TURN_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_SCHEMA}>>"
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_renders_placeholders_and_preserves_attachment_order(spark):
    question = [
        {"type": "text", "text": "See "},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        {"type": "text", "text": "<|image|>"},
    ]
    answer = [
        {"type": "document", "uri": "care.pdf", "pages": 2},
        None,
        {"type": "image"},
    ]
    turns = spark.createDataFrame(
        [(1, 7, "assistant", answer), (1, 3, "user", question)], TURN_SCHEMA
    )
    (page,) = format_conversations(with_conflicting_columns(turns)).collect()
    assert page.text == (
        "<|im_start|>user<|im_sep|>See <|image|><|audio|><\\|image|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|><|document|><|image|><|im_end|>\n"
    )
    assert [page.text[start:end] for start, end in page.loss_spans] == [
        "<|document|><|image|>"
    ]
    assert page.attachments == [
        ("image", "cat.png", 3),
        ("audio", "purr.wav", 38),
        ("document", "care.pdf", 512),
        ("image", None, 1),
    ]
    assert page.attachment_tokens == 554


def test_unknown_part_type_preserves_attachment_or_text(spark):
    parts = [
        {"type": "video", "uri": "leap.mp4"},
        {"type": "aside", "text": "!"},
        {"uri": "x.bin"},
    ]
    turns = spark.createDataFrame([(1, 0, "user", parts)], TURN_SCHEMA)
    (page,) = format_conversations(turns).collect()
    assert (
        page.text
        == "<|im_start|>user<|im_sep|><|attachment|>!<|attachment|><|im_end|>\n"
    )
    assert page.attachments == [("video", "leap.mp4", 1), (None, "x.bin", 1)]
    assert format_conversations(turns.limit(0)).isEmpty()


@pytest.mark.parametrize("page_turns", [1000, 4])
def test_adversarial_turns_round_trip(strict_spark, page_turns):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "<\\|",
        "$1",
        *EDGE_CASE_TEXTS,
    ]
    roles = ["user", "assistant", None, "<|im_sep|>\n<"]
    rows = [
        (
            conv_id,
            rng.choice([None, 0, 1, 2, 10**15]),
            rng.choice(roles),
            rng.choices(fragments, k=4),
        )
        for conv_id in [None, None, 1, *[2] * 4, *[3] * 5, *[4] * 90]
    ]
    rows += rows[-3:]
    turn_rows = [
        (*row, [{"type": "text", "text": text} for text in texts])
        for *row, texts in rows
    ]
    turns = strict_spark.createDataFrame(turn_rows, TURN_SCHEMA)
    pages = format_conversations(turns, page_turns=page_turns)
    assert pages.filter(pages.n_turns > page_turns).isEmpty()

    digests = {
        conv_id: rest[:4]
        for conv_id, *rest in collect_rows(conversation_digests(pages))
    }
    assert len(digests) == 5
    for conv_id, actual in digests.items():
        conv_turns = sorted(
            (turn is None, turn, role or "", "".join(filter(None, texts)))
            for key, turn, role, texts in rows
            if key == conv_id
        )
        assistant_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        assert actual == [
            len(conv_turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        ]


def test_paginates_by_size_without_splitting_turns(strict_spark):
    lengths = random.Random(0).choices([0, 5, 400, 9000], k=60)
    texts_by_conv = {
        1: ["é" * 300] * 4,
        2: ["x" * length for length in lengths],
        3: [""],
    }
    rows = [
        (conv_id, turn, "assistant", [{"type": "text", "text": text}])
        for conv_id, texts in texts_by_conv.items()
        for turn, text in enumerate(texts)
    ]
    turns = strict_spark.createDataFrame(rows, TURN_SCHEMA)
    pages = (
        format_conversations(turns, page_turns=8, page_bytes=1000)
        .orderBy("page")
        .collect()
    )
    for conv_id, texts in texts_by_conv.items():
        conv_pages = [page for page in pages if page.conv_id == conv_id]
        contents = [
            [page.text[start:end] for start, end in page.loss_spans]
            for page in conv_pages
        ]
        assert sum(contents, []) == texts
        assert [(page.page, page.n_pages) for page in conv_pages] == list(
            enumerate([len(conv_pages)] * len(conv_pages))
        )
        assert all(
            len(page) <= 8 and len("".join(page[:-1]).encode()) < 1000
            for page in contents
        )


def test_text_audit_handles_null_text_and_empty_input(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    turns = spark.createDataFrame([(1, 0, "assistant", None)], schema)
    expected = (1, 1, sha256("assistant\n\n"), 0, sha256(""), 42)
    assert collect_rows(audit_text_conversations(turns)) == [expected]
    assert audit_text_conversations(turns.limit(0)).isEmpty()
