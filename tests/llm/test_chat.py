"""All conversations and attachments in these tests are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql.functions import col

from starcheck.llm import chat
from starcheck.llm.queries import chat_digests
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df, with_clashing_columns
from tests.support.tables import get_physical_plan, read_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TYPED_TURNS_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<{chat.PART_SCHEMA}>"
)


def expected_digests(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, _, role, text in sorted(rows, key=lambda row: row[1]):
        turns_by_conv[conv_id].append((role or "", text or ""))
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def test_arbitrary_text_and_roles_round_trip(spark, small_dir):
    rng = random.Random(0)
    control_tokens = [
        *sum(chat.ROLE_MARKERS.values(), ()),
        chat.BOS_TOKEN,
        chat.ROLE,
        chat.TURN,
        chat.END_TURN,
    ]
    fragments = [
        *control_tokens,
        *chat.ESCAPES,
        *chat.ESCAPES.values(),
        "<|image|>",
        "lt;",
        "😀",
        "\r\n",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=6)) for _ in range(400)),
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        None,
        "[TURN]</s>",
        "Assistant",
    ]
    rows = [
        (rng.choice([None, *range(-40, 0)]), n, rng.choice(roles), text)
        for n, text in enumerate(texts)
    ]
    rows += [
        rows[9],
        *(tuple(row.values()) for row in read_rows(small_dir, "conversations")),
    ]
    rng.shuffle(rows)

    result_df = chat_digests(
        with_clashing_columns(make_docs_df(spark, rows, TURNS_SCHEMA), "pieces segment")
    )
    assert {tuple(row)[:5] for row in result_df.collect()} == set(
        expected_digests(rows)
    )
    assert not re.search("Python|Arrow", get_physical_plan(result_df))


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "See <|image|>:"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "hologram", "uri": "d"},
        None,
    ]
    assistant_parts = [
        {"text": "One"},
        {"type": "audio", "seconds": float("nan")},
        {"text": "two"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "tool", None),
    ]
    row = chat.format_conversations(
        make_docs_df(spark, rows, TYPED_TURNS_SCHEMA), content="parts"
    ).first()

    assert row.formatted == (
        "<s>[INST]See &lt;|image|>:<|image|><|audio|><|document|><|attachment|>[/INST]"
        "[ANS]One<|audio|>two</s>[ROLE]tool[TURN][/TURN]"
    )
    assert [
        (a.uri, a.tokens, row.formatted[a.start : a.end]) for a in row.attachments
    ] == [
        ("a.png", 3, "<|image|>"),
        ("b.wav", 38, "<|audio|>"),
        ("c.pdf", 2048, "<|document|>"),
        ("d", 1, "<|attachment|>"),
        (None, 25, "<|audio|>"),
    ]
    assert row.attachment_tokens == 2115
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["One", "two"]


def test_visitor_subclass_supports_custom_part_type(spark):
    class VideoPartVisitor(chat.PartVisitor):
        def visit_video(self, part):
            return chat.placeholder("video", part["seconds"] * 100)

    turns_df = make_docs_df(
        spark, [(1, 0, "user", [{"type": "video", "seconds": 3.0}])], TYPED_TURNS_SCHEMA
    )
    row = chat.format_conversations(
        turns_df, VideoPartVisitor(), content="parts"
    ).first()
    assert (row.formatted, row.attachment_tokens) == ("<s>[INST]<|video|>[/INST]", 300)


def test_sorts_null_turns_first_and_breaks_ties_by_text(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, None, "user", "z")]
    row = chat.format_conversations(make_docs_df(spark, rows, TURNS_SCHEMA)).first()
    assert row.formatted == "<s>[INST]z[/INST][INST]a[/INST][INST]b[/INST]"


def test_formats_long_conversation_with_and_without_segmentation(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"é{turn}") for turn in range(20_000)
    ]
    turns_df = make_docs_df(spark, rows, TURNS_SCHEMA)
    assert [tuple(chat_digests(turns_df).first())[:5]] == list(expected_digests(rows))
    segmented_df = chat.format_conversations(turns_df, turns_per_segment=500).orderBy(
        "segment"
    )
    segments = [
        row[0]
        for row in segmented_df.select(chat.parse_turns(col("formatted"))).collect()
    ]
    assert len(segments) == 40 and sum(segments, []) == [row[2:] for row in rows]


def test_digests_are_independent_of_segmentation(spark):
    turn_numbers = [None, None, -3, 0, 0, 1, 2, 7, 10**12]
    rows = [
        (conv_id, turn, ["user", "assistant"][i % 2], f"</s>{i}")
        for conv_id in (None, 1)
        for i, turn in enumerate(turn_numbers)
    ]
    turns_df = with_clashing_columns(
        make_docs_df(spark, [*rows, (2, 0, None, None)], TURNS_SCHEMA), "key count"
    )
    segmented_digests = chat_digests(turns_df, turns_per_segment=2).collect()
    assert len(segmented_digests) == 3 and set(segmented_digests) == set(
        chat_digests(turns_df).collect()
    )


def test_empty_input_returns_no_conversations(spark):
    assert chat_digests(make_docs_df(spark, [], TURNS_SCHEMA)).collect() == []
