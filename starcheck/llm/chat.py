"""Render conversations of typed content parts as training text with a loss mask.

    <s>[SYS]Be brief.[/SYS][INST]What is this?<|image|>[/INST][ANS]A cat.</s>

Other roles are rendered as `[ROLE]name[TURN]text[/TURN]`. Every control string starts with `<` or
`[`. Those two characters and `&` are escaped in all content, so text cannot inject a turn or a
placeholder, and `parse_turns` recovers the content. Only column expressions are used.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from starcheck.functions.keys import quoted
from starcheck.llm.columns import let, running_sums, substrings, sanitize_text

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int>"
)
BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
ROLE = "[ROLE]"
TURN = "[TURN]"
END_TURN = "[/TURN]"
TRAINED_ROLE = "assistant"
ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;"}


@dataclass(frozen=True)
class PartVisitor:
    """Maps each type of content part to its rendered text and expanded token count.

    Subclasses can override or add `visit_<type>` methods. An attachment with missing dimensions
    counts as one patch, second or page. A part with a null type is treated as text, and a part with
    an unknown type as a single-token attachment.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        """Return a (rendered, tokens) struct for one part. `tokens` is null only for text."""
        result = when(part["type"].isNull(), self.visit_text(part))
        for name in dir(self):
            if name.startswith("visit_"):
                part_type = name.removeprefix("visit_")
                result = result.when(
                    part["type"] == part_type, getattr(self, name)(part)
                )
        return result.otherwise(placeholder("attachment", lit(1)))

    def visit_text(self, part: Column) -> Column:
        num_tokens = lit(None).cast("bigint")
        return struct(
            escape(part["text"]).alias("rendered"), num_tokens.alias("tokens")
        )

    def visit_image(self, part: Column) -> Column:
        patches_x, patches_y = (
            _sanitize_dimension(part[dim]) / self.patch_pixels
            for dim in ("width", "height")
        )
        return placeholder("image", ceil(patches_x) * ceil(patches_y))

    def visit_audio(self, part: Column) -> Column:
        return placeholder(
            "audio", ceil(_sanitize_dimension(part["seconds"]) * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return placeholder(
            "document", _sanitize_dimension(part["pages"]) * self.tokens_per_page
        )


def placeholder(part_type: str, num_tokens: Column) -> Column:
    return struct(
        lit(f"<|{part_type}|>").alias("rendered"),
        num_tokens.cast("bigint").alias("tokens"),
    )


def text_parts(text: Column) -> Column:
    """Wrap plain text as a content array with a single PART_SCHEMA element."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def escape(text: Column) -> Column:
    text = sanitize_text(text)
    for plain, escaped in ESCAPES.items():
        text = replace(text, lit(plain), lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES.items()):
        text = replace(text, lit(escaped), lit(plain))
    return text


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    *,
    content: str = "text",
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Format (conv_id, turn, role, content) rows into one row per `conv_id`.

    The content column is either plain text or an array of PART_SCHEMA structs.

    Returns `formatted`, its `loss_spans` (the start and exclusive end of each assistant text part,
    in code points), its `attachments` (type, uri, tokens and placeholder span, in order) and their
    total `attachment_tokens`. Each row is built in a single task. If a conversation may be too long
    for that, set `turns_per_segment` to split it by turn number. The `formatted` texts, ordered by
    `segment`, then contain the conversation's turns, and each segment starts with BOS_TOKEN.

    Null texts, contents and roles are treated as empty. Null turns sort first, ties on turn number
    are broken by rendered text, and duplicate rows produce duplicate turns. Null ids are grouped
    into one conversation. Other columns are ignored, and empty input produces empty output.
    """
    parts = col(quoted(content))
    if not dict(turns_df.dtypes)[content].startswith("array"):
        parts = text_parts(parts)
    parts = coalesce(parts, array())
    segment = floor(col("turn") / turns_per_segment) if turns_per_segment else lit(0)
    rendered_df = turns_df.select(
        "conv_id",
        segment.cast("bigint").alias("segment"),
        "turn",
        _render_turn(col("role"), parts, visitor).alias("pieces"),
    )
    sorted_pieces = flatten(
        sort_array(collect_list(struct("turn", "pieces")))["pieces"]
    )
    pieces = concat(array(_piece(lit(BOS_TOKEN))), sorted_pieces)
    segments_df = rendered_df.groupBy("conv_id", "segment").agg(
        let(pieces, _with_offsets).alias("pieces")
    )

    def select_pieces(predicate, *fields: str) -> Column:
        filtered = F.filter("pieces", predicate)
        return transform(
            filtered, lambda piece: struct(*[piece[f].alias(f) for f in fields])
        )

    attachments = select_pieces(
        lambda p: p["tokens"].isNotNull(), "type", "uri", "tokens", "start", "end"
    )
    return segments_df.select(
        "conv_id",
        "segment",
        array_join("pieces.rendered", "").alias("formatted"),
        select_pieces(lambda piece: piece["trained"], "start", "end").alias(
            "loss_spans"
        ),
        attachments.alias("attachments"),
    ).withColumn(
        "attachment_tokens",
        aggregate("attachments.tokens", lit(0).cast("bigint"), lambda acc, x: acc + x),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into (role, text) turns. Placeholders stay in the text."""
    opening = "|".join(re.escape(start) for start, _ in ROLE_MARKERS.values())
    closing = "|".join(
        re.escape(end) for _, end in [*ROLE_MARKERS.values(), (TURN, END_TURN)]
    )
    custom_opening = rf"{re.escape(ROLE)}([^\[]*){re.escape(TURN)}"
    pattern = rf"(?s)(?:({opening})|{custom_opening})(.*?)(?:{closing})"

    def parse_turn(turn: Column) -> Column:
        marker, name, text = (
            regexp_extract(turn, pattern, group) for group in (1, 2, 3)
        )
        role_cases = [
            when(marker == start, role) for role, (start, _) in ROLE_MARKERS.items()
        ]
        role = coalesce(*role_cases, unescape(name))
        return struct(role.alias("role"), unescape(text).alias("text"))

    return transform(regexp_extract_all(formatted, lit(pattern), 0), parse_turn)


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the concatenated, unescaped text covered by the loss mask."""
    return unescape(array_join(substrings(formatted, loss_spans), ""))


def _sanitize_dimension(value: Column) -> Column:
    return when((value > 0) & (value < 2**31), value.cast("double")).otherwise(1.0)


def _piece(rendered: Column, **metadata: Column) -> Column:
    """Build the struct for one piece of output: a marker, text or a placeholder."""
    fields = {
        "trained": "boolean",
        "type": "string",
        "uri": "string",
        "tokens": "bigint",
    }
    return struct(
        rendered.alias("rendered"),
        *[
            metadata.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in fields.items()
        ],
    )


def _render_turn(role: Column, parts: Column, visitor: PartVisitor) -> Column:
    def render_marker(marker_idx: int, default: Column) -> Column:
        role_cases = [
            when(role == name, pair[marker_idx]) for name, pair in ROLE_MARKERS.items()
        ]
        return array(_piece(coalesce(*role_cases, default)))

    def render_part(part: Column) -> Column:
        return let(
            visitor.visit(part),
            lambda result: _piece(
                result["rendered"],
                trained=(role == TRAINED_ROLE) & result["tokens"].isNull(),
                type=part["type"],
                uri=part["uri"],
                tokens=result["tokens"],
            ),
        )

    custom_opening = concat(lit(ROLE), escape(role), lit(TURN))
    return concat(
        render_marker(0, custom_opening),
        transform(parts, render_part),
        render_marker(1, lit(END_TURN)),
    )


def _with_offsets(pieces: Column) -> Column:
    """Add each piece's start and end offsets within the concatenated text."""
    ends = running_sums(transform(pieces, lambda piece: length(piece["rendered"])))
    return zip_with(
        pieces,
        ends,
        lambda p, end: p.withField("start", end - length(p["rendered"])).withField(
            "end", end
        ),
    )
