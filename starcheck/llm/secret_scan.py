"""Credential detection and redaction using regex rules and sliding-window entropy.

Implemented entirely as row-level column expressions, so no shuffle or Python UDF is needed.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from starcheck.functions.keys import quoted
from starcheck.llm.columns import (
    let,
    running_sums,
    scan,
    substrings,
    sanitized_text_column,
)

# Entropy terms are summed in fixed point so rounding error does not accumulate over long strings.
_FIXED_POINT_SCALE = 1 << 32
_RANGES_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """Regex rule that flags `pattern` matches whose `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Entropy check that flags `window` characters of `alphabet` with entropy >= `min_bits`."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# At these window sizes, random strings have about 3.4 (hex) and 4.25 (base64) bits of entropy.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_=-", 24, 4.0
    ),
)
# Common false positives: digit-free words and paths, UUIDs, placeholders and sequential characters.
ALLOW_LIST = (
    r"^[^0-9]*$",
    r"(?i)^([a-z_/-]*[=/_-])?[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?i)example|sample|placeholder|changeme|dummy|xxxxxx",
    r"(?i)abcdefghij|0123456789",
)


@dataclass(frozen=True)
class SecretScanner:
    """Regex and entropy scanner. The allow list suppresses entropy candidates, not rule matches."""

    rules: Sequence[SecretRule] = RULES
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def spans(self, text: Column) -> Column:
        """Return each secret's (kind, start, end), sorted by start, then kind declaration order."""
        ranges_by_kind = [(rule.kind, _rule_ranges(text, rule)) for rule in self.rules]
        ranges_by_kind += [
            (char_class.kind, self._entropy_ranges(text, char_class))
            for char_class in self.classes
        ]
        tagged = [
            _tag_ranges(ranges, order, kind)
            for order, (kind, ranges) in enumerate(ranges_by_kind)
        ]
        return transform(
            sort_array(concat(*tagged)),
            lambda span: struct(
                *[span[name].alias(name) for name in ("kind", "start", "end")]
            ),
        )

    def _entropy_ranges(self, text: Column, char_class: CharacterClass) -> Column:
        pattern = f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
        allow_pattern = "|".join(f"(?:{entry})" for entry in self.allow_list) or "(?!)"
        candidates = F.filter(
            _matches(text, pattern), lambda match: ~match["text"].rlike(allow_pattern)
        )
        return flatten(
            transform(candidates, lambda match: _high_entropy_ranges(match, char_class))
        )


def find_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    *,
    text: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Add or replace the `output` column with an array of (kind, start, end) secret spans.

    Offsets are zero-based code points, end exclusive. Each rule returns its leftmost
    non-overlapping matches, but spans of different kinds may overlap. Null text has no spans, and
    duplicate rows are scanned independently.
    """
    return docs.withColumn(output, let(sanitized_text_column(text), scanner.spans))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    *,
    text: str = "text",
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each run of secret characters with `mask`, leaving other text and nulls unchanged."""

    def mask_spans(source: Column, spans: Column) -> Column:
        gap_starts = concat(array(lit(0)), scan(spans["end"], greatest))
        gap_ends = concat(spans["start"], array(length(source)))
        gaps = F.filter(
            zip_with(gap_starts, gap_ends, _range),
            lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(spans)),
        )
        return when(size(spans) > 0, array_join(substrings(source, gaps), mask))

    redacted = let(
        sanitized_text_column(text),
        lambda t: let(scanner.spans(t), lambda s: mask_spans(t, s)),
    )
    return docs.withColumn(text, coalesce(redacted, col(quoted(text))))


def _range(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _tag_ranges(ranges: Column, order: int, kind: str) -> Column:
    return transform(
        ranges,
        lambda span: struct(
            span["start"].alias("start"),
            lit(order).alias("order"),
            span["end"].alias("end"),
            lit(kind).alias("kind"),
        ),
    )


def _matches(text: Column, pattern: str) -> Column:
    """Return each regex match's (start, end, text), deriving offsets from gap and match lengths."""

    def add_offsets(matches: Column) -> Column:
        gaps = when(size(matches) > 0, F.slice(split(text, pattern), 1, size(matches)))
        offset_deltas = zip_with(
            gaps.otherwise(matches), matches, lambda a, b: length(a) + length(b)
        )
        return zip_with(
            matches,
            running_sums(offset_deltas),
            lambda match, end: _range(end - length(match), end).withField(
                "text", match
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _rule_ranges(text: Column, rule: SecretRule) -> Column:
    def meets_min_length(match: Column) -> Column:
        value = regexp_extract(match["text"], rule.pattern, rule.group)
        return length(value) >= rule.min_length

    return F.filter(_matches(text, rule.pattern), meets_min_length)


def _high_entropy_ranges(match: Column, char_class: CharacterClass) -> Column:
    """Return the text ranges covered by one candidate's high-entropy windows.

    A window of `n` characters with counts `c` has entropy `log2(n) - sum(c * log2(c)) / n`. Sliding
    the window changes only two counts, so the sum is updated incrementally in the `weight` field.
    """
    window_size = char_class.window
    terms = [
        round(count * math.log2(count or 1) * _FIXED_POINT_SCALE)
        for count in range(window_size + 2)
    ]
    term_deltas = lit(
        [terms[count + 1] - terms[count] for count in range(window_size + 1)]
    )
    max_weight = (
        round(
            (math.log2(window_size) - char_class.min_bits)
            * window_size
            * _FIXED_POINT_SCALE
        )
        + window_size
    )

    def slide_window(state: Column, incoming: Column, outgoing: Column) -> Column:
        counts = state["counts"]
        removed_weight = when(
            outgoing >= 0, term_deltas[counts[outgoing] - 1]
        ).otherwise(0)
        new_counts = transform(
            counts,
            lambda n, i: n + (i == incoming).cast("int") - (i == outgoing).cast("int"),
        )
        new_state = state.withField("counts", new_counts).withField(
            "weight", state["weight"] + term_deltas[counts[incoming]] - removed_weight
        )
        return when(incoming == outgoing, state).otherwise(new_state)

    def update_ranges(state: Column, chars_read: Column) -> Column:
        end = match["start"] + chars_read
        open_range = get(state["open"], 0)
        with_extended_range = state.withField(
            "open", array(_range(open_range["start"], end))
        )
        with_new_range = state.withField(
            "open", array(_range(end - window_size, end))
        ).withField("closed", concat(state["closed"], state["open"]))
        skip_window = (chars_read < window_size) | (state["weight"] > max_weight)
        return (
            when(skip_window, state)
            .when(open_range["end"] >= end - window_size, with_extended_range)
            .otherwise(with_new_range)
        )

    def scan_windows(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            new_state = slide_window(
                state, codes[i], coalesce(get(codes, i - window_size), lit(-1))
            )
            return let(new_state, lambda s: update_ranges(s, i + 1))

        initial_state = struct(
            array_repeat(lit(0), len(char_class.alphabet)).alias("counts"),
            lit(0).cast("bigint").alias("weight"),
            array().cast(_RANGES_SCHEMA).alias("open"),
            array().cast(_RANGES_SCHEMA).alias("closed"),
        )
        positions = sequence(lit(0), size(codes) - 1)
        return aggregate(
            positions, initial_state, step, lambda s: concat(s["closed"], s["open"])
        )

    alphabet = lit(char_class.alphabet)
    return let(
        transform(split(match["text"], ""), lambda c: instr(alphabet, c) - 1),
        scan_windows,
    )
