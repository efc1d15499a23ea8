"""All keys, tokens and passwords in these tests are synthetic and grant no access."""

import math
import random
import re
import string
from collections import Counter

from starcheck.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_numbered_docs_df,
    with_clashing_columns,
)
from tests.support.tables import get_physical_plan, read_rows

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_TYPES = ["assign", "access", "hex", "entropy_hex", "entropy_base64"]
HIGH_ENTROPY_TOKEN = "q7Zr2LmX9vKd4TnB8wYc1HsG5fJp"


def brute_force(text):
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    for char_class in CHARACTER_CLASSES:
        match_mask, window_size = bytearray(len(text)), char_class.window
        for match in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{window_size},}}", text
        ):
            if any(re.search(pattern, match[0]) for pattern in ALLOW_LIST):
                continue
            for offset in range(match.start(), match.end() - window_size + 1):
                probabilities = [
                    count / window_size
                    for count in Counter(text[offset : offset + window_size]).values()
                ]
                if (
                    -sum(p * math.log2(p) for p in probabilities)
                    >= char_class.min_bits - 1e-9
                ):
                    match_mask[offset : offset + window_size] = b"1" * window_size
        spans += [
            (char_class.kind, *run.span()) for run in re.finditer(b"1+", match_mask)
        ]
    return sorted(spans, key=lambda span: (span[1], SECRET_TYPES.index(span[0])))


def collect_secrets(spark, texts, *scanner):
    rows = find_secrets(make_numbered_docs_df(spark, texts), *scanner).collect()
    return [list(map(tuple, row.secrets)) for row in rows]


def generate_random_texts():
    rng = random.Random(0)
    fragments = [
        "token",
        "API_key",
        "PassWd",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "AKIA",
    ]
    alphabets = [
        "0123456789abcdef",
        "ABCDEF012",
        string.ascii_letters + "0123456789+/",
        "a1",
    ]

    def generate_fragment():
        if rng.random() < 0.7:
            return rng.choice(fragments)
        return "".join(rng.choices(rng.choice(alphabets), k=rng.randint(9, 45)))

    return ["".join(generate_fragment() for _ in range(30)) for _ in range(300)]


def test_spans_match_brute_force(spark, small_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(),
        *(row["text"] for row in read_rows(small_dir, "documents")),
    ]
    texts += [
        "token=token:abcdefghijklm",
        f"{HIGH_ENTROPY_TOKEN}{'1' * 60}{HIGH_ENTROPY_TOKEN}",
    ]
    expected = list(map(brute_force, texts))
    assert collect_secrets(spark, texts) == expected
    assert {span[0] for spans in expected for span in spans} == set(SECRET_TYPES)


def test_handles_long_text_with_thousands_of_secrets(spark):
    text = " é ".join(f"{number:016x}" for number in range(20_000))
    assert collect_secrets(spark, [text]) == [brute_force(text)]
    assert (
        redact_secrets(make_numbered_docs_df(spark, [text]), mask="").first().text
        == " é " * 19_999
    )


def test_allow_list_suppresses_entropy_findings_but_not_rule_matches(spark):
    texts = [
        HIGH_ENTROPY_TOKEN,
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE",
        "token = EXAMPLE_VALUE_1",
    ]
    assert collect_secrets(spark, texts) == [
        [("entropy_base64", 0, 28)],
        [],
        [("assign", 0, 23)],
    ]
    assert collect_secrets(spark, texts, SecretScanner(allow_list=()))[1] == [
        ("entropy_base64", 0, 35)
    ]


def test_redaction_masks_each_merged_span(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(),
        f"\ufeff{HIGH_ENTROPY_TOKEN}\ufeff",
    ]

    def redact_brute_force(text):
        characters = list(text)
        for _, start, end in brute_force(text):
            characters[start:end] = "§" * (end - start)
        return re.sub("§+", "[REDACTED]", "".join(characters))

    redacted_rows = redact_secrets(make_numbered_docs_df(spark, texts)).collect()
    assert [row.text for row in redacted_rows] == [
        text and redact_brute_force(text) for text in texts
    ]


def test_handles_extra_columns_duplicates_and_empty_input_without_udfs(spark):
    docs_df = with_clashing_columns(
        make_docs_df(spark, [(None, HIGH_ENTROPY_TOKEN)] * 2), "secrets start kind"
    )
    redacted_df = redact_secrets(docs_df)
    assert (
        redacted_df.collect() == [(None, "[REDACTED]", "secrets", "start", "kind")] * 2
    )
    assert (
        find_secrets(docs_df).columns == docs_df.columns
        and find_secrets(docs_df.limit(0)).count() == 0
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(redacted_df))
