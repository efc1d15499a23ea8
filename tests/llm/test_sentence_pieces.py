import hashlib
import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from starcheck.llm.merge_table import MergeTable
from starcheck.llm.queries import (
    PIECE_MODEL_FILE,
    default_piece_model,
    piece_round_trips,
)
from starcheck.llm.sentence_pieces import PieceCodec, decode_ids, encode_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_numbered_docs_df,
    with_clashing_columns,
)
from tests.support.tables import to_multiset, read_rows


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(default_piece_model())


@settings(max_examples=500)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), max_size=14
    ),
    st.text("ab", max_size=30),
)
def test_merge_table_matches_naive_bpe_for_any_scores(scores, text):
    tokens = list(text)
    while merges := [
        (-scores[pair], pos)
        for pos in range(len(tokens) - 1)
        if (pair := tokens[pos] + tokens[pos + 1]) in scores
    ]:
        _, pos = min(merges)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    pieces = {
        piece: (n, scores.get(piece, 0)) for n, piece in enumerate(["a", "b", *scores])
    }
    assert MergeTable(pieces, []).encode(text) == [pieces[token][0] for token in tokens]


@settings(max_examples=300)
@given(
    st.lists(st.text(max_size=30) | st.text(" ▁\n.the-=é1", max_size=60), min_size=1)
)
def test_encode_and_decode_match_sentencepiece(library, codec, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        library.decode(row_ids) for row_ids in ids.to_pylist()
    ]


def test_encodes_repeated_spaces_and_concatenated_pieces(library, codec):
    rng = random.Random(0)
    pieces = list(codec.model.pieces)
    texts = [
        f"a{' ' * count}{suffix}"
        for count in range(70)
        for suffix in ("", "the", "\n", "😀")
    ]
    texts += ["".join(rng.choices(pieces, k=8)) for _ in range(5000)]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decodes_noncanonical_and_invalid_id_sequences(spark, library, codec):
    rng = random.Random(1)
    edge_ids = [
        0,
        1,
        2,
        35,
        259,
        264,
        28705,
        28708,
        *(3 + byte for byte in "é▁😀".encode()),
    ]
    rows = [rng.choices(edge_ids, k=rng.randint(1, 6)) for _ in range(3000)]
    ids_df = make_docs_df(
        spark, zip([*rows, None, [None, 264, -7, 10**6]]), "ids array<int>"
    )
    decoded = [row.decoded for row in decode_ids(ids_df, codec.model).collect()]
    assert decoded == [*library.decode(rows), "", "a"]


def test_round_trip_handles_edge_case_rows(spark, library, codec):
    texts = [*EDGE_CASE_TEXTS, "<s>same</s>", "<s>same</s>"]
    docs_df = with_clashing_columns(
        make_numbered_docs_df(spark, texts), "ids decoded other"
    )
    decoded_df = decode_ids(encode_texts(docs_df, codec.model), codec.model)
    assert decoded_df.collect() == [
        (n, text, library.encode(text or ""), text or "", "other")
        for n, text in enumerate(texts)
    ]
    assert encode_texts(docs_df.limit(0), codec.model).collect() == []


def test_sample_corpus_round_trip_matches_sentencepiece(spark, medium_dir, library):
    def build_expected_row(row):
        ids = library.encode(row["text"])
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    expected = map(build_expected_row, read_rows(medium_dir, "documents"))
    assert to_multiset(piece_round_trips(spark, medium_dir)) == to_multiset(expected)
