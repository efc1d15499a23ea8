"""Test the vectorized word helpers against pure Python reference implementations."""

import re
from itertools import groupby, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starcheck.llm.batches import WordCache, iter_text_chunks
from starcheck.llm.words import split_on_whitespace, split_lowercase_words, sorted_sets

TEXTS = st.lists(st.text("aAbé漢😀’1 \n\x00", max_size=40), max_size=6)


def listed(words):
    vocabulary, indices = words.vocabulary()
    tokens = vocabulary.take(indices).to_pylist()
    return [tokens[start:end] for start, end in pairwise(words.bounds)]


@settings(max_examples=300)
@given(TEXTS)
def test_tokenization_matches_python_reference(texts):
    batch = pa.array(["skipped", *texts], pa.string())[1:]
    lowered = [text.lower() for text in texts]
    assert listed(split_on_whitespace(batch)) == [
        re.findall("[^ \n]+", text) for text in lowered
    ]
    assert listed(split_lowercase_words(batch, str.isalpha)) == [
        ["".join(run) for is_alpha, run in groupby(text, str.isalpha) if is_alpha]
        for text in lowered
    ]


@settings(max_examples=300)
@given(TEXTS, st.integers(1, 4))
def test_hashes_match_if_and_only_if_shingles_match(texts, width):
    words = split_on_whitespace(pa.array(texts, pa.string()))
    expected = [
        [
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        for tokens in listed(words)
    ]
    hashes, offsets = words.shingles(width)
    pairs = set(zip(sum(expected, []), hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))
    sizes = [end - start for start, end in pairwise(sorted_sets(hashes, offsets)[1])]
    assert sizes == [len(set(shingles)) for shingles in expected]


def test_chunks_cover_all_rows_without_splitting_long_texts():
    texts = pa.array(["ab", "cd", "e" * 9, "", "f"])
    assert list(iter_text_chunks(texts, 4)) == [slice(0, 2), slice(2, 3), slice(3, 5)]


def test_full_cache_evicts_and_recomputes_entries():
    misses = []
    cache = WordCache(
        lambda uncached: misses.extend(uncached) or map(len, uncached), capacity=4
    )
    results = [cache(pa.array(words)) for words in (["a", "bb"], ["bb", "ccc"], ["a"])]
    assert results == [[1, 2], [2, 3], [1]] and misses == ["a", "bb", "ccc", "a"]
