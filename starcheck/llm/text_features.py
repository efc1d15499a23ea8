"""Fixed-length text feature vectors built from character, word and repetition statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starcheck.llm.arrays import segment_ids, segment_sums
from starcheck.llm.batches import buffers
from starcheck.llm.words import Words, split_on_whitespace, sorted_sets

WORD_BUCKETS = 256
MAX_WORD_LENGTH = 23
NUM_FEATURES = 256 + WORD_BUCKETS + (MAX_WORD_LENGTH + 1) + 8


def text_features(texts: pa.Array) -> np.ndarray:
    """Return NUM_FEATURES values, roughly in [0, 1], per full text. Empty texts get all zeros."""
    data, offsets = buffers(texts)
    words = split_on_whitespace(texts)
    lines = Words.from_mask(data, offsets, data != ord("\n"))
    word_hashes = words.hashes()
    n_bytes = np.diff(offsets)
    n_words = np.diff(words.bounds)
    n_lines = np.diff(lines.bounds)
    n_punctuated_lines = segment_sums(
        np.isin(data[lines.ends - 1], list(b'.!?"')), lines.bounds
    )
    return np.column_stack(
        [
            _sqrt_frequencies(data, offsets, 256),
            _sqrt_frequencies(
                (word_hashes % WORD_BUCKETS).view(np.int64), words.bounds, WORD_BUCKETS
            ),
            _sqrt_frequencies(
                np.minimum(words.ends - words.starts, MAX_WORD_LENGTH),
                words.bounds,
                MAX_WORD_LENGTH + 1,
            ),
            np.log1p(n_words) / 10,
            np.log1p(n_bytes / np.maximum(n_words, 1)) / 5,
            np.log1p(n_words / np.maximum(n_lines, 1)) / 5,
            n_words / (n_words + 10),
            n_punctuated_lines / np.maximum(n_lines, 1),
            _duplicate_ratio(word_hashes, words.bounds),
            _duplicate_ratio(*words.shingles(3)),
            _duplicate_ratio(lines.hashes(), lines.bounds),
        ]
    )


def _sqrt_frequencies(
    values: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return the relative frequencies in each segment, square-rooted to stabilize the variance."""
    sizes = np.diff(offsets)
    counts = np.bincount(
        segment_ids(sizes) * n_bins + values, minlength=len(sizes) * n_bins
    )
    return np.sqrt(counts.reshape(-1, n_bins) / np.maximum(sizes, 1)[:, None])


def _duplicate_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = np.diff(offsets)
    return (sizes - np.diff(sorted_sets(hashes, offsets)[1])) / np.maximum(sizes, 1)
