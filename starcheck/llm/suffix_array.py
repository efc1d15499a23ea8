"""Suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

from __future__ import annotations

import numpy as np

from starcheck.llm.arrays import run_start_mask, read_uint64_windows, keep_first_bytes


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of a sequence of positive integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size, dtype=np.int32)
    text = np.zeros(size + 3, np.int32)
    text[:size] = symbols
    return _merge_remaining(text, _sort_sample_suffixes(text, size), size)


def same_prefix_as_previous(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the suffixes that share their first `length` bytes with the previous one."""
    windows = read_uint64_windows(data)
    same_prefix = np.ones(len(suffixes), bool)
    for offset in range(0, length, 8):
        same_prefix &= ~run_start_mask(
            keep_first_bytes(windows[offset:][suffixes], length - offset)
        )
    return same_prefix


def _sort_sample_suffixes(text: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at 1 and 2 modulo 3 by ranking their triples, recursing if ranks tie."""
    # If the mod-1 suffixes end with a full triple, a padding triple separates the two rank halves.
    mod1_positions = np.arange(1, size + (size % 3 == 1), 3, dtype=np.int32)
    sample = np.concatenate([mod1_positions, np.arange(2, size, 3, dtype=np.int32)])
    ranks = _dense_ranks(
        _encode_triples(text[sample], text[1:][sample], text[2:][sample])
    )
    sample = sample[
        np.argsort(ranks) if ranks.max() == len(ranks) else suffix_array(ranks)
    ]
    return sample[sample < size]


def _merge_remaining(text: np.ndarray, sample: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at 0 modulo 3, and merge them into the sorted sample.

    Comparing with a mod-1 suffix takes one symbol, and with a mod-2 suffix two. Both positions
    are then in the sample, so the sample ranks break any tie.
    """
    rank = np.zeros(size + 3, np.int32)
    rank[sample] = np.arange(1, len(sample) + 1, dtype=np.int32)

    def encode_pairs(positions: np.ndarray) -> np.ndarray:
        return text[positions].astype(np.int64) << 32 | rank[1:][positions]

    mod0 = np.arange(0, size, 3, dtype=np.int32)
    mod0 = mod0[np.argsort(encode_pairs(mod0))]
    is_mod1 = sample % 3 == 1
    merge_indices = np.arange(len(mod0)) + np.searchsorted(
        encode_pairs(sample[is_mod1]), encode_pairs(mod0)
    )
    mod0_and_mod2 = np.concatenate([mod0, sample[~is_mod1]])
    triple_keys = _encode_triples(
        text[mod0_and_mod2], text[1:][mod0_and_mod2], rank[2:][mod0_and_mod2]
    )
    merge_indices += np.searchsorted(triple_keys[len(mod0) :], triple_keys[: len(mod0)])

    merged = np.full(size, -1, np.int32)
    merged[merge_indices] = mod0
    merged[merged < 0] = sample
    return merged


def _encode_triples(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    """Encode each triple as one integer, preserving lexicographic order."""
    pairs = first.astype(np.int64) * (int(second.max()) + 1) + second
    base = int(third.max()) + 1
    if (int(pairs.max()) + 1) * base >= 1 << 63:
        pairs = _dense_ranks(pairs).astype(np.int64)
    return pairs * base + third


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the dense rank of each key, starting at 1."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(run_start_mask(keys[order]), dtype=np.int32)
    return ranks
