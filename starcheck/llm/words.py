"""Vectorized word tokenization and shingling for batches of texts, with no per-word Python loop."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcheck.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    read_uint64_windows,
    keep_first_bytes,
    mix64,
    odd_multipliers,
    concat_ranges,
    segment_sums,
)
from starcheck.llm.batches import buffers, to_string_array


@dataclass(frozen=True)
class Words:
    """Word `i` is `data[starts[i]:ends[i]]`. Text `t` has the words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_mask(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> Words:
        """Build words from the maximal runs of bytes in `word_mask`, split at text boundaries."""
        is_start = word_mask.copy()
        is_end = word_mask.copy()
        is_start[1:] &= ~word_mask[:-1]
        is_end[:-1] &= ~word_mask[1:]
        boundaries = text_offsets[(text_offsets > 0) & (text_offsets < len(data))]
        is_start[boundaries], is_end[boundaries - 1] = (
            word_mask[boundaries],
            word_mask[boundaries - 1],
        )
        starts = np.flatnonzero(is_start)
        return cls(
            data,
            starts,
            np.flatnonzero(is_end) + 1,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = read_uint64_windows(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(keep_first_bytes(windows[self.starts], lengths)) + lengths.view(
            np.uint64
        )
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        block_ids = concat_ranges(1, n_tail_blocks)
        offsets = np.repeat(self.starts[long_words], n_tail_blocks) + 8 * block_ids
        tails = mix64(
            keep_first_bytes(
                windows[offsets],
                np.repeat(self.ends[long_words], n_tail_blocks) - offsets,
            )
        )
        hashes[long_words] += segment_sums(
            mix64(tails + block_ids.view(np.uint64)), sizes_to_offsets(n_tail_blocks)
        )
        return mix64(hashes)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        words = (
            to_string_array(self.data, offsets)
            .take(np.arange(1, len(offsets), 2))
            .dictionary_encode()
        )
        return words.dictionary, words.indices.to_numpy()

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles, in order, and the per-text offsets.

        A text with fewer than `width` words yields a single shingle; one with no words yields none.
        """
        counts = np.diff(self.bounds)
        padded_offsets = sizes_to_offsets(counts + width - 1)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], counts)] = self.hashes()
        combined = np.zeros(padded_offsets[-1], np.uint64)
        for shift, multiplier in enumerate(odd_multipliers(width)):
            combined += padded[shift : shift + len(combined)] * multiplier
        sizes = np.maximum(counts - width + 1, np.minimum(counts, 1))
        return mix64(
            combined[concat_ranges(padded_offsets[:-1], sizes)]
        ), sizes_to_offsets(sizes)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split the texts on ASCII whitespace."""
    data, offsets = buffers(pc.ascii_lower(texts))
    return Words.from_mask(data, offsets, ~is_blank(data))


def split_lowercase_words(texts: pa.Array, predicate: Callable[[str], bool]) -> Words:
    """Lowercase the texts and extract runs of characters matching `predicate`, e.g. `str.isalpha`."""
    data, offsets = buffers(pc.utf8_lower(texts))
    return Words.from_mask(data, offsets, character_mask(data, predicate))


def is_blank(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def character_mask(data: np.ndarray, predicate: Callable[[str], bool]) -> np.ndarray:
    """Return a byte mask of the characters matching `predicate`. `data` must be valid UTF-8."""
    ascii_table = bytes(code < 0x80 and predicate(chr(code)) for code in range(256))
    mask = np.frombuffer(bytearray(data).translate(ascii_table), bool)
    non_ascii = np.flatnonzero(data >= 0x80)
    codes, inverse = np.unique(code_points(data[non_ascii]), return_inverse=True)
    matches = np.array([predicate(chr(code)) for code in codes.tolist()], bool)
    byte_lengths = 2 + (codes >= 0x800) + (codes >= 0x10000)
    mask[non_ascii] = np.repeat(matches[inverse], byte_lengths[inverse])
    return mask


def code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def padded_characters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the code points and per-word offsets."""
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    return code_points(buffers(padded)[0]), sizes_to_offsets(
        pc.utf8_length(padded).to_numpy()
    )


def sorted_sets(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the ascending values and the new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    keep = run_start_mask(values)
    keep[offsets[offsets < len(values)]] = True
    return values[keep], sizes_to_offsets(segment_sums(keep, offsets))
