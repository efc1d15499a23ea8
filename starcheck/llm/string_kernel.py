"""A gap-weighted subsequence kernel between words (Lodhi et al., 2002).

Each word is padded with a space on both sides and represented by its three-character subsequences.
Each skipped character multiplies a subsequence's weight by DECAY, which makes the kernel robust to
inserted or deleted letters. The kernel is the cubed cosine similarity of two such vectors; cubing
suppresses weak, coincidental similarities.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcheck.llm.arrays import find_runs, odd_multipliers, concat_ranges, segment_ids
from starcheck.llm.batches import iter_text_chunks
from starcheck.llm.words import padded_characters

DECAY = 0.6
MAX_SKIPPED = 3
_CHUNK_BYTES = 1 << 12
# Each subsequence is packed into one sort key: word index, hash, and two bits for the skip count.
_HASH_BITS = 44


class Landmarks:
    """Landmark words with an inverted index for evaluating the kernel against many other words."""

    def __init__(self, words: pa.Array):
        self.words = words
        landmark_ids, hashes, weights = _subsequence_vectors(words)
        order = np.argsort(hashes, kind="stable")
        self._landmark = landmark_ids[order]
        self._weights = weights[order]
        self._starts, self._sizes = find_runs(hashes[order])
        self._hashes = pa.array(hashes[order][self._starts])

    def __len__(self) -> int:
        return len(self.words)

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        word_ids, hashes, weights = _subsequence_vectors(words)
        hash_indices = pc.index_in(hashes, self._hashes).fill_null(-1).to_numpy()
        matched = np.flatnonzero(hash_indices >= 0)
        sizes = self._sizes[hash_indices[matched]]
        postings = concat_ranges(self._starts[hash_indices[matched]], sizes)
        flat_indices = (
            np.repeat(word_ids[matched] * len(self), sizes) + self._landmark[postings]
        )
        products = np.repeat(weights[matched], sizes) * self._weights[postings]
        cosines = np.bincount(flat_indices, products, len(words) * len(self))
        return (cosines * cosines * cosines).reshape(len(words), len(self))

    def kernel_chunks(self, words: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, kernel matrix) pairs in chunks of a few hundred words."""
        for rows in iter_text_chunks(words, _CHUNK_BYTES):
            yield rows, self.kernel(words[rows])

    def weighted_sums(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(words))
        for rows, kernel in self.kernel_chunks(words):
            sums[rows] = kernel @ weights
        return sums

    def nystrom_map(self) -> np.ndarray:
        """Return the projection from `kernel` rows to features whose dot products approximate it."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(self.words))
        stable = eigenvalues > 1e-8
        return eigenvectors[:, stable] / np.sqrt(eigenvalues[stable])


def _subsequence_vectors(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse unit vectors as the word index, hash and weight of each distinct subsequence."""
    characters, offsets = padded_characters(words)
    word_bits = segment_ids(np.diff(offsets)).astype(np.uint64) << _HASH_BITS + 2
    first, second, third = (
        characters * multiplier for multiplier in odd_multipliers(3)
    )
    subsequences = []
    for middle, last in combinations(range(1, MAX_SKIPPED + 3), 2):
        hashes = first[:-last] + second[middle : middle - last] + third[last:]
        packed = word_bits[last:] | hashes >> 64 - _HASH_BITS << 2 | last - 2
        subsequences.append(packed[word_bits[:-last] == word_bits[last:]])
    packed = np.sort(np.concatenate(subsequences)).view(np.int64)

    starts, _ = find_runs(packed >> 2)
    weights = np.add.reduceat((DECAY ** np.arange(MAX_SKIPPED + 1))[packed & 3], starts)
    word_ids, hashes = np.divmod(packed[starts] >> 2, 1 << _HASH_BITS)
    return (
        word_ids,
        hashes,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )
