"""Size-partitioned MinHash signatures and an item index for containment search within a task.

A short item has very low Jaccard similarity with a long document even when quoted in full, so a
single signature per document would miss it. Instead, items are partitioned by size, and for each
partition a document is hashed in blocks no longer than the partition's smallest item. For any hash
function, the probability that an item's minimum-hash shingle occurs in the document equals the
containment, and that shingle is then also its block's minimum at least half of the time. This bound
holds for any document length and for items quoted in fragments, and it determines the number of
hash functions needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starcheck.llm.arrays import (
    sizes_to_offsets,
    find_runs,
    find_all_matches,
    odd_multipliers,
    concat_ranges,
    segment_ids,
    segment_sums,
)
from starcheck.llm.batches import to_list_array, to_struct_array
from starcheck.llm.words import split_lowercase_words, sorted_sets

MAX_BLOCK_SIZE = 64
_FILTER_SLOTS_PER_ITEM = 256


@dataclass(frozen=True)
class ContainmentRule:
    """Matches texts containing at least `threshold` of an item's distinct `width`-word shingles."""

    width: int
    threshold: float
    miss_rate: float

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "width must be positive, threshold in (0, 1] and miss_rate in (0, 1)"
            )

    def multipliers(self) -> np.ndarray:
        """Return enough hash multipliers to keep the false negative rate within `miss_rate`."""
        return odd_multipliers(
            math.ceil(math.log(self.miss_rate, 1 - self.threshold / 2))
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return split_lowercase_words(texts, str.isalnum).shingles(self.width)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return sorted_sets(*self.shingles(texts))


def size_partitions(sizes: np.ndarray) -> np.ndarray:
    """Return each item's partition key: the block size used to hash texts for that partition."""
    return np.minimum(1 << np.log2(np.maximum(sizes, 1)).astype(int), MAX_BLOCK_SIZE)


def split_into_blocks(
    shingles: np.ndarray, offsets: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shingle matrix with one column per block, and each block's document index."""
    block_counts = -(-np.diff(offsets) // block_size)
    doc_idx = segment_ids(block_counts)
    starts = offsets[doc_idx] + block_size * concat_ranges(0, block_counts)
    # Pad each document's last block by repeating its last shingle.
    return (
        shingles[
            np.minimum(
                starts + np.arange(block_size)[:, None], offsets[doc_idx + 1] - 1
            )
        ],
        doc_idx,
    )


@dataclass(frozen=True)
class _Band:
    """Sorted MinHashes of a partition's items for one hash function, with a bitmap prefilter."""

    multiplier: np.uint32
    minima: np.ndarray
    items: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(
        cls, multiplier: np.uint32, min_hashes: np.ndarray, items: np.ndarray
    ) -> _Band:
        bitmap = np.zeros(
            1 << (_FILTER_SLOTS_PER_ITEM * len(items) - 1).bit_length(), bool
        )
        bitmap[min_hashes & (len(bitmap) - 1)] = True
        order = np.argsort(min_hashes)
        return cls(multiplier, min_hashes[order], items[order], np.packbits(bitmap))

    def collisions(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (block column indices, item indices) for all pairs with the same MinHash."""
        min_hashes = (blocks * self.multiplier).min(axis=0)
        candidate_idx = np.flatnonzero(
            self.occupied.take((min_hashes >> 3) & (len(self.occupied) - 1)) > 0
        )
        match_idx, entry_idx = find_all_matches(self.minima, min_hashes[candidate_idx])
        return candidate_idx[match_idx], self.items[entry_idx]


class ContainmentIndex:
    """Index of (id, text) items, holding their shingle sets and size-partitioned signatures."""

    def __init__(self, items: pa.Table, rule: ContainmentRule):
        self.rule = rule
        self.ids = items["id"].combine_chunks()
        self.shingles, self.bounds = rule.shingle_sets(items["text"].combine_chunks())
        self.sizes = np.diff(self.bounds)

        nonempty_idx = np.flatnonzero(self.sizes)
        block_sizes = size_partitions(self.sizes[nonempty_idx])
        self.partitions = {int(block_size): [] for block_size in np.unique(block_sizes)}
        shingles_u32 = self.shingles.astype(np.uint32)
        for multiplier in rule.multipliers().astype(np.uint32):
            min_hashes = np.minimum.reduceat(
                shingles_u32 * multiplier, self.bounds[nonempty_idx]
            )
            for block_size, bands in self.partitions.items():
                in_partition = block_sizes == block_size
                bands.append(
                    _Band.of(
                        multiplier, min_hashes[in_partition], nonempty_idx[in_partition]
                    )
                )

    def search(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self.rule.shingles(texts)
        doc_idx, item_idx = self._candidates(shingles.astype(np.uint32), offsets)
        shared_counts = np.zeros(len(doc_idx), np.int64)
        for start, count in zip(*find_runs(doc_idx), strict=True):
            doc_shingles = np.sort(
                shingles[offsets[doc_idx[start]] : offsets[doc_idx[start] + 1]]
            )
            shared_counts[start : start + count] = self._shared(
                doc_shingles, item_idx[start : start + count]
            )
        containment = shared_counts / self.sizes[item_idx]
        is_match = containment >= self.rule.threshold
        matches = to_struct_array(
            item_id=self.ids.take(item_idx[is_match]),
            shared=shared_counts[is_match],
            containment=containment[is_match],
        )
        return to_list_array(
            matches, np.searchsorted(doc_idx[is_match], np.arange(len(texts) + 1))
        )

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return distinct (document, item) pairs that collide in any band, sorted by document."""
        pairs = np.zeros(0, np.int64)
        for block_size, bands in self.partitions.items():
            blocks, doc_idx = split_into_blocks(shingles, offsets, block_size)
            for band in bands:
                block_idx, item_idx = band.collisions(blocks)
                pairs = np.union1d(pairs, doc_idx[block_idx] << 32 | item_idx)
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _shared(self, doc_shingles: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
        """Count each item's shingles that occur in `doc_shingles`, which must be sorted."""
        item_shingles = self.shingles[
            concat_ranges(self.bounds[item_idx], self.sizes[item_idx])
        ]
        is_present = (
            doc_shingles.take(np.searchsorted(doc_shingles, item_shingles), mode="clip")
            == item_shingles
        )
        return segment_sums(is_present, sizes_to_offsets(self.sizes[item_idx]))
