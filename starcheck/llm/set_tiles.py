"""Set similarity join of two bounded blocks within a task: prefix filtering, then verification."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcheck.llm.arrays import find_runs, label_components, concat_ranges, segment_ids

TILE_RESULT_SCHEMA = "node bigint, root bigint, links bigint"
_TOKEN_BATCH_SIZE = 2048
# Cost of counting one pair individually, measured in matrix product cells.
_CELLS_PER_PAIR = 1024


def join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Join similar sets within one block or between two blocks.

    Returns one row per matched set rather than per pair, with the number of documents it is linked
    to and the smallest node id in its connected component within the tile.
    """
    tile = tile.sort_by("node")
    left_rows, right_rows = (
        np.flatnonzero(tile[side]) for side in ("in_first", "in_second")
    )
    left, right = _find_similar_pairs(
        tile.take(left_rows), tile.take(right_rows), threshold
    )
    left, right = left_rows[left], right_rows[right]

    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left, copy_counts[right])
    np.add.at(link_counts, right, copy_counts[left])
    nodes = tile["node"].to_numpy()
    roots = nodes[label_components(len(tile), left, right)]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _find_similar_pairs(
    left: pa.Table, right: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs whose Jaccard similarity is at least `threshold`."""

    def apply_pairwise(ufunc: np.ufunc, name: str) -> np.ndarray:
        return ufunc.outer(left[name].to_numpy(), right[name].to_numpy())

    overlap_ratio = threshold / (1 + threshold)
    min_overlap = -(
        -apply_pairwise(np.add, "size")
        * overlap_ratio.numerator
        // overlap_ratio.denominator
    )
    # Any required overlap that the suffixes cannot supply must come from the prefixes.
    min_prefix_overlap = min_overlap - apply_pairwise(np.maximum, "behind_prefix")
    is_candidate = (min_overlap <= apply_pairwise(np.minimum, "size")) & (
        _count_shared_tokens(left["prefix"], right["prefix"]) >= min_prefix_overlap
    )
    if pc.any(left["in_second"]).as_py():
        is_candidate = np.triu(is_candidate, 1)

    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    overlap = _count_shared_tokens(
        left["shingles"].take(rows), right["shingles"].take(columns)
    )
    cells = np.ix_(rows, columns)
    match_rows, match_columns = np.nonzero(
        is_candidate[cells] & (overlap >= min_overlap[cells])
    )
    return rows[match_rows], columns[match_columns]


def _count_shared_tokens(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the intersection size of each left set with each right set.

    Frequent tokens are counted by matrix multiplication, and rare tokens pair by pair.
    """
    (left_tokens, left_rows), (right_tokens, right_rows) = _build_postings(
        left
    ), _build_postings(right)
    left_starts, left_sizes = find_runs(left_tokens)
    right_starts = np.searchsorted(right_tokens, left_tokens[left_starts])
    right_sizes = (
        np.searchsorted(right_tokens, left_tokens[left_starts], side="right")
        - right_starts
    )
    overlap = np.zeros((len(left), len(right)), np.int64)
    is_frequent = left_sizes * right_sizes * _CELLS_PER_PAIR > overlap.size

    def build_incidence_matrix(
        num_sets: int, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ):
        matrix = np.zeros((len(starts), num_sets), np.float32)
        matrix[segment_ids(sizes), rows[concat_ranges(starts, sizes)]] = 1
        return matrix

    for batch in _batch_tokens(is_frequent):
        left_matrix = build_incidence_matrix(
            len(left), left_rows, left_starts[batch], left_sizes[batch]
        )
        right_matrix = build_incidence_matrix(
            len(right), right_rows, right_starts[batch], right_sizes[batch]
        )
        overlap += (left_matrix.T @ right_matrix).astype(np.int64)
    for batch in _batch_tokens(~is_frequent & (right_sizes > 0)):
        token_indices = np.repeat(batch, left_sizes[batch])
        rows = np.repeat(
            left_rows[concat_ranges(left_starts[batch], left_sizes[batch])],
            right_sizes[token_indices],
        )
        columns = right_rows[
            concat_ranges(right_starts[token_indices], right_sizes[token_indices])
        ]
        np.add.at(overlap.ravel(), rows * len(right) + columns, 1)
    return overlap


def _build_postings(sets: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Build an inverted index as parallel arrays of sorted tokens and their set indices."""
    tokens = pc.list_flatten(sets).to_numpy()
    order = np.argsort(tokens)
    return tokens[order], segment_ids(pc.list_value_length(sets).to_numpy())[order]


def _batch_tokens(mask: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [
        indices[i : i + _TOKEN_BATCH_SIZE]
        for i in range(0, len(indices), _TOKEN_BATCH_SIZE)
    ]
