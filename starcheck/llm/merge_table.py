"""Byte-pair encoding (BPE) by dynamic programming over prefixes instead of iterative merging.

A token sequence is a text's encoding if and only if every adjacent pair is *compatible*: encoding
their concatenated text yields the same two tokens. So of all tokens that end at a given position,
exactly one is compatible with the last token of the preceding prefix. An Aho-Corasick automaton
enumerates the candidates, a table stores the compatible one, and backtracking recovers the ids.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

import ahocorasick

_NO_TOKEN = -1
_NO_MERGE_SCORE = -math.inf
_MAX_CACHED_PAIRS = 1_000_000


class MergeTable:
    """BPE encoder over a {piece: (id, score)} vocabulary. Merges by highest score, then leftmost.

    Out-of-vocabulary characters fall back to the `byte_ids` of their UTF-8 bytes.
    """

    def __init__(
        self, pieces: Mapping[str, tuple[int, float]], byte_ids: Sequence[int]
    ):
        self.byte_ids = byte_ids
        self.scores = {piece: score for piece, (_, score) in pieces.items()}
        self.histories: dict[int, list[tuple[str, str, float]]] = {}
        self.verdicts: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, (token, _) in pieces.items():
            if history := self._history(piece):
                self.histories[token] = history
                self.automaton.add_word(piece, (token, len(piece)))
        self.automaton.make_automaton()

    def encode(self, text: str) -> list[int]:
        last_tokens, starts = self.prefix_table(text)
        ids, end = [], len(text)
        while end:
            if last_tokens[end] == _NO_TOKEN:
                end -= 1
                ids += [self.byte_ids[byte] for byte in reversed(text[end].encode())]
            else:
                ids.append(last_tokens[end])
                end = starts[end]
        return ids[::-1]

    def prefix_table(self, text: str) -> tuple[list[int], list[int]]:
        """Return each encoded prefix's last token and its start offset, indexed by prefix length."""
        last_tokens = [_NO_TOKEN] * (len(text) + 1)
        starts = [0] * (len(text) + 1)
        pair_cache = self.verdicts
        for end, (token, length) in self.automaton.iter(text):
            end += 1
            if last_tokens[end] != _NO_TOKEN:
                continue
            prev_token = last_tokens[end - length]
            if prev_token != _NO_TOKEN:
                is_compatible = pair_cache.get(prev_token << 32 | token)
                if is_compatible is None:
                    if len(pair_cache) >= _MAX_CACHED_PAIRS:
                        pair_cache.clear()
                    is_compatible = pair_cache[prev_token << 32 | token] = (
                        self.compatible(prev_token, token)
                    )
                if not is_compatible:
                    continue
            last_tokens[end], starts[end] = token, end - length
        return last_tokens, starts

    def compatible(self, left: int, right: int) -> bool:
        """Replay both tokens' merges and check that no cross-boundary merge takes priority."""
        left_steps = iter(self.histories[left])
        right_steps = iter(self.histories[right])
        (_, tail, left_score), (head, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self.scores.get(tail + head, _NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                _, tail, left_score = next(left_steps)
            else:
                head, _, right_score = next(right_steps)

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first part, last part, next merge score) for each step of building `piece`.

        Returns an empty list if the piece cannot be reached by merging its characters.
        """
        parts, history = list(piece), []
        while len(parts) > 1:
            scores = [
                self.scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(parts)
            ]
            if (best_score := max(scores)) == _NO_MERGE_SCORE:
                return []
            history.append((parts[0], parts[-1], best_score))
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*history, (piece, piece, _NO_MERGE_SCORE)]
