"""Batch sentence splitting and word tokenization, with normalization of simple obfuscation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcheck.llm.arrays import sizes_to_offsets, find_runs, segment_ids, segment_sums
from starcheck.llm.batches import buffers, to_list_array, to_string_array
from starcheck.llm.words import Words, character_mask, is_blank

SPELLED_OUT_LETTERS = 3


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all sentences in order as lists of words, and each text's sentence offsets.

    Sentences end at a newline, or at whitespace after `.`, `!` or `?`. Words are split on
    whitespace, lowercased and stripped of non-letters, so `F.o-o` becomes `foo`. Three or more
    consecutive single letters are merged into one word. Sentences with no letters are dropped.
    """
    data, text_offsets = buffers(pc.utf8_lower(texts))
    is_whitespace = is_blank(data)
    is_letter = character_mask(data, str.isalpha)
    tokens = Words.from_mask(data, text_offsets, ~is_whitespace)
    sizes = segment_sums(is_letter, np.append(tokens.starts, len(data)))
    letters = data[is_letter]
    token_offsets = sizes_to_offsets(sizes[sizes > 0])
    starts = tokens.starts[sizes > 0]

    lead_bytes = letters[token_offsets[:-1]]
    is_single_letter = np.diff(token_offsets) == 1 + (lead_bytes >= 0xC0) + (
        lead_bytes >= 0xE0
    ) + (lead_bytes >= 0xF0)
    run_starts, run_sizes = find_runs(
        segment_ids(np.diff(starts.searchsorted(text_offsets))), is_single_letter
    )
    is_word_start = ~(
        is_single_letter & np.repeat(run_sizes >= SPELLED_OUT_LETTERS, run_sizes)
    )
    is_word_start[run_starts] = True
    words = to_string_array(
        letters, np.append(token_offsets[:-1][is_word_start], len(letters))
    )
    starts = starts[is_word_start]

    is_sentence_end = data == ord("\n")
    is_sentence_end[:-1] |= (
        is_whitespace[1:]
        & ((data == ord(".")) | (data == ord("!")) | (data == ord("?")))[:-1]
    )
    text_word_offsets = starts.searchsorted(text_offsets)
    sentence_word_offsets = np.union1d(
        text_word_offsets, starts.searchsorted(np.flatnonzero(is_sentence_end))
    )
    return to_list_array(
        words, sentence_word_offsets
    ), sentence_word_offsets.searchsorted(text_word_offsets)
