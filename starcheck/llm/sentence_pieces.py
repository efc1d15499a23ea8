"""Tokenization and detokenization with a SentencePiece BPE model.

The `sentencepiece` library is only used to load the model on the driver. Tasks receive the
vocabulary in their closure, split text into words at boundaries that no merge can cross, and run
`merge_table` once per distinct word. No shuffle is needed.
"""

from __future__ import annotations

import codecs
from array import array
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col

from starcheck.functions.keys import quoted
from starcheck.llm.batches import (
    WordCache,
    buffers,
    to_list_array,
    map_text_chunks,
    iter_row_chunks,
    to_string_array,
    to_struct_array,
)
from starcheck.llm.columns import sanitized_text_column, with_struct_fields
from starcheck.llm.merge_table import MergeTable

# SentencePiece escapes spaces as this symbol. This module maps the symbol to a space instead.
SPACE_SYMBOL = "▁"
# Detects normalizing, trimming and unigram models, which encode this differently from plain BPE.
_PROBE_TEXT = "  The ﬁrst Ｘ-ray of 2024,\tunquestionably  internationalized: naïveté 😀\U000e0041 "


@dataclass(frozen=True)
class PieceModel:
    """BPE vocabulary: mergeable piece -> (id, score), byte-fallback ids, and surface forms by id."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    surfaces: list[bytes]


def load_piece_model(path: str) -> PieceModel:
    """Load a BPE model with byte fallback and no normalization other than a dummy prefix space.

    Raises ValueError for any other kind of model.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, bytes_to_ids, surfaces = {}, {}, []
    for token_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(token_id).replace(SPACE_SYMBOL, " ")
        if processor.is_byte(token_id):
            surfaces.append(bytes.fromhex(piece[3:-1]))
            bytes_to_ids[surfaces[-1]] = token_id
        elif processor.is_control(token_id) or processor.is_unknown(token_id):
            surfaces.append(processor.decode([token_id]).encode())
        else:
            surfaces.append(piece.encode())
            pieces[piece] = (token_id, processor.get_score(token_id))
    model = PieceModel(
        pieces, [token_id for _, token_id in sorted(bytes_to_ids.items())], surfaces
    )

    if set("".join(pieces)) <= pieces.keys() and len(bytes_to_ids) == 256:
        if PieceCodec(model).encode(pa.array([_PROBE_TEXT])).to_pylist() == [
            processor.encode(_PROBE_TEXT)
        ]:
            return model
    raise ValueError(
        f"{path} is not a BPE model with byte fallback and without normalization"
    )


def encode_texts(
    docs: DataFrame, model: PieceModel, *, text: str = "text", output: str = "ids"
) -> DataFrame:
    """Add or replace the `output` column with token ids, without truncation or BOS/EOS tokens.

    Null or empty text has no tokens. Control strings such as `<s>` are encoded as ordinary text.
    """
    encoded = map_text_chunks(
        PieceCodec(model).encode, "array<int>", sanitized_text_column(text)
    )
    return docs.withColumn(output, encoded)


def round_trip_texts(
    docs: DataFrame, model: PieceModel, *, text: str = "text"
) -> DataFrame:
    """Encode and decode each text in one pass, adding `ids` (see `encode_texts`) and `decoded`."""
    codec = PieceCodec(model)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return to_struct_array(ids=ids, decoded=codec.decode(ids))

    schema = "ids array<int>, decoded string"
    return with_struct_fields(
        docs, map_text_chunks(round_trip, schema, sanitized_text_column(text))
    )


def decode_ids(
    docs: DataFrame, model: PieceModel, *, ids: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Add or replace the `output` column with the text decoded from each array of token ids.

    Null arrays, control ids, null ids and out-of-range ids decode to an empty string. Each invalid
    UTF-8 byte decodes to U+FFFD.
    """
    codec = PieceCodec(model)

    def decode(rows: pa.Array) -> pa.Array:
        chunks = iter_row_chunks(rows.offsets.to_numpy(), 1 << 20)
        return pa.concat_arrays([codec.decode(rows[chunk]) for chunk in chunks])

    ids_or_empty = coalesce(col(quoted(ids)), F.array())
    return docs.withColumn(output, arrow_udf(decode, "string")(ids_or_empty))


class PieceCodec:
    """Encodes and decodes Arrow batches. Lookup tables are built lazily on first use in a task."""

    def __init__(self, model: PieceModel):
        self.model = model

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = buffers(pc.replace_substring(texts, SPACE_SYMBOL, " "))
        nonempty_starts = offsets[:-1][np.diff(offsets) > 0]
        data = np.insert(data, nonempty_starts, ord(" "))
        offsets = offsets + np.searchsorted(nonempty_starts, offsets)

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._borders.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_string_array(data, word_offsets).dictionary_encode()
        encoded_words = pa.array(self._packed_ids(words.dictionary), pa.large_binary())
        packed, packed_offsets = buffers(encoded_words.take(words.indices))
        return to_list_array(
            packed.view(np.int32),
            packed_offsets[np.searchsorted(word_offsets, offsets)] // 4,
        )

    def decode(self, rows: pa.Array) -> pa.Array:
        surfaces, has_leading_space = self._surfaces
        ids = rows.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(surfaces)), len(surfaces) - 1, ids)
        data, token_offsets = buffers(surfaces.take(ids))
        row_offsets = rows.offsets.to_numpy()
        text_offsets = token_offsets[row_offsets - row_offsets[0]]

        # Strip the dummy prefix space added by encoding, unless it is a byte-fallback token.
        starts = text_offsets[:-1][np.diff(text_offsets) > 0]
        first_nonempty_tokens = np.searchsorted(token_offsets, starts, side="right") - 1
        prefix_positions = starts[has_leading_space[ids[first_nonempty_tokens]]]

        # Split at empty tokens so the bytes on either side cannot combine into one character.
        split_offsets = np.union1d(
            text_offsets, token_offsets[1:][np.diff(token_offsets) == 0]
        )
        starts = split_offsets[:-1] + np.isin(split_offsets[:-1], prefix_positions)
        codecs.register_error(
            "replace_each_byte", lambda error: ("\ufffd", error.start + 1)
        )
        parts = [
            str(data[start:end], "utf-8", "replace_each_byte")
            for start, end in zip(
                starts.tolist(), split_offsets[1:].tolist(), strict=True
            )
        ]
        return pc.binary_join(
            to_list_array(
                pa.array(parts, pa.string()), split_offsets.searchsorted(text_offsets)
            ),
            "",
        )

    @cached_property
    def _borders(self) -> np.ndarray:
        """Mask of byte pairs that are safe to split: on a character boundary and in no piece."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        data, offsets = buffers(pa.array(list(self.model.pieces)))
        interior_positions = np.setdiff1d(np.arange(len(data)), offsets)
        can_split[data[interior_positions - 1], data[interior_positions]] = False
        return can_split.ravel()

    @cached_property
    def _packed_ids(self) -> WordCache:
        table = MergeTable(self.model.pieces, self.model.byte_ids)
        return WordCache(
            lambda words: [array("i", table.encode(word)).tobytes() for word in words]
        )

    @cached_property
    def _surfaces(self) -> tuple[pa.Array, np.ndarray]:
        """Surface forms by id plus an empty sentinel, and a mask of pieces with a leading space."""
        has_leading_space = np.zeros(len(self.model.surfaces) + 1, bool)
        for piece, (token_id, _) in self.model.pieces.items():
            has_leading_space[token_id] = piece.startswith(" ")
        return (
            pa.array([*self.model.surfaces, b""], pa.large_binary()),
            has_leading_space,
        )
