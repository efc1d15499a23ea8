"""Helpers for passing text to NumPy in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 6 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to BATCH_BYTES, unless a limit is already configured.

    Spark's default suits short rows, but a batch of documents is held on-heap, off-heap and in the
    Python worker at once. The setting does not affect results. It is not restored afterwards,
    because Spark reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would retain it."""
    pa.default_memory_pool().release_unused()
    # The system pool wraps the C allocator, which NumPy also uses.
    pa.system_memory_pool().release_unused()


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a non-null string or binary array."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. This is the inverse of `buffers`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most `limit` bytes each. A longer text gets its own chunk."""
    return iter_row_chunks(buffers(texts)[1], limit)


def iter_row_chunks(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    start = 0
    while start < len(offsets) - 1:
        overflow_idx = int(
            np.searchsorted(offsets, int(offsets[start]) + limit, side="right")
        )
        end = max(start + 1, overflow_idx - 1)
        yield slice(start, end)
        start = end


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array],
    schema: str,
    text: Column,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of whole, non-null texts and return a column of type `schema`."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            func(texts[chunk])
            for texts in batches
            for chunk in iter_text_chunks(texts, limit)
        )
        release_memory()

    return arrow_udf(process_batches, schema)(text)


class WordCache:
    """Per-task cache of an expensive function's result for each word. Cleared when full."""

    def __init__(
        self, compute: Callable[[list[str]], Iterable], capacity: int = 4 << 20
    ):
        self.compute, self.capacity = compute, capacity
        self.known, self.characters = {}, 0

    def __call__(self, words: pa.Array) -> list:
        if self.characters > self.capacity:
            self.known, self.characters = {}, 0
        cache = self.known
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        if misses := [word for word in word_list if word not in cache]:
            cache.update(zip(misses, self.compute(misses), strict=True))
            self.characters += sum(map(len, misses))
        return [cache[word] for word in word_list]
