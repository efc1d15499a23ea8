"""Shuffle large numbers of small records as compressed arrays, one bucket per row.

A corpus has hundreds of shingles or anchors per document. As individual Spark rows they would be
several times the size of the text and dominate the job's runtime.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from starcheck.llm.arrays import find_runs

PACKED_SCHEMA = "bucket bigint, size bigint, records binary"
TEXT_BYTES_PER_BUCKET = 16 << 20
MIN_BUCKETS = 128


def bucket_count_for_bytes(text_bytes: int) -> int:
    """Return a bucket count that scales with the input so each bucket fits in a task's memory."""
    return max(MIN_BUCKETS, math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET))


def bucket_count(texts: DataFrame) -> int:
    return bucket_count_for_bytes(
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    )


def build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[dtype.names[0]]), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one `PACKED_SCHEMA` row per bucket, byte-transposed to compress better."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int64)
    record_bytes = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    )
    starts, sizes = find_runs(buckets)
    codec = pa.Codec("zstd", 1)
    packed = [
        codec.compress(record_bytes[start : start + size].T.copy(), asbytes=True)
        for start, size in zip(starts, sizes, strict=True)
    ]
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "size": sizes,
            "records": pa.array(packed, pa.binary()),
        }
    )


def reduce_buckets(
    packed: DataFrame,
    dtype: np.dtype,
    reducer: Callable[[int, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group packed rows by bucket, unpack them and apply `reducer(bucket_id, records)`."""

    def reduce_bucket(rows: pa.Table) -> pa.Table:
        codec = pa.Codec("zstd")
        record_width = dtype.itemsize
        sizes = rows["size"].to_pylist()
        record_bytes = np.empty((sum(sizes), record_width), np.uint8)
        offset = 0
        for size, payload in zip(sizes, rows["records"], strict=True):
            byte_planes = np.frombuffer(
                codec.decompress(payload.as_buffer(), size * record_width), np.uint8
            )
            record_bytes[offset : offset + size] = byte_planes.reshape(
                record_width, size
            ).T
            offset += size
        return pa.Table.from_batches(
            [reducer(rows["bucket"][0].as_py(), record_bytes.view(dtype).ravel())]
        )

    return packed.groupBy("bucket").applyInArrow(reduce_bucket, schema)
