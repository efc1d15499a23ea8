"""Write strategies for warehouse tables.

Each write commits atomically as its final step. A load that fails or is interrupted before then
leaves the table unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starcheck.errors import GateFailed
from starcheck.functions.keys import Key, is_non_null_key, key_columns, quoted
from starcheck.operators.gates import assert_unique_key
from starcheck.operators.joins import find_orphans, split_orphans
from starcheck.runtime import estimated_bytes
from starcheck.sources.step_log import Step, StepLog
from starcheck.sources.warehouse import Table, Warehouse

BUCKET_BYTES = 128 << 20
# Load id recorded on table versions created by a truncate.
TRUNCATE_LOAD_ID = "truncate"


def hash_partition_expr(key: Key, num_buckets: int) -> str | None:
    """Return a `partition_by` expression that buckets by key hash, to limit what merges rewrite."""
    hash_expr = f"xxhash64({', '.join(map(quoted, key_columns(key)))})"
    return f"pmod({hash_expr}, {num_buckets})" if num_buckets > 1 else None


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate the number of buckets needed to store `df` with about one file per bucket."""
    return min(max(math.ceil(estimated_bytes(df) / BUCKET_BYTES), 1), 10_000)


def create_table(
    table: Table,
    schema: StructType | str,
    df: DataFrame | None = None,
    partition_by: str | None = None,
) -> int:
    """Create or replace the table, optionally loading `df` with columns matched by name."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if df is not None:
        return rebuild_table(_align_to_schema(df, target_schema), table, partition_by)
    table.publish(table.empty_draft(target_schema, partition_by))
    return 0


def ensure_table(
    table: Table, schema: StructType | str, partition_by: str | None = None
) -> Table:
    """Create an empty table if it does not exist."""
    if not table.exists():
        create_table(table, schema, partition_by=partition_by)
    return table


def rebuild_table(
    df: DataFrame,
    table: Table,
    partition_by: str | None = None,
    load_id: str | None = None,
    arranged: bool = False,
) -> int:
    """Overwrite the table's definition and data. `df` may be derived from the table itself."""
    draft = table.draft(df, partition_by, load_id, arranged)
    table.publish(draft)
    return draft.written_rows


def compact_table(table: Table) -> int:
    """Compact the small files left by repeated appends. All loads must have finished first."""
    live = table.live()
    return (
        rebuild_table(table.read(live), table, live.partition_by) if live.folders else 0
    )


def append_load(
    df: DataFrame, table: Table, load_id: str | None = None, arranged: bool = False
) -> int:
    """Append `df` by column name, without deduplicating, and return the number of rows written.

    With a `load_id` the append is idempotent: it replaces earlier attempts of the same load.
    """
    live = table.live()
    aligned_df = _align_to_schema(df, StructType.fromJson(live.schema))
    draft = table.draft(aligned_df, live.partition_by, load_id, arranged)
    retained = [
        folder
        for folder in live.folders
        if load_id is None or folder.load_id != load_id
    ]
    table.publish(draft, keep=retained)
    return draft.written_rows


def replace_partitions(
    df: DataFrame,
    table: Table,
    partitions: Collection[str | None],
    load_id: str | None = None,
    arranged: bool = False,
) -> int:
    """Overwrite the given partitions with `df`. Other partitions are not rewritten."""
    live = table.live()
    aligned_df = _align_to_schema(df, StructType.fromJson(live.schema))
    draft = table.draft(aligned_df, live.partition_by, load_id, arranged)
    unexpected = {folder.partition for folder in draft.folders} - set(partitions)
    if unexpected:
        raise ValueError(
            f"rows fall outside the partitions being replaced: {sorted(unexpected)}"
        )
    table.publish(
        draft, keep=[old for old in live.folders if old.partition not in partitions]
    )
    return draft.written_rows


def truncate_tables(
    warehouse: Warehouse, first: str, second: str | None = None
) -> None:
    """Truncate one or two tables, preserving their schema and partitioning.

    Both names are resolved up front, so nothing is truncated if either is invalid.
    """
    tables = [
        warehouse.table(name)
        for name in ([first] if second is None else [first, second])
    ]
    for table, live in [(table, table.live()) for table in tables]:
        empty_draft = table.empty_draft(
            StructType.fromJson(live.schema), live.partition_by
        )
        table.publish(replace(empty_draft, load_id=TRUNCATE_LOAD_ID))


def full_refresh(
    df: DataFrame,
    table: Table,
    key: Key | None = None,
    allow_empty: bool = False,
    load_id: str | None = None,
) -> list[Step]:
    """Overwrite a table with a snapshot that passes the quality gates, and return the step log.

    The overwrite needs no separate truncate, so reruns cannot accumulate duplicates. The gates
    validate the written draft, which is exactly the data to be published. Raises
    `LoadRejectedError` for an empty snapshot (unless `allow_empty`) or a duplicate or null `key`.
    """
    with StepLog(table.warehouse, table.name, ["Copy", "Check", "Publish"]) as log:
        draft = table.draft(df, load_id=load_id)
        log.succeeded("Copy", f"{draft.written_rows} rows")

        if draft.written_rows == 0 and not allow_empty:
            raise GateFailed("an empty load may not replace a table", {"total_cnt": 0})
        if key is not None:
            assert_unique_key(table.read(draft), key)
        log.succeeded(
            "Check", "no key to check" if key is None else "the business key is unique"
        )

        table.publish(draft)
        log.succeeded("Publish", f"version {draft.number}")
    return log.steps


def quarantine_orphans(
    table: Table, master: DataFrame, key: Key, quarantine: Table, reason: str
) -> int:
    """Move rows whose key is missing from `master` to `quarantine`, and return the number moved.

    A retry replaces the interrupted run's append, so no rows are lost or duplicated.
    """
    live = table.live()
    valid_df, orphans_df = split_orphans(table.read(live), master, key)
    draft = table.draft(valid_df, live.partition_by)
    orphans_df = orphans_df.withColumn("reason", lit(reason))
    orphan_count = append_load(
        orphans_df, ensure_table(quarantine, orphans_df.schema), f"from-{live.number}"
    )
    if orphan_count:
        table.publish(draft)
    return orphan_count


def patch_master(master: DataFrame, patch: DataFrame, key: Key) -> DataFrame:
    """Return `master` plus the `patch` rows whose non-null key is missing from it.

    `patch` should have one row per key. Existing rows are unchanged, so patching is idempotent.
    """
    inserts_df = find_orphans(
        patch.filter(is_non_null_key(key)), master, key, derived=True
    )
    return master.unionByName(inserts_df, allowMissingColumns=True).select(
        *master.columns
    )


def upsert(
    df: DataFrame,
    table: Table,
    key: Key,
    load_id: str | None = None,
    replaced_keys: DataFrame | None = None,
) -> None:
    """Upsert `df`, replacing all rows with matching keys and rewriting only affected partitions.

    `replaced_keys` may be a superset of the keys in `df`; rows with the extra keys are deleted.
    """
    keys_df = df if replaced_keys is None else replaced_keys
    partitions = table.partitions_of(keys_df)
    unchanged_df = find_orphans(table.read(partitions=partitions), keys_df, key)
    merged_df = unchanged_df.unionByName(df, allowMissingColumns=True)
    replace_partitions(merged_df, table, partitions, load_id)


def merge_aggregates(
    df: DataFrame,
    table: Table,
    key: Key,
    agg_exprs: Mapping[str, Column],
    load_id: str | None = None,
) -> None:
    """Merge the per-key aggregates in `df` into the table, combining columns with `agg_exprs`."""
    partitions = table.partitions_of(df)
    combined_df = table.read(partitions=partitions).unionByName(
        df, allowMissingColumns=True
    )
    merged_df = combined_df.groupBy(*key_columns(key)).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    replace_partitions(merged_df, table, partitions, load_id)


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `df` to match `schema`. Raises if a column is missing."""
    return df.select(*[df[quoted(field.name)].cast(field.dataType) for field in schema])
