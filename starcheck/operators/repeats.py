"""Prevention and detection of batches that reload existing rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    min_by,
    shiftright,
    struct,
    xxhash64,
)

from starcheck.functions.keys import row_hash
from starcheck.functions.measures import coalesce_zero, total
from starcheck.operators.joins import find_orphans
from starcheck.operators.ranking import max_row_per_key
from starcheck.operators.skew import computed_join, lookup_join
from starcheck.runtime import checkpoint, checkpoint_and_count

PROBES_PER_BATCH = 3


def find_unloaded_batches(
    incoming: DataFrame, stored: DataFrame, batch_col: str
) -> DataFrame:
    """Return the `incoming` rows whose batch id is not in `stored`. Null counts as a batch id.

    Batch ids are compared first, reading only that column. Full rows are then read from the
    earliest missing batch onward, which scans only the end of a table stored in load order.
    """
    missing_ids = checkpoint(
        incoming.select(batch_col)
        .distinct()
        .subtract(stored.select(batch_col).distinct())
    )
    agg_exprs = F.min(batch_col).cast("string"), count("*") > count(batch_col)
    min_id, has_null_id = missing_ids.agg(*agg_exprs).first()
    lower_bound = lit(min_id).cast(incoming.schema[batch_col].dataType)
    pruned_df = incoming.filter(
        (col(batch_col) >= lower_bound) | (col(batch_col).isNull() & lit(has_null_id))
    )
    # Wrap the join key in a struct for null-safe equality.
    join_key = struct(batch_col).alias("_batch")
    unloaded_df = lookup_join(
        pruned_df.select("*", join_key),
        missing_ids.select(join_key),
        "_batch",
        "left_semi",
    )
    return unloaded_df.drop("_batch")


def summarize_reloaded_rows(
    rows: DataFrame, batch_col: str, content: Sequence[str], amount_col: str
) -> DataFrame:
    """Summarize, per batch, the rows whose `content` already appeared in an earlier batch.

    `content` must include `amount_col`. Returns `batch_col`, `row_cnt`, `reloaded_cnt` and
    `reloaded_amt` for batches with reloaded rows. Subtracting first-seen rows from each batch's
    totals avoids joining rows to their duplicates.
    """
    rows = rows.filter(col(batch_col).isNotNull())
    first_seen_totals = (
        rows.groupBy(*content, batch_col)
        .agg(count("*").alias("_copies"))
        .groupBy(*content)
        .agg(
            F.min(batch_col).alias(batch_col),
            min_by("_copies", batch_col).alias("_copies"),
        )
        .groupBy(batch_col)
        .agg(
            F.sum("_copies").alias("_new"),
            F.sum(col(amount_col) * col("_copies")).alias("_amt"),
        )
    )
    batch_totals = rows.groupBy(batch_col).agg(
        count("*").alias("row_cnt"), total(amount_col).alias("_all")
    )
    return (
        batch_totals.join(first_seen_totals, batch_col, "left")
        .select(
            batch_col,
            "row_cnt",
            (col("row_cnt") - coalesce_zero("_new")).alias("reloaded_cnt"),
            (col("_all") - coalesce_zero("_amt")).alias("reloaded_amt"),
        )
        .filter("reloaded_cnt > 0")
    )


def find_duplicate_batches(
    rows: DataFrame, batch_col: str, content: Sequence[str], amount_col: str
) -> DataFrame:
    """Find batches with the same multiset of `content` rows as a batch with a lower id.

    Returns `batch_col`, `original_id`, `row_cnt` and `amt`. Each batch is fingerprinted by its row
    count, total amount and the sum of its 128-bit row hashes. Sums are order-independent and
    aggregated map-side, so batches of any size are compared without collecting or pairing rows.
    """
    # Sum the hash in 16-bit chunks to avoid overflow.
    hash_chunks = {
        f"_piece{seed}_{shift}": shiftright(f"_hash{seed}", shift).bitwiseAND(0xFFFF)
        for seed, shift in product(range(2), range(0, 64, 16))
    }
    fingerprints = checkpoint(
        rows.filter(col(batch_col).isNotNull())
        .withColumns({f"_hash{seed}": row_hash(content, seed) for seed in range(2)})
        .groupBy(batch_col)
        .agg(
            count("*").alias("row_cnt"),
            total(amount_col).alias("amt"),
            *[F.sum(chunk).alias(name) for name, chunk in hash_chunks.items()],
        )
    )
    fingerprint_cols = ["row_cnt", "amt", *hash_chunks]
    originals = fingerprints.groupBy(*fingerprint_cols).agg(
        F.min(batch_col).alias("original_id")
    )
    return (
        lookup_join(fingerprints, originals, fingerprint_cols)
        .filter(col(batch_col) != col("original_id"))
        .select(batch_col, "original_id", "row_cnt", "amt")
    )


def find_overlapping_batches(
    rows: DataFrame, batch_col: str, content: Sequence[str], amount_col: str
) -> DataFrame:
    """Find batches where more than half the rows first appeared in a single batch with a lower id.

    Returns `batch_col`, `original_id`, `row_cnt`, `shared_rows` and `shared_amt`. Each row is
    matched only to the first batch containing it, so common rows do not cause a join explosion.
    """
    # Wrap the content columns in a struct for null-safe equality.
    batch_rows = rows.filter(col(batch_col).isNotNull()).select(
        batch_col, struct(*content).alias("_row")
    )
    duplicate_rows = checkpoint(
        batch_rows.groupBy("_row")
        .agg(F.min(batch_col).alias("original_id"), F.max(batch_col).alias("_last"))
        .filter("original_id < _last")
        .drop("_last")
    )
    overlaps = (
        lookup_join(batch_rows, duplicate_rows, "_row")
        .filter(col(batch_col) > col("original_id"))
        .groupBy(batch_col, "original_id")
        .agg(
            count("*").alias("shared_rows"),
            total(col("_row")[amount_col]).alias("shared_amt"),
        )
    )
    return (
        max_row_per_key(overlaps, batch_col, ["shared_rows"])
        .join(batch_rows.groupBy(batch_col).agg(count("*").alias("row_cnt")), batch_col)
        .filter("2 * shared_rows > row_cnt")
        .select(batch_col, "original_id", "row_cnt", "shared_rows", "shared_amt")
    )


def find_contained_batches(
    rows: DataFrame, batch_col: str, content: Sequence[str], amount_col: str
) -> DataFrame:
    """Find batches whose `content` rows are a multiset subset of another batch's (null-safe).

    Returns `batch_col` and `original_id`, a containing batch with more rows or a lower id.
    Identical batches are deduplicated by fingerprint, and only the first is checked further. Any
    superset must include the batch's rarest row. The largest such batch is checked first, which
    avoids pairwise comparison of many truncated copies of one batch. Full rows are shuffled only
    for the batches returned by `find_containment_candidates`.
    """
    duplicates = checkpoint(
        find_duplicate_batches(rows, batch_col, content, amount_col).select(
            batch_col, "original_id"
        )
    )
    deduped_df = find_orphans(
        rows.filter(col(batch_col).isNotNull()), duplicates, batch_col
    )
    row_counts = checkpoint(
        computed_join(
            deduped_df,
            find_containment_candidates(deduped_df, batch_col, content),
            batch_col,
            "left_semi",
        )
        .groupBy(col(batch_col).alias("id"), struct(*content).alias("line"))
        .agg(count("*").alias("times"))
    )
    shared_rows = checkpoint(row_counts.groupBy("line").count().filter("count > 1"))
    batch_stats = checkpoint(
        lookup_join(row_counts, shared_rows, "line", "left")
        .groupBy("id")
        .agg(
            F.sum("times").alias("size"),
            count("*").alias("lines"),
            F.min(struct("count", "line")).alias("rarest"),
        )
    )
    # A batch with a row found in no other batch cannot be a subset.
    candidates, candidate_count = checkpoint_and_count(
        batch_stats.filter("rarest.count IS NOT NULL").select(
            "id", "size", "lines", "rarest.line"
        )
    )
    if not candidate_count:
        return duplicates

    supersets = checkpoint(
        lookup_join(
            lookup_join(row_counts, candidates, "line", "left_semi"),
            batch_stats.drop("rarest"),
            "id",
        ).select("line", col("id").alias("original_id"), col("size").alias("host_size"))
    )
    largest_supersets = checkpoint(
        max_row_per_key(supersets, "line", ["host_size", "original_id"])
    )
    initial_matches = checkpoint(
        _verify_containment(candidates, largest_supersets, row_counts)
    )
    remaining_matches = _verify_containment(
        checkpoint(find_orphans(candidates, initial_matches, "id")),
        supersets,
        row_counts,
    )
    return duplicates.union(initial_matches).union(remaining_matches)


def find_containment_candidates(
    rows: DataFrame, batch_col: str, content: Sequence[str]
) -> DataFrame:
    """Return the ids of batches that may be a subset or superset of another batch.

    A superset includes every row of its subset, so a few row hashes are sampled from each batch and
    probed against all batches. Only batches that share a batch's rarest probe are kept. False
    positives are possible, including from hash collisions, but false negatives are not.
    """
    hashed_df = rows.select(col(batch_col).alias("id"), row_hash(content).alias("hash"))
    sample_exprs = [
        min_by("hash", xxhash64("hash", lit(seed))) for seed in range(PROBES_PER_BATCH)
    ]
    samples = hashed_df.groupBy("id").agg(array(*sample_exprs).alias("hashes"))
    probes = checkpoint(samples.select("id", explode("hashes").alias("hash")))
    probe_matches = checkpoint(
        lookup_join(hashed_df, probes, "hash", "left_semi").distinct()
    )
    shared_hashes = (
        computed_join(probes, probe_matches.groupBy("hash").count(), "hash")
        .groupBy("id")
        .agg(F.min(struct("count", "hash")).alias("rarest"))
        .filter("rarest.count > 1")
        .select("rarest.hash")
    )
    candidates = computed_join(probe_matches, shared_hashes, "hash", "left_semi")
    return candidates.select(col("id").alias(batch_col)).distinct()


def _verify_containment(
    candidates: DataFrame, supersets: DataFrame, row_counts: DataFrame
) -> DataFrame:
    """Return (id, superset id) for candidates contained in a larger batch with their rarest row."""
    pairs = lookup_join(candidates, supersets, "line").filter("host_size > size")
    required_counts = lookup_join(
        row_counts, checkpoint(pairs.select("id", "original_id", "lines")), "id"
    )
    available_counts = row_counts.toDF("original_id", "line", "offered")
    return (
        lookup_join(
            available_counts, checkpoint(required_counts), ["original_id", "line"]
        )
        .filter("offered >= times")
        .groupBy("id", "original_id", "lines")
        .count()
        .filter("count = lines")
        .groupBy("id")
        .agg(F.min("original_id"))
    )
