"""Join dimension and master tables to facts. Keys match exactly, and null keys never match."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    sequence,
    xxhash64,
)

from starcheck.frames import union_all, unique_column_name
from starcheck.functions.keys import Key, is_non_null_key, key_columns
from starcheck.operators.layout import MOST_TASK_ROWS, TASK_COL, KeyPartitioning
from starcheck.operators.skew import computed_join, lookup_join, shuffled_join
from starcheck.runtime import checkpoint, checkpoint_and_measure, fits_broadcast

UNMATCHED_JOIN_TYPES = {"keep": "left", "drop": "inner"}
COPIES_COLUMN = "_copies"
# Expand duplicates in batches to avoid building an array with one element for every copy of a row.
COPIES_PER_RUN = 4096
# Aggregates are shuffled, checkpointed and reshuffled, which pays off only at this average group size.
MIN_ROWS_PER_GROUP = 3


class Lookup(NamedTuple):
    """One classification step: join to `rows` on `key` and add its `columns`."""

    rows: DataFrame
    key: Key
    columns: Sequence[str]

    def selected(self) -> DataFrame:
        return self.rows.select(*key_columns(self.key), *self.columns)


class MeasuredLookup(NamedTuple):
    """A lookup table and whether it is `small` enough to broadcast.

    If the input is too large, it is first deduplicated, with counts kept in `COPIES_COLUMN`. A
    heavily duplicated dimension is then joined as its distinct rows, deferring the fan-out until
    after the join.
    """

    rows: DataFrame
    keys: list[str]
    small: bool

    @classmethod
    def of(cls, lookup: Lookup, derived: bool = False) -> MeasuredLookup:
        """Measure a lookup. A `derived` one, such as a join, is checkpointed to compute it only once."""
        keys = key_columns(lookup.key)
        df = lookup.selected().filter(is_non_null_key(keys))
        size = None
        if derived:
            df, size = checkpoint_and_measure(df)
        if fits_broadcast(df, size):
            return cls(df, keys, True)
        deduplicated = df.groupBy(*df.columns).agg(count("*").alias(COPIES_COLUMN))
        checkpointed, size = checkpoint_and_measure(deduplicated)
        return cls(checkpointed, keys, fits_broadcast(checkpointed, size))

    def copies(self) -> Column:
        return col(COPIES_COLUMN) if COPIES_COLUMN in self.rows.columns else lit(1)

    def attach(self, fact: DataFrame, how: str) -> DataFrame:
        if self.small:
            return self._multiplied(fact.join(broadcast(self.rows), self.keys, how))
        return self._multiplied(shuffled_join(fact, self.rows, self.keys, how))

    def layout(
        self,
        fact: DataFrame,
        other_tables: Sequence[DataFrame] = (),
        task_rows: int = MOST_TASK_ROWS,
    ) -> KeyPartitioning:
        """Plan a partitioning sized for `fact` after the join, plus any `other_tables`."""
        key_hash = xxhash64(*self.keys).alias("hash")
        one = lit(1)
        fanout = self.rows.groupBy(key_hash).agg(F.sum(self.copies()).alias("rows"))
        weights = [
            computed_join(
                fact.select(key_hash), fanout.filter("rows > 1"), "hash", "left"
            ).fillna(1),
            self.rows.select(key_hash, one.alias("partners")),
            *[df.select(key_hash, one.alias("rows")) for df in other_tables],
        ]
        return KeyPartitioning.of(
            self.keys, union_all(weights), task_rows, sides=1 + len(other_tables)
        )

    def attach_in(
        self,
        partitioning: KeyPartitioning,
        fact: DataFrame,
        how: str,
        colocate_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join like `attach`, using `partitioning`. Facts are shuffled once, before columns are added."""
        if self.small:
            return self.attach(partitioning.deal(fact, colocate_by), how)
        if fact.select(self.keys).dtypes != self.rows.select(self.keys).dtypes:
            # Equal keys of different types hash differently, so they would not be co-located.
            joined = fact.join(self.rows.hint("merge"), self.keys, how)
            return self._multiplied(partitioning.deal(joined, colocate_by))
        if partitioning.crowded:
            return partitioning.deal(self.attach(fact, how), colocate_by)
        return self._multiplied(
            partitioning.join(partitioning.deal(fact, colocate_by), self.rows, how)
        )

    def _multiplied(self, joined: DataFrame) -> DataFrame:
        if COPIES_COLUMN not in self.rows.columns:
            return joined
        batches = sequence(
            coalesce(COPIES_COLUMN, lit(1)), lit(1), lit(-COPIES_PER_RUN)
        )
        batch_size = least(COPIES_COLUMN, lit(COPIES_PER_RUN)).cast("int")
        return (
            joined.withColumn(COPIES_COLUMN, explode(batches))
            .withColumn(COPIES_COLUMN, explode(array_repeat(lit(True), batch_size)))
            .drop(COPIES_COLUMN)
        )


def join_dimension(
    fact: DataFrame, dim: DataFrame, key: Key, columns: Sequence[str]
) -> DataFrame:
    """Add the dimension's `columns` with an inner join: one row per match, unmatched rows dropped."""
    return classify(fact, [Lookup(dim, key, columns)], unmatched="drop")


def classify(
    fact: DataFrame, lookups: Sequence[Lookup], unmatched: str = "keep"
) -> DataFrame:
    """Apply lookups in order. Each may join on columns added by an earlier one.

    Unmatched rows are kept with nulls if `unmatched` is 'keep', or removed if it is 'drop'.
    """
    if unmatched not in UNMATCHED_JOIN_TYPES:
        raise ValueError(f"unmatched must be 'keep' or 'drop', not {unmatched!r}")
    for lookup in lookups:
        joined = MeasuredLookup.of(lookup).attach(fact, UNMATCHED_JOIN_TYPES[unmatched])
        fact = joined.select(*fact.columns, *lookup.columns)
    return fact


def classified_totals(
    fact: DataFrame, lookups: Sequence[Lookup], by: Sequence[str], amount_col: str
) -> DataFrame:
    """Return rows whose totals match `classify` for any grouping by key, `by` and lookup columns.

    `fact_rows` is the number of classified rows each row represents; pre-aggregated facts supply
    this column themselves. Duplicate lookup rows become a multiplier, so their fan-out is never
    materialized. Facts are aggregated before the join unless the lookup can be broadcast, or
    aggregating would need an extra shuffle and barely reduce the row count.
    """
    first_lookup, *remaining_lookups = lookups
    keys = key_columns(first_lookup.key)
    group_cols = list(dict.fromkeys([*keys, *by]))
    mappings = classify(first_lookup.selected(), remaining_lookups)
    mappings = mappings.groupBy(*mappings.columns).agg(count("*").alias("_routes"))

    weight = col("fact_rows") if "fact_rows" in fact.columns else lit(1)
    weighted = fact.select(*group_cols, weight.alias("fact_rows"), amount_col)
    if by and fits_broadcast(first_lookup.selected()):
        joined = lookup_join(weighted, checkpoint(mappings), keys, "left")
    elif by and not _should_preaggregate(weighted, group_cols):
        lookup = MeasuredLookup(
            checkpoint(mappings.dropna(subset=keys)), keys, small=False
        )
        joined = lookup.attach_in(lookup.layout(weighted), weighted, "left").drop(
            TASK_COL
        )
    else:
        totals = fact.groupBy(*group_cols).agg(
            F.sum(weight).alias("fact_rows"), F.sum(amount_col).alias(amount_col)
        )
        if by:
            # The join can still be skewed, since one key may have many groups.
            joined = shuffled_join(
                checkpoint(totals), checkpoint(mappings.dropna(subset=keys)), keys
            )
        else:
            joined = totals.join(mappings, keys, "left")
    fanout = coalesce("_routes", lit(1))
    return joined.withColumns(
        {n: col(n) * fanout for n in ("fact_rows", amount_col)}
    ).drop("_routes")


def find_orphans(
    fact: DataFrame, master: DataFrame, key: Key, derived: bool = False
) -> DataFrame:
    """Return the fact rows whose key is missing from `master`. Null keys are always orphans.

    Set `derived` if `fact` is expensive to compute; see `lookup_join`.
    """
    return lookup_join(fact, master, key, "left_anti", derived).select(*fact.columns)


def split_orphans(
    fact: DataFrame, master: DataFrame, key: Key
) -> tuple[DataFrame, DataFrame]:
    """Split `fact` into rows that match `master` and orphans, as defined by `find_orphans`.

    If the master is too large to broadcast but few fact keys are missing from it, the missing keys
    are broadcast instead. Only the distinct fact keys are then shuffled, rather than the full rows.
    """
    keys = key_columns(key)
    if not fits_broadcast(master.select(*keys)):
        fact_keys = fact.select(*keys).filter(is_non_null_key(keys)).distinct()
        missing_keys, size = checkpoint_and_measure(
            find_orphans(fact_keys, master, keys, derived=True)
        )
        if fits_broadcast(missing_keys, size):
            flag_col = unique_column_name("_lacking", fact)
            flagged = fact.join(
                broadcast(missing_keys.withColumn(flag_col, lit(True))), keys, "left"
            )
            is_matched = is_non_null_key(keys) & col(flag_col).isNull()
            return tuple(
                flagged.filter(cond).select(*fact.columns)
                for cond in (is_matched, ~is_matched)
            )
    matched = lookup_join(fact, master, keys, "left_semi").select(*fact.columns)
    return matched, find_orphans(fact, master, keys)


def _should_preaggregate(rows: DataFrame, group_cols: Sequence[str]) -> bool:
    approx_group_count = hll_sketch_estimate(hll_sketch_agg(xxhash64(*group_cols)))
    return rows.agg(count("*") >= MIN_ROWS_PER_GROUP * approx_group_count).first()[0]
