from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from starcheck.errors import GateFailed
from starcheck.frames import create_local_df
from starcheck.operators.fanout import measure_join_fanout
from starcheck.operators.gates import (
    assert_no_fanout,
    assert_no_orphans,
    assert_unique_key,
)
from starcheck.operators.joins import Lookup, classify, find_orphans, join_dimension
from starcheck.operators.skew import JOIN_TYPES, lookup_join
from starcheck.runtime import estimated_bytes, fits_broadcast
from tests.support.tables import to_multiset, get_physical_plan, settings

KEY_PARTS = st.sampled_from([None, "", "a"])


def make_skewed_df(spark, num_rows, value_col, hot_key="7"):
    """Build a DataFrame where a third of the rows are identical and the rest include null keys."""
    return spark.range(0, num_rows, 1, 24).selectExpr(
        f"CASE WHEN id % 3 = 0 THEN {hot_key} WHEN id % 50 > 0 THEN id % 4001 END AS key",
        f"if(id % 3 = 0, 0, id) AS {value_col}",
    )


def get_largest_partition_share(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize("hot_lookup_key", ["7", "8", "NULL"])
def test_salted_join_matches_plain_join(spark, no_broadcast, how, hot_lookup_key):
    fact = make_skewed_df(spark, 300, "amt")
    lookup = make_skewed_df(spark, 90, "name", hot_lookup_key)
    joined = lookup_join(fact, lookup, "key", how)
    assert "_fact_slice" in get_physical_plan(joined)
    assert to_multiset(joined) == to_multiset(fact.join(lookup, "key", how))


@pytest.mark.parametrize(
    "hot_side, hot", [("fact", "7"), ("fact", "NULL"), ("lookup", "7")]
)
def test_hot_key_is_distributed_across_partitions(spark, no_broadcast, hot_side, hot):
    join_sides = [
        make_skewed_df(spark, 90_000, "amt", hot),
        spark.range(4001).selectExpr("id AS key", "1 AS n"),
    ]
    fixed_partitions_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, fixed_partitions_conf):
        fact, lookup = join_sides if hot_side == "fact" else reversed(join_sides)
        assert get_largest_partition_share(fact.join(lookup, "key", "left")) > 0.33
        assert (
            get_largest_partition_share(lookup_join(fact, lookup, "key", "left")) < 0.12
        )


def test_lookup_is_broadcast_only_if_measured_size_fits(spark, tmp_path):
    fact = make_skewed_df(spark, 3000, "amt")
    small_df = spark.range(100_000).groupBy((col("id") % 5).alias("key")).count()
    spark.range(0, 100_000, 1, 1).selectExpr("1L AS key").write.parquet(
        str(tmp_path / "copies")
    )
    duplicates_df = spark.read.parquet(str(tmp_path / "copies"))
    assert estimated_bytes(duplicates_df) < 2000 < estimated_bytes(small_df)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}):
        assert fits_broadcast(small_df) and not fits_broadcast(duplicates_df)
        assert "SortMergeJoin" not in get_physical_plan(
            lookup_join(fact, small_df, "key")
        )
        assert "SortMergeJoin" in get_physical_plan(
            lookup_join(fact, duplicates_df, "key")
        )


def test_highly_compressed_dimension_is_deduplicated_before_broadcast(spark, tmp_path):
    duplicates_df = spark.range(0, 6_000_000, 1, 1).selectExpr(
        "id DIV 5999990 AS key", "'Ash' AS name"
    )
    duplicates_df.write.parquet(str(tmp_path / "piled_up"))
    dim = spark.read.parquet(str(tmp_path / "piled_up"))
    assert estimated_bytes(dim) < 100_000 and not fits_broadcast(dim)

    fact = spark.range(3).toDF("key")
    joined = join_dimension(fact, dim, "key", ["name"])
    assert "SortMergeJoin" not in get_physical_plan(
        joined
    ) and "piled_up" not in get_physical_plan(joined)
    assert to_multiset(joined.groupBy("key", "name").count()) == to_multiset(
        [(0, "Ash", 5999990), (1, "Ash", 10)]
    )
    assert find_orphans(fact, dim, "key").collect() == [(2,)]


@given(
    facts=st.lists(
        st.tuples(KEY_PARTS, KEY_PARTS, st.none() | st.integers(-9, 9)), max_size=12
    ),
    dims=st.lists(st.tuples(KEY_PARTS, KEY_PARTS), max_size=12),
)
def test_measured_fanout_matches_actual_join_on_composite_key(spark, facts, dims):
    key_counts = Counter(key for key in dims if None not in key)
    joined_amounts = [
        amount or 0 for a, b, amount in facts for _ in range(key_counts[a, b])
    ]
    metrics = measure_join_fanout(
        create_local_df(spark, facts, "a string, b string, amt bigint"),
        create_local_df(spark, dims, "a string, b string"),
        ["a", "b"],
        "amt",
    ).first()
    assert (metrics.joined_rows, metrics.joined_amt) == (
        len(joined_amounts),
        sum(joined_amounts),
    )
    assert metrics.unmatched_rows == sum(key_counts[a, b] == 0 for a, b, _ in facts)


def keys(spark, *values):
    return create_local_df(spark, zip(values), "key string")


def test_fanout_gate_fails_when_unmatched_and_duplicated_rows_offset(spark):
    with pytest.raises(GateFailed) as exc_info:
        assert_no_fanout(keys(spark, "a", "b"), keys(spark, "a", "a"), "key")
    expected = {
        "fact_rows": 2,
        "joined_rows": 2,
        "unmatched_rows": 1,
        "multi_match_rows": 1,
    }
    assert exc_info.value.counts == expected


def test_unique_key_gate_rejects_null_key_and_accepts_empty_table(spark):
    assert assert_unique_key(keys(spark), "key").first().passed
    with pytest.raises(GateFailed, match="null_key_cnt=1"):
        assert_unique_key(keys(spark, "a", None), "key")


def test_null_key_is_orphan_even_if_master_has_null_key(spark):
    master = keys(spark, "a", "a", None)
    assert assert_no_orphans(keys(spark, "a"), master, "key").first().passed
    with pytest.raises(GateFailed, match="orphan_rows=1, orphan_keys=0"):
        assert_no_orphans(keys(spark, "a", None), master, "key")


def test_unsupported_modes_raise_value_error(spark):
    df = keys(spark, "a")
    with pytest.raises(ValueError, match="'keep' or 'drop'"):
        classify(df, [Lookup(df, "key", [])], unmatched="ignore")
    with pytest.raises(ValueError, match="how must be"):
        lookup_join(df, df, "key", "full")


def test_salted_join_preserves_columns_that_collide_with_internal_names(
    spark, no_broadcast
):
    fact = spark.range(400).selectExpr("id % 2 AS key", "id AS _salt", "-id AS _HASH")
    lookup = spark.range(2).selectExpr(
        "id AS key", "7 AS _fact_slice", "8 AS _lookup_slice"
    )
    joined = lookup_join(fact, lookup, "key")
    assert to_multiset(joined) == to_multiset((i % 2, i, -i, 7, 8) for i in range(400))
