"""Approximate results stay within their documented error bounds."""

import pytest

from starcheck.operators.sketches import approx_join_size
from starcheck.plans import coverage_history, dry_runs
from starcheck.reports import estimates
from starcheck.reports.keys import JOIN_KEYS, FOREIGN_KEYS
from starcheck.sources.tables import scan_tables
from tests.support.awkward import JAN
from tests.support.tables import (
    to_multiset,
    get_scan_metrics,
    fetch_sql_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def many_keys_dir(tmp_path_factory):
    """Write far more distinct products than any sketch holds, plus hot keys of varying frequency."""
    hot_key_counts = {"third": 30_000, "just in": 910, "just out": 440}
    products = [f"p{i}" for i in range(58_650)] + [
        p for p, n in hot_key_counts.items() for _ in range(n)
    ]
    return write_tables(
        tmp_path_factory.mktemp("many_keys"),
        raw_market_sales=[
            (f"202{i % 2}0{i % 3}01", name, "M", 1, 1, JAN)
            for i, name in enumerate(products)
        ],
        stg_product_master=[
            (p, None, None, None, None) for p in products[::2][:29_330]
        ],
    )


@pytest.fixture(params=["awkward_dir", "medium_dir", "many_keys_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_keys_within_tolerance(spark, data_dir):
    key_stats = estimates.approx_key_screen(spark, data_dir).collect()
    assert len(key_stats) == 5
    for table, keyed_rows, approx_keys, approx_copies in key_stats:
        key = JOIN_KEYS[table]
        count_sql = f"SELECT count({key}), count(DISTINCT {key}) FROM {table}"
        ((row_count, key_count),) = fetch_sql_rows(data_dir, count_sql)
        assert (keyed_rows, approx_keys) == (
            row_count,
            pytest.approx(key_count, rel=0.05),
        )
        assert approx_copies == (row_count and row_count / approx_keys)


def test_approx_hot_keys_within_tolerance(spark, data_dir):
    hot_keys = estimates.approx_hot_keys(spark, data_dir).collect()
    for table in ("raw_market_sales", "fct_order_line"):
        key = JOIN_KEYS[table]
        counts = dict(
            fetch_sql_rows(
                data_dir, f"SELECT {key}, count({key}) FROM {table} GROUP BY ALL"
            )
        )
        keyed_rows = sum(counts.values())
        reported = {row.key_value: row for row in hot_keys if row.table_name == table}
        assert {
            value for value, count in counts.items() if count >= 0.01 * keyed_rows
        } <= set(reported)
        for value, row in reported.items():
            assert counts[value] >= 0.005 * keyed_rows and row.keyed_rows == keyed_rows
            assert abs(row.approx_rows - counts[value]) <= 0.005 * keyed_rows


def test_approx_join_size_within_tolerance(spark, data_dir):
    join_sizes = estimates.approx_join_size(spark, data_dir).collect()
    assert len(join_sizes) == 2
    for relationship, fact_rows, joined_rows, fanout in join_sizes:
        table, lookup, key = FOREIGN_KEYS[relationship]
        count_sql = f"SELECT count(*) FROM {table} JOIN {lookup} USING ({key})"
        ((exact_count,),) = fetch_sql_rows(data_dir, count_sql)
        assert [(fact_rows,)] == fetch_sql_rows(
            data_dir, f"SELECT count(*) FROM {table}"
        )
        assert abs(joined_rows - exact_count) <= 0.05 * max(exact_count, fact_rows)
        assert fanout == (fact_rows and joined_rows / fact_rows)


@pytest.mark.parametrize("lookup_key", ["id DIV 3", "if(id % 3 = 0, 4999, id)"])
def test_approx_join_size_handles_skew_and_scans_each_key_column_once(
    spark, tmp_path, lookup_key
):
    long_tail_key = "bigint(1e8 / (id * id)) + id % 5000 * (id % 2) AS key"
    spark.range(1, 900_000).selectExpr(long_tail_key).write.parquet(
        str(tmp_path / "fact")
    )
    spark.range(9000).selectExpr(f"{lookup_key} AS key").write.parquet(
        str(tmp_path / "lookup")
    )
    fact, lookup = (
        spark.read.parquet(str(tmp_path / name)) for name in ("fact", "lookup")
    )

    estimate = approx_join_size(fact, lookup, "key")
    exact_count = fact.join(lookup, "key").count()
    assert estimate.collect()[0].approx_joined_rows == pytest.approx(
        exact_count, rel=0.05
    )
    assert get_scan_metrics(estimate).count("struct<key:bigint>") == 2


def test_approx_coverage_rollup_within_tolerance(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        """
        SELECT grain, period, count(*), count(DISTINCT product),
               count(DISTINCT product) FILTER (NOT listed)
        FROM (SELECT product, unnest(['month', 'year', 'all']) AS grain,
                     unnest([datekey[:6], datekey[:4], 'all']) AS period,
                     product IN (SELECT product FROM stg_product_master) IS TRUE AS listed
              FROM raw_market_sales
              WHERE product IS NOT NULL AND regexp_full_match(datekey, '[0-9]{8}'))
        GROUP BY ALL ORDER BY ALL
        """,
    )
    expected = [
        (*row[:3], *[pytest.approx(n, rel=0.05) for n in row[3:]]) for row in exact_rows
    ]
    assert (
        sorted(dry_runs.approx_coverage_rollup(spark, data_dir).collect()) == expected
    )


def test_incremental_coverage_rollup_matches_full_recompute(
    spark, warehouse, awkward_dir
):
    sales, master = scan_tables(
        spark, awkward_dir, "raw_market_sales", "stg_product_master"
    )
    for month_filter in ("datekey < '2026'", "datekey >= '2026'", "datekey >= '2026'"):
        coverage_history.summarize_months(warehouse, sales.filter(month_filter), master)
    full_rollup = dry_runs.approx_coverage_rollup(spark, awkward_dir)
    assert to_multiset(coverage_history.roll_up_coverage(warehouse)) == to_multiset(
        full_rollup
    )
