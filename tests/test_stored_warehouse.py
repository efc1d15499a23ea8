"""Tests for quality checks, schedules and delivery holds that use only warehouse tables."""

import random
from collections import Counter

import pytest

from starcheck.cli import main
from starcheck.errors import LoadFailed, LoadRejectedError
from starcheck.frames import create_local_df
from starcheck.model import MARKET_FACT, Masters, market_fact
from starcheck.operators.loads import truncate_tables
from starcheck.operators.repeats import find_contained_batches
from starcheck.plans import feeds, holds, market, schedules
from starcheck.plans.staging import STORED_SCHEMAS, import_tables
from starcheck.sources.step_log import read_step_log
from tests.support import awkward
from tests.support.awkward import APR, JAN
from tests.support.stops import stop_at_publish
from tests.support.tables import to_multiset, write_tables


@pytest.fixture
def run(warehouse):
    return lambda *command: main([*command, "--warehouse", warehouse.root])


@pytest.fixture
def loaded(warehouse, awkward_dir):
    import_tables(warehouse, awkward_dir, list(STORED_SCHEMAS))
    market.rebuild_stored_fact(warehouse)
    return warehouse


def stored(warehouse, table_name, *columns):
    return to_multiset(warehouse.table(table_name).read().select(*columns or "*"))


def test_master_patch_is_reported_as_drift_until_fact_is_rebuilt(
    spark, loaded, run, awkward_dir, tmp_path
):
    def read_class(output_dir):
        assert (
            run("report", "brand_sales_summary", "--output", str(tmp_path / output_dir))
            == 0
        )
        summary_df = spark.read.parquet(str(tmp_path / output_dir))
        return (
            summary_df.filter("product = 'Quorvexil tablet 40mg'")
            .first()
            .item_class_group
        )

    assert run("merge", "--input", awkward_dir) == 0
    assert (run("drift"), run("drift", "--enforce"), read_class("stale")) == (
        0,
        1,
        None,
    )
    assert (run("rebuild"), run("drift", "--enforce"), read_class("new")) == (
        0,
        0,
        "Heart",
    )


def test_failed_quality_gate_fails_schedule_and_preserves_fact(
    loaded, run, awkward_dir
):
    fact_before = stored(loaded, MARKET_FACT)
    assert (run("schedule", "daily"), run("schedule", "monthly")) == (1, 1)
    assert (
        stored(loaded, MARKET_FACT) == fact_before
        and not loaded.table("fct_order").exists()
    )
    log = (
        read_step_log(loaded).filter("load_name = 'daily'").orderBy("step_no").collect()
    )
    assert [row.status for row in log] == ["Failed", "Skipped", "Skipped"]
    assert "total_cnt=18" in log[0].message

    assert run("repair") == 0
    with stop_at_publish(feeds.RAW_SALES), pytest.raises(LoadFailed):
        schedules.quarantine_unmatched(loaded)
    assert (
        run("quarantine"),
        run("schedule", "daily"),
        run("schedule", "monthly"),
    ) == (0, 0, 0)
    assert run("report", "orphan_sales", "--enforce") == 0
    columns = loaded.table(feeds.RAW_SALES).read().columns[:-1]
    quarantined = stored(loaded, "raw_market_sales_quarantine", *columns)
    assert stored(loaded, feeds.RAW_SALES, *columns) + quarantined == to_multiset(
        awkward.SALES
    )


def test_every_quality_gate_runs_against_warehouse(loaded, run):
    for gate in ("unique_key_gate", "orphan_gate", "fanout_gate"):
        assert (run("report", gate), run("report", gate, "--enforce")) == (0, 1)


@pytest.mark.parametrize("table", [feeds.RAW_SALES, MARKET_FACT])
def test_interrupted_hold_or_release_does_not_lose_or_duplicate_sales(loaded, table):
    masters = Masters.stored(loaded)
    table_names = (feeds.RAW_SALES, MARKET_FACT)
    snapshots = [stored(loaded, name) for name in table_names]
    with stop_at_publish(table), pytest.raises(LoadFailed):
        holds.hold_deliveries(loaded, masters, holds.hold_resent)
    holds.hold_deliveries(loaded, masters, holds.hold_resent)
    assert stored(loaded, feeds.HELD_SALES, "delivery_id") == {
        (7,): 3,
        (9,): 3,
        (10,): 2,
    }
    sales_df = loaded.table(feeds.RAW_SALES).read()
    assert sales_df.count() == len(awkward.SALES) - 8
    assert stored(loaded, MARKET_FACT) == to_multiset(market_fact(sales_df, masters))

    with stop_at_publish(table, published=True), pytest.raises(LoadFailed):
        holds.release_deliveries(loaded, masters)
    for _ in range(2):
        holds.release_deliveries(loaded, masters)
    assert [stored(loaded, name) for name in table_names] == snapshots
    assert not stored(loaded, feeds.HELD_SALES)


def test_contained_batches_match_brute_force(spark):
    rng = random.Random(4)
    records = [(name, amount) for name in ("a", "b", "c", None) for amount in (1, None)]
    batches = [Counter(rng.choices(records, k=rng.randint(1, 6))) for _ in range(80)]
    rows = [
        (i, *record) for i, batch in enumerate(batches) for record in batch.elements()
    ]
    df = create_local_df(
        spark, [*rows, (None, "a", 1)], "id bigint, name string, amt bigint"
    )
    actual = find_contained_batches(df, "id", ["name", "amt"], "amt").collect()

    def is_contained(i, j):
        return batches[i] < batches[j] or (batches[i] == batches[j] and j < i)

    expected = [i for i in range(80) if any(is_contained(i, j) for j in range(80))]
    assert sorted(row.id for row in actual) == expected and all(
        is_contained(*row) for row in actual
    )


def test_only_anomalous_feed_file_is_held_before_fact_rebuild(warehouse, run, tmp_path):
    rng = random.Random(1)

    def gen_amounts():
        return [rng.randint(50, 950) for _ in range(rng.randint(90, 110))]

    def build_feed_file(name, scale):
        lines = [f"20260401,Listed,Maker,{amount * scale}" for amount in gen_amounts()]
        return f"market/{name}.csv", APR, "\n".join(["header", *lines]).encode()

    sales = [
        ("20260101", "Listed", "Maker", amt, i, JAN)
        for i in range(30)
        for amt in gen_amounts()
    ]
    data_dir = write_tables(
        tmp_path / "in",
        raw_market_sales=sales,
        stg_product_master=[("Listed", None, None, None, None)],
        # The file with amounts in the wrong unit is a synthetic test case.
        upload_files=[build_feed_file("good", 1), build_feed_file("spoiled", 1000)],
    )
    import_tables(
        warehouse, data_dir, ["raw_market_sales", "stg_product_master", "map_atc_group"]
    )
    assert run("monthly", "--uploads", data_dir, "--hold", "unusual") == 0
    row_counts = dict(
        stored(warehouse, feeds.FEED_LEDGER, "source_file", "good_lines").keys()
    )
    fact = warehouse.table(MARKET_FACT)
    assert fact.version_number() == 1
    assert fact.read().count() == len(sales) + row_counts["market/good.csv"]

    assert (
        run("screen") == 0
        and fact.read().count() == len(sales) + row_counts["market/good.csv"]
    )
    assert set(stored(warehouse, feeds.HELD_SALES, "delivery_id", "received_at")) == {
        (31, APR)
    }
    assert run("release", "31") == run("screen", "--hold", "unusual") == 0
    assert fact.read().count() == len(sales) + sum(row_counts.values())


def test_feed_files_are_reloaded_after_raw_table_truncate(warehouse, awkward_dir):
    feeds.load_market_feed(warehouse, awkward_dir)
    truncate_tables(warehouse, feeds.RAW_SALES)
    feeds.load_market_feed(warehouse, awkward_dir)
    assert stored(warehouse, feeds.RAW_SALES).total() == 7
    assert stored(warehouse, feeds.FEED_QUARANTINE).total() == 8


def test_incomplete_feed_load_blocks_raw_table_rewrite(loaded, awkward_dir):
    with stop_at_publish(feeds.FEED_LEDGER), pytest.raises(LoadFailed):
        feeds.load_market_feed(loaded, awkward_dir)
    with pytest.raises(LoadRejectedError, match="stopped feed load"):
        schedules.quarantine_unmatched(loaded)
