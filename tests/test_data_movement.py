"""Shuffle and checkpoint behavior of loads whose lookups are too large to broadcast."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from starcheck import schemas
from starcheck.frames import create_local_df
from starcheck.model import (
    MARKET_FACT,
    Masters,
    market_fact,
    market_fact_by_period,
    market_totals,
)
from starcheck.operators import joins, layout, loads, repeats
from starcheck.operators.skew import collapse_hot_duplicates
from starcheck.plans import dry_runs, market, schedules
from starcheck.plans.staging import STORED_SCHEMAS, import_tables
from starcheck.runtime import SMALL_SPLIT_SETTINGS, small_splits
from starcheck.sources.tables import scan_table
from starcheck.sources.warehouse import Table
from starcheck.streaming import replays
from starcheck.streaming.micro_batches import foreach_batch_idempotent
from tests.support.tables import assert_matches_sql, to_multiset, settings


@pytest.fixture
def tiny_tasks(monkeypatch, no_broadcast):
    """Lower the minimum rows per task so small inputs span several tasks, like a large table."""
    monkeypatch.setattr(layout, "LEAST_TASK_ROWS", 8)


@pytest.fixture
def written_facts(monkeypatch, tiny_tasks):
    fact_dfs, original_draft = [], Table.draft

    def spy_draft(table, df, *args, **kwargs):
        if table.name == MARKET_FACT:
            fact_dfs.append(df)
        return original_draft(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "draft", spy_draft)
    return fact_dfs


def classify_sales_shuffles(df):
    """Label each shuffle of row-level sales amounts as 'before' or 'after' the sort-merge join."""
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange" and "filled_amt" in node.schema().fieldNames():
            shuffles.append("after" if "SortMergeJoin" in node.toString() else "before")
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return shuffles


def assert_shuffled_once(fact_dfs, builds):
    assert [classify_sales_shuffles(fact_df) for fact_df in fact_dfs] == [
        ["before"]
    ] * builds


def test_rebuild_shuffles_sales_once(spark, awkward_dir, written_facts):
    assert_matches_sql(spark, awkward_dir, dry_runs.market_fact_rebuild)
    assert_shuffled_once(written_facts, builds=2)


@pytest.mark.parametrize(
    "versions, key_type", [(2, "bigint"), (30, "bigint"), (2, "int")]
)
def test_join_with_task_layout_matches_plain_join(
    spark, tiny_tasks, versions, key_type
):
    fact = spark.range(90).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 20, 1)) AS key", "id % 4 AS n"
    )
    rows = [(7, i) for i in range(versions)] + [(key, 0) for key in (2, 2, 4, 99, None)]
    names_df = create_local_df(spark, rows, f"key {key_type}, name int")
    lookup = joins.MeasuredLookup.of(joins.Lookup(names_df, "key", ["name"]))
    task_layout = lookup.layout(fact, task_rows=100)
    assert task_layout.crowded == (versions == 30)
    joined = lookup.attach_in(task_layout, fact, "left").drop(layout.TASK_COL)
    assert to_multiset(joined) == to_multiset(fact.join(names_df, "key", "left"))


def test_small_splits_preserves_lower_setting_and_restores_session_conf(spark):
    split_key, open_cost_key = SMALL_SPLIT_SETTINGS
    original = spark.conf.get(split_key, None)
    with settings(spark, {open_cost_key: "2k"}):
        with small_splits(spark):
            assert (spark.conf.get(split_key), spark.conf.get(open_cost_key)) == (
                str(32 << 20),
                "2048",
            )
        assert (spark.conf.get(split_key, None), spark.conf.get(open_cost_key)) == (
            original,
            "2k",
        )


def capture_checkpoints(monkeypatch, module):
    checkpoints = []
    original_checkpoint = module.checkpoint

    def spy_checkpoint(df):
        checkpoints.append(original_checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(module, "checkpoint", spy_checkpoint)
    return checkpoints


def test_containment_check_compares_rows_only_for_candidate_batches(spark, monkeypatch):
    full_batches = spark.range(10_000).selectExpr(
        "id DIV 100 AS no", "if(id % 100 = 0, NULL, id) AS amt"
    )
    partial_batch = full_batches.filter("no = 5 AND amt < 540").selectExpr(
        "100L AS no", "amt"
    )
    checkpoints = capture_checkpoints(monkeypatch, repeats)
    contained = repeats.find_contained_batches(
        full_batches.union(partial_batch), "no", ["amt"], "amt"
    )
    assert contained.collect() == [(100, 5)]
    assert max(df.count() for df in checkpoints) < 1000


def test_drift_check_does_not_shuffle_expected_fact(spark, awkward_dir, tiny_tasks):
    assert (
        classify_sales_shuffles(dry_runs.stored_fact_drift(spark, awkward_dir)).count(
            "after"
        )
        == 0
    )
    assert_matches_sql(spark, awkward_dir, dry_runs.stored_fact_drift)


def test_hot_duplicates_collapse_to_one_row_with_count(spark):
    df = spark.range(900).selectExpr("if(id < 600, NULL, id) AS amt")
    expected = [(None, 600), *[(amount, 1) for amount in range(600, 900)]]
    assert to_multiset(collapse_hot_duplicates(df, "times")) == to_multiset(expected)


def test_replacing_periods_shuffles_sales_once(
    spark, warehouse, awkward_dir, written_facts
):
    sales = scan_table(spark, awkward_dir, "raw_market_sales")
    masters = Masters.scan(spark, awkward_dir)
    is_late = col("datekey").eqNullSafe("20260101")
    market.rebuild_market_fact(warehouse, sales.filter(~is_late), masters)
    market.replace_market_periods(warehouse, sales, sales.filter(is_late), masters)
    assert to_multiset(warehouse.table(MARKET_FACT).read()) == to_multiset(
        market_fact(sales, masters)
    )
    assert_shuffled_once(written_facts, builds=2)


def test_rebuild_after_master_patch_shuffles_sales_once(
    spark, awkward_dir, written_facts
):
    assert_matches_sql(spark, awkward_dir, dry_runs.master_patch_and_rebuild)
    assert_shuffled_once(written_facts, builds=1)


def test_monthly_rebuild_shuffles_sales_once(spark, awkward_dir, written_facts):
    period_counts = dry_runs.monthly_market_load(spark, awkward_dir).select(
        "datekey", "fact_rows"
    )
    assert_shuffled_once(written_facts, builds=1)
    assert to_multiset(period_counts) == to_multiset(
        written_facts[0].groupBy("datekey").count()
    )


def test_warehouse_batch_shuffles_sales_once(spark, awkward_dir, written_facts):
    assert_matches_sql(spark, awkward_dir, dry_runs.warehouse_batch_run)
    assert_shuffled_once(written_facts, builds=1)


def test_monthly_schedule_shuffles_sales_once(warehouse, awkward_dir, written_facts):
    import_tables(warehouse, awkward_dir, list(STORED_SCHEMAS))
    schedules.quarantine_unmatched(warehouse)
    schedules.run_monthly(warehouse)
    assert_shuffled_once(written_facts, builds=1)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_partition_size_stays_bounded_for_large_fact(spark, threshold):
    sales = spark.range(3000 * spark.sparkContext.defaultParallelism).selectExpr(
        "'20260101' AS datekey",
        "'Copied' AS product",
        "'M' AS manufacturer",
        "id AS filled_amt",
    )
    products = create_local_df(
        spark, [("Copied", None, None, None, None)] * 500, schemas.PRODUCT
    )
    masters = Masters(products, create_local_df(spark, [], schemas.CLASS_MAP))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        partition_sizes = (
            market_fact_by_period(sales, masters).groupBy(spark_partition_id()).count()
        )
        assert partition_sizes.agg(F.max("count")).first()[0] < 1_200_000


def test_fact_from_uploads_shuffles_sales_once(spark, awkward_dir, written_facts):
    totals = to_multiset(dry_runs.market_fact_from_uploads(spark, awkward_dir))
    assert_shuffled_once(written_facts, builds=1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert totals == to_multiset(
            dry_runs.market_fact_from_uploads(spark, awkward_dir)
        )


@pytest.mark.parametrize("periods, summed", [(400, False), (4, True)])
def test_preaggregation_is_checkpointed_only_if_it_reduces_rows(
    spark, monkeypatch, tiny_tasks, periods, summed
):
    sales = spark.range(400).selectExpr(
        f"string(id % {periods}) AS datekey",
        "string(id % 2) AS product",
        "id AS filled_amt",
    )
    products = create_local_df(
        spark, [("0", None, None, None, None)] * 2, schemas.PRODUCT
    )
    masters = Masters(products, create_local_df(spark, [], schemas.CLASS_MAP))
    checkpoints = capture_checkpoints(monkeypatch, joins)
    totals = market_totals(sales, masters, ["datekey"]).groupBy("gap")
    expected = [("no_atc", 400, 79_600), ("no_master", 200, 40_000)]
    assert to_multiset(totals.sum("fact_rows", "filled_amt")) == to_multiset(expected)
    assert any("filled_amt" in df.columns for df in checkpoints) == summed


def test_replay_emits_all_rows_without_partitioned_write(
    spark, warehouse, awkward_dir, monkeypatch
):
    partition_by_args = []
    batches = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **kwargs):
        partition_by_args.append(kwargs.get("partitionBy"))
        original_parquet(writer, path, **kwargs)

    def collect_batches(warehouse, sales):
        table = warehouse.table("seen")
        return foreach_batch_idempotent(
            sales, table, "note", lambda df, _: batches.append(df.collect())
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    replays.replay(warehouse, awkward_dir, "raw_market_sales", collect_batches)
    assert len(batches) == 3 and not any(partition_by_args)
    sales = scan_table(spark, awkward_dir, "raw_market_sales")
    assert to_multiset([row for batch in batches for row in batch]) == to_multiset(
        sales
    )


@pytest.mark.parametrize("lacking, shuffles", [(0, 0), (20, 0), (2000, 2)])
def test_quarantine_shuffles_rows_only_when_many_keys_are_missing(
    spark, warehouse, monkeypatch, lacking, shuffles
):
    matched = [(i % 7, f"product {i}") for i in range(2000)] * 2
    orphans = [(i % 7, f"Product {i}") for i in range(lacking)] * 2 + [
        (1, None),
        (None, None),
    ]
    sales, quarantine, master = map(warehouse.table, ("sales", "aside", "master"))
    schema = "filled_amt bigint, product string"
    loads.rebuild_table(create_local_df(spark, matched + orphans, schema), sales)
    loads.rebuild_table(
        create_local_df(spark, [*matched, (0, None)], schema).select("product"), master
    )
    observed_shuffles = []
    original_draft = Table.draft

    def spy_draft(table, df, *args, **kwargs):
        observed_shuffles.extend(classify_sales_shuffles(df))
        return original_draft(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "draft", spy_draft)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256"}):
        quarantined_count = loads.quarantine_orphans(
            sales, master.read(), "product", quarantine, "no_master"
        )
    assert quarantined_count == len(orphans)
    assert to_multiset(sales.read()) == to_multiset(matched)
    assert to_multiset(quarantine.read()) == to_multiset(
        [(*row, "no_master") for row in orphans]
    )
    assert len(observed_shuffles) == shuffles
