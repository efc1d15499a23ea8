"""Tests for streaming output between micro-batches and exactly-once processing after a crash."""

import os
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from starcheck.operators import loads
from starcheck.plans.market import MARKET_FACT
from starcheck.plans.masters import PRODUCT_MASTER
from starcheck.plans.staging import import_tables
from starcheck.sources.warehouse import Warehouse
from starcheck.streaming import load_runs, market, masters, orders
from starcheck.streaming.jobs import STREAM_JOBS
from starcheck.streaming.micro_batches import STATE_SETTINGS
from tests.support.awkward import APR, DEC, VALID_WORKBOOK, JAN, MAR
from tests.support.stops import stop_at_publish
from tests.support.tables import to_multiset, write_rows
from tests.support.workbook_files import PRODUCT_HEADERS, unpack_uploads, build_workbook


@pytest.fixture
def deliver(warehouse, awkward_dir, tmp_path):
    """Return a helper that lands rows, runs a job from its checkpoint and reads an output table.

    Each file's mtime is a year earlier than the previous one's, to simulate late-arriving files.
    """
    import_tables(
        warehouse, awkward_dir, ["stg_product_master", "map_atc_group", "dim_customer"]
    )
    landing_dir = tmp_path / "landing"
    file_counter = count()
    landing_dir.mkdir()

    def run_job(job_name, table_name, *rows):
        job = STREAM_JOBS[job_name]
        if rows:
            file_index = next(file_counter)
            write_rows(landing_dir / f"{file_index}.parquet", job.reads, rows)
            mtime = JAN.replace(year=JAN.year - file_index).timestamp()
            os.utime(landing_dir / f"{file_index}.parquet", (mtime, mtime))
        job.build(warehouse, str(landing_dir)).catch_up()
        return warehouse.table(table_name).read()

    return run_job


@pytest.mark.parametrize("published", [False, True])
def test_stateful_job_recovers_from_crash_before_or_after_publish(deliver, published):
    job = "daily-orders", orders.DAILY_REGION_ORDERS
    order_line = ("A", "001", 1, 100, DEC)
    with stop_at_publish(job[1], published), pytest.raises(StreamingQueryException):
        deliver(*job, (*order_line, DEC), (*order_line, DEC))

    totals_df = deliver(*job, (*order_line, APR), ("B", "001", 2, 5, DEC, APR))
    assert totals_df.collect() == [(DEC.date(), "North", 2, 3, 105)]


def test_deduplication_state_is_updated_when_batch_matches_no_customer(
    deliver, warehouse, awkward_dir
):
    job = "daily-orders", orders.DAILY_REGION_ORDERS
    loads.truncate_tables(warehouse, "dim_customer")
    assert deliver(*job, ("A", "001", 1, 100, DEC, DEC)).collect() == []

    import_tables(warehouse, awkward_dir, ["dim_customer"])
    totals_df = deliver(
        *job, ("A", "001", 1, 100, DEC, APR), ("B", "001", 2, 5, DEC, APR)
    )
    assert totals_df.collect() == [(DEC.date(), "North", 1, 2, 5)]


@pytest.mark.parametrize(
    "job, amount",
    [
        (("market-fact", MARKET_FACT), "filled_amt"),
        (("unclassified", market.UNCLASSIFIED_NOW), "unclassified_amt"),
        (("orphans", market.ORPHAN_WATCH), "amt"),
    ],
)
def test_batch_published_but_not_checkpointed_is_counted_once(deliver, job, amount):
    with stop_at_publish(job[1], published=True), pytest.raises(
        StreamingQueryException
    ):
        deliver(*job, ("20260101", None, None, 5, 1, JAN))
    output_df = deliver(*job, ("20260101", None, None, 70, 2, APR))
    assert output_df.groupBy().sum(amount).first() == (75,)


def test_key_alert_is_emitted_in_batch_with_first_duplicate(deliver):
    job = "duplicate-keys", orders.KEY_ALERTS
    assert deliver(*job, ("1", None, None), ("2", "B", None)).collect() == []
    deliver(*job, ("1", None, None), (None, "A", None), (None, "B", None))
    deliver(*job, ("1", "", None), (None, "C", None))
    alerts_df = deliver(*job, ("1", "third version", None), ("1", None, None))
    assert to_multiset(alerts_df) == to_multiset(
        [
            ("1", "repeated", "watch_duplicate_keys:1"),
            (None, "null_key", "watch_duplicate_keys:1"),
            ("1", "conflict", "watch_duplicate_keys:2"),
        ]
    )


def test_job_with_lost_checkpoint_fails_instead_of_double_counting(deliver, warehouse):
    table = warehouse.table(market.ORPHAN_WATCH)
    deliver("orphans", table.name)
    loads.rebuild_table(table.read(), table, load_id="watch_orphans:7")
    with pytest.raises(StreamingQueryException, match="lost its progress"):
        deliver("orphans", table.name, ("20260101", None, None, 5, 1, JAN))


def test_stream_uses_rocksdb_state_store_without_leaking_session_config(
    spark, tmp_path
):
    warehouse = Warehouse(spark.newSession(), str(tmp_path / "warehouse"))
    (tmp_path / "landing").mkdir()
    write_rows(tmp_path / "landing/a.parquet", "dim_customer", [("1", None, None)])
    stream = STREAM_JOBS["duplicate-keys"].build(warehouse, str(tmp_path / "landing"))
    query = stream.start(availableNow=True)
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert [warehouse.spark.conf.get(key, None) for key in STATE_SETTINGS] == [
        None,
        None,
    ]


def test_truncate_alert_is_emitted_once_after_both_events_arrive(deliver):
    job = "failed-truncates", load_runs.TRUNCATE_ALERTS
    copied = (1, 7, "Copy", "Succeeded", "", MAR)
    failed = (1, 7, "Truncate", "Failed", None, JAN)
    assert deliver(*job, copied).collect() == []
    assert deliver(*job, failed).collect() == [(1, 7, JAN, MAR, None)]
    assert deliver(*job, copied, failed).count() == 1


def test_older_request_does_not_overwrite_newer_request(deliver):
    def submit_patch(patch_id, submitted_at):
        request = (patch_id, "Twice tablet", None, None, None, None, submitted_at)
        master_df = deliver("master-requests", PRODUCT_MASTER, request)
        return [
            row.patch_id
            for row in master_df.filter("product = 'Twice tablet'").collect()
        ]

    assert [submit_patch(5, MAR), submit_patch(9, JAN), submit_patch(6, MAR)] == [
        [5],
        [5],
        [6],
    ]


def test_only_newer_valid_workbook_replaces_folder_rows(deliver, warehouse):
    def upload(*files):
        rows = [
            (f"masters/product/m/{name}.xlsx", ts, content)
            for name, ts, content in files
        ]
        staging_df = deliver("workbooks", masters.UPLOADED_PRODUCTS, *rows)
        return {row.source_file[-6] for row in staging_df.collect()}

    with stop_at_publish(masters.UPLOADED_PRODUCTS), pytest.raises(
        StreamingQueryException
    ):
        upload(("b", JAN, VALID_WORKBOOK), ("x", APR, b""))
    assert upload(("a", DEC, VALID_WORKBOOK), ("c", JAN, VALID_WORKBOOK)) == {"b"}
    assert upload(("d", APR, build_workbook(PRODUCT_HEADERS))) == set()
    assert upload(("e", MAR, VALID_WORKBOOK)) == set()
    rejects = warehouse.table(masters.REJECTED_WORKBOOKS).read()
    assert to_multiset(rejects.drop("detail")) == {
        ("masters/product/m/x.xlsx", "unreadable"): 1
    }


def test_folder_stream_ingests_workbooks_on_arrival(warehouse, tmp_path):
    for name, modified_at in [("old", JAN), ("품목 100% #1+", MAR), ("older", DEC)]:
        path = f"masters/product/m/{name}.xlsx"
        upload = {
            "file_path": path,
            "modified_at": modified_at,
            "content": VALID_WORKBOOK,
        }
        upload_dir = unpack_uploads([upload], tmp_path / "up loads")
        STREAM_JOBS["workbook-folder"].build(warehouse, upload_dir).catch_up()

    latest_path = "masters/product/m/품목 100% #1+.xlsx"
    assert warehouse.table(masters.CURRENT_WORKBOOKS).read().first()[1:] == (
        latest_path,
        MAR,
    )
    staging_df = warehouse.table(masters.UPLOADED_PRODUCTS).read()
    assert to_multiset(staging_df.select("source_file")) == {(latest_path,): 2}


def test_folder_stream_processes_hidden_backdated_and_overwritten_files(
    warehouse, tmp_path
):
    def upload(*files):
        rows = [
            {
                "file_path": f"masters/product/{name}.xlsx",
                "modified_at": ts,
                "content": content,
            }
            for name, ts, content in files
        ]
        upload_dir = unpack_uploads(rows, tmp_path / "uploads")
        STREAM_JOBS["workbook-folder"].build(warehouse, upload_dir).catch_up()
        staging_df = warehouse.table(masters.UPLOADED_PRODUCTS).read()
        return to_multiset(staging_df.selectExpr("substring(source_file, 17)"))

    assert upload(("a/new", MAR, VALID_WORKBOOK)) == {("a/new.xlsx",): 2}
    single_row_workbook = build_workbook(PRODUCT_HEADERS, ["x", "Draft"])
    late = [
        ("b/old", JAN, VALID_WORKBOOK),
        ("c/_x", DEC, VALID_WORKBOOK),
        ("d/.broken", DEC, b""),
    ]
    expected = {("a/new.xlsx",): 1, ("b/old.xlsx",): 2, ("c/_x.xlsx",): 2}
    assert upload(("a/new", APR, single_row_workbook), *late) == upload() == expected
    rejects = warehouse.table(masters.REJECTED_WORKBOOKS).read()
    assert to_multiset(rejects.select("source_file")) == {
        ("masters/product/d/.broken.xlsx",): 1
    }
