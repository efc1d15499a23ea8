from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, raise_error, when

from starcheck.errors import GateFailed, LoadFailed, LoadRejectedError
from starcheck.frames import create_local_df
from starcheck.operators import loads
from starcheck.sources import partitions
from starcheck.sources.partitions import NULL_PARTITION
from starcheck.sources.step_log import read_step_log
from starcheck.sources.warehouse import Folder, Warehouse
from tests.support.stops import stop_at_publish
from tests.support.tables import to_multiset

SCHEMA = "code string, amt bigint"
EXISTING_ROWS = [("a", 1), ("b", 2), (None, 3)]


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


@pytest.fixture
def table(warehouse, rows):
    target_table = warehouse.table("things")
    loads.create_table(target_table, SCHEMA, rows(*EXISTING_ROWS), partition_by="code")
    return target_table


def test_append_resolves_columns_by_name_and_preserves_existing_files(table, rows):
    existing_files = set(table.read().inputFiles())
    assert loads.append_load(rows(("a", 1), ("a", 1)).select("amt", "code"), table) == 2
    assert to_multiset(table.read()) == to_multiset(
        [*EXISTING_ROWS, ("a", 1), ("a", 1)]
    )
    assert existing_files < set(table.read().inputFiles())
    with pytest.raises(AnalysisException):
        loads.append_load(rows().drop("amt"), table)


def test_append_is_idempotent_per_load_id(table, rows):
    for load_id in ("monday", "tuesday", "monday"):
        loads.append_load(rows((load_id, 0)), table, load_id)
    assert to_multiset(table.read()) == to_multiset(
        [*EXISTING_ROWS, ("monday", 0), ("tuesday", 0)]
    )


def test_truncated_tables_stay_readable_and_writable(warehouse, table, rows):
    loads.truncate_tables(warehouse, "things")
    assert table.read().collect() == [] and table.read().schema == rows().schema
    loads.append_load(rows(("z", 9)), table)
    assert table.read(partitions={"z"}).collect() == [("z", 9)]


@pytest.mark.parametrize(
    "names",
    [
        (None, "things"),
        ("", None),
        ("things", "nothing"),
        ("things", "../things"),
        ("*",),
    ],
)
def test_truncate_with_invalid_name_leaves_tables_unchanged(warehouse, table, names):
    with pytest.raises((ValueError, LookupError)):
        loads.truncate_tables(warehouse, *names)
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)


def test_rebuild_can_read_target_table_and_drops_stale_partitions(table):
    snapshot_df = table.read()
    loads.rebuild_table(snapshot_df.filter("code = 'a'"), table, partition_by="code")
    assert table.read().collect() == [("a", 1)]
    assert to_multiset(snapshot_df) == to_multiset(EXISTING_ROWS)
    assert len(table.retired_folders()) == 3
    assert all(Path(folder).is_dir() for folder in table.retired_folders())


def test_edge_case_partition_values_round_trip(table, rows):
    codes = [
        "",
        "~null",
        None,
        "a/b=c%20",
        "007",
        "7",
        " ",
        "[*]",
        "약",
        "a",
        "A",
        "long" * 99,
    ]
    data = [(code, 0) for code in codes]
    loads.rebuild_table(rows(*data), table, partition_by="code")
    assert to_multiset(
        table.read(partitions=table.partitions_of(rows(*data)))
    ) == to_multiset(data)
    assert len({folder.partition.lower() for folder in table.live().folders}) == len(
        codes
    )


def test_load_exceeding_partition_limit_is_rejected(table, rows, monkeypatch):
    monkeypatch.setattr(partitions, "MAX_PARTITIONS", 2)
    with pytest.raises(GateFailed, match="too many partitions"):
        table.partitions_of(rows(*EXISTING_ROWS))


def test_replace_partitions_overwrites_only_target_partitions(table, rows):
    untouched_files = table.read(partitions={NULL_PARTITION}).inputFiles()
    loads.replace_partitions(rows(("a", 5), ("c", 6)), table, {"a", "b", "c"})
    assert to_multiset(table.read()) == to_multiset([("a", 5), ("c", 6), (None, 3)])
    assert set(untouched_files) < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="outside the partitions"):
        loads.replace_partitions(rows(("d", 7)), table, {"a"})


def test_upsert_rewrites_only_affected_buckets(table, rows):
    initial_rows = [(str(i), i) for i in range(40)]
    loads.rebuild_table(
        rows(*initial_rows, ("7", 0)), table, loads.hash_partition_expr("code", 4)
    )
    folders_before = set(table.live().folders)
    loads.upsert(rows(("7", -7)), table, "code")
    assert to_multiset(table.read()) == to_multiset(
        (dict(initial_rows) | {"7": -7}).items()
    )
    assert len(folders_before & set(table.live().folders)) == 3


@pytest.mark.parametrize("offer", [[], [("a", 1), ("a", 1)], [(None, 1)]])
def test_rejected_refresh_preserves_existing_rows_and_reports_failed_step(
    table, rows, offer
):
    with pytest.raises(LoadRejectedError) as exc_info:
        loads.full_refresh(rows(*offer), table, "code")
    assert [step.status for step in exc_info.value.steps] == [
        "Succeeded",
        "Failed",
        "Skipped",
    ]
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)

    loads.full_refresh(rows(("z", 9)), table, "code")
    assert table.read().collect() == [("z", 9)]


def test_full_refresh_accepts_empty_input_with_allow_empty(table, rows):
    loads.full_refresh(rows(), table, "code", allow_empty=True)
    assert table.read().collect() == []


def test_failed_write_publishes_no_partial_data(spark, table):
    amount = when(col("id") < 7, col("id")).otherwise(raise_error("disk full"))
    bad_df = spark.range(8).select(
        col("id").cast("string").alias("code"), amount.alias("amt")
    )
    with pytest.raises(LoadFailed, match="disk full") as exc_info:
        loads.full_refresh(bad_df, table, "code")
    assert not isinstance(exc_info.value, LoadRejectedError)
    assert [step.status for step in exc_info.value.steps] == [
        "Failed",
        "Skipped",
        "Skipped",
    ]
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)


def test_tables_and_step_log_persist_across_sessions(spark, warehouse, table, rows):
    assert read_step_log(warehouse).collect() == []
    with stop_at_publish("things"), pytest.raises(LoadFailed):
        loads.full_refresh(rows(("z", 9)), table, "code")

    reopened = Warehouse(spark.newSession(), warehouse.root)
    assert [to_multiset(tbl.read()) for tbl in reopened.tables()] == [
        to_multiset(EXISTING_ROWS)
    ]
    steps = (
        read_step_log(reopened).orderBy("logged_at").select("step", "status").collect()
    )
    assert steps == [
        ("Copy", "Succeeded"),
        ("Check", "Succeeded"),
        ("Publish", "Failed"),
    ]


def test_stale_writer_cannot_overwrite_concurrent_commit(table, rows):
    stale_draft = table.draft(rows(("slow", 1)))
    loads.rebuild_table(rows(("fast", 2)), table)
    with pytest.raises(FileExistsError):
        table.publish(stale_draft)
    assert table.read().collect() == [("fast", 2)]


def test_repeated_appends_write_incremental_manifests(table):
    base_version = table.live()
    expected = [base_version.folders]
    for version_no in range(2, 65):
        added = Folder(f"data/batch-{version_no}", "a", None)
        # One load replaces an earlier one, so its version is not a pure append.
        retained = expected[-1][1:] if version_no == 43 else expected[-1]
        table.publish(
            replace(base_version, number=version_no, folders=(added,)), keep=retained
        )
        expected.append((*retained, added))

    assert [version.folders for version in table.history()] == expected[::-1]
    manifest_paths = Path(table.root, "versions").glob("*.json")
    assert (
        sum(path.read_text().count("data/batch-") for path in manifest_paths) < 6 * 64
    )
