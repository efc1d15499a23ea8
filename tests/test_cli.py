import pytest

from starcheck.cli import main
from starcheck.sources.step_log import read_step_log
from tests.support import awkward
from tests.support.tables import to_multiset, write_rows, write_tables


@pytest.mark.parametrize(
    "arguments",
    [
        ["batch", "--input", "IN", "--ware", "OUT"],
        ["batch", "--warehouse", "OUT"],
        ["batch", "--input", "IN", "--warehouse", "OUT", "--table", "dim_customer"],
        [
            "report",
            "search_master",
            "--input",
            "IN",
            "--output",
            "OUT",
            "--set",
            "like=a",
        ],
        [
            "report",
            "fanout_top_keys",
            "--input",
            "IN",
            "--output",
            "OUT",
            "--set",
            "count=many",
        ],
    ],
)
def test_invalid_or_missing_argument_exits_without_writing(
    awkward_dir, tmp_path, arguments
):
    paths = {"IN": awkward_dir, "OUT": str(tmp_path / "out")}
    with pytest.raises(SystemExit) as exc_info:
        main([paths.get(argument, argument) for argument in arguments])
    assert exc_info.value.code == 2 and list(tmp_path.iterdir()) == []


def test_failed_load_fails_batch_and_restart_skips_completed_loads(
    warehouse, awkward_dir, tmp_path
):
    duplicates_dir = write_tables(
        tmp_path / "in", **awkward.TABLES | {"stg_customer": awkward.DIMENSION}
    )
    batch_args = [
        "batch",
        "--warehouse",
        warehouse.root,
        "--batch-id",
        "monday",
        "--input",
    ]
    assert main([*batch_args, duplicates_dir]) == 1
    log_df = (
        read_step_log(warehouse).filter("load_name = 'batch monday'").orderBy("step_no")
    )
    assert [row.status for row in log_df.collect()] == [
        "Failed",
        "Skipped",
        "Succeeded",
    ]

    assert main([*batch_args, awkward_dir]) == 0
    assert [table.version_number() for table in warehouse.tables()] == [1, 1, 1]


def test_commands_run_end_to_end_on_shared_warehouse(
    warehouse, awkward_dir, tmp_path, capsys
):
    (tmp_path / "landing").mkdir()
    write_rows(tmp_path / "landing/a.parquet", "product_master_patch", awkward.REQUESTS)
    for command in [
        ["import", "dim_customer", "raw_market_sales", "--input", awkward_dir],
        ["repair"],
        ["truncate", "dim_customer_quarantine"],
        ["catch-up", "--input", awkward_dir],
        ["master", "product", "--uploads", awkward_dir, "--load-date", "260505"],
        ["master", "class-map", "--uploads", awkward_dir],
        ["monthly", "--uploads", awkward_dir],
        ["screen"],
        ["release"],
        ["patch", "--input", awkward_dir],
        ["merge", "--input", awkward_dir],
        ["watch", "master-requests", "--landing", str(tmp_path / "landing")],
        ["compact", "raw_market_sales"],
        ["sql", "SELECT concat(count(*), ' sales') FROM raw_market_sales"],
        ["log"],
    ]:
        assert main([*command, "--warehouse", warehouse.root]) == 0
    stdout = capsys.readouterr().out
    assert "monthly_market" in stdout and f"{len(awkward.SALES) + 7} sales" in stdout
    patched_df = (
        warehouse.table("fct_market_sales")
        .read()
        .filter("product = 'Quorvexil tablet 40mg'")
    )
    assert to_multiset(patched_df.select("item_class_group")) == {("Heart",): 1}

    no_workbooks_args = ["master", "product", "--uploads", str(tmp_path / "landing")]
    assert main([*no_workbooks_args, "--warehouse", warehouse.root]) == 1
    assert main(["truncate", "misspelled", "--warehouse", warehouse.root]) == 1


def test_reports_are_listed_and_accept_options(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0 and "orphan_impact" in capsys.readouterr().out
    output_dir = str(tmp_path / "top")
    report_args = ["report", "fanout_top_keys", "--input", awkward_dir]
    assert main([*report_args, "--set", "count=1", "--output", output_dir]) == 0
    assert [row.cust_code for row in spark.read.parquet(output_dir).collect()] == [
        "001"
    ]
