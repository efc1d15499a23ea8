"""Helpers for building small input tables and comparing results as multisets of rows."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starcheck.sql_text import sql_for

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
TIME = pa.timestamp("us")
CELL_TYPE = pa.struct(
    {"text_value": TEXT, "int_value": LONG, "float_value": pa.float64()}
)


def make_string_fields(names):
    return dict.fromkeys(names.split(), TEXT)


PRODUCT_FIELDS = make_string_fields("product brand manufacturer atc ingredient")
FILE_SCHEMAS = {
    "stg_customer": make_string_fields("cust_code cust_name region"),
    "dim_customer": make_string_fields("cust_code cust_name region"),
    "fct_order_line": dict(
        make_string_fields("order_no cust_code"),
        qty=LONG,
        amt=LONG,
        ordered_at=TIME,
        loaded_at=TIME,
    ),
    "raw_market_sales": dict(
        make_string_fields("datekey product manufacturer"),
        filled_amt=LONG,
        delivery_id=LONG,
        received_at=TIME,
    ),
    "stg_product_master": PRODUCT_FIELDS,
    "map_atc_group": make_string_fields("atc item_class_group"),
    "product_master_patch": dict(patch_id=LONG, **PRODUCT_FIELDS, submitted_at=TIME),
    "product_sheet_rows": dict(sheet_id=LONG, row_no=INT)
    | dict.fromkeys(
        "ingredient product brand manufacturer atc pack_size unit_price".split(),
        CELL_TYPE,
    ),
    "upload_files": dict(file_path=TEXT, modified_at=TIME, content=pa.binary()),
    "load_jobs": dict(job_id=LONG, target_table=TEXT, source_tables=pa.list_(TEXT))
    | make_string_fields("proc_name proc_args"),
    "load_log": dict(
        run_id=LONG,
        job_id=LONG,
        **make_string_fields("step status message"),
        logged_at=TIME,
    ),
    "procedure_params": dict(
        proc_name=TEXT, param_no=INT, **make_string_fields("param_name type_name")
    )
    | dict(max_length=INT, has_default_value=pa.bool_()),
    "lineitem": dict(l_orderkey=LONG, l_linenumber=INT, l_partkey=LONG, l_suppkey=LONG),
}


def write_tables(folder, **rows_by_table):
    """Write all input tables to `folder` as Parquet. Tables not in `rows_by_table` are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in FILE_SCHEMAS:
        write_rows(Path(folder, f"{name}.parquet"), name, rows_by_table.get(name, []))
    return str(folder)


def write_rows(path, table_name, rows):
    columns = FILE_SCHEMAS[table_name]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def to_multiset(rows):
    """Return a Counter of the row tuples in a DataFrame or iterable."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def assert_matches_sql(spark, data_dir, query):
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, sql_for(query))
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert to_multiset(map(dict.values, actual.to_pylist())) == to_multiset(
        map(dict.values, expected.to_pylist())
    )


def get_physical_plan(df):
    """Return the physical plan as text. This is the final plan if `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_scan_metrics(df):
    """Return the read schema of each file scan in a collected DataFrame, skipping reused nodes."""

    def walk(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            yield node.requiredSchema().simpleString()
        elif node_type == "AdaptiveSparkPlanExec":
            yield from walk(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from walk(node.plan())
        elif not node_type.startswith("Reused"):
            for subplans in (node.children(), node.subqueries()):
                for index in range(subplans.size()):
                    yield from walk(subplans.apply(index))

    return list(walk(df._jdf.queryExecution().executedPlan()))


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
