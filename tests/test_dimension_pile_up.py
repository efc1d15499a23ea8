"""Detection and repair of duplicates caused by appending to a dimension without truncating it."""

import pytest

from starcheck.errors import GateFailed
from starcheck.model import order_view
from starcheck.operators.fanout import summarize_load_health, check_stage_cardinality
from starcheck.operators.gates import assert_no_fanout, assert_unique_key
from starcheck.operators.keys import classify_duplicates, max_multiplicity, count_rows
from starcheck.operators.loads import append_load
from starcheck.plans.orders import CUSTOMER_DIM, refresh_customer_dim
from tests.support.tables import to_multiset


@pytest.fixture
def staging(spark):
    return spark.range(1000).selectExpr(
        "string(id) AS cust_code", "string(id) AS cust_name", "'North' AS region"
    )


@pytest.fixture
def lines(spark):
    return spark.range(20_000).selectExpr(
        "string(id) AS order_no",
        "string(id * id % 1000) AS cust_code",
        "1L AS qty",
        "id AS amt",
    )


@pytest.fixture
def dim(warehouse, staging):
    refresh_customer_dim(warehouse, staging)
    return warehouse.table(CUSTOMER_DIM)


def get_load_health_metrics(staging, dim, lines):
    return summarize_load_health(
        staging, {"now": dim.read()}, lines, "cust_code", "amt"
    ).first()[1:]


@pytest.mark.parametrize(
    "extra_loads, view_rows", [(1, 40_000), (5, 120_000), (12, 260_000)]
)
def test_each_extra_load_duplicates_all_order_lines_in_view(
    staging, dim, lines, extra_loads, view_rows
):
    for _ in range(extra_loads):
        append_load(staging, dim)
    copies = extra_loads + 1

    expected = (
        1000,
        1000,
        1000 * copies,
        1000,
        copies,
        20_000,
        view_rows,
        copies,
        copies,
        False,
    )
    assert get_load_health_metrics(staging, dim, lines) == expected
    assert count_rows(order_view(lines, dim.read())).first().row_cnt == view_rows
    assert max_multiplicity(dim.read(), "cust_code").first().max_copies == copies


def test_first_duplicate_load_is_detected_and_traced_to_dimension(staging, dim, lines):
    assert_unique_key(dim.read(), "cust_code")
    assert_no_fanout(lines, dim.read(), "cust_code")
    append_load(staging, dim)

    with pytest.raises(GateFailed, match="total_cnt=2000, distinct_cnt=1000"):
        assert_unique_key(dim.read(), "cust_code")
    stages = check_stage_cardinality(
        {"staging": staging, "dimension": dim.read()}, lines, "cust_code"
    )
    assert [row.stage for row in stages.collect() if row.first_bad] == ["dimension"]
    assert to_multiset(classify_duplicates(dim.read(), "cust_code").select("kind")) == {
        ("exact_copy",): 1000
    }


def test_refresh_removes_duplicates_and_is_idempotent(warehouse, staging, dim, lines):
    append_load(staging, dim)
    for _ in range(2):
        refresh_customer_dim(warehouse, staging)
        assert get_load_health_metrics(staging, dim, lines) == (
            *[1000] * 4,
            1,
            20_000,
            20_000,
            1,
            1,
            True,
        )
