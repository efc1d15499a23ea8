import random

import pytest

from starcheck.frames import create_local_df
from starcheck.operators import conform
from tests.support.tables import settings

NAN = float("nan")


@pytest.mark.parametrize("arrow", ["true", "false"])
def test_normalizes_nan_to_null_and_numbers_to_strings(spark, arrow):
    with settings(spark, {"spark.sql.execution.arrow.pyspark.enabled": arrow}):
        df = spark.createDataFrame(
            [("nan", 123, NAN, 0.1, True), ("", None, 1e7, NAN, None)],
            "`a.b` string, whole int, number double, narrow float, flag boolean",
        )
        assert conform.normalize_strings(df).collect() == [
            ("nan", "123", None, "0.1", "True"),
            ("", None, "10000000.0", None, None),
        ]


def test_formats_floats_as_shortest_round_trip_decimal(spark):
    rng = random.Random(1)
    numbers = [rng.choice([-1, 1]) * 10 ** rng.uniform(-4, 15.99) for _ in range(5000)]
    numbers += [round(number, 2) for number in numbers] + [
        2.0**power for power in range(-13, 54)
    ]
    normalized_df = conform.normalize_strings(
        create_local_df(spark, zip(numbers), "number double")
    )
    assert [row.number for row in normalized_df.collect()] == [
        repr(number) for number in numbers
    ]


def test_conform_schema_resolves_columns_by_name(spark):
    df = create_local_df(
        spark, [(2, "other", "X", 1)], "atc int, note string, brand string, id int"
    )
    conformed_df = conform.conform_schema(
        df, ["brand", "atc"], extra=["remark"], keep=["id"]
    )
    result_df = conform.add_load_date(conformed_df, "260505")
    assert result_df.columns == ["id", "brand", "atc", "remark", "create_date"]
    assert result_df.collect() == [(1, "X", "2", None, 260505)]
    assert [data_type for _, data_type in result_df.dtypes] == [
        "int",
        *["string"] * 3,
        "int",
    ]
    with pytest.raises(ValueError, match="product"):
        conform.conform_schema(df, ["product", "brand"])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_cast_handles_floats_at_bigint_bounds(spark, ansi):
    df = create_local_df(
        spark, zip([-(2.0**63), 2.0**63, 1e300, 1.5, NAN, None]), "n double"
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        cast_df = conform.checked_cast(df, {"n": "bigint"})
        assert cast_df.first() == (-(2**63), "ok")
        assert conform.count_cast_statuses(cast_df, ["n"]).collect() == [("n", 2, 1, 3)]


def test_checked_cast_rejects_unsupported_conversions(spark):
    with pytest.raises(ValueError, match="cannot convert"):
        conform.checked_cast(spark.range(1), {"id": "date"})
