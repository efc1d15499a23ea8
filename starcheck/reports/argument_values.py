"""Validate truncate call argument values, which can be wrong even when the names are correct."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    encode,
    exists,
    from_json,
    get,
    inline,
    lit,
    octet_length,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from starcheck.functions.json_text import json_type, get_last_member, object_keys
from starcheck.operators.skew import lookup_join
from starcheck.sources.tables import scan_tables

# Truncate procedure parameters that specify a table name and its schema.
TABLE_PARAMS = ("Target", "Target1", "Target2", "Target3", "StageTable", "ErrorTable")
SCHEMA_PARAM = "SchemaName"


def truncate_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arguments that would truncate the wrong table or have an invalid type or length.

    `problem` is 'wrong_table' (reported for every table argument if none matches the job's target),
    'no_table' (no table argument), 'wrong_type' or 'too_long'. Unparseable calls and unknown
    argument names are handled by `procedure_argument_check`.
    """
    calls = _bind_arguments(
        *scan_tables(spark, data_dir, "load_jobs", "procedure_params")
    )
    arguments = col("arguments")
    table_args = F.filter(
        arguments,
        lambda arg: arg["param"].isin(*TABLE_PARAMS) & arg["text"].isNotNull(),
    )
    schema_arg = get(F.filter(arguments, lambda arg: arg["param"] == SCHEMA_PARAM), 0)
    prefix = when(schema_arg.isNull(), "").otherwise(
        concat(schema_arg["text"], lit("."))
    )
    matches_target = exists(
        table_args, lambda arg: concat(prefix, arg["text"]) == col("target_table")
    )

    def build_findings(params: Column, problem: str) -> Column:
        findings = transform(params, lambda p: struct(p.alias("param"), lit(problem)))
        return coalesce(findings, array())

    problems = concat(
        build_findings(
            when(~matches_target.eqNullSafe(True), table_args["param"]), "wrong_table"
        ),
        build_findings(
            when(size(table_args) == 0, array(lit(None).cast("string"))), "no_table"
        ),
        build_findings(
            F.filter(arguments, lambda arg: arg["wrong_type"])["param"], "wrong_type"
        ),
        build_findings(
            F.filter(arguments, lambda arg: arg["too_long"])["param"], "too_long"
        ),
    )
    return calls.select(
        "job_id", "target_table", inline(problems).alias("param", "problem")
    )


def _bind_arguments(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return parseable calls with an `arguments` array of (param, text, wrong_type, too_long)."""
    parameter = struct(
        substr("param_name", lit(2)).alias("name"), "type_name", "max_length"
    )
    # The collected arrays are bounded: databases limit a procedure to a few thousand parameters.
    signatures = (
        catalog.filter(col("param_name").startswith("@"))
        .groupBy("proc_name")
        .agg(collect_set(parameter).alias("parameters"))
    )
    calls = jobs.select("job_id", "target_table", "proc_name", "proc_args")
    calls = calls.withColumn("supplied", object_keys(col("proc_args")))
    supplied_params = F.filter(
        "parameters", lambda param: array_contains("supplied", param["name"])
    )
    settings = transform(
        supplied_params,
        lambda param: from_json(
            get_last_member(col("proc_args"), param["name"]),
            "value variant, type variant",
        ),
    )
    matched_calls = lookup_join(
        calls.filter("supplied IS NOT NULL"), signatures, "proc_name"
    )
    return matched_calls.withColumn(
        "arguments", zip_with(supplied_params, settings, _validate_argument)
    )


def _validate_argument(parameter: Column, setting: Column) -> Column:
    def extract_string(json_value: Column) -> Column:
        return when(json_type(json_value) == "STRING", json_value.cast("string"))

    value = setting["value"]
    declared_type = extract_string(setting["type"])
    text = extract_string(value)
    is_null = json_type(value) == "VOID"
    is_int32 = (json_type(value) == "BIGINT") & value.try_cast("int").isNotNull()
    is_nvarchar = parameter["type_name"] == "nvarchar"
    type_matches = (
        when(
            is_nvarchar,
            declared_type.eqNullSafe("String") & (is_null | text.isNotNull()),
        )
        .when(
            parameter["type_name"] == "int",
            declared_type.eqNullSafe("Int32") & (is_null | is_int32),
        )
        .otherwise(True)
    )
    too_long = is_nvarchar & (
        octet_length(encode(text, "UTF-16LE")) > parameter["max_length"]
    )
    return struct(
        parameter["name"].alias("param"),
        text.alias("text"),
        (~type_matches).alias("wrong_type"),
        too_long.alias("too_long"),
    )
