"""Root cause analysis and remediation for incorrect reported metrics.

Errors usually originate upstream of where they are observed. This report attributes the error in
each of three metrics to the faults that can cause it, then traces the largest fault upstream
through staging, load runs and job definitions as far as the evidence allows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    format_string,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from starcheck.frames import create_local_df, union_all
from starcheck.model import Masters, market_totals
from starcheck.operators.fanout import count_rows_by_key, match_count
from starcheck.operators.filters import filter_slice
from starcheck.reports.load_runs import argument_findings, loads_since_truncate
from starcheck.reports.market import lookup_fanout_factors
from starcheck.reports.orphans import profile_products, find_spelling_matches
from starcheck.runtime import checkpoint
from starcheck.sources.tables import scan_table, scan_tables

REPORT_SCHEMA = (
    "symptom string, step_no int, layer string, fault string, verdict string, subject_cnt bigint,"
    " amt_effect bigint, worst_subject string, evidence string, repair string"
)


class Fault(NamedTuple):
    """A fault tree node: a failure mode in one layer and its upstream causes."""

    name: str
    layer: str
    repair: str | None = None
    causes: tuple[Fault, ...] = ()


BAD_TRUNCATE_CALL = Fault(
    "bad_truncate_call",
    "job definition",
    "Make the job's argument names equal the procedure's parameter names, then run it once.",
)
COPIES_WITHOUT_TRUNCATE = Fault(
    "copies_without_truncate",
    "load runs",
    "Stop the copy when the truncate fails, or load with a gated full refresh.",
    (BAD_TRUNCATE_CALL,),
)
DUPLICATE_STAGING_KEYS = Fault(
    "repeated_staging_keys", "staging", "Fix the extract that fills staging."
)
APPENDING_LOAD = Fault(
    "dimension_load_appends",
    "staging-to-dimension load",
    "Make the load replace the dimension instead of adding to it, then run it once.",
    (COPIES_WITHOUT_TRUNCATE,),
)
REFRESH_REMEDIATION = "Refresh the dimension from staging."
SYMPTOMS = (
    Fault(
        "order_total",
        "order view",
        causes=(
            Fault(
                "dimension_copies",
                "dimension",
                REFRESH_REMEDIATION,
                (DUPLICATE_STAGING_KEYS, APPENDING_LOAD),
            ),
            Fault("dimension_conflicts", "dimension", REFRESH_REMEDIATION),
            Fault("customers_not_loaded", "dimension", REFRESH_REMEDIATION),
            Fault(
                "unknown_customers",
                "order lines",
                "Correct the codes in the order system.",
            ),
        ),
    ),
    Fault(
        "market_total",
        "market fact",
        causes=(
            Fault(
                "repeated_products",
                "product master",
                "Keep one row per product and rebuild.",
            ),
            Fault("repeated_codes", "class map", "Keep one row per code and rebuild."),
        ),
    ),
    Fault(
        "unclassified_amount",
        "market fact",
        causes=(
            Fault(
                "unnamed_products", "raw sales", "Ask the vendor to name the products."
            ),
            Fault(
                "misspelled_products",
                "raw sales",
                "Spell the products as the master does.",
            ),
            Fault(
                "no_master",
                "product master",
                "Add the products to the master and rebuild.",
            ),
            Fault(
                "no_atc", "product master", "Fill in the products' codes and rebuild."
            ),
            Fault("no_map", "class map", "Add the codes to the class map and rebuild."),
            Fault("blank_class", "class map", "Give the codes a class and rebuild."),
        ),
    ),
)


def incident_root_cause_report(
    spark: SparkSession,
    data_dir: str,
    dimension_target: str | None = None,
    datekey: str | None = None,
    product_like: str | None = None,
) -> DataFrame:
    """Return one row per symptom and fault tree node, with a verdict and remediation.

    The effects of a symptom's direct causes sum to its total effect. `dimension_target` is the
    customer dimension's name in `load_jobs`. Without it, no job can be linked to the dimension, so
    the trace stops at the staging-to-dimension load and faulty jobs are only marked 'also found'.
    `datekey` and `product_like` filter the market metrics to the slice under investigation.
    """
    sales = scan_table(spark, data_dir, "raw_market_sales")
    masters = Masters.scan(spark, data_dir)
    order_tables = scan_tables(
        spark, data_dir, "fct_order_line", "dim_customer", "stg_customer"
    )
    jobs, log, catalog = scan_tables(
        spark, data_dir, "load_jobs", "load_log", "procedure_params"
    )
    if dimension_target is not None:
        jobs = jobs.filter(col("target_table") == dimension_target)
    if datekey is not None:
        sales = filter_slice(sales, equals={"datekey": datekey})
    if product_like is not None:
        sales = filter_slice(sales, like={"product": product_like})

    findings = [
        _order_findings(*order_tables),
        _market_findings(sales, masters),
        _load_findings(jobs, log, catalog),
    ]
    worst_finding = F.max(struct("weight", "subject", "evidence"))
    fault_summary = (
        union_all(findings)
        .groupBy("fault")
        .agg(
            count("*").alias("subject_cnt"),
            F.sum("amt_effect").alias("amt_effect"),
            worst_finding["subject"].alias("worst_subject"),
            worst_finding["evidence"].alias("evidence"),
        )
    )
    detected_faults = {row.fault: row for row in fault_summary.collect()}
    steps = [
        step
        for symptom in SYMPTOMS
        for step in _trace_root_cause(
            symptom, detected_faults, dimension_target is not None
        )
    ]
    return create_local_df(spark, steps, REPORT_SCHEMA)


def _order_findings(
    order_lines: DataFrame, dim: DataFrame, staging: DataFrame
) -> DataFrame:
    tables = {
        "dim": dim,
        "version": dim.distinct(),
        "stg": staging,
        "offer": staging.distinct(),
    }
    dim_count, dim_distinct, stg_count, stg_distinct = (
        match_count("cust_code", side) for side in tables
    )
    added_by_load = (dim_count - dim_distinct) - (stg_count - stg_distinct)
    amt = col("fact_amt")
    return _build_findings(
        count_rows_by_key(order_lines, tables, "cust_code", "amt").filter(
            "fact_rows > 0"
        ),
        col("cust_code"),
        format_string("%d order lines meet %d dimension rows", "fact_rows", dim_count),
        {
            "order_total": (dim_count != 1, amt * (dim_count - 1)),
            "dimension_copies": (
                dim_count > dim_distinct,
                amt * (dim_count - dim_distinct),
            ),
            "dimension_conflicts": (dim_distinct > 1, amt * (dim_distinct - 1)),
            "customers_not_loaded": ((dim_count == 0) & (stg_count > 0), -amt),
            "unknown_customers": ((dim_count == 0) & (stg_count == 0), -amt),
            "repeated_staging_keys": (stg_count > 1, amt * (stg_count - 1)),
            APPENDING_LOAD.name: (added_by_load > 0, amt * added_by_load),
        },
    )


def _market_findings(sales: DataFrame, masters: Masters) -> DataFrame:
    product_profile = checkpoint(profile_products(sales, masters.products))
    sold_products = product_profile.filter("sale_rows > 0")
    product = col("product")
    amt = col("amt")
    master_rows = col("master_rows")
    factor = col("factor")
    fanout_findings = _build_findings(
        sold_products.drop("master_rows").join(
            lookup_fanout_factors(masters), "product"
        ),
        product,
        format_string("each of %d sales becomes %d fact rows", "sale_rows", factor),
        {
            "market_total": (factor > 1, amt * (factor - 1)),
            "repeated_products": (master_rows > 1, amt * (master_rows - 1)),
            "repeated_codes": (factor > master_rows, amt * (factor - master_rows)),
        },
    )

    spelling_matches = find_spelling_matches(product_profile).groupBy(product)
    master_spellings = spelling_matches.agg(F.min("master_product").alias("spelled"))
    gap_reason = (
        when(product.isNull(), "unnamed_products")
        .when(col("spelled").isNotNull(), "misspelled_products")
        .otherwise(col("gap"))
    )
    cause_names = [fault.name for fault in SYMPTOMS[-1].causes]
    unclassified_by_product = (
        market_totals(sold_products.select(product, amt.alias("filled_amt")), masters)
        .filter("gap IS NOT NULL")
        .join(master_spellings, "product", "left")
        .groupBy(product, "spelled")
        .agg(
            F.sum("filled_amt").alias("unclassified_amount"),
            F.min("atc").alias("atc"),
            *[
                F.sum(when(gap_reason == name, col("filled_amt"))).alias(name)
                for name in cause_names
            ],
        )
    )
    unclassified_findings = _build_findings(
        unclassified_by_product,
        product,
        coalesce(
            concat(lit("the master has "), "spelled"),
            concat(lit("its code is "), "atc"),
            lit("no code is known for it"),
        ),
        {
            name: (col(name).isNotNull(), col(name))
            for name in ["unclassified_amount", *cause_names]
        },
    )
    return fanout_findings.unionByName(unclassified_findings)


def _load_findings(jobs: DataFrame, log: DataFrame, catalog: DataFrame) -> DataFrame:
    problem = concat_ws(" ", "problem", "param")
    # The collected list is bounded: a job has at most one problem per argument or parameter.
    problems = array_join(sort_array(collect_list(problem)), ", ").alias("problems")
    invalid_calls = argument_findings(jobs, catalog).groupBy("job_id").agg(problems)
    oldest_load_date = col("oldest_held_at").cast("date").cast("string")
    load_summary = format_string(
        "job %d holds %d loads since %s", "job_id", "loads_held", oldest_load_date
    )
    null_amount = lit(None).cast("bigint")
    return _build_findings(
        loads_since_truncate(log, jobs)
        .filter("accumulated")
        .join(invalid_calls, "job_id", "left"),
        col("target_table"),
        concat_ws("; ", load_summary, "problems"),
        {
            COPIES_WITHOUT_TRUNCATE.name: (lit(True), null_amount),
            BAD_TRUNCATE_CALL.name: (col("problems").isNotNull(), null_amount),
        },
        weight=col("loads_held"),
    )


def _build_findings(
    df: DataFrame,
    subject: Column,
    evidence: Column,
    fault_rules: Mapping[str, tuple[Column, Column]],
    weight: Column | None = None,
) -> DataFrame:
    """Return one row per subject and detected fault.

    `fault_rules` maps each fault name to its (condition, effect on the amount).
    """
    checks = [
        struct(
            lit(name).alias("fault"),
            condition.alias("present"),
            effect.alias("amt_effect"),
        )
        for name, (condition, effect) in fault_rules.items()
    ]
    return (
        df.select("*", inline(array(*checks)))
        .filter("present")
        .select(
            "fault",
            "amt_effect",
            (F.abs("amt_effect") if weight is None else weight).alias("weight"),
            subject.alias("subject"),
            evidence.alias("evidence"),
        )
    )


def _trace_root_cause(
    symptom: Fault, detected_faults: Mapping[str, Row], job_is_known: bool
) -> Iterator[tuple]:
    causal_chain = [symptom]
    while (cause := _main_cause(causal_chain[-1], detected_faults)) and (
        job_is_known or cause != COPIES_WITHOUT_TRUNCATE
    ):
        causal_chain.append(cause)
    verdicts = {fault.name: "leads to it" for fault in causal_chain}
    verdicts[causal_chain[-1].name] = "root cause"
    verdicts[symptom.name] = "symptom"

    for step_no, fault in enumerate(_walk_fault_tree(symptom), start=1):
        step = (symptom.name, step_no, fault.layer, fault.name)
        if fault.name in detected_faults:
            verdict = verdicts.get(fault.name, "also found")
            yield *step, verdict, *detected_faults[fault.name][1:], fault.repair
        else:
            yield *step, "clear", 0, 0, None, None, None


def _main_cause(fault: Fault, detected_faults: Mapping[str, Row]) -> Fault | None:
    """Return the detected cause with the largest absolute effect, if any."""
    causes = [cause for cause in fault.causes if cause.name in detected_faults]
    if fault.name not in detected_faults or not causes:
        return None
    return max(
        causes, key=lambda cause: abs(detected_faults[cause.name].amt_effect or 0)
    )


def _walk_fault_tree(fault: Fault) -> Iterator[Fault]:
    yield fault
    for cause in fault.causes:
        yield from _walk_fault_tree(cause)
