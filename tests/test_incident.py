from starcheck.reports import market, orders
from starcheck.reports.incident import SYMPTOMS, incident_root_cause_report
from tests.support.awkward import DEC, JAN, PARAMS
from tests.support.tables import write_tables

CUSTOMER = ("001", "Ash", "North")
DUPLICATE_DIMENSION_TABLES = {
    "stg_customer": [CUSTOMER],
    "dim_customer": [CUSTOMER] * 2,
    "fct_order_line": [("A", "001", 1, 100, JAN, JAN)],
    "procedure_params": PARAMS,
    "load_jobs": [
        (1, "dw.dim_customer", ["dw.stg_customer"], "clear", '{"Target": 1}')
    ],
    "load_log": [
        (1, 1, "Truncate", "Succeeded", "", DEC),
        (1, 1, "Copy", "Succeeded", "1 rows", DEC),
        (2, 1, "Truncate", "Failed", "", JAN),
        (2, 1, "Copy", "Succeeded", "1 rows", JAN),
    ],
}


def collect_findings(spark, data_dir, *args):
    report = incident_root_cause_report(spark, data_dir, *args).collect()
    return {row.fault: row for row in report if row.verdict != "clear"}


def test_fault_effects_sum_to_symptom_totals(spark, awkward_dir):
    effects = {
        fault: row.amt_effect
        for fault, row in collect_findings(spark, awkward_dir).items()
    }
    for symptom in SYMPTOMS:
        assert effects[symptom.name] == sum(
            effects[cause.name] for cause in symptom.causes
        )

    order_fanout = orders.join_fanout(spark, awkward_dir).first()
    product_fanout = market.lookup_fanout_by_product(spark, awkward_dir).collect()
    assert effects["order_total"] == order_fanout.joined_amt - order_fanout.fact_amt
    assert effects["market_total"] == sum(row.extra_amt for row in product_fanout)
    share = market.unclassified_share(spark, awkward_dir).first()
    assert effects["unclassified_amount"] == share.unclassified_amt


def test_doubled_total_is_traced_to_misnamed_truncate_argument(spark, tmp_path):
    findings = collect_findings(
        spark, write_tables(tmp_path, **DUPLICATE_DIMENSION_TABLES), "dw.dim_customer"
    )
    assert {fault: row.verdict for fault, row in findings.items()} == {
        "order_total": "symptom",
        "dimension_copies": "leads to it",
        "dimension_load_appends": "leads to it",
        "copies_without_truncate": "leads to it",
        "bad_truncate_call": "root cause",
    }
    evidence = "job 1 holds 2 loads since 2025-12-01; missing Target1, unknown Target"
    assert findings["bad_truncate_call"].evidence == evidence


def test_unrelated_job_is_not_reported_as_root_cause(spark, tmp_path):
    unrelated_jobs = [(1, "dw.rpt_tender", [], "clear", '{"Target": 1}')]
    findings = collect_findings(
        spark,
        write_tables(
            tmp_path, **DUPLICATE_DIMENSION_TABLES | {"load_jobs": unrelated_jobs}
        ),
    )
    assert {fault: row.verdict for fault, row in findings.items()} == {
        "order_total": "symptom",
        "dimension_copies": "leads to it",
        "dimension_load_appends": "root cause",
        "copies_without_truncate": "also found",
        "bad_truncate_call": "also found",
    }


def test_staging_duplicates_are_reported_as_root_cause(spark, tmp_path):
    findings = collect_findings(
        spark,
        write_tables(
            tmp_path, **DUPLICATE_DIMENSION_TABLES | {"stg_customer": [CUSTOMER] * 2}
        ),
    )
    assert findings["repeated_staging_keys"].verdict == "root cause"
    assert findings["bad_truncate_call"].verdict == "also found"


def test_report_for_brand_and_month_identifies_product_missing_from_master(
    spark, small_dir
):
    findings = collect_findings(
        spark, small_dir, None, "20260101", "Quorvexil tablet%mg"
    )
    cause = findings["no_master"]
    assert (cause.verdict, cause.worst_subject) == (
        "root cause",
        "Quorvexil tablet 40mg",
    )
