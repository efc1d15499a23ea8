import json

from starcheck.reports.argument_values import truncate_value_check
from tests.support.tables import to_multiset, write_tables

PARAMS = [
    ("clear", 1, "@Target1", "nvarchar", 12, False),
    ("clear", 2, "@Target2", "nvarchar", 12, True),
    ("clear", 3, "@SchemaName", "nvarchar", 12, True),
    ("clear", 4, "@KeepDays", "int", 4, True),
]


def make_arguments_json(**values):
    types = {name: "Int32" if name == "KeepDays" else "String" for name in values}
    return json.dumps(
        {name: {"value": values[name], "type": types[name]} for name in values}
    )


VALID_ARGUMENTS = make_arguments_json(Target1="dw.dim")
EXPECTED_ERRORS_BY_ARGUMENTS = {
    VALID_ARGUMENTS: [],
    make_arguments_json(Target1="dw.fct"): [("Target1", "wrong_table")],
    make_arguments_json(
        Target1="dw.fct", Target2="dw.dim", KeepDays=-(2**31), Other=1
    ): [],
    make_arguments_json(Target1="DW.dim", Target2="x"): [
        ("Target1", "wrong_table"),
        ("Target2", "wrong_table"),
    ],
    make_arguments_json(SchemaName="dw", Target1="dim", KeepDays=None): [],
    make_arguments_json(SchemaName=None, Target1="dw.dim"): [
        ("Target1", "wrong_table")
    ],
    make_arguments_json(Target="dw.dim", Target1=None): [(None, "no_table")],
    make_arguments_json(Target1=7): [(None, "no_table"), ("Target1", "wrong_type")],
    make_arguments_json(Target1="dw.dim", Target2="dw.d\U0001f48a"): [],
    make_arguments_json(Target1="dw.dim", Target2="dw.di\U0001f48a"): [
        ("Target2", "too_long")
    ],
    **{
        make_arguments_json(Target1="dw.dim", KeepDays=days): [
            ("KeepDays", "wrong_type")
        ]
        for days in (2**31, "7", 1.5, True, [1])
    },
    '{"Target1": {"value": "dw.dim"}}': [("Target1", "wrong_type")],
    f'{{"Target1": 1, {VALID_ARGUMENTS[1:]}': [],
    '{"Target1": {"value": "dw.fct", "value": "dw.dim", "type": "String"}}': [],
    json.dumps({"Target1": VALID_ARGUMENTS[12:-1]}): [
        (None, "no_table"),
        ("Target1", "wrong_type"),
    ],
    VALID_ARGUMENTS[:-1]: [],
    None: [],
}


def test_reports_expected_errors_for_argument_values(spark, tmp_path):
    jobs = [
        (job_id, "dw.dim", [], "clear", arguments)
        for job_id, arguments in enumerate(EXPECTED_ERRORS_BY_ARGUMENTS)
    ]
    expected = [
        (job_id, "dw.dim", *error)
        for job_id, errors in enumerate(EXPECTED_ERRORS_BY_ARGUMENTS.values())
        for error in errors
    ]
    jobs += [
        (98, None, [], "clear", VALID_ARGUMENTS),
        (99, "dw.fct", [], "unknown", VALID_ARGUMENTS),
    ]
    data_dir = write_tables(tmp_path, load_jobs=jobs, procedure_params=PARAMS)
    result_df = truncate_value_check(spark, data_dir)
    assert to_multiset(result_df) == to_multiset(
        [*expected, (98, None, "Target1", "wrong_table")]
    )
