"""Edge-case warehouse data: nulls, duplicates, confusable strings, ties, cycles and corrupt files.

All names, malformed strings and corrupt files are synthetic.
"""

import unicodedata
from datetime import datetime
from itertools import cycle, islice

from tests.support.workbook_files import PRODUCT_HEADERS, RawCell, build_workbook

NAN, INFINITY = float("nan"), float("inf")
DEC, JAN, MAR, APR = (
    datetime(*year_month, 1)
    for year_month in [(2025, 12), (2026, 1), (2026, 3), (2026, 4)]
)
HANGUL = "가나벡실 정 5mg"
# HIGH_LETTER sorts before EMOJI by code point, but after it in UTF-16.
HIGH_LETTER, EMOJI = "ｚ", "\U0001f48a"

STAGING = [
    ("001", "Ash", "North"),
    ("002", "Birch", None),
    ("003", "Cedar new", "South"),
    ("004", "Dune", "South"),
    ("006", "Fir", ""),
    ("", "", "North"),
    ("007", None, "도서권"),
]
DIMENSION = [
    *[("001", "Ash", "North")] * 3,
    *[("002", "Birch", None)] * 3,
    ("003", "Cedar", "South"),
    ("004", "Dune", "South"),
    ("004", "Dune", "North"),
    ("005", "Elm", "West"),
    (" 001", "Ash", "North"),
    ("", "", "North"),
    ("007", None, "도서권"),
    ("007", "", "도서권"),
    *[(None, "Nobody", "North")] * 4,
]
ORDER_LINES = [
    *[("A", "001", 1, 100, DEC, DEC)] * 2,
    ("A", "001", 1, 100, DEC, JAN),
    ("B", "002", None, None, None, DEC),
    ("B", "002", None, None, None, MAR),
    ("B", "002", 2, -50, JAN, MAR),
    ("C", "003", 3, 5_000_000_000, datetime(2026, 1, 1, 23, 59, 59, 999999), JAN),
    ("D", "004", 1, 7, JAN, None),
    ("E", "006", 1, 11, MAR, APR),
    ("F", None, 1, 13, MAR, APR),
    ("G", "1", 1, 17, MAR, None),
    ("G", "001 ", 1, 23, MAR, APR),
    (None, "", 1, 19, APR, APR),
]

MASTER = [
    ("Quorvexil tablet 10mg", "Quorvexil", "Oxquilon Pharm", "A1", "a, b"),
    *[("Twice tablet", "Twice", "Maker", "A1", "c")] * 2,
    ("Split tablet", None, "Maker", "B2", "d"),
    ("Split tablet", "Split", "Other", "C3", "d"),
    ("Codeless", "Codeless", None, None, None),
    ("Unmapped cream", "Unmapped", "Maker", "Z9", ""),
    ("Unmapped cream", "Unmapped", "Maker", "", ""),
    ("Blank syrup", "Blank", "Maker", "N0", "e"),
    (HANGUL, "가나벡실", "Maker", "C3", "f"),
    ("ALVEXIL drops", "", "Maker", "A1", "g"),
    ("Alvexİl drops", "Alvexil", "Maker", "A1", "g"),
    (None, "Ghost", "Maker", "A1", "h"),
]
CLASS_MAP = [
    ("A1", "Heart"),
    *[("B2", "Skin")] * 2,
    ("C3", EMOJI),
    ("C3", HIGH_LETTER),
    ("N0", None),
    (None, "Nothing"),
]
DELIVERY = [
    ("20251201", "Twice tablet", "Maker", 1000),
    ("20251201", "Twice tablet", "Maker", 1000),
    ("20251201", None, "Maker", None),
]
SALES = [
    *[(*row, delivery_id, DEC) for delivery_id in (7, 3, 9) for row in DELIVERY],
    *[(*row, 10, JAN) for row in DELIVERY[1:]],
    *[(*row, 11, JAN) for row in [*DELIVERY[:2], ("20251201", "Maker", None, None)]],
    ("20260101", "Quorvexil tablet 10mg", "Oxquilon Pharm", 2_500_000, 1, JAN),
    ("20251201", "Quorvexil tablet 10mg", "Oxquilon Pharm", 5_000_000, 1, JAN),
    ("20260101", "Quorvexil tablet 40mg", "Oxquilon Pharm", -1_500_000, 1, JAN),
    ("20260101", "Quorvexil tablet 80mg", "Oxquilon Pharm", None, 1, None),
    ("20260101", "quorvexil TABLET １0mg\t", "Oxquilon Pharm", 5, 1, APR),
    ("20260101", unicodedata.normalize("NFD", HANGUL), "Maker", 5, 1, JAN),
    ("20251201", HANGUL, None, 3, 1, JAN),
    ("20260101", HANGUL, "Former", 5_000_000_000, 1, JAN),
    ("20260301", "Split tablet", "Other", 70, 2, MAR),
    ("2026-03-01", "Codeless", "Maker", 1, 2, MAR),
    ("2026-03-01", "Quorvexil tablet 10mg", "Oxquilon Pharm", 31, 2, MAR),
    ("202603", "Unmapped cream", "Maker", 20, 2, APR),
    ("20261301", "Blank syrup", "Maker", 30, None, MAR),
    ("20260101\n", "Blank syrup", "Maker", 0, None, MAR),
    ("", "", "", 9, None, APR),
    ("none", " ", "Maker", 9, None, MAR),
    ("a/b=c%", "Codeless forte", "Maker", 9, None, MAR),
    (None, "Wanted tablet", None, 40, 2, MAR),
]
REQUESTS = [
    (1, "Quorvexil tablet 40mg", "Quorvexil", "Oxquilon Pharm", "Z9", "old", JAN),
    *[(3, "Quorvexil tablet 40mg", "Quorvexil", "Oxquilon Pharm", "A1", "tie won", MAR)]
    * 2,
    (2, "Quorvexil tablet 40mg", "Quorvexil", "Oxquilon Pharm", "C3", "tie lost", MAR),
    (9, "Quorvexil tablet 40mg", "Quorvexil", "Oxquilon Pharm", "N0", "late", DEC),
    (4, "Twice tablet", None, None, None, None, JAN),
    (5, "Wanted tablet", "Wanted", "Maker", "B2", "i", JAN),
    (6, None, "Ghost", "Maker", "A1", "j", APR),
]

CELL_TEXTS = [
    "",
    " ",
    "nan",
    "007",
    " +12 ",
    "\t1",
    "1\n",
    "1,000",
    "30T",
    "1e2",
    "１",
    "1.",
]
CELL_TEXTS += [
    ".5",
    ".",
    "-",
    "1d",
    "9223372036854775807",
    "9223372036854775808",
    "9" * 400,
]
CELL_FLOATS = [
    NAN,
    INFINITY,
    12.0,
    12.25,
    -0.0,
    0.0001,
    0.00025,
    4400123456789.0,
    1e15,
    0.1 + 0.2,
]
CELLS = [
    *[(text, None, None) for text in CELL_TEXTS],
    *[(None, None, number) for number in CELL_FLOATS],
    *[None, (None, None, None), (None, -(2**63), None), ("x", 1, 1.0), (None, 2, NAN)],
]
SHEET_ROWS = [
    *[
        (1, row_no, *islice(cycle(CELLS), row_no, row_no + 7))
        for row_no in range(len(CELLS))
    ],
    (2, 1, *[("tidy", None, None)] * 7),
    (2, 2, *[None] * 6, (None, None, NAN)),
]

PRODUCT_ROW = ["a, b", "Quorvexil tablet 10mg", "Quorvexil", "Oxquilon Pharm", "A1"]
VALID_WORKBOOK = build_workbook(
    PRODUCT_HEADERS, PRODUCT_ROW, ["c", "Twice tablet", "Twice", "Maker", "B2"]
)
MESSY_WORKBOOK = build_workbook(
    [
        "ATC",
        "Product",
        None,
        "Pack_Size",
        "Brand",
        "Product",
        "Manufacturer",
        "Ingredient",
        "Note",
    ],
    [58, " padded ", "unheaded", 12.5, "", "second product", True, "nan"],
    None,
    [None, None, None, 30],
    [
        RawCell("e", "<v>#N/A</v>"),
        "007",
        None,
        None,
        None,
        None,
        RawCell("n", ""),
        "<&>",
    ],
    inline=True,
)
SALES_FEED_CSV = (
    "\ufeffdatekey,product,manufacturer,filled_amt\r\n"
    "20260401,Twice tablet,Maker,10\r\n20260401,Twice tablet,Maker,10\n\r\n\n"
    '20260101,"Say ""ah"", 1,000mg","",""\n, , ,-007\n"20260401",가나,Maker,"5"\n'
    "20260401,short,1\n20260401,long,Maker,1,\n20260401,plus,Maker,+1\n20260401,gap,Maker, 1\n"
    '20260401,huge,Maker,9223372036854775808\n20260401,"open,Maker,1\n20260401,"a"b,Maker,1\n'
    " \n20260401,last,Maker,3"
).encode()
MANUFACTURER_HEADERS = ["Origin", "Manufacturer", "Maker_Code"]
UPLOADS = [
    ("top.xlsx", JAN, VALID_WORKBOOK),
    ("masters/product/plain/a.xlsx", JAN, VALID_WORKBOOK),
    ("masters/product/plain/b 100% #1+.xlsx", MAR, MESSY_WORKBOOK),
    ("masters/product/plain/c.xlsx", MAR, VALID_WORKBOOK),
    ("masters/product/plain/d.xlsx", APR, VALID_WORKBOOK[:200]),
    ("masters/product/plain/~$a.xlsx", APR, b"lock"),
    ("masters/product/plain/deeper/품목.xlsx", JAN, MESSY_WORKBOOK),
    (
        "masters/product/hidden/_draft.xlsx",
        JAN,
        build_workbook(PRODUCT_HEADERS, ["x", "Draft"]),
    ),
    ("masters/product/hidden/final.xlsx", MAR, build_workbook(PRODUCT_HEADERS)),
    ("masters/product/empty/a.xlsx", APR, b""),
    ("masters/product/empty/b.xlsx", JAN, VALID_WORKBOOK),
    (
        "masters/product/renamed/a.xlsx",
        JAN,
        build_workbook([*PRODUCT_HEADERS[:4], "atc"], PRODUCT_ROW),
    ),
    (
        "masters/product/titled/a.xlsx",
        JAN,
        build_workbook(None, PRODUCT_HEADERS, PRODUCT_ROW),
    ),
    ("masters/product/torn/a.xlsx", JAN, build_workbook(sheet_xml="<row>")),
    ("masters/product/none/A.XLSX", JAN, VALID_WORKBOOK),
    ("masters/product_old/a.xlsx", JAN, VALID_WORKBOOK),
    (
        "masters/manufacturer/a.xlsx",
        JAN,
        build_workbook(MANUFACTURER_HEADERS, *[[None, "Maker", "007"]] * 2),
    ),
    (
        "masters/manufacturer_old/a.xlsx",
        JAN,
        build_workbook(MANUFACTURER_HEADERS, ["KR", "Gone", "001"]),
    ),
    (
        "masters/atc/map.xlsx",
        JAN,
        build_workbook(
            ["ItemClassGroup", "ATC"], ["Heart", "A1"], *[["Skin", "B2"]] * 2, [None, 7]
        ),
    ),
    ("market/2026-04/a.csv", APR, SALES_FEED_CSV),
    ("market/2026-04/_b.csv", APR, b"header\n20260401,hidden,Maker,4\n"),
    ("market/2026-04/empty.csv", APR, b""),
    ("market/2026-04/a.csv.tmp", APR, SALES_FEED_CSV),
    ("market/2026-04/A.CSV", APR, SALES_FEED_CSV),
    ("marketing/a.csv", APR, SALES_FEED_CSV),
]

PARAMS = [
    ("clear", 1, "@Target1", "nvarchar", 128, False),
    ("clear", 2, "@Target2", "nvarchar", 128, True),
    ("lenient", 1, "@@Note", "nvarchar", 128, True),
]
JOBS = [
    (
        1,
        "stg",
        ["src", "src", None],
        "clear",
        '{"Target1": {"value": "it\'s", "Nested": 1}}',
    ),
    (2, "dim", ["stg", "dim"], "clear", '{"Target": 1, "Target": 2}'),
    (3, "fct", ["dim", "src"], "clear", '{"target1": 1, "Target2": null}'),
    (4, "fct", ["other"], "clear", None),
    (5, "loop_a", ["fct", "loop_c"], "clear", '{"Target1": {"value": "cut'),
    (6, "loop_b", ["loop_a"], "clear", "{'Target1': 1}"),
    (7, "loop_c", ["loop_b"], "clear", '{"Target1": 1} and more'),
    (8, "report", ["loop_b", "dim"], "clear", '[{"Target1": 1}]'),
    (9, "alone", [], "Clear", "broken"),
    (10, None, ["unread"], None, "{}"),
    (11, "selfish", ["selfish"], "lenient", ' {"@Note": 1, "": 2}\n'),
    (12, "other", None, "lenient", ""),
    (13, "", ["alone"], "clear", '{"Target\\u0031": 1}'),
    (14, "last", [""], "clear", "null"),
]
LOG = [
    (1, 2, "Truncate", "Succeeded", "", DEC),
    *[(1, 2, "Copy", "Succeeded", "10 rows", DEC)] * 2,
    *[(2, 2, "Copy", "Succeeded", "007 rows", JAN)] * 2,
    *[(2, 2, "Truncate", "Failed", "no such\nparameter", JAN)] * 2,
    (3, 2, "Truncate", "Failed", None, MAR),
    (3, 2, "Copy", "Succeeded", "10 rows\n", MAR),
    (4, 1, "Copy", "Succeeded", f"{10**18} rows", DEC),
    (5, 1, "Truncate", "Succeeded", "", JAN),
    (5, 1, "Copy", "Succeeded", "3 rows", JAN),
    (6, 3, "Truncate", "Failed", "", JAN),
    (6, 3, "Copy", "Skipped", "", JAN),
    (7, 99, "Truncate", "Skipped", "", JAN),
    (7, 99, "Copy", "Succeeded", None, JAN),
    *[
        (run_id, job_id, "Copy", "Succeeded", "1 rows", APR)
        for run_id, job_id in enumerate([6, 12, 10] * 2, 8)
    ],
    (20, 8, "copy", "Succeeded", "1 rows", APR),
]

TABLES = {
    "stg_customer": STAGING,
    "dim_customer": DIMENSION,
    "fct_order_line": ORDER_LINES,
    "raw_market_sales": SALES,
    "stg_product_master": MASTER,
    "map_atc_group": CLASS_MAP,
    "product_master_patch": REQUESTS,
    "product_sheet_rows": SHEET_ROWS,
    "upload_files": UPLOADS,
    "load_jobs": JOBS,
    "load_log": LOG,
    "procedure_params": PARAMS,
    "lineitem": [
        (1, 11, 1, 1),
        (11, 1, 1, 1),
        *[(2, None, None, 1)] * 2,
        (2, None, 1, None),
    ],
}
