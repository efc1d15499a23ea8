"""Test workbook and feed ingestion against a reference reader and known cell values."""

import os
from collections import Counter, defaultdict

import pytest

from starcheck import schemas
from starcheck.plans import dry_runs
from starcheck.reports import masters
from starcheck.sources import xlsx
from starcheck.sources.feeds import parse_feed
from starcheck.sources.uploads import list_uploads
from starcheck.streaming import replays
from tests.support import awkward
from tests.support.tables import to_multiset, read_rows, write_tables
from tests.support.workbook_files import (
    PRODUCT_HEADERS,
    RawCell,
    read_first_workbook_rows,
    read_sheet_cells,
    read_sheet_rows,
    unpack_uploads,
    build_workbook,
    list_workbooks,
)

MANUFACTURER_HEADERS = ["Manufacturer", "Maker_Code", "Origin"]


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(data_dir):
    return read_rows(data_dir, "upload_files")


def test_reads_cell_values_as_strings():
    rich_text = "<is><r><t>Two </t></r><r><rPr><b/></rPr><t>runs</t></r><rPh><t>hint</t></rPh></is>"
    cases = {
        " nan ": " nan ",
        "": "",
        12.5: "12.5",
        False: "False",
        None: None,
        RawCell("inlineStr", rich_text): "Two runs",
        RawCell("inlineStr", ""): None,
        RawCell("n", "<f>2+2</f><v>4</v>"): "4",
        RawCell("n", "<f>2+2</f>"): None,
        RawCell("str", '<f>""</f><v></v>'): "",
        RawCell("e", "<v>#DIV/0!</v>"): None,
    }
    assert xlsx.read_first_sheet(build_workbook(None, list(cases))) == {
        2: list(cases.values())
    }


def test_preserves_cell_positions_with_or_without_cell_references():
    assert (
        xlsx.read_first_sheet(build_workbook([*[None] * 27, "AB"]))[1].index("AB") == 27
    )
    sheet_xml = '<row><c><v>1</v></c><c r="C1"><v>3</v></c><c><v>4</v></c></row><row/>'
    assert xlsx.read_first_sheet(build_workbook(sheet_xml=sheet_xml)) == {
        1: ["1", None, "3", "4"],
        2: [],
    }


def test_read_workbooks_maps_cells_to_columns_by_header(spark, tmp_path):
    large_workbook = build_workbook(
        PRODUCT_HEADERS, *[[None, str(row_num)] for row_num in range(2, 4503)]
    )
    uploads = [
        ("masters/product/a/messy.xlsx", awkward.JAN, awkward.MESSY_WORKBOOK),
        ("masters/product/a/long.xlsx", awkward.JAN, large_workbook),
    ]
    result_df = dry_runs.read_workbooks(
        spark, write_tables(tmp_path, upload_files=uploads)
    )
    assert to_multiset(result_df.drop("source_file")) == to_multiset(
        [
            (2, "nan", " padded ", "", "True", "58", "12.5"),
            (5, "<&>", "007", None, None, None, None),
            *[
                (row_num, None, str(row_num), None, None, None, None)
                for row_num in range(2, 4503)
            ],
        ]
    )


def test_reads_valid_workbooks_and_rejects_invalid_ones(spark, data_dir, files):
    rows_by_path = {
        file["file_path"]: read_sheet_rows(
            file["content"], PRODUCT_HEADERS, ["Pack_Size"]
        )
        for file in list_workbooks(files, "masters/product")
    }
    expected = [
        (path, *row) for path, rows in rows_by_path.items() for row in rows or []
    ]
    assert to_multiset(dry_runs.read_workbooks(spark, data_dir)) == to_multiset(
        expected
    )
    rejected_df = dry_runs.rejected_workbooks(spark, data_dir).select("source_file")
    assert to_multiset(rejected_df) == to_multiset(
        [(path,) for path, rows in rows_by_path.items() if rows is None]
    )


def test_header_check_reports_header_mismatches_and_unreadable_files(
    spark, data_dir, files
):
    expected = []
    for file in list_workbooks(files, "masters/product"):
        path, cells = file["file_path"], read_sheet_cells(file["content"])
        if cells is None:
            expected.append((path, None, "unreadable"))
            continue
        actual_headers = set(cells.get(1, {}).values())
        known_headers = {*PRODUCT_HEADERS, "Pack_Size", "Remark"}
        expected += [
            (path, header, "unknown") for header in actual_headers - known_headers
        ]
        expected += [
            (path, header, "missing")
            for header in set(PRODUCT_HEADERS) - actual_headers
        ]
    assert to_multiset(masters.workbook_header_check(spark, data_dir)) == to_multiset(
        expected
    )


def test_master_loads_match_reference_reader(spark, data_dir, files):
    products = read_first_workbook_rows(files, "masters/product", PRODUCT_HEADERS)
    manufacturers = read_first_workbook_rows(
        files, "masters/manufacturer", MANUFACTURER_HEADERS
    )
    atc_classes = read_first_workbook_rows(
        files, "masters/atc", ["ATC", "ItemClassGroup"]
    )
    assert products and manufacturers and atc_classes
    assert to_multiset(dry_runs.product_master_load(spark, data_dir)) == to_multiset(
        (*r, 260505) for r in products
    )
    assert to_multiset(
        dry_runs.manufacturer_master_load(spark, data_dir)
    ) == to_multiset(manufacturers)
    assert to_multiset(dry_runs.atc_master_load(spark, data_dir)) == to_multiset(
        row[:2] for row in atc_classes
    )


def test_upload_diff_reports_added_changed_and_dropped_products(spark, data_dir, files):
    uploaded = defaultdict(list)
    staged = defaultdict(list)
    for *row, _ in read_first_workbook_rows(files, "masters/product", PRODUCT_HEADERS):
        uploaded[row[1]].append(tuple(row))
    for row in read_rows(data_dir, "stg_product_master"):
        staged[row["product"]].append(
            tuple(row[header.lower()] for header in PRODUCT_HEADERS)
        )

    expected = []
    for product in (uploaded.keys() | staged.keys()) - {None}:
        new_rows = uploaded[product]
        old_rows = staged[product]
        if set(new_rows) != set(old_rows):
            status = (
                "changed"
                if new_rows and old_rows
                else "added" if new_rows else "dropped"
            )
            expected.append((product, status, len(new_rows), len(old_rows)))
    assert to_multiset(masters.master_upload_diff(spark, data_dir)) == to_multiset(
        expected
    )


def test_sums_sales_for_unknown_manufacturers(spark, data_dir, files):
    known = {
        row[0]
        for row in read_first_workbook_rows(
            files, "masters/manufacturer", MANUFACTURER_HEADERS
        )
    } - {None}
    amounts = defaultdict(list)
    for sale in read_rows(data_dir, "raw_market_sales"):
        amounts[sale["manufacturer"]] += {sale["filled_amt"]} - {None}
    unknown = amounts.keys() - known
    expected = [
        (name, sum(amounts[name]) if amounts[name] else None) for name in unknown
    ]
    assert to_multiset(masters.unknown_manufacturers(spark, data_dir)) == to_multiset(
        expected
    )


def test_fact_from_uploads_aggregates_by_date_and_market_class(spark, data_dir, files):
    atcs_by_product = defaultdict(list)
    classes_by_atc = defaultdict(list)
    for _, product, _, _, atc, _ in read_first_workbook_rows(
        files, "masters/product", PRODUCT_HEADERS
    ):
        atcs_by_product[product].append(atc)
    for atc, market_class, _ in read_first_workbook_rows(
        files, "masters/atc", ["ATC", "ItemClassGroup"]
    ):
        classes_by_atc[atc].append(market_class)
    atcs_by_product[None] = classes_by_atc[None] = []

    row_counts, amounts = Counter(), Counter()
    for sale in read_rows(data_dir, "raw_market_sales"):
        for atc in atcs_by_product[sale["product"]] or [None]:
            for market_class in classes_by_atc[atc] or [None]:
                row_counts[sale["datekey"], market_class] += 1
                amounts[sale["datekey"], market_class] += sale["filled_amt"] or 0
    expected = [(*key, row_counts[key], amounts[key]) for key in row_counts]
    assert to_multiset(
        dry_runs.market_fact_from_uploads(spark, data_dir)
    ) == to_multiset(expected)


def test_stream_keeps_latest_valid_workbook_per_folder(spark, data_dir, files):
    latest_rows_by_folder = {}
    newest_first = sorted(
        list_workbooks(files, "masters/product"),
        key=lambda f: f["modified_at"],
        reverse=True,
    )
    for file in newest_first:
        path, rows = file["file_path"], read_sheet_rows(
            file["content"], PRODUCT_HEADERS
        )
        if rows is not None:
            latest_rows_by_folder.setdefault(
                os.path.dirname(path), [(path, *row) for row in rows]
            )
    expected = [row for rows in latest_rows_by_folder.values() for row in rows]
    assert to_multiset(replays.stream_workbook_load(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.fixture(scope="module")
def real_folder(awkward_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("uploads") / "with space #1"
    return unpack_uploads(read_rows(awkward_dir, "upload_files"), folder)


@pytest.mark.parametrize(
    "query",
    [
        masters.list_workbooks,
        masters.workbook_pick_audit,
        dry_runs.read_workbooks,
        dry_runs.product_master_load,
        dry_runs.manufacturer_master_load,
        dry_runs.atc_master_load,
        dry_runs.market_feed_load,
    ],
)
def test_folder_source_matches_table_source(spark, awkward_dir, real_folder, query):
    assert to_multiset(query(spark, real_folder)) == to_multiset(
        query(spark, awkward_dir)
    )


def test_missing_upload_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_uploads(spark, str(tmp_path / "renamed"))


@pytest.mark.parametrize("piece_bytes", [1, 33, 100])
def test_feed_splits_contain_each_line_exactly_once(spark, real_folder, piece_bytes):
    feeds = list_uploads(spark, real_folder, "marketing")
    assert to_multiset(parse_feed(feeds, schemas.SALE, piece_bytes)) == to_multiset(
        parse_feed(feeds, schemas.SALE)
    )


def test_rejects_only_undecodable_lines_and_preserves_long_fields(spark, tmp_path):
    # The undecodable byte is synthetic test data.
    content = (
        b"h\na,\xff,b,1\n"
        + 'a,\ufffd,b,2\na,"{}",b,3\n'.format('x""' * 50_000).encode()
    )
    data_dir = write_tables(
        tmp_path, upload_files=[("market/a.csv", awkward.JAN, content)]
    )
    parsed_df = parse_feed(list_uploads(spark, data_dir), schemas.SALE)
    assert to_multiset(parsed_df.select("reason")) == {("bad_encoding",): 1, (None,): 2}
    valid_df = parsed_df.filter("reason IS NULL").select("product")
    assert to_multiset(valid_df) == to_multiset([("\ufffd",), ('x"' * 50_000,)])
