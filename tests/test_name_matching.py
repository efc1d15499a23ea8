"""Check normalized and fuzzy name matching against brute-force pairwise comparison."""

import random
import re
import unicodedata
from collections import defaultdict

import pytest

from starcheck.frames import create_local_df
from starcheck.operators.similarity import find_nearest_names
from starcheck.reports import orphans
from tests.support.tables import to_multiset, read_rows


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for src_char in source:
        prev_row, row = row, [row[0] + 1]
        for j, tgt_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (src_char != tgt_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_nearest_names(names, ref_names):
    for name, mfr in {pair for pair in names if None not in pair}:
        candidates = {
            ref for ref, ref_mfr in ref_names if ref_mfr == mfr and ref is not None
        }
        distances = [
            (edit_distance(name, candidate), candidate) for candidate in candidates
        ]
        distance, nearest = min(distances, default=(3, None))
        yield (
            (name, mfr, nearest, distance) if distance <= 2 else (name, mfr, None, None)
        )


def inject_typos(rng, name, alphabet):
    for _ in range(rng.randint(1, 3)):
        pos = rng.randint(0, len(name))
        name = (
            name[:pos] + rng.choice(["", *alphabet]) + name[pos + rng.randint(0, 1) :]
        )
    return name


@pytest.mark.parametrize("block_size", [1, 128])
def test_nearest_names_match_brute_force_regardless_of_block_size(spark, block_size):
    rng = random.Random(block_size)
    alphabet = "ab 약\U0001f48a"
    base_names = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(16), 25, 40, 90]
    ]
    ref_names = [
        (inject_typos(rng, name, alphabet), rng.choice("MN")) for name in base_names * 8
    ]
    names = [(inject_typos(rng, name, alphabet), mfr) for name, mfr in ref_names * 2]
    edge_cases = [(None, "M"), ("ab", None), ("", "M")]

    schema = "name string, maker string"
    input_dfs = [
        create_local_df(spark, rows + edge_cases, schema) for rows in (names, ref_names)
    ]
    actual_df = find_nearest_names(*input_dfs, "name", ["maker"], block_size)
    expected = to_multiset(
        brute_force_nearest_names(names + edge_cases, ref_names + edge_cases)
    )
    assert {row[-1] for row in expected} == {0, 1, 2, None}
    assert to_multiset(actual_df) == expected


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def find_orphaned_sales(data_dir):
    excluded_names = {
        row["product"] for row in read_rows(data_dir, "stg_product_master")
    } | {None}
    sales = read_rows(data_dir, "raw_market_sales")
    return [sale for sale in sales if sale["product"] not in excluded_names]


def test_nearest_master_products(spark, data_dir):
    orphan_names, master_names = (
        {(row["product"], row["manufacturer"]) for row in rows}
        for rows in (
            find_orphaned_sales(data_dir),
            read_rows(data_dir, "stg_product_master"),
        )
    )
    df = orphans.orphan_nearest_product(spark, data_dir)
    assert to_multiset(df) == to_multiset(
        brute_force_nearest_names(orphan_names, master_names)
    )


def test_spelling_matches(spark, data_dir):
    def normalize_name(name):
        lowered = re.sub(
            "[A-Z]", lambda m: m[0].lower(), unicodedata.normalize("NFKC", name)
        )
        return re.sub("[ \t\n\r]", "", lowered)

    amounts_by_orphan = defaultdict(list)
    for sale in find_orphaned_sales(data_dir):
        amounts_by_orphan[sale["product"]].append(sale["filled_amt"] or 0)
    master_names = {
        row["product"] for row in read_rows(data_dir, "stg_product_master")
    } - {None}
    normalized = {
        name: normalize_name(name) for name in [*amounts_by_orphan, *master_names]
    }
    expected = [
        (orphan, product, len(amounts), sum(amounts))
        for orphan, amounts in amounts_by_orphan.items()
        for product in master_names
        if normalized[orphan] == normalized[product] != ""
    ]
    assert len(expected) >= 2
    assert to_multiset(orphans.orphan_spelling_matches(spark, data_dir)) == to_multiset(
        expected
    )
