import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from starcheck.llm import prefix_join
from starcheck.llm.components import connected_components
from starcheck.llm.near_duplicates import (
    JaccardJoin,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from starcheck.llm.set_tiles import join_tile
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    replace_random_words,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support.tables import to_multiset, settings

SHINGLE_SETS_SCHEMA = "node bigint, size bigint, shingles array<bigint>"


def brute_force(rows, join):
    """Yield (doc ID, shingle count, component ID, link count) per row by comparing all pairs."""
    shingle_sets = []
    for _, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        count = max(len(tokens) - join.width + 1, bool(tokens))
        shingle_sets.append({tuple(tokens[i : i + join.width]) for i in range(count)})
    clusters, link_counts = [{i} for i in range(len(rows))], [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and len(
            shingle_sets[a] & shingle_sets[b]
        ) >= join.ratio * len(shingle_sets[a] | shingle_sets[b]):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            if b not in clusters[a]:
                merged = clusters[a] | clusters[b]
                clusters = [
                    merged if i in merged else cluster
                    for i, cluster in enumerate(clusters)
                ]
    for (doc_id, _), shingles, members, count in zip(
        rows, shingle_sets, clusters, link_counts, strict=True
    ):
        member_ids = {rows[member][0] for member in members} - {None}
        yield doc_id, len(shingles), min(member_ids, default=None), count


def make_near_duplicate_rows():
    """Generate varied near duplicates, a long chain, threshold pairs and shared boilerplate."""
    chain_words = words(2, 400)
    distinct_words = [f"w{i}" for i in range(60)]
    texts = [
        replace_random_words(generate_text(1, 300), seed, seed % 7)
        for seed in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 4)]
    texts += [
        " ".join(distinct_words[:count])
        for count in (11, 12, 20, 22, 24, 44, 47, 52, 54)
    ]
    texts += [
        f"{generate_text(3, 40)} {generate_text(100 + seed, seed % 9)}"
        for seed in range(40)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(3, 0.9, block_sets=8), JaccardJoin(), JaccardJoin(1, 0.5, 1, 16)],
    ids=["small blocks", "default", "single match"],
)
def test_clusters_and_link_counts_match_brute_force(spark, join):
    rows = make_near_duplicate_rows()
    assert to_multiset(
        cluster_near_duplicates(make_docs_df(spark, rows), join)
    ) == to_multiset(brute_force(rows, join))


def test_keeps_lowest_id_per_cluster_without_broadcast(spark, no_broadcast):
    rows = make_near_duplicate_rows()
    join = JaccardJoin(block_sets=8)
    canonical_ids = {component for _, _, component, _ in brute_force(rows, join)}
    deduped_df = drop_near_duplicates(make_docs_df(spark, rows), join)
    assert to_multiset(deduped_df) == to_multiset(
        row for row in rows if row[0] in canonical_ids
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 40_000)
    retained_rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (100, None),
        (1, "Two\x0bWORDS"),
        (3, "É"),
        (4, "é"),
        (5, generate_text(2, 50)),
        (5, generate_text(3, 50)),
        (None, generate_text(4, 50)),
        (-6, long_text),
    ]
    duplicate_rows = [
        (2, " two words\r"),
        (5, generate_text(2, 50)),
        (None, generate_text(3, 51)),
        (7, replace_random_words(long_text, 1, 200)),
    ]
    docs_df = with_clashing_columns(
        make_docs_df(spark, retained_rows + duplicate_rows),
        "id key size _id _TEXT component_id",
    )
    assert to_multiset(cluster_near_duplicates(docs_df)) == to_multiset(
        brute_force(retained_rows + duplicate_rows, JaccardJoin())
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and to_multiset(
        deduped_df
    ) == to_multiset(docs_df.collect()[: len(retained_rows)])


def test_empty_table(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    captured_tiles = []
    make_tiles = prefix_join._tiles
    monkeypatch.setattr(
        prefix_join,
        "_tiles",
        lambda *args: captured_tiles.append(make_tiles(*args)) or captured_tiles[0],
    )
    rows = [(n, replace_random_words(generate_text(1, 130), n, 1)) for n in range(1500)]
    clusters_df = cluster_near_duplicates(
        make_docs_df(spark, rows), JaccardJoin(block_sets=32)
    )
    assert to_multiset(clusters_df.select("component_id", "n_links")) == {
        (0, 1499): 1500
    }
    assert captured_tiles[0].count() == 0


def test_adaptive_prefix_extends_over_rare_tokens(spark):
    rare_tokens = list(range(20))
    common_tokens = list(range(100, 116))
    shingle_sets = [
        rare_tokens,
        rare_tokens,
        *[[30, 31, 32, 33, *common_tokens]] * 2,
        *[common_tokens] * 200,
    ]
    sets_df = make_docs_df(
        spark,
        [(n, len(shingles), shingles) for n, shingles in enumerate(shingle_sets)],
        SHINGLE_SETS_SCHEMA,
    )
    prefixes_df = prefix_join.adaptive_prefixes(sets_df, Fraction(9, 10), max_matches=8)
    prefix_stats = {
        row.node: (row.matches, len(row.prefix)) for row in prefixes_df.collect()
    }
    # With one other set per token, the cost (2 + m) * (1 + 20 / m) is minimized at m = 6 matches.
    assert (prefix_stats[0], prefix_stats[2]) == ((6, 8), (2, 4))


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(200, leaf) for leaf in range(100, 110)],
        (300, 300),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        components_df = connected_components(
            make_docs_df(spark, edges, "node bigint, root bigint")
        )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 110), 200], 100
    )
    assert to_multiset(components_df) == to_multiset(expected.items())


def test_full_tile_counts_overlap_of_both_rare_and_common_tokens():
    rng = random.Random(2)
    shingle_sets = [
        {*rng.sample(range(8), 6), *rng.sample(range(8, 300), 2)} for _ in range(150)
    ]
    shared_fields = {
        "copies": 1,
        "behind_prefix": 0,
        "in_first": True,
        "in_second": True,
    }
    rows = [
        {
            "node": node,
            "size": 8,
            "prefix": list(shingles),
            "shingles": list(shingles),
            **shared_fields,
        }
        for node, shingles in enumerate(shingle_sets)
    ]
    actual = join_tile(pa.Table.from_pylist(rows), Fraction(3, 5)).to_pydict()
    link_counts = [
        sum(len(shingles & other) >= 6 for other in shingle_sets) - 1
        for shingles in shingle_sets
    ]
    assert list(zip(actual["node"], actual["links"])) == [
        (n, k) for n, k in enumerate(link_counts) if k
    ]
