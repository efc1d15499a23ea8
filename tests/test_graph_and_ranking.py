import random
from itertools import accumulate

from starcheck.frames import create_local_df
from starcheck.operators import graph, ranking
from starcheck.reports import keys, load_runs, market, masters, orphans
from tests.support.awkward import JAN
from tests.support.tables import assert_matches_sql, to_multiset, settings, write_tables


def test_shortest_paths_on_long_cycle(spark):
    size = 70
    edges = [(node, (node + 1) % size) for node in range(size)]
    paths = graph.shortest_paths(
        create_local_df(spark, edges, "source int, target int")
    )
    expected = [
        (a, b, (b - a) % size) for a in range(size) for b in range(size) if a != b
    ]
    assert to_multiset(paths) == to_multiset(expected)


def test_lineage_on_random_graph_with_hub_and_cycles(spark, tmp_path):
    rng = random.Random(5)
    sources = {
        i: [f"t{i - rng.randint(1, 6)}" for _ in range(i % 3)] for i in range(60)
    }
    sources[50] += ["t52"]
    sources[52] += ["t50"]
    jobs = [(i, f"t{i}", [*names, "hub"], None, None) for i, names in sources.items()]
    log = [
        (run_id, run_id % 5 * 11, "Copy", "Succeeded", "", JAN) for run_id in range(10)
    ]
    data_dir = write_tables(tmp_path, load_jobs=jobs, load_log=log)

    assert_matches_sql(spark, data_dir, load_runs.lineage_upstream_trace)
    assert_matches_sql(spark, data_dir, load_runs.accumulation_downstream_impact)
    assert_matches_sql(spark, data_dir, load_runs.rebuild_order)


def test_running_totals_carry_across_range_partitions(spark):
    rng = random.Random(2)
    rows = [(f"p{i}", rng.choice([0, 0, rng.randint(-50, 900)])) for i in range(3000)]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    totals = list(accumulate(amount for _, amount in sorted_rows))

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = create_local_df(spark, rows, "product string, amt bigint")
        ranked = ranking.cumulative_sum_by_impact(df, "amt", ["product"])
    expected = [
        (*row, i + 1, totals[i], totals[-1] - totals[i])
        for i, row in enumerate(sorted_rows)
    ]
    assert to_multiset(ranked) == to_multiset(expected)


def test_findings_are_sorted_descending_with_nulls_last(spark, awkward_dir):
    for report in (
        keys.duplicate_keys,
        orphans.orphan_impact,
        market.brand_sales_summary,
    ):
        values = [row[-1] for row in report(spark, awkward_dir).collect()]
        assert len(values) > 2
        assert values == sorted(
            values, key=lambda value: (value is None, -(value or 0))
        )


def test_search_master_is_sorted_and_case_insensitive(spark, awkward_dir):
    matches = masters.search_master(spark, awkward_dir, "%VeXiL%").collect()
    assert [row.product for row in matches] == [
        "ALVEXIL drops",
        "Quorvexil tablet 10mg",
    ]
