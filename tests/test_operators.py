"""Compare distributed operators with brute-force Python reference implementations."""

import random
from collections import defaultdict
from itertools import groupby, pairwise, product

import pytest
from pyspark.sql import functions as F

from perkmill.operators import histograms
from perkmill.operators.blocks import (
    exact_percentiles,
    compute_quantile_boundaries,
    with_block,
    with_running_aggregates,
)
from perkmill.operators.components import connected_components
from perkmill.operators.expand import MAX_INLINE_EXPANSION, expand_rows
from perkmill.operators.hierarchy import aggregate_descendants
from perkmill.operators.joins import join_lookup
from perkmill.operators.routing import find_shortest_paths
from perkmill.operators.sampling import sample_keys
from perkmill.plans.changes.history import build_record_versions
from tests.support import make_df, metered, collect_sorted, table


def make_edge_case_graph(seed):
    """Return edges for disjoint subgraphs: a long chain, a star, cycles with tails, diamonds and a random graph."""
    rng = random.Random(seed)
    chain = list(pairwise(rng.sample(range(1000, 1100), 70)))
    star = [(leaf, 2000) for leaf in range(2001, 2060)]
    cycle = [(3000 + i, 3000 + (i + 1) % 7) for i in range(7)]
    tails = [
        *pairwise([3020, 3021, 3022, 3023, 3003]),
        (3030, 3031),
        (3031, 3030),
        (3032, 3030),
    ]
    diamonds = [
        (4000, 4001),
        (4000, 4002),
        (4001, 4003),
        (4002, 4003),
        (4004, 4000),
        (4000, 4003),
    ]
    random_edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(65)]
    return [
        *chain,
        *star,
        *cycle,
        *tails,
        *diamonds,
        *random_edges,
        *cycle,
        (5, 5),
        (6, None),
        (None, 7),
    ]


def compute_hop_distances(start, adjacency):
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def filter_valid_edges(edges):
    return [(a, b) for a, b in edges if a is not None and b is not None and a != b]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_components(spark, with_its_siblings, seed):
    def check(seed):
        edges = make_edge_case_graph(seed)
        adjacency = defaultdict(set)
        for a, b in filter_valid_edges(edges):
            adjacency[a].add(b)
            adjacency[b].add(a)
        result = connected_components(
            make_df(spark, "a bigint, b bigint", edges), "a", "b"
        )
        assert dict(collect_sorted(result)) == {
            n: min(compute_hop_distances(n, adjacency)) for n in adjacency
        }

    with_its_siblings(check)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_aggregate_descendants(spark, with_its_siblings, seed):
    def check(seed):
        edges = make_edge_case_graph(seed)
        children = defaultdict(set)
        for node, parent in filter_valid_edges(edges):
            children[parent].add(node)
        weights = {
            node: node % 11 - 3 for node, _ in filter_valid_edges(edges) if node % 5
        }
        expected = []
        for parent in sorted(children):
            descendants = {
                node: hops
                for node, hops in compute_hop_distances(parent, children).items()
                if hops
            }
            weight = sum(weights.get(node, 0) for node in descendants)
            expected.append(
                (
                    parent,
                    len(children[parent]),
                    len(descendants),
                    max(descendants.values()),
                    weight,
                )
            )
        result = aggregate_descendants(
            make_df(spark, "node bigint, parent bigint", edges),
            make_df(spark, "node bigint, weight bigint", weights.items()),
        )
        assert collect_sorted(result) == expected

    with_its_siblings(check)


def test_aggregate_descendants_handles_chains_in_cycles_and_between_branches(spark):
    rng, edges, node_ids = random.Random(1), [], iter(range(100, 10**6))
    random_edges = [(rng.randrange(2, 9), rng.randrange(2, 12)) for _ in range(16)]
    for src, dst in [(0, 0), (1, 1), (1, 1), *random_edges]:
        chain = [src, *(next(node_ids) for _ in range(rng.randrange(1, 12))), dst]
        edges += pairwise(chain)
        edges += pairwise(
            [*(next(node_ids) for _ in range(rng.randrange(15))), rng.choice(chain)]
        )
    children = defaultdict(set)
    for node, parent in edges:
        children[parent].add(node)
    hops_by_node = {
        parent: compute_hop_distances(parent, children) for parent in sorted(children)
    }
    result = aggregate_descendants(
        make_df(spark, "node bigint, parent bigint", edges),
        make_df(
            spark, "node bigint, weight bigint", {(node, node) for node, _ in edges}
        ),
    )
    assert collect_sorted(result, "node", "members", "depth", "weight") == [
        (node, len(hops) - 1, max(hops.values()), sum(hops) - node)
        for node, hops in hops_by_node.items()
    ]


def test_long_chain_above_single_branch_writes_bounded_row_count(spark):
    edges = make_df(
        spark, "node bigint, parent bigint", [*pairwise(range(1_001)), (0, 2)]
    )
    with metered() as metrics:
        result = aggregate_descendants(
            edges, make_df(spark, "node bigint, weight bigint", [])
        )
    top_nodes = collect_sorted(result, "node", "members", "depth")[-2:]
    assert top_nodes == [(999, 999, 998), (1_000, 1_000, 999)]
    assert metrics["Write"] < 30_000


def test_find_shortest_paths(spark):
    rng, nodes = random.Random(1), range(30)
    edges = [
        (rng.choice(nodes), rng.choice(nodes), rng.randrange(-1, 9)) for _ in range(75)
    ]
    distances = {
        (a, b): 0 if a == b else float("inf") for a, b in product(nodes, nodes)
    }
    for a, b, weight in edges:
        if weight >= 0:
            distances[a, b] = min(distances[a, b], weight)
    for via, a, b in product(nodes, nodes, nodes):
        distances[a, b] = min(distances[a, b], distances[a, via] + distances[via, b])
    pairs = [
        *product([0, 1], nodes),
        *((origin, rng.choice(nodes)) for origin in nodes),
    ]
    network_edges = [
        *((1, *edge) for edge in edges),
        *((2, 0, node, 0) for node in nodes),
    ]
    result = find_shortest_paths(
        make_df(
            spark, "network int, origin int, node int", [(1, *pair) for pair in pairs]
        ),
        make_df(
            spark, "network int, node int, neighbour int, length int", network_edges
        ),
    )
    assert collect_sorted(result) == [
        (1, *p, distances[p]) for p in sorted(set(pairs)) if distances[p] < 999
    ]


@pytest.fixture
def ordered_rows(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), position, rng.choice([None, *range(-9, 9)]))
        for position in range(200)
    ]
    df = make_df(spark, "key string, at int, value bigint", rng.sample(rows, len(rows)))
    return rows, with_block(
        df, F.col("at"), compute_quantile_boundaries(df, F.col("at"), 40)
    )


@pytest.mark.parametrize("blocks", [2, 40, 150])
def test_builds_record_versions_across_blocks(spark, blocks):
    rng = random.Random(1)
    modes_or_delete = ["Bus", "Bus", "Vélo", "d"]
    change_log = [
        (i, rng.choice([1, 1, 1, 2]), rng.choice(modes_or_delete)) for i in range(400)
    ]
    expected = []
    for employee_id in (1, 2):
        employee_changes = [change for change in change_log if change[1] == employee_id]
        transitions = [
            next(run)
            for _, run in groupby(employee_changes, key=lambda change: change[2])
        ]
        for (change_id, _, mode), (valid_to, *_) in pairwise([*transitions, (None,)]):
            expected += [] if mode == "d" else [(change_id, valid_to)]
    columns = ("change_id", "employee_id", "commute_mode", "op")
    rows = [
        dict(zip(columns, (*change, change[2]), strict=True))
        for change in change_log * 2
    ]
    changed_at = F.timestamp_seconds("change_id")
    changes = table(spark, "hr_changes", rows).withColumn("changed_at", changed_at)
    versions = build_record_versions(changes, blocks).select(
        "change_id", F.unix_seconds("valid_to")
    )
    assert collect_sorted(versions) == sorted(expected)


def test_running_aggregates_carry_across_blocks(ordered_rows):
    rows, blocked_df = ordered_rows
    expected, values_by_key = [], defaultdict(list)
    for key, position, value in rows:
        values_by_key[key].append(value or 0)
        expected.append((position, sum(values_by_key[key]), min(values_by_key[key])))
    filled_df = blocked_df.fillna(0).withColumn("low", F.col("value"))
    result = with_running_aggregates(
        filled_df, ["key"], "at", sums=["value"], minimums=["low"]
    )
    assert collect_sorted(result, "at", "running_value", "running_low") == expected


def test_order_statistics(ordered_rows):
    rows, blocked_df = ordered_rows
    histogram = histograms.build_histogram(blocked_df.dropna(), ["key"], "value")
    result = histogram.groupBy("key").agg(
        histograms.percentile("value", 50),
        histograms.nth_smallest("value", 15),
        histograms.nth_largest("value", 15),
        histograms.nth_largest("value", 999),
    )
    for key, *stats in collect_sorted(result):
        values = sorted(value for k, _, value in rows if k == key and value is not None)
        assert stats == [values[(len(values) - 1) // 2], values[14], values[-15], None]


@pytest.mark.parametrize("values", [[7], [*range(-300, 700), *[42] * 501]])
def test_exact_percentiles(spark, values):
    percents = [1, 10, 33, 50, 57, 99, 100]
    expected = [
        min(
            v
            for v in values
            if 100 * sum(other <= v for other in values) >= percent * len(values)
        )
        for percent in percents
    ]
    assert (
        exact_percentiles(make_df(spark, "value int", zip(values)), "value", percents)
        == expected
    )


def test_expand_rows_handles_any_count(spark):
    counts = [None, -1, 0, 1, MAX_INLINE_EXPANSION, MAX_INLINE_EXPANSION + 1, 1000]
    result = expand_rows(
        make_df(spark, "n int", zip(counts)), F.col("n"), "no", chunk=100
    )
    assert collect_sorted(result) == [
        (n, i) for n in counts[1:] for i in range(1, n + 1)
    ]


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [(None, None), (1, "a"), (2, None)]),
        ("semi", [(1,)]),
        ("anti", [(None,), (2,)]),
    ],
)
def test_null_join_key_never_matches(spark, how, expected):
    df = make_df(spark, "key int", zip([None, 1, 2]))
    lookup_df = make_df(spark, "key int, name string", [(None, "x"), (1, "a")])
    assert collect_sorted(join_lookup(df, lookup_df, "key", how)) == expected


def test_sampling_ignores_duplicates_and_order_and_caps_at_population_size(spark):
    def collect_sample(keys, size, seed=42):
        return collect_sorted(
            sample_keys(make_df(spark, "key int", zip(keys)), "key", size, seed)
        )

    sample = collect_sample(range(100), 20)
    assert sample == collect_sample([None, *[7] * 500, *reversed(range(100))], 20)
    assert sample != collect_sample(range(100), 20, seed=43)
    assert sorted(rank for _, rank in collect_sample(range(3), 20)) == [1, 2, 3]
