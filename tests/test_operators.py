"""Test skew-resistant operators against brute-force results. Low thresholds force the large-group code paths."""

import random
import statistics
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from runledger.operators import positions
from runledger.operators.as_of import as_of_join
from runledger.operators.components import connected_components
from runledger.operators.frequent import frequent_values
from runledger.operators.hot_groups import HOT_GROUP_THRESHOLD
from runledger.operators.ordered import (
    integer_block,
    range_blocks,
    running_totals,
    value_ranks,
    with_row_number,
)
from runledger.operators.overlap import find_overlapping_sets
from runledger.operators.pareto import pareto_front
from runledger.operators.quantiles import (
    median_absolute_deviations,
    order_statistics,
    percentile_rank,
)
from runledger.operators.reachability import shortest_distances
from tests.rows import make_dataframe, collect_tuples

GROUP_LIMITS = pytest.mark.parametrize(
    "group_limit", [HOT_GROUP_THRESHOLD, 4], ids=["gathered", "hot"]
)


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def groups(draw):
    return {
        None: [draw.gauss(0, 1) for _ in range(101)],
        "clustered": [1 + draw.random() * 1e-9 for _ in range(198)] + [-99.0, 99.0],
        "equal": [2.5] * 50,
        "one": [-1.0],
        "ties": [float(draw.randrange(3)) for _ in range(60)],
        "two": [1.0, 2.0],
    }


def make_key_value_dataframe(spark, groups):
    return make_dataframe(
        spark,
        "key string, value double",
        [(key, x) for key, values in groups.items() for x in values],
    )


@GROUP_LIMITS
def test_percentiles_are_exact(spark, groups, group_limit):
    percentiles = (1, 50, 99, 100)
    ranks = {
        f"p{percentile}": percentile_rank(percentile) for percentile in percentiles
    }
    assert collect_tuples(
        order_statistics(
            make_key_value_dataframe(spark, groups),
            ["key"],
            "value",
            ranks,
            group_limit,
        )
    ) == [
        (
            key,
            len(values),
            *[
                sorted(values)[-(-len(values) * percentile // 100) - 1]
                for percentile in percentiles
            ],
        )
        for key, values in groups.items()
    ]


@GROUP_LIMITS
def test_medians_and_median_absolute_deviations_are_exact(spark, groups, group_limit):
    medians = {key: statistics.median(values) for key, values in groups.items()}
    assert collect_tuples(
        median_absolute_deviations(
            make_key_value_dataframe(spark, groups), ["key"], "value", group_limit
        )
    ) == [
        (
            key,
            len(values),
            medians[key],
            statistics.median(abs(x - medians[key]) for x in values),
        )
        for key, values in groups.items()
    ]


def test_running_totals_accumulate_across_blocks(spark, draw):
    rows = [
        (key, position, draw.randrange(9))
        for key in (None, "a")
        for position in sorted(draw.sample(range(-99, 99), 40))
    ]
    steps_df = make_dataframe(spark, "key string, place bigint, step int", rows)
    totals_df = running_totals(
        steps_df,
        ["place"],
        integer_block("place", 3),
        {"total": col("step")},
        by=["key"],
    )
    assert collect_tuples(totals_df, "key", "place", "total") == [
        (
            key,
            position,
            sum(
                step
                for other_key, other_position, step in rows
                if other_key == key and other_position <= position
            ),
        )
        for key, position, _ in rows
    ]


def test_range_blocks_stay_balanced_with_skewed_key(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, "hot").otherwise(F.hex("id"))
    )
    block_sizes_df = skewed_df.groupBy(
        range_blocks(skewed_df, ["key", "id"], rows_per_block=1000).number
    ).count()
    assert block_sizes_df.agg(F.max("count")).first()[0] < 3000


def test_row_numbers_and_ranks_match_sort_order(spark, draw):
    names = sorted(
        {"".join(draw.choices('aZ "\\é\U0001f9ea', k=4)) for _ in range(300)}
    )
    numbered_df = with_row_number(
        make_dataframe(spark, "name string", zip(draw.sample(names, len(names)))),
        ["name"],
        "number",
    )
    assert collect_tuples(numbered_df, "number", "name") == list(enumerate(names, 1))

    values = [draw.randrange(40) / 3 for _ in range(200)]
    ranks_df = value_ranks(
        make_dataframe(spark, "value double", zip([*values, None])), "value"
    )
    assert collect_tuples(ranks_df) == [
        (value, 1 + sum(other < value for other in values))
        for value in sorted(set(values))
    ]


def test_as_of_join_matches_latest_event_with_unbounded_lookback(spark, draw):
    events = [
        (draw.choice([10, 500, draw.randrange(10, 60)]), draw.choice("abcdef"))
        for _ in range(80)
    ]
    times = [None, *range(0, 900, 5)]

    def get_latest_event(time):
        candidates = [
            event for event in events if time is not None and event[0] <= time
        ]
        return min(
            candidates, key=lambda event: (-event[0], event[1]), default=(None, None)
        )

    events_df = make_dataframe(
        spark, "time bigint, name string", [*events, (None, "timeless")]
    )
    joined_df = as_of_join(
        make_dataframe(spark, "time bigint", zip(times)), events_df, "time", "name"
    )
    assert collect_tuples(joined_df, "time", "match.time", "match.name") == [
        (time, *get_latest_event(time)) for time in times
    ]


@pytest.mark.parametrize("block_bits", [10, 2], ids=["within a block", "across blocks"])
def test_connected_components_handle_chain_and_star_graphs(spark, draw, block_bits):
    chain = draw.sample(range(60), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 140)),
        (70, 70),
        (80, 81),
        (81, 80),
    ]
    component_ids = {node: node for edge in edges for node in edge}
    for _ in edges:
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    components_df = connected_components(
        make_dataframe(spark, "a bigint, b bigint", edges), block_bits
    )
    assert collect_tuples(components_df) == sorted(
        (node, component_id)
        for node, component_id in component_ids.items()
        if component_id != node
    )


def test_shortest_distances_handle_shortcut_edges_and_cycles(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(12)]
    edges = [
        *chain,
        ("c1", "c6"),
        ("c12", "c0"),
        ("c3", "c3"),
        ("before", "c0"),
        (None, "orphan"),
        chain[0],
    ]
    distances_df = shortest_distances(
        make_dataframe(spark, "source string, target string", edges), "c0"
    )
    assert dict(collect_tuples(distances_df)) == {
        f"c{n}": n if n < 6 else n - 4 for n in range(13)
    }


def test_shortest_distances_handle_deep_graph_with_merges_and_cycle(spark):
    edges = (
        [(n, n + 1) for n in range(1999)]
        + [(n, n + 4) for n in range(0, 1990, 10)]
        + [(1999, 500)]
    )
    expected = {0: 0}
    for source, target in sorted(edges):
        expected[target] = min(expected.get(target, 2000), expected[source] + 1)
    distances_df = shortest_distances(
        make_dataframe(
            spark,
            "source string, target string",
            [tuple(map(str, edge)) for edge in edges],
        ),
        "0",
    )
    assert {
        int(node): distance for node, distance in collect_tuples(distances_df)
    } == expected


def test_finds_all_overlapping_sets(spark, draw):
    sets = {}
    for group in range(12):
        items = ["in every set", *draw.sample(range(60), draw.randint(1, 14))]
        for variant in range(4):
            sets[f"{group}-{variant}"] = {
                *items[: draw.choice([99, 99, 2, 5])],
                *draw.sample(range(900), variant // 2),
            }
    members = [
        (owner, sha256(str(item).encode()).digest())
        for owner, items in sets.items()
        for item in items
    ]
    pairs = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    expected = [
        pair for pair in pairs if pair[4] >= 2 and 5 * pair[4] >= 4 * min(pair[2:4])
    ]

    overlaps_df = find_overlapping_sets(
        make_dataframe(spark, "owner string, item binary", members * 2),
        2,
        Fraction(4, 5),
    )
    assert len(expected) > 30
    assert collect_tuples(overlaps_df) == expected


@pytest.mark.parametrize("slack", [3, 30], ids=["wide front", "narrow front"])
def test_pareto_front_returns_non_dominated_points(spark, draw, slack):
    xy_pairs = [(draw.randrange(25), draw.randrange(25)) for _ in range(500)]
    points = [(x, y, 50 - x - y + draw.randrange(slack)) for x, y in xy_pairs]
    expected = {
        p
        for p in points
        if not any(q != p and all(a <= b for a, b in zip(q, p)) for q in points)
    }
    front_df = pareto_front(
        make_dataframe(spark, "x double, y double, z double", points),
        points_per_block=25,
    )
    assert collect_tuples(front_df) == sorted(expected)


def test_frequent_values_stay_within_error_bound_with_few_counters(spark, draw):
    names = (
        [f"näme {int(draw.paretovariate(0.2))}" for _ in range(8000)]
        + ["just enough"] * 500
        + [""] * 1500
    )
    counts = Counter(names)
    heavy_hitters = collect_tuples(
        frequent_values(
            make_dataframe(spark, "name string", zip([*names, None])),
            "name",
            share=0.05,
            error=0.025,
        )
    )

    assert len(counts) > 2000
    assert {name for name, count in counts.items() if count >= 500} <= {
        name for name, _, _ in heavy_hitters
    }
    for name, estimate, total in heavy_hitters:
        assert max(500, counts[name]) <= estimate <= counts[name] + 250
        assert total == 10_000


def test_packed_positions_have_set_semantics(spark, draw):
    boundary_offsets = [-65, -64, -1, 0, 63, 64, 2**62 + 63]
    existing = [
        (draw.randrange(2), offset)
        for offset in [
            *boundary_offsets,
            *draw.choices(range(200), k=150),
            *range(640, 768),
        ]
    ]
    incoming = [
        (partition, offset)
        for partition in range(3)
        for offset in {*boundary_offsets, *range(100, 700)}
    ]
    existing_df, incoming_df = (
        make_dataframe(spark, "msg_partition bigint, msg_offset bigint", rows)
        for rows in (existing, incoming)
    )

    counts_df = positions.count_positions(existing_df, ["msg_partition"], "count")
    assert dict(collect_tuples(counts_df)) == Counter(
        partition for partition, _ in set(existing)
    )
    assert collect_tuples(
        positions.filter_new_messages(incoming_df, existing_df)
    ) == sorted(set(incoming) - set(existing))
    candidate_counts = Counter(
        collect_tuples(
            positions.duplicate_candidates(
                existing_df, positions.pack_positions(existing_df)
            )
        )
    )
    assert all(
        candidate_counts[position] == count
        for position, count in Counter(existing).items()
        if count > 1
    )
    assert max(offset for _, offset in candidate_counts) < 640
