"""Check analytics with no SQL equivalent against brute force, and skewed-group implementations against SQL."""

import bisect
import random
import statistics
from collections import Counter, defaultdict

import pytest

from runledger.analytics import estimates, metrics
from runledger.lineage.history import snapshot_fingerprints
from runledger.lineage.validity import validity_periods
from runledger.operators.hot_groups import HOT_GROUP_THRESHOLD
from runledger.schema import HISTORY, LONG, OFFSETS, RECORDS, SCHEMAS, columns
from runledger.sql_files import load_sql_statements
from runledger.store.tables import Tables
from tests.comparison import assert_matches_sql
from tests.rows import (
    at,
    dataset,
    collect_dicts,
    make_dataframe,
    message,
    messages,
    stored,
    table,
    collect_tuples,
)


@pytest.fixture
def draw():
    return random.Random(11)


def compute_clipped_stats(values):
    iterations = 0
    while iterations < 10 and len(values) > 1:
        mean, stddev = statistics.mean(values), statistics.stdev(values)
        inliers = [value for value in values if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(values):
            break
        values, iterations = inliers, iterations + 1
    return (
        len(values),
        iterations,
        statistics.mean(values),
        statistics.stdev(values) if len(values) > 1 else None,
    )


@pytest.mark.parametrize(
    "group_limit", [HOT_GROUP_THRESHOLD, 4], ids=["gathered", "hot"]
)
def test_sigma_clipping_iterates_until_convergence(spark, draw, group_limit):
    groups = {
        None: [draw.gauss(5, 1) for _ in range(200)] + [12.0, -40.0, 99.0],
        "equal": [0.1] * 30,
        "never settles": [0.0] * 20 + [99 / 8**step for step in range(14)],
        "one": [3.0],
    }
    records_df = dataset(
        spark,
        (
            {"metric": name, "value": x}
            for name, values in groups.items()
            for x in values
        ),
    )
    actual = collect_tuples(
        metrics.sigma_clipped_stats(records_df, group_limit=group_limit).drop(
            "cell_name"
        )
    )
    assert actual == [
        pytest.approx((name, len(values), *compute_clipped_stats(values)))
        for name, values in groups.items()
    ]
    assert [row[3] for row in actual[1:]] == [0, 10, 0]


def test_hot_group_summary_matches_sql(spark, sample_dir):
    summary_df = metrics.metric_summary(
        Tables(spark, sample_dir).records, group_limit=20
    )
    assert_matches_sql(
        summary_df,
        load_sql_statements("runledger.analytics")["metric_summary"],
        sample_dir,
    )


def test_validity_periods_merge_across_blocks(spark, draw):
    rows = [
        {
            "delta_version": draw.randrange(70),
            "value": draw.choice([1.0, 1.0, 1.0, 2.0]),
        }
        for _ in range(300)
    ]
    records_df = dataset(
        spark, (row | {"metric": draw.choice([None, "a", "b"])} for row in rows)
    )
    single_window_periods = collect_tuples(validity_periods(records_df))
    assert len(single_window_periods) > 30
    assert (
        collect_tuples(validity_periods(records_df, group_limit=4, block_bits=3))
        == single_window_periods
    )


def test_fingerprint_depends_only_on_content(spark, draw):
    schema = columns(
        **{field.name: field.dataType for field in SCHEMAS[RECORDS]}, withdrawn_in=LONG
    )

    def compute_fingerprints(rows):
        return collect_tuples(
            snapshot_fingerprints(make_dataframe(spark, schema, rows))
        )

    rows = stored(
        {"delta_version": i // 4, "tool": None, "tool_version": "a"} for i in range(12)
    )
    original = compute_fingerprints(rows)
    assert [(version, size) for version, size, _ in original] == [
        (0, 4),
        (1, 8),
        (2, 12),
    ]
    assert compute_fingerprints(draw.sample(rows, len(rows))) == original

    modified = compute_fingerprints(
        [*rows[:5], rows[5] | {"tool": "a", "tool_version": None}, *rows[6:]]
    )
    assert [before == after for before, after in zip(original, modified)] == [
        True,
        False,
        False,
    ]
    retracted = compute_fingerprints(
        [*rows[:8], *(row | {"withdrawn_in": 3} for row in rows[8:])]
    )
    assert retracted == [*original, (3, *original[1][1:])]


def test_approx_quantiles_are_within_rank_tolerance(spark, draw):
    groups = {
        None: [draw.expovariate(1) for _ in range(30_000)],
        "few": [3.0, 1.0],
        "ties": [0.0] * 99 + [9.0],
    }
    records_df = dataset(
        spark,
        ({"tool": tool, "value": x} for tool, values in groups.items() for x in values),
    )
    actual = collect_dicts(estimates.approx_metric_quantiles(records_df))
    assert {row["tool"]: row["records"] for row in actual} == {
        tool: len(values) for tool, values in groups.items()
    }
    for row in actual:
        values, tolerance = sorted(groups[row["tool"]]), 0.001 * row["records"] + 1
        for name, quantile in {"p01": 0.01, "p50": 0.5, "p99": 0.99}.items():
            min_rank = values.index(row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_approx_distinct_counts_are_within_five_percent(spark, draw):
    rows = [
        {"delta_version": n % 4, "run_id": f"run {draw.randrange(4000 * (n % 4) + 1)}"}
        for n in range(40_000)
    ]
    history_df = table(
        spark,
        HISTORY,
        [(0, at(0)), (1, at(12 * 3600)), (2, at(5 * 86_400)), (9, at(9 * 86_400))],
    )
    daily_counts = collect_dicts(
        estimates.approx_runs_over_time(dataset(spark, rows), history_df).orderBy(
            "commit_day"
        )
    )

    assert [
        (day["commit_day"].day, day["records"], day["total_cells"])
        for day in daily_counts
    ] == [
        (2, 10_000, 1),
        (3, 10_000, 1),
        (7, 10_000, 1),
    ]
    cumulative_runs = set()
    for version, day in enumerate(daily_counts):
        runs = {row["run_id"] for row in rows if row["delta_version"] == version}
        cumulative_runs |= runs
        assert (day["day_runs"], day["total_runs"]) == pytest.approx(
            (len(runs), len(cumulative_runs)), rel=0.05
        )


def test_finds_heavy_hitter_cells_in_long_tail(spark, draw):
    names = (
        ["hot"] * 7000
        + ["Hot"] * 80
        + ["light"] * 39
        + [f"cell {n}" for n in range(12_881)]
        + ["", None] * 50
    )
    draw.shuffle(names)
    messages_df = messages(
        spark, *[message(n, cell_name=name, value=None) for n, name in enumerate(names)]
    )
    actual = collect_tuples(estimates.approx_heavy_cells(messages_df))
    assert actual == [
        ("Hot", pytest.approx(80, abs=40), 20_000),
        ("hot", pytest.approx(7000, abs=40), 20_000),
    ]


def test_audit_sample_is_deterministic_stratified_and_uniform(spark):
    releases = [None] * 3 + [f"1.{n % 40}" for n in range(4000)]
    records_df = dataset(spark, ({"tool_version": release} for release in releases))
    sample_df = estimates.audit_sample(records_df, draws=10, seed=1)

    sampled_offsets = defaultdict(list)
    for release, draw_no, group_size, offset in collect_tuples(
        sample_df, "tool_version", "draw_no", "group_rows", "msg_offset"
    ):
        sampled_offsets[release].append(offset)
        assert (draw_no, group_size, release) == (
            len(set(sampled_offsets[release])),
            releases.count(release),
            releases[offset],
        )
    assert Counter(map(len, sampled_offsets.values())) == {3: 1, 10: 40}
    assert statistics.mean(sum(sampled_offsets.values(), [])) / len(
        releases
    ) == pytest.approx(0.5, abs=0.05)
    assert collect_tuples(
        estimates.audit_sample(records_df.repartition(7), draws=10, seed=1)
    ) == collect_tuples(sample_df)
    assert collect_tuples(
        estimates.audit_sample(records_df, draws=10, seed=2)
    ) != collect_tuples(sample_df)
