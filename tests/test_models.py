"""Test fitted models against exact solutions where available, otherwise on held-out data."""

import math
import random

import numpy as np
import pytest

from runledger.analytics.ppa import PPA_METRICS
from runledger.models import predictors, queries
from runledger.models.cell_families import cell_clusters
from runledger.models.effects import EffectsModel
from runledger.models.run_anomalies import run_anomaly_scores
from runledger.models.tool_bias import tool_bias_fit
from runledger.operators.kmeans import cluster_points
from runledger.schema import DEAD_LETTERS, POSITION
from runledger.sql_files import load_sql_statements
from tests.comparison import assert_same_table, run_sql
from tests.rows import (
    at,
    dataset,
    collect_dicts,
    make_dataframe,
    letter,
    message,
    messages,
    table,
    collect_tuples,
)

POSITION_SORT_KEYS = [(name, "ascending") for name in POSITION]


@pytest.fixture
def draw():
    return random.Random(3)


@pytest.mark.parametrize("count", [3, 5, 299])
def test_tool_biases_match_least_squares_solution(spark, draw, count):
    tools = [*map(str, range(count)), "alone"]
    num_cells = count + 6
    pairs = [(draw.randrange(tool + 6), tool) for tool in [*range(count)] * 20] + [
        (num_cells - 1, count)
    ]
    values = [
        3.0 * (cell % 9) + tool % 7 / 2 + draw.gauss(0, 0.1) for cell, tool in pairs
    ]
    design_matrix = np.zeros((len(pairs) + len(tools), num_cells + len(tools)))
    for row, (cell, tool) in enumerate(pairs):
        design_matrix[row, [cell, num_cells + tool]] = 1
    design_matrix[len(pairs) :, num_cells:] = np.eye(len(tools))
    solution = np.linalg.lstsq(design_matrix, values + [0] * len(tools), rcond=None)[0][
        num_cells:
    ]

    rows = [
        {"cell_name": str(cell), "tool": tools[tool], "value": x}
        for (cell, tool), x in zip(pairs, values)
    ]
    biases_df = tool_bias_fit(dataset(spark, [*rows, {"tool": None}, {"metric": ""}]))
    assert dict(collect_tuples(biases_df, "tool", "bias")) == pytest.approx(
        dict(zip(tools, solution)), abs=1e-7
    )


def test_reject_risk_identifies_faulty_tool_version(spark, tmp_path):
    records_df = dataset(
        spark,
        [{"tool_version": "1.0"}] * 900
        + [{"tool_version": "1.1"}] * 100
        + [{"tool": None}] * 50,
    )
    dead_letters_df = table(
        spark,
        DEAD_LETTERS,
        [letter(n, tool_version="1.1", value=math.nan) for n in range(400)] * 2,
    )
    predictors.fit_reject_risk(records_df, dead_letters_df, str(tmp_path / "model"))

    test_messages = [
        message(0),
        message(1, tool_version="1.1", value=None),
        message(2, tool="New"),
        message(3, payload=None),
    ]
    model = EffectsModel.load(spark, str(tmp_path / "model"))
    _, _, labels, risks = zip(
        *collect_tuples(
            predictors.score_reject_risk(model, messages(spark, *test_messages))
        )
    )
    assert labels == (0, 1, 0, 1)
    assert risks == pytest.approx((0, 0.8, 400 / 1450, 0), abs=0.06)


def test_surrogate_predicts_unseen_cell_tool_pair(spark, draw, tmp_path):
    def true_value(cell, tool):
        return 2.0 * cell + (1.0 if tool == "High" else -1.0)

    train_pairs = [
        (cell, tool)
        for cell in range(20)
        for tool in ("High", "Low")
        if (cell, tool) != (7, "High")
    ] * 20
    rows = [
        {
            "cell_name": f"c{c}",
            "tool": tool,
            "value": true_value(c, tool) + draw.gauss(0, 0.05),
        }
        for c, tool in train_pairs
    ]
    predictors.fit_surrogate(
        dataset(spark, [*rows, {"metric": None}]), str(tmp_path / "model")
    )

    test_messages = [
        message(0, cell_name="c3", tool="High"),
        message(1, cell_name=" C3", tool="Low", value=100),
        message(2, cell_name="c7", tool="High"),
        message(3, cell_name="new", metric="new", tool=None),
        message(4, metric=""),
    ]
    model = EffectsModel.load(spark, str(tmp_path / "model"))
    predictions = collect_tuples(
        predictors.predict_results(model, messages(spark, *test_messages)),
        "msg_offset",
        "observed",
        "predicted",
    )
    _, observed, predicted = zip(*predictions)
    assert observed == (1.5, None, 1.5, 1.5)
    assert predicted[:2] == pytest.approx(
        (true_value(3, "High"), true_value(3, "Low")), abs=0.2
    )
    assert true_value(7, "Low") + 0.8 < predicted[2] <= true_value(7, "High")
    assert math.isfinite(predicted[3])


def test_reject_risk_is_comparable_to_tool_rate_baseline_on_unread_messages(
    spark, on_all_tables
):
    def check(tables_dir):
        model_table = (
            queries.reject_risk_model(spark, tables_dir)
            .toArrow()
            .sort_by(POSITION_SORT_KEYS)
        )
        baseline_table = run_sql(
            load_sql_statements("runledger.models")["reject_rate_of_tool"], tables_dir
        ).sort_by(POSITION_SORT_KEYS)
        assert_same_table(
            model_table.drop_columns("risk"), baseline_table.drop_columns("baseline")
        )

        label, risk, baseline = (
            column.to_numpy()
            for column in (
                baseline_table["label"],
                model_table["risk"],
                baseline_table["baseline"],
            )
        )
        assert ((risk >= 0) & (risk <= 1)).all()
        assert np.sum((risk - label) ** 2) <= 1.05 * np.sum((baseline - label) ** 2)

    on_all_tables(check)


def test_surrogate_is_comparable_to_cell_mean_baseline_on_unread_messages(
    spark, on_all_tables
):
    def check(tables_dir):
        model_table = (
            queries.metric_surrogate_model(spark, tables_dir)
            .toArrow()
            .sort_by(POSITION_SORT_KEYS)
        )
        baseline_table = run_sql(
            load_sql_statements("runledger.models")["mean_of_cell"], tables_dir
        ).sort_by(POSITION_SORT_KEYS)
        assert_same_table(
            model_table.drop_columns("predicted"),
            baseline_table.drop_columns("baseline"),
        )

        observed = baseline_table["observed"].to_numpy()
        predicted = model_table["predicted"].to_numpy()
        assert np.isfinite(predicted).all()
        assert np.nansum(abs(predicted - observed)) <= 1.1 * np.nansum(
            abs(baseline_table["baseline"].to_numpy() - observed)
        )

    on_all_tables(check)


def make_cell_dataset(spark, points):
    rows = [
        {"cell_name": name, "metric": metric, "value": float(value)}
        for name, point in points.items()
        for metric, value in zip(PPA_METRICS.values(), point)
    ]
    return dataset(spark, rows)


def test_clustering_recovers_synthetic_cell_families(spark, draw):
    centroids = [(0, 0, 0), (30, 0, 0), (0, 30, 0), (0, 0, 30), (30, 30, 30)]
    points = {
        f"{n % 5}-{n}": [x + draw.gauss(0, 1) for x in centroids[n % 5]]
        for n in range(700)
    }
    records_df = make_cell_dataset(spark, points | {"lacks area": (1, 1)})
    clusters_pdf = cell_clusters(records_df, clusters=5).toArrow().to_pandas()

    assert dict(zip(clusters_pdf["cell_name"], clusters_pdf["cluster_id"])) == {
        name: int(name[0]) for name in points
    }
    z_scores = clusters_pdf[[f"{name}_z" for name in PPA_METRICS]]
    assert (list(z_scores.mean()), list(z_scores.std(ddof=0))) == (
        pytest.approx([0] * 3),
        pytest.approx([1] * 3),
    )
    residuals = z_scores - z_scores.groupby(clusters_pdf["cluster_id"]).transform(
        "mean"
    )
    assert list(clusters_pdf["distance"]) == pytest.approx(
        list(np.linalg.norm(residuals, axis=1))
    )


def test_clustering_converges_and_is_deterministic_on_random_data(spark, draw):
    records_df = make_cell_dataset(
        spark,
        {f"cell {n}": [draw.gauss(0, 1) for _ in PPA_METRICS] for n in range(600)},
    )
    clusters_pdf = (
        cell_clusters(records_df, clusters=5).orderBy("cell_name").toArrow().to_pandas()
    )
    z_scores = clusters_pdf[[f"{name}_z" for name in PPA_METRICS]]
    centroids = z_scores.groupby(clusters_pdf["cluster_id"]).mean().to_numpy()
    nearest_cluster_ids = np.linalg.norm(
        z_scores.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)

    assert (nearest_cluster_ids == clusters_pdf["cluster_id"]).mean() >= 0.98
    rerun_assignments = collect_tuples(
        cell_clusters(records_df.repartition(3), clusters=5), "cell_name", "cluster_id"
    )
    assert rerun_assignments == list(
        zip(clusters_pdf["cell_name"], clusters_pdf["cluster_id"])
    )


def test_kmeans_finds_small_outlier_cluster_and_raises_on_non_convergence(spark, draw):
    inliers = [(f"b{n}", draw.gauss(0, 1)) for n in range(20_000)]
    points_df = make_dataframe(
        spark, "name string, x double", [*inliers, ("a0", 900.0), ("a1", 901.0)]
    )
    assert collect_tuples(
        cluster_points(points_df, "name", ["x"], 2).groupBy("cluster_id").count()
    ) == [(0, 2), (1, 20_000)]
    with pytest.raises(ArithmeticError, match="not settled"):
        cluster_points(points_df, "name", ["x"], 4, tolerance=0, max_steps=1)


def test_cluster_count_is_limited_by_distinct_points(spark):
    clusters_df = cell_clusters(
        make_cell_dataset(
            spark, {"a": (1, 0.1, 5), "b": (3, 0.1, 5), "c": (1, 0.1, 5)}
        ),
        clusters=5,
    )
    assert collect_tuples(clusters_df, "cell_name", "area_z", "cluster_id") == [
        ("a", 0.0, 0),
        ("b", 0.0, 1),
        ("c", 0.0, 0),
    ]


def test_injected_anomalous_runs_rank_first_for_review(spark, draw):
    def make_run_records(run_id, size=None, mean=0, delay=None):
        event_time = at(-(delay or draw.uniform(30, 90))).isoformat()
        values = [draw.gauss(mean, 1) for _ in range(size or draw.randint(4, 8))]
        return [
            {"run_id": run_id, "value": value, "timestamp": event_time}
            for value in values
        ]

    rows = [row for n in range(200) for row in make_run_records(f"usual {n}")]
    rows += (
        make_run_records("huge", size=600)
        + make_run_records("shifted", mean=30)
        + make_run_records("weeks late", delay=3e6)
        + make_run_records("half rejected")
    )
    rows += make_run_records("years ahead", delay=-2e9)
    rows += [
        row | {"timestamp": None, "metric": None} for row in make_run_records("untimed")
    ]
    dead_letters = [
        *(letter(n, run_id="half rejected") for n in range(5)),
        letter(9, run_id=None),
    ] * 2
    ranked_runs = collect_dicts(
        run_anomaly_scores(
            dataset(spark, rows), table(spark, DEAD_LETTERS, dead_letters)
        ).orderBy("review_rank")
    )

    expected_reasons = {
        "huge": "size",
        "shifted": "deviation",
        "weeks late": "delay",
        "half rejected": "rejects",
    }
    assert {
        row["run_id"]: row["main_reason"] for row in ranked_runs[:5]
    } == expected_reasons | {"years ahead": "delay"}
    assert [row["review_rank"] for row in ranked_runs] == list(range(1, 207))
    scores = [row["anomaly_score"] for row in ranked_runs]
    assert scores == sorted(scores, reverse=True)
