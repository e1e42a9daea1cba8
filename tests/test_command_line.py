"""End-to-end tests for the CLI, configured through environment variables."""

import json
import re

import pytest

from runledger.cli import main
from runledger.settings import Settings
from tests.rows import message, payload, collect_tuples, write_tables


@pytest.fixture
def run(spark, configure, monkeypatch, capsys, tmp_path):
    """Set up one input file and provide a CLI runner that checks the exit status and returns the captured output."""
    configure({"spark.sql.session.timeZone": "UTC"})
    for name in ("watch_folder", "topic", "bad_lines", "store", "checkpoints"):
        monkeypatch.setenv(f"RUNLEDGER_{name.upper()}", str(tmp_path / name))
    (tmp_path / "watch_folder").mkdir()
    lines = [payload(), payload(tool_version="1.1"), payload(value=500)]
    (tmp_path / "watch_folder" / "sweep.json").write_bytes(b"\n".join(lines))

    def run_command(*args, status=0):
        assert main(list(map(str, args))) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_settings_use_defaults_and_environment_overrides():
    assert Settings.from_environment({}).trigger_seconds == 15
    settings = Settings.from_environment(
        {"RUNLEDGER_UPPER_BOUND": "250", "RUNLEDGER_STORE": "hdfs:///results"}
    )
    assert (settings.upper_bound, settings.store) == (250.0, "hdfs:///results")
    assert settings.checkpoint("consume", "topic", "one") != settings.checkpoint(
        "consume", "topic", "other"
    )


def test_ingest_maintenance_and_export_commands(run, spark, store, tmp_path):
    run("ingest", "--once")
    assert "recovered" in run("redrive", "--upper-bound", 1000)
    run("retract", "Solver", "1.1")
    run("repair-lineage")
    assert "1 after" in run("compact")
    assert "dataset_records" in run("unused")
    assert [
        row[1] for row in collect_tuples(store.history(), "delta_version", "operation")
    ] == [
        "WRITE",
        "WRITE",
        "DELETE",
        "OPTIMIZE",
    ]

    run("export", tmp_path / "then", "--version", 1)
    run("export", tmp_path / "now", "--format", "orc")
    run("dedupe", tmp_path / "cleaned")
    assert spark.read.json(str(tmp_path / "then")).count() == 3
    assert collect_tuples(spark.read.orc(str(tmp_path / "now")), "value") == [
        (1.5,),
        (500.0,),
    ]
    assert spark.read.parquet(str(tmp_path / "cleaned")).count() == 2
    assert "ring_v1" in run("monitor", "cell-summary", tmp_path / "cells", "--once")


def test_backfills_and_monitors_topic(run, tmp_path):
    run("publish", "--once")
    assert "latest version: 0" in run("backfill")
    assert "true" in run(
        "monitor",
        "reject-rates",
        tmp_path / "rates",
        "--once",
        "--set",
        "alert_messages=3",
    )
    (tmp_path / "watch_folder" / "later.json").write_bytes(payload())
    run("publish", "--once")
    run("monitor", "reject-rates", tmp_path / "rates", "--once")
    assert f"{tmp_path}/rates/rows/" in run("unused")
    assert "choose from" in run("monitor", "weather", tmp_path / "none", status=2)


def test_rules_file_can_be_dry_run_then_applied(run, store, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"withdrawn release": "tool_version = '1.1'"}))
    run("publish", "--once")
    assert re.search(
        r"withdrawn release *\|1 *\|1 *\|1", run("try-rules", "--rules", rules_path)
    )
    run("consume", "--once", "--rules", rules_path, "--upper-bound", 501)
    assert collect_tuples(store.dead_letters(), "error") == [("withdrawn release",)]


def test_saved_model_scores_new_messages(run, spark, tmp_path):
    run("ingest", "--once")
    run("report", "metric_surrogate_model", "--set", f"model_dir={tmp_path}/model")
    run("publish", "--once")
    run(
        "score",
        "metric_surrogate_model",
        tmp_path / "model",
        "--output",
        tmp_path / "scores",
    )
    assert (
        collect_tuples(spark.read.parquet(str(tmp_path / "scores")), "predicted")
        == [(1.5,)] * 3
    )


def test_reports_accept_parameters_and_run_on_adopted_store(
    run, spark, sample_dir, tmp_path
):
    assert "metric_histogram width=0.5" in run("reports")
    assert "no tables" in run("adopt", tmp_path, status=2)
    run("adopt", sample_dir)
    run("report", "lineage_latest", "--set", "limit=3", "--output", tmp_path / "latest")
    assert spark.read.parquet(str(tmp_path / "latest")).count() == 3
    assert "yield_rate" in run(
        "report", "yield_rollup", "--spec-limits", f"{sample_dir}/spec_limits.parquet"
    )
    assert "sweep.json" in run("report", "file_publish_counts")
    assert "no parameter 'colour'" in run(
        "report", "lineage_latest", "--set", "colour=red", status=2
    )


@pytest.mark.parametrize(
    "order",
    [
        "ingest archive consume redrive backfill",
        "archive ingest redrive backfill consume",
        "consume publish backfill consume archive ingest ingest",
    ],
)
def test_ingestion_is_exactly_once_regardless_of_job_order(run, store, tmp_path, order):
    archived_messages = [
        message(offset, cell_name="archived", value=value)
        for offset, value in enumerate([1, 2, 3, 500, 5000])
    ]
    archive_path = (
        write_tables(tmp_path / "archive", topic_messages=archived_messages)
        + "/topic_messages.parquet"
    )
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "sweep.json").write_bytes(
        b"\n".join(payload(cell_name="sent", value=x) for x in (1, 5000))
    )
    jobs = {
        "publish": ["publish", "--once", "--watch-folder", tmp_path / "other"],
        "ingest": ["ingest", "--once"],
        "archive": ["backfill", "--messages", archive_path],
        "backfill": ["backfill"],
        "consume": ["consume", "--once", "--resume"],
        "redrive": ["redrive", "--upper-bound", 1000],
    }
    for job in ["publish"] * ("publish" not in order) + order.split() + ["redrive"]:
        run(*jobs[job])

    assert collect_tuples(store.snapshot().groupBy("cell_name").count()) == [
        ("archived", 4),
        ("ring_v1", 3),
        ("sent", 1),
    ]
    assert collect_tuples(store.dead_letters(), "original_record.cell_name") == [
        ("archived",),
        ("sent",),
    ]
    assert store.next_offsets() == {"0": 5}
