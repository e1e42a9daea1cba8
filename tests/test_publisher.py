"""From files in a watched folder to stamped messages, and on to the store."""

import json
import os
import re
import time
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from runledger.ingest.stamping import (
    file_publish_counts,
    run_id_of_file,
    stamp_lines,
    unparsable_lines,
)
from runledger.operators.positions import filter_from_offsets
from runledger.quality import accounts
from runledger.schema import LANDED_FILES, METADATA_FIELDS
from runledger.sources.files import PART_BYTES, read_folder, watch_folder
from runledger.sources.topics import MessageFolder, KafkaTopic, open_topic
from runledger.store.commits import MicroBatch, Transaction
from runledger.streaming.consumer import Consumer, FileConsumer
from runledger.streaming.publisher import Publisher
from tests.rows import (
    START,
    collect_dicts,
    make_dataframe,
    message,
    messages,
    table,
    collect_tuples,
)

VALID_LINE = '{"cell_name": "ring_v1", "value": 1.5}'

# Synthetic truncated JSON that simulates a partial write.
MALFORMED_LINE = '{"cell_name": "ri'


@pytest.fixture
def land(spark, tmp_path):
    """Puts files in a watched folder, then lets a job catch up from its checkpoint."""
    input_dir = tmp_path / "watched folder"

    def write_files_and_run(job, files, mtime=None):
        for name, content in files.items():
            (input_dir / name).parent.mkdir(exist_ok=True, parents=True)
            (input_dir / name).write_bytes(content.encode())
            if mtime is not None:
                os.utime(input_dir / name, (mtime, mtime))
        job.catch_up(watch_folder(spark, str(input_dir)), str(tmp_path / "checkpoint"))

    return write_files_and_run


@pytest.fixture
def publisher(spark, tmp_path):
    return Publisher(
        spark,
        MessageFolder(str(tmp_path / "topic")),
        str(tmp_path / "aside"),
        git_sha="1234abc",
    )


def test_stamp_lines_overwrites_metadata_and_preserves_other_fields(spark):
    lines = [
        "{}",
        '\t{"value": NaN, "tool": null, "extra": {"run_id": "inner", "list": [1, "]"]}}\u00a0',
        '{"run_id": "stale", "note": "\\"git_sha\\": 1,", "git_sha": {"a": [1, 2]}, "ingested_at": null}',
        '{"run_id": 1, "größe": 1.10, "run_id": 2}',
        '{"deep": ' + '[{"a": ' * 50 + '"}, "' + "}]" * 50 + ', "run_id": "stale"}',
        '{"git_sha": ' + "[" * 100 + "]" * 100 + ', "ingested_at": 0}',
    ]
    started_at = datetime.now(UTC)
    df = make_dataframe(
        spark,
        "source_file string, line string",
        [(str(index), line) for index, line in enumerate(lines)],
    )
    df = df.withColumns({"file_bytes": lit(1), "modified_at": lit(START)})
    for row in collect_dicts(
        stamp_lines(df.withColumn("run_id", run_id_of_file()), "1234abc")
    ):
        output_fields = json.loads(
            row["payload"], object_pairs_hook=list, parse_float=str, parse_constant=str
        )
        input_fields = json.loads(
            lines[int(row["source_file"])].strip(),
            object_pairs_hook=list,
            parse_float=str,
        )
        metadata = dict(output_fields[-3:])
        assert [key for key, _ in output_fields] == [
            *(key for key, _ in input_fields if key not in METADATA_FIELDS),
            *METADATA_FIELDS,
        ]
        assert all(
            field in input_fields or field == ("value", "NaN")
            for field in output_fields[:-3]
        )
        assert re.fullmatch("run_[0-9a-f]{8}", metadata["run_id"])
        assert metadata["git_sha"] == "1234abc"
        assert metadata["ingested_at"].endswith("+00:00")
        assert (
            started_at
            <= datetime.fromisoformat(metadata["ingested_at"])
            <= datetime.now(UTC)
        )


def test_publishes_only_top_level_json_files(spark, land, publisher):
    included_files = [
        "plain.json",
        "with blank+plus 100%.json",
        "größe[1]*.json",
        "at 10:30:00.json",
    ]
    ignored_files = [
        "half.json.tmp",
        "UPPER.JSON",
        "notes.log",
        "old/nested.json",
        "day=1/nested.json",
        "a.json/b.json",
    ]
    land(
        publisher,
        dict.fromkeys(included_files + ignored_files, VALID_LINE) | {"empty.json": ""},
    )
    assert collect_tuples(publisher.topic.read(spark), "source_file") == sorted(
        (name,) for name in included_files
    )


def test_quarantines_malformed_lines_and_publishes_valid_lines(spark, land, publisher):
    land(
        publisher,
        {
            "a.json": f"{VALID_LINE}\r\n \t\n{MALFORMED_LINE}\r[1]\n{VALID_LINE}",
            "copy.json": VALID_LINE,
        },
    )
    published_runs = [
        (row["source_file"], json.loads(row["payload"])["run_id"])
        for row in collect_dicts(publisher.topic.read(spark))
    ]
    assert sorted(name for name, _ in published_runs) == [
        "a.json",
        "a.json",
        "copy.json",
    ]
    assert (
        len(set(published_runs)) == len({run_id for _, run_id in published_runs}) == 2
    )
    assert collect_tuples(publisher.bad_lines()) == [
        ("a.json", "[1]"),
        ("a.json", MALFORMED_LINE),
    ]


def test_restart_publishes_only_unprocessed_files_regardless_of_mtime(
    spark, land, publisher
):
    land(publisher, {"first.json": VALID_LINE})
    land(publisher, {"restored.json": VALID_LINE}, mtime=86_400)
    land(publisher, {})
    published_df = publisher.topic.read(spark)
    assert collect_tuples(published_df, "source_file") == [
        ("first.json",),
        ("restored.json",),
    ]
    assert published_df.select("msg_partition", "msg_offset").distinct().count() == 2


def get_published_runs(spark, publisher):
    published_rows = collect_dicts(publisher.topic.read(spark))
    return sorted(
        (row["source_file"], json.loads(row["payload"])["run_id"])
        for row in published_rows
    )


def test_hidden_and_overwritten_files_are_published_once_per_version(
    spark, land, publisher, tmp_path
):
    land(
        publisher,
        dict.fromkeys(["_a.json", ".b.json", "results.json"], VALID_LINE),
        mtime=1000,
    )
    initial_runs = get_published_runs(spark, publisher)
    land(publisher, {"results.json": VALID_LINE}, mtime=1001)
    land(publisher, {})
    publisher.catch_up(
        watch_folder(spark, str(tmp_path / "watched folder")),
        str(tmp_path / "new checkpoint"),
    )

    published_runs = get_published_runs(spark, publisher)
    assert [name for name, _ in published_runs] == [
        ".b.json",
        "_a.json",
        "results.json",
        "results.json",
    ]
    assert (
        set(initial_runs) < set(published_runs)
        and len({run_id for _, run_id in published_runs}) == 4
    )
    assert (
        collect_tuples(publisher.published_files(), "source_file", "run_id")
        == published_runs
    )


def test_crash_after_send_does_not_duplicate_messages(
    spark, land, publisher, monkeypatch
):
    def fail_retire(transaction, folders):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Transaction, "retire", fail_retire)
        land(publisher, {"first.json": f"{VALID_LINE}\n{MALFORMED_LINE}"})
    land(publisher, {"second.json": VALID_LINE})
    assert [name for name, _ in get_published_runs(spark, publisher)] == [
        "first.json",
        "second.json",
    ]
    assert collect_tuples(publisher.bad_lines()) == [("first.json", MALFORMED_LINE)]


def test_reports_file_replaced_before_read(spark, land, publisher, monkeypatch):
    def fail_send(topic, messages, batch):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(MessageFolder, "send", fail_send)
        land(publisher, {"results.json": VALID_LINE}, mtime=1000)
    land(publisher, {"results.json": VALID_LINE}, mtime=2000)
    ((name, line),) = collect_tuples(publisher.bad_lines())
    assert (name, "replaced" in line, len(get_published_runs(spark, publisher))) == (
        "results.json",
        True,
        1,
    )


def test_running_publisher_detects_new_files(spark, publisher, tmp_path):
    query = publisher.start(
        watch_folder(spark, str(tmp_path / "in")),
        str(tmp_path / "checkpoint"),
        trigger_seconds=1,
    )
    try:
        deadline = time.monotonic() + 120
        for expected_count, name in enumerate(["first.json", "later.json"], 1):
            (tmp_path / "draft").write_text(VALID_LINE)
            (tmp_path / "draft").rename(tmp_path / "in" / name)
            while (
                publisher.published_files().count() < expected_count
                and query.isActive
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
    finally:
        query.stop()
    assert [name for name, _ in get_published_runs(spark, publisher)] == [
        "first.json",
        "later.json",
    ]


@pytest.mark.parametrize("part_bytes", [1, 17, PART_BYTES])
def test_folder_reports_match_publisher_output(
    spark, land, publisher, tmp_path, part_bytes
):
    mixed_content = (
        f"{VALID_LINE}\r\n\r{VALID_LINE}\n{MALFORMED_LINE}\r\n{VALID_LINE}\n7"
    )
    land(
        publisher,
        {
            "empty.json": "",
            "_hidden.json": VALID_LINE,
            "marked.json": f"\ufeff{VALID_LINE}",
            "mixed.json": mixed_content,
        },
    )
    files_df = read_folder(spark, str(tmp_path / "watched folder"), part_bytes)

    assert collect_tuples(file_publish_counts(files_df)) == [
        ("_hidden.json", True, 1, 0, None, 1),
        ("empty.json", True, 0, 0, None, 0),
        ("marked.json", True, 1, 0, None, 1),
        ("mixed.json", True, 3, 2, 4, 2),
    ]
    assert [name for name, _ in get_published_runs(spark, publisher)] == [
        "_hidden.json",
        "marked.json",
        *["mixed.json"] * 3,
    ]
    assert collect_tuples(unparsable_lines(files_df)) == [
        ("mixed.json", 4, MALFORMED_LINE),
        ("mixed.json", 6, "7"),
    ]
    assert collect_tuples(publisher.bad_lines()) == [
        ("mixed.json", "7"),
        ("mixed.json", MALFORMED_LINE),
    ]


def test_file_consumer_loads_files_directly_into_store(store, land):
    job = FileConsumer(Consumer(store), "1234abc")
    land(
        job,
        {"good.json": f'{VALID_LINE}\n{VALID_LINE}\n{{"cell_name": "a", "value": -7}}'},
    )
    land(
        job,
        {
            "mixed.json": f'{MALFORMED_LINE}\n{VALID_LINE}\n{{"value": 1}}',
            "bad.json": MALFORMED_LINE,
            "blank.json": " \n",
        },
    )

    assert collect_tuples(accounts.reconcile_by_file(store).drop("run_id")) == [
        ("bad.json", 0, 1, None, None, None, None),
        ("good.json", 3, 0, -7.0, 1.5, "1234abc", 0),
        ("mixed.json", 1, 2, 1.5, 1.5, "1234abc", 1),
    ]
    assert collect_tuples(
        store.dead_letters().filter("source_file = 'bad.json'"), "payload"
    ) == [(MALFORMED_LINE.encode(),)]
    assert store.positions().distinct().count() == 7


def test_publish_counts_use_one_based_line_numbers_including_blank_lines(spark):
    contents = {
        "a.json": f"{VALID_LINE}\r\n\r{VALID_LINE}x\n {VALID_LINE} \n7",
        "sub/b.json": f"{VALID_LINE}\n",
        "c.JSON": "",
    }
    files_df = table(
        spark,
        LANDED_FILES,
        [{"file_path": path, "content": text} for path, text in contents.items()],
    )
    assert collect_tuples(file_publish_counts(files_df)) == [
        ("a.json", True, 2, 2, 3, 1),
        ("c.JSON", False, 0, 0, None, 0),
        ("sub/b.json", False, 1, 0, None, 1),
    ]


def test_message_folder_skips_replayed_batch(spark, tmp_path):
    topic = open_topic(str(tmp_path))
    for batch_id in (0, 0, 1):
        topic.send(
            messages(spark, message(0), message(0)).coalesce(1),
            MicroBatch("sender", batch_id),
        )
    partitions, offsets = zip(
        *collect_tuples(topic.read(spark), "msg_partition", "msg_offset")
    )
    assert (offsets, len(set(partitions))) == ((0, 1, 0, 1), 2)
    assert max(partitions) < 0


def test_kafka_source_starts_from_earliest_or_saved_offsets_and_tolerates_data_loss():
    topic = open_topic("kafka://one:9092,two:9092/results?partitions=4")
    options = topic.source_options()
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "one:9092,two:9092",
        "results",
    )
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )
    starting_offsets = json.loads(
        topic.source_options({0: 7, "2": 9})["startingOffsets"]
    )
    assert starting_offsets == {"results": {"0": 7, "1": -2, "2": 9, "3": -2}}


def test_kafka_resumes_with_offset_filter_when_partition_count_is_unknown(spark):
    assert (
        open_topic("kafka://one:9092/results").source_options({0: 7})["startingOffsets"]
        == "earliest"
    )
    retained_df = messages(spark, message(6), message(7), message(0, partition=1))
    assert collect_tuples(
        filter_from_offsets(retained_df, {0: 7}), "msg_partition", "msg_offset"
    ) == [(0, 7), (1, 0)]


def test_kafka_row_round_trip_preserves_payload_and_source_file(spark):
    sent_df = KafkaTopic.as_kafka_rows(
        messages(spark, message(0) | {"source_file": "größe.json"})
    )
    received_df = sent_df.selectExpr(
        "*", "2 AS partition", "5L AS offset", f"timestamp'{START}' AS timestamp"
    )
    assert collect_dicts(KafkaTopic.as_messages(received_df)) == [
        message(5, partition=2) | {"source_file": "größe.json"}
    ]
