"""Tests for the query plan properties that performance at scale depends on."""

import os
import re
import threading

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    struct,
    trim,
    when,
)

from runledger.analytics import queries as analytics
from runledger.ingest.parsing import parse_messages, with_event_time
from runledger.ingest.validation import valid_records
from runledger.lineage import queries as lineage
from runledger.operators.hot_groups import apply_by_group_size, salted_lookup
from runledger.operators.joins import null_safe_join
from runledger.plans.parallel import run_concurrently, spread
from runledger.plans.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_result,
    scratch_scope,
    replace_materialized,
)
from runledger.plans.sizes import (
    BROADCAST_THRESHOLD_BYTES,
    broadcast_if_small,
    is_broadcast_by_spark,
)
from runledger.store.tables import Tables
from runledger.streaming.jobs import MicroBatchJob
from tests.comparison import get_physical_plan
from tests.rows import message, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one third of the rows have a null key."""
    return spark.range(0, 600_000, 1, 8).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 9000)
    )


def test_lookups_and_snapshots_push_down_filters(spark, sample_dir):
    assert "EqualTo(run_id,run_x)" in get_physical_plan(
        lineage.lineage_by_run(spark, sample_dir, "run_x")
    )
    assert "EqualTo(delta_version,3)" in get_physical_plan(
        lineage.lineage_by_version(spark, sample_dir, 3)
    )
    assert "LessThanOrEqual(delta_version,3)" in get_physical_plan(
        lineage.snapshot_as_of_version(spark, sample_dir, 3)
    )


def test_latest_and_sample_queries_avoid_full_sort(spark, sample_dir):
    for report in (lineage.lineage_latest, lineage.dataset_sample):
        assert "TakeOrderedAndProject" in get_physical_plan(report(spark, sample_dir))
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(analytics.audit_sample(spark, sample_dir)),
    )


def test_report_prunes_unused_columns(spark, sample_dir):
    assert "ReadSchema: struct<metric:string,value:double>" in get_physical_plan(
        analytics.metric_histogram(spark, sample_dir)
    )


def test_filtering_parsed_records_avoids_reparsing_and_shuffle(spark, sample_dir):
    messages_df = Tables(spark, sample_dir).messages
    filtered_plan = get_physical_plan(with_event_time(valid_records(messages_df)))
    assert (
        filtered_plan.count("from_json(")
        == get_physical_plan(parse_messages(messages_df)).count("from_json(")
        > 0
    )
    assert filtered_plan.count("RLIKE") == 1
    assert "Exchange" not in filtered_plan


def test_aqe_splits_skewed_partition_in_non_broadcast_join(spark, skewed, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    lookup_df = skewed.groupBy("key").agg(F.max("id").alias("highest"))
    result_df = (
        null_safe_join(skewed, lookup_df, ["key"])
        .groupBy("key")
        .agg(count_if(col("id") <= col("highest")))
    )
    assert dict(result_df.collect())[None] == 200_000
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_distributes_hot_key_without_aqe_and_matches_unsalted_join(
    spark, skewed, configure, how
):
    settings = {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
    }
    configure({f"spark.sql.{name}": value for name, value in settings.items()})
    records_df = skewed.withColumnRenamed("id", "msg_offset")
    lookup_df = spark.range(8000).select(
        nullif("id", lit(0)).alias("key"), (col("id") + 1).alias("fact")
    )
    salted_df = salted_lookup(records_df, lookup_df, ["key"], how)

    assert (
        salted_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 60_000
    )
    checksum_aggs = [count("*"), F.sum(F.hash(*salted_df.columns))]
    assert collect_tuples(salted_df.agg(*checksum_aggs)) == collect_tuples(
        null_safe_join(records_df, lookup_df, ["key"], how).agg(*checksum_aggs)
    )


def test_broadcasts_only_below_size_threshold(spark, skewed, configure):
    small_df, large_df = (
        spark.range(num_rows).toDF("key")
        for num_rows in (10, BROADCAST_THRESHOLD_BYTES // 8)
    )
    assert is_broadcast_by_spark(small_df) and not is_broadcast_by_spark(
        spark.range(10**12)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" in get_physical_plan(
        null_safe_join(skewed, broadcast_if_small(small_df), ["key"])
    )
    assert "Broadcast" not in get_physical_plan(
        null_safe_join(skewed, broadcast_if_small(large_df), ["key"])
    )


@pytest.mark.parametrize(
    "wrap", [trim, array, struct, lambda column: create_map(lit(1), column)]
)
def test_wide_rows_are_not_broadcast_despite_low_row_count(
    spark, skewed, configure, wrap
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    wide_df = (
        spark.range(1000)
        .toDF("key")
        .withColumn("name", wrap(repeat(col("key").cast("string"), 5000)))
    )
    assert "Broadcast" not in get_physical_plan(
        null_safe_join(skewed, broadcast_if_small(wide_df), ["key"])
    )


def test_hot_group_transform_applies_only_to_hot_groups(skewed):
    def make_label_transform(method):
        return lambda df: df.withColumn("method", lit(method))

    routed_df = apply_by_group_size(
        skewed, ["key"], make_label_transform("small"), make_label_transform("hot")
    )
    assert collect_tuples(
        routed_df.groupBy("method").agg(count("*"), count("key"))
    ) == [
        ("hot", 200_000, 0),
        ("small", 400_000, 400_000),
    ]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in path for path in files)


def test_scoped_reports_and_loop_iterations_clean_up_scratch_dirs(spark, sample_dir):
    def list_scratch_dirs():
        return set(os.listdir(spark.conf.get(CHECKPOINT_SETTING)))

    initial_dirs = list_scratch_dirs()
    with scratch_scope():
        run_concurrently(
            spark, [lambda: lineage.rollback_groups(spark, sample_dir).count()] * 2
        )
        assert list_scratch_dirs() > initial_dirs
    assert list_scratch_dirs() == initial_dirs

    state_df = materialize_result(spark, lambda: materialize(spark.range(3)))
    for _ in range(2):
        state_df = replace_materialized(
            state_df, state_df.select((col("id") + 1).alias("id"))
        )
    assert (collect_tuples(state_df), len(list_scratch_dirs() - initial_dirs)) == (
        [(2,), (3,), (4,)],
        1,
    )


def test_spread_repartitions_only_when_scan_has_too_few_splits(spark):
    assert "Exchange" in get_physical_plan(spread(spark.range(0, 9, 1, 1), ["id"]))
    assert "Exchange" not in get_physical_plan(spread(spark.range(0, 9, 1, 3), ["id"]))


def test_actions_run_concurrently_and_inherit_job_group(spark):
    start_barrier = threading.Barrier(2, timeout=30)

    def get_job_group():
        start_barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "batch 7")
    try:
        assert run_concurrently(spark, [get_job_group, get_job_group]) == [
            "batch 7",
            "batch 7",
        ]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_streaming_job_enables_aqe_and_preserves_user_config(spark, feed, configure):
    config_keys = ["spark.sql.adaptive.enabled", "spark.sql.files.openCostInBytes"]
    config_keys.append("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    captured_values = []

    class ConfigSpyJob(MicroBatchJob):
        def process(self, batch_df, batch):
            captured_values.extend(
                [
                    *map(batch_df.sparkSession.conf.get, config_keys),
                    len(spark.streams.active),
                ]
            )

    configure({"spark.sql.files.openCostInBytes": "1m"})
    feed.deliver(ConfigSpyJob(), message(0))
    assert captured_values == ["true", "1m", "4", 1]
    assert list(map(spark.conf.get, config_keys)) == ["true", "1m", "10000"]
