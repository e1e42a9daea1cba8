"""Record latency from simulator to publisher, and from publisher to dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros, when

from runledger.functions.times import HOUR, SECOND, parse_iso_timestamp, utc_date
from runledger.ingest.batching import TRIGGER_SECONDS
from runledger.operators.hot_groups import salted_lookup
from runledger.operators.quantiles import order_statistics, percentile_rank
from runledger.plans.scratch import materialize
from runledger.schema import STORAGE_SORT_KEYS


def typed_event_times(records: DataFrame, late_hours: int = 24) -> DataFrame:
    """Parse each record's event and ingest timestamps, and classify its arrival by the delay between them."""
    delay = col("delay_micros")
    arrival = (
        when(delay.isNull(), "unreadable")
        .when(delay < 0, "future")
        .when(delay > late_hours * HOUR, "late")
    )
    return (
        records.select(
            *STORAGE_SORT_KEYS,
            parse_iso_timestamp(col("timestamp")).alias("event_time"),
            parse_iso_timestamp(col("ingested_at")).alias("ingest_time"),
        )
        .withColumn(
            "delay_micros", unix_micros("ingest_time") - unix_micros("event_time")
        )
        .withColumn("arrival", arrival.otherwise("on_time"))
    )


def ingest_latency(
    records: DataFrame, history: DataFrame, slow_seconds: int = 2 * TRIGGER_SECONDS
) -> DataFrame:
    """Compute exact publish-to-commit latency percentiles and the number of slow records for each day."""
    latency = unix_micros("committed_at") - unix_micros(
        parse_iso_timestamp(col("ingested_at"))
    )
    committed = salted_lookup(
        records, history.select("delta_version", "committed_at"), ["delta_version"]
    )
    commit_day = utc_date(col("committed_at")).alias("commit_day")
    latencies = materialize(committed.select(commit_day, latency.alias("latency")))

    ranks = {f"p{percent}_micros": percentile_rank(percent) for percent in (50, 95, 99)}
    tail_stats = latencies.groupBy("commit_day").agg(
        F.max("latency").alias("max_micros"),
        count_if(col("latency") > slow_seconds * SECOND).alias("slow_records"),
    )
    return order_statistics(latencies, ["commit_day"], "latency", ranks).join(
        tail_stats, "commit_day"
    )
