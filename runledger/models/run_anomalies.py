"""Anomaly scoring and ranking of runs."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    signum,
    sinh,
    sqrt,
    stddev_pop,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from runledger.analytics.metrics import with_peer_scores
from runledger.functions.text import is_non_empty
from runledger.functions.times import SECOND, parse_iso_timestamp
from runledger.operators.ordered import with_row_number
from runledger.operators.positions import count_positions
from runledger.plans.scratch import materialize
from runledger.schema import CELL_METRIC, POSITION

# Cap scores so that one extreme outlier does not outweigh a run in which every result deviates.
_MAX_SCORE = 10.0

# Pseudocount added to a run's size when computing rates, so that one reject in a tiny run does not look extreme.
_PRIOR_MESSAGES = 5


def run_profiles(records: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Return each run's message and reject counts, publish duration, typical delay and `deviation`.

    `deviation` is the mean absolute distance of its results from their cell's median, in robust standard deviations.
    """
    simulated, published = (
        unix_micros(parse_iso_timestamp(col(name))) / SECOND
        for name in ("timestamp", "ingested_at")
    )
    scored = with_peer_scores(
        records.select(
            *POSITION, *CELL_METRIC, "value", "run_id", "timestamp", "ingested_at"
        )
    )
    record_stats = (
        scored.withColumns(
            {"simulated": simulated, "published": published, "score": F.abs("score")}
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("stored"),
            (F.max("published") - F.min("published")).alias("publish_seconds"),
            sinh(avg(_asinh(col("published") - col("simulated")))).alias(
                "delay_seconds"
            ),
            avg(
                when(col("score") > _MAX_SCORE, _MAX_SCORE).otherwise(col("score"))
            ).alias("deviation"),
        )
    )
    rejected_positions = dead_letters.select(
        "original_record.run_id", *POSITION
    ).filter(is_non_empty("run_id"))
    reject_counts = count_positions(rejected_positions, ["run_id"], "rejected")
    runs = record_stats.join(reject_counts, "run_id", "full").fillna(
        0, ["stored", "rejected"]
    )
    message_count = (col("stored") + col("rejected")).alias("messages")
    return runs.select(
        "run_id",
        message_count,
        "rejected",
        "publish_seconds",
        "delay_seconds",
        "deviation",
    )


def run_anomaly_scores(records: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Return each run's profile, `anomaly_score`, most anomalous feature and `review_rank` (1 is most anomalous).

    The score is the Mahalanobis distance over five features, using their means and covariances across all runs,
    so a large run is not penalised for also taking longer. Missing features are imputed with the mean.
    """
    runs = materialize(run_profiles(records, dead_letters))
    shrinkage = col("messages") / (col("messages") + _PRIOR_MESSAGES)
    features = {
        "size": log("messages"),
        "duration": log1p("publish_seconds"),
        "delay": _asinh(col("delay_seconds")),
        "rejects": col("rejected") / col("messages") * shrinkage,
        "deviation": col("deviation"),
    }
    stats = runs.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in features.values()]
    ).first()
    z_scores = {
        f"{name}_z": zeroifnull((feature - mean) / stddev) if stddev else lit(0.0)
        for (name, feature), (mean, stddev) in zip(features.items(), stats)
    }
    standardised = runs.withColumns(z_scores)
    top_feature = greatest(
        *[
            struct(F.abs(f"{name}_z").alias("z"), lit(name).alias("trait"))
            for name in features
        ]
    )
    score = _mahalanobis(standardised, list(z_scores))
    scored = standardised.select(
        *runs.columns,
        score.alias("anomaly_score"),
        top_feature["trait"].alias("main_reason"),
    )
    with_sort_key = scored.withColumn("normality", -col("anomaly_score"))
    return with_row_number(with_sort_key, ["normality", "run_id"], "review_rank").drop(
        "normality"
    )


def _asinh(seconds: Column) -> Column:
    """Compute a numerically stable asinh. Spark's built-in returns -inf for a negative delay of a few years."""
    return signum(seconds) * asinh(F.abs(seconds))


def _mahalanobis(df: DataFrame, centred_cols: list[str]) -> Column:
    """Return each row's Mahalanobis distance over the mean-centred columns, using their covariance across `df`."""
    products = [
        avg(col(a) * col(b)) for a, b in combinations_with_replacement(centred_cols, 2)
    ]
    covariance = np.zeros((len(centred_cols), len(centred_cols)))
    covariance[np.triu_indices(len(centred_cols))] = df.agg(
        *map(zeroifnull, products)
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    # Floor the eigenvalues so that collinear features do not inflate the distance.
    whitening = (eigenvectors / np.sqrt(np.maximum(eigenvalues, 0.05))).T.tolist()
    return sqrt(
        sum(
            sum(col(name) * weight for name, weight in zip(centred_cols, axis)) ** 2
            for axis in whitening
        )
    )
