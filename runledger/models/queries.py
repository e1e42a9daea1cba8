"""Entry points that run the models on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from runledger.models import cell_families, predictors, run_anomalies, tool_bias
from runledger.operators.positions import filter_new_messages
from runledger.plans.scratch import scratch_path
from runledger.store.tables import Source, resolve_tables


def tool_bias_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each tool's systematic bias per metric."""
    return tool_bias.tool_bias_fit(resolve_tables(spark, source).records)


def reject_risk_model(
    spark: SparkSession, source: Source, model_dir: str = ""
) -> DataFrame:
    """Fit the reject risk model on the store, save it, and score the unconsumed messages."""
    tables = resolve_tables(spark, source)
    model = predictors.fit_reject_risk(
        tables.records, tables.dead_letters, model_dir or scratch_path(spark, "model")
    )
    return predictors.score_reject_risk(
        model, filter_new_messages(tables.messages, tables.records, tables.dead_letters)
    )


def metric_surrogate_model(
    spark: SparkSession, source: Source, model_dir: str = ""
) -> DataFrame:
    """Fit the surrogate model on the dataset, save it, and predict values for messages not in the dataset."""
    tables = resolve_tables(spark, source)
    model = predictors.fit_surrogate(
        tables.records, model_dir or scratch_path(spark, "model")
    )
    return predictors.predict_results(
        model, filter_new_messages(tables.messages, tables.records)
    )


def cell_clusters(spark: SparkSession, source: Source, clusters: int = 5) -> DataFrame:
    """Cluster cells by power, performance and area."""
    return cell_families.cell_clusters(resolve_tables(spark, source).records, clusters)


def run_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all runs for review by how anomalous their size, timing, rejects and results are."""
    tables = resolve_tables(spark, source)
    return run_anomalies.run_anomaly_scores(tables.records, tables.dead_letters)
