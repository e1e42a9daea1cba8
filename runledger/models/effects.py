"""An additive model over categorical features, fitted with aggregations and scored with joins.

There can be millions of cells or more. An MLlib-style coefficient vector would have to fit on one
machine, so the coefficients are stored as tables instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, zeroifnull

from runledger.filesystem import Location
from runledger.functions.aggregates import sums
from runledger.operators.hot_groups import salted_lookup
from runledger.operators.joins import null_safe_join
from runledger.plans.scratch import materialize, write_table
from runledger.plans.sizes import is_broadcast_by_spark

_METADATA_FILE = "model.json"


class Term(NamedTuple):
    """A model term with one effect per combination of `keys`, shrunk towards zero by a pseudocount of `prior_rows`."""

    keys: tuple[str, ...]
    prior_rows: float


@dataclass(frozen=True)
class EffectsModel:
    """Predicts the global mean plus one `effect` from each table. Unseen categories contribute zero."""

    mean: float
    effects: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(
        cls, examples: DataFrame, target: str, terms: Sequence[Term], path: str
    ) -> EffectsModel:
        """Fit each term to the residuals of the preceding terms, and save the model to `path`.

        The examples are read once. They are pre-aggregated by feature, then rolled up further whenever the
        remaining terms need fewer features.
        """
        n = col("n")
        residual = col("residual")
        features = _feature_columns(terms)
        groups = examples.groupBy(*features).agg(
            count(target).alias("n"), F.sum(target).alias("residual")
        )
        groups = materialize(groups)
        mean = groups.agg(try_divide(F.sum(residual), F.sum(n))).first()[0] or 0.0
        groups = groups.withColumn("residual", residual - n * mean)
        effects = []
        for index, term in enumerate(terms):
            if _feature_columns(terms[index:]) != features:
                features = _feature_columns(terms[index:])
                groups = materialize(
                    groups.groupBy(*features).agg(*sums("n", "residual"))
                )
            fitted = groups.groupBy(*term.keys).agg(
                (F.sum(residual) / (F.sum(n) + term.prior_rows)).alias("effect")
            )
            effects.append(write_table(fitted, f"{path}/term-{index}"))
            groups = null_safe_join(groups, effects[-1], term.keys)
            groups = groups.withColumn("residual", residual - n * col("effect")).drop(
                "effect"
            )
        (Location(examples.sparkSession, path) / _METADATA_FILE).create_json(
            {"mean": mean, "terms": len(terms)}
        )
        return cls(mean, tuple(effects))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EffectsModel:
        metadata = (Location(spark, path) / _METADATA_FILE).read_json()
        effects = (
            spark.read.parquet(f"{path}/term-{index}")
            for index in range(metadata["terms"])
        )
        return cls(metadata["mean"], tuple(effects))

    def predict(self, records: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction, which is never null, as column `output_col`."""
        if not all(map(is_broadcast_by_spark, self.effects)):
            # Hot key detection rescans the records, which may be expensive to parse.
            records = materialize(records)
        scored = records.withColumn(output_col, lit(self.mean))
        for table in self.effects:
            joined = salted_lookup(
                scored, table, table.drop("effect").columns, "left", probe=records
            )
            scored = joined.withColumn(
                output_col, col(output_col) + zeroifnull("effect")
            ).drop("effect")
        return scored


def _feature_columns(terms: Sequence[Term]) -> list[str]:
    return sorted({key for term in terms for key in term.keys})
