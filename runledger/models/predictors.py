"""Models for messages not yet stored: a reject risk model for unusable values and a surrogate that predicts values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, lower, trim, when

from runledger.functions.text import is_non_empty
from runledger.ingest.parsing import parse_messages
from runledger.ingest.validation import LOWER_BOUND, UPPER_BOUND
from runledger.models.effects import EffectsModel, Term
from runledger.schema import CELL_METRIC, POSITION

_RISK_FEATURES = ("tool", "tool_version", "metric")

# Rejects are rare, so finer-grained groups need more examples for a reliable rate and get stronger shrinkage.
_RISK_TERMS = (
    Term(("tool",), prior_rows=2),
    Term(("metric",), prior_rows=20),
    Term(("tool", "tool_version"), prior_rows=50),
    Term(_RISK_FEATURES, prior_rows=200),
)

# Between-cell variance far exceeds within-cell variance, so even a single result needs little shrinkage.
_SURROGATE_TERMS = (
    Term(("metric_key",), prior_rows=0.01),
    Term(("cell_name_key", "metric_key"), prior_rows=0.05),
    Term(("metric_key", "tool_key"), prior_rows=50),
    Term(("metric_key", "tool_key", "tool_version"), prior_rows=200),
)


def _is_usable() -> Column:
    return coalesce(
        (col("value") > LOWER_BOUND) & (col("value") < UPPER_BOUND), lit(False)
    )


def _label() -> Column:
    return (~_is_usable()).cast("int").alias("label")


def fit_reject_risk(
    records: DataFrame, dead_letters: DataFrame, path: str
) -> EffectsModel:
    """Fit and save a model of the probability that a value is unusable, given its tool, release and metric."""
    rejected = (
        dead_letters.select(*POSITION, "original_record")
        .distinct()
        .select("original_record.*")
    )
    examples = records.select(*_RISK_FEATURES, _label()).union(
        rejected.select(*_RISK_FEATURES, _label())
    )
    return EffectsModel.fit(examples, "label", _RISK_TERMS, path)


def score_reject_risk(model: EffectsModel, messages: DataFrame) -> DataFrame:
    """Return each message's predicted `risk` and its true `label`, which is 1 if the value is unusable."""
    records = parse_messages(messages, [*_RISK_FEATURES, "value"]).select(
        *POSITION, *_RISK_FEATURES, _label()
    )
    risk = least(greatest("estimate", lit(0.0)), lit(1.0))
    return model.predict(records, "estimate").select(
        *POSITION, "label", risk.alias("risk")
    )


def _with_normalized_keys(records: DataFrame) -> DataFrame:
    """Add trimmed, lowercase key columns so that names differing only in case or padding share the same effects."""
    return records.withColumns(
        {f"{name}_key": lower(trim(name)) for name in ("cell_name", "metric", "tool")}
    )


def fit_surrogate(records: DataFrame, path: str) -> EffectsModel:
    """Fit and save a model of each value as a baseline per cell and metric plus tool and release offsets."""
    return EffectsModel.fit(
        _with_normalized_keys(records), "value", _SURROGATE_TERMS, path
    )


def predict_results(model: EffectsModel, messages: DataFrame) -> DataFrame:
    """Return the `predicted` value, and the `observed` value if usable, for each message with a cell and metric."""
    fields = [*CELL_METRIC, "tool", "tool_version", "value"]
    records = parse_messages(messages, fields).select(*POSITION, *fields)
    normalized = _with_normalized_keys(
        records.filter(is_non_empty("cell_name") & is_non_empty("metric"))
    )
    observed = when(_is_usable(), col("value")).alias("observed")
    return model.predict(normalized, "predicted").select(
        *POSITION, *CELL_METRIC, observed, "predicted"
    )
