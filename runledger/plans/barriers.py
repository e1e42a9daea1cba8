"""Optimizer barriers that prevent expensive expressions from being evaluated more than once."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(expr: Column) -> Column:
    """Wrap `expr`, without changing its value, so it can be added as a column and filtered on without re-evaluation.

    Predicate pushdown moves a filter below a projection by duplicating each expression the filter references.
    The filter cannot be pushed below a generator.
    """
    return explode(array(expr))
