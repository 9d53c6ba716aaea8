"""An optimiser barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, however often its column is referenced downstream.

    Predicate pushdown inlines the full definition of every column in a filter. Spark cannot inline generator
    output, so the expression is wrapped in a generator. A projection can contain only one such column.
    """
    return F.explode_outer(F.array(expr))
