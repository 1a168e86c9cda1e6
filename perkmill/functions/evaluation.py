"""Helpers that prevent Spark from re-evaluating expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, even if downstream filters reference it.

    Predicate pushdown inlines projected expressions into filters. Spark cannot push a filter below
    the generator whose output it uses, so exploding a single-element array acts as a barrier.
    """
    return F.explode(F.array(expr))
