"""Expressions that control query optimizer behaviour."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator so that it is evaluated only once per row.

    Predicate pushdown inlines a projected expression into the filter, so an expensive parse would be
    re-evaluated for every downstream filter. Spark cannot inline a generator.
    """
    return F.explode(F.array(expr))
