"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expression for `withColumn` so that downstream operators do not recompute it.

    Predicate pushdown inlines a projected column's expression into every filter pushed past it.
    The optimizer does not inline through a generator, even one that yields a single row.
    """
    return F.explode(F.array(expr))
