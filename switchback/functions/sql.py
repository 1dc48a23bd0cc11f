"""Helpers for writing expressions as Spark SQL strings.

A SQL string needs a single JVM call, whereas building the same expression with `Column` operators takes several
calls per operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def column(expression: Expression) -> Column:
    """Convert a SQL string to a `Column`. An existing `Column` is returned unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def alias_columns(**expressions: Expression) -> list[Column]:
    """Alias each expression with its keyword name, for use in `select` or `agg`."""
    return [
        (
            F.expr(f"{expression} AS {name}")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def double(value: float) -> str:
    """Format `value` as a DOUBLE literal. Spark SQL would parse a bare `0.8` as a DECIMAL."""
    return f"DOUBLE('{float(value)!r}')"


def evaluate_once(expression: Expression) -> Column:
    """Wrap an expensive expression so that Spark doesn't inline it into each downstream filter."""
    return F.explode(F.array(column(expression)))
