"""Column expressions for numeric arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    array_size,
    exp,
    expr,
    lit,
    zip_with,
)


def vector_sum(column: str, width: int) -> Column:
    """Aggregate arrays of length ``width`` into their element-wise sum, as doubles."""
    return expr(
        f"array({', '.join(f'sum({column}[{position}])' for position in range(width))})"
    )


def _repeat_scalar(values: Column, scalar: Column) -> Column:
    """Repeat ``scalar`` to the length of ``values``. Inside a lambda, Spark would re-evaluate it for every element."""
    return array_repeat(scalar, array_size(values))


def divide_by_scalar(values: Column, divisor: Column) -> Column:
    """Divide each element by ``divisor``."""
    return zip_with(
        values,
        _repeat_scalar(values, divisor),
        lambda value, denominator: value / denominator,
    )


def softmax(logits: Column) -> Column:
    """Convert logits to class probabilities, subtracting the maximum logit for numerical stability."""
    exp_logits = zip_with(
        logits,
        _repeat_scalar(logits, array_max(logits)),
        lambda x, x_max: exp(x - x_max),
    )
    return divide_by_scalar(
        exp_logits, aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x)
    )


def predicted_class(logits: Column) -> Column:
    """Return the 0-based argmax of the logits, breaking ties by lowest index."""
    return array_position(logits, array_max(logits)) - 1
