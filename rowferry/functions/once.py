"""Prevent Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def compute_once(expr: Column) -> Column:
    """Wrap `expr` in a single-row generator, for use as a top-level column in a `select`.

    Spark would otherwise inline the expression into every downstream filter that references it.
    """
    return F.explode(F.array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(expr)`, evaluating `expr` only once.

    Spark would otherwise re-evaluate the expression at every reference and, inside a lambda, for
    every array element.
    """
    return F.transform(F.array(expr), lambda x: body(x))[0]
