"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row.

    The optimizer may copy a column's expression into the filters and lambdas
    that use it, where it would run again for every array element. A lambda
    variable cannot be copied.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
