"""Sum aggregates that return 0 instead of null for empty or all-null input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows where ``condition`` is true."""
    return total(F.when(condition, F.col(value) if isinstance(value, str) else value))
