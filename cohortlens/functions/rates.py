"""Rate arithmetic that never raises on an empty denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_rate(num: Column, den: Column, empty: float | None = 0.0) -> Column:
    """``num / den`` as a double; ``empty`` (0.0 by default) when ``den`` is 0."""
    value = F.try_divide(num.cast("double"), den.cast("double"))
    return value if empty is None else F.coalesce(value, F.lit(float(empty)))


def binary_label(label: Column) -> Column:
    """1 or 0 for the two valid outcome values, NULL for anything else."""
    return F.when(label.isin(0, 1), label.cast("int"))
