"""The most frequent keys of a table of counts, as a bounded read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counts are told apart by this many steps per doubling.
STEPS = 32


def most_frequent(counts: DataFrame, size: int, count: str = "n") -> DataFrame:
    """Rows with the highest counts: at most ``size`` of them, whole steps of
    about equal counts at a time.

    The lowest step that still fits is found from the number of rows in each
    step, a table of at most 64 * STEPS rows, so what reaches the driver when
    the result is collected doesn't depend on the number of tasks. ``counts``
    is read twice and should be a saved table."""
    step = F.floor(F.log2(F.col(count).cast("double")) * STEPS)
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("rows")).collect()
    held, lowest = 0, None
    for row in sorted(steps, key=lambda r: -r["step"]):
        held += row["rows"]
        if held > size:
            break
        lowest = row["step"]
    return counts.where(step >= lowest) if lowest is not None else counts.limit(0)
