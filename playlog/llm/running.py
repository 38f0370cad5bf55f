"""Running totals over a whole table in a given order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.session import saved


def with_running_total(df: DataFrame, order: list[str], value: str, total: str) -> DataFrame:
    """Add ``total``, the sum of ``value`` over all rows before a row.

    Tasks hold ranges of the order and sum on their own; only one sum per task
    is then added up, so no task holds more than its range."""
    names = df.columns

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            values = batch.column(value).to_numpy()
            before = held + np.cumsum(values) - values
            held += int(values.sum())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(before), pa.array(np.full(batch.num_rows, part))], names=[*names, "_within", "_part"]
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    summed = saved(ranged.mapInArrow(work, f"{fields}, _within long, _part long"), "running-total", compression="zstd")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = summed.groupBy("_part").agg(F.sum(value).alias("_sum"))
    parts = parts.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    # One row per task that wrote the table.
    return summed.join(F.broadcast(parts), "_part").withColumn(total, F.col("_before") + F.col("_within")).select(*names, total)
