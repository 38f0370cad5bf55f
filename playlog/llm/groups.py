"""Runs of equal keys in sorted partitions, for ``mapInArrow``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def by_key(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with each combination of ``keys`` in one partition, sorted."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def crowded_buckets(rows: DataFrame) -> DataFrame:
    """Buckets with at least two members, from rows of ``doc_id, bucket``.

    Of buckets with the same members one stays. Adds ``n``, the bucket's size.
    """
    bucket, alike = Window.partitionBy("bucket"), Window.partitionBy("signature")
    return (
        rows.withColumn("n", F.count("*").over(bucket))
        .where("n > 1")
        .withColumn("signature", F.sum(F.xxhash64("doc_id") % (1 << 40)).over(bucket))
        .withColumn("least", F.min("bucket").over(alike))
        .where("bucket = least")
        .select("bucket", "doc_id", "n")
    )


def runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole runs of equal ``keys`` with the bounds of the runs.

    Many small runs come in one table, so callers can work on them at once; a
    run is never split."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        first, final = (tuple(batch.column(k)[i].as_py() for k in keys) for i in (0, batch.num_rows - 1))
        if first == final:
            if held and last != first:
                yield _bounded(held, keys)
                held = []
            held.append(batch)
        else:
            changes = _changes(batch, keys)
            # What precedes the batch's last run completes everything held.
            cut = int(changes[-1])
            yield _bounded([*held, batch.slice(0, cut)], keys)
            held = [batch.slice(cut)]
        last = final
    if held:
        yield _bounded(held, keys)


def _changes(rows: pa.RecordBatch | pa.Table, keys: tuple[str, ...]) -> np.ndarray:
    new = np.zeros(rows.num_rows, dtype=bool)
    new[0] = True
    for k in keys:
        values = rows.column(k).to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _bounded(batches: list[pa.RecordBatch], keys: tuple[str, ...]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    return table, np.append(_changes(table, keys), table.num_rows)
