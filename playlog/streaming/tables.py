"""Exactly-once tables fed from ``foreachBatch``.

Plain Parquet has no MERGE, so streaming results are kept in two forms that
replay safely:

* a **changelog**: every micro-batch writes its changed rows into its own
  ``batch_id=N`` partition with dynamic partition overwrite. Replaying batch
  N after a failure rewrites exactly that partition, so nothing is counted
  twice. The current table is the newest row per key, read with a
  ``max_by`` aggregate (a partial aggregate, so a hot key is reduced in every
  task first).
* a **versioned snapshot**: batch N reads the newest committed version older
  than N and writes version N next to it; a version counts once Spark's
  committer has written its ``_SUCCESS`` marker. Replaying batch N rebuilds
  version N from the same input. A table **in parts** is such a snapshot of
  which a version holds only the parts that changed; every ``WHOLE_EVERY``-th
  version holds all of them, so a reader looks no further back than that.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively remove ``path``; callers pass only folders they wrote."""
    fs, hadoop_path = _fs(spark, path)
    fs.delete(hadoop_path, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = _fs(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hadoop_path))


def require_progress(spark: SparkSession, table_path: str, checkpoint: str) -> None:
    """Raise an error unless the checkpoint holds the progress of a stream."""
    if not list_children(spark, f"{checkpoint}/offsets"):
        raise RuntimeError(f"{table_path} holds results of a stream whose progress is not in {checkpoint}")


def changelog_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each micro-batch's rows, after
    ``transform``, to the changelog at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        (
            rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The newest row per key of a changelog: ``keys`` plus ``columns``."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    log = spark.read.parquet(path)
    newest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(BATCH)).alias("_row")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])


VERSION_PREFIX = "v="


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    versions = []
    for name in list_children(spark, path):
        if name.startswith(VERSION_PREFIX) and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            versions.append(int(name[len(VERSION_PREFIX) :]))
    return sorted(versions)


def version_path(path: str, version: int) -> str:
    return f"{path}/{VERSION_PREFIX}{version:012d}"


def write_snapshot(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(path, version))


WHOLE_EVERY = 50
PART = "part"


def current_parts(spark: SparkSession, path: str, before: int | None = None) -> dict[int, str]:
    """The folder with the newest rows of each part of a table in parts, as of
    the versions below ``before`` when given."""
    versions = [v for v in committed_versions(spark, path) if before is None or v < before]
    if not versions:
        raise FileNotFoundError(f"no committed version below {path}")
    whole = max((v for v in versions if v % WHOLE_EVERY == 0), default=0)
    newest = {}
    for version in versions:
        if version >= whole:
            folder = version_path(path, version)
            children = list_children(spark, folder)
            if any(n.endswith(".parquet") for n in children):
                raise RuntimeError(f"{folder} isn't in parts: create the table anew from its rows")
            names = [n for n in children if n.startswith(f"{PART}=")]
            newest |= {int(n[len(PART) + 1 :]): f"{folder}/{n}" for n in names}
    return newest


def write_parts(df: DataFrame, path: str, version: int) -> None:
    """Write the rows of every changed part, numbered by the column ``part``.
    Rows of one part are brought together first, in several tasks if many."""
    (
        df.hint("rebalance", PART)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PART)
        .parquet(version_path(path, version))
    )


def superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of a table in parts that no reader needs any more: the versions
    before the last whole one, once a newer version follows it. Whoever runs the
    table can remove them; jobs remove only what they wrote themselves."""
    versions = committed_versions(spark, path)
    whole = max((v for v in versions[:-1] if v % WHOLE_EVERY == 0), default=0)
    return [version_path(path, v) for v in versions if v < whole]
