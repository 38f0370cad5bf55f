"""Nearest neighbours and near copies among embeddings, by cross-polytope
hashing with several probes per table and exact comparison of candidates."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.operators.components import connected_components
from playlog.llm.groups import by_key, crowded_buckets, runs
from playlog.llm.polytope import matrix, nearest_axes, padded, rotate, rotations
from playlog.session import saved

# Vectors compared with one another in one piece of work.
CHUNK = 4096

# Search: every vector lies in one bucket of each table, a query looks into the
# buckets of its nearest axes. Sets recall against the share that is compared.
SEARCH_TABLES, SEARCH_PROBES = 16, 8

# Near copies: the chance that two vectors at the threshold share one of their
# two nearest axes after one rotation, and the share of links that may be missed.
SHARED_AXIS, MISSED = 0.8, 1e-3


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that can be compared: not null, no
    null or non-finite component, not zero."""
    e: Column = F.col("embedding")
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(e.isNotNull() & finite & F.exists(e, lambda x: x != 0))


def _by_length(vectors: DataFrame, work: Callable[[DataFrame, int, int], DataFrame]) -> DataFrame:
    """Apply ``work`` to the vectors of each length, with their number and
    length: only vectors with equally many components can be compared."""
    size = F.size("embedding")
    counts = vectors.groupBy(size.alias("length")).count().orderBy("length").collect()
    parts = [work(vectors.where(size == r["length"]), r["count"], r["length"]) for r in counts]
    return reduce(DataFrame.unionByName, parts) if parts else work(vectors, 0, 1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Per row the places of the k largest scores, ties to smaller ids."""
    for row in scores:
        if len(row) > k:
            least = np.partition(row, len(row) - k)[len(row) - k]
            near = np.flatnonzero(row >= least)
        else:
            near = np.arange(len(row))
        near = near[np.lexsort((ids[near], -row[near]))][:k]
        yield near[row[near] > -np.inf]


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, seed: int = 11) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors``: ``vec_id`` (long, unique) and ``embedding`` (array of float or
    double); ``queries`` is the condition that picks the queries among them. A
    vector is no neighbour of itself. Hashing looks at directions, so recall is
    meant for vectors of about equal length. A query that finds fewer than
    ``k`` is compared with all vectors of its length. Returns ``query_id, rank, vec_id,
    score``, nearest first and ties to the smaller vec_id; vectors that can't be
    compared (see ``usable``) take no part, and vectors of different lengths
    aren't compared with each other.

    Buckets of any size are compared in parts; what leaves a part is the k best
    of each query.
    """
    good = saved(usable(vectors), "vectors")
    return _by_length(good, lambda part, count, length: _nearest(part, count, length, queries, k, seed))


def _nearest(good: DataFrame, count: int, length: int, queries: Column, k: int, seed: int) -> DataFrame:
    """The neighbours among ``count`` vectors of one length."""
    signs = rotations(length, SEARCH_TABLES, seed)
    axes = 2 * padded(length)
    parts = max(1, math.ceil(count / axes / CHUNK * 2))

    def dealt(tables: int, probes: int, is_query: bool):
        names = ["bucket", "part", "is_query", "vec_id", "embedding"]

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = _unit(matrix(batch.column("embedding"))) if batch.num_rows else np.zeros((0, length))
                for table in range(tables):
                    near = nearest_axes(rotate(x, signs[table]), probes)
                    for probe, part in itertools.product(range(probes), range(parts if is_query else 1)):
                        own = np.full(len(x), part) if is_query else batch.column("vec_id").to_numpy() % parts
                        columns = [pa.array(table * axes + near[:, probe]), pa.array(own), pa.array(np.full(len(x), is_query))]
                        yield pa.RecordBatch.from_arrays([*columns, batch.column("vec_id"), batch.column("embedding")], names=names)

        return work

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in runs(batches, "bucket", "part"):
            ids, asks = table.column("vec_id").to_numpy(), table.column("is_query").to_numpy()
            x = matrix(table.column("embedding").combine_chunks())
            found = []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                ask, have = a + np.flatnonzero(asks[a:b]), a + np.flatnonzero(~asks[a:b])
                for some in np.array_split(ask, math.ceil(len(ask) * max(len(have), 1) / (1 << 22)) or 1):
                    # The sum of products of each pair in a fixed order, so that equal pairs score alike anywhere.
                    scores = np.einsum("ik,jk->ij", x[some], x[have])
                    scores[ids[some][:, None] == ids[have][None, :]] = -np.inf
                    for q, row, near in zip(ids[some], scores, _best(scores, ids[have], k), strict=True):
                        found.append((np.full(len(near), q), ids[have][near], row[near]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])

    def search(asked: DataFrame, tables: int, probes: int) -> DataFrame:
        schema = f"bucket long, part long, is_query boolean, vec_id long, embedding {good.schema['embedding'].dataType.simpleString()}"
        rows = good.mapInArrow(dealt(tables, 1, False), schema).unionByName(asked.mapInArrow(dealt(tables, probes, True), schema))
        found = by_key(rows, "bucket", "part").mapInArrow(compared, "query_id long, vec_id long, score double")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    asked = good.where(queries)
    found = saved(search(asked, SEARCH_TABLES, min(SEARCH_PROBES, axes)), "found")
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(k, count - 1))
    short = saved(asked.join(enough, F.col("vec_id") == F.col("query_id"), "left_anti"), "short")
    if not short.isEmpty():
        found = found.join(short, F.col("query_id") == short["vec_id"], "left_anti").unionByName(search(short, 1, axes))
    return found.select("query_id", "rank", "vec_id", "score")


def _pairs_of_chunks(rows: DataFrame, key: str, size: Column) -> DataFrame:
    """Deal groups larger than CHUNK so that any two members meet in one
    ``piece``; ``own`` numbers a row's chunk."""
    chunks = F.ceil(size / CHUNK).cast("int")
    rows = rows.withColumn("chunks", chunks).withColumn("own", F.pmod(F.xxhash64("doc_id", F.lit(3)), "chunks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    return (
        rows.withColumn("other", other)
        .withColumn("piece", F.least("own", "other").cast("long") * F.col("chunks") + F.greatest("own", "other"))
        .drop("chunks", "other")
    )


def near_copies(vectors: DataFrame, cosine: float = 0.9, seed: int = 5) -> DataFrame:
    """Group vectors linked by a cosine of at least ``cosine``.

    ``vectors``: ``vec_id`` (long, unique) and ``embedding``; other columns are
    ignored. Returns one row per vector: ``vec_id``, ``n_links`` (other vectors
    linked to it directly), ``component_id`` (smallest vec_id reachable by
    links, itself included) and ``kept`` (whether that is its own). Vectors
    that can't be compared (see ``usable``) are linked with nothing.

    Equal vectors are grouped first and count with their number. The number of
    rotations whose axes make up a bucket follows the logarithm of the number
    of vectors, so that buckets stay small; the number of tables follows from
    the share of links that may be missed. Links are counted exactly within
    each group; large groups are compared in pieces, and only sums leave them.
    Vectors of different lengths aren't linked.
    """
    labels = _by_length(usable(vectors), lambda part, count, length: _labelled(part, count, length, cosine, seed))
    return (
        vectors.select("vec_id")
        .join(labels, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("component_id") == F.col("vec_id"))
    )


def _labelled(good: DataFrame, count: int, length: int, cosine: float, seed: int) -> DataFrame:
    """``vec_id, n_links, component_id`` of ``count`` vectors of one length."""
    owners = good.groupBy("embedding").agg(F.min("vec_id").alias("owner"), F.count("*").alias("copies"))
    distinct = saved(owners.select(F.col("owner").alias("doc_id"), "copies", "embedding"), "vectors")
    members = good.join(owners, "embedding").select("vec_id", "owner")

    depth = max(1, math.ceil(math.log(8 * max(count, 1)) / math.log(2 * padded(length))))
    tables = math.ceil(math.log(MISSED) / math.log(1 - SHARED_AXIS**depth))
    signs = rotations(length, tables * depth, seed)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _unit(matrix(batch.column("embedding"))) if batch.num_rows else np.zeros((0, length))
            for table in range(tables):
                near = [nearest_axes(rotate(x, signs[table * depth + i]), 2) for i in range(depth)]
                for choice in itertools.product((0, 1), repeat=depth):
                    bucket = np.full(len(x), table)
                    for axes, c in zip(near, choice, strict=True):
                        bucket = bucket * 2 * padded(length) + axes[:, c]
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bucket)], names=["doc_id", "bucket"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in runs(batches, "bucket", "piece"):
            ids, x = table.column("doc_id").to_numpy(), _unit(matrix(table.column("embedding").combine_chunks()))
            sizes = np.diff(bounds)
            two = bounds[:-1][sizes == 2]
            two = two[np.einsum("ij,ij->i", x[two], x[two + 1]) >= cosine]
            a, b = [ids[two]], [ids[two + 1]]
            for at, n in zip(bounds[:-1][sizes > 2], sizes[sizes > 2], strict=True):
                near = x[at : at + n] @ x[at : at + n].T >= cosine
                group, before = np.arange(n), None
                while before is None or (group != before).any():
                    before = group
                    group = np.array([group[row].min(initial=g) for row, g in zip(near, group, strict=True)])
                a.append(ids[at : at + n])
                b.append(ids[at + group])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in runs(batches, "component_id", "piece"):
            ids, copies, own = (table.column(c).to_numpy() for c in ("doc_id", "copies", "own"))
            x = _unit(matrix(table.column("embedding").combine_chunks()))
            links = np.zeros(len(ids), dtype=np.int64)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                near = (x[a:b] @ x[a:b].T >= cosine) & ~np.eye(b - a, dtype=bool)
                if own[a:b].min() != own[a:b].max():
                    near &= own[a:b, None] != own[None, a:b]
                links[a:b] = near @ copies[a:b]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], names=["owner", "links"])

    shared = crowded_buckets(distinct.select("doc_id", "embedding").mapInArrow(buckets, "doc_id long, bucket long"))
    pieces = _pairs_of_chunks(shared, "bucket", F.col("n")).join(distinct, "doc_id").select("bucket", "piece", "doc_id", "embedding")
    links = by_key(pieces, "bucket", "piece").mapInArrow(linked, "a long, b long").where("a != b")
    groups = saved(connected_components(links).withColumnRenamed("node", "doc_id"), "groups")

    sizes = groups.groupBy("component_id").agg(F.count("*").alias("n"))
    within = _pairs_of_chunks(groups.join(sizes, "component_id"), "component_id", F.col("n")).join(distinct, "doc_id")
    counts = (
        by_key(within.select("component_id", "piece", "own", "doc_id", "copies", "embedding"), "component_id", "piece")
        .mapInArrow(counted, "owner long, links long")
        .groupBy("owner")
        .agg(F.sum("links").alias("links"))
    )
    labels = (
        distinct.select(F.col("doc_id").alias("owner"), "copies")
        .join(counts, "owner", "left")
        .join(groups.withColumnRenamed("doc_id", "owner"), "owner", "left")
    )
    return members.join(labels, "owner").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "owner").alias("component_id"),
    )
