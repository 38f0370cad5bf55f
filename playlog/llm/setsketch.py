"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. Its sketch has REGISTERS small
integers: register i holds the truncated logarithm of the smallest of
exponentially distributed values that the set's elements draw for it. Sketches
merge by the larger register, and two sets agree in a register with about
their Jaccard similarity, so groups of registers serve as keys of candidate
buckets. Inside a bucket the similarity of two sketches is estimated by
maximum likelihood from how many registers are larger, smaller and equal, and
what may reach the threshold is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.operators.components import connected_components
from playlog.llm.groups import by_key, crowded_buckets, runs
from playlog.session import saved
from playlog.llm.words import mix, slices, word_fingerprints

REGISTERS = 252
BAND = 7
BAND_SHIFT = 56
BASE = 1.125
# A register value v stands for a smallest draw in (BASE**-v, BASE**(1-v)] * TOP.
TOP = 64.0
# Draws are followed until a register without one is improbable.
REACH = np.log(REGISTERS) + 6.0
# Standard deviations of the estimate by which a pair may fall short of the
# threshold and still be compared on its full sets, or exceed it to be taken
# as a sure link when choosing which links to confirm.
MARGIN = 3.0
# Sketches that are compared with as many others in one task.
CHUNK = 1024
# In buckets of up to this many sets and one, all pairs that may be linked are
# confirmed. What larger ones leave open is settled where the texts around a
# group are brought together.
FIRST = 3
# Bands whose buckets are searched first. Most groups of copies are found there;
# the other bands only tell which groups are still to be compared.
FIRST_BANDS = 4
HEAD = 48


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct fingerprints of its ``width``-word
    shingles; a shorter text is one shingle; without words the set is empty."""
    words, bounds, _, _ = word_fingerprints(texts)
    rolled = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        with np.errstate(over="ignore"):
            rolled[: len(words) - k] += words[k:] * np.uint64(2 * k + 3)
            rolled = rolled * np.uint64(0x9E3779B97F4A7C15 | 1) if k + 1 < width else rolled
    rolled = mix(rolled)
    for i in range(len(bounds) - 1):
        first, end = bounds[i], bounds[i + 1]
        if end - first >= width:
            yield np.unique(rolled[first : end - width + 1])
        elif end > first:
            with np.errstate(over="ignore"):
                part = words[first:end] * (np.arange(end - first, dtype=np.uint64) * np.uint64(2) + np.uint64(3))
                yield mix(np.array([part.sum(dtype=np.uint64) + np.uint64(end - first)], dtype=np.uint64))
        else:
            yield words[:0]


def sketches(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The registers (uint8, one row per set) of sets that lie one after
    another in ``elements``."""
    n = len(bounds) - 1
    sizes = np.diff(bounds)
    smallest = np.full(n * REGISTERS, np.inf)
    owner = np.repeat(np.arange(n), sizes)
    limit = np.repeat(REACH / np.maximum(sizes, 1), sizes)
    at = np.zeros(len(elements))
    state = elements
    while len(state):
        # Every element runs a Poisson process of rate REGISTERS whose points
        # fall on registers at random, so each register sees rate 1.
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        share = (state >> np.uint64(11)).astype(np.float64) * 2.0**-53
        near = share <= (limit - at) * REGISTERS  # a draw is at least share / REGISTERS
        state, owner, limit = state[near], owner[near], limit[near]
        at = at[near] - np.log1p(-share[near]) / REGISTERS
        near = at <= limit
        state, owner, limit, at = state[near], owner[near], limit[near], at[near]
        register = (mix(state ^ np.uint64(0xD1B54A32D192ED03)) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(smallest, owner * REGISTERS + register, at)
    values = np.floor(1.0 - np.log(smallest / TOP) / np.log(BASE))
    return np.clip(values, 0, 255).astype(np.uint8).reshape(n, REGISTERS)


def _ruled_out(x: np.ndarray) -> np.ndarray:
    return -np.log1p(-np.clip(x, 0.0, 1.0) * (BASE - 1.0) / BASE) / np.log(BASE)


_GRID = np.linspace(0.0, 1.0, 101)


def estimate_jaccard(larger: np.ndarray, smaller: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarities of pairs of sets of known sizes,
    from the numbers of registers in which a's is larger and smaller."""
    u = (size_a / (size_a + size_b))[:, None]
    v = 1.0 - u
    most = np.minimum(u / v, v / u)
    j = _GRID[None, :] * most
    up, down = _ruled_out(u - v * j), _ruled_out(v - u * j)
    tiny = 1e-12
    fit = (
        larger[:, None] * np.log(up + tiny)
        + smaller[:, None] * np.log(down + tiny)
        + (REGISTERS - larger - smaller)[:, None] * np.log(np.maximum(1.0 - up - down, tiny))
    )
    best = fit.argmax(axis=1)
    return j[np.arange(len(j)), best]


_SPREAD_FACTOR = MARGIN / np.sqrt(REGISTERS)


def _compare(sketch_a: np.ndarray, sketch_b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float) -> np.ndarray:
    """Estimated similarities of pairs; 0 where they are surely below ``least``."""
    estimate = np.zeros(len(size_a))
    larger = np.count_nonzero(sketch_a > sketch_b, axis=1)
    smaller = np.count_nonzero(sketch_a < sketch_b, axis=1)
    # Registers agree at least as often as elements are shared.
    near = (REGISTERS - larger - smaller >= REGISTERS * (least - 0.05)) & (
        np.minimum(size_a, size_b) >= least * np.maximum(size_a, size_b)
    )
    if near.any():
        estimate[near] = estimate_jaccard(larger[near], smaller[near], size_a[near], size_b[near])
    return estimate


def _choose(sizes: np.ndarray, prints: np.ndarray, threshold: float) -> tuple[list[int], list[int]]:
    """Pairs of one bucket that settle its links once confirmed.

    A document is paired with one document of each further group that it is
    surely linked to. In a large bucket it is paired with the most similar
    document that it may be linked to only if there is no sure one; in a small
    one with all."""
    spread = _SPREAD_FACTOR * np.sqrt(threshold * (1 - threshold))
    small = len(sizes) <= FIRST + 1
    group = np.arange(len(sizes))
    sure_pairs, maybe_pairs = [], []
    for i in range(1, len(sizes)):
        # The bucket's first documents join most others, which then needn't be
        # compared one by one.
        for begin, end in ((0, min(i, HEAD)), (HEAD, i)):
            others = begin + np.flatnonzero(group[begin:end] != group[i])
            if not len(others):
                continue
            j = _compare(prints[others], prints[i], sizes[others], np.full(len(others), sizes[i]), threshold - spread)
            sure = others[j >= threshold + spread]
            groups, places = np.unique(group[sure], return_index=True)
            sure_pairs += [(k, i) for k in sure[places].tolist()]
            maybe = np.flatnonzero((j >= threshold - spread) & (j < threshold + spread))
            if small:
                maybe_pairs += [(k, i) for k in others[maybe].tolist()]
            elif len(maybe) and not len(sure):
                maybe_pairs.append((int(others[maybe[j[maybe].argmax()]]), i))
            group[np.isin(group, groups)] = group[i]
    pairs = sure_pairs + [(a, b) for a, b in maybe_pairs if group[a] != group[b]]
    return [a for a, _ in pairs], [b for _, b in pairs]


def _shared(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many elements one sorted set has in common with each of others."""
    values = np.concatenate(others)
    at = np.minimum(np.searchsorted(one, values), len(one) - 1)
    return np.add.reduceat((one[at] == values).astype(np.int64), np.cumsum([0, *map(len, others[:-1])]))


def _settled(width: int, percent: int):
    """Links between the visitors and the residents of a cell that aren't in one
    group yet, found by comparing the full sets of all that the sketches don't
    rule out."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    threshold = percent / 100
    least = threshold - _SPREAD_FACTOR * np.sqrt(threshold * (1 - threshold))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in runs(batches, "main", "cell"):
            ids = table.column("doc_id").to_numpy()
            sizes = table.column("n_shingles").to_numpy()
            group = table.column("component_id").to_numpy().copy()
            outside, resident, visitor = (table.column(c).to_numpy() for c in ("outside", "resident", "visitor"))
            prints = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint8).reshape(-1, REGISTERS)
            found = []
            for at, end in zip(bounds[:-1], bounds[1:], strict=True):
                sets: list[np.ndarray] = []
                here = at + np.flatnonzero(resident[at:end])
                for i in at + np.flatnonzero(visitor[at:end]):
                    # Two documents outside the main group visit each other; one visit is enough.
                    others = here[(group[here] != group[i]) & (~outside[here] | (ids[here] < ids[i]))]
                    near = _compare(prints[others], prints[i], sizes[others], np.full(len(others), sizes[i]), least) >= least
                    others = others[near]
                    if not len(others):
                        continue
                    sets = sets or list(shingle_sets(table.column("text").slice(at, end - at), width))
                    shared = _shared(sets[i - at], [sets[k - at] for k in others])
                    linked = others[100 * shared >= percent * (sizes[others] + sizes[i] - shared)]
                    groups, firsts = np.unique(group[linked], return_index=True)
                    found += [(ids[i], ids[k]) for k in linked[firsts]]
                    group[at:end][np.isin(group[at:end], groups)] = group[i]
            yield pa.RecordBatch.from_pylist([{"a": min(x), "b": max(x)} for x in found], schema=schema)

    return work


def _candidates(threshold: float):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in runs(batches, "bucket", "chunk"):
            ids = table.column("doc_id").to_numpy()
            sizes = table.column("n_shingles").to_numpy().astype(np.float64)
            prints = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint8).reshape(-1, REGISTERS)
            lengths = np.diff(bounds)
            pairs = bounds[:-1][lengths == 2]
            least = threshold - _SPREAD_FACTOR * np.sqrt(threshold * (1 - threshold))
            near = _compare(prints[pairs], prints[pairs + 1], sizes[pairs], sizes[pairs + 1], least) >= least
            first, second = [ids[pairs[near]]], [ids[pairs[near] + 1]]
            for at, n in zip(bounds[:-1][lengths > 2], lengths[lengths > 2], strict=True):
                order = at + np.argsort(ids[at : at + n], kind="stable")
                a, b = _choose(sizes[order], prints[order], threshold)
                first.append(ids[order[a]])
                second.append(ids[order[b]])
            a, b = np.concatenate(first), np.concatenate(second)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], schema=schema)

    return work


def _sketched(width: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("sketch", pa.binary())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(shingle_sets(part.column("text"), width))
                bounds = np.cumsum([0, *(len(s) for s in sets)])
                prints = sketches(np.concatenate(sets), bounds)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.diff(bounds), pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.array([row.tobytes() for row in prints], pa.binary()),
                    ],
                    schema=schema,
                )

    return work


def _confirmed(width: int, percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a", 1 << 22):
                keep = []
                for x, y in zip(shingle_sets(part.column("text_a"), width), shingle_sets(part.column("text_b"), width), strict=True):
                    both = np.concatenate([x, y])
                    both.sort()
                    shared = int((both[1:] == both[:-1]).sum())
                    keep.append(100 * shared >= percent * (len(both) - shared))
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], schema=schema).filter(pa.array(keep, pa.bool_()))

    return work


def _meetings(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """Documents to be compared around each group that meets others in a bucket.

    The group with most documents in a bucket is its main one. Returns a row per
    document of a ``main`` group and per document ``outside`` it that shares a
    bucket with it, however many buckets they share."""
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    labelled = saved(
        buckets.select("bucket", "doc_id").join(groups, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id")),
        "labelled",
    )
    # One row per group in a bucket: a large group of copies is summed up before
    # anything is joined.
    shares = labelled.groupBy("bucket", "component_id").agg(F.count("*").alias("n"))
    main = (
        shares.groupBy("bucket")
        .agg(F.max_by("component_id", F.struct("n", F.bitwise_not("component_id"))).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1")
        .drop("groups")
    )
    others = shares.join(main, "bucket").where("component_id != main").drop("n")
    outside = saved(labelled.join(others, ["bucket", "component_id"]).select("main", "doc_id", "component_id").distinct(), "outside")
    inside = (
        labelled.select("doc_id", "component_id")
        .distinct()
        .join(outside.select(F.col("main").alias("component_id")).distinct(), "component_id")
        .select(F.col("component_id").alias("main"), "doc_id", "component_id")
    )
    return inside.withColumn("outside", F.lit(False)).unionByName(outside.withColumn("outside", F.lit(True)))


def _cells(meetings: DataFrame) -> DataFrame:
    """Deal the documents around each main group into cells of about CHUNK
    residents and as many visitors, so that each document outside the group
    visits every other one in some cell."""
    counts = meetings.groupBy("main").agg(
        F.ceil(F.count("*") / CHUNK).alias("chunks"), F.ceil(F.count_if("outside") / CHUNK).alias("parts")
    )
    chunk, part = F.pmod(F.xxhash64("doc_id"), "chunks"), F.pmod(F.xxhash64("doc_id", F.lit(1)), "parts")
    lives = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.col("chunk") * F.col("parts") + p)
    visits = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: c * F.col("parts") + F.col("part"))
    return (
        meetings.join(counts, "main")
        .withColumns({"chunk": chunk, "part": part})
        .withColumn("cell", F.explode(F.when(F.col("outside"), F.array_union(lives, visits)).otherwise(lives)))
        .withColumn("resident", F.floor(F.col("cell") / F.col("parts")) == F.col("chunk"))
        .withColumn("visitor", F.col("outside") & (F.col("cell") % F.col("parts") == F.col("part")))
    )


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at
    least ``percent`` / 100.

    ``documents`` needs ``doc_id`` (long, not null) and ``text``; further
    columns are ignored. Returns one row per document: ``doc_id``,
    ``n_shingles`` (size of its set), ``component_id`` (smallest doc_id
    reachable by links, itself included) and ``kept`` (whether that is its
    own). A null, empty or blank text has an empty set and is linked with
    nothing; a text of fewer words than a shingle is one shingle. An empty
    table gives an empty result.

    Equal sets are grouped by digest first, so exact copies cost one
    comparison however many there are. The sets that remain are dealt into
    buckets by groups of registers. A first round links documents in the buckets
    of a few bands, in parts of at most about CHUNK sets that share the bucket's
    smallest documents. The other buckets only tell which documents meet a group
    that they aren't linked with. These are compared with that group's documents
    on their full sets, once for all buckets they share. So a group of copies
    costs in proportion to its size, and no part of it falls to a single task.
    """
    threshold = percent / 100
    texts = documents.select("doc_id", "text")
    every = saved(
        texts.mapInArrow(_sketched(shingle_words), "doc_id long, n_shingles long, digest binary, sketch binary"),
        "sketches",
    )
    filled = every.where("n_shingles > 0")
    owners = filled.groupBy("digest").agg(F.min("doc_id").alias("owner"))
    members = saved(filled.select("doc_id", "digest").join(owners, "digest").select("doc_id", "owner"), "members")
    distinct = filled.join(members.where("doc_id = owner").select("doc_id"), "doc_id", "left_semi")

    # A bucket's number starts with its band's, so that of buckets with the same
    # members the one of the earliest band stays.
    bands = [
        F.xxhash64(F.substring("sketch", k * BAND + 1, BAND)).bitwiseAND((1 << BAND_SHIFT) - 1) + F.lit(k << BAND_SHIFT)
        for k in range(REGISTERS // BAND)
    ]
    crowded = (
        crowded_buckets(distinct.select("doc_id", F.explode(F.array(*bands)).alias("bucket")))
        .withColumn("place", F.row_number().over(Window.partitionBy("bucket").orderBy("doc_id")))
        .select("bucket", "doc_id", "place", "n", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks"))
    )
    crowded = saved(crowded, "buckets")
    prints = every.select("doc_id", "n_shingles", "sketch")
    whole = F.sequence(F.lit(0), F.col("chunks") - 1)

    own = F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int")
    band = F.shiftright("bucket", BAND_SHIFT)

    dealt = crowded.where(band < FIRST_BANDS).withColumn("chunk", F.explode(F.when(F.col("place") <= 16, whole).otherwise(F.array(own))))
    sketched = dealt.join(prints, "doc_id").select("bucket", "chunk", "doc_id", "n_shingles", "sketch")
    pairs = saved(by_key(sketched, "bucket", "chunk").mapInArrow(_candidates(threshold), "a long, b long").distinct(), "pairs")
    with_texts = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    links = saved(with_texts.mapInArrow(_confirmed(shingle_words, percent), "a long, b long"), "confirmed")

    meetings = _meetings(crowded.where((band >= FIRST_BANDS) | (F.col("n") > FIRST + 1)), links)
    rest = (
        _cells(meetings)
        .join(prints, "doc_id")
        .join(texts, "doc_id")
        .select("main", "cell", "doc_id", "component_id", "outside", "resident", "visitor", "n_shingles", "sketch", "text")
    )
    more = by_key(rest, "main", "cell").mapInArrow(_settled(shingle_words, percent), "a long, b long")
    groups = connected_components(links.unionByName(more))

    labels = members.join(groups.withColumnRenamed("node", "owner"), "owner", "left").select(
        "doc_id", F.coalesce("component_id", "owner").alias("component_id")
    )
    return (
        every.select("doc_id", "n_shingles")
        .join(labels, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.col("component_id") == F.col("doc_id"))
    )
