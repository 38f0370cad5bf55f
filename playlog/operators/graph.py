"""Song ranking by listening flow: the stationary score of a random walk over
song-to-song transitions (PageRank with uniform teleport and uniform jumps
from songs nothing follows).

Up to a common factor the scores solve ``x = 1 + damping * inflow(x)``: jumps
from songs without successors raise all scores alike. So one step is a join of
the edges with the current values and one aggregate by song, and needs no number
from the step before. A song nothing flows into keeps the value 1 and has no row.

What a step adds to the values is the damped flow of what the step before added.
Once every song's addition shrinks at nearly the same rate from step to step, all
later ones sum up to a geometric series between two known bounds. Its middle is
taken as soon as the bounds are close enough, which halves the steps or better.

The edges are partitioned by source once and kept that way. Several steps run
as one job, whose result -- one row per song -- is saved to the shared
checkpoint folder, so that the plan stays short and a lost executor costs those
steps at most.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.approx import decode_song_key, song_key
from playlog.schema import ARTIST, TRACK
from playlog.session import checkpoint_dir

STEPS_PER_JOB = 10


def _step(edges: DataFrame, values: DataFrame, damping: float) -> DataFrame:
    """One more step of ``x = 1 + damping * inflow(x)``: node, value, added.

    The values, one row per song, are hashed; the edges needn't be sorted."""
    at_source = values.select(F.col("node").alias("src"), "value", "added").hint("shuffle_hash")
    return edges.join(at_source, "src", "left").groupBy(F.col("dst").alias("node")).agg(
        (1.0 + damping * F.sum(F.col("p") * F.coalesce("value", F.lit(1.0)))).alias("value"),
        (damping * F.sum(F.col("p") * F.coalesce("added", F.lit(0.0)))).alias("added"),
    )


def _solve(edges: DataFrame, damping: float, rel_tol: float) -> DataFrame:
    """Values (node, value) of all songs with inflow, each within ``rel_tol`` of
    its limit.

    If a step's additions are between ``low`` and ``high`` times those before,
    so are all later ones, because a step only sums up products of positive
    numbers. Apart from that, a value lacks at most the share of its limit that
    the largest addition is, because a limit is the answer to an addition of 1
    everywhere."""
    first = edges.groupBy(F.col("dst").alias("node")).agg((damping * F.sum("p")).alias("added"))
    values = first.select("node", (1.0 + F.col("added")).alias("value"), "added")
    while True:
        for _ in range(STEPS_PER_JOB - 1):
            values = _step(edges, values, damping)
        values = values.checkpoint()
        before = values.select("node", F.col("added").alias("before")).hint("shuffle_hash")
        values = _step(edges, values, damping).join(before, "node").checkpoint()
        # Additions this small change no value by more than that share.
        rate = F.when(F.greatest("added", "before") > 1e-12, F.try_divide("added", "before"))
        low, high, share, most = values.agg(F.min(rate), F.max(rate), F.max(F.col("added") / F.col("value")), F.max("added")).first()
        if most is None or most <= rel_tol:
            return values.select("node", "value")
        if high < 1:
            least, largest = low / (1 - low), high / (1 - high)
            if share * (largest - least) / 2 <= rel_tol:
                return values.select("node", (F.col("value") + F.col("added") * (least + largest) / 2).alias("value"))


def transition_rank(transitions: DataFrame, damping: float = 0.85, rel_tol: float = 5e-5) -> DataFrame:
    """Scores (artist_name, track_name, score) summing to 1 over every song at
    either end of a transition, each within ``rel_tol`` of the exact solution.

    ``damping`` lies between 0 and 1; the steps needed grow with the logarithm
    of the number of songs at most."""
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, got {damping}")
    spark = transitions.sparkSession
    checkpoint_dir(spark)
    keyed = transitions.select(
        song_key("from_artist", "from_track").alias("src_key"),
        song_key("to_artist", "to_track").alias("dst_key"),
        F.col("transitions").cast("double").alias("w"),
    ).checkpoint()
    keys = keyed.select(F.explode(F.array("src_key", "dst_key")).alias("key")).distinct()
    songs = keys.withColumn("node", F.xxhash64("key")).checkpoint()
    count, ids = songs.agg(F.count(F.lit(1)), F.count_distinct("node")).first()
    if ids != count:
        raise RuntimeError("node id collision; cannot rank")

    out_weight = keyed.groupBy("src_key").agg(F.sum("w").alias("out_w"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = (
        keyed.join(out_weight, "src_key")
        .select(F.xxhash64("src_key").alias("src"), F.xxhash64("dst_key").alias("dst"), (F.col("w") / F.col("out_w")).alias("p"))
        .repartition(partitions, "src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        values = _solve(edges, damping, rel_tol)
    finally:
        edges.unpersist()

    scored = songs.join(values, "node", "left").select("key", F.coalesce("value", F.lit(1.0)).alias("value"))
    total = scored.agg(F.sum("value")).first()[0]
    artist, track = decode_song_key("key")
    return scored.select(artist.alias(ARTIST), track.alias(TRACK), (F.col("value") / F.lit(total)).alias("score"))
