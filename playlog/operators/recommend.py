"""Song recommendations from implicit feedback.

An implicit-feedback ALS model (Spark ML) is trained on play counts per
(user, song), with confidence growing with log(1 + plays). Users and songs get
dense integer ids from per-task positions plus running per-task offsets, so
they are numbered in parallel without gathering them anywhere.

Each user gets the ``n`` best-scored songs the user has not played. All songs
are scored for all users, in parts of at most CHUNK users and BLOCK songs. A part
leaves out what its users played and passes on their ``n`` best songs only, so
what is shuffled and stored doesn't grow with the number of scores, and no user
is short of recommendations while songs remain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.operators.topk import check_n, top_n_per_group
from playlog.schema import ARTIST, TRACK, USER
from playlog.session import checkpoint_dir

# Users and songs that are scored in one part, and users scored at once in it.
CHUNK = 4096
BLOCK = 32768
SLICE = 128


def dense_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Number the distinct rows of ``df`` 0, 1, 2, ... in ``id_col``.

    Each row first gets Spark's monotonically increasing id (task number in
    the high bits, position in the task in the low bits) and is saved, so the
    ids are fixed; the per-task row counts -- one row per task -- are turned
    into running offsets, and each row's id is its task's offset plus its
    position."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    tagged = df.distinct().withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_task", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = tagged.groupBy("_task").agg((F.max("_pos") + 1).alias("_rows"))
    running = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_task", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_task")
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_pos")).cast("int").alias(id_col))


def _matrix(features: pa.ChunkedArray) -> np.ndarray:
    return features.combine_chunks().flatten().to_numpy().reshape(len(features), -1)


def _best(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``n`` largest scores of every row, ties to the
    first columns. What is -inf is left out."""
    if n < scores.shape[1]:
        least = np.partition(scores, -n, axis=1)[:, -n, None]
        keep = scores >= least
        tied = np.flatnonzero(np.count_nonzero(keep, axis=1) > n)
        above, equal = scores[tied] > least[tied], scores[tied] == least[tied]
        keep[tied] = above | (equal & (equal.cumsum(axis=1) <= n - above.sum(axis=1, keepdims=True)))
    else:
        keep = np.ones(scores.shape, dtype=bool)
    return np.nonzero(keep & (scores > -np.inf))


def _scored(n: int):
    """The ``n`` best unplayed songs of a part for each of its users."""

    def work(users: pa.Table, songs: pa.Table) -> pa.Table:
        songs = songs.sort_by("sid")
        sids = songs.column("sid").to_numpy()
        factors = _matrix(songs.column("features")).T if len(sids) else None
        found = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.float32))]
        for start in range(0, users.num_rows if len(sids) else 0, SLICE):
            part = users.slice(start, SLICE)
            scores = _matrix(part.column("features")) @ factors
            heard = part.column("heard").combine_chunks()
            owner = np.repeat(np.arange(len(heard)), heard.value_lengths().fill_null(0).to_numpy())
            scores[owner, np.searchsorted(sids, heard.flatten().to_numpy())] = -np.inf
            row, column = _best(scores, n)
            found.append((part.column("uid").to_numpy()[row], sids[column], scores[row, column]))
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], names=["uid", "sid", "score"])

    return work


def _best_unplayed(users: DataFrame, songs: DataFrame, played: DataFrame, n: int) -> DataFrame:
    """Per user the ``n`` unplayed songs whose factors fit best, ranked: uid,
    sid, score, rank.

    ``users`` (uid, features) and ``songs`` (sid, features) are numbered without
    large gaps; ``played`` holds each pair of uid and sid once."""
    chunk, block = F.floor(F.col("uid") / CHUNK).cast("int"), F.floor(F.col("sid") / BLOCK).cast("int")
    chunks, blocks = users.agg(F.max(chunk)).first()[0], songs.agg(F.max(block)).first()[0]
    if chunks is None or not n:
        return played.select("uid", "sid", F.lit(0.0).cast("float").alias("score"), F.lit(0).alias("rank")).limit(0)
    heard = played.groupBy("uid", block.alias("block")).agg(F.collect_list("sid").alias("heard"))
    asked = users.select("uid", "features", chunk.alias("chunk"), F.explode(F.sequence(F.lit(0), F.lit(blocks))).alias("block"))
    offered = songs.select("sid", "features", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(chunks))).alias("chunk"))
    parts = asked.join(heard, ["uid", "block"], "left").groupBy("chunk", "block").cogroup(offered.groupBy("chunk", "block"))
    best = parts.applyInArrow(_scored(n), "uid int, sid int, score float")
    return top_n_per_group(best, ["uid"], n, (F.col("score").desc(), F.col("sid")))


def song_recommendations(
    plays: DataFrame,
    n: int = 10,
    rank: int = 16,
    max_iter: int = 10,
    reg_param: float = 0.05,
    alpha: float = 10.0,
    margin: int = 50,
    seed: int = 17,
) -> DataFrame:
    """Per user, up to ``n`` unplayed songs: user_id, rank, artist_name,
    track_name, score.

    ``margin`` has no effect; it is accepted for callers that still pass it."""
    check_n(n)
    counts = plays.groupBy(USER, ARTIST, TRACK).agg(F.count(F.lit(1)).alias("plays"))
    users = dense_ids(counts.select(USER), "uid").checkpoint(eager=True)
    songs = dense_ids(counts.select(ARTIST, TRACK), "sid").checkpoint(eager=True)
    ratings = (
        counts.join(users, USER)
        # Plays without an artist or track name are songs of their own.
        .join(
            songs.withColumnsRenamed({ARTIST: "_artist", TRACK: "_track"}),
            F.col(ARTIST).eqNullSafe(F.col("_artist")) & F.col(TRACK).eqNullSafe(F.col("_track")),
        )
        .select("uid", "sid", F.log1p("plays").alias("rating"))
        .checkpoint(eager=True)
    )
    model = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        alpha=alpha,
        implicitPrefs=True,
        userCol="uid",
        itemCol="sid",
        ratingCol="rating",
        coldStartStrategy="drop",
        seed=seed,
    ).fit(ratings)
    played = ratings.select("uid", "sid")
    picked = _best_unplayed(
        model.userFactors.toDF("uid", "features"), model.itemFactors.toDF("sid", "features"), played, n
    ).checkpoint(eager=True)

    named = picked.join(users, "uid").join(songs, "sid")
    return named.select(USER, F.col("rank").cast("int").alias("rank"), ARTIST, TRACK, F.col("score").cast("double"))
