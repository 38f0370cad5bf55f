"""Groups of listeners with the same taste in artists."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.schema import ARTIST, USER
from playlog.session import saved

# Starts of the search, of which the tightest grouping counts, and how many
# more are tried while a group stays empty.
STARTS = 4
MORE_STARTS = 40


def listener_profiles(plays: DataFrame) -> tuple[DataFrame, int]:
    """Each user's plays per artist, scaled to length one: user_id, artists
    (their numbers, rising) and shares; and the number of artists. A missing
    artist name is an artist of its own."""
    name = F.coalesce(F.col(ARTIST), F.lit("\0")).alias("name")
    counts = plays.groupBy(USER, name).agg(F.count(F.lit(1)).cast("double").alias("plays"))
    # One row per artist is numbered in one task.
    numbered = counts.select("name").distinct().select("name", (F.row_number().over(Window.orderBy("name")) - 1).alias("artist"))
    artists = saved(numbered, "artists")
    entries = F.array_sort(F.collect_list(F.struct("artist", "plays"))).alias("entries")
    users = counts.join(artists, "name").groupBy(USER).agg(entries, F.sqrt(F.sum(F.col("plays") * F.col("plays"))).alias("length"))
    # Rounding makes profiles equal that differ in the number of plays only.
    shares = F.transform("entries", lambda e: F.round(e["plays"] / F.col("length"), 12))
    return users.select(USER, F.transform("entries", lambda e: e["artist"]).alias("artists"), shares.alias("shares")), artists.count()


def listener_taste_groups(plays: DataFrame, k: int = 8) -> DataFrame:
    """Put every user into one of ``k`` groups by how their plays spread over
    artists: user_id, group_no.

    k-means on profiles of length one, run from several starts until the
    centres stand still. There are exactly ``k`` groups, or as many as there
    are different profiles if these are fewer."""
    if k < 1:
        raise ValueError("k must be positive")
    profiles, size = listener_profiles(plays)
    profiles = saved(profiles, "listener-profiles")
    different = profiles.select("artists", "shares").distinct()
    if different.limit(k + 1).count() <= k:
        numbers = different.withColumn("group_no", F.row_number().over(Window.orderBy("artists", "shares")))
        return profiles.join(numbers, ["artists", "shares"]).select(USER, "group_no")

    vector = F.udf(lambda artists, shares: SparseVector(size, artists, shares), VectorUDT())
    points = profiles.select(USER, vector("artists", "shares").alias("features")).persist()
    try:
        best = None
        for seed in range(MORE_STARTS):
            if best and seed >= STARTS:
                break
            model = KMeans(k=k, seed=seed, maxIter=200, tol=1e-9).fit(points)
            whole = all(model.summary.clusterSizes) and len(model.summary.clusterSizes) == k
            if whole and (best is None or model.summary.trainingCost < best.summary.trainingCost):
                best = model
        if best is None:
            raise RuntimeError(f"no grouping into {k} groups found")
        return saved(best.transform(points).select(USER, (F.col("prediction") + 1).alias("group_no")), "taste-groups")
    finally:
        points.unpersist()
