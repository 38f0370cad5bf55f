"""How well past listening names the song played next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.operators.sessions import FROM_SONG, TO_SONG, song_steps
from playlog.schema import SESSION_GAP_US
from playlog.session import saved

CUTS = (1, 5, 10)
SPLIT = "2008-01-01T00:00:00Z"


def next_song_accuracy(plays: DataFrame, split: str = SPLIT, cuts: tuple[int, ...] = CUTS, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Suggest after each song those that followed it most often before
    ``split`` and test them on the steps from then on.

    One row per ``k`` of ``cuts``: ``tested`` steps, ``covered`` ones whose
    first song has suggestions, ``hits`` among the first k suggestions,
    ``popular_hits`` among the k songs that followed any song most often, and
    ``hit_rate``. Ties go by artist, then track name, nulls first.

    Steps are reduced to one row per pair of songs that counts both periods. A
    pair's rank among the suggestions stands in the same row as its tested
    steps, so nothing is looked up."""
    split_us = F.unix_micros(F.lit(split).cast("timestamp"))
    past = F.col("at_us") < split_us
    pairs = song_steps(plays, gap_us).groupBy(*FROM_SONG, *TO_SONG).agg(F.count_if(past).alias("past"), F.count_if(~past).alias("tested"))
    pairs = saved(pairs, "song-pairs")
    order = [F.col("past").desc(), *(F.col(c).asc_nulls_first() for c in TO_SONG)]

    def summed(rows: DataFrame, metric: str) -> DataFrame:
        """Tested steps of the rows ranked up to each k, as column ``metric``."""
        sums = [F.coalesce(F.sum(F.when(F.col("rank") <= k, F.col("tested"))), F.lit(0)).alias(f"k{k}") for k in cuts]
        per_k = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"k{k}").alias(metric)) for k in cuts])
        return rows.agg(*sums).select(F.inline(per_k))

    known = pairs.where("past > 0")
    ranked = known.withColumn("rank", F.row_number().over(Window.partitionBy(*FROM_SONG).orderBy(*order)))
    hits = summed(ranked.where(F.col("rank") <= max(cuts)), "hits")
    led_to = pairs.groupBy(*TO_SONG).agg(F.sum("past").alias("past"), F.sum("tested").alias("tested"))
    top = led_to.where("past > 0").orderBy(*order).limit(max(cuts))
    popular = summed(top.withColumn("rank", F.row_number().over(Window.orderBy(*order))), "popular_hits")
    by_song = pairs.groupBy(*FROM_SONG).agg(F.max("past").alias("past"), F.sum("tested").alias("tested"))
    everywhere = F.lit(1).alias("rank")
    tested = summed(pairs.select("tested", everywhere), "tested")
    covered = summed(by_song.where("past > 0").select("tested", everywhere), "covered")

    metrics = ("tested", "covered", "hits", "popular_hits")
    rows = hits
    for part in (popular, tested, covered):
        rows = rows.unionByName(part, allowMissingColumns=True)
    sums = rows.groupBy("k").agg(*[F.sum(m).cast("long").alias(m) for m in metrics])
    return sums.select("k", *metrics, F.try_divide(F.col("hits").cast("double"), F.col("tested")).alias("hit_rate"))
