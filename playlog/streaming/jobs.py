"""Structured Streaming jobs over scrobble submissions and landed log lines.

Submissions are delivered at least once: a submission (``event_id``) can
arrive again, with the same content, later. Every job keeps its progress in
a checkpoint folder and writes through an idempotent sink (see
:mod:`playlog.streaming.tables`), so a stop and restart at any point neither
loses nor double-counts a submission.

Each ``start_*`` function starts a query and returns it; by default it runs
with ``availableNow``: everything landed so far is processed in micro-batches
and the query stops. Each ``read_*`` function returns the current table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playlog.operators.sessions import SESSION_TABLE_COLUMNS, merge_sessions, time_bucket
from playlog.schema import (
    ARTIST,
    ARTIST_ID,
    PLAY_LINES_SCHEMA,
    PLAY_STREAM_SCHEMA,
    PLAYED_ON,
    SESSION_GAP_US,
    TRACK,
    TRACK_ID,
    USER,
)
from playlog.sources import lines as raw
from playlog.streaming import tables

SUBMISSION_COLUMNS = ("arrived_at", USER, PLAYED_ON, ARTIST_ID, ARTIST, TRACK_ID, TRACK)


def _landed_files(spark: SparkSession, schema: StructType, landing_dir: str, max_files: int | None) -> DataFrame:
    """A micro-batch takes all files landed since the last one, or the
    ``max_files`` oldest of them. A limit that splits what landed together makes
    late plays of its first files: leave it out where a watermark drops those."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def read_submission_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Submissions landed as Parquet files below ``landing_dir``."""
    return _landed_files(spark, PLAY_STREAM_SCHEMA, landing_dir, max_files_per_trigger)


def read_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed log lines (line_id, file_name, line) as Parquet files."""
    return _landed_files(spark, PLAY_LINES_SCHEMA, landing_dir, max_files_per_trigger)


def unique_submissions(submissions: DataFrame, state_horizon: str | None = None) -> DataFrame:
    """One copy per event_id. Without a horizon every event_id seen is kept in
    the state store, which is exact whatever the redelivery delay; with a
    horizon (an interval such as "7 days") ids older than that, by arrival
    time, leave the state, bounding it at the cost of counting a copy that
    arrives later than the horizon again."""
    if state_horizon is None:
        return submissions.dropDuplicates(["event_id"])
    return submissions.withWatermark("arrived_at", state_horizon).dropDuplicatesWithinWatermark(["event_id"])


def _check_table(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """A changelog's partitions are numbered by micro-batch: refuse to start
    counting anew on one that has some, which would overwrite them."""
    if tables.path_exists(stream.sparkSession, table_path):
        tables.require_progress(stream.sparkSession, table_path, checkpoint)


def _start(stream_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# One row per submission.


def start_dedupe_submissions(
    submissions: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep one row per event_id with its content and earliest arrival.

    A streaming aggregate per event_id keeps the earliest arrival and the
    micro-batch in which that earliest copy was seen; a row is appended only
    in that batch, so each submission is written once (and again only if a
    copy with an earlier arrival turns up later, which the table's reader
    resolves to the earliest)."""
    batch_at = "_batch_at"
    earliest = F.struct("arrived_at", batch_at)
    content = F.struct(*[F.col(c) for c in SUBMISSION_COLUMNS])
    per_event = submissions.withColumn(batch_at, F.current_timestamp()).groupBy("event_id").agg(
        F.min_by(content, earliest).alias("_row"),
        F.min_by(F.col(batch_at), earliest).alias("_set_at"),
        F.max(batch_at).alias("_touched_at"),
    )

    def new_rows(batch: DataFrame) -> DataFrame:
        fresh = batch.where(F.col("_set_at") == F.col("_touched_at"))
        return fresh.select("event_id", *[F.col(f"_row.{c}").alias(c) for c in SUBMISSION_COLUMNS])

    _check_table(submissions, table_path, checkpoint)
    writer = per_event.writeStream.outputMode("update").foreachBatch(tables.changelog_writer(table_path, new_rows))
    return _start(writer, checkpoint, available_now)


def read_deduped_submissions(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per event_id, at its earliest arrival."""
    log = spark.read.parquet(table_path)
    first = F.min_by(F.struct(*[F.col(c) for c in SUBMISSION_COLUMNS]), F.col("arrived_at")).alias("_row")
    fields = [F.col(f"_row.{c}").alias(c) for c in SUBMISSION_COLUMNS]
    return log.groupBy("event_id").agg(first).select("event_id", *fields)


# Running counts.


def start_song_play_counts(
    submissions: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    state_horizon: str | None = None,
) -> StreamingQuery:
    """Running plays per song; repeats of an event_id count once."""
    counts = unique_submissions(submissions, state_horizon).groupBy(ARTIST, TRACK).agg(
        F.count(F.lit(1)).alias("play_count")
    )
    _check_table(submissions, table_path, checkpoint)
    writer = counts.writeStream.outputMode("update").foreachBatch(tables.changelog_writer(table_path))
    return _start(writer, checkpoint, available_now)


def read_song_play_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return tables.read_changelog(spark, table_path, [ARTIST, TRACK], ["play_count"])


def start_distinct_songs_by_user(
    submissions: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running number of different songs per user."""
    counts = submissions.dropDuplicates([USER, ARTIST, TRACK]).groupBy(USER).agg(
        F.count(F.lit(1)).alias("distinct_songs")
    )
    _check_table(submissions, table_path, checkpoint)
    writer = counts.writeStream.outputMode("update").foreachBatch(tables.changelog_writer(table_path))
    return _start(writer, checkpoint, available_now)


def read_distinct_songs_by_user(spark: SparkSession, table_path: str) -> DataFrame:
    return tables.read_changelog(spark, table_path, [USER], ["distinct_songs"])


# Sessions.


SESSION_SCHEMA = "user_id string, session_start timestamp, session_end timestamp, play_count long, duration_ms long"
# The session table is kept in parts by session start, each this long.
PART_US = 30 * 86_400_000_000


def _part(micros: Column) -> Column:
    return time_bucket(micros, PART_US)


def _stored_sessions(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    folders = list(folders)
    if not folders:
        return spark.createDataFrame([], SESSION_SCHEMA)
    return spark.read.schema(SESSION_SCHEMA).parquet(*folders).where(F.col("play_count").isNotNull())


def _write_sessions(sessions: DataFrame, table_path: str, version: int, parts: Iterable[int] = ()) -> None:
    """Write a version; ``parts`` are replaced even if no session is left in
    them, so each has a row without a session."""
    rows = sessions.select(*SESSION_TABLE_COLUMNS, _part(F.unix_micros("session_start")).alias(tables.PART))
    marks = sessions.sparkSession.createDataFrame([(part,) for part in sorted(parts)], f"{tables.PART} long")
    tables.write_parts(rows.unionByName(marks, allowMissingColumns=True), table_path, version)


def _changing_parts(spark: SparkSession, stored: dict[int, str], plays: DataFrame, gap_us: int) -> set[int]:
    """Parts whose sessions new plays can change: those within the gap of a
    play, and earlier ones with a session that lasts into one of these. One row
    per part reaches the driver."""
    at = F.unix_micros(PLAYED_ON)
    near = F.explode(F.sequence(_part(at - gap_us), _part(at + gap_us))).alias(tables.PART)
    reached = {row[0] for row in plays.where(F.col(PLAYED_ON).isNotNull()).select(near).distinct().collect()}
    if not reached:
        return set()
    earlier = _stored_sessions(spark, (folder for part, folder in stored.items() if part < max(reached) and part not in reached))
    first, last = _part(F.unix_micros("session_start")), _part(F.unix_micros("session_end"))
    lasting = earlier.where(first < last).groupBy(first.alias("first")).agg(F.max(last).alias("last")).collect()
    return reached | {row["first"] for row in lasting if any(row["first"] < part <= row["last"] for part in reached)}


def session_merger(table_path: str, gap_us: int = SESSION_GAP_US):
    """A ``foreachBatch`` function folding each batch of plays into the session
    table at ``table_path``: micro-batch N writes version N + 1, which holds the
    30-day parts that its plays can change, and now and then all of them.
    Versions written by this merger are removed once a whole version and one
    more are newer; for those of earlier runs see
    :func:`playlog.streaming.tables.superseded_versions`."""

    written: set[str] = set()

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        if version in tables.committed_versions(spark, table_path):
            return
        stored = tables.current_parts(spark, table_path, before=version)
        # The merge reads the plays several times; each reading of a batch that
        # is not kept would run its deduplication again.
        plays = batch.select(USER, PLAYED_ON, ARTIST, TRACK).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changing = _changing_parts(spark, stored, plays, gap_us)
            if version % tables.WHOLE_EVERY == 0:
                changing |= stored.keys()
            current = _stored_sessions(spark, (folder for part, folder in stored.items() if part in changing))
            _write_sessions(merge_sessions(current, plays, gap_us), table_path, version, changing)
        finally:
            plays.unpersist()
        written.add(tables.version_path(table_path, version))
        for folder in written.intersection(tables.superseded_versions(spark, table_path)):
            tables.delete_path(spark, folder)
            written.remove(folder)

    return merge


def create_session_table(spark: SparkSession, table_path: str, base: DataFrame | None = None) -> None:
    """Write the starting version of a session table: ``base`` sessions
    (user_id, session_start, session_end, play_count, duration_ms) or none."""
    if not tables.committed_versions(spark, table_path):
        _write_sessions(spark.createDataFrame([], SESSION_SCHEMA) if base is None else base, table_path, 0)


def start_sessions(
    submissions: DataFrame,
    table_path: str,
    checkpoint: str,
    gap_us: int = SESSION_GAP_US,
    available_now: bool = True,
    state_horizon: str | None = None,
) -> StreamingQuery:
    """Maintain the session table of the deduplicated submissions; a late play
    may extend a session or join two, which then leaves the table.

    The table's versions are numbered by micro-batch. A new checkpoint counts
    from zero again, so it is refused on a table that already took batches."""
    spark = submissions.sparkSession
    if any(tables.committed_versions(spark, table_path)):
        tables.require_progress(spark, table_path, checkpoint)
    plays = unique_submissions(submissions, state_horizon)
    writer = plays.writeStream.outputMode("append").foreachBatch(session_merger(table_path, gap_us))
    return _start(writer, checkpoint, available_now)


def read_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    return _stored_sessions(spark, tables.current_parts(spark, table_path).values())


def start_sessions_with_watermark(
    submissions: DataFrame,
    table_path: str,
    checkpoint: str,
    lateness: str = "6 hours",
    gap: str = "20 minutes",
    available_now: bool = True,
) -> StreamingQuery:
    """Sessions closed by an event-time watermark on played_on and appended
    once closed; plays later than ``lateness`` behind the newest play seen
    are dropped. Session ends are the last play time, not the window end."""
    timed = submissions.withWatermark(PLAYED_ON, lateness).dropDuplicatesWithinWatermark(["event_id"])
    sessions = timed.groupBy(USER, F.session_window(PLAYED_ON, gap).alias("_window")).agg(
        F.min(PLAYED_ON).alias("session_start"),
        F.max(PLAYED_ON).alias("session_end"),
        F.count(F.lit(1)).alias("play_count"),
    )
    out = sessions.select(
        USER,
        "session_start",
        "session_end",
        "play_count",
        (F.unix_millis("session_end") - F.unix_millis("session_start")).alias("duration_ms"),
    )
    writer = out.writeStream.outputMode("append").format("parquet").option("path", table_path)
    return _start(writer, checkpoint, available_now)


# Landed log lines.


def start_load_lines(
    lines: DataFrame, plays_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Validate landed lines as they arrive: valid plays and rejected lines
    (with the reason) go to two changelog tables, each line exactly once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = raw.classify_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        accepted = classified.where(F.col("reason").isNull()).select(
            raw.LINE_ID,
            raw.FILE_NAME,
            F.get(F.col("_fields"), 0).alias(USER),
            PLAYED_ON,
            F.get(F.col("_fields"), 3).alias(ARTIST),
            F.get(F.col("_fields"), 5).alias(TRACK),
        )
        rejected = classified.where(F.col("reason").isNotNull()).select(raw.LINE_ID, raw.FILE_NAME, raw.LINE, "reason")
        tables.changelog_writer(plays_path)(accepted, batch_id)
        tables.changelog_writer(quarantine_path)(rejected, batch_id)
        classified.unpersist()

    _check_table(lines, plays_path, checkpoint)
    writer = lines.writeStream.outputMode("append").foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def read_loaded_lines(spark: SparkSession, plays_path: str) -> DataFrame:
    columns = (raw.FILE_NAME, USER, PLAYED_ON, ARTIST, TRACK)
    return tables.read_changelog(spark, plays_path, [raw.LINE_ID], list(columns))


def read_quarantined_lines(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return tables.read_changelog(spark, quarantine_path, [raw.LINE_ID], [raw.FILE_NAME, raw.LINE, "reason"])
