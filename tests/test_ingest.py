"""Validating ingest: every line lands in exactly one of the plays table and
the quarantine, reloading adds nothing, and odd lines are classified as the
rules say."""

from __future__ import annotations

import datetime as dt
import re


from playlog.plans import ingest

UTC = dt.timezone.utc

# Made-up landed lines covering each rule of the validating reader.
ODD_LINES = [
    (1, "f1", "u1\t2009-05-04T13:42:11Z\t\tArtist\t\tTrack"),
    (2, "f1", "u1\t2009-05-04T13:42:11+0530\tid\tArtist\tid\tTrack\r"),
    (3, "f1", "u1\t2009-05-04T13:42:11+05\tid\tArtist\tid\tTrack\t\t"),
    (4, "f1", "u1\t2009-05-04T13:42:11+05:30\tid\tArtist\tid\tTrack"),
    (5, "f1", "u1\t2009-02-30T13:42:11Z\tid\tArtist\tid\tTrack"),
    (6, "f1", "u1\t2009-05-04 13:42:11Z\tid\tArtist\tid\tTrack"),
    (7, "f1", "u1\t2009-05-04T13:42:11Z\tid\tArtist\tid\t"),
    (8, "f1", ""),
    (9, "f2", "u1\t2009-05-04T13:42:11Z\tid\tArtist\tid\tTrack\tseventh"),
    (10, "f2", "u1\t2009-05-04T13:42:11Z"),
    (11, "f2", '﻿ u1\t2009-05-04T13:42:11Z\tid\t"Quoted"\tid\t"Open'),
    (12, "f2", "u1\t2009-05-04T13:42:11Zjunk\tid\tArtist\tid\tTrack"),
    (13, "f2", "u1\t2009-05-04T25:42:11Z\tid\tArtist\tid\tTrack"),
    (14, "f2", "u1\t1241444531\tid\tArtist\tid\tTrack"),
]

ACCEPTED = {
    1: ("u1", dt.datetime(2009, 5, 4, 13, 42, 11, tzinfo=UTC), "Artist", "Track"),
    2: ("u1", dt.datetime(2009, 5, 4, 8, 12, 11, tzinfo=UTC), "Artist", "Track"),
    3: ("u1", dt.datetime(2009, 5, 4, 8, 42, 11, tzinfo=UTC), "Artist", "Track"),
    11: ("﻿ u1", dt.datetime(2009, 5, 4, 13, 42, 11, tzinfo=UTC), '"Quoted"', '"Open'),
}
REASONS = {4: "bad_time", 5: "bad_time", 6: "bad_time", 7: "field_count", 8: "field_count", 9: "field_count",
           10: "field_count", 12: "bad_time", 13: "bad_time", 14: "bad_time"}


def odd_lines(spark):
    return spark.createDataFrame(ODD_LINES, "line_id long, file_name string, line string")


def utc(ts):
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def test_reloading_a_corrected_file_replaces_its_rejects(spark, tmp_path):
    # Made-up lines: the bad line of f1 is corrected, f2 is not loaded again.
    good, bad = "u1\t2009-05-04T13:42:11Z\t\tArtist\t\tTrack", "u1\tnever\t\tArtist\t\tTrack"
    schema = "line_id long, file_name string, line string"
    table = str(tmp_path / "table")
    ingest.load_play_log(spark.createDataFrame([(1, "f1", bad), (2, "f1", good), (3, "f2", bad), (4, None, good)], schema), table)
    ingest.load_play_log(spark.createDataFrame([(1, "f1", good), (2, "f1", good)], schema), table)
    assert sorted(r["line_id"] for r in ingest.read_loaded_plays(spark, table).collect()) == [1, 2, 4]
    assert [(r["line_id"], r["line"]) for r in ingest.read_quarantine(spark, table).collect()] == [(3, bad)]
    assert ingest.load_play_log(spark.createDataFrame([], schema), table).collect() == []


def tokenize(line):
    """The permissive field rules, written out by hand: tab-separated fields,
    a field wrapped in quotes (with no other quote) loses them, an opening
    quote that never closes takes the rest of the line, empty is null."""
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return None
    fields, pos, n = [], 0, len(line)
    while len(fields) < 6:
        if pos > n:
            fields.append(None)
            continue
        if pos < n and line[pos] == '"':
            close = next((j for j in range(pos + 1, n) if line[j] == '"' and (j + 1 == n or line[j + 1] == "\t")), -1)
            if close == -1:
                fields.append(line[pos + 1 :] or None)
                fields.extend([None] * (6 - len(fields)))
                break
            inner = line[pos + 1 : close]
            fields.append(inner if '"' not in inner else line[pos : close + 1])
            pos = close + 2
        else:
            end = line.find("\t", pos)
            end = n if end == -1 else end
            fields.append(line[pos:end] or None)
            pos = end + 1
    return fields[:6]


def strict_time(text):
    match = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}(\d{2})?)", text or "")
    if not match:
        return None
    try:
        local = dt.datetime(*(int(match.group(i)) for i in range(1, 7)), tzinfo=UTC)
    except ValueError:
        return None
    zone = match.group(7)
    if zone == "Z":
        return local
    sign = -1 if zone[0] == "-" else 1
    offset = dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[3:5] or 0))
    return local - sign * offset
