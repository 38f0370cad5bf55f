"""Packing documents into training sequences with a steady mix of sources.

Every source is a queue of token ids, its documents one after the other. In
each round a queue earns tokens by its weight and sends the packets its credit
covers; what is left of the credit is carried into the next round (deficit
round-robin). Sequences are cut from the stream of rounds, so each holds the
sources in nearly their target shares and all but the last one are full.

What a queue has sent by the end of a round follows from its weight alone.
Every document's pieces are therefore placed without walking through the
rounds one by one, and a task that holds a range of rounds knows the credits
which the ranges before it left.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.byte_tokens import byte_level_tokens
from playlog.llm.running import with_running_total
from playlog.session import saved
from playlog.llm.words import slices

# Weights are whole numbers in these units, which keeps every credit exact.
UNIT_BITS = 20
# Bytes of token ids that a task cuts at a time (or one document).
CUT_BYTES = 1 << 23

ENCODED = "row long, doc_id long, source string, part long, before long, doc_tokens long, ids binary"
PACKED = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, token_ids binary"


def _names(schema: str) -> list[str]:
    return [field.split(" ")[0] for field in schema.split(", ")]


def _encode(content: str, end_id: int, width: str):
    """Token ids of each text, and how many its queue has before it in the task."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, queued, task = byte_level_tokens(content, True), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            for piece in slices(batch, "text", 1 << 22):
                ids, before = [], []
                for source, text in zip(piece.column("source").to_pylist(), piece.column("text").fill_null("").to_pylist(), strict=True):
                    ids.append(np.append(tokens.encode(text), end_id).astype(width))
                    before.append(queued[source])
                    queued[source] += len(ids[-1])
                numbers = [pa.array(x, pa.int64()) for x in ([task] * len(ids), before, list(map(len, ids)))]
                packed = pa.array([x.tobytes() for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([*(piece.column(n) for n in ("row", "doc_id", "source")), *numbers, packed], names=_names(ENCODED))

    return work


def _queues(encoded: DataFrame, weights: Mapping[str, float] | None) -> DataFrame:
    """Per queue and task that encoded a part of it: the tokens queued before
    that part, and the queue's weight."""
    parts = encoded.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("source").agg(F.sum("tokens").cast("double").alias("share"))
    if weights is not None:
        given = F.create_map(*[F.lit(x) for name, share in weights.items() for x in (name, float(share))])
        sizes = sizes.withColumn("share", F.coalesce(F.try_element_at(given, F.col("source")), F.lit(0.0)))
    total = sizes.agg(F.sum("share")).first()[0] or 1.0
    weight = F.greatest(F.lit(1), F.round(F.col("share") / total * (1 << UNIT_BITS))).cast("long")
    return parts.select("source", "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("queue_start")).join(
        sizes.select("source", weight.alias("weight")), "source"
    )


def _turns(encoded: DataFrame, queues: DataFrame, window: int, packet: int) -> DataFrame:
    """Every document cut where its queue's turns end: ``row, source, start``
    (in the document), ``length``, ``first`` (in the queue) and ``round``."""
    placed = (
        encoded.select("row", "source", "part", "before", "doc_tokens")
        .join(queues, ["source", "part"])
        .select(
            "row",
            "source",
            (F.col("queue_start") + F.col("before")).alias("begin"),
            (F.col("queue_start") + F.col("before") + F.col("doc_tokens")).alias("end"),
            # Packets earned in a round, in units.
            (F.col("weight") * (window // packet)).alias("earned"),
            # Queues start with different credits, so that small ones of equal
            # weight don't all send in the same round.
            F.pmod(F.xxhash64("source"), F.lit(1 << UNIT_BITS)).alias("credit"),
        )
    )
    rounds = F.expr(
        f"array_distinct(transform(sequence(begin div {packet}, (end - 1) div {packet}), "
        f"p -> (((p + 1) << {UNIT_BITS}) - credit + earned - 1) div earned))"
    )

    def sent(number):
        return F.shiftright(number * F.col("earned") + F.col("credit"), UNIT_BITS) * packet

    turns = placed.withColumn("round", F.explode(rounds))
    first, end = F.greatest("begin", sent(F.col("round") - 1)), F.least("end", sent(F.col("round")))
    return turns.select("row", "source", (first - F.col("begin")).alias("start"), (end - first).alias("length"), first.alias("first"), "round")


def _parts(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``size`` bytes of a column (one row at least)."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy())
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def _cut(width: str):
    """Cut each document's ids into its pieces, which cover them without gaps.
    Pieces that lie side by side in one sequence become one."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, "ids", CUT_BYTES):
                pieces = part.column("pieces")
                bounds = pieces.offsets.to_numpy()
                fields = pieces.values.slice(bounds[0], bounds[-1] - bounds[0])
                start, length, sequence, offset = (fields.field(i).to_numpy() for i in range(4))
                row = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                order = np.lexsort((start, row))
                start, length, sequence, offset, row = (x[order] for x in (start, length, sequence, offset, row))
                apart = np.append(True, (row[1:] != row[:-1]) | (sequence[1:] != sequence[:-1]) | (offset[1:] != offset[:-1] + length[:-1]))
                kept = np.flatnonzero(apart)
                length = np.add.reduceat(length, kept)
                ids = np.frombuffer(b"".join(part.column("ids").to_pylist()), dtype=width).astype("<u4")
                cuts = pa.array(np.append(0, np.cumsum(4 * length)), pa.int64())
                token_ids = pa.Array.from_buffers(pa.large_binary(), len(kept), [None, cuts.buffers()[1], pa.py_buffer(ids.tobytes())])
                columns = [part.column(n).take(pa.array(row[kept])) for n in ("doc_id", "source", "doc_tokens")]
                numbers = [pa.array(x) for x in (start[kept], length, sequence[kept], offset[kept])]
                yield pa.RecordBatch.from_arrays([*columns, *numbers, token_ids.cast(pa.binary())], names=_names(PACKED))

    return work


def pack_sources(
    documents: DataFrame,
    tokenizer_file: str,
    weights: Mapping[str, float] | None = None,
    window: int = 2048,
    packet: int = 256,
    end_id: int = 1,
) -> DataFrame:
    """Pack all ``documents`` (``doc_id, source, text``) into sequences of
    ``window`` tokens, each with the sources in their target shares.

    ``tokenizer_file`` is a byte-level BPE in JSON; ``end_id`` follows each
    document. ``weights`` gives the sources' target shares of tokens; without
    it they are the sources' own shares, so all queues end together. A queue
    that runs dry leaves its turns to the others; one without a weight comes
    last. A source sends ``packet`` tokens at a time, which must divide
    ``window``: shares in a sequence are met to about one packet.

    Returns one row per piece of a document: ``doc_id, source, doc_tokens``,
    ``start`` and ``length`` in the document's ids, ``sequence_id`` and
    ``offset`` there, and ``token_ids`` (32-bit little-endian numbers). Every
    id lies in exactly one piece; only the last sequence isn't full.

    A null or empty text has its end id alone, a null source counts as one
    without a name, repeated rows are packed each, other columns are ignored
    and an empty table gives an empty result. Long documents span sequences;
    one document's ids must fit in a task, a source need not.
    """
    if window % packet:
        raise ValueError("packet must divide window")
    content = Path(tokenizer_file).read_text(encoding="utf-8")
    # Two bytes hold the ids of most vocabularies.
    highest = max(end_id, len(byte_level_tokens(content, True).token_bounds) - 2)
    width = "<u2" if highest < 1 << 16 else "<u4"
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("source"), "text"
    )
    encoded = saved(rows.mapInArrow(_encode(content, end_id, width), ENCODED), "packed-ids", compression="zstd")

    turns = _turns(encoded, _queues(encoded, weights), window, packet)
    stream = with_running_total(turns, ["round", "source", "first"], "length", "at")
    sequences = F.expr(f"explode(sequence(at div {window}, (at + length - 1) div {window}))")
    cut = stream.select("row", "start", "length", "at", sequences.alias("sequence_id"))
    begin = F.greatest(F.col("at"), F.col("sequence_id") * window)
    end = F.least(F.col("at") + F.col("length"), (F.col("sequence_id") + 1) * window)
    piece = F.struct(
        (F.col("start") + begin - F.col("at")).alias("start"),
        (end - begin).alias("length"),
        F.col("sequence_id"),
        (begin - F.col("sequence_id") * window).alias("offset"),
    )
    pieces = cut.select("row", piece.alias("piece")).groupBy("row").agg(F.collect_list("piece").alias("pieces"))
    # The pieces are the smaller side, so the ids needn't be sorted.
    return (
        encoded.select("row", "doc_id", "source", "doc_tokens", "ids")
        .join(pieces.hint("shuffle_hash"), "row")
        .select("doc_id", "source", "doc_tokens", "ids", "pieces")
        .mapInArrow(_cut(width), PACKED)
    )
