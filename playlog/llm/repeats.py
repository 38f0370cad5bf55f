"""Passages that repeat across documents, by a sparse suffix array.

Only suffixes that start at minimisers enter the array: of every LENGTH-word
window the position whose GRAM-word content has the smallest fingerprint. Two
documents that share a window share its minimiser, so nothing of LENGTH words
or more is missed though few suffixes are kept. The suffixes are sorted and
compared with their neighbours. Where neighbours agree around the minimiser as
far as it is the minimiser, the passage is settled; where they agree in part,
the match is extended to the left and right word by word, by the fingerprints
of the windows around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.session import saved
from playlog.llm.words import mix, slices, word_fingerprints

GRAM = 16
_ODD = 0xC2B2AE3D27D4EB4F
_UP_DOWN: list[np.ndarray] = []


def _sums(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the fingerprint of any stretch follows."""
    n = len(words) + 1
    if not _UP_DOWN or len(_UP_DOWN[0]) < n:
        tables = []
        for factor in (_ODD, pow(_ODD, -1, 1 << 64)):
            table = np.full(max(n, 1 << 16), factor, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _UP_DOWN[:] = tables
    sums = np.zeros(n, dtype=np.uint64)
    np.cumsum(words * _UP_DOWN[0][: len(words)], out=sums[1:])
    return sums, _UP_DOWN[1]


def _stretches(sums: np.ndarray, down: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[first]) * down[first])


def _minimisers(grams: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` consecutive grams the place of the smallest."""
    place, value, span = np.arange(len(grams)), grams, 1
    while span < width:
        step = min(span, width - span)
        right = value[step:] < value[:-step]
        place = np.where(right, place[step:], place[:-step])
        value = np.where(right, value[step:], value[:-step])
        span += step
    return place


def _suffixes(length: int):
    """One row per minimiser: its gram, the fingerprint of all windows it
    stands for taken together, and the first and last start of those windows."""
    names = ["gram", "around", "doc_id", "first", "last"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds, _, _ = word_fingerprints(part.column("text"))
                if len(words) < length:
                    continue
                sums, down = _sums(words)
                at = np.arange(len(words) - GRAM + 1)
                place = _minimisers(_stretches(sums, down, at, at + GRAM), length - GRAM + 1)
                starts = np.arange(len(place))
                text = np.searchsorted(bounds, starts, side="right") - 1
                inside = starts + length <= bounds[text + 1]
                starts, place, text = starts[inside], place[inside], text[inside]
                if not len(starts):
                    continue
                new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])))
                first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
                at, text = place[new], text[new]
                gram = _stretches(sums, down, at, at + GRAM)
                around = _stretches(sums, down, first, last + length) ^ (at - first).astype(np.uint64)
                ids = part.column("doc_id").to_numpy()[text]
                columns = (gram.view(np.int64), around.view(np.int64), ids, first - bounds[text], last - bounds[text])
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=names)

    return work


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted suffixes with their neighbours.

    A suffix equal to its predecessor all around is ``settled``: its windows
    stand in ``other_id`` as well. Of each run of equal suffixes the first one
    and its equals in the same document stay open if the neighbourhood has
    different suffixes of the same gram: what these share with another document
    is repeated in each of them.
    The suffixes at either end of a partition stay open too, as their
    neighbours may be in another one."""
    names = ["doc_id", "first", "last", "other_id"]
    held: pa.RecordBatch | None = None
    owner_key, owner = None, None
    at_edge = True

    def settle(rows: pa.RecordBatch, final: bool) -> pa.RecordBatch:
        nonlocal owner_key, owner, at_edge
        gram, around, ids = (rows.column(i).to_numpy() for i in range(3))
        new_gram = np.append(True, gram[1:] != gram[:-1])
        new = new_gram | np.append(True, around[1:] != around[:-1])
        continued = (gram[0], around[0]) == owner_key
        run = np.cumsum(new) - 1
        owners = ids[np.flatnonzero(new)].copy()
        if continued:
            new[0] = False
            owners[0] = owner
        other = owners[run]
        block = np.cumsum(new_gram) - 1
        several = np.bincount(block, weights=new) > 1
        several[0] |= at_edge or continued
        several[-1] |= final
        covered = ~new & (other != ids)
        open_ = ~covered & several[block]
        owner_key, owner, at_edge = (gram[-1], around[-1]), owners[-1], False
        keep = open_ | covered
        return pa.RecordBatch.from_arrays(
            [rows.column(2), rows.column(3), rows.column(4), pa.array(other, mask=~covered)], names=names
        ).filter(pa.array(keep))

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks().to_batches()[0]
        # Hold back the last gram's rows, unless one gram fills many batches:
        # such a block is cut, and its open suffixes are compared all the same.
        gram = rows.column(0).to_numpy()
        cut = int(np.flatnonzero(gram != gram[-1])[-1]) + 1 if gram[0] != gram[-1] else 0
        if not cut and len(gram) > 200_000:
            at_edge = True
            yield settle(rows, True)
            held, at_edge = None, True
            continue
        if cut:
            yield settle(rows.slice(0, cut), False)
        held = rows.slice(cut)
    if held is not None:
        yield settle(held, True)


def _windows(length: int):
    """Fingerprints of all windows of open suffixes."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds, _, _ = word_fingerprints(part.column("text"))
                sums, down = _sums(words)
                starts, owners = [], []
                for i, (doc_id, spans) in enumerate(zip(part.column("doc_id").to_pylist(), part.column("spans").to_pylist(), strict=True)):
                    own = [np.arange(s["first"], s["last"] + 1) for s in spans]
                    own = np.unique(np.concatenate(own)) + bounds[i]
                    starts.append(own)
                    owners.append(np.column_stack([np.full(len(own), doc_id), own - bounds[i]]))
                start, owner = np.concatenate(starts), np.concatenate(owners)
                prints = _stretches(sums, down, start, start + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(prints), pa.array(owner[:, 0].copy()), pa.array(owner[:, 1].copy())], names=["window", "doc_id", "first"])

    return work


def repeated_words(documents: DataFrame, length: int = 50) -> DataFrame:
    """Where documents repeat ``length`` words or more of another document
    with a smaller doc_id: ``doc_id, first, end`` (word numbers) and
    ``other_id``, in overlapping pieces."""
    texts = documents.select("doc_id", "text")
    suffixes = saved(
        texts.mapInArrow(_suffixes(length), "gram long, around long, doc_id long, first long, last long"), "suffixes"
    )
    keys = ["gram", "around", "doc_id", "first"]
    compared = saved(
        suffixes.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(
            _neighbours, "doc_id long, first long, last long, other_id long"
        ),
        "neighbours",
    )
    settled = compared.where("other_id is not null").select("doc_id", "first", (F.col("last") + length).alias("end"), "other_id")
    spans = compared.where("other_id is null").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    windows = saved(
        spans.join(texts, "doc_id").mapInArrow(_windows(length), "window long, doc_id long, first long"), "windows"
    )
    owners = windows.groupBy("window").agg(F.min("doc_id").alias("other_id"), F.max("doc_id").alias("most")).where("most > other_id")
    extended = windows.join(owners.drop("most"), "window").where("doc_id > other_id")
    return settled.unionByName(extended.select("doc_id", "first", (F.col("first") + length).alias("end"), "other_id"))


def _merged(spans: list[dict]) -> list[list[int]]:
    merged: list[list[int]] = []
    for s in sorted(spans, key=lambda s: (s["first"], s["end"])):
        if merged and s["first"] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], s["end"])
            merged[-1][2] = min(merged[-1][2], s["other_id"])
        else:
            merged.append([s["first"], s["end"], s["other_id"]])
    return merged


def _with_spans(documents: DataFrame, length: int, how: str) -> tuple[DataFrame, str]:
    """``documents`` with a further column of their repeated words, and its name."""
    name = "spans"
    while name in documents.columns:
        name += "_"
    spans = repeated_words(documents, length).groupBy("doc_id").agg(
        F.collect_set(F.struct("first", "end", "other_id")).alias(name)
    )
    return documents.join(spans, "doc_id", how).select(*documents.columns, name), name


def repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Every passage of at least ``length`` words that a document has in common
    with one of a smaller doc_id.

    ``documents``: ``doc_id`` (long, unique, not null) and ``text``. Words are
    compared as in near-duplicate search: runs of non-white-space, A-Z as a-z.
    Returns ``doc_id``, ``other_id`` (a document that has it, or the first part
    of it, earlier), ``start`` and ``end`` (UTF-8 byte offsets), ``n_words``
    and ``passage``. Null, empty and shorter texts have none, nor does a
    passage repeated only within its own document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, bounds, starts, ends = word_fingerprints(part.column("text"))
                rows, offset = [], 0
                for i, (doc_id, text, spans) in enumerate(zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "spans")), strict=True)):
                    raw = text.encode()
                    for first, end, other in _merged(spans):
                        a, b = int(starts[bounds[i] + first]) - offset, int(ends[bounds[i] + end - 1]) - offset
                        rows.append((doc_id, other, a, b, end - first, raw[a:b].decode()))
                    offset += len(raw)
                columns = list(zip(*rows, strict=True)) or [()] * 6
                types = [pa.int64()] * 5 + [pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    names=["doc_id", "other_id", "start", "end", "n_words", "passage"],
                )

    return _with_spans(documents.select("doc_id", "text"), length, "inner")[0].mapInArrow(
        work, "doc_id long, other_id long, start long, end long, n_words long, passage string"
    )


def remove_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """The same rows and columns with repeated passages cut out of ``text``.

    The document with the smallest doc_id keeps the passage. A document that
    consists of such passages keeps its row with an empty text."""

    names = documents.columns
    joined, spans_name = _with_spans(documents, length, "left")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, bounds, starts, _ = word_fingerprints(part.column("text"))
                texts, offset = [], 0
                for i, (text, spans) in enumerate(zip(part.column("text").to_pylist(), part.column(spans_name).to_pylist(), strict=True)):
                    raw = (text or "").encode()
                    kept, at = [], 0
                    for first, end, _ in _merged(spans or []):
                        kept.append(raw[at : int(starts[bounds[i] + first]) - offset])
                        at = int(starts[bounds[i] + end]) - offset if bounds[i] + end < bounds[i + 1] else len(raw)
                    texts.append(b"".join([*kept, raw[at:]]).decode() if kept else text)
                    offset += len(raw)
                columns = [pa.array(texts, pa.string()) if n == "text" else part.column(n) for n in names]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return joined.mapInArrow(work, documents.schema)
