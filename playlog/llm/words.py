"""Words of whole texts as 64-bit fingerprints, computed with numpy.

A word is a run of bytes other than the space and the controls 0x09-0x0D;
A-Z count as a-z. Texts come as an Arrow string array, so no Python string is
made per word. Long texts are worked through in pieces that end at white
space, which bounds the memory whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_BYTE = _byte_values()
# An odd factor has an inverse modulo 2**64, so a word's fingerprint is a
# difference of running sums brought back to the word's start.
_FACTOR = 0x9E3779B97F4A7C15 | 1
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, 1 << 16)
        for name, factor in (("up", _FACTOR), ("down", pow(_FACTOR, -1, 1 << 64))):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and their n + 1 offsets; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def _pieces(raw: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE_BYTES that end at a text's end or at white space."""
    at, end = 0, len(raw)
    while at < end:
        stop = min(at + PIECE_BYTES, end)
        if stop < end:
            ends = bounds[(bounds > at) & (bounds <= stop)]
            if len(ends):
                stop = int(ends[-1])
            else:
                # Inside one long text: stop after the next white space.
                nearest = stop
                while nearest < end:
                    spaces = np.flatnonzero(_SPACE[raw[nearest : nearest + 65536]])
                    if len(spaces):
                        nearest += int(spaces[0]) + 1
                        break
                    nearest += 65536
                later = bounds[bounds > at]
                stop = min(nearest, int(later[0]), end)
        yield at, stop
        at = stop


def word_fingerprints(texts: pa.Array, beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of all texts in order.

    Returns the words' fingerprints, the n + 1 offsets of each text's words,
    and every word's first byte and end byte counted from the start of the
    first text. With ``beginnings`` the fingerprints have a further column for
    each of its lengths: that of the word's first so many bytes."""
    raw, bounds = string_buffers(texts)
    prints, firsts, ends = [], [], []
    for at, stop in _pieces(raw, bounds):
        piece = raw[at:stop]
        inside = ~_SPACE[piece]
        cut = np.zeros(len(piece) + 1, dtype=bool)
        cut[0] = cut[-1] = True
        borders = bounds[(bounds >= at) & (bounds <= stop)] - at
        cut[borders] = True
        starts_here = inside.copy()
        starts_here[1:] &= ~inside[:-1] | cut[1:-1]
        ends_here = inside.copy()
        ends_here[:-1] &= ~inside[1:] | cut[1:-1]
        first = np.flatnonzero(starts_here)
        last = np.flatnonzero(ends_here)
        if not len(first):
            continue
        up, down = _power_tables(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[piece] * up[: len(piece)], out=sums[1:])
        whole = mix((sums[last + 1] - sums[first]) * down[first])
        if beginnings:
            parts = [whole]
            for k in beginnings:
                part = mix((sums[np.minimum(first + k, last + 1)] - sums[first]) * down[first] + np.uint64(k))
                parts.append(part)
            whole = np.column_stack(parts)
        prints.append(whole)
        firsts.append(first + at)
        ends.append(last + 1 + at)
    if not prints:
        empty = np.empty(0, dtype=np.int64)
        none = np.empty((0, 1 + len(beginnings)) if beginnings else 0, dtype=np.uint64)
        return none, np.zeros(len(bounds), dtype=np.int64), empty, empty
    first = np.concatenate(firsts)
    return np.concatenate(prints), np.searchsorted(first, bounds), first, np.concatenate(ends)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``max_bytes`` of text (one row at least)."""
    _, bounds = string_buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        stop = int(np.searchsorted(bounds, bounds[at] + max_bytes, side="right")) - 1
        stop = min(max(stop, at + 1), batch.num_rows)
        yield batch.slice(at, stop - at)
        at = stop
