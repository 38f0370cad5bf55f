"""Which tokens of two tokenizers stand for the same stretch of text.

Both cut a text's bytes into tokens. Where a token of each ends at one byte the
text can be cut for both; the stretches between such cuts are groups, and the
tokens of a group are linked with each other. How many documents hold a pair
of ids linked tells which id of one vocabulary answers to which of the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.byte_tokens import byte_level_tokens, piece_tokens
from playlog.llm.frequent import most_frequent
from playlog.session import saved
from playlog.llm.words import slices

# Neighbouring ends that one search after the other works through.
STRETCH = 32
# Groups with more links than this are counted by their distinct ids.
CROWDED = 4096
# Pairs of ids whose counts every task holds; all others are joined.
COMMON_PAIRS = 1 << 20
# Distinct pairs that a task counts before it passes them on.
COUNTED_PAIRS = 1 << 21

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


def gallop(asked: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Where each of the rising values ``asked`` belongs in the rising ``held``.

    Each search starts where the one before it ended, doubles its step until
    it is past the value and then halves the range in between. Stretches of
    ``asked`` are worked through side by side."""
    lanes = -(-len(asked) // STRETCH)
    wanted = np.full(lanes * STRETCH, asked[-1], dtype=np.int64)
    wanted[: len(asked)] = asked
    wanted = wanted.reshape(lanes, STRETCH)
    held = np.append(held, np.iinfo(np.int64).max)
    found = np.empty((lanes, STRETCH), dtype=np.int64)
    at = np.searchsorted(held, wanted[:, 0])
    for k in range(STRETCH):
        want, low, high, step = wanted[:, k], at, at, 1
        short = np.flatnonzero(held[high] < want)
        if len(short):
            low, high = low.copy(), high.copy()
        while len(short):
            low[short] = high[short] + 1
            high[short] = np.minimum(high[short] + step, len(held) - 1)
            short = short[held[high[short]] < want[short]]
            step *= 2
        between = np.flatnonzero(low < high)
        while len(between):
            middle = (low[between] + high[between]) // 2
            below = held[middle] < want[between]
            low[between[below]] = middle[below] + 1
            high[between[~below]] = middle[~below]
            between = between[low[between] < high[between]]
        found[:, k] = at = low
    return found.reshape(-1)[: len(asked)]


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, bounds_a: np.ndarray, bounds_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal values in both lists of ends. In every document, whose
    ends lie between its bounds, the shorter list is looked up in the longer."""
    n_a, n_b = np.diff(bounds_a), np.diff(bounds_b)
    a_drives = np.repeat(n_a <= n_b, n_a)
    b_drives = np.repeat(n_a > n_b, n_b)
    in_a, in_b = [], []
    for drives, asked, held, own, other in ((a_drives, ends_a, ends_b, in_a, in_b), (b_drives, ends_b, ends_a, in_b, in_a)):
        driver = np.flatnonzero(drives)
        if len(driver):
            place = gallop(asked[driver], held)
            equal = held[np.minimum(place, len(held) - 1)] == asked[driver]
            own.append(driver[equal])
            other.append(place[equal])
    if not in_a:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    a, b = np.concatenate(in_a), np.concatenate(in_b)
    order = np.argsort(a, kind="stable")
    return a[order], b[order]


def _bytes_of(tokens, ids: np.ndarray) -> np.ndarray:
    size = np.diff(tokens.token_bounds)[ids]
    ends = np.cumsum(size)
    return tokens.token_bytes[np.repeat(tokens.token_bounds[ids] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


def _same_text(tokens, ids: list[np.ndarray], texts: list[str]) -> np.ndarray:
    """Whether the joined bytes of each list of ids are a space and the text."""
    sizes = np.diff(tokens.token_bounds)
    expected = [len(t.encode()) + 1 if t else 0 for t in texts]
    same = np.array([bool(t) and int(sizes[i].sum()) == n for i, t, n in zip(ids, texts, expected, strict=True)])
    left = np.flatnonzero(same)
    if len(left):
        joined = np.frombuffer("".join(f" {texts[i]}" for i in left).encode(), dtype=np.uint8)
        differs = joined != _bytes_of(tokens, np.concatenate([ids[i] for i in left]))
        starts = np.cumsum([0, *(expected[i] for i in left[:-1])])
        same[left] = ~np.logical_or.reduceat(differs, starts)
    return same


def _expand(ids_a: np.ndarray, ids_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, n_ids_b: int) -> tuple[np.ndarray, np.ndarray]:
    """The id pair (as one number) of every link, and the link's group."""
    links = n_a * n_b
    group = np.repeat(np.arange(len(links)), links)
    nth = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    a, b = nth // n_b[group], nth % n_b[group]
    return ids_a[first_a[group] + a] * n_ids_b + ids_b[first_b[group] + b], group


def _links(ids_a, ids_b, first_a, first_b, n_a, n_b, doc, n_docs: int, n_ids_a: int, n_ids_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct linked id pairs of each document, how often each is linked, and
    the documents' bounds in them."""
    crowded = n_a * n_b > CROWDED
    plain = np.flatnonzero(~crowded)
    pair, group = _expand(ids_a, ids_b, first_a[plain], first_b[plain], n_a[plain], n_b[plain], n_ids_b)
    span = n_ids_a * n_ids_b
    key, times = np.unique(doc[plain][group] * span + pair, return_counts=True)
    if crowded.any():
        keys, counts = [key], [times]
        for g in np.flatnonzero(crowded).tolist():
            a, of_a = np.unique(ids_a[first_a[g] : first_a[g] + n_a[g]], return_counts=True)
            b, of_b = np.unique(ids_b[first_b[g] : first_b[g] + n_b[g]], return_counts=True)
            keys.append((doc[g] * span + a[:, None] * n_ids_b + b).reshape(-1))
            counts.append((of_a[:, None] * of_b).reshape(-1))
        key, times = _summed(np.concatenate(keys), np.concatenate(counts))
    return key % span, times, np.searchsorted(key // span, np.arange(n_docs + 1))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts, starts)


class Aligner:
    """Aligns texts cut by a byte-level BPE and by a sentence-piece model."""

    def __init__(self, byte_level: str, piece_model: bytes) -> None:
        self.a, self.b = byte_level_tokens(byte_level, False), piece_tokens(piece_model)
        self.n_ids = [len(t.token_bounds) - 1 for t in (self.a, self.b)]
        numbers = np.arange(max(self.n_ids)).astype(str)
        # Each id as text, followed by one of the three signs after an id.
        self.written = pa.array(np.concatenate([np.char.add(numbers, sign) for sign in ",|;"]), pa.large_string())

    def align(self, texts: list[str]) -> list[list]:
        """Per text: tokens of both kinds, groups, links, the digest of the
        groups, and the distinct linked pairs with their times, as bytes."""
        # The piece model puts the space before a text itself.
        split_a = self.a.encode_all([f" {t}" if t else "" for t in texts])
        split_b = self.b.encode_all(texts)
        whole = np.flatnonzero(_same_text(self.a, split_a, texts) & _same_text(self.b, split_b, texts))
        columns: list[list] = [[0] * len(texts) for _ in range(4)] + [[""] * len(texts)] + [[b""] * len(texts) for _ in range(2)]
        if not len(whole):
            return columns
        ids_a, ids_b = (np.concatenate([s[i] for i in whole]) for s in (split_a, split_b))
        bounds_a, bounds_b = (np.cumsum([0, *(len(s[i]) for i in whole)]) for s in (split_a, split_b))
        ends_a, ends_b = (np.cumsum(np.diff(t.token_bounds)[ids]) for t, ids in ((self.a, ids_a), (self.b, ids_b)))
        last_a, last_b = common_ends(ends_a, ends_b, bounds_a, bounds_b)
        # A text's last token ends at its last byte in both lists, so no group
        # reaches into the next text; ranks of common ends give its tokens.
        first_a, first_b = np.append(0, last_a[:-1] + 1), np.append(0, last_b[:-1] + 1)
        n_a, n_b = last_a + 1 - first_a, last_b + 1 - first_b
        groups = np.searchsorted(last_a, bounds_a)
        doc = np.repeat(np.arange(len(whole)), np.diff(groups))
        pairs, times, cuts = _links(ids_a, ids_b, first_a, first_b, n_a, n_b, doc, len(whole), *self.n_ids)
        n_links = np.add.reduceat(n_a * n_b, groups[:-1])
        digests = self._digests(ids_a, ids_b, last_a, last_b, first_a, first_b, n_a, n_b, bounds_a + bounds_b)
        pairs, times = pairs.astype("<i8"), times.astype("<i8")
        for i, at in enumerate(whole.tolist()):
            sizes = [len(split_a[at]), len(split_b[at]), int(groups[i + 1] - groups[i]), int(n_links[i])]
            lists = [x[cuts[i] : cuts[i + 1]].tobytes() for x in (pairs, times)]
            for column, value in zip(columns, [*sizes, digests[i], *lists], strict=True):
                column[at] = value
        return columns

    def _digests(self, ids_a, ids_b, last_a, last_b, first_a, first_b, n_a, n_b, bounds) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        n = len(self.written) // 3
        items = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
        signed_a, signed_b = ids_a.copy(), ids_b.copy()
        signed_a[last_a] += n
        signed_b[last_b] += 2 * n
        # A token of one kind is preceded by the other kind's earlier groups.
        items[np.arange(len(ids_a)) + np.repeat(first_b, n_a)] = signed_a
        items[np.arange(len(ids_b)) + np.repeat(first_a + n_a, n_b)] = signed_b
        _, offsets, data = self.written.take(pa.array(items)).buffers()
        cuts = np.frombuffer(offsets, dtype=np.int64)[bounds].tolist()
        data = memoryview(data)
        return [hashlib.sha256(data[a : b - 1]).hexdigest() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each pair, summed within a task."""
    held, n = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))], 0

    def rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["pair", "n"])

    for batch in batches:
        for value in batch.column("pairs"):
            keys = np.frombuffer(value.as_buffer(), dtype="<i8")
            held.append((keys, np.ones(len(keys), dtype=np.int64)))
            n += len(keys)
            if n > 2 * COUNTED_PAIRS:
                merged = _summed(*map(np.concatenate, zip(*held, strict=True)))
                if len(merged[0]) > COUNTED_PAIRS:
                    yield rows(*merged)
                    merged = merged[0][:0], merged[1][:0]
                held, n = [merged], len(merged[0])
    yield rows(*_summed(*map(np.concatenate, zip(*held, strict=True))))


def _lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs and times of all rows of a batch, and each entry's row."""
    pairs, times = batch.column("pairs").to_pylist(), batch.column("times").to_pylist()
    row = np.repeat(np.arange(batch.num_rows), [len(p) // 8 for p in pairs])
    return np.frombuffer(b"".join(pairs), dtype="<i8"), np.frombuffer(b"".join(times), dtype="<i8"), row


def _find(pairs: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
    return place, known[place] == pairs if len(known) else np.zeros(len(pairs), dtype=bool)


def align_tokens(documents: DataFrame, byte_level_file: str, piece_model_file: str, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Align two tokenizations of every whole text.

    A is the byte-level BPE of a space and the text, B the sentence-piece model
    of the text, which adds that space; special tokens' strings are plain text.
    Returns per row of ``documents``: ``doc_id``, the tokens ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links`` (pairs of tokens in one group),
    ``n_best`` (links whose pair of ids no other pair of the same A id beats,
    by the number of documents that hold it linked), ``count_sum`` (that number
    summed over the links) and ``groups_sha256``.

    Common ends are found by galloping from the shorter list of ends through
    the longer one. Counts cover all rows. Those of the most frequent pairs, at
    most ``common_pairs``, are handed to every task; links of all other pairs
    are joined with the table of counts.

    A null or empty text, and one that a tokenizer changes (the joined bytes
    are not the text), has no tokens: zeros and an empty digest. Repeated rows
    count as documents of their own; a null ``doc_id`` is kept; other columns
    are ignored. An empty table gives an empty result. A task holds a few MB of
    text at a time, or the longest text.
    """
    spark = documents.sparkSession
    with open(byte_level_file, encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_model_file, "rb") as file:
        piece_model = file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, piece_model)
        for batch in batches:
            for part in slices(batch, "text", 1 << 22):
                columns = aligner.align(part.column("text").fill_null("").to_pylist())
                types = [pa.int64()] * 4 + [pa.string()] + [pa.binary()] * 2
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), *arrays], names=names)

    names = [field.split(" ")[0] for field in ALIGNED.split(", ")]
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    aligned = saved(rows.mapInArrow(align, ALIGNED), "aligned-tokens", compression="zstd")

    n_ids_b = piece_tokens(piece_model).model.get_piece_size()
    counts = aligned.select("pairs").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = saved(counts, "token-pairs").withColumn("a", F.floor(F.col("pair") / n_ids_b))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    flagged = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    top = most_frequent(flagged, common_pairs).toArrow().sort_by("pair")
    table = spark.sparkContext.broadcast(tuple(top[name].to_numpy() for name in ("pair", "n", "best")))

    def add_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = table.value
        for batch in batches:
            pairs, times, row = _lists(batch)
            place, found = _find(pairs, known)
            place, times, row = place[found], times[found], row[found]
            sums = [np.zeros(batch.num_rows, dtype=np.int64) for _ in range(2)]
            np.add.at(sums[0], row, times * best[place])
            np.add.at(sums[1], row, times * count[place])
            kept = [batch.column(n) for n in names[:-2]]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, sums)], names=[*names[:-2], "n_best", "count_sum"])

    def rare_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table.value[0]
        for batch in batches:
            pairs, times, row = _lists(batch)
            rare = ~_find(pairs, known)[1]
            of_row = batch.column("row").to_numpy()[row[rare]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (of_row, pairs[rare], times[rare]))), names=["row", "pair", "times"])

    common = aligned.mapInArrow(add_common, ", ".join(ALIGNED.split(", ")[:-2]) + ", n_best long, count_sum long")
    rare = (
        aligned.select("row", "pairs", "times")
        .mapInArrow(rare_links, "row long, pair long, times long")
        .join(flagged, "pair")
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("n")).alias("rare_sum"))
    )
    return common.join(rare, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
