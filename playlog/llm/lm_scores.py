"""How much more a document resembles a target corpus than the background.

Two bigram models, one of target texts and one of all others, share a
vocabulary and their smoothing, and the background's counts are brought to the
size of the target's. A document's score is the difference of the two models'
losses per token: the lower, the more it reads like the target.

Every word and every pair of words is counted as itself. Pairs of the most
frequent words are counted in a matrix. All others are dealt out by a rare word
in them, so that one task has all there is to know about the words it is given,
and no task has a word that is everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.groups import runs
from playlog.llm.words import slices, word_fingerprints
from playlog.session import saved

# Frequent words are numbered from 0; any other word is RARE in the matrix, and
# a text's first word follows START.
FREQUENT = 1023
RARE, START = FREQUENT, FREQUENT + 1
# Weight of the unigram model in a bigram's probability, in tokens.
PRIOR = 50.0
# Tokens of the corpus for each part of the rare words.
PART_TOKENS = 1 << 22
# Marks the neighbour of a rare word as the fingerprint of the word before it.
_BEFORE = np.uint64(1 << 31)


def _shifted(values: np.ndarray, bounds: np.ndarray, start: int) -> np.ndarray:
    """The value before each one, ``start`` at the beginning of a text."""
    before = np.empty_like(values)
    before[1:] = values[:-1]
    before[bounds[:-1][np.diff(bounds) > 0]] = start
    return before


def _ids(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    if not len(frequent):
        return np.full(len(words), RARE)
    at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return np.where(frequent[at] == words, at, RARE)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, n = np.unique(word_fingerprints(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` (a fingerprint) and ``n`` of the whole vocabulary."""
    counts = documents.select("text").mapInArrow(_word_counts, "word long, n long")
    return saved(counts.groupBy("word").agg(F.sum("n").alias("n")), "words")


def bigram_counts(documents: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """Counts of the frequent words' bigrams, with all other words as one: of
    the background and of texts where ``target``."""
    shape = (2, START + 1, RARE + 1)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, shape[1] * shape[2]), dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds, _, _ = word_fingerprints(part.column("text"))
                ids = _ids(words, frequent)
                target = np.repeat(part.column("target").to_numpy(zero_copy_only=False).astype(bool), np.diff(bounds))
                cells = _shifted(ids, bounds, START) * shape[2] + ids
                for side in (0, 1):
                    counts[side] += np.bincount(cells[target == bool(side)], minlength=counts.shape[1])
        for side in (0, 1):
            cells = np.flatnonzero(counts[side])
            columns = [pa.array(cells + side * counts.shape[1]), pa.array(counts[side][cells])]
            yield pa.RecordBatch.from_arrays(columns, names=["cell", "n"])

    summed = documents.select("text", "target").mapInArrow(work, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape)
    counts.reshape(-1)[summed.column("cell").to_numpy()] = summed.column("n").to_numpy()
    return counts


class _Model:
    """One side's model as far as the frequent words tell; its counts are
    multiplied by ``scale``."""

    def __init__(self, counts: np.ndarray, scale: float, vocabulary: int) -> None:
        self.scale, self.total = scale, scale * counts.sum() + vocabulary
        self.single = self.unigram(counts.sum(axis=0))
        context = np.log(scale * counts.sum(axis=1) + PRIOR)
        # What a rare word contributes is left to its own part.
        self.losses = context[:, None] - np.log(scale * counts + PRIOR * self.single)
        self.losses[:, RARE] = context
        self.losses[RARE] = 0.0

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (self.scale * counts + 1.0) / self.total


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Number of the run of equal values that each row of sorted columns is in."""
    new = np.zeros(len(columns[0]), dtype=np.int64)
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.cumsum(new)


def _bounds(*columns: np.ndarray) -> np.ndarray:
    """Where the runs of equal values of sorted columns begin, and the end."""
    return np.append(np.flatnonzero(np.diff(_changes(*columns), prepend=-1)), len(columns[0]))


def _packed(values: np.ndarray) -> bytes:
    """The values compressed byte by byte: all first bytes, then all second ones
    and so on, as the higher bytes of small numbers are alike."""
    width = values.itemsize
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, width).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes, dtype: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).reshape(-1).view(dtype)


def _rare_pairs(frequent: np.ndarray, parts: int):
    """Every bigram with a rare word in it, and every rare word that ends a
    text, counted over a slice of texts and packed by the part of the rare word:
    the second one if both are. One more row per slice has its texts' keys and
    tells how often each pair occurs and in which texts."""
    names = ["slice", "part", "words", "sizes", "others", "targets", "backgrounds", "keys", "times", "texts"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                words, bounds, _, _ = word_fingerprints(rows.column("text"))
                ids = _ids(words, frequent)
                before = _shifted(words, bounds, 0)
                rare = np.flatnonzero(ids == RARE)
                after = np.flatnonzero((ids != RARE) & (_shifted(ids, bounds, START) == RARE))
                last = bounds[1:][np.diff(bounds) > 0] - 1
                last = last[ids[last] == RARE]
                word = np.concatenate([words[rare], before[after], words[last]])
                if not len(word):
                    continue
                other = np.concatenate([before[rare] >> np.uint64(33) | _BEFORE, ids[after].astype(np.uint64), np.full(len(last), RARE, np.uint64)])
                text = np.repeat(np.arange(rows.num_rows), np.diff(bounds))[np.concatenate([rare, after, last])]
                part = (word % np.uint64(parts)).astype(np.int32)
                order = np.lexsort((other, word, part))
                word, other, part, text = word[order], other[order].astype(np.uint32), part[order], text[order]

                pair, first = _changes(word, other), _bounds(word, other)[:-1]
                target = rows.column("target").to_numpy(zero_copy_only=False).astype(bool)[text]
                seen = [np.bincount(pair[side], minlength=len(first)).astype(np.int32) for side in (target, ~target)]
                of_word = _bounds(word[first])
                cuts = _bounds(part[first][of_word[:-1]])
                columns = (word[first][of_word[:-1]], cuts), (np.diff(of_word).astype(np.int32), cuts), *((x, of_word[cuts]) for x in (other[first], *seen))
                packed = [[_packed(x[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)] for x, at in columns]

                key = rows.column("key").to_numpy()
                of_slice = [_packed(x) for x in (key, seen[0] + seen[1], text.astype(np.int32))]
                numbers = np.full(len(cuts), key[0]), np.append(part[first][of_word[cuts[:-1]]], key[0] % parts).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, numbers), *(pa.array([*x, None], pa.binary()) for x in packed), *(pa.array([None] * (len(cuts) - 1) + [x], pa.binary()) for x in of_slice)],
                    names=names,
                )

    return work


def _rare_losses(models: tuple[_Model, _Model]):
    """The losses of the pairs of one part, in the order in which each slice
    lists them: the different ones and each pair's place among them. What is
    known of a slice's texts is passed on."""
    of_slice, answer = ["keys", "times", "texts"], ["losses", "places"]
    names = ["slice", "part", *answer, *of_slice]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held = [], []
        types = {"words": np.uint64, "sizes": np.int32, "others": np.uint32, "targets": np.int32, "backgrounds": np.int32}
        for batch in batches:
            asks = batch.column("texts").is_null()
            passed, batch = batch.filter(pc.invert(asks)), batch.filter(asks)
            nothing = [pa.nulls(passed.num_rows, pa.binary())] * 2
            yield pa.RecordBatch.from_arrays([passed.column("slice"), passed.column("part"), *nothing, *map(passed.column, of_slice)], names=names)
            numbers.append(batch.select(["slice", "part"]))
            held.extend(zip(*([_unpacked(x, t) for x in batch.column(name).to_pylist()] for name, t in types.items()), strict=True))
        if not held:
            return
        # The pairs of each slice lie side by side.
        cuts = np.cumsum([0, *(len(others) for _, _, others, _, _ in held)]).tolist()
        word, sizes, other, *seen = map(np.concatenate, zip(*held, strict=True))
        del held
        word = np.repeat(word, sizes)
        order = np.lexsort((other, word))
        word, other = word[order], other[order]
        pair, word = _changes(word, other), _changes(word)
        own, end = other >= _BEFORE, other == RARE
        losses = np.empty((len(order), 2), dtype=np.float32)
        for side, (model, times) in enumerate(zip(models, seen, strict=True)):
            times = times[order]
            count = np.bincount(word, weights=times * own)
            context = np.log(model.scale * (count - np.bincount(word, weights=times * end)) + PRIOR)[word]
            single = np.where(own, model.unigram(count)[word], model.single[np.where(own, RARE, other)])
            both = np.bincount(pair, weights=times)[pair]
            losses[order, side] = np.where(end, -context, np.where(own, context, 0.0) - np.log(model.scale * both + PRIOR * single))
        found = [np.unique(losses[a:b].view(np.int64)[:, 0], return_inverse=True) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        columns = [pa.array([_packed(x) for x in column], pa.binary()) for column in ([f[0] for f in found], [f[1].astype(np.int32) for f in found])]
        rows = pa.Table.from_batches(numbers).combine_chunks().to_batches()[0]
        yield pa.RecordBatch.from_arrays([*rows.columns, *columns, *[pa.nulls(len(found), pa.binary())] * 3], names=names)

    return work


def _summed_by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text from the losses of its slice's pairs, which come in the
    order of their parts."""
    for table, bounds in runs(batches, "slice"):
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            rows = table.slice(a, b - a).to_pylist()
            of_slice = next(row for row in rows if row["texts"] is not None)
            keys, times, text = (_unpacked(of_slice[n], t) for n, t in (("keys", np.int64), ("times", np.int32), ("texts", np.int32)))
            losses = [_unpacked(row["losses"], np.int64)[_unpacked(row["places"], np.int32)] for row in rows if row["losses"] is not None]
            each = np.repeat(np.concatenate(losses).view(np.float32).reshape(-1, 2), times, axis=0)
            sums = [pa.array(np.bincount(text, weights=each[:, side], minlength=len(keys))) for side in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(keys), *sums], names=["key", "target_loss", "background_loss"])


def score_difference(documents: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Cross-entropy difference of every whole document.

    ``documents``: ``doc_id, text``; ``target_ids``: ``doc_id`` of the texts
    that make up the target corpus; all others are the background. Returns
    ``doc_id``, ``n_tokens``, the losses per token ``target_loss`` and
    ``background_loss``, and their ``difference``. A text without words has
    losses of null, and a model without texts gives every token the same loss.

    Counting covers all documents and the whole vocabulary. Only the counts of
    frequent words, a matrix of fixed size, reach the driver and all workers.
    """
    chosen = target_ids.select("doc_id").distinct().withColumn("target", F.lit(True))
    # The number of targets grows with the corpus: joined in the same way at every size.
    marked = documents.select("doc_id", "text").join(chosen.hint("merge"), "doc_id", "left")
    # Written once, as every pass needs the texts; a row's key holds from then on.
    texts = saved(
        marked.select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"), F.monotonically_increasing_id().alias("key")),
        "marked",
        compression="zstd",
    )
    words = word_counts(texts)
    vocabulary, tokens = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    frequent = np.sort(top["word"].to_numpy(dtype=np.int64).view(np.uint64))
    background, target = bigram_counts(texts, frequent)
    scale = target.sum() / background.sum() if target.sum() and background.sum() else 1.0
    models = _Model(target, 1.0, max(vocabulary, 1)), _Model(background, scale, max(vocabulary, 1))
    shared = documents.sparkSession.sparkContext.broadcast([m.losses.astype(np.float32) for m in models])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, bounds, _, _ = word_fingerprints(part.column("text"))
                ids = _ids(found, frequent)
                before = _shifted(ids, bounds, START)
                columns = [part.column("key"), part.column("doc_id"), pa.array(np.diff(bounds))]
                for table in shared.value:
                    sums = np.append(0.0, np.cumsum(table[before, ids], dtype=np.float64))
                    columns.append(pa.array(sums[bounds[1:]] - sums[bounds[:-1]]))
                yield pa.RecordBatch.from_arrays(columns, names=["key", "doc_id", "n_tokens", "target_loss", "background_loss"])

    for model in models:
        del model.losses
    parts = max(8, tokens // PART_TOKENS + 1)
    of_slice = "keys binary, times binary, texts binary"
    rare = (
        texts.select("key", "text", "target")
        .mapInArrow(_rare_pairs(frequent, parts), f"slice long, part int, words binary, sizes binary, others binary, targets binary, backgrounds binary, {of_slice}")
        .repartitionById(parts, F.col("part"))
        .mapInArrow(_rare_losses(models), f"slice long, part int, losses binary, places binary, {of_slice}")
        .repartition("slice")
        .sortWithinPartitions("slice", "part")
        .mapInArrow(_summed_by_text, "key long, target_loss double, background_loss double")
    )
    of_frequent = texts.select("key", "doc_id", "text").mapInArrow(work, "key long, doc_id long, n_tokens long, target_loss double, background_loss double")
    summed = (
        of_frequent.unionByName(rare, allowMissingColumns=True)
        .groupBy("key")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), *(F.sum(c).alias(c) for c in ("target_loss", "background_loss")))
    )
    return summed.select(
        "doc_id", "n_tokens", *((F.col(c) / F.nullif("n_tokens", F.lit(0))).alias(c) for c in ("target_loss", "background_loss"))
    ).withColumn("difference", F.col("target_loss") - F.col("background_loss"))
