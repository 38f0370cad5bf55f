"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary and merges come from a tokenizer file; nothing is trained. The
corpus' most frequent words are encoded once and compiled into a transducer
(``lexicon``) that every worker maps into memory. Words it doesn't hold are
merged exactly, many at a time.
"""

from __future__ import annotations

import heapq
import json
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm import lexicon
from playlog.llm.frequent import most_frequent
from playlog.llm.words import slices
from playlog.session import saved, scratch_path

# The split of text into words that byte-level BPE vocabularies are made for.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Frequent words compiled into the transducer; all others are merged exactly.
LEXICON_WORDS = 32_768
# Words longer than this many bytes are merged with a queue, one at a time.
LONG_WORD = 96
# Encodings a worker keeps before it starts anew.
CACHED_WORDS = 300_000


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character:
    printable Latin-1 as itself, the others as characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merges, token bytes and special tokens of one tokenizer file."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        vocab = spec["model"]["vocab"]
        as_byte = _byte_of_char()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for text, number in vocab.items():
            tokens[number] = bytes(as_byte[c] for c in text) if text not in self.special else text.encode()
        for text, number in self.special.items():
            tokens[number] = text.encode()
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_bounds = np.cumsum([0, *map(len, tokens)])
        self.of_byte = np.zeros(256, dtype=np.int64)
        for char, byte in as_byte.items():
            self.of_byte[byte] = vocab[char]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.unranked = len(merges)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], self.unranked)

    def merge_all(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and their bounds: in each step every word merges
        its lowest-ranked pair wherever it occurs, until none is left."""
        n = len(bounds) - 1
        symbols, word = self.of_byte[raw], np.repeat(np.arange(n), np.diff(bounds))
        done_symbols, done_words = [], []
        while len(symbols):
            rank = np.full(len(symbols), self.unranked)
            inner = np.flatnonzero(word[1:] == word[:-1])
            rank[inner] = self.ranks(symbols[inner], symbols[inner + 1])
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            active = lowest < self.unranked
            if not active.all():
                done_symbols.append(symbols[~active])
                done_words.append(word[~active])
                symbols, word, rank, lowest = symbols[active], word[active], rank[active], lowest[active]
            at = np.flatnonzero(rank == lowest)
            if len(at) > 1:
                # Overlapping pairs of one repeated symbol merge from the left.
                new_run = np.append(True, at[1:] != at[:-1] + 1)
                run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
        if not done_words:
            return np.empty(0, dtype=np.int64), np.zeros(n + 1, dtype=np.int64)
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_symbols)[order], np.searchsorted(word[order], np.arange(n + 1))

    def merge_long(self, word: bytes) -> list[int]:
        """Ids of one word; the time grows with n log n."""
        symbols = self.of_byte[np.frombuffer(word, dtype=np.uint8)]
        ranks = self.ranks(symbols[:-1], symbols[1:])
        queue = [(int(r), i, int(symbols[i]), int(symbols[i + 1])) for i, r in enumerate(ranks) if r < self.unranked]
        heapq.heapify(queue)
        ids: list[int | None] = symbols.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank_of = {}
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j] = int(self.merged[rank]), None
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids):
                    pair = (ids[a], ids[b])
                    if pair not in rank_of:
                        rank_of[pair] = int(self.ranks(np.array([pair[0]]), np.array([pair[1]]))[0])
                    if rank_of[pair] < self.unranked:
                        heapq.heappush(queue, (rank_of[pair], a, *pair))
        return [x for x in ids if x is not None]


class Encoder:
    """Encodes texts with a vocabulary and a memory-mapped lexicon."""

    def __init__(self, vocabulary: Vocabulary, path: str | None = None) -> None:
        self.vocabulary = vocabulary
        self.lexicon = lexicon.Lexicon(path) if path else None
        self.known: dict[str, bytes] = {}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def words(self, text: str) -> list[str]:
        if self.specials and self.specials.search(text):
            parts = self.specials.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else WORD.findall(part))]
        return WORD.findall(text)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each word."""
        raw, bounds = lexicon.words_to_bytes(words)
        result: list[bytes] = [b""] * len(words)
        rest = np.arange(len(words))
        if self.lexicon:
            place = self.lexicon.find(raw, bounds)
            stored = self.lexicon.ids.astype("<i4").tobytes() if len(place) else b""
            for i in np.flatnonzero(place >= 0).tolist():
                first, end = self.lexicon.id_bounds[place[i]], self.lexicon.id_bounds[place[i] + 1]
                result[i] = stored[4 * first : 4 * end]
            rest = np.flatnonzero(place < 0)
        sizes = np.diff(bounds)
        for i in rest[sizes[rest] > LONG_WORD].tolist():
            result[i] = np.array(self.vocabulary.merge_long(raw[bounds[i] : bounds[i + 1]].tobytes()), dtype="<i4").tobytes()
        rest = rest[sizes[rest] <= LONG_WORD]
        inside = np.zeros(len(raw) + 1, dtype=np.int64)
        np.add.at(inside, bounds[rest], 1)
        np.add.at(inside, bounds[rest + 1], -1)
        ids, cuts = self.vocabulary.merge_all(raw[np.cumsum(inside)[:-1] > 0], np.append(0, np.cumsum(sizes[rest])))
        packed = ids.astype("<i4").tobytes()
        for i, first, end in zip(rest.tolist(), (4 * cuts[:-1]).tolist(), (4 * cuts[1:]).tolist(), strict=True):
            result[i] = packed[first:end]
        for i, w in enumerate(words) if self.vocabulary.special else ():
            if w in self.vocabulary.special:
                result[i] = np.array([self.vocabulary.special[w]], dtype="<i4").tobytes()
        return result

    def encode(self, texts: list[str]) -> pa.Array:
        """Token ids of each text, as an Arrow list array."""
        split = [self.words(t) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        new = list({w for words in split for w in words if w not in self.known})
        self.known.update(zip(new, self.encode_words(new), strict=True))
        packed = [b"".join(map(self.known.__getitem__, words)) for words in split]
        ids = np.frombuffer(b"".join(packed), dtype="<i4")
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(p) // 4 for p in packed)]), pa.int32()), pa.array(ids))


def decode(vocabulary: Vocabulary, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    """The texts of lists of token ids cut at ``bounds``."""
    first, size = vocabulary.token_bounds[ids], np.diff(vocabulary.token_bounds)[ids]
    ends = np.append(0, np.cumsum(size))
    raw = vocabulary.token_bytes[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])].tobytes()
    cuts = ends[bounds].tolist()
    return [raw[a:b].decode("utf-8", errors="replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _count_words(vocabulary: Vocabulary):
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], schema=schema)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counts = Encoder(vocabulary), Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(encoder.words(text.as_py() or ""))
                if len(counts) > CACHED_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return work


def compile_lexicon(documents: DataFrame, vocabulary: Vocabulary, size: int = LEXICON_WORDS) -> str:
    """Count the words of all texts, compile the most frequent ones, up to
    ``size``, and hand the file to every executor; returns its name."""
    spark = documents.sparkSession
    counted = documents.select("text").mapInArrow(_count_words(vocabulary), "word string, n long")
    short = counted.where(F.length("word") <= LONG_WORD // 4)
    counts = saved(short.groupBy("word").agg(F.sum("n").alias("n")), "word-counts", compression="zstd")
    top = most_frequent(counts, size).collect()
    words = [row["word"] for row in top if row["word"] not in vocabulary.special]
    encoded = [np.frombuffer(ids, dtype="<i4").tolist() for ids in Encoder(vocabulary).encode_words(words)]
    path = scratch_path(spark, "lexicon")
    _write(spark, path, lexicon.build([w.encode() for w in words], encoded))
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def _write(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a file with Hadoop's file systems, as the folder may be in any."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    stream.write(content)
    stream.close()


def encode_documents(documents: DataFrame, tokenizer_file: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Encode every whole text; adds ``token_ids`` (array of int) to
    ``doc_id`` and drops the other columns.

    ``tokenizer_file`` is a byte-level BPE tokenizer in JSON, read where the
    job is started. The special tokens' own strings in a text become their
    ids; nothing is added, cut off or padded. A null text counts as empty and
    has no ids. Repeated rows are each encoded. Memory is bounded by a few MB
    of text at a time, or by the longest text.
    """
    vocabulary = Vocabulary(Path(tokenizer_file).read_text(encoding="utf-8"))
    name = compile_lexicon(documents, vocabulary, lexicon_words)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, SparkFiles.get(name))
        for batch in batches:
            for part in slices(batch, "text", 1 << 22):
                texts = part.column("text").fill_null("").to_pylist()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), encoder.encode(texts)], names=["doc_id", "token_ids"])

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``. Bytes that are no valid
    UTF-8 (ids cut off inside a character) become U+FFFD."""
    vocabulary = Vocabulary(Path(tokenizer_file).read_text(encoding="utf-8"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids").fill_null([])
            bounds = lists.offsets.to_numpy()
            ids = lists.values.to_numpy()
            at, texts = 0, []
            while at < len(lists):
                stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + (1 << 19), side="right")) - 1)
                texts += decode(vocabulary, ids[bounds[at] : bounds[stop]], bounds[at : stop + 1] - bounds[at])
                at = stop
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(work, "doc_id long, token_ids array<int>, decoded string")
