"""How conversations share their beginnings.

Conversations that begin with the same turns share a path in a trie; encoding
a shared path once saves its tokens for all but one of them. Sorted
conversations are cut into ranges. Each range builds a ternary search tree over
the numbers that its own dictionary gives to turns; nodes on the border of two
ranges are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.session import saved

# A turn's digest: role and text as one 128-bit number.
TURN_BYTES = 16
# Members of one conversation text are listed in blocks of 2**BLOCK_BITS ids.
BLOCK_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"

SEQUENCES = "shard long, path binary, words array<int>, n_convs long, conv_id long, ends_sha256 string"
# ``key`` names a node on a range's border, ``parent_key`` a parent there.
NODES = (
    "key binary, depth long, conv_id long, parent_key binary, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def _names(schema: str) -> list[str]:
    return [field.split(" ")[0] for field in schema.split(", ")]


class SearchTree:
    """A ternary search tree over sequences of numbers.

    A node compares one number; smaller and larger ones of the same place hang
    on its sides, the next place below it. Node 0 stands for the empty
    sequence and only has something below."""

    def __init__(self) -> None:
        self.number, self.parent, self.depth = [-1], [-1], [0]
        self.smaller, self.larger, self.below = [-1], [-1], [-1]

    def insert(self, sequence: list[int]) -> int:
        """The node at which ``sequence`` ends."""
        at = 0
        for number in sequence:
            branch, holder, node = self.below, at, self.below[at]
            while node >= 0 and self.number[node] != number:
                branch, holder = (self.smaller if number < self.number[node] else self.larger), node
                node = branch[node]
            if node < 0:
                node = len(self.number)
                branch[holder] = node
                for values, value in ((self.number, number), (self.parent, at), (self.depth, self.depth[at] + 1)):
                    values.append(value)
                for values in (self.smaller, self.larger, self.below):
                    values.append(-1)
            at = node
        return at

    def insert_sorted(self, sequences: list[list[int]]) -> list[int]:
        """Insert the middle one first, then those of both halves, which keeps
        the tree balanced."""
        ends, ranges = [0] * len(sequences), [(0, len(sequences))]
        while ranges:
            low, high = ranges.pop()
            if low < high:
                middle = (low + high) // 2
                ends[middle] = self.insert(sequences[middle])
                ranges += [(low, middle), (middle + 1, high)]
        return ends

    def walk(self) -> Iterator[int]:
        """All nodes, each before those below it."""
        left = [0]
        while left:
            node = left.pop()
            yield node
            left += [n for n in (self.smaller[node], self.larger[node], self.below[node]) if n >= 0]


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading numbers two sequences have in common."""
    n = min(len(a), len(b))
    differs = np.flatnonzero(a[:n] != b[:n])
    return int(differs[0]) if len(differs) else n


def _nodes_of_range(sequences: pa.Table) -> pa.Table:
    """All trie nodes of one range of sorted conversations.

    A row without members is the last conversation of the range before. What
    both ranges count of the path they share is taken off here, so the
    border's nodes can simply be summed."""
    sequences = sequences.sort_by("path")
    paths = sequences.column("path").to_pylist()
    sizes = [len(p) // TURN_BYTES for p in paths]
    digests = np.frombuffer(b"".join(paths), dtype=f"S{TURN_BYTES}")
    numbers = np.unique(digests, return_inverse=True)[1]
    cuts = np.cumsum([0, *sizes])
    coded = [numbers[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    members, smallest, ends = (sequences.column(n).to_pylist() for n in ("n_convs", "conv_id", "ends_sha256"))
    # Equal turns have equally many words.
    words_of = np.zeros(len(numbers), dtype=np.int64)
    words_of[numbers] = sequences.column("words").combine_chunks().flatten().to_numpy()
    before = coded.pop(0) if members[0] == 0 else None
    if before is not None:
        for values in (paths, sizes, members, smallest, ends):
            del values[0]

    tree = SearchTree()
    last_nodes = tree.insert_sorted([c.tolist() for c in coded])
    n = len(tree.number)
    n_convs, conv_id, digest = [0] * n, [None] * n, [None] * n
    children, leaves, savings = [0] * n, [0] * n, [0] * n
    own_words = [0, *words_of[tree.number[1:]].tolist()]
    for i, node in enumerate(last_nodes):
        n_convs[node], conv_id[node], digest[node] = members[i], smallest[i], ends[i]
    order = list(tree.walk())
    for node in reversed(order):
        leaves[node] = leaves[node] or 1
        savings[node] += (n_convs[node] - 1) * own_words[node]
        up = tree.parent[node]
        if up >= 0:
            n_convs[up] += n_convs[node]
            conv_id[up] = conv_id[node] if conv_id[up] is None else min(conv_id[up], conv_id[node])
            children[up] += 1
            leaves[up] += leaves[node]
            savings[up] += savings[node]

    keys: list[bytes | None] = [None] * n

    def on_border(path: bytes, node: int, depth: int) -> None:
        """Name the nodes of the first ``depth`` turns of a path."""
        line = []
        while node >= 0:
            line.append(node)
            node = tree.parent[node]
        so_far = hashlib.md5(usedforsecurity=False)
        for d, member in enumerate(reversed(line[-depth - 1 :])):
            so_far.update(path[(d - 1) * TURN_BYTES : d * TURN_BYTES] if d else b"")
            keys[member] = so_far.digest()

    on_border(paths[-1], last_nodes[-1], sizes[-1])
    if before is not None:
        depth = _shared(before, coded[0])
        on_border(paths[0], last_nodes[0], depth)
        node = last_nodes[0]
        while tree.depth[node] > depth:
            node = tree.parent[node]
        # The range before took the end of its last path for a leaf.
        continued, again, child = depth == len(before), 0, 0
        while node >= 0:
            again += own_words[node]
            savings[node] += again
            leaves[node] -= continued
            children[node] -= child
            node, child = tree.parent[node], 1

    parents = [tree.parent[v] for v in order]
    columns = [
        [keys[v] for v in order],
        [tree.depth[v] for v in order],
        [conv_id[v] for v in order],
        [keys[p] if p >= 0 else None for p in parents],
        [conv_id[p] if p >= 0 and keys[p] is None else None for p in parents],
        *([x[v] for v in order] for x in (n_convs, children, leaves, savings, digest)),
    ]
    types = [pa.binary(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5, pa.string()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=_names(NODES))


def _distinct_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text of a conversation from sorted blocks of its members.
    Lists of members pass through the digest and are never held."""
    shard, current, hashed = TaskContext.get().partitionId(), None, None

    def row() -> list[pa.Array]:
        values = [shard, *current, hashed.hexdigest()]
        types = [pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]
        return [pa.array([v], t) for v, t in zip(values, types, strict=True)]

    for batch in batches:
        done = []
        for path, words, n, smallest, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "words", "n_convs", "conv_id", "ids")), strict=True):
            if current and current[0] == path:
                current[2] += n
                hashed.update(b"," + ids.encode())
            else:
                if current:
                    done.append(row())
                current, hashed = [path, words, n, smallest], hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*done, strict=True)], names=_names(SEQUENCES))
    if current:
        yield pa.RecordBatch.from_arrays(row(), names=_names(SEQUENCES))


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Distinct conversations in order, each with the range it belongs to."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).alias("words"),
    )
    rows = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        named = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(named, allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    blocks = (
        whole.select(
            "conv_id",
            F.unhex(F.array_join(F.transform("t", lambda t: t["digest"]), "")).alias("path"),
            F.transform("t", lambda t: t["words"]).alias("words"),
        )
        .groupBy("path", F.shiftright("conv_id", BLOCK_BITS).alias("block"))
        .agg(
            F.first("words").alias("words"),
            F.count("*").alias("n_convs"),
            F.min("conv_id").alias("conv_id"),
            F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"),
        )
    )
    ranged = blocks.repartitionByRange("path").sortWithinPartitions("path", "block")
    return saved(ranged.mapInArrow(_distinct_sequences, SEQUENCES), "conversation-ranges")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations' beginnings.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name
    further ``conv_id`` that count even without turns. Two turns are equal if
    role and text are. Returns a row for each distinct sequence of the first
    ``depth`` turns, from the root without turns on:

    - ``conv_id``: the smallest of its members, the conversations that start
      with it; with ``depth`` it names the node; ``parent_conv_id`` is its
      parent's (null for the root);
    - ``n_convs`` members, ``n_children``, and ``n_leaves``: nodes without
      children in its subtree, itself included;
    - ``saved_tokens``: words that needn't be encoded again if each node of the
      subtree is encoded once, not once per member;
    - ``ends_sha256``: digest of the comma-joined ids of the conversations that
      end here, in rising order.

    A null role or text counts as empty, a null turn comes first, turns of
    equal number are ordered by a digest of their content, repeated rows are
    turns of their own, rows without ``conv_id`` and other columns are ignored,
    and an empty table has no nodes. Texts only pass through digests; the
    digests of one conversation, and of one range of sorted conversations
    without repeats, must fit in a task. Conversations that are all equal and
    those with the same first turn are spread over ranges or reduced first.
    """
    sequences = _sequences(turns, conversations)
    following = Window.orderBy("shard")
    last = sequences.groupBy("shard").agg(F.max(F.struct("path", "words")).alias("last"))
    before = last.select(F.lead("shard").over(following).alias("shard"), "last.path", "last.words").where("shard IS NOT NULL")
    before = before.select("*", F.lit(0).cast("long").alias("n_convs"))
    ranges = sequences.unionByName(before, allowMissingColumns=True)
    nodes = saved(ranges.groupBy("shard").applyInArrow(_nodes_of_range, NODES), "trie-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    border = (
        nodes.where("key IS NOT NULL")
        .groupBy("key")
        .agg(*(F.max(c).alias(c) for c in ("depth", "parent_key", "parent_conv_id", "ends_sha256")), F.min("conv_id").alias("conv_id"), *sums)
    )
    parents = border.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("border_conv_id"))
    return (
        nodes.where("key IS NULL")
        .unionByName(border)
        .join(parents, "parent_key", "left")
        .select(
            "conv_id",
            "depth",
            F.coalesce("border_conv_id", "parent_conv_id").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
