"""A minimal acyclic transducer from words to token ids.

The words share their beginnings and their endings, and the numbers met on the
way through the automaton add up to the word's place in sorted order, under
which its ids are stored. Everything lies in one flat file that workers map
into memory, so all workers of a machine share it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_PARTS = ("arc_keys", "arc_targets", "arc_skips", "final", "id_bounds", "ids")


def build(words: Sequence[bytes], ids: Sequence[Sequence[int]]) -> bytes:
    """The file for distinct ``words`` and their ids."""
    order = sorted(range(len(words)), key=words.__getitem__)
    registry: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    # The path of the latest word: per state whether it is final, and its arcs.
    path: list[list] = [[False, []]]

    def settle(depth: int) -> None:
        """Replace the path below ``depth`` by registered states."""
        while len(path) > depth + 1:
            final, arcs = path.pop()
            key = (final, tuple(arcs))
            if key not in registry:
                registry[key] = len(states)
                states.append(key)
            path[-1][1][-1] = (path[-1][1][-1][0], registry[key])

    before = b""
    for i in order:
        word = words[i]
        shared = 0
        while shared < min(len(word), len(before)) and word[shared] == before[shared]:
            shared += 1
        settle(shared)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        before = word
    settle(0)
    states.append((path[0][0], tuple(path[0][1])))

    below = np.zeros(len(states), dtype=np.int64)
    keys, targets, skips = [], [], []
    for number, (final, arcs) in enumerate(states):  # targets come before their sources
        seen = int(final)
        for byte, target in arcs:
            keys.append(number * 256 + byte)
            targets.append(target)
            skips.append(seen)
            seen += int(below[target])
        below[number] = seen
    arrays = {
        "arc_keys": np.array(keys, dtype=np.int64),
        "arc_targets": np.array(targets, dtype=np.int64),
        "arc_skips": np.array(skips, dtype=np.int64),
        "final": np.array([s[0] for s in states], dtype=np.int64),
        "id_bounds": np.cumsum([0, *(len(ids[i]) for i in order)], dtype=np.int64),
        "ids": np.array([x for i in order for x in ids[i]], dtype=np.int64),
    }
    head = json.dumps({name: len(arrays[name]) for name in _PARTS}).encode().ljust(256)
    return head + b"".join(arrays[name].tobytes() for name in _PARTS)


class Lexicon:
    """Looks up many words at once in a memory-mapped file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            sizes = json.loads(file.read(256))
        whole, at = np.memmap(path, dtype=np.int64, mode="r", offset=256, shape=(sum(sizes.values()),)), 0
        for name in _PARTS:
            setattr(self, name, whole[at : at + sizes[name]])
            at += sizes[name]
        self.root = len(self.final) - 1

    def find(self, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The place of each word (bytes ``raw``, cut at ``bounds``), or -1."""
        n = len(bounds) - 1
        place = np.full(n, -1, dtype=np.int64)
        left = np.arange(n)
        state, index, at = np.full(n, self.root), np.zeros(n, dtype=np.int64), bounds[:-1].copy()
        while len(left):
            over = at == bounds[left + 1]
            ended = over & (self.final[state] == 1)
            place[left[ended]] = index[ended]
            left, state, index, at = left[~over], state[~over], index[~over], at[~over]
            if not len(left) or not len(self.arc_keys):
                break
            key = state * 256 + raw[at]
            arc = np.minimum(np.searchsorted(self.arc_keys, key), len(self.arc_keys) - 1)
            known = self.arc_keys[arc] == key
            arc, left = arc[known], left[known]
            index, at = index[known] + self.arc_skips[arc], at[known] + 1
            state = self.arc_targets[arc]
        return place


def words_to_bytes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all words and their n + 1 bounds."""
    array = pa.array(words, pa.large_string())
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[: len(words) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[: bounds[-1]] if data is not None else np.empty(0, dtype=np.uint8)
    return raw, bounds
