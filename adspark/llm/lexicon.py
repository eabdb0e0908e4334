"""A word lexicon as a minimal acyclic transducer in one memory-mapped file.

Words that share an ending share its states. Every arc carries the number of
words that sort before those behind it, so the arcs of a word add up to its
position in sorted order, which selects its list of ids.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterable

import numpy as np


def compile_lexicon(entries: Iterable[tuple[bytes, tuple[int, ...]]]) -> bytes:
    """The file content for (word, ids) pairs; of a repeated word the last pair counts."""
    table = dict(entries)
    words = sorted(table)
    known: dict[tuple, int] = {}
    arcs: list[tuple] = []
    sizes: list[int] = []

    def freeze(node: list) -> int:
        """The state equal to ``node``, which is [final, (label, state)...]; states with equal futures are one."""
        key = tuple(node)
        if key not in known:
            known[key] = len(arcs)
            arcs.append(key)
            sizes.append(int(key[0]) + sum(sizes[to] for _, to in key[1:]))
        return known[key]

    path, last = [[False]], b""
    for word in [*words, b""]:
        common = next((i for i, (x, y) in enumerate(zip(word, last)) if x != y), min(len(word), len(last)))
        while len(path) > common + 1:
            state = freeze(path.pop())
            path[-1].append((last[len(path) - 1], state))
        path.extend([False] for _ in word[common:])
        if word or b"" in table:
            path[-1][0] = True
        last = word
    root = freeze(path[0])
    labels, targets, skips, starts = bytearray(), [], [], [0]
    for key in arcs:
        before = int(key[0])
        for label, to in key[1:]:
            labels.append(label)
            targets.append(to)
            skips.append(before)
            before += sizes[to]
        starts.append(len(labels))
    ids = [table[w] for w in words]
    parts = [starts, [int(k[0]) for k in arcs], targets, skips, np.r_[0, np.cumsum([len(x) for x in ids])], [i for x in ids for i in x]]
    arrays = [np.asarray(p, np.int32) for p in parts]
    return np.array([root, *map(len, arrays)], np.int32).tobytes() + b"".join(a.tobytes() for a in arrays) + bytes(labels)


def padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words as rows of one matrix, and their lengths."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    rows = np.zeros((len(words), int(sizes.max(initial=0))), np.uint8)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(words), np.uint8)
    return rows, sizes


class Lexicon:
    """Looks words up in a compiled file, whose pages all processes of a machine share."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.file = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        head = np.frombuffer(self.file, np.int32, 7)
        numbers = memoryview(self.file)[28 : 28 + 4 * int(head[1:].sum())].cast("i")
        ends = np.cumsum(head[1:]).tolist()
        self.root, self.labels_at = int(head[0]), 28 + 4 * ends[-1]
        self.starts, self.final, self.targets, self.skips, self.offsets, self.ids = (numbers[e - n : e] for e, n in zip(ends, head[1:].tolist()))
        labels = np.frombuffer(self.file, np.uint8, len(self.targets), self.labels_at)
        self.arcs = np.repeat(np.arange(len(self.final)), np.diff(self.starts)) << 8 | labels

    def get(self, word: bytes) -> tuple[int, ...] | None:
        state, rank, find, at = self.root, 0, self.file.find, self.labels_at
        for i in range(len(word)):
            arc = find(word[i : i + 1], at + self.starts[state], at + self.starts[state + 1]) - at
            if arc < 0:
                return None
            rank += self.skips[arc]
            state = self.targets[arc]
        return tuple(self.ids[self.offsets[rank] : self.offsets[rank + 1]]) if self.final[state] else None

    def get_all(self, words: list[bytes]) -> list[tuple[int, ...] | None]:
        """As ``get`` for many words, which all take each step together."""
        rows, sizes = padded(words)
        state, rank = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        targets, skips, going = np.asarray(self.targets), np.asarray(self.skips), np.arange(len(words))
        for step in range(rows.shape[1]):
            going = going[sizes[going] > step]
            arc = state[going] << 8 | rows[going, step]
            at = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            known = self.arcs[at] == arc if len(self.arcs) else np.zeros(len(going), bool)
            state[going[~known]] = -1
            going, at = going[known], at[known]
            rank[going] += skips[at]
            state[going] = targets[at]
        held = (state >= 0) & (np.asarray(self.final)[state] > 0)
        return [tuple(self.ids[self.offsets[r] : self.offsets[r + 1]]) if h else None for r, h in zip(rank.tolist(), held.tolist())]
