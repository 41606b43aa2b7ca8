"""A word list with ids as a minimal acyclic automaton in one mappable file.

Words that end alike share the states of their endings.  Every edge knows how
many words come before those it leads to, so the sum along a word's path is its
place in sorted order, and with that its ids.  An edge is stored in the slot
that its state's base and its label add up to, so following it takes one look.
All processes of a machine that map the file share its memory.
"""

from __future__ import annotations

import mmap
from collections.abc import Mapping, Sequence

import numpy as np


def write_lexicon(path: str, words: Mapping[bytes, Sequence[int]]) -> None:
    """Compile ``words`` (UTF-8 bytes to token ids) into the file ``path``."""
    states: dict[tuple, int] = {}
    edges: list[tuple] = []
    sizes: list[int] = []

    def seal(final: bool, children: list[tuple[int, int]]) -> int:
        """The state with these edges, shared with every equal state."""
        key = (final, *children)
        if key not in states:
            states[key] = len(edges)
            edges.append(key)
            sizes.append(final + sum(sizes[child] for _, child in children))
        return states[key]

    ordered = sorted(words)
    path_open: list[list] = [[False, []]]
    previous = b""
    for word in [*ordered, b""]:
        shared = next((i for i, (a, b) in enumerate(zip(previous, word)) if a != b),
                      min(len(previous), len(word)))
        while len(path_open) > shared + 1:
            state = seal(*path_open.pop())
            path_open[-1][1].append((previous[len(path_open) - 1], state))
        path_open += [[False, []] for _ in word[shared:]]
        path_open[-1][0] |= word in words
        previous = word
    root = seal(*path_open[0])

    bases = place_states(edges)
    slots = max(bases) + 256
    owner, target, before = (np.zeros(slots, np.uint32) for _ in range(3))
    final = np.zeros(slots, np.uint32)
    for base, (ends, *children) in zip(bases, edges):
        final[base] = count = int(ends)
        for label, child in children:
            owner[base + label], target[base + label] = base, bases[child]
            before[base + label] = count
            count += sizes[child]
    starts = np.cumsum([0, *(len(words[w]) for w in ordered)], dtype=np.uint32)
    ids = np.array([i for w in ordered for i in words[w]], np.uint32)
    with open(path, "wb") as out:
        for part in (np.array([bases[root], slots, len(starts)], np.uint32),
                     owner, target, before, final, starts, ids):
            out.write(part.tobytes())


def place_states(edges: list[tuple]) -> list[int]:
    """A distinct base for each state such that no two edges share the slot
    ``base + label``.  Bases start at 1, so slot owner 0 means no edge."""
    used: set[int] = set()
    bases, taken, start = [], set(), 1
    for _, *children in edges:
        base = start
        while base in taken or any(base + label in used for label, _ in children):
            base += 1
        taken.add(base)
        used.update(base + label for label, _ in children)
        bases.append(base)
        start += 1 + len(children)  # leaves room, so that searches stay short
    return bases


class Lexicon:
    """Reads a compiled word list through a memory map."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        numbers = memoryview(self._map).cast("I")
        self._root, slots, count = numbers[:3]
        self._owner, self._target, self._before, self._final = (
            numbers[3 + i * slots:3 + (i + 1) * slots] for i in range(4))
        self._starts = numbers[3 + 4 * slots:3 + 4 * slots + count]
        self._ids = 4 * (3 + 4 * slots + count)

    def get(self, word: bytes) -> bytes | None:
        """The ids of ``word`` as 32-bit numbers, or None if it is not there."""
        owner, target, before = self._owner, self._target, self._before
        base, place = self._root, 0
        for label in word:
            slot = base + label
            if owner[slot] != base:
                return None
            place += before[slot]
            base = target[slot]
        if not self._final[base]:
            return None
        return self._map[self._ids + 4 * self._starts[place]:self._ids + 4 * self._starts[place + 1]]
