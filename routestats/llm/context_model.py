"""Prediction by partial matching over bytes: code lengths from counts of byte strings.

A string of ``ORDER`` + 1 bytes is a context and the byte that follows it. The
counts of all such strings are a trie of byte contexts: a shorter context is the
end of a longer one. A byte is coded in its longest known context. If it was
never seen there, the code escapes to the context one byte shorter, where bytes
already ruled out are excluded from the counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from routestats.llm.hashing import U64

ORDER = 5
#: Counts of contexts of up to two bytes are sent to every task; there are at most 256^3 of them.
SHARED_ORDER = 2
#: The part of a byte's first occurrence that goes to escapes.
ESCAPE = 0.5


def ending(strings: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of each string."""
    return strings & U64((1 << (8 * length)) - 1)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[begins], np.add.reduceat(counts[order], begins) if len(begins) else counts[:0]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted key, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class _Level:
    """All strings of one length with their counts, and the totals of each context."""

    strings: np.ndarray
    counts: np.ndarray

    def __post_init__(self):
        owners = self.strings >> U64(8)
        self.begins = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]][:len(owners)])
        self.contexts = owners[self.begins]
        self.totals = self._per_context(self.counts)
        self.kinds = np.diff(np.r_[self.begins, len(owners)])
        self.excluded = np.zeros(len(self.begins), np.int64)

    def _per_context(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.begins) if len(self.begins) else np.zeros(0, np.int64)

    def exclude_from(self, shorter: _Level, length: int) -> None:
        """How much of the shorter context's count belongs to bytes seen in each context."""
        at, known = _find(shorter.strings, ending(self.strings, length))
        counts = shorter.counts[at] if len(shorter.counts) else np.zeros(len(at), np.int64)
        self.excluded = self._per_context(np.where(known, counts, 0))


class ContextModel:
    """Code lengths from the counts of full strings, and those of strings of ``SHARED_ORDER`` + 1 bytes."""

    def __init__(self, strings: np.ndarray, counts: np.ndarray, shared: tuple[np.ndarray, np.ndarray]):
        seen = counts > 0
        self._levels = {}
        for order in range(ORDER, SHARED_ORDER, -1):
            self._levels[order] = _Level(*summed(ending(strings[seen], order + 1), counts[seen]))
        for order in range(SHARED_ORDER, -1, -1):
            self._levels[order] = _Level(*summed(ending(shared[0], order + 1), shared[1]))
        for order in range(1, ORDER + 1):
            self._levels[order].exclude_from(self._levels[order - 1], order)

    def log10_probability(self, strings: np.ndarray) -> np.ndarray:
        """Of each string's last byte after the bytes before it."""
        out = np.zeros(len(strings))
        live = np.arange(len(strings))
        excluded, kinds = np.zeros(len(strings)), np.zeros(len(strings))
        for order in range(ORDER, -1, -1):
            level = self._levels[order]
            wanted = ending(strings[live], order + 1)
            at, seen = _find(level.strings, wanted)
            node, known = _find(level.contexts, wanted >> U64(8))
            if not known.any():
                continue
            total = np.where(known, level.totals[node] - excluded[live], 0)
            new_kinds = np.where(known, level.kinds[node] - kinds[live], 0)
            hit, escape = seen & (total > 0), ~seen & (total > 0)
            out[live[hit]] += np.log10((level.counts[at[hit]] - ESCAPE) / total[hit])
            out[live[escape]] += np.log10(ESCAPE * new_kinds[escape] / total[escape])
            excluded[live], kinds[live] = np.where(known, level.excluded[node], 0), np.where(known, level.kinds[node], 0)
            live = live[~hit]
        # Bytes that no document has share what is left evenly.
        out[live] -= np.log10(256 - kinds[live])
        return out
