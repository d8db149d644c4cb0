"""Names for stretches of a sequence that do not depend on what surrounds them.

Rounds of renaming shorten a sequence of symbols: first runs of one symbol get a
name, then pairs.  In each pair round every symbol belongs to the left or the
right class, by a bit of its own name, and a left symbol followed by a right one
becomes one new symbol.  A name is a 64-bit code of what it stands for, so
all tasks of a cluster agree on names without exchanging a dictionary.

Equal stretches are renamed alike except near their two ends, where a symbol
may join one outside.  ``window_names`` follows, for every fixed-size window,
which symbols no outside can touch, round by round, and returns a symbol of the
last round that leaves any.  Two equal windows always get the same name.
"""

from __future__ import annotations

import numpy as np

from ledgerlens.llm.words import mix

_RUN, _LEFT, _RIGHT = (np.uint64(x) for x in (0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3))


def _name_runs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of one symbol become one symbol; also the new place of each old one."""
    begins = np.ones(len(symbols), dtype=bool)
    begins[1:] = symbols[1:] != symbols[:-1]
    place = np.cumsum(begins, dtype=np.int32) - np.int32(1)
    at = np.flatnonzero(begins)
    lengths = np.diff(np.append(at, len(symbols))).astype(np.uint64)
    named = symbols[at]
    long = lengths > 1
    named[long] = mix(named[long] * _RUN + lengths[long])
    return named, place


def _name_pairs(symbols: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Left-right pairs become one symbol; also new places and who is of the right class."""
    right = ((symbols >> np.uint64(turn % 64)) & np.uint64(1)).astype(bool)
    second = np.zeros(len(symbols), dtype=bool)
    second[1:] = right[1:] & ~right[:-1]
    begins = ~second
    place = np.cumsum(begins, dtype=np.int32) - np.int32(1)
    named = symbols[begins]
    pairs = np.flatnonzero(second)
    named[place[pairs]] = mix(symbols[pairs - 1] * _LEFT ^ mix(symbols[pairs] + _RIGHT))
    return named, place, right


def window_names(symbols: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """One name for each window symbols[start:start + size], by its content alone."""
    names = symbols[starts]
    if not len(starts):
        return names
    live, low, high = np.arange(len(starts)), starts.astype(np.int32), (starts + size).astype(np.int32)
    symbols, place = _name_runs(symbols)
    low, high = place[low] + 1, place[high - 1]  # runs at both ends may go on outside
    turn = 0
    while True:
        inside = low < high
        if not inside.all():
            live, low, high = live[inside], low[inside], high[inside]
        if not len(live):
            return names
        names[live] = symbols[low]
        symbols, place, right = _name_pairs(symbols, turn)
        low, high = place[low] + right[low], place[high - 1] + right[high - 1]
        turn += 1
