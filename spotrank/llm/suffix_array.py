"""Suffix arrays and common prefixes of one block of bytes, in numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_PACKED = 7  # symbols of nine bits in one 63-bit key


def join_strings(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, starts): the strings in a row, bytes as 1 to 256 and a 0 after each."""
    sizes = np.array([len(s) + 1 for s in strings], np.int64)
    symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int64) + 1
    symbols[np.cumsum(sizes) - 1] = 0
    return symbols, np.cumsum(sizes) - sizes


def _keys(symbols: np.ndarray) -> np.ndarray:
    """The next seven symbols from each place on, as one number."""
    padded = np.concatenate([symbols, np.zeros(_PACKED, np.int64)])
    keys = np.zeros(len(symbols), np.int64)
    for i in range(_PACKED):
        keys = keys << 9 | padded[i : i + len(symbols)]
    return keys


def suffix_array(symbols: np.ndarray, keys: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(order, rank) of all suffixes, by refinement after Larsson and Sadakane.

    Suffixes that agree in their first h symbols form a group.  Each round sorts the groups
    that are left by the ranks of the suffixes h symbols on, which doubles h; a group of
    one is never touched again.
    """
    keys = _keys(symbols) if keys is None else keys
    n, h = len(symbols), _PACKED
    order = np.argsort(keys)
    new = np.concatenate(([True], np.diff(keys[order]) != 0))
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    firsts = np.flatnonzero(new)
    rank[order] = np.repeat(firsts, np.diff(np.append(firsts, n)))
    single = new & np.append(new[1:], True)
    left = np.flatnonzero(~single)
    while len(left):
        suffixes = order[left]
        on = suffixes + h
        later = np.where(on < n, rank[np.minimum(on, n)] + n, np.maximum(2 * n - 1 - on, 0))  # a suffix that ends comes first
        sort_by = rank[suffixes] << 32 | later
        turn = np.argsort(sort_by)
        suffixes, sort_by = suffixes[turn], sort_by[turn]
        order[left] = suffixes
        new = np.concatenate(([True], np.diff(sort_by) != 0))
        firsts = np.flatnonzero(new)
        rank[suffixes] = np.repeat(left[firsts], np.diff(np.append(firsts, len(left))))
        left = left[~(new & np.append(new[1:], True))]
        h *= 2
    return order, rank[:n]


def common_prefixes(symbols: np.ndarray, order: np.ndarray, keys: np.ndarray | None = None) -> np.ndarray:
    """By place in ``symbols``: how many symbols its suffix shares with the one sorted before it.

    Kasai's observation, for all places at once: if the symbols before a suffix and before its
    neighbour agree, it shares one symbol less than the suffix before it.  Only the other
    places are compared.
    """
    keys = _keys(symbols) if keys is None else keys
    n = len(symbols)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    places = np.arange(n)
    follows = (places > 0) & (before > 0)
    follows[follows] = symbols[places[follows] - 1] == symbols[before[follows] - 1]
    fresh = np.flatnonzero(~follows)
    shared = np.zeros(len(fresh), np.int64)
    active = np.flatnonzero(before[fresh] >= 0)
    while len(active):
        a, b = fresh[active] + shared[active], before[fresh[active]] + shared[active]
        inside = np.maximum(a, b) < n - _PACKED
        a, b, active = a[inside], b[inside], active[inside]
        same = keys[a] == keys[b]
        rest = keys[a[~same]] ^ keys[b[~same]]
        shared[active[~same]] += sum((rest >> 9 * i == 0).astype(np.int64) for i in range(1, _PACKED))
        shared[active[same]] += _PACKED
        active = active[same]
    last = np.maximum.accumulate(np.where(follows, 0, places))
    by_place = np.zeros(n, np.int64)
    by_place[fresh] = shared
    return np.maximum(by_place[last] - (places - last), 0)


def repeated_starts(strings: Sequence[bytes], length: int) -> list[np.ndarray]:
    """For each string, where substrings of ``length`` bytes start that start elsewhere too,
    in the same or another string."""
    symbols, starts = join_strings([*strings, *[b""] * (_PACKED + 1)])  # a tail longer than one key
    keys = _keys(symbols)
    order, rank = suffix_array(symbols, keys)
    shared = common_prefixes(symbols, order, keys)
    after = np.append(shared[order][1:], 0)[rank]
    found = np.maximum(shared, after) >= length
    room = np.repeat(np.append(starts[1:], len(symbols)) - 1, np.diff(np.append(starts, len(symbols)))) - np.arange(len(symbols))
    found &= room >= length
    return [np.flatnonzero(found[a : a + len(s)]) for a, s in zip(starts, strings)]
