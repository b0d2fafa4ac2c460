"""String similarity helpers."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np


@lru_cache(maxsize=10_000)
def _places(name: str) -> dict[str, list[int]]:
    """Positions of each character of a name."""
    found: dict[str, list[int]] = {}
    for i, ch in enumerate(name):
        found.setdefault(ch, []).append(i)
    return found


def jaro(s: str, t: str) -> float:
    """Jaro similarity: matches within floor(max(|s|,|t|)/2) - 1 positions,
    each character matched once left to right; h = half the out-of-order matches.

    Each place of a character in ``t`` is passed once: one too far left for a
    place in ``s`` is so for all later ones."""
    if s == t:
        return 1.0 if s else 0.0
    ls, lt = len(s), len(t)
    if ls == 0 or lt == 0:
        return 0.0
    window = max(max(ls, lt) // 2 - 1, 0)
    places, passed = _places(t), {}
    s_match, t_match = [], []
    for i, ch in enumerate(s):
        at = places.get(ch)
        if at is None:
            continue
        k = passed.get(ch, 0)
        while k < len(at) and at[k] < i - window:
            k += 1
        if k < len(at) and at[k] <= i + window:
            s_match.append(ch)
            t_match.append(at[k])
            k += 1
        passed[ch] = k
    m = len(s_match)
    if m == 0:
        return 0.0
    t_match.sort()
    half = sum(ch != t[j] for ch, j in zip(s_match, t_match)) / 2.0
    return (m / ls + m / lt + (m - half) / m) / 3.0


def _character_counts(names: list[str]) -> np.ndarray:
    """How often each name has each character; characters that are equal modulo 64 count as one."""
    codes = [np.frombuffer(n.encode("utf-32-le"), dtype=np.uint32) % 64 for n in names]
    return np.array([np.bincount(c, minlength=64) for c in codes], dtype=np.int32).reshape(-1, 64)


def similar_names(left: list[str], right: list[str], threshold: float, rows: int = 200) -> Iterator[tuple[str, str, float]]:
    """Every pair of a ``left`` and a ``right`` name whose Jaro similarity reaches ``threshold``, with it.

    Jaro matches never exceed the characters that two names share, so only pairs that share enough are compared."""
    counts, lengths = _character_counts(right), np.array([len(n) for n in right])
    need = np.array([min_shared_chars(n, threshold) for n in lengths])
    for start in range(0, len(left), rows):
        some = left[start : start + rows]
        shared = np.zeros((len(some), len(right)), dtype=np.int32)
        for mine, theirs in zip(_character_counts(some).T, counts.T):
            if mine.any() and theirs.any():
                shared += np.minimum.outer(mine, theirs)
        own = np.array([len(n) for n in some])
        i, j = np.nonzero((shared >= need) & (shared >= np.array([min_shared_chars(n, threshold) for n in own])[:, None]))
        m = shared[i, j]
        close = m / own[i] + m / lengths[j] + 1.0 >= 3.0 * threshold - 1e-9
        for x, y in zip(i[close].tolist(), j[close].tolist()):
            similarity = jaro(some[x], right[y])
            if similarity >= threshold:
                yield some[x], right[y], similarity


def min_shared_chars(length: int, threshold: float) -> int:
    """Fewest characters a name of this length must share (as a multiset) with
    any partner whose Jaro similarity reaches ``threshold``.

    sim <= (m/|s| + m/|t| + 1) / 3, so m/|s| + m/|t| >= 3*threshold - 1 = r.
    For the shorter name this gives m >= r*|s|/2, for the longer m >= r*|t|*q/(1+q)
    with q = r - 1 the smallest length ratio; the smaller of the two bounds holds
    for every partner.
    """
    r = 3.0 * threshold - 1.0
    if r <= 1.0:
        return 1
    q = r - 1.0
    bound = min(r / 2.0, r * q / (1.0 + q)) * length
    return max(1, math.ceil(bound - 1e-9))
