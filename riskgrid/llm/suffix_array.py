"""Suffix arrays by induced sorting, and permuted common prefixes, in whole-array steps."""

from __future__ import annotations

import numpy as np

from riskgrid.llm.hashing import SpanHashes

LARGEST_ALPHABET = 256


def increasing(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one (S-type). The last, the sentinel, counts as such."""
    step = np.sign(np.diff(text.astype(np.int64)))
    at = np.where(step != 0, np.arange(len(step)), len(step))
    at = np.minimum.accumulate(at[::-1])[::-1]
    return np.append(np.append(step, 1)[at] > 0, True)


def put(suffixes: np.ndarray, text: np.ndarray, order: np.ndarray, edge: np.ndarray, step: int) -> None:
    """Append suffixes to the buckets of their first letters, forwards from the heads or backwards from the tails."""
    letters = text[order]
    by = np.argsort(letters.astype(np.uint16), kind="stable")  # a radix sort
    letters, counts = letters[by], np.bincount(letters, minlength=len(edge))
    within = np.arange(len(by)) - (np.cumsum(counts) - counts)[letters]
    suffixes[edge[letters] + step * within] = order[by]
    edge += step * counts


def induce(text: np.ndarray, rising: np.ndarray, leftmost: np.ndarray, letters: int) -> np.ndarray:
    """All suffixes in order, induced from the leftmost S-type ones, which come in order."""
    n = len(text)
    ends = np.cumsum(np.bincount(text, minlength=letters))
    starts = ends - np.bincount(text, minlength=letters)
    suffixes = np.empty(n, dtype=np.int64)
    seeds_at = np.cumsum(np.bincount(text[leftmost], minlength=letters))
    seeds = leftmost[np.argsort(text[leftmost], kind="stable")]
    head = starts.copy()
    for letter in range(letters):  # larger suffixes, from small to large
        done = starts[letter]
        while done < head[letter]:
            new = suffixes[done:head[letter]] - 1
            done = head[letter]
            new = new[(new >= 0)]
            new = new[(text[new] == letter) & ~rising[new]]
            suffixes[done:done + len(new)] = new
            head[letter] += len(new)
        before = np.concatenate([suffixes[starts[letter]:done], seeds[seeds_at[letter - 1] if letter else 0:seeds_at[letter]]]) - 1
        before = before[before >= 0]
        put(suffixes, text, before[(text[before] > letter) & ~rising[before]], head, 1)
    tail = ends - 1
    for letter in range(letters - 1, -1, -1):  # smaller suffixes, from large to small
        done = ends[letter] - 1
        while done > tail[letter]:
            new = suffixes[tail[letter] + 1:done + 1][::-1] - 1
            done = tail[letter]
            new = new[new >= 0]
            new = new[(text[new] == letter) & rising[new]]
            suffixes[done - len(new) + 1:done + 1] = new[::-1]
            tail[letter] -= len(new)
        before = np.concatenate([suffixes[done + 1:ends[letter]][::-1], suffixes[starts[letter]:head[letter]][::-1]]) - 1
        before = before[before >= 0]
        put(suffixes, text, before[(text[before] < letter) & rising[before]], tail, -1)
    suffixes[0] = n - 1
    return suffixes


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The suffixes of ``text`` in order. It ends with its only 0, and its letters are small numbers."""
    if len(text) == 1:
        return np.zeros(1, dtype=np.int64)
    letters, rising = int(text.max()) + 1, increasing(text)
    leftmost = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    order = induce(text, rising, leftmost, letters)
    is_leftmost = np.zeros(len(text), dtype=bool)
    is_leftmost[leftmost] = True
    order = order[is_leftmost[order]]
    until = np.append(leftmost[1:] + 1, len(text))[np.searchsorted(leftmost, order)]
    substring = SpanHashes(text).of(order, until)
    names = np.concatenate([[0], np.cumsum((substring[1:] != substring[:-1]) | (np.diff(until - order) != 0))])
    if names[-1] + 1 < len(names):  # equal substrings: sort what follows them
        reduced = np.empty(len(order), dtype=np.int64)
        reduced[np.searchsorted(leftmost, order)] = names
        base = names[-1] + 1 if names[-1] < LARGEST_ALPHABET else int(np.ceil(np.sqrt(names[-1] + 1)))
        digits = [reduced] if names[-1] < LARGEST_ALPHABET else [reduced // base, reduced % base]
        inner = suffix_array(np.append(np.stack(digits, axis=1).ravel() + 1, 0))
        inner = inner[(inner % len(digits) == 0) & (inner < len(digits) * len(reduced))] // len(digits)
        order = leftmost[inner]
    return induce(text, rising, order, letters)


def permuted_prefixes(text: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, its predecessor in suffix order and the length of their common prefix.

    Only prefixes that can't be extended to the left are compared; the others
    are one shorter than the prefix at the position before.
    """
    n = len(text)
    before = np.empty(n, dtype=np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    before[suffixes[0]] = n - 1
    at = np.arange(n)
    new = (before == 0) | (at == 0) | (text[at - 1] != text[before - 1])
    i = at[new & (at != suffixes[0])]
    j, length = before[i], np.zeros(len(i), dtype=np.int64)
    padded = np.append(text, np.zeros(1, text.dtype))
    active = np.arange(len(i))
    while len(active):
        active = active[padded[np.minimum(i[active] + length[active], n)] == padded[np.minimum(j[active] + length[active], n)]]
        length[active] += 1
    reach = np.zeros(n, dtype=np.int64)
    reach[i] = length + i
    return before, np.maximum(np.maximum.accumulate(reach) - at, 0)
