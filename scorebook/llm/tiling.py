"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

The longest match length is found by binary search, extending all candidates at once by comparing
their hashes. Position pairs are never materialized, so repetitive texts need no extra memory.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The base of the rolling hash. It is odd, so it has an inverse modulo 2 ** 64.
_BASE = 0x100000001B3
_INVERSE = pow(_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    """A run of tokens shared by a benchmark item and a text, with its start position in each."""

    item_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_length: int
) -> list[Tile]:
    """Tile two arrays of 64-bit tokens with their shared runs, longest first.

    Tiles never overlap and are at least ``min_length`` tokens long. Ties are broken by the earliest
    start in the item, then by the earliest start in the text.
    """
    sequences = (_TokenSequence(item), _TokenSequence(text))
    tiles = []
    seeds = _CandidateRuns(0, np.arange(len(item)), np.arange(len(text)))
    max_length = len(item)
    while max_length >= min_length and (
        seeds := _find_shared_runs(*sequences, seeds, min_length)
    ):
        longest = _find_longest_runs(*sequences, seeds, max_length)
        tiles.extend(_mark_tiles(*sequences, longest))
        max_length = longest.length - 1
    return tiles


class _CandidateRuns(NamedTuple):
    """Start positions of uncovered ``length``-token runs whose hash occurs in both sequences."""

    length: int
    in_item: np.ndarray
    in_text: np.ndarray


class _TokenSequence:
    """A token array with a ``free`` mask of the tokens not yet covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.free = np.ones(len(tokens), bool)
        self._walls = np.array([len(tokens)])
        powers = np.cumprod(np.full(len(tokens), _BASE, np.uint64))
        self._undo = np.cumprod(np.full(len(tokens), _INVERSE, np.uint64))
        self._running = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(tokens * powers)]
        )

    def with_room(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Filter ``starts`` to positions that begin a run of ``length`` uncovered tokens."""
        free_lengths = self._walls[np.searchsorted(self._walls, starts)] - starts
        return starts[self.free[starts] & (free_lengths >= length)]

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the Karp-Rabin hash of the ``length`` tokens at each start position."""
        return (self._running[starts + length] - self._running[starts]) * self._undo[
            starts
        ]

    def cover(self, start: int, length: int) -> None:
        """Mark ``length`` tokens from ``start`` as covered by a tile."""
        self.free[start : start + length] = False
        self._walls = np.insert(self._walls, np.searchsorted(self._walls, start), start)


def _find_shared_runs(
    item: _TokenSequence, text: _TokenSequence, candidates: _CandidateRuns, length: int
) -> _CandidateRuns | None:
    """Return the candidates that extend to ``length`` in both sequences, or None if none do."""
    item_starts = item.with_room(candidates.in_item, length)
    text_starts = text.with_room(candidates.in_text, length)
    item_hashes = item.hashes(item_starts, length)
    text_hashes = text.hashes(text_starts, length)
    matched = _isin(text_hashes, item_hashes)
    if not matched.any():
        return None
    return _CandidateRuns(
        length,
        item_starts[_isin(item_hashes, text_hashes[matched])],
        text_starts[matched],
    )


def _isin(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(test_values)
    return np.searchsorted(sorted_values, values, "left") < np.searchsorted(
        sorted_values, values, "right"
    )


def _find_longest_runs(
    item: _TokenSequence, text: _TokenSequence, runs: _CandidateRuns, max_length: int
) -> _CandidateRuns:
    while runs.length < max_length:
        length = (runs.length + max_length + 1) // 2
        if longer_runs := _find_shared_runs(item, text, runs, length):
            runs = longer_runs
        else:
            max_length = length - 1
    return runs


def _mark_tiles(
    item: _TokenSequence, text: _TokenSequence, runs: _CandidateRuns
) -> Iterator[Tile]:
    """Tile each uncovered item run with the first uncovered text run that has identical tokens."""
    length = runs.length

    def is_free(sequence: _TokenSequence, start: int) -> bool:
        # A tile of the same length cannot overlap a run without covering one of its endpoints.
        return sequence.free[start] and sequence.free[start + length - 1]

    def zip_with_hashes(
        sequence: _TokenSequence, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        return zip(starts.tolist(), sequence.hashes(starts, length).tolist())

    text_starts_by_hash = defaultdict(deque)
    for start, run_hash in zip_with_hashes(text, runs.in_text):
        text_starts_by_hash[run_hash].append(start)
    for start, run_hash in zip_with_hashes(item, runs.in_item):
        if not is_free(item, start):
            continue
        queue = text_starts_by_hash[run_hash]
        item_tokens = item.tokens[start : start + length]
        while queue and not is_free(text, queue[0]):
            queue.popleft()
        for text_start in queue:
            if is_free(text, text_start) and np.array_equal(
                item_tokens, text.tokens[text_start : text_start + length]
            ):
                item.cover(start, length)
                text.cover(text_start, length)
                yield Tile(start, text_start, length)
                break
