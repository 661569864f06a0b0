"""Minimizer selection over sliding token windows, used to match duplicate windows.

A window's anchor is its n-gram of `anchor_length` tokens with the lowest hash, leftmost on ties
(a minimizer; Roberts et al., "Reducing storage requirements for biological sequence comparison",
2004). It depends only on the window's content, so identical windows have the same anchor at the
same offset. Adjacent windows usually share an anchor, and those that do form a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillworks.llm.arrays import GOLDEN_GAMMA, ByteTokens, changes

# Number of windows hashed per chunk, chosen so the arrays fit in the CPU cache.
_CHUNK_WINDOWS = 15_000

# The low bits of each hash are replaced with its position, so the minimum also gives the argmin.
_POSITION_MASK = np.uint64((1 << 20) - 1)
MAX_WINDOW = int(_POSITION_MASK) - _CHUNK_WINDOWS


class AnchorRuns(NamedTuple):
    """Runs in ascending order. Windows in `[start, stop)` share the anchor at position `at`."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    at: np.ndarray
    anchor: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _iter_anchor_changes(
    symbols: np.ndarray, window_size: int, anchor_length: int
) -> Iterator[np.ndarray]:
    """Yield, per chunk, the window start, anchor position and anchor hash at each anchor change."""
    buffer_size = _CHUNK_WINDOWS + window_size
    powers = np.cumprod(np.full(buffer_size, GOLDEN_GAMMA))
    inverse_powers = (
        np.cumprod(np.full(buffer_size, pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64))
        * GOLDEN_GAMMA
    )
    positions = np.arange(buffer_size, dtype=np.uint64)
    prefix_sums = np.zeros(buffer_size, np.uint64)
    for offset in range(0, len(symbols) - window_size + 1, _CHUNK_WINDOWS):
        chunk = symbols[offset : offset + buffer_size - 1]
        count = len(chunk) - anchor_length + 1
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1 : len(chunk) + 1])
        hashes = (
            prefix_sums[anchor_length : anchor_length + count] - prefix_sums[:count]
        ) * inverse_powers[:count]
        minimizers = _sliding_minimum(
            hashes & ~_POSITION_MASK | positions[:count],
            window_size - anchor_length + 1,
        )
        run_starts = np.flatnonzero(changes(minimizers))
        anchor_pos = (minimizers[run_starts] & _POSITION_MASK).astype(np.int64)
        yield np.stack(
            [
                offset + run_starts,
                offset + anchor_pos,
                hashes[anchor_pos].view(np.int64),
            ]
        )


def find_anchor_runs(
    tokens: ByteTokens, window_size: int, anchor_length: int
) -> AnchorRuns:
    """Group the windows within each text into anchor runs. Positions are global across texts."""
    anchor_changes = [
        np.empty((3, 0), np.int64),
        *_iter_anchor_changes(tokens.symbols(), window_size, anchor_length),
    ]
    anchor_changes = np.concatenate(anchor_changes, axis=1)
    start, anchor_pos, anchor_hash = anchor_changes[:, changes(anchor_changes[1])]
    text_index = np.searchsorted(tokens.bounds, anchor_pos, "right") - 1
    stop = np.append(start, tokens.bounds[-1])[1:]
    start = np.maximum(start, tokens.bounds[text_index])
    stop = np.minimum(stop, tokens.bounds[text_index + 1] - window_size + 1)
    return AnchorRuns(
        *(
            column[start < stop]
            for column in (text_index, start, stop, anchor_pos, anchor_hash)
        )
    )
