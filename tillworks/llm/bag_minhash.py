"""Bags of word shingles and their BagMinHash signatures (Ertl, "BagMinHash", 2018).

Each element has one Poisson process per weight level 1, 2, 3, ..., whose points are assigned to
random signature components. For each component, a bag keeps the earliest point across all levels
up to its elements' weights. Two bags then match in a component with probability equal to their
weighted Jaccard similarity.

Levels aren't enumerated individually. A range of levels is one higher-rate process, bisected only
while its next point could affect the signature, so the cost is logarithmic in the weight.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillworks.llm.arrays import (
    GOLDEN_GAMMA,
    WordTokens,
    sizes_to_offsets,
    changes,
    sizes_to_segment_ids,
    ranges,
    mix64,
)

# Of a point's 64 random bits, these low bits select its component; the rest set its waiting time.
_COMPONENT_BITS = 24

# Maximum number of points generated per process in one iteration.
_MAX_BURST = 128


class Bags(NamedTuple):
    """Non-empty multisets of 64-bit values. Bag `i` is `elements[bounds[i]:bounds[i + 1]]`, sorted."""

    elements: np.ndarray
    bounds: np.ndarray

    def weighted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bag index, value and count of each distinct element in each bag."""
        bag_ids = sizes_to_segment_ids(np.diff(self.bounds))
        run_starts = np.flatnonzero(changes(bag_ids, self.elements))
        return (
            bag_ids[run_starts],
            self.elements[run_starts],
            np.diff(run_starts, append=len(bag_ids)),
        )

    def as_sets(self) -> np.ndarray:
        """Make repeated elements distinct, so set overlap equals the bags' multiset overlap."""
        occurrence_indices = ranges(0, self.weighted()[2])
        return self.elements + occurrence_indices.astype(np.uint64) * GOLDEN_GAMMA


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> Bags:
    """Build a bag of hashed word shingles per text. Texts shorter than a shingle produce one."""
    words = WordTokens(texts)
    word_counts = np.diff(words.bounds)
    padded_bounds = sizes_to_offsets(np.maximum(word_counts, shingle_words))
    padded = np.zeros(padded_bounds[-1] + shingle_words, np.uint64)
    padded[ranges(padded_bounds[:-1], word_counts)] = words.symbols()
    hashes = np.zeros(padded_bounds[-1], np.uint64)
    for offset in range(shingle_words):
        hashes = hashes * GOLDEN_GAMMA + padded[offset : offset + len(hashes)]
    shingle_counts = np.diff(padded_bounds) - shingle_words + 1
    bags = Bags(
        mix64(hashes[ranges(padded_bounds[:-1], shingle_counts)]),
        sizes_to_offsets(shingle_counts),
    )
    for start, stop in pairwise(bags.bounds.tolist()):
        bags.elements[start:stop].sort()
    return bags


class _PoissonProcesses(NamedTuple):
    """Poisson processes for the weight levels in `(low, high]`, with next points at `time`."""

    item: np.ndarray
    low: np.ndarray
    high: np.ndarray
    time: np.ndarray
    state: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return self._make(column[indices] for column in self)


def _concat_processes(parts: list[_PoissonProcesses]) -> _PoissonProcesses:
    return _PoissonProcesses(*map(np.concatenate, zip(*parts)))


def _sample_exponential(bits: np.ndarray) -> np.ndarray:
    """Convert random bits to exponentially distributed waiting times with mean 1."""
    draws = (bits >> np.uint64(_COMPONENT_BITS)).view(np.int64) + 0.5
    return -np.log(draws * 2.0 ** (_COMPONENT_BITS - 64))


def _start_processes(
    elements: np.ndarray,
    item: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    time: np.ndarray,
) -> _PoissonProcesses:
    """Start processes at `time`, seeded only by the element and the level range."""
    state = mix64(elements[item] + (low + high).view(np.uint64) * GOLDEN_GAMMA)
    return _PoissonProcesses(
        item, low, high, time + _sample_exponential(state) / (high - low), state
    )


def _split_to_single_levels(
    elements: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> _PoissonProcesses:
    """Return the single-level processes, up to each weight, with a point within the time horizon.

    The initial level ranges are 1, 2, 3-4, 5-8 and so on. When a range is bisected, a random half
    inherits its next point, and the other half restarts from that time.
    """
    depths = np.frexp(weights - 1)[1] + 1
    high = 1 << ranges(0, depths)
    active = _start_processes(
        elements, sizes_to_segment_ids(depths), high >> 1, high, np.zeros(1)
    )
    leaves = []
    while len(active.item):
        is_relevant = (active.time <= horizons[active.item]) & (
            active.low < weights[active.item]
        )
        is_single_level = active.high - active.low == 1
        leaves.append(active.where(is_relevant & is_single_level))
        item, low, high, time, state = active.where(is_relevant & ~is_single_level)
        state, half = mix64(~state), (high - low) // 2
        shift = half * (state & np.uint64(1)).view(np.int64)
        continued = _PoissonProcesses(
            item, low + shift, low + shift + half, time, state
        )
        restarted = _start_processes(
            elements, item, high - shift - half, high - shift, time
        )
        active = _concat_processes([continued, restarted])
    return _concat_processes(leaves)


def _update_signatures(
    signatures: np.ndarray,
    bag_ids: np.ndarray,
    processes: _PoissonProcesses,
    horizons: np.ndarray,
) -> None:
    """Advance single-level processes to their bags' horizons, keeping each component's minimum."""
    num_hashes = signatures.shape[1]
    time = processes.time
    state = processes.state
    batch_size = 1
    while len(bag_ids):
        states = (
            state
            + np.arange(1, batch_size + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        bits = mix64(states)
        times = np.vstack([time, _sample_exponential(bits)])
        for previous, current in pairwise(times):
            current += previous
        components = (
            (bits.view(np.int64) & (2**_COMPONENT_BITS - 1)) * num_hashes
        ) >> _COMPONENT_BITS
        np.minimum.at(
            signatures.ravel(),
            (bag_ids * num_hashes + components).ravel(),
            times[:-1].ravel(),
        )
        active = np.flatnonzero(times[-1] <= horizons[bag_ids])
        bag_ids = bag_ids[active]
        time = times[-1, active]
        state = states[-1, active]
        batch_size = min(2 * batch_size, _MAX_BURST)


def compute_minhash_signatures(bags: Bags, num_hashes: int) -> np.ndarray:
    """Compute a signature of `num_hashes` arrival times per bag, independent of the other bags.

    Points are generated up to a time horizon that fills most signatures. Bags with a component
    beyond it are retried with the horizon doubled, so the result matches an unbounded run.
    """
    bag_ids, elements, weights = bags.weighted()
    horizons = num_hashes * (math.log(num_hashes) + 2) / np.diff(bags.bounds)
    signatures = np.full((len(horizons), num_hashes), np.inf)
    while len(bag_ids):
        processes = _split_to_single_levels(elements, weights, horizons[bag_ids])
        _update_signatures(signatures, bag_ids[processes.item], processes, horizons)
        incomplete = (signatures.max(axis=1) > horizons)[bag_ids]
        bag_ids = bag_ids[incomplete]
        elements = elements[incomplete]
        weights = weights[incomplete]
        horizons = 2 * horizons
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and hash each with its band index.

    Casting to float32 drops the low-order digits, where logarithms may differ between machines.
    """
    bands = (
        signatures.astype(np.float32)
        .view(np.uint32)
        .reshape(len(signatures), num_bands, -1)
    )
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for component in np.moveaxis(bands, 2, 0):
        keys = mix64(keys ^ component)
    return keys.view(np.int64)
