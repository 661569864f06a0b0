"""Remove duplicate byte substrings using a suffix array sorted only up to the window length."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tillworks.llm.arrays import ByteTokens, changes, ranges
from tillworks.llm.repeats import MAX_GROUP_SIZE, MatchStrategy, remove_repeats

DIGIT_BYTES = 4


def find_tied_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the suffixes in each bucket that share their first `depth` bytes, by MSD radix sort.

    Each pass splits the buckets on the next digit and drops singleton buckets. Returns the suffixes
    that are still tied, in sorted order, and their bucket ids. The sort is stable, so suffixes keep
    their input order within a bucket.
    """
    padded = np.append(data, np.zeros(DIGIT_BYTES, np.uint8))
    digits = np.ndarray(len(data), f">u{DIGIT_BYTES}", padded, strides=1).astype(
        np.int64
    )
    for offset in range(0, depth, DIGIT_BYTES):
        excess_bytes = max(0, offset + DIGIT_BYTES - depth)
        keys = (buckets << 8 * DIGIT_BYTES) | (
            digits[offset:][suffixes] >> 8 * excess_bytes
        )
        order = np.argsort(keys, kind="stable")
        is_bucket_start = changes(keys[order])
        is_tied = ~(is_bucket_start & np.roll(is_bucket_start, -1))
        suffixes = suffixes[order[is_tied]]
        buckets = np.cumsum(is_bucket_start[is_tied])
    return suffixes, buckets


def _find_repeats(
    runs: ByteTokens, groups: np.ndarray, _: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows that duplicate an earlier window in the same group."""
    counts = np.diff(runs.bounds) - window + 1
    suffixes = ranges(runs.bounds[:-1], counts)
    tied, buckets = find_tied_suffixes(
        runs.data, suffixes, np.repeat(groups, counts), window
    )
    is_repeated = np.zeros(len(runs.data), bool)
    is_repeated[tied[~changes(buckets)]] = True
    return is_repeated[suffixes]


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 100,
    whole_characters: bool = False,
    group_size: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that has an earlier occurrence.

    Occurrences are ordered by `doc_id`, then by offset. Substrings may overlap, never cross
    document boundaries, and are matched against the original input. Adds `size` (UTF-8 bytes),
    `removed` (merged (start, stop) ranges) and `kept` (the remaining bytes). A removal can split a
    multibyte character; `whole_characters` drops such fragments so that `kept` is valid UTF-8.

    Null texts are treated as empty, and null ids sort last. Different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    `group_size` limits how much a task sorts at once and does not affect the output.
    """
    strategy = MatchStrategy(ByteTokens, window, _find_repeats)
    return remove_repeats(docs, strategy, group_size, whole_characters)
