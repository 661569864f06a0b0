"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# A task works on about this much text at a time, and counts each row as at least a short text.
CHUNK_BYTES = 2 << 20
_ROW_BYTES = 512


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one to one onto others that look random."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some items begins if they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For items laid end to end, the item that each position belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """All positions of some ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row and each one that differs from the row before it."""
    marks = np.ones(len(columns[0]), bool)
    marks[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return marks


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty: float
) -> np.ndarray:
    """Reduce the rows between each two neighbouring bounds, or give `empty` if there are none."""
    result = np.full((len(bounds) - 1, *values.shape[1:]), empty, values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    result[filled] = ufunc.reduceat(values, bounds[filled])
    return result


def chunks(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into slices whose sizes add up to at most `budget`. A larger item stands alone."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(texts: pa.Array, budget: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a batch into slices of whole texts that are small enough to work on at once."""
    return chunks(np.maximum(pc.binary_length(texts).to_numpy(), _ROW_BYTES), budget)


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Cut a buffer of bytes into values of the given sizes, without copying it."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of some strings laid end to end, and the length of each string."""
    wide = ByteTokens(strings).data.tobytes().decode().encode("utf-32-le")
    return np.frombuffer(wide, "<u4"), pc.utf8_length(strings).to_numpy().astype(
        np.int64
    )


class ByteTokens:
    """Texts without nulls as one sequence of tokens, here their bytes.

    Text `i` has the tokens from `bounds[i]` to `bounds[i + 1]`, and the part of `data` from
    `offsets[i]` to `offsets[i + 1]`.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = self.offsets = offsets - offsets[0]

    def symbols(self) -> np.ndarray:
        """A number for each token, which is the same for equal tokens in every task."""
        return self.data

    def extents(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where in `data` some non-empty ranges of tokens begin and end."""
        return starts, stops

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """The text of some non-empty ranges of tokens."""
        starts, stops = self.extents(starts, stops)
        return to_binary_array(
            self.data[ranges(starts, stops - starts)], stops - starts
        )


class WordTokens(ByteTokens):
    """Texts as one sequence of words, which spaces, tabs and line breaks separate."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        joined = np.zeros(len(self.data) + 1, bool)
        joined[1:-1] = self._in_word[1:] & self._in_word[:-1]
        joined[self.offsets] = False
        self._starts = np.flatnonzero(self._in_word & ~joined[:-1])
        self._stops = np.flatnonzero(self._in_word & ~joined[1:]) + 1
        self.bounds = np.searchsorted(self._starts, self.offsets)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's index in a list of the distinct words, and that list."""
        words = to_binary_array(self.data[self._in_word], self._stops - self._starts)
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def symbols(self) -> np.ndarray:
        indices, distinct = self.numbered()
        hashes = map(xxhash.xxh3_64_intdigest, distinct.to_numpy(zero_copy_only=False))
        return np.fromiter(hashes, np.uint64, len(distinct))[indices]

    def extents(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._starts[starts], self._stops[stops - 1]
