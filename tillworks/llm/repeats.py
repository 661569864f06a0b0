"""Spark pipeline that deduplicates passages by partitioning a corpus into groups that fit in memory.

A window is a fixed number of consecutive tokens in one document. It is a repeat if an identical
window starts earlier, in which case all its tokens are removed. Shuffling every window would
multiply the corpus size by the window length, so the work is partitioned by anchor instead:

1. Shuffle only the anchor hashes. A window whose anchor is unique cannot have a duplicate.
2. Shuffle the remaining candidates as runs, in which adjacent windows share their text. Deduplicate
   the runs, keeping the earliest; partial aggregation does some of this before the shuffle.
3. Group runs by anchor. Split oversized groups using longer anchors, up to the full window, so that
   even a passage present in every document causes no skew.
4. Build a suffix index over each group to find first occurrences. It compares the actual tokens, so
   a hash collision only merges two groups.
5. Remove all other candidate windows from their documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.anchors import MAX_WINDOW, find_anchor_runs
from tillworks.llm.arrays import (
    CHUNK_BYTES,
    ByteTokens,
    sizes_to_offsets,
    changes,
    chunks,
    sizes_to_segment_ids,
    ranges,
    iter_text_chunks,
)
from tillworks.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    document_key_columns,
    text_bytes,
    make_text_udf,
    enrich_with_lookup,
    workspace,
)
from tillworks.operators.joins import splittable_join, union_all
from tillworks.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

# Maximum number of runs per group.
MAX_GROUP_SIZE = 2000

# Successive anchor lengths, as fractions of the window length.
_ANCHOR_LENGTH_RATIOS = (0.4, 0.7, 0.9, 1.0)

# Small groups are indexed together, in batches of roughly this many bytes of text.
_INDEX_BATCH_BYTES = 256 << 10


@dataclass(frozen=True)
class MatchStrategy:
    """Tokenization, window length and search function used to detect repeated passages.

    `find_repeats` takes the tokenized runs of one or more complete groups, each run's group id, the
    token offset of each run's anchor, and `window`. Runs within a group are in corpus order. It
    returns a mask over all windows of all runs, true where an identical window occurs earlier.
    """

    tokens: type[ByteTokens]
    window: int
    find_repeats: Callable[[ByteTokens, np.ndarray, np.ndarray, int], np.ndarray]


def _encode_spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Pack each (start, stop) range of window positions into a single int64."""
    return starts.astype(np.int64) << 32 | stops


def _xor_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of the ranges covered by an odd number of spans."""
    endpoints = np.sort(spans.view(np.uint32)).astype(np.int64)
    starts, stops = endpoints[0::2], endpoints[1::2]
    return starts[starts < stops], stops[starts < stops]


def _merge_adjacent_ranges(
    starts: np.ndarray, stops: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge sorted ranges that touch or overlap and share keys. Return starts, stops and keys."""
    is_start = changes(*keys) if keys else np.arange(len(starts)) == 0
    is_start[1:] |= starts[1:] > stops[:-1]
    return (
        starts[is_start],
        stops[np.roll(is_start, -1)],
        *(key[is_start] for key in keys),
    )


def _split_batches(batches: Batches) -> Batches:
    return (
        batch[part] for batch in batches for part in iter_text_chunks(batch["text"])
    )


def _build_document_batch(
    source: pa.RecordBatch, indices: np.ndarray, **columns: object
) -> pa.RecordBatch:
    """Build a batch from the document keys of `source` at `indices`, plus the given columns."""
    return pa.record_batch(
        {key: source[key].take(indices) for key in DOCUMENT_KEY} | columns
    )


def _emit_anchors(matching: MatchStrategy, length: int, batches: Batches) -> Batches:
    """Emit the span of each anchor occurrence.

    Only the first occurrence in a chunk needs to be counted, so `anchor` is null for the rest.
    """
    for docs in _split_batches(batches):
        tokens = matching.tokens(docs["text"])
        doc_idx, starts, stops, _, anchors = find_anchor_runs(
            tokens, matching.window, length
        )
        codes = pa.array(anchors).dictionary_encode().indices.to_numpy()
        starts, stops, doc_idx, anchors, merged_codes = _merge_adjacent_ranges(
            starts, stops, doc_idx, anchors, codes
        )
        yield _build_document_batch(
            docs,
            doc_idx,
            span=_encode_spans(
                starts - tokens.bounds[doc_idx], stops - tokens.bounds[doc_idx]
            ),
            anchor=pa.array(
                anchors, mask=~changes(np.maximum.accumulate(merged_codes))
            ),
            recurs=np.bincount(codes)[merged_codes] > 1,
        )


def _find_candidate_spans(
    texts: DataFrame, matching: MatchStrategy, length: int
) -> DataFrame:
    """Return each document's `spans` of windows whose anchor occurs more than once.

    Rows that don't need counting get a synthetic key to avoid skew, leaving a hot anchor with one
    row per chunk. Sorting makes chunking deterministic, so a retried task emits the same rows.
    """
    anchors = texts.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        partial(_emit_anchors, matching, length),
        "id long, digest long, span long, anchor long, recurs boolean",
    )
    return (
        anchors.withColumn(
            "anchor", F.coalesce("anchor", F.xxhash64(*DOCUMENT_KEY, "span"))
        )
        .withColumn("count", F.count("*").over(Window.partitionBy("anchor")))
        .where("recurs OR count > 1")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("span")).alias("spans"))
    )


def _extract_candidate_excerpts(matching: MatchStrategy, batches: Batches) -> Batches:
    """Emit the `text` and `start` of each contiguous range of candidate windows."""
    for docs in _split_batches(batches):
        tokens, spans = (
            matching.tokens(docs["text"]),
            docs["spans"].flatten().to_numpy(),
        )
        doc_idx = sizes_to_segment_ids(docs["spans"].value_lengths().to_numpy())
        starts, stops, doc_idx = _merge_adjacent_ranges(
            spans >> 32, spans & 0xFFFFFFFF, doc_idx
        )
        offsets = tokens.bounds[doc_idx]
        byte_ranges = zip(
            *tokens.extents(offsets + starts, offsets + stops + matching.window - 1)
        )
        excerpts = [tokens.data[begin:end].tobytes() for begin, end in byte_ranges]
        yield _build_document_batch(
            docs, doc_idx, start=starts, text=pa.array(excerpts, pa.binary())
        )


def _split_into_runs(matching: MatchStrategy, length: int, batches: Batches) -> Batches:
    """Split excerpts into runs, each with its `anchor` and the anchor's token offset (`lead`)."""
    for excerpts in _split_batches(batches):
        tokens = matching.tokens(excerpts["text"])
        runs = find_anchor_runs(tokens, matching.window, length)
        ends = runs.stop + matching.window - 1
        shifts = excerpts["start"].to_numpy() - tokens.bounds[:-1]
        byte_starts, byte_ends = tokens.extents(runs.start, ends)
        for part in chunks(byte_ends - byte_starts, CHUNK_BYTES):
            excerpt_idx = runs.text[part]
            starts = runs.start[part]
            yield _build_document_batch(
                excerpts,
                excerpt_idx,
                start=starts + shifts[excerpt_idx],
                anchor=runs.anchor[part],
                lead=runs.at[part] - starts,
                text=tokens.excerpts(starts, ends[part]),
            )


def _deduplicate_runs(
    excerpts: DataFrame, matching: MatchStrategy, length: int
) -> DataFrame:
    runs = excerpts.mapInArrow(
        partial(_split_into_runs, matching, length),
        "id long, digest long, start long, anchor long, lead long, text binary",
    )
    earliest = F.min(F.struct(*DOCUMENT_KEY, "start")).alias("earliest")
    deduplicated = runs.groupBy("anchor", "lead", "text").agg(earliest)
    return deduplicated.select("anchor", "lead", "text", "earliest.*")


def _split_skewed_groups(
    runs: DataFrame, matching: MatchStrategy, anchor_lengths: list[int], group_size: int
) -> Iterator[DataFrame]:
    """Split oversized groups using progressively longer anchors. Yield the runs for each length."""
    for length in anchor_lengths:
        runs = materialize(runs)
        run_counts = runs.groupBy("anchor").count()
        hot_anchors = materialize(
            run_counts.where(F.col("count") > group_size).select("anchor")
        )
        if hot_anchors.isEmpty():
            break
        yield splittable_join(runs, hot_anchors, "anchor", "left_anti")
        runs = _deduplicate_runs(
            splittable_join(runs, hot_anchors, "anchor"), matching, length
        )
    yield runs


def _rebatch_by_anchor(batches: Batches) -> Batches:
    """Rebatch runs sorted by anchor into small batches without splitting any group."""
    pending = []
    for batch in batches:
        runs = pa.concat_batches([*pending, batch])
        bounds = np.append(
            np.flatnonzero(changes(runs["anchor"].to_numpy())), len(runs)
        )
        sizes = np.diff(
            sizes_to_offsets(pc.binary_length(runs["text"]).to_numpy())[bounds]
        )
        parts = [
            runs[bounds[chunk.start] : bounds[chunk.stop]]
            for chunk in chunks(sizes, _INDEX_BATCH_BYTES)
        ]
        yield from parts[:-1]
        pending = parts[-1:]
    yield from pending


def _find_first_occurrences(matching: MatchStrategy, batches: Batches) -> Batches:
    """Emit the spans of windows that have no earlier occurrence."""
    for runs in _rebatch_by_anchor(batches):
        tokens = matching.tokens(runs["text"])
        window = matching.window
        group_ids = np.cumsum(changes(runs["anchor"].to_numpy()))
        is_first = ~matching.find_repeats(
            tokens, group_ids, runs["lead"].to_numpy(), window
        )
        counts = np.diff(tokens.bounds) - window + 1
        positions = ranges(runs["start"].to_numpy(), counts)[is_first]
        starts, stops, run_idx = _merge_adjacent_ranges(
            positions, positions + 1, sizes_to_segment_ids(counts)[is_first]
        )
        yield _build_document_batch(runs, run_idx, span=_encode_spans(starts, stops))


def _find_repeated_windows(
    texts: DataFrame, matching: MatchStrategy, group_size: int
) -> DataFrame:
    """Return `spans` per document whose symmetric difference (XOR) gives the repeated windows.

    The array holds the candidate spans and the first-occurrence spans nested within them.
    """
    length, *longer_lengths = sorted(
        {math.ceil(ratio * matching.window) for ratio in _ANCHOR_LENGTH_RATIOS}
    )
    candidates = materialize(_find_candidate_spans(texts, matching, length))
    excerpts = splittable_join(texts, candidates, DOCUMENT_KEY).mapInArrow(
        partial(_extract_candidate_excerpts, matching),
        "id long, digest long, start long, text binary",
    )
    runs = _deduplicate_runs(materialize(excerpts), matching, length)
    first_occurrences = (
        union_all(_split_skewed_groups(runs, matching, longer_lengths, group_size))
        .repartition("anchor")
        .sortWithinPartitions("anchor", *DOCUMENT_KEY, "start")
        .mapInArrow(
            partial(_find_first_occurrences, matching),
            "id long, digest long, span long",
        )
    )
    all_spans = candidates.unionByName(
        first_occurrences.select(*DOCUMENT_KEY, F.array("span").alias("spans"))
    )
    return all_spans.groupBy(*DOCUMENT_KEY).agg(
        F.flatten(F.collect_list("spans")).alias("spans")
    )


def _remove_spans(
    matching: MatchStrategy, whole_characters: bool, texts: pa.Array, spans: pa.Array
) -> pa.Array:
    """Return each text's token count, merged ranges of removed tokens, and remaining bytes."""
    tokens = matching.tokens(texts)
    kept = texts.to_pylist()
    removed = [np.empty((2, 0), np.int64)] * len(texts)
    for row in np.flatnonzero(spans.is_valid()):
        starts, stops = _xor_spans(spans[row].values.to_numpy())
        removed[row] = np.stack(
            _merge_adjacent_ranges(starts, stops + matching.window - 1)
        )
        byte_ranges = np.stack(tokens.extents(*removed[row] + tokens.bounds[row]))
        begins, ends = (byte_ranges - tokens.offsets[row]).tolist()
        parts = [
            kept[row][begin:end] for begin, end in zip([0, *ends], [*begins, None])
        ]
        if whole_characters and len(parts) > 1:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        kept[row] = b"".join(parts)
    removed_ranges = pa.ListArray.from_arrays(
        sizes_to_offsets([row_ranges.shape[1] for row_ranges in removed]),
        pa.StructArray.from_arrays(list(np.hstack(removed)), ["start", "stop"]),
    )
    return pa.StructArray.from_arrays(
        [np.diff(tokens.bounds), removed_ranges, pa.array(kept, pa.binary())],
        ["size", "removed", "kept"],
    )


def remove_repeats(
    docs: DataFrame,
    matching: MatchStrategy,
    group_size: int,
    whole_characters: bool = False,
) -> DataFrame:
    """Deduplicate passages, adding `size` (token count), `removed` (ranges) and `kept` (bytes)."""
    if not 1 <= matching.window <= MAX_WINDOW:
        raise ValueError(f"the window must have between 1 and {MAX_WINDOW} tokens")
    with workspace(docs.sparkSession) as persist:
        repeated = persist(
            _find_repeated_windows(select_keyed_texts(docs), matching, group_size)
        )
    remove_spans_udf = make_text_udf(
        partial(_remove_spans, matching, whole_characters),
        "size long, removed array<struct<start: long, stop: long>>, kept binary",
    )
    return enrich_with_lookup(
        docs,
        repeated,
        document_key_columns(),
        lambda row: remove_spans_udf(text_bytes(), row["spans"]),
    )
