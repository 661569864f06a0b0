"""Split documents into training sequences whose lengths are powers of two.

A 2,600-token document becomes sequences of 2,048, 512, 32 and 8 tokens. Sequences are bucketed by
length and each batch is drawn from one bucket, so no sequence needs padding or spans two documents
(Pouransari et al., "Dataset Decomposition", 2024).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tillworks.llm.arrays import (
    ByteTokens,
    to_binary_array,
    sizes_to_offsets,
    ranges,
    iter_text_chunks,
)
from tillworks.llm.frames import text_or_empty
from tillworks.sources.scratch import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAYBE_WHITESPACE_MASK = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Words are deduplicated per chunk before encoding, so larger chunks save more work.
_CHUNK_BYTES = 4 << 20

# Longer parts fall back to `tokenizers`. It is slower in general, but avoids the excessive runtime
# and stack usage of `tiktoken` on long inputs.
_LONG_PART_THRESHOLD = 256

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "bucket": pa.int32(),
        "turn": pa.int64(),
    }
)


def _build_char_to_byte_map() -> dict[int, int]:
    """Map byte-level vocabulary code points to bytes, omitting those that map to themselves."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(unprintable)}


def _word_boundary_mask(texts: ByteTokens) -> np.ndarray:
    """Flag spaces followed by a byte that cannot start whitespace.

    The mask has one entry per byte, plus one for the end position.
    """
    mask = np.zeros(len(texts.data) + 1, bool)
    mask[:-2] = (texts.data[:-1] == 0x20) & ~_MAYBE_WHITESPACE_MASK[texts.data[1:]]
    mask[texts.offsets - 1] = False
    return mask


class ByteLevelTokenizer:
    """Byte-level BPE tokenizer that matches the output of `tokenizers` but is several times faster.

    Byte-level tokenizers always split before the space that precedes a word, so texts are split
    there and each distinct part is encoded once, usually by `tiktoken` with the same vocabulary.
    Raises ValueError if the `tokenizers` file at `path` defines any other type of tokenizer.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if config["normalizer"] or any(
            pre_tokenizer.get(k) != v for k, v in expected.items()
        ):
            raise ValueError(f"{path} is no plain byte-level tokenizer")
        self._specials = [token["content"] for token in config["added_tokens"]]
        char_to_byte = _build_char_to_byte_map()
        self._ranks = {
            token.translate(char_to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in self._specials
        }

    def encoder(self) -> Callable[[pa.Array], list[np.ndarray]]:
        """Load both tokenizer backends and return a function that encodes texts to token ids."""
        fallback = Tokenizer.from_str(self._definition)
        fast_encoder = tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        token_sizes = np.zeros(fast_encoder.n_vocab, np.int64)
        token_sizes[list(self._ranks.values())] = list(map(len, self._ranks))

        def encode_parts(parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Return a flat array of token ids, with each part's start offset and token count."""
            flat = ByteTokens(parts)
            use_fast = _word_boundary_mask(flat)[flat.offsets[:-1]] & (
                np.diff(flat.offsets) < _LONG_PART_THRESHOLD
            )
            for special in self._specials:
                use_fast &= ~pc.match_substring(parts, special).to_numpy(
                    zero_copy_only=False
                )
            fast_parts = ByteTokens(parts.filter(use_fast))
            ids = fast_encoder.encode_to_numpy(fast_parts.data.tobytes().decode())
            counts = np.diff(
                np.searchsorted(sizes_to_offsets(token_sizes[ids]), fast_parts.offsets)
            )
            fallback_ids = [
                np.array(
                    fallback.encode(part.decode(), add_special_tokens=False).ids,
                    TOKEN_ID_DTYPE,
                )
                for part in parts.filter(~use_fast).to_pylist()
            ]
            counts = np.append(counts, np.fromiter(map(len, fallback_ids), np.int64))
            order = (
                np.where(
                    use_fast, use_fast.cumsum(), (~use_fast).cumsum() + use_fast.sum()
                )
                - 1
            )
            return (
                np.concatenate([ids, *fallback_ids]),
                sizes_to_offsets(counts)[order],
                counts[order],
            )

        def encode(texts: pa.Array) -> list[np.ndarray]:
            flat = ByteTokens(texts)
            is_boundary = _word_boundary_mask(flat)
            is_boundary[flat.offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            parts = to_binary_array(flat.data, np.diff(boundaries)).dictionary_encode()
            ids, starts, counts = encode_parts(parts.dictionary)
            starts, counts = (
                values[parts.indices.to_numpy()] for values in (starts, counts)
            )
            text_offsets = sizes_to_offsets(counts)[
                np.searchsorted(boundaries, flat.offsets[1:-1])
            ]
            return np.split(ids[ranges(starts, counts)], text_offsets)

        return encode


def split_into_powers_of_two(
    num_tokens: int, max_length: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, length) per sequence, greedily taking the largest power of two that fits."""
    start = 0
    while start < num_tokens:
        length = min(max_length, 1 << ((num_tokens - start).bit_length() - 1))
        yield start, length
        start += length


def _tokenize_and_split(
    docs: DataFrame, tokenizer: ByteLevelTokenizer, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize documents into sequences. `turn` is the index within each partition and bucket."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        counts = [0] * max_length.bit_length()
        for chunk in (
            batch[part]
            for batch in batches
            for part in iter_text_chunks(batch["text"], _CHUNK_BYTES)
        ):
            rows = []
            for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encode(chunk["text"])):
                ids = np.append(ids, end_id).astype(TOKEN_ID_DTYPE)
                for start, length in split_into_powers_of_two(len(ids), max_length):
                    id_bytes = ids[start : start + length].tobytes()
                    bucket = length.bit_length() - 1
                    rows.append(
                        (
                            doc_id,
                            start,
                            length,
                            id_bytes,
                            len(ids),
                            bucket,
                            counts[bucket],
                        )
                    )
                    counts[bucket] += 1
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_PIECES_SCHEMA)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_partition, from_arrow_schema(_PIECES_SCHEMA))


def _assign_sequence_ids(sequences: DataFrame) -> DataFrame:
    """Add `sequence_id` using row counts per bucket and partition, without shuffling sequences."""
    sequences = materialize(sequences.withColumn("task", F.spark_partition_id()))
    window_spec = Window.orderBy(F.desc("bucket"), "task")
    first_id = (F.sum("count").over(window_spec) - F.col("count")).alias("first_id")
    id_offsets = (
        sequences.groupBy("bucket", "task").count().select("bucket", "task", first_id)
    )
    joined = sequences.join(F.broadcast(id_offsets), ["bucket", "task"])
    return joined.withColumn("sequence_id", F.col("first_id") + F.col("turn"))


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    end_id: int = 1,
    store_ids: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and return one row per sequence.

    `sequence_id` is consecutive from 0, ordered by `bucket` (longest first) and then by input
    order. `length` is 2 ** `bucket`, and `start` is the sequence's offset within the document's
    `doc_tokens` tokens. `ids` holds little-endian uint32 values, optionally transformed by
    `store_ids`. Token ids are never shuffled.

    A null or empty text produces only the end id. Each row is treated as a separate document, even
    if its `doc_id` is null or duplicated. Other input columns are dropped.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    sequences = _tokenize_and_split(
        docs, ByteLevelTokenizer(tokenizer_path), max_length, end_id
    )
    numbered = _assign_sequence_ids(
        sequences.withColumn("ids", store_ids(F.col("ids")))
    )
    return numbered.select(
        "sequence_id", "bucket", "doc_id", "start", "length", "doc_tokens", "ids"
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet, partitioned by length so a loader can read by bucket."""
    sequences.write.partitionBy("length").parquet(path)
