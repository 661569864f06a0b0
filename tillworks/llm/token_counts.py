"""Count byte-pair encoding (BPE) tokens without materializing them.

Each word starts as a linked list of characters. A heap holds the adjacent pairs found in the
vocabulary, ordered by rank and then position, and the top pair is merged until none remain. The
token count is the initial number of symbols minus the number of merges.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillworks.llm.frames import text_or_empty, make_text_udf

# SentencePiece normalization replaces spaces with this character.
_SPACE_MARKER = "▁"


def count_merges(word: str, ranks: Mapping[str, float]) -> int:
    """Return the number of BPE merges needed to tokenize a word.

    Each symbol is identified by the position of its first character. `next_pos` and `prev_pos` link
    it to its neighbours, and a symbol consumed by a merge points to the end of the word.
    """
    length, get_rank = len(word), ranks.get
    heap = [
        (rank, left, left + 2)
        for left in range(length - 1)
        if (rank := get_rank(word[left : left + 2])) is not None
    ]
    heapify(heap)
    next_pos = list(range(1, length + 1))
    prev_pos = list(range(-1, length))
    num_merges = 0
    while heap:
        _, left, end = heappop(heap)
        right = next_pos[left]
        if right >= end or next_pos[right] != end:
            continue
        next_pos[left], next_pos[right], prev_pos[end] = end, length, left
        num_merges += 1
        if left > 0 and (rank := get_rank(word[prev_pos[left] : end])) is not None:
            heappush(heap, (rank, prev_pos[left], end))
        if end < length and (rank := get_rank(word[left : next_pos[end]])) is not None:
            heappush(heap, (rank, left, next_pos[end]))
    return num_merges


def _count_word_tokens(
    ranks: Mapping[str, float], alphabet: frozenset[str], word: str
) -> int:
    """Count a word's tokens. Unknown characters fall back to UTF-8 bytes, which never merge."""
    num_symbols = len(word)
    if not alphabet.issuperset(word):
        num_symbols = sum(
            1 if char in alphabet else len(char.encode()) for char in word
        )
    return num_symbols - count_merges(word, ranks)


def _build_word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a pre-tokenization regex that matches words whose boundaries no merge can cross.

    Characters belong to the same class if vocabulary pieces connect them, like the letters of a
    script. A word is a run of characters from one class, plus any leading spaces.
    """
    char_classes = []
    for chars in {
        frozenset(piece.lstrip(_SPACE_MARKER))
        for piece in pieces
        if len(piece.lstrip(_SPACE_MARKER)) > 1
    }:
        if not any(chars <= char_class for char_class in char_classes):
            merged = chars.union(
                *(char_class for char_class in char_classes if char_class & chars)
            )
            char_classes = [
                merged,
                *(char_class for char_class in char_classes if not char_class & chars),
            ]
    char_classes.sort(key=len, reverse=True)
    alternatives = "".join(
        f"[{re.escape(''.join(char_class - {_SPACE_MARKER}))}]+|"
        for char_class in char_classes
    )
    return re.compile(
        f"{_SPACE_MARKER}*(?:{alternatives}[^{_SPACE_MARKER}])|{_SPACE_MARKER}+"
    )


class _BoundedCache(dict):
    """A memoization cache that skips long keys and is cleared when full."""

    MAX_ENTRIES = 400_000
    MAX_LENGTH = 64

    def __init__(self, function: Callable[[str], object]):
        self._function = function

    def __missing__(self, key: str) -> object:
        value = self._function(key)
        if len(key) <= self.MAX_LENGTH:
            if len(self) >= self.MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value


class TokenCounter:
    """Counts the tokens that a SentencePiece BPE model with byte fallback would emit.

    SentencePiece provides the vocabulary and text normalization. Raises ValueError for other model
    types, or if any piece crosses a word boundary.
    """

    def __init__(self, model_path: str):
        model = self._model = SentencePieceProcessor(model_file=model_path)
        ranks = {
            model.id_to_piece(piece_id): -model.get_score(piece_id)
            for piece_id in range(len(model))
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        alphabet = frozenset(piece for piece in ranks if len(piece) == 1)
        pattern = self._word = _build_word_pattern(ranks)
        self._counts = _BoundedCache(partial(_count_word_tokens, ranks, alphabet))

        sample_text = "".join(list(ranks)[::16]) + "\U0010fffd"
        is_valid_vocab = all(
            pattern.fullmatch(piece) and alphabet.issuperset(piece) for piece in ranks
        )
        if not is_valid_vocab or self.count(sample_text) != len(
            model.encode(sample_text)
        ):
            raise ValueError(
                f"{model_path} is no byte-pair model of words with byte fallback"
            )

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`. Counts are cached per distinct word."""
        return sum(
            map(
                self._counts.__getitem__,
                self._word.findall(self._model.normalize(text)),
            )
        )


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `n_tokens`, the token count of the full text, excluding BOS and EOS tokens.

    Null or empty text has zero tokens, and special token strings are treated as ordinary text. Rows
    are counted independently, in one pass without a shuffle. Memory scales with the longest word.
    """
    counter = TokenCounter(model_path)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(counter.count, texts.to_pylist()), pa.int64())

    return docs.withColumn(
        "n_tokens", make_text_udf(count_batch, "long")(text_or_empty())
    )
