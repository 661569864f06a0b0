"""Language identification from the character n-grams of a text's words.

N-grams are hashed into an embedding table, averaged and fed to a linear softmax classifier. The
embeddings and classifier are trained by stochastic gradient descent (Joulin et al., "Bag of Tricks
for Efficient Text Classification", 2016). A holdout set is used to calibrate the probabilities and
to choose the confidence threshold below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    WordTokens,
    sizes_to_offsets,
    chunks,
    to_code_points,
    ranges,
    reduce_segments,
)
from tillworks.llm.frames import (
    balanced_sample,
    text_or_empty,
    make_text_udf,
    with_struct_fields,
)

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
DIMENSIONS = 16

# Train on spans of up to this many words, so that the model also handles short texts.
_SPAN_WORDS = 64
_CALIBRATION_SPANS = 4000
_LEARNING_RATE = 1.0

# Noisy labels can make the target precision unreachable, so cap the fraction of rejected examples.
_MAX_REJECTION_RATE = 0.05

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Words are deduplicated per chunk before embedding, so larger chunks save more work.
_CHUNK_BYTES = 4 << 20
_EMBEDDING_CHARS = 1 << 13


def _normalize_and_mark_words(words: pa.Array) -> pa.Array:
    """Lowercase words, strip non-letters and add boundary markers. Words with no letters become empty."""
    letters = pc.replace_substring_regex(
        pc.utf8_lower(words.cast(pa.string())), r"[^\pL\pM]+", ""
    )
    return pc.if_else(
        pc.equal(letters, ""), "", pc.binary_join_element_wise("<", letters, ">", "")
    )


def _hash_subwords(marked_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each n-gram length and start position, and the word offsets.

    Bucket 0 is reserved for n-grams that would cross a word boundary.
    """
    code_points, lengths = to_code_points(marked_words)
    remaining_chars = np.repeat(lengths, lengths) - ranges(0, lengths)
    hashes = np.zeros_like(code_points)
    buckets = np.empty((MAX_NGRAM_LENGTH, len(code_points)), np.int64)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes ^= hashes >> np.uint32(15)
        hashes = (hashes + np.roll(code_points, -shift)) * _HASH_MULTIPLIER
        buckets[shift] = ((hashes >> np.uint32(32 - BUCKET_BITS)) + 1) * (
            remaining_chars > shift
        )
    return buckets, sizes_to_offsets(lengths)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Trained weights and calibration parameters of the language classifier.

    Averaging discards the length of the text, so logits are scaled by `sharpness` and by the word
    count raised to the power of `growth`.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    threshold: float = 0.0

    def probabilities(self, logits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        length_factor = np.minimum(word_counts, _SPAN_WORDS)[:, None] ** self.growth
        return _softmax(logits * self.sharpness * length_factor)

    def _word_totals(self, marked_words: pa.Array) -> np.ndarray:
        """Return each word's summed n-gram logits, n-gram count and a 0/1 non-empty flag."""
        buckets, offsets = _hash_subwords(marked_words)
        logit_sums = (
            sum(self.embeddings.take(row, axis=0) for row in buckets) @ self.output
        )
        char_totals = np.column_stack([logit_sums, (buckets > 0).sum(axis=0)])
        return np.column_stack(
            [reduce_segments(np.add, char_totals, offsets, 0), np.diff(offsets) > 0]
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of `lang_pred`, `score` and `rejected` for each text."""
        words = WordTokens(texts)
        word_ids, vocabulary = words.numbered()
        marked_words = _normalize_and_mark_words(vocabulary)
        word_totals = np.zeros((len(self.languages) + 2, len(marked_words)))
        for chunk in chunks(
            pc.binary_length(marked_words).to_numpy(), _EMBEDDING_CHARS
        ):
            word_totals[:, chunk] = self._word_totals(marked_words[chunk]).T
        *logit_sums, ngram_counts, word_counts = (
            reduce_segments(np.add, row[word_ids], words.bounds, 0)
            for row in word_totals
        )
        probabilities = self.probabilities(
            (np.array(logit_sums) / np.maximum(ngram_counts, 1)).T, word_counts
        )
        top_language = pa.array(self.languages).take(probabilities.argmax(axis=1))
        language = pc.if_else(
            pc.match_substring_regex(texts, r"\pL"), top_language, UNDETERMINED
        )
        is_known = pc.not_equal(language, UNDETERMINED).to_numpy(zero_copy_only=False)
        score = probabilities.max(axis=1) * is_known
        return pa.StructArray.from_arrays(
            [language, score, ~is_known | (score < self.threshold)],
            ["lang_pred", "score", "rejected"],
        )


class _SpanSampler:
    """Samples random spans of words from a set of texts."""

    def __init__(self, texts: pa.Array, rng: np.random.Generator):
        words = WordTokens(texts)
        word_ids, vocabulary = words.numbered()
        buckets, offsets = _hash_subwords(_normalize_and_mark_words(vocabulary))
        has_letters = np.diff(offsets)[word_ids] > 0
        self._words = word_ids[has_letters]
        self._bounds = sizes_to_offsets(has_letters)[words.bounds]
        self._grams = buckets.T[buckets.T > 0]
        self._gram_bounds = sizes_to_offsets((buckets > 0).sum(axis=0))[offsets]
        self._random = rng

    def draw(
        self, text_indices: np.ndarray, count: int
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield `count` random spans as (text index, word count, n-gram buckets)."""
        sampled = self._random.choice(text_indices, count)
        text_lengths = np.diff(self._bounds)[sampled]
        span_lengths = np.minimum(
            text_lengths, (_SPAN_WORDS + 1) ** self._random.random(count)
        ).astype(int)
        starts = self._bounds[sampled] + self._random.integers(
            text_lengths - span_lengths + 1
        )
        for text_index, start, length in zip(sampled, starts, span_lengths):
            word_ids = self._words[start : start + length]
            ngram_starts = self._gram_bounds[word_ids]
            yield text_index, length, self._grams[
                ranges(ngram_starts, self._gram_bounds[word_ids + 1] - ngram_starts)
            ]


def _run_sgd(
    model: LanguageModel, examples: Iterator[tuple], labels: np.ndarray, steps: int
) -> None:
    """Train in place with per-example SGD on cross-entropy loss and linear learning rate decay."""
    embeddings = model.embeddings
    output = model.output
    for step, (text_index, _, ngrams) in enumerate(examples):
        buckets, counts = np.unique(ngrams, return_counts=True)
        weights = (counts / len(ngrams)).astype(np.float32)
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        error = _softmax(hidden @ output)
        error[labels[text_index]] -= 1
        error *= _LEARNING_RATE * (1 - step / steps)
        embeddings[buckets] = vectors - weights[:, None] * (output @ error)
        output -= hidden[:, None] * error


def _calibrate(
    model: LanguageModel,
    examples: Iterator[tuple],
    labels: np.ndarray,
    precision: float,
) -> LanguageModel:
    """Grid search the logit scaling by log loss, then pick the lowest threshold that meets `precision`."""
    text_indices, span_lengths, ngrams = zip(*examples)
    true_labels, span_lengths = labels[list(text_indices)], np.array(span_lengths)
    logits = (
        np.array([model.embeddings[buckets].mean(axis=0) for buckets in ngrams], float)
        @ model.output
    )

    def log_loss(candidate: LanguageModel) -> float:
        likelihoods = candidate.probabilities(logits, span_lengths)[
            np.arange(len(true_labels)), true_labels
        ]
        return -np.log(likelihoods + 1e-12).mean()

    param_grid = product(np.geomspace(1 / 8, 2, 17), np.linspace(0, 0.5, 6))
    model = min(
        (replace(model, sharpness=a, growth=b) for a, b in param_grid), key=log_loss
    )
    probabilities = model.probabilities(logits, span_lengths)
    scores = probabilities.max(axis=1)
    descending_order = np.argsort(-scores)
    num_correct = np.cumsum(
        (probabilities.argmax(axis=1) == true_labels)[descending_order]
    )
    valid_cutoffs = descending_order[
        num_correct >= precision * np.arange(1, len(num_correct) + 1)
    ]
    max_threshold = min(precision, np.quantile(scores, _MAX_REJECTION_RATE))
    return replace(model, threshold=scores[valid_cutoffs].min(initial=max_threshold))


def fit_language_model(
    docs: DataFrame,
    sample_size: int = 4000,
    excerpt_chars: int = 1000,
    steps: int = 20_000,
    precision: float = 0.995,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier that predicts `lang` from `text`.

    Collects at most `sample_size` documents to the driver, balanced across languages. Each one
    contributes at most `excerpt_chars` characters, starting at an offset derived from its hash. A
    fifth of the sample is held out to tune the threshold so that accepted predictions reach
    `precision`, subject to a maximum rejection rate of 5%.

    Rows with a null language or no letters are ignored. If no rows remain, the model predicts
    `UNDETERMINED` for every text.
    """
    text = text_or_empty()
    start = 1 + F.pmod(
        F.xxhash64(text), F.greatest(F.length(text) - excerpt_chars + 1, F.lit(1))
    )
    excerpt = F.substring(text, start.cast("int"), excerpt_chars).alias("text")
    labelled = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), excerpt
    )
    sample = balanced_sample(labelled, "lang", sample_size).toArrow()
    sample = sample.filter(pc.match_substring_regex(sample["text"], r"\pL")).sort_by(
        "lang"
    )

    rng = np.random.default_rng(seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    languages = tuple(languages) or (UNDETERMINED,)
    output = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, len(languages))).astype(
        np.float32
    )
    model = LanguageModel(
        languages, np.zeros((2**BUCKET_BITS + 1, DIMENSIONS), np.float32), output
    )
    if not len(sample):
        return model

    sampler = _SpanSampler(sample["text"].combine_chunks(), rng)
    is_holdout = ranges(0, np.bincount(labels)) % 5 == 4
    _run_sgd(model, sampler.draw(np.flatnonzero(~is_holdout), steps), labels, steps)
    if not is_holdout.any():
        return replace(model, threshold=precision)
    holdout_examples = sampler.draw(np.flatnonzero(is_holdout), _CALIBRATION_SPANS)
    return _calibrate(model, holdout_examples, labels, precision)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language (`lang_pred`) of each full text, its `score` and a `rejected` flag.

    A text that is null or has no letters is `UNDETERMINED`, scores 0 and is rejected. Ties go to
    the language that sorts first. Rows are scored independently, in one pass without a shuffle.
    """
    schema = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(
        docs, make_text_udf(model.predict, schema, _CHUNK_BYTES)(text_or_empty())
    )
