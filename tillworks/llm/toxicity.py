"""Toxicity scoring using a support vector machine (SVM) with a subsequence kernel.

The SVM is trained on labelled sentences: every word in a clean sentence must score below the
margin, and at least one word in a toxic sentence above it (Andrews et al., "Support Vector Machines
for Multiple-Instance Learning", 2002). The kernel is approximated with a small set of landmark
words (Williams and Seeger, "Using the Nyström Method to Speed Up Kernel Machines", 2000).

A text is scored on its three highest-scoring words. In a long text, a single clear insult is
therefore never diluted, and many weak matches do not accumulate into a false positive.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    WordTokens,
    sizes_to_offsets,
    to_code_points,
    sizes_to_segment_ids,
    ranges,
    reduce_segments,
)
from tillworks.llm.frames import balanced_sample, text_or_empty, make_text_udf
from tillworks.llm.string_kernel import SubsequenceKernel

# Longer words are split into overlapping chunks of this many letters for the kernel.
MAX_WORD_LENGTH = 18

# A text's raw score is its highest word margin, plus the amount by which each of the other top
# words exceeds `_BORDERLINE_SCORE`.
_TOP_K_WORDS = 3
_BORDERLINE_SCORE = -0.5

# The final score is a sigmoid of the raw score. A single word on the margin scores 0.69.
_SIGMOID_MIDPOINT = 0.8
_SIGMOID_STEEPNESS = 4.0

# Hard negative mining: each training pass adds up to this many of the highest-scoring clean words.
_MAX_HARD_EXAMPLES = 1000
_NUM_PASSES = 3

# A toxic term is augmented with single-character insertions if it is the top word in at least
# `_MIN_SUPPORT` sentences and its similarity to clean words is below `_CONFUSABLE_THRESHOLD`.
_MIN_SUPPORT = 5
_CONFUSABLE_THRESHOLD = 0.65

# A cue must be at least this many times as frequent in toxic texts as in clean ones.
_CUE_RATIO = 10
_STEM_LENGTHS = (4, 5, 7)

_SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s+|\n")
_LETTER_RUN = re.compile(r"[^\W\d_]+")
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")

# Only distinct words are scored, so larger chunks benefit more from deduplication.
_CHUNK_BYTES = 4 << 20


def _join_spaced_letters(text: Column) -> Column:
    """Join single letters separated by one space, as in "f o o l"."""
    return F.regexp_replace(text, r" (?<=(?<!\p{L})\p{L} )(?=\p{L}(?!\p{L}))", "")


def _shorten_elongated_terms(terms: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return term indices and shortened spellings, two for each elongated term like "fooool"."""
    chars, lengths = to_code_points(terms)
    is_tripled = (chars[2:] == chars[1:-1]) & (chars[2:] == chars[:-2])
    elongated_ids = np.unique(sizes_to_segment_ids(lengths)[2:][is_tripled])
    spellings = [
        _REPEATED_CHARS.sub(replacement, term)
        for term in terms.take(elongated_ids).to_pylist()
        for replacement in (r"\1", r"\1\1")
    ]
    return np.repeat(elongated_ids, 2), pa.array(spellings, pa.string())


class _TokenizedTexts:
    """A batch of texts tokenized into the distinct normalized `terms` passed to the kernel.

    Each word yields its lowercase letters as one term, plus each run of letters if it has several.
    A letter repeated three or more times in a row also yields single- and double-letter variants.
    """

    def __init__(self, texts: pa.Array):
        self._words = WordTokens(texts)
        self._indices, vocab = self._words.numbered()
        lowered = pc.utf8_lower(vocab.cast(pa.string()))
        spaced = pc.ascii_trim(pc.replace_substring_regex(lowered, r"\PL+", " "), " ")
        joined = pc.replace_substring(spaced, " ", "")
        combined = pc.binary_join_element_wise(joined, spaced, " ")
        variants = pc.split_pattern(
            pc.if_else(pc.equal(joined, spaced), joined, combined), " "
        )
        word_ids, terms = (
            sizes_to_segment_ids(variants.value_lengths().to_numpy()),
            variants.flatten(),
        )
        elongated_ids, spellings = _shorten_elongated_terms(terms)
        word_ids, terms = np.append(
            word_ids, word_ids[elongated_ids]
        ), pa.concat_arrays([terms, spellings])

        lengths = pc.utf8_length(terms).to_numpy()
        stride = MAX_WORD_LENGTH // 2
        is_long = lengths > MAX_WORD_LENGTH
        is_short = (lengths > 0) & (lengths <= MAX_WORD_LENGTH)
        chunks = [
            term[start : start + MAX_WORD_LENGTH]
            for term in terms.filter(is_long).to_pylist()
            for start in range(0, len(term) - stride, stride)
        ]
        word_ids = np.append(
            word_ids[is_short],
            np.repeat(word_ids[is_long], (lengths[is_long] - 1) // stride),
        )
        terms = pa.concat_arrays(
            [terms.filter(is_short), pa.array(chunks, pa.string())]
        )
        encoded = terms.dictionary_encode()
        self.terms = encoded.dictionary
        self._readings = encoded.indices.to_numpy()[np.argsort(word_ids, kind="stable")]
        self._bounds = sizes_to_offsets(np.bincount(word_ids, minlength=len(vocab)))

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened term ids of all texts, and each text's offset into them."""
        counts = np.diff(self._bounds)[self._indices]
        term_ids = self._readings[ranges(self._bounds[self._indices], counts)]
        return term_ids, sizes_to_offsets(counts)[self._words.bounds]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained kernel SVM. `table` holds the weighted sum of its landmarks."""

    kernel: SubsequenceKernel
    table: np.ndarray
    bias: float

    def margins(self, terms: pa.Array) -> np.ndarray:
        return self.kernel.weighted_sums(terms, self.table) + self.bias

    def score(self, texts: pa.Array) -> pa.Array:
        """Score each text from the highest margins among its distinct terms."""
        tokenized = _TokenizedTexts(texts)
        margins, (term_ids, offsets) = (
            self.margins(tokenized.terms),
            tokenized.occurrences(),
        )
        raw_scores = reduce_segments(np.maximum, margins[term_ids], offsets, -np.inf)
        candidates = np.flatnonzero((margins > _BORDERLINE_SCORE)[term_ids])
        candidate_offsets = np.searchsorted(candidates, offsets)
        for i in np.flatnonzero(np.diff(candidate_offsets) > 1):
            sorted_margins = np.sort(
                margins[
                    np.unique(
                        term_ids[
                            candidates[candidate_offsets[i] : candidate_offsets[i + 1]]
                        ]
                    )
                ]
            )
            raw_scores[i] += (
                sorted_margins[-_TOP_K_WORDS:-1] - _BORDERLINE_SCORE
            ).sum()
        return pa.array(
            (1 + np.tanh(_SIGMOID_STEEPNESS / 2 * (raw_scores - _SIGMOID_MIDPOINT))) / 2
        )


def _words(text: str) -> set[str]:
    return set(_LETTER_RUN.findall(text.lower()))


def _word_prefixes(word: str) -> set[str]:
    """Return a word's stems: the space-terminated full word and its fixed-length prefixes."""
    return {
        f"{word} ",
        *(word[:length] for length in _STEM_LENGTHS if length <= len(word)),
    }


class _ToxicLexicon:
    """Cue words typical of toxic texts, used as an initial estimate of which words are toxic.

    A word's strength is the highest score among its stems: the log-likelihood ratio against the
    stem being independent of the label. Scores due to chance alone do not go far above `noise`.
    """

    def __init__(self, toxic_texts: Sequence[str], clean_texts: Sequence[str]):
        toxic_counts, clean_counts = (
            Counter(chain.from_iterable(map(_words, texts)))
            for texts in (toxic_texts, clean_texts)
        )
        toxic_prior = (toxic_counts.total() + 1) / (
            toxic_counts.total() + clean_counts.total() + 2
        )

        def log_likelihood_ratio(n_toxic: int, n_clean: int) -> float:
            if n_toxic / toxic_prior < _CUE_RATIO * n_clean / (1 - toxic_prior):
                return 0.0
            outcomes = ((n_toxic, toxic_prior), (n_clean, 1 - toxic_prior))
            return sum(
                n * math.log(n / (n_toxic + n_clean) / prior)
                for n, prior in outcomes
                if n
            )

        stems_by_cue = {
            word: _word_prefixes(word)
            for word in toxic_counts
            if log_likelihood_ratio(toxic_counts[word], clean_counts[word])
        }
        stem_counts = {
            stem: [0, 0] for stems in stems_by_cue.values() for stem in stems
        }
        for class_index, word_counts in enumerate((toxic_counts, clean_counts)):
            for word, count in word_counts.items():
                for stem in _word_prefixes(word) & stem_counts.keys():
                    stem_counts[stem][class_index] += count
        stem_scores = {
            stem: log_likelihood_ratio(*counts) for stem, counts in stem_counts.items()
        }
        self._strengths = {
            word: max(map(stem_scores.get, stems))
            for word, stems in stems_by_cue.items()
        }
        self.noise = math.log(len(stem_counts) + 1)

    def strength(self, text: str) -> float:
        """Return the highest cue strength among the words in `text`."""
        return max(
            (self._strengths.get(word, 0.0) for word in _words(text)), default=0.0
        )


def _sentence_labels(texts: Sequence[str], labels: Sequence[bool]) -> dict[str, bool]:
    """Infer sentence labels from text labels.

    Sentences are deduplicated across texts, preferring clean texts, so that duplicates do not
    inflate cue strengths.
    """
    seen, docs_by_label = set(), {False: [], True: []}
    for is_toxic, text in sorted(zip(labels, texts)):
        sentences = [
            sentence
            for sentence in dict.fromkeys(_SENTENCE_BREAK.split(text))
            if sentence not in seen
        ]
        seen.update(sentences)
        docs_by_label[is_toxic].append((text, sentences))
    lexicon = _ToxicLexicon(
        *(
            [" ".join(sentences) for _, sentences in docs_by_label[label]]
            for label in (True, False)
        )
    )
    labelled = {
        sentence: False
        for _, sentences in docs_by_label[False]
        for sentence in sentences
    }
    for text, sentences in docs_by_label[True]:
        threshold = min(lexicon.strength(text), lexicon.noise)
        labelled |= {
            sentence: True
            for sentence in sentences
            if lexicon.strength(sentence) >= threshold > 0
        }
    return labelled


def label_sentences(
    docs: DataFrame, labels: DataFrame, sample_size: int = 3000, max_chars: int = 10_000
) -> DataFrame:
    """Convert document labels (doc_id, toxic) into labelled sentences (text, toxic).

    All sentences in a clean document are labelled clean. In a toxic document, the sentence with the
    strongest cue is labelled toxic, as are any whose cues reach the noise threshold; the rest are
    dropped.

    Collects a class-balanced sample of at most `sample_size` documents, excluding any longer than
    `max_chars`. Null ids, labels and texts are ignored, and a document with both labels is toxic.
    """
    valid_labels_df = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels_df = F.broadcast(
        balanced_sample(doc_labels_df, "toxic", sample_size)
    )
    short_docs_df = docs.where(F.length("text") <= max_chars).select("doc_id", "text")
    labelled_df = (
        short_docs_df.join(sampled_labels_df, "doc_id")
        .select(text_or_empty().alias("text"), "toxic")
        .distinct()
    )
    sample = (
        labelled_df.orderBy(F.xxhash64("text"), "toxic").limit(sample_size).toArrow()
    )
    sentence_labels = _sentence_labels(
        sample["text"].to_pylist(), sample["toxic"].to_pylist()
    )
    sentences = pa.table(
        [list(sentence_labels), list(sentence_labels.values())], schema=sample.schema
    )
    return docs.sparkSession.createDataFrame(sentences)


def _solve_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the weights that minimize the L2-regularized squared hinge loss.

    Each Newton step solves for the examples inside the margin, with a line search to avoid
    overshooting.
    """

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(0, 1 - labels * (features @ weights)) ** 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        is_active = labels * (features @ weights) < 1
        weighted_features = features[is_active].T * costs[is_active]
        hessian = weighted_features @ features[is_active] + np.eye(len(weights))
        step = np.linalg.solve(hessian, weighted_features @ labels[is_active]) - weights
        new_weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(new_weights) > (1 - 1e-4) * objective(weights):
            return min(weights, new_weights, key=objective)
        weights = new_weights


def _fit_kernel_svm(
    kernel: SubsequenceKernel, landmarks: pa.Array, terms: pa.Array, costs: np.ndarray
) -> ToxicityModel:
    """Fit a linear SVM on the terms' Nyström features. Clean terms have negative `costs`.

    An extra clean example with zero similarity to every landmark is added, so that unfamiliar
    words are never classified as toxic.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = np.pad(kernel.matrix(terms, landmarks) @ whitening, (0, 1))
    features[:, -1] = 1
    costs = np.append(costs, -costs.max())
    *weights, bias = _solve_svm(features, np.sign(costs), np.abs(costs))
    return ToxicityModel(kernel, kernel.combine(landmarks, whitening @ weights), bias)


def _insert_gap_markers(terms: pa.Array) -> pa.Array:
    """Return each term's variants with an out-of-vocabulary "_" at one interior position."""
    variants = (
        f"{term[:i]}_{term[i:]}"
        for term in terms.to_pylist()
        for i in range(1, len(term))
    )
    return pa.array(variants, pa.string())


def _train(
    texts: pa.Array, is_toxic: np.ndarray, num_landmarks: int, cost: float
) -> ToxicityModel:
    tokenized = _TokenizedTexts(texts)
    terms, (term_ids, offsets) = tokenized.terms, tokenized.occurrences()
    kernel = SubsequenceKernel(terms)
    model = ToxicityModel(kernel, kernel.combine(terms[:0], np.empty(0)), -np.inf)
    toxic_sentences = [
        term_ids[start:end]
        for start, end in zip(offsets[:-1][is_toxic], offsets[1:][is_toxic])
        if start < end
    ]
    if not toxic_sentences:
        return model
    clean_counts = np.bincount(
        term_ids[np.repeat(~is_toxic, np.diff(offsets))], minlength=len(terms)
    )
    negatives = np.flatnonzero(clean_counts)

    lexicon = _ToxicLexicon(
        texts.filter(is_toxic).to_pylist(), texts.filter(~is_toxic).to_pylist()
    )
    term_scores, candidates = np.zeros(len(terms)), np.unique(
        np.concatenate(toxic_sentences)
    )
    term_scores[candidates] = [
        lexicon.strength(term) for term in terms.take(candidates).to_pylist()
    ]
    hardness = clean_counts
    hard_negatives = negatives[:0]
    for iteration in range(_NUM_PASSES):
        if iteration:
            hardness = term_scores = model.margins(terms)
        top_term_ids = [
            sentence[term_scores[sentence].argmax()] for sentence in toxic_sentences
        ]
        positives, counts = np.unique(top_term_ids, return_counts=True)
        ranked_negatives = negatives[np.argsort(-hardness[negatives], kind="stable")]
        hard_negatives = np.union1d(
            hard_negatives, ranked_negatives[:_MAX_HARD_EXAMPLES]
        )
        top_positives = positives[np.argsort(-counts, kind="stable")][
            : math.ceil(num_landmarks / 2)
        ]
        landmarks = terms.take(
            np.append(
                top_positives, ranked_negatives[: num_landmarks - len(top_positives)]
            )
        )
        examples = terms.take(np.append(positives, hard_negatives))
        costs = np.append(np.sqrt(counts), -np.sqrt(clean_counts[hard_negatives]))
        if iteration == _NUM_PASSES - 1:
            max_similarity = kernel.matrix(
                terms.take(hard_negatives), terms.take(top_positives)
            ).max(axis=0, initial=0)
            should_augment = np.isin(
                positives, top_positives[max_similarity < _CONFUSABLE_THRESHOLD]
            ) & (counts >= _MIN_SUPPORT)
            terms_to_augment = terms.take(positives[should_augment])
            gap_counts = pc.utf8_length(terms_to_augment).to_numpy() - 1
            examples = pa.concat_arrays(
                [examples, _insert_gap_markers(terms_to_augment)]
            )
            costs = np.append(
                costs, np.repeat(np.sqrt(counts[should_augment]), gap_counts)
            )
        model = _fit_kernel_svm(kernel, landmarks, examples, cost * costs)
    return model


def fit_toxicity(
    sentences: DataFrame,
    sample_size: int = 100_000,
    max_chars: int = 1000,
    num_landmarks: int = 512,
    cost: float = 10.0,
) -> ToxicityModel:
    """Train a toxicity model on labelled sentences (text, toxic).

    Collects a class-balanced sample of at most `sample_size` sentences, excluding any longer than
    `max_chars`. Rows with nulls are ignored. With no toxic sentences, the model always scores 0.

    Each pass uses the highest-scoring word of every toxic sentence as a positive example, and adds
    the highest-scoring clean words as hard negatives. The `num_landmarks` landmarks are the most
    frequent positives and the hardest negatives.
    """
    valid_df = sentences.where(
        F.col("toxic").isNotNull() & (F.length("text") <= max_chars)
    )
    valid_df = valid_df.select(
        text_or_empty().alias("text"), F.col("toxic").cast("boolean")
    )
    sample = balanced_sample(valid_df, "toxic", sample_size)
    sample = sample.withColumn("text", _join_spaced_letters(F.col("text"))).toArrow()
    return _train(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), num_landmarks, cost
    )


def toxicity_score(model: ToxicityModel) -> Column:
    """Return a column that scores the full `text` from 0 to 1.

    Null text and text with no letters score 0. Rows are scored independently, in one pass without
    a shuffle.
    """
    return make_text_udf(model.score, "double", _CHUNK_BYTES)(
        _join_spaced_letters(text_or_empty())
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add the `toxicity_score` as `score`, and `predicted`, which is 1 if `score >= threshold`."""
    scored_df = docs.withColumn("score", toxicity_score(model))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows whose `toxicity_score` is below `threshold`. The schema is unchanged."""
    return docs.where(toxicity_score(model) < threshold)
