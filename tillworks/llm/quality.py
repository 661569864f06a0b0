"""Flag documents whose text statistics are outliers for their language and source.

Uses only built-in DataFrame functions, so all row processing stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm import chi_square
from tillworks.llm.frames import (
    WORD_PATTERN,
    text_or_empty,
    get_temp_column_name,
    enrich_with_lookup,
    with_struct_fields,
    words,
    workspace,
)
from tillworks.llm.robust_covariance import (
    fit_covariances,
    squared_mahalanobis_distance,
)
from tillworks.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all its uses in `body`, even inside higher-order functions."""
    return F.transform(F.array(value), body)[0]


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(items) - F.size(F.array_distinct(items))


def _find_repeated_window_starts(ordered: Column) -> Column:
    """Return the sorted start offsets of repeated windows, given sorted (window, start) pairs."""

    def is_repeated(pair: Column, index: Column) -> Column:
        return pair["window"].isin(
            *(F.get(ordered, index + delta)["window"] for delta in (-1, 1))
        )

    return F.sort_array(F.filter(ordered, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the given sorted start offsets."""

    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
    )


def _count_repeated_words(tokens: Column) -> Column:
    def build_window(start: Column) -> Column:
        return F.concat_ws(
            " ", *(tokens[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def count_repeated(windows: Column) -> Column:
        pairs = F.transform(
            windows, lambda x, i: F.struct(x.alias("window"), i.alias("start"))
        )
        starts = _let(F.sort_array(pairs), _find_repeated_window_starts)
        return F.when(
            _count_duplicates(windows) > 0, _let(starts, _count_covered_words)
        ).otherwise(0)

    last_start = F.size(tokens) - REPEAT_WINDOW
    windows = F.transform(F.sequence(F.lit(0), last_start), build_window)
    return F.when(last_start > 0, _let(windows, count_repeated)).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics computed over each document's full text. All counts are 0 for a null text.

    - `n_words`, `word_chars`: number of words and their total length in code points
    - `n_symbols`: matches of `SYMBOL_PATTERN`
    - `n_capitals`, `n_non_letters`: uppercase letters and non-letter characters in words
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line
    - `n_repeat_words`: words covered by a repeated 8-word window, including its first occurrence
    """

    def build_stats(text: Column, tokens: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": _let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    stats = _let(
        text_or_empty(),
        lambda text: _let(words(text), lambda tokens: build_stats(text, tokens)),
    )
    return with_struct_fields(docs, stats)


def _features() -> list[Column]:
    """Build approximately normal features, scaled so that a difference of 1 is negligible.

    Proportions use the variance-stabilizing arcsine square root transform.
    """

    def arcsine_ratio(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(F.try_divide(numerator, denominator)))

    return [
        F.log(F.try_divide("word_chars", "n_words")) / 0.1,
        arcsine_ratio("n_symbols", "word_chars") / 0.04,
        arcsine_ratio("n_capitals", "word_chars") / 0.08,
        arcsine_ratio("n_non_letters", "word_chars") / 0.08,
        arcsine_ratio("n_dup_lines", "n_words") / 0.05,
        arcsine_ratio("n_repeat_words", "n_words") / 0.2,
    ]


def flag_outliers(
    statistics: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    confidence: float = 0.999,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add `base_failed`, `distance` and `kept` to the output of `text_statistics`.

    Documents that are too short or too repetitive fail the base checks and get a null distance.
    The rest are used to fit a robust center and covariance per group, and are kept unless their
    squared Mahalanobis `distance` exceeds the chi-square quantile at `confidence`.

    Nulls in `by` are treated as regular key values, and rows are not deduplicated. Groups of one
    or two rows have no outliers. The input is materialized once, so drop `text` first unless it
    is needed.
    """
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    base_failed = (n_words < max(min_words, 1)) | is_repetitive
    group_key, features = F.struct(*by), _features()
    df = statistics.withColumn("base_failed", base_failed)
    features_col = get_temp_column_name(df)
    df = materialize(
        df.withColumn(features_col, F.when(~base_failed, F.array(*features)))
    )
    with workspace(df.sparkSession) as persist:
        points = df.where("NOT base_failed").select(
            group_key.alias("group"), F.col(features_col).alias("x")
        )
        estimates = persist(fit_covariances(points, len(features)))
    threshold = chi_square.quantile(confidence, len(features)) ** 0.5

    def compute_distance(estimate: Column) -> Column:
        squared = squared_mahalanobis_distance(
            F.col(features_col),
            estimate["center"],
            estimate["whitening"],
            len(features),
        )
        return F.struct(F.sqrt(squared).alias("distance"))

    scored = enrich_with_lookup(
        df, estimates, {"group": group_key}, compute_distance
    ).drop(features_col)
    return scored.withColumn(
        "kept", F.coalesce(F.col("distance") <= threshold, F.lit(False))
    )
