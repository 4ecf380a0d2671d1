"""Filter documents by quality using interpretable rules learned from labels.

Full-text statistics are computed in a single scan. Two fixed rules reject documents that are too
short or too repetitive, and a learned decision list, evaluated in the JVM, classifies the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, try_divide, when, zeroifnull

from reachcast.llm.corpus import Columns, add_kernel_columns, labelled_sample
from reachcast.llm.decision_list import DecisionList, learn_decision_list
from reachcast.llm.words import (
    Words,
    combine_hashes,
    deduplicate_within_runs,
    hash_ngrams,
    hash_spans,
    bounds_to_run_ids,
    concat_ranges,
    run_counts,
)

SYMBOLS = b"#*$%&|<>"
SENTENCE_MARKS = b".,;:!?"
WINDOW_WORDS = 50

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_fresh_words",
    "n_capitals",
    "n_digits",
    "n_sentence_marks",
    "n_short_words",
)

# Features available to the learned rules, as (numerator, denominator) pairs of statistics.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "fresh_word_share": ("n_fresh_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "marks_per_word": ("n_sentence_marks", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and training parameters for the decision list.

    Training uses at most ``max_fit_rows`` labelled documents, each reduced to ten features.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    min_precision: float = 0.8
    min_support: int = 2
    max_fit_rows: int = 30_000
    seed: int = 42

    def fit(
        self, docs: DataFrame, labels: DataFrame, label: str = "quality"
    ) -> DecisionList:
        """Fit on documents labelled 1 (keep) or 0 (reject) with at least ``min_words`` words.

        If there are none, the decision list is empty and accepts every document.
        """
        sample = labelled_sample(docs, labels, label, self.max_fit_rows, self.seed)
        stats_df = text_statistics(sample).where(col("n_words") >= self.min_words)
        features_df = stats_df.withColumns(_ratio_columns()).select(
            "draw", "label", *RATIOS
        )
        table = features_df.toArrow().sort_by("draw")
        statistics = {name: table[name].to_numpy() for name in RATIOS}
        is_good = table["label"].to_numpy() == 1
        return learn_decision_list(
            statistics, is_good, self.min_precision, self.min_support
        )

    def judge(self, docs: DataFrame, rules: DecisionList) -> DataFrame:
        """Add the statistics and their ratios, ``base_failed``, ``kept`` and the deciding ``rule``.

        Each row is evaluated independently on its full text, including duplicates and rows without
        an id. Null or empty text is rejected as too short. Empty input returns an empty DataFrame.
        """
        too_short = col("n_words") < self.min_words
        repetitive = 100 * col("n_repeat_words") > self.max_repeated_percent * col(
            "n_words"
        )
        reason = when(too_short, "too short").when(repetitive, "too repetitive")
        result_columns = {
            "base_failed": too_short | repetitive,
            "kept": ~(too_short | repetitive) & rules.verdict(),
            "rule": reason.otherwise(rules.reason()),
        }
        return (
            text_statistics(docs)
            .withColumns(_ratio_columns())
            .withColumns(result_columns)
        )

    def keep_good(self, docs: DataFrame, rules: DecisionList) -> DataFrame:
        """Return the rows that pass :meth:`judge`, with their original columns."""
        wrapped = docs.select("text", struct("*").alias("row"))
        return self.judge(wrapped, rules).where("kept").select("row.*")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the count columns in ``STATISTICS``; all are 0 for null or empty text.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts lines that contain a word and
    duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs more
    than once in the text. ``n_fresh_words`` sums the distinct word counts of non-overlapping
    50-word windows, so unlike the overall vocabulary size it scales linearly with text length.
    """
    return add_kernel_columns(
        docs, _compute_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )


def _ratio_columns() -> dict[str, Column]:
    return {name: zeroifnull(try_divide(*pair)) for name, pair in RATIOS.items()}


def _compute_statistics(texts: pa.Array) -> Columns:
    words = Words.split(texts)
    data, hashes = words.data, words.hashes()

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return run_counts(mask, words.text_bounds)

    def matches_any(chars: bytes) -> np.ndarray:
        return np.logical_or.reduce([data == char for char in chars])

    n_lines, n_distinct_lines = _line_counts(words)
    is_continuation = (data & 0xC0) == 0x80
    return {
        "n_words": words.counts,
        "word_chars": np.diff(words.text_bounds)
        - count_per_text(~words.is_word | is_continuation),
        "n_symbols": count_per_text(matches_any(SYMBOLS)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": run_counts(
            _flag_repeated_trigrams(hashes, words.bounds), words.bounds
        ),
        "n_lines": n_lines,
        "n_fresh_words": _count_distinct_window_words(hashes, words.bounds),
        "n_capitals": count_per_text((data >= ord("A")) & (data <= ord("Z"))),
        "n_digits": count_per_text((data >= ord("0")) & (data <= ord("9"))),
        "n_sentence_marks": count_per_text(matches_any(SENTENCE_MARKS)),
        "n_short_words": run_counts(words.ends - words.starts <= 3, words.bounds),
    }


def _line_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return total and distinct line counts per text, ignoring lines without words."""
    line_bounds = words.line_bounds()
    nonblank = np.flatnonzero(np.diff(np.searchsorted(words.starts, line_bounds)))
    bounds = np.searchsorted(line_bounds[nonblank], words.text_bounds)
    hashes = hash_spans(words.data, line_bounds[nonblank], line_bounds[nonblank + 1])
    return np.diff(bounds), np.diff(deduplicate_within_runs(hashes, bounds)[1])


def _count_distinct_window_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    window_ids = concat_ranges(0, np.diff(bounds)) // WINDOW_WORDS
    return np.diff(
        deduplicate_within_runs(combine_hashes(window_ids, hashes), bounds)[1]
    )


def _flag_repeated_trigrams(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    text_ids = bounds_to_run_ids(bounds)
    starts = np.flatnonzero(text_ids[2:] == text_ids[:-2])
    trigrams = combine_hashes(text_ids, hash_ngrams(hashes, range(3)))[starts]
    order = np.argsort(trigrams)
    duplicates = np.flatnonzero(np.diff(trigrams[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(3):
        is_repeated[repeated_starts + offset] = True
    return is_repeated
