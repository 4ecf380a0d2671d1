"""Score texts with a causal self-attention model over subwords and a word unigram baseline.

A subword's probability is the probability of its class, which the network predicts from context,
times its probability within that class (Goodman 2001). The most frequent subwords each have their
own class. The frequency ranking, within-class probabilities and baseline are computed from exact
counts of all words in the training texts.

The network is trained on the executors with parameter averaging. In each cycle, every task trains
the current weights on its own shard of text windows, and Spark averages the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    pmod,
    xxhash64,
    zeroifnull,
)

from reachcast.functions.draws import seeded_hash
from reachcast.llm.attention import Transformer
from reachcast.llm.corpus import (
    Columns,
    flat_map_chunks,
    deduplicate_by_id,
    sanitize_text,
)
from reachcast.llm.subwords import Subwords
from reachcast.llm.words import (
    Words,
    counts_to_bounds,
    iter_chunk_slices,
    from_list_array,
    bounds_to_run_ids,
    concat_ranges,
    run_sums,
    to_list_array,
)
from reachcast.llm.workspace import Save, settle, workspace

_COUNT_BATCH_CHUNKS = 32
_SCORE_BATCH_BYTES = 1 << 20
_SCORE_BATCH_WINDOWS = 512
_SLOT_BITS = 21
_SUBWORD_PRIOR = 0.02
_PADDING_ID = -1
_FIXED_POINT_SCALE = 2.0**24

_PARTIAL_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_subwords bigint, score double, common_sum double, "
    "rare_words array<string>"
)


class EncodedChunk(NamedTuple):
    """A chunk of texts encoded as windows of subword ids, with per-text word statistics."""

    windows: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    n_subwords: np.ndarray
    n_words: np.ndarray
    common_sums: np.ndarray
    rare_words: pa.Array


class _CommonWordCache(NamedTuple):
    """Precomputed subword ids and log counts for the most frequent words.

    The high bits of a word's hash select its slot. On a collision, the less frequent word is
    treated as a cache miss.
    """

    slots: np.ndarray
    hashes: np.ndarray
    log_counts: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Table) -> _CommonWordCache:
        words = words.sort_by([("count", "descending"), ("word", "ascending")])
        hashes = Words.split(words["word"].combine_chunks()).hashes()
        slots = np.full(1 << _SLOT_BITS, len(words), np.int32)
        used_slots, first_indices = np.unique(_cache_slot(hashes), return_index=True)
        slots[used_slots] = first_indices
        log_counts = np.log10(np.append(words["count"].to_numpy(), 0) + 1)
        hashes = np.append(hashes, np.uint64(0))
        return cls(slots, hashes, log_counts, *from_list_array(words["subwords"]))


def _cache_slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


@dataclass(frozen=True)
class Lexicon:
    """Encodes texts as network inputs.

    The arrays map each subword id to its embedding row, class and within-class log probability.
    """

    subwords: Subwords
    common: Broadcast
    network: Transformer
    input_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray

    def encode(self, texts: pa.Array) -> EncodedChunk:
        """Encode texts as sliding windows of ``2 * stride + 1`` subword ids.

        Window ``i`` is ``windows[starts[i]]``, and ``bounds`` delimits each text's windows.
        """
        words = Words.lowered(texts)
        cache = _CommonWordCache(*self.common.value)
        hashes = words.hashes()
        stride = self.network.stride
        entries = cache.slots[_cache_slot(hashes)].astype(np.int64)
        is_common = cache.hashes[entries] == hashes
        common_sums = run_sums(
            cache.log_counts[entries] * is_common, words.bounds, np.float64
        )

        rare_indices = np.flatnonzero(~is_common)
        rare_words = words.strings(rare_indices)
        rare_ids, rare_bounds = self.subwords.encode(rare_words)
        entries[rare_indices] = len(cache.id_bounds) + np.arange(len(rare_indices))
        id_bounds = np.concatenate([cache.id_bounds, len(cache.ids) + rare_bounds])
        id_starts = id_bounds[entries]
        n_ids = id_bounds[entries + 1] - id_starts
        ids = np.concatenate([cache.ids, rare_ids])[concat_ranges(id_starts, n_ids)]

        # Left-pad each text with EOS tokens as context for its first window, and append one EOS.
        lengths = run_sums(n_ids, words.bounds)
        n_windows = lengths // stride + 1
        offsets = counts_to_bounds((n_windows + 1) * stride + 1)
        stream = np.full(offsets[-1], _PADDING_ID, np.int32)
        stream[concat_ranges(offsets[:-1], np.full(len(texts), stride + 1))] = (
            self.subwords.end_id
        )
        stream[concat_ranges(offsets[:-1] + stride + 1, lengths)] = ids
        stream[offsets[:-1] + stride + 1 + lengths] = self.subwords.end_id
        return EncodedChunk(
            np.lib.stride_tricks.sliding_window_view(stream, 2 * stride + 1),
            np.repeat(offsets[:-1], n_windows) + concat_ranges(0, n_windows) * stride,
            counts_to_bounds(n_windows),
            lengths + 1,
            words.counts,
            common_sums,
            to_list_array(rare_words, rare_indices.searchsorted(words.bounds)),
        )

    def batch(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the inputs, target classes and non-padding target mask for a batch of windows."""
        target_ids = windows[:, self.network.stride + 1 :]
        inputs = self.input_of.take(windows[:, :-1])
        targets = self.class_of.take(target_ids)
        return inputs, targets, target_ids != _PADDING_ID

    def log10_probabilities(
        self, weights: np.ndarray, encoded: EncodedChunk
    ) -> np.ndarray:
        """Return the log10 probability of each full text, including its EOS token."""
        parameters = self.network.named(weights)
        window_scores = np.empty(len(encoded.starts))
        for start in range(0, len(window_scores), _SCORE_BATCH_WINDOWS):
            batch_slice = slice(start, start + _SCORE_BATCH_WINDOWS)
            windows = encoded.windows[encoded.starts[batch_slice]]
            inputs, targets, target_mask = self.batch(windows)
            class_log_probs = self.network.log_probabilities(
                parameters, inputs, targets
            )
            in_class_log_probs = self.log_share.take(
                windows[:, self.network.stride + 1 :]
            )
            window_scores[batch_slice] = (
                (class_log_probs + in_class_log_probs) * target_mask
            ).sum(axis=1)
        return run_sums(window_scores, encoded.bounds, np.float64) / math.log(10)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the word counts of its training corpus."""

    lexicon: Lexicon
    weights: np.ndarray
    words: DataFrame
    n_texts: int
    n_words: int
    n_distinct_words: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the log10 probability of the full, ASCII-lowercased text for each ``doc_id``.

        ``score`` is the network's score over ``n_subwords``. ``base_score`` is the add-one smoothed
        unigram score over ``n_tokens``, of which ``n_known`` occur among the ``train_tokens``. Both
        include an end-of-sequence (EOS) token, which is the only token in a null or empty text.
        Rows are deduplicated by id. Rows with a null id and all other columns are dropped, and
        empty input produces an empty result.
        """
        lexicon, weights = self.lexicon, self.weights

        def score_chunk(texts: pa.Array, doc_ids: pa.Array) -> Columns:
            encoded = lexicon.encode(texts)
            return {
                "doc_id": doc_ids,
                "n_tokens": encoded.n_words + 1,
                "n_subwords": encoded.n_subwords,
                "score": lexicon.log10_probabilities(weights, encoded),
                "common_sum": encoded.common_sums,
                "rare_words": encoded.rare_words,
            }

        docs = deduplicate_by_id(
            docs.select("doc_id", "text").where(col("doc_id").isNotNull())
        )
        id_col = col("doc_id").cast("long")
        partial_scores = settle(
            flat_map_chunks(
                docs,
                score_chunk,
                _PARTIAL_SCORE_SCHEMA,
                id_col,
                chunk_bytes=_SCORE_BATCH_BYTES,
            )
        )

        # Common words would skew this join, but they were already scored from the broadcast cache.
        rare_words = partial_scores.select(
            "doc_id", explode("rare_words").alias("word")
        )
        rare_sum = F.sum(log10(col("count") + 1)).alias("rare_sum")
        rare_words = rare_words.join(self.words, "word").groupBy("doc_id")
        rare_words = rare_words.agg(count("*").alias("n_rare"), rare_sum)
        has_eos = int(self.n_texts > 0)
        n_common = col("n_tokens") - 1 - F.size("rare_words")
        partial_scores = partial_scores.withColumn("n_common", n_common).drop(
            "rare_words"
        )
        n_train_tokens = self.n_words + self.n_texts
        log_total = math.log10(n_train_tokens + self.n_distinct_words + has_eos + 1)
        log_counts = (
            col("common_sum") + zeroifnull("rare_sum") + math.log10(self.n_texts + 1)
        )
        return partial_scores.join(rare_words, "doc_id", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_common") + zeroifnull("n_rare") + has_eos).alias("n_known"),
            lit(n_train_tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            "score",
            "n_subwords",
        )


@dataclass(frozen=True)
class LanguageModelTrainer:
    """Trains a :class:`LanguageModel`. ``vocabulary_path`` points to a tiktoken rank file.

    Word counts cover all texts, and the network trains on every window of every text. Each task
    trains on about ``task_windows`` windows at a time. At most ``max_common_words`` words are
    broadcast; the rest are looked up with a join, which gives the same result.
    """

    network: Transformer = Transformer()
    vocabulary_path: str | None = None
    cycles: int = 4
    task_windows: int = 32_000
    batch_windows: int = 48
    learning_rate: float = 0.012
    max_common_words: int = 250_000
    seed: int = 42

    def fit(self, docs: DataFrame) -> LanguageModel:
        """Train on every row's ``text``. Empty input gives a uniform distribution over subwords."""
        subwords = Subwords.load(docs.sparkSession, self.vocabulary_path)
        word_counts = _count_words(docs, subwords)
        freq_bucket = floor(8 * log2("count"))
        histogram = (
            word_counts.groupBy(freq_bucket.alias("band"))
            .agg(count("*"), F.sum("count"))
            .collect()
        )
        n_distinct = 0
        n_words = 0
        min_common_bucket = math.inf
        for bucket, size, total in sorted(histogram, reverse=True):
            n_distinct = n_distinct + size
            n_words = n_words + total
            if n_distinct <= self.max_common_words:
                min_common_bucket = bucket
        common_words = word_counts.where(
            (freq_bucket >= min_common_bucket) & (length("word") <= 64)
        ).toArrow()

        subword_counts = (
            word_counts.select(explode("subwords").alias("id"), "count")
            .groupBy("id")
            .sum("count")
        )
        ids, totals = (column.to_numpy() for column in subword_counts.toArrow().columns)
        n_texts = docs.count()
        counts = np.full(subwords.end_id + 1, _SUBWORD_PRIOR)
        counts[np.append(ids, subwords.end_id)] += np.append(totals, n_texts)

        subword_classes = _assign_subword_classes(
            counts, subwords.begins_word, self.network.n_classes
        )
        class_counts = np.bincount(subword_classes, counts, self.network.n_classes)
        lexicon = Lexicon(
            subwords,
            docs.sparkSession.sparkContext.broadcast(
                tuple(_CommonWordCache.of(common_words))
            ),
            self.network,
            _assign_subword_classes(
                counts, subwords.begins_word, self.network.n_inputs
            ),
            subword_classes,
            np.log(counts / class_counts[subword_classes]).astype(np.float32),
        )
        weights = self.network.initial(class_counts / counts.sum(), self.seed)
        weights = self._train(docs, lexicon, weights)
        return LanguageModel(
            lexicon, weights, word_counts.drop("subwords"), n_texts, n_words, n_distinct
        )

    def _train(
        self, docs: DataFrame, lexicon: Lexicon, weights: np.ndarray
    ) -> np.ndarray:
        def split_into_windows(texts: pa.Array, doc_hashes: pa.Array) -> Columns:
            encoded = lexicon.encode(texts)
            windows = encoded.windows[encoded.starts]
            return {
                "draw": doc_hashes.take(bounds_to_run_ids(encoded.bounds)),
                "nth": concat_ranges(0, np.diff(encoded.bounds)),
                "ids": to_list_array(
                    windows.ravel(), np.arange(len(windows) + 1) * windows.shape[1]
                ),
            }

        doc_hash = seeded_hash(self.seed, "steps", "doc_id")
        schema = "draw bigint, nth bigint, ids array<int>"
        windows = flat_map_chunks(
            docs, split_into_windows, schema, doc_hash.alias("draw")
        )
        with workspace(docs.sparkSession) as save:
            windows = save(windows.select(xxhash64("draw", "nth").alias("draw"), "ids"))
            n_tasks = math.ceil(windows.count() / self.task_windows)
            if not n_tasks:
                return weights
            windows = windows.withColumn("task", pmod("draw", n_tasks))
            # Warm-start on one shard: averaging needs shared initial weights near a minimum.
            weights = self._cycle(
                windows.where("task = 0"), lexicon, weights, 1.0, 1.0, save
            )
            n_task_groups = min(self.cycles, n_tasks)
            for cycle in range(1, self.cycles + 1):
                cycle_windows = windows.where(
                    col("task") % n_task_groups == cycle % n_task_groups
                )
                lr_factors = (1 - (cycle - 1) / self.cycles, 1 - cycle / self.cycles)
                weights = self._cycle(
                    cycle_windows, lexicon, weights, *lr_factors, save
                )
        return weights

    def _cycle(
        self,
        windows: DataFrame,
        lexicon: Lexicon,
        weights: np.ndarray,
        start_factor: float,
        end_factor: float,
        save: Save,
    ) -> np.ndarray:
        """Run one training pass over each task's windows and average the resulting weights.

        The learning rate multiplier changes linearly from ``start_factor`` to ``end_factor``.
        """

        def train_shard(table: pa.Table) -> pa.Table:
            ids = from_list_array(table.sort_by("draw")["ids"])[0].reshape(
                len(table), -1
            )
            batches = np.array_split(ids, math.ceil(len(ids) / self.batch_windows))
            warmup = np.minimum(np.arange(1, len(batches) + 1) / 10, 1)
            learning_rates = (
                self.learning_rate
                * np.linspace(start_factor, end_factor, len(batches))
                * warmup
            )
            steps = zip(
                learning_rates.tolist(), map(lexicon.batch, batches), strict=True
            )
            local_weights = self.network.train(weights, steps)
            # Fixed-point addition is order-independent, so the average is reproducible.
            fixed_point = (local_weights * _FIXED_POINT_SCALE).astype(np.int64)
            return pa.table(
                {"position": np.arange(len(fixed_point)), "units": fixed_point}
            )

        task_weights = windows.groupBy("task").applyInArrow(
            train_shard, "position bigint, units bigint"
        )
        mean = (F.sum("units") / count("*") / _FIXED_POINT_SCALE).cast("float")
        # Saving frees this cycle's shuffle files before the next cycle needs the disk space.
        averaged = save(
            task_weights.groupBy("position").agg(mean.alias("weight"))
        ).toArrow()
        return (
            averaged.sort_by("position")["weight"].to_numpy()
            if len(averaged)
            else weights
        )


def _count_words(docs: DataFrame, subwords: Subwords) -> DataFrame:
    """Return ``(word, count, subwords)`` for each distinct word.

    Tasks pre-aggregate many texts at a time, so a map-side combine would gain too little.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (batch.column(0) for batch in batches)
        text_chunks = (
            texts[chunk_slice]
            for texts in columns
            for chunk_slice in iter_chunk_slices(texts)
        )
        word_chunks = (Words.lowered(texts).strings() for texts in text_chunks)
        while word_batch := list(islice(word_chunks, _COUNT_BATCH_CHUNKS)):
            yield pa.record_batch(
                pa.chunked_array(word_batch).value_counts().flatten(), ["text", "count"]
            )

    def encode_words(words: pa.Array, counts: pa.Array) -> Columns:
        return {
            "word": words,
            "count": counts,
            "subwords": to_list_array(*subwords.encode(words)),
        }

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "text string, count bigint"
    )
    totals = (
        partial_counts.repartition("text")
        .groupBy("text")
        .agg(F.sum("count").alias("count"))
    )
    return settle(
        flat_map_chunks(
            totals,
            encode_words,
            "word string, count bigint, subwords array<int>",
            "count",
        )
    )


def _assign_subword_classes(
    counts: np.ndarray, begins_word: np.ndarray, n_classes: int
) -> np.ndarray:
    """Give each common subword its own class and bin the rest by frequency.

    Word-initial subwords are binned separately because context strongly predicts word boundaries.
    """
    n_bins = max(n_classes // 16, 1)
    common_ids, rare_ids = np.split(
        np.argsort(-counts, kind="stable"), [n_classes - 2 * n_bins]
    )
    classes = np.empty(len(counts), np.int32)
    common_ids = common_ids[np.argsort(begins_word[common_ids], kind="stable")]
    classes[common_ids] = 2 * n_bins + np.arange(len(common_ids))
    for class_offset, ids in (
        (0, rare_ids[begins_word[rare_ids]]),
        (n_bins, rare_ids[~begins_word[rare_ids]]),
    ):
        prefix_sums = np.cumsum(counts[ids]) - counts[ids]
        classes[ids] = class_offset + n_bins * prefix_sums // counts[ids].sum()
    return classes
