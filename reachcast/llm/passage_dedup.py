"""Deduplicate paragraphs and passages across documents.

Paragraphs are bucketed by MinHash LSH band keys. Candidate pairs are verified with an exact
similarity measure and clustered, and each cluster's paragraphs are kept only in its first document.

Paragraph similarity misses a passage copied into an otherwise different paragraph, so excerpts are
matched as well. They are selected by winnowing (Schleimer, Wilkerson and Aiken 2003), which
guarantees one in every passage of ``passage_words`` words, regardless of position. Excerpts are
short enough that one changed word puts them below the threshold, so they are matched by exact hash.
Each match is then extended word by word to cover the full span that the documents share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    log,
    size,
    struct,
    when,
    xxhash64,
)

from reachcast.llm.corpus import (
    Columns,
    add_kernel_columns,
    flat_map_chunks,
    deduplicate_by_id,
    aggregate_for_skew_join,
    temp_column_name,
    apply_text_edits,
)
from reachcast.llm.linking import Linker, Tile
from reachcast.llm.minhash import Banding
from reachcast.llm.similarity import EditSimilarity, Jaccard
from reachcast.llm.words import (
    Words,
    counts_to_bounds,
    combine_hashes,
    from_list_array,
    hash_ngrams,
    mix64,
    bounds_to_run_ids,
    concat_ranges,
    run_counts,
    run_sums,
    hash_shingles,
    to_list_array,
)
from reachcast.llm.workspace import Save, settle, workspace
from reachcast.settings import check_fraction

_UNITS_SCHEMA = (
    "doc_id bigint, first_word bigint, n_words bigint, node bigint, is_excerpt boolean, "
    "keys array<bigint>"
)
_MARGINS_SCHEMA = (
    "doc_id bigint, first_word bigint, side bigint, node bigint, margin bigint"
)
_STEPS_SCHEMA = (
    "margin bigint, added bigint, node bigint, doc_id bigint, last_holder bigint"
)
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_REPORT_SCHEMA = f"n_words bigint, n_repeated_words bigint, n_removed_words bigint, removed {_SPANS_TYPE}"


@dataclass(frozen=True)
class PassageDedup:
    """Find and remove near-duplicate paragraphs and copied passages, ignoring ASCII case.

    A paragraph is a line of at least ``paragraph_words`` words. Consecutive shorter lines are
    merged, and a document below that length counts as a single paragraph. A shorter span next to a
    paragraph is removed only as part of a duplicated passage or document.

    Paragraphs match at the ``similarity`` threshold, measured on their shingle sets (``jaccard``)
    or as one minus the normalized word-level edit distance (``edit``). The LSH bands use at most
    ``max_hashes`` hashes in total and are tuned to find pairs at that Jaccard similarity with
    probability ``recall``.
    """

    similarity: float = 0.8
    measure: Literal["jaccard", "edit"] = "jaccard"
    shingle_words: int = 5
    paragraph_words: int = 25
    passage_words: int = 50
    recall: float = 0.99
    max_hashes: int = 64
    tile_values: int = Linker.tile_values

    def __post_init__(self) -> None:
        check_fraction("similarity", self.similarity)
        if self.measure not in ("jaccard", "edit"):
            raise ValueError(f"Unknown measure: {self.measure!r}")

    @property
    def banding(self) -> Banding:
        """The LSH banding tuned for these settings."""
        return Banding.tuned(self.similarity, self.recall, self.max_hashes)

    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, first_word, n_words, first_doc_id)`` for spans shared across documents.

        Word offsets are zero-based, and spans may overlap. ``first_doc_id`` is the smallest id of
        any document containing the span or a paragraph from the same cluster.
        """
        docs = deduplicate_by_id(docs.select("doc_id", "text")).where(
            col("doc_id").isNotNull()
        )
        with workspace(docs.sparkSession) as save:
            with workspace(docs.sparkSession) as save_temp:
                matches = save(self._matches(docs, save_temp))
            duplicates = matches.select(
                "doc_id", "first_word", "n_words", "first_doc_id"
            )
            return settle(duplicates.unionByName(self._extended(docs, matches, save)))

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Remove spans that also occur in a document with a smaller id.

        Adds ``n_words`` (the original count), ``n_repeated_words`` (shared with any other
        document), ``n_removed_words`` and the ``removed`` spans, as code point offsets into the
        original text. Duplicates within a single document are kept. Text with nothing to remove,
        including null, is unchanged; fully removed text becomes empty. Rows are deduplicated by id,
        rows with a null id pass through without matching, and empty input produces an empty result.
        """
        is_later = (col("doc_id") > col("first_doc_id")).cast("long")
        spans_col = temp_column_name()
        cleaned_col = temp_column_name()
        spans = flatten(collect_list(array("first_word", "n_words", is_later)))
        spans_by_doc = self.repeats(docs).groupBy("doc_id").agg(spans.alias(spans_col))

        def kernel(texts: pa.Array, marks: pa.Array) -> Columns:
            columns = _remove_passages(texts, marks)
            return {**columns, cleaned_col: columns["text"]}

        docs_with_spans = deduplicate_by_id(docs).join(spans_by_doc, "doc_id", "left")
        spans_or_empty = coalesce(spans_col, array().cast("array<bigint>"))
        cleaned = add_kernel_columns(
            docs_with_spans,
            kernel,
            f"{_REPORT_SCHEMA}, {cleaned_col} string",
            spans_or_empty,
        )
        return apply_text_edits(cleaned, cleaned_col).drop(spans_col)

    @property
    def _excerpt_words(self) -> int:
        return self.passage_words // 2 + 1

    @property
    def _margin_words(self) -> int:
        """The maximum number of words a passage can extend beyond its outermost excerpts."""
        return self.passage_words - self._excerpt_words

    def _units(self, texts: pa.Array, doc_ids: pa.Array) -> Columns:
        """Extract paragraphs (with band keys) and excerpts (without). ``node`` is a content hash.

        A document that is too short for an excerpt and is not a single paragraph is also emitted
        as one unit without band keys.
        """
        words = Words.lowered(texts)
        word_hashes = words.hashes()
        banding = self.banding
        block_bounds = _paragraph_bounds(words, self.paragraph_words)
        n_blocks = np.diff(block_bounds.searchsorted(words.bounds))
        is_whole_text = np.repeat(n_blocks == 1, n_blocks)
        is_paragraph = (np.diff(block_bounds) >= self.paragraph_words) | is_whole_text
        is_short_doc = (n_blocks > 1) & (words.counts < self.passage_words)
        starts = np.concatenate(
            [block_bounds[:-1][is_paragraph], words.bounds[:-1][is_short_doc]]
        )
        lengths = np.concatenate(
            [np.diff(block_bounds)[is_paragraph], words.counts[is_short_doc]]
        )
        shingles, bounds = hash_shingles(
            word_hashes, starts, lengths, self.shingle_words
        )
        nodes = run_sums(
            combine_hashes(concat_ranges(0, np.diff(bounds)), shingles),
            bounds,
            np.uint64,
        )
        band_keys = banding.keys(shingles, bounds)[: is_paragraph.sum()]

        width = self._excerpt_words
        ngram_hashes = hash_ngrams(word_hashes, range(width))
        excerpt_starts = _winnow(ngram_hashes, words.bounds, width, self.passage_words)
        first_word = np.concatenate([starts, excerpt_starts])
        doc_indices = np.searchsorted(words.bounds, first_word, "right") - 1
        n_keys = np.repeat(
            [banding.bands, 0], [len(band_keys), len(first_word) - len(band_keys)]
        )
        return {
            "doc_id": doc_ids.take(doc_indices),
            "first_word": first_word - words.bounds[doc_indices],
            "n_words": np.concatenate([lengths, np.full(len(excerpt_starts), width)]),
            "node": np.concatenate([nodes, mix64(ngram_hashes[excerpt_starts])]).view(
                np.int64
            ),
            "is_excerpt": np.arange(len(first_word)) >= len(starts),
            "keys": to_list_array(band_keys.ravel(), counts_to_bounds(n_keys)),
        }

    def _matches(self, docs: DataFrame, save: Save) -> DataFrame:
        """Return units shared across documents. A paragraph's ``node`` is its cluster root."""
        units = save(
            flat_map_chunks(
                docs, self._units, _UNITS_SCHEMA, col("doc_id").cast("long")
            )
        )
        roots = self._clusters(docs, units.where(size("keys") > 0), save)
        clustered = units.drop("keys").join(roots, "node", "left")
        return _find_shared_passages(
            clustered.withColumn("node", coalesce("root", "node")).drop("root")
        )

    def _extended(self, docs: DataFrame, matches: DataFrame, save: Save) -> DataFrame:
        """Extend each matched excerpt over the adjacent words it shares with another document.

        All documents containing the excerpt are compared by hash, since the first may contain only
        part of the passage. Identical margins are deduplicated to one representative.
        """

        def apply_kernel(
            endpoints: DataFrame,
            kernel: Callable[..., Columns],
            schema: str,
            *extra_cols: str,
        ) -> DataFrame:
            endpoint = struct(
                array("first_word", "side", "node").alias("mark"), *extra_cols
            )
            endpoints_by_doc = endpoints.groupBy("doc_id").agg(
                collect_list(endpoint).alias("ends")
            )
            array_cols = flatten("ends.mark").alias("marks"), *(
                f"ends.{name}" for name in extra_cols
            )
            matched_docs = docs.join(endpoints_by_doc, "doc_id")
            return flat_map_chunks(
                matched_docs, kernel, schema, col("doc_id").cast("long"), *array_cols
            )

        extendable = matches.join(save(self._loose_ends(matches)), "node")
        margins = save(apply_kernel(extendable, self._margins, _MARGINS_SCHEMA))
        first_occurrence = F.min(struct("doc_id", "first_word", "side", "node")).alias(
            "at"
        )
        unique_margins = margins.groupBy("margin").agg(
            first_occurrence, F.max("doc_id").alias("last_holder")
        )
        unique_margins = save(unique_margins.select("margin", "at.*", "last_holder"))
        with workspace(docs.sparkSession) as save_temp:
            prefixes = save_temp(
                apply_kernel(unique_margins, self._steps, _STEPS_SCHEMA, "last_holder")
            )
            # Materialize separately so the two shuffles of the prefixes are never on disk at once.
            shared_nodes = save_temp(_find_shared_nodes(prefixes, "last_holder"))
            longest_prefixes = prefixes.join(shared_nodes, "node").groupBy(
                "margin", "first_doc_id"
            )
            longest_prefixes = save(longest_prefixes.agg(F.max("added").alias("added")))
        start_shift = least(col("side") * col("added"), lit(0))
        return margins.join(longest_prefixes, "margin").select(
            "doc_id",
            (col("first_word") + start_shift).alias("first_word"),
            (col("added") + self._excerpt_words).alias("n_words"),
            "first_doc_id",
        )

    def _loose_ends(self, matches: DataFrame) -> DataFrame:
        """Return ``(node, side)`` for excerpt margins not fully covered in at least one occurrence.

        ``side`` is -1 before the excerpt and 1 after it. Extension is unnecessary where a margin is
        already covered by matches with the same keep-or-remove decision.
        """
        start = col("first_word")
        end = col("first_word") + col("n_words")
        window = Window.partitionBy("doc_id", "is_later").orderBy(
            "first_word", "n_words"
        )
        prev_max_end = F.max(end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        coverage = (
            matches.withColumn("is_later", col("doc_id") > col("first_doc_id"))
            .withColumn("opening", when(coalesce(prev_max_end, lit(-1)) < start, start))
            .withColumn("low", F.max("opening").over(window))
            .withColumn(
                "high", F.max(end).over(Window.partitionBy("doc_id", "is_later", "low"))
            )
        )
        left_side = when(greatest(start - self._margin_words, lit(0)) < col("low"), -1)
        right_side = when(end + self._margin_words > col("high"), 1)
        side = explode(array_compact(array(left_side, right_side))).alias("side")
        return coverage.where("is_excerpt").select("node", side).distinct()

    def _beside(
        self, texts: pa.Array, marks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash each margin word with its excerpt hash and offset.

        Returns the hashes, ordered outward from the excerpt, and the bounds of each margin.
        """
        words = Words.lowered(texts)
        width = self._excerpt_words
        values, bounds = from_list_array(marks)
        starts, sides, nodes = values.reshape(-1, 3).T
        doc_indices = bounds_to_run_ids(bounds // 3)
        available_words = np.where(
            sides < 0, starts, words.counts[doc_indices] - starts - width
        )
        lengths = np.minimum(available_words, self._margin_words)
        endpoints = words.bounds[doc_indices] + starts + (sides > 0) * (width - 1)
        offsets = np.repeat(sides, lengths) * concat_ranges(1, lengths)
        hashes = words.hashes()[np.repeat(endpoints, lengths) + offsets]
        return combine_hashes(
            np.repeat(nodes, lengths) + offsets, hashes
        ), counts_to_bounds(lengths)

    def _margins(self, texts: pa.Array, doc_ids: pa.Array, marks: pa.Array) -> Columns:
        """Return each endpoint in ``marks`` with a hash of its excerpt and full margin."""
        values, bounds = from_list_array(marks)
        return {
            "doc_id": doc_ids.take(bounds_to_run_ids(bounds // 3)),
            **dict(
                zip(
                    ("first_word", "side", "node"), values.reshape(-1, 3).T, strict=True
                )
            ),
            "margin": run_sums(*self._beside(texts, marks), np.uint64).view(np.int64),
        }

    def _steps(
        self,
        texts: pa.Array,
        doc_ids: pa.Array,
        marks: pa.Array,
        last_doc_id_lists: pa.Array,
    ) -> Columns:
        """Compute prefix hashes for each marked excerpt, adding one margin word at a time."""
        hashes, bounds = self._beside(texts, marks)
        margin_indices = bounds_to_run_ids(bounds)
        prefix_sums = np.cumsum(hashes)
        last_doc_ids, doc_bounds = from_list_array(last_doc_id_lists)
        return {
            "margin": run_sums(hashes, bounds, np.uint64).view(np.int64)[
                margin_indices
            ],
            "added": concat_ranges(1, np.diff(bounds)),
            "node": (prefix_sums - (prefix_sums - hashes)[bounds[margin_indices]]).view(
                np.int64
            ),
            "doc_id": doc_ids.take(bounds_to_run_ids(doc_bounds)[margin_indices]),
            "last_holder": last_doc_ids[margin_indices],
        }

    def _clusters(
        self, docs: DataFrame, paragraphs: DataFrame, save: Save
    ) -> DataFrame:
        """Cluster paragraphs that share an LSH bucket, fetching the words of one copy of each."""
        banded = paragraphs.select("node", explode("keys").alias("key"))
        bucket_stats = aggregate_for_skew_join(
            banded, ["key"], low=F.min("node"), high=F.max("node"), n=count("*")
        )
        collisions = banded.join(
            bucket_stats.where("low < high").select("key", "n"), "key"
        )
        centrality = F.sum(log("n")) + xxhash64("node") / 2.0**90
        candidates = collisions.distinct().groupBy("node")
        band_keys = collect_list("key").alias("keys")
        candidates = candidates.agg(band_keys, centrality.alias("centrality"))

        locations = paragraphs.select(
            "node", struct("doc_id", "first_word", "n_words").alias("at")
        )
        locations = locations.groupBy("node").agg(F.min("at").alias("at"))
        candidates = save(candidates.join(locations, "node"))
        spans = flatten(collect_list(array("at.first_word", "at.n_words", "node")))
        spans_by_doc = candidates.groupBy("at.doc_id").agg(spans.alias("marks"))
        candidate_docs = docs.join(spans_by_doc, "doc_id")
        passages = flat_map_chunks(
            candidate_docs,
            _extract_passages,
            "node bigint, size bigint, values array<bigint>",
            "marks",
        )
        items = save(candidates.drop("at").join(passages, "node"))
        return Linker(items, self._verify, save, self.tile_values).components()

    def _verify(self, tile: Tile) -> Iterator[tuple[int, int, float]]:
        if self.measure == "jaccard":
            measure = Jaccard(tile.values, tile.bounds, self.shingle_words)
        else:
            measure = EditSimilarity(tile.values, tile.bounds)
        threshold = self.similarity - 1e-12
        for query in tile.queries():
            is_candidate = tile.partners(query) & (
                measure.upper_bounds(query) >= threshold
            )
            candidates = np.flatnonzero(is_candidate)
            for candidate, similarity in zip(
                candidates.tolist(), measure.exact(query, candidates).tolist()
            ):
                if similarity >= threshold and is_candidate[candidate]:
                    is_candidate[tile.link(query, candidate)] = False
                    yield query, candidate, similarity


def _find_shared_passages(spans: DataFrame) -> DataFrame:
    """Return spans whose ``node`` occurs in multiple documents, adding ``first_doc_id``."""
    return spans.join(_find_shared_nodes(spans), "node")


def _find_shared_nodes(spans: DataFrame, last_doc_id_col: str = "doc_id") -> DataFrame:
    aggregations = {
        "first_doc_id": F.min("doc_id"),
        "last_doc_id": F.max(last_doc_id_col),
    }
    shared_nodes = aggregate_for_skew_join(spans, ["node"], **aggregations).where(
        "first_doc_id < last_doc_id"
    )
    return shared_nodes.drop("last_doc_id")


def _paragraph_bounds(words: Words, min_words: int) -> np.ndarray:
    """Return word offsets that split each document into long lines and runs of shorter lines."""
    line_bounds = np.searchsorted(words.starts, words.line_bounds())
    is_long = np.diff(line_bounds) >= min_words
    return np.unique(
        np.concatenate(
            [words.bounds, line_bounds[:-1][is_long], line_bounds[1:][is_long]]
        )
    )


def _winnow(
    hashes: np.ndarray, bounds: np.ndarray, width: int, window_words: int
) -> np.ndarray:
    """Return the positions of the minimum hash in each document's ``window_words``-word windows."""
    window_size = window_words - width + 1
    remaining_words = bounds[1:][bounds_to_run_ids(bounds)] - np.arange(len(hashes))
    minima = np.where(
        remaining_words >= window_words,
        _sliding_extreme(np.minimum, hashes, window_size),
        0,
    )
    max_of_minima = _sliding_extreme(np.maximum, minima[::-1], window_size)[::-1]
    return np.flatnonzero(hashes == max_of_minima)


def _sliding_extreme(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute a forward sliding-window minimum or maximum by repeatedly doubling the window."""
    values, current_size = values.copy(), 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values[:-step] = reducer(values[:-step], values[step:])
        current_size += step
    return values


def _marked(words: Words, marks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack per-document (first word, length, tag) triples to word positions, lengths and tags."""
    values, bounds = from_list_array(marks)
    starts, lengths, tags = values.reshape(-1, 3).T
    return (
        concat_ranges(words.bounds[bounds_to_run_ids(bounds // 3)] + starts, lengths),
        lengths,
        tags,
    )


def _extract_passages(texts: pa.Array, marks: pa.Array) -> Columns:
    words = Words.lowered(texts)
    positions, lengths, nodes = _marked(words, marks)
    word_hashes = to_list_array(
        words.hashes()[positions].view(np.int64), counts_to_bounds(lengths)
    )
    return {"node": nodes, "size": lengths, "values": word_hashes}


def _remove_passages(texts: pa.Array, marks: pa.Array) -> Columns:
    words = Words.split(texts)
    positions, lengths, is_later = _marked(words, marks)
    is_repeated, is_removed = np.zeros((2, len(words.starts)), bool)
    is_repeated[positions] = True
    is_removed[positions[np.repeat(is_later == 1, lengths)]] = True
    n_removed = run_counts(is_removed, words.bounds)
    cleaned_texts = [None] * len(texts)
    removed_spans = [[]] * len(texts)
    for doc_index in np.flatnonzero(n_removed).tolist():
        cleaned_texts[doc_index], removed_spans[doc_index] = _remove_words(
            words, doc_index, is_removed
        )
    return {
        "n_words": words.counts,
        "n_repeated_words": run_counts(is_repeated, words.bounds),
        "n_removed_words": n_removed,
        "removed": removed_spans,
        "text": cleaned_texts,
    }


def _remove_words(
    words: Words, doc_index: int, is_removed: np.ndarray
) -> tuple[str, list[tuple[int, int]]]:
    """Remove the flagged words from one document and return the new text and the removed spans.

    Whitespace is preserved on only one side of each removed span.
    """
    doc_start, doc_end = words.bounds[doc_index : doc_index + 2]
    run_bounds = doc_start + np.flatnonzero(
        np.diff(is_removed[doc_start:doc_end], prepend=False, append=False)
    )
    split_points = [words.text_bounds[doc_index]]
    for run_start, run_end in run_bounds.reshape(-1, 2).tolist():
        start = words.starts[run_start]
        end = words.ends[run_end - 1]
        ends_line = (
            run_end == doc_end or 0x0A in words.data[end : words.starts[run_end]]
        )
        if run_start > doc_start and ends_line:
            start = words.ends[run_start - 1]
        elif run_end < doc_end:
            end = words.starts[run_end]
        split_points += [start, end]
    segments = np.split(
        words.data[: words.text_bounds[doc_index + 1] - 1], split_points
    )[1:]
    segments = [segment.tobytes().decode() for segment in segments]
    removed_spans = counts_to_bounds([len(segment) for segment in segments])[
        1:-1
    ].reshape(-1, 2)
    return "".join(segments[::2]), list(map(tuple, removed_spans.tolist()))
