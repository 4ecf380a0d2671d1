"""Find the training documents that leak benchmark items.

The items are stored in a broadcast BM25 index. Every passage of every document is a query, and
block-max WAND retrieves all items above a score threshold. Each candidate is then verified by
checking the words around the passage for the item's question and answer. The corpus is scanned
once, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    nullif,
    pmod,
    regexp_extract,
    size,
    sort_array,
    substr,
    xxhash64,
)

from reachcast.llm.bm25 import FULL_SCORE, Bm25Index
from reachcast.llm.corpus import (
    Columns,
    add_kernel_columns,
    temp_column_name,
    sanitize_text,
)
from reachcast.llm.words import (
    Words,
    counts_to_bounds,
    equal_run_bounds,
    hash_ngrams,
    concat_ranges,
)
from reachcast.llm.workspace import settle

_LEAK_EXTENTS = (("part", "answer"), ("question", "question and answer"))

# Patterns that split a question from its answer, in priority order: an explicit "answer:" marker,
# the last question mark, the last line break, and the end of the second-to-last sentence.
_QUESTION_PATTERNS = (
    r"(?si)^(.*)\banswer\s*:",
    r"(?s)^(.*\?)\s+\S",
    r"(?s)^(.*\S)[^\S\n]*\n\s*\S",
    r"(?s)^(.*[.!])\s+\S",
)


def split_answers(items: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer``; a single sentence gets an empty answer."""
    text = sanitize_text()
    matches = (nullif(regexp_extract(text, p, 1), lit("")) for p in _QUESTION_PATTERNS)
    with_question = items.withColumn("question", coalesce(*matches, text))
    return with_question.withColumn("answer", substr(text, F.length("question") + 1))


class _BenchmarkItems(NamedTuple):
    """Word hashes of the benchmark items, and the mapping from indexed chunk to item."""

    ids: list
    hashes: np.ndarray
    bounds: np.ndarray
    question_words: np.ndarray
    of_piece: np.ndarray


@dataclass(frozen=True)
class Decontamination:
    """Detect benchmark leaks by BM25 retrieval followed by n-gram overlap verification.

    Matching ignores case and punctuation. An index term is an n-gram of ``term_words`` words.

    Items are indexed in chunks of up to ``piece_words``. Passages start every ``stride_words`` and
    overlap by one chunk, so each leaked chunk is fully contained in some passage. It is retrieved
    if the passage matches ``min_share`` of its BM25 weight, or as much as the lowest-weight part of
    the chunk that could be a leak. So every span of ``telling_words`` is retrieved, however common
    its terms.

    A word of the item counts as matched if it is in an n-gram of ``match_words`` words found near
    the passage. The item has leaked if ``min_overlap`` of both its question and its answer match,
    or at least ``telling_words`` words in total. Items shorter than ``min_item_words`` are skipped
    because they would match unrelated text by chance.

    One index holds about ``max_index_chars`` of item text. Larger benchmarks are split into shards,
    each with its own term statistics, which are searched sequentially.
    """

    min_share: float = 0.4
    min_overlap: float = 0.7
    telling_words: int = 13
    min_item_words: int = 6
    term_words: int = 2
    match_words: int = 4
    piece_words: int = 32
    stride_words: int = 48
    k1: float = 1.2
    b: float = 0.75
    block_size: int = 16
    max_index_chars: int = 10_000_000

    def find_leaks(
        self, docs: DataFrame, items: DataFrame, output_col: str = "leaks"
    ) -> DataFrame:
        """Add an array of the ``items`` (``item_id``, ``question``, ``answer``) leaked by each row.

        A leak has ``item_id``, ``score``, ``question_overlap``, ``answer_overlap`` and ``extent``.
        A missing question or answer counts as fully matched. Every row is checked on its own full
        text, including duplicates and rows without an id. The array is empty if the text is null or
        empty, or if there are no items. Items are deduplicated, and empty input gives empty output.
        """
        id_type = items.schema["item_id"].dataType.simpleString()
        leaks_type = (
            f"array<struct<item_id: {id_type}, score: double, question_overlap: double, "
            "answer_overlap: double, extent: string>>"
        )
        docs = docs.withColumn(output_col, array().cast(leaks_type))
        temp_col = temp_column_name()
        for i, shard in enumerate(self._shards(items)):
            searched = self._search(
                settle(docs) if i else docs, *shard, temp_col, leaks_type
            )
            docs = searched.withColumn(
                output_col, sort_array(concat(output_col, temp_col))
            ).drop(temp_col)
        return docs

    def drop_leaking(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Drop the rows that leak any item, leaving the other rows unchanged."""
        leaks_col = temp_column_name()
        return (
            self.find_leaks(docs, items, leaks_col)
            .where(size(leaks_col) == 0)
            .drop(leaks_col)
        )

    def _shards(self, items: DataFrame) -> Iterator[tuple[Bm25Index, _BenchmarkItems]]:
        text_cols = [sanitize_text(name).alias(name) for name in ("question", "answer")]
        items = items.select("item_id", *text_cols).distinct()
        n_chars = (
            items.agg(F.sum(F.length("question") + F.length("answer") + 1)).first()[0]
            or 0
        )
        n_shards = math.ceil(n_chars / self.max_index_chars)
        for shard in range(n_shards):
            table = items.where(
                pmod(xxhash64(*items.columns), n_shards) == shard
            ).toArrow()
            questions, answers = (
                table[name].combine_chunks() for name in ("question", "answer")
            )
            words = Words.terms(pc.binary_join_element_wise(questions, answers, " "))
            if (words.counts >= self._shortest_item).any():
                index, chunk_to_item = self._index(words)
                ids = table["item_id"].to_pylist()
                question_lengths = Words.terms(questions).counts
                yield index, _BenchmarkItems(
                    ids, words.hashes(), words.bounds, question_lengths, chunk_to_item
                )

    @property
    def _shortest_item(self) -> int:
        return max(self.min_item_words, self.term_words, self.match_words)

    def _index(self, words: Words) -> tuple[Bm25Index, np.ndarray]:
        """Index items in half-overlapping chunks, aligning the last chunk to the item's end."""
        step, counts = self.piece_words // 2, words.counts
        max_offset = np.maximum(counts - self.piece_words, 0)
        n_chunks = np.where(
            counts >= self._shortest_item, -(-max_offset // step) + 1, 0
        )
        item = np.repeat(np.arange(len(counts)), n_chunks)
        starts = words.bounds[item] + np.minimum(
            concat_ranges(0, n_chunks) * step, max_offset[item]
        )
        n_terms = np.minimum(counts[item], self.piece_words) - self.term_words + 1
        terms = hash_ngrams(words.hashes(), range(self.term_words))[
            concat_ranges(starts, n_terms)
        ]
        # The minimum words a leak has in one chunk, and the term count if they are fully scattered.
        run_words = min(self.telling_words, self.piece_words - step + 1)
        leak_words = np.minimum(np.floor(self.min_overlap * counts[item]), run_words)
        match_terms = self.match_words - self.term_words + 1
        leak_terms = np.maximum(np.ceil(leak_words * match_terms / self.match_words), 1)
        index = Bm25Index.build(
            terms,
            counts_to_bounds(n_terms),
            self.k1,
            self.b,
            self.block_size,
            leak_terms,
            self.min_share,
        )
        return index, item

    def _search(
        self,
        docs: DataFrame,
        index: Bm25Index,
        items: _BenchmarkItems,
        output_col: str,
        leaks_type: str,
    ) -> DataFrame:
        broadcast = docs.sparkSession.sparkContext.broadcast(
            (tuple(index), tuple(items))
        )

        def kernel(texts: pa.Array) -> Columns:
            index_fields, item_fields = broadcast.value
            return {
                output_col: self._leaks(
                    texts, Bm25Index(*index_fields), _BenchmarkItems(*item_fields)
                )
            }

        return add_kernel_columns(docs, kernel, f"{output_col} {leaks_type}")

    def _leaks(
        self, texts: pa.Array, index: Bm25Index, items: _BenchmarkItems
    ) -> list[list[tuple]]:
        words = Words.terms(texts)
        hashes = words.hashes()
        passage, chunk, score = self._retrieve(hashes, words.bounds, index).T
        doc_indices = words.bounds.searchsorted(passage, "right") - 1
        candidate_keys = doc_indices * len(items.ids) + items.of_piece[chunk]
        order = np.argsort(candidate_keys)

        leaks = [[] for _ in range(len(texts))]
        for low, high in pairwise(equal_run_bounds(candidate_keys[order]).tolist()):
            hits = order[low:high]
            doc_idx, item = divmod(int(candidate_keys[hits[0]]), len(items.ids))
            item_hashes = items.hashes[items.bounds[item] : items.bounds[item + 1]]
            end = (
                passage[hits].max()
                + self.stride_words
                + self.piece_words
                + len(item_hashes)
            )
            start = passage[hits].min() - len(item_hashes)
            start, end = np.clip([start, end], *words.bounds[doc_idx : doc_idx + 2])
            if overlap := self._verify(
                item_hashes, items.question_words[item], hashes[start:end]
            ):
                best_score = min(score[hits].max() / FULL_SCORE, 1.0)
                leaks[doc_idx].append((items.ids[item], best_score, *overlap))
        return leaks

    def _retrieve(
        self, hashes: np.ndarray, bounds: np.ndarray, index: Bm25Index
    ) -> np.ndarray:
        """Query the index with every passage, using its first word's position as the query id."""
        positions, term_ids = index.look_up(hash_ngrams(hashes, range(self.term_words)))
        doc_indices = bounds.searchsorted(positions, "right") - 1
        pos_in_doc = positions - bounds[doc_indices]
        length = self.stride_words + self.piece_words
        first_passage = np.maximum(
            -((length - pos_in_doc - self.term_words) // self.stride_words), 0
        )
        fits_in_doc = positions + self.term_words <= bounds[doc_indices + 1]
        n_passages = (pos_in_doc // self.stride_words - first_passage + 1) * fits_in_doc
        offsets = concat_ranges(first_passage, n_passages) * self.stride_words
        starts = np.repeat(bounds[doc_indices], n_passages) + offsets
        return index.search(starts, np.repeat(term_ids, n_passages), self.min_share)

    def _verify(
        self, item: np.ndarray, question_length: int, context: np.ndarray
    ) -> tuple[float, float, str] | None:
        def ngrams(hashes: np.ndarray) -> np.ndarray:
            return hash_ngrams(hashes, range(width))[: max(len(hashes) - width + 1, 0)]

        width = self.match_words
        is_matched = np.convolve(
            np.isin(ngrams(item), ngrams(context)), np.ones(width, bool)
        )
        parts = np.split(is_matched, [question_length])
        q_overlap, a_overlap = (
            float(part.mean()) if len(part) else 1.0 for part in parts
        )
        has_question = q_overlap >= self.min_overlap
        has_answer = a_overlap >= self.min_overlap
        if (has_question and has_answer) or is_matched.sum() >= self.telling_words:
            return q_overlap, a_overlap, _LEAK_EXTENTS[has_question][has_answer]
        return None
