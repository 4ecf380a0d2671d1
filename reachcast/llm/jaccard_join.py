"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Two documents match only if they share at least T shingles, so finding a document's matches is a
T-occurrence search over an inverted index (:mod:`divide_skip`). To keep each index small, the
corpus is first pruned and partitioned with prefix filters, which produce no false negatives:

1. Documents with identical shingle sets form an equivalence class with a single representative.
2. Matching sets share several of their smallest hashes. Counting only those, about a quarter of all
   shingles, prunes most of a corpus.
3. Matching sets share one of their rarest shingles. :mod:`linking` uses those as blocking keys to
   assign the remaining sets to tiles, so boilerplate does not group unrelated documents.

Shingles are compared by hashes of at least 57 bits, and whole sets by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    log2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from reachcast.llm.corpus import (
    Columns,
    add_kernel_columns,
    filter_by_ids,
    deduplicate_by_id,
    aggregate_for_skew_join,
)
from reachcast.llm.divide_skip import InvertedIndex
from reachcast.llm.linking import Linker, Tile
from reachcast.llm.words import (
    Words,
    counts_to_bounds,
    fingerprint_runs,
    concat_ranges,
    run_counts,
    to_list_array,
)
from reachcast.llm.workspace import Save, settle, workspace

_DIGEST_COLUMNS = ("digest", "check")
_SKETCH_SCHEMA = (
    "n_shingles bigint, digest bigint, check bigint, smallest array<bigint>"
)
_SHINGLES_SCHEMA = "shingles array<bigint>"
_HASH_BITS = 57
_LINKABLE_FILTER = "doc_id IS NOT NULL AND n_shingles > 0"

# Extend the hash prefix beyond its minimum length by 1 / _EXTRA_PART of the set size.
_EXTRA_PART = 20


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    A document's set contains its distinct n-grams of ``shingle_words`` words, after ASCII
    lowercasing. A shorter text becomes a single shingle. Null texts and texts without words have an
    empty set and never match; neither do rows with a null id. Rows are deduplicated by id. Texts
    are not truncated, other columns are ignored, and empty input produces empty results.
    """

    percent: int = 80
    shingle_words: int = 5
    tile_values: int = Linker.tile_values

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(f"percent must be from 1 to 100, not {self.percent}")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id, class_id)`` for every document.

        ``class_id`` is the smallest id with an identical shingle set, and ``component_id`` is the
        smallest id in the document's connected component.
        """
        with workspace(docs.sparkSession) as save:
            classes, linker = self._prepare(docs, save)
            roots = linker.components().withColumnRenamed("node", "class_id")
            component_id = coalesce("root", "class_id").alias("component_id")
            labeled_docs = classes.join(roots, "class_id", "left")
            return settle(
                labeled_docs.select("doc_id", "n_shingles", component_id, "class_id")
            )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return ``(a, b, similarity)`` with ``a < b`` for every matching pair of classes.

        A group of n near-duplicates can have O(n^2) pairs. :meth:`groups` needs only about n.
        """
        with workspace(docs.sparkSession) as save:
            return settle(self._prepare(docs, save)[1].pairs())

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the document with the smallest id in each group, unchanged."""
        duplicates = self.groups(docs).where("doc_id <> component_id")
        return filter_by_ids(deduplicate_by_id(docs), duplicates, "anti")

    def _prepare(self, docs: DataFrame, save: Save) -> tuple[DataFrame, Linker]:
        docs = deduplicate_by_id(docs.select("doc_id", "text"))
        with workspace(docs.sparkSession) as save_temp:
            sketches = save_temp(
                add_kernel_columns(docs, self._sketch, _SKETCH_SCHEMA).drop("text")
            )
            classes = save(_assign_equivalence_classes(sketches))
            candidates = save(self._candidates(classes, sketches))
        with workspace(docs.sparkSession) as save_temp:
            shingle_sets = add_kernel_columns(
                filter_by_ids(docs, candidates, "semi"), self._sets, _SHINGLES_SCHEMA
            )
            shingle_sets = save_temp(
                shingle_sets.select(col("doc_id").alias("node"), "shingles")
            )
            items = save(self._by_rarity(shingle_sets, save_temp))
        return classes, Linker(items, self._search, save, self.tile_values)

    def _sketch(self, texts: pa.Array) -> Columns:
        hashes, bounds = Words.lowered(texts).shingle_sets(self.shingle_words)
        sizes = np.diff(bounds)
        n_extra = -(-sizes // _EXTRA_PART)
        prefix_lengths = np.minimum(
            sizes * (100 - self.percent) // 100 + n_extra, sizes
        )
        digest, check = fingerprint_runs(hashes, bounds)
        prefixes = to_list_array(
            hashes[concat_ranges(bounds[:-1], prefix_lengths)],
            counts_to_bounds(prefix_lengths),
        )
        return {
            "n_shingles": sizes,
            "digest": digest,
            "check": check,
            "smallest": prefixes,
        }

    def _candidates(self, classes: DataFrame, sketches: DataFrame) -> DataFrame:
        """Filter out classes that share too few prefix hashes with other classes.

        If each of two matching sets has a prefix k hashes longer than the number the other may be
        missing, the prefixes overlap by at least the smaller k. The smaller set is at least
        ``percent`` percent of the larger set's size, so the same bound applies to k.
        """
        prefix_hashes = sketches.where(_LINKABLE_FILTER).select(
            "digest", explode("smallest").alias("shingle")
        )
        by_shingle = prefix_hashes.groupBy("shingle")
        by_shingle = by_shingle.agg(
            F.min("digest").alias("digest"), F.max("digest").alias("last")
        )
        unshared_counts = by_shingle.where("digest = last").groupBy("digest").count()
        size = col("n_shingles")
        prefix_length = least(self._may_lack(size) + ceil(size / _EXTRA_PART), size)
        min_overlap = ceil((size - self._may_lack(size)) / _EXTRA_PART)
        representatives = classes.where(_LINKABLE_FILTER).where("doc_id = class_id")
        with_counts = representatives.join(unshared_counts, "digest", "left")
        return with_counts.where(
            prefix_length - zeroifnull("count") >= min_overlap
        ).select("doc_id")

    def _may_lack(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that a matching set can be missing."""
        return floor(size.cast("long") * (100 - self.percent) / 100)

    def _sets(self, texts: pa.Array) -> Columns:
        return {
            "shingles": to_list_array(
                *Words.lowered(texts).shingle_sets(self.shingle_words)
            )
        }

    def _by_rarity(self, shingle_sets: DataFrame, save: Save) -> DataFrame:
        """Drop unshared shingles and use each set's rarest remaining shingles as blocking keys.

        The high bits of each value store the log document frequency, so rare shingles sort first.
        """
        size = F.size("shingles").cast("long").alias("size")
        postings = shingle_sets.select(
            "node", size, explode("shingles").alias("shingle")
        )
        doc_freqs = postings.groupBy("shingle").agg(count("*").alias("n_holders"))
        doc_freqs = save(doc_freqs.where("n_holders > 1"))
        freq_bits = shiftleft(floor(log2("n_holders")), _HASH_BITS)
        value = (freq_bits + shiftrightunsigned("shingle", 64 - _HASH_BITS)).alias(
            "value"
        )
        shared = (
            postings.join(doc_freqs, "shingle")
            .select("node", "size", value)
            .repartition("node")
        )
        shared = shared.groupBy("node", "size").agg(
            sort_array(collect_list("value")).alias("values"),
            F.sum(shiftright("value", _HASH_BITS)).alias("commonness"),
        )
        n_keys = self._may_lack(col("size")) + 1 - (col("size") - F.size("values"))
        tie_break = xxhash64("node") / 2.0**90
        return shared.where(n_keys > 0).select(
            "node",
            (col("commonness") / sqrt("size") + tie_break).alias("centrality"),
            F.slice("values", 1, n_keys.cast("int")).alias("keys"),
            "size",
            "values",
        )

    def _search(self, tile: Tile) -> Iterator[tuple[int, int, float]]:
        index = InvertedIndex(tile.values, tile.bounds)
        n_shared = run_counts(index.lengths[index.lists] > 1, tile.bounds)
        for query in tile.queries():
            size_sums = tile.sizes + tile.sizes[query]
            min_overlap = -(-size_sums * self.percent // (100 + self.percent))
            is_candidate = tile.partners(query) & (n_shared >= min_overlap)
            for item, overlap in index.search(query, min_overlap, is_candidate):
                is_candidate[tile.link(query, item)] = False
                yield query, item, overlap / int(size_sums[item] - overlap)


def _assign_equivalence_classes(sketches: DataFrame) -> DataFrame:
    representatives = aggregate_for_skew_join(
        sketches.where(_LINKABLE_FILTER), _DIGEST_COLUMNS, first=F.min("doc_id")
    )
    class_id = when(expr(_LINKABLE_FILTER), col("first")).otherwise(col("doc_id"))
    classes = sketches.join(representatives, list(_DIGEST_COLUMNS), "left")
    return classes.select("doc_id", "n_shingles", "digest", class_id.alias("class_id"))
