"""Mix sources according to target weights, using only built-in DataFrame functions.

1. Concatenate each source's documents in random order and split them into fixed-length blocks.
2. Sample multinomial source counts for each output shard. Sampling is conditioned on each source
   receiving its quota across all shards, so every source meets its target and respects its cap.
3. Number each source's slots consecutively across shards, then map slot numbers to block indices
   with a pseudorandom permutation that changes every epoch.
4. Join slots to blocks on source and block index.

Only word counts are sorted, using sliced windows, so a dominant source does not cause skew. Text is
shuffled only when blocks are assembled. All randomness comes from seeded hashes, so runs are
reproducible.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from reachcast.functions.draws import seeded_hash
from reachcast.functions.once import pushdown_barrier
from reachcast.llm.corpus import (
    repartition_for_compute,
    deduplicate_by_id,
    sanitize_text,
)
from reachcast.llm.workspace import Save, settle, workspace
from reachcast.operators.ranking import ROW_RANK, rank_rows
from reachcast.operators.sliced_window import SlicedWindow

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_SOURCES = 100_000

_SWAP_ROUNDS = 32

Weights = Callable[[Column, Column], Column]


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Look up weights by source name, falling back to ``default`` for unlisted sources."""

    def lookup_weight(source: Column, source_index: Column) -> Column:
        weight_map = map_from_arrays(
            lit(list(weights)), lit([*map(float, weights.values())])
        )
        return coalesce(try_element_at(weight_map, source), lit(default))

    return lookup_weight


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources, ordered by name with nulls last."""
    return lambda source, index: get(
        lit(list(weights)), (index % len(weights)).cast("int")
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed permutation of 0 to ``size - 1``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway 2012), which supports any domain size.
    """

    def swap_or_not(current: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_num), size) - current, size)
        swap_hash = xxhash64(key, round_num, greatest(current, partner))
        return when(swap_hash < 0, partner).otherwise(current)

    return aggregate(
        sequence(lit(1), lit(_SWAP_ROUNDS)), index.cast("long"), swap_or_not
    )


@dataclass(frozen=True)
class Mix:
    """A data mixture plan that assigns source blocks to output shards.

    ``sources`` contains each source's ``weight``, ``source_size`` and ``target``. ``packed``
    contains each document's ``size`` and ``start`` offset within its source. ``slots`` maps each
    ``shard`` and ``slot`` to a ``block``, its ``epoch`` and the number of words used (``length``).
    """

    docs: DataFrame
    sources: DataFrame
    packed: DataFrame
    slots: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """Return each slot's document segments, as ``n_words`` words starting at ``first_word``."""
        start = col("start")
        end = col("start") + col("size")
        block_ids = sequence(
            _div(start, self.block_words), _div(end - 1, self.block_words)
        )
        doc_blocks = self.packed.where("size > 0").withColumn(
            "block", explode(block_ids)
        )
        block_start = col("block") * self.block_words
        segment_start = greatest(start, block_start)
        segments = doc_blocks.join(self.slots, ["number", "block"]).withColumns(
            {
                "position": segment_start - block_start,
                "first_word": segment_start - start,
                "n_words": least(end, block_start + col("length")) - segment_start,
            }
        )
        return segments.where("n_words > 0").drop("start", "size", "length")

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source, weight)`` per document."""
        doc_usage = self.pieces().groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        joined = self.packed.join(doc_usage, "doc_id", "left").join(
            self.sources, "number"
        )
        n_taken = zeroifnull("taken").alias("taken")
        return joined.select(
            "doc_id", "size", "source_size", "target", n_taken, "source", "weight"
        )

    def blocks(self) -> DataFrame:
        """Return ``(shard, slot, source, epoch, block, n_words, doc_ids, text)`` per slot."""
        key_cols = ("shard", "slot", "number", "epoch", "block")
        word_ranges = collect_list(
            struct(*key_cols, "position", "first_word", "n_words")
        )
        ranges_by_doc = self.pieces().groupBy("doc_id").agg(word_ranges.alias("cuts"))
        words = pushdown_barrier(regexp_extract_all("text", lit(WORD_PATTERN), 0))
        tokenized = self.docs.join(ranges_by_doc, "doc_id").select(
            "doc_id", "cuts", words.alias("words")
        )
        first_word, n_words = (
            col(name).cast("int") for name in ("first_word", "n_words")
        )
        segment_words = F.slice("words", first_word + 1, n_words)
        segment = struct(
            "position", "doc_id", array_join(segment_words, " ").alias("text")
        )
        segments = tokenized.select("doc_id", "words", inline("cuts"))
        segments = segments.select(
            *key_cols, "n_words", segment.alias("piece")
        ).repartition("shard", "slot")
        sorted_segments = sort_array(collect_list("piece"))
        blocks = segments.groupBy(*key_cols).agg(
            F.sum("n_words").alias("n_words"),
            sorted_segments["doc_id"].alias("doc_ids"),
            array_join(sorted_segments["text"], " ").alias("text"),
        )
        return blocks.join(self.sources, "number").select(
            "shard", "slot", "source", "epoch", "block", "n_words", "doc_ids", "text"
        )


@dataclass(frozen=True)
class Mixer:
    """Plan a mix of ``budget`` times the corpus word count, allocated to sources by weight.

    Each source is capped at ``max_epochs`` epochs; any excess is redistributed to the others.
    Blocks contain ``block_words`` words, except a source's last block and the one that completes
    its quota. Every shard except the last contains ``shard_blocks`` blocks.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 42

    def plan(self, docs: DataFrame) -> Mix:
        """Build a mix plan from the ``doc_id``, ``text`` and ``source`` columns.

        A null source is treated as a separate source. Text that is null or has no words has size 0
        and is never sampled; long text spans multiple blocks. Rows are deduplicated by id. Rows
        with a null id and all other columns are dropped. Empty input produces an empty mix.
        """
        source = col("source").cast("string")
        docs = docs.select("doc_id", sanitize_text().alias("text"), source)
        docs = deduplicate_by_id(docs.where(col("doc_id").isNotNull()))
        with workspace(docs.sparkSession) as save:
            word_count = regexp_count("text", lit(WORD_PATTERN)).cast("long")
            doc_sizes = save(docs.select("doc_id", "source", word_count.alias("size")))
            sources = self._targets(doc_sizes, save)
            slots = self._slots(self._shard_counts(sources, save), sources)
            packed = self._pack(doc_sizes, sources)
            return Mix(docs, sources, settle(packed), settle(slots), self.block_words)

    def _targets(self, doc_sizes: DataFrame, save: Save) -> DataFrame:
        source_sizes = save(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sort_keys = [col("source").isNull().cast("int"), coalesce("source", lit(""))]
        ranked = rank_rows(source_sizes, sort_keys).withColumn(
            "number", col(ROW_RANK) - 1
        )
        weight = greatest(self.weights(col("source"), col("number")), lit(0.0))
        sources = settle(
            ranked.select("number", "source", "source_size", weight.alias("weight"))
        )
        cap = col("source_size") * self.max_epochs
        weight = col("weight")

        # Water-filling: increase the words per unit weight until no more sources reach their cap.
        words_per_weight, prev_n_capped = 0.0, None
        while True:
            is_capped = weight * words_per_weight > cap
            n_sources, n_capped, total_words, capped_words, uncapped_weight = (
                sources.agg(
                    count("*"),
                    count_if(is_capped),
                    F.sum("source_size"),
                    F.sum(when(is_capped, cap).otherwise(0)),
                    F.sum(when(~is_capped, weight)),
                ).first()
            )
            if n_capped == prev_n_capped or not uncapped_weight:
                break
            words_per_weight = max(
                words_per_weight,
                (self.budget * total_words - capped_words) / uncapped_weight,
            )
            prev_n_capped = n_capped

        target = least(weight * words_per_weight, cap.cast("double"))
        sources = sources.withColumns(
            {"target": target, "quota": F.round(target).cast("long")}
        )
        return broadcast(sources) if n_sources <= MAX_BROADCAST_SOURCES else sources

    def _pack(self, doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
        source_lookup = sources.select("number", col("source").alias("name"))
        joined = doc_sizes.join(source_lookup, col("source").eqNullSafe(col("name")))
        sort_keys = [seeded_hash(self.seed, "packing", "doc_id"), "doc_id"]
        window = SlicedWindow.over(
            joined.select("doc_id", "number", "size"), sort_keys, ["number"]
        )
        end_offsets = window.with_running_totals(end=col("size")).result()
        return end_offsets.selectExpr(
            "doc_id", "number", "size", "`end` - size AS start"
        )

    def _shard_counts(self, sources: DataFrame, save: Save) -> DataFrame:
        """Randomly assign shard slots to sources, one slot per block of each source's quota."""
        quota, size = col("quota"), col("source_size")
        quota_blocks = _div(quota, size) * self._n_blocks(size) + self._n_blocks(
            quota % size
        )
        batches = explode(
            sequence(lit(0), quota_blocks - 1, lit(self.shard_blocks))
        ).alias("lot")
        batches = sources.where(quota > 0).select(
            "number", quota_blocks.alias("due"), batches
        )
        sample_ids = sequence("lot", least(col("lot") + self.shard_blocks, "due") - 1)
        samples = repartition_for_compute(batches, "number", "lot").select(
            "number", explode(sample_ids).alias("ticket")
        )
        sort_key = seeded_hash(self.seed, "ticket", "number", "ticket").alias("chance")
        ranked = rank_rows(
            save(samples.select("number", sort_key)), ["chance", "number"]
        )
        shard = _div(col(ROW_RANK) - 1, self.shard_blocks).alias("shard")
        slots = sort_array(collect_list((col(ROW_RANK) - 1) % self.shard_blocks))
        shard_slots = ranked.groupBy(shard, "number").agg(slots.alias("slots"))
        return save(shard_slots.withColumn("count", F.size("slots")))

    def _slots(self, shard_counts: DataFrame, sources: DataFrame) -> DataFrame:
        """Assign blocks to slots. Each epoch permutes full blocks and ends with any partial one."""
        window = SlicedWindow.over(shard_counts, ["shard"], ["number"])
        running_totals = window.with_running_totals(through=col("count")).result()
        slots = running_totals.select("*", posexplode("slots").alias("nth", "slot"))
        sample_index = col("through") - col("count") + col("nth")
        size = col("source_size")
        block_words = self.block_words
        n_full_blocks = _div(size, block_words)
        n_blocks = self._n_blocks(size)
        slots = slots.join(sources, "number").withColumns(
            {"epoch": _div(sample_index, n_blocks), "step": sample_index % n_blocks}
        )
        epoch, step = col("epoch"), col("step")
        key = seeded_hash(self.seed, "blocks", "number", "epoch")
        block = when(
            step < n_full_blocks, permute_index(step, n_full_blocks, key)
        ).otherwise(step)
        remaining_words = least(size, col("quota") - epoch * size) - step * block_words
        length = least(remaining_words, lit(block_words)).alias("length")
        return slots.select(
            "shard", "slot", "number", "epoch", block.alias("block"), length
        )

    def _n_blocks(self, n_words: Column) -> Column:
        return _div(n_words + self.block_words - 1, self.block_words)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
