import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from reachcast.llm.mixing import (
    Mixer,
    permute_index,
    weights_by_name,
    round_robin_weights,
)
from reachcast.llm.plans import source_mix
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, tokenize

SOURCES = ["A", *["big"] * 30, *["B", "\U0001f600", "￮", None] * 4, ""]


def expected_source_targets(sizes):
    """Compute per-source targets: allocate by weight, cap, then redistribute the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            name for name, weight in weights.items() if weight * scale > 3 * sizes[name]
        ]
        if not capped:
            return targets | {name: weight * scale for name, weight in weights.items()}
        targets |= {name: 3 * sizes[name] for name in capped}
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_on_target(usage):
    sizes, sampled_counts = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = expected_source_targets(sizes)
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_counts[row.source] - row.target) <= 0.5
            and row.taken <= 3 * row.size
        )
        epochs = row.target / max(row.source_size, 1)
        assert np.floor(epochs) * row.size <= row.taken <= np.ceil(epochs) * row.size


def test_blocks_match_usage_and_meet_source_targets(spark, capsys):
    rng = random.Random(12)
    # Each word encodes its document ID and position.
    sizes = [rng.randrange(150) for _ in SOURCES * 2]
    texts = [
        " \n".join(f"{i}:{j}" for j in range(size)) for i, size in enumerate(sizes)
    ]
    docs_df = make_documents_df(
        spark, texts, source=lambda i: SOURCES[i % len(SOURCES)]
    )
    mixer = Mixer(round_robin_weights((5, 2, 1)), block_words=16, shard_blocks=100)
    mix = mixer.plan(docs_df)
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    assert_on_target(usage)
    assert {row.target == 3 * row.source_size for row in usage} == {True, False}

    words_by_block = [
        [tuple(map(int, word.split(":"))) for word in b.text.split(" ")] for b in blocks
    ]
    sampled_counts = Counter({row.doc_id: row.taken for row in usage})
    assert Counter(i for words in words_by_block for i, _ in words) == sampled_counts
    for block, words in zip(blocks, words_by_block, strict=True):
        assert (block.n_words, block.doc_ids) == (len(words), list(dict(words)))
        assert all(b in ((a[0], a[1] + 1), (b[0], 0)) for a, b in zip(words, words[1:]))
    assert sorted((b.shard, b.slot) for b in blocks) == [
        divmod(i, 100) for i in range(len(blocks))
    ]
    assert len({(b.source, b.epoch, b.block) for b in blocks}) == len(blocks)
    assert (
        max(Counter((b.source, b.epoch) for b in blocks if b.n_words != 16).values())
        == 1
    )

    totals = Counter(b.source for b in blocks)
    shard_counts = Counter((b.shard, b.source) for b in blocks)
    for shard in range(len(blocks) // 100):
        for source, total in totals.items():
            expected = 100 * total / len(blocks)
            assert abs(shard_counts[shard, source] - expected) < 4 * expected**0.5

    assert sorted(mixer.plan(docs_df.repartition(5)).blocks().collect()) == sorted(
        blocks
    )
    mix.blocks().explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_permute_index_is_bijective_and_varies_by_key(spark):
    sizes_df = spark.range(2).selectExpr(
        "id AS key", "explode(array(1, 2, 7, 500)) AS n"
    )
    indices_df = sizes_df.withColumn("i", explode(sequence(lit(0), col("n") - 1)))
    permutations = defaultdict(list)
    permuted_df = indices_df.select("*", permute_index(col("i"), col("n"), col("key")))
    for key, n, _, permuted in sorted(permuted_df.collect()):
        permutations[key, n].append(permuted)
    assert all(
        sorted(permuted) == list(range(n)) for (_, n), permuted in permutations.items()
    )
    assert (
        np.abs(
            np.corrcoef([range(500), permutations[0, 500], permutations[1, 500]])
            - np.eye(3)
        ).max()
        < 0.2
    )


def test_named_weights_with_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        (None, "no id"),
        (3, "one"),
        (50, "w " * 30_000),
        (51, "left out"),
    ]
    docs_df = make_documents_df(
        spark, rows, source=lambda i: {51: "unnamed", 0: None}.get(i, "web")
    )
    usage = (
        Mixer(weights_by_name({"web": 1}), budget=10).plan(docs_df).usage().collect()
    )
    sizes = {
        i: len(tokenize(text)) for i, text in [*enumerate(EDGE_CASE_TEXTS), *rows[-2:]]
    }
    expected = [(i, size, 3 * size * (i != 51)) for i, size in sizes.items()]
    assert sorted((row.doc_id, row.size, row.taken) for row in usage) == expected


def test_empty_input_produces_empty_mix(spark):
    mix = Mixer(round_robin_weights((1,))).plan(make_documents_df(spark, []))
    assert mix.usage().collect() == mix.blocks().collect() == []


def test_source_mix_meets_targets(spark, small_dir):
    assert_on_target(source_mix(spark, small_dir).collect())
