import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reachcast.frames import create_local_df
from reachcast.llm.components import connected_components
from reachcast.llm.divide_skip import InvertedIndex
from reachcast.llm.jaccard_join import JaccardJoin
from reachcast.llm.words import counts_to_bounds
from reachcast.llm.workspace import workspace
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    lowered,
    generate_text,
    shingle_set,
    smallest_reachable,
    tokenize,
)


def make_edge_case_texts():
    """Build near-threshold groups, a sliding-window chain and short texts sharing boilerplate."""
    rng = random.Random(5)
    base = generate_text(1, 120)
    boilerplate = generate_text(2, 60)
    texts = [replace_random_words(base, i, i % 5) for i in range(120)]
    chain_words = generate_text(3, 300).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 9)]
    texts += [
        f"{generate_text(100 + i, rng.randrange(30))} {boilerplate}" for i in range(60)
    ]
    # Boundary cases: pairs that share exactly 40 of 50 and 39 of 50 shingles.
    for seed, length in ((4, 44), (5, 43)):
        texts += [generate_text(seed, 54), generate_text(seed, length)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(4, 14))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base.replace(" ", "\n "),
        base.replace("b", "B"),
    ]
    rng.shuffle(texts)
    return texts


def brute_force_similar_pairs(texts, threshold_percent):
    shingle_sets = [shingle_set(tokenize(lowered(text))) for text in texts]
    similar_pairs = {}
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a] | shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * union_size:
            similar_pairs[a, b] = overlap / union_size
    return shingle_sets, similar_pairs


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 12)), min_size=1, max_size=12), st.integers(1, 9)
)
def test_divide_skip_finds_items_meeting_overlap_threshold(token_sets, threshold):
    tokens = np.array(
        [token for token_set in token_sets for token in token_set], np.int64
    )
    index = InvertedIndex(
        tokens, counts_to_bounds([len(token_set) for token_set in token_sets])
    )
    min_overlaps = threshold + np.arange(len(token_sets)) % 2
    for query, query_set in enumerate(token_sets):
        overlaps = [
            (item, len(query_set & token_set))
            for item, token_set in enumerate(token_sets)
            if item != query
        ]
        matches = index.search(query, min_overlaps, np.arange(len(token_sets)) != query)
        assert list(matches) == [
            (item, n) for item, n in overlaps if n >= min_overlaps[item]
        ]


def test_divide_skip_handles_many_long_posting_lists():
    has_token = np.random.default_rng(6).random((200, 400)) < np.linspace(
        0.02, 0.99, 400
    )
    has_token[1:40] = has_token[0] & (np.random.default_rng(7).random((39, 400)) < 0.9)
    index = InvertedIndex(
        np.nonzero(has_token)[1], counts_to_bounds(has_token.sum(axis=1))
    )
    overlaps = (has_token & has_token[0]).sum(axis=1)
    threshold = int(0.9 * has_token[0].sum())
    matches = dict(index.search(0, np.full(200, threshold), np.arange(200) > 0))
    assert matches == {i: n for i, n in enumerate(overlaps) if i and n >= threshold}
    assert len(matches) > 5


@pytest.mark.parametrize(("percent", "tile_values"), [(80, 12_000), (55, 200_000)])
def test_groups_match_brute_force_connected_components(spark, percent, tile_values):
    texts = make_edge_case_texts()
    shingle_sets, similar_pairs = brute_force_similar_pairs(texts, percent)
    components = smallest_reachable(range(len(texts)), similar_pairs)
    expected = [
        (i, len(s), components[i], shingle_sets.index(s) if s else i)
        for i, s in enumerate(shingle_sets)
    ]
    join = JaccardJoin(percent, tile_values=tile_values)
    assert sorted(join.groups(make_documents_df(spark, texts)).collect()) == expected


def test_pairs_match_brute_force_for_distinct_shingle_sets(spark):
    texts = make_edge_case_texts()
    shingle_sets, similar_pairs = brute_force_similar_pairs(texts, 80)
    canonical_ids = {shingle_sets.index(shingles) for shingles in shingle_sets}
    expected = [
        (a, b, similarity)
        for (a, b), similarity in similar_pairs.items()
        if {a, b} <= canonical_ids
    ]
    pairs_df = JaccardJoin(tile_values=20_000).pairs(make_documents_df(spark, texts))
    assert_same_rows(pairs_df.collect(), expected)
    assert 0.8 in {similarity for _, _, similarity in expected}


def test_deduplicate_keeps_one_row_per_group(spark):
    long_text = generate_text(6, 60_000)
    short_text = generate_text(7, 30)
    rows = [
        (5, long_text),
        (-(2**63), replace_random_words(long_text, 0, 500)),
        (7, short_text),
        (7, short_text),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *rows,
            (8, short_text),
            (None, short_text),
            (None, short_text),
            (1, None),
            (2, None),
        ],
    )
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    ids = sorted((row.doc_id for row in deduplicated_df.collect()), key=str)
    assert ids == [-(2**63), 1, 2, 7, None, None]


def test_empty_input_produces_no_groups(spark):
    assert JaccardJoin().groups(make_documents_df(spark, [])).collect() == []


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(8).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    components = smallest_reachable({node for edge in edges for node in edge}, edges)
    with workspace(spark) as materialize:
        actual_df = connected_components(
            create_local_df(spark, edges * 2, "a bigint, b bigint"), materialize
        )
        assert sorted(actual_df.collect()) == sorted(
            (a, b) for a, b in components.items() if a != b
        )
