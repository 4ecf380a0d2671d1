"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from reachcast.frames import create_local_df
from reachcast.llm.bm25 import FULL_SCORE, Bm25Index
from reachcast.llm.decontamination import Decontamination, split_answers
from reachcast.llm.plans import benchmark_leaks
from reachcast.llm.words import counts_to_bounds, mix64, bounds_to_run_ids
from tests.helpers import read_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


def bm25_shares(entries, queries):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean([len(entry) for entry in entries])
    for entry_id, entry in enumerate(entries):
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * (tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(entry) / mean_length)))
            for term, tf in Counter(entry).items()
        }
        for query_id, query in enumerate(queries):
            yield (query_id, entry_id), sum(
                weights.get(term, 0) for term in set(query)
            ) / sum(weights.values())


@pytest.mark.parametrize("block_size", [1, 4, 1000])
@pytest.mark.parametrize("min_share", [0.101, 0.451, 0.999])
def test_block_max_wand_matches_exhaustive_scoring(block_size, min_share):
    rng = np.random.default_rng(11)
    entries = [(rng.zipf(1.3, rng.integers(1, 25)) % 90).tolist() for _ in range(120)]
    queries = [
        (rng.zipf(1.2, rng.integers(1, 60)) % 120).tolist() for _ in range(60)
    ] + entries[:5]
    bounds = counts_to_bounds([len(entry) for entry in entries])
    index = Bm25Index.build(
        mix64(np.concatenate(entries)), bounds, 1.2, 0.75, block_size
    )

    positions, terms = index.look_up(mix64(np.concatenate(queries)))
    query_ids = bounds_to_run_ids(counts_to_bounds([len(query) for query in queries]))[
        positions
    ]
    hits = index.search(query_ids, terms, min_share).tolist()
    expected = {
        pair: share
        for pair, share in bm25_shares(entries, queries)
        if share >= min_share
    }
    assert {(q, e): score / FULL_SCORE for q, e, score in hits} == pytest.approx(
        expected, abs=1e-5
    )
    assert len(hits) == len(expected) >= 5


@pytest.mark.parametrize("max_index_chars", [10**7, 4000])
def test_detects_and_classifies_leaks_at_any_offset(spark, max_index_chars):
    question = generate_text(1, 24)
    answer = generate_text(2, 16)
    essay = generate_text(3, 400)
    items = [(1, question, answer)] * 2 + [(2, essay, "yes"), (3, "two plus", "two")]
    items += [(4, None, None), (None, generate_text(4, 8), None)]
    items += [
        (i, generate_text(i, 30), generate_text(-i - 0.5, 5)) for i in range(10, 40)
    ]
    item_text = f"{question} {answer}"
    full_extent = "question and answer"
    cases = {
        **{
            f"{generate_text(5, n)} {item_text} {generate_text(6, 90)}": [
                (1, full_extent)
            ]
            for n in range(0, 100, 7)
        },
        f"{generate_text(7, 100_000)} {item_text}": [(1, full_extent)],
        item_text.upper().replace(" ", ",\n"): [(1, full_extent)],
        replace_random_words(item_text, 1, 2): [(1, full_extent)],
        f"{question}? {generate_text(8, 50)}": [(1, "question")],
        f"{generate_text(8, 50)} {answer}": [(1, "answer")],
        " ".join(essay.split()[205:225]): [(2, "part")],
        f"{essay} yes {item_text}": [(1, full_extent), (2, full_extent)],
        generate_text(4, 8): [(None, full_extent)],
        " ".join(sorted(item_text.split())): [],
        f"two plus two {' '.join(question.split()[:9])}": [],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    docs_df = make_documents_df(
        spark, [*cases, (None, generate_text(4, 8)), (None, generate_text(4, 8))]
    )
    items = with_conflicting_columns(create_local_df(spark, items, ITEMS_SCHEMA))
    operator = Decontamination(max_index_chars=max_index_chars)
    actual = operator.find_leaks(docs_df, items).collect()
    assert len(actual) == len(cases) + 2
    for row in actual:
        assert [(leak.item_id, leak.extent) for leak in row.leaks] == cases[row.text]
    clean_rows = [row for row in docs_df.collect() if not cases[row.text]]
    assert Counter(operator.drop_leaking(docs_df, items).collect()) == Counter(
        clean_rows
    )


def test_detects_ngram_overlap_regardless_of_term_weights(spark):
    preamble = generate_text(0, 14)
    questions = [
        f"{preamble} {generate_text(i, n)}"
        for i, n in enumerate((5, 18, 19, 40, 90), 1)
    ]
    questions += [generate_text(6, 32), generate_text(7, 75)]
    texts = [
        " ".join(words[start : start + width])
        for words in map(str.split, questions)
        for width in (12, 13)
        for start in range(len(words) - width + 1)
    ]
    expected = [
        [
            i
            for i, question in enumerate(questions)
            if f" {text} " in f" {question} " and text.count(" ") == 12
        ]
        for text in texts
    ]
    words = questions[5].split()
    texts.append(" ".join([*words[:4], "x", *words[12:16], "x", *words[27:]]))
    expected.append([5])
    docs_df = make_documents_df(
        spark, [f"{'x ' * (i % 97)}{text} x" for i, text in enumerate(texts)]
    )
    items_df = create_local_df(
        spark, [(i, question, "") for i, question in enumerate(questions)], ITEMS_SCHEMA
    )
    leaks_df = (
        Decontamination()
        .find_leaks(docs_df, items_df)
        .select("doc_id", "leaks.item_id")
    )
    assert dict(leaks_df.collect()) == dict(enumerate(expected))


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = make_documents_df(spark, [generate_text(1, 20)])
    items_df = create_local_df(spark, [(1, generate_text(1, 20), "")], ITEMS_SCHEMA)
    assert Decontamination().drop_leaking(docs_df, items_df.limit(0)).count() == 1
    assert Decontamination().find_leaks(docs_df.limit(0), items_df).collect() == []


def test_split_answers_uses_highest_priority_delimiter(spark):
    expected = [
        ("Why? Say. ", "Answer: so"),
        ("Who? Why?", " Thus. So."),
        ("A. B", "\nC. D"),
    ]
    expected += [("A.", " B."), ("Just this?", ""), ("", "")]
    items_df = create_local_df(
        spark, [("".join(pair) or None,) for pair in expected], "text string"
    )
    assert split_answers(items_df).select("question", "answer").collect() == expected


def test_benchmark_leaks_flags_contaminated_documents(spark, medium_dir):
    items = read_rows(medium_dir, "benchmark")
    expected = {
        doc["doc_id"]: ",".join(
            str(i["item_id"]) for i in items if i["text"] in doc["text"]
        )
        for doc in read_rows(medium_dir, "documents")
    }
    assert (
        dict(benchmark_leaks(spark, medium_dir).select("doc_id", "items").collect())
        == expected
    )
    assert any(expected.values())
