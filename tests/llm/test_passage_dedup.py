import random
from collections import defaultdict
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reachcast.llm import workspace
from reachcast.llm.passage_dedup import PassageDedup
from reachcast.llm.similarity import edit_distance
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    shingle_set,
    smallest_reachable,
    tokenize,
)


def levenshtein(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), max_size=80)] * 2)
def test_bit_parallel_edit_distance_matches_levenshtein(first, second):
    assert edit_distance(first, second) == levenshtein(first, second)


@pytest.mark.parametrize("shared", [80, 50, 20])
def test_lsh_collision_rate_matches_expected_probability(shared):
    banding = PassageDedup().banding
    n_exclusive = (100 - shared) // 2
    assert banding.collision_chance(0.8) >= 0.99 and banding.bands * banding.rows <= 64
    hashes = np.random.default_rng(9).integers(-(2**63), 2**63, (4000, 100))
    bounds = np.arange(4001) * (100 - n_exclusive)
    left_keys, right_keys = (
        banding.keys(h.ravel(), bounds)
        for h in (hashes[:, n_exclusive:], hashes[:, :-n_exclusive])
    )
    collision_rate = (left_keys == right_keys).any(axis=1).mean()
    expected = banding.collision_chance(shared / 100)
    assert collision_rate == pytest.approx(
        expected, abs=4 * (expected * (1 - expected) / 4000) ** 0.5
    )


def is_similar(a, b, measure):
    if measure == "edit":
        return 20 * levenshtein(a, b) <= max(len(a), len(b))
    return 5 * len(shingle_set(a) & shingle_set(b)) >= 4 * len(
        shingle_set(a) | shingle_set(b)
    )


@pytest.mark.parametrize(("measure", "similarity"), [("jaccard", 0.8), ("edit", 0.95)])
def test_paragraph_clusters_match_brute_force(spark, measure, similarity):
    rng = random.Random(10)
    paragraphs = [
        replace_random_words(generate_text(i % 2, 80), i, rng.randrange(5))
        for i in range(50)
    ]
    paragraphs += [generate_text(i, 30) for i in range(10, 20)]
    rng.shuffle(paragraphs)
    words = [tokenize(paragraph) for paragraph in paragraphs]
    pairs = combinations(range(len(words)), 2)
    edges = [(a, b) for a, b in pairs if is_similar(words[a], words[b], measure)]
    components = smallest_reachable(range(len(words)), edges)
    doc_ids_by_cluster = defaultdict(set)
    for i, cluster in components.items():
        doc_ids_by_cluster[cluster].add(i // 2)
    expected = [
        (i // 2, len(words[i - 1]) * (i % 2), len(words[i]), cluster // 2)
        for i, cluster in components.items()
        if len(doc_ids_by_cluster[cluster]) > 1
    ]

    # No text is long enough for excerpt matching, and the high recall avoids LSH false negatives.
    options = {"passage_words": 1000, "recall": 1 - 1e-9, "tile_values": 10_000}
    texts = ["\n".join(paragraphs[i : i + 2]) for i in range(0, len(paragraphs), 2)]
    duplicates_df = PassageDedup(similarity, measure, **options).repeats(
        make_documents_df(spark, texts)
    )
    assert (
        sorted(duplicates_df.collect()) == sorted(expected) and 15 < len(expected) <= 50
    )


def find_overlap_positions(words, other_docs, width=50):
    """Return the positions covered by a ``width``-word n-gram also found in ``other_docs``."""
    ngrams = {
        tuple(doc[i : i + width])
        for doc in other_docs
        for i in range(len(doc) - width + 1)
    }
    starts = [
        i
        for i in range(len(words) - width + 1)
        if tuple(words[i : i + width]) in ngrams
    ]
    return {start + i for start in starts for i in range(width)}


def test_counts_and_removes_duplicate_passages_at_exact_boundaries(spark):
    passage = tokenize(generate_text(1, 130))
    # The earliest documents contain only part of the passage that later documents share.
    parts = [
        passage[40:90],
        passage[30:101],
        *(passage[i : 130 - i] for i in (9, 0, 3, 20)),
    ]
    parts += [tokenize(generate_text(2 + i // 2, 50 + i // 2)) for i in range(8)]
    texts = [
        [f"a{i}"] * (i % 3 * 9) + part + [f"z{i}"] * (i % 4)
        for i, part in enumerate(parts)
    ]
    docs_df = make_documents_df(spark, [" ".join(words) for words in texts])
    rows = (
        PassageDedup(similarity=1.0).remove_repeats(docs_df).orderBy("doc_id").collect()
    )
    for i, (row, words) in enumerate(zip(rows, texts, strict=True)):
        removed = find_overlap_positions(words, texts[:i])
        assert tokenize(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert row.n_repeated_words == len(
            find_overlap_positions(words, texts[:i] + texts[i + 1 :])
        )


def test_removes_duplicates_from_later_documents_and_preserves_other_text(spark):
    paragraph = generate_text(1, 90)
    passage = generate_text(2, 50)
    footer = generate_text(3, 12)
    texts = [
        f"Title\n{paragraph}\n{generate_text(4, 40)} {passage} {generate_text(5, 40)}\n{footer}",
        f"Héading\n\n{replace_random_words(paragraph, 0, 1)}\nEnd\n{footer}",
        paragraph.replace("b", "B"),
        f"{generate_text(6, 60)}\n{generate_text(6, 60)}\n{footer}",
        *EDGE_CASE_TEXTS,
    ]
    texts_with_passage = {
        100 + i: f"{generate_text(20 + i, 7 * i)} {passage} {generate_text(60 + i, 30)}"
        for i in range(30)
    }
    texts_with_passage[200] = (
        f"{generate_text(7, 80_000)} {passage.replace(' ', chr(10))}"
    )
    input_texts = dict(enumerate(texts)) | texts_with_passage | {None: paragraph}
    docs_df = make_documents_df(spark, [*input_texts.items(), (2, texts[2])])
    result = PassageDedup().remove_repeats(docs_df).collect()
    rows = {row.doc_id: row for row in result}

    assert len(result) == len(input_texts)
    assert (rows[1].text, rows[2].text) == (f"Héading\nEnd\n{footer}", "")
    assert rows[0].n_repeated_words > 90 + 25 and rows[3].n_repeated_words == 0
    for doc_id, text in input_texts.items():
        row = rows[doc_id]
        if doc_id in texts_with_passage:
            earlier_docs = [
                tokenize(input_texts[other_id])
                for other_id in (0, *texts_with_passage)
                if other_id < doc_id
            ]
            assert (
                row.n_removed_words
                == len(find_overlap_positions(tokenize(text), earlier_docs))
                >= 50
            )
        else:
            assert row.n_removed_words == {1: 90, 2: 90, texts.index("ONE"): 1}.get(
                doc_id, 0
            )
        assert (
            row.n_words
            == len(tokenize(text))
            == row.n_removed_words + len(tokenize(row.text))
        )
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert (row.text, row.n_chars) == (text, None if text is None else len(text))


def test_deduplicates_short_lines_and_short_texts(spark):
    short_lines = "\n".join(generate_text(i, 9) for i in range(4))
    short_text = generate_text(4, 7)
    titled_text = f"{generate_text(5, 3)}\n{generate_text(6, 30)}"
    cases = [
        (short_lines, 0),
        (short_lines, 36),
        (f"{generate_text(7, 40)}\n{short_lines} more", 37),
    ]
    cases += [
        (short_text, 0),
        (None, 0),
        (short_text, 7),
        (generate_text(8, 7), 0),
        (titled_text, 0),
        (titled_text, 33),
    ]
    result_df = PassageDedup().remove_repeats(
        make_documents_df(spark, [text for text, _ in cases])
    )
    removed_counts = dict(result_df.select("doc_id", "n_removed_words").collect())
    assert removed_counts == {
        doc_id: n_removed for doc_id, (_, n_removed) in enumerate(cases)
    }


def test_deletes_two_largest_staging_tables_before_later_steps(spark, monkeypatch):
    staged_paths, disk_snapshots = {}, []

    def stage_spy(df, scratch, original_stage=workspace.stage):
        staged_df = original_stage(df, scratch)
        for name, columns in {
            "units": {"keys", "is_excerpt"},
            "steps": {"added", "node"},
        }.items():
            if columns <= set(df.columns):
                staged_paths[name] = Path(urlparse(staged_df.inputFiles()[0]).path)
        disk_snapshots.append(
            {name for name, path in staged_paths.items() if path.exists()}
        )
        return staged_df

    monkeypatch.setattr(workspace, "stage", stage_spy)
    texts = [
        f"{generate_text(i, 40)} {generate_text(9, 60)} {generate_text(i + 3, 40)}"
        for i in range(3)
    ]
    result_df = (
        PassageDedup().remove_repeats(make_documents_df(spark, texts)).orderBy("doc_id")
    )
    assert [row.n_removed_words for row in result_df.collect()] == [0, 60, 60]
    assert (
        len(staged_paths) == 2
        and max(map(len, disk_snapshots)) == 1
        and not disk_snapshots[-1]
    )


def test_empty_input_produces_empty_output(spark):
    assert PassageDedup().remove_repeats(make_documents_df(spark, [])).collect() == []
