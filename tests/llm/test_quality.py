import random
from collections import Counter

import numpy as np

from reachcast.frames import create_local_df
from reachcast.llm.corpus import in_fold, read_corpus_table
from reachcast.llm.decision_list import DecisionList, learn_decision_list
from reachcast.llm.plans import quality_verdicts
from reachcast.llm.quality import QualityRules
from tests.helpers import read_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    tokenize,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
QUALITY_METRIC_COLS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_quality_metrics(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_quality_metrics_match_reference_implementation(spark):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices("ab#É \n\r", k=rng.randrange(400))) for _ in range(300)
    ]
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        half_repeated,
        generate_text(3, 49),
        generate_text(4, 200_000),
    ]
    verdicts_df = QualityRules().judge(make_documents_df(spark, texts), DecisionList())
    for doc_id, *metrics, kept in verdicts_df.select(
        "doc_id", *QUALITY_METRIC_COLS, "kept"
    ).collect():
        assert (
            tuple(metrics) == expected_quality_metrics(texts[doc_id])
            and kept != metrics[-1]
        )


def test_decision_list_learns_conjunction_and_threshold_from_noisy_labels(spark):
    rng = np.random.default_rng(3)
    statistics = dict(zip("wxyz", rng.random((4, 3000)), strict=True))
    is_bad = (statistics["x"] > 0.6) & (statistics["y"] <= 0.4) | (
        statistics["z"] > 0.9
    )
    decision_list = learn_decision_list(
        statistics, ~is_bad ^ (rng.random(3000) < 0.03), 0.8, 5
    )
    rule_conditions = [
        {(c.statistic, c.is_above, round(c.threshold, 1)) for c in rule.conditions}
        for rule in decision_list.rules
    ]
    assert sorted(rule_conditions, key=len) == [
        {("z", True, 0.9)},
        {("x", True, 0.6), ("y", False, 0.4)},
    ]

    rows = zip(*statistics.values(), is_bad.tolist(), strict=True)
    df = create_local_df(
        spark, rows, "w double, x double, y double, z double, is_bad boolean"
    )
    verdicts = df.select(
        decision_list.verdict(), decision_list.reason(), "is_bad"
    ).collect()
    assert np.mean([kept != bad for kept, _, bad in verdicts]) > 0.99
    assert all(kept == (reason is None) for kept, reason, _ in verdicts)


def test_constant_statistics_produce_no_rules():
    labels = np.arange(40) % 4 > 0
    assert learn_decision_list({"x": np.ones(40)}, labels, 0.8, 2) == DecisionList()
    assert learn_decision_list({"x": np.ones(40)}, ~labels, 0.8, 2) == DecisionList(
        default=False
    )


def test_rules_generalize_to_held_out_documents(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, n) for n in ("documents", "labels")
    )
    quality = QualityRules(max_fit_rows=200)
    verdicts_df = quality.judge(docs, quality.fit(docs, labels.where(~in_fold(3, 0))))
    test_rows = (
        verdicts_df.join(labels.where(in_fold(3, 0)), "doc_id")
        .where("NOT base_failed")
        .collect()
    )
    assert {row.quality for row in test_rows} == {0, 1}
    assert np.mean([row.kept == row.quality for row in test_rows]) > 0.97


def test_handles_invalid_labels_edge_case_rows_and_empty_tables(spark):
    clean_text = generate_text(5, 80)
    docs = make_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, (None, clean_text), (50, clean_text), (50, clean_text)],
    )
    quality = QualityRules()
    labels = create_local_df(
        spark, [(None, 0), (50, 0), (50, 1), (1, None), (2, 7), (999, 0)], LABELS_SCHEMA
    )
    rules = quality.fit(docs, labels)
    assert rules == DecisionList() == quality.fit(docs.limit(0), labels.limit(0))
    filtered_df = quality.keep_good(docs, rules)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(filtered_df.collect()) == Counter(
        docs.where(docs.text == clean_text).collect()
    )
    assert quality.keep_good(docs.limit(0), rules).collect() == []


def test_quality_verdicts_includes_every_document(spark, small_dir):
    verdicts = {row.doc_id: row for row in quality_verdicts(spark, small_dir).collect()}
    for doc in read_rows(small_dir, "documents"):
        row = verdicts[doc["doc_id"]]
        assert row[1:7] == expected_quality_metrics(doc["text"]) and row.kept == (
            row.rule is None
        )
