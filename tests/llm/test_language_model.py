import math
import random
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from reachcast.llm.attention import Transformer
from reachcast.llm.language_model import LanguageModelTrainer
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lowered,
    generate_text,
    tokenize,
)

TINY_MODEL = Transformer(n_inputs=9, branching=3, width=4, hidden=6, heads=2, stride=3)
FAST_TRAINER = LanguageModelTrainer(
    cycles=2, task_windows=1500, batch_windows=8, max_common_words=6
)
NAMES = ("ann", "bob", "eve", "joe", "max", "tom")


def story(seed, answer_shift=0):
    """Generate sentences that start and end with the same name when ``answer_shift`` is 0."""
    name_indices = random.Random(seed).choices(range(len(NAMES)), k=12)
    return " ".join(
        f"{NAMES[i]} said that it was {NAMES[i - answer_shift]} ." for i in name_indices
    )


@pytest.fixture(scope="module")
def training_texts():
    return [*map(story, range(400)), generate_text(1, 50), None, "ONE é"]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return FAST_TRAINER.fit(make_documents_df(spark, training_texts))


def random_batch():
    rng = np.random.default_rng(13)
    weights = rng.normal(0, 0.5, len(TINY_MODEL.initial(np.ones(9), 0)))
    return (
        weights,
        rng.integers(0, 9, (5, 6)),
        rng.integers(0, 9, (5, 3)),
        rng.random((5, 3)) < 0.8,
    )


def test_gradient_matches_finite_differences():
    weights, inputs, targets, loss_mask = random_batch()

    def loss(params):
        return -TINY_MODEL.log_probabilities(TINY_MODEL.named(params), inputs, targets)[
            loss_mask
        ].mean()

    expected = [
        (loss(weights + h) - loss(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        TINY_MODEL.gradient(weights, inputs, targets, loss_mask), expected, atol=1e-7
    )


def test_training_matches_adam_without_extra_weight_copies(monkeypatch):
    monkeypatch.setattr(
        Transformer, "gradient", lambda _, weights, target: weights - target
    )
    initial_weights, target = (
        np.random.default_rng(0).normal(size=(2, 300_001)).astype(np.float32)
    )
    expected = initial_weights.copy()
    first_moment = 0
    second_moment = 0
    for step in (1, 2, 3):
        gradient = expected - target + 1e-12
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient * gradient - second_moment)
        step_size = 0.1 * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        expected -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    tracemalloc.start()
    try:
        trained_weights = TINY_MODEL.train(initial_weights, [(0.1, (target,))] * 3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(trained_weights, expected)
    assert peak_bytes < 5.5 * initial_weights.nbytes


def test_predictions_are_normalized_and_causal():
    weights, inputs, targets, _ = random_batch()
    parameters = TINY_MODEL.named(weights)
    log_probs = [
        TINY_MODEL.log_probabilities(parameters, inputs, np.full((5, 3), c))
        for c in range(9)
    ]
    np.testing.assert_allclose(np.exp(log_probs).sum(axis=0), 1)
    for position in range(6):
        perturbed = (inputs + (np.arange(6) == position)) % 9
        has_changed = TINY_MODEL.log_probabilities(
            parameters, perturbed, targets
        ) != np.choose(targets, log_probs)
        assert (has_changed == [position <= i for i in (3, 4, 5)]).all()


def test_windows_predict_each_subword_exactly_once(model):
    lexicon = model.lexicon
    stride = model.lexicon.network.stride
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        " ".join(["it"] * n) for n in (15, 16, 17, 32)
    ]
    encoded = lexicon.encode(pa.array(texts))
    for i, text in enumerate(texts):
        windows = encoded.windows[
            encoded.starts[encoded.bounds[i] : encoded.bounds[i + 1]]
        ]
        ids, _ = lexicon.subwords.encode(pa.array(tokenize(lowered(text)), pa.string()))
        targets = windows[:, stride + 1 :].ravel()
        assert list(targets[targets >= 0]) == [*ids, lexicon.subwords.end_id]
        assert (windows[1:, : stride + 1] == windows[:-1, stride:]).all()
    prob_sums = np.bincount(lexicon.class_of, np.exp(lexicon.log_share))
    np.testing.assert_allclose(prob_sums[prob_sums > 0], 1, rtol=1e-5)


def test_unigram_baseline_is_exact_for_common_rare_and_unknown_words(
    spark, model, training_texts
):
    def tokenize_with_eos(text):
        return [*tokenize(lowered(text)), None]

    counts = Counter(
        token for text in training_texts for token in tokenize_with_eos(text)
    )
    texts = [*EDGE_CASE_TEXTS, story(1), generate_text(1, 60), generate_text(2, 40_000)]
    scores = model.score(
        make_documents_df(spark, [*texts, (3, "one"), (None, "no id")])
    ).collect()
    assert sorted(row.doc_id for row in scores) == list(range(len(texts)))
    for row in scores:
        token_counts = [counts[token] for token in tokenize_with_eos(texts[row.doc_id])]
        baseline = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in token_counts
        )
        assert row[1:4] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(baseline)
        assert -math.inf < row.score < 0


def test_attention_learns_long_range_dependencies(spark, model):
    texts = [story(seed, shift) for seed in range(1000, 1010) for shift in (0, 1)]
    scores = sorted(model.score(make_documents_df(spark, texts)).collect())
    for valid, corrupted in zip(scores[::2], scores[1::2], strict=True):
        assert valid.score > corrupted.score + 6 and valid.score > valid.base_score / 3


def test_training_uses_every_window_of_large_corpus(spark, monkeypatch):
    def record_windows(trainer, windows_df, lexicon, weights, *args):
        seen.update(windows_df.select("draw").toArrow()["draw"].to_pylist())
        return weights

    seen, texts = set(), ["it " * 5000] * 300
    monkeypatch.setattr(LanguageModelTrainer, "_cycle", record_windows)
    fitted = LanguageModelTrainer(task_windows=10_000).fit(
        make_documents_df(spark, texts)
    )
    assert fitted.n_words == 1_500_000
    assert len(seen) == len(fitted.lexicon.encode(pa.array(texts)).starts)


def test_fitted_weights_are_independent_of_partitioning(spark, model, training_texts):
    refitted = FAST_TRAINER.fit(make_documents_df(spark, training_texts).repartition(2))
    np.testing.assert_array_equal(refitted.weights, model.weights)


def test_fit_and_score_handle_empty_input(spark):
    docs_df = make_documents_df(spark, ["two words"])
    untrained = replace(FAST_TRAINER, max_common_words=100).fit(docs_df.limit(0))
    [row] = untrained.score(docs_df).collect()
    uniform_score = -row.n_subwords * math.log10(untrained.lexicon.subwords.end_id + 1)
    assert row[1:6] == (3, 0, 0, 0.0, pytest.approx(uniform_score, rel=1e-5))
    assert untrained.score(docs_df.limit(0)).collect() == []
