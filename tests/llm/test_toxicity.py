"""The toxic phrases in this module are synthetic test data."""

import math
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from reachcast.frames import create_local_df
from reachcast.llm.corpus import in_fold, read_corpus_table
from reachcast.llm.plans import toxicity_scores
from reachcast.llm.toxicity import Ftrl, HashedGrams
from tests import brute_force
from tests.helpers import to_pandas
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_weight_updates_match_ftrl_proximal_reference():
    rng = np.random.default_rng(4)
    active_features = [np.unique(rng.integers(1, 16, 5)) for _ in range(60)]
    examples = [(indices, int(3 in indices)) for indices in active_features]
    learner = Ftrl(HashedGrams(bits=4), l1=1.0, l2=0.5, epochs=1, dropout=0)
    with patch.object(Ftrl, "_feature_values", return_value=np.ones(16, np.float32)):
        learned_weights = dict(zip(*learner.learn(examples), strict=True))

    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        thresholded_z = math.copysign(max(abs(z[i]) - learner.l1, 0), z[i])
        return -thresholded_z / (
            (learner.beta + math.sqrt(n[i])) / learner.alpha + learner.l2
        )

    for example_idx in np.random.default_rng(learner.seed).permutation(len(examples)):
        weights = {i: compute_weight(i) for i in [0, *examples[example_idx][0]]}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - examples[example_idx][1]
        for i, w in weights.items():
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / learner.alpha * w
            )
            n[i] += gradient**2
    assert learned_weights == pytest.approx(
        {i: compute_weight(i) for i in range(16) if compute_weight(i)}, abs=1e-5
    )
    assert (
        len(learned_weights) < 16 and max(learned_weights, key=learned_weights.get) == 3
    )


def test_features_do_not_cross_document_boundaries():
    single_features, _ = HashedGrams().of(pa.array(["a b"]))
    batch_features, bounds = HashedGrams().of(pa.array(["", "A, b!", "c d e"]))
    assert (
        list(batch_features[bounds[1] : bounds[2]]) == list(single_features)
        and bounds[1] == 0
    )


def test_learns_skip_gram_when_unigrams_are_uninformative(spark):
    def make_text(i):
        first, last = ("you", "turnip") if i % 2 else ("turnip", "you")
        return f"{generate_text(i, 10)} {first} gap{i} {last} {generate_text(-i - 0.5, 10)}"

    long_text = f"{generate_text(0.1, 100_000)} you utter turnip"
    texts = [
        *map(make_text, range(300)),
        *EDGE_CASE_TEXTS,
        (None, long_text),
        (None, long_text),
    ]
    docs = make_documents_df(spark, texts)
    labels = [*((i, i % 2) for i in range(200)), (None, 1), (201, None), (0, 0)]
    model = Ftrl().fit(docs, create_local_df(spark, labels, LABELS_SCHEMA))
    assert len(model.weights) < 20

    scored_rows = model.score(docs).select("doc_id", "score", "predicted").collect()
    assert len(scored_rows) == len(texts) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    for doc_id, _, predicted in scored_rows:
        assert predicted == (doc_id is None or doc_id < 300 and doc_id % 2)


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_documents_df(spark, [None, "some words"])
    model = Ftrl().fit(docs, create_local_df(spark, [], LABELS_SCHEMA))
    assert model.score(docs).select("score", "predicted").collect() == [(0.5, 0)] * 2
    assert model.score(docs.limit(0)).collect() == []


def test_toxicity_scores_ranks_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs, labels = (
        read_corpus_table(spark, medium_dir, n) for n in ("documents", "labels")
    )
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_labels = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(in_fold(3, 1).cast("int"))
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")

    scores_df = toxicity_scores(spark, medium_dir)
    assert sorted(scores_df.collect()) == sorted(
        toxicity_scores(spark, str(tmp_path)).collect()
    )
    test_pdf = to_pandas(scores_df.where("held_out").join(labels, "doc_id"))
    assert brute_force.auc(test_pdf.score, test_pdf.toxic) > 0.88
    assert (test_pdf.predicted == test_pdf.toxic).mean() > 0.92
