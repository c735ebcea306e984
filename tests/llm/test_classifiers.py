"""Test the quality and toxicity classifiers on held-out data. Inline texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import DOCS, DOCUMENTS, LABELS, random_text, table
from tests.support import executed_plan, collect_sorted_rows
from tripyard.llm import quality, toxicity
from tripyard.llm.linear import Sparse, fit_logistic, sample_labelled_rows, sigmoid
from tripyard.llm.queries import read_corpus_table


def accuracy_by_label(scored, label_col: str, prediction_col: str) -> dict[int, float]:
    accuracy = F.avg((F.col(prediction_col) == (F.col(label_col) == 1)).cast("double"))
    return dict(scored.groupBy(label_col).agg(accuracy).collect())


@pytest.fixture(scope="module")
def labelled_corpus(spark, large_dir):
    docs, labels = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    held_out = docs.filter(F.pmod(F.xxhash64("text"), F.lit(5)) == 0).join(
        labels, "doc_id"
    )
    return docs, labels.join(held_out.select("doc_id"), "doc_id", "left_anti"), held_out


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    targets = rng.random(20_000) < sigmoid(features @ [2, -1, 0] + 0.5)
    empty_sparse = Sparse(*np.empty((2, 0), int), np.empty(0), (20_000, 0))
    for matrix in (features, empty_sparse.beside(features)):
        model = fit_logistic(matrix, targets, penalty=0.1)
        assert [*model.weights, model.bias] == pytest.approx([2, -1, 0, 0.5], abs=0.08)


def test_training_sample_is_bounded_and_skips_missing_labels(spark):
    docs = table(spark, DOCS, [(n, "x") for n in range(50)])
    rows = [(n, 0, 0) for n in range(3, 500)] + [
        (1, 0, 0),
        (1, 0, 1),
        (2, 0, None),
        (None, 1, 1),
    ]
    labels = table(spark, LABELS, rows)

    def sample_labels(size: int) -> dict:
        sampled = sample_labelled_rows(
            docs, F.col("doc_id"), labels, "doc_id", ["toxic"], size, seed=0
        )
        return dict(sampled.select("doc_id", "labels").collect())

    assert len(sample_labels(10)) == 10
    assert sample_labels(100) == {1: [1]} | {n: [0] for n in range(3, 50)}


def test_toxicity_classifier_has_high_recall_and_specificity(labelled_corpus):
    docs, labels, held_out = labelled_corpus
    chain = toxicity.train_chain(docs, labels, kinds=toxicity.ABUSE_SUBTYPE_KEYWORDS)
    assert chain.categories == ("insult", "contempt", "other_abuse", "toxic")
    accuracy = accuracy_by_label(
        toxicity.score_toxicity(held_out, chain), "toxic", "is_toxic"
    )
    assert accuracy[1] > 0.9 and accuracy[0] > 0.99
    assert "Exchange" not in executed_plan(
        toxicity.filter_toxic_docs(docs, chain).select("doc_id")
    )


def test_classifier_chain_uses_out_of_fold_probabilities():
    # Each positive's only term is unique to its fold, so it cannot be learned from other folds.
    rows = np.arange(500)
    fold, target = rows % 5, (rows < 100).astype(int)
    features = Sparse(rows[:100], fold[:100], np.ones(100), (500, 5))
    models, oof_probs = toxicity.fit_chain(
        features, np.c_[target, target], fold, [0.2, 0.2]
    )
    assert sigmoid(models[0].log_odds(features))[:100].min() > 0.9
    assert oof_probs[:100, 0] == pytest.approx(oof_probs[100:200, 0])
    assert [len(model.weights) for model in models] == [5, 6]


def test_classifier_chain_handles_custom_categories_and_edge_cases(spark):
    keywords = ["", "", "", "grawlix ", "", "", "", "nittles "]
    rows = [(n, keywords[n % 8] + random_text(n, 30)) for n in range(400)]
    schema = {"doc_id": "bigint", "rude": "int", "threat": "int", "toxic": "int"}
    labels = [
        (n, int(n % 8 == 3), int(n % 8 == 7), int(n % 4 == 3)) for n in range(400)
    ]
    long_text = f"{random_text('long', 30_000)} {'GRAWLIXES ' * 20}"
    edge_cases = [
        (500, None),
        (501, ""),
        (502, long_text),
        (503, "Nittles!"),
        (503, "Nittles!"),
        (None, "ok"),
    ]
    docs = corpora.with_conflicting_columns(table(spark, DOCS, rows + edge_cases))
    chain = toxicity.train_chain(docs, table(spark, schema, labels), list(schema)[1:])
    assert (chain.models[-1].weights[-2:] > 0).all()

    scored = toxicity.score_toxicity(
        docs.filter("doc_id IS NULL OR doc_id >= 500"), chain
    )
    assert collect_sorted_rows(
        scored.selectExpr("doc_id", "p_rude > .5", "p_threat > .5", "is_toxic")
    ) == [
        (500, False, False, False),
        (501, False, False, False),
        (502, True, False, True),
        (503, False, True, True),
        (503, False, True, True),
        (None, False, False, False),
    ]
    filtered = toxicity.filter_toxic_docs(docs, chain)
    assert filtered.columns == docs.columns and filtered.count() == 303
    corpora.assert_conflicting_columns_preserved(filtered.collect())


def test_quality_model_is_accurate_and_calibrated_on_held_out_rows(labelled_corpus):
    docs, labels, held_out = labelled_corpus
    model = quality.co_train(
        docs, labels, max_training_rows=1_000, pseudo_labels_per_exchange=400
    )
    assert all(400 < view.n_pseudo_labels <= 1_200 for view in model.views.values())
    scored = quality.score_quality(held_out, model).cache()
    accuracy = accuracy_by_label(scored, "quality", "keep")
    assert accuracy[0] > 0.9 and accuracy[1] > 0.98
    for score_col in ("content_score", "metadata_score", "quality_score"):
        error = F.col(score_col) - F.col("quality")
        bias, brier = scored.agg(F.avg(error), F.avg(error * error)).first()
        assert abs(bias) < 0.03 and brier < 0.04
    scored.unpersist()


def test_quality_model_handles_null_empty_long_and_duplicate_rows(spark):
    def make_junk_text(seed: int) -> str:
        return "### ".join(
            random_text(seed, random.Random(seed).randint(20, 90)).upper().split()
        )

    rows = [
        (n, random_text(n, 20 + n % 70) if n % 3 else make_junk_text(n), "en", "a")
        for n in range(300)
    ]
    labels = table(
        spark, LABELS, [(n, int(n % 3 > 0)) for n in range(150)] + [(400, 1), (402,)]
    )
    edge_cases = [
        (400, None),
        (401, " "),
        (402, random_text(0, 50_000)),
        (403, make_junk_text(1)),
        (403, make_junk_text(1)),
    ]
    docs = table(spark, DOCUMENTS, [*rows, *edge_cases, (None, random_text(1, 50))])
    docs = corpora.with_conflicting_columns(docs)
    scored = quality.score_quality(docs, quality.co_train(docs, labels, exchanges=1))
    scored = scored.filter("doc_id IS NULL OR doc_id >= 400")
    assert collect_sorted_rows(scored, "doc_id", "keep") == [
        (400, False),
        (401, False),
        (402, True),
        (403, False),
        (403, False),
        (None, True),
    ]
    corpora.assert_conflicting_columns_preserved(scored.collect())


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    docs = table(spark, DOCUMENTS, rows)
    labels = table(spark, LABELS, [])
    chain = toxicity.train_chain(docs, labels, kinds=toxicity.ABUSE_SUBTYPE_KEYWORDS)
    assert toxicity.filter_toxic_docs(docs, chain).count() == len(rows)
    scored = quality.score_quality(docs, quality.co_train(docs, labels))
    assert collect_sorted_rows(scored, "quality_score", "keep") == [(0.5, True)] * len(
        rows
    )
