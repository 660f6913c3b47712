"""Test the quality and toxicity classifiers for held-out accuracy, degenerate training sets and data leakage."""

import zlib

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    has_no_python_udfs,
)
from tests.support import (
    area_under_roc,
    assert_results_equal,
    data_folder,
    collect_sorted_rows,
)
from tripline.llm import queries
from tripline.llm.rule_ensemble import Condition, RuleEnsemble, fit_rule_ensemble
from tripline.llm.toxicity import fit_toxicity_model
from tripline.llm.training import SparseMatrix, fit_logistic, sample_training_data

FIT_FUNCTIONS = [fit_rule_ensemble, fit_toxicity_model]
QUERIES = [
    (queries.quality_scores, "quality", 4, 2, 0.7),
    (queries.toxicity_scores, "toxic", 5, 0, 0.5),
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.mark.parametrize(("query", "label", "folds", "fold", "threshold"), QUERIES)
def test_held_out_accuracy(spark, query, label, folds, fold, threshold):
    data_dir = data_folder("sf0.1")
    scores = query(spark, data_dir).toPandas()
    assert list(scores.columns) == ["doc_id", "held_out", "score", "predicted"]
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= threshold)).all()
    )
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert area_under_roc(held_out[label], held_out.score) > 0.98
    assert (held_out.predicted == held_out[label]).mean() > 0.98


@pytest.mark.parametrize(("query", "label", "folds", "fold", "threshold"), QUERIES)
def test_scores_ignore_held_out_labels_and_metadata(
    spark, tmp_path, query, label, folds, fold, threshold
):
    data_dir = data_folder("sf0.001")
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
    )
    labels.loc[is_held_out, label] = 1 - labels[label]
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    docs[::-1].assign(lang="xx", source="elsewhere").to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    assert_results_equal(query(spark, str(tmp_path)), query(spark, data_dir))


def test_rule_ensemble_is_sparse_and_uses_no_python_udfs(spark):
    texts = [generate_text(n, 40 + n) for n in range(120)]
    rows = [
        (n, (text.upper(), text[:20], text, text)[n % 4])
        for n, text in enumerate(texts)
    ]
    docs = documents(spark, rows, clashing=True)
    model = fit_rule_ensemble(
        docs, make_labels_df(spark, [(n, int(n % 4 > 1)) for n in range(80)])
    )
    assert 0 < len(model.rules) <= 10
    scores = model.score(docs)
    assert has_no_python_udfs(scores)
    assert [score > 0.5 for _, score in collect_sorted_rows(scores)] == [
        n % 4 > 1 for n in range(120)
    ]


def test_rule_requires_all_conditions(spark):
    rule = (Condition("n_words", True, 2.0), Condition("capital_share", False, 0.5))
    model = RuleEnsemble(0.0, [(rule, float(np.log(3)))])
    scores = model.score(documents(spark, [(1, "a b c"), (2, "a b"), (3, "AA BB CC")]))
    assert [score for _, score in collect_sorted_rows(scores)] == pytest.approx(
        [0.75, 0.5, 0.5]
    )
    assert str(model) == "+0.00 always\n+1.10 if n_words > 2 and capital_share <= 0.5"


def test_detects_toxic_word_at_any_position_within_document_boundaries(spark):
    # "Grobwyx" is a synthetic toxic word used for this test.
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {'grobwyx' if n % 4 == 0 else 'friend'} {generate_text(500 + n, 9)}",
        )
        for n in range(120)
    ]
    model = fit_toxicity_model(
        documents(spark, rows),
        make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(120)]),
    )
    long_text = generate_text(999, 100_000)
    texts = [
        "GROBWYX!",
        f"{long_text} grobwyx",
        "friend gro",
        "bwy friend",
        f"{long_text} friend",
    ]
    scores = model.score(
        documents(spark, list(enumerate(texts)), clashing=True).coalesce(1)
    )
    assert [score > 0.5 for _, score in collect_sorted_rows(scores)] == [
        True,
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_handles_edge_case_rows_and_labels(spark, fit):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    labels = [(9001, 0), (9002, 1), (9003, None), (9004, 7), (9006, 0)]
    labels += [(9007, 1), (9007, 0), (9008, 1), (None, 1), (4, 1)]
    scores = collect_sorted_rows(fit(docs, make_labels_df(spark, labels)).score(docs))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9001] == dict(scores)[9002]


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_handles_single_class_and_empty_training_sets(spark, fit):
    docs = documents(spark, [(1, "one"), (2, "two")])
    empty_docs = documents(spark, [])
    assert (
        collect_sorted_rows(
            fit(docs, make_labels_df(spark, [(1, 1), (2, 1)])).score(docs), "score"
        )
        == [(pytest.approx(0.75),)] * 2
    )
    untrained = fit(empty_docs, make_labels_df(spark, []))
    assert collect_sorted_rows(untrained.score(docs), "score") == [(0.5,)] * 2
    assert untrained.score(empty_docs).count() == 0


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = documents(spark, [(n, "text") for n in range(99)])
    labels = make_labels_df(spark, [(n, 1) for n in range(99)])
    sample = collect_sorted_rows(sample_training_data(docs, labels, 10))
    assert len(sample) == 10 and sample == collect_sorted_rows(
        sample_training_data(docs.coalesce(1), labels.repartition(5), 10)
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = (rng.random((400, 6)) < 0.4).astype(float)
    labels = (rng.random(400) < 1 / (1 + np.exp(1 - 3 * features[:, 0]))).astype(int)
    row, column = np.nonzero(features)
    weights, intercept = fit_logistic(
        SparseMatrix(row, column, features[row, column], 6),
        labels,
        np.ones(400),
        lasso=10,
    )
    gradient = features.T @ (1 / (1 + np.exp(-features @ weights - intercept)) - labels)
    assert weights[0] > 1 and not weights[1:].any()
    assert gradient[0] == pytest.approx(-10, abs=0.2) and (abs(gradient[1:]) < 10).all()
