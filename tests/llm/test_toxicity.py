"""Test CRF marginals against brute-force enumeration, and toxicity scores on held-out documents."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from rankmill.llm import crf, queries, toxicity
from tests.llm.support import (
    assert_documents_equal,
    get_data_dir,
    create_documents_df,
    create_df,
    make_edge_case_rows,
    prose,
    read_sample_rows,
)
from tests.support.tables import collect_tuples

# Nonsense words that stand in for real insults.
TOXIC_WORDS = ["grobnik", "flarpy", "snödgel"]


def abusive(seed, words):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for position in rng.sample(range(words), max(2, words // 30)):
        tokens[position] = rng.choice(TOXIC_WORDS)
    return " ".join(tokens)


def create_labels_df(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, (abusive if n % 5 == 0 else prose)(n, 30 + n % 150))
        for n in range(1000, 1400)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (None, 1),
        (1, None),
        (100, 0),
        (101, 0),
        (1000, 0),
        (7777, 1),
    ]
    return toxicity.train(
        create_documents_df(spark, rows + make_edge_case_rows()),
        create_labels_df(spark, labels),
    )


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(coupling):
    lengths = [3, 1, 7, 2, 6]
    scores = np.random.default_rng(0).normal(0, 2, sum(lengths))
    unary_marginals, pairwise_marginals = [], []
    for sequence_scores in np.split(scores, np.cumsum(lengths)[:-1]):
        tags = np.array(list(product([0, 1], repeat=len(sequence_scores))))
        pairs = tags * np.pad(tags[:, :-1], ((0, 0), (1, 0)))
        weights = np.exp(tags @ sequence_scores + coupling * pairs.sum(axis=1))
        unary_marginals += list(weights @ tags / weights.sum())
        pairwise_marginals += list(weights @ pairs / weights.sum())
    has_predecessor = np.concatenate([np.arange(length) > 0 for length in lengths])
    np.testing.assert_allclose(
        crf.forward_backward(np.exp(scores), has_predecessor, coupling),
        [unary_marginals, pairwise_marginals],
        atol=1e-12,
    )


def test_spans_cover_toxic_words(spark, model):
    text = (
        f"Çà 😀 {prose(1, 20)} “Snödgel”, {prose(2, 9)} GROBNIK flarpy! {prose(3, 9)}"
    )
    text_with_clean_prefix = f"{prose(4, 3_000)} {abusive(5, 9_000)}"
    scored = toxicity.score_documents(
        create_documents_df(spark, [(1, text), (2, text_with_clean_prefix)]), model
    )
    scored = {row.doc_id: row for row in scored.collect()}
    assert [text[span.start : span.end] for span in scored[1].spans] == [
        "Snödgel",
        "GROBNIK flarpy",
    ]
    assert (
        scored[1].score >= toxicity.TOXICITY_THRESHOLD
        and scored[2].score >= toxicity.TOXICITY_THRESHOLD
    )


def test_drop_toxic_keeps_clean_edge_case_rows(spark, model):
    docs_df = create_documents_df(
        spark, [*make_edge_case_rows(), (9, abusive(9, 80)), (None, abusive(10, 80))]
    )
    assert_documents_equal(toxicity.drop_toxic(docs_df, model), make_edge_case_rows())


def test_score_depends_only_on_text(model):
    texts = [abusive(1, 50), None, prose(2, 50), "", abusive(1, 50)]
    scores = toxicity.assess_batch(model, pa.array(texts)).field("score").to_pylist()
    assert (
        scores[0] == scores[4]
        and scores[1] == scores[3]
        and all(0 <= score <= 1 for score in scores)
    )


def test_empty_tables_and_single_class_labels(spark, model):
    assert toxicity.score_documents(create_documents_df(spark, []), model).count() == 0
    untrained_model = toxicity.train(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    docs_df = create_documents_df(spark, [(n, prose(n, 20)) for n in range(20)])
    assert {
        row.score
        for row in toxicity.score_documents(docs_df, untrained_model).collect()
    } == {0.5}
    single_class_model = toxicity.train(
        docs_df, create_labels_df(spark, [(n, 0) for n in range(20)])
    )
    assert (
        toxicity.score_documents(docs_df, single_class_model)
        .filter("score < 0.2")
        .count()
        == 20
    )


def test_query_recall_and_precision_on_held_out_documents(spark):
    result_df = queries.toxicity_scores(spark, get_data_dir("sf0.1"))
    predictions = dict(
        collect_tuples(result_df.filter("held_out").select("doc_id", "predicted"))
    )
    labels = read_sample_rows("labels", "doc_id", "toxic", scale="sf0.1")
    ground_truth = {doc_id: toxic for doc_id, toxic in labels if doc_id in predictions}
    true_positives = sum(
        toxic * predictions[doc_id] for doc_id, toxic in ground_truth.items()
    )
    assert true_positives >= 0.9 * sum(
        ground_truth.values()
    ) and true_positives >= 0.95 * sum(predictions[doc_id] for doc_id in ground_truth)
