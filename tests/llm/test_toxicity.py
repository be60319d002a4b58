"""Tests for term extraction and the toxicity classifier chain. The toxic terms are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from freightstar.llm import queries
from freightstar.llm.terms import distinct_terms
from freightstar.llm.toxicity import ClassifierChain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    get_sample_folder,
)
from tests.support import create_df, collect_sorted

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def example(key):
    rng = random.Random(key)
    is_insult = rng.random() < 0.2
    is_threat = rng.random() < 0.2
    text = f"{generate_text(key, rng.randint(0, 150))}{' Zorp!' * is_insult}{' “wham”' * is_threat}"
    threat_label = int(is_threat) if key % 9 else None
    return (key, text), (key, int(is_insult), threat_label, int(is_insult or is_threat))


@pytest.fixture(scope="module")
def chain(spark):
    documents, labels = zip(*map(example, range(600)))
    edge_case_labels = [
        (None, 1, 1, 1),
        (-5, 1, 1, 1),
        (1001, 0, 0, 0),
        *[(1005, 0, None, 0)] * 2,
    ]
    return ClassifierChain.fit(
        create_documents_df(
            spark, [*documents, *EDGE_CASE_ROWS], "fold", "labels", "toxic"
        ),
        create_df(spark, LABEL_SCHEMA, [*labels, *edge_case_labels]),
        CATEGORIES,
    )


def test_distinct_terms_extracts_lowercase_words_and_punctuation_runs():
    terms_per_text = distinct_terms(pa.array(["Éa, “éa”!! «b»", "", "b"])).to_pylist()
    assert [sorted(term.decode() for term in terms) for terms in terms_per_text] == [
        sorted(["éa", ",", "“", "”!!", "«", "b", "»"]),
        [],
        ["b"],
    ]


def test_chain_predicts_unseen_texts_and_uses_earlier_categories_as_features(
    spark, chain
):
    documents, labels = zip(
        *(example(doc_id) for doc_id in range(2000, 2200) if doc_id % 9)
    )
    scored_df = chain.score(create_documents_df(spark, documents))
    predictions = collect_sorted(
        scored_df, "doc_id", *(f"{name}_probability" for name in CATEGORIES)
    )
    assert [
        (doc_id, *map(round, probabilities)) for doc_id, *probabilities in predictions
    ] == list(labels)
    weight_counts = [len(classifier.weights) for classifier in chain.links]
    assert weight_counts == [
        weight_counts[0],
        weight_counts[0] + 1,
        weight_counts[0] + 2,
    ]
    assert min(chain.links[-1].weights[-3:-1]) > 1


def test_scores_all_edge_case_rows_and_preserves_non_toxic_rows(spark, chain):
    documents_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, "zorp zorp")], "toxic_probability"
    )
    assert (
        chain.score(documents_df).filter("toxic_probability >= 0").count()
        == len(EDGE_CASE_ROWS) + 1
    )
    assert collect_sorted(chain.drop(documents_df, "toxic")) == sort_rows(
        (*row, "extra") for row in EDGE_CASE_ROWS
    )
    assert chain.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "labels, expected", [([], (0, 0)), ([(1004, 1, None, 0)], (1, 0))]
)
def test_single_class_category_predicts_constant_probability(spark, labels, expected):
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS)
    model = ClassifierChain.fit(
        documents_df, create_df(spark, LABEL_SCHEMA, labels), ["insult", "toxic"]
    )
    scored_df = model.score(documents_df)
    assert set(
        collect_sorted(scored_df, "insult_probability", "toxic_probability")
    ) == {expected}


def test_held_out_accuracy_on_sample_documents(spark):
    documents_df, labels_df = (
        queries.read_table(spark, get_sample_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = ClassifierChain.fit(
        documents_df, labels_df.filter("doc_id % 5 > 0"), ["quality", "toxic"]
    )
    scored_df = model.score(
        documents_df.join(labels_df.filter("doc_id % 5 = 0"), "doc_id")
    )
    predictions = collect_sorted(scored_df, "toxic", "toxic_probability")
    confusion_matrix = Counter(
        (label, probability >= 0.5) for label, probability in predictions
    )
    assert confusion_matrix[1, True] > 0.85 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, True] < 0.01 * confusion_matrix[0, False]
