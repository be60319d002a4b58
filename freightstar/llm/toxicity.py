"""Toxicity scoring with a classifier chain of one logistic regression per category.

Each model uses the preceding models' probabilities as features. It is trained on out-of-fold
probabilities so that their weights reflect how reliable they are on unseen text. See Read
et al., "Classifier chains for multi-label classification" (2011).

Spark takes a bounded sample of the labelled documents, selects informative terms and converts the
sample to sparse features. Only these are collected to the driver to fit the chain, which then
scores a corpus in one pass with no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    count_if,
    explode_outer,
    greatest,
    lit,
    log,
    pmod,
)

from freightstar.functions.draws import DeterministicRandom
from freightstar.llm.logistic import sigmoid, fit_logistic, compute_logits
from freightstar.llm.terms import (
    LENGTH_FEATURES,
    SparseFeatures,
    to_list_array,
    distinct_terms,
    extract_term_features,
)
from freightstar.llm.text import sanitize_text
from freightstar.llm.workers import make_batched_udf
from freightstar.sources.scratch import temporary_table

# Prior scales for term weights (per unit of log odds ratio) and for all other weights.
_TERM_PRIOR_SCALE = 3.0
_BASE_PRIOR_SCALE = 15.0


class CategoryClassifier(NamedTuple):
    """A category's weights for the text features, preceding probabilities and intercept."""

    category: str
    weights: np.ndarray


@dataclass(frozen=True)
class ClassifierChain:
    """The fitted classifiers in chain order, and their shared vocabulary."""

    links: Sequence[CategoryClassifier]
    terms: Sequence[bytes] = field(repr=False)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        *,
        max_examples: int = 30_000,
        max_terms: int = 1024,
        folds: int = 3,
        seed: int = 0,
    ) -> "ClassifierChain":
        """Fit on at most ``max_examples`` full documents, sampled by a hash of their ids.

        ``labels`` has ``doc_id`` and a 0/1 column per category. Null labels are treated as unknown,
        and conflicting labels resolve to 1. Duplicate ids yield one example and null ids are skipped.
        Each category uses up to ``max_terms`` of its most strongly associated terms. A category with
        no positive examples predicts probability 0, and one with only positives predicts 1.
        """
        sample = _sample_examples(
            documents,
            labels,
            categories,
            max_examples,
            DeterministicRandom(seed, "doc_id"),
        )
        with temporary_table(documents.sparkSession, sample) as examples:
            terms_by_category = _select_terms(examples, len(categories), max_terms)
            terms = sorted(set().union(*terms_by_category))
            features, label_matrix, fold_ids = _collect_training_data(
                examples, terms, len(categories), folds
            )

        classifiers = []
        chain_features = np.ones((len(label_matrix), 1))
        for category, category_terms, targets in zip(
            categories, terms_by_category, label_matrix.T
        ):
            term_mask = np.array([term in category_terms for term in terms], bool)
            classifiers.append(
                CategoryClassifier(
                    category,
                    _fit_category_classifier(
                        features, chain_features, targets, term_mask
                    ),
                )
            )
            if len(classifiers) < len(categories):
                oof_probs = np.zeros(len(label_matrix))
                for held_out in (fold_ids == fold for fold in range(folds)):
                    weights = _fit_category_classifier(
                        features,
                        chain_features,
                        np.where(held_out, np.nan, targets),
                        term_mask,
                    )
                    oof_probs[held_out] = sigmoid(
                        compute_logits(features, chain_features, weights)
                    )[held_out]
                chain_features = np.insert(chain_features, -1, oof_probs, axis=1)
        return cls(classifiers, terms)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``<category>_probability`` column for each category.

        Null text is scored as an empty string. Texts are never truncated, and rows are scored
        independently, even with null or duplicate ids. Existing columns are preserved unless an
        output column has the same name. Empty input returns an empty result.
        """
        probabilities = self._probabilities(documents)
        names = (f"{classifier.category}_probability" for classifier in self.links)
        return documents.withColumns(
            {name: probabilities[i] for i, name in enumerate(names)}
        )

    def drop(
        self, documents: DataFrame, category: str, threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows whose probability for ``category`` is below ``threshold``, unchanged."""
        category_index = [classifier.category for classifier in self.links].index(
            category
        )
        return documents.filter(
            self._probabilities(documents)[category_index] < threshold
        )

    def _probabilities(self, documents: DataFrame) -> Column:
        return make_batched_udf(documents.sparkSession, self._predict, "array<double>")(
            sanitize_text()
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        features = extract_term_features(texts, pa.array(self.terms, pa.large_binary()))
        probs = np.ones((len(texts), 1))
        for classifier in self.links:
            probs = np.insert(
                probs,
                -1,
                sigmoid(compute_logits(features, probs, classifier.weights)),
                axis=1,
            )
        rows = np.repeat(np.arange(len(texts)), len(self.links))
        return to_list_array(rows, probs[:, :-1].ravel(), len(texts))


def _sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
    rng: DeterministicRandom,
) -> DataFrame:
    """Sample labelled documents, returning ``doc_id``, ``labels`` and ``text``."""
    label_array = F.array(
        *(F.max(col(name).cast("boolean").cast("double")) for name in categories)
    )
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(label_array.alias("labels"))
        .filter(array_max("labels").isNotNull())
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(rng.unit("sample"), "doc_id")
        .limit(max_examples)
    )
    return (
        documents.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "labels")
        .agg(F.min("text").alias("text"))
    )


def _select_terms(
    examples: DataFrame, n_categories: int, max_terms: int
) -> list[set[bytes]]:
    """Select the most informative terms for each category, ranked by G-statistic."""
    conditions = [
        col("labels")[i] == label for i in range(n_categories) for label in (0, 1)
    ]
    label_counts = F.array(*map(count_if, conditions)).alias("tally")
    totals = examples.agg(label_counts).first()[0]
    terms = make_batched_udf(examples.sparkSession, distinct_terms, "array<binary>")(
        "text"
    )
    term_counts = (
        examples.withColumn("term", explode_outer(terms))
        .groupBy("term")
        .agg(label_counts)
    )

    def compute_gain(offset: int) -> Column:
        # Use twice the usual BIC penalty because each term is one of many candidates tested.
        penalty = 2 * math.log(max(sum(totals[offset : offset + 2]), 2))
        with_term = col("tally")[offset], col("tally")[offset + 1]
        return _g_statistic(with_term, totals[offset : offset + 2]) - penalty

    scored = term_counts.select(
        "term", F.array(*map(compute_gain, range(0, len(conditions), 2))).alias("gain")
    )
    with temporary_table(
        examples.sparkSession, scored.filter(array_max("gain") > 0)
    ) as candidates:
        gains = (col("gain")[category] for category in range(n_categories))
        rankings = (
            candidates.dropna().filter(gain > 0).orderBy(gain.desc(), "term")
            for gain in gains
        )
        return [
            {bytes(row.term) for row in ranked.take(max_terms)} for ranked in rankings
        ]


def _g_statistic(with_term: Sequence[Column], totals: Sequence[int]) -> Column:
    """Compute the likelihood-ratio (G-test) statistic between term presence and a label."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * log(greatest(count, lit(1))) for count in counts)

    without_term = [total - count for total, count in zip(totals, with_term)]
    marginal_sum = sum_xlogx(sum(with_term), sum(without_term), *map(lit, totals))
    return 2 * (sum_xlogx(*with_term, *without_term, lit(sum(totals))) - marginal_sum)


def _collect_training_data(
    examples: DataFrame, terms: Sequence[bytes], n_categories: int, folds: int
) -> tuple[SparseFeatures, np.ndarray, np.ndarray]:
    """Collect features, labels and fold ids to the driver. Duplicate texts share a fold."""

    def vectorize(texts: pa.Array) -> pa.Array:
        rows, columns, values = extract_term_features(
            texts, pa.array(terms, pa.large_binary())
        )
        lists = [
            to_list_array(rows, array, len(texts))
            for array in (columns, values.astype(np.float32))
        ]
        return pa.StructArray.from_arrays(lists, ["columns", "values"])

    schema = "struct<columns: array<int>, values: array<float>>"
    features = make_batched_udf(examples.sparkSession, vectorize, schema)("text").alias(
        "cells"
    )
    fold = pmod(F.hash("text"), lit(folds)).alias("fold")
    table = (
        examples.select("doc_id", features, "labels", fold)
        .toArrow()
        .sort_by("doc_id")
        .flatten()
    )
    _, columns, values, labels, fold_ids = (
        column.combine_chunks() for column in table.columns
    )
    coo_arrays = (
        columns.value_parent_indices(),
        columns.flatten().cast(pa.int64()),
        values.flatten(),
    )
    label_matrix = (
        labels.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_categories)
    )
    return (
        SparseFeatures(*(array.to_numpy() for array in coo_arrays)),
        label_matrix,
        fold_ids.to_numpy(),
    )


def _fit_category_classifier(
    features: SparseFeatures,
    chain_features: np.ndarray,
    labels: np.ndarray,
    term_mask: np.ndarray,
) -> np.ndarray:
    """Fit one category's weights on the examples whose label is not NaN.

    Terms with a larger absolute log odds ratio in those examples are regularized less (Wang and
    Manning, "Baselines and bigrams", ACL 2012).
    """
    n_features = len(term_mask) + LENGTH_FEATURES + chain_features.shape[1]
    negative, positive = labels == 0, labels == 1
    if not (negative.any() and positive.any()):
        return np.append(
            np.zeros(n_features - 1), math.inf if positive.any() else -math.inf
        )

    def log_rates(class_mask: np.ndarray) -> np.ndarray:
        doc_counts = np.bincount(
            features.columns, class_mask[features.rows], n_features
        )[: len(term_mask)]
        return np.log((doc_counts + 0.5) / (class_mask.sum() + 1))

    scale = np.full(n_features, _BASE_PRIOR_SCALE)
    scale[: len(term_mask)] = (
        term_mask
        * _TERM_PRIOR_SCALE
        * np.abs(log_rates(positive) - log_rates(negative))
    )
    return fit_logistic(features, chain_features, labels, scale)
