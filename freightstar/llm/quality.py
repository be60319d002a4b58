"""Quality filtering with count-based rejection rules, followed by a likelihood ratio score.

The ratio compares two multinomials over hashed unigrams and bigrams, one fitted on trusted text and
one on the raw corpus. See Xie et al., "Data selection for language models via importance
resampling" (NeurIPS 2023). Fitting shuffles one row per bucket per task, and scoring needs no
shuffle. Uses only the DataFrame API.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from freightstar.functions import let
from freightstar.llm.text import WORD_PATTERN, sanitize_text, words

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 3
_SMOOTHING = 10

# Store log ratios as fixed-point integers so that sums are exact regardless of summation order.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log-likelihood ratios of trusted text to raw text, one per hash bucket."""

    log_ratios: list[int] = field(repr=False)

    @classmethod
    def fit(
        cls, raw_df: DataFrame, trusted_df: DataFrame, num_buckets: int = 65_536
    ) -> "LikelihoodRatio":
        """Fit the model on unigram and bigram counts from the ``text`` column of both inputs.

        Raw counts are scaled to the size of the trusted text, and the same additive smoothing is
        applied to both. Rare buckets therefore have a log ratio near 0, and all log ratios are
        exactly 0 if there is no trusted text.
        """
        raw_counts, trusted_counts = (
            _count_buckets(df, num_buckets) for df in (raw_df, trusted_df)
        )
        scale = sum(trusted_counts.values()) / max(sum(raw_counts.values()), 1)

        def compute_log_ratio(bucket: int) -> int:
            observed = trusted_counts.get(bucket, 0)
            expected = scale * raw_counts.get(bucket, 0)
            return round(
                _FIXED_POINT_SCALE
                * math.log((observed + _SMOOTHING) / (expected + _SMOOTHING))
            )

        return cls([compute_log_ratio(bucket) for bucket in range(num_buckets)])

    def score(self, hashes: Column) -> Column:
        """Return a text's mean log ratio in nats from each word's ``hash``, or 0 with no words."""
        log_ratios = from_json(lit(json.dumps(self.log_ratios)), "array<long>")

        def score_ngrams(word_hash: Column, index: Column) -> Column:
            unigram_bucket, bigram_bucket = _ngram_buckets(
                word_hash, get(hashes, index + 1), len(self.log_ratios)
            )
            return get(log_ratios, unigram_bucket) + coalesce(
                get(log_ratios, bigram_bucket), lit(0)
            )

        ngram_scores = transform(hashes, score_ngrams)
        total = aggregate(ngram_scores, lit(0).cast("long"), lambda acc, x: acc + x)
        return total / greatest(2 * size(hashes) - 1, lit(1)) / _FIXED_POINT_SCALE


def score_quality(
    documents_df: DataFrame,
    model: LikelihoodRatio,
    *,
    threshold: float = -0.1,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics, a ``score`` and pass/fail flags to every document.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and ``n_repeat_words``
    (words covered by a repeated trigram). ``base_failed`` means fewer than ``min_words`` words, or
    more than ``max_repeat_percent`` of them repeated. A document is ``kept`` if it passes these
    rules and scores at least ``threshold``. Most of a raw corpus is as good as the trusted text and
    scores around 0, so the default threshold is negative.

    A null text has no words and fails. Texts are never truncated, and rows are scored
    independently, even with null or duplicate ids. Input columns are preserved unless an output
    column has the same name. Empty input produces an empty result.
    """
    text = sanitize_text()

    def compute_metrics(word_array: Column, hashes: Column) -> Column:
        counts = {
            "n_words": size(word_array),
            "word_chars": length(array_join(word_array, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(word_array, hashes),
        }
        fields = (count.cast("long").alias(name) for name, count in counts.items())
        return struct(*fields, model.score(hashes).alias("score"))

    def hash_and_compute_metrics(word_array: Column) -> Column:
        hashes = transform(word_array, lambda word: F.hash(word))
        return let(
            hashes, lambda bound_hashes: compute_metrics(word_array, bound_hashes)
        )

    # Unlike a regular column, a generator expression is not re-evaluated for each use or filter.
    metrics = inline(transform(array(words(text)), hash_and_compute_metrics))
    metrics_df = documents_df.drop(*documents_df.select(metrics).columns).select(
        "*", metrics
    )
    n_words = col("n_words")
    fails_base_rules = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    passes_filter = ~fails_base_rules & (col("score") >= threshold)
    return metrics_df.withColumns(
        {"base_failed": fails_base_rules, "kept": passes_filter}
    )


def _count_buckets(documents_df: DataFrame, num_buckets: int) -> dict[int, int]:
    bigrams = arrays_zip("words", F.slice("words", 2, size("words")))
    next_hash = when(col("next").isNotNull(), F.hash("next"))
    counts_df = (
        documents_df.select(words(sanitize_text()).alias("words"))
        .select(inline(bigrams).alias("word", "next"))
        .select(
            explode(
                array(*_ngram_buckets(F.hash("word"), next_hash, num_buckets))
            ).alias("bucket")
        )
        .groupBy("bucket")
        .count()
    )
    return dict(counts_df.dropna().collect())


def _ngram_buckets(
    word_hash: Column, next_hash: Column, num_buckets: int
) -> tuple[Column, Column]:
    """Return a word's unigram and bigram buckets. The bigram bucket is null for the last word."""
    bigram_hash = when(next_hash.isNotNull(), F.hash(word_hash, next_hash))
    return pmod(word_hash, lit(num_buckets)), pmod(bigram_hash, lit(num_buckets))


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        lines, lambda bound_lines: size(bound_lines) - size(array_distinct(bound_lines))
    )


def _count_repeated_words(word_array: Column, hashes: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    N-grams are first sorted as longs that pack a hash and a position. Only those with duplicate
    hashes are then sorted by their actual words.
    """
    offsets = range(_REPEAT_WINDOW)

    def pack_ngram(_: Column, index: Column) -> Column:
        ngram_hash = F.hash(*(get(hashes, index + offset) for offset in offsets))
        return shiftleft(ngram_hash.cast("long"), 32).bitwiseOR(index)

    def unpack_ngram(packed: Column) -> Column:
        index = packed.bitwiseAND(2**32 - 1).cast("int")
        ngram_text = array_join(F.slice(word_array, index + 1, _REPEAT_WINDOW), " ")
        return struct(ngram_text.alias("words"), index.alias("at"))

    start_hashes = F.slice(
        hashes, 1, greatest(size(hashes) - _REPEAT_WINDOW + 1, lit(0))
    )
    candidates = _filter_to_duplicates(
        transform(start_hashes, pack_ngram), lambda packed: shiftright(packed, 32)
    )
    start_indices = _filter_to_duplicates(
        transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )["at"]
    covered_indices = transform(
        start_indices, lambda index: sequence(index, index + _REPEAT_WINDOW - 1)
    )
    return size(array_distinct(flatten(covered_indices)))


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate key. Items must sort by their key first."""

    def filter_sorted(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, has_duplicate_key)

    return let(sort_array(items), filter_sorted)
