"""Frequency-based label normalization that needs no reference dictionary.

Each label is normalized to a key in three steps, and the most frequent label per key is canonical:

1. *formatting*: case, accents, punctuation and whitespace are ignored (``U.S.A.``, ``usa``);
2. *remark*: an annotation after a comma or in parentheses is ignored if the text before it is a
   much more frequent label (``Acme Freight, night service``);
3. *typo*: a key is merged into a much more frequent key at edit distance 1 (``Austrlia``).

Keys at edit distance 1 share a wildcard pattern, which is used as the join key. A long key would
generate too many long patterns, so it is joined on its prefix and suffix instead: a single edit
leaves at least one of the two halves unchanged.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    max_by,
    min_by,
    regexp_extract,
    reverse,
    right,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from freightstar.functions.text import fold
from freightstar.operators.combine import union_tables
from freightstar.sources.scratch import materialize
from freightstar.sources.tables import Tables

# The (table, column) pairs that share a vocabulary, by label kind.
LABEL_COLUMNS: Mapping[str, Sequence[tuple[str, str]]] = {
    "country": (("customers", "country"), ("suppliers", "country")),
    "carrier": (("shipments", "carrier"),),
    "category": (("products", "category"),),
}

# Key length at which typo matching switches from wildcard patterns to prefix/suffix blocking.
_LONG_KEY_LENGTH = 64


def count_labels(raw_tables: Tables) -> DataFrame:
    """Count the occurrences of each ``label`` per ``label_kind`` in the raw tables."""
    occurrences = union_tables(
        raw_tables[table].select(
            lit(kind).alias("label_kind"), col(column).alias("label")
        )
        for kind, columns in LABEL_COLUMNS.items()
        for table, column in columns
    )
    return (
        occurrences.dropna()
        .groupBy("label_kind", "label")
        .agg(count("*").alias("row_count"))
    )


def add_canonical_labels(
    label_counts: DataFrame, min_frequency_ratio: int = 10, min_target_length: int = 5
) -> DataFrame:
    """Add each label's ``canonical_label`` and the ``match_rule`` that produced it.

    An annotated or misspelled label only maps to a label at least ``min_frequency_ratio`` times as
    frequent (the dominance threshold). A typo's target must also have at least
    ``min_target_length`` letters, since distinct short names can be one edit apart (Iran, Iraq).
    A canonical label always maps to itself.
    """
    if min_frequency_ratio < 2:
        raise ValueError("dominance must be at least 2")
    labels = materialize(label_counts.withColumn("key", fold(col("label"))))
    keys = labels.groupBy("label_kind", "key").agg(
        F.sum("row_count").alias("uses"),
        min_by("label", struct(-col("row_count"), F.length("label"), "label")).alias(
            "name"
        ),
    )
    # Exclude keys with digits from typo matching: "Line 1" and "Line 2" are distinct labels.
    alphabetic_keys = keys.filter(col("key").rlike(r"\A[\p{L}\p{M}]++\z"))
    typos = union_tables(
        matcher(alphabetic_keys, min_target_length)
        for matcher in (_match_short_typos, _match_long_typos)
    )
    links = (
        union_tables(
            [_match_annotated_labels(keys), typos.withColumn("rule", lit("typo"))]
        )
        .filter(col("target_uses") >= col("uses") * min_frequency_ratio)
        .groupBy("label_kind", "key")
        .agg(F.max(struct("target_uses", "target", "rule")).alias("best"))
        .select("label_kind", "key", "best.target", "best.rule")
    )
    canonical_labels = keys.select(
        "label_kind", col("key").alias("target"), col("name").alias("canonical_label")
    )
    canonical_rule = when(col("label") == col("canonical_label"), "canonical")
    return (
        labels.join(_resolve_transitive_links(links), ["label_kind", "key"], "left")
        .withColumn("target", coalesce("target", "key"))
        .join(canonical_labels, ["label_kind", "target"])
        .select(
            "label_kind",
            "label",
            "canonical_label",
            coalesce(canonical_rule, "rule", lit("formatting")).alias("match_rule"),
            "row_count",
        )
    )


def _match_annotated_labels(keys: DataFrame) -> DataFrame:
    base_key = fold(regexp_extract("name", r"\A([^,(]++)[,(]", 1))
    targets = keys.select(
        "label_kind", col("key").alias("target"), col("uses").alias("target_uses")
    )
    return (
        keys.select("label_kind", "key", "uses", base_key.alias("target"))
        .filter(col("target") != "")
        .join(targets, ["label_kind", "target"])
        .withColumn("rule", lit("remark"))
    )


def _match_short_typos(keys: DataFrame, min_target_length: int) -> DataFrame:
    """Match each key to the most frequent key for each of its wildcard patterns.

    A pattern replaces one letter with a wildcard, inserts a wildcard, or marks and sorts two
    adjacent letters. Keys that share a pattern differ by one substitution, deletion, insertion or
    transposition.
    """
    key, length = col("key"), F.length("key")

    def build_patterns(position: Column) -> Column:
        def splice(width: int, replacement: Column) -> Column:
            return concat(
                left(key, position), replacement, substr(key, position + 1 + width)
            )

        first, second = (substr(key, position + offset, lit(1)) for offset in (1, 2))
        sorted_pair = concat(lit("~"), least(first, second), greatest(first, second))
        return array(splice(0, lit("_")), splice(1, lit("_")), splice(2, sorted_pair))

    patterns = flatten(transform(sequence(lit(0), length), build_patterns))
    key_patterns = keys.filter(length <= _LONG_KEY_LENGTH).select(
        "label_kind", "key", "uses", explode(patterns).alias("pattern")
    )
    most_frequent_key = max_by(key, struct("uses", key)).alias("target")
    targets = (
        key_patterns.filter(length >= min_target_length)
        .groupBy("label_kind", "pattern")
        .agg(F.max("uses").alias("target_uses"), most_frequent_key)
    )
    return key_patterns.join(targets, ["label_kind", "pattern"])


def _match_long_typos(keys: DataFrame, min_target_length: int) -> DataFrame:
    """Match each key to more frequent keys at edit distance 1, blocking on prefix and suffix."""
    key = col("key")
    target = col("target")
    length = F.length("key")
    # Size the prefix and suffix for the shorter key of a pair, with a gap for a transposition.
    sizes = [floor((length - gap) / 2) for gap in (1, 2)]
    half_hashes = array(
        *(xxhash64(slice_fn(key, size)) for slice_fn in (left, right) for size in sizes)
    )
    hashed_keys = keys.filter(length >= _LONG_KEY_LENGTH).select(
        "label_kind", explode(array_distinct(half_hashes)).alias("half"), "key", "uses"
    )
    targets = hashed_keys.filter(length >= min_target_length).withColumnsRenamed(
        {"key": "target", "uses": "target_uses"}
    )
    candidate_pairs = hashed_keys.join(targets, ["label_kind", "half"]).filter(
        "target_uses > uses"
    )

    char_pairs = zip_with(split(key, ""), split(target, ""), lambda x, y: array(x, y))
    indexed_pairs = transform(
        char_pairs, lambda pair, i: struct(i.alias("at"), pair.alias("pair"))
    )
    mismatches = F.filter(
        indexed_pairs, lambda x: ~x["pair"][0].eqNullSafe(x["pair"][1])
    )
    first = get(mismatches, 0)
    second = get(mismatches, 1)
    is_transposition = (
        (F.size(mismatches) == 2)
        & (second["at"] == first["at"] + 1)
        & (second["pair"] == reverse(first["pair"]))
    )
    return candidate_pairs.filter((levenshtein(key, target, 1) == 1) | is_transposition)


def _resolve_transitive_links(links: DataFrame) -> DataFrame:
    """Resolve link chains to their final target. Frequency rises per hop, so there are no cycles."""
    while True:
        links = materialize(links)
        next_hops = links.select(
            "label_kind", col("key").alias("target"), col("target").alias("further")
        )
        joined = links.join(next_hops, ["label_kind", "target"], "left")
        if joined.filter(col("further").isNotNull()).isEmpty():
            return links
        links = joined.withColumn("target", coalesce("further", "target")).drop(
            "further"
        )
