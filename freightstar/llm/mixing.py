"""Mix sources according to target weights, in blocks with a fixed word count.

Each source's documents are concatenated in a seeded random order and treated as a circular
sequence. Sainte-Laguë apportionment allocates the output blocks to sources one at a time.
Consecutive blocks form a shard, so every shard has an integer quota per source that is close to its
target share. A source fills its quota with consecutive blocks from a seeded offset, wrapping into
another epoch if it is upsampled. No word is sampled twice before all of its source's words are
sampled once, and at most two documents per source are partially sampled.

Uses only the DataFrame API, and collects only scalars to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    nanvl,
    nullifzero,
    regexp_count,
    regexp_extract_all,
    sequence,
    when,
    zeroifnull,
)

from freightstar.functions.draws import DeterministicRandom
from freightstar.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from freightstar.llm.frames import (
    ROW_KEY,
    fetch_rows,
    null_safe_skew_join,
    row_key_columns,
    add_exclusive_prefix_sums,
)
from freightstar.llm.text import WHITESPACE_PATTERN, WORD_PATTERN, sanitize_text
from freightstar.operators.joins import lookup
from freightstar.sources.scratch import materialize

_MAX_BLOCK_WORDS = 2048


def assign_cyclic_weights(
    documents_df: DataFrame, pattern: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` in code point order, null last."""
    sources_df = documents_df.select(col("source").cast("string")).distinct()
    numbered_df = add_exclusive_prefix_sums(
        sources_df, [asc_nulls_last("source")], number=lit(1)
    )
    weight = get(lit(list(pattern)), (col("number") % len(pattern)).cast("int"))
    return numbered_df.select("source", weight.alias("weight"))


class SourceMix:
    """A sample of ``total`` times the corpus word count, weighted by source.

    ``weights`` has ``source`` and ``weight`` columns. A source's target is capped at
    ``max_repeats`` times its size, and its sampled word count is within about one block of that
    target. Unless ``block_words`` is set, blocks have up to 2,048 words, or fewer if a target would
    span only a few blocks. The result is deterministic for the same rows and ``seed``.

    Null is treated as a regular source. Sources without a positive weight are not sampled. Null or
    blank texts have size 0 and are never sampled. Long documents span several blocks. Duplicate
    rows and rows with null or duplicate ids count as separate documents. Other columns are ignored,
    and empty input produces an empty mix.

    Attributes:
        quotas: The number of ``blocks`` per ``source`` and ``shard``.
        spans: The word spans per ``shard`` and ``block``: ``doc_id``, ``first_word``, ``n_words``.
    """

    def __init__(
        self,
        documents_df: DataFrame,
        weights: DataFrame,
        *,
        total: float = 1.0,
        max_repeats: float = 1.0,
        block_words: int | None = None,
        shard_blocks: int = 4096,
        seed: int = 0,
    ) -> None:
        self._documents = documents_df
        word_count = (
            regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long").alias("size")
        )
        source = col("source").cast("string")
        doc_sizes_df = materialize(
            documents_df.select(
                "doc_id", *row_key_columns("source"), source, word_count
            )
        )
        sources_df = materialize(
            _compute_source_targets(doc_sizes_df, weights, total, max_repeats)
        )

        share = col("share")
        total_words, min_target, num_rows = (
            sources_df.agg(F.sum(share), F.min(nullifzero(share)), F.sum("rows"))
            .fillna(0)
            .first()
        )
        self.block_words = block_words or _choose_block_size(
            total_words, min_target, num_rows
        )
        blocks_df = allocate_sainte_lague(
            sources_df, round(total_words / self.block_words)
        )
        blocks_df = blocks_df.withColumn("shard", floor(col("turn") / shard_blocks))
        quotas_df = blocks_df.groupBy("shard", "party").agg(count("*").alias("blocks"))
        self.quotas = lookup(quotas_df, sources_df, "party").select(
            "shard", "source", "blocks"
        )

        sort_keys = [
            "source",
            DeterministicRandom(seed, *ROW_KEY).unit("order"),
            *ROW_KEY,
        ]
        offsets_df = add_exclusive_prefix_sums(
            doc_sizes_df, sort_keys, number=lit(1), start=col("size")
        )
        self._placed = null_safe_skew_join(offsets_df, sources_df, "source")
        self._spans = _select_blocks(
            self._placed, blocks_df, self.block_words, max_repeats, seed
        )
        self.spans = self._spans.select(
            "shard",
            col("turn").alias("block"),
            "source",
            "doc_id",
            "first_word",
            "n_words",
        )

    def summary(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, ``target`` and words ``taken``."""
        sampled_counts_df = self._spans.groupBy("number").agg(
            F.sum("n_words").alias("taken")
        )
        return self._placed.join(sampled_counts_df, "number", "left").select(
            "doc_id",
            "size",
            "source_size",
            col("share").alias("target"),
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the input rows, once for each time they are sampled.

        A partially sampled document has its ``text`` trimmed to the sampled words, and its
        ``n_chars`` recomputed if that column exists.
        """
        first_word = col("first_word")
        n_words = col("n_words")
        samples_df = self._spans.groupBy("number", "lap", "size", *ROW_KEY).agg(
            F.min(first_word).alias("first_word"), F.sum(n_words).alias("n_words")
        )
        words_with_whitespace = regexp_extract_all(
            sanitize_text("row.text"), lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        trimmed_text = array_join(
            F.slice(words_with_whitespace, first_word + 1, n_words), ""
        )
        trimmed_row = col("row").withField("text", trimmed_text)
        if n_chars_type := dict(self._documents.dtypes).get("n_chars"):
            trimmed_row = trimmed_row.withField(
                "n_chars", length(trimmed_text).cast(n_chars_type)
            )
        row = when(n_words < col("size"), trimmed_row).otherwise(col("row"))
        return fetch_rows(self._documents, samples_df, "source").select(
            inline(array(row))
        )


def _compute_source_targets(
    doc_sizes_df: DataFrame, weights: DataFrame, total: float, max_repeats: float
) -> DataFrame:
    """Compute each source's index (``party``), size, start offset and word target (``share``)."""
    aggregations = F.sum("size").alias("source_size"), count("*").alias("rows")
    source_sizes_df = doc_sizes_df.groupBy("source").agg(*aggregations)
    source_weights_df = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources_df = add_exclusive_prefix_sums(
        null_safe_skew_join(source_sizes_df, source_weights_df, "source", "left"),
        ["source"],
        party=lit(1),
        source_start=col("source_size"),
    ).withColumns(
        {
            "weight": greatest(nanvl("weight", lit(0.0)), lit(0.0)),
            "cap": col("source_size") * float(max_repeats),
        }
    )
    return allocate_capped_shares(
        materialize(sources_df),
        total * (doc_sizes_df.agg(F.sum("size")).first()[0] or 0),
    )


def _choose_block_size(total_words: float, min_target: float, num_rows: int) -> int:
    """Use 1/128 of the smallest target, unless blocks would then far outnumber documents."""
    return int(
        min(
            max(min_target / 128, total_words / (8 * num_rows + 10_000), 1),
            _MAX_BLOCK_WORDS,
        )
    )


def _select_blocks(
    offsets_df: DataFrame,
    blocks_df: DataFrame,
    block_words: int,
    max_repeats: float,
    seed: int,
) -> DataFrame:
    """Split documents at block boundaries in every epoch, and keep only the allocated blocks."""
    source_size = col("source_size")
    doc_start = col("begin")
    block_index = col("seat")
    first_block = DeterministicRandom(seed, "source").integer(
        "first block", 0, ceil(source_size / block_words) - 1
    )
    relative_offset = col("start") - col("source_start") - first_block * block_words
    clipped_start = greatest(doc_start, lit(0))
    clipped_end = least(doc_start + col("size"), floor("cap"))
    overlapping_blocks = sequence(
        floor(clipped_start / block_words), floor((clipped_end - 1) / block_words)
    )
    span_bounds = greatest(clipped_start, block_index * block_words), least(
        clipped_end, (block_index + 1) * block_words
    )
    spans_df = (
        offsets_df.withColumn(
            "lap", explode(sequence(lit(0), lit(math.ceil(max_repeats))))
        )
        .withColumn("begin", relative_offset + col("lap") * source_size)
        .filter(clipped_start < clipped_end)
        .withColumn("seat", explode(overlapping_blocks))
        .withColumns(
            {
                "first_word": span_bounds[0] - doc_start,
                "n_words": span_bounds[1] - span_bounds[0],
            }
        )
    )
    return lookup(spans_df, blocks_df, ["party", "seat"])
