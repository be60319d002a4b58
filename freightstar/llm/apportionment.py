"""Distributed proportional allocation: capped weighted shares and Sainte-Laguë apportionment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, floor, least, lit, sequence

from freightstar.llm.frames import get_shuffle_partitions, add_exclusive_prefix_sums

_SEATS_PER_ROW = 4096


def allocate_capped_shares(parties_df: DataFrame, total: float) -> DataFrame:
    """Add each ``party``'s ``share`` of ``total``, proportional to ``weight`` and at most ``cap``.

    Uses water-filling: the excess from capped parties is redistributed by weight until no share
    exceeds its cap. Parties saturate in order of cap / weight. Capping the next party raises the
    level (share per unit of weight) only if that party would exceed its cap, so the final level
    is the maximum over all candidate levels.
    """
    weight, cap = col("weight"), col("cap")
    weighted_df = parties_df.filter(weight > 0)
    cumulative_df = add_exclusive_prefix_sums(
        weighted_df, [(cap / weight).desc(), "party"], caps=cap, weights=weight
    )
    total_cap = weighted_df.agg(F.sum(cap)).first()[0] or 0.0
    uncapped_total = total - (total_cap - col("caps") - cap)
    level = (
        cumulative_df.agg(F.max(uncapped_total / (col("weights") + weight))).first()[0]
        or 0.0
    )
    return parties_df.withColumn("share", least(cap, weight * level))


def allocate_sainte_lague(parties_df: DataFrame, num_seats: int) -> DataFrame:
    """Allocate seats to the highest quotients of each ``party``'s ``share`` over 1, 3, 5, etc.

    Returns one row per seat with ``party``, ``seat`` (index within the party) and ``turn`` (global
    allocation order), both zero-based. Ties go to the lower party number. The first n turns form
    an apportionment of n seats, so any contiguous range of turns is approximately proportional.
    """
    eligible_df = parties_df.filter(col("share") > 0).select("party", "share")
    num_parties, total_share = eligible_df.agg(count("*"), F.sum("share")).first()
    # Each party loses under half a seat to rounding, so this scale yields enough candidates.
    last = floor(
        col("share") * ((num_seats + num_parties / 2) / (total_share or 1.0)) + 0.5
    )
    first = col("first")
    candidates_df = (
        eligible_df.withColumn(
            "first", explode(sequence(lit(0), last, lit(_SEATS_PER_ROW)))
        )
        .repartition(get_shuffle_partitions(parties_df.sparkSession), "party", first)
        .withColumn(
            "seat", explode(sequence(first, least(first + _SEATS_PER_ROW - 1, last)))
        )
        .select(
            "party", "seat", (col("share") / (2 * col("seat") + 1)).alias("quotient")
        )
    )
    ranked_df = add_exclusive_prefix_sums(
        candidates_df, [desc("quotient"), "party", "seat"], turn=lit(1)
    )
    return ranked_df.filter(col("turn") < num_seats).select("party", "seat", "turn")
