"""Inject the defects that cleaning should repair. The same seed always affects the same rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_sub, lit, when

from freightstar.functions.draws import DeterministicRandom
from freightstar.rules import DEFAULT_SEED, REGION_SPELLINGS


def inject_nulls(df: DataFrame, columns: Sequence[str], condition: Column) -> DataFrame:
    """Set ``columns`` to null in rows matching ``condition``."""
    return df.withColumns({name: when(~condition, col(name)) for name in columns})


def inject_date_inversions(
    df: DataFrame, start_col: str, end_col: str, condition: Column, days: int = 2
) -> DataFrame:
    """Set the end date ``days`` before the start date in matching rows with a non-null start."""
    return df.withColumn(
        end_col, coalesce(when(condition, date_sub(start_col, days)), end_col)
    )


def inject_spelling_variants(
    df: DataFrame,
    column: str,
    variants: Mapping[str, Sequence[str]],
    rng: DeterministicRandom,
) -> DataFrame:
    """Replace each label in ``variants`` with one of its spellings, sampled uniformly."""
    variant_exprs = (
        when(col(column) == label, rng.choice(f"{column} spelling", spellings))
        for label, spellings in variants.items()
    )
    return df.withColumn(column, coalesce(*variant_exprs, column))


def inject_duplicates(df: DataFrame, key: str, count: int) -> DataFrame:
    """Duplicate the ``count`` rows with the lowest keys. ``copy_no`` is 2 on the duplicates."""
    duplicates_df = df.orderBy(key).limit(count).withColumn("copy_no", lit(2))
    return df.withColumn("copy_no", lit(1)).unionByName(duplicates_df)


def corrupt_customers(
    customers: DataFrame, seed: int = DEFAULT_SEED, num_duplicates: int = 10
) -> DataFrame:
    """Inject region spelling variants and duplicate the customers with the lowest IDs."""
    with_variants_df = inject_spelling_variants(
        customers, "region", REGION_SPELLINGS, DeterministicRandom(seed, "customer_id")
    )
    return inject_duplicates(with_variants_df, "customer_id", num_duplicates)


def corrupt_shipments(
    shipments: DataFrame,
    seed: int = DEFAULT_SEED,
    null_rate: float = 0.05,
    inversion_rate: float = 0.03,
) -> DataFrame:
    """Null out or invert the dates of sampled shipments, recording the type in ``defect``."""
    rng = DeterministicRandom(seed, "shipment_id")
    defect = col("defect")
    can_invert = col("ship_date").isNotNull()
    labeled_df = shipments.withColumn(
        "defect",
        when(rng.chance("blank", null_rate), "blank")
        .when(can_invert & rng.chance("inverted", inversion_rate), "inverted")
        .otherwise("none"),
    )
    with_nulls_df = inject_nulls(
        labeled_df, ["ship_date", "delivery_date"], defect == "blank"
    )
    return inject_date_inversions(
        with_nulls_df, "ship_date", "delivery_date", defect == "inverted"
    )
