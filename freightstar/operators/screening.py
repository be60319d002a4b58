"""Row-level validation that splits rows into accepted and rejected, with rejection reasons."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from freightstar.sources.scratch import materialize


@dataclass(frozen=True)
class Screening:
    """A DataFrame and its validation rules, keyed by rejection reason.

    A rule that evaluates to null fails. Every row is either accepted or rejected. Columns with a
    leading underscore are helper columns for the rules and are dropped from the results.
    """

    rows: DataFrame
    requirements: Mapping[str, Column]

    def also(self, **requirements: Column) -> "Screening":
        """Return a copy with additional rules, which are evaluated last."""
        return Screening(self.rows, {**self.requirements, **requirements})

    def judged(self) -> DataFrame:
        """Return all rows, with the first failed rule in ``reason``, or null if all rules pass."""
        failure_reasons = (
            when(~coalesce(condition, lit(False)), reason)
            for reason, condition in self.requirements.items()
        )
        return _drop_helper_columns(
            self.rows.withColumn("reason", coalesce(*failure_reasons))
        )

    def accepted(self) -> DataFrame:
        """Return the rows that pass all rules, using plain filters to allow predicate pushdown."""
        return _drop_helper_columns(
            self.rows.filter(reduce(and_, self.requirements.values()))
        )

    def rejected(self) -> DataFrame:
        """Return the rows that fail any rule, with their ``reason``."""
        return self.judged().filter(col("reason").isNotNull())

    def split(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Return ``columns`` of the accepted and rejected rows, computing the input only once.

        Each result scans its own scratch files.
        """
        validated = self.judged().select(
            *columns, "reason", isnull("reason").alias("accepted")
        )
        materialized = materialize(validated, "accepted", compact=True)
        accepted = materialized.filter("accepted")
        rejected = materialized.filter("NOT accepted")
        return accepted.select(*columns), rejected.select(*columns, "reason")


def _drop_helper_columns(df: DataFrame) -> DataFrame:
    return df.drop(*(name for name in df.columns if name.startswith("_")))
