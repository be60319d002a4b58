"""Settings that built-in queries and commands read from the Spark session.

Set them with ``--conf``, ``spark.conf.set`` or the corresponding CLI options.
"""

from datetime import date

from pyspark.sql import SparkSession

from freightstar.rules import DEFAULT_RULES, REPORT_DATE, Rules

# A JSON object of ``Rules`` field overrides, with dates as yyyy-MM-dd.
RULES_KEY = "spark.freightstar.rules"
# The as-of date (yyyy-MM-dd) for stock position and backlog reports.
REPORT_DATE_KEY = "spark.freightstar.reportDate"
# Comma-separated tokens that represent a missing number or date in CSV input.
MISSING_TOKENS_KEY = "spark.freightstar.missingTokens"

_DEFAULT_MISSING_TOKENS = "NA,N/A,n/a,#N/A,NULL,null,NaN,nan,None"


class RulesConflictError(ValueError):
    """Raised when the requested rules differ from those used to build the stored data."""


def get_session_rules(spark: SparkSession, base: Rules = DEFAULT_RULES) -> Rules:
    """Return the base rules with the session's overrides applied."""
    return base.updated(spark.conf.get(RULES_KEY, "{}"))


def resolve_rules(
    spark: SparkSession, explicit: Rules | None, stored: Rules | None
) -> Rules:
    """Return the explicit rules or else the session's, raising if they differ from ``stored``."""
    requested = explicit or get_session_rules(spark, stored or DEFAULT_RULES)
    if stored and requested != stored:
        conflicts = ", ".join(
            name
            for name in vars(requested)
            if vars(requested)[name] != vars(stored)[name]
        )
        raise RulesConflictError(
            f"the stored rows were made with other {conflicts}; restate them first"
        )
    return requested


def report_date(spark: SparkSession) -> date:
    """Return the session's report date."""
    return date.fromisoformat(spark.conf.get(REPORT_DATE_KEY, REPORT_DATE.isoformat()))


def missing_tokens(spark: SparkSession) -> list[str]:
    """Return the session's missing-value tokens."""
    return [
        token
        for token in spark.conf.get(MISSING_TOKENS_KEY, _DEFAULT_MISSING_TOKENS).split(
            ","
        )
        if token
    ]
