"""Business rules shared by the cleaning, loading and reporting jobs."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

NORTH_AMERICA = "North America"
APAC = "APAC"

# The two sales regions, and the spellings that source systems use for each.
REGION_SPELLINGS = {
    NORTH_AMERICA: ("North America", "NA", "north america"),
    APAC: ("APAC", "Asia Pacific", "apac"),
}

# Default as-of date for stock reports.
REPORT_DATE = date(2024, 12, 31)

DEFAULT_SEED = 42


@dataclass(frozen=True)
class Rules:
    """Configurable business rules.

    Attributes:
        north_american_countries: Exact country names in North America. All others map to APAC.
        delivery_targets: Maximum days in transit for an on-time delivery, per customer region.
        days_to_ship: Assumed days from order to shipping when the ship date is missing.
        days_to_deliver: Assumed days in transit when the delivery date is missing.
        days_if_inverted: Assumed days in transit when the delivery date precedes the ship date.
        calendar_start: First day of the warehouse calendar.
        calendar_end: Last day of the warehouse calendar. Facts dated outside the calendar are
            rejected, so its length bounds the size of any group with one row per day.
    """

    north_american_countries: tuple[str, ...] = ("Canada", "USA")
    delivery_targets: Mapping[str, int] = field(
        default_factory=lambda: {NORTH_AMERICA: 7, APAC: 12}
    )
    days_to_ship: int = 2
    days_to_deliver: int = 5
    days_if_inverted: int = 3
    calendar_start: date = date(2019, 1, 1)
    calendar_end: date = date(2025, 12, 31)

    def __post_init__(self) -> None:
        if self.calendar_start > self.calendar_end:
            raise ValueError("calendar_start must not be after calendar_end")

    def to_json(self) -> str:
        """Serialize the rules to the JSON format accepted by ``updated``."""
        fields = {**vars(self), "delivery_targets": dict(self.delivery_targets)}
        return json.dumps(fields, default=str)

    def updated(self, overrides_json: str) -> Self:
        """Return a copy of the rules with fields overridden by a JSON object."""
        parsers = {
            "north_american_countries": tuple,
            "calendar_start": date.fromisoformat,
            "calendar_end": date.fromisoformat,
        }
        overrides = json.loads(overrides_json)
        overrides |= {
            name: parse(overrides[name])
            for name, parse in parsers.items()
            if name in overrides
        }
        return replace(self, **overrides)

    def region_of(self, country: Column) -> Column:
        """Map a country to its sales region. Never null: a missing country maps to APAC."""
        return when(
            country.isin(*self.north_american_countries), NORTH_AMERICA
        ).otherwise(APAC)

    def delivery_target(self, region: Column) -> Column:
        """Return a region's maximum days in transit, or null if it has no target."""
        return coalesce(
            *(
                when(region == name, days)
                for name, days in self.delivery_targets.items()
            )
        )

    def on_time_flag(self, delivery_days: Column, region: Column) -> Column:
        """Return 1 if a delivery met its region's target, or 0 if late or unknown."""
        return when(delivery_days <= self.delivery_target(region), 1).otherwise(0)

    def in_calendar(self, day: Column) -> Column:
        """Return whether a date is within the calendar range, or null for a null date."""
        return day.between(lit(self.calendar_start), lit(self.calendar_end))


DEFAULT_RULES = Rules()
