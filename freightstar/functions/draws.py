"""Deterministic random column generators based on a seed and a row key."""

import math
from collections.abc import Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    date_add,
    floor,
    get,
    lit,
    make_dt_interval,
    shiftrightunsigned,
    size,
    xxhash64,
)

_SECONDS_PER_DAY = 86_400


class DeterministicRandom:
    """Generate reproducible random columns for rows identified by ``key``.

    Each value is a hash of the seed, the draw name and the key. Unlike ``rand``, the result is
    stable across partitioning, row order and task retries. Draws with different names are
    independent.
    """

    def __init__(self, seed: int, *key: Column | str) -> None:
        self._seed = seed
        self._key = key

    def unit(self, name: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        hash_value = xxhash64(lit(self._seed), lit(name), *self._key)
        return shiftrightunsigned(hash_value, 11) / float(2**53)

    def chance(self, name: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.unit(name) < probability

    def real(self, name: str, low: float, high: float) -> Column:
        """Return a uniformly distributed double between ``low`` and ``high``."""
        return self.unit(name) * (high - low) + low

    def integer(self, name: str, low: int, high: int | Column) -> Column:
        """Return a uniformly distributed ``bigint`` from ``low`` to ``high``, inclusive."""
        return floor(self.unit(name) * (high - low + 1)) + low

    def choice(self, name: str, options: Sequence[str] | Column) -> Column:
        """Sample one element uniformly from a list or an array column."""
        if not isinstance(options, Column):
            options = lit(list(options))
        return get(options, self.integer(name, 0, array_size(options) - 1).cast("int"))

    def days_after(
        self, name: str, start_date: Column | str, low: int, high: int
    ) -> Column:
        """Return a random date ``low`` to ``high`` days after ``start_date``."""
        return date_add(start_date, self.integer(name, low, high).cast("int"))

    def day(self, name: str, start: date, end: date) -> Column:
        """Return a random date from ``start`` to ``end``, inclusive."""
        return self.days_after(name, lit(start), 0, (end - start).days)

    def moment(self, name: str, start: date, end: date) -> Column:
        """Return a random ``timestamp_ntz`` in an inclusive date range, with second precision."""
        seconds = self.integer(f"{name} time", 0, _SECONDS_PER_DAY).cast("int")
        return self.day(name, start, end).cast("timestamp_ntz") + make_dt_interval(
            secs=seconds
        )

    def poisson(self, name: str, mean: float) -> Column:
        """Return a Poisson-distributed count using inverse transform sampling."""
        counts = range(math.ceil(mean + 10 * math.sqrt(mean)) + 10)
        pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in counts)
        uniform = self.unit(name)
        return size(F.filter(lit(list(accumulate(pmf))), lambda cdf: cdf <= uniform))
