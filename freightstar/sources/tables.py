"""Collections of tables keyed by name, such as the raw, clean or staging layer."""

from collections.abc import Callable, Collection, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]


class LazyTables(Mapping[str, DataFrame]):
    """A mapping that loads tables on first access, so a job requires only the ones it uses."""

    def __init__(
        self, names: Collection[str], open_table: Callable[[str], DataFrame]
    ) -> None:
        self._names = names
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def get_optional_table(tables: Tables, name: str) -> DataFrame | None:
    """Return the named table, or ``None`` if its files do not exist."""
    try:
        return tables[name]
    except FileNotFoundError:
        return None
