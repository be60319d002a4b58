"""Tests for warehouse loads, resumed loads and updates, using the example dataset."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from freightstar.cleaning.tables import clean_tables
from freightstar.settings import RulesConflictError
from freightstar.warehouse.database import Warehouse

TRACE = [
    (1, "North America", "Food", 2, 1, 1),
    (1, "North America", "Industrial", 1, 1, 1),
    (2, "APAC", "Electronics", 2, 1, 1),
    (2, "APAC", "Food", 1, 1, 1),
]


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("built")


def make_failing_write_draft(failing_table):
    """Return a ``write_draft`` wrapper that raises after staging the given table, before publishing."""

    def write_then_fail(self, table, df, original_write=Warehouse.write_draft):
        draft = original_write(self, table, df)
        if table is failing_table:
            raise InterruptedError
        return draft

    return write_then_fail


def test_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError, match="database name"):
        Warehouse.open(spark, "a` CASCADE; --")
