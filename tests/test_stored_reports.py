"""Every report and model must return the same rows from a stored star schema as from raw tables."""

from decimal import Decimal

import pytest

from freightstar import settings
from freightstar.catalog import QUERY_MODULES, discover_queries
from freightstar.reports.overview import executive_overview
from freightstar.rules import Rules
from freightstar.sources.raw import read_raw_tables
from freightstar.warehouse.queries import fact_stock
from freightstar.warehouse.supply_chain import SupplyChain, save_views
from tests.support import collect_sorted

REPORTS = discover_queries(
    name for name in QUERY_MODULES if ".reports." in name or ".models." in name
)


def test_saved_views_match_raw_report_and_enforce_saved_rules(
    cluster, folders, tmp_path
):
    rules = Rules(days_if_inverted=4)
    save_views(
        cluster, read_raw_tables(cluster, folders["example"]), str(tmp_path), rules
    )
    expected = collect_sorted(executive_overview(cluster, folders["example"]))
    assert expected[-1][:5] == (True, None, Decimal("685.97"), 10, 210)
    assert collect_sorted(executive_overview(cluster, str(tmp_path))) == expected
    assert SupplyChain.open(cluster, str(tmp_path)).rules == rules

    with pytest.raises(settings.RulesConflictError, match="days_if_inverted"):
        SupplyChain.open(cluster, str(tmp_path), Rules())
    cluster.conf.set(settings.RULES_KEY, '{"calendar_end": "2030-01-01"}')
    with pytest.raises(settings.RulesConflictError, match="calendar_end"):
        executive_overview(cluster, str(tmp_path))
