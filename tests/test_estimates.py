"""Tests for approximate and sampled results."""

from pytest import approx

from freightstar.quality.queries import raw_column_profile
from freightstar.reports.logistics.delivery import sample_for_audit
from freightstar.reports.logistics.queries import audit_sample_shipments
from freightstar.reports.sales.queries import (
    approx_active_customers,
    approx_order_value_quantiles,
)
from tests.support import create_df, collect_sorted


def test_sample_depends_on_the_seed_but_not_on_partitioning(spark):
    schema = "warehouse_id bigint, shipment_id bigint, on_time_flag int"
    shipments_df = create_df(spark, schema, [(i % 2, i, 1) for i in range(100)])
    sample = collect_sorted(sample_for_audit(shipments_df, size=5))
    assert (
        collect_sorted(sample_for_audit(shipments_df.repartition(7), size=5)) == sample
    )
    assert collect_sorted(sample_for_audit(shipments_df, size=5, seed=7)) != sample
