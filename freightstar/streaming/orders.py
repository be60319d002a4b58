"""Streaming jobs that validate raw orders against static, cleaned customers and products."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from freightstar.functions.dates import date_key
from freightstar.operators.combine import union_and_sum
from freightstar.operators.screening import Screening
from freightstar.reports.sales.revenue import aggregate_revenue
from freightstar.rules import DEFAULT_RULES, Rules
from freightstar.schemas import (
    BIGINT,
    DAY,
    INT,
    MONEY,
    MONEY_TOTAL,
    QUARANTINE_TABLES,
    STRING,
    build_schema,
)
from freightstar.session import run_concurrently
from freightstar.sources.bucket_log import BucketLog
from freightstar.sources.versioned import BatchLog, id_bucket
from freightstar.streaming.job import StreamJob
from freightstar.warehouse.admission import validate_orders

_LOADED_ORDERS_SCHEMA = build_schema(
    order_id=BIGINT,
    order_date_key=INT,
    customer_id=BIGINT,
    product_id=BIGINT,
    quantity=INT,
    unit_price=MONEY,
    revenue=MONEY,
)
_DAILY_REVENUE_SCHEMA = build_schema(
    order_date=DAY,
    category=STRING,
    order_count=BIGINT,
    units=BIGINT,
    revenue=MONEY_TOTAL,
)


class _DeduplicatedOrderStream(StreamJob):
    """Base job that deduplicates orders across batches, however late the duplicates arrive.

    The stream is stateless. Seen IDs are bucketed by range, and a batch reads only its buckets.
    """

    def __init__(
        self,
        orders: DataFrame,
        customers: DataFrame,
        products: DataFrame,
        folder: str,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(orders.sparkSession, folder, rules)
        self._orders = orders
        self._customers = customers
        self._products = products

    def changes(self) -> DataFrame:
        return self._orders

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        id_schema = build_schema(order_id=BIGINT)
        seen_ids_log = BucketLog(
            self.spark, f"{self.folder}/order_ids", id_schema, id_bucket("order_id")
        )
        buckets = seen_ids_log.buckets_of(batch_df)
        new_df = batch_df.dropDuplicates(["order_id"])
        new_df = new_df.join(
            seen_ids_log.read_before(batch_id, buckets), "order_id", "left_anti"
        )
        validation = validate_orders(
            new_df, self._customers, self._products, self.rules
        )
        append_seen_ids = partial(seen_ids_log.append, new_df, batch_id, buckets)
        run_concurrently(
            self.spark, [append_seen_ids, partial(self._take, validation, batch_id)]
        )

    @abstractmethod
    def _take(self, validation: Screening, batch_id: int) -> None:
        """Update the job's output tables with the orders first seen in this batch."""


class OrderFactStream(_DeduplicatedOrderStream):
    """Cleans incoming orders, loading valid ones and quarantining the rest."""

    def _take(self, validation: Screening, batch_id: int) -> None:
        validated_df = validation.judged().withColumn(
            "order_date_key", date_key("order_date")
        )
        validated_df = validated_df.select(
            "order_date_key", *QUARANTINE_TABLES["orders"].schema.names
        ).persist()
        try:
            self._loaded().append(validated_df.filter(col("reason").isNull()), batch_id)
            self._quarantine().append(
                validated_df.filter(col("reason").isNotNull()), batch_id
            )
        finally:
            validated_df.unpersist()

    def read(self) -> DataFrame:
        return self._loaded().read()

    def rejected(self) -> DataFrame:
        """Read the quarantined orders with their rejection reasons."""
        return self._quarantine().read()

    def _loaded(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/orders", _LOADED_ORDERS_SCHEMA)

    def _quarantine(self) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.folder}/quarantine", QUARANTINE_TABLES["orders"].schema
        )


class DailyRevenueStream(_DeduplicatedOrderStream):
    """Maintains order count, units and revenue per day and product category.

    Late orders count toward their order date. Each batch's totals are derived from the previous
    batch's totals, so a replay does not double-count.
    """

    def _take(self, validation: Screening, batch_id: int) -> None:
        group_cols = ["order_date", "category"]
        totals_log = self._totals()
        batch_totals_df = aggregate_revenue(validation.accepted(), group_cols)
        totals_log.append(
            union_and_sum(
                group_cols, totals_log.read_batch(batch_id - 1), batch_totals_df
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._totals().read_last()

    def _totals(self) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.folder}/daily_revenue", _DAILY_REVENUE_SCHEMA
        )
