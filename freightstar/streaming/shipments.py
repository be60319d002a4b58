"""Streaming jobs for shipments and their status messages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from freightstar.cleaning.tables import add_delivery_metrics, repair_dates
from freightstar.operators.combine import union_tables
from freightstar.operators.dedupe import last_per_key
from freightstar.operators.joins import lookup
from freightstar.rules import DEFAULT_RULES, Rules
from freightstar.schemas import BIGINT, DAY, INT, RAW_SCHEMAS, STRING, build_schema
from freightstar.session import run_concurrently
from freightstar.sources.bucket_log import BucketLog
from freightstar.sources.scratch import temporary_table
from freightstar.sources.sizing import bounded_tasks, get_input_file_bytes
from freightstar.sources.versioned import BatchLog, SnapshotTable, id_bucket
from freightstar.streaming.job import StreamJob
from freightstar.warehouse.history import MESSAGE_ORDER

_ORDERS_SCHEMA = build_schema(order_id=BIGINT, order_date=DAY, customer_id=BIGINT)
_SEEN_SCHEMA = build_schema(*_ORDERS_SCHEMA, shipment_id=BIGINT)
_PENDING_SCHEMA = build_schema(
    shipment_id=BIGINT, order_id=BIGINT, ship_date=DAY, delivery_date=DAY
)
_FLAGGED_SCHEMA = build_schema(
    *_PENDING_SCHEMA, delivery_days=INT, region=STRING, on_time_flag=INT
)
_STATUS_SCHEMA = build_schema(*RAW_SCHEMAS["shipments"], batch_id=BIGINT)
_OPEN_COUNTS_SCHEMA = build_schema(
    carrier=STRING,
    warehouse_id=BIGINT,
    shipment_count=BIGINT,
    open_count=BIGINT,
    oldest_open_date=DAY,
)


class ShipmentFlagStream(StreamJob):
    """Joins shipments to their orders, whichever arrives first, and flags on-time delivery.

    With unbounded lateness, a stream-stream join would keep both sides in state indefinitely and
    send all shipments of an order to one task. This stream is stateless instead. Orders, shipment
    IDs and pending shipments whose order has not arrived are bucketed by order ID range, and a
    batch reads only its own buckets. A shipment leaves the pending table once it is matched.
    """

    def __init__(
        self,
        shipments: DataFrame,
        orders: DataFrame,
        customers: DataFrame,
        folder: str,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(shipments.sparkSession, folder, rules)
        self._arrivals = union_tables(
            [
                shipments.select(*_PENDING_SCHEMA.names),
                orders.select(*_ORDERS_SCHEMA.names),
            ]
        )
        self._regions = customers.select("customer_id", "region")
        bucket = id_bucket("order_id")
        self._seen = BucketLog(self.spark, f"{folder}/seen", _SEEN_SCHEMA, bucket)
        self._waiting = BucketLog(
            self.spark, f"{folder}/early_shipments", _PENDING_SCHEMA, bucket
        )
        self._flagged = BatchLog(self.spark, f"{folder}/shipments", _FLAGGED_SCHEMA)

    def changes(self) -> DataFrame:
        # Rows with a null shipment_id are orders.
        return self._arrivals.filter(col("order_id").isNotNull())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dedupe_key = struct("order_id", "shipment_id")
        is_order = col("shipment_id").isNull()
        buckets = self._seen.buckets_of(batch_df)
        seen_df = self._seen.read_before(batch_id, buckets)
        deduped_df = batch_df.withColumn("key", dedupe_key).dropDuplicates(["key"])
        unseen_df = deduped_df.join(
            seen_df.select(dedupe_key.alias("key")), "key", "left_anti"
        ).drop("key")
        pending_df = self._waiting.read_before(batch_id, buckets)

        task_sizing = bounded_tasks(
            self.spark, get_input_file_bytes(batch_df, seen_df, pending_df)
        )
        with task_sizing, temporary_table(self.spark, unseen_df) as new_df:
            orders = (
                union_tables([seen_df, new_df])
                .filter(is_order)
                .select(_ORDERS_SCHEMA.names)
            )
            new_shipments = new_df.filter(~is_order).select(_PENDING_SCHEMA.names)
            shipments = union_tables([pending_df, new_shipments])
            unmatched_df = lookup(shipments, orders, "order_id", "left_anti")
            matched_df = lookup(shipments, orders, "order_id")
            with_region_df = lookup(matched_df, self._regions, "customer_id", "left")
            flagged_df = add_delivery_metrics(
                repair_dates(with_region_df, self.rules), self.rules
            )
            run_concurrently(
                self.spark,
                [
                    partial(self._seen.append, new_df, batch_id, buckets),
                    partial(self._waiting.replace, unmatched_df, batch_id, buckets),
                    partial(self._flagged.append, flagged_df, batch_id),
                ],
            )

    def read(self) -> DataFrame:
        return self._flagged.read()

    def waiting(self) -> DataFrame:
        """Read the pending shipments whose order has not arrived yet."""
        return self._waiting.read()


class OpenShipmentStream(StreamJob):
    """Counts undelivered shipments per carrier and warehouse from status messages.

    A message can move a shipment to another group, and a minimum date cannot be retracted
    incrementally. Aggregates are therefore stored per shipment bucket, and each batch recomputes
    the affected buckets. A batch writes only its own shipments, and superseded statuses are
    removed by periodic compaction.
    """

    def __init__(self, messages: DataFrame, folder: str) -> None:
        super().__init__(messages.sparkSession, folder)
        self._messages = messages
        self._bucket = bucket = id_bucket("shipment_id")
        keep_latest = partial(last_per_key, keys=["shipment_id"], order=["batch_id"])
        self._shipments = BucketLog(
            self.spark, f"{folder}/shipments", _STATUS_SCHEMA, bucket, keep_latest
        )
        self._bucket_counts = SnapshotTable(
            self.spark,
            f"{folder}/bucket_counts",
            build_schema(*_OPEN_COUNTS_SCHEMA, bucket=INT),
        )
        self._counts = SnapshotTable(
            self.spark, f"{folder}/counts", _OPEN_COUNTS_SCHEMA
        )

    def changes(self) -> DataFrame:
        return last_per_key(self._messages, ["shipment_id"], MESSAGE_ORDER)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_buckets = self._shipments.buckets_of(batch_df)
        self._shipments.append(
            batch_df.withColumn("batch_id", lit(batch_id)), batch_id, affected_buckets
        )
        is_open = col("delivery_date").isNull()
        recomputed_df = (
            self._shipments.read_before(batch_id + 1, affected_buckets)
            .groupBy("carrier", "warehouse_id", self._bucket.alias("bucket"))
            .agg(
                count("*").alias("shipment_count"),
                count_if(is_open).alias("open_count"),
                F.min(when(is_open, col("ship_date"))).alias("oldest_open_date"),
            )
        )
        unchanged_df = self._bucket_counts.read().filter(
            ~col("bucket").isin(affected_buckets)
        )
        self._bucket_counts.replace(union_tables([unchanged_df, recomputed_df]))
        self._counts.replace(
            self._bucket_counts.read()
            .groupBy("carrier", "warehouse_id")
            .agg(
                F.sum("shipment_count").alias("shipment_count"),
                F.sum("open_count").alias("open_count"),
                F.min("oldest_open_date").alias("oldest_open_date"),
            )
        )

    def read(self) -> DataFrame:
        return self._counts.read()
