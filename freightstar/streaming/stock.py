"""Streaming job for stock counts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from freightstar.operators.dedupe import last_per_key
from freightstar.rules import DEFAULT_RULES, Rules
from freightstar.schemas import BIGINT, INT, TIMESTAMP_NTZ, STRING, build_schema
from freightstar.sources.bucket_log import BucketLog
from freightstar.sources.versioned import id_bucket
from freightstar.streaming.job import StreamJob
from freightstar.warehouse.admission import validate_stock_positions
from freightstar.warehouse.stock import POSITION_KEY, get_closing_counts, usable_counts

_POSITIONS_SCHEMA = build_schema(
    warehouse_id=BIGINT,
    product_id=BIGINT,
    counted_at=TIMESTAMP_NTZ,
    stock_quantity=INT,
    reorder_level=INT,
    alert=STRING,
    batch_id=BIGINT,
)


class StockPositionStream(StreamJob):
    """Maintains the current stock level and ``alert`` status per warehouse and product.

    The state holds each position's latest count, so an older count arriving late never replaces
    it. A batch writes only the affected positions, and periodic compaction removes superseded rows.
    """

    def __init__(
        self,
        inventory: DataFrame,
        products: DataFrame,
        warehouses: DataFrame,
        folder: str,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(inventory.sparkSession, folder, rules)
        self._inventory = inventory
        self._products = products
        self._warehouses = warehouses
        bucket = id_bucket("product_id")
        keep_latest = partial(last_per_key, keys=POSITION_KEY, order=["batch_id"])
        self._positions = BucketLog(
            self.spark, f"{folder}/positions", _POSITIONS_SCHEMA, bucket, keep_latest
        )

    def changes(self) -> DataFrame:
        return get_closing_counts(usable_counts(self._inventory, self.rules))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = validate_stock_positions(
            batch_df, self._products, self._warehouses
        ).accepted()
        quantity = col("stock_quantity")
        alert = when(quantity == 0, "stockout").when(
            quantity <= col("reorder_level"), "reorder"
        )
        updates_df = valid_df.withColumns(
            {"alert": alert.otherwise("ok"), "batch_id": lit(batch_id)}
        )
        self._positions.append(
            updates_df, batch_id, self._positions.buckets_of(batch_df)
        )

    def read(self) -> DataFrame:
        return self._positions.read().drop("batch_id")
