"""Generate dirty raw tables of any size on the executors, deterministically for a given seed."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from freightstar.functions.draws import DeterministicRandom
from freightstar.operators.joins import blocked_cross_join, lookup
from freightstar.rules import DEFAULT_SEED, REGION_SPELLINGS
from freightstar.schemas import MONEY, RAW_SCHEMAS
from freightstar.sources.tables import Tables
from freightstar.synthetic.defects import (
    corrupt_customers,
    corrupt_shipments,
    inject_nulls,
)

# Categorical values sampled for the generated rows.
SEGMENTS = ("Retail", "Wholesale", "Distributor")
CUSTOMER_COUNTRIES = ("Canada", "USA", "South Korea", "Japan")
CATEGORIES = ("Electronics", "Food", "Industrial", "Agriculture")
SUPPLIER_COUNTRIES = ("China", "USA", "Vietnam", "Germany")
CARRIERS = ("DHL", "FedEx", "UPS", "Maersk")


@dataclass(frozen=True)
class Generator:
    """Synthetic data generator with configurable size, date range and seed. Ids are consecutive from 1."""

    customer_count: int = 500
    product_count: int = 100
    supplier_count: int = 40
    warehouse_count: int = 8
    order_count: int = 20_000
    first_day: date = date(2023, 1, 1)
    last_day: date = date(2024, 12, 31)
    stock_range: tuple[int, int] = (0, 500)
    seed: int = DEFAULT_SEED

    def scaled(self, factor: float) -> "Generator":
        """Return a copy with the customer, product, supplier and order counts scaled by ``factor``."""
        count_fields = (
            "customer_count",
            "product_count",
            "supplier_count",
            "order_count",
        )
        scaled_counts = {
            name: max(1, round(getattr(self, name) * factor)) for name in count_fields
        }
        return replace(self, **scaled_counts)

    def tables(self, spark: SparkSession) -> Tables:
        """Generate all seven raw tables."""
        products = self.products(spark)
        warehouses = self.warehouses(spark)
        orders = self.orders(products)
        return {
            "customers": self.customers(spark),
            "products": products,
            "suppliers": self.suppliers(spark),
            "warehouses": warehouses,
            "orders": orders,
            "shipments": self.shipments(orders),
            "inventory": self.inventory(products, warehouses),
        }

    def customers(self, spark: SparkSession) -> DataFrame:
        """Generate customers with some duplicates and with misspelled regions independent of country."""
        rng = DeterministicRandom(self.seed, "customer_id")
        customers = _generate_ids(
            spark, "customer_id", self.customer_count
        ).withColumns(
            {
                "segment": rng.choice("segment", SEGMENTS),
                "country": rng.choice("customer country", CUSTOMER_COUNTRIES),
                "region": rng.choice("customer region", list(REGION_SPELLINGS)),
            }
        )
        line_no = col("customer_id") + (col("copy_no") - 1) * lit(self.customer_count)
        corrupted = corrupt_customers(customers, self.seed).withColumn(
            "line_no", line_no
        )
        return corrupted.to(RAW_SCHEMAS["customers"])

    def products(self, spark: SparkSession) -> DataFrame:
        """Generate products with list prices from 10 to 500."""
        rng = DeterministicRandom(self.seed, "product_id")
        return _generate_ids(spark, "product_id", self.product_count).withColumns(
            {
                "category": rng.choice("category", CATEGORIES),
                "base_price": rng.real("list price", 10, 500).cast(MONEY),
            }
        )

    def suppliers(self, spark: SparkSession) -> DataFrame:
        """Generate suppliers with one product each; about 10% have a null lead time."""
        rng = DeterministicRandom(self.seed, "supplier_id")
        suppliers = _generate_ids(
            spark, "supplier_id", self.supplier_count
        ).withColumns(
            {
                "product_id": rng.integer("supplied product", 1, self.product_count),
                "country": rng.choice("supplier country", SUPPLIER_COUNTRIES),
                "lead_time_days": rng.integer("lead time", 5, 30).cast("double"),
            }
        )
        return inject_nulls(
            suppliers, ["lead_time_days"], rng.chance("no lead time", 0.1)
        )

    def warehouses(self, spark: SparkSession) -> DataFrame:
        """Generate warehouses across the two regions."""
        rng = DeterministicRandom(self.seed, "warehouse_id")
        return _generate_ids(spark, "warehouse_id", self.warehouse_count).withColumns(
            {
                "warehouse_name": format_string("Warehouse_%d", "warehouse_id"),
                "region": rng.choice("warehouse region", list(REGION_SPELLINGS)),
            }
        )

    def orders(self, products: DataFrame) -> DataFrame:
        """Generate orders priced within 10% of the list price; about 5% have a null price."""
        rng = DeterministicRandom(self.seed, "order_id")
        orders = _generate_ids(
            products.sparkSession, "order_id", self.order_count
        ).withColumns(
            {
                "order_date": rng.day("order date", self.first_day, self.last_day),
                "customer_id": rng.integer("buyer", 1, self.customer_count),
                "product_id": rng.integer("ordered product", 1, self.product_count),
                "quantity": rng.poisson("quantity", mean=5) + 1,
            }
        )
        with_base_price = lookup(
            orders, products.select("product_id", "base_price"), "product_id"
        )
        unit_price = (col("base_price") * rng.real("price factor", 0.9, 1.1)).try_cast(
            MONEY
        )
        with_unit_price = with_base_price.withColumn("unit_price", unit_price).drop(
            "base_price"
        )
        return inject_nulls(
            with_unit_price, ["unit_price"], rng.chance("no price", 0.05)
        )

    def shipments(self, orders: DataFrame) -> DataFrame:
        """Generate one shipment per order, reusing the order id; some have missing or inverted dates."""
        rng = DeterministicRandom(self.seed, "order_id")
        ship_date = rng.days_after("handling", "order_date", 1, 3)
        shipments = orders.select(
            col("order_id").alias("shipment_id"),
            "order_id",
            rng.integer("origin", 1, self.warehouse_count).alias("warehouse_id"),
            ship_date.alias("ship_date"),
            rng.days_after("transit", ship_date, 3, 10).alias("delivery_date"),
            rng.choice("carrier", CARRIERS).alias("carrier"),
        )
        return corrupt_shipments(shipments, self.seed).drop("defect")

    def inventory(self, products: DataFrame, warehouses: DataFrame) -> DataFrame:
        """Generate one stock count per warehouse and product, each with a random timestamp."""
        rng = DeterministicRandom(self.seed, "warehouse_id", "product_id")
        return blocked_cross_join(
            products.select("product_id"), warehouses, "warehouse_id"
        ).select(
            "warehouse_id",
            "product_id",
            rng.integer("stock", *self.stock_range).cast("int").alias("stock_level"),
            rng.integer("reorder point", 50, 150).cast("int").alias("reorder_point"),
            rng.moment("count", self.first_day, self.last_day).alias("inventory_date"),
        )


def _generate_ids(spark: SparkSession, id_column: str, count: int) -> DataFrame:
    return spark.range(1, count + 1).toDF(id_column)
