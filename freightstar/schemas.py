"""Schemas for the raw, clean and staging layers, plus the star schema and its constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING = StringType()
DAY = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)


def build_schema(*base_fields: StructField, **column_types: DataType) -> StructType:
    """Build a schema from the base fields followed by nullable columns of the given types."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, dtype) for name, dtype in column_types.items()),
        ]
    )


CUSTOMER_SCHEMA = build_schema(
    customer_id=BIGINT, segment=STRING, country=STRING, region=STRING
)

RAW_SCHEMAS: Mapping[str, StructType] = {
    "customers": build_schema(StructField("line_no", BIGINT), *CUSTOMER_SCHEMA),
    "products": build_schema(product_id=BIGINT, category=STRING, base_price=MONEY),
    "suppliers": build_schema(
        supplier_id=BIGINT, product_id=BIGINT, country=STRING, lead_time_days=DOUBLE
    ),
    "warehouses": build_schema(
        warehouse_id=BIGINT, warehouse_name=STRING, region=STRING
    ),
    "orders": build_schema(
        order_id=BIGINT,
        order_date=DAY,
        customer_id=BIGINT,
        product_id=BIGINT,
        quantity=INT,
        unit_price=MONEY,
    ),
    "shipments": build_schema(
        shipment_id=BIGINT,
        order_id=BIGINT,
        warehouse_id=BIGINT,
        ship_date=DAY,
        delivery_date=DAY,
        carrier=STRING,
    ),
    "inventory": build_schema(
        warehouse_id=BIGINT,
        product_id=BIGINT,
        stock_level=INT,
        reorder_point=INT,
        inventory_date=TIMESTAMP_NTZ,
    ),
}

# Feeds in addition to the seven raw tables: change events, and uploaded files as unparsed lines.
RAW_FEED_SCHEMAS: Mapping[str, StructType] = {
    "customer_updates": build_schema(
        StructField("update_id", BIGINT), *CUSTOMER_SCHEMA, updated_at=TIMESTAMP_NTZ
    ),
    "shipment_updates": build_schema(
        StructField("update_id", BIGINT),
        *RAW_SCHEMAS["shipments"],
        updated_at=TIMESTAMP_NTZ,
    ),
    "csv_lines": build_schema(
        file_id=BIGINT, line_no=BIGINT, feed=STRING, line_text=STRING
    ),
}

CLEAN_SCHEMAS: Mapping[str, StructType] = {
    "customers": CUSTOMER_SCHEMA,
    "products": RAW_SCHEMAS["products"],
    "suppliers": build_schema(
        supplier_id=BIGINT, product_id=BIGINT, country=STRING, lead_time_days=INT
    ),
    "warehouses": RAW_SCHEMAS["warehouses"],
    "orders": build_schema(*RAW_SCHEMAS["orders"], revenue=MONEY),
    "shipments": build_schema(
        *RAW_SCHEMAS["shipments"],
        delivery_days=INT,
        customer_id=BIGINT,
        region=STRING,
        on_time_flag=INT,
    ),
    "inventory": RAW_SCHEMAS["inventory"],
}


@dataclass(frozen=True)
class ForeignKey:
    """A column whose values must exist in the primary key of ``parent``."""

    column: str
    parent: "Table"


@dataclass(frozen=True)
class Table:
    """A table definition. Parquet does not enforce constraints, so they are validated on load.

    Attributes:
        source: Which of the seven input tables this table is loaded from.
        primary_key: The surrogate key, which is unique and never null.
        natural_key: The column that identifies a row in source systems. Also unique.
        required: Non-nullable columns, in addition to the primary key.
        split_by: A ``yyyyMMdd`` column used to partition the table by month.
        cluster_by: Key columns used to co-locate rows with similar values in the same files.
        provenance: Columns that record how values were derived. They are stored alongside the
            declared columns and read only on request.
    """

    name: str
    schema: StructType
    source: str | None = None
    primary_key: str | None = None
    natural_key: str | None = None
    required: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    split_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    provenance: StructType = field(default_factory=StructType)

    @property
    def traced_schema(self) -> StructType:
        """The declared columns followed by the provenance columns."""
        return build_schema(*self.schema, *self.provenance)

    @property
    def attributes(self) -> list[str]:
        """All declared column names except the primary key."""
        return [name for name in self.schema.names if name != self.primary_key]


_STAGING_SCHEMAS = {
    **CLEAN_SCHEMAS,
    "shipments": build_schema(
        shipment_id=BIGINT,
        order_id=BIGINT,
        warehouse_id=BIGINT,
        ship_date=DAY,
        delivery_date=DAY,
        carrier_name=STRING,
        delivery_days=INT,
        customer_id=BIGINT,
        region=STRING,
        on_time_flag=INT,
    ),
    "inventory": build_schema(
        warehouse_id=BIGINT,
        product_id=BIGINT,
        stock_quantity=INT,
        reorder_level=INT,
        inventory_date=DAY,
    ),
}
# Columns that record what cleaning changed or dropped. Null for rows staged from clean files.
_PROVENANCE_SCHEMAS = {
    "suppliers": build_schema(lead_time_missing=BOOLEAN),
    "orders": build_schema(price_filled=BOOLEAN),
    "shipments": build_schema(
        given_dates=build_schema(ship_date=DAY, delivery_date=DAY)
    ),
    "inventory": build_schema(counted_at=TIMESTAMP_NTZ, given_level=INT),
}
STAGING_TABLES: Mapping[str, Table] = {
    name: Table(
        f"stg_{name}",
        schema,
        source=name,
        provenance=_PROVENANCE_SCHEMAS.get(name, build_schema()),
    )
    for name, schema in _STAGING_SCHEMAS.items()
}

DIM_CUSTOMER = Table(
    "dim_customer",
    build_schema(StructField("customer_key", BIGINT), *CLEAN_SCHEMAS["customers"]),
    source="customers",
    primary_key="customer_key",
    natural_key="customer_id",
    required=("customer_id",),
)
DIM_PRODUCT = Table(
    "dim_product",
    build_schema(StructField("product_key", BIGINT), *CLEAN_SCHEMAS["products"]),
    source="products",
    primary_key="product_key",
    natural_key="product_id",
    required=("product_id",),
)
DIM_SUPPLIER = Table(
    "dim_supplier",
    build_schema(StructField("supplier_key", BIGINT), *CLEAN_SCHEMAS["suppliers"]),
    source="suppliers",
    primary_key="supplier_key",
    natural_key="supplier_id",
    required=("supplier_id", "product_id"),
    provenance=_PROVENANCE_SCHEMAS["suppliers"],
)
DIM_WAREHOUSE = Table(
    "dim_warehouse",
    build_schema(StructField("warehouse_key", BIGINT), *CLEAN_SCHEMAS["warehouses"]),
    source="warehouses",
    primary_key="warehouse_key",
    natural_key="warehouse_id",
    required=("warehouse_id",),
)
DIM_CARRIER = Table(
    "dim_carrier",
    build_schema(carrier_key=BIGINT, carrier_name=STRING),
    source="shipments",
    primary_key="carrier_key",
    natural_key="carrier_name",
)

_CALENDAR_SCHEMA = build_schema(
    date_key=INT,
    full_date=DAY,
    day_number=INT,
    day_name=STRING,
    day_of_week=INT,
    day_of_year=INT,
    week_number=INT,
    month_number=INT,
    month_name=STRING,
    quarter_number=INT,
    year=INT,
    year_month=STRING,
    year_quarter=STRING,
    is_weekend=INT,
    is_month_start=INT,
    is_month_end=INT,
    is_quarter_start=INT,
    is_quarter_end=INT,
    is_year_start=INT,
    is_year_end=INT,
)
DIM_DATE = Table(
    "dim_date",
    _CALENDAR_SCHEMA,
    primary_key="date_key",
    required=tuple(_CALENDAR_SCHEMA.names[1:]),
)

FACT_ORDERS = Table(
    "fact_orders",
    build_schema(
        order_key=BIGINT,
        order_id=BIGINT,
        order_date_key=INT,
        customer_key=BIGINT,
        product_key=BIGINT,
        quantity=INT,
        unit_price=MONEY,
        revenue=MONEY,
        load_no=INT,
    ),
    source="orders",
    primary_key="order_key",
    natural_key="order_id",
    required=(
        "order_id",
        "order_date_key",
        "customer_key",
        "product_key",
        "quantity",
        "unit_price",
        "revenue",
    ),
    foreign_keys=(
        ForeignKey("order_date_key", DIM_DATE),
        ForeignKey("customer_key", DIM_CUSTOMER),
        ForeignKey("product_key", DIM_PRODUCT),
    ),
    split_by="order_date_key",
    cluster_by=("customer_key", "product_key"),
    provenance=_PROVENANCE_SCHEMAS["orders"],
)
FACT_SHIPMENTS = Table(
    "fact_shipments",
    build_schema(
        shipment_key=BIGINT,
        shipment_id=BIGINT,
        order_key=BIGINT,
        ship_date_key=INT,
        delivery_date_key=INT,
        warehouse_key=BIGINT,
        carrier_key=BIGINT,
        delivery_days=INT,
        on_time_flag=INT,
    ),
    source="shipments",
    primary_key="shipment_key",
    natural_key="shipment_id",
    required=(
        "shipment_id",
        "order_key",
        "ship_date_key",
        "delivery_date_key",
        "warehouse_key",
        "carrier_key",
    ),
    foreign_keys=(
        ForeignKey("order_key", FACT_ORDERS),
        ForeignKey("ship_date_key", DIM_DATE),
        ForeignKey("delivery_date_key", DIM_DATE),
        ForeignKey("warehouse_key", DIM_WAREHOUSE),
        ForeignKey("carrier_key", DIM_CARRIER),
    ),
    split_by="ship_date_key",
    cluster_by=("order_key", "warehouse_key"),
    provenance=build_schema(date_source=STRING),
)
FACT_INVENTORY = Table(
    "fact_inventory",
    build_schema(
        inventory_key=BIGINT,
        date_key=INT,
        product_key=BIGINT,
        warehouse_key=BIGINT,
        supplier_key=BIGINT,
        stock_quantity=INT,
        reorder_level=INT,
    ),
    source="inventory",
    primary_key="inventory_key",
    required=(
        "date_key",
        "product_key",
        "warehouse_key",
        "supplier_key",
        "stock_quantity",
    ),
    foreign_keys=(
        ForeignKey("date_key", DIM_DATE),
        ForeignKey("product_key", DIM_PRODUCT),
        ForeignKey("warehouse_key", DIM_WAREHOUSE),
        ForeignKey("supplier_key", DIM_SUPPLIER),
    ),
    split_by="date_key",
    provenance=build_schema(file_id=BIGINT),
)

# The latest stock count per warehouse, product and day. Unlike fact_inventory, it can be summed.
FACT_STOCK = Table(
    "fact_stock",
    build_schema(
        date_key=INT,
        product_key=BIGINT,
        warehouse_key=BIGINT,
        stock_quantity=INT,
        reorder_level=INT,
    ),
    source="inventory",
    required=("date_key", "product_key", "warehouse_key", "stock_quantity"),
    foreign_keys=FACT_INVENTORY.foreign_keys[:3],
    split_by="date_key",
    provenance=build_schema(counted_at=TIMESTAMP_NTZ, stock_level=INT),
)

DIMENSIONS = (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SUPPLIER,
    DIM_WAREHOUSE,
    DIM_CARRIER,
    DIM_DATE,
)
FACTS = (FACT_ORDERS, FACT_SHIPMENTS, FACT_INVENTORY)

# Staged rows rejected during a load, stored in full with the rejection reason.
QUARANTINE_TABLES: Mapping[str, Table] = {
    name: Table(
        f"quarantine_{name}",
        build_schema(*_STAGING_SCHEMAS[name], reason=STRING),
        provenance=provenance,
    )
    for name, provenance in _PROVENANCE_SCHEMAS.items()
}
OVERLONG_ROWS = Table(
    "quarantine_overlong",
    build_schema(
        table_name=STRING, column_name=STRING, record_id=BIGINT, record=STRING
    ),
)
REJECTED_LINES = Table(
    "quarantine_lines", build_schema(*RAW_FEED_SCHEMAS["csv_lines"], reason=STRING)
)

QUALITY_REPORT = Table(
    "data_quality_report",
    build_schema(
        table_name=STRING, row_count=BIGINT, null_count=BIGINT, duplicate_rows=BIGINT
    ),
)

PRODUCT_SCORECARD = Table(
    "product_scorecard",
    build_schema(
        report_date=DAY,
        product_id=BIGINT,
        order_count=BIGINT,
        revenue=MONEY_TOTAL,
        filled_price_count=BIGINT,
        shipment_count=BIGINT,
        on_time_count=BIGINT,
        repaired_count=BIGINT,
        stock_units=BIGINT,
        at_risk_count=BIGINT,
        supplier_count=BIGINT,
        filled_lead_count=BIGINT,
    ),
)

# Incremental data received since staging. Every load applies it on top of the staging tables, so
# a reload preserves it. The latest order submission and the latest change event take precedence.
APPENDED_ORDERS = Table(
    "appended_orders",
    build_schema(*RAW_SCHEMAS["orders"], load_no=INT, offer_no=INT),
    provenance=_PROVENANCE_SCHEMAS["orders"],
)
APPENDED_COUNTS = Table(
    "appended_counts",
    build_schema(*_STAGING_SCHEMAS["inventory"], file_id=BIGINT),
    provenance=_PROVENANCE_SCHEMAS["inventory"],
)
MERGED_CUSTOMER_UPDATES = Table(
    "merged_customer_updates", RAW_FEED_SCHEMAS["customer_updates"]
)
MERGED_SHIPMENT_UPDATES = Table(
    "merged_shipment_updates", RAW_FEED_SCHEMAS["shipment_updates"]
)

# All customer change events received, merged or not, for point-in-time reporting.
CUSTOMER_MESSAGES = Table("customer_messages", RAW_FEED_SCHEMAS["customer_updates"])

# Line counts by processing outcome for each uploaded file.
UPLOAD_LEDGER = Table(
    "upload_ledger",
    build_schema(
        file_id=BIGINT,
        feed=STRING,
        line_count=BIGINT,
        malformed_lines=BIGINT,
        rejected_lines=BIGINT,
        repeated_lines=BIGINT,
        loaded_lines=BIGINT,
        token_count=BIGINT,
        control_total=MONEY_TOTAL,
    ),
)

# The tables that store the warehouse's input data. All others can be rebuilt from them.
INPUT_TABLES = (
    *STAGING_TABLES.values(),
    APPENDED_ORDERS,
    APPENDED_COUNTS,
    MERGED_CUSTOMER_UPDATES,
    MERGED_SHIPMENT_UPDATES,
    CUSTOMER_MESSAGES,
    UPLOAD_LEDGER,
    REJECTED_LINES,
    OVERLONG_ROWS,
)
ALL_TABLES = (
    *INPUT_TABLES,
    *DIMENSIONS,
    *FACTS,
    FACT_STOCK,
    *QUARANTINE_TABLES.values(),
    QUALITY_REPORT,
    PRODUCT_SCORECARD,
)
