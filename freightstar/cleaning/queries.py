"""Queries that run individual cleaning steps on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from freightstar.cleaning import labels, tables, uploads
from freightstar.operators.combine import union_tables
from freightstar.settings import get_session_rules
from freightstar.sources.raw import read_raw_tables, read_raw
from freightstar.sources.scratch import create_scratch_folder


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers, keeping the first record, and derive the region from the country."""
    return tables.clean_tables_from_folder(spark, data_dir)["customers"]


def clean_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert supplier lead times to whole days, imputing missing values with the median."""
    return tables.clean_suppliers(read_raw(spark, data_dir, "suppliers"))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing order prices with the list price and compute revenue."""
    raw_tables = read_raw_tables(spark, data_dir)
    return tables.clean_orders(raw_tables["orders"], raw_tables["products"])


def clean_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair shipment dates and add the customer's region and an on-time flag."""
    return tables.clean_tables_from_folder(spark, data_dir)["shipments"]


def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all inventory records, with negative stock levels clipped to 0."""
    return tables.clean_tables_from_folder(spark, data_dir)["inventory"]


def standardize_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed customer region in standard spelling, and whether the country overrides it."""
    return tables.compare_regions(
        read_raw(spark, data_dir, "customers"), get_session_rules(spark)
    )


def resolve_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each variant of a country, carrier or category to its canonical label."""
    return labels.add_canonical_labels(
        labels.count_labels(read_raw_tables(spark, data_dir))
    )


def read_order_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order uploads and return each line's status and, if valid, its parsed values."""
    result = _ingest(spark, data_dir, uploads.ORDER_FEED)
    valid_rows = result.rows.withColumn("status", lit(uploads.OK))
    return union_tables([result.quarantine.drop("line_text"), valid_rows])


def read_customer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customer uploads and keep the first valid record per customer across all files."""
    result = _ingest(spark, data_dir, uploads.CUSTOMER_FEED)
    return uploads.deduplicate_uploads(result.rows, "customer_id")


def stage_inventory_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest inventory uploads into a staging table and return its rows."""
    return _ingest(spark, data_dir, uploads.INVENTORY_FEED).rows


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each field in each uploaded file."""
    return uploads.infer_types(read_raw(spark, data_dir, "csv_lines"))


def _ingest(
    spark: SparkSession, data_dir: str, feed: uploads.Feed
) -> uploads.IngestResult:
    output_dir = f"{create_scratch_folder(spark, 'uploads')}/{feed.name}"
    return uploads.ingest(read_raw(spark, data_dir, "csv_lines"), feed, output_dir)
