"""Line-by-line parsing of uploaded CSV files, so a malformed line never affects other lines.

The input has one row per line: ``file_id``, ``line_no``, ``feed`` and ``line_text``. Line 1 is the
header and is skipped, since fields are mapped by position. Parsing needs no shuffle, and a very
large file is processed in parallel across the partitions that hold its rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from freightstar.functions.csv_fields import is_number, parse_value, split_fields
from freightstar.schemas import (
    BIGINT,
    CUSTOMER_SCHEMA,
    DAY,
    RAW_SCHEMAS,
    STAGING_TABLES,
)

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"


@dataclass(frozen=True)
class Feed:
    """An upload feed's schema, required fields and whether its dates may include a time."""

    name: str
    schema: StructType
    required: tuple[str, ...] = ()
    dates_may_have_time: bool = False


ORDER_FEED = Feed("orders", RAW_SCHEMAS["orders"])
CUSTOMER_FEED = Feed("customers", CUSTOMER_SCHEMA, required=("customer_id",))
INVENTORY_FEED = Feed(
    "inventory", STAGING_TABLES["inventory"].schema, dates_may_have_time=True
)
FEEDS = (ORDER_FEED, CUSTOMER_FEED, INVENTORY_FEED)


@dataclass(frozen=True)
class IngestResult:
    """Stored ingestion output: typed rows, and quarantined lines with their status and raw text."""

    rows: DataFrame
    quarantine: DataFrame


def parse_lines(
    lines: DataFrame, feed: Feed, null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Parse a feed's lines, adding a ``status`` to each line and typed values to valid ones.

    A line is ``bad_shape`` unless it splits into the expected number of fields, and ``bad_value``
    if a field cannot be parsed as its type or a required field is empty. Fields matching one of the
    ``null_tokens`` are treated as empty, and ``token_count`` counts them for each valid line.
    """
    parsed_cols, all_valid = {}, lit(True)
    for position, field in enumerate(feed.schema):
        text = get("_fields", position)
        parsed_cols[field.name] = parse_value(
            text, field.dataType, feed.dates_may_have_time
        )
        is_parsed = col(field.name).isNotNull()
        all_valid &= (
            is_parsed if field.name in feed.required else is_parsed | (text == "")
        )
    field_count_matches = array_size("_fields").eqNullSafe(len(feed.schema))
    status = (
        when(~field_count_matches, BAD_SHAPE).when(all_valid, OK).otherwise(BAD_VALUE)
    )
    is_ok = col("status") == OK
    records = _replace_null_tokens(
        _split_data_lines(lines.filter(col("feed") == feed.name)), null_tokens
    )
    return (
        records.withColumns(parsed_cols)
        .withColumn("status", status)
        .select(
            "file_id",
            "line_no",
            "status",
            *(
                when(is_ok, col(name)).alias(name)
                for name in (*parsed_cols, "token_count")
            ),
            "line_text",
        )
    )


def ingest(lines: DataFrame, feed: Feed, output_dir: str) -> IngestResult:
    """Parse a feed once and write its typed and quarantine tables to a new ``output_dir``.

    The tables are partitions of a single write, so either both are committed or neither is.
    """
    is_ok = col("status") == OK
    parsed = parse_lines(lines, feed).withColumns(
        {
            "line_text": when(~is_ok, col("line_text")),
            "table": when(is_ok, feed.name).otherwise("quarantine"),
        }
    )
    parsed.write.partitionBy("table").parquet(output_dir)
    stored = lines.sparkSession.read.schema(parsed.schema).parquet(output_dir)
    valid, invalid = (
        stored.filter(col("table") == name) for name in (feed.name, "quarantine")
    )
    return IngestResult(
        rows=valid.select("file_id", "line_no", *feed.schema.names),
        quarantine=invalid.select("file_id", "line_no", "status", "line_text"),
    )


def deduplicate_uploads(df: DataFrame, key: str) -> DataFrame:
    """Keep the earliest row per key across all files, with the key's row count in ``line_count``."""
    value_cols = [
        name for name in df.columns if name not in (key, "file_id", "line_no")
    ]
    earliest = F.min(struct("file_id", "line_no", *value_cols))
    return (
        df.groupBy(key)
        .agg(earliest.alias("first"), count("*").alias("line_count"))
        .select(
            key,
            *(f"first.{name}" for name in (*value_cols, "file_id", "line_no")),
            "line_count",
        )
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest data type for each field of each file, to detect schema drift.

    Lines whose field count does not match their feed's schema are ignored.
    """
    field_count = coalesce(
        *(when(col("feed") == feed.name, len(feed.schema)) for feed in FEEDS)
    )
    well_formed_fields = when(array_size("_fields") == field_count, col("_fields"))
    text = col("text")
    is_present = text != ""
    type_checks = {
        "bigint": parse_value(text, BIGINT).isNotNull(),
        "double": is_number(text),
        "date": parse_value(text, DAY).isNotNull(),
        "timestamp": parse_value(text, DAY, allow_time=True).isNotNull(),
    }
    inferred: Column = when(count_if(is_present) == 0, "empty")
    for type_name, matches_type in type_checks.items():
        inferred = inferred.when(bool_and(~is_present | matches_type), type_name)
    return (
        _split_data_lines(lines)
        .select(
            "file_id", "feed", posexplode(well_formed_fields).alias("position", "text")
        )
        .groupBy("file_id", "feed", (col("position") + 1).alias("field_no"))
        .agg(
            inferred.otherwise("string").alias("inferred_type"),
            count_if(is_present).alias("value_count"),
            count_if(~is_present).alias("null_count"),
        )
    )


def _split_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_no") != 1).withColumn(
        "_fields", split_fields("line_text")
    )


def _replace_null_tokens(records: DataFrame, tokens: Sequence[str]) -> DataFrame:
    if not tokens:
        return records.withColumn("token_count", lit(0))
    replaced = transform(
        "_fields", lambda text: when(text.isin(*tokens), "").otherwise(text)
    )
    matches = F.filter("_fields", lambda text: text.isin(*tokens))
    return records.withColumns({"_fields": replaced, "token_count": size(matches)})
