"""Read and write CSV files with headers so that values round-trip exactly.

An empty field is null and ``""`` is an empty string. Whitespace is preserved, quotes are escaped
by doubling, and strings such as ``NA`` are kept as is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from freightstar.operators.combine import union_tables
from freightstar.sources.folders import exact_path

# Spark reads "" as null unless it is given another null marker. This one uses Unicode
# noncharacters, which are reserved for internal use.
_NULL_MARKER = "﷐null﷑"
_CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"'}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}

# Only a leading quote opens a quoted field; elsewhere, as in 5" pipe, it is a literal character.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_OPEN_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_QUOTE_CONTINUATION_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}(?:"?\z|",)'
_OUTSIDE, _INSIDE, _LOST = range(3)


def write_csv(
    df: DataFrame, path: str, mode: str = "error", gzip: bool = False
) -> None:
    """Write a DataFrame as a folder of CSV files with headers, using the given save mode."""
    df.write.mode(mode).options(
        **_CSV_OPTIONS,
        **(_GZIP_OPTIONS if gzip else {}),
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_tokens: Sequence[str] = (),
    *,
    tokens_in_text: bool = True,
    position: str | None = None,
) -> DataFrame:
    """Read a CSV file with a header, or a folder of such files.

    Only files with a line break inside a quoted field use multiline mode, which reads each file in
    a single task. An unclosed quote raises ``ValueError``, since it would consume subsequent rows.

    Args:
        schema: Applied by position, ignoring header names. A value that cannot be cast to its
            type fails the job. Without a schema, Spark infers the types in an extra pass.
        null_tokens: Strings to read as null, such as ``N/A``, in a column of any type.
        tokens_in_text: Whether to apply ``null_tokens`` to string columns, where they may be valid.
        position: The name of an extra column to add as a sort key for the original file order.
    """
    multiline_files = (
        _find_multiline_files(spark, path)
        if schema is None or _has_string_columns(schema)
        else []
    )
    paths_by_mode = {False: [path]}
    if multiline_files:
        all_files = map(exact_path, spark.read.text(path).inputFiles())
        paths_by_mode = {
            False: [file for file in all_files if file not in multiline_files],
            True: [*multiline_files],
        }

    def build_reader(multi_line: bool) -> DataFrameReader:
        options = {
            "nullValue": _NULL_MARKER,
            "mode": "FAILFAST",
            "multiLine": multi_line,
        }
        return spark.read.options(**_CSV_OPTIONS, **options)

    schema = (
        schema or build_reader(bool(multiline_files)).csv(path, inferSchema=True).schema
    )
    columns = [_cast_field(field, null_tokens, tokens_in_text) for field in schema]
    if position:
        sort_keys = (
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        columns.append(struct(*sort_keys).alias(position))
    return union_tables(
        build_reader(multi_line)
        .csv(paths, schema=to_string_schema(schema))
        .select(columns)
        for multi_line, paths in paths_by_mode.items()
        if paths
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from a CSV file's header."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def to_string_schema(schema: StructType) -> StructType:
    """Return the schema with every column typed as string, so that any value can be read."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def _has_string_columns(schema: StructType) -> bool:
    return any(isinstance(field.dataType, StringType) for field in schema)


def _cast_field(
    field: StructField, null_tokens: Sequence[str], tokens_in_text: bool
) -> Column:
    raw_value = col(f"`{field.name.replace('`', '``')}`")
    if isinstance(field.dataType, StringType):
        return when(
            ~raw_value.isin(*null_tokens if tokens_in_text else ()), raw_value
        ).alias(field.name)
    error_message = concat(
        lit(f"{field.name} is no {field.dataType.simpleString()}: "), raw_value
    )
    cast_error = when(~raw_value.isin("", *null_tokens), raise_error(error_message))
    return coalesce(raw_value.try_cast(field.dataType), cast_error).alias(field.name)


def _find_multiline_files(spark: SparkSession, path: str) -> set[str]:
    """Find files with a line break inside a quoted field. Scanning is cheaper than parsing."""
    open_quote_df = _read_quoted_lines(spark, path).filter(
        col("value").rlike(_OPEN_QUOTE_PATTERN)
    )
    files = {
        exact_path(file)
        for (file,) in open_quote_df.select("file").distinct().collect()
    }
    if files and (
        unclosed := _find_unclosed_quote_files(
            _read_quoted_lines(spark, *files)
        ).first()
    ):
        raise ValueError(f"a quote is never closed in {unclosed.file}")
    return files


def _read_quoted_lines(spark: SparkSession, *paths: str) -> DataFrame:
    lines_df = spark.read.text(list(paths)).filter(col("value").contains('"'))
    return lines_df.select(
        "value", "_metadata.file_path", "_metadata.file_block_start"
    ).toDF("value", "file", "split")


def _find_unclosed_quote_files(lines_df: DataFrame) -> DataFrame:
    """Find files that end inside a quoted field, or where a stray quote appears to close one.

    Each line defines a transition from every parser state. Transitions are composed within each
    file split and then across splits, so no task needs a whole file.
    """
    line = col("value")
    transitions = array(
        when(line.rlike(_OPEN_QUOTE_PATTERN), _INSIDE).otherwise(_OUTSIDE),
        when(~line.rlike(_QUOTE_CONTINUATION_PATTERN), _LOST)
        .when(concat(lit('"'), line).rlike(_OPEN_QUOTE_PATTERN), _INSIDE)
        .otherwise(_OUTSIDE),
        lit(_LOST),
    )

    def compose_transitions(order_by: str) -> Column:
        def apply_transition(states: Column, transition: Column) -> Column:
            return transform(states, lambda state: transition[state])

        sorted_transitions = sort_array(collect_list(struct(order_by, "moves")))[
            "moves"
        ]
        return aggregate(
            sorted_transitions, lit([_OUTSIDE, _INSIDE, _LOST]), apply_transition
        ).alias("moves")

    numbered_df = lines_df.withColumns(
        {"moves": transitions, "line": monotonically_increasing_id()}
    )
    by_file = (
        numbered_df.groupBy("file", "split")
        .agg(compose_transitions("line"))
        .groupBy("file")
    )
    return by_file.agg(compose_transitions("split")).filter(
        col("moves")[_OUTSIDE] != _OUTSIDE
    )
