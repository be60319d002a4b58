"""Small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from freightstar import plain_sql
from tests.support import create_df

_SYLLABLES = ["ka", "lo", "mi", "né", "su", "tor", "ven", "ß", "qui", "an", "ol", "re"]


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Null, empty, blank and long texts, null and boundary ids, a duplicate id and a duplicate row.
EDGE_CASE_ROWS = [
    (-(2**63), generate_text(901, 30)),
    (2**63 - 1, "naïve 日本語 🙂 x\x00y\r\n\tZ"),
    (None, generate_text(902, 90)),
    (None, None),
    (1001, None),
    (1002, ""),
    (1003, " \n\t\x0b\x0c\r"),
    (1004, generate_text(903, 30_000)),
    (1005, generate_text(904, 120)),
    (1005, generate_text(904, 120)),
    (1006, "one"),
    (1006, "Two words"),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions.

    ``extra_columns`` adds placeholder columns for testing name collisions.
    """
    placeholders = {name: lit("extra") for name in extra_columns}
    return (
        create_df(spark, "doc_id long, text string", rows)
        .repartition(3)
        .withColumns(placeholders)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_sample_folder(scale: str = "sf0.01") -> str:
    """Return the path to the shared sample tables for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a shared sample table as row tuples."""
    arrow_table = pq.read_table(
        f"{get_sample_folder(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def load_reference_tokenizer(filename: str) -> Tokenizer:
    """Load a tokenizer directly from its file."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


def run_reference_sql(query_name: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a query's reference SQL in DuckDB and return the column names and sorted rows."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    result = connection.sql(plain_sql.load_statement(query_name))
    return result.columns, sort_rows(result.fetchall())
