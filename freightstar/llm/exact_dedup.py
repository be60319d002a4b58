"""Streaming exact deduplication of documents, with state that never expires.

The stream stores one small record per digest in RocksDB: the row count, the ID and locator of the
retained row, and the locator of the first text seen. A locator is a file path and a row index.
Texts are never stored in state. When a digest repeats, the first text and the new ones are re-read
from the source files and compared in full, so a hash collision never drops a document.

The implementation uses only the DataFrame and Structured Streaming APIs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    replace,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from freightstar.llm.frames import null_safe_skew_join
from freightstar.operators.joins import broadcast_if_small
from freightstar.session import session_defaults
from freightstar.sources.folders import exact_path
from freightstar.sources.scratch import materialize, create_scratch_folder
from freightstar.sources.versioned import BatchLog
from freightstar.streaming.job import StreamJob

# Each shuffle partition has a RocksDB instance whose off-heap memory outlives the stream.
_UNLOAD_STATE_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


class ExactDedupStream(StreamJob):
    """Deduplicate documents in the Parquet files at ``input_path``. The files must be immutable.

    Only identical texts are duplicates, with null treated as empty. The row with the largest
    ``doc_id`` in each group is retained, even if it arrives in a later batch. Null IDs sort lowest,
    and ties, such as repeated rows, go to the last row by file and position. Texts are compared in
    full regardless of length. Other columns are ignored, and empty input gives an empty result.

    Each task partially aggregates rows by digest before the shuffle, and likewise deduplicates
    texts before comparing them, so a very large duplicate group does not cause task skew.

    Args:
        input_path: A Parquet file, or a directory that may receive new Parquet files.
        folder: Directory for state and results. A new job resumes from any existing state.
        schema: Schema of the input files; inferred if omitted.
        digest: Hashes a text to a string. A weaker hash is slower but does not affect correctness.
        files_per_batch: Maximum files per micro-batch. Defaults to all available files.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        folder: str,
        *,
        schema: StructType | None = None,
        digest: Callable[[Column], Column] = sha256,
        files_per_batch: int | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self._inbox = input_path
        self._files_per_batch = files_per_batch
        self._schema = schema or spark.read.parquet(input_path).schema
        parent, _, name = input_path.rstrip("/").rpartition("/")
        reader = spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source only accepts a single file if its name is a glob pattern.
        stream_df = _select_with_locator(reader.parquet(f"{parent or '.'}/{{{name}}}"))
        self._digest = digest(col("text")).alias("digest")
        self._sightings = stream_df.select("doc_id", "locator", self._digest)

        ledger_schema = self.changes().schema.toNullable()
        self._ledger = BatchLog(spark, f"{folder}/ledger", ledger_schema)
        self._collisions = BatchLog(
            spark, f"{folder}/collisions", StructType([ledger_schema["digest"]])
        )

    def changes(self) -> DataFrame:
        """Return the updated state of each digest in a batch, unioned with the batch's rows."""
        first_locator = F.min(struct("seen", "locator"))["locator"].alias("witness")
        timestamped_df = self._sightings.withColumn("seen", current_timestamp())
        groups_df = timestamped_df.groupBy("digest").agg(
            *_duplicate_group_aggregates(), first_locator
        )
        return groups_df.unionByName(self._sightings, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Compare the texts of repeated digests to detect hash collisions, then log the batch."""
        repeated_df = batch_df.filter("group_size > 1").select(
            "digest", col("witness").alias("locator")
        )
        new_rows_df = batch_df.filter("locator IS NOT NULL").select("digest", "locator")
        candidates_df = null_safe_skew_join(
            new_rows_df, repeated_df.select("digest"), "digest", "left_semi"
        ).union(repeated_df)
        texts_df = self._read_back(candidates_df).select("text").distinct()
        collisions_df = texts_df.groupBy(self._digest).count().filter("count > 1")
        self._collisions.append(collisions_df, batch_id)
        self._ledger.append(batch_df, batch_id)

    def catch_up(self) -> None:
        """Process all available input. In single-batch mode, unload state stores on commit."""
        with session_defaults(
            self.spark, {} if self._files_per_batch else _UNLOAD_STATE_CONF
        ):
            super().catch_up()

    def read(self) -> DataFrame:
        """Return the deduplication result for every row processed so far.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.
        """
        return self._verdicts().drop("locator")

    def kept_rows(self) -> DataFrame:
        """Return the retained rows with all their original columns."""
        retained_df = self._verdicts().filter("kept").select("locator")
        return (
            self._scan(self._inbox)
            .join(retained_df, "locator", "left_semi")
            .select("row.*")
        )

    def _verdicts(self) -> DataFrame:
        ledger_df = self._ledger.read()
        collisions_df = self._collisions.read()
        rows_df = ledger_df.filter("locator IS NOT NULL").select(
            "doc_id", "locator", "digest"
        )
        groups_df = (
            ledger_df.filter("locator IS NULL")
            .groupBy("digest")
            .agg(
                F.max("group_size").alias("group_size"), F.max("keeper").alias("keeper")
            )
        )
        result_df = null_safe_skew_join(rows_df, groups_df, "digest")
        if not collisions_df.isEmpty():
            colliding_rows_df = null_safe_skew_join(
                rows_df, collisions_df, "digest", "left_semi"
            )
            texts_df = colliding_rows_df.join(
                self._read_back(colliding_rows_df), "locator"
            )
            regrouped_df = null_safe_skew_join(
                texts_df,
                texts_df.groupBy("text").agg(*_duplicate_group_aggregates()),
                "text",
            )
            collision_free_df = null_safe_skew_join(
                result_df, collisions_df, "digest", "left_anti"
            )
            result_df = collision_free_df.unionByName(regrouped_df.drop("text"))
        return result_df.select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("locator") == col("keeper.locator")).alias("kept"),
            "digest",
            "locator",
        )

    def _read_back(self, locators_df: DataFrame) -> DataFrame:
        """Look up the ``text`` for each ``locator``, scanning only the referenced files.

        File paths make locators too large to broadcast, so the locator's hash is the join key. A
        hash collision may add extra rows from the same files, but never omits a requested row.
        """
        locator_hash = xxhash64("locator").alias("place")
        locators_df = materialize(locators_df.select("locator.file", locator_hash))
        counts_by_file = dict(locators_df.groupBy("file").count().collect())
        keys_df = broadcast_if_small(
            locators_df.select("place"), sum(counts_by_file.values())
        )
        texts_df = self._scan(*map(exact_path, counts_by_file)).select(
            "locator", "text", locator_hash
        )
        return texts_df.join(keys_df, "place", "left_semi").drop("place")

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return _select_with_locator(reader.parquet(*paths))


def drop_exact_duplicates(documents_df: DataFrame) -> DataFrame:
    """Deduplicate a batch DataFrame with ``ExactDedupStream``, preserving all columns."""
    spark = documents_df.sparkSession
    folder = create_scratch_folder(spark, "copies")
    documents_df.write.parquet(f"{folder}/inbox")
    stream = ExactDedupStream(
        spark, f"{folder}/inbox", folder, schema=documents_df.schema
    )
    stream.catch_up()
    return stream.kept_rows()


def _select_with_locator(source_df: DataFrame) -> DataFrame:
    metadata = source_df.metadataColumn("_metadata")
    # Normalize URIs without a host, which streaming and batch reads format differently.
    file_path = replace(metadata["file_path"], lit(":///"), lit(":/"))
    return source_df.select(
        "doc_id",
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        struct(file_path.alias("file"), metadata["row_index"].alias("row")).alias(
            "locator"
        ),
        struct("*").alias("row"),
    )


def _duplicate_group_aggregates() -> list[Column]:
    return [
        count("*").alias("group_size"),
        F.max(struct("doc_id", "locator")).alias("keeper"),
    ]
