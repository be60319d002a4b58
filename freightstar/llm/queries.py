"""Queries that run each operator with its production settings on a full table in a data folder.

The folder contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``source``), ``labels``
(``doc_id``, ``quality``, ``toxic``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size
from pyspark.sql.types import StructType

from freightstar.llm.exact_dedup import ExactDedupStream
from freightstar.llm.mixing import SourceMix, assign_cyclic_weights
from freightstar.llm.packing import tokenize_and_split, pack_pieces
from freightstar.llm.quality import LikelihoodRatio, score_quality
from freightstar.llm.repeats import remove_duplicate_substrings
from freightstar.llm.simhash import near_duplicates
from freightstar.llm.token_store import TokenStore
from freightstar.llm.tokenizer import TextEncoder
from freightstar.llm.toxicity import ClassifierChain
from freightstar.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from freightstar.llm.warc import read_archives, write_archives
from freightstar.operators.joins import broadcast_if_small
from freightstar.sources.literal import create_literal_df
from freightstar.sources.scratch import create_scratch_folder

SEQUENCE_TOKENS = 2048
REPEAT_BYTES = 400
SHINGLE_WORDS = 3
BIT_DISTANCE = 2
TOXIC_THRESHOLD = 0.5
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Store all token ids as directly addressable codes, and read back each document's checksum."""
    encoder = TextEncoder.from_file("byte_bpe_50k.json", end_id=2, by_word=True)
    documents_df = read_table(spark, folder, "documents")
    store = TokenStore.write(
        documents_df, create_scratch_folder(spark, "tokens"), encoder
    )
    return _with_checksum(store.documents())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and return per-document removal stats."""
    deduplicated_df = remove_duplicate_substrings(
        read_table(spark, folder, "documents"), REPEAT_BYTES
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read back each record's metadata."""
    archive_folder = create_scratch_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_folder)
    return read_archives(spark, archive_folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and checksum."""
    return plan_sequences(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources by weight and return the number of words sampled from each document."""
    return weighted_mix(read_table(spark, folder, "documents")).summary()


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicates(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier chain fitted on the labelled ones."""
    documents_df = read_table(spark, folder, "documents").select("doc_id", "text")
    scored_df = toxicity_chain(spark, folder).score(documents_df)
    is_toxic = (col("toxic_probability") >= TOXIC_THRESHOLD).alias("toxic")
    return scored_df.select("doc_id", is_toxic, "toxic_probability", "spam_probability")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its longest matching URL rule. Unmatched pages are allowed."""
    rules_schema = StructType.fromDDL("action string, host string, path string")
    return apply_url_rules(
        read_table(spark, folder, "pages"),
        create_literal_df(spark, URL_RULES, rules_schema),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all documents through exact deduplication and report which row is kept per text."""
    stream = ExactDedupStream(
        spark, f"{folder}/documents.parquet", create_scratch_folder(spark, "copies")
    )
    stream.catch_up()
    return stream.read().withColumnRenamed("digest", "text_sha256")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document by the base rules and its similarity to those labelled as good."""
    documents_df = read_table(spark, folder, "documents").select("doc_id", "text")
    trusted_ids_df = (
        read_table(spark, folder, "labels").filter("quality = 1").select("doc_id")
    )
    trusted_df = documents_df.join(
        broadcast_if_small(trusted_ids_df, trusted_ids_df.count()),
        "doc_id",
        "left_semi",
    )
    return score_quality(
        documents_df, LikelihoodRatio.fit(documents_df, trusted_df)
    ).drop("text")


def toxicity_chain(spark: SparkSession, folder: str) -> ClassifierChain:
    """Fit a classifier chain on the folder's labels: ``spam`` (quality 0), then ``toxic``."""
    labels_df = read_table(spark, folder, "labels").withColumn(
        "spam", col("quality") == 0
    )
    return ClassifierChain.fit(
        read_table(spark, folder, "documents"), labels_df, ["spam", "toxic"]
    )


def weighted_mix(documents_df: DataFrame) -> SourceMix:
    """Build a mix of 1.5x the word count, with cyclic source weights 3, 1, 2 and up to 2 epochs."""
    return SourceMix(
        documents_df,
        assign_cyclic_weights(documents_df, (3, 1, 2)),
        total=1.5,
        max_repeats=2,
    )


def plan_sequences(documents_df: DataFrame) -> DataFrame:
    """Compute the ``packed_sequences`` output for the given documents."""
    encoder = TextEncoder.from_file("word_bpe_49k.json", end_id=0, by_word=True)
    pieces_df = tokenize_and_split(documents_df, encoder, SEQUENCE_TOKENS)
    return pack_pieces(_with_checksum(pieces_df), SEQUENCE_TOKENS)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
