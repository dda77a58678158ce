"""Corpus table schemas and helpers for reading, keying and joining documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, lpad, struct, xxhash64

from wardlight.llm.joins import sparse_lookup
from wardlight.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Build a compact string key that is shared only by duplicate rows and sorts by ``doc_id``, nulls last."""
    unsigned_id = col("doc_id").cast("bigint").bitwiseXOR(lit(-(2**63)))
    id_hex = coalesce(lpad(F.hex(unsigned_id), 16, "0"), lit("NULL"))
    return concat(id_hex, F.hex(xxhash64(text_or_empty())))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string, and add ``row_key``."""
    return select_texts(documents).withColumn("row_key", row_key())


def join_documents(documents: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialised table on ``row_key``, nesting their columns in a ``document`` struct."""
    nested = documents.select(row_key().alias("row_key"), struct("*").alias("document"))
    return sparse_lookup(nested, lookup_df, "row_key", how)


def clean_binary_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels by ``doc_id``, resolving conflicts to 1. Null IDs and non-binary labels are dropped."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
