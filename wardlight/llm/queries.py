"""Corpus operators with production settings, exposed as queries over a Spark session and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wardlight.llm.decontamination import find_leaks, flag_contaminated
from wardlight.llm.documents import read_corpus_table
from wardlight.llm.domains import fit_domains
from wardlight.llm.jaccard_join import jaccard_join
from wardlight.llm.mixing import Mixture, MixtureConfig, fit_mixture
from wardlight.llm.quality import extract_statistics, fit_quality
from wardlight.llm.sharding import SlotMapStore, assign_shards
from wardlight.llm.token_files import read_token_files, write_token_files
from wardlight.llm.toxicity import fit_toxicity
from wardlight.llm.url_filter import apply_url_rules, write_rule_index
from wardlight.session import materialise, new_scratch_path
from wardlight.sources.tables import create_small_dataframe

QUALITY_THRESHOLD = 0.5
# Below 0.5 because keeping a toxic document is more costly than dropping a harmless one.
TOXICITY_THRESHOLD = 0.3
N_SHARDS = 40
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
LANGUAGE_MIX = MixtureConfig({"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}, budget=0.6)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels for evaluation."""
    held_out = _is_held_out(remainder=1, modulus=3)
    statistics_df = materialise(
        extract_statistics(read_corpus_table(spark, data_dir, "documents"))
    )
    model = fit_quality(
        statistics_df, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _with_prediction(model.score(statistics_df), held_out, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a quarter of the labels for evaluation."""
    held_out = _is_held_out(remainder=2, modulus=4)
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _with_prediction(model.score(documents), held_out, TOXICITY_THRESHOLD)


def document_shards(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign every document to one of 40 shards balanced by byte size. ``slot`` is its position in the shard."""
    store = SlotMapStore(
        spark, f"{work_dir or new_scratch_path(spark, 'shards')}/slot_map"
    )
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), store, N_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, either verbatim or with different values."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(
        documents,
        find_leaks(documents, read_corpus_table(spark, data_dir, "benchmark")),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count for the target language mixture."""
    return fit_language_mixture(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    ).decisions()


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. Unmatched pages are allowed."""
    index_path = new_scratch_path(spark, "url-rules")
    write_rule_index(
        create_small_dataframe(
            spark, URL_RULES, "host string, path string, verdict string"
        ),
        index_path,
    )
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), index_path
    )
    return verdicts.drop("url")


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's offset, length and checksum."""
    return export_tokens(read_corpus_table(spark, data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` from the labels table, aliasing the latter to ``label``."""
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def fit_language_mixture(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> Mixture:
    """Fit sampling rates for ``documents``, training the language classifier on tagged documents in ``data_dir``."""
    labelled = read_corpus_table(spark, data_dir, "documents").withColumnRenamed(
        "lang", "domain"
    )
    return fit_mixture(documents, fit_domains(labelled), LANGUAGE_MIX)


def export_tokens(
    documents: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each document.

    ``path`` defaults to a new shared scratch directory. The tokenizer is loaded from ``tokenizer_dir``,
    which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = documents.sparkSession
    path = path or new_scratch_path(spark, "token-files")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(documents, path, tokenizer_file, END_ID)
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def _is_held_out(remainder: int, modulus: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % modulus).eqNullSafe(remainder)


def _with_prediction(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
