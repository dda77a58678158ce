"""From raw documents to token files for training a language model.

The pipeline filters out toxic documents, removes near-duplicates, and drops documents that contain
benchmark items. The rest are resampled to the target language mix and written as token ids. Each stage's
output is checkpointed to Parquet and read back, so downstream stages never recompute it.

Every stage except the last returns input rows unmodified, with all their columns. These stages treat null
text as empty, keep null ids, handle duplicate rows consistently, and return empty output for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from wardlight.llm.decontamination import drop_contaminated, find_leaks
from wardlight.llm.documents import read_corpus_table
from wardlight.llm.jaccard_join import jaccard_join, deduplicate_by_class
from wardlight.llm.queries import (
    TOXICITY_THRESHOLD,
    export_tokens,
    fit_language_mixture,
    read_labels,
)
from wardlight.llm.toxicity import fit_toxicity
from wardlight.session import build_session, new_scratch_path
from wardlight.sources.files import Folder, VersionedDirectory


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_labels(spark, sf_dir, "toxic"),
    )
    return model.keep_harmless(docs, TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near-duplicates. Empty texts form one group."""
    return deduplicate_by_class(docs, jaccard_join(docs, count_links=False))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match each language's target token share. Empty texts are dropped."""
    return fit_language_mixture(spark, docs, sf_dir).sample(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write token files to ``path`` or a new shared directory; return each row's location and checksum."""
    return export_tokens(docs, path)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_languages),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each output is checkpointed under its stage name in ``work_dir``, which defaults to a new shared
    directory. Token files are stored in the latest version of its ``token_files`` subdirectory.
    Rerunning with the same ``work_dir`` resumes after the last completed stage.
    """
    work = Folder(spark, work_dir or new_scratch_path(spark, "corpus-pipeline"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not work.holds(name):
            options = (
                {"path": _next_token_output_path(spark, work)}
                if stage is write_tokens
                else {}
            )
            work.write_once(name, stage(spark, docs, sf_dir, **options).write.parquet)
        docs = spark.read.parquet(f"{work.path}/{name}")
    return docs


def _next_token_output_path(spark: SparkSession, work: Folder) -> str:
    versions = VersionedDirectory(spark, f"{work.path}/token_files")
    return f"{versions.folder.path}/{versions.next_name()}"


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--work",
        required=True,
        help="the folder for each stage's result and for the token files",
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.work).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()
