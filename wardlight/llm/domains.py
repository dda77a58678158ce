"""A naive Bayes classifier in Spark SQL that estimates each document's domain probabilities."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    log,
    lower,
    posexplode,
    split,
    xxhash64,
    zip_with,
)

from wardlight.llm.documents import select_keyed_texts, text_or_empty
from wardlight.llm.sampling import bounded_sample
from wardlight.session import cores, materialise
from wardlight.sources.tables import collect_bounded

# Together, these limits keep the broadcast model under about 50 MB.
MAX_DOMAINS = 64
MAX_VOCAB_SIZE = 100_000
_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """Domain labels, their log priors, and a vocabulary table of ``log_likelihoods`` keyed by word ``digest``."""

    domains: list[str]
    log_priors: list[float]
    vocabulary: DataFrame

    def memberships(
        self, documents: DataFrame, max_effective_words: float = 12.0
    ) -> DataFrame:
        """Return ``row_key``, ``doc_id``, ``n_repeats``, ``n_tokens`` and ``posteriors`` for each distinct row.

        Text is tokenised on whitespace. Naive Bayes is overconfident on long texts, even those that
        mix domains, so log-likelihoods are scaled to count as at most ``max_effective_words`` words.
        Texts with no in-vocabulary words fall back to the priors.
        """
        words = select_keyed_texts(documents).select(
            "row_key", "doc_id", posexplode(_split_words()).alias("place", "word")
        )
        joined = words.join(
            broadcast(self.vocabulary), xxhash64("word") == col("digest"), "left"
        )
        sums = [
            coalesce(F.sum(get("log_likelihoods", i)), lit(0.0))
            for i in range(len(self.domains))
        ]
        # Map-side aggregation reduces the shuffle to one small row per document.
        doc_stats = joined.groupBy("row_key", "doc_id").agg(
            count_if(col("place") == 0).alias("n_repeats"),
            count_if(col("word") != "").alias("n_words"),
            F.count("digest").alias("n_known"),
            array(*sums).cast("array<double>").alias("sums"),
        )
        damping = greatest("n_repeats", col("n_known") / max_effective_words)
        priors = lit(self.log_priors).cast("array<double>")
        return (
            doc_stats.withColumn(
                "scores",
                zip_with("sums", priors, lambda total, prior: total / damping + prior),
            )
            .withColumn(
                "odds",
                expr("transform(scores, score -> exp(score - array_max(scores)))"),
            )
            .selectExpr(
                "row_key",
                "doc_id",
                "n_repeats",
                "n_words div n_repeats AS n_tokens",
                "transform(odds, own -> own / aggregate(odds, 0D, (total, other) -> total + other)) AS posteriors",
            )
        )


def fit_domains(
    labelled_df: DataFrame, max_examples: int = 10_000, vocab_size: int = 20_000
) -> DomainClassifier:
    """Fit on up to ``max_examples`` rows (``doc_id``, ``text``, ``domain``), using their most frequent words.

    Rows with a null domain are ignored. If no rows remain, the classifier has no domains.
    """
    if vocab_size > MAX_VOCAB_SIZE:
        raise ValueError(
            f"a vocabulary of more than {MAX_VOCAB_SIZE} words is too large to broadcast"
        )
    valid_df = labelled_df.select(
        "doc_id", "text", col("domain").cast("string")
    ).filter("domain IS NOT NULL")
    sample = bounded_sample(valid_df, "doc_id, text", max_examples)
    examples = materialise(sample.repartition(cores(labelled_df.sparkSession)))
    doc_counts = dict(
        sorted(
            collect_bounded(examples.groupBy("domain").count(), MAX_DOMAINS, "domains")
        )
    )

    words = examples.select("domain", explode(_split_words()).alias("word")).filter(
        "word != ''"
    )
    by_domain = array(
        *(count_if(col("domain") == domain) for domain in doc_counts)
    ).cast("array<bigint>")
    word_counts = words.groupBy(xxhash64("word").alias("digest")).agg(
        F.count("*").alias("n"), by_domain.alias("counts")
    )
    top_words = materialise(word_counts.orderBy(desc("n"), "digest").limit(vocab_size))

    smoothed = [col("counts")[i] + _SMOOTHING for i in range(len(doc_counts))]
    _, *totals = top_words.agg(F.count("*"), *map(F.sum, smoothed)).first()
    log_likelihoods = array(
        *(log(count / total) for count, total in zip(smoothed, totals))
    ).cast("array<double>")
    log_priors = [
        math.log(n_docs / sum(doc_counts.values())) for n_docs in doc_counts.values()
    ]
    return DomainClassifier(
        list(doc_counts),
        log_priors,
        top_words.select("digest", log_likelihoods.alias("log_likelihoods")),
    )


def _split_words() -> Column:
    return split(lower(text_or_empty()), r"\s+")
