"""Resample a corpus to target domain weights, using soft domain memberships.

Each document i gets a sampling rate r(i) between 0 and ``max_rate``. Given its token count t(i) and
posteriors p(i), the expected token count per domain is ``sum(r(i) * t(i) * p(i))``. Projected
gradient descent fits the rates to minimise the squared error between these totals and the targets.

A gradient step updates every rate by the dot product of p(i) and one short vector. The rates are
therefore never stored: they are computed as a fold over these vectors, and each iteration is a single
aggregation over a narrow table. All per-document processing runs in Spark SQL.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    when,
)

from wardlight.functions.chance import uniform
from wardlight.functions.literals import array_literal
from wardlight.llm.documents import join_documents
from wardlight.llm.domains import DomainClassifier
from wardlight.session import materialise

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture and optimiser settings.

    ``weights`` are the relative token shares per domain, and ``budget`` is the output size as a multiple
    of the corpus size. Fitting stops when all totals are within ``tolerance`` (a fraction of the output
    size) of their targets, or change by no more than that.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 40
    seed: int = 0

    def __post_init__(self) -> None:
        if min(*self.weights.values(), self.budget, self.max_rate) < 0:
            raise ValueError("weights, budget and rate can't be negative")

    @property
    def first_rate(self) -> float:
        """Return the initial sampling rate for all documents."""
        return float(min(self.budget, self.max_rate))


@dataclass(frozen=True)
class Mixture:
    """Domain memberships with each document's ``rate`` and ``n_copies``, plus target and expected tokens per domain."""

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, the ``posteriors`` map, ``rate`` and ``n_copies`` for every input row."""
        posterior_map = map_from_arrays(
            array_literal(list(self.targets), "array<string>"), "posteriors"
        )
        exploded_df = self.rates.withColumn(
            "repeat", explode(sequence(lit(1), "n_repeats"))
        )
        return exploded_df.select(
            "doc_id", "n_tokens", posterior_map.alias("posteriors"), "rate", "n_copies"
        )

    def sample(self, documents: DataFrame) -> DataFrame:
        """Return ``n_copies`` unmodified copies of each document row that the rates were fitted on."""
        sampled_df = join_documents(
            documents,
            self.rates.filter("n_copies > 0").select("row_key", "n_copies"),
            "inner",
        )
        return sampled_df.withColumn(
            "copy", explode(sequence(lit(1), "n_copies"))
        ).select("document.*")


def fit_mixture(
    documents: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> Mixture:
    """Fit each document's sampling rate and derive its copy count by stochastic rounding.

    Domains without a weight get 0, and weights of domains unknown to the classifier are redistributed.
    If no weight remains, all documents get the same rate. Targets that are infeasible under ``max_rate``
    are approximated as closely as possible, with a warning. Texts without tokens get rate 0.
    Sampling depends only on the seed, id and text, so duplicate rows get the same result.
    """
    domains = classifier.domains
    memberships = materialise(classifier.memberships(documents))
    available_tokens, gram = _aggregate_domain_totals(
        memberships, len(domains), lit(1.0), max_rate=math.inf
    )
    weights = np.array([config.weights.get(domain, 0.0) for domain in domains])
    targets = config.budget * (
        available_tokens.sum() * weights / weights.sum()
        if weights.any()
        else available_tokens
    )

    steps, expected = _run_gradient_descent(memberships, config, targets, gram)
    if np.abs(expected - targets).sum() > 0.01 * targets.sum():
        log.warning(
            "the tokens of %s come to %s, not to the targets %s",
            domains,
            expected.round(),
            targets.round(),
        )

    rate = when(col("n_tokens") > 0, _sampling_rate(config, steps)).otherwise(0.0)
    n_copies = expr(f"int(floor(rate + {uniform('mixing', config.seed, 'row_key')}))")
    rates = memberships.withColumn("rate", rate).withColumn("n_copies", n_copies)
    return Mixture(
        rates,
        dict(zip(domains, targets.tolist())),
        dict(zip(domains, expected.tolist())),
    )


def _run_gradient_descent(
    memberships: DataFrame, config: MixtureConfig, targets: np.ndarray, gram: np.ndarray
) -> tuple[list, np.ndarray]:
    """Run projected gradient descent and return the accepted steps and the resulting token totals.

    With residuals preconditioned by the inverse Gram matrix, a step of size 1 never overshoots and solves
    the problem exactly unless a rate hits a bound. Rates clipped at a bound stop responding, which would
    slow convergence, so they are progressively down-weighted in the preconditioner while the loss decreases.
    """

    def weighted_residuals(
        totals: np.ndarray, preconditioner: np.ndarray
    ) -> np.ndarray:
        return np.linalg.pinv(preconditioner, rcond=1e-9, hermitian=True) @ (
            targets - totals
        )

    def loss(totals: np.ndarray) -> float:
        return (targets - totals) @ weighted_residuals(totals, gram)

    def is_close(totals: np.ndarray, reference: np.ndarray) -> bool:
        return np.allclose(
            totals, reference, rtol=0, atol=config.tolerance * targets.sum()
        )

    steps = []
    expected = config.first_rate * gram.sum(axis=0)
    free_gram = gram
    damping = 1.0
    for _ in range(config.max_steps):
        if is_close(expected, targets):
            break
        step = weighted_residuals(
            expected, free_gram + damping * (gram - free_gram)
        ).tolist()
        new_expected, new_free_gram = _aggregate_domain_totals(
            memberships,
            len(targets),
            _sampling_rate(config, [*steps, step]),
            config.max_rate,
        )
        is_stalled = is_close(new_expected, expected) or loss(new_expected) >= loss(
            expected
        )
        if is_stalled and damping == 1:
            break
        if loss(new_expected) < loss(expected):
            steps = [*steps, step]
            expected = new_expected
            free_gram = new_free_gram
        damping = 1.0 if is_stalled else damping / 8
    return steps, expected


def _sampling_rate(config: MixtureConfig, steps: list[list[float]]) -> Column:
    """Compute a document's rate by replaying the gradient steps, clipping to the bounds after each step."""

    def apply_step(rate: Column, step: Column) -> Column:
        updated_rate = sum(
            (col("posteriors")[i] * step[i] for i in range(len(steps[0]))), rate
        )
        return least(greatest(updated_rate, lit(0.0)), lit(float(config.max_rate)))

    initial_rate = lit(config.first_rate)
    return (
        aggregate(
            array_literal(steps, "array<array<double>>"), initial_rate, apply_step
        )
        if steps
        else initial_rate
    )


def _aggregate_domain_totals(
    memberships: DataFrame, n_domains: int, rate: Column, max_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the expected tokens per domain, and the Gram matrix ``t * p * p'`` over documents not at a rate bound."""
    by_domain = memberships.withColumn("rate", rate).select(
        "*", posexplode("posteriors").alias("domain_no", "share")
    )
    tokens = expr("n_repeats * n_tokens * share")
    is_free = (col("rate") > 0) & (col("rate") < max_rate)
    factors = [
        col("rate"),
        *(col("posteriors")[i] * is_free.cast("int") for i in range(n_domains)),
    ]
    sums = np.zeros((n_domains, len(factors)))
    for index, *totals in (
        by_domain.groupBy("domain_no")
        .agg(*(F.sum(tokens * factor) for factor in factors))
        .collect()
    ):
        sums[index] = totals
    return sums[:, 0], sums[:, 1:]
