"""Gradient-boosted trees with log loss (Friedman, 2001), trained by distributed histogram aggregation.

Spark ML's boosting has no leaf-count limit, per-tree feature subsampling or early stopping with patience.

Trees are fitted sequentially, with at most one pass over the data per tree level.
Rows stay cached on the executors, using at most one byte per feature, and only fixed-size histograms are transferred.
The model doesn't depend on how the rows are partitioned.
"""

import json
import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, expr

from wardlight.functions.arrow import (
    gc_freeze_libraries,
    register_modules_by_value,
    to_matrix,
)
from wardlight.functions.chance import random_bits
from wardlight.learning import histogram_trees
from wardlight.learning.histogram_trees import (
    N_BINS,
    Bins,
    Block,
    Boosting,
    Request,
    Split,
    HistogramAggregator,
    Tree,
    fit_trees,
    probability,
    add_tree_predictions,
)
from wardlight.session import cores, materialise
from wardlight.sources.files import Folder

register_modules_by_value(histogram_trees.__name__, __name__)

# Minimum task size: a pass over this many rows (about 12 MB) takes roughly as long as launching a task.
LEAST_ROWS_PER_TASK = 250_000
_MOST_ROWS_PER_TASK = 4_000_000
_BATCHES_PER_BLOCK = 13
_BATCHES_PER_COUNT = 4
# Feature values are ranked in range slices of about this many rows, with boundaries taken from a sample.
_ROWS_PER_SLICE = 250_000
_SAMPLES_PER_SLICE = 32
# Update the cached log odds after this many trees, instead of recomputing them in every pass.
_TREES_PER_UPDATE = 4
# Checkpoint to shared storage after this many trees, to bound recomputation when an executor is lost.
_TREES_PER_CHECKPOINT = 7 * _TREES_PER_UPDATE
# Approximate maximum number of task histograms merged by a single process.
_FAN_IN = 16
# With more tasks than this, histograms are reduced on the executors before being collected.
_MOST_FETCHED = 8
# Target row count and maximum fraction of the sample used to choose speculative splits.
_PILOT_ROWS, _MOST_PILOT_SHARE = 32_768, 0.25

Batches = Iterator[pa.RecordBatch]
# Sparse encoding for network transfer: length, bitmap of non-zero cells, and non-zero values.
PackedHistogram = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model: the base log odds and the trees whose predictions are added to them."""

    base: float
    trees: Sequence[Tree]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted probability ``proba_1`` from the ``vector`` column."""
        base_log_odds, trees = self.base, self.trees

        @arrow_udf("double")
        def proba_1(vector: pa.Array) -> pa.Array:
            columns = to_matrix(vector).T.copy()
            return pa.array(
                probability(
                    add_tree_predictions(
                        np.full(len(vector), base_log_odds), trees, columns.__getitem__
                    )
                )
            )

        # Marked nondeterministic only to stop Catalyst from duplicating the UDF call in a filter.
        return df.withColumn("proba_1", proba_1.asNondeterministic()("vector"))

    def save(self, directory: Folder) -> None:
        """Save the model to a directory."""
        directory.write_text("trees.json", json.dumps(asdict(self)))

    @classmethod
    def load(cls, directory: Folder) -> "BoostedTrees":
        """Load a model written by ``save``."""
        return cls(**json.loads(directory.read_text("trees.json")))


def boost(settings: Boosting, train: DataFrame) -> BoostedTrees:
    """Fit boosted trees on materialised ``vector`` and ``readmitted`` columns, with subsampling keyed on ``row_no``."""
    n_rows, n_positive = train.selectExpr(
        "count(*)", "count_if(readmitted = 1)"
    ).first()
    if not n_rows:
        raise ValueError("there are no rows to train on")
    base_log_odds = math.log((n_positive + 0.5) / (n_rows - n_positive + 0.5))
    bins = compute_bins(train, n_rows)
    n_tasks = _choose_task_count(
        n_rows, train.rdd.getNumPartitions(), cores(train.sparkSession)
    )
    blocks = _blocks(train.coalesce(n_tasks), bins, base_log_odds)
    if n_tasks > 1:
        # Speculative splits help narrow, deep trees. A full level nearly always has a miss, so it still needs a pass.
        is_narrow = settings.most_leaves < 2**settings.most_depth
        estimator = (
            _build_sample_estimator(train, n_rows, bins, base_log_odds)
            if is_narrow
            else None
        )
        with closing(_DistributedAggregator(blocks, bins)) as aggregator:
            trees = fit_trees(settings, bins, aggregator, estimator)
    else:
        trees = _fit_in_single_task(settings, bins, blocks)

    def resolve_thresholds(splits: Sequence[Split]) -> list[Split]:
        return [
            (leaf, feature, bins.edges[feature][bin_index])
            for leaf, feature, bin_index in splits
        ]

    return BoostedTrees(
        base_log_odds,
        [(resolve_thresholds(splits), values) for splits, values in trees],
    )


def _choose_task_count(n_rows: int, n_partitions: int, n_cores: int) -> int:
    """Choose a task count that runs in few waves, since each of roughly a thousand passes launches every task."""
    n_tasks = min(n_partitions, math.ceil(n_rows / LEAST_ROWS_PER_TASK))
    n_waves = math.ceil(n_rows / n_cores / _MOST_ROWS_PER_TASK)
    return n_tasks if n_tasks <= _FAN_IN else min(n_tasks, n_waves * n_cores)


def compute_bins(train: DataFrame, n_rows: int) -> Bins:
    """Compute each feature's bin edges: one bin per distinct value if they fit, otherwise exact quantiles.

    Each value's quantile weight is capped at one bin's share of the rows, leaving the other bins for rarer values.
    """
    slices = materialise(
        _cumulative_value_weights(
            train.select("vector"), most_weight=n_rows // N_BINS + 1
        )
    )
    sizes = slices.selectExpr(
        "feature", "slice_no", "size(values) AS n", "element_at(so_far, -1) AS weight"
    )
    totals = sizes.selectExpr(
        "feature",
        "slice_no",
        "sum(n) OVER (PARTITION BY feature) AS n_values",
        "sum(weight) OVER (PARTITION BY feature) AS total",
        "sum(weight) OVER (PARTITION BY feature ORDER BY slice_no) - weight AS earlier",
    )
    ranked = slices.join(broadcast(totals), ["feature", "slice_no"]).selectExpr(
        *totals.columns, "inline(arrays_zip(values, so_far)) AS (value, so_far)"
    )
    bin_index = expr(
        f"IF(n_values <= {N_BINS}, earlier + so_far, (earlier + so_far - 1) * {N_BINS} div total)"
    )
    edges = {}
    for feature, _, edge in sorted(
        ranked.groupBy("feature", bin_index).agg(F.max("value")).collect()
    ):
        edges.setdefault(feature, []).append(edge)
    return Bins(list(edges.values()))


def _cumulative_value_weights(df: DataFrame, most_weight: int) -> DataFrame:
    """Return sorted distinct ``values`` and their cumulative weights (``so_far``) per ``feature`` and ``slice_no``.

    Values are shuffled as arrays: synthetic rows make most of them distinct, so one row per value would be expensive.
    """
    sample = to_matrix(
        df.sample(_SAMPLES_PER_SLICE / _ROWS_PER_SLICE, seed=0).toArrow()["vector"]
    )
    boundaries = dict(
        enumerate(np.sort(sample, axis=0)[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE].T)
    )

    def count_values(batches: Batches) -> Batches:
        for chunk in batched(batches, _BATCHES_PER_COUNT):
            for feature, column in enumerate(
                to_matrix(pa.Table.from_batches(chunk)["vector"]).T
            ):
                values, counts = np.unique(column, return_counts=True)
                slice_nos, starts = np.unique(
                    np.searchsorted(boundaries.get(feature, []), values),
                    return_index=True,
                )
                list_columns = (
                    pa.ListArray.from_arrays(np.r_[starts, len(values)], arr)
                    for arr in (values, counts)
                )
                keys = np.full(len(starts), feature), slice_nos
                yield pa.record_batch(
                    [*keys, *list_columns], ["feature", "slice_no", "values", "counts"]
                )

    def merge_counts(parts: pa.Table) -> pa.Table:
        values, inverse_indices = np.unique(
            pc.list_flatten(parts["values"]).to_numpy(), return_inverse=True
        )
        counts = np.bincount(
            inverse_indices, pc.list_flatten(parts["counts"]).to_numpy()
        ).astype(np.int64)
        list_columns = {
            "values": [values],
            "so_far": [np.minimum(counts, most_weight).cumsum()],
        }
        return pa.table(
            {
                "feature": parts["feature"][:1],
                "slice_no": parts["slice_no"][:1],
                **list_columns,
            }
        )

    slice_schema = "feature bigint, slice_no bigint, values array<double>"
    counts_df = df.mapInArrow(count_values, f"{slice_schema}, counts array<bigint>")
    return counts_df.groupBy("feature", "slice_no").applyInArrow(
        merge_counts, f"{slice_schema}, so_far array<bigint>"
    )


def _blocks(train: DataFrame, bins: Bins, base_log_odds: float) -> RDD:
    """Bin the rows and pack them into blocks, each stored as a dict of ``Block`` fields.

    Returns an RDD because planning a query for each of roughly a thousand passes would cost more than running them.
    """

    def pack_blocks(batches: Batches) -> Batches:
        for chunk in batched(
            (_bin_rows(batch, bins) for batch in batches), _BATCHES_PER_BLOCK
        ):
            block = Block.of(*map(np.hstack, zip(*chunk)), base_log_odds)
            yield pa.record_batch({"block": [pickle.dumps(vars(block))]})

    packed = _with_sampling_draws(train).mapInArrow(pack_blocks, "block binary")
    return materialise(packed).rdd.map(lambda row: pickle.loads(row.block))


def _with_sampling_draws(train: DataFrame) -> DataFrame:
    draw_expr = random_bits(
        "boosting", 0, "row_no", *(["copy_no"] if "copy_no" in train.columns else [])
    )
    return train.selectExpr("vector", "readmitted", f"{draw_expr} AS lot")


def _bin_rows(rows: pa.RecordBatch | pa.Table, bins: Bins) -> tuple[np.ndarray, ...]:
    labels = rows["readmitted"].to_numpy().astype(np.uint8)
    draws = rows["lot"].to_numpy().astype(np.uint32)
    return bins.of(to_matrix(rows["vector"]).T), labels, draws


def _build_sample_estimator(
    train: DataFrame, n_rows: int, bins: Bins, base_log_odds: float
) -> HistogramAggregator | None:
    """Build a histogram estimator from a bounded sample. It is only used to choose exact histograms to prefetch."""
    sample = (
        _with_sampling_draws(train)
        .sample(min(_PILOT_ROWS / n_rows, _MOST_PILOT_SHARE), seed=0)
        .toArrow()
    )
    if not len(sample):
        return None
    block = Block.of(*_bin_rows(sample, bins), base_log_odds)

    def estimate_histograms(request: Request) -> np.ndarray:
        block.catch_up(request.trees)
        return block.tally(bins.widths, request) * (n_rows / len(block.labels))

    return estimate_histograms


class _DistributedAggregator:
    """Aggregates histograms with one Spark job per request. Blocks stay cached until ``close`` is called."""

    def __init__(self, blocks: RDD, bins: Bins) -> None:
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._n_stored = 0
        self._widths = bins.widths

    def __call__(self, request: Request) -> np.ndarray:
        if len(request.trees) - self._n_stored >= _TREES_PER_UPDATE:
            self._store(self._unstored(request.trees))
        widths, request = self._widths, replace(
            request, trees=self._unstored(request.trees)
        )

        def aggregate_partition(blocks: Iterable[dict]) -> Iterator[PackedHistogram]:
            gc_freeze_libraries()
            return _packed_total(
                Block(**fields).tally(widths, request) for fields in blocks
            )

        sums = self._blocks.mapPartitions(aggregate_partition)
        while (n_tasks := sums.getNumPartitions()) > min(_FAN_IN, _MOST_FETCHED):
            sums = (
                sums.repartition(math.ceil(n_tasks / _FAN_IN))
                .map(_unpacked)
                .mapPartitions(_packed_total)
            )
        return sum(map(_unpacked, sums.collect()))

    def close(self) -> None:
        """Unpersist the cached blocks."""
        self._blocks.unpersist()

    def _unstored(self, trees: Sequence[Tree]) -> list[Tree | None]:
        """Replace trees already included in the cached log odds with None, since tasks don't need them."""
        return [None] * self._n_stored + list(trees[self._n_stored :])

    def _store(self, trees: Sequence[Tree | None]) -> None:
        def apply_trees(fields: dict) -> dict:
            block = Block(**fields)
            block.catch_up(trees)
            return vars(block)

        old_rdd = self._blocks
        self._blocks, self._n_stored = old_rdd.map(apply_trees).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        ), len(trees)
        if len(trees) % _TREES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()
        try:
            self._blocks.count()
        finally:
            old_rdd.unpersist()


def _fit_in_single_task(settings: Boosting, bins: Bins, blocks: RDD) -> list[Tree]:
    """Fit the same trees inside one task for single-partition data, avoiding a task launch per pass."""

    def fit_partition(partition: Iterable[dict]) -> list[Tree]:
        local_blocks = [Block(**fields) for fields in partition]
        return fit_trees(
            settings,
            bins,
            lambda request: sum(
                block.tally(bins.widths, request) for block in local_blocks
            ),
        )

    return blocks.mapPartitions(fit_partition).collect()


def _packed_total(parts: Iterable[np.ndarray]) -> Iterator[PackedHistogram]:
    if np.ndim(total := sum(parts)):
        is_nonzero = total != 0
        yield len(total), np.packbits(is_nonzero), total[is_nonzero]


def _unpacked(packed: PackedHistogram) -> np.ndarray:
    n_cells, bitmap, nonzero_values = packed
    sums = np.zeros(n_cells, complex)
    sums[np.unpackbits(bitmap, count=n_cells).view(bool)] = nonzero_values
    return sums
