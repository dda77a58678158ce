"""NumPy routines for boosting: building histograms within a task and growing trees from them.

Data is columnar, with one array per feature. A tree is stored as a list of splits: split n
(1-based) moves the rows of ``leaf`` whose feature exceeds ``threshold`` into the new leaf n.

A row's gradient and hessian are packed into one complex number, so that one addition sums both.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np

N_BINS = 256
# Leaf indices are stored as uint8.
_MAX_LEAVES = 256
_MIN_SPLIT_GAIN = 1e-6
# Derivatives are quantised to this step, so sums over a hundred million rows are exact in any order.
_QUANTISATION_STEP = 2.0**-26
# A feature is sparse in a block if at least this fraction of the rows fall in one bin.
_SPARSITY_THRESHOLD = 0.8
# Number of extra levels of speculative splits aggregated in each pass.
_LOOKAHEAD_LEVELS = 2
# Splits of nodes below this fraction of the total hessian are mispredicted too often to be worth prefetching.
_MIN_SPECULATIVE_FRACTION = 0.05

Split = tuple[int, int, float]
# The splits, and each leaf's contribution to the log odds.
Tree = tuple[Sequence[Split], Sequence[float]]
# Returns the column for a feature index.
ColumnGetter = Callable[[int], np.ndarray]


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters."""

    most_leaves: int
    most_depth: int
    feature_share: float
    row_share: float = 0.8
    n_trees: int = 100
    learning_rate: float = 0.1
    # Stop early after this many consecutive trees without an improvement in the loss.
    patience: int | None = None
    l2_penalty: float = 1.0
    least_leaf_hessian: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        if not 2 <= self.most_leaves <= _MAX_LEAVES:
            raise ValueError(f"a tree has from 2 to {_MAX_LEAVES} leaves")


def assign_leaves(
    splits: Sequence[Split], get_column: ColumnGetter, n_rows: int
) -> np.ndarray:
    """Return the leaf index of each row."""
    leaves = np.zeros(n_rows, dtype=np.uint8)
    for new_leaf, (leaf, feature, threshold) in enumerate(splits, start=1):
        goes_right = (leaves == leaf) & (get_column(feature) > threshold)
        leaves += goes_right.view(np.uint8) * (new_leaf - leaf)
    return leaves.astype(np.intp)


def add_tree_predictions(
    log_odds: np.ndarray, trees: Sequence[Tree], get_column: ColumnGetter
) -> np.ndarray:
    """Return each row's log odds plus its leaf value from every tree."""
    predictions = (
        np.take(values, assign_leaves(splits, get_column, len(log_odds)))
        for splits, values in trees
    )
    return sum(predictions, start=log_odds)


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with an overflow-safe sigmoid."""
    return (1 + np.tanh(log_odds / 2)) / 2


class Bins:
    """The inclusive upper bin edges of each feature. A histogram has one cell per feature and bin."""

    def __init__(self, edges: Sequence[Sequence[float]]) -> None:
        self.edges = edges
        self.widths = widths = [len(feature_edges) for feature_edges in edges]
        self.first_cell = np.cumsum(widths) - widths
        self.feature_of_cell = np.repeat(np.arange(len(widths)), widths)

    def of(self, columns: np.ndarray) -> np.ndarray:
        """Map feature values to bin indices."""
        return np.array(list(map(np.searchsorted, self.edges, columns)), dtype=np.uint8)


@dataclass(frozen=True)
class Request:
    """Specifies the leaf histograms to compute in one pass, for the next tree after ``trees``."""

    trees: Sequence[Tree]
    features: np.ndarray
    # A row is in the tree's subsample if its random draw times this odd multiplier, modulo 2**32, is below the limit.
    lot_factor: int
    lot_limit: int
    splits: Sequence[Split] = ()
    leaves: Sequence[int] = (0,)


# Returns the requested histograms, aggregated over all rows.
HistogramAggregator = Callable[[Request], np.ndarray]


@dataclass
class Block:
    """Binned rows with their labels, sampling draws (``lots``) and log odds after the first ``n_trees`` trees.

    A ``dense`` feature stores a full column of bins. A ``sparse`` feature stores its default (most frequent) bin and
    the slice of ``odd_rows`` and ``odd_bins`` holding its non-default entries. Only those are stored and summed.
    """

    dense: dict[int, np.ndarray]
    sparse: dict[int, tuple[int, slice]]
    odd_rows: np.ndarray
    odd_bins: np.ndarray
    labels: np.ndarray
    lots: np.ndarray
    log_odds: np.ndarray
    n_trees: int = 0

    @classmethod
    def of(
        cls,
        columns: np.ndarray,
        labels: np.ndarray,
        draws: np.ndarray,
        base_log_odds: float,
    ) -> "Block":
        """Build a block from binned columns, initialising every row to ``base_log_odds``."""
        dense, sparse, offset = {}, {}, 0
        sparse_rows = [np.empty(0, np.uint32)]
        sparse_bins = [np.empty(0, np.uint8)]
        for feature, column in enumerate(columns):
            default_bin = int(np.bincount(column).argmax())
            rows = np.flatnonzero(column != default_bin).astype(np.uint32)
            if len(rows) > (1 - _SPARSITY_THRESHOLD) * len(column):
                dense[feature] = column.copy()
                continue
            sparse[feature], offset = (
                default_bin,
                slice(offset, offset + len(rows)),
            ), offset + len(rows)
            sparse_rows.append(rows)
            sparse_bins.append(column[rows])
        return cls(
            dense,
            sparse,
            np.hstack(sparse_rows),
            np.hstack(sparse_bins),
            labels,
            draws,
            np.full(len(labels), base_log_odds),
        )

    def column(self, feature: int) -> np.ndarray:
        """Return a feature's bin indices as a dense column."""
        if feature in self.dense:
            return self.dense[feature]
        default_bin, span = self.sparse[feature]
        column = np.full(len(self.labels), default_bin, np.uint8)
        column.put(self.odd_rows[span], self.odd_bins[span])
        return column

    def catch_up(self, trees: Sequence[Tree]) -> None:
        """Update the log odds with any trees not yet applied."""
        self.log_odds, self.n_trees = add_tree_predictions(
            self.log_odds, trees[self.n_trees :], cache(self.column)
        ), len(trees)

    def tally(self, widths: Sequence[int], request: Request) -> np.ndarray:
        """Return the log loss (root requests only) followed by the histograms, with ``widths`` cells per feature."""
        n_rows = len(self.labels)
        n_cells = sum(widths)
        n_leaves = len(request.leaves)
        sums = np.zeros(1 + n_cells * n_leaves, complex)
        if not request.splits:
            self.catch_up(request.trees)
            sums[0] = (
                np.logaddexp(0, self.log_odds) - self.labels * self.log_odds
            ).sum()

        get_full_column = cache(self.column)
        leaf_to_slot = np.full(len(request.splits) + 1, -1)
        leaf_to_slot[list(request.leaves)] = np.arange(n_leaves)
        slots = leaf_to_slot.take(
            assign_leaves(request.splits, get_full_column, n_rows)
        )
        is_selected = (slots >= 0) & (
            self.lots * request.lot_factor < request.lot_limit
        )
        rows = np.flatnonzero(is_selected)

        # Most passes select few rows, so compute current log odds only for those.
        get_column = cache(lambda feature: get_full_column(feature).take(rows))
        log_odds = add_tree_predictions(
            self.log_odds.take(rows), request.trees[self.n_trees :], get_column
        )
        derivatives = _loss_derivatives(log_odds, self.labels.take(rows))
        slots = slots.take(rows)
        starts = 1 + slots * n_cells
        totals = np.zeros(n_leaves, complex)
        np.add.at(totals, slots, derivatives)

        row_to_position = np.empty(n_rows, np.intp)
        row_to_position[rows] = np.arange(len(rows))
        sparse_indices = np.flatnonzero(is_selected.take(self.odd_rows))
        positions = row_to_position.take(self.odd_rows.take(sparse_indices))
        sparse_cells = starts.take(positions) + self.odd_bins.take(sparse_indices)
        sparse_derivatives = derivatives.take(positions)

        histograms = sums[1:].reshape(n_leaves, n_cells)
        for feature in request.features.tolist():
            offset = sum(widths[:feature])
            if feature in self.dense:
                np.add.at(sums[offset:], starts + get_column(feature), derivatives)
                continue
            default_bin, span = self.sparse[feature]
            feature_slice = slice(*sparse_indices.searchsorted((span.start, span.stop)))
            np.add.at(
                sums[offset:],
                sparse_cells[feature_slice],
                sparse_derivatives[feature_slice],
            )
            histograms[:, offset + default_bin] = totals - histograms[
                :, offset : offset + widths[feature]
            ].sum(axis=1)
        return sums


def _loss_derivatives(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    probabilities = probability(log_odds)
    derivatives = np.empty(len(labels), complex)
    derivatives.real = (
        np.rint((probabilities - labels) / _QUANTISATION_STEP) * _QUANTISATION_STEP
    )
    derivatives.imag = (
        np.rint(probabilities * (1 - probabilities) / _QUANTISATION_STEP)
        * _QUANTISATION_STEP
    )
    return derivatives


@dataclass(eq=False)
class _Node:
    """A node in a growing tree. Its best split and children are set once its histogram is evaluated."""

    total: complex
    depth: int = 0
    histogram: np.ndarray | None = None
    gain: float = 0.0
    cell: int = 0
    children: Sequence["_Node"] = ()

    def study(self, histogram: np.ndarray, settings: Boosting, bins: Bins) -> None:
        def score(sums: np.ndarray) -> np.ndarray:
            return sums.real**2 / (sums.imag + settings.l2_penalty)

        cumulative = histogram.cumsum()
        left = (
            cumulative - (cumulative - histogram)[bins.first_cell][bins.feature_of_cell]
        )
        right = self.total - left
        is_valid_split = (
            np.minimum(left.imag, right.imag) >= settings.least_leaf_hessian
        )
        gains = np.where(
            is_valid_split, score(left) + score(right) - score(self.total), 0
        )
        self.histogram, self.cell, self.gain = histogram, gains.argmax(), gains.max()
        self.children = [
            _Node(child_sums[self.cell], self.depth + 1) for child_sums in (left, right)
        ]

    def study_summed(
        self, aggregate: "_Summed", settings: Boosting, bins: Bins
    ) -> None:
        """Find this node's best split, and recurse into the children if it matches the speculative split."""
        self.study(aggregate.histogram, settings, bins)
        if self.cell == aggregate.cell:
            for child, child_aggregate in zip(self.children, aggregate.sides):
                child.study_summed(child_aggregate, settings, bins)

    def copy(self) -> "_Node":
        return replace(self, children=[child.copy() for child in self.children])


@dataclass(frozen=True)
class _Summed:
    """A node's aggregated histogram, plus the child histograms of its speculative split, if any."""

    histogram: np.ndarray
    cell: int | None = None
    sides: Sequence["_Summed"] = ()


def fit_trees(
    settings: Boosting,
    bins: Bins,
    aggregator: HistogramAggregator,
    estimator: HistogramAggregator | None = None,
) -> list[Tree]:
    """Fit each tree to the residuals of all previous trees. ``aggregator`` sums histograms over all blocks.

    An optional cheap ``estimator`` of those histograms saves passes. Its accuracy never affects the fitted trees.
    """
    rng = np.random.default_rng(settings.seed)
    n_features = len(bins.edges)
    trees, best_loss, best_n_trees = [], math.inf, 0
    while len(trees) < settings.n_trees:
        features = rng.permutation(n_features)[
            : math.ceil(settings.feature_share * n_features)
        ]
        request = Request(
            tuple(trees),
            features,
            int(rng.integers(2**32)) | 1,
            int(settings.row_share * 2**32),
        )
        sums = aggregator(request)
        if sums[0].real < best_loss:
            best_loss, best_n_trees = sums[0].real, len(trees)
        elif len(trees) - best_n_trees == settings.patience:
            return trees[:best_n_trees]
        root = _Node(sums[1:][bins.feature_of_cell == features[0]].sum())
        root.study(sums[1:], settings, bins)
        trees.append(_grow_tree(root, settings, bins, request, aggregator, estimator))
    return trees


def _grow_tree(
    root: _Node,
    settings: Boosting,
    bins: Bins,
    request: Request,
    aggregator: HistogramAggregator,
    estimator: HistogramAggregator | None,
) -> Tree:
    """Grow a tree leaf-wise (highest gain first), using at most one pass per level rather than one per split.

    Each iteration drafts a tree from the known gains and evaluates all its new leaves in one pass. Their
    gains may displace weaker splits in the next draft. The draft is final once no leaves need evaluating.
    """
    while (draft := _Draft(root, settings, bins)).unknown:
        draft.study(
            request,
            aggregator,
            (
                _speculate_splits(root, settings, bins, request, estimator)
                if estimator
                else draft
            ),
        )
    totals = np.array([node.total for node in draft.leaves])
    return (
        draft.splits,
        (
            -settings.learning_rate * totals.real / (totals.imag + settings.l2_penalty)
        ).tolist(),
    )


class _Draft:
    """The best tree given the gains known so far. ``unknown`` lists unevaluated leaves as (parent, leaf indices)."""

    def __init__(self, root: _Node, settings: Boosting, bins: Bins) -> None:
        self._settings, self._bins = settings, bins
        self.leaves = [root]
        self.parents = []
        self.splits = []
        self.unknown = []
        while len(self.leaves) < settings.most_leaves:
            leaf, parent = max(enumerate(self.leaves), key=lambda item: item[1].gain)
            if parent.gain <= _MIN_SPLIT_GAIN:
                break
            new_leaf = self.split(leaf)
            can_split_again = (
                parent.depth + 1 < settings.most_depth
                and len(self.leaves) < settings.most_leaves
            )
            if can_split_again and self.leaves[leaf].histogram is None:
                self.unknown.append((parent, [leaf, new_leaf]))

    def split(self, leaf: int) -> int:
        """Replace a leaf with its children and return the index of the new (right) leaf."""
        parent = self.leaves[leaf]
        feature = int(self._bins.feature_of_cell[parent.cell])
        self.parents.append(parent)
        self.splits.append(
            (leaf, feature, int(parent.cell - self._bins.first_cell[feature]))
        )
        self.leaves[leaf] = parent.children[0]
        self.leaves.append(parent.children[1])
        return len(self.splits)

    def study(
        self, request: Request, aggregator: HistogramAggregator, speculative: "_Draft"
    ) -> None:
        """Evaluate pending leaves in one pass over the leaves of ``speculative``, which may split them further."""
        # Histogram subtraction: derive the largest leaf under each parent instead of aggregating it.
        by_hessian = [
            sorted(leaves, key=lambda leaf: speculative.leaves[leaf].total.imag)
            for _, leaves in speculative.unknown
        ]
        requested_leaves = [leaf for leaves in by_hessian for leaf in leaves[:-1]]
        sums = aggregator(
            replace(request, splits=speculative.splits, leaves=requested_leaves)
        )
        aggregates = dict(
            zip(
                requested_leaves,
                map(_Summed, sums[1:].reshape(len(requested_leaves), -1)),
            )
        )
        for (parent, _), (*smaller, largest) in zip(self.unknown, by_hessian):
            aggregates[largest] = _Summed(
                parent.histogram - sum(aggregates[leaf].histogram for leaf in smaller)
            )

        for split_index in reversed(range(len(self.splits), len(speculative.splits))):
            leaf, cell = (
                speculative.splits[split_index][0],
                speculative.parents[split_index].cell,
            )
            left = aggregates[leaf]
            right = aggregates.pop(split_index + 1)
            aggregates[leaf] = _Summed(
                left.histogram + right.histogram, cell, (left, right)
            )
        for leaf, aggregate in aggregates.items():
            self.leaves[leaf].study_summed(aggregate, self._settings, self._bins)


def _speculate_splits(
    root: _Node,
    settings: Boosting,
    bins: Bins,
    request: Request,
    estimator: HistogramAggregator,
) -> _Draft:
    """Return a draft with unevaluated leaves split speculatively, by growing a copy on estimated histograms."""
    root = root.copy()
    speculative = lookahead = _Draft(root, settings, bins)

    def estimate_and_refine(leaf_request: Request) -> np.ndarray:
        # Cells of the parent's split feature are known exactly, so overwrite their estimates.
        sums = estimator(leaf_request)
        histograms = sums[1:].reshape(len(leaf_request.leaves), -1)
        for (parent, (left_leaf, _)), leaf, histogram in zip(
            lookahead.unknown, leaf_request.leaves, histograms
        ):
            cells = np.flatnonzero(
                bins.feature_of_cell == bins.feature_of_cell[parent.cell]
            )
            histogram[cells] = parent.histogram[cells] * (
                (cells <= parent.cell) == (leaf == left_leaf)
            )
        return sums

    # A leaf's estimated hessian may exceed its parent's, giving its sibling a negative hessian.
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(_LOOKAHEAD_LEVELS):
            if lookahead.unknown:
                lookahead.study(request, estimate_and_refine, lookahead)
                lookahead = _Draft(root, settings, bins)
    min_hessian = _MIN_SPECULATIVE_FRACTION * root.total.imag
    nodes_to_split = {
        parent
        for parent in lookahead.parents
        if parent.depth + 1 < settings.most_depth and parent.total.imag >= min_hessian
    }
    for _, leaves in speculative.unknown:
        # New leaves are appended during iteration so that they are visited too.
        for leaf in leaves:
            while (
                speculative.leaves[leaf] in nodes_to_split
                and len(speculative.leaves) < _MAX_LEAVES
            ):
                leaves.append(speculative.split(leaf))
    return speculative
