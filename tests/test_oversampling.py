"""Tests for nearest-neighbour search and SMOTE against a brute-force reference."""

import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest

from tests.support import run_sql
from wardlight.fields import FEATURES
from wardlight.plans import training
from wardlight.plans.training_sql import TRAINING_MATRIX
from wardlight.session import overridden


def brute_force_knn_distances(points):
    """Return each point's distances to its five nearest neighbours, in ascending order."""
    return np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[1:6] for point in points]
    )


def validate_neighbour_distances(neighbours_df, ids, points):
    """Assert that neighbours are unique, exclude self-matches and have correct distances; return distances by rank."""
    row_ids, ranks, neighbour_ids, distances = (
        column.to_numpy()
        for column in neighbours_df.orderBy(*neighbours_df.columns).toArrow().columns
    )
    k = min(5, len(ids) - 1)
    assert (row_ids == np.repeat(ids, k)).all() and (
        ranks == np.tile(np.arange(k) + 1, len(ids))
    ).all()
    assert (
        np.isin(neighbour_ids, ids).all()
        and (row_ids != neighbour_ids).all()
        and len(set(zip(row_ids, neighbour_ids))) == len(row_ids)
    )
    deltas = points[ids.searchsorted(row_ids)] - points[ids.searchsorted(neighbour_ids)]
    assert np.allclose(distances, np.linalg.norm(deltas, axis=1), rtol=1e-9, atol=1e-9)
    assert (np.diff(distances.reshape(len(ids), k)) >= 0).all()
    return distances.reshape(len(ids), k)


def make_edge_case_points():
    """Generate duplicates (a third of all points), a grid with tied distances, a Gaussian cluster and an outlier."""
    rng = np.random.default_rng(2)
    groups = [
        np.ones((300, 4)),
        rng.integers(4, size=(300, 4)),
        rng.normal(size=(299, 4)),
        [[1e6] * 4],
    ]
    return rng.permutation(np.vstack(groups))


@pytest.fixture(scope="module")
def matrix(small):
    return run_sql(small, TRAINING_MATRIX).to_pandas().set_index("row_no").sort_index()


@pytest.fixture(scope="module")
def minority(matrix):
    minority_pdf = matrix[matrix.readmitted == 1]
    points = minority_pdf[list(FEATURES)].to_numpy()
    return minority_pdf.index.to_numpy(), points, brute_force_knn_distances(points)


def test_exact_neighbours_match_brute_force(spark, small, minority):
    ids, points, knn_distances = minority
    assert np.allclose(
        validate_neighbour_distances(
            training.minority_neighbours(spark, small), ids, points
        ),
        knn_distances,
    )


def test_approximate_neighbours_have_high_recall(spark, small, minority):
    ids, points, knn_distances = minority
    distances = validate_neighbour_distances(
        training.minority_neighbours_approx(spark, small), ids, points
    )
    assert (distances <= knn_distances[:, -1:] + 1e-9).mean() >= 0.95


def test_smote_interpolates_between_nearest_neighbours(spark, small, matrix, minority):
    ids, points, knn_distances = minority
    oversampled_pdf = training.oversample_minority(spark, small).toArrow().to_pandas()
    original_pdf = (
        oversampled_pdf[oversampled_pdf.copy_no == 0].set_index("row_no").sort_index()
    )
    synthetic_pdf = oversampled_pdf[oversampled_pdf.copy_no > 0]
    assert (
        np.allclose(original_pdf[matrix.columns], matrix)
        and original_pdf.gap.isna().all()
    )
    assert (
        oversampled_pdf.readmitted.mean() == 0.5
        and (synthetic_pdf.readmitted == 1).all()
    )
    assert all(
        sorted(copy_numbers) == list(range(len(copy_numbers)))
        for _, copy_numbers in oversampled_pdf.groupby("row_no").copy_no
    )
    assert np.ptp(synthetic_pdf.row_no.value_counts().reindex(ids, fill_value=0)) <= 1

    source_idx, neighbour_idx = (
        ids.searchsorted(synthetic_pdf[name]) for name in ("row_no", "neighbour_row_no")
    )
    deltas = points[neighbour_idx] - points[source_idx]
    assert (source_idx != neighbour_idx).all()
    assert np.allclose(
        synthetic_pdf[list(FEATURES)],
        points[source_idx] + synthetic_pdf.gap.to_numpy()[:, None] * deltas,
    )
    assert (
        np.linalg.norm(deltas, axis=1) <= knn_distances[source_idx, -1] + 1e-9
    ).mean() >= 0.95
    assert np.allclose(
        synthetic_pdf.gap.quantile([0, 0.25, 0.5, 0.75, 1]),
        [0, 0.25, 0.5, 0.75, 1],
        atol=0.04,
    )
