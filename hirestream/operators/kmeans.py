"""k-means clustering on standardised columns, using few passes over the data."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, rint

from hirestream.functions.scoring import clamp

# Grid used to initialise the centres: 17 cells per column, each half a standard deviation wide.
_CELLS_PER_STDDEV = 2
_MAX_CELL_INDEX = 8
_NUM_RESTARTS = 10
_MOST_PASSES = 300
_CONVERGENCE_RATIO = 0.99


def nearest_centre(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to the point in ``columns``."""

    def squared_distance_sql(centre: list[float]) -> str:
        diffs = (
            f"(`{name}` - {coord!r}D)"
            for name, coord in zip(columns, centre, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances = (
        f"struct({squared_distance_sql(c)} AS d, {i} AS i)"
        for i, c in enumerate(centres.tolist())
    )
    return expr(f"array_min(array({', '.join(distances)})).i")


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres) ** 2).sum(axis=2)


def _update_centres(
    centres: np.ndarray, points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    updated = centres.copy()
    for label in np.unique(labels):
        mask = labels == label
        updated[label] = np.average(points[mask], axis=0, weights=weights[mask])
    return updated


def _cluster_cells(
    points: np.ndarray, weights: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Cluster the grid cells using weighted k-means++ initialisation and Lloyd's algorithm."""
    rng = np.random.default_rng(seed)
    centres, sampling_weights = points[:0], weights
    while len(centres) < count and sampling_weights.sum() > 0:
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(points, centres).min(axis=1)
    for _ in range(_MOST_PASSES):
        updated = _update_centres(
            centres, points, weights, _squared_distances(points, centres).argmin(axis=1)
        )
        if np.array_equal(updated, centres):
            break
        centres = updated
    return centres


def _aggregate_points(
    points: DataFrame, columns: Sequence[str], group_by: Sequence[Column]
):
    """Collect each group's labels, size and mean point to the driver. The number of groups must be bounded."""
    stats_df = points.groupBy(*group_by).agg(F.count("*"), *map(avg, columns))
    stats = np.array(stats_df.collect(), dtype=float).reshape(-1, len(stats_df.columns))
    stats = stats[np.lexsort(stats[:, : len(group_by)].T)]
    return (
        stats[:, : len(group_by)].astype(int),
        stats[:, len(group_by)],
        stats[:, len(group_by) + 1 :],
    )


def fit_centres(points: DataFrame, columns: Sequence[str], count: int) -> np.ndarray:
    """Fit up to ``count`` centres to points whose ``columns`` have mean 0 and standard deviation 1.

    One pass aggregates the points into a fixed-size grid, used to compare several random
    initialisations. The best is refined on the full dataset until 99% of the points are nearest to
    the mean of their own cluster. Raises ``RuntimeError`` if the centres do not converge.
    """
    cell_indices = [
        clamp(rint(col(name) * _CELLS_PER_STDDEV), -_MAX_CELL_INDEX, _MAX_CELL_INDEX)
        for name in columns
    ]
    _, weights, cells = _aggregate_points(points, columns, cell_indices)
    if not len(cells):
        return np.zeros((1, len(columns)))
    initialisations = (
        _cluster_cells(cells, weights, count, seed) for seed in range(_NUM_RESTARTS)
    )
    centres = min(
        initialisations,
        key=lambda init: weights @ _squared_distances(cells, init).min(axis=1),
    )

    means = centres
    for iteration in range(_MOST_PASSES):
        old_col = nearest_centre(columns, centres)
        new_col = nearest_centre(columns, means)
        labels, sizes, group_means = _aggregate_points(
            points, columns, [old_col.alias("old"), new_col.alias("new")]
        )
        old_labels, new_labels = labels.T
        if (
            iteration
            and sizes[old_labels == new_labels].sum()
            >= _CONVERGENCE_RATIO * sizes.sum()
        ):
            return centres
        centres = means
        means = _update_centres(means, group_means, sizes, new_labels)
    raise RuntimeError(f"The centres did not settle in {_MOST_PASSES} passes.")
