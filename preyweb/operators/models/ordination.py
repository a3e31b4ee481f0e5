"""Principal component analysis (PCA) of the diets' category flags."""

import numpy as np
from pyspark.sql import DataFrame

from preyweb.operators.category_stats import combination_counts

_TOLERANCE = 1e-10


def project_onto_principal_axes(
    masks: DataFrame, n_categories: int, n_axes: int = 2
) -> DataFrame:
    """Replace `mask` with centred projections onto the top components (`axis_1`, `axis_2`, ...)."""
    means, covariance = _compute_mean_and_covariance(masks, n_categories)
    variances, components = np.linalg.eigh(covariance)
    axis_exprs = []
    for axis in range(1, n_axes + 1):
        has_variance = variances[-axis] > _TOLERANCE * variances[-1]
        terms = (
            f"{loading:.17e} * (getbit(mask, {bit}) - {means[bit]:.17e})"
            for bit, loading in enumerate(_normalize_sign(components[:, -axis]))
        )
        axis_exprs.append(
            f"{' + '.join(terms) if has_variance else '0D'} AS axis_{axis}"
        )
    return masks.selectExpr("*", *axis_exprs).drop("mask")


def _compute_mean_and_covariance(
    masks: DataFrame, n_categories: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the flags' means and covariance matrix from exact pairwise co-occurrence counts."""
    counts = dict(combination_counts(masks, n_categories, max_size=2).collect())
    n_diets = counts.get(0, 1)
    bits = [1 << bit for bit in range(n_categories)]

    def covariance(a: int, b: int) -> float:
        return (
            n_diets * counts.get(a | b, 0) - counts.get(a, 0) * counts.get(b, 0)
        ) / n_diets**2

    means = np.array([counts.get(bit, 0) / n_diets for bit in bits])
    return means, np.array([[covariance(a, b) for b in bits] for a in bits])


def _normalize_sign(component: np.ndarray) -> np.ndarray:
    """Orient the component so its largest-magnitude loading (the first, if tied) is positive."""
    magnitudes = np.abs(component)
    return component * np.sign(
        component[np.argmax(magnitudes > magnitudes.max() - _TOLERANCE)]
    )
