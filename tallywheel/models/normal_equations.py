"""Linear regression solved from sufficient statistics, whose size is independent of the row count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from tallywheel.functions.numeric import CONSTANT_TOLERANCE

# Eigenvalues below this fraction of the largest are treated as rounding noise from exact collinearity.
RANK_TOLERANCE = 1e-11


def solve(moments: Sequence[Mapping], penalty: float, standardize: bool) -> dict:
    """Minimise squared error plus ``penalty`` times the sum of squared coefficients. The intercept is not penalised.

    ``moments`` has one entry per category ``label``: its row ``count``, and the ``sums``, minima (``lows``), maxima
    (``highs``) and upper-triangle ``products`` of the numeric features followed by the target.
    """
    moments = sorted(moments, key=lambda entry: entry["label"])
    counts, sums, mins, maxs, products = (
        np.array([entry[name] for entry in moments], dtype=float)
        for name in ("count", "sums", "lows", "highs", "products")
    )
    num_labels, num_cols = sums.shape
    numeric_slice = slice(num_labels, -1)
    upper = np.zeros((num_cols, num_cols))
    upper[np.triu_indices(num_cols)] = products.sum(axis=0)

    # Column order: label indicators, numeric features, target.
    num_rows = counts.sum()
    means = np.concatenate([counts, sums.sum(axis=0)]) / num_rows
    has_variance = np.concatenate(
        [counts < num_rows, maxs.max(axis=0) - mins.min(axis=0) > CONSTANT_TOLERANCE]
    )
    gram = np.block([[np.diag(counts), sums], [sums.T, upper + np.triu(upper, 1).T]])
    scatter = (gram - num_rows * np.outer(means, means)) * np.outer(
        has_variance, has_variance
    )

    centres = np.zeros(len(means))
    scales = np.ones(len(means))
    if standardize:
        centres[numeric_slice] = means[numeric_slice]
        variances = np.diag(scatter)[numeric_slice] / num_rows
        scales[numeric_slice] = np.sqrt(np.where(variances > 0, variances, 1.0))
    scatter /= np.outer(scales, scales)

    xtx, xty = scatter[:-1, :-1], scatter[:-1, -1]
    weights = (
        np.linalg.solve(xtx + penalty * np.eye(len(xty)), xty)
        if penalty
        else _solve_min_norm(xtx, xty)
    )
    return {
        "means": centres[numeric_slice].tolist(),
        "scales": scales[numeric_slice].tolist(),
        "coefficients": weights[num_labels:].tolist(),
        "labels": [entry["label"] for entry in moments],
        "label_effects": weights[:num_labels].tolist(),
        "intercept": float(means[-1] - weights @ ((means - centres) / scales)[:-1]),
    }


def _solve_min_norm(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Return the minimum-norm least-squares solution, using the correlation matrix for a scale-invariant rank check."""
    scales = np.sqrt(np.where(np.diag(xtx) > 0, np.diag(xtx), 1.0))
    eigenvalues, eigenvectors = np.linalg.eigh(xtx / np.outer(scales, scales))
    eigenvectors /= scales[:, None]
    is_nonzero = eigenvalues > RANK_TOLERANCE * eigenvalues.max()
    solution = eigenvectors[:, is_nonzero] @ (
        eigenvectors[:, is_nonzero].T @ xty / eigenvalues[is_nonzero]
    )
    null_space, _ = np.linalg.qr(eigenvectors[:, ~is_nonzero])
    return solution - null_space @ (null_space.T @ solution)
