"""Single-pass ordinary least squares regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Singular values of the feature correlation matrix below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: dict[str, float]

    def prediction(self) -> Column:
        """Return an expression that computes the prediction from the feature columns."""
        return sum(
            (F.col(name) * weight for name, weight in self.coefficients.items()),
            F.lit(self.intercept),
        )


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> LinearModel | None:
    """Fit a linear model for ``target_col``, dropping rows with nulls. Return None if no rows remain.

    Spark aggregates the sums of pairwise column products, which are exact up to 2**53 for integer columns. If
    features are constant or collinear, the solution is not unique and one of the best-fitting models is returned.
    """
    columns = [
        F.lit(1.0),
        *(F.col(name).cast("double") for name in (*feature_cols, target_col)),
    ]
    upper_indices = np.triu_indices(len(columns))
    products = (columns[i] * columns[j] for i, j in zip(*upper_indices))
    sums = (
        df.dropna(subset=[*feature_cols, target_col]).agg(*map(F.sum, products)).first()
    )
    if sums[0] is None:
        return None

    # Use exact fractions to avoid catastrophic cancellation when deriving covariances from nearly equal moments.
    moments = np.empty((len(columns), len(columns)), dtype=object)
    moments[upper_indices] = moments.T[upper_indices] = [
        Fraction(total) / Fraction(sums[0]) for total in sums
    ]
    means = moments[0, 1:]
    covariances = (moments[1:, 1:] - np.outer(means, means)).astype(float)

    variances = np.diag(covariances)[:-1]
    stddevs = np.where(variances > 0, np.sqrt(np.abs(variances)), np.inf)
    correlations = covariances[:-1, :-1] / np.outer(stddevs, stddevs)
    weights = (
        np.linalg.lstsq(
            correlations, covariances[:-1, -1] / stddevs, rcond=_RANK_TOLERANCE
        )[0]
        / stddevs
    )
    return LinearModel(
        float(means[-1] - weights @ means[:-1]),
        dict(zip(feature_cols, weights.tolist())),
    )
