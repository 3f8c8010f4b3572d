"""Single-pass least squares regression.

The row count, column means and covariances are sufficient statistics for a linear fit. Spark computes them in one
aggregation whose result size is independent of the row count. Any number of models over those columns, with any
penalty, can then be fitted without rescanning the data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from math import hypot, sqrt
from operator import mul
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, struct, try_divide, var_pop, when

# Sums of products lose half their precision if the standardised columns' variance is below this in any direction.
_LOW_VARIANCE_THRESHOLD = 1e-7
# Directions with a relative singular value below this are treated as noise, and the columns as collinear.
_COLLINEARITY_TOLERANCE = 1e-12

SCORE_SCHEMA = "train_rows bigint, test_rows bigint, rmse double, r2 double"


@dataclass(frozen=True)
class Regressor:
    """A linear model on the original feature scale. All coefficients are ``None`` if there were no training rows."""

    target: str
    intercept: float | None
    weights: Mapping[str, float | None]
    train_rows: int

    def prediction(self) -> Column:
        """Return the prediction column, which is null if any feature is null."""
        terms = (
            lit(weight).cast("double") * col(name).cast("double")
            for name, weight in self.weights.items()
        )
        return sum(terms, lit(self.intercept).cast("double"))


class Score(NamedTuple):
    """A regressor's evaluation metrics on held-out rows."""

    train_rows: int
    test_rows: int
    rmse: float | None
    r2: float | None


def _covariance(
    df: DataFrame, columns: Sequence[Column]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Compute the row count, means and covariance matrix of ``columns``."""
    size = len(columns)
    pairs = list(combinations_with_replacement(range(size), 2))
    aliased_df = df.select(*(column.alias(f"x{i}") for i, column in enumerate(columns)))
    count, *sums = aliased_df.selectExpr(
        "count(*)",
        *(f"sum(x{i})" for i in range(size)),
        *(f"sum(x{i} * x{j})" for i, j in pairs),
    ).first()
    means = np.array(sums[:size]) / count
    products = np.zeros((size, size))
    for (i, j), total in zip(pairs, sums[size:], strict=True):
        products[i, j] = products[j, i] = total / count
    return count, means, products - np.outer(means, means)


def _principal_axes(
    covariance: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the column standard deviations and the correlation matrix's eigenvalues and eigenvectors (as rows)."""
    stddev = np.sqrt(covariance.diagonal().clip(0))
    scale = np.where(stddev > 0, stddev, 1)
    correlation = covariance / np.outer(scale, scale)
    np.fill_diagonal(correlation, 1)
    variances, axes = np.linalg.eigh(correlation)
    return stddev, variances.clip(0), axes.T


def _root(covariance: np.ndarray) -> np.ndarray:
    stddev, variances, axes = _principal_axes(covariance)
    return np.sqrt(variances)[:, None] * axes * stddev


@dataclass(frozen=True)
class Moments:
    """The row count, column means and a square ``root`` of the covariance matrix.

    ``root.T @ root`` equals the covariance matrix, so ``root`` can replace the full centred data in a linear fit.
    """

    columns: Sequence[str]
    count: int
    means: np.ndarray
    root: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute the moments of numeric or boolean ``columns``, skipping rows where any of them is null.

        Nearly collinear columns, such as two that share a huge sentinel value, require a second pass. It projects
        onto the principal axes from the first pass so that small differences are not lost to rounding.
        """
        valid_df = df.select(*(col(name).cast("double") for name in columns)).dropna()
        origin = valid_df.first()
        if origin is None:
            return cls(columns, 0, np.zeros(len(columns)), np.zeros((0, len(columns))))

        # Shifting by one of the rows keeps the sums small, and makes them exactly 0 for a constant column.
        offsets = [col(name) - origin[name] for name in columns]
        count, mean_offsets, covariance = _covariance(valid_df, offsets)
        stddev, variances, axes = _principal_axes(covariance)
        if variances.min() >= _LOW_VARIANCE_THRESHOLD:
            return cls(
                columns, count, np.array(origin) + mean_offsets, _root(covariance)
            )

        weights = (axes / np.where(stddev > 0, stddev, 1)).tolist()
        _, _, projected_covariance = _covariance(
            valid_df, [sum(map(mul, offsets, axis)) for axis in weights]
        )
        return cls(
            columns,
            count,
            np.array(origin) + mean_offsets,
            _root(projected_covariance) @ axes * stddev,
        )

    def fit(
        self, target: str, features: Sequence[str], penalty: float = 0.0
    ) -> Regressor:
        """Fit a ridge regression, minimising mean squared error plus ``penalty`` times the sum of squared weights.

        The intercept is not penalised. Collinear features share their weight, and constant features get zero weight.
        """
        if not self.count:
            return Regressor(target, None, dict.fromkeys(features), 0)
        feature_indices = self._places(features)
        target_index = self.columns.index(target)
        design = np.vstack(
            [
                self.root[:, feature_indices],
                sqrt(penalty) * np.eye(len(feature_indices)),
            ]
        )
        response = np.concatenate(
            [self.root[:, target_index], np.zeros(len(feature_indices))]
        )
        norms = np.linalg.norm(design, axis=0)
        scale = np.where(norms > 0, norms, np.inf)
        weights = (
            np.linalg.lstsq(design / scale, response, rcond=_COLLINEARITY_TOLERANCE)[0]
            / scale
        )
        intercept = float(
            self.means[target_index] - weights @ self.means[feature_indices]
        )
        return Regressor(
            target,
            intercept,
            dict(zip(features, weights.tolist(), strict=True)),
            self.count,
        )

    def rmse(self, regressor: Regressor) -> float | None:
        """Return the root mean squared error of ``regressor`` on the rows these moments summarise."""
        if not self.count or regressor.intercept is None:
            return None
        indices = self._places([*regressor.weights, regressor.target])
        coefficients = np.array([*regressor.weights.values(), -1.0])
        return hypot(
            regressor.intercept + coefficients @ self.means[indices],
            *(self.root[:, indices] @ coefficients),
        )

    def _places(self, names: Sequence[str]) -> list[int]:
        return [self.columns.index(name) for name in names]


def regression_metrics(target: str, prediction: Column) -> list[Column]:
    """Build ``rmse`` and ``r2`` aggregates. Both are null without predictions; ``r2`` is null for a constant target."""
    actual = col(target).cast("double")
    mse = avg((actual - prediction) * (actual - prediction))
    r2 = when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual)))
    return [F.sqrt(mse).alias("rmse"), r2.alias("r2")]


def evaluate(
    test_df: DataFrame, regressors: Mapping[str, Regressor]
) -> dict[str, Score]:
    """Evaluate all regressors in a single pass over the test set and return their scores by name."""
    aggregates = (
        struct(*regression_metrics(model.target, model.prediction()))
        for model in regressors.values()
    )
    count, *metric_rows = test_df.agg(F.count("*"), *aggregates).first()
    results = zip(regressors.items(), metric_rows, strict=True)
    return {
        name: Score(model.train_rows, count, *metrics)
        for (name, model), metrics in results
    }
