"""Linear least squares from covariances.

A fit needs only the means and covariances of its variables. Spark computes these in one pass with partial
aggregation before the shuffle, so a group of any size reduces to a few statistics and a small linear system.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point sums vary in their last bits between runs. Rounding the coefficients keeps predictions reproducible.
COEFFICIENT_DIGITS = 6

# A small L2 penalty that keeps the weights of near-constant features from exploding.
RIDGE_PENALTY = 1e-6


def ols_aggregate(features: Sequence[str], label: str) -> Column:
    """Build an aggregate that fits an OLS model with an intercept per group, returning `weights` and `rmse`."""
    num_variables = len(features) + 1

    @F.pandas_udf("weights array<double>, rmse double")
    def solve(covariances: pd.Series) -> pd.DataFrame:
        weights, rmse = _solve(np.stack(covariances), num_variables, ridge=0)
        return pd.DataFrame({"weights": list(weights), "rmse": rmse})

    return solve(_covariances([*features, label]))


def fit_linear_model(
    training_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit one model to all rows and return its prediction as a column expression, or zero if there are no rows."""
    variables = [*features, label]
    count, means, covariances = training_df.agg(
        F.count("*"), F.array(*map(F.avg, variables)), _covariances(variables)
    ).first()
    if not count:
        return F.lit(0.0)
    [weights], _ = _solve(np.array([covariances]), len(variables), RIDGE_PENALTY)
    prediction = F.lit(
        round(float(means[-1] - weights @ means[:-1]), COEFFICIENT_DIGITS)
    )
    for name, weight in zip(features, weights):
        prediction += F.col(name) * round(float(weight), COEFFICIENT_DIGITS)
    return prediction


def _covariances(variables: Sequence[str]) -> Column:
    """Return the upper triangle of the covariance matrix in row-major order."""
    return F.array(
        *(F.covar_pop(a, b) for a, b in combinations_with_replacement(variables, 2))
    )


def _solve(
    upper_triangles: np.ndarray, num_variables: int, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and RMSE for each packed covariance matrix. The last variable is the label."""
    rows, columns = np.triu_indices(num_variables)
    matrices = np.empty((len(upper_triangles), num_variables, num_variables))
    matrices[:, rows, columns] = matrices[:, columns, rows] = upper_triangles
    feature_cov = matrices[:, :-1, :-1]
    feature_label_cov = matrices[:, :-1, -1]
    label_variance = matrices[:, -1, -1]
    inverses = np.linalg.pinv(
        feature_cov + ridge * np.eye(num_variables - 1), hermitian=True
    )
    weights = np.einsum("nij,nj->ni", inverses, feature_label_cov)
    residual_variance = label_variance - (weights * feature_label_cov).sum(axis=1)
    return weights, np.sqrt(residual_variance.clip(min=0))
