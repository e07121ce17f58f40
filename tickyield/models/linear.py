"""Generalized linear models, fitted by MLlib on the cluster and applied as SQL expressions."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from tickyield.functions.clock import SECONDS_PER_DAY, is_weekend

DEFAULT_CUTOFF = datetime(2024, 3, 11, tzinfo=UTC)

RIDGE_PENALTY = 1e-3

# Task completion order adds floating-point noise to the coefficients. Rounding makes reruns reproducible.
COEFFICIENT_DECIMALS = 6


def calendar_features(timestamp_col: str) -> dict[str, str]:
    """Return SQL expressions for a cyclical (sine/cosine) encoding of the time of day and a weekend flag."""
    angle = f"2 * pi() * pmod(unix_seconds({timestamp_col}), {SECONDS_PER_DAY}) / {SECONDS_PER_DAY}"
    return {
        "day_sine": f"sin({angle})",
        "day_cosine": f"cos({angle})",
        "weekend": f"double({is_weekend(timestamp_col)})",
    }


def fit_linear(
    examples: DataFrame, features: Sequence[str], label: str, family: str = "gaussian"
) -> str:
    """Regress ``label`` on non-null feature columns with a small ridge penalty; return the linear predictor as SQL.

    Each iteration reduces the rows to a small matrix of sums, and the optimum is unique, so the fit is
    independent of row order and partitioning.
    """
    train_df = examples.selectExpr(*features, f"double({label}) AS label")
    features_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    model = GeneralizedLinearRegression(family=family, regParam=RIDGE_PENALTY).fit(
        features_df
    )
    weights = zip([model.intercept, *model.coefficients], ["1", *features])
    return f"({' + '.join(f'{weight:.{COEFFICIENT_DECIMALS}f}D * {name}' for weight, name in weights)})"
