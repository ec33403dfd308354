"""Logistic regression that returns the fitted model as a SQL expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Keeps probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 20
# Round coefficients to remove floating-point noise caused by task completion order.
_WEIGHT_DECIMALS = 6
# Training converges when the loss stops decreasing. Reaching this limit first raises an error.
_MAX_ITERATIONS = 10_000


def fit_logistic_regression(
    training: DataFrame, label: str, features: Sequence[str], prior_rows: float = 20.0
) -> str:
    """Fit a boolean label on non-null feature expressions and return the predicted probability as a SQL expression.

    L2 regularization acts like ``prior_rows`` uninformative rows, so its effect decreases as the data grows.
    If the label is constant, training is skipped and the smoothed base rate is returned.
    """
    num_rows, num_positives = training.selectExpr(
        "count(*)", f"count_if({label})"
    ).first()
    if num_positives in (0, num_rows):
        return f"{(num_positives + 1) / (num_rows + 2)}D"

    features_sql = ", ".join(f"CAST({feature} AS DOUBLE)" for feature in features)
    examples = training.select(
        array_to_vector(expr(f"array({features_sql})")).alias("features"),
        expr(f"CAST({label} AS DOUBLE) AS label"),
    )
    model = LogisticRegression(
        regParam=prior_rows / num_rows, tol=1e-6, maxIter=_MAX_ITERATIONS
    ).fit(examples)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError("The regression did not settle.")
    terms = zip([model.intercept, *model.coefficients], ["1", *features])
    log_odds = " + ".join(
        f"{weight:.{_WEIGHT_DECIMALS}f}D * ({feature})" for weight, feature in terms
    )
    return f"1 / (1 + exp(-greatest(least({log_odds}, {_MAX_LOG_ODDS}D), -{_MAX_LOG_ODDS}D)))"
