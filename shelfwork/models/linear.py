"""Ridge regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

# Just enough regularization to keep the solution unique when features are constant or collinear.
RIDGE_PENALTY = 1e-4


def fit_linear(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Regress ``label`` on ``features`` and return the prediction expression, or 0 if ``train_df`` is empty."""
    if train_df.isEmpty():
        return lit(0.0)
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        train_df
    )
    model = LinearRegression(
        labelCol=label, regParam=RIDGE_PENALTY, solver="normal"
    ).fit(vectors)
    terms = (
        f"{float(weight)}D * {name}"
        for name, weight in zip(features, model.coefficients)
    )
    return expr(" + ".join([f"{model.intercept}D", *terms]))
