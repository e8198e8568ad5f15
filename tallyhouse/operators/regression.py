"""Regression models with few features, fitted with MLlib and scored as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from tallyhouse.session import materialize

# Just enough regularization to keep the solution unique when features are collinear.
_REG_PARAM = 1e-3
_EXAMPLES_PER_TASK = 25_000


def materialize_for_training(examples: DataFrame) -> DataFrame:
    """Materialize the examples and coalesce them based on row count, since fitting runs every task many times."""
    materialized = materialize(examples)
    return materialized.coalesce(1 + materialized.count() // _EXAMPLES_PER_TASK)


def fit_linear(
    examples: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a least-squares model and return its prediction as an expression over the same features."""
    model = LinearRegression(solver="normal", regParam=_REG_PARAM).fit(
        _build_training_set(examples, features, label_col)
    )
    return _weighted_sum(model, features)


def fit_logistic(
    examples: DataFrame, features: Sequence[Column], label_col: str, weight: str
) -> Column:
    """Fit a logistic model and return its predicted probability as an expression. Both classes must be present."""
    estimator = LogisticRegression(regParam=_REG_PARAM, weightCol=weight, tol=1e-5)
    model = estimator.fit(_build_training_set(examples, features, label_col, weight))
    return 1 / (1 + exp(-_weighted_sum(model, features)))


def _build_training_set(
    examples: DataFrame, features: Sequence[Column], label_col: str, *extra_cols: str
) -> DataFrame:
    vector = array_to_vector(array(*features).cast("array<double>"))
    return examples.select(
        vector.alias("features"),
        col(label_col).cast("double").alias("label"),
        *extra_cols,
    )


def _weighted_sum(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    weights = model.coefficients.toArray().tolist()
    return sum(
        (feature * weight for feature, weight in zip(features, weights)),
        lit(model.intercept),
    )
