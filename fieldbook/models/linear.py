"""Linear models fitted with Spark ML and scored as native column expressions.

The least significant digits of a fit depend on task completion order, so coefficients are rounded
to make predictions reproducible.
"""

from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions import ColumnOrName

COEFFICIENT_DECIMALS = 5
# A small ridge penalty keeps the fit well defined with collinear features or separable classes.
L2_PENALTY = 1e-3


def log_size(value: ColumnOrName) -> Column:
    """Transform a skewed feature with log(1 + value), treating negative values and nulls as 0."""
    return F.log1p(F.greatest(value, F.lit(0)).cast("double"))


def fit_regression(
    train_df: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Fit a linear regression and return its prediction of `target`. `train_df` must not be empty."""
    training_data = _build_training_data(train_df, features, target)
    min_label, max_label = training_data.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label)
    model = LinearRegression(regParam=L2_PENALTY, solver="normal").fit(training_data)
    return _linear_predictor(model.intercept, model.coefficients.toArray(), features)


def fit_class_scores(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> list[Column]:
    """Fit a multinomial logistic regression and return a logit per class from 0 to max `label`."""
    estimator = LogisticRegression(regParam=L2_PENALTY, family="multinomial", tol=1e-4)
    model = estimator.fit(_build_training_data(train_df, features, label))
    class_params = zip(
        model.interceptVector.toArray(), model.coefficientMatrix.toArray()
    )
    return [
        _linear_predictor(intercept, weights, features)
        for intercept, weights in class_params
    ]


def fit_probability(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the probability that the boolean `label` is true."""
    estimator = LogisticRegression(regParam=L2_PENALTY, family="binomial", tol=1e-4)
    model = estimator.fit(_build_training_data(train_df, features, label))
    return 1 / (
        1
        + F.exp(
            -_linear_predictor(model.intercept, model.coefficients.toArray(), features)
        )
    )


def _build_training_data(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*[feature.cast("double") for feature in features]))
    return df.select(
        vector.alias("features", metadata={"ml_attr": {"num_attrs": len(features)}}),
        label.cast("double").alias("label"),
    )


def _linear_predictor(
    intercept: float, weights: Iterable[float], features: Sequence[Column]
) -> Column:
    total = F.lit(round(float(intercept), COEFFICIENT_DECIMALS))
    for weight, feature in zip(weights, features):
        total += round(float(weight), COEFFICIENT_DECIMALS) * feature.cast("double")
    return total
