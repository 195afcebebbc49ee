"""Impute missing visit durations and sales classes for customers in the portfolio."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.numbers import fraction_matching
from fieldbook.functions.text import customer_key
from fieldbook.models.linear import fit_class_scores, fit_regression, log_size
from fieldbook.operators.visits import compute_mean_service_minutes
from fieldbook.rules import (
    CUSTOMER_KEY_COLUMNS,
    DEFAULT_SERVICE_MINUTES,
    MAX_VISIT_MINUTES,
    MIN_VISIT_MINUTES,
    SALES_CLASSES,
)
from fieldbook.sources.workspace import materialize

# Hold out by customer id suffix so that a chain's stores never appear in both train and test.
TEST_SPLIT_SUFFIXES = ["0", "5"]

# The ERP's customer types, and the portfolio columns that describe purchasing behaviour.
CUSTOMER_TYPES = ["F", "R", "S"]
PURCHASE_FEATURE_COLUMNS = ["revenue_12m", "order_count", "avg_mix"]


def predict_service_minutes(portfolio: DataFrame, visits: DataFrame) -> DataFrame:
    """Return each customer's `predicted_minutes` per visit, with `observed_minutes` if available.

    Class, type and size have multiplicative effects on visit duration, so the model is log-linear.
    """
    observed = F.col("observed_minutes")
    df = materialize(
        portfolio.join(
            compute_mean_service_minutes(visits), CUSTOMER_KEY_COLUMNS, "left"
        ).select(
            customer_key().alias("customer_key"),
            _split(F.isnotnull("service_minutes")),
            F.col("service_minutes").alias("observed_minutes"),
            "sales_class",
            "customer_type",
            *PURCHASE_FEATURE_COLUMNS,
        )
    )
    features = [
        *_purchase_features(),
        *[F.col("sales_class") == name for name in SALES_CLASSES],
    ]
    minutes = F.lit(float(DEFAULT_SERVICE_MINUTES))
    if not _filter_split(df, "train").isEmpty():
        minutes = F.exp(
            fit_regression(_filter_split(df, "train"), features, F.log(observed))
        )
    clamped = F.least(
        F.greatest(minutes, F.lit(MIN_VISIT_MINUTES)), F.lit(MAX_VISIT_MINUTES)
    )
    return df.select(
        "customer_key",
        "split",
        observed,
        F.round(clamped, 2).alias("predicted_minutes"),
    )


def service_minutes_error(predictions: DataFrame) -> DataFrame:
    """Compute the test-set mean absolute error of the model and of a training-mean baseline."""
    observed = F.col("observed_minutes")
    train_mean = _filter_split(predictions, "train").agg(F.avg(observed)).scalar()
    return _filter_split(predictions, "test").agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(observed - F.col("predicted_minutes"))).alias("model"),
        F.avg(F.abs(observed - train_mean)).alias("baseline"),
    )


def predict_sales_class(portfolio: DataFrame) -> DataFrame:
    """Return each customer's `predicted_class`, trained on purchase features and manual labels."""
    sales_class = F.col("sales_class")
    classes = F.lit(list(SALES_CLASSES))
    df = materialize(
        portfolio.select(
            customer_key().alias("customer_key"),
            _split(sales_class.isin(*SALES_CLASSES)),
            "sales_class",
            "customer_type",
            *PURCHASE_FEATURE_COLUMNS,
        )
    )
    predicted = F.lit(None).cast("string")
    if not _filter_split(df, "train").isEmpty():
        label = F.array_position(classes, sales_class) - 1
        scores = F.array(
            *fit_class_scores(_filter_split(df, "train"), _purchase_features(), label)
        )
        predicted = F.element_at(
            classes, F.array_position(scores, F.array_max(scores)).cast("int")
        )
    return df.select(
        "customer_key", "split", "sales_class", predicted.alias("predicted_class")
    )


def sales_class_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the test-set accuracy of the model and of a training majority-class baseline."""
    actual = F.col("sales_class")
    majority_class = (
        _filter_split(predictions, "train")
        .agg(F.mode(actual, deterministic=True))
        .scalar()
    )
    return _filter_split(predictions, "test").agg(
        F.count("*").alias("test_rows"),
        fraction_matching(actual == F.col("predicted_class")).alias("model"),
        fraction_matching(actual == majority_class).alias("baseline"),
    )


def _purchase_features() -> list[Column]:
    return [
        *map(log_size, PURCHASE_FEATURE_COLUMNS),
        *[F.col("customer_type") == name for name in CUSTOMER_TYPES],
    ]


def _split(has_label: Column) -> Column:
    is_test = F.right("customer_id", F.lit(1)).isin(TEST_SPLIT_SUFFIXES)
    return (
        F.when(~has_label, "new")
        .when(is_test, "test")
        .otherwise("train")
        .alias("split")
    )


def _filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(F.col("split") == split)
