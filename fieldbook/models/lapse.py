"""Churn prediction: the risk that an active customer stops buying and leaves the portfolio."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.models.linear import fit_probability, log_size
from fieldbook.operators.sales import summarise_daily_purchases
from fieldbook.rules import ACTIVE_DAYS, CUSTOMER_KEY_COLUMNS
from fieldbook.sources.workspace import materialize

# Features are rates or time-decayed sums over the full history, so they compare across dates.
HALF_LIFE_DAYS = 120
RISK_DECIMALS = 4


def predict_lapse(invoiced_orders: DataFrame, as_of: date) -> DataFrame:
    """Predict the lapse `risk` of customers active on `as_of` and those active one horizon earlier.

    The horizon is `ACTIVE_DAYS`. The earlier snapshot is the test set, as its `lapsed` label is
    known by `as_of`. The model is trained on the snapshot one horizon before that, whose labels
    were known on the test date.
    """
    test_date, train_date = (as_of - timedelta(days=n * ACTIVE_DAYS) for n in (1, 2))
    snapshots = materialize(
        _build_snapshots(invoiced_orders, [train_date, test_date, as_of])
    )
    features = [
        F.col("days_idle") / ACTIVE_DAYS,
        _decay_weight(F.col("days_known")).cast("double"),
        *map(log_size, ["recent_purchases", "yearly_purchases", "purchases", "amount"]),
    ]
    train_df = snapshots.filter(F.col("as_of") == train_date)
    risk = (
        F.lit(0.5)
        if train_df.isEmpty()
        else fit_probability(train_df, features, F.col("lapsed"))
    )
    return snapshots.filter(F.col("as_of") > train_date).select(
        "as_of",
        *CUSTOMER_KEY_COLUMNS,
        F.when(F.col("as_of") == test_date, F.col("lapsed")).alias("lapsed"),
        F.round(risk, RISK_DECIMALS).alias("risk"),
    )


def lapse_ranking_quality(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the risk scores on the test set, counting tied pairs as 0.5.

    Risks are rounded to four decimals, so the running sum covers at most 10,001 rows.
    """
    lapsed = F.col("lapsed")
    retained = F.col("stayed")
    counts_by_risk = (
        predictions.filter(lapsed.isNotNull())
        .groupBy("as_of", "risk")
        .agg(F.count_if(lapsed).alias("lapsed"), F.count_if(~lapsed).alias("stayed"))
    )
    retained_below = (
        F.sum(retained).over(Window.partitionBy("as_of").orderBy("risk")) - retained / 2
    )
    pair_count = F.sum(lapsed).cast("double") * F.sum(retained)
    return counts_by_risk.withColumn("outranked", retained_below).agg(
        F.sum(lapsed + retained).alias("test_rows"),
        F.try_divide(F.sum(lapsed * F.col("outranked")), pair_count).alias("model"),
        F.lit(0.5).alias("baseline"),
    )


def _decay_weight(age_days: Column) -> Column:
    """Return the exponential decay weight as a decimal, so sums do not depend on row order."""
    return F.pow(0.5, age_days / HALF_LIFE_DAYS).cast("decimal(10,9)")


def _build_snapshots(
    invoiced_orders: DataFrame, snapshot_dates: list[date]
) -> DataFrame:
    """Build point-in-time features and a forward-looking label per date and active customer."""
    age_days = F.datediff("as_of", "order_date")

    def mask_future(value: Column) -> Column:
        return F.when(age_days >= 0, value)

    return (
        summarise_daily_purchases(invoiced_orders)
        .withColumn("as_of", F.explode(F.lit(snapshot_dates)))
        .filter(age_days >= -ACTIVE_DAYS)
        .groupBy("as_of", *CUSTOMER_KEY_COLUMNS)
        .agg(
            F.min(mask_future(age_days)).alias("days_idle"),
            F.max(mask_future(age_days)).alias("days_known"),
            F.count_if(age_days.between(0, ACTIVE_DAYS)).alias("recent_purchases"),
            (
                365
                * F.count(mask_future(age_days))
                / (F.max(mask_future(age_days)) + 30)
            ).alias("yearly_purchases"),
            F.sum(_decay_weight(mask_future(age_days))).alias("purchases"),
            F.sum(_decay_weight(mask_future(age_days)) * F.col("amount")).alias(
                "amount"
            ),
            (F.min(age_days) >= 0).alias("lapsed"),
        )
        .filter(F.col("recent_purchases") > 0)
    )
