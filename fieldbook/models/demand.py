"""Monthly demand forecasting per product.

Most products have too few sales to estimate their own seasonality. All products therefore share
seasonal indices computed from the monthly totals of the full history, and only the level is fitted
per product.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.dates import month_key
from fieldbook.functions.numbers import money_sum
from fieldbook.sources.workspace import materialize

# Exponential decay factor applied per month of age when fitting a product's level.
MONTHLY_DISCOUNT = 0.97
# Weight, in years of observations, of the prior that shrinks each seasonal index towards 1.
SEASONAL_PRIOR_YEARS = 0.25


def forecast_demand(
    sales_lines: DataFrame, first_month: date, horizon: int
) -> DataFrame:
    """Forecast `horizon` months from `first_month` for each product sold before that month.

    Returns one row per product and month with `forecast_quantity`, the held-out `actual_quantity`
    and `baseline_quantity`, the quantity in the last month of history. Months without sales lines
    count as 0.
    """
    start = first_month.replace(day=1)
    step = F.months_between(F.trunc("order_date", "month"), F.lit(start)).cast("int")
    monthly_sales = materialize(
        sales_lines.groupBy("product_id", step.alias("step")).agg(
            money_sum("quantity").alias("quantity")
        )
    )
    step, quantity = F.col("step"), F.col("quantity")
    seasonal_indices = F.lit(_compute_seasonal_indices(monthly_sales))

    def seasonal_index(month: Column) -> Column:
        return seasonal_indices[F.pmod(month, F.lit(12))]

    def decay_weight(month: Column) -> Column:
        return F.pow(MONTHLY_DISCOUNT, -month).cast("decimal(10,9)")

    def monthly_quantity(month: int) -> Column:
        return money_sum(F.when(step == month, quantity))

    exposure = F.aggregate(
        F.sequence("first_step", F.lit(-1)),
        F.lit(0.0),
        lambda acc, month: acc + decay_weight(month) * seasonal_index(month),
    )
    return (
        monthly_sales.groupBy("product_id")
        .agg(
            F.min(step).alias("first_step"),
            F.sum(F.when(step < 0, quantity * decay_weight(step))).alias("sold"),
            monthly_quantity(-1).alias("baseline_quantity"),
            F.array(*map(monthly_quantity, range(horizon))).alias("actuals"),
        )
        .filter(F.col("first_step") < 0)
        .withColumn("level", F.greatest(F.col("sold") / exposure, F.lit(0.0)))
        .select("*", F.posexplode("actuals").alias("step", "actual_quantity"))
        .select(
            "product_id",
            month_key(F.add_months(F.lit(start), step)).alias("month"),
            "actual_quantity",
            "baseline_quantity",
            (F.col("level") * seasonal_index(step)).alias("forecast_quantity"),
        )
    )


def demand_error(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of the naive last-month baseline."""
    actual = F.col("actual_quantity").cast("double")
    return forecasts.agg(
        F.count("*").alias("test_rows"),
        F.sum(F.abs(actual - F.col("forecast_quantity"))).alias("model"),
        F.sum(F.abs(actual - F.col("baseline_quantity"))).alias("baseline"),
    )


def _compute_seasonal_indices(monthly_sales: DataFrame) -> list[float]:
    """Return each calendar month's ratio to a typical month across all years, shrunk towards 1.

    Months are weighted by volume, so those with only sporadic orders or returns have little effect.
    """
    history = monthly_sales.filter(F.col("step") < 0).groupBy("step").sum("quantity")
    totals = {
        step: float(total) for step, total in sorted(history.collect()) if total > 0
    }
    weighted_mean = sum(total**2 for total in totals.values()) / (
        sum(totals.values()) or 1
    )
    weighted_sums = [SEASONAL_PRIOR_YEARS] * 12
    weights = [SEASONAL_PRIOR_YEARS] * 12
    for step, total in totals.items():
        weight = min(total / weighted_mean, 1)
        weighted_sums[step % 12] += weight * total / weighted_mean
        weights[step % 12] += weight
    return [total / weight for total, weight in zip(weighted_sums, weights)]
