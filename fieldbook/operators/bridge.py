"""Revenue bridge between two periods: gained and lost products, price effect and volume effect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.numbers import MONEY_TYPE, money_sum
from fieldbook.functions.text import null_to_empty
from fieldbook.rules import CUSTOMER_KEY_COLUMNS

MEASURE_COLUMNS = ["old_amount", "old_quantity", "new_amount", "new_quantity"]


def build_revenue_bridge(
    old_lines: DataFrame,
    new_lines: DataFrame,
    group_cols: Sequence[str] = CUSTOMER_KEY_COLUMNS,
) -> DataFrame:
    """Decompose each group's revenue change between two periods of sales lines.

    A product is gained or lost if it appears in only one period. If its quantity is positive in
    both, its price effect is its new revenue minus its new quantity valued at the old price. The
    volume effect is the residual, so old + gained - lost + price + volume equals new to the cent.
    """

    def select_measures(sales_lines: DataFrame, prefix: str) -> DataFrame:
        measures = [
            F.col(measure).alias(f"{prefix}_{measure}")
            for measure in ("amount", "quantity")
        ]
        return sales_lines.select(
            *group_cols, null_to_empty("product_id").alias("product_id"), *measures
        )

    product_totals = (
        select_measures(old_lines, "old")
        .unionByName(select_measures(new_lines, "new"), allowMissingColumns=True)
        .groupBy(*group_cols, "product_id")
        .agg(*[F.sum(measure).alias(measure) for measure in MEASURE_COLUMNS])
    )
    old_amount = F.col("old_amount")
    new_amount = F.col("new_amount")
    is_comparable = (F.col("old_quantity") > 0) & (F.col("new_quantity") > 0)
    price_effect = money_sum(F.when(is_comparable, new_amount - _amount_at_old_price()))
    return product_totals.groupBy(*group_cols).agg(
        money_sum(old_amount).alias("old_revenue"),
        money_sum(F.when(old_amount.isNull(), new_amount)).alias("gained_revenue"),
        money_sum(F.when(new_amount.isNull(), old_amount)).alias("lost_revenue"),
        price_effect.alias("price_effect"),
        (money_sum(new_amount - old_amount) - price_effect)
        .cast(MONEY_TYPE)
        .alias("volume_effect"),
        money_sum(new_amount).alias("new_revenue"),
    )


def _amount_at_old_price() -> Column:
    """Return the new quantity valued at the old price, rounded half away from zero.

    Integer division avoids double rounding, as decimal division would first round to six places.
    """
    old_amount, old_quantity, new_quantity = (
        (F.col(measure) * 100).cast("decimal(30,0)")
        for measure in ("old_amount", "old_quantity", "new_quantity")
    )
    rounding_offset = F.when(old_amount < 0, -old_quantity).otherwise(old_quantity)
    return (
        F.call_function(
            "div", 2 * old_amount * new_quantity + rounding_offset, 2 * old_quantity
        )
        * F.expr("0.01")
    ).cast(MONEY_TYPE)
