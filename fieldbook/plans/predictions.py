"""Queries that train a model and return its predictions.

Each query also evaluates the model and a naive baseline on held-out data, and writes both metrics
to the run log in its `output` folder.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.models import customer_traits, demand, habit_plan, lapse, recommend
from fieldbook.operators import sales
from fieldbook.operators.portfolio import build_portfolio, build_stop_candidates
from fieldbook.operators.visits import extract_valid_visits
from fieldbook.operators.workdays import get_business_days
from fieldbook.plans.defaults import PLAN_MONTH, REPORT_DATE
from fieldbook.rules import shift_months
from fieldbook.sources.run_log import RunLog
from fieldbook.sources.tables import Source, open_tables
from fieldbook.sources.workspace import materialize, resolve_output_folder


def predict_service_minutes(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Predict the visit duration for every portfolio customer, including those never visited."""
    tables = open_tables(spark, source)
    predictions = customer_traits.predict_service_minutes(
        build_portfolio(tables, as_of), extract_valid_visits(tables["visit_rows"])
    )
    return _report_metrics(predictions, customer_traits.service_minutes_error, output)


def predict_sales_class(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Predict the sales class of every portfolio customer, including unclassified ones."""
    portfolio = build_portfolio(open_tables(spark, source), as_of)
    predictions = customer_traits.predict_sales_class(portfolio)
    return _report_metrics(predictions, customer_traits.sales_class_accuracy, output)


def predict_lapse(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Predict each active customer's churn risk (no purchases in the next 120 days)."""
    sales_lines = sales.get_sales_between(open_tables(spark, source), date.min, as_of)
    return _report_metrics(
        lapse.predict_lapse(sales_lines, as_of), lapse.lapse_ranking_quality, output
    )


def recommend_products(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date = REPORT_DATE,
    count: int = 10,
    held_out_days: int = 60,
    als_blocks: int = recommend.ALS_BLOCKS,
) -> DataFrame:
    """Recommend the new products that each customer is most likely to start buying."""
    sales_lines = sales.get_trailing_year_sales(open_tables(spark, source), as_of)
    history = recommend.build_purchase_history(
        sales_lines, as_of - timedelta(days=held_out_days)
    )
    recommendations = materialize(
        recommend.rank_new_products(materialize(history), count, als_blocks)
    )
    _report_metrics(recommendations, recommend.recommendation_hits, output)
    return recommendations.filter(F.col("method") == "factors").drop("method")


def forecast_product_demand(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date = REPORT_DATE,
    first_month: date | None = None,
    horizon: int = 3,
) -> DataFrame:
    """Forecast each product's quantity for `horizon` months from its earlier sales history.

    Defaults to forecasting the last full months before `as_of`, so that actuals are available.
    """
    tables = open_tables(spark, source)
    orders = sales.filter_orders_until(tables["order_headers"], as_of)
    lines = sales.filter_lines_with_product(
        sales.build_sales_lines(orders, tables["order_items"])
    )
    forecasts = demand.forecast_demand(
        lines, first_month or shift_months(as_of, -horizon), horizon
    )
    return _report_metrics(forecasts, demand.demand_error, output)


def plan_from_habits(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date = REPORT_DATE,
    month: date = PLAN_MONTH,
) -> DataFrame:
    """Plan each rep's month using the stops per day, grouping and order of their past routes."""
    tables = open_tables(spark, source)
    stops = tables["route_stops"]
    is_before_month = F.col("route_date") < month.replace(day=1)
    candidates = build_stop_candidates(build_portfolio(tables, as_of)).select(
        *habit_plan.REP_CUSTOMER_KEY, "city"
    )
    business_days = get_business_days(tables["exclusions"], month)
    plans = materialize(
        habit_plan.plan_from_habits(
            candidates, stops.filter(is_before_month), business_days
        )
    )
    evaluated_plans = materialize(
        habit_plan.with_confirmation(plans, stops.filter(~is_before_month))
    )
    _report_metrics(evaluated_plans, habit_plan.confirmed_stops, output)
    return evaluated_plans.filter(F.col("method") == "habits").drop("method")


def _report_metrics(
    predictions: DataFrame,
    metric_fn: Callable[[DataFrame], DataFrame],
    output: str | None,
) -> DataFrame:
    spark = predictions.sparkSession
    run_log = RunLog(spark, resolve_output_folder(spark, output), metric_fn.__name__)
    run_log.record("measured", **metric_fn(predictions).first().asDict())
    return predictions
