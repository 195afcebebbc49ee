"""Publish the datasets consumed by the planning tools."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.dates import month_key
from fieldbook.functions.numbers import money_sum
from fieldbook.functions.text import customer_key
from fieldbook.jobs.sales_history import read_trailing_year_lines
from fieldbook.operators import portfolio as portfolios
from fieldbook.operators import products, sales, visits
from fieldbook.operators.route_edits import REP_MONTH_KEY
from fieldbook.operators.routes import (
    nest_routes,
    filter_routes_by_month,
    unnest_routes,
)
from fieldbook.operators.territory import summarise_owners, resolve_rep_homes
from fieldbook.operators.workdays import get_business_days, route_calendar
from fieldbook.rules import CUSTOMER_KEY_COLUMNS, ROUTE_DAY_COLUMNS
from fieldbook.sources.files import estimate_input_size
from fieldbook.sources.publication import (
    ROUTE_PLANS,
    Publication,
    monthly_dataset_name,
    require_rows,
)
from fieldbook.sources.route_documents import RouteDocuments
from fieldbook.sources.run_log import RunLog
from fieldbook.sources.sizing import sized_shuffles
from fieldbook.sources.tables import Tables
from fieldbook.sources.workspace import materialize


def publish_portfolio(
    tables: Tables, publication: Publication, as_of: date, stamp: str
) -> None:
    """Overwrite the customer and rep datasets. Raise without changes if the portfolio is empty."""
    datasets = build_portfolio_datasets(build_validated_portfolio(tables, as_of))
    publication.publish(add_run_stamp(datasets, stamp), as_of=as_of.isoformat())


def publish_product_profiles(
    lines_df: DataFrame,
    tables: Tables,
    publication: Publication,
    as_of: date,
    stamp: str,
) -> None:
    """Overwrite the portfolio customers' product profiles using the trailing year's sales lines."""
    totals = sales.materialise_sales_totals(lines_df)
    portfolio_df = portfolios.build_portfolio(tables, as_of, totals.orders)
    product_lists_df = _build_product_lists(
        portfolios.in_portfolio(totals.products, portfolio_df), tables, as_of
    )
    with sized_shuffles(lines_df.sparkSession, estimate_input_size(lines_df)):
        publication.publish(
            add_run_stamp(
                {"product_profiles": _build_profile_records(product_lists_df)}, stamp
            )
        )


def daily_refresh(
    spark: SparkSession,
    tables: Tables,
    output: str,
    as_of: date,
    stamp: str,
    history: str | None = None,
) -> DataFrame:
    """Atomically publish the customers, reps and product profiles for one date.

    Returns the `summarize_refresh` metrics, which are also written to the run log. Product rows for
    all active customers are counted by an Observation while the profiles are written. It runs in
    the write tasks, whose metrics Spark counts exactly once regardless of retries.
    """
    with RunLog(spark, output, "daily_refresh") as log:
        publication = Publication(spark, output)
        observation = Observation()
        lines_df = read_trailing_year_lines(spark, tables, as_of, history)
        totals = sales.materialise_sales_totals(lines_df)
        portfolio_df = build_validated_portfolio(tables, as_of, totals.orders)
        product_lists_df = (
            _build_product_lists(totals.products, tables, as_of)
            .join(
                portfolio_df.select(*CUSTOMER_KEY_COLUMNS, F.lit(True).alias("member")),
                CUSTOMER_KEY_COLUMNS,
                "left",
            )
            .observe(observation, F.sum(F.size("products")).alias("product_rows"))
            .filter("member")
        )
        datasets = build_portfolio_datasets(portfolio_df) | {
            "product_profiles": _build_profile_records(product_lists_df)
        }
        with sized_shuffles(spark, estimate_input_size(lines_df)):
            staged = publication.stage(add_run_stamp(datasets, stamp))
        publication.commit(staged, as_of=as_of.isoformat(), **observation.get)
        summary = summarize_refresh(publication).toArrow()
        log.record("published", **summary.to_pylist()[0])
    return spark.createDataFrame(summary)


def summarize_refresh(publication: Publication) -> DataFrame:
    """Return a one-row summary of a daily refresh, computed from the published data."""
    dfs = [
        publication.read("customers").select("generated_at", "revenue_12m"),
        publication.read("reps").select("rep_id"),
        publication.read("product_profiles").select(
            F.size("products").alias("entries")
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs).agg(
        F.lit(publication.notes["as_of"]).cast("date").alias("as_of"),
        F.max("generated_at").alias("generated_at"),
        F.count("revenue_12m").alias("customer_count"),
        F.count("rep_id").alias("rep_count"),
        F.count("entries").alias("profile_count"),
        F.sum("entries").alias("product_entries"),
        F.lit(publication.notes["product_rows"]).cast("bigint").alias("product_rows"),
        money_sum("revenue_12m").alias("revenue_12m"),
    )


def publish_service_times(valid_visits_df: DataFrame, output: str, stamp: str) -> None:
    """Overwrite the service times for the customers published in `output` and log the coverage."""
    spark = valid_visits_df.sparkSession
    with RunLog(spark, output, "service_times") as log:
        publication = Publication(spark, output)
        customers_df = publication.read("customers")
        service_times_df = visits.service_times(valid_visits_df, customers_df)
        publication.publish(add_run_stamp({"service_times": service_times_df}, stamp))
        log.record(
            "published",
            covered_customers=publication.read("service_times").count(),
            portfolio_customers=customers_df.count(),
        )


def export_routes(
    tables: Tables, publication: Publication, month: date, exported_at: str
) -> DataFrame:
    """Publish one document per rep with routes in `month` and return the published route blocks.

    Other months are unchanged. Nothing is exported if the month has no routes.
    """
    stops_df = filter_routes_by_month(tables["route_stops"], month)
    dataset_name = monthly_dataset_name(ROUTE_PLANS, month)
    routes_df = nest_routes(
        stops_df, resolve_rep_homes(stops_df, tables["sectors"]), month, exported_at
    )
    if stops_df.isEmpty():
        return routes_df.limit(0)
    publication.publish({dataset_name: routes_df})
    return publication.read(dataset_name)


def publish_month(
    stops_df: DataFrame,
    portfolio_df: DataFrame,
    tables: Tables,
    publication: Publication,
    month: date,
    exported_at: str,
) -> None:
    """Atomically overwrite a month's calendar and route plans so that they stay consistent."""
    days_df = get_business_days(tables["exclusions"], month)
    homes_df = resolve_rep_homes(stops_df, tables["sectors"])
    publication.publish(
        {
            monthly_dataset_name("route_calendar", month): route_calendar(
                portfolio_df, stops_df, days_df
            ),
            monthly_dataset_name(ROUTE_PLANS, month): nest_routes(
                stops_df, homes_df, month, exported_at
            ),
        }
    )


def read_published_months(
    publication: Publication, months: Sequence[date]
) -> DataFrame:
    """Return one row per exported stop or empty calendar day, with daily and monthly totals."""

    def read_dataset(name: str) -> DataFrame:
        return reduce(
            DataFrame.union,
            (publication.read(monthly_dataset_name(name, m)) for m in months),
        )

    folders = (
        publication.folder(monthly_dataset_name(ROUTE_PLANS, month)) for month in months
    )
    summary_dfs = (
        RouteDocuments(publication.spark, folder).summaries() for folder in folders
    )
    totals_df = reduce(DataFrame.union, summary_dfs).select(
        "rep_id", "meta.mes", "meta.totalDias", "meta.totalVisitas"
    )
    days_df = (
        read_dataset("route_calendar")
        .drop("day_label")
        .toDF(*ROUTE_DAY_COLUMNS, "day_stops", "day_revenue")
    )
    stops_df = unnest_routes(read_dataset(ROUTE_PLANS)).select(
        *ROUTE_DAY_COLUMNS, "position", "customer_key", "lat", "lon"
    )
    joined_df = stops_df.join(days_df, ROUTE_DAY_COLUMNS, "full").fillna(0, "position")
    return (
        joined_df.withColumn("month", month_key("route_date"))
        .join(
            totals_df.toDF("rep_id", "month", "total_days", "total_visits"),
            REP_MONTH_KEY,
            "left",
        )
        .select(*joined_df.columns, "total_days", "total_visits")
    )


def build_validated_portfolio(
    tables: Tables, as_of: date, totals_df: DataFrame | None = None
) -> DataFrame:
    """Build the portfolio for a date and materialize it for reuse. Raise if it is empty."""
    portfolio_df = portfolios.select_portfolio_columns(
        portfolios.build_portfolio(tables, as_of, totals_df)
    )
    return require_rows(materialize(portfolio_df), f"portfolio of {as_of}")


def build_portfolio_datasets(portfolio_df: DataFrame) -> dict[str, DataFrame]:
    """Build the customer dataset (sorted by rep and revenue, decimal scale 2) and rep dataset."""
    customers_df = portfolios.clean_portfolio(portfolios.sort_portfolio(portfolio_df))
    customers_df = customers_df.drop("rep_name", "sector")
    return {
        "customers": customers_df.withColumn(
            "avg_mix", F.col("avg_mix").cast("decimal(9,2)")
        ),
        "reps": summarise_owners(portfolio_df).drop("customer_count"),
    }


def _build_product_lists(
    product_totals_df: DataFrame, tables: Tables, as_of: date
) -> DataFrame:
    return products.nest_products(
        products.rank_products(product_totals_df, tables["products"], as_of)
    )


def _build_profile_records(product_lists_df: DataFrame) -> DataFrame:
    return product_lists_df.select(customer_key().alias("customer_key"), "products")


def add_run_stamp(datasets: dict[str, DataFrame], stamp: str) -> dict[str, DataFrame]:
    """Add the run timestamp to each dataset as a `generated_at` column."""
    return {
        name: df.withColumn("generated_at", F.lit(stamp))
        for name, df in datasets.items()
    }
