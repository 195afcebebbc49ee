"""Tests that models beat their baselines on holdout data, avoid leakage and handle tiny inputs."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldbook.models import demand
from fieldbook.models.recommend import score_top_items
from fieldbook.plans import predictions
from fieldbook.plans.products_sql import PRODUCT_LINES
from fieldbook.sources.run_log import read_run_log
from fieldbook.sources.tables import open_tables
from tests.compare import run_sql
from tests.rows import (
    customer,
    header,
    item,
    rep,
    stop,
    values,
    make_visit,
    write_tables,
)

TEST_DATE = date(2026, 3, 22)


def read_logged_metrics(spark, output) -> list[float]:
    """Return the model and baseline metrics from the run log."""
    details = read_run_log(spark, str(output)).first().details
    return [float(details["model"]), float(details["baseline"])]


def load_tables_with_modified_column(
    spark, folder: str, table: str, column: str, expression: str
) -> dict:
    tables = dict(open_tables(spark, folder))
    return tables | {table: tables[table].withColumn(column, F.expr(expression))}


def test_service_minutes_model_beats_mean_baseline(spark, large, tmp_path):
    result = predictions.predict_service_minutes(
        spark, large, output=str(tmp_path)
    ).toPandas()
    train, test = (result[result["split"] == split] for split in ("train", "test"))
    preds = [test["predicted_minutes"], train["observed_minutes"].mean()]
    model_mae, baseline_mae = (
        (test["observed_minutes"] - pred).abs().mean() for pred in preds
    )
    assert result["predicted_minutes"].between(5, 180).all()
    assert model_mae <= 0.85 * baseline_mae
    assert read_logged_metrics(spark, tmp_path) == pytest.approx(
        [model_mae, baseline_mae]
    )


def test_sales_class_model_beats_majority_class_baseline(spark, large, tmp_path):
    result = predictions.predict_sales_class(
        spark, large, output=str(tmp_path)
    ).toPandas()
    train, test = (result[result["split"] == split] for split in ("train", "test"))
    preds = [test["predicted_class"], train["sales_class"].mode()[0]]
    model_accuracy, baseline_accuracy = (
        (test["sales_class"] == pred).mean() for pred in preds
    )
    assert set(result["predicted_class"]) == {"A", "B", "C"}
    assert model_accuracy >= baseline_accuracy + 0.05
    assert read_logged_metrics(spark, tmp_path) == pytest.approx(
        [model_accuracy, baseline_accuracy]
    )


def test_lapse_model_ranks_lapsed_above_retained_customers(spark, large, tmp_path):
    result = predictions.predict_lapse(spark, large, output=str(tmp_path)).toPandas()
    assert result["risk"].between(0, 1).all()
    assert (result["lapsed"].notna() == (result["as_of"] == TEST_DATE)).all()
    retained, lapsed = (
        risks.to_numpy() for _, risks in result.groupby("lapsed")["risk"]
    )
    auc = (lapsed[:, None] > retained).mean() + (lapsed[:, None] == retained).mean() / 2
    assert auc >= 0.6
    assert read_logged_metrics(spark, tmp_path) == pytest.approx([auc, 0.5])


def test_recommendations_exclude_past_purchases_and_beat_popularity(
    spark, medium, tmp_path
):
    lines = run_sql(medium, PRODUCT_LINES).to_pandas()
    purchases = lines[["customer_id", "store_id", "product_id"]]
    train = purchases[lines["order_date"] < date(2026, 5, 21)].drop_duplicates()
    holdout = set(
        purchases[lines["order_date"] >= date(2026, 5, 21)].itertuples(index=False)
    )
    buyer_counts = train.groupby("product_id").size()
    popular = buyer_counts.sort_values(ascending=False, kind="stable").index
    result = predictions.recommend_products(
        spark, medium, output=str(tmp_path)
    ).toPandas()
    recs_by_customer = result.groupby(["customer_id", "store_id"])
    baseline_hits = 0
    for key, purchased in train.groupby(["customer_id", "store_id"])["product_id"]:
        recs = recs_by_customer.get_group(key)
        assert sorted(recs["product_rank"]) == list(range(1, 11))
        assert len(set(recs["product_id"]) - set(purchased)) == 10
        assert list(recs["bought_later"]) == [
            (*key, p) in holdout for p in recs["product_id"]
        ]
        baseline_hits += sum(
            (*key, product) in holdout for product in popular.drop(purchased)[:10]
        )
    assert result["bought_later"].sum() > baseline_hits
    assert read_logged_metrics(spark, tmp_path) == [
        result["bought_later"].sum(),
        baseline_hits,
    ]


def test_top_recommendations_are_independent_of_requested_count(spark, small):
    top_200_df = predictions.recommend_products(spark, small, count=200)
    top_10_df = predictions.recommend_products(spark, small)
    assert values(top_200_df.where("product_rank <= 10")) == values(top_10_df)


def test_pruning_blocks_by_vector_norm_preserves_top_items(spark):
    rng = np.random.default_rng(0)
    users = rng.normal(size=(30, 4))
    items = rng.normal(size=(400, 4)) * rng.lognormal(0, 1.5, (400, 1))
    purchased = rng.random((30, 400)) < np.linspace(0, 1, 30)[:, None] ** 8

    def to_features_df(id_column: str, matrix: np.ndarray):
        rows = [(index, "any", row) for index, row in enumerate(matrix.tolist())]
        return spark.createDataFrame(
            rows, f"{id_column} long, method string, features array<double>"
        )

    purchases_df = spark.createDataFrame(
        np.argwhere(purchased).tolist(), "user long, item long"
    )
    result = score_top_items(
        to_features_df("user", users),
        to_features_df("item", items),
        purchases_df,
        5,
        25,
    ).toPandas()
    assert len(result) < 0.4 * 30 * (400 // 25) * 5
    for user, scores in enumerate(users @ items.T):
        expected = [item for item in np.argsort(-scores) if not purchased[user, item]][
            :5
        ]
        assert (
            list(result[result["user"] == user].nlargest(5, "score")["item"])
            == expected
        )


def test_forecast_preserves_seasonality_when_a_month_has_no_sales(spark):
    months = [
        date(year, month, 1)
        for year in (2024, 2025)
        for month in range(1, 13)
        if month != 8
    ]
    lines_df = spark.createDataFrame(
        [("p", day, 30 if day == date(2024, 2, 1) else 10) for day in months],
        "product_id string, order_date date, quantity long",
    )
    forecast_df = demand.forecast_demand(lines_df, date(2026, 1, 1), 2)
    (_, january), (_, february) = values(forecast_df, "month", "forecast_quantity")
    assert february > 1.5 * january


def test_habit_plan_follows_historical_daily_stop_count_and_order(spark, tmp_path):
    routes = {date(2026, 6, 1): "ecb", date(2026, 6, 2): "da", date(2026, 7, 1): "exc"}
    source = write_tables(
        tmp_path,
        order_headers=[header(code, customer_id=code) for code in "abcdefg"],
        order_items=[item(code) for code in "abcdefg"],
        customers=[
            customer(code, city="a town" if code == "g" else "Town")
            for code in "abcdefg"
        ],
        reps=[rep()],
        route_stops=[
            stop(f"{code}_0001", route_date=day)
            for day in routes
            for code in routes[day]
        ],
    )
    plan = (
        predictions.plan_from_habits(spark, source)
        .orderBy("route_date", "position")
        .collect()
    )
    assert "".join(row.customer_key[0] for row in plan) == "ecbdagf"
    assert [row.route_date.day for row in plan] == [1, 1, 1, 2, 2, 2, 3]
    assert [row.confirmed for row in plan] == [
        None,
        True,
        False,
        None,
        False,
        False,
        None,
    ]


def test_habit_plan_beats_city_baseline(spark, large, tmp_path):
    plan_df = predictions.plan_from_habits(spark, large, output=str(tmp_path))
    model_hits, baseline_hits = read_logged_metrics(spark, tmp_path)
    assert model_hits == plan_df.where("confirmed").count() >= 1.25 * baseline_hits


def test_demand_forecast_beats_last_month_baseline(spark, medium, tmp_path):
    result = predictions.forecast_product_demand(
        spark, medium, output=str(tmp_path)
    ).toPandas()
    actual = result["actual_quantity"].astype(float)
    preds = [result["forecast_quantity"], result["baseline_quantity"].astype(float)]
    model_error, baseline_error = ((actual - pred).abs().sum() for pred in preds)
    assert result["forecast_quantity"].between(0, 1e9).all()
    assert model_error < baseline_error
    assert read_logged_metrics(spark, tmp_path) == pytest.approx(
        [model_error, baseline_error]
    )


HOLDOUT_CASES = {
    "service minutes": (
        predictions.predict_service_minutes,
        ("visit_rows", "cells", "if(trim(get(cells, 15)) RLIKE '[05]$', NULL, cells)"),
        ["customer_key", "predicted_minutes"],
    ),
    "sales class": (
        predictions.predict_sales_class,
        (
            "customers",
            "sales_class",
            "if(trim(customer_id) RLIKE '[05]$', 'C', sales_class)",
        ),
        ["customer_key", "predicted_class"],
    ),
    "recommendations": (
        predictions.recommend_products,
        (
            "order_headers",
            "deleted",
            "if(trim(order_date) >= '20260521', '*', deleted)",
        ),
        ["customer_id", "store_id", "product_rank", "product_id"],
    ),
    "demand": (
        predictions.forecast_product_demand,
        (
            "order_headers",
            "deleted",
            "if(trim(order_date) >= '20260401', '*', deleted)",
        ),
        ["product_id", "month", "forecast_quantity"],
    ),
}


@pytest.mark.parametrize(
    ("query", "change", "columns"), HOLDOUT_CASES.values(), ids=list(HOLDOUT_CASES)
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, awkward, query, change, columns
):
    masked_df = query(spark, load_tables_with_modified_column(spark, awkward, *change))
    assert values(masked_df, *columns) == values(query(spark, awkward), *columns) != []


def test_future_orders_do_not_leak_into_lapse_risk(spark, awkward):
    mask_expr = "if(trim(order_date) > '20260322', '*', deleted)"
    sources = [
        awkward,
        load_tables_with_modified_column(
            spark, awkward, "order_headers", "deleted", mask_expr
        ),
    ]
    results = [predictions.predict_lapse(spark, source) for source in sources]
    original, masked = (
        values(df.where(F.col("as_of") == TEST_DATE).drop("lapsed")) for df in results
    )
    assert original == masked != []


@pytest.mark.parametrize(
    ("code", "minutes", "sales_class"),
    [("10", 60, None), ("11", 30, "A"), ("11", 30, "C")],
)
def test_models_handle_minimal_training_data(
    spark, tmp_path, code, minutes, sales_class
):
    source = write_tables(
        tmp_path,
        order_headers=[header("1", customer_id=code)],
        order_items=[item("1")],
        customers=[customer(code, sales_class=sales_class or "B")],
        reps=[rep()],
        visit_rows=[make_visit(check_out="20/07/2026 09:30", code=code)],
    )
    durations_df = predictions.predict_service_minutes(spark, source)
    assert values(durations_df, "predicted_minutes") == [minutes]
    classes_df = predictions.predict_sales_class(spark, source)
    assert values(classes_df, "predicted_class") == [sales_class]


def test_models_return_complete_results_for_sparse_history(spark, tmp_path):
    orders = [("1", "a", "20251101"), ("2", "a", "20260310"), ("3", "b", "20260410")]
    source = write_tables(
        tmp_path,
        order_headers=[
            header(n, customer_id=code, order_date=day) for n, code, day in orders
        ],
        order_items=[
            item("1"),
            item("2", product_id="returned", quantity=Decimal(-3)),
            item("3"),
        ],
    )
    assert all(
        0 <= risk <= 1
        for risk in values(predictions.predict_lapse(spark, source), "risk")
    )
    recs_df = predictions.recommend_products(spark, source)
    assert values(recs_df, "customer_id", "product_id") == [("b", "returned")]
    forecasts = values(predictions.forecast_product_demand(spark, source))
    assert forecasts[0][:4] == ("p", "2026-04", 1, 0) and forecasts[0][4] > 0
    assert forecasts[3:] == [
        ("returned", f"2026-0{month}", 0, -3, 0) for month in (4, 5, 6)
    ]
