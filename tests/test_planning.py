"""Tests that proposed routes, month plans and territories meet constraints and beat existing ones."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from fieldbook.operators import balancing, month_plan
from fieldbook.operators.month_plan import VisitPolicy
from fieldbook.operators.plan_review import build_plan_scorecard
from fieldbook.operators.workdays import get_business_days
from fieldbook.plans import planning
from fieldbook.plans.common_sql import is_valid_position
from fieldbook.plans.portfolio_sql import STOP_CANDIDATES
from fieldbook.plans.territory_sql import REP_HOMES
from tests.compare import assert_same_table, run_sql
from tests.geometry import make_candidate_clusters, pairwise_distances, haversine
from tests.rows import TODAY, make_dataframe, stop, values, write_tables

JULY_BUSINESS_DAYS = list(pd.bdate_range("2026-07-01", "2026-07-31").date)


def create_rep_homes_df(spark, **homes: tuple[float, float]):
    rows = [(rep_id, *map(float, home)) for rep_id, home in homes.items()]
    return spark.createDataFrame(
        pd.DataFrame(rows, columns=["rep_id", "home_lat", "home_lon"])
    )


def test_business_days_exclude_weekends_and_holidays(spark):
    holidays = [
        date(2026, 7, 9),
        date(2026, 7, 9),
        date(2026, 7, 12),
        date(2025, 7, 10),
        None,
    ]
    exclusions_df = make_dataframe(
        spark, "exclusions", [{"kind": "holiday", "holiday": day} for day in holidays]
    )
    assert get_business_days(exclusions_df, TODAY) == [
        day for day in JULY_BUSINESS_DAYS if day.day != 9
    ]


def test_shortened_routes_are_two_opt_optimal(spark, awkward):
    homes = run_sql(awkward, REP_HOMES).to_pandas().set_index("rep_id")
    stops = run_sql(
        awkward, f"FROM route_stops WHERE {is_valid_position()}"
    ).to_pandas()
    result = planning.shorten_routes(spark, awkward).toPandas().merge(stops)
    assert len(result) == len(stops)
    for (rep_id, _), route in result.sort_values("position").groupby(
        ["rep_id", "route_date"]
    ):
        home = homes.loc[[rep_id], ["home_lat", "home_lon"]].set_axis(
            ["lat", "lon"], axis=1
        )
        distances = pairwise_distances(*[pd.concat([home, route])] * 2)
        order = list(range(len(route) + 1))
        stored_order = [0, *route.sort_values("stop_no")["position"]]
        segments = combinations(range(1, len(order) + 1), 2)
        reversals = [order[:a] + order[a:b][::-1] + order[b:] for a, b in segments]
        stored_km, new_km, *reversal_km = (
            distances[p[:-1], p[1:]].sum() for p in [stored_order, order, *reversals]
        )
        assert list(route["position"]) == order[1:]
        assert np.allclose(route[["stored_km", "new_km"]], [stored_km, new_km])
        assert new_km <= stored_km + 1e-9 and new_km <= min(reversal_km) + 1e-3


def test_draft_plan_leaves_customers_beyond_capacity_unscheduled(spark):
    customers = make_candidate_clusters(("r", 7, -21, -47, 0)).assign(
        city="Town", monthly_revenue=0, service_minutes=[5, 5, 5, 6, 5, 5, 5]
    )
    draft_df = month_plan.draft_month_plan(
        spark.createDataFrame(customers), JULY_BUSINESS_DAYS[:2], budget_minutes=10
    )
    slots = [
        row[1:] for row in values(draft_df, "customer_key", "route_date", "position")
    ]
    assert (
        slots
        == [
            (JULY_BUSINESS_DAYS[0], 1),
            (JULY_BUSINESS_DAYS[0], 2),
            (JULY_BUSINESS_DAYS[1], 1),
        ]
        + [(None, None)] * 4
    )


def test_optimised_month_plan_satisfies_all_constraints(spark):
    customers = make_candidate_clusters(
        *[("calm", 10, -21 + step / 5, -47 - step % 2 / 4, 0.01) for step in range(4)],
        ("swamped", 400, -21, -47, 0.1),
        ("calm", 2, 21, -47, 0),
    )
    customers.loc[len(customers) - 1, ["lat", "in_range"]] = [-2100.0, False]
    homes_df = create_rep_homes_df(spark, calm=(-21, -47), swamped=(-21, -47))
    candidates_df = spark.createDataFrame(customers)
    plan = month_plan.optimise_month_plan(
        candidates_df, homes_df, JULY_BUSINESS_DAYS, VisitPolicy()
    ).toPandas()
    plan = plan.merge(customers[["customer_key", "lat", "lon"]])

    required_visits = (
        customers.set_index("customer_key")["sales_class"]
        .map({"A": 4, "B": 2})
        .fillna(1)
    )
    assert plan.groupby("customer_key").size().to_dict() == required_visits.to_dict()
    statuses = plan[plan["rep_id"] == "calm"].groupby("customer_key")["status"].agg(set)
    assert list(statuses) == [{"planned"}] * 40 + [{"too_far"}, {"bad_position"}]
    first_visits = plan.query("rep_id == 'swamped' and visit_no == 1")
    assert set(first_visits.query("sales_class == 'A'")["status"]) == {"planned"}
    assert "no_room" in set(first_visits["status"])

    planned = plan[plan["status"] == "planned"].sort_values(["route_date", "position"])
    assert set(planned["route_date"]) <= set(JULY_BUSINESS_DAYS)
    for _, route in planned.groupby(["rep_id", "route_date"]):
        lat = [-21, *route["lat"]]
        lon = [-47, *route["lon"]]
        leg_km = haversine(lat[:-1], lon[:-1], lat[1:], lon[1:])
        departure_minutes = np.cumsum(leg_km * 60 / 50 + route["service_minutes"])
        assert list(route["position"]) == list(range(1, len(route) + 1))
        assert np.allclose(
            route["arrival_minute"] + route["service_minutes"], departure_minutes
        )
        assert (
            departure_minutes.max() + haversine(lat[-1], lon[-1], -21, -47) * 60 / 50
            <= 480 + 1e-6
        )
    assert planned.groupby("customer_key")[
        "route_date"
    ].diff().dropna().min() >= timedelta(days=3)
    inter_stop_km = planned.query("rep_id == 'calm' and position > 1")["leg_km"]
    assert (
        inter_stop_km.mean()
        < pairwise_distances(customers[:40], customers[:40]).mean() / 4
    )


def test_short_visits_ranked_below_many_long_visits_are_scheduled(spark):
    customers = make_candidate_clusters(
        ("r", 2258, -21, -47, 0.001), ("r", 1, -23.5, -47, 0)
    ).assign(
        sales_class="C",
        service_minutes=[170] * 2208 + [5] * 51,
        monthly_revenue=[100] * 2208 + [1] * 51,
    )
    candidates_df = spark.createDataFrame(customers)
    homes_df = create_rep_homes_df(spark, r=(-21, -47))
    plan_df = month_plan.optimise_month_plan(
        candidates_df, homes_df, JULY_BUSINESS_DAYS, VisitPolicy()
    )
    # The last customer is reachable within a day, but the round trip exceeds the daily limit.
    assert values(plan_df.where("service_minutes = 5"), "status") == [
        "planned"
    ] * 50 + ["too_far"]


def test_scorecard_coverage_counts_only_customers_assigned_to_rep(spark):
    assigned = [
        stop("a", monthly_revenue=30),
        stop("b", monthly_revenue=10),
        stop("c", rep_id="idle"),
    ]
    planned = [
        stop("a", lat=1.0, lon=0.0),
        stop("c", lat=2.0, lon=0.0),
        stop("a", lat=99.0),
    ]
    stops_df, candidates_df = (
        make_dataframe(spark, "route_stops", rows) for rows in (planned, assigned)
    )
    assert values(
        build_plan_scorecard(
            stops_df, candidates_df, create_rep_homes_df(spark, r=(0, 0))
        )
    ) == [
        ("idle", 0, 0, 0, 0, None),
        ("r", 0.5, 0.75, 1, 3, pytest.approx(haversine(0, 0, 1, 0))),
    ]


def test_automatic_plan_beats_manual_plan_on_coverage_and_distance(spark, medium):
    scores = planning.compare_month_plans(spark, medium).drop("rep_id").toPandas()
    means = scores.groupby("plan").mean()
    automatic = means.loc["automatic"]
    manual = means.loc["hand_made"]
    assert automatic["customer_share"] > manual["customer_share"]
    assert automatic["km_per_visit"] < manual["km_per_visit"]


def test_month_without_business_days_schedules_no_visits(spark):
    candidates_df = spark.createDataFrame(
        make_candidate_clusters(("r", 3, -21, -47, 0.01)).assign(city="Town")
    )
    plan_df = month_plan.optimise_month_plan(
        candidates_df, create_rep_homes_df(spark, r=(-21, -47)), [], VisitPolicy()
    )
    assert set(values(plan_df, "status")) == {"no_room"}
    assert (
        values(month_plan.draft_month_plan(candidates_df, [], 240), "route_date")
        == [None] * 3
    )


def test_customers_of_overloaded_rep_are_reassigned_only_to_neighbours(spark):
    customers = make_candidate_clusters(
        ("big", 900, -21, -47, 0.08),
        ("east", 10, -21, -46.9, 0.02),
        ("west", 10, -21, -47.1, 0.02),
        ("distant", 10, -25, -47, 0.02),
    )
    neighbours = {"big": (-21, -47), "east": (-21, -46.9), "west": (-21, -47.1)}
    homes_df = create_rep_homes_df(spark, **neighbours, distant=(-25, -47))
    candidates_df = spark.createDataFrame(customers)
    proposal = balancing.rebalance_territories(
        candidates_df, homes_df, VisitPolicy(), 60
    ).toPandas()
    assert sorted(proposal["customer_key"]) == list(customers["customer_key"])
    assert (proposal["new_rep_id"] == "distant").sum() == 10
    totals = proposal.groupby("new_rep_id")[
        ["workload_minutes", "monthly_revenue"]
    ].sum()
    assert (totals.drop("distant").max() < 1.2 * totals.drop("distant").min()).all()
    assert proposal.query("moved")["new_km"].max() <= 60


def test_rebalancing_large_territory_respects_max_distance(spark):
    customers = make_candidate_clusters(
        ("big", 3000, -21, -47, 0.6), ("small", 5, -21, -46.5, 0.01)
    )
    homes_df = create_rep_homes_df(spark, big=(-21, -47), small=(-21, -46.5))
    candidates_df = spark.createDataFrame(customers)
    proposal_df = balancing.rebalance_territories(
        candidates_df, homes_df, VisitPolicy(), 60, block_size=1000
    )
    reassigned_km = values(proposal_df.where("moved"), "new_km")
    assert len(reassigned_km) > 500 and 59 < max(reassigned_km) <= 60


def test_customers_with_invalid_coordinates_count_towards_rep_workload(spark):
    customers = make_candidate_clusters(
        ("a", 8, -21, -47, 0), ("b", 4, -21, -47, 0)
    ).assign(sales_class="C", service_minutes=60, monthly_revenue=100)
    customers.loc[:3, ["lat", "in_range"]] = [-2100.0, False]
    candidates_df = spark.createDataFrame(customers)
    homes_df = create_rep_homes_df(spark, a=(-21, -47), b=(-21, -47))
    proposal_df = balancing.rebalance_territories(
        candidates_df, homes_df, VisitPolicy(), 60
    )
    assert values(proposal_df.groupBy("new_rep_id").count()) == [("a", 6), ("b", 6)]


def test_neighbours_are_rebalanced_across_z_order_discontinuity(spark):
    # Each pair straddles the latitude at which the Z-order curve makes its longest jump.
    locations = {"alone": (-21, -179)}
    for pair in range(100):
        locations[f"busy {pair}"] = (-48.929, -170 + 2 * pair)
        locations[f"idle {pair}"] = (-48.927, -170 + 2 * pair)
    customers = make_candidate_clusters(
        *[
            (rep_id, 7 if "busy" in rep_id else 1, *home, 0)
            for rep_id, home in locations.items()
        ]
    ).assign(sales_class="C", service_minutes=60, monthly_revenue=100)
    candidates_df = spark.createDataFrame(customers)
    homes_df = create_rep_homes_df(spark, **locations)
    proposal_df = balancing.rebalance_territories(
        candidates_df, homes_df, VisitPolicy(), 60, block_size=350
    )
    customer_counts = dict(values(proposal_df.groupBy("new_rep_id").count()))
    assert customer_counts == dict.fromkeys(locations, 4) | {"alone": 1}


@pytest.fixture(scope="module")
def passed_along(spark):
    """Return a multi-round rebalancing proposal for reps in a line, with the first overloaded."""
    locations = {f"r{index}": (-21, -47 + 0.3 * index) for index in range(4)}
    customers = make_candidate_clusters(
        *[
            (rep_id, 40 if rep_id == "r0" else 8, *home, 0.1)
            for rep_id, home in locations.items()
        ]
    )
    candidates_df = spark.createDataFrame(customers)
    homes_df = create_rep_homes_df(spark, **locations)
    return balancing.rebalance_territories(
        candidates_df, homes_df, VisitPolicy(), 60, block_size=16
    )


def get_size_estimate_bit_length(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length()


def test_size_estimates_do_not_compound_across_rebalancing_rounds(passed_along):
    assert passed_along.where("moved").count() > 0
    assert get_size_estimate_bit_length(passed_along) < 400


def test_multi_block_balance_includes_all_reps_and_has_bounded_size_estimate(
    passed_along,
):
    balance_df = balancing.summarise_territory_balance(passed_along)
    counts_after = values(balance_df.where("state = 'after'"), "customer_count")
    assert len(counts_after) == 4 and sum(counts_after) == 64 and max(counts_after) < 40
    assert get_size_estimate_bit_length(balance_df) < 400


def test_rebalancing_reps_across_many_blocks_converges_quickly_without_broadcasts(
    spark, monkeypatch
):
    physical_plans = []
    original_materialize = balancing.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        if "gain" in df.columns:
            physical_plans.append(df._jdf.queryExecution().executedPlan().toString())
            assert (
                len(physical_plans) <= 10
                and "BroadcastExchange" not in physical_plans[-1]
            )
        return materialized_df

    monkeypatch.setattr(balancing, "materialize", materialize_spy)
    customers = make_candidate_clusters(
        ("a", 820, -21, -47, 0.01), ("b", 780, -21, -47, 0.01)
    ).assign(sales_class="C", service_minutes=60, monthly_revenue=100)
    monkeypatch.setattr(balancing, "HANDOVER_COST", 0.0)
    candidates_df = spark.createDataFrame(customers)
    homes_df = create_rep_homes_df(spark, a=(-21, -47), b=(-21, -47))
    proposal_df = balancing.rebalance_territories(
        candidates_df, homes_df, VisitPolicy(), 60, block_size=40
    )
    after_df = balancing.summarise_territory_balance(proposal_df).where(
        "state = 'after'"
    )
    assert physical_plans and values(after_df, "rep_id", "customer_count") == [
        ("a", 800),
        ("b", 800),
    ]


def test_rebalancing_leaves_each_rep_at_least_one_customer(spark):
    candidates_df = spark.createDataFrame(
        make_candidate_clusters(("far", 3, -21, -47, 0), ("near", 3, -21, -47, 0))
    )
    homes_df = create_rep_homes_df(spark, far=(-30, -47), near=(-21, -47))
    proposal_df = balancing.rebalance_territories(
        candidates_df, homes_df, VisitPolicy(), 60
    )
    assert values(proposal_df.groupBy("new_rep_id").count()) == [
        ("far", 1),
        ("near", 5),
    ]


@pytest.mark.parametrize(
    "query", [planning.automatic_month_plan, planning.rebalance_territories]
)
def test_proposals_include_all_candidates_and_are_deterministic(
    spark, awkward, configure, query
):
    proposal_df = query(spark, awkward)
    candidate_keys = run_sql(awkward, STOP_CANDIDATES)["customer_key"].to_pylist()
    assert set(values(proposal_df, "customer_key")) == set(candidate_keys)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert values(query(spark, awkward)) == values(proposal_df)


def test_habits_cover_every_rep_with_valid_stop_coordinates(spark, awkward):
    expected_sql = f"""SELECT rep_id, count(DISTINCT route_date) AS planned_days
               FROM route_stops WHERE {is_valid_position()} GROUP BY ALL"""
    habits = planning.learn_routing_habits(spark, awkward).toArrow()
    assert_same_table(
        habits.select(["rep_id", "planned_days"]), run_sql(awkward, expected_sql)
    )


def test_rebalancing_reduces_workload_variance_without_adding_travel(spark, medium):
    balance = planning.territory_balance(spark, medium).toPandas()
    before, after = (
        balance[balance["state"] == state] for state in ("before", "after")
    )
    assert after["workload_minutes"].sum() == before["workload_minutes"].sum()
    assert after["workload_minutes"].std() < 0.5 * before["workload_minutes"].std()
    assert after["monthly_revenue"].std() < before["monthly_revenue"].std()
    km_before, km_after = (
        state["mean_km"] @ state["customer_count"] for state in (before, after)
    )
    assert km_after <= km_before


def test_city_grouping_is_distinguished_from_random_routing(spark, tmp_path):
    rng = np.random.default_rng(0)
    stops = []
    for day in JULY_BUSINESS_DAYS:
        grouped_cities = np.repeat(rng.choice(list("ABCDEF"), 2, replace=False), 4)
        for rep_id, cities in [
            ("tidy", grouped_cities),
            ("random", rng.choice(list("ABCDEF"), 8)),
        ]:
            stops += [
                stop(f"{day}", rep_id=rep_id, route_date=day, city=city)
                for city in cities
            ]
    for record in stops:
        record["lat"] += rng.normal(0, 0.1)
    habits_df = planning.learn_routing_habits(
        spark, write_tables(tmp_path, route_stops=stops)
    )
    assert values(habits_df, "rep_id", "grouping_style", "ordering_style") == [
        ("random", "no_clear_grouping", "no_clear_order"),
        ("tidy", "by_city", "city_by_city"),
    ]


def test_known_habits_are_recovered_from_synthetic_routes(spark, tmp_path):
    rng = np.random.default_rng(0)
    styles = {
        "farthest_first": lambda route: route.sort_values("home_km", ascending=False),
        "best_customers_first": lambda route: route.sort_values(
            "monthly_revenue", ascending=False
        ),
        "no_clear_order": lambda route: route.sample(frac=1, random_state=rng),
    }
    customers = make_candidate_clusters(("", 40, -20.5, -47.4, 0.1))
    customers["home_km"] = haversine(
        -20.5386, -47.4005, customers["lat"], customers["lon"]
    )
    columns = ["customer_key", "lat", "lon", "monthly_revenue"]
    stops = [
        stop(rep_id=style, route_date=day, **customer)
        for style, order_stops in styles.items()
        for day in JULY_BUSINESS_DAYS
        for customer in order_stops(customers[day.weekday() :: 5])[columns].to_dict(
            "records"
        )
    ]
    sector = {
        "sector": "N",
        "rep_ids": list(styles),
        "home_lat": -20.5386,
        "home_lon": -47.4005,
    }
    source = write_tables(tmp_path, route_stops=stops, sectors=[sector])
    habits_df = planning.learn_routing_habits(spark, source)
    cadence_columns = ["stops_per_day", "revisit_days", "same_weekday_share"]
    expected = [(style, style, 8, 7, 1) for style in sorted(styles)]
    assert values(habits_df, "rep_id", "ordering_style", *cadence_columns) == expected


def test_home_metrics_are_null_for_rep_without_home_location(spark, tmp_path):
    stops = [
        stop("k", route_date=day, lat=lat)
        for day in JULY_BUSINESS_DAYS
        for lat in (-5.0, -5.1, -5.2)
    ]
    habits_df = planning.learn_routing_habits(
        spark, write_tables(tmp_path, route_stops=stops)
    )
    home_metrics = [
        "outward_trend",
        "nearest_first_share",
        "farthest_first_share",
        "friday_home_ratio",
    ]
    inter_stop_km = pytest.approx(haversine(-5, 0, -5.2, 0))
    assert values(habits_df, "km_per_day", *home_metrics) == [
        (inter_stop_km, None, None, None, None)
    ]
