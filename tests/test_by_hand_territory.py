"""Access control, rep and sales tests on a small company dataset with hand-computed results."""

from datetime import date
from decimal import Decimal
from hashlib import sha256

import pytest

from fieldbook.plans import portfolio, products, sales, territory
from tests.rows import (
    customer,
    header,
    item,
    product,
    rep,
    make_request,
    stop,
    values,
    write_tables,
)


def digest(access_code: str) -> str:
    return sha256(access_code.encode()).hexdigest()


# (kind, rep ID, access code, expected outcome, expected viewer ID). The codes are dummy values.
LOGIN_CASES = [
    ("sector_login", "r1", None, "empty", None),
    ("manager_login", None, "", "empty", None),
    ("manager_login", None, " ", "denied", None),
    ("manager_login", None, "\tBOSS ", "management", 1),
    ("manager_login", None, "coast", "regional", 2),
    ("manager_login", None, "own", "denied", None),
    ("sector_login", "r1 ", "boss", "unknown_rep", None),
    ("sector_login", "idle", "boss", "unknown_rep", None),
    ("sector_login", "r1", "Sé", "rep", None),
    ("sector_login", "r1", "se", "denied", None),
    ("sector_login", "r2", "alias", "rep", None),
    ("sector_login", "r3", "boss", "management", 1),
    ("sector_login", "r1", "coast", "regional", 2),
    ("sector_login", "r3", "coast", "denied", None),
    ("sector_login", "r3", "nowhere", "denied", None),
]
# (requested rep ID, requested sector, resolved rep ID, resolved sector)
LINK_CASES = [
    ("r2", None, "r2", "HILLS"),
    ("r2", "sao joao", "r1", "SAO JOAO"),
    (None, "R3", "r3", "r3"),
    ("", "são joão", None, None),
    ("idle", " hills", None, None),
]


@pytest.fixture(scope="module")
def company(tmp_path_factory) -> str:
    """Write tables where r1 owns two stores of chain 'a', r2 owns one, and 'b' moved from r1 to r3."""
    requests = [
        make_request(kind, request_id=i, rep_id=rep_id, access_code=code)
        for i, (kind, rep_id, code, _, _) in enumerate(LOGIN_CASES)
    ] + [
        make_request("link", request_id=100 + i, rep_id=rep_id, sector=sector)
        for i, (rep_id, sector, _, _) in enumerate(LINK_CASES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("company"),
        order_headers=[
            header("1", customer_id="a", rep_id="r1"),
            header("2", customer_id="a", store_id="0002", rep_id="r1"),
            header("3", customer_id="a", store_id="0003", rep_id="r2"),
            header("4", customer_id="b", rep_id="r1", order_date="20260601"),
            header("5", customer_id="b", rep_id="r3"),
            header("6", customer_id="b", rep_id=None),
        ],
        order_items=[
            item("1", "10.06"),
            item("1", 20, product_id="q"),
            item("2", "9.94"),
            item("2", 7, product_id="q", invoice_no=" "),
            item("3", 40, product_id=""),
            item("4", 5, product_id="q"),
            item("4", -2, product_id="q"),
            item("5", "0.06"),
            item("6", 9, invoice_no=None),
        ],
        customers=[
            customer("a", sales_class="A", listed_rep_id=" r1 "),
            customer("a", store_id="0002", sales_class="a", listed_rep_id="gone"),
            customer("a", store_id="0003", sales_class="B"),
            customer("b", sales_class="C", listed_rep_id="r1"),
        ],
        reps=[
            rep("r1", sector=" São João ", rep_name="\tAna"),
            rep("r2", sector="São João", rep_name=None),
            rep("r3", sector="Lost-1"),
            rep(" idle ", deleted="*"),
        ],
        products=[product(), product("q", deleted="*")],
        sectors=[
            {"sector": "SAO JOAO", "rep_ids": ["r1", "r1", "r2"], "region": "Coast"}
            | {"display_name": "Ana", "home_lat": -21.0, "home_lon": -47.0}
            | {"digest": digest("sé"), "alias_digests": [None, digest("alias")]},
            {
                "sector": "HILLS",
                "rep_ids": ["r2"],
                "home_lat": -91.0,
                "home_lon": -47.0,
            },
        ],
        viewers=[
            {"viewer_id": 1, "role": "management", "digest": digest("boss")},
            {
                "viewer_id": 2,
                "role": "regional",
                "region": "Coast",
                "digest": digest("coast"),
            },
            {"viewer_id": 3, "role": "regional", "digest": digest("nowhere")},
            {"viewer_id": 4, "role": "rep", "rep_id": "r2", "digest": digest("own")},
            {
                "viewer_id": 5,
                "role": "regional",
                "region": "coast",
                "digest": digest("boss"),
            },
            {"viewer_id": 6, "role": "Management"},
        ],
        route_stops=[stop("x", rep_id="planner")],
        access_requests=requests * 2,
    )


def test_access_decisions(spark, company):
    decisions = values(
        territory.access_decisions(spark, company).drop("kind", "rep_id")
    )
    assert decisions == [(i, *login[3:]) for i, login in enumerate(LOGIN_CASES)]


def test_links_resolve_to_lowest_matching_rep_id(spark, company):
    expected = [(100 + i, *link[2:]) for i, link in enumerate(LINK_CASES)]
    assert values(territory.resolve_rep_links(spark, company)) == expected


def test_viewers_see_only_reps_in_scope(spark, company):
    overview_df = territory.sector_overview(spark, company)
    assert values(overview_df, "viewer_id", "rep_id", "region", "customer_count") == [
        (1, "r1", "Coast", 2),
        (1, "r2", "Coast", 1),
        (1, "r3", None, 1),
        (2, "r1", "Coast", 2),
        (2, "r2", "Coast", 1),
        (4, "r2", "Coast", 1),
    ]


def test_store_is_visible_only_when_owner_is_in_scope(spark, company):
    chain = [("a", "0001"), ("a", "0002"), ("a", "0003")]
    stores_by_viewer = {1: [*chain, ("b", "0001")], 2: chain, 4: chain[2:]}
    result_df = territory.viewer_customers(spark, company)
    assert values(result_df, "viewer_id", "customer_id", "store_id") == [
        (viewer_id, *store)
        for viewer_id, stores in stores_by_viewer.items()
        for store in stores
    ]


def test_rep_directory_normalizes_sector_names(spark, company):
    assert values(territory.rep_directory(spark, company)) == [
        ("r1", "Ana", "São João", "SAO JOAO", "sãojoão", "Coast", 2),
        ("r2", "", "São João", "SAO JOAO", "sãojoão", "Coast", 1),
        ("r3", "Rep", "Lost-1", "LOST-1", "lost-1", None, 1),
    ]


def test_rep_homes_fall_back_to_rep_id_and_default_coordinates(spark, company):
    default_home = (False, -20.5386, -47.4005)
    assert values(territory.rep_homes(spark, company)) == [
        ("idle", "idle", "idle", *default_home),
        ("planner", "planner", "planner", *default_home),
        ("r1", "SAO JOAO", "Ana (SAO JOAO)", True, -21, -47),
        ("r2", "HILLS", "HILLS", *default_home),
        ("r3", "r3", "r3", *default_home),
    ]


def test_every_lookup_problem_is_reported(spark, company):
    assert values(territory.check_lookups(spark, company), "rep_id", "problem") == [
        *[("r2", problem) for problem in ("listed_twice", "no_home", "other_sector")],
        *[
            ("r3", problem)
            for problem in ("no_digest", "no_home", "no_region", "not_listed")
        ],
    ]


def test_revenue_rollup_rounds_each_level_independently(spark, company):
    no_region_totals = (1, 0, 0, 1, 0, Decimal("3.06"), Decimal("0.26"))
    coast_totals = (3, 1, 1, 0, 1, 80, Decimal("6.67"))
    assert values(territory.revenue_rollup(spark, company)) == [
        ("region", "", "", "", *no_region_totals),
        ("region", "Coast", "", "", *coast_totals),
        ("rep", "", "LOST-1", "r3", *no_region_totals),
        ("rep", "Coast", "SAO JOAO", "r1", 2, 1, 0, 0, 1, 40, Decimal("3.33")),
        ("rep", "Coast", "SAO JOAO", "r2", 1, 0, 1, 0, 0, 40, Decimal("3.33")),
        ("sector", "", "LOST-1", "", *no_region_totals),
        ("sector", "Coast", "SAO JOAO", "", *coast_totals),
        ("total", "", "", "", 4, 1, 1, 1, 1, Decimal("83.06"), Decimal("6.92")),
    ]


def test_chain_lead_tie_is_broken_by_lowest_rep_id(spark, company):
    assert values(portfolio.split_chains(spark, company)) == [
        ("a", "r1", 2, 40, 3, 80, True),
        ("a", "r2", 1, 40, 3, 80, False),
    ]


def test_owner_mismatches_include_listed_rep_sales(spark, company):
    assert values(portfolio.owner_mismatches(spark, company)) == [
        ("a", "0002", "r1", "gone", Decimal("9.94"), None, 0),
        ("a", "0003", "r2", "", 40, None, 0),
        ("b", "0001", "r3", "r1", Decimal("3.06"), date(2026, 6, 1), 3),
    ]


def test_invoicing_backlog_distinguishes_full_partial_and_open_orders(spark, company):
    assert values(sales.invoicing_backlog(spark, company)) == [
        ("", "2026-07", 0, 9, 0, 0, 1),
        ("r1", "2026-06", 3, 0, 1, 0, 0),
        ("r1", "2026-07", 40, 7, 1, 1, 0),
        ("r2", "2026-07", 40, 0, 1, 0, 0),
        ("r3", "2026-07", Decimal("0.06"), 0, 1, 0, 0),
    ]


def test_top_products_are_attributed_to_owner(spark, company):
    assert values(products.top_products_per_rep(spark, company)) == [
        ("r1", 1, "p", "Thing", 20, 2),
        ("r1", 2, "q", "", 20, 1),
        ("r3", 1, "q", "", 3, 1),
        ("r3", 2, "p", "Thing", Decimal("0.06"), 1),
    ]


def test_product_gaps_ignore_uninvoiced_lines(spark, company):
    assert values(products.product_gaps(spark, company)) == [
        ("a", "0002", "q", "r1", 2, 0.5)
    ]
