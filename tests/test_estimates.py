"""Tests that approximate results stay within their stated error bounds."""

import math
from datetime import date

import pytest

from fieldbook.operators.affinity import _find_candidate_pairs
from fieldbook.operators.reach import estimate_active_customers_by_day
from fieldbook.plans import products, products_sql, sales, sales_sql, visits, visits_sql
from tests.compare import assert_matches_sql, run_sql
from tests.rows import header, item, values, write_tables


@pytest.fixture(params=["awkward", "large"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_product_reach_is_within_tolerance(spark, folder):
    exact = run_sql(folder, products_sql.EXACT_PRODUCT_REACH).to_pandas()
    estimates = products.approx_product_reach(spark, folder).toArrow().to_pandas()
    merged = estimates.merge(exact)
    assert len(merged) == len(exact) == len(estimates)
    error = (merged["customer_estimate"] - merged["customer_count"]).abs()
    assert (error <= 0.05 * merged["customer_count"]).all()


def test_approx_active_customers_is_within_tolerance(spark, folder):
    exact = run_sql(folder, sales_sql.EXACT_ACTIVE_CUSTOMERS).to_pandas()
    merged = sales.approx_active_customers(spark, folder).toPandas().merge(exact)
    assert len(merged) == 201
    error = (merged["active_estimate"] - merged["active_count"]).abs()
    assert (error <= 0.05 * merged["active_count"]).all()


def test_saturated_sketches_stay_accurate_and_ignore_duplicates(spark):
    orders = spark.range(120_000).selectExpr(
        "string(id) AS customer_id",
        "'1' AS store_id",
        "date_add(DATE '2026-03-21', int(id % 3)) AS order_date",
        "1L AS line_count",
    )
    date_range = date(2026, 7, 19), date(2026, 7, 22)
    baseline, with_duplicates = (
        values(estimate_active_customers_by_day(df, *date_range), "active_estimate")
        for df in (orders, orders.union(orders).repartition(5))
    )
    assert (
        baseline
        == with_duplicates
        == pytest.approx([0, 40_000, 80_000, 120_000], rel=0.05)
    )


def test_approx_visit_quantiles_are_within_rank_error(spark, folder):
    exact = dict(
        zip(*run_sql(folder, visits_sql.SORTED_VISIT_MINUTES).to_pydict().values())
    )
    result = visits.approx_visit_quantiles(spark, folder).collect()
    assert {row.sales_class: row.visit_count for row in result} == {
        c: len(exact[c]) for c in exact
    }
    for sales_class, count, *estimates in result:
        for quantile, estimate in zip([0.1, 0.5, 0.9], estimates):
            min_rank = max(1, math.floor((quantile - 0.01) * count))
            max_rank = math.ceil((quantile + 0.01) * count)
            assert (
                exact[sales_class][min_rank - 1]
                <= estimate
                <= exact[sales_class][max_rank - 1]
            )


@pytest.mark.parametrize("data", ["awkward", "medium"])
def test_similar_customers_has_no_false_positives_and_high_recall(spark, request, data):
    source = request.getfixturevalue(data)
    exact = set(
        zip(*run_sql(source, products_sql.EXACT_SIMILAR_CUSTOMERS).to_pydict().values())
    )
    actual = values(products.similar_customers(spark, source))
    assert set(actual) <= exact
    assert len(actual) == len(set(actual)) >= 0.9 * len(exact) > 0


def test_customers_with_identical_product_sets_are_all_paired(spark, tmp_path):
    baskets = {
        "a": range(12),
        "b": range(12),
        "c": range(12),
        "d": range(1, 13),
        "few": range(9),
    }
    source = write_tables(
        tmp_path,
        order_headers=[
            header(code, customer_id=code, store_id="1") for code in baskets
        ],
        order_items=[
            item(code, product_id=str(n)) for code in baskets for n in baskets[code]
        ],
    )
    identical_pairs = [(f"{a}_1", f"{b}_1", 12, 1.0) for a, b in ("ab", "ac", "bc")]
    similar_pairs = [(f"{a}_1", "d_1", 11, 11 / 13) for a in "abc"]
    assert values(products.similar_customers(spark, source)) == sorted(
        identical_pairs + similar_pairs
    )


def test_candidate_pairs_prune_product_sets_sharing_only_best_sellers(spark):
    best_sellers = [f"best {n}" for n in range(4)]
    product_sets = [
        (best_sellers + [f"{key} {n}" for n in range(8)], str(key))
        for key in range(300)
    ]
    at_threshold = [
        ([str(n) for n in range(start, start + 12)], f"x{start}") for start in (0, 4)
    ]
    df = spark.createDataFrame(
        product_sets + at_threshold, "products array<string>, range string"
    )
    candidates = values(_find_candidate_pairs(df, 0.5))
    assert ("x0", "x4") in candidates
    assert len(candidates) < len(product_sets)


def test_product_pair_counts_are_summed_across_partitions(
    spark, medium, many_partitions
):
    assert_matches_sql(
        products.product_pairs(spark, medium), medium, products_sql.PRODUCT_PAIRS
    )
