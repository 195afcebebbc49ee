"""Tests for skew-handling operators against Python references, and for physical query plans."""

import re
import statistics
from collections import ChainMap
from itertools import groupby
from random import Random

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.jobs.bucketing import bucket_orders, read_bucketed_source
from fieldbook.operators import skew
from fieldbook.operators.portfolio import build_portfolio
from fieldbook.plans import (
    planning,
    portfolio,
    products,
    refresh,
    routes,
    sales,
    territory,
    visits,
)
from fieldbook.sources.tables import open_tables
from tests.rows import TODAY, values

_random = Random(0)
# Two thirds of the rows share a group, and most of those share a value.
ROWS = [
    (
        _random.choice(["hot", "hot", f"g{row_id % 40}"]),
        _random.choice([0, 0, row_id % 97]),
        row_id,
    )
    for row_id in range(900)
]
ROWS_BY_KEY = [list(rows) for _, rows in groupby(sorted(ROWS), key=lambda row: row[0])]
NUMBERED_ROWS = [
    (*row, row_num) for rows in ROWS_BY_KEY for row_num, row in enumerate(rows, 1)
]


@pytest.fixture
def lopsided(spark, many_partitions) -> DataFrame:
    return spark.createDataFrame(pd.DataFrame(ROWS, columns=["group", "value", "id"]))


def get_executed_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_number_rows_is_continuous_across_range_partitions(lopsided):
    assert (
        values(skew.number_rows(lopsided, ["group"], ["value", "id"], "place"))
        == NUMBERED_ROWS
    )


def test_lag_crosses_band_boundaries(lopsided):
    result = skew.sequence_in_bands(
        lopsided, ["group"], F.shiftright("id", 5), "id", F.col("id")
    )
    group_ids = [sorted(row[2] for row in rows) for rows in ROWS_BY_KEY]
    expected = (
        row
        for ids in group_ids
        for row in zip(ids, range(1, len(ids) + 1), [None, *ids])
    )
    assert values(result, "id", "position", "previous") == sorted(expected)


@pytest.mark.parametrize("threshold", ["1000", "0"], ids=["pruned by Spark", "salted"])
def test_top_per_group(lopsided, configure, threshold):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    top_rows = skew.top_per_group(lopsided, ["group"], ["value", "id"], 6, "place")
    assert values(top_rows) == [row for row in NUMBERED_ROWS if row[-1] <= 6]


def test_medians_are_exact(lopsided):
    expected = [
        (
            rows[0][0],
            len(rows),
            *(statistics.median(row[i] for row in rows) for i in (1, 2)),
        )
        for rows in ROWS_BY_KEY
    ]
    assert values(skew.exact_medians(lopsided, ["group"], ["value", "id"])) == expected


def test_salted_join_does_not_drop_or_duplicate_pairs(lopsided):
    left, right = (lopsided.select("group", F.col("id").alias(name)) for name in "ab")
    salted = skew.join_many_to_many(left, right, ["group"], rows_per_salt=50)
    pair_count = sum(len(rows) ** 2 for rows in ROWS_BY_KEY)
    assert salted.count() == salted.distinct().count() == pair_count


def test_tiled_join_splits_keys_skewed_on_either_or_both_sides(spark):
    sizes = {
        "both": (300, 300),
        "left": (3000, 2),
        "right": (2, 3000),
        "alone": (500, 0),
    }
    left, right = (
        spark.createDataFrame(
            pd.DataFrame(
                [(key, n) for key, size in sizes.items() for n in range(size[side])]
            ),
            f"key string, {name} long",
        )
        for side, name in enumerate("ab")
    )
    joined = skew.join_in_tiles(left, right, ["key"], side=20)
    pairs = joined.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    assert not pairs.duplicated(["key", "a", "b"]).any()
    assert pairs["key"].value_counts().to_dict() == {
        "both": 90_000,
        "left": 6000,
        "right": 6000,
    }
    assert pairs.groupby("key")["task"].value_counts(normalize=True).max() < 0.6


def test_spread_keeps_small_groups_in_multiple_partitions(spark):
    groups = spark.range(1000).groupBy((F.col("id") % 100).alias("key")).count()
    partition_ids = skew.spread(groups, F.xxhash64("key")).select(
        F.spark_partition_id()
    )
    assert len(set(values(partition_ids))) > 1


def test_lookup_allows_aqe_skew_join(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    key_counts = df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(
        df.join(key_counts, "key", "left"), capsys
    )
    assert "skew=true" in get_executed_plan(skew.lookup(df, key_counts, "key"), capsys)


def test_portfolio_scans_orders_once_with_pruning_and_pushdown(
    spark, small, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(build_portfolio(open_tables(spark, small), TODAY), capsys)
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    (items_scan,) = (line for line in scans if "order_items" in line)
    (headers_scan,) = (line for line in scans if "order_headers" in line)
    assert "quantity" not in items_scan and "StringContains(branch,01)" in items_scan
    assert "GreaterThanOrEqual(order_date,20250720)" in headers_scan


@pytest.mark.parametrize(
    ("query", "table", "scans"),
    [
        (refresh.daily_refresh, "order_items", 1),
        (portfolio.owner_mismatches, "order_items", 1),
        (products.top_products_per_rep, "order_items", 1),
        (visits.unmatched_visits, "order_items", 1),
        (routes.route_legs, "route_stops", 2),
    ],
)
def test_large_table_scan_count_is_bounded(spark, small, query, table, scans):
    tables = open_tables(spark, small)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented = tables[table].mapInArrow(count_rows, tables[table].schema)
    query(spark, ChainMap({table: instrumented}, tables)).collect()
    assert 0 < rows_read.value <= scans * tables[table].count()


@pytest.mark.parametrize("query", [sales.latest_seller, products.customer_products])
def test_bloom_filter_drops_out_of_window_lines_before_shuffle(
    spark, awkward, configure, capsys, query
):
    expected = values(query(spark, awkward))
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
        }
    )
    result = query(spark, awkward)
    result.explain()
    assert re.search(r"Filter .*invoice_no.*might_contain", capsys.readouterr().out)
    assert values(result) == expected


def test_shorten_routes_evaluates_search_udf_once(spark, small, capsys):
    assert (
        get_executed_plan(planning.shorten_routes(spark, small), capsys).count(
            "EvalPython"
        )
        == 1
    )


def test_bucketed_orders_are_joined_without_a_shuffle(
    spark, awkward, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    unbucketed = open_tables(spark, awkward)
    bucket_orders(unbucketed, "today", buckets=4)
    bucketed = read_bucketed_source(spark, "today", unbucketed)
    order_shuffle = re.compile(r"Exchange hashpartitioning\([^)]*order_id")
    for query in (sales.customer_metrics, products.customer_products):
        assert order_shuffle.search(get_executed_plan(query(spark, unbucketed), capsys))
        assert not order_shuffle.search(
            get_executed_plan(query(spark, bucketed), capsys)
        )
        assert values(query(spark, bucketed)) == values(query(spark, unbucketed))


@pytest.mark.parametrize(
    "query",
    [
        products.customer_products,
        routes.route_calendar,
        routes.route_day_workload,
        territory.access_decisions,
        territory.viewer_customers,
        visits.overlapping_visits,
        visits.visit_conversion,
    ],
)
def test_core_queries_avoid_broadcasts_python_udfs_and_single_partitions(
    spark, small, configure, capsys, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    query(spark, small).explain()
    plan = capsys.readouterr().out
    for operator in (
        "Broadcast",
        "Cartesian",
        "SinglePartition",
        "Python",
        "Pandas",
        "Arrow",
    ):
        assert operator not in plan
