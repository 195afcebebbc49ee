"""Tests that task counts scale with input size without changing results or session config."""

from collections.abc import Callable

import pytest

from fieldbook.plans import products, refresh
from fieldbook.sources import files, sizing
from tests.rows import values

SHARES = 60


@pytest.fixture
def most_tasks(spark, awkward, configure, monkeypatch) -> Callable[[Callable], int]:
    """Measure a query's maximum tasks per stage, with the order tables sized for `SHARES` tasks."""

    def run(query: Callable) -> int:
        expected = values(query(spark, awkward))
        tracker = spark.sparkContext.statusTracker()
        paths = [f"{awkward}/order_{name}.parquet" for name in ("headers", "items")]
        input_bytes = sum(files.get_path_size(spark, path) for path in paths)
        monkeypatch.setattr(sizing, "BYTES_PER_TASK", input_bytes // SHARES)
        configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"})
        original_conf = spark.conf.getAll
        previous_job_ids = set(tracker.getJobIdsForGroup())
        assert values(query(spark, awkward)) == expected
        assert spark.conf.getAll == original_conf
        jobs = map(
            tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids
        )
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numCompletedTasks for stage in stages if stage)

    return run


@pytest.fixture
def last_tasks(most_tasks, configure, many_partitions) -> Callable[[Callable], int]:
    """Like `most_tasks`, but count the final stage's tasks with automatic broadcasts disabled."""

    def run(query: Callable) -> int:
        results = []

        def capture_result(*args):
            results.append(query(*args))
            return results[-1]

        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        most_tasks(capture_result)
        return results[-1].rdd.getNumPartitions()

    return run


def test_daily_refresh_task_count_scales_with_input(most_tasks):
    assert most_tasks(refresh.daily_refresh) > SHARES / 2


def test_product_gaps_task_count_scales_with_input(most_tasks):
    assert most_tasks(products.product_gaps) > SHARES / 2


def test_publish_product_profiles_task_count_scales_with_input(most_tasks):
    assert most_tasks(products.publish_product_profiles) > SHARES / 2


def test_top_products_per_rep_task_count_scales_with_input(most_tasks):
    assert most_tasks(products.top_products_per_rep) > SHARES / 2


def test_customer_products_task_count_scales_with_input(most_tasks):
    assert most_tasks(products.customer_products) > SHARES / 2


def test_top_products_per_rep_final_stage_scales_with_input(last_tasks):
    assert last_tasks(products.top_products_per_rep) >= SHARES


def test_product_gaps_final_stage_scales_with_input(last_tasks):
    assert last_tasks(products.product_gaps) >= SHARES
