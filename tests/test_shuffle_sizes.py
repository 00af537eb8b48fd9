"""The tasks of a shuffle get more as the log grows, not larger."""

import re

import pytest

from tests.test_plans import plan
from tillstream.plans import jobs, workspace

SETTINGS = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]


@pytest.fixture
def few_rows_per_task(spark, monkeypatch):
    before = {name: spark.conf.get(name) for name in SETTINGS}
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 100)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_records_are_compared_in_tasks_of_bounded_size(spark, small_tables, few_rows_per_task):
    rows = jobs.OrderPipeline(spark, small_tables).log_rows
    tasks = re.search(r"hashpartitioning\(topic[^)]*offset#\d+L?, (\d+)\)", plan(jobs.schema_drift_report(spark, small_tables)))
    assert int(tasks.group(1)) >= rows / 100


@pytest.mark.parametrize("name, copies", [("daily_sales_report", 4), ("consumption_delay", 2)])
def test_reports_group_in_tasks_of_bounded_size(spark, small_tables, few_rows_per_task, name, copies):
    rows = jobs.OrderPipeline(spark, small_tables).log_rows
    getattr(jobs, name)(spark, small_tables)
    assert int(spark.conf.get(SETTINGS[0])) >= copies * rows / 100


def test_small_inputs_leave_the_session_as_it_is(spark, small_tables):
    before = [spark.conf.get(name) for name in SETTINGS]
    jobs.daily_sales_report(spark, small_tables)
    assert [spark.conf.get(name) for name in SETTINGS] == before
