"""Jobs with several outputs prepare their rows once, in the short form that their shuffles need."""

from pyspark.sql import functions as F

from tillstream.operators import windows
from tillstream.plans import jobs


def test_restatement_orders_the_window_records_once(spark, small_tables, monkeypatch):
    plans = []

    def spy(name):
        original = getattr(windows, name)

        def call(records):
            plans.append(records._jdf.queryExecution().optimizedPlan().toString())
            return original(records)
        monkeypatch.setattr(windows, name, call)

    spy("per_user_window_results")
    spy("window_restatement")
    assert jobs.window_restatement(spark, small_tables).where(F.col("late_count") < 1).count() == 0
    assert len(plans) == 2 and not any("Window [" in text for text in plans)
