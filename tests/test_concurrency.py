import time
from pathlib import Path
from threading import Barrier
from urllib.parse import urlparse

import pytest

from celscope.sources.concurrency import run_concurrently
from celscope.sources.workspace import create_temp_location, unit_of_work
from tests.support import Stop


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = Barrier(2, timeout=30)
    assert run_concurrently(
        spark, [lambda: (barrier.wait(), "a")[1], lambda: (barrier.wait(), "b")[1]]
    ) == ["a", "b"]


def test_error_is_raised_only_after_other_steps_complete(spark):
    completed = []

    def fail():
        raise Stop

    with pytest.raises(Stop):
        run_concurrently(spark, [fail, lambda: completed.append(time.sleep(0.3))])
    assert completed


def test_steps_inherit_caller_job_properties_and_unit_of_work(spark):
    sc = spark.sparkContext
    sc.setJobDescription("nightly load")
    try:
        with unit_of_work():
            steps = [
                lambda: sc.getLocalProperty("spark.job.description"),
                lambda: create_temp_location(spark, "a"),
            ]
            description, temp_location = run_concurrently(spark, steps)
            assert Path(urlparse(temp_location).path).exists()
    finally:
        sc.setJobDescription(None)
    assert description == "nightly load"
    assert not Path(urlparse(temp_location).path).exists()
