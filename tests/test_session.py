from __future__ import annotations

import time
from types import SimpleNamespace

import pytest

from hiremart.errors import naming_bad_data
from hiremart.session import run_concurrently, get_shared_dir


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"


def test_first_failure_cancels_concurrent_jobs(spark):
    def run_job(name):
        if name == "endless":
            return spark.range(0, 10**12, 1, 1).selectExpr("max(hash(id))").first()
        time.sleep(1)
        raise ZeroDivisionError

    start_time = time.monotonic()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, run_job, ["endless", "failing"])
    assert time.monotonic() - start_time < 60


def test_non_data_errors_propagate_unchanged(spark):
    with pytest.raises(Exception, match="disk full") as exc_info, naming_bad_data():
        spark.sql("SELECT raise_error('disk full')").collect()
    assert type(exc_info.value).__name__ != "UnreadableSource"
