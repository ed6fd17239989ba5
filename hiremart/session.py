"""Helpers for Spark sessions, shared working directories and concurrent jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark records only average block sizes above 2,000 partitions and cannot detect skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One refresh generates several hundred classes; the default codegen cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Stage IDs are assigned in start order, so including them in class names would recompile identical code.
    "spark.sql.codegen.useIdInClassName": "false",
    # With per-session class loaders, executors query the driver for every class name the compiler tries to resolve.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the plan description after every stage, even if it is never read.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For local jobs of about a minute, where the JVM's optimising JIT compiler (C2) uses more CPU time than the tasks it
# would speed up. Long jobs run slower without C2. Under spark-submit, pass these as --driver-java-options.
SMALL_JOB_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Under spark-submit, leave `master` unset."""
    builder = SparkSession.builder.appName("hiremart").config(
        map={**SPARK_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    overrides = {
        key: value for key, value in settings.items() if value != original_settings[key]
    }
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in overrides:
            if original_settings[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_settings[key])


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="hiremart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `job` for each item in a thread pool, so that small tables don't queue behind large ones.

    The jobs inherit the caller's job group and scheduler pool. The first failure cancels the remaining jobs
    and is re-raised.
    """
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex

    def run_with_tag(item: Item) -> Result:
        sc.addJobTag(job_tag)
        return job(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(run_with_tag), item)
            for item in items
        }
        done, pending = wait(futures.values(), return_when=FIRST_EXCEPTION)
        while pending := [future for future in pending if not future.cancel()]:
            sc.cancelJobsWithTag(job_tag)
            pending = wait(pending, timeout=0.5).not_done
    for future in done:
        future.result()
    return {item: future.result() for item, future in futures.items()}
