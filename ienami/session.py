"""SparkSession setup and helpers for concurrent execution and serialization."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# These settings tune Spark for this workload; results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("ienami").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently[K, V](
    spark: SparkSession, steps: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent steps concurrently to improve cluster utilization.

    Every step is allowed to finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
