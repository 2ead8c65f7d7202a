"""SparkSession setup and configuration defaults for this library's jobs."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark regenerates the full plan description after every stage, which is slow with hundreds of columns.
    "spark.sql.ui.explainMode": "simple",
    # Recording a call site for every column expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings that affect only speed and memory usage, and that can be set at runtime.
_SQL_DEFAULTS = {
    # Whole-stage codegen for a wide projection exceeds the JVM's 8,000-byte method limit for JIT compilation.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.maxFields": "64",
    # The streams accept arbitrarily late data, so their state retains every key seen. RocksDB keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply this library's SQL defaults without overriding values already set on the session."""
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName("homeworth").config(
        map={**_STARTUP_CONFIG, **(config_overrides or {})}
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps in a thread pool so that their tasks can use otherwise idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def release_finished_jobs(sc: SparkContext) -> None:
    """Free unreferenced plans, broadcasts and shuffle files. Needed when running a long series of jobs.

    Spark cleans them up only after a garbage collection on the driver, which it triggers just every 30 minutes.
    """
    gc.collect()
    sc._jvm.System.gc()
