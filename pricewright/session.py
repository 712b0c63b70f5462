"""Spark session creation and configuration."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# The JVM does not JIT-compile methods above this size, which whole-stage codegen exceeds when parsing wide rows.
# Falling back to per-operator code generation is faster in that case.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = CODEGEN_SETTINGS | {
    # Recording the Python call site of each expression costs several JVM calls per operator.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Model fitting repeats the same stages, and the default 100-entry cache would evict their compiled code.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# Maximum number of independent Spark jobs to run concurrently, e.g. for different folds.
PARALLEL_JOBS = 4

_default_ref_counts: WeakKeyDictionary[SparkSession, Counter] = WeakKeyDictionary()
_defaults_lock = Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the launcher's setting."""
    builder = SparkSession.builder.appName("pricewright").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any of the given settings that the user has not already set.

    Threads share the session, so each setting is reference-counted: set once and unset when its last context exits.
    """
    with _defaults_lock:
        ref_counts = _default_ref_counts.setdefault(spark, Counter())
        applied_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            if not ref_counts[key]:
                spark.conf.set(key, settings[key])
            ref_counts[key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in applied_keys:
                ref_counts[key] -= 1
                if not ref_counts[key]:
                    spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame until the context exits. Lineage is preserved, so lost blocks can be recomputed."""
    settings = CODEGEN_SETTINGS | {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_defaults(rows.sparkSession, settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply `func` to each item in a thread pool so their Spark jobs overlap. Jobs inherit the caller's job group."""
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def limit_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce to a few task waves, so the number of partial aggregates scales with cluster size, not data size."""
    spark = rows.sparkSession
    parallelism = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.coalesce(4 * parallelism)
