"""Spark session defaults for the library's jobs, and helpers for running independent jobs concurrently."""

import contextlib
import contextvars
import functools
import gc
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These affect speed, memory and disk only, and can be set on a running session.
TUNING_DEFAULTS = {
    # Join keys can be heavily skewed towards a single section or referenced record.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON and WKT cost far more to parse than to read, and a few kilobytes may fan out into many tables.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Compressed rows expand to many times their on-disk size when a task sorts them for a write.
    "spark.sql.files.maxPartitionBytes": "32m",
    # The JVM does not JIT-compile larger methods, and whole-stage codegen for a 100-column table exceeds this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let identical stages share compiled code regardless of their position in a plan.
    "spark.sql.codegen.useIdInClassName": "false",
    # Keeping a sketch for every column of every class exceeds the default group limit for hash aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A Python worker's memory usage is many times the size of its current batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Later jobs read from staged tables, so a completed step's shuffle files only waste executor disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A warehouse has thousands of small folders, and scheduling a task for each would cost more than listing it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Streams that accept arbitrarily late changes keep more state than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_CONCURRENT_STEPS = 12

_EXPLAIN_MODE_KEY = "spark.sql.ui.explainMode"
_STARTUP_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Spark renders every plan for its listeners, and again on each AQE update, which is slow in the verbose modes.
    _EXPLAIN_MODE_KEY: "simple",
    # The jobs share many stages, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation makes large expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply each :data:`TUNING_DEFAULTS` setting that is not already set on the session."""
    for key, value in TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("embank").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


@contextlib.contextmanager
def simple_explain_mode(spark: SparkSession) -> Iterator[None]:
    """Use the simple explain mode for a block of many small statements, unless the session already sets a mode."""
    with contextlib.ExitStack() as stack:
        if spark.conf.get(_EXPLAIN_MODE_KEY, None) is None:
            spark.conf.set(_EXPLAIN_MODE_KEY, "simple")
            stack.callback(spark.conf.unset, _EXPLAIN_MODE_KEY)
        yield


def trigger_garbage_collection(spark: SparkSession) -> None:
    """Run Python and JVM garbage collection so that Spark releases earlier jobs' plans, broadcasts and shuffles."""
    gc.collect()
    spark._jvm.System.gc()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that small jobs do not leave executors idle, and return their results."""
    # Each wrapper holds its own copy of Spark's thread-local properties. Queries mutate them, so they cannot be shared.
    wrapped_steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, step) for step in wrapped_steps
        ]
        return [future.result() for future in futures]


def memoize_step[T](step: Callable[[], T]) -> Callable[[], T]:
    """Memoize a step shared by :func:`run_concurrently` steps. The first caller runs it while the others block."""
    lock = threading.Lock()
    cached_step = functools.cache(step)

    def get_result() -> T:
        with lock:
            return cached_step()

    return get_result
