"""Spark session configuration and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Maximum number of independent steps that submit Spark jobs concurrently.
CONCURRENT_STEPS = 8

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
}


def build_session(
    app_name: str = "firstday", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Both `settings` and `spark-submit` options override DEFAULTS.

    The defaults only affect performance and housekeeping; job results do not depend on them.
    """
    conf = SparkConf().setAll(list((settings or {}).items()))
    # spark-submit options are only visible to a SparkConf created after the JVM is attached.
    SparkContext._ensure_initialized(conf=conf)
    conf = SparkConf().setAll(conf.getAll())
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, a proxy for the expected data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently in the caller's job group and return their results in input order."""
    with ThreadPoolExecutor(CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
