"""Size thresholds and other session configs. They affect the execution plan, never the result."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 2

# Number of active contexts using each temporary override, keyed by session and config key.
_CONF_OVERRIDE_REFCOUNTS: Counter[tuple[SparkSession, str]] = Counter()
_CONF_OVERRIDE_LOCK = threading.Lock()


def _get_int_conf(spark: SparkSession, name: str, default: int) -> int:
    return int(spark.conf.get(f"spark.tillgauge.{name}", str(default)))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a lookup table that is broadcast."""
    return _get_int_conf(spark, "broadcastBytes", 32 << 20)


def small_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size, in rows, that a single task may sort in memory."""
    return _get_int_conf(spark, "smallGroupRows", 100_000)


def fit_task_values(spark: SparkSession) -> int:
    """Return the number of values (rows times columns) per task when fitting a classifier."""
    return _get_int_conf(spark, "fitTaskValues", 3_000_000)


def stream_batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit, in bytes, for a streaming micro-batch."""
    return _get_int_conf(spark, "streamBatchBytes", 8 << 30)


@contextmanager
def defaults(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``values`` to the config keys that are unset in the session.

    Contexts may overlap across threads. An override stays in place until the last context using it exits.
    """
    with _CONF_OVERRIDE_LOCK:
        override_keys = [
            key
            for key in values
            if _CONF_OVERRIDE_REFCOUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in override_keys:
            spark.conf.set(key, values[key])
            _CONF_OVERRIDE_REFCOUNTS[spark, key] += 1
    try:
        yield
    finally:
        with _CONF_OVERRIDE_LOCK:
            for key in override_keys:
                _CONF_OVERRIDE_REFCOUNTS[spark, key] -= 1
                if not _CONF_OVERRIDE_REFCOUNTS[spark, key]:
                    del _CONF_OVERRIDE_REFCOUNTS[spark, key]
                    spark.conf.unset(key)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing parallelism to a few tasks per core.

    By default Spark launches one task per path, which for small files costs more than reading them.
    """
    return defaults(
        spark,
        {
            LISTING_PARALLELISM_KEY: str(
                LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
            )
        },
    )
