"""Spark session setup and performance tuning. These settings do not affect results."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Backfills and streaming jobs exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_SQL_DEFAULTS = {
    # Optimize skewed joins even if that introduces an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Trip data compresses well, so even a 1 MB split justifies its own task.
    "spark.sql.files.openCostInBytes": "1m",
}

MONTH_WRITE_SETTINGS = {
    **_SQL_DEFAULTS,
    # A scan task covers one or two month partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # File creation has a high fixed cost, so write small months in parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

# Number of active `tuned` contexts using each (session ID, config key) pair.
_SETTING_REF_COUNTS: Counter[tuple[int, str]] = Counter()
_SETTINGS_LOCK = threading.Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. SQL settings passed here or at submit time override the defaults."""
    startup_conf = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=startup_conf).getOrCreate()
    )
    _apply_missing_defaults(spark, _SQL_DEFAULTS)
    return spark


@contextmanager
def tuned(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults to a session without overriding its existing settings.

    Settings are reference-counted and only unset once the last thread using them exits, because a
    write must finish with the same configuration it was planned with.
    """
    with _SETTINGS_LOCK:
        in_use = [key for key in defaults if _SETTING_REF_COUNTS[id(spark), key]]
        refs = [
            (id(spark), key)
            for key in {*in_use, *_apply_missing_defaults(spark, defaults)}
        ]
        _SETTING_REF_COUNTS.update(refs)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _SETTING_REF_COUNTS.subtract(refs)
            for session_id, key in refs:
                if not _SETTING_REF_COUNTS[session_id, key]:
                    spark.conf.unset(key)


def _apply_missing_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply defaults for keys that are unset in the session, and return those keys."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys
