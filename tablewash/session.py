"""SparkSession helpers with default settings tuned for tablewash jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Some jobs generate more classes than the default 100, and evicted classes need recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JIT skips larger methods, so stages with many date columns run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every expression triples planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "tablewash", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition settings are left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for actions run inside the block, and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
