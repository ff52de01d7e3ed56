"""Spark session setup, configuration overrides and concurrent job execution."""

import os
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# The full path of a Unix domain socket is limited to about 100 bytes.
_MAX_SOCKET_DIR_LENGTH = 60

_overrides_lock = threading.Lock()
_active_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str | None] = {}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; `master` defaults to spark-submit's value."""
    defaults = SETTINGS | (
        _get_socket_settings() if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("penprint").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _get_socket_settings() -> dict[str, str]:
    """Return Unix domain socket settings for Python workers, if the OS and temp path allow it.

    This saves about 40 ms per Python job, which adds up in iterative model fitting. It is only
    used for local sessions, since the directories of a cluster's containers are not known here.
    """
    temp_dir = tempfile.gettempdir()
    if os.name != "posix" or len(os.fsencode(temp_dir)) > _MAX_SOCKET_DIR_LENGTH:
        return {}
    return {
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.unix.domain.socket.dir": temp_dir,
    }


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. The last thread to exit restores the originals."""
    with _overrides_lock:
        for name, value in settings.items():
            _original_conf_values.setdefault((spark, name), spark.conf.get(name, None))
            _active_override_counts[spark, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for name in settings:
                _active_override_counts[spark, name] -= 1
                if not _active_override_counts[spark, name]:
                    del _active_override_counts[spark, name]
                    if (value := _original_conf_values.pop((spark, name))) is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return `df` in an isolated session, so that `settings` do not affect concurrent jobs."""
    spark = df.sparkSession
    view_name = f"penprint_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if name in settings or isolated_session.conf.isModifiable(name):
            isolated_session.conf.set(name, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently to use idle cores, and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
