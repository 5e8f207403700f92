"""Spark session configuration and helpers for running independent jobs concurrently in one session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from graphlib import TopologicalSorter
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide a skewed key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    # Long-running streams truncate lineage in every micro-batch; let Spark clean up the checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short stages, so reduce planning and compilation overhead: disable per-column Python
    # call site capture and per-session class loaders, and size the codegen cache to hold a whole job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``.

    Omit ``master`` under ``spark-submit``. Any other session works too, as long as adaptive query
    execution is enabled: joins rely on it to handle skew and to broadcast only based on runtime sizes.
    """
    builder = SparkSession.builder.appName("gradeloom")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the actions in a thread pool so that their Spark jobs execute concurrently.

    Threads inherit the caller's job group and tags. The first failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_in_dependency_order(
    spark: SparkSession,
    action: Callable[[str], None],
    dependencies: Mapping[str, Iterable[str]],
) -> None:
    """Call ``action`` for each name in ``dependencies`` in topological order, running independent ones concurrently."""
    sorter = TopologicalSorter(dependencies)
    sorter.prepare()
    while ready := sorter.get_ready():
        run_concurrently(spark, [partial(action, name) for name in ready])
        sorter.done(*ready)
