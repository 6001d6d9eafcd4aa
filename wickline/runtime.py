"""Spark session utilities shared by all jobs: scratch directories, reliable checkpoints and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from wickline.functions.columns import to_named_columns
from wickline.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
LOOKUP_ROWS = 500_000

_MEGABYTE = 2**20


def build_session(
    name: str = "wickline", settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session configured for long-running jobs. Resources and the master are left to ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block. Streaming queries started in the block keep the overrides."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def releasing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted after each action instead of on garbage collection."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions can fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = f"file:{tempfile.mkdtemp(prefix='wickline-')}"
        folders.delete_on_exit(spark, shared_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    scratch_dir = f"{_get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    folders.create_directory(spark, scratch_dir)
    folders.delete_on_exit(spark, scratch_dir)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    _get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute global SQL ``aggregates`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *to_named_columns(**aggregates))
    )
    return materialized_df, observation.get


def materialize_lookup_table(
    df: DataFrame, rows: str = "count(*)", **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize_with_metrics`, for the lookup side of a join. Adds a ``rows`` metric and a join hint.

    Tables of at most ``LOOKUP_ROWS`` rows are broadcast; larger ones use a shuffle hash join, which splits skewed keys.
    The hint is always explicit because Spark's size estimates can be far too low after decoding or a checkpoint.
    """
    materialized_df, metrics = materialize_with_metrics(df, rows=rows, **aggregates)
    return (
        materialized_df.hint(
            "broadcast" if metrics["rows"] <= LOOKUP_ROWS else "shuffle_hash"
        ),
        metrics,
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return tuple(future.result() for future in futures)


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so that a subsequent CPU-intensive stage uses all cores.

    Adaptive execution sizes partitions by bytes alone. Override it only when that cannot create many tiny tasks.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions <= 4 * spark.sparkContext.defaultParallelism
        else df
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition before expensive parsing if the input is too small to be read in parallel. Skip tiny inputs."""
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if (
        len(files) < num_cores
        and _MEGABYTE // 2
        < sum(folders.size(spark, file) for file in files)
        < num_cores * _MEGABYTE
    ):
        return df.repartition(num_cores)
    return df
