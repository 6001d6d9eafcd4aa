"""Base class and lifecycle helpers for streaming jobs."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager, suppress
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline.runtime import SHUFFLE_PARTITIONS, materialize_with_metrics, overridden
from wickline.sources.sinks import AppendTable, SnapshotTable

log = logging.getLogger(__name__)

TRIGGER_EVERY_MINUTE = "1 minute"
TRIGGER_IMMEDIATE = "0 seconds"
TRIGGER_AVAILABLE_NOW = "available-now"

SMALL_BATCH_ROWS = 60_000

_POLL_SECONDS = 0.1


def materialize_with_stats(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a micro-batch and return it with the evaluated ``aggregates`` and a ``small`` flag.

    Live micro-batches are usually so small that shuffle overhead dominates. Batches of up to ``SMALL_BATCH_ROWS`` rows
    are therefore coalesced to one partition to avoid shuffles; larger batches keep their partitioning.
    """
    materialized_df, stats = materialize_with_metrics(
        df, small=f"count(*) <= {SMALL_BATCH_ROWS}", **aggregates
    )
    return materialized_df.coalesce(1) if stats["small"] else materialized_df, stats


class StreamJob(ABC):
    """Base class for streaming jobs. Each instance represents one run.

    Checkpoints, state and outputs are stored in ``output_dir`` and versioned by batch ID. A new job on the same
    directory resumes from the checkpoint, and retried micro-batches write no duplicates. Jobs that share a
    directory must each use a different ``progress_name``. ``state_partitions`` sets the number of state store
    partitions, which cannot be changed after the first start.
    """

    output_mode = "append"
    progress_name = "progress"

    def __init__(
        self, spark: SparkSession, output_dir: str, state_partitions: int | None = None
    ) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self.state_partitions = state_partitions

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`process`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def finish(self) -> None:
        """Called once the stream has stopped."""
        log.info("%s stopped", type(self).__name__)

    @contextmanager
    def running(
        self, stream_df: DataFrame, trigger: str = TRIGGER_EVERY_MINUTE
    ) -> Iterator[StreamingQuery]:
        """Run the job for the duration of a ``with`` block. ``trigger`` is an interval or ``TRIGGER_AVAILABLE_NOW``."""
        trigger_options = (
            {"availableNow": True}
            if trigger == TRIGGER_AVAILABLE_NOW
            else {"processingTime": trigger}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self.process)
            .trigger(**trigger_options)
        )
        checkpoint_dir = f"{self.output_dir}/state/{self.progress_name}"
        with overridden(
            self.spark,
            (
                {SHUFFLE_PARTITIONS: str(self.state_partitions)}
                if self.state_partitions
                else {}
            ),
        ):
            query = writer.start(
                outputMode=self.output_mode, checkpointLocation=checkpoint_dir
            )
        try:
            yield query
        finally:
            query.stop()
            self.finish()

    def run(self, stream_df: DataFrame, trigger: str = TRIGGER_EVERY_MINUTE) -> None:
        """Run until the stream ends, fails or is interrupted from the keyboard."""
        run_jobs({self: stream_df}, trigger)

    def _output(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.output_dir}/{name}.parquet", schema)

    def _state(
        self, name: str, schema: str, initial_df: DataFrame | None = None
    ) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.output_dir}/state/{name}.parquet", schema, initial_df
        )


def run_jobs(
    streams_by_job: Mapping[StreamJob, DataFrame], trigger: str = TRIGGER_EVERY_MINUTE
) -> None:
    """Run jobs concurrently, each on its own stream, until all finish, one fails, or a keyboard interrupt occurs."""
    with ExitStack() as stack:
        queries = [
            stack.enter_context(job.running(stream_df, trigger))
            for job, stream_df in streams_by_job.items()
        ]
        with suppress(KeyboardInterrupt):
            while any(query.isActive for query in queries) and not any(
                query.exception() for query in queries
            ):
                time.sleep(_POLL_SECONDS)
        for query in queries:
            if error := query.exception():
                raise error
