"""Replay a stored table through a streaming job, for reprocessing and restart testing."""

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline.runtime import create_scratch_folder
from wickline.sources import folders
from wickline.sources.sinks import write_once
from wickline.sources.tables import stream_folder
from wickline.streaming.job import TRIGGER_IMMEDIATE, StreamJob

MICRO_BATCHES = 3

Job = TypeVar("Job", bound=StreamJob)


def process_available_files(query: StreamingQuery) -> None:
    """Wait until a file stream has processed every file that has landed so far."""
    # The first call can return early if its file listing started before the last file landed.
    query.processAllAvailable()
    query.processAllAvailable()


class Replay:
    """Splits a table into numbered partitions and feeds each to a streaming job as one micro-batch.

    ``part`` is an integer SQL expression that assigns rows to partitions, which may contain any number of files.
    Partitions are stored in ``output_dir`` alongside the job's checkpoint, so a second replay on the same directory
    processes only the remaining ones.
    """

    def __init__(
        self, rows: DataFrame, part: str, output_dir: str | None = None
    ) -> None:
        self.spark = rows.sparkSession
        self.schema = rows.schema
        self.output_dir = output_dir or create_scratch_folder(self.spark)
        self._waiting, self._released = (
            f"{self.output_dir}/replay/{name}" for name in ("waiting", "released")
        )
        write_once(
            rows.selectExpr("*", f"{part} AS part"),
            f"{self.output_dir}/replay",
            "waiting",
            "part",
        )
        self.parts = sorted(
            self._parts_in(self._waiting) + self._parts_in(self._released)
        )

    @classmethod
    def in_order_of(
        cls,
        rows: DataFrame,
        order_expr: str,
        num_parts: int,
        output_dir: str | None = None,
    ) -> "Replay":
        """Range-partition ``rows`` into about ``num_parts`` equal partitions by the integer expression ``order_expr``.

        Equal values share a partition, and nulls go in the first one.
        """
        fractions = ", ".join(f"{i / num_parts}D" for i in range(1, num_parts + 1))
        upper_bounds = (
            rows.selectExpr(
                f"percentile_approx({order_expr}, array({fractions}), {100 * num_parts})"
            ).first()[0]
            or []
        )
        return cls(
            rows,
            " + ".join(
                [
                    "0",
                    *(
                        f"IF({order_expr} > {bound}, 1, 0)"
                        for bound in upper_bounds[:-1]
                    ),
                ]
            ),
            output_dir,
        )

    def stream(self) -> DataFrame:
        """Return a file stream over the released partitions, including any released later."""
        return stream_folder(self.spark, self._released, self.schema)

    def play(
        self,
        job: Job,
        parts: Sequence[int] | None = None,
        after: Callable[[int], None] | None = None,
    ) -> Job:
        """Start ``job``, let it process any backlog, feed it ``parts`` one at a time, and stop it.

        ``after`` is called with each partition's number once it is processed, while the job is still running.
        """
        pending_parts = set(self.parts if parts is None else parts).intersection(
            self._parts_in(self._waiting)
        )
        with job.running(self.stream(), TRIGGER_IMMEDIATE) as query:
            query.processAllAvailable()
            for part in sorted(pending_parts):
                folders.rename(
                    self.spark,
                    f"{self._waiting}/part={part}",
                    f"{self._released}/part={part}",
                )
                process_available_files(query)
                if after:
                    after(part)
        return job

    def play_with_restart(self, job_factory: Callable[[SparkSession, str], Job]) -> Job:
        """Replay the first half of the partitions, restart with a new job instance for the rest, and return it."""
        self.play(
            job_factory(self.spark, self.output_dir),
            self.parts[: (len(self.parts) + 1) // 2],
        )
        return self.play(job_factory(self.spark, self.output_dir))

    def _parts_in(self, folder: str) -> list[int]:
        return folders.numbered(self.spark, folder, "part")
