"""Parquet sinks that are safe to retry.

Each write goes to a hidden staging directory and is committed by renaming it, so readers never see partial output
and micro-batch retries are idempotent. Nothing is overwritten. A writer deletes only superseded directories that it
created itself; those from earlier runs are left to the storage retention policy.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickline.runtime import materialize, create_scratch_folder
from wickline.sources import folders

Schema = StructType | str


def read_folders(spark: SparkSession, schema: Schema, *locations: str) -> DataFrame:
    """Read the Parquet files under ``locations``. Return an empty DataFrame if no locations are given."""
    return spark.read.schema(schema).parquet(*locations)


@contextmanager
def staged(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``location`` if the ``with`` block succeeds."""
    staging_dir = f"{location.rpartition('/')[0]}/_staging-{uuid.uuid4().hex}"
    yield staging_dir
    folders.rename(spark, staging_dir, location)


def write_once(df: DataFrame, table_path: str, folder: str, *partition_by: str) -> bool:
    """Write ``df`` to ``table_path/folder`` unless it already exists. Return whether this call wrote it."""
    spark = df.sparkSession
    if folders.exists(spark, f"{table_path}/{folder}"):
        return False
    with staged(spark, f"{table_path}/{folder}") as staging_dir:
        df.write.parquet(staging_dir, partitionBy=list(partition_by) or None)
    return True


def get_next_partition_number(
    spark: SparkSession, table_path: str, partition_col: str
) -> int:
    """Return the table's highest ``partition_col`` value plus one, or 0 if it has no such partitions."""
    return max(folders.numbered(spark, table_path, partition_col), default=-1) + 1


def publish(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write ``df`` as the current version of the table ``name`` and return a DataFrame that reads that version.

    The table is written to ``output_dir``, or to a scratch directory if none is given. Previous versions are moved
    to ``_superseded``, so any Parquet reader sees only the current version at the table path.
    """
    spark = df.sparkSession
    output_dir = output_dir or create_scratch_folder(spark)
    table_path = f"{output_dir}/{name}.parquet"
    archive_path = f"{output_dir}/_superseded/{name}.parquet"
    previous_versions = folders.numbered(spark, table_path, "version")
    version_dir = f"version={max(previous_versions or folders.numbered(spark, archive_path, 'version'), default=-1) + 1}"
    write_once(df, table_path, version_dir)
    for version in previous_versions:
        folders.create_directory(spark, archive_path)
        folders.rename(
            spark,
            f"{table_path}/version={version}",
            f"{archive_path}/version={version}",
        )
    return read_folders(spark, df.schema, f"{table_path}/{version_dir}")


class AppendTable:
    """An append-only table with one ``batch_id=<n>`` partition per micro-batch."""

    def __init__(self, spark: SparkSession, location: str, schema: str) -> None:
        self.spark = spark
        self.location = location
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the batch unless a previous attempt already wrote it."""
        write_once(df, self.location, f"batch_id={batch_id}")

    def read(self, *batch_ids: int) -> DataFrame:
        """Read the given batches or, by default, the whole table including the ``batch_id`` column."""
        if batch_ids:
            return read_folders(
                self.spark,
                self.schema,
                *(f"{self.location}/batch_id={batch_id}" for batch_id in batch_ids),
            )
        locations = [self.location] if folders.exists(self.spark, self.location) else []
        return read_folders(self.spark, f"{self.schema}, batch_id BIGINT", *locations)


class SnapshotTable:
    """Streaming state stored as full snapshots: ``version=<n>`` holds the state after micro-batch n."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        initial_df: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.location = location
        self.schema = schema
        self._initial = initial_df
        self._written: list[str] = []

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one preceding micro-batch ``before``, which is stable across retries."""
        versions = folders.numbered(self.spark, self.location, "version")
        eligible_versions = [
            version for version in versions if before is None or version < before
        ]
        if eligible_versions:
            return read_folders(
                self.spark,
                self.schema,
                f"{self.location}/version={eligible_versions[-1]}",
            )
        return (
            read_folders(self.spark, self.schema)
            if self._initial is None
            else self._initial
        )

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Write the snapshot for a micro-batch, retaining the previous one in case the batch is retried."""
        if write_once(df, self.location, f"version={batch_id}"):
            self._written.append(f"{self.location}/version={batch_id}")
        while len(self._written) > 2:
            folders.delete_directory(self.spark, self._written.pop(0))

    def upsert(self, updates_df: DataFrame, key: str, batch_id: int) -> None:
        """Upsert ``updates_df`` into the previous state by ``key`` and write the result as this batch's snapshot."""
        updates_df = materialize(updates_df)
        self.replace(
            updates_df.unionByName(
                self.read(before=batch_id).join(updates_df, key, "left_anti")
            ),
            batch_id,
        )
