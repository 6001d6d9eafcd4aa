"""Merge-on-read keyed tables. Each upsert is stored as a delta, so its cost scales with the rows it changes."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.candles import get_latest_versions, merge_trade_candles
from wickline.operators.ordered.newest import get_latest_per_key
from wickline.operators.reports import last_forecasts
from wickline.schemas import CANDLE_KEY, DAY
from wickline.sources import folders
from wickline.sources.sinks import read_folders, write_once

MERGED_RUNS = 16


def _get_latest_upserts(rows: DataFrame) -> DataFrame:
    return get_latest_per_key(rows, CANDLE_KEY, ["upsert"])


# Per-table functions that merge stored rows to one per key. ``upsert`` is the sequence number of the row's write.
MERGE_FUNCTIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "trade_candles": merge_trade_candles,
    "latest_candles": lambda rows: get_latest_versions(rows, "msg_offset"),
    "forecast_cells": last_forecasts,
    "current_forecasts": _get_latest_upserts,
    "training_examples": _get_latest_upserts,
}
# In these tables, a row that fails the filter is a tombstone that deletes its key.
_ROW_FILTERS = {"training_examples": "target IS NOT NULL"}
# Key expression, in epoch seconds, that determines a row's day partition. Defaults to ``interval_start``.
_KEY_TIME_EXPRS = {"forecast_cells": "unix_seconds(prediction_timestamp)"}


def has_upserts(spark: SparkSession, location: str) -> bool:
    """Return whether the table at ``location`` must be merged on read."""
    return bool(
        folders.numbered(spark, f"{location}/deltas", "upsert")
        or folders.numbered(spark, location, "tier")
    )


class UpsertTable:
    """A table listed in ``MERGE_FUNCTIONS``, stored as a base partitioned by day plus subsequent deltas.

    An upsert writes only its own rows, to ``deltas/upsert=<n>``. Every ``MERGED_RUNS`` upserts, one Spark job compacts
    the changed days into ``base/upsert=<n>/day=<d>``. The base consists of the latest version of each day partition.
    Partitions are never overwritten in place, because an interrupted compaction would then apply deltas twice.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, name: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.location = f"{data_dir}/{name}.parquet"
        self._merge = MERGE_FUNCTIONS[name]
        if folders.numbered(spark, self.location, "tier"):
            raise ValueError(
                f"{self.location} has a layout that is no longer read; rebuild it in a new folder"
            )
        self.schema = (
            schema
            or spark.read.parquet(
                self._folder("deltas", self._last("deltas"))
            ).schema.toDDL()
        )
        self._present = _ROW_FILTERS.get(name, "true")
        self._day = f"coalesce({_KEY_TIME_EXPRS.get(name, 'interval_start')} DIV {DAY}, 0) AS day"
        self._written: set[str] = set()
        self._superseded: list[str] = []

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current row for each key, optionally semi-joined with ``among`` on its key or ``day`` columns."""
        df = self.unmerged()
        if among is not None:
            df = (
                df.selectExpr("*", self._day)
                .join(among, among.columns, "left_semi")
                .select(df.columns)
            )
        return self._merge(df).filter(self._present).drop("upsert")

    def unmerged(self) -> DataFrame:
        """Read the base and delta rows without merging. This avoids a shuffle but may return duplicate keys."""
        base_version = self._last("base")
        return self._rows(self._days(base_version).values(), self._deltas(base_version))

    def upsert(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``updates_df`` into the table. Replaying an already applied ``batch_id`` is a no-op."""
        last_version = self._last("deltas")
        version = last_version + 1 if batch_id is None else batch_id
        if version <= last_version:
            return
        if write_once(updates_df, f"{self.location}/deltas", f"upsert={version}"):
            self._written.add(self._folder("deltas", version))
        # Deleting this writer's compacted directories was deferred until now so that in-flight reads could finish.
        while self._superseded:
            folders.delete_directory(self.spark, self._superseded.pop())
        base_version = self._last("base")
        if len(delta_paths := self._deltas(base_version)) >= MERGED_RUNS:
            self._compact(self._days(base_version), delta_paths, version)

    def _compact(
        self, paths_by_day: dict[int, str], delta_paths: list[str], version: int
    ) -> None:
        changed_days = [
            row.day
            for row in self._rows([], delta_paths)
            .selectExpr(self._day)
            .distinct()
            .collect()
        ]
        merged_df = self._merge(
            self._rows(
                [paths_by_day[day] for day in changed_days if day in paths_by_day],
                delta_paths,
            )
        ).drop("upsert")
        sorted_df = merged_df.selectExpr("*", self._day).orderBy("day", *CANDLE_KEY)
        version_path = self._folder("base", version)
        if write_once(sorted_df, f"{self.location}/base", f"upsert={version}", "day"):
            self._written.update(
                [version_path, *(f"{version_path}/day={day}" for day in changed_days)]
            )
        base_paths = self._days(version).values()
        active_paths = {
            version_path,
            *base_paths,
            *(path.rpartition("/")[0] for path in base_paths),
        }
        self._superseded = sorted(self._written - active_paths)
        self._written &= active_paths

    def _folder(self, subdir: str, version: int) -> str:
        return f"{self.location}/{subdir}/upsert={version}"

    def _numbers(self, subdir: str) -> list[int]:
        return folders.numbered(self.spark, f"{self.location}/{subdir}", "upsert")

    def _last(self, subdir: str) -> int:
        return max(self._numbers(subdir), default=-1)

    def _deltas(self, base_version: int) -> list[str]:
        return [
            self._folder("deltas", version)
            for version in self._numbers("deltas")
            if version > base_version
        ]

    def _days(self, base_version: int) -> dict[int, str]:
        """Map each day to the path of its latest base partition as of ``base_version``."""
        version_paths = [
            self._folder("base", version)
            for version in self._numbers("base")
            if version <= base_version
        ]
        return {
            day: f"{path}/day={day}"
            for path in version_paths
            for day in folders.numbered(self.spark, path, "day")
        }

    def _rows(self, base_paths: Iterable[str], delta_paths: list[str]) -> DataFrame:
        base_df = read_folders(self.spark, self.schema, *base_paths).selectExpr(
            "*", "-1L AS upsert"
        )
        if not delta_paths:
            return base_df
        reader = self.spark.read.schema(base_df.schema).option(
            "basePath", f"{self.location}/deltas"
        )
        return base_df.unionByName(reader.parquet(*delta_paths))
