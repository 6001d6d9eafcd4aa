"""Read the pipeline's tables with their declared schemas.

A data directory stores each table as ``<name>.parquet``: a file, a directory of files, or a directory of published
versions. One job's output directory can therefore be used as the next job's data directory.
"""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampType

from wickline.functions.times import iso_time, plain_time
from wickline.schemas import TABLE_SCHEMAS
from wickline.sources import folders
from wickline.sources.sinks import read_folders
from wickline.sources.upserts import UpsertTable, has_upserts

log = logging.getLogger(__name__)

_MODEL_TABLES = ("model_routes", "model_nodes")
# Parsers for the columns that some writers store as strings and others as timestamps.
_TIMESTAMP_PARSERS = {
    "predictions": {"prediction_timestamp": plain_time, "market_timestamp": plain_time},
    "batch_metrics": {"timestamp": iso_time},
}


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path to the current version of a table."""
    if name in _MODEL_TABLES and (
        model_versions := folders.numbered(spark, f"{data_dir}/models", "version")
    ):
        data_dir = f"{data_dir}/models/version={model_versions[-1]}"
    table_path = f"{data_dir}/{name}.parquet"
    versions = folders.numbered(spark, table_path, "version")
    return f"{table_path}/version={versions[-1]}" if versions else table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's current rows, using the declared schema for inputs and the stored schema for job outputs."""
    if name in _TIMESTAMP_PARSERS:
        return _read_with_timestamps(spark, data_dir, name)[0]
    location = resolve_table_path(spark, data_dir, name)
    if name in TABLE_SCHEMAS:
        return read_folders(spark, TABLE_SCHEMAS[name], location)
    return (
        UpsertTable(spark, data_dir, name).read()
        if has_upserts(spark, location)
        else spark.read.parquet(location)
    )


def stream_files(
    spark: SparkSession,
    pattern: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under a path or glob, oldest first, with at most ``max_files`` per micro-batch."""
    rate_limit_options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit_options)
        .parquet(pattern)
    )


def stream_folder(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``location``, creating the directory if it does not exist."""
    folders.create_directory(spark, location)
    return stream_files(spark, location, schema, max_files)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the candle history, dropping rows with null keys. Return an empty DataFrame if the table is missing."""
    location = resolve_table_path(spark, data_dir, "candle_history")
    locations = [location] if folders.exists(spark, location) else []
    history_df = read_folders(spark, TABLE_SCHEMAS["candle_history"], *locations)
    return history_df.filter("symbol IS NOT NULL AND interval_start IS NOT NULL")


def read_watchlist(
    spark: SparkSession, data_dir: str, headline_only: bool = False
) -> DataFrame:
    """Read the distinct, non-empty watchlist symbols with surrounding spaces trimmed."""
    watchlist_df = read_table(spark, data_dir, "watchlist")
    if headline_only:
        watchlist_df = watchlist_df.filter("headline")
    return (
        watchlist_df.selectExpr("trim(entry) AS symbol")
        .filter("symbol != ''")
        .distinct()
    )


def read_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read per-batch timings from ``batch_log``, falling back to ``batch_metrics``, where the scorer writes them."""
    location = resolve_table_path(spark, data_dir, "batch_log")
    if not folders.exists(spark, location):
        location = resolve_table_path(spark, data_dir, "batch_metrics")
    return read_folders(spark, TABLE_SCHEMAS["batch_log"], location)


def read_predictions(
    spark: SparkSession, data_dir: str, missing_ok: bool = False
) -> DataFrame:
    """Read predictions with both timestamp columns parsed. Unparseable timestamps and missing columns are null."""
    return _read_with_timestamps(spark, data_dir, "predictions", missing_ok)[0]


def read_metrics(
    spark: SparkSession, data_dir: str, missing_ok: bool = False
) -> DataFrame:
    """Read only the stored batch metrics columns, with ``timestamp`` parsed (null if unparseable)."""
    metrics_df, stored_columns = _read_with_timestamps(
        spark, data_dir, "batch_metrics", missing_ok
    )
    return metrics_df.select(stored_columns)


def _read_with_timestamps(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> tuple[DataFrame, list[str]]:
    """Read a table, parse its timestamp columns and return it with the column names of the stored schema.

    Declared columns come first, then any extra ones. With ``missing_ok``, an unreadable table is treated as empty.
    """
    declared_schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    locations = [resolve_table_path(spark, data_dir, name)]
    try:
        stored_schema = spark.read.parquet(*locations).schema
    except (PySparkException, Py4JJavaError):
        if not missing_ok:
            raise
        log.warning("Cannot read %s; treating it as empty", locations[0])
        stored_schema, locations = declared_schema, []
    fields = {field.name: field for field in declared_schema}
    fields |= {
        field.name: field
        for field in stored_schema
        if field.name not in fields or field.dataType == TimestampType()
    }
    parsers = {
        column: parser
        for column, parser in _TIMESTAMP_PARSERS[name].items()
        if fields[column].dataType != TimestampType()
    }
    select_exprs = [
        f"{parsers[column](column)} AS {column}" if column in parsers else f"`{column}`"
        for column in fields
    ]
    return (
        read_folders(spark, StructType(list(fields.values())), *locations).selectExpr(
            *select_exprs
        ),
        stored_schema.names,
    )
