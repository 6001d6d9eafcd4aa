"""Read and write tree models as the ``model_routes`` and ``model_nodes`` tables."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.scoring import Models
from wickline.runtime import run_concurrently
from wickline.sources import folders
from wickline.sources.sinks import get_next_partition_number, staged
from wickline.sources.tables import read_table


def list_model_versions(spark: SparkSession, model_dir: str) -> list[int]:
    """List the model versions published in ``model_dir``, in ascending order."""
    return folders.numbered(spark, f"{model_dir}/models", "version")


def read_models(
    spark: SparkSession, model_dir: str, version: int | None = None
) -> Models:
    """Read a model version, by default the latest. Fall back to the unversioned tables if none is published."""
    if version is None:
        version = max(list_model_versions(spark, model_dir), default=None)
    source_dir = (
        model_dir if version is None else f"{model_dir}/models/version={version}"
    )
    return Models(
        read_table(spark, source_dir, "model_routes"),
        read_table(spark, source_dir, "model_nodes"),
    )


def write_models(
    routes_df: DataFrame,
    nodes_df: DataFrame,
    model_dir: str,
    version: int | None = None,
) -> int:
    """Write models to ``models/version=<n>`` unless it exists, and return the version, which defaults to the next one.

    Both tables share the version directory, so they are committed atomically.
    """
    spark = nodes_df.sparkSession
    if version is None:
        version = get_next_partition_number(spark, f"{model_dir}/models", "version")
    if version not in list_model_versions(spark, model_dir):
        with staged(spark, f"{model_dir}/models/version={version}") as staging_dir:
            run_concurrently(
                spark,
                lambda: nodes_df.write.parquet(f"{staging_dir}/model_nodes.parquet"),
                lambda: routes_df.write.parquet(f"{staging_dir}/model_routes.parquet"),
            )
    return version


def read_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``model_files`` table or, if it is missing, load the ``<symbol>.json`` files into the same schema."""
    if folders.exists(spark, f"{data_dir}/model_files.parquet"):
        return read_table(spark, data_dir, "model_files")
    return spark.read.text(
        data_dir, wholetext=True, pathGlobFilter="*.json"
    ).selectExpr(
        "shiftrightunsigned(xxhash64(_metadata.file_name), 8) AS file_id",
        r"url_decode(replace(regexp_replace(_metadata.file_name, r'\.json$', ''), '+', '%2B')) AS symbol",
        "_metadata.file_modification_time AS saved_at",
        "value AS content",
    )
