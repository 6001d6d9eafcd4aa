"""The candle topic between the collector and the scorer, backed by Kafka or, without a broker, by a directory.

Both backends expose ``msg_offset``, ``key`` and ``value``. For a given key, later messages always have higher
offsets.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wickline.functions.columns import to_named_columns, window_spec
from wickline.operators.ordered.running import with_row_number
from wickline.runtime import create_scratch_folder
from wickline.schemas import MESSAGE_SCHEMA
from wickline.sources import folders
from wickline.sources.sinks import AppendTable, staged, write_once
from wickline.sources.tables import stream_folder

DEFAULT_TOPIC = "candles"
SEGMENT_MESSAGES = 1_000_000
ONE_TASK_MESSAGES = 100_000
MAX_PARTITIONS = 1_024
RECENT_PUBLICATIONS = 16

_STORED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, topic_partition INT, topic_offset BIGINT"
_PUBLICATION_SCHEMA = (
    "publication STRUCT<publisher: STRING, token: STRING, partitions: INT>"
)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package."""

    brokers: str
    name: str

    def subscribe(
        self,
        spark: SparkSession,
        consumer_dir: str,
        latest: bool = True,
        max_segments: int | None = None,
    ) -> DataFrame:
        """Read the topic as a stream. Spark records the starting offsets in the query's checkpoint.

        Each micro-batch is limited to ``max_segments * SEGMENT_MESSAGES`` messages; the rest go to later batches.
        """
        return self._records(spark, latest, max_segments).selectExpr(
            "offset AS msg_offset", "key", "value"
        )

    def frames(self, spark: SparkSession, max_segments: int | None = None) -> DataFrame:
        """Read a topic of raw feed messages as a stream of ``feed_frames`` rows.

        Each partition maps to one connection. ``seq`` increases within a partition and is unique across partitions.
        """
        error_expr = f"raise_error('A frames topic can have at most {MAX_PARTITIONS} partitions')"
        return self._records(spark, True, max_segments).selectExpr(
            f"offset * {MAX_PARTITIONS} + IF(`partition` < {MAX_PARTITIONS}, `partition`, {error_expr}) AS seq",
            "bigint(`partition`) AS conn_id",
            "timestamp AS received_at",
            "string(value) AS value",
        )

    def publish(
        self,
        messages_df: DataFrame,
        order_by: Sequence[str] = ("msg_offset",),
        publisher: str = "",
        sequence: int | None = None,
        is_small_batch: bool = False,
    ) -> DataFrame:
        """Send each key's messages sorted by ``order_by``, with at-least-once delivery. Consumers deduplicate candles.

        Kafka preserves order only per producer. Unless ``is_small_batch`` is set, messages are therefore sent in
        sequential chunks (``wave`` partitions), each with at most ``SEGMENT_MESSAGES`` messages per key.
        """
        if is_small_batch:
            self._send(messages_df, order_by)
            return messages_df
        spark = messages_df.sparkSession
        scratch_dir = create_scratch_folder(spark)
        numbered_df = with_row_number(messages_df, "key", order_by, "place")
        chunked_df = numbered_df.selectExpr(
            "key", "value", "place", f"(place - 1) DIV {SEGMENT_MESSAGES} AS wave"
        )
        chunked_df.write.parquet(f"{scratch_dir}/waves", partitionBy="wave")
        for chunk_id in folders.numbered(spark, f"{scratch_dir}/waves", "wave"):
            self._send(
                spark.read.parquet(f"{scratch_dir}/waves/wave={chunk_id}"), ["place"]
            )
        folders.delete_directory(spark, scratch_dir)
        return numbered_df.drop("place")

    def _send(self, messages_df: DataFrame, order_by: Sequence[str]) -> None:
        sorted_df = messages_df.repartition("key").sortWithinPartitions(
            "key", *order_by
        )
        sorted_df.select("key", "value").write.save(
            format="kafka", topic=self.name, **self._connection()
        )

    def _records(
        self, spark: SparkSession, latest: bool, max_segments: int | None
    ) -> DataFrame:
        options = self._connection() | {
            "subscribe": self.name,
            "startingOffsets": "latest" if latest else "earliest",
        }
        if max_segments:
            options["maxOffsetsPerTrigger"] = str(max_segments * SEGMENT_MESSAGES)
        return spark.readStream.load(format="kafka", **options)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by an append-only Parquet table. Concurrent publishers are not supported.

    Each batch is written to ``batch_id=<n>`` with its metadata in the ``publication`` column. Each key hashes to one
    ``topic_partition``, within which ``topic_offset`` is contiguous from 0; ``msg_offset`` interleaves the offsets of
    all partitions. The number of ``partitions`` is fixed once the first message is published.
    """

    location: str
    partitions: int = 1
    segment_messages: int = SEGMENT_MESSAGES

    @classmethod
    def within(cls, data_dir: str, partitions: int = 1) -> "FolderTopic":
        """Return the topic backed by the ``candle_messages`` table in ``data_dir``."""
        return cls(f"{data_dir}/candle_messages.parquet", partitions)

    def subscribe(
        self,
        spark: SparkSession,
        consumer_dir: str,
        latest: bool = True,
        max_segments: int | None = None,
    ) -> DataFrame:
        """Read the topic as a stream. With ``latest``, skip messages published before the consumer first subscribed.

        Each micro-batch is limited to ``max_segments`` files, taken in offset order; the rest go to later batches.
        """
        # Externally written message tables have no topic partitions and are treated as a single partition.
        partition_expr = "coalesce(topic_partition, 0)"
        skipped_by_partition = (
            self.read(spark)
            .filter(F.lit(latest))
            .groupBy(*to_named_columns(topic_partition=partition_expr))
        )
        write_once(
            skipped_by_partition.agg(*to_named_columns(last_offset="max(msg_offset)")),
            consumer_dir,
            "subscription",
        )
        last_offsets = spark.read.parquet(f"{consumer_dir}/subscription").collect()
        offset_map_args = ", ".join(
            f"{row.topic_partition}, {row.last_offset}L" for row in last_offsets
        )
        offset_filter = (
            f"coalesce(msg_offset > try_element_at(map({offset_map_args}), {partition_expr}), true)"
            if offset_map_args
            else "true"
        )
        messages_df = stream_folder(
            spark, self.location, _STORED_MESSAGE_SCHEMA, max_segments
        )
        return messages_df.filter(offset_filter).drop("topic_partition", "topic_offset")

    def publish(
        self,
        messages_df: DataFrame,
        order_by: Sequence[str] = ("msg_offset",),
        publisher: str = "",
        sequence: int | None = None,
        is_small_batch: bool = False,
    ) -> DataFrame:
        """Append messages sorted by ``order_by``, starting at the current end offsets, and return the stored rows.

        Retrying the last batch of a ``publisher`` appends nothing. Retries are detected by ``sequence`` or, if it is
        omitted, by a content checksum, which reads the input twice. Small batches are numbered without a range sort.
        """
        spark = messages_df.sparkSession
        token = sequence
        batch_ids = folders.numbered(spark, self.location, "batch_id")
        if token is None:
            checksum_expr = f"string(sum(CAST(xxhash64({', '.join(messages_df.columns)}) AS DECIMAL(20))))"
            token, is_small_batch = messages_df.selectExpr(
                checksum_expr, f"count(*) <= {ONE_TASK_MESSAGES}"
            ).first()
        end_offsets, last_batch = self._ends(spark, batch_ids, publisher)
        if last_batch and last_batch.token == str(token):
            batch_id = last_batch.batch_id
        else:
            batch_id = max(batch_ids, default=-1) + 1
            metadata = {
                "publisher": publisher,
                "token": str(token),
                "partitions": len(end_offsets),
            }
            publication = F.struct(
                *(F.lit(value).alias(name) for name, value in metadata.items())
            )
            self._append(
                _assign_offsets(
                    messages_df, order_by, end_offsets, is_small_batch
                ).withColumn("publication", publication),
                batch_id,
            )
        return spark.read.parquet(self._folder(batch_id)).drop("publication")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return AppendTable(spark, self.location, _STORED_MESSAGE_SCHEMA).read()

    def _folder(self, batch_id: int) -> str:
        return f"{self.location}/batch_id={batch_id}"

    def _ends(
        self, spark: SparkSession, batch_ids: list[int], publisher: str
    ) -> tuple[list[int], Row | None]:
        """Return each partition's next offset, and the ``batch_id`` and ``token`` of the publisher's last batch.

        Scan recent batches first, widening the lookback only while a partition or the publisher is still missing.
        """
        reader = spark.read.schema(
            f"{_STORED_MESSAGE_SCHEMA}, {_PUBLICATION_SCHEMA}, batch_id BIGINT"
        ).option("basePath", self.location)
        publisher_batch = F.when(
            F.col("publication.publisher") == publisher,
            F.struct("batch_id", "publication.token"),
        )
        aggregates = to_named_columns(
            end="max(topic_offset) + 1", partitions="max(publication.partitions)"
        )
        end_offsets = [0] * self.partitions
        last_batch = None
        lookback = 0
        while lookback < len(batch_ids) and not (last_batch and all(end_offsets)):
            lookback = max(RECENT_PUBLICATIONS, 8 * lookback)
            recent_df = reader.parquet(*map(self._folder, batch_ids[-lookback:]))
            partition_stats = (
                recent_df.groupBy("topic_partition")
                .agg(*aggregates, F.max(publisher_batch).alias("own"))
                .collect()
            )
            if not all(row.partitions for row in partition_stats):
                raise ValueError(
                    f"{self.location} does not record its number of partitions; publish to a new folder"
                )
            if partition_stats:
                offsets_by_partition = {
                    row.topic_partition: row.end for row in partition_stats
                }
                end_offsets = [
                    offsets_by_partition.get(partition, 0)
                    for partition in range(partition_stats[0].partitions)
                ]
                last_batch = max(
                    (row.own for row in partition_stats if row.own), default=None
                )
        return end_offsets, last_batch

    def _append(self, messages_df: DataFrame, batch_id: int) -> None:
        spark = messages_df.sparkSession
        with staged(spark, self._folder(batch_id)) as staging_dir:
            messages_df.write.option(
                "maxRecordsPerFile", self.segment_messages
            ).parquet(staging_dir)
            # The file stream source processes files in order of modification time.
            folders.set_increasing_mtimes(
                spark, staging_dir, after=self._folder(batch_id - 1)
            )


Topic = KafkaTopic | FolderTopic


def resolve_topic(
    brokers: str | None, name: str, folder: str, partitions: int = 1
) -> Topic:
    """Return the Kafka topic ``name`` if ``brokers`` is set, otherwise the ``candle_messages`` topic in ``folder``."""
    return (
        KafkaTopic(brokers, name) if brokers else FolderTopic.within(folder, partitions)
    )


def _assign_offsets(
    messages_df: DataFrame,
    order_by: Sequence[str],
    start_offsets: list[int],
    is_small_batch: bool,
) -> DataFrame:
    """Assign topic partitions and offsets from ``start_offsets``, returning messages in partition and offset order."""
    partitioned_df = messages_df.withColumn(
        "topic_partition", F.expr(f"int(pmod(xxhash64(key), {len(start_offsets)}))")
    )
    if is_small_batch:
        partition_window = window_spec(["topic_partition"], ", ".join(order_by))
        numbered_df = partitioned_df.coalesce(1).selectExpr(
            "*", f"row_number() OVER ({partition_window}) AS place"
        )
    else:
        numbered_df = with_row_number(
            partitioned_df, "topic_partition", order_by, "place"
        ).orderBy("topic_partition", "place")
    offset = (
        F.lit(start_offsets)[F.col("topic_partition")].cast("long") + F.col("place") - 1
    )
    offset_columns = {
        "topic_offset": offset,
        "msg_offset": offset * len(start_offsets) + F.col("topic_partition"),
    }
    return numbered_df.withColumns(offset_columns).drop("place")


def build_numeric_range_glob(min_value: int) -> str:
    """Build a glob that matches decimal integers greater than or equal to ``min_value``."""
    digits = str(min_value)
    same_length_patterns = [
        f"{digits[:index]}[{int(digit) + 1}-9]{'?' * (len(digits) - index - 1)}"
        for index, digit in enumerate(digits)
        if digit != "9"
    ]
    return (
        "{"
        + ",".join([digits, *same_length_patterns, "?" * (len(digits) + 1) + "*"])
        + "}"
    )
