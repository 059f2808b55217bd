"""Incrementally update a typed rides table from a stream of ZIP archives."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeflow.operators.lookup import Lookup
from spokeflow.schemas import RIDE_COLUMNS, RIDE_FIELDS, to_ddl
from spokeflow.sources.archives import unpack
from spokeflow.sources.csv_lines import with_typed_ride_columns
from spokeflow.sources.deliveries import DeliveryStore, generate_load_id
from spokeflow.sources.tables import read_or_empty
from spokeflow.streaming.sinks import for_each_batch


def keep_ride_table(
    archives: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that merges each micro-batch of archives into the rides table in ``folder``."""
    return for_each_batch(archives, folder, every, partial(merge, folder=folder))


def merge(archives: DataFrame, batch_id: int, folder: str) -> None:
    """Upsert one micro-batch by archive member, at a cost independent of table size.

    Members are versioned by archive id, so the latest download takes precedence regardless of batch
    order, an empty version clears the member's rows, and replaying a batch is idempotent.
    """
    members, unreadable_archives = unpack(archives)
    latest_versions = members.headers.groupBy("member_name").agg(
        F.max("archive_id").alias("archive_id")
    )
    latest_lookup = Lookup(latest_versions, ["member_name", "archive_id"])
    rides = with_typed_ride_columns(latest_lookup.attach(members.records))
    store = _get_delivery_store(archives.sparkSession, folder)
    load_id = generate_load_id()
    store.write("table", load_id, rides.select("member_name", "line_no", *RIDE_COLUMNS))
    unreadable_archives.write.mode("append").parquet(
        f"{folder}/unreadable/batch={batch_id}"
    )
    store.publish(
        load_id, latest_lookup.table.withColumnRenamed("archive_id", "version")
    )


def read_current_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed ride records from the latest version of each archive member."""
    schema = f"member_name string, line_no bigint, {to_ddl(RIDE_FIELDS)}"
    rides = (
        _get_delivery_store(spark, folder)
        .read("table", schema)
        .withColumnRenamed("version", "archive_id")
    )
    return rides.select("member_name", "line_no", "archive_id", *RIDE_COLUMNS)


def read_unreadable_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List skipped archives with their ``error`` and ``batch``, deduplicated across replays."""
    schema = "archive_id bigint, archive_name string, error string, batch bigint"
    return read_or_empty(spark, f"{folder}/unreadable", schema).distinct()


def _get_delivery_store(spark: SparkSession, folder: str) -> DeliveryStore:
    return DeliveryStore(spark, folder, source="member_name")
