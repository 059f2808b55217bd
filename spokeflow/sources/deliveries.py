"""Versioned Parquet tables in which a redelivered source file replaces its previous rows.

Partition overwrite is a poor fit. Partitioning by source file creates millions of folders and
leaves stale rows when a new version omits a year; partitioning by year rewrites a whole partition
for one file. Instead, each load is written to its own folder, and a commit log (the ledger),
written last, maps each source file to its load. Partial loads are never visible to readers.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from spokeflow.operators.lookup import Lookup
from spokeflow.sources.tables import read_or_empty


def generate_load_id() -> str:
    """Generate a unique load id."""
    return uuid.uuid4().hex


@dataclass(frozen=True)
class DeliveryStore:
    """Versioned tables and their ledger under ``folder``. ``source`` is the file name column."""

    spark: SparkSession
    folder: str
    source: str

    def write(
        self, table: str, load_id: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Stage a load's rows and read them back. ``read`` excludes them until ``publish``."""
        path = f"{self.folder}/{table}/load={load_id}"
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self, load_id: str, files: DataFrame) -> None:
        """Commit a load by appending each source file and its ``version`` to the ledger."""
        version = col("version").cast("bigint")
        entries = files.select(self.source, version, lit(load_id).alias("load"))
        entries.write.mode("append").parquet(f"{self.folder}/ledger")

    def next_version(self) -> int:
        """Return the highest published version plus one, starting at 1."""
        return (self._ledger().agg(F.max("version")).first()[0] or 0) + 1

    def read(self, table: str, schema: str) -> DataFrame:
        """Read the highest ``version`` of each source file, ignoring duplicate loads."""
        latest = F.max(struct("version", "load")).alias("latest")
        latest_loads = (
            self._ledger()
            .groupBy(self.source)
            .agg(latest)
            .select(self.source, "latest.*")
        )
        df = read_or_empty(
            self.spark, f"{self.folder}/{table}", f"{schema}, load string"
        )
        return Lookup(latest_loads, [self.source, "load"]).attach(df).drop("load")

    def _ledger(self) -> DataFrame:
        schema = f"{self.source} string, version bigint, load string"
        return read_or_empty(self.spark, f"{self.folder}/ledger", schema)
