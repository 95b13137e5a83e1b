"""Exactly-once, restartable state for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch after a failure, so a sink must
make each batch's writes idempotent.  ``BatchLog`` does it without ever
deleting or overwriting files: every execution of a batch writes its tables
under a fresh attempt id, then commits the batch by a marker of its own.  A
marker left half-written has no row and counts for nothing, so the replayed
batch commits anew.  Readers see one committed attempt of each batch, and a
batch that is already committed is skipped when replayed.

State that must support removals (a patient leaving the case list) is kept as
a change log: each batch appends, for every patient it touched, the patient's
new row and whether it is present.  The current table is the latest change
per key.  Changes are written per batch, so a batch costs as much as the
patients it touched, not the whole table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenospark.sources.store import read_if_present

# Number of hash buckets of the patient id that partition stored arrivals, so
# a batch reads back only the buckets of the patients it touched.
BUCKETS = 64


def bucket_of(column: str = "person_id") -> F.Column:
    return F.pmod(F.xxhash64(F.col(column)), F.lit(BUCKETS)).cast("int")


class BatchLog:
    """Tables written by the micro-batches of one streaming query under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        markers = read_if_present(self.spark, f"{self.root}/_commits/*", "batch_id long, attempt string")
        return None if markers is None else markers.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))

    def committed(self, batch_id: int) -> bool:
        commits = self._commits()
        return commits is not None and not commits.where(F.col("batch_id") == batch_id).isEmpty()

    def begin(self) -> str:
        return uuid.uuid4().hex

    def write(self, name: str, batch_id: int, attempt: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        path = f"{self.root}/{name}/batch_id={batch_id}/attempt={attempt}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    def commit(self, batch_id: int, attempt: str) -> None:
        marker = self.spark.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string").coalesce(1)
        marker.write.parquet(f"{self.root}/_commits/{attempt}")

    def read(self, name: str, schema: str | None = None) -> DataFrame | None:
        """Rows of ``name`` from committed attempts only (``batch_id`` and ``attempt`` included)."""
        commits = self._commits()
        if commits is None:
            return None
        rows = read_if_present(self.spark, f"{self.root}/{name}")
        return None if rows is None else rows.join(commits, ["batch_id", "attempt"], "left_semi")


def latest(changes: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The current table of a change log: each key's latest change, if it is present."""
    last = changes.groupBy(*keys).agg(
        F.max_by(F.struct(F.col("present"), *[F.col(c) for c in columns]), F.col("batch_id")).alias("last")
    )
    return last.where(F.col("last.present")).select(*keys, *[F.col(f"last.{c}").alias(c) for c in columns])
