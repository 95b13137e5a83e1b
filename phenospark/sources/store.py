"""Storing job results so that a stopped job never leaves mixed or duplicated tables.

A job writes all its tables under ``<root>/attempts/<attempt id>/`` and, only
when every table is written, publishes the attempt by a marker of its own
under ``<root>/published``.  Readers only see published attempts.  A job that stops
half-way leaves an unpublished attempt behind; rerunning it starts a fresh
attempt, so no table ever mixes rows of two runs.  A marker that a stopped job
left half-written has no row and counts for nothing.  Where two runs race each
other, the marker written first decides for all readers, and the other run is told so.

Reading each stored table back for the next step also cuts the lineage of
the plan: a lost executor costs recomputing one step, not the whole job.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "attempt string, at timestamp"


class ResultExistsError(RuntimeError):
    """Raised when a job would replace a result that is already published."""


class ResultMissingError(RuntimeError):
    """Raised when a job needs a result that has not been published."""


class ResultStore:
    """The tables of one job under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._attempt: str | None = None

    # -- publishing -----------------------------------------------------------
    def published_attempt(self) -> str | None:
        markers = read_if_present(self.spark, f"{self.root}/published/*", MARKER)
        first = markers.orderBy("at", "attempt").take(1) if markers is not None else None
        return first[0]["attempt"] if first else None

    def begin(self) -> str:
        """Start a new attempt; refuse if a result is already published here."""
        if self.published_attempt() is not None:
            raise ResultExistsError(f"a result is already published under {self.root}; refusing to overwrite it")
        self._attempt = uuid.uuid4().hex
        return self._attempt

    def publish(self) -> None:
        if self._attempt is None:
            raise RuntimeError("no attempt in progress")
        marker = self.spark.createDataFrame([(self._attempt, datetime.now(timezone.utc))], MARKER)
        marker.coalesce(1).write.parquet(f"{self.root}/published/{self._attempt}")
        if self.published_attempt() != self._attempt:
            raise ResultExistsError(f"another run published under {self.root} first")

    # -- tables -----------------------------------------------------------------
    def _path(self, attempt: str, name: str) -> str:
        return f"{self.root}/attempts/{attempt}/{name}"

    def save(self, name: str, df: DataFrame, *folders: str) -> DataFrame:
        """Write ``df`` as table ``name`` of the current attempt and return it read back.

        Each value of the columns ``folders`` gets a folder of its own.
        """
        if self._attempt is None:
            raise RuntimeError("call begin() before saving tables")
        path = self._path(self._attempt, name)
        df.write.mode("errorifexists").partitionBy(*folders).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def load(self, name: str) -> DataFrame:
        """Read table ``name`` of the published attempt."""
        attempt = self.published_attempt()
        if attempt is None:
            raise ResultMissingError(f"no published result under {self.root}")
        table = read_if_present(self.spark, self._path(attempt, name))
        if table is None:
            raise ResultMissingError(f"table {name} is not part of the result under {self.root}")
        return table


class VersionedResults:
    """Results under ``root`` that later runs replace as a whole.

    Every version is a write-once ``ResultStore`` in a numbered folder, and the
    latest published one is current.  Readers thus change from the old tables to the new
    ones in one step, earlier versions stay readable, and of two runs that
    race for the same number one is refused.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self) -> int:
        """Number of the current version; 0 before the first."""
        markers = read_if_present(self.spark, f"{self.root}/v*/published/*", MARKER)
        if markers is None:
            return 0
        number = F.regexp_extract(F.col("_metadata.file_path"), r"/v(\d+)/published/", 1).cast("int")
        return markers.agg(F.max(number)).first()[0] or 0

    def version(self, number: int) -> ResultStore:
        return ResultStore(self.spark, f"{self.root}/v{number}")

    def current(self) -> ResultStore:
        number = self.latest()
        if not number:
            raise ResultMissingError(f"no published version under {self.root}")
        return self.version(number)

    def begin(self) -> ResultStore:
        """The next version, open for its tables; it becomes current when published."""
        store = self.version(self.latest() + 1)
        store.begin()
        return store


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet files under ``path``, or None where it does not exist; other failures are raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def shared_dir(spark: SparkSession) -> str:
    """The folder that all machines of the cluster share for stored results.

    It is ``spark.checkpoint.dir``, or the context's checkpoint directory, or,
    when neither is set, the SQL warehouse, which a cluster shares as well.
    """
    base = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_runs"
    )
    return base.rstrip("/")


def run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the cluster's shared folder."""
    return f"{shared_dir(spark)}/phenospark/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, for results that a plan uses more than once."""
    path = run_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
