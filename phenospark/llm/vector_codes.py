"""Compresses vectors to one byte per part by codebooks that Lloyd's rounds refine.

Components become whole numbers (``floor(256 * x)``), and every vector is cut
into ``PARTS`` equal parts.  Each part position has a codebook of at most
``ENTRIES`` entries; a vector's code names the nearest entry of each part.

The parts live with their entry: rows are dealt to owners by (position, entry,
salt), the salt spreading an entry over all tasks however many parts it has.
In a round the owners first add up their resident members, which gives the new
codebook, and then look for each member's nearest entry.  Members that keep
their entry stay where they lie; only those that change it are shuffled, to
their new owners.  What reaches the driver is the codebooks alone: one number
for each component of a vector and entry.

Defined results: vectors that are NULL or hold NULL or non-finite components
are left out; shorter vectors count as ending in zeros; with fewer vectors than
entries the codebooks are as short; rows that repeat an id are coded one by one;
a NULL id sorts last.  Components must stay within 2**27 after scaling, so that sums of
squares are exact; larger ones fail the job.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phenospark.llm.tables import read_table, stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 27
MEMBERS = "row long, position int, entry int, part array<long>, error long, moved boolean"


def whole_components(vector: str) -> Column:
    """The components as whole numbers; NULL where the vector is not to be coded."""
    inf = float("inf")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < inf))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall(scaled, lambda x: F.abs(x) <= LARGEST)
    too_large = F.raise_error(F.lit(f"a vector component exceeds {LARGEST} after scaling")).cast("array<long>")
    return F.when(finite, F.when(fits, scaled).otherwise(too_large))


def numbered_vectors(vectors: DataFrame, parts: int, vector: str) -> DataFrame:
    """``row, vec_id, label, whole``: the vectors to code, all of one length that ``parts`` divides."""
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", whole_components(vector).alias("whole"))
    rows = stored(rows.where("whole is not null"), "whole-vectors")
    longest = rows.agg(F.max(F.size("whole"))).first()[0] or 1
    width = parts * max(1, -(-longest // parts))
    return rows.withColumn("whole", F.concat("whole", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("whole"))))


def first_codebooks(rows: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, by position and entry."""
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    found = np.array([r.whole for r in first], np.int64)
    return found.reshape(len(found), parts, found.shape[1] // parts).swapaxes(0, 1)


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    part = batch.column("part").flatten().to_numpy(zero_copy_only=False)
    return batch.column("position").to_numpy(), batch.column("entry").to_numpy(), part.reshape(batch.num_rows, -1)


def nearest_entries(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that gives each member its nearest entry, the lower one at a tie."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            position, before, part = _columns(batch)
            entry, error = np.zeros(len(position), np.int32), np.zeros(len(position), np.int64)
            for p in np.unique(position):
                own = np.flatnonzero(position == p)
                gaps = np.zeros((len(own), codebooks.shape[1]), np.int64)
                for i in range(part.shape[1]):
                    gaps += (part[own, i, None] - codebooks[p, :, i]) ** 2
                entry[own] = gaps.argmin(1)
                error[own] = gaps.min(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("position"), pa.array(entry), batch.column("part"), pa.array(error), pa.array(entry != before)],
                ["row", "position", "entry", "part", "error", "moved"],
            )

    return assign


def _resident_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Member counts and component sums of each entry met in a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        position, entry, part = _columns(batch)
        owners, of, members = np.unique(np.stack([position, entry]), axis=1, return_inverse=True, return_counts=True)
        sums = np.zeros((len(members), part.shape[1]), np.int64)
        np.add.at(sums, of.ravel(), part)
        yield pa.RecordBatch.from_arrays(
            [pa.array(owners[0].astype(np.int32)), pa.array(owners[1].astype(np.int32)), pa.array(members.astype(np.int64)), pa.array(list(sums))],
            ["position", "entry", "members", "sums"],
        )


def updated_codebooks(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its members, rounded down; unused entries stay."""
    partial = members.select("position", "entry", "part").mapInArrow(
        _resident_sums, "position int, entry int, members long, sums array<long>"
    )
    totals = partial.select("position", "entry", "members", F.posexplode("sums").alias("component", "total"))
    totals = totals.groupBy("position", "entry", "component").agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
    new = codebooks.copy()
    for r in totals.collect():
        new[r.position, r.entry, r.component] = r.total // r.members
    return new


def settled(movers: DataFrame) -> DataFrame:
    """The rows shuffled to the owners of their entries."""
    tasks = int(movers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("row"), F.lit(tasks))
    return stored(movers.repartition("position", "entry", salt), "members-by-entry")


def lloyd(rows: DataFrame, codebooks: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Members with their final entries (``row, position, entry, part, error``), and the final codebooks."""
    parts, _, size = codebooks.shape
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice("whole", p * size + 1, size))
    cut = rows.select("row", F.posexplode(cut).alias("position", "part")).withColumn("entry", F.lit(-1))
    members = settled(cut.mapInArrow(nearest_entries(codebooks), MEMBERS))
    for _ in range(rounds):
        codebooks = updated_codebooks(members, codebooks)
        assigned = stored(members.mapInArrow(nearest_entries(codebooks), MEMBERS), "assigned-members", "moved")
        members = assigned.where("not moved").unionByName(settled(assigned.where("moved")))
    return members, codebooks


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """The code of every vector and the codebooks (by position, entry and component) that decode it.

    ``vectors`` has ``vec_id``, ``label`` and the ``vector`` column.  Returns
    ``vec_id, label, code, error``, where ``code`` is an array of entries in
    the order of the parts.
    """
    rows = numbered_vectors(vectors, parts, vector)
    codebooks = first_codebooks(rows, parts, entries) if not rows.isEmpty() else np.zeros((parts, 1, 1), np.int64)
    members, codebooks = lloyd(rows, codebooks, rounds)
    codes = members.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("position", "entry"))).getField("entry").alias("code"),
        F.sum("error").alias("error"),
    )
    return rows.select("row", "vec_id", "label").join(codes, "row").drop("row"), codebooks


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code in hex, with its error and that of all vectors with its label."""
    coded, codebooks = compress(read_table(spark, data_dir, "embeddings"))
    coded = stored(coded, "vector-codes")
    of_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    hex_code = F.array_join(F.transform("code", lambda e: F.lpad(F.lower(F.hex(e)), 2, "0")), "")
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", hex_code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
