"""Exact deduplication that treats very frequent texts apart from the rest.

Texts are compared by the SHA-256 of their normalised form.  A Misra-Gries
sketch (``approx_top_k``) names every digest that could hold more than about
one row in ``tracked``; an exact count verifies them, and the verified ones, at most
``tracked`` rows, are broadcast, so that rows of huge groups of copies are
settled where they lie.  All other digests have small groups and are settled
after an ordinary shuffle of digests.

Defined results: a NULL text counts as empty; empty texts are equal; a NULL
``doc_id`` sorts after all others; of rows that repeat both id and text one
stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenospark.llm.tables import join_decisions, read_table, row_key, stored

# Digests that the sketch tracks, which bounds the broadcast table.
TRACKED = 1024


def normalised(text: str) -> Column:
    """The text with each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def mark_copies(documents: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """For every row of ``documents``: the row of its group that stays, and the group's size.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, row_key``.
    """
    rows = stored(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.unhex(F.sha2(normalised("text"), 256)).alias("digest"),
            row_key().alias("row_key"),
        ).withColumn("short", F.xxhash64("digest")),
        "digests",
    )
    group = {
        "group_size": F.count(F.lit(1)),
        "first": F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")),
    }
    frequent = rows.agg(F.expr(f"approx_top_k(short, {tracked}, {tracked})").alias("top"))
    frequent = frequent.select(F.explode("top.item").alias("short"))
    heavy = rows.join(F.broadcast(frequent), "short").groupBy("digest").agg(*[c.alias(n) for n, c in group.items()])
    heavy = stored(heavy.where("group_size > 1"), "frequent-digests")

    settled = rows.join(F.broadcast(heavy), "digest")
    same = Window.partitionBy("digest")
    rest = rows.join(F.broadcast(heavy.select("digest")), "digest", "left_anti")
    rest = rest.select("*", *[c.over(same).alias(n) for n, c in group.items()])
    columns = [
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("first.row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    ]
    return settled.select(*columns).unionByName(rest.select(*columns))


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents without exact copies, all columns kept."""
    return join_decisions(documents, mark_copies(documents).where("kept"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    marked = mark_copies(read_table(spark, data_dir, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
