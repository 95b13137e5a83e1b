"""Helpers shared by the corpus operators: stored steps and keys of document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phenospark.sources.store import run_root


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str, *folders: str) -> DataFrame:
    """Write ``df`` to a fresh folder that the cluster shares and read it back.

    Each value of the columns ``folders`` has a folder of its own, so that a
    filter on them reads only the rows it keeps.

    This cuts the lineage, so a lost executor repeats one step at most, and
    gives the planner the table's true size for its choice of joins.
    """
    path = run_root(df.sparkSession, name)
    df.write.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """16 bytes that name a document row by its id and text, NULLs included."""
    digest = F.md5(F.concat(F.coalesce(F.col(doc_id).cast("string"), F.lit("-")), F.lit(" "), F.coalesce(F.col(text), F.lit(""))))
    return F.unhex(digest)


def join_decisions(documents: DataFrame, decisions: DataFrame, times: Column | None = None) -> DataFrame:
    """The whole documents that ``decisions`` keep, each ``times`` over where that is given.

    ``decisions`` holds ``row_key`` once at most for each (id, text); documents
    without a decision go, and of repeated rows one stays.  Documents travel as one
    column, so that theirs may have any names.
    """
    keyed = documents.select(F.struct("*").alias("document"), row_key().alias("row_key"))
    first = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    kept = keyed.join(decisions, "row_key").withColumn("copy", first).where("copy = 1")
    if times is not None:
        kept = kept.select("document", F.explode(F.sequence(F.lit(1), times)))
    return kept.select("document.*")
