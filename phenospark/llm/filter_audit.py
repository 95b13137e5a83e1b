"""How five text filters interact: what each removes at each place of every order.

Each document becomes a mask with one bit for each filter it fails.  Documents
are then counted in cells by part and mask, and all orders are enumerated over
the at most 32 masks, never over documents: a recursive query extends every
prefix of filters by each unused letter and carries the bits applied so far,
and each level of the recursion gives the metrics of that step.

The filters' failure conditions:

* A: fewer than 50 words;
* B: fewer than 65% of the words are distinct;
* C: more than 5% of the characters are capital letters A to Z;
* D: holds one of ``#$%&*|``;
* E: the same text has a row with a smaller ``doc_id``, removed or not.

Defined results: a NULL text counts as empty; a NULL source is the empty part; a
row without an id is no copy, and rows that repeat an id are no copies of each
other; where an id has several labels, one of 1 decides; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenospark.llm.tables import read_table, stored

LETTERS = "ABCDE"
COPY_BIT = 16
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# One row for each prefix of filters and mask: what the prefix's last filter does to documents of that mask.
PREFIXES = """
WITH RECURSIVE steps (prefix, applied, mask, kept, removed, redundant, unique_fails) AS (
  SELECT '', 0, mask, true, false, false, false FROM {masks}
  UNION ALL
  SELECT
    concat(prefix, letter),
    applied | bit,
    mask,
    mask & (applied | bit) = 0,
    mask & applied = 0 AND mask & bit <> 0,
    mask & applied <> 0 AND mask & bit <> 0,
    mask = bit
  FROM steps
  JOIN (VALUES ('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16)) AS filters (letter, bit)
    ON applied & bit = 0
)
SELECT * FROM steps WHERE prefix <> ''
"""


def failed_filters(documents: DataFrame) -> DataFrame:
    """``doc_id, part, mask`` for every document."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    words, distinct, length = F.size("words"), F.size(F.array_distinct("words")), F.length("text")
    fails = [
        words < 50,
        100 * distinct < 65 * words,
        100 * (length - F.length(F.translate("text", CAPITALS, ""))) > 5 * length,
        F.length(F.translate("text", "#$%&*|", "")) < length,
    ]
    mask = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))
    rows = stored(rows.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), mask.alias("mask")), "failed-filters")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    copy = F.when(F.col("doc_id") > F.col("first"), COPY_BIT).otherwise(0)
    return rows.join(first, "digest", "left").select("doc_id", "part", (F.col("mask") + copy).alias("mask"))


def mask_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask`` with the number of documents, and of good and toxic ones."""
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return failed_filters(documents).join(marked, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )


def audit(cells: DataFrame) -> DataFrame:
    """The metrics of every step of every order of the filters, by part.

    ``removed`` and ``redundant`` count documents that fail the step's filter,
    removed by it or before it; ``shapley`` sums what the filter removes over all orders.
    """
    cells = stored(cells, "mask-cells")
    prefixes = stored(cells.sparkSession.sql(PREFIXES, masks=cells.select("mask").distinct()), "filter-prefixes")

    def number(what: str, of: str = "documents") -> F.Column:
        return F.sum(F.when(F.col(what), F.col(of)).otherwise(0)).alias(what)

    steps = prefixes.join(cells, "mask").groupBy("part", "prefix").agg(
        *[number(m) for m in ("kept", "removed", "redundant", "unique_fails")],
        number("removed", "good").alias("good_lost"),
        number("removed", "toxic").alias("toxic_lost"),
    )
    whole = prefixes.where(F.length("prefix") == len(LETTERS)).select(F.col("prefix").alias("filter_order")).distinct()
    places = whole.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(LETTERS)))))
    places = places.withColumn("prefix", F.col("filter_order").substr(F.lit(1), F.col("step")))
    same_filter = Window.partitionBy("part", F.substring("prefix", -1, 1))
    return steps.join(places, "prefix").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(same_filter).alias("shapley"),
    )


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction of the filters over all documents, by source."""
    return audit(mask_cells(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
