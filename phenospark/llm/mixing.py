"""Mixing sources to target weights by Sainte-Lague apportionment.

The words of every source are dealt into shards by a seeded hash of the
document.  In each round of shards (the first of every source, the second of
every source that has one, ...) equal blocks of words go to the shards with
the highest quotients votes / (2 * seats + 1), the votes being the words that
the source's target asks of the shard.  A shard lays its documents end to end
in seeded order and gives its quota of blocks from the start, lap after lap
where the quota exceeds its words.

Defined results: a NULL text has no words; a NULL source is a source of its
own, sorted last; a document without words is never taken; equal rows share
their order, so reruns agree; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenospark.llm.tables import join_decisions, read_table, row_key, stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
# Words in a block, the unit of the apportionment, and in a shard.
BLOCK_WORDS = 50
SHARD_WORDS = 100_000
SEED = 17


def source_targets(sizes: list[int], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Words to take of each source: weights 1, 2, 3, repeating, share all words.

    A target stops at ``max_repeats`` times its source's size; the excess is
    shared again by weight until no target is above.
    """
    weights = [1 + i % 3 for i in range(len(sizes))]
    targets = [0.0] * len(sizes)
    free, left = [i for i, n in enumerate(sizes) if n], sum(sizes)
    while free:
        share = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * share > max_repeats * sizes[i]]
        if not full:
            for i in free:
                targets[i] = weights[i] * share
            break
        for i in full:
            targets[i] = float(max_repeats * sizes[i])
            left -= max_repeats * sizes[i]
        free = sorted(set(free).difference(full))
    return targets


def block_quotas(shards: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks for every shard, by highest quotients among the shards of one round.

    ``shards`` has ``shard`` (the round) and ``votes`` (words wanted).  All seats whose quotient
    is sure to win are given at once; the rest is settled by ranking the next quotients.
    """
    peers = Window.partitionBy("shard")
    sure = F.greatest(F.floor(F.col("votes") / block_words - 0.5), F.lit(0)).cast("long")
    seats = shards.withColumn("sure", sure).withColumn(
        "open", F.round(F.sum("votes").over(peers) / block_words).cast("long") - F.sum("sure").over(peers)
    )
    # A vote of v blocks gets v - 0.5 to v + 1.5 seats here; two further seats each always cover the open ones.
    claims = seats.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("extra"))
    quotient = F.col("votes") / (2 * (F.col("sure") + F.col("extra")) + 1)
    ranked = claims.withColumn("place", F.row_number().over(peers.orderBy(quotient.desc(), "source_no", "extra")))
    won = F.sum((F.col("place") <= F.col("open")).cast("long"))
    return ranked.groupBy("source_no", "shard").agg((F.first("sure") + won).alias("blocks"))


def _in_shards(documents: DataFrame, seed: int, block_words: int) -> tuple[DataFrame, DataFrame]:
    """The documents with their shards, and for each shard with words its size and its quota of ``words``."""
    spark = documents.sparkSession
    sizes = stored(
        documents.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            row_key().alias("row_key"),
        ),
        "document-sizes",
    )
    # One row per source, of which the driver holds up to some hundred thousand.
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    totals = sorted(totals, key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = source_targets([r["source_size"] for r in totals])
    sources = spark.createDataFrame(
        [
            (i, r["source"], r["source_size"], t, max(1, -(-r["source_size"] // SHARD_WORDS)))
            for i, (r, t) in enumerate(zip(totals, targets))
        ],
        "source_no long, source string, source_size long, target double, shards long",
    )
    placed = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "size", "source_no", "source_size", "target", "row_key",
        F.xxhash64("row_key", F.lit(seed)).alias("order"),
        F.pmod(F.xxhash64("row_key", F.lit(seed + 1)), F.col("shards")).alias("shard"),
    )
    shards = placed.groupBy("source_no", "shard").agg(
        F.sum("size").alias("shard_size"),
        F.first("source_size").alias("source_size"),
        F.first("target").alias("target"),
    )
    shards = stored(
        shards.where("shard_size > 0").withColumn("votes", F.col("target") * F.col("shard_size") / F.col("source_size")),
        "mix-shards",
    )
    quotas = shards.join(block_quotas(shards, block_words), ["source_no", "shard"]).select(
        "source_no", "shard", "shard_size",
        F.least(F.col("blocks") * block_words, F.col("shard_size") * MAX_REPEATS).alias("words"),
    )
    return placed, quotas


def mix(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """How many words the mix takes of every document.

    Returns ``doc_id, size, source_size, target, taken, row_key``.
    """
    placed, quotas = _in_shards(documents, seed, BLOCK_WORDS)
    line = Window.partitionBy("source_no", "shard").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    laid = placed.withColumn("end", F.sum("size").over(line)).join(quotas, ["source_no", "shard"], "left")
    return laid.select("doc_id", "size", "source_size", "target", _taken().alias("taken"), "row_key")


def _taken() -> Column:
    """Whole laps over the shard, and what the last lap covers of the document."""
    laps = F.floor(F.col("words") / F.col("shard_size"))
    rest = F.col("words") - laps * F.col("shard_size")
    covered = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("end") - F.col("size"))))
    return F.coalesce(laps * F.col("size") + covered, F.lit(0)).cast("long")


def apply_mix(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """The documents as the mix takes them, all columns kept.

    Documents come whole, each as often as its shard's quota goes into the shard's words.  A seeded
    draw for each document rounds this up or down, so that long ones have the same chance as
    short ones and the words expected of a source are its target.
    """
    # Shards are apportioned by single words: a block would be more than some small shards are to give.
    placed, quotas = _in_shards(documents, seed, block_words=1)
    draw = F.pmod(F.xxhash64("row_key", F.lit(seed + 2)), F.lit(1 << 32)) / F.lit(float(1 << 32))
    copies = F.floor(F.col("words") / F.col("shard_size") + draw).cast("int")
    taken = placed.where("size > 0").join(quotas, ["source_no", "shard"]).groupBy("row_key").agg(F.max(copies).alias("times"))
    return join_decisions(documents, taken.where("times > 0"), F.col("times"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when sources are mixed by weights 1, 2, 3, repeating."""
    return mix(read_table(spark, data_dir, "documents")).drop("row_key")
