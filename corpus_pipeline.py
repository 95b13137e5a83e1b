"""Prepares ``documents`` for training: filter, deduplicate, mix and pack.

Each stage takes what the one before kept, as written to and read back from
the folder that the cluster shares.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phenospark.llm.exact_dedup import drop_copies
from phenospark.llm.mixing import apply_mix
from phenospark.llm.near_dedup import drop_near_copies
from phenospark.llm.packing import VOCABULARY, pack
from phenospark.llm.quality import drop_poor
from phenospark.llm.tables import read_table, stored
from phenospark.llm.tokens import tokenizer_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_poor(spark, docs, sf_dir)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_copies(docs)


def keep_unlike(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates: four fifths of their five-word shingles shared."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its target weight asks."""
    return apply_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all token ids in sequences of 1024: one row per piece of a document."""
    return pack(docs, tokenizer_path(VOCABULARY)).drop("row_key")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("near dedup", keep_unlike),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
