"""Packing documents into sequences of fixed length by large-item matching.

Tasks first encode the documents and cut those longer than a sequence.  Only
the pieces' lengths are then dealt, at random, into groups of a bounded
number of pieces, and each group is packed by itself.  Full pieces take a sequence each.
Pieces above a third of the capacity are large: at most two of them fit with
room to spare, so the largest is matched with the largest other that still fits.  Small pieces then go, longest first,
to the sequence with the least room that holds them.

Defined results: a NULL or empty text is the end id alone; repeated rows are
packed like any others; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenospark.llm.tables import read_table, row_key, stored
from phenospark.llm.tokens import WordEncoder, tokenizer_path

CAPACITY = 1024
# Pieces packed together: enough that a group leaves next to no room unused.
GROUP_PIECES = 50_000
VOCABULARY = "byte_bpe_50k.json"
PIECES = "doc_id long, row_key binary, piece int, start long, length long, ids_crc32 long"


def cut(n: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` ids: full ones, after a shorter first one if need be."""
    first = n % capacity or min(n, capacity)
    return [(0, first), *((s, capacity) for s in range(first, n, capacity))]


def pieces_of(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its length and checksum."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder.of(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(batch["doc_id"], batch["row_key"], batch["text"]):
                ids = encoder.document(text)
                for i, (start, length) in enumerate(cut(len(ids), capacity)):
                    rows.append((doc_id, key, i, start, length, zlib.crc32(ids[start : start + length].tobytes())))
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
            yield out.astype({"doc_id": "Int64"})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), "text")
    return rows.mapInPandas(encode, PIECES)


def match(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece of one group."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    large = [int(i) for i in order if 3 * lengths[i] > capacity]
    small = [int(i) for i in order if 3 * lengths[i] <= capacity]
    room: list[tuple[int, int]] = []  # (free places, sequence), sorted
    count = 0
    # Large pieces not yet placed, by length; the partner is the longest that fits.
    waiting = [(int(lengths[i]), i) for i in reversed(large)]
    while waiting:
        size, i = waiting.pop()
        sequence[i], left = count, capacity - size
        at = bisect_left(waiting, (left + 1, -1)) - 1
        if at >= 0:
            size, j = waiting.pop(at)
            sequence[j], offset[j], left = count, capacity - left, left - size
        if left:
            room.append((left, count))
        count += 1
    room.sort()
    for i in small:
        size = int(lengths[i])
        at = bisect_left(room, (size, -1))
        left, k = room.pop(at) if at < len(room) else (capacity, count)
        count += k == count
        sequence[i], offset[i] = k, capacity - left
        if left > size:
            insort(room, (left - size, k))
    return sequence, offset


def pack(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Every piece with its sequence and offset there.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset, row_key``.
    """
    pieces = stored(pieces_of(documents, tokenizer, capacity), "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("row_key", "piece"), F.lit(groups)))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], kind="stable")
        sequence, rows["offset"] = match(rows["length"].to_numpy(), capacity)
        # The group numbers its sequences apart from all others: it has no more of them than pieces.
        rows["sequence_id"] = sequence * groups + rows["group"]
        return rows.drop(columns="group")

    return dealt.groupBy("group").applyInPandas(place, f"{PIECES}, offset long, sequence_id long").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "row_key"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_path(VOCABULARY)).drop("row_key")
