"""Removing repeated passages by grouping equal windows of text in three passes.

A window is ``DEPTH`` bytes, the length from which a repeat counts.  Windows are
grouped by hashes of ever more of their bytes, not sorted.  After each pass only
groups that still hold different members go on; the groups left
after ``DEPTH`` bytes are exactly the repeated windows.  Windows that lie side
by side move as one run as long as their keys allow, which keeps the passes small.

1. Every window is filed under its anchor, the ``GRAM``-byte string in it with
   the smallest hash.  Equal windows have equal anchors at equal places.
2. Runs that are still open are cut into blocks of ``BLOCK`` windows, filed
   under the bytes that all windows of a block share.
3. Blocks that are still open are compared window by window, by all ``DEPTH`` bytes.

In the first two passes a key that occurs once settles its windows as unique.
Where a key always stands in the same surroundings, its first run stays and the
others are repeats as a whole.  Only keys in different surroundings stay open.

Tasks drop all but the first of their own equal members before each shuffle,
so a passage in very many documents sends one row a task at most.

Defined results: a NULL text is empty and has nothing to remove; a NULL
``doc_id`` sorts last; rows that share a ``doc_id`` are documents of their own, in the
order of their texts' hashes, so of equal rows one stays whole.
Two hashes, 96 bits at least, stand for the bytes compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenospark.llm.hashing import SpanHashes, mixed
from phenospark.llm.tables import read_table, stored

DEPTH = 100
GRAM = 24
BLOCK = 8
# Windows hashed at once and rows held before a task sends them on; both bound its memory.
SEGMENT = 1 << 20
HELD_ROWS = 2_000_000

REPEAT, ANCHOR, SURROUNDED, EXTRA = range(4)


def _anchored_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor hash, hash of all covered bytes, start, shape.

    The shape holds the number of windows and the anchor's distance from the start.

    ``ends`` are the ends of the documents that ``data`` strings together.
    """
    n = len(data) - DEPTH + 1
    if n <= 0:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    hashes = SpanHashes(data)
    at = np.arange(len(data) - GRAM + 1)
    best, place = hashes.of(at, at + GRAM), at.astype(np.int32)
    grams, width, covered = best, DEPTH - GRAM + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        right = best[step:] < best[:-step]
        place = np.where(right, place[step:], place[:-step])
        best = np.where(right, best[step:], best[:-step])
        covered += step
    valid = np.ones(n, bool)
    for end in ends[:-1]:
        valid[max(0, end - DEPTH + 1) : end] = False
    starts = np.flatnonzero(valid)
    if not len(starts):
        return _anchored_runs(data[:0], ends)
    place = place[starts]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 0) | (np.diff(starts) != 1)]))
    count = np.diff(np.append(first, len(starts)))
    start, anchor = starts[first], place[first]
    whole = hashes.of(start, start + count + DEPTH - 1)
    distance = anchor - start
    return grams[anchor], mixed(whole + distance.astype(np.uint64)), start, count * 128 + distance


def _segments(doc_ids: pd.Series, texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts strung together, very long ones in overlapping parts: bytes, ends, document ids, offsets in the document."""
    parts, ids, offsets, size = [], [], [], 0
    for doc_id, text in zip(doc_ids, texts):
        data = (text or "").encode("utf-8", "replace")
        for at in range(0, max(1, len(data) - DEPTH + 1), SEGMENT):
            parts.append(data[at : at + SEGMENT + DEPTH - 1])
            ids.append(doc_id)
            offsets.append(at)
            size += len(parts[-1])
            if size >= SEGMENT:
                yield np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]), np.array(ids), np.array(offsets)
                parts, ids, offsets, size = [], [], [], 0
    if size:
        yield np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]), np.array(ids), np.array(offsets)


def _locate(start: np.ndarray, ends: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document id and place in the document of positions in a segment."""
    part = np.searchsorted(ends, start, side="right")
    begins = np.concatenate([[0], ends[:-1]])
    return ids[part], start - begins[part] + offsets[part]


def merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each document, touching ones made one."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    new_doc = np.concatenate([[True], doc[1:] != doc[:-1]])
    # A running maximum per document: lift each document's ends above those before it.
    lift = np.cumsum(new_doc) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + lift)
    first = np.flatnonzero(np.concatenate([[True], start[1:] + lift[1:] > reach[:-1]]))
    last = np.append(first[1:], len(doc)) - 1
    return doc[first], start[first], (reach - lift)[last]


def _as_long(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64) if x.dtype == np.uint64 else x.astype(np.int64)


ROWS = "kind byte, key long, whole long, doc long, start long, shape long"


def _frame(kind: np.ndarray, key: np.ndarray, whole: np.ndarray, doc: np.ndarray, start: np.ndarray, shape: np.ndarray) -> pd.DataFrame:
    columns = {"key": key, "whole": whole, "doc": doc, "start": start, "shape": shape}
    return pd.DataFrame({"kind": kind.astype(np.int8), **{c: _as_long(v) for c, v in columns.items()}})


def _repeats(doc: np.ndarray, start: np.ndarray, windows: np.ndarray) -> pd.DataFrame:
    """Spans to remove: their length is the shape, and the key spreads them."""
    doc, start, end = merged(doc, start, start + windows + DEPTH - 1)
    nothing = np.zeros(len(doc), np.int64)
    return _frame(nothing + REPEAT, mixed(doc.astype(np.uint64) + start.astype(np.uint64)), nothing, doc, start, end - start)


def _settle(rows: list[tuple[np.ndarray, ...]]) -> Iterator[pd.DataFrame]:
    """Send a task's runs on: repeats within the task as spans, one row per key, and further surroundings of it.

    ``rows`` are parts of the columns key, whole, doc, start, shape and maybe ``parts``.
    """
    if not any(len(row[0]) for row in rows):
        return
    key, whole, doc, start, shape, *parts = (np.concatenate(c) for c in zip(*rows))
    order = np.lexsort((start, doc, whole, key))
    key, whole, doc, start, shape = key[order], whole[order], doc[order], start[order], shape[order]
    new_key = np.concatenate([[True], key[1:] != key[:-1]])
    new = new_key | np.concatenate([[True], whole[1:] != whole[:-1]])
    repeats = _repeats(doc[~new], start[~new], shape[~new] >> 7)
    yield repeats.assign(parts=None) if parts else repeats
    several = np.bincount(np.cumsum(new_key) - 1, new) > 1
    kind = np.where(new_key, np.where(several[np.cumsum(new_key) - 1], SURROUNDED, ANCHOR), EXTRA)
    filed = np.where(new_key, key, mixed(whole))
    out = _frame(kind[new], filed[new], whole[new], doc[new], start[new], shape[new])
    yield out.assign(parts=parts[0][order][new]) if parts else out


def _held(rows: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pd.DataFrame]:
    """Settle rows in lots of a bounded size."""
    lot, size = [], 0
    for row in rows:
        lot.append(row)
        size += len(row[0])
        if size >= HELD_ROWS:
            yield from _settle(lot)
            lot, size = [], 0
    yield from _settle(lot)


def numbered(documents: DataFrame) -> DataFrame:
    """``doc_id, text, doc``: ``doc`` tells rows apart and grows in the order in which passages count as earlier.

    It is the id itself where every row has one of its own.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if rows.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return rows.withColumn("doc", F.col("doc_id"))
    # Equal rows are parted by where they lie, so that very many of them spread over tasks.
    rows = rows.withColumns({"hash": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    order = [F.col("doc_id").asc_nulls_last(), "hash", "row"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.select("doc_id", "text", F.monotonically_increasing_id().alias("doc")), "numbered-documents")


def anchored(documents: DataFrame) -> DataFrame:
    """First pass: every run of windows of the numbered ``documents`` under its anchor."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for data, ends, ids, offsets in _segments(batch["doc"], batch["text"]):
                key, whole, start, shape = _anchored_runs(data, ends)
                yield key, whole, *_locate(start, ends, ids, offsets), shape

    return documents.select("doc", "text").mapInPandas(lambda batches: _held(runs(batches)), ROWS)


def _blocks(data: np.ndarray, doc: int, start: np.ndarray, shape: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of one document as blocks, which lie at fixed distances from the anchor."""
    count, anchor = shape >> 7, start + (shape & 127)
    run = np.repeat(np.arange(len(start)), count)
    window = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + start[run]
    place = (window - anchor[run]) // BLOCK
    first = np.flatnonzero(np.concatenate([[True], (np.diff(run) != 0) | (np.diff(place) != 0)]))
    n = np.diff(np.append(first, len(run)))
    begin = anchor[run[first]] + place[first] * BLOCK
    low = int(start.min())
    hashes = SpanHashes(data[low : int(window.max()) + DEPTH])
    key = hashes.of(begin + BLOCK - 1 - low, begin + DEPTH - low)
    at = window[first]
    whole = mixed(hashes.of(at - low, at - low + n + DEPTH - 1) + (at - begin).astype(np.uint64))
    each = hashes.of(window - low, window - low + DEPTH).astype("<u4")
    parts = np.empty(len(first), object)
    parts[:] = [key[i : i + 1].tobytes() + each[a : a + m].tobytes() for i, (a, m) in enumerate(zip(first, n))]
    return key, whole, np.full(len(first), doc), at, n * 128 + (at - begin), parts


def blocks_of(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Second pass: the ``runs`` (``doc, start, shape``) as blocks, with ``parts``, the hashes of their windows."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc, text, listed in zip(batch["doc"], batch["text"], batch["runs"]):
                data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
                start = np.array([r["start"] for r in listed], np.int64)
                shape = np.array([r["shape"] for r in listed], np.int64)
                for part in np.unique(start // SEGMENT):
                    own = start // SEGMENT == part
                    yield _blocks(data, doc, start[own], shape[own])

    listed = runs.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "shape"))).alias("runs"))
    texts = documents.select("doc", "text").join(listed, "doc")
    return texts.mapInPandas(lambda batches: _held(blocks(batches)), f"{ROWS}, parts binary")


def windows_of(blocks: DataFrame) -> DataFrame:
    """Last pass: the single windows of the ``blocks`` (``doc, start, shape, parts``)."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            if len(batch):
                count = batch["shape"].to_numpy() >> 7
                row = np.repeat(np.arange(len(batch)), count)
                within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                shared = np.frombuffer(b"".join(p[:8] for p in batch["parts"]), "<u8")[row]
                own = np.frombuffer(b"".join(p[8:] for p in batch["parts"]), "<u4").astype(np.uint64)
                place = (batch["shape"].to_numpy() & 127)[row] + within
                key, whole = mixed(shared + own), mixed(shared ^ (own << np.uint64(8)) ^ place.astype(np.uint64))
                yield mixed(key ^ whole), whole, batch["doc"].to_numpy()[row], batch["start"].to_numpy()[row] + within, np.full(len(row), 128)

    return blocks.mapInPandas(lambda batches: _held(windows(batches)), ROWS)


def _first(*key: str) -> Column:
    return F.min(F.struct("doc", "start")).over(Window.partitionBy(*key)) == F.struct("doc", "start")


def _sorted_out(rows: DataFrame, name: str, *carried: str) -> tuple[DataFrame, DataFrame]:
    """One pass: the repeats it finds (``doc, start, n``) and the first runs that stay open."""
    same = Window.partitionBy("key")
    differ = (F.min("whole").over(same) != F.max("whole").over(same)) | (F.max("kind").over(same) >= SURROUNDED)
    rows = rows.withColumns({"differ": differ, "first": _first("key")})
    is_open = (F.col("kind") != REPEAT) & F.col("differ")
    rows = rows.where((F.col("kind") == REPEAT) | F.col("differ") | ~F.col("first"))
    rows = stored(rows.select("kind", "whole", "doc", "start", "shape", *carried, is_open.alias("open")), name)
    runs = rows.where("open").withColumn("first", _first("whole"))
    runs = stored(runs.select("kind", "doc", "start", "shape", *carried, "first"), f"{name}-open")
    n = F.when(F.col("kind") == REPEAT, F.col("shape")).otherwise(F.shiftright("shape", 7) + DEPTH - 1)
    repeats = rows.where("not open").unionByName(runs.where("not first"), allowMissingColumns=True)
    return repeats.select("doc", "start", n.alias("n")), runs.where("first")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Spans ``doc, start, n`` (bytes) of the numbered ``documents`` covered by windows that also start earlier."""
    by_anchor, runs = _sorted_out(anchored(documents), "anchored-runs")
    by_block, blocks = _sorted_out(blocks_of(documents, runs), "blocks", "parts")
    by_window, _ = _sorted_out(windows_of(blocks), "windows")
    return by_anchor.unionByName(by_block).unionByName(by_window)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every document without its repeated passages.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining bytes).
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data = (text or "").encode("utf-8", "replace")
                spans = [] if spans is None else spans
                start = np.array([s["start"] for s in spans], np.int64)
                end = np.minimum(start + np.array([s["n"] for s in spans], np.int64), len(data))
                _, start, end = merged(np.zeros(len(start), np.int64), start, end)
                kept = b"".join(data[a:b] for a, b in zip([0, *end], [*start, len(data)]))
                rows.append((len(data), len(data) - len(kept), len(start), kept))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            yield pd.concat([batch[["doc_id"]].astype("Int64").reset_index(drop=True), out], axis=1)

    documents = numbered(documents)
    spans = repeated_spans(documents).groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    joined = documents.join(spans, "doc", "left").select("doc_id", "text", "spans")
    return joined.mapInPandas(build, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document when passages of 100 bytes that came before are removed."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
