"""Quality scores of documents by boosted trees over text statistics.

The trees learn from at most ``TRAINING_ROWS`` labelled documents, drawn by a
hash of the id; every document is then scored from its whole text.

Defined results: a NULL text counts as empty and is scored like any other
text; labels that are NULL are left out; without labels of both kinds every document
gets the share of label 1.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phenospark.llm.boosting import Trees, fit
from phenospark.llm.tables import read_table

# Bounds what the driver gathers for the fit.
TRAINING_ROWS = 20_000
# Scores from here on count as good; low, so that clean documents stay.
GOOD_SCORE = 0.3
SENTENCE_END = re.compile(r"[.!?]+")
# Byte classes whose shares of a text are features.
BYTES = np.array(
    [[chr(b).isalpha() and b < 128, 65 <= b <= 90, 48 <= b <= 57, b in b" \t\n\r", b in b".,;:'\"", b > 127,
      b in b"!?", b in b"|/\\<>{}[]=_", b in b"#$%&*@^~+"] for b in range(256)],
    float,
)


def statistics(text: str | None) -> list[float]:
    """Length, repetition, word shape and character make-up of one text."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    size = max(1, len(data))
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / size
    used = shares[shares > 0]
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:]))) / max(1, n - 1)
    sentences = SENTENCE_END.split(text)
    return [
        np.log1p(len(data)),
        *(shares @ BYTES),
        float(-(used * np.log2(used)).sum()),
        len(text) / n,
        len(counts) / n,
        len(counts) / n**0.5,
        max(counts.values(), default=0) / n,
        pairs,
        len(set(lines)) / len(lines),
        len(words) / len(lines),
        len(words) / len(sentences),
        len(set(sentences)) / len(sentences),
        sum(c for w, c in counts.items() if not w[-1].isalnum()) / n,
        sum(c for w, c in counts.items() if len(w) == 1) / n,
        sum(c for w, c in counts.items() if len(w) > 20) / n,
    ]


def _table(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t) for t in texts], float)


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Trees fitted to ``labels`` (``doc_id, quality``), at most ``rows`` of them."""
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "row": list(_table(batch["text"]))})

    known = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = known.mapInPandas(gather, "doc_id long, quality int, row array<double>").toPandas().sort_values(["doc_id", "quality"])
    return fit(np.array(found["row"].tolist(), float), found["quality"].to_numpy(float))


def scorer(trees: Trees) -> Callable[[str], Column]:
    """A function of a text column that gives its quality score."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(trees.score(_table(texts)) if len(texts) else [], dtype=float)

    return scored


def in_held_out_fold(doc_id: str = "doc_id") -> Column:
    """Whether the document is of the fifth that no fit may see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def learned_quality(spark: SparkSession, data_dir: str) -> Callable[[str], Column]:
    """The scorer that learns from the labels outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(~in_held_out_fold())
    return scorer(fit_quality(read_table(spark, data_dir, "documents"), labels))


def drop_poor(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose score is good, all columns kept; NULL and empty texts are scored like any others."""
    return documents.where(learned_quality(spark, data_dir)("text") >= GOOD_SCORE)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    scored = learned_quality(spark, data_dir)
    documents = read_table(spark, data_dir, "documents").select("doc_id", scored("text").alias("score"))
    return documents.select(
        "doc_id", in_held_out_fold().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )
