"""Token counts of whole texts by a sentencepiece model, without their ids.

No piece of the model joins a character to a space or line break after it, so
a text's count is the sum over its pre-tokens: runs of spaces with the word
after them, and line breaks.  A corpus repeats its words, so each distinct pre-token
is counted once:

1. One pass over the texts gathers the distinct pre-tokens, and tasks count
   the pieces of each.
2. The most frequent short ones, ``FREQUENT`` at most, go to every task of a
   second pass, which settles them where the texts lie.
3. What is left of each document's pre-token frequencies is joined to the
   counts and summed per document.

Defined results: a NULL text counts as empty, and an empty text has no tokens;
rows that repeat an id are counted one by one; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenospark.llm.tables import read_table, stored
from phenospark.llm.tokens import tokenizer_path

VOCABULARY = "piece_bpe_32k.model"
LIMIT = 4096
# Bounds of the table that every task holds: pre-tokens, and characters of each.
FREQUENT, SHORT = 200_000, 32
# Distinct pre-tokens that a task gathers before it hands them on.
GATHERED = 500_000
# The model writes a space as this character and takes the character itself for a space.
SPACE = "▁"
PRETOKEN = re.compile(f"[ {SPACE}]+[^ {SPACE}\n]*|\n|[^ {SPACE}\n]+")


def pretokens(text: str | None) -> list[str]:
    """The pre-tokens of the text, with the space that the model puts before it."""
    return PRETOKEN.findall(" " + text) if text else []


class PieceCounter:
    """Counts the pieces of pre-tokens."""

    _open: dict[str, PieceCounter] = {}

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        joining = re.compile(f"[^{SPACE}]{SPACE}|.\n|\n.", re.DOTALL)
        # Characters that other models would change, drop or join.
        sample = " ﬁ  a "
        kept = "".join(self.model.encode(sample, out_type=str)) == SPACE + sample.replace(" ", SPACE)
        if not kept or any(map(joining.search, pieces)):
            raise ValueError(f"{path} changes texts or joins words, so counts of words do not add up")

    @classmethod
    def of(cls, path: str) -> PieceCounter:
        """The worker's counter for this file."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def count(self, words: list[str]) -> list[int]:
        """Pieces of each pre-token; the line break before it keeps it apart from the start of the text."""
        return [len(ids) - 2 for ids in self.model.encode(["\n" + w for w in words], num_threads=1)]


def counted_pretokens(documents: DataFrame, model: str) -> DataFrame:
    """``word, n, pieces`` for every distinct pre-token: its occurrences and its piece count."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(pretokens(text))
                if len(found) > GATHERED:
                    yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                    found.clear()
        yield pd.DataFrame({"word": list(found), "n": list(found.values())}).astype({"word": object, "n": "int64"})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(pieces=PieceCounter.of(model).count(batch["word"].tolist()))

    words = documents.select("text").mapInPandas(gather, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return stored(words.mapInPandas(count, "word string, n long, pieces int"), "pretokens")


def most_frequent(counts: DataFrame, most: int) -> dict[str, int]:
    """Piece counts of the most frequent short pre-tokens, at most ``most`` of them.

    Pre-tokens are ranked by the order of magnitude of their occurrences, so
    that no more than the wanted ones and one number for each rank leave the tasks.
    """
    short = counts.where(F.length("word") <= SHORT).withColumn("rank", F.floor(F.log2("n") * 16))
    ranks = sorted(short.groupBy("rank").count().collect(), reverse=True)
    within = [r["rank"] for r, total in zip(ranks, accumulate(r["count"] for r in ranks)) if total <= most]
    if not within:
        return {}
    top = short.where(F.col("rank") >= within[-1]).select("word", "pieces").toPandas()
    return dict(zip(top["word"], top["pieces"].tolist()))


def rest_of_frequencies(documents: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """Each document's tokens in ``frequent`` pre-tokens, and how often it holds each other one.

    Returns ``row, doc_id, n_bytes, n, word``: one row with a NULL ``word`` and the
    tokens settled for each document, and one with its ``n`` occurrences for each other pre-token.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces_of = frequent.get
        for batch in batches:
            settled, rows, words, times = [], [], [], []
            for row, text in zip(batch["row"], batch["text"]):
                tokens = 0
                for word, n in Counter(pretokens(text)).items():
                    pieces = pieces_of(word)
                    if pieces is None:
                        rows.append(row)
                        words.append(word)
                        times.append(n)
                    else:
                        tokens += n * pieces
                settled.append(tokens)
            yield batch[["row", "doc_id", "n_bytes"]].assign(n=settled, word=None).astype({"doc_id": "Int64"})
            rest = pd.DataFrame({"row": rows, "n": times, "word": words}).astype({"row": "int64", "n": "int64", "word": object})
            yield rest.assign(doc_id=pd.NA, n_bytes=pd.NA).astype({"doc_id": "Int64", "n_bytes": "Int64"})

    texts = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "text",
    )
    return stored(texts.mapInPandas(split, "row long, doc_id long, n_bytes long, n long, word string"), "pretoken-frequencies")


def count_tokens(documents: DataFrame, model: str, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``documents`` (``doc_id, text``)."""
    counts = counted_pretokens(documents, model)
    parts = rest_of_frequencies(documents, most_frequent(counts, frequent))
    none = F.lit(None).cast("long")
    rest = parts.where("word is not null").join(counts.select("word", "pieces"), "word")
    rest = rest.select("row", none.alias("doc_id"), none.alias("n_bytes"), (F.col("n") * F.col("pieces")).alias("n"))
    settled = parts.where("word is null").drop("word")
    return settled.unionByName(rest).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens")
    ).drop("row")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's context of ``LIMIT``."""
    counted = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path(VOCABULARY))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
