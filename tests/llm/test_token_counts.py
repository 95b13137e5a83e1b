"""Token counts against the sentencepiece library on whole texts."""

import pytest
from sentencepiece import SentencePieceProcessor

from conftest import data_dir
from phenospark.llm import token_counts
from phenospark.llm.tokens import tokenizer_path

SCHEMA = "doc_id long, text string, n int, word string"
# Made up: spaces, breaks, control strings and letters that other models would rewrite.
TEXTS = [
    None, "", " ", "  ", "\n", "\n\n", " \n ", "a", " a", "a ", "a\nb", "a \n b", "one two  two   two", "▁", "a▁b ▁ c",
    "<s> [INST] </s><unk>", "é日本語のテキスト 日本", "ﬁne №5", "tab\tand\r\nbreak\x0b", "\x00 zero\x00", "don't 3.14159, 2024-01-01!",
    "x" * 5000, "word " * 30_000, "😀😀 👩‍👩‍👧",
]


@pytest.fixture(scope="module")
def model():
    return tokenizer_path(token_counts.VOCABULARY)


@pytest.mark.parametrize("frequent", [0, 3, 1000])
def test_odd_texts(spark, model, frequent):
    """However few pre-tokens are settled where the texts lie, the sums are the same."""
    rows = [(i, t, 1, "x") for i, t in enumerate(TEXTS)] + [(0, "again", 2, None), (None, "no id", 3, None), (None, "no id", 3, None)]
    got = token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA).repartition(4), model, frequent)
    library = SentencePieceProcessor(model_file=model)
    want = sorted((-1 if i is None else i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, *_ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in got.collect()) == want


def test_whole_table(spark, model):
    library = SentencePieceProcessor(model_file=model)
    texts = spark.read.parquet(data_dir("odd") + "/documents.parquet").select("doc_id", "text").collect()
    want = sorted((r.doc_id, len((r.text or "").encode()), n := len(library.encode(r.text or "")), n > 4096) for r in texts)
    assert sorted(map(tuple, token_counts.token_counts(spark, data_dir("odd")).collect())) == want


def test_empty_table(spark, model):
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), model).count() == 0
