"""Rows without an id of their own in repeat removal, and the ids that packing and token files hold."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from conftest import data_dir
from phenospark.llm import packing, repeats, token_files
from phenospark.llm.tokens import tokenizer_path


@pytest.mark.parametrize("partitions", [1, 5])
def test_rows_that_share_an_id_are_documents_of_their_own(spark, partitions):
    """Made-up rows with NULL and repeated ids, and equal rows, against single windows in the stated order."""
    shared, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    texts = [(5, shared), (5, shared), (5, f"x {other}"), (None, f"{other} y"), (None, shared), (None, None), (7, f"{shared} z")]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(partitions)
    ordered = table.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")).collect()
    seen, want = set(), []
    for row in ordered:
        data = (row.text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        want.append((str(row.doc_id), len(data), np.frombuffer(data, np.uint8)[~gone].tobytes()))
    got = [(str(r.doc_id), r.n_bytes, bytes(r.kept)) for r in repeats.remove_repeats(table).collect()]
    assert sorted(got) == sorted(want)


def _encoded(spark, vocabulary):
    """Ids of each whole text by the tokenizers library, with the end id."""
    tokenizer = Tokenizer.from_file(tokenizer_path(vocabulary))
    tokenizer.encode_special_tokens = True
    rows = spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet")).select("doc_id", "text").collect()
    return {r.doc_id: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4") for r in rows}


def test_packed_ids(spark):
    """Every piece's checksum, and no more sequences than the tokens fill but for a hundredth."""
    ids, capacity = _encoded(spark, packing.VOCABULARY), packing.CAPACITY
    pieces = packing.packed_sequences(spark, data_dir("odd")).collect()
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    assert all(p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes()) for p in pieces)
    assert len({p.sequence_id for p in pieces}) <= 1.01 * sum(map(len, ids.values())) / capacity + 1


def test_token_files_hold_all_documents_in_order(spark):
    start, want = 0, []
    for doc_id, ids in sorted(_encoded(spark, token_files.VOCABULARY).items()):
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_index(spark, data_dir("odd")).collect())) == want
