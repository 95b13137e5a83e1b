"""The filter audit against filters applied one document at a time."""

import re
from itertools import permutations

from conftest import data_dir
from phenospark.llm import filter_audit

DOCUMENTS = "doc_id long, text string, source string, mask int, part string"
LABELS = "doc_id long, quality int, toxic int, part string"
METRICS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def by_brute_force(documents, labels):
    """(part, order, step) -> metrics; documents are (doc_id, text, source)."""
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    smallest = {}
    for i, text, _ in documents:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    parts = {}
    for i, text, source in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and smallest[text] < i,
        }
        parts.setdefault(source or "", []).append((i, {f for f, failed in fails.items() if failed}))
    found, removed_in_all = {}, {}
    for part, rows in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [i for i, fails in left if letter in fails]
                left = [r for r in left if letter not in r[1]]
                failing = sum(letter in fails for _, fails in rows)
                alone = sum(fails == {letter} for _, fails in rows)
                found[part, order, step] = [
                    len(left), len(gone), failing - len(gone), alone, sum(i in good for i in gone), sum(i in toxic for i in gone)
                ]
                removed_in_all[part, letter] = removed_in_all.get((part, letter), 0) + len(gone)
    return {k: (*v, removed_in_all[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def metrics(audited):
    return {(r.part, r.filter_order, r.step): tuple(r[m] for m in METRICS) for r in audited.collect()}


def test_odd_rows(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    documents = [
        (1, plain, "a"), (2, plain, "b"), (2, plain, "a"), (1, plain, None), (None, plain, "a"), (3, None, "a"), (4, "", ""),
        (5, "x " * 100, "a"), (6, "ABC " * 60, "a"), (7, plain + " #", "b"), (8, plain + "\n" * 5, "b"), (9, "é" * 3000, None),
    ]
    labels = [(1, 1, 0), (2, 1, 1), (2, 0, None), (3, None, None), (5, 0, 1), (None, 1, 1), (77, 1, 1)]
    cells = filter_audit.mask_cells(
        spark.createDataFrame([(*d, 1, "x") for d in documents], DOCUMENTS).repartition(3),
        spark.createDataFrame([(*x, "y") for x in labels], LABELS),
    )
    got = metrics(filter_audit.audit(cells))
    want = by_brute_force(documents, [x for x in labels if x[0] is not None])
    assert len(got) == 3 * 120 * 5 and got == want


def test_whole_table(spark):
    read = lambda name: spark.read.parquet(f"{data_dir('odd')}/{name}.parquet")
    documents = [tuple(r) for r in read("documents").select("doc_id", "text", "source").collect()]
    labels = [tuple(r) for r in read("labels").select("doc_id", "quality", "toxic").collect()]
    assert metrics(filter_audit.filter_audit(spark, data_dir("odd"))) == by_brute_force(documents, labels)


def test_empty_tables(spark):
    cells = filter_audit.mask_cells(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS))
    assert filter_audit.audit(cells).count() == 0
