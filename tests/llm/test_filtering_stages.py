"""The stages that filter documents keep every column of theirs, whatever its name."""

import pytest

from conftest import data_dir
from phenospark.llm import exact_dedup, mixing, near_dedup, quality

# Names that the stages could use for columns of their own.
OWN = "document string, row_key string, copy int, times int, kept string, size int, score string"
# Made-up texts: one alone, two near copies and two exact ones.
WORDS = " ".join(f"word{i}" for i in range(100))
TEXTS = ["alone in its group", WORDS, WORDS + " end", "said twice by now", "said twice by now", None]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "s", "d", "r", 7, 8, "k", 9, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[:1], f"doc_id long, text string, source string, {OWN}")


def test_copies_go(documents):
    for stage, ids in ((exact_dedup.drop_copies, {0, 1, 2, 3, 5}), (near_dedup.drop_near_copies, {0, 1, 3, 5})):
        kept = stage(documents)
        assert kept.schema == documents.schema and sorted(r.doc_id for r in kept.collect()) == sorted(ids)
        assert {tuple(r)[3:] for r in kept.collect()} == {("d", "r", 7, 8, "k", 9, "x")}
        assert stage(documents.limit(0)).count() == 0


def test_mixed_documents_stay_whole(documents):
    mixed = mixing.apply_mix(documents)
    assert mixed.schema == documents.schema and {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in documents.collect()}
    assert mixing.apply_mix(documents.limit(0)).count() == 0


def test_poor_documents_go(spark):
    """Most good documents stay, most poor ones go, and none changes."""
    folder = data_dir("sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "'own' AS quality_score")
    kept = quality.drop_poor(spark, documents, folder)
    assert kept.schema == documents.schema and {r.quality_score for r in kept.collect()} == {"own"}
    ids = {r.doc_id for r in kept.collect()}
    marks = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    good, poor = ({i for i, q in marks.items() if q == label} for label in (1, 0))
    assert len(good & ids) > 0.9 * len(good) and len(poor & ids) < 0.5 * len(poor)
    assert quality.drop_poor(spark, documents.limit(0), folder).count() == 0


def test_targets_of_very_many_sources():
    sizes = [1 + i % 97 for i in range(100_000)]
    targets = mixing.source_targets(sizes)
    assert sum(targets) == pytest.approx(sum(sizes)) and all(t <= 3 * n for t, n in zip(targets, sizes))
