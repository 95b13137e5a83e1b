"""Texts that share common word pairs but are not near copies of each other."""

import random

from phenospark.llm import near_dedup


def test_unlike_texts_are_not_compared_in_full(spark, monkeypatch):
    # Made-up texts over twelve words, so that every pair of words stands in many of them.
    # The last text copies the fourth but for one word.
    pick = random.Random(3)
    texts = [[f"w{pick.randrange(12)}" for _ in range(60)] for _ in range(80)]
    texts.append(texts[3][:-1] + ["end"])
    compared = []

    def counted(pairs, sets):
        compared.append(pairs.count())
        return compare(pairs, sets)

    compare = near_dedup.compare
    monkeypatch.setattr(near_dedup, "compare", counted)
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_groups(documents, 2).collect()}
    assert found == {i: 3 if i == 80 else i for i in range(81)}
    assert sum(compared) < len(texts)


def test_later_comparisons_take_only_the_sets_they_need(spark, monkeypatch):
    # Made-up texts: the last two copy each other but for one word and share no words with the rest,
    # of which one copies the fourth. The first pair is found in a list of two, the second in longer lists.
    pick = random.Random(3)
    texts = [[f"w{pick.randrange(12)}" for _ in range(60)] for _ in range(80)]
    texts.append(texts[3][:-1] + ["end"])
    texts += [[f"v{i}" for i in range(60)], [f"v{i}" for i in range(59)] + ["end"]]
    unneeded = []

    def counted(pairs, sets):
        unneeded.append(sets.join(near_dedup._members(pairs), "id", "left_anti").count())
        return compare(pairs, sets)

    compare = near_dedup.compare
    monkeypatch.setattr(near_dedup, "compare", counted)
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_groups(documents, 2).collect()}
    assert found == {i: {80: 3, 82: 81}.get(i, i) for i in range(83)}
    assert len(unneeded) > 1 and not any(unneeded)
