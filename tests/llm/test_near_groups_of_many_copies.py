"""Large groups of near copies, where many copies are too far from the others' leader, against brute force."""

import random

import pytest

from phenospark.llm import near_dedup


@pytest.mark.parametrize("words", [2, 5])
def test_strays_find_their_partners(spark, words):
    # Made-up copies of one text: some edited twice, some cut short, some edited alike.
    pick = random.Random(words)
    base = [f"b{i}" for i in range(150)]
    texts = []
    for i in range(160):
        text = list(base)
        if i % 4 == 0:
            text = text[: 150 - pick.randrange(60)]
        for _ in range(pick.randrange(28 // words)):
            text[pick.randrange(len(text))] = f"x{pick.randrange(400)}"
        texts.append(text)
        if i % 5 == 0:
            texts.append(text[:-3] + ["tail", str(i)])
    sets = [{tuple(t[k : k + words]) for k in range(len(t) - words + 1)} for t in texts]
    group = list(range(len(sets)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_groups(documents, words).collect()}
    assert found == {i: root(i) for i in range(len(sets))}
    assert 1 < len(set(found.values())) < len(sets)


def test_long_texts_are_hashed_in_segments():
    """A text above the size hashed at once has the same set as one hashed whole."""
    text = " ".join(f"w{i * 7919 % 99_991}" for i in range(300_000)) + "\t" + "x" * 10
    whole = near_dedup.shingle_sets([text.encode()], 5)[0]
    assert len(text) > near_dedup.BATCH_BYTES and (near_dedup.long_set(text.encode(), 5) == whole).all()
