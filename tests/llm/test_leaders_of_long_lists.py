"""The set that all others of a long list are compared with: an odd one would make every difference large."""

import random

from pyspark.sql import functions as F

from phenospark.llm import near_dedup


def test_an_odd_set_does_not_lead_a_long_list(spark):
    # Two lists of 140 sets. In each, the set that the hash puts first is far longer than the others and has no links.
    # No sets of list 0 are linked, and one of them is the smallest; in list 1 all but the odd one are linked to one hub.
    ids = spark.range(280).withColumn("value", F.floor(F.col("id") / 140))
    ranked = [r["id"] for r in ids.orderBy(F.xxhash64("id", F.lit(0))).collect()]
    unlike, alike = [i for i in ranked if i < 140], [i for i in ranked if i >= 140]
    sizes = dict.fromkeys(ranked, 50) | {unlike[0]: 100_000, alike[0]: 100_000, unlike[70]: 40}
    lists = spark.createDataFrame([(i // 140, i, n) for i, n in sizes.items()], "value long, id long, n long")
    hub = alike[70]
    linked = [(i, hub, 138 if i == hub else 1) for i in alike[1:]]
    components = spark.createDataFrame(linked, "id long, component long, links long")
    found = near_dedup.open_lists(lists, components).select("value", "lead").distinct().collect()
    assert {r["value"]: r["lead"] for r in found} == {0: unlike[70], 1: hub}


def test_groups_found_around_leaders_equal_brute_force(spark, monkeypatch):
    # Made-up copies of one text, some cut short and some edited alike; every list counts as a long one.
    monkeypatch.setattr(near_dedup, "SHORT_LIST", 2)
    pick = random.Random(11)
    texts = []
    for i in range(150):
        text = [f"b{k}" for k in range(120 - pick.randrange(50) * (i % 3 == 0))]
        for _ in range(pick.randrange(12)):
            text[pick.randrange(len(text))] = f"x{pick.randrange(60)}"
        texts.append(text)
    sets = [set(zip(t, t[1:])) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_groups(documents, 2).collect()}
    assert found == dict(enumerate(group))
    assert 1 < len(set(group)) < len(sets)
