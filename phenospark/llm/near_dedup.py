"""Near-duplicate groups from bottom-k sketches of one hash function.

A document is the set of its word shingles; documents of equal sets are one
node.  Of each set the ``SKETCH`` smallest hash values are retained.

1. Inverted lists: each set is listed under its rarest retained values, as
   many as any set of sufficient similarity must share one of.  Values that
   only one set retains are never listed.
2. Overlaps: in each list, however long, every set is compared with a few leaders only.
   Lists that this leaves in several groups are searched for links between
   these.  In short ones, sets with similar marks of their retained values are
   paired.  In long ones, the sets outside the main group are paired by how
   they depart from the list's leader, so no long list is expanded into all its pairs.
3. The union sketch of a pair estimates its similarity; pairs far below the
   threshold go.
4. Exact Jaccard on the full sets of shingles decides.

Links are the edges of the groups; of each group the smallest ``doc_id`` stays.
With ``SKETCH`` = 64 a pair right at 0.8 fails to share a listed value with a
chance of about one in five million; more similar pairs far less often.

Defined results: texts without words have an empty set and no group; a text
with fewer words than a shingle is one shingle; a NULL ``doc_id`` sorts last.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenospark.llm.components import connected
from phenospark.llm.hashing import SpanHashes, mixed
from phenospark.llm.tables import join_decisions, read_table, row_key, stored

SKETCH = 64
# Retained values that two sets at the threshold share, but for a chance of about 2e-7.
SHARED = 33
PERCENT = 80
LEADERS = 3
# Lists up to this length are searched pair by pair, which bounds the pairs looked at for each set.
SHORT_LIST = 128
# Longs of 64 bits in which a set marks its retained values.
MARKS = 8
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SPACE = re.compile(rb"[\x09-\x0D ]")
BATCH_BYTES = 1 << 20
# Places of the filter that spares texts a shuffle; it never has more than one row for 64 of them.
FILTER_PLACES = 1 << 26


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` starts, and its hash."""
    buffer = np.frombuffer(data, np.uint8)
    change = np.flatnonzero(np.diff(np.concatenate([[True], SPACES[buffer], [True]]).astype(np.int8)))
    starts, stops = change[::2], change[1::2]
    return starts, SpanHashes(buffer).of(starts, stops)


def shingles(own: np.ndarray, words: int) -> np.ndarray:
    """The sorted hashes of the distinct shingles of a text with these word hashes."""
    n = min(words, len(own))
    joined = own[: len(own) - n + 1].copy() if n else own
    for i in range(1, n):
        joined = mixed(joined * np.uint64(3) + own[i : len(own) - n + 1 + i])
    return np.unique(joined)


def shingle_sets(data: list[bytes], words: int) -> list[np.ndarray]:
    """The shingles of each text."""
    starts, hashes = word_hashes(b" ".join(data))
    ends = np.cumsum([len(d) + 1 for d in data])
    bounds = np.searchsorted(starts, np.concatenate([[0], ends]))
    return [shingles(hashes[a:b], words) for a, b in zip(bounds, bounds[1:])]


def long_set(data: bytes, words: int) -> np.ndarray:
    """The shingles of one long text, hashed a segment of whole words at a time."""
    parts, start = [], 0
    while start < len(data):
        space = SPACE.search(data, start + BATCH_BYTES)
        end = space.end() if space else len(data)
        parts.append(word_hashes(data[start:end])[1])
        start = end
    return shingles(np.concatenate(parts), words)


def _in_blocks(texts: pd.Series, words: int) -> Iterator[np.ndarray]:
    """Sets of all texts; what is hashed at once bounds the memory, however long a text is."""
    block, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace").lower()
        if block and size + len(data) > BATCH_BYTES:
            yield from shingle_sets(block, words)
            block, size = [], 0
        if len(data) > BATCH_BYTES:
            yield long_set(data, words)
        else:
            block.append(data)
            size += len(data)
    if block:
        yield from shingle_sets(block, words)


def marks_of(retained: np.ndarray) -> np.ndarray:
    """One bit for each retained value; sets differ in at least as many values as their marks do in bits."""
    bits = np.zeros(64 * MARKS, bool)
    bits[retained % np.uint64(64 * MARKS)] = True
    return np.packbits(bits).view(np.int64)


def sketches(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id, row_key, n_shingles, set_key, sketch, marks`` for every document."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n, keys, lows, marks = [], [], [], []
            for s in _in_blocks(batch["text"], words):
                n.append(len(s))
                keys.append(np.array([s.sum(), mixed(s + np.uint64(1)).sum()], np.uint64).tobytes())
                lows.append(s[:SKETCH].view(np.int64))
                marks.append(marks_of(s[:SKETCH]))
            out = batch[["doc_id", "row_key"]].assign(n_shingles=n, set_key=keys, sketch=lows, marks=marks)
            yield out.astype({"doc_id": "Int64"})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), "text")
    schema = "doc_id long, row_key binary, n_shingles long, set_key binary, sketch array<long>, marks array<long>"
    return rows.mapInPandas(build, schema)


def _marked_places(key: str) -> tuple[Column, Column]:
    """The row of the filter, and the bit in it, that a key marks."""
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_PLACES))
    return F.shiftright(place, 6), F.expr("shiftleft(1L, CAST(pmod(xxhash64({}), 64) AS INT))".format(key))


def texts_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id, text`` of the documents whose ``row_key`` is in ``wanted`` (``id, row_key``).

    A filter of fixed size goes to every task first, so that few other texts are shuffled for the join.
    """
    row, bit = _marked_places("row_key")
    places = wanted.groupBy(row.alias("place")).agg(F.bit_or(bit).alias("bits"))
    texts = documents.select(row_key().alias("row_key"), "text").withColumns({"place": row, "bit": bit})
    likely_wanted = texts.join(F.broadcast(places), "place").where(F.col("bits").bitwiseAND(F.col("bit")) != 0)
    return likely_wanted.select("row_key", "text").join(wanted, "row_key").select("id", "text")


def full_sets(documents: DataFrame, nodes: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``id, shingles`` of the nodes in ``ids``, from the texts that stand for them.

    A text that is there twice gives equal rows.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [s.view(np.int64) for s in _in_blocks(batch["text"], words)]
            yield pd.DataFrame({"id": batch["id"], "shingles": sets})

    wanted = stored(nodes.join(ids, "id").select("id", F.col("first.row_key").alias("row_key")), "wanted-sets")
    return stored(texts_of(documents, wanted).mapInPandas(build, "id long, shingles array<long>"), "full-sets")


def _least_shared(n: str, percent: int) -> Column:
    """Retained values that a set of ``n`` shingles shares with any that is similar enough."""
    # Sets whose partners are all retained whole share the most.
    return F.when(F.col(n) <= SKETCH * percent // 100, F.ceil(F.col(n) * percent / 100)).otherwise(SHARED)


def listed_values(nodes: DataFrame, percent: int) -> DataFrame:
    """``value, id, n`` for the rarest retained values of each set, without those of one set only."""
    retained = nodes.select("id", "n", F.explode("sketch").alias("value"))
    spread = retained.groupBy("value").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    found = retained.join(spread, "value")
    own = Window.partitionBy("id")
    ranked = found.withColumns({
        "lists": F.count(F.lit(1)).over(own) - _least_shared("n", percent) + 1,
        "rank": F.row_number().over(own.orderBy("sets", "value")),
    })
    return ranked.where("rank <= lists").select("value", "id", "n")


def _close_in_size(a: str, b: str, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _leader_order(turn: int) -> Column:
    return F.struct(F.xxhash64("id", F.lit(turn)).alias("order"), "id")


def leader_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Every listed set with the leaders of its list."""
    leaders = lists.groupBy("value").agg(
        F.array(*[
            F.min_by(F.struct("id", "n"), _leader_order(i)) for i in range(LEADERS)
        ]).alias("leaders"),
        F.count(F.lit(1)).alias("sets"),
    )
    pairs = lists.join(leaders.where("sets > 1"), "value").select(F.col("id").alias("a"), "n", F.explode("leaders").alias("l"))
    pairs = pairs.select("a", "n", F.col("l.id").alias("b"), F.col("l.n").alias("m"))
    return _distinct_pairs(pairs.where(_close_in_size("n", "m", percent)))


def _within_reach(distance: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles that differ in ``distance`` of them reach the threshold."""
    return distance * (100 + percent) <= (n + m) * (100 - percent)


def departures(compared: DataFrame, members: DataFrame) -> DataFrame:
    """``id, lead, n, changed`` of the ``members`` (``id, lead``): where they depart from what most with the same leader hold.

    ``changed`` has the unusual shingles of a set, then the usual ones that it
    lacks, each in order.  Two sets differ in just those that only one of them has in ``changed``.
    """
    sides = [
        compared.select(
            F.col(own).alias("id"), F.col(other).alias("lead"), F.col(f"n_{own}").alias("n"),
            F.col(f"only_{other}").alias("lost"), F.col(f"only_{own}").alias("new"),
        )
        for own, other in ("ab", "ba")
    ]
    # The few leaders go first, so that the differences from other sets are not shuffled.
    led = sides[0].union(sides[1]).join(members.select("lead").distinct(), "lead", "left_semi")
    apart = stored(led.join(members, ["id", "lead"], "left_semi"), "leader-changes")
    counts = apart.groupBy("lead").agg(F.count(F.lit(1)).alias("members"))
    changes = [apart.select("lead", F.explode(c).alias("shingle"), F.lit(c).alias("change")) for c in ("lost", "new")]
    usual = changes[0].union(changes[1]).groupBy("lead", "change", "shingle").agg(F.count(F.lit(1)).alias("sets"))
    usual = usual.join(counts, "lead").where("2 * sets > members + 1").groupBy("lead").agg(*[
        F.collect_list(F.when(F.col("change") == c, F.col("shingle"))).alias(f"usually_{c}") for c in ("lost", "new")
    ])
    none = F.array().cast("array<long>")
    lost, new = (F.coalesce(f"usually_{c}", none) for c in ("lost", "new"))
    added = F.concat(F.array_except("new", new), F.array_except(lost, "lost"))
    gone = F.concat(F.array_except(new, "new"), F.array_except("lost", lost))
    return stored(
        apart.join(usual, "lead", "left").select("id", "lead", "n", F.concat(F.array_sort(added), F.array_sort(gone)).alias("changed")),
        "departures",
    )


def departed_pairs(apart: DataFrame, astray: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs around one leader that may link a set in ``astray`` (``id, lead``) to another component.

    With ``excess`` as below, two sets reach the threshold just if the sum of
    theirs is covered by the departures that they share.  The set with the
    least excess is the hub: whatever links without sharing any links to the hub as well, so
    one pair stands for all of these.  All other pairs share a departure, and as
    many as they lack, so one of them is among the first in the order of both.
    """
    shared = 2 * (100 + percent)
    excess = (100 + percent) * F.size("changed") - (100 - percent) * F.col("n")
    around = apart.join(astray.select("lead").distinct(), "lead", "left_semi").join(components, "id", "left")
    around = around.withColumns({"component": F.coalesce("component", "id"), "excess": excess})
    hubs = around.groupBy("lead").agg(F.min_by(F.struct("id", "component", "excess"), F.struct("excess", "id")).alias("hub"))
    around = around.join(hubs, "lead").withColumn("settled", F.col("excess") + F.col("hub.excess") <= 0)
    to_hub = around.where("settled and component <> hub.component").select(F.col("id").alias("a"), F.col("hub.id").alias("b"))
    around = stored(
        around.select(
            "id", "lead", "changed", "excess", "settled", F.size("changed").alias("changes"),
            F.when(F.col("settled"), F.col("hub.component")).otherwise(F.col("component")).alias("component"),
        ),
        "around-leaders",
    )
    open_sets = around.where("not settled").join(astray, ["id", "lead"], "left_semi")
    # No set needs to share less than with the partner of least excess, so later departures are never the first shared.
    places = F.col("changes") + 1 - F.ceil((F.col("excess") + F.col("least")) / shared)
    first = F.slice("changed", F.lit(1), F.greatest(places, F.lit(0)).cast("int"))
    a, b = (
        side.join(others.groupBy("lead").agg(F.min("excess").alias("least")), "lead").select(
            "id", "lead", "excess", "changes", "component", F.posexplode(first).alias("place", "shingle")
        ).alias(name)
        for side, others, name in ((open_sets, around, "a"), (around, open_sets, "b"))
    )
    needed = F.ceil((F.col("a.excess") + F.col("b.excess")) / shared)
    early = (F.col("a.place") + needed <= F.col("a.changes")) & (F.col("b.place") + needed <= F.col("b.changes"))
    same = (F.col("a.lead") == F.col("b.lead")) & (F.col("a.shingle") == F.col("b.shingle"))
    sharing = a.join(b, same & early & (F.col("a.component") != F.col("b.component")))
    return to_hub.union(sharing.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))


def link_counts(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` with the number of ``links`` of each id."""
    counts = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    return components.join(counts, "id")


def open_lists(lists: DataFrame, components: DataFrame) -> DataFrame:
    """``value, id, n, component, lead, main, sets`` for the lists whose sets are not all in one component.

    ``components`` are ``id, component, links``, the last from ``link_counts``.
    ``main`` is the largest component of the list and ``sets`` its length.
    ``lead``, which is left out itself, is the first leader of a short list.  All sets of
    a long list are compared with theirs, so it has to differ little from them: it is the one with
    the most links if most sets are in the main component, else the smallest.
    Lists of two sets are left out, as a leader has been compared with the other.
    """
    known = lists.join(components, "id", "left").withColumns({
        "component": F.coalesce("component", "id"), "links": F.coalesce("links", F.lit(0)),
    })
    known = stored(known, "listed-components")
    groups = known.groupBy("value", "component").agg(
        F.count(F.lit(1)).alias("sets"),
        F.min(_leader_order(0)).alias("first"),
        F.min(F.struct("n", "id")).alias("smallest"),
        F.min(F.struct(-F.col("links"), "n", "id")).alias("central"),
    )
    main = groups.groupBy("value").agg(
        F.max(F.struct("sets", "component", "central")).alias("main"),
        F.count(F.lit(1)).alias("groups"),
        F.sum("sets").alias("sets"),
        F.min("first").alias("first"),
        F.min("smallest").alias("smallest"),
    ).where("groups > 1 and sets > 2")
    lead = (
        F.when(F.col("sets") <= SHORT_LIST, F.col("first.id"))
        .when(2 * F.col("main.sets") > F.col("sets"), F.col("main.central.id"))
        .otherwise(F.col("smallest.id"))
    )
    main = main.select("value", F.col("main.component").alias("main"), "sets", lead.alias("lead"))
    return stored(known.drop("links").join(main, "value").where("id <> lead"), "open-lists")


def short_list_pairs(apart: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components of a short list whose marks do not rule the threshold out."""
    members = apart.where(F.col("sets") <= SHORT_LIST).join(nodes.select("id", "marks"), "id").select(
        "value", "id", "n", "component", "marks",
        F.least("n", F.lit(SKETCH)).alias("retained"), _least_shared("n", percent).alias("least"),
    )
    members = stored(members, "short-lists")
    a, b = members.alias("a"), members.alias("b")
    apart_bits = sum(F.bit_count(F.col("a.marks")[i].bitwiseXOR(F.col("b.marks")[i])) for i in range(MARKS))
    may_differ = F.col("a.retained") + F.col("b.retained") - 2 * F.greatest("a.least", "b.least")
    found = a.join(
        b,
        (F.col("a.value") == F.col("b.value")) & (F.col("a.id") < F.col("b.id"))
        & (F.col("a.component") != F.col("b.component"))
        & _close_in_size("a.n", "b.n", percent) & (apart_bits <= may_differ),
    )
    return _distinct_pairs(found.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))


def stray_pairs(apart: DataFrame, components: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """Sets outside the main component of their list, with those that they may still be linked to.

    ``apart`` are sets of long ``open_lists``, all of which have been ``compared`` with their leader.
    """
    changes = departures(compared, apart.select("id", "lead").distinct())
    astray = stored(apart.where("component <> main").select("id", "lead").distinct(), "strays")
    return _distinct_pairs(departed_pairs(changes, astray, components, percent))


def _attach(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def _members(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()


def _only_of(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """The rows of ``table`` that some of the stored ``pairs`` need, so that no others are shuffled to them."""
    return table.join(_members(pairs), "id", "left_semi")


def likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs whose union sketch does not rule the threshold out."""
    both = _attach(pairs, nodes, "sketch")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    return both.where(shared * SKETCH >= SHARED * F.size(union)).select("a", "b")


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The sizes of both full sets of each pair, and the shingles that only one of them has."""
    both = _attach(pairs, sets, "shingles")
    return both.select(
        "a",
        "b",
        F.size("shingles_a").alias("n_a"),
        F.size("shingles_b").alias("n_b"),
        F.array_except("shingles_a", "shingles_b").alias("only_a"),
        F.array_except("shingles_b", "shingles_a").alias("only_b"),
    )


def linked(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets reach the threshold."""
    distance = F.size("only_a") + F.size("only_b")
    return compared.where(_within_reach(distance, F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def near_groups(documents: DataFrame, words: int = 5, percent: int = PERCENT) -> DataFrame:
    """Every document with its group of near duplicates.

    Returns ``doc_id, n_shingles, component_id, kept, row_key``.
    """
    rows = stored(sketches(documents, words), "sketches")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    nodes = rows.where("n_shingles > 0").groupBy("set_key").agg(
        first, F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"), F.first("marks").alias("marks")
    )
    nodes = stored(nodes.withColumn("id", F.monotonically_increasing_id()), "distinct-sets")

    lists = stored(listed_values(nodes, percent), "inverted-lists")
    pairs = stored(likely(leader_pairs(lists, percent), nodes), "leader-pairs")
    sets = full_sets(documents, nodes, _members(pairs), words)
    compared = stored(compare(pairs, sets), "leader-differences")
    links = stored(linked(compared, percent), "near-links")
    components = connected(links)
    unsettled = open_lists(lists, link_counts(components, links))
    near = short_list_pairs(unsettled, nodes, percent)
    apart = unsettled.where(F.col("sets") > SHORT_LIST).select("id", "lead", "component", "main").distinct()
    # Sets that are no copies of the list's leader may still be copies of each other.
    far = _distinct_pairs(apart.select(F.col("id").alias("a"), F.col("lead").alias("b"))).join(pairs, ["a", "b"], "left_anti")
    far = stored(far, "far-from-leader")
    later = []
    if not far.isEmpty():
        sets = sets.union(full_sets(documents, nodes, _members(far).join(sets, "id", "left_anti"), words))
        differences = stored(compare(far, _only_of(far, sets)), "far-differences")
        compared = compared.union(differences)
        later.append(linked(differences, percent))
    strays = stray_pairs(apart, components, compared, percent).union(near).distinct().join(pairs, ["a", "b"], "left_anti")
    strays = stored(strays, "possible-strays")
    strays = stored(likely(strays, _only_of(strays, nodes)), "stray-pairs")
    if not strays.isEmpty():
        more = _members(strays).join(sets, "id", "left_anti")
        sets = sets.union(full_sets(documents, nodes, more, words))
        later.append(linked(compare(strays, _only_of(strays, sets)), percent))
    if later:
        components = connected(reduce(DataFrame.union, later, links))

    grouped = nodes.join(components, "id", "left").select(
        "set_key", "first", F.coalesce("component", "id").alias("component")
    )
    firsts = grouped.groupBy("component").agg(F.min("first").alias("keep"))
    grouped = stored(grouped.join(firsts, "component").select("set_key", "keep"), "near-groups")
    alone = F.col("keep").isNull()
    return rows.join(grouped, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("component_id"),
        (alone | (F.col("keep.row_key") == F.col("row_key"))).alias("kept"),
        "row_key",
    )


def drop_near_copies(documents: DataFrame, words: int = 5) -> DataFrame:
    """One document of each group of near duplicates, all columns kept."""
    kept = near_groups(documents, words).where("kept").select("row_key").distinct()
    return join_decisions(documents, kept)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their two-word shingles."""
    return near_groups(read_table(spark, data_dir, "documents"), words=2).drop("row_key")
