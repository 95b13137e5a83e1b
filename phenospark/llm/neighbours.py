"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree grows with the table: a leaf with too many vectors is split by
k-means in a task of its own, fitted on a sample of the leaf, until all leaves
are small.  A query walks the tree best bin first: a priority queue holds the
branches passed by, and the nearest opens next.  How many leaves a query opens
is calibrated: visits widen until sample queries find the wanted share of
their true neighbours, which one pass over all vectors tells.  Where these
leaves hold too few vectors to fill an answer, the query opens more.

Equal vectors are one node that carries its smallest ids, so very many copies
weigh like one.  Leaves are searched in blocks of a bounded number of vectors and queries.

Defined results: vectors that are NULL, zero or hold a NULL or non-finite
component take no part; a shorter vector counts as if zeros followed; ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenospark.llm.tables import read_table, stored

# Vectors of a leaf that its split is fitted on, on average; bounds the work of one task.
SAMPLE = 20_000
BRANCHES = 8
# Leaves with more vectors are split.
LEAF_ROWS = 4096
# Sampled vectors that a new leaf needs at least.
LEAF_SAMPLE = 50
# Bound of the tree that goes to every task.  Leaves of a table too large for it hold more vectors.
TREE_BYTES = 64 << 20
RECALL = 0.98
CALIBRATION_QUERIES = 400
BLOCK = 2048
SEED = 5


@dataclass
class Tree:
    """Nodes as arrays: ``centre``, ``first`` child and number of ``children``; a leaf has none and goes by its node's number."""

    centre: np.ndarray
    first: np.ndarray
    children: np.ndarray

    def file(self, rows: np.ndarray, start: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector, looked for from the node ``start`` down."""
        at = start.copy()
        while (inner := self.children[at] > 0).any():
            for node in np.unique(at[inner]):
                own = np.flatnonzero(at == node)
                low = self.first[node]
                at[own] = low + (rows[own] @ self.centre[low : low + self.children[node]].T).argmax(axis=1)
        return at

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """All leaves in the order in which a query opens them: nearest branches first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while self.children[node]:
                low = int(self.first[node])
                near = (self.centre[low : low + self.children[node]] @ query).tolist()
                best = near.index(max(near))
                for i, score in enumerate(near):
                    if i != best:
                        heapq.heappush(queue, (-score, low + i))
                node = low + best
            yield node

    def visit(self, query: np.ndarray, leaves: int, sizes: np.ndarray, wanted: int) -> list[int]:
        """The first ``leaves`` leaves, and more until they hold ``wanted`` vectors by ``sizes``."""
        found, held = [], 0
        for leaf in self.walk(query):
            found.append(leaf)
            held += sizes[leaf]
            if len(found) >= leaves and held >= wanted:
                break
        return found

    def graft(self, leaf: int, part: Tree) -> None:
        """Put ``part`` in the place of a leaf; the numbers of all other nodes stay."""
        shift = len(self.centre) - 1
        self.first[leaf], self.children[leaf] = part.first[0] + shift, part.children[0]
        self.centre = np.concatenate([self.centre, part.centre[1:]])
        self.first = np.concatenate([self.first, part.first[1:] + shift])
        self.children = np.concatenate([self.children, part.children[1:]])


def unit(rows: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_tree(rows: np.ndarray, leaf_size: int, branches: int = BRANCHES, turns: int = 8) -> Tree:
    """Split unit vectors by k-means, again and again, until leaves hold ``leaf_size`` at most."""
    rng = np.random.default_rng(SEED)
    centre, first, children = [rows.mean(axis=0)], [0], [0]
    waiting = [(0, np.arange(len(rows)))]
    for node, own in waiting:
        if len(own) <= max(leaf_size, branches):
            continue
        points = rows[own]
        means = points[rng.choice(len(own), branches, replace=False)]
        for _ in range(turns):
            nearest = (points @ means.T).argmax(axis=1)
            sums = np.stack([points[nearest == k].sum(axis=0) for k in range(branches)])
            size = np.linalg.norm(sums, axis=1, keepdims=True)
            means = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), means)
        nearest = (points @ means.T).argmax(axis=1)
        parts = [(means[k], own[nearest == k]) for k in range(branches) if (nearest == k).any()]
        if len(parts) < 2:
            continue
        first[node], children[node] = len(centre), len(parts)
        for mean, members in parts:
            waiting.append((len(centre), members))
            centre.append(mean)
            first.append(0)
            children.append(0)
    return Tree(np.array(centre), np.array(first), np.array(children))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers, zeros after the shorter ones."""
    if (vectors.str.len() == width).all():
        return np.array(vectors.tolist(), np.float64).reshape(-1, width)
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def grow_tree(nodes: DataFrame, width: int) -> tuple[Tree, DataFrame, np.ndarray]:
    """The tree over ``nodes`` (``node, embedding``), the nodes with their ``leaf``, and the number of nodes in each leaf.

    Each pass splits all large leaves at once, each into up to some hundred, so few passes do for any table.
    """
    spark = nodes.sparkSession
    tree = Tree(np.zeros((1, width)), np.zeros(1, np.int64), np.zeros(1, np.int64))
    filed = nodes.select("node", "embedding", F.lit(0).cast("long").alias("leaf"))
    total = filed.count()
    most = max(LEAF_ROWS, BRANCHES * total * width * 8 // TREE_BYTES)

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        points = unit(_matrix(rows["embedding"], width))
        # Half of what a leaf may hold, so that chance in the sample does not call for another pass.
        part = fit_tree(points, max(LEAF_SAMPLE, int(len(points) * most / 2 / rows["size"].iloc[0])))
        found = {"leaf": rows["leaf"].iloc[0], "centre": part.centre.ravel(), "first": part.first, "children": part.children}
        return pd.DataFrame({name: [value] for name, value in found.items()})

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.file(unit(_matrix(batch["embedding"], width)), batch["leaf"].to_numpy()))

    sizes, whole = {0: total}, set()
    while large := [(leaf, n) for leaf, n in sizes.items() if n > most and leaf not in whole]:
        sample = filed.join(F.broadcast(spark.createDataFrame(large, "leaf long, size long")), "leaf")
        sample = sample.where(F.pmod(F.xxhash64("embedding"), "size") < SAMPLE)
        parts = sample.groupBy("leaf").applyInPandas(split, "leaf long, centre array<double>, first array<long>, children array<long>")
        for leaf, centre, first, children in parts.collect():
            part = Tree(np.reshape(centre, (-1, width)), np.array(first), np.array(children))
            if part.children[0]:
                tree.graft(leaf, part)
        # Vectors of one direction cannot be told apart; their leaf stays and is searched in blocks.
        whole |= {leaf for leaf, _ in large if not tree.children[leaf]}
        filed = stored(filed.mapInPandas(file, filed.schema), "leaves")
        sizes = dict(filed.groupBy("leaf").count().collect())
    held = np.zeros(len(tree.centre), np.int64)
    held[list(sizes)] = list(sizes.values())
    return tree, filed, held


def calibrate(tree: Tree, filed: DataFrame, width: int, total: int, k: int, recall: float = RECALL) -> int:
    """Leaves to open so that sample queries find ``recall`` of their ``k`` true neighbours among all vectors."""
    if not tree.children[0]:
        return 1
    chosen = filed.where(F.pmod(F.xxhash64("embedding", F.lit(SEED)), F.lit(total)) < CALIBRATION_QUERIES).select("node", "embedding").toPandas()
    if chosen.empty:
        return int((tree.children == 0).sum())
    queries, own = unit(_matrix(chosen["embedding"], width)), chosen["node"].to_numpy()[:, None]

    def closest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score, leaf = np.empty((len(queries), 0)), np.empty((len(queries), 0), np.int64)
        for batch in batches:
            if batch.empty:
                continue
            near = queries @ unit(_matrix(batch["embedding"], width)).T
            near[own == batch["node"].to_numpy()[None, :]] = -2
            score = np.hstack([score, near])
            leaf = np.hstack([leaf, np.broadcast_to(batch["leaf"].to_numpy(), near.shape)])
            best = np.argsort(-score, axis=1)[:, :k] if score.shape[1] <= k else np.argpartition(-score, k - 1, axis=1)[:, :k]
            score, leaf = np.take_along_axis(score, best, 1), np.take_along_axis(leaf, best, 1)
        query = np.repeat(np.arange(len(queries)), score.shape[1])
        yield pd.DataFrame({"query": query, "leaf": leaf.ravel(), "score": score.ravel()})

    best = Window.partitionBy("query").orderBy(F.desc("score"), "leaf")
    near = filed.mapInPandas(closest, "query long, leaf long, score double").where("score > -2")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).select("query", "leaf").toPandas()
    needed = []
    for query, leaves in near.groupby("query")["leaf"]:
        missing = leaves.value_counts().to_dict()
        for place, leaf in enumerate(tree.walk(queries[query])):
            needed += [place] * missing.pop(leaf, 0)
            if not missing:
                break
    visits = 1
    while (np.array(needed) < visits).mean() < recall:
        visits += max(1, visits // 8)
    return visits


def usable(vector: str) -> Column:
    """Whether the vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest of ``vectors`` (``vec_id, embedding``) for each query among them, by cosine.

    Returns ``query_id, rank, vec_id, score``.
    """
    rows = vectors.select("vec_id", "embedding").where(usable("embedding"))

    # One node for each distinct vector, with as many ids as any query can need.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    few = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    nodes = few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "vector-nodes")
    asked = stored(rows.where(is_query).join(nodes, "embedding").select(F.col("vec_id").alias("query_id"), "node"), "queries")

    width = nodes.agg(F.max(F.size("embedding"))).first()[0] or 1
    tree, filed, sizes = grow_tree(nodes, width)
    visits = calibrate(tree, filed, width, int(sizes.sum()), k)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaves=[tree.visit(q, visits, sizes, k + 1) for q in unit(_matrix(batch["embedding"], width))])

    queries = nodes.join(asked.select("node").distinct(), "node", "left_semi").select("node", "embedding")
    queries = queries.mapInPandas(visit, "node long, embedding array<float>, leaves array<long>")
    queries = stored(queries.select("node", "embedding", F.explode("leaves").alias("leaf")), "leaf-visits")

    # Every block of a leaf's vectors meets every block of its queries.
    def blocks(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))

    counts = F.broadcast(stored(blocks(filed, "row_blocks").join(blocks(queries, "query_blocks"), "leaf"), "leaf-blocks"))

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        table = table.join(counts, "leaf").withColumn(own, F.pmod(F.xxhash64("node"), F.col(f"{own}s")))
        return table.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1))).drop("row_blocks", "query_blocks")

    key = ["leaf", "row_block", "query_block"]

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query": [], "node": [], "score": []}).astype({"query": "int64", "node": "int64"})
        a, b = _matrix(left["embedding"], width), _matrix(right["embedding"], width)
        near, other = unit(a), unit(b)
        # A few more than needed, as rounding may reorder equal scores.
        n = min(2 * k + 2, len(b))
        best = np.argpartition(-(near @ other.T), n - 1, axis=1)[:, :n]
        row = np.repeat(np.arange(len(a)), n)
        score = np.einsum("ij,ij->i", near[row], other[best.ravel()])
        nodes = right["node"].to_numpy()[best.ravel()]
        return pd.DataFrame({"query": left["node"].to_numpy()[row], "node": nodes, "score": score})

    met = dealt(queries, "query_block", "row_block").groupBy(key).cogroup(dealt(filed, "row_block", "query_block").groupBy(key))
    found = met.applyInPandas(search, "query long, node long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= 2 * k + 2)
    found = found.join(nodes.select("node", "ids"), "node")
    answers = found.groupBy("query").agg(F.collect_list(F.struct("score", "ids")).alias("near"))

    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    told = asked.join(answers, asked["node"] == answers["query"]).select("query_id", F.inline("near"))
    told = told.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
    return told.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors for every fiftieth vector."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
