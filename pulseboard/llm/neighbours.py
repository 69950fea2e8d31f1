"""Nearest neighbours by greedy search on a graph that NN-descent builds.

The graph links every vector to its nearest ones. It starts from groups of
vectors that lie close in some random direction, and improves by joining links
with links: two neighbours of one vector are often neighbours of each other.
A search starts at a few vectors and follows links towards the query until it
meets nothing nearer.

Vectors are dealt into blocks whose vectors and links fit in a task's memory.
Each block has a graph of its own and answers every query; the best answers of
all blocks are the result. Equal vectors are one place in the graph, so that a
vector with many copies does not fill the links and answers of others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.sources.storage import new_run_dir, write_snapshot

NEAREST = 20
QUERY_STEP = 20
#: Links kept from each vector while the graph is built; as many more may lead to it.
LINKS = 20
PASSES = 6
DIRECTIONS = 4
GROUP_ROWS = 256
BLOCK_ROWS = 16_384
#: Nearest vectors that a search holds and follows links from, and those it starts with.
BEAM = 256
STARTS = 64
QUERIES_PER_TASK = 256
#: New links that one vector's neighbourhood may propose for each of its members in a pass.
PROPOSALS = 4


def usable(vector: Column) -> Column:
    """Whether a vector is not NULL, not all zeros, and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _level(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that gives all the same length, so that links also serve inner products."""
    scaled = vectors.astype(np.float32) / np.float32(longest)
    rest = np.sqrt(np.maximum(0, 1 - np.square(scaled, dtype=np.float64).sum(axis=1)))
    return np.column_stack((scaled, rest.astype(np.float32)))


def _top_links(links: DataFrame) -> DataFrame:
    best = Window.partitionBy("node").orderBy(F.desc("score"), "near")
    links = links.groupBy("block", "node", "near").agg(F.max("score").alias("score"))
    return links.withColumn("place", F.row_number().over(best)).where(F.col("place") <= LINKS).drop("place")


def _first_links(nodes: DataFrame, longest: float, size: int) -> DataFrame:
    """Links within groups of vectors that are neighbours in the order of a random direction."""
    directions = np.random.default_rng(11).standard_normal((DIRECTIONS, size))

    def along(direction: np.ndarray) -> Column:
        weights = F.array(*map(F.lit, direction.tolist()))
        return F.aggregate(F.zip_with("vector", weights, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)

    ordered = nodes.select("node", "block", "vector", F.posexplode(F.array(*map(along, directions))).alias("direction", "at"))
    place = F.row_number().over(Window.partitionBy("block", "direction").orderBy("at", "node"))
    grouped = ordered.withColumn("part", F.floor(place / GROUP_ROWS)).drop("at")

    def link(rows: pa.Table) -> pa.Table:
        ids, vectors = rows["node"].to_numpy(), _level(_matrix(rows["vector"]), longest)
        scores = vectors @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        near = np.argsort(-scores, axis=1)[:, : min(LINKS, len(ids) - 1)]
        found = np.take_along_axis(scores, near, axis=1)
        block = np.full(near.size, rows["block"][0].as_py())
        return pa.table({"block": block, "node": np.repeat(ids, near.shape[1]), "near": ids[near].ravel(), "score": found.ravel()})

    return _top_links(grouped.groupBy("block", "direction", "part").applyInArrow(link, "block long, node long, near long, score float"))


def _both_ways(links: DataFrame, turn: int) -> DataFrame:
    """``block, node, near`` for links and for up to ``LINKS`` reversed ones per vector, chosen anew each turn."""
    chance = Window.partitionBy("near").orderBy(F.xxhash64("node", F.lit(turn)))
    back = links.withColumn("place", F.row_number().over(chance)).where(F.col("place") <= LINKS)
    return links.select("block", "node", "near").union(back.select("block", "near", "node")).distinct()


def _descend(links: DataFrame, nodes: DataFrame, longest: float, n_nodes: int, turn: int) -> DataFrame:
    """One pass: compare all neighbours of each vector with each other and keep the best links."""
    worst = links.groupBy(F.col("node").alias("of")).agg(F.min("score").alias("worst"))
    members = nodes.join(worst, F.col("node") == F.col("of")).select(F.col("node").alias("near"), "vector", "worst")
    parts = max(1, math.ceil(n_nodes / GROUP_ROWS))
    around = _both_ways(links, turn).join(members, "near").withColumn("part", F.pmod(F.xxhash64("node"), F.lit(parts)))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        centres, ids, worst = (rows[c].to_numpy() for c in ("node", "near", "worst"))
        vectors, blocks = _level(_matrix(rows["vector"]), longest), rows["block"].to_numpy()
        edges = np.flatnonzero(np.diff(centres)) + 1
        found = []
        for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(ids)]):
            scores = vectors[a:b] @ vectors[a:b].T
            np.fill_diagonal(scores, -np.inf)
            kept = min(PROPOSALS, b - a - 1)
            if kept:
                near = np.argpartition(-scores, kept - 1, axis=1)[:, :kept]
                rows_of = np.repeat(np.arange(b - a), kept)
                score = scores[rows_of, near.ravel()]
                better = score > worst[a:b][rows_of]
                found.append((a + rows_of[better], a + near.ravel()[better], score[better]))
        first, second, score = map(np.concatenate, zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.float32))
        return pa.table({"block": blocks[first], "node": ids[first], "near": ids[second], "score": score})

    proposed = around.groupBy("part").applyInArrow(compare, "block long, node long, near long, score float")
    return _top_links(links.unionByName(proposed))


def _search(queries: pa.Table, index: pa.Table, nearest: int) -> pa.Table:
    """The nearest vectors of one block for some queries, their own vectors included."""
    order = np.argsort(index["node"].to_numpy())
    ids, vectors = index["node"].to_numpy()[order], _matrix(index["vector"])[order]
    lists = index["links"].combine_chunks().take(pa.array(order))
    targets = np.searchsorted(ids, lists.flatten().to_numpy(zero_copy_only=False))
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    starts = np.random.default_rng(5).permutation(len(ids))[:STARTS]
    out = []
    for query_id, node, query in zip(queries["query_id"].to_pylist(), queries["own"].to_pylist(), _matrix(queries["query"])):
        own = int(np.searchsorted(ids, node))
        own_row = [own] if own < len(ids) and ids[own] == node else []
        pool = np.unique(np.append(starts, own_row).astype(np.int64))
        seen, followed = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
        seen[pool] = True
        scores = vectors[pool] @ query
        while True:
            best = np.argsort(-scores, kind="stable")[: BEAM + 1]
            pool, scores = pool[best], scores[best]
            onward = pool[~followed[pool]][:32]
            if not len(onward):
                break
            followed[onward] = True
            new = np.unique(np.concatenate([targets[ends[i - 1] if i else 0 : ends[i]] for i in onward.tolist()]))
            new = new[~seen[new]]
            seen[new] = True
            pool, scores = np.concatenate((pool, new)), np.concatenate((scores, vectors[new] @ query))
        # Row by row, so that a score does not depend on the rows beside it.
        exact = np.multiply(vectors[pool], query, dtype=np.float64).sum(axis=1)
        best = np.lexsort((ids[pool], -exact))[:nearest]
        out.append((np.full(len(best), query_id), ids[pool][best], exact[best]))
    columns = map(np.concatenate, zip(*out))
    return pa.table(dict(zip(("query_id", "node", "score"), columns)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``nearest`` rows by inner product, best first.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries
    among its rows, which are not their own neighbours. Equal scores rank by
    ``vec_id``. Rows without an id, with an embedding that is not :func:`usable`,
    or of another length than most take no part; of rows with equal ids one does.
    """
    spark = vectors.sparkSession
    fit = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    known = fit.agg(F.mode(F.size("embedding")).alias("size"), F.approx_count_distinct("vec_id").alias("n")).first()
    if not known.size:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    blocks = math.ceil(known.n / BLOCK_ROWS)
    rows = fit.where(F.size("embedding") == known.size).groupBy(F.col("vec_id").cast("long").alias("node")).agg(
        F.min("embedding").alias("vector"), F.max(is_query).alias("is_query")
    )
    # No answer needs more copies of a vector than these, besides the query itself.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("node"))
    copies = rows.withColumn("copy", copy).where(F.col("copy") <= nearest + 1).groupBy("vector").agg(F.array_sort(F.collect_list("node")).alias("ids"))
    nodes = copies.select(F.col("ids")[0].alias("node"), "vector", "ids").withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks)))
    nodes = write_snapshot(nodes, new_run_dir(spark, "vectors"))
    square = F.aggregate("vector", F.lit(0.0), lambda a, b: a + b.cast("double") * b)
    longest = math.sqrt(nodes.agg(F.max(square)).first()[0])
    links = write_snapshot(_first_links(nodes, longest, known.size), new_run_dir(spark, "links"))
    for turn in range(PASSES):
        links = write_snapshot(_descend(links, nodes, longest, known.n, turn), new_run_dir(spark, "links"))
    linked = _both_ways(links, PASSES).groupBy(F.col("node").alias("of")).agg(F.collect_list("near").alias("links"))
    queries = rows.where("is_query").join(nodes.select("vector", F.col("node").alias("own")), "vector")
    queries = write_snapshot(queries, new_run_dir(spark, "queries"))
    chunks = max(1, math.ceil(queries.count() / QUERIES_PER_TASK))
    every = F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))
    index = nodes.join(linked, F.col("node") == F.col("of"), "left").select("node", "block", "vector", F.coalesce("links", F.array().cast("array<bigint>")).alias("links"), every.alias("chunk"))
    asked = queries.select(F.col("node").alias("query_id"), "own", F.col("vector").alias("query"), F.pmod(F.xxhash64("node", F.lit(1)), F.lit(chunks)).cast("int").alias("chunk"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))

    def answer(queries: pa.Table, index: pa.Table) -> pa.Table:
        if not len(queries) or not len(index):
            return pa.table({"query_id": pa.array([], pa.int64()), "node": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return _search(queries, index, nearest + 1)

    keys = ("block", "chunk")
    found = asked.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(answer, "query_id long, node long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "node"))
    found = found.withColumn("place", best).where(F.col("place") <= nearest + 1)
    found = found.join(nodes.select("node", "ids"), "node").select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % QUERY_STEP == 0)
