"""Exact top-k inner-product search with a KD-tree for each shard of the vectors.

The vectors are dealt to shards of bounded size. A shard's tree splits at medians
and keeps a tight box around every node. The largest product a query can have
with anything in a box bounds the node; nodes are opened best bound first until
none can beat the query's k-th best score. A query searches its own shard first and
takes the k-th score found there to all others, where most boxes then stay closed.
There a tree meets up to LANE_QUERIES queries in one task, so trees and queries are
moved in like amounts.
"""

from __future__ import annotations

import heapq
import os
import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, cut_lineage_counted

SHARD_ROWS = 50_000
LANE_QUERIES = 10_000
LEAF_ROWS = 128
#: Whole numbers below this size have inner products that doubles hold exactly.
_EXACT = 1 << 20
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1


def _whole(vectors: list, scale: int) -> np.ndarray:
    """floor(scale * x) of every component; Python integers where doubles could round a product."""
    out = np.floor(np.array(vectors, dtype=np.float64) * scale)
    if not out.size or np.abs(out).max() < _EXACT:
        return out
    return np.array([[int(x) for x in row] for row in out], dtype=object)


class KDTree:
    """Median splits on the widest side, down to LEAF_ROWS rows, with tight boxes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high, self.children, self.rows = [], [], [], []
        self._split(np.arange(len(ids)))
        self.low, self.high = np.array(self.low), np.array(self.high)

    def to_bytes(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def from_bytes(cls, data: bytes) -> KDTree:
        tree = cls.__new__(cls)
        vars(tree).update(pickle.loads(data))
        return tree

    def _split(self, rows: np.ndarray) -> int:
        node = len(self.rows)
        own = self.vectors[rows]
        low, high = own.min(axis=0), own.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.children.append(None)
        self.rows.append(None)
        side = int(np.argmax(high - low))
        if len(rows) <= LEAF_ROWS or high[side] == low[side]:
            self.rows[node] = rows
        else:
            order = np.argsort(own[:, side], kind="stable")
            half = len(rows) // 2
            self.children[node] = (self._split(rows[order[:half]]), self._split(rows[order[half:]]))
        return node

    def search(self, query: np.ndarray, own_id: int, k: int, least: int) -> list[tuple[int, int]]:
        """Up to ``k`` (score, id) of at least ``least``, best first, ties to smaller ids; ``own_id`` is left out."""
        positive = np.where(query > 0, query, 0)
        bounds = self.high @ positive + self.low @ (query - positive)
        best: list[tuple[int, int]] = []  # a heap of (score, -id), worst first
        nodes = [(-bounds[0], 0)]
        while nodes:
            bound, node = heapq.heappop(nodes)
            if -bound < (max(least, best[0][0]) if len(best) == k else least):
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(nodes, (-bounds[child], child))
                continue
            rows = self.rows[node]
            scores = self.vectors[rows] @ query
            floor = max(least, best[0][0]) if len(best) == k else least
            for i in np.flatnonzero(scores >= floor):
                found = (int(scores[i]), -int(self.ids[rows[i]]))
                if -found[1] == own_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return [(score, -number) for score, number in sorted(best, reverse=True)]


def _search_shard(k: int, scale: int):
    """Every query's best in one shard, for the shard's tree and the queries that come to it."""

    def run(trees: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if trees.num_rows and queries.num_rows:
            tree = KDTree.from_bytes(trees.column("tree")[0].as_py())
            for batch in queries.to_batches(max_chunksize=1000):
                vectors = _whole(batch.column("vector").to_pylist(), scale)
                for number, least, vector in zip(batch.column("id").to_pylist(), batch.column("least").to_pylist(), vectors):
                    best = tree.search(vector, number, k, _LEAST if least is None else least)
                    found += [(number, other, min(max(score, _LEAST), _MOST)) for score, other in best]
        columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    return run


def top_inner_products(
    vectors: DataFrame, is_query: F.Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row the ``k`` rows with the largest inner product.

    Components count as ``floor(scale * x)``, so scores are whole numbers. A row is never
    its own result; ties go to the smaller id; with fewer than ``k`` other rows all are
    returned. Vectors that are null, empty or hold a null or non-finite component take no
    part, and vectors of different lengths don't meet. Rows of one id must be copies and
    count once.
    """
    finite = F.forall(F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    valid = valid.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite).dropDuplicates(["id"])
    valid, rows = cut_lineage_counted(valid.withColumn("dims", F.size("vector")))
    shards = max(1, -(-rows // SHARD_ROWS))

    def plant(frame: pd.DataFrame) -> pd.DataFrame:
        tree = KDTree(frame["id"].to_numpy(), _whole(frame["vector"].tolist(), scale))
        return pd.DataFrame({"dims": frame["dims"].iloc[:1], "shard": frame["shard"].iloc[:1], "tree": [tree.to_bytes()]})

    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    trees = valid.withColumn("shard", shard).groupBy("dims", "shard").applyInPandas(plant, "dims int, shard int, tree binary")
    trees = cut_lineage(trees)
    queries = valid.where("asks").select("id", "vector", "dims", shard.alias("home"))

    def search(trees: DataFrame, asked: DataFrame) -> DataFrame:
        keys = ["dims", "shard", "lane"]
        met = trees.groupBy(*keys).cogroup(asked.groupBy(*keys))
        return met.applyInArrow(_search_shard(k, scale), "query_id bigint, vec_id bigint, score bigint")

    first_lane = F.lit(0).alias("lane")
    at_home = queries.select("id", "vector", "dims", F.col("home").alias("shard"), first_lane, F.lit(None).cast("bigint").alias("least"))
    first = search(trees.select("*", first_lane), at_home)
    if shards > 1:
        first = cut_lineage(first)
        kth = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("least"))
        lanes = -(-queries.count() // LANE_QUERIES)
        lane = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(max(1, lanes))).cast("int")
        away = queries.join(kth, F.col("id") == F.col("query_id"), "left").withColumn("lane", lane)
        away = away.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home")
        everywhere = trees.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(max(1, lanes) - 1))))
        first = first.unionByName(search(everywhere, away.select("id", "vector", "dims", "shard", "lane", "least")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_inner_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth vector of the whole ``embeddings`` table."""
    vectors = spark.read.parquet(os.path.join(base_dir, "embeddings.parquet"))
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0)
