"""Hard negatives: for each anchor and each of its nearest same-label rows, near rows of other labels.

Anchors meet all rows in tiles. The inner products of a tile are one exact integer
matrix product by Strassen's method. Each anchor keeps a heap of its best same-label
rows; in a second pass it keeps one heap for each of these positives, of rows whose
product lies in a window below the positive's. Heaps of different tiles merge, so no
task sees all rows and no product outlives its tile.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, cut_lineage_counted

#: Vector components on either side of one task.
TASK_NUMBERS = 1 << 20
TILE_ANCHORS, TILE_ROWS = 512, 4096
#: Sides up to this length are multiplied directly.
LEAF = 32
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1
_FOUND = "anchor bigint, anchor_id bigint, positive bigint, row bigint, id bigint, score bigint"


def _even(x: np.ndarray) -> np.ndarray:
    """``x`` with a row and a column of zeros more where their number is odd."""
    (rows, columns), padded = x.shape, np.zeros([n + n % 2 for n in x.shape], x.dtype)
    padded[:rows, :columns] = x
    return padded


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of whole numbers with seven products of half the size; odd sides are padded with zeros.

    With 64-bit integers, sums that overflow on the way cancel out again: the result is
    exact whenever it fits itself.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    (top, bottom), (upper, lower) = np.split(_even(a), 2), np.split(_even(b), 2)
    (a11, a12), (a21, a22) = np.split(top, 2, axis=1), np.split(bottom, 2, axis=1)
    (b11, b12), (b21, b22) = np.split(upper, 2, axis=1), np.split(lower, 2, axis=1)
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def _whole(table: pa.Table, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, one row a vector; Python integers where 64 bits could not hold a product."""
    x = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
    limit = 2.0 ** 31 / np.sqrt(x.shape[1])
    if np.abs(x).max() < limit / scale - 1:
        return np.floor(x * scale).astype(np.int64)
    large = lambda v: int(v) * scale if abs(v) > 2.0**53 else int(np.floor(v * scale))
    return np.array([[large(v) for v in row] for row in x.tolist()], dtype=object)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of both sides; one beyond 64 bits counts as their limit."""
    if a.dtype == b.dtype == np.int64:
        return strassen(a, b.T)
    return np.clip(strassen(a.astype(object), b.T.astype(object)), _LEAST, _MOST).astype(np.int64)


def _merge(heap: list[tuple], scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` best of ``heap`` and the allowed rows, as (score from below, id, row); rows come in order of their ids."""
    if len(heap) == k:
        allowed = allowed & (scores >= ~heap[-1][0])
    at = np.flatnonzero(allowed)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
    at = at[np.argsort(~scores[at], kind="stable")[:k]]
    return heapq.nsmallest(k, [*heap, *zip((~scores[at]).tolist(), ids[at].tolist(), rows[at].tolist())]) if len(at) else heap


def _search(k: int, scale: int, window: tuple[int, int] | None):
    """Each anchor's best rows of one task: same-label ones without a window, else other ones for each of its positives."""

    def run(anchors: pa.Table, others: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if anchors.num_rows and others.num_rows:
            others = others.sort_by([("id", "ascending"), ("row", "ascending")])
            ids, rows, labels = (others.column(c).to_numpy() for c in ("id", "row", "label"))
            vectors, own = _whole(others, scale), _whole(anchors, scale)
            asked = anchors.drop_columns(["vector"]).to_pylist()
            heaps: list[dict] = [{} for _ in asked]
            for a in range(0, len(asked), TILE_ANCHORS):
                for b in range(0, len(rows), TILE_ROWS):
                    tile = slice(b, b + TILE_ROWS)
                    products = _products(own[a : a + TILE_ANCHORS], vectors[tile])
                    for anchor, heap, scores in zip(asked[a:], heaps[a:], products):
                        same = labels[tile] == anchor["label"]
                        if window is None:
                            wanted = [(None, same & (rows[tile] != anchor["row"]))]
                        else:
                            wanted = [(p["row"], ~same & _inside(scores, p["score"], window)) for p in anchor["positives"]]
                        for positive, allowed in wanted:
                            heap[positive] = _merge(heap.get(positive, []), scores, allowed, ids[tile], rows[tile], k)
            for anchor, heap in zip(asked, heaps):
                found += [(anchor["row"], anchor["id"], p, row, i, ~below) for p, own in heap.items() for below, i, row in own]
        names = [c.split()[0] for c in _FOUND.split(", ")]
        return pa.table([pa.array([f[i] for f in found], pa.int64()) for i in range(len(names))], names=names)

    return run


def _inside(scores: np.ndarray, positive: int, window: tuple[int, int]) -> np.ndarray:
    """Which scores lie between the two percentages of the positive's score."""
    low, high = -(-window[0] * positive // 100), window[1] * positive // 100
    return (scores >= max(low, _LEAST)) & (scores <= min(high, _MOST)) if low <= _MOST and high >= _LEAST else np.zeros(len(scores), bool)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``is_anchor`` holds.

    An anchor's positives are its ``positives`` best other rows of the same label. For each
    of them come up to ``negatives`` rows of other labels whose score lies between the two
    percentages ``window`` of the positive's score, best first. A score is the inner product
    of the vectors with ``floor(scale * x)`` for components; ties go to the smaller id.

    Rows without id, label or vector, with an empty one or a null or non-finite component
    take no part, and vectors of different lengths don't meet. Labels are whole numbers.
    Repeated rows are rows of their own. A positive without a row in its window gives no row.
    """
    spark = vectors.sparkSession
    finite = F.forall(F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        is_anchor.alias("asks"),
    )
    valid = valid.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    numbered = valid.select("*", F.size("vector").alias("dims"), F.monotonically_increasing_id().alias("row"))
    valid, total = cut_lineage_counted(numbered)
    anchors = valid.where("asks").drop("asks")
    asking = anchors.count()
    if not asking:
        empty = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
        return spark.createDataFrame([], empty)

    parts = lambda rows: F.ceil(F.lit(rows) * F.col("dims") / TASK_NUMBERS).cast("int")
    place = lambda rows: F.pmod(F.xxhash64("row"), parts(rows)).cast("int")
    every = lambda rows: F.explode(F.sequence(F.lit(0), parts(rows) - 1))
    # columns of their own, as both sides of the search come from one table
    others = valid.select(*(F.col(c).alias(c) for c in anchors.columns))
    others = others.withColumn("lane", place(total)).withColumn("block", every(asking))
    keys = ["dims", "block", "lane"]

    def search(asked: DataFrame, k: int, within: tuple[int, int] | None) -> DataFrame:
        placed = asked.withColumn("block", place(asking)).withColumn("lane", every(total))
        met = placed.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(_search(k, scale, within), _FOUND)
        order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id", "row")
        return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    best = cut_lineage(search(anchors, positives, None))
    chosen = best.groupBy("anchor").agg(F.collect_list(F.struct("row", "score")).alias("positives"))
    found = search(anchors.join(chosen, F.col("row") == F.col("anchor")).drop("anchor"), negatives, window)
    named = best.select("anchor", F.col("row").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(named, ["anchor", "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
