"""Mixing sources to target weights with nested hash thresholds.

Every document has a fixed place on a hash line. A source's budget is met by
whole copies of the source plus the documents below one threshold on that line.
The threshold is found from histograms: words summed by source and hash bucket
show the bucket in which the budget runs out, and only that bucket is split
further. Nothing is sorted, and a smaller budget always takes a subset of a
larger one.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import sort_rows
from ..session import cut_lineage

HASH_BITS = 60
LEVEL_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """``sizes(source, source_size)`` with each source's target.

    Sources in code-point order, null last, take the weights in turn and share the
    total size by weight. A target stops at ``most_copies`` times its source's
    size; what is left over is shared again among the others.
    """
    ranked = sort_rows(sizes, [F.col("source").asc_nulls_last()], position="turn")
    turn = ((F.col("turn") - 1) % len(weights)).cast("int")
    ranked = ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    ranked = cut_lineage(ranked.withColumn("most", F.col("source_size") * float(most_copies)))
    level, full = 0.0, -1
    while True:
        capped = F.col("most") <= F.col("weight") * level
        row = ranked.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(capped, F.col("most")).otherwise(0.0)).alias("given"),
            F.sum(F.when(~capped, F.col("weight"))).alias("open"),
            F.count_if(capped).alias("full"),
        ).collect()[0]
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (row["total"] - row["given"]) / row["open"]
    return ranked.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def _thresholds(docs: DataFrame, targets: DataFrame) -> tuple[DataFrame, int]:
    """Per source the whole copies it gives and the cell of the hash line where its budget runs out; the cells' width.

    ``low`` is where the cell starts, ``held`` the words in it and ``rest`` those
    of them that are still due.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cells = targets.withColumn("copies", whole).select(
        "*",
        F.lit(0).cast("bigint").alias("low"),
        F.floor(F.col("target") - F.col("copies") * F.col("source_size")).alias("rest"),
        F.col("source_size").alias("held"),
        F.lit(2).cast("bigint").alias("docs"),
    )
    width = 1 << HASH_BITS
    while width > 1 and not cells.where("docs > 1").isEmpty():
        step = width >> LEVEL_BITS
        at = cells.select(F.col("source").alias("owner"), "low")
        within = docs.join(at, F.col("source").eqNullSafe(F.col("owner")))
        within = within.where((F.col("place") >= F.col("low")) & (F.col("place") < F.col("low") + width))
        buckets = within.groupBy("owner", F.expr(f"place div {step}").alias("bucket"))
        buckets = buckets.agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
        upto = F.sum("words").over(Window.partitionBy("owner").orderBy("bucket"))
        buckets = buckets.withColumn("before", upto - F.col("words"))
        runs_out = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))
        cut = cells.join(buckets, F.col("source").eqNullSafe(F.col("owner")) & runs_out, "left")
        cells = cut.select(
            "source", "source_size", "target", "copies",
            F.coalesce(F.col("bucket") * step, "low").alias("low"),
            F.coalesce(F.col("rest") - F.col("before"), "rest").alias("rest"),
            F.coalesce("words", "held").alias("held"),
            F.coalesce("n", F.lit(0)).alias("docs"),
        )
        cells, width = cut_lineage(cells), step
    return cells, width


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most_copies: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """(id, size, source_size, target, taken) for each row: how many of its words the mix takes, repeats counted.

    ``size`` counts the words of the text (0 if it is null). A source gives its whole
    copies and, of one copy more, the documents below its threshold on the hash
    line; the document at the threshold is taken in part, so the words taken equal
    the target to within the rounding. Documents with the same id share a place and
    are taken in equal parts there. A source without words has target 0. The place
    depends on the id alone, so reruns agree.
    """
    rows = docs.select(F.col(id_col).alias("id"), *_measures(id_col, text_col, source_col))
    rows = cut_lineage(rows)
    mixed, _, taken = _with_budget(rows, weights, most_copies)
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"))


def _measures(id_col: str, text_col: str, source_col: str) -> list[F.Column]:
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint")
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - HASH_BITS)
    return [F.col(source_col).alias("source"), words.alias("size"), place.alias("place")]


def _with_budget(
    rows: DataFrame, weights: Sequence[float], most_copies: int, measured: DataFrame | None = None
) -> tuple[DataFrame, F.Column, F.Column]:
    """``rows`` beside their source's budget, and how many copies and words of each row the mix takes."""
    measured = rows if measured is None else measured
    targets = source_targets(measured.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)
    cells, width = _thresholds(measured, targets)
    joined = rows.join(cells.withColumnRenamed("source", "owner"), F.col("source").eqNullSafe(F.col("owner")))
    below, within = F.col("place") < F.col("low"), F.col("place") < F.col("low") + width
    part = F.when(within & (F.col("held") > 0), F.expr("size * rest div held")).otherwise(0)
    words = F.col("copies") * F.col("size") + F.when(below, F.col("size")).otherwise(part)
    copies = F.col("copies") + (below | (part > 0)).cast("int")
    return joined, copies.cast("int"), words.cast("bigint")


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most_copies: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mix itself: each row of ``docs``, with all its columns, as often as the mix takes it, or not at all.

    Documents stay whole, so a source can exceed its target by part of one document.
    """
    measures = _measures(id_col, text_col, source_col)
    measured = cut_lineage(docs.select(*measures))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *measures)
    mixed, copies, _ = _with_budget(rows, weights, most_copies, measured)
    return mixed.where(copies > 0).select("row", F.explode(F.sequence(F.lit(1), copies))).select("row.*")


def mix_sources_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table mixed with source weights 1, 2, 3 in turn."""
    return mix_sources(spark.read.parquet(os.path.join(base_dir, "documents.parquet")))
