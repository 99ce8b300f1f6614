"""Document fingerprints from closed syncmers, in DataFrame expressions alone.

A run of WORDS words is an anchor if the word with its smallest hash stands at one
of its ends. Whether a run is one depends on nothing around it, so a passage keeps
its anchors wherever it is copied to. A fingerprint holds every anchor of a text
with its word position, so two of them tell the share of anchors in common and where
a common passage stands in either text. Scripts written without spaces count each
character as a word.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORDS = 5
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese, which are written without spaces.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
_WORD = rf"[{_UNSPACED}]|[^\x20\x09-\x0D{_UNSPACED}]+"
_EDGE = (1 << 63) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def text_anchors(text: Column) -> Column:
    """Every anchor of the text in order: its hash and the word its run starts at; none for a null or blank text.

    Case is ignored. Both ends of the text are padded, so every text with a word has
    anchors, also one with fewer than WORDS words. Words count from 0; a run that starts
    in the padding has a negative one.
    """
    words = F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))
    edge = F.array_repeat(F.lit(_EDGE), WORDS - 1)

    def anchors(hashes: Column) -> Column:
        def anchor(first: Column, at: Column) -> Column:
            run = [first, *(F.get(hashes, at + i) for i in range(1, WORDS))]
            found = F.struct(F.xxhash64(*run).alias("anchor"), (at - (WORDS - 1)).alias("word"))
            return F.when(run[-1].isNotNull() & F.least(*run).isin(run[0], run[-1]), found)

        return F.array_compact(F.transform(hashes, anchor))

    hashed = F.transform(F.coalesce(words, F.array()), lambda word: F.xxhash64(word))
    none = F.array().cast("array<struct<anchor:bigint,word:int>>")
    return _let(hashed, lambda h: F.when(F.size(h) > 0, _let(F.concat(edge, h, edge), anchors)).otherwise(none))


def as_text(anchors: Column) -> Column:
    """Anchors as one string, ``hash:word`` for each with a space between; empty for none."""
    return F.array_join(F.transform(anchors, lambda a: F.concat_ws(":", F.hex(a["anchor"]), a["word"].cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of common ones among the different anchors of two texts, 0 to 1; two texts without any are alike."""
    sizes = F.struct(
        F.size(F.array_intersect(a["anchor"], b["anchor"])).alias("common"), F.size(F.array_union(a["anchor"], b["anchor"])).alias("all")
    )
    return _let(sizes, lambda n: F.when(n["all"] == 0, 1.0).otherwise(n["common"] / n["all"]))


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs(doc_id, ...)`` with ``next``, a struct of ``columns`` of the next row by descending doc_id; the last meets the first.

    Rows are dealt to ranges of doc_id, each sorted by itself. The first row of a range
    also visits the range before it, so neighbours meet without one global sort.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 10 * parts).alias("edges")).collect()[0][0]
    edges = F.array(*(F.lit(e) for e in sorted(set(edges or []))))
    placed = docs.withColumn("range", F.size(F.filter(edges, lambda e: e < F.col("doc_id"))))
    firsts = placed.groupBy("range").agg(F.max("doc_id").alias("doc_id"))
    down = Window.orderBy(F.desc("range"))
    visits = firsts.select("doc_id", F.coalesce(F.lag("range").over(down), F.min("range").over(Window.partitionBy())).alias("visited"))
    guests = placed.join(F.broadcast(visits), "doc_id").withColumn("range", F.col("visited")).drop("visited")
    both = placed.withColumn("guest", F.lit(0)).unionByName(guests.withColumn("guest", F.lit(1)))
    order = Window.partitionBy("range").orderBy("guest", F.desc("doc_id"), *columns)
    return both.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("guest = 0").drop("guest", "range")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint, as in ``as_text``, beside that of an edited copy and the likeness to the next document.

    The edited text has its last half replaced by as many characters of the next
    document's start (all of it if shorter). Takes (doc_id, text); a null text is empty;
    rows without a doc_id are left out. Repeated rows are documents of their own, side by
    side in the order.
    """
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    joined = with_next_document(source, ["text"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.col("next.text"), F.lit(1), half))
    joined = joined.withColumn("edited", edited).withColumn("fingerprint", text_anchors(F.col("text")))
    joined = joined.withColumn("edited_fingerprint", text_anchors(F.col("edited")))
    return joined.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), text_anchors(F.col("next.text"))).alias("near_next"),
    )


def edited_fingerprints_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table."""
    return edited_fingerprints(spark.read.parquet(os.path.join(base_dir, "documents.parquet")))
