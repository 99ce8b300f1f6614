"""Importance resampling: draw the documents that look most like a target collection.

Documents and target texts become runs of words, each counted in a hashed bucket. A
bucket that is more frequent in the target than in the documents has a high gain. A
document weighs the mean gain of its runs; with Gumbel noise added, taking the highest
scores draws documents without replacement in proportion to their importance.

Texts are read once. Their bucket numbers are written, two bytes a run, and both the
counts and the weights come from them.
"""

from __future__ import annotations

import math
import os
import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import sort_rows
from ..session import cut_lineage

#: A word is a run of digits, letters a-z and characters beyond ASCII, whose UTF-8 bytes are all from 0x80 on.
_WORD = rb"[0-9a-z\x80-\xFF]"
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_SEPARATORS = re.compile(rb"[^0-9a-z\x80-\xFF]+")


def run_pattern(words: int) -> regex.Pattern:
    """Runs of ``words`` whole words with single spaces between; to be searched with overlaps."""
    return regex.compile(rb"(?<!%b)%b++(?: %b++){%d}(?!%b)" % (_WORD, _WORD, _WORD, words - 1, _WORD))


def run_hashes(text: bytes, patterns: list[regex.Pattern]) -> np.ndarray:
    """The CRC-32 of every run of words that one of ``patterns`` finds in the text."""
    plain = _SEPARATORS.sub(b" ", text.translate(_LOWER))
    spans = (zlib.crc32(match[0]) for pattern in patterns for match in pattern.finditer(plain, overlapped=True))
    return np.fromiter(spans, np.uint32)


def _hash_texts(longest: int, buckets: int, dtype: type):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [run_pattern(n) for n in range(1, longest + 1)]
        single = patterns[:1]
        for batch in batches:
            packed, words = [], []
            for text in batch.column("text"):
                text = text.as_py() or b""
                found = run_hashes(text, patterns)
                packed.append((found % np.uint32(buckets)).astype(dtype).tobytes())
                words.append(len(found) if longest == 1 else len(run_hashes(text, single)))
            columns = [batch.column("id"), pa.array(words, pa.int64()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "runs"])

    return run


def _count_buckets(runs: DataFrame, buckets: int, dtype: type) -> np.ndarray:
    """How many runs each bucket holds: one partial count a task, then a sum; ``buckets`` numbers reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column("runs"):
                counts += np.bincount(np.frombuffer(packed.as_py(), dtype), minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["bucket", "n"])

    rows = runs.select("runs").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    counts[[r["bucket"] for r in rows]] = [r["n"] for r in rows]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the log of its smoothed share of the target over that of the source, rounded down."""
    s_all, t_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    shares = zip(source.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in shares], np.int64)


def _weigh(gains: np.ndarray, dtype: type):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = [], []
            for packed in batch.column("runs"):
                own = np.frombuffer(packed.as_py(), dtype)
                sizes.append(len(own))
                weights.append(int(gains[own].sum()) // len(own) if len(own) else 0)
            columns = [batch.column("id"), batch.column("n_words"), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_features", "weight"])

    return run


def resample_like(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest_run: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, n_features, weight, score, rank) for each document; ``rank`` numbers those that are drawn, from 1.

    Of the documents with at least ``least_words`` words the ``percent`` with the highest
    scores are drawn, ties by smaller id. Features are all runs of 1 to ``longest_run``
    words, repeats counted, A-Z as a-z. Texts without words, null ones included, weigh 0.
    The noise depends on ``seed`` and the id only, so reruns agree. Repeated rows are
    documents of their own; a null id comes last among equal scores. ``target`` needs
    the column ``text_col`` alone; if it is empty, all buckets count as equally likely there.
    """
    dtype = np.uint16 if buckets <= 1 << 16 else np.uint32
    hash_texts, text = _hash_texts(longest_run, buckets, dtype), F.col(text_col).cast("binary").alias("text")
    source = docs.select(F.col(id_col).alias("id"), text)
    id_type = source.schema["id"].dataType.simpleString()
    runs = cut_lineage(source.mapInArrow(hash_texts, f"id {id_type}, n_words bigint, runs binary"))
    wanted = target.select(F.lit(0).alias("id"), text).mapInArrow(hash_texts, "id int, n_words bigint, runs binary")
    gains = bucket_gains(_count_buckets(runs, buckets, dtype), _count_buckets(wanted, buckets, dtype))
    weighed = runs.mapInArrow(_weigh(gains, dtype), f"id {id_type}, n_words bigint, n_features bigint, weight bigint")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / float(1 << 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    enough = F.col("n_words") >= least_words
    drawn = runs.where(enough).count() * percent // 100
    order = [enough.desc(), F.desc("score"), F.asc_nulls_last("id"), F.asc("weight"), F.asc("n_features")]
    placed = sort_rows(scored, order, "rank")
    rank = F.when(enough & (F.col("rank") <= drawn), F.col("rank"))
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))


def resample_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the ``documents`` table, drawn to look like the texts of ``benchmark``."""
    docs, target = (spark.read.parquet(os.path.join(base_dir, f"{name}.parquet")) for name in ("documents", "benchmark"))
    return resample_like(docs, target)
