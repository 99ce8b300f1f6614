"""Packing documents into fixed-length token sequences with bounded-space best fit.

Each task packs its own stream of pieces and keeps a fixed number of sequences
open. They are filed by free space, with one bit for each amount, so the tightest
sequence that takes a piece is one bit operation away. When too many are open the
fullest is closed.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer

from ..session import cut_lineage_counted

END_ID = 2
PIECES_PER_TASK = 200_000


class OpenBins:
    """At most ``most`` open bins of ``capacity``, found by free space."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bits = 0
        self.open = 0
        self.made = 0

    def put(self, length: int) -> tuple[int, int]:
        """(bin, offset) for a piece: the open bin with the least free space that takes it, else a new one."""
        fitting = self.bits >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self.open == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
            space, number = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            self.by_space[left].append(number)
            self.bits |= 1 << left
            self.open += 1
        return number, self.capacity - space

    def _take(self, space: int) -> int:
        own = self.by_space[space]
        number = own.pop()
        if not own:
            self.bits ^= 1 << space
        self.open -= 1
        return number


def pack_pieces(pieces: DataFrame, capacity: int = 1024, open_bins: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each one lies, without gaps.

    ``pieces`` needs a ``length`` column from 1 to ``capacity``; all other columns are
    kept. Pieces are dealt to tasks by a hash of the whole row, about PIECES_PER_TASK
    each. A task takes them in runs of about ``open_bins``, the longest of a run
    first, which leaves less room unused than a random order. Reruns agree.
    """
    pieces, rows = cut_lineage_counted(pieces)
    kept = pieces.columns
    tasks = max(1, -(-rows // PIECES_PER_TASK))
    run_of = F.pmod(F.shiftrightunsigned("hashed", 20), F.lit(max(1, rows // tasks // open_bins)))
    mixed = pieces.withColumn("hashed", F.xxhash64(*kept)).withColumn("run", run_of)
    dealt = mixed.repartition(tasks, "hashed").sortWithinPartitions("run", F.desc("length"), "hashed", *kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [bins.put(n) for n in batch.column("length").to_pylist()]
            columns = [batch.column(c) for c in kept]
            columns += [pa.array([first + p[0] for p in places], pa.int64()), pa.array([p[1] for p in places], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(run, f"{schema}, sequence_id bigint, offset bigint")


#: Text on which both encoders below were compared character by character: ASCII and Latin letters with accents.
_PLAIN = re.compile(r"[\t\n\r\x20-\x7eÀ-ſ]*")
_LONG_RUN = re.compile(r"\S{1000}|\s{1000}|<\|endoftext\|>")


def text_encoder(folder: str):
    """A function from texts to token ids of the byte-level vocabulary in ``folder``.

    Plain Latin text goes through the faster of two encoders of the same vocabulary;
    other scripts, special tokens and very long runs through the other.
    """
    path = os.path.join(folder, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    letters = {c: b for b, c in _byte_letters().items()}
    ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items() if t != "<|endoftext|>"}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    fast = tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    general = cache(lambda: Tokenizer.from_file(path))

    def encode(text: str) -> list[int]:
        if _PLAIN.fullmatch(text) and not _LONG_RUN.search(text):
            return fast.encode_ordinary(text)
        return general().encode(text, add_special_tokens=False).ids

    return encode


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def token_pieces(
    docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, piece, start, length, ids): each document's token ids and an end id, in pieces of at most ``capacity``.

    Only the first piece of a longer document is shorter than ``capacity``. ``ids`` holds
    little-endian unsigned 32-bit numbers. A null text is empty: one piece with the end id.
    """

    def pieces(number, ids: np.ndarray) -> Iterator[tuple]:
        first = len(ids) % capacity or capacity
        cuts = [0, *range(first, len(ids) + 1, capacity)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            yield number, piece, a, b - a, ids[a:b].tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_dir)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for number, text in zip(part.column("id").to_pylist(), part.column("text")):
                    rows += pieces(number, np.array([*encode(text.as_py() or ""), END_ID], dtype="<u4"))
                types = [part.schema.field("id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["id", "piece", "start", "length", "ids"]
                )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(run, f"id {id_type}, piece int, start bigint, length bigint, ids binary")
    return found.withColumnRenamed("id", id_col)


def pack_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of the whole ``documents`` table lies in sequences of 1024 tokens."""
    docs = spark.read.parquet(os.path.join(base_dir, "documents.parquet"))
    return packed_layout(docs, os.environ["TOKENIZER_DIR"])


def packed_layout(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """The packed pieces with a checksum in place of their token ids."""
    pieces = token_pieces(docs, tokenizer_dir)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
