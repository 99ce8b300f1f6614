"""Near-duplicate documents: an exact Jaccard join on word shingles, filtered under several token orders.

Two documents link when their sets of word shingles have a Jaccard similarity of
at least a threshold. A pair that similar must share a token among the first
few of each set under *any* global order of the tokens. So candidates are
first found under one order, rare tokens first, and then have to share such a
prefix token under further orders as well before the sets are compared.

The steps, each linear in the number of tokens:

1. Tokens of all documents are dealt to parts by hash, packed into arrays. A part
   keeps the tokens that more than one document has, with their document counts;
   very common tokens are told apart before and share the last place in the order.
   Tokens of one document alone come first in every order, so most documents
   have no shared prefix token and leave here.
2. Documents with equal sets are joined by the hash of the set; one of them
   stands for all.
3. Under each order, documents with the same first token are compared with the
   smallest of them: one pair a document, also in a group of thousands of copies.
   These links already connect most groups.
4. What is left are pairs of *different* components that share a prefix token and
   pass the length and bitmap bounds. They are compared too, so no link between
   components is missed, while pairs within a component are never listed.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import connected_components
from .hashing import constants, mix64, shingle_sets
from .blocks import arrow_rows, from_six_bytes, split_by_part, text_slices, to_six_bytes, unpack

ORDERS = 4
BITMAP_WORDS = 16
PART_TEXT_BYTES = 4 << 20
#: Tokens that a task gathers before it deals them out.
TASK_TOKENS = 1 << 18
#: From so many documents of one task's stretch on, a token counts as common.
MANY = 8
COMMON = 255
NO_DOCUMENT = -(1 << 63)

_TOKEN_BITS = np.uint64((1 << 48) - 1)
_ORDER_CODES = constants(ORDERS, 21)
_PACKED = "part int, docs binary, sizes binary, counts binary, tokens binary, uses binary"
_DOCS = "doc bigint, size bigint, set_hash string, unshared int, prefix int, prefix_tokens array<bigint>, first array<bigint>, bits array<bigint>, tokens binary"


def needed_overlap(size: int, percent: int) -> int:
    """Tokens that a set of ``size`` shares at least with any set it links to."""
    return -(-size * percent // 100)


def _part(values: np.ndarray, parts: int) -> np.ndarray:
    """One of ``parts`` parts for each document or token, by all of its 64 bits."""
    return (mix64(values.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _packed_rows(part: np.ndarray, docs: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, uses: np.ndarray | None) -> list[tuple]:
    """One row for each part: its documents, their set sizes, their numbers of tokens here, and those tokens."""
    rows = []
    for p, (own, size, token, used) in split_by_part(part, docs, sizes, tokens, tokens if uses is None else uses):
        order = np.argsort(own, kind="stable")
        own = own[order]
        at = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        counts = np.diff(np.r_[at, len(own)]).astype(np.int32)
        used = b"" if uses is None else used[order].tobytes()
        rows.append((p, own[at].tobytes(), size[order][at].tobytes(), counts.tobytes(), to_six_bytes(token[order]), used))
    return rows


def _unpacked(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, set size, token and use of every entry."""
    counts = unpack(frame["counts"], np.int32)
    docs, sizes = np.repeat(unpack(frame["docs"], np.int64), counts), np.repeat(unpack(frame["sizes"], np.int32), counts)
    return docs, sizes, from_six_bytes(b"".join(frame["tokens"])), unpack(frame["uses"], np.uint8)


def _deal_tokens(words: int, parts: int):
    """Each document's tokens by part.

    A token that many documents of one task share is known to be common. It goes on
    once, under no document, and the documents get their answer at once. So a token
    held by a large share of all documents never gathers in its part. Every document
    also answers itself with token 0, by which the documents without shared tokens stay.
    """

    def packed(docs: list, sets: list) -> pa.RecordBatch:
        lengths = [len(x) for x in sets]
        docs, sizes = np.array(docs, dtype=np.int64), np.array(lengths, dtype=np.int32)
        hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(docs)), lengths)
        order = np.argsort(hashes)
        hashes, owner = hashes[order], owner[order]
        new = np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)]
        equal = np.diff(np.r_[np.flatnonzero(new), len(hashes)])
        many = np.repeat(equal >= MANY, equal)
        sent = ~many | new
        part = _part(hashes, parts)
        tokens = hashes & _TOKEN_BITS
        senders = np.where(many, NO_DOCUMENT, docs[owner])
        rows = _packed_rows(part[sent], senders[sent], sizes[owner][sent], tokens[sent], None)
        known = np.r_[owner[many], np.arange(len(docs))]
        answers = np.r_[tokens[many], np.zeros(len(docs), np.uint64)]
        uses = np.r_[np.full(int(many.sum()), COMMON, np.uint8), np.zeros(len(docs), np.uint8)]
        rows += _packed_rows(_part(docs, parts)[known], docs[known], sizes[known], answers, uses)
        types = [pa.int32(), *[pa.binary()] * 5]
        names = ["part", "docs", "sizes", "counts", "tokens", "uses"]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, sets, held = [], [], 0
        for batch in batches:
            for piece in text_slices(batch, "text"):
                docs += piece.column("doc").to_pylist()
                for own in shingle_sets(piece.column("text"), words):
                    sets.append(own)
                    held += len(own) + 1
                if held >= TASK_TOKENS:
                    yield packed(docs, sets)
                    docs, sets, held = [], [], 0
        if docs:
            yield packed(docs, sets)

    return run


def _shared_tokens(parts: int):
    """Of one part's tokens those of several documents, with how many have them, dealt to the documents' parts."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        answered = frame["uses"].map(len) > 0
        rows = list(frame[answered].itertuples(index=False, name=None))
        docs, sizes, tokens, _ = _unpacked(frame[~answered])
        order = np.argsort(tokens)
        docs, sizes, tokens = docs[order], sizes[order], tokens[order]
        at = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]][: len(tokens)])
        counts = np.diff(np.r_[at, len(tokens)])
        common = np.logical_or.reduceat(docs == NO_DOCUMENT, at) if len(at) else np.empty(0, bool)
        uses = np.repeat(np.where(common, COMMON, np.minimum(counts, COMMON - 1)).astype(np.uint8), counts)
        keep = (uses > 1) & (docs != NO_DOCUMENT)
        docs = docs[keep]
        rows += _packed_rows(_part(docs, parts), docs, sizes[keep], tokens[keep], uses[keep])
        return pd.DataFrame(rows, columns=["part", "docs", "sizes", "counts", "tokens", "uses"])

    return run


def _describe(doc: int, size: int, tokens: np.ndarray, percent: int) -> tuple:
    """One document's row; ``tokens`` are its shared ones in the first order."""
    unshared = size - len(tokens)
    prefix = size - needed_overlap(size, percent) + 1 - unshared
    if size == 0 or prefix <= 0:
        return doc, size, None, unshared, 0, None, None, None, None
    whole = hashlib.blake2b(np.sort(tokens).tobytes(), digest_size=16).hexdigest() if unshared == 0 else None
    first = [int((tokens * code).min().view(np.int64)) for code in _ORDER_CODES]
    slots = np.bincount((tokens * _ORDER_CODES[0] >> np.uint64(40)).astype(np.int64) % (BITMAP_WORDS * 64), minlength=BITMAP_WORDS * 64)
    bits = np.packbits((slots & 1).astype(bool)).view(np.int64)
    return doc, size, whole, unshared, prefix, tokens[:prefix].view(np.int64), first, bits, to_six_bytes(tokens)


def _gather_documents(percent: int):
    """One row for each document of a part; those that can't link to any other carry no tokens."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        docs, sizes, tokens, uses = _unpacked(frame)
        order = np.lexsort((tokens, uses, docs))
        docs, sizes, tokens = docs[order], sizes[order], tokens[order]
        new = np.r_[True, (docs[1:] != docs[:-1]) | (tokens[1:] != tokens[:-1])]
        docs, sizes, tokens = docs[new], sizes[new], tokens[new]
        at = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
        rows = [
            _describe(int(docs[a]), int(sizes[a]), tokens[a + 1 : b], percent) for a, b in zip(at, np.r_[at[1:], len(docs)])
        ]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in _DOCS.split(", ")])

    return run


def _linked(percent: int):
    """Pairs whose sets are similar enough; every further order's prefixes must meet before the sets are compared."""

    def similar(a: np.ndarray, b: np.ndarray, row: dict) -> bool:
        for code in _ORDER_CODES[1:3]:
            x, y = np.sort(a * code)[: row["prefix_a"]], np.sort(b * code)[: row["prefix_b"]]
            if not np.isin(x, y, assume_unique=True).any():
                return False
        both = np.sort(np.concatenate([a, b]))
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= percent * (row["size_a"] + row["size_b"] - common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if similar(from_six_bytes(row["tokens_a"]), from_six_bytes(row["tokens_b"]), row):
                    kept.append((row["a"], row["b"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[i] for k in kept], pa.int64()) for i in range(2)], names=["a", "b"]
            )

    return run


def _verify(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The links among ``pairs(a, b)``, written at once."""
    side = lambda s: docs.select(F.col("doc").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("size", "prefix", "tokens")))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    with arrow_rows(pairs.sparkSession, 256):
        return cut_lineage(both.mapInArrow(_linked(percent), "a bigint, b bigint"))


def _first_token_pairs(heads: DataFrame) -> DataFrame:
    """Each document with the smallest one that has the same first token, under each order."""
    keys = heads.select("doc", F.posexplode("first").alias("order", "token"))
    leaders = keys.groupBy("order", "token").agg(F.min("doc").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keys.join(leaders, ["order", "token"]).where("doc <> a").select("a", F.col("doc").alias("b")).distinct()


def _pairs_between_components(heads: DataFrame, docs: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share a prefix token of the first order and pass the length and bitmap bounds."""
    placed = heads.select("doc").join(components, F.col("doc") == F.col("node"), "left")
    placed = placed.select("doc", F.coalesce("component", "doc").alias("component"))
    prefixes = docs.join(placed, "doc").select("doc", "component", F.explode("prefix_tokens").alias("token"))
    open_tokens = prefixes.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    entries = prefixes.join(open_tokens.select("token"), "token")
    entries = entries.join(docs.select("doc", "size", "unshared", "bits"), "doc")
    a, b = (entries.select("token", *(F.col(c).alias(f"{c}_{s}") for c in entries.columns if c != "token")) for s in "ab")
    differing = sum((F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(BITMAP_WORDS)), F.lit(0))
    total = F.col("size_a") + F.col("size_b")
    near = (
        (F.col("doc_a") < F.col("doc_b"))
        & (F.col("component_a") != F.col("component_b"))
        & (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
        & ((differing + F.col("unshared_a") + F.col("unshared_b")) * (100 + percent) <= total * (100 - percent))
    )
    return a.join(b, "token").where(near).select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).distinct()


def _grouped(source: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc, size, component) for ``source(doc, text)``, where equal numbers mean copies of one document."""
    total = source.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    parts = max(1, math.ceil(total / PART_TEXT_BYTES))

    dealt = source.mapInArrow(_deal_tokens(words, parts), _PACKED)
    shared = dealt.groupBy("part").applyInPandas(_shared_tokens(parts), _PACKED)
    with arrow_rows(source.sparkSession, 1000):
        described = cut_lineage(shared.groupBy("part").applyInPandas(_gather_documents(percent), _DOCS))

    linkable = described.where("tokens is not null")
    copies = linkable.where("set_hash is not null").groupBy("set_hash").agg(F.min("doc").alias("head"), F.count(F.lit(1)).alias("n"))
    copies = copies.where("n > 1").select("set_hash", "head")
    standing = linkable.select("doc", "set_hash").join(copies, "set_hash", "left")
    standing = cut_lineage(standing.select("doc", F.coalesce("head", "doc").alias("head")))

    heads = standing.where("doc = head").select("doc").join(linkable.select("doc", "first"), "doc")
    links = _verify(_first_token_pairs(heads), linkable, percent)
    components = connected_components(links)
    rest = _pairs_between_components(heads, linkable, components, percent)
    links = links.unionByName(_verify(rest, linkable, percent))
    components = connected_components(links)

    grouped = standing.join(components, F.col("head") == F.col("node"), "left")
    grouped = grouped.select("doc", F.coalesce("component", "head").alias("component"))
    return described.select("doc", "size").join(grouped, "doc", "left").select("doc", "size", F.coalesce("component", "doc").alias("component"))


def _document_key(docs: DataFrame, id_col: str, text_col: str) -> tuple[Column, bool]:
    """A number for each document, and whether it is the id: where rows share an id, a hash of id and text tells them apart."""
    number = F.col(id_col).cast("bigint")
    shared = docs.select(number.alias("id")).where("id is not null").groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (number, True) if shared.isEmpty() else (F.when(number.isNotNull(), F.xxhash64(number, text_col)), False)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75
) -> DataFrame:
    """(id, n_shingles, component_id) for each document: its number of distinct shingles and its group.

    Documents link when ``100 * shared >= percent * all`` of their distinct runs of
    ``words`` words. A group is everything reachable over links, named after its
    smallest id. A text with fewer words is one run; a null or blank text has none
    and links with nothing. Rows that share an id are documents of their own; rows
    without an id are left out. An empty table gives an empty result.
    """
    key, is_id = _document_key(docs, id_col, text_col)
    source = docs.select(key.alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    found = _grouped(source, words, percent)
    if is_id:
        return found.select(F.col("doc").alias(id_col), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), key.alias("doc")).where("doc is not null")
    rows = cut_lineage(rows.join(found, "doc"))
    named = rows.groupBy("component").agg(F.min("id").alias("component_id"))
    # a document without words is alone, also beside a copy
    component = F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id"))
    return rows.join(named, "component").select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are the first of their group by id.

    Of equal rows one stays. Rows without an id stay, and so do other texts under the
    same id, unless they are near duplicates themselves.
    """
    key, is_id = _document_key(docs, id_col, text_col)
    keyed = docs.withColumn("document key", key)
    found = _grouped(docs.select(key.alias("doc"), F.col(text_col).alias("text")).where("doc is not null"), words, percent)
    if is_id:
        later = found.where("doc <> component").select(F.col("doc").alias("document key"))
        return keyed.join(cut_lineage(later), "document key", "left_anti").select(docs.columns)
    ids = docs.select(F.col(id_col).cast("bigint").alias("id"), key.alias("doc")).where("doc is not null").distinct()
    placed = cut_lineage(ids.join(found, "doc"))
    firsts = placed.groupBy("component").agg(F.min(F.struct("id", "doc"))["doc"].alias("document key")).select("document key")
    one_each = keyed.join(cut_lineage(firsts), "document key", "left_semi").dropDuplicates(["document key"])
    return one_each.unionByName(keyed.where(F.col("document key").isNull())).select(docs.columns)


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(os.path.join(base_dir, "documents.parquet")))
