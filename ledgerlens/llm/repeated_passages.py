"""Removing passages that occur more than once, exactly and to the byte.

A byte goes if it lies in a string of LENGTH bytes that starts somewhere else as
well. Comparing all suffixes of a corpus is out of reach, so strings first meet by
an anchor: the smallest-hashed 32 bytes among them. Equal strings have equal
anchors, and neighbouring strings mostly share one, so a document becomes a short
list of runs of strings.

1. Runs meet by anchor. An anchor found once ends there. Runs with the same anchor
   and the same bytes around it are repeated as a whole.
2. Where runs share an anchor but differ around it, at the edges of a passage,
   their bytes are gathered and a suffix array is built over them. Its longest
   previous factors, from the previous and next smaller positions in suffix
   order, say which strings occurred before. Where a great many runs share an anchor,
   as at the edges of a passage that a third of all documents hold, no task could take
   all their bytes: there every string meets its equals by its own hash.
3. Each document takes the repeated stretches out of its text.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .blocks import arrow_rows, split_by_part, unpack
from .hashing import constants, mix64

LENGTH = 200
ANCHOR = 32
SEGMENT = 1 << 20
#: From so many equal runs in one task's stretch of documents on, only one is sent on.
MANY = 8
PART_TEXT_BYTES = 16 << 20
COMPARED_BYTES = 1 << 20
#: Differing runs of one anchor whose bytes one task compares; beyond it each of their strings is looked up by itself.
CROWD = 20_000
WHOLE, COMPARE, SINGLY = 1, 2, 4

_CODES = constants(256, 31)
_FACTOR = constants(3, 32)
_RUN = np.dtype([("anchor", "<u8"), ("around", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("strings", "<i4"), ("known", "<i4")])


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    odd = int(_FACTOR[0])
    tables = [np.full(n, f, dtype=np.uint64) for f in (odd, pow(odd, -1, 1 << 64))]
    for t in tables:
        t[0] = 1
    return np.cumprod(tables[0], dtype=np.uint64), np.cumprod(tables[1], dtype=np.uint64)


def anchor_runs(data: np.ndarray, powers: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Runs of neighbouring strings of LENGTH bytes with one anchor, for up to a few SEGMENTs of bytes."""
    if len(data) < LENGTH:
        return np.empty(0, _RUN)
    codes = _CODES[data]
    hashes, width, factor = codes, 1, _FACTOR[1:2]
    while width < ANCHOR:
        hashes = hashes[:-width] * factor + hashes[width:]
        width, factor = 2 * width, factor * factor
    hashes = mix64(hashes)
    low = np.uint64((1 << 24) - 1)
    least = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    width, span = 1, LENGTH - ANCHOR + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    place = (least & low).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    strings = np.diff(np.r_[starts, len(place)])
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes * powers[0][: len(data)], out=sums[1:])
    content = (sums[starts + strings + LENGTH - 1] - sums[starts]) * powers[1][starts]
    shape = ((place[starts] - starts) * 1024 + strings).astype(np.uint64) * _FACTOR[2:3]
    runs = np.zeros(len(starts), _RUN)
    runs["anchor"], runs["around"] = hashes[place[starts]], mix64(content + shape)
    runs["start"], runs["strings"] = starts, strings
    return runs


def _home(docs: np.ndarray, parts: int) -> np.ndarray:
    return (mix64(docs.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)


def _joined(runs: np.ndarray) -> np.ndarray:
    """Runs of repeated strings by document and place; those that follow each other without a gap become one."""
    if not len(runs):
        return runs
    runs = runs[np.lexsort((runs["start"], runs["doc"]))]
    ends = runs["start"] + runs["strings"]
    at = np.flatnonzero(np.r_[True, (runs["doc"][1:] != runs["doc"][:-1]) | (runs["start"][1:] != ends[:-1])])
    joined = runs[at]
    joined["strings"] = np.add.reduceat(runs["strings"], at)
    return joined


def _packed(runs: np.ndarray, parts: int, many_from: int) -> pa.RecordBatch:
    """Runs by the part of their anchor. Of ``many_from`` or more equal runs one goes on, marked; all are answered at once."""
    runs = runs[np.lexsort((runs["doc"], runs["around"], runs["anchor"]))]
    new = np.r_[True, (runs["anchor"][1:] != runs["anchor"][:-1]) | (runs["around"][1:] != runs["around"][:-1])]
    at = np.flatnonzero(new)
    equal = np.diff(np.r_[at, len(runs)])
    many = np.repeat(equal >= many_from, equal)
    sent = runs[~many | new]
    sent["known"] = many[~many | new]
    rows = [(p, own.tobytes(), b"") for p, (own,) in split_by_part((sent["anchor"] % np.uint64(parts)).astype(np.int64), sent)]
    done = runs[many]
    done["known"] = WHOLE
    done = _joined(done)
    rows += [(p, b"", own.tobytes()) for p, (own,) in split_by_part(_home(done["doc"], parts), done)]
    return _batch(rows, ["part", "runs", "answers"], [pa.int32(), pa.binary(), pa.binary()])


def _deal_runs(parts: int):
    """All runs of the documents, packed by part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _power_tables(SEGMENT + LENGTH)
        held, count = [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.empty(0, np.uint8)
                for at in range(0, max(1, len(data) - LENGTH + 1), SEGMENT):
                    own = anchor_runs(data[at : at + SEGMENT + LENGTH - 1], powers)
                    own["doc"], own["start"] = doc, own["start"] + at
                    held.append(own)
                    count += len(own)
                if count >= 1 << 19:
                    yield _packed(np.concatenate(held), parts, MANY)
                    held, count = [], 0
        if count:
            yield _packed(np.concatenate(held), parts, MANY)

    return run


def _match_runs(parts: int):
    """Answers for one part's runs: repeated as a WHOLE, to COMPARE by their bytes or SINGLY, or none."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        runs = unpack(frame["runs"], _RUN)
        runs = runs[np.lexsort((runs["start"], runs["doc"], runs["around"], runs["anchor"]))]
        rows = [(p, b"", a) for p, a in zip(frame["part"], frame["answers"]) if a]
        if len(runs):
            new_anchor = np.r_[True, runs["anchor"][1:] != runs["anchor"][:-1]]
            new = new_anchor | np.r_[True, runs["around"][1:] != runs["around"][:-1]]
            kind, group = np.cumsum(new) - 1, np.cumsum(new_anchor) - 1
            repeated = (np.bincount(kind) > 1) | (np.bincount(kind, runs["known"]) > 0)
            kinds = np.bincount(group[new])
            mixed = (kinds > 1) & (np.bincount(group[new], ~repeated) > 0)
            further = np.where(kinds > CROWD, SINGLY, COMPARE)[group]
            answer = np.where(repeated[kind], WHOLE, 0) | np.where(new & mixed[group], further, 0)
            runs["known"] = answer
            runs = runs[answer > 0]
            rows += [(p, b"", own.tobytes()) for p, (own,) in split_by_part(_home(runs["doc"], parts), runs)]
        return pd.DataFrame(rows, columns=["part", "runs", "answers"])

    return run


def _by_document(frame: pd.DataFrame) -> pd.DataFrame:
    """One row for each document with its answered runs."""
    runs = unpack(frame["answers"], _RUN)
    pieces = split_by_part(np.unique(runs["doc"], return_inverse=True)[1], runs)
    told = lambda own, answer: own[own["known"] & answer > 0]
    rows = [
        (int(own["doc"][0]), _joined(told(own, WHOLE)).tobytes(), told(own, COMPARE).tobytes(), told(own, SINGLY).tobytes())
        for _, (own,) in pieces
    ]
    return pd.DataFrame(rows, columns=["doc", "whole", "compare", "singly"])


def _cut_bytes(parts: int):
    """The bytes of every run to compare, by the part of its anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for compare, text in zip(batch.column("compare"), batch.column("text")):
                own, data = np.frombuffer(compare.as_py(), _RUN), text.as_buffer().to_pybytes()
                runs.append(own)
                texts += [data[s : s + n + LENGTH - 1] for s, n in zip(own["start"].tolist(), own["strings"].tolist())]
            if not texts:
                continue
            runs = np.concatenate(runs)
            owner = np.arange(len(runs))
            rows = [
                (p, runs[own].tobytes(), b"".join(texts[i] for i in own))
                for p, (own,) in split_by_part((runs["anchor"] % np.uint64(parts)).astype(np.int64), owner)
            ]
            yield _batch(rows, ["part", "runs", "data"], [pa.int32(), pa.binary(), pa.binary()])

    return run


def _single_strings(data: np.ndarray, runs: np.ndarray, powers: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Every string of ``runs`` as a run of its own, under two hashes of its bytes; ``data`` holds the runs' bytes in turn."""
    strings = runs["strings"].astype(np.int64)
    within = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    sizes = strings + LENGTH - 1
    at = np.repeat(np.cumsum(sizes) - sizes, strings) + within
    single = np.repeat(runs, strings)
    single["start"] += within.astype(np.int32)
    single["strings"], single["known"] = 1, 0
    for name, power in (("anchor", 1), ("around", 2)):
        up, down = (table[: len(data)] ** np.uint64(power) for table in powers)
        sums = np.r_[np.zeros(1, np.uint64), np.cumsum(_CODES[data] * up, dtype=np.uint64)]
        single[name] = mix64((sums[at + LENGTH] - sums[at]) * down[at])
    return single


def _deal_strings(parts: int):
    """The strings to look up singly, packed by part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _power_tables(SEGMENT)
        # a run's strings share an anchor, so it has fewer than 2 * LENGTH bytes
        most = SEGMENT // (2 * LENGTH)
        for batch in batches:
            runs, texts = [], []
            for singly, text in zip(batch.column("singly"), batch.column("text")):
                own, data = np.frombuffer(singly.as_py(), _RUN), text.as_buffer().to_pybytes()
                runs.append(own)
                texts += [data[s : s + n + LENGTH - 1] for s, n in zip(own["start"].tolist(), own["strings"].tolist())]
            runs = np.concatenate(runs) if runs else np.empty(0, _RUN)
            for at in range(0, len(runs), most):
                data = np.frombuffer(b"".join(texts[at : at + most]), np.uint8)
                yield _packed(_single_strings(data, runs[at : at + most], powers), parts, MANY)

    return run


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """The rank of each of ``starts`` by its next ``length`` bytes, and all positions' ranks by fewer bytes on the way.

    Each round joins as many ranks of the round before as fit in 64 bits: three, or two
    from two million positions on.
    """
    bits = 21 if len(data) < (1 << 21) - 1 else 32
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    keys = np.zeros(len(data), np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | padded[i : i + len(data)]
    levels = [(8, _ranks(keys))]
    while True:
        width, ranks = levels[-1]
        most = min(length, width * (63 // bits if bits == 21 else 2))
        ranks = np.r_[ranks + 1, np.zeros(length, np.int64)]
        at = starts if most == length else np.arange(len(data))
        keys, done = ranks[at], width
        while done < most:
            done = min(done + width, most)
            keys = keys << bits | ranks[at + done - width]
        if most == length:
            return _ranks(keys), levels
        levels.append((most, _ranks(keys)))


def _common_prefixes(data: np.ndarray, levels: list, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, up to ``length``."""
    at = np.zeros(len(a), np.int64)
    last, room = len(data) - 1, np.minimum(length, len(data) - np.maximum(a, b))
    for width, ranks in reversed(levels):
        for _ in range(3):
            same = ranks[np.minimum(a + at, last)] == ranks[np.minimum(b + at, last)]
            at += np.where(same & (at + width <= room), width, 0)
    going = np.ones(len(a), bool)
    for _ in range(7):
        going &= at < room
        going &= data[np.minimum(a + at, last)] == data[np.minimum(b + at, last)]
        at += going
    return at


def longest_previous_factors(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ascending ``starts`` the longest match with an earlier one, up to ``length``; and the ranks.

    In suffix order the best earlier match of a position is the nearest smaller position
    on either side. Taking positions out from the last to the first leaves exactly those
    two as neighbours.
    """
    ranks, levels = suffix_order(data, starts, length)
    order = np.argsort(ranks, kind="stable")
    near = _common_prefixes(data, levels, starts[order[:-1]], starts[order[1:]], length)
    shared = [0, *near.tolist(), 0]
    place = np.empty(len(starts), np.int64)
    place[order] = np.arange(len(starts))
    before, after = list(range(-1, len(starts))), list(range(1, len(starts) + 2))
    found = [0] * len(starts)
    for i, r in zip(range(len(starts) - 1, -1, -1), place[::-1].tolist()):
        left, right = shared[r], shared[after[r]]
        found[i] = max(left, right)
        shared[after[r]] = min(left, right)
        if before[r] >= 0:
            after[before[r]] = after[r]
        before[after[r]] = before[r]
    return np.array(found), ranks


def _compare_runs(frame: pd.DataFrame) -> pd.DataFrame:
    """Stretches of strings that occur more than once among one part's bytes."""
    runs, data = unpack(frame["runs"], _RUN), unpack(frame["data"], np.uint8)
    if not len(runs):
        return pd.DataFrame({"doc": [], "stretches": []})
    strings = runs["strings"].astype(np.int64)
    sizes = strings + LENGTH - 1
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(runs)), strings)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    factors, ranks = longest_previous_factors(data, first[owner] + within)
    again = np.isin(ranks, ranks[factors >= LENGTH])
    owner, within = owner[again], within[again]
    if not len(owner):
        return pd.DataFrame({"doc": [], "stretches": []})
    new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (within[1:] != within[:-1] + 1)])
    out = np.zeros(len(new), _RUN)
    out["doc"], out["start"] = runs["doc"][owner[new]], runs["start"][owner[new]] + within[new]
    out["strings"] = np.diff(np.r_[new, len(owner)])
    pieces = split_by_part(np.unique(out["doc"], return_inverse=True)[1], out)
    return pd.DataFrame([(int(own["doc"][0]), own.tobytes()) for _, (own,) in pieces], columns=["doc", "stretches"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated stretches."""
    for batch in batches:
        rows = []
        for doc, text, *lists in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "whole", "stretches"))):
            text = text or b""
            runs = np.frombuffer(b"".join(x for found in lists for x in found or ()), _RUN)
            cover = np.zeros(len(text) + 1, np.int32)
            np.add.at(cover, runs["start"], 1)
            np.add.at(cover, runs["start"] + runs["strings"] + LENGTH - 1, -1)
            gone = np.cumsum(cover[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if len(runs) else text
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((doc, len(text), len(text) - len(kept), spans, kept))
        for at in range(0, len(rows), 500):
            yield _batch(rows[at : at + 500], ["doc", "n_bytes", "n_removed", "n_spans", "kept"], [pa.int64()] * 4 + [pa.binary()])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept): each text's UTF-8 bytes without those in repeated strings.

    A string of LENGTH bytes is repeated if it starts anywhere else, in the same document
    or another; all its occurrences go, judged on the input. ``n_spans`` counts the
    stretches removed. A null text is empty. Ids must be whole numbers; a row without one
    is left out. Rows with the same id are documents of their own, each with its own result.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    # written once, so that every later read sees the same key on the same row
    source = cut_lineage(source.where("id is not null").withColumn("doc", F.monotonically_increasing_id()))
    total = source.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    parts = max(1, math.ceil(total / PART_TEXT_BYTES))

    packed = "part int, runs binary, answers binary"
    dealt = source.select("doc", "text").mapInArrow(_deal_runs(parts), packed)
    matched = dealt.groupBy("part").applyInPandas(_match_runs(parts), packed)
    answered = "doc bigint, whole binary, compare binary, singly binary"
    answers = matched.groupBy("part").applyInPandas(_by_document, answered)
    with arrow_rows(docs.sparkSession, 1000):
        answers = cut_lineage(answers)

    asked = answers.where(F.octet_length("compare") > 0).select("doc", "compare")
    sizes = answers.agg(*(F.sum(F.octet_length(c)).alias(c) for c in ("compare", "singly"))).collect()[0]
    parts = max(1, math.ceil((sizes["compare"] or 0) // _RUN.itemsize * 1.5 * LENGTH / COMPARED_BYTES))
    regions = source.join(asked, "doc").select("compare", "text").mapInArrow(_cut_bytes(parts), "part int, runs binary, data binary")
    edges = regions.groupBy("part").applyInPandas(_compare_runs, "doc bigint, stretches binary")
    if sizes["singly"]:
        # a run has up to LENGTH strings, each as large as the run itself
        parts = math.ceil(sizes["singly"] * LENGTH / PART_TEXT_BYTES)
        asked = answers.where(F.octet_length("singly") > 0).select("doc", "singly")
        strings = source.join(asked, "doc").select("singly", "text").mapInArrow(_deal_strings(parts), packed)
        met = strings.groupBy("part").applyInPandas(_match_runs(parts), packed).groupBy("part").applyInPandas(_by_document, answered)
        edges = edges.unionByName(met.select("doc", F.col("whole").alias("stretches")))
    edges = edges.groupBy("doc").agg(F.collect_list("stretches").alias("stretches"))

    whole = answers.select("doc", F.array("whole").alias("whole"))
    joined = source.join(whole, "doc", "left").join(edges, "doc", "left").select(F.col("id").alias("doc"), "text", "whole", "stretches")
    out = joined.mapInArrow(_remove, "doc bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return out.withColumnRenamed("doc", id_col)


def remove_repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of the whole ``documents`` table, as counts and a digest of the kept bytes."""
    kept = remove_repeated_passages(spark.read.parquet(os.path.join(base_dir, "documents.parquet")))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
