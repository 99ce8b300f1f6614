"""URL filters: allow and block entries in one trie, the longest fitting entry decides.

The trie runs over a host's labels from the right, then over the path's segments. A
walk down it along one URL meets every entry that fits, however many entries there
are. Tries are broadcast in pieces of bounded size; a larger list takes one written
pass a piece.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage

ALLOW, BLOCK = "allow", "block"
#: What the standard ``pages`` table is filtered by.
PAGE_RULES = [
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
]
#: Entries in one trie; at some hundred bytes an entry it stays well below a GB in a worker.
TRIE_RULES = 1_000_000

_MATCH = "struct<length:int, labels:int, verdict:string, rule:string>"


@dataclass(slots=True)
class _Node:
    children: dict[str, _Node] = field(default_factory=dict)
    #: Entries that end here, by the beginning that they ask of the next path segment.
    ends: dict[str, tuple] = field(default_factory=dict)
    end_lengths: set[int] = field(default_factory=set)


class UrlTrie:
    """Entries ``(verdict, host/path)`` for fast lookup.

    An entry fits its host and all subdomains if the URL's path starts with the entry's;
    without a host it fits every one. The longest entry wins, then the one with more
    host labels, then a block entry.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root = _Node()
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            labels = host.lower().split(".")[::-1] if host else []
            *segments, last = (slash + path).split("/")
            node = self.root
            for step in [*labels, *("/" + s for s in segments)]:
                node = node.children.setdefault(step, _Node())
            node.end_lengths.add(len(last))
            node.ends[last] = max(node.ends.get(last, (0, 0, "", "")), (len(rule), len(labels), verdict, rule))

    def match(self, host: str, path: str) -> tuple | None:
        """(length, labels, verdict, rule) of the entry that decides, or None."""
        segments, best = path.split("/"), None
        node = self.root
        for label in [None, *reversed(host.split("."))]:
            node = node if label is None else node.children.get(label)
            if node is None:
                break
            at = node
            for i, segment in enumerate(segments):
                for length in at.end_lengths:
                    found = at.ends.get(segment[:length]) if length <= len(segment) else None
                    best = max(best or found, found) if found else best
                at = at.children.get("/" + segment) if i + 1 < len(segments) else None
                if at is None:
                    break
        return best


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z as a-z, and the path after it.

    Both are empty for a null URL and for one without ``://``.
    """
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", otherwise: str = ALLOW
) -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``, repeated rows and rows without an id included.

    ``rules`` are pairs of ``allow`` or ``block`` and ``host/path`` (see ``UrlTrie``). Where
    none fits, ``rule`` is null and the verdict is ``otherwise``; so it is for null URLs.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col), host.alias("host"), path.alias("path"), F.lit(None).cast(_MATCH).alias("match"))
    for at in range(0, len(rules), TRIE_RULES):
        trie = spark.sparkContext.broadcast(UrlTrie(rules[at : at + TRIE_RULES]))

        @F.arrow_udf(_MATCH)
        def lookup(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            found = [trie.value.match(h.as_py(), p.as_py()) for h, p in zip(hosts, paths)]
            columns = [pa.array([f and f[i] for f in found], t) for i, t in enumerate([pa.int32(), pa.int32(), pa.string(), pa.string()])]
            missing = pa.array([f is None for f in found], pa.bool_())
            return pa.StructArray.from_arrays(columns, ["length", "labels", "verdict", "rule"], mask=missing)

        judged = judged if at == 0 else cut_lineage(judged)
        judged = judged.withColumn("match", F.greatest("match", lookup("host", "path")))
    verdict = F.coalesce("match.verdict", F.lit(otherwise))
    return judged.select(id_col, "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"))


def judge_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every URL of the ``pages`` table."""
    return judge_urls(spark.read.parquet(os.path.join(base_dir, "pages.parquet")), PAGE_RULES)
