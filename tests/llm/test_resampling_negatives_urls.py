"""Importance resampling, hard negatives and URL filters against direct computations on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import hard_negatives, resampling, url_filters

from .documents import SCHEMA, made_up


def features(text, longest=1):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) for r in runs]


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 70_000)])
def test_resampling_equals_a_direct_computation(spark, longest, buckets):
    rows = made_up() + [(500, "one--two_three.FOUR'five " * 9, "en", "a", 1, "r", 1), (None, "no id " * 20, None, None, 1, "r", 1)]
    target = [(text,) for _, text, *_ in made_up(12, seed=9)]
    known = [(doc, *features(text, longest)) for doc, text, *_ in rows]
    s, t = Counter(), Counter()
    for _, _, own in known:
        s.update(x % buckets for x in own)
    for (text,) in target:
        t.update(x % buckets for x in features(text, longest)[1])
    size = lambda c: float(c.total() + buckets)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1.0) * size(s) / ((s[b] + 1.0) * size(t))))
    expected = {}
    for doc, words, own in known:
        weight = sum(gain(x % buckets) for x in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        expected[doc] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = [doc for doc, words, _ in known if words >= 20]
    best = sorted(able, key=lambda d: (-expected[d][2], d is None, d or 0))
    for rank, doc in enumerate(best[: len(able) * 30 // 100]):
        expected[doc][3] = rank + 1
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = resampling.resample_like(docs, spark.createDataFrame(target, "text string"), percent=30, longest_run=longest, buckets=buckets)
    assert {r[0]: list(r[1:]) for r in found.collect()} == expected
    assert sum(r[3] is not None for r in expected.values()) > 10


def test_resampling_of_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame(made_up(), SCHEMA)
    none = docs.limit(0)
    assert resampling.resample_like(none, docs).count() == 0
    twice = resampling.resample_like(docs.unionByName(docs), none, percent=50).collect()
    ranks = sorted(r["rank"] for r in twice if r["rank"])
    assert len(twice) == 2 * docs.count() and ranks == list(range(1, len(ranks) + 1)) and len(ranks) > 20


def test_strassen_is_exact(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 2)
    rng = np.random.default_rng(3)
    for m, k, n in [(1, 1, 1), (7, 5, 9), (16, 16, 16), (3, 33, 12)]:
        a, b = rng.integers(-(2**28), 2**28, (m, k)), rng.integers(-(2**28), 2**28, (k, n))
        assert (hard_negatives.strassen(a, b) == a @ b).all()
        large = hard_negatives.strassen(a.astype(object) << 70, b.astype(object))
        assert (large == (a.astype(object) @ b.astype(object)) * 2**70).all()


def mined(rows, anchors, positives, negatives):
    valid = [(i, lab, [math.floor(256 * x) for x in v]) for i, v, lab in rows if None not in (i, v, lab) and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (anchor, label, own) in enumerate(valid):
        if anchor % anchors:
            continue
        clip = lambda x: max(-(2**63), min(2**63 - 1, x))
        scored = sorted((-clip(sum(a * b for a, b in zip(own, v))), i, lab) for m, (i, lab, v) in enumerate(valid) if m != n and len(v) == len(own))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            out += [(anchor, positive, r + 1, i, -score, -s) for r, (s, i, _) in enumerate(near)]
    return sorted(out)


def test_hard_negatives_equal_a_full_scan(spark, monkeypatch):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(4, 9))
    rows = [(i, (centres[i % 4] + rng.normal(size=9) * 0.8).round(1).tolist(), i % 4 if i % 5 else i % 3) for i in range(240)]
    rows += [(240 + i, rows[3][1], 3 * (i % 2)) for i in range(30)]  # many equal vectors
    rows += [(10, rows[10][1], 1), (None, rows[0][1], 1), (301, None, 1), (302, rows[0][1], None), (303, [None] * 9, 1), (304, [float("nan")] * 9, 1)]
    rows += [(310, [], 1), (320, [1.0, 2.0], 1), (321, [1.0, 3.0], 1), (322, [0.5, 1.5], 2), (330, [1e15] * 9, 1)]
    expected = mined(rows, 10, 3, 4)
    assert len(expected) > 150
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").withColumn("row", F.lit(0)).repartition(3)
    for numbers, tile in ((1 << 20, 4096), (400, 7)):
        monkeypatch.setattr(hard_negatives, "TASK_NUMBERS", numbers)
        monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile)
        monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", tile)
        found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
        assert sorted(map(tuple, found.collect())) == expected
    for nothing in (frame.limit(0), frame.where("vec_id = 5")):
        assert hard_negatives.mine_hard_negatives(nothing, F.col("vec_id") % 10 == 0).count() == 0


RULES = [
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
    ("block", "spam.net"), ("allow", "good.spam.net"), ("block", "/ads/"), ("allow", "same.com/x"), ("block", "same.com/x"),
    ("allow", "b.org/"), ("block", "org/x/"),
]
URLS = [
    "http://example.org/es/1", "https://WWW.Example.org/en/17?x=/es/", "http://a.example.org/en/2", "http://notexample.org/es/", "http://example.org",
    "http://example.org?x#y", "http://x.com/fr/", "http://x.com/fr", "http://x.com/de/a://b/", "spam.net/", "://spam.net", "http://spam.net#a",
    "http://good.spam.net/ads/x", "http://bad.spam.net/", "http://other.net/ads/1", "http://same.com/xyz", "http://b.org/x/", "http://example.org:80/es/",
    "", None, "http://", "http:///ads/", "http://É.ORG/\nnew?line", "http://a.b.c.d.org/" + "y/" * 3000,
]


def test_url_verdicts_equal_a_list_search(spark, monkeypatch):
    def judged(url):
        found = re.search(r"(?s)://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
        fits = []
        for verdict, rule in RULES:
            own, slash, start = rule.partition("/")
            if (not own or host == own or host.endswith("." + own)) and path.startswith(slash + start):
                fits.append((len(rule), len(own.split(".")) if own else 0, verdict, rule))
        _, _, verdict, rule = max(fits, default=(0, 0, "allow", None))
        return host, path, rule, verdict

    rows = [(i, url) for i, url in enumerate(URLS)] + [(0, URLS[0]), (None, URLS[1])]
    pages = spark.createDataFrame(rows, "page_id bigint, url string").withColumn("host", F.lit("extra")).repartition(3)
    expected = sorted(((i, *judged(url)) for i, url in rows), key=str)
    assert {r[4] for r in expected} == {"allow", "block"} and len({r[3] for r in expected}) > 8
    for pieces in (100, 5):
        monkeypatch.setattr(url_filters, "TRIE_RULES", pieces)
        assert sorted(map(tuple, url_filters.judge_urls(pages, RULES).collect()), key=str) == expected
    assert {r["verdict"] for r in url_filters.judge_urls(pages, [], otherwise="block").collect()} == {"block"}
    assert url_filters.judge_urls(pages.limit(0), RULES).count() == 0
