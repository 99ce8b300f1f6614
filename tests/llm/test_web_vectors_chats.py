"""Web archives, vector search, quotations and components on small made-up rows."""

import gzip
import hashlib
import os
import random
import textwrap

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import nearest_vectors, warc
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.quotations import link_quotations
from ledgerlens.session import scratch_path


def test_archived_pages_come_back_through_the_index(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 3)
    page = "<p>é</p>" * 200
    rows = [(i, f"http://h{i % 3}.example.org/p{i % 5}?q=ü {i % 2}", f"<b>{i}</b>" * i) for i in range(40)]
    rows += [(50, "http://a.org/", page), (51, None, page), (52, "http://a.org/", page), (53, "no url\r\n", None), (54, "http://[bad", "x"), (55, "", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("key", F.lit(1)).repartition(4)
    archive = warc.write_archive(pages, scratch_path(spark, "archive"))
    got = {r["page_id"]: r for r in warc.read_captures(archive, pages).collect()}
    assert len(got) == len(rows)
    for number, _, html in rows:
        payload = (html or "").encode()
        r = got[number]
        assert (r["stated_bytes"], r["stated_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        if number in (50, 51):
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", 52, None)
        else:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, payload)
    some = warc.read_captures(archive, pages.where("page_id in (7, 52)").unionByName(pages.where("page_id = 7").withColumn("page_id", F.lit(999).cast("bigint"))))
    assert sorted(r["page_id"] for r in some.collect()) == [7, 52]
    files = [f for f in os.listdir(archive.folder) if f.endswith(".warc.gz")]
    records = b"".join(gzip.open(os.path.join(archive.folder, f)).read() for f in files)
    assert records.count(b"WARC/1.0\r\n") == len(rows)
    nothing = pages.limit(0)
    assert warc.read_captures(archive, nothing).count() == 0


def test_pages_that_share_an_id_keep_their_payloads(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 2)
    shared, own = "<p>shared</p>" * 100, "<p>own</p>" * 200  # made-up pages
    rows = [(5, "http://a.org/", shared), (5, "http://a.org/", own), (9, "http://b.org/", shared), *[(7, "http://a.org/", "x")] * 5]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = warc.read_captures(warc.write_archive(pages, scratch_path(spark, "archive")), pages).collect()
    found = sorted((r["page_id"], r["record_type"], r["refers_to"], r["payload"] and bytes(r["payload"]).decode()) for r in got)
    assert found == [(5, "response", None, own), (5, "revisit", 9, None), *[(7, "response", None, "x")] * 5, (9, "response", None, shared)]


def test_top_products_equal_a_full_scan(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=6).round(1).tolist() for i in range(300)}
    vectors |= {300: vectors[0], 301: None, 302: [1.0, None, 0.0, 0.0, 0.0, 0.0], 303: [float("nan")] * 6, 304: [float("inf")] * 6, 305: [1e12] * 6, 306: []}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<double>")
    valid = {i: [int(np.floor(x * 256)) for x in v] for i, v in vectors.items() if v and all(x is not None and np.isfinite(x) for x in v)}
    expected = []
    for q in [i for i in valid if i % 50 == 0]:
        scored = sorted((-sum(a * b for a, b in zip(valid[q], v)), i) for i, v in valid.items() if i != q)[:5]
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scored)]
    for shard, leaf in ((50_000, 128), (60, 4)):
        monkeypatch.setattr(nearest_vectors, "SHARD_ROWS", shard)
        monkeypatch.setattr(nearest_vectors, "LEAF_ROWS", leaf)
        monkeypatch.setattr(nearest_vectors, "LANE_QUERIES", 3)
        got = nearest_vectors.top_inner_products(rows, F.col("vec_id") % 50 == 0).collect()
        assert sorted(map(tuple, got)) == sorted(expected)
    assert nearest_vectors.top_inner_products(rows.limit(0), F.lit(True)).count() == 0


def test_quotes_lead_to_the_answered_message(spark):
    # a made-up conversation
    rows = [
        (1, 0, "user", "Shall we meet?\nBring the plan."),
        (1, 1, "user", "Another matter entirely."),
        (1, 2, "assistant", "On Monday they wrote:\n> Shall we meet?\nYes, at noon."),
        (1, 3, "user", "> > shall we  meet\r\n> Yes, at noon.\r\nGood."),
        (1, 4, "user", "> never written here\nHm."),
        (1, 5, "user", None),
        (2, 0, "user", "> Yes, at noon.\nOther conversation."),
        (2, None, "user", ""),
    ]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("line", F.lit(0))
    got = {(r["conv_id"], r["turn"]): r for r in link_quotations(messages).collect()}
    assert [got[1, t]["reply_to"] for t in range(6)] == [None, None, 0, 2, None, None]
    assert [got[1, t]["depth"] for t in range(6)] == [0, 0, 1, 2, 0, 0]
    assert [got[1, t]["position"] for t in range(6)] == [0, 3, 1, 2, 4, 5]
    assert [got[1, t]["text"] for t in (2, 3, 4)] == ["Yes, at noon.", "Good.", "Hm."] and got[1, 5]["text"] is None
    assert got[2, 0]["reply_to"] is None and got[2, None]["text"] == ""
    assert [(got[1, t]["quotes"], got[1, t]["unlinked_quotes"]) for t in (3, 4, 5)] == [(2, []), (1, ["never written here"]), (0, [])]
    assert link_quotations(messages.limit(0)).count() == 0


def test_quotes_wrapped_anew_find_their_message(spark):
    # made-up conversations: every reply quotes some sentences of one earlier message and what that one quoted
    rng = random.Random(8)
    sentence = lambda: " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(8, 30))) + rng.choice(".!?")
    wrap = lambda text, width, mark: [mark + line for line in textwrap.wrap(text, width)]
    rows, answered = [], {}
    for conv in range(6):
        own: list[list[str]] = []
        for turn in range(12):
            own.append([sentence() for _ in range(4)])
            lines = wrap(" ".join(own[turn]), 40, "")
            if turn % 4:
                at = answered[conv, turn] = rng.randrange(turn)
                above = answered.get((conv, at))
                older = [] if above is None else ["> They wrote on Monday; Ann schrieb:", *wrap(" ".join(own[above]), rng.randint(20, 70), ">> ")]
                lines = ["On Monday they wrote:", *older, *wrap(" ".join(own[at][1:3]), rng.randint(20, 70), "> "), "", *lines]
            rows.append((conv or None, turn, "user", "\n".join(lines)))
    messages = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(3)
    got = {(r["conv_id"] or 0, r["turn"]): r for r in link_quotations(messages).collect()}
    assert {at: r["reply_to"] for at, r in got.items() if r["reply_to"] is not None} == answered
    assert all(r["unlinked_quotes"] == [] and ">" not in r["text"] for r in got.values())
    for conv in range(6):
        assert sorted(r["position"] for (c, _), r in got.items() if c == conv) == list(range(12))
    assert all(got[conv, turn]["position"] > got[conv, at]["position"] for (conv, turn), at in answered.items())


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(6, 40)] + [(70, 70), (None, 3), (60, 61), (61, 60)]
    rng.shuffle(links)
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {i: 100 for i in range(100, 141)} | {i: 5 for i in range(5, 40)} | {60: 60, 61: 60}
