"""Text operators against direct computations on small made-up documents."""

import base64
import hashlib
import os
import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import jaccard, language, mixing, repeated_passages, secret_scan, sequence_packing, syncmers

from .documents import SCHEMA, made_up

ROWS = made_up()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def runs_of(text):
    w = words_of(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_all_pairs(docs, no_docs):
    sets = {doc: runs_of(text) for doc, text, *_ in ROWS}
    group = {d: d for d in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = {r[0]: (r[1], r[2]) for r in jaccard.near_duplicates(docs).collect()}
    assert len(links) > 5 and got == {d: (len(s), group[d]) for d, s in sets.items()}
    assert jaccard.near_duplicates(no_docs).count() == 0
    kept = jaccard.drop_near_duplicates(docs.unionByName(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns


def test_documents_that_share_an_id_stay_apart(spark):
    rng = random.Random(4)  # made-up words
    write = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(60))
    a, b, c = write(), write(), write()
    docs = spark.createDataFrame([(5, a), (5, b), (7, a + " end"), (9, b + " end"), (9, c), (9, c), (11, None), (11, None), (None, a)], "doc_id int, text string")
    got = sorted(jaccard.near_duplicates(docs.repartition(3)).collect())
    assert got == [(5, 56, 5), (5, 56, 5), (7, 57, 5), (9, 56, 9), (9, 56, 9), (9, 57, 5), (11, 0, 11), (11, 0, 11)]
    kept = sorted(jaccard.drop_near_duplicates(docs).collect(), key=str)
    assert kept == sorted([(5, a), (5, b), (9, c), (11, None), (None, a)], key=str)


def test_parts_use_all_bits():
    parts = jaccard._part(np.arange(1_000_000, dtype=np.uint64), 200_000)
    assert len(np.unique(parts)) > 195_000


def test_common_tokens_answered_early_change_nothing(docs, monkeypatch):
    expected = sorted(jaccard.near_duplicates(docs).collect())
    monkeypatch.setattr(jaccard, "MANY", 2)
    monkeypatch.setattr(jaccard, "PART_TEXT_BYTES", 5000)
    assert sorted(jaccard.near_duplicates(docs).collect()) == expected


def removed(rows=ROWS, length=repeated_passages.LENGTH):
    texts = [(doc, (text or "").encode()) for doc, text, *_ in rows]
    seen = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    for doc, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        yield doc, len(t), len(t) - len(kept), len(re.findall(b"\1+", gone)), kept


def test_repeated_passages_equal_a_count_of_all_strings(docs, no_docs, monkeypatch):
    expected = sorted(removed())
    assert sum(r[2] for r in expected) > 1000
    assert sorted((*r[:4], bytes(r[4])) for r in repeated_passages.remove_repeated_passages(docs).collect()) == expected
    monkeypatch.setattr(repeated_passages, "MANY", 2)
    monkeypatch.setattr(repeated_passages, "SEGMENT", 700)
    assert sorted((*r[:4], bytes(r[4])) for r in repeated_passages.remove_repeated_passages(docs).collect()) == expected
    monkeypatch.setattr(repeated_passages, "CROWD", 0)
    monkeypatch.setattr(repeated_passages, "_compare_runs", lambda frame: pytest.fail("crowded edges compared in one task"))
    assert sorted((*r[:4], bytes(r[4])) for r in repeated_passages.remove_repeated_passages(docs).collect()) == expected
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_repeated_passages_of_rows_with_the_same_id(spark):
    rng = random.Random(7)  # made-up words
    write = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage = write(60)
    same, long, short = write(80), write(300) + passage + write(20), write(5) + passage
    rows = [(1, same), (1, same), (2, long), (2, short), (2, None), (3, write(90) + passage + write(9)), (4, write(100))]
    expected = sorted(removed(rows))
    assert [r[2] > 0 for r in expected] == [True, True, False, True, True, True, False]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string").repartition(3))
    assert sorted((*r[:4], bytes(r[4])) for r in found.collect()) == expected


def test_mix_meets_its_targets(docs, no_docs):
    rows = mixing.mix_sources(docs).collect()
    sizes = {doc: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text, *_ in ROWS}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    source = {r[0]: r[3] for r in ROWS}
    taken, targets = Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        targets[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - t) <= 2 for s, t in targets.items())
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-6
    assert targets["b"] == pytest.approx(2 * targets["a"]) and targets["ä"] == pytest.approx(3 * targets["a"])
    assert mixing.mix_sources(docs).exceptAll(mixing.mix_sources(docs)).isEmpty()
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_sources(no_docs).count() == 0 and mixing.mixed_documents(no_docs).count() == 0


def test_fingerprints_of_edited_texts(docs, no_docs):
    ordered = sorted(((r[0], r[1] or "") for r in ROWS), reverse=True)
    got = {r["doc_id"]: r for r in syncmers.edited_fingerprints(docs).collect()}
    for i, (doc, text) in enumerate(ordered):
        following, half = ordered[(i + 1) % len(ordered)][1], len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[doc]["n_chars"] == len(text)
        assert got[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        if text.count(" ") > 60 and len(runs_of(text) & runs_of(following)) < 5:
            assert got[doc]["near_edited"] > got[doc]["near_next"]
    assert got[0]["fingerprint"] == got[180]["fingerprint"]
    assert syncmers.edited_fingerprints(no_docs).count() == 0


def anchors_of(spark, texts):
    """Anchors of each text, found by trying every run of padded words; hashes of single words come from Spark."""
    rows = [(i, re.findall(syncmers._WORD, (text or "").lower())) for i, text in enumerate(texts)]
    words = spark.createDataFrame([(w,) for w in {w for _, own in rows for w in own}], "word string")
    hashes = {r[0]: r[1] for r in words.select("word", F.xxhash64("word")).collect()}
    edge = [2**63 - 1] * 4
    for _, own in rows:
        padded = [*edge, *(hashes[w] for w in own), *edge] if own else []
        runs = [(padded[i : i + 5], i - 4) for i in range(len(padded) - 4)]
        yield [at for run, at in runs if min(run) in (run[0], run[-1])]


def test_anchors_equal_a_search_of_all_runs(spark):
    texts = [text for _, text, *_ in ROWS] + ["吾輩は猫である。名前はまだ無い。どこで生れたか", "one two", "ไทย text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r[0]: r[1] for r in docs.select("doc_id", syncmers.as_text(syncmers.text_anchors(F.col("text")))).collect()}
    for i, expected in enumerate(anchors_of(spark, texts)):
        assert [int(x.split(":")[1]) for x in got[i].split()] == expected


def test_texts_without_spaces_have_a_likeness(spark):
    half = "".join(chr(0x4E00 + 37 * i % 5000) for i in range(200))  # made-up text
    docs = spark.createDataFrame([(2, half + half[::-1]), (1, "x" * 900)], "doc_id int, text string")
    assert 0.2 < syncmers.edited_fingerprints(docs).where("doc_id = 2").first()["near_edited"] < 0.9


def test_fingerprints_locate_a_short_passage_in_long_texts(spark):
    rng = random.Random(5)  # made-up words
    write = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passage, first, second = write(60), write(10_000), write(10_000)
    first[7000:7060] = second[300:360] = passage
    docs = spark.createDataFrame([(2, " ".join(first)), (1, " ".join(second))], "doc_id int, text string")
    got = {r["doc_id"]: r for r in syncmers.edited_fingerprints(docs).collect()}
    at = [{a: int(word) for a, word in (x.split(":") for x in got[i]["fingerprint"].split(" "))} for i in (2, 1)]
    common = at[0].keys() & at[1].keys()
    assert len(common) > 10 and {(at[0][a] - at[1][a], 7000 <= at[0][a] <= 7055) for a in common} == {(6700, True)}
    assert got[2]["near_next"] == got[1]["near_next"] == len(common) / len(at[0].keys() | at[1].keys())
    second[5000] = "other"
    changed = spark.createDataFrame([(1, " ".join(second))], "doc_id int, text string")
    assert syncmers.edited_fingerprints(changed).first()["fingerprint"] != got[1]["fingerprint"]


def test_pieces_rebuild_every_document_and_fill_sequences(docs, no_docs):
    folder = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = sequence_packing.token_pieces(docs, folder, capacity=64)
    found: dict = {}
    for r in pieces.orderBy("doc_id", "piece").collect():
        own = found.setdefault(r["doc_id"], [])
        assert r["start"] == len(own) and r["length"] <= 64 and (r["piece"] == 0 or r["length"] == 64)
        own += np.frombuffer(r["ids"], "<u4").tolist()
    assert found == {doc: exact.encode(text or "", add_special_tokens=False).ids + [2] for doc, text, *_ in ROWS}
    used: dict = {}
    for r in sequence_packing.pack_pieces(pieces.drop("ids"), capacity=64).collect():
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spans in used.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and sum(spans[-1]) <= 64
    assert len(used) <= 1.05 * sum(n for s in used.values() for _, n in s) / 64 + 1
    assert sequence_packing.packed_layout(no_docs, folder).count() == 0


def test_language_of_held_out_texts(spark, no_docs):
    rng = random.Random(2)
    syllables = {"xx": ["ka", "to", "mi", "ra"], "yy": ["sch", "ung", "ein", "der"]}  # made-up languages
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randint(3, 200)))
    rows = [(i, text(lang), lang) for i in range(300) for lang in [("xx", "yy")[i % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, "xx"), (901, "❤️ 12 !", "xx"), (902, "kato", None)], "doc_id int, text string, lang string")
    known = language.fit_dictionaries(docs.where("doc_id < 200"), sample_rows=50, dictionary_bytes=20_000)
    got = {r["doc_id"]: r for r in language.identify_language(docs, known).collect()}
    assert sum(got[i]["lang_pred"] == lang for i, _, lang in rows[200:]) >= 98
    assert [(got[i]["lang_pred"], got[i]["accepted"]) for i in (900, 901)] == [("und", False)] * 2
    assert all(0 <= r["score"] <= 1 for r in got.values())
    wide = docs.withColumn("text", F.translate("text", "abcdefghiklmnorstu", "абцдефгхиклмноpсту"))
    sizes = {len(known["xx"]) for known in (language.fit_dictionaries(d, sample_rows=50, dictionary_bytes=2_000) for d in (docs, wide))}
    assert max(sizes) <= 2_000 and min(sizes) > 1_500
    assert language.fit_dictionaries(no_docs) == {} and language.identify_language(no_docs, {}).count() == 0


def test_secrets_by_looks_and_by_structure(spark, no_docs):
    # all made up for this test: no real keys or passwords
    item = lambda tag, value: bytes([tag, len(value)]) + value
    key = item(0x30, item(2, b"\0") + item(0x30, item(6, b"\x2b\x65\x70")) + item(4, item(4, bytes(range(32)))))
    broken = bytes([0x30, len(key)]) + key[2:]
    url = lambda data: base64.urlsafe_b64encode(data).decode().rstrip("=")
    token = ".".join([url(b'{"alg":"HS256"}'), url(b'{"sub":"1"}'), "c2ln"])
    texts = {
        1: 'é PassWord = "hunter2x" and token:abc',
        2: "AKIA" + "A1" * 8 + " AKIASHORT " + "0f" * 12,
        3: base64.b64encode(key).decode() + " " + key.hex(),
        4: base64.b64encode(broken).decode() + " eyJub3QganNvbg.eyJ.x",
        5: f"see {token}.",
        6: None,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secret_scan.secret_spans(docs).collect()}
    assert got[1] == [("assign", 2, 22)] and [s[0] for s in got[2]] == ["access", "hex"]
    assert [s[0] for s in got[3]].count("private_key") == 2
    assert got[4] == [] and got[5] == [("signed_token", 4, 4 + len(token))] and got[6] == []
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(docs).collect()}
    assert clean[1] == 'é [assign]" and token:abc' and clean[5] == "see [signed_token]." and clean[6] is None
    report = {r["doc_id"]: r for r in secret_scan.secret_report(secret_scan.secret_spans(docs)).collect()}
    assert report[1]["base_sha256"] == hashlib.sha256(b"assign:2:22").hexdigest() and report[6]["spans"] == ""
    assert secret_scan.secret_spans(no_docs).count() == 0


def test_plain_secrets_equal_a_search_of_each_pattern():
    rng = random.Random(9)  # made-up texts, no real keys or passwords
    parts = ["password", "PassWD", "secret", "ſecret", "token", "api_key", "APIkey", '"', "'", " ", "  ", ":", "=", ": ", "\n", "\t", "é", "AKIA", "A1" * 8]
    parts += ["AKIA" + "Z9" * 9, "0f" * 6, "0f" * 12, "ABCdef", "x", "hunter2", "/+_.-", "日本"]
    found = Counter()
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 40)))
        assign = re.finditer("(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)", text)
        expected = [(*m.span(), "assign") for m in assign if len(m[2]) >= 6]
        expected += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        spans = [s for s in secret_scan.find_spans(text) if s[2] in ("assign", "access", "hex")]
        assert sorted(spans) == sorted(expected), text
        found.update(kind for *_, kind in spans)
    assert min(found[kind] for kind in ("assign", "access", "hex")) > 50


def test_private_keys_are_found_whole_whatever_surrounds_them():
    # all made up for this test: no real keys
    item = lambda tag, value: bytes([tag, 0x82, *len(value).to_bytes(2, "big")]) + value
    field = lambda value: len(value).to_bytes(4, "big") + value
    inner = item(4, random.Random(3).randbytes(301))
    der = bytes([0x30, 0x82, *(len(inner) + 10).to_bytes(2, "big")]) + b"\2\1\0" + b"\x30\5\6\3\x2b\x65\x70" + inner
    ssh = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(bytes(51)) + field(bytes(range(136)))
    for key in (der, ssh):
        padded = base64.b64encode(key).decode()
        for code in (padded, padded.rstrip("=")):
            lines = [code[i : i + 64] for i in range(0, len(code), 64)]
            for gap in ("", "\n", "\r\n", "\n    ", "\\n", "\\r\\n", "\\\\n"):
                written = gap.join(lines)
                for before in ("", "key: ", "-----\\n", "Word\n", "A" * 50 + "\n"):
                    for after in ("", " word", "\nword and more", "\n7", "\\n-----END", "\n  next: 1"):
                        spans = [s for s in secret_scan.find_spans(before + written + after) if s[2] == "private_key"]
                        assert spans == [(len(before), len(before + written), "private_key")], (gap, before, after)
        spans = secret_scan.find_spans(f"{padded}\n{padded}\n{key.hex()}ab")
        assert [b - a for a, b, kind in spans if kind == "private_key"] == [len(padded)] * 2 + [2 * len(key)]
    assert not any(s[2] == "private_key" for s in secret_scan.find_spans(base64.b64encode(der).decode()[:200] + "\nand so on"))


def test_repeated_key_beginnings_take_linear_time():
    # made up for this test: beginnings of keys without their ends
    for start in ("MIIEvQIBADANBgkqhkiG9w0BAQEFAASC", "b3BlbnNzaC1rZXktdjEA", "308204bd020100300d06092a864886f7"):
        seconds = []
        for n in (4_000, 32_000):
            before = time.process_time()
            secret_scan.find_spans(start * n)
            seconds.append(time.process_time() - before)
        assert seconds[1] < 24 * max(seconds[0], 0.02)
