"""The stages from raw documents to packed sequences, on small made-up documents."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.session import cut_lineage

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def made_up_documents():
    """Texts in two made-up languages with copies, a near copy, a repeated row, a made-up password and texts without letters."""
    rng = random.Random(3)
    syllables = {"xx": ["ka", "to", "mi", "ra"], "yy": ["sch", "ung", "ein", "der"]}
    write = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=5)) for _ in range(n))
    rows = [(i, write(lang, 80), lang, "abc"[i % 3]) for i in range(80) for lang in [("xx", "yy")[i % 2]]]
    rows += [(100, rows[0][1], "xx", "a"), (101, rows[1][1] + " " + write("yy", 2), "yy", None), rows[5]]
    rows += [(102, write("xx", 60) + " password=katomira1", None, "b")]
    rows += [(103, None, "xx", "a"), (104, "", None, "b"), (105, "12 34 !", "yy", "c")]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def test_each_stage_keeps_what_it_should(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES:
        kept.append(cut_lineage(stage(spark, kept[-1], "")))
    assert all(frame.columns == docs.columns for frame in kept[:-1])
    ids = [sorted(r["doc_id"] for r in frame.select("doc_id").collect()) for frame in kept]
    _, identified, single, clean, mixed, packed = ids
    assert identified == sorted([*range(80), 5, 100, 101, 102])
    assert single == clean == [*range(80), 102]
    text, n_chars = kept[3].where("doc_id = 102").select("text", "n_chars").first()
    assert "katomira1" not in text and len(text) == n_chars
    assert set(mixed) <= set(clean) and set(packed) == set(mixed)
    assert kept[-1].groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").isEmpty()


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
