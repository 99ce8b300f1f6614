"""Language identification by compression.

For each language some labelled text serves as a raw zstandard dictionary. A
text is in the language whose dictionary makes it smallest. When the runner-up
comes close, the text is rejected as undecided.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
CHUNK_CHARS = 300
LEVEL = 9
#: A text of one chunk is too short for one reading; it is encoded with so many parts of each dictionary.
SHORT_PARTS = 8
#: Bytes that a frame takes besides its content.
FRAME_BYTES = 8
#: A text whose best encoding is smaller than the next by a lower share is rejected.
MIN_MARGIN = 0.005


def plain_letters(text: F.Column) -> F.Column:
    """The text's words in lower case with everything but letters and their marks as single spaces.

    Null becomes empty, and so does a text without letters, whatever marks it has.
    """
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")
    return F.when(text.rlike(r"\p{L}"), words).otherwise(F.lit(""))


def fit_dictionaries(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_rows: int = 200,
    dictionary_bytes: int = 100_000,
) -> dict[str, bytes]:
    """A dictionary of text for each language, at most ``dictionary_bytes`` long.

    It is made of up to ``sample_rows`` labelled texts a language, picked by a hash
    of their id. Each may give an equal share of the bytes, in any script. Rows without a
    language or text are left out. These two bounds are all that is ever sent to the driver.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.lit(7)).alias("h"))
    share = F.least(F.lit(1.0), F.lit(4.0 * sample_rows) / F.count(F.lit(1)))
    shares = rows.groupBy("lang").agg(share.alias("share"))
    few = rows.join(F.broadcast(shares), "lang").where(F.pmod("h", F.lit(1 << 30)) < F.col("share") * (1 << 30))
    few = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("h", "text")))
    few = few.where(F.col("rank") <= sample_rows)
    part = F.lit(dictionary_bytes) / F.count(F.lit(1)).over(Window.partitionBy("lang")) - 1
    share = F.substring(plain_letters(F.col("text")).cast("binary"), F.lit(1), part.cast("int"))
    texts: dict[str, list[bytes]] = {}
    for row in few.select("lang", "rank", share.alias("text")).orderBy("lang", "rank").collect():
        texts.setdefault(row["lang"], []).append(bytes(row["text"]))
    return {lang: b" ".join(own) for lang, own in texts.items()}


def _classifier(dictionaries: dict[str, bytes]):
    """A function from plain text to (language, margin)."""

    def coder(data: bytes) -> zstandard.ZstdCompressor:
        trained = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        trained.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(dict_data=trained, write_checksum=False, write_content_size=False)

    whole = {lang: [coder(data)] for lang, data in sorted(dictionaries.items())}
    parts = {
        lang: whole[lang] + [coder(data[i * len(data) // SHORT_PARTS :][: len(data) // SHORT_PARTS + 8]) for i in range(SHORT_PARTS)]
        for lang, data in sorted(dictionaries.items())
    }

    def classify(text: str) -> tuple[str, float]:
        if not whole or not text.strip():
            return UNDETERMINED, 0.0
        chunks = [text[i : i + CHUNK_CHARS].encode() for i in range(0, len(text), CHUNK_CHARS)]
        coders = whole if len(chunks) > 1 else parts
        sizes = sorted((sum(len(c.compress(x)) - FRAME_BYTES for x in chunks for c in own), lang) for lang, own in coders.items())
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        best, second = max(sizes[0][0], 0), max(sizes[1][0], 1)
        return sizes[0][1], min(1.0, max(0.0, 1 - best / second))

    return classify


def identify_language(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    id_col: str = "doc_id",
    text_col: str = "text",
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """(id, lang_pred, score, accepted) for each row.

    ``score`` is the share by which the best language's encoding is smaller than the
    next one's. Below ``min_margin`` the text is not ``accepted``. A null text, or one
    without letters, is ``und`` with score 0 and not accepted. The whole text counts.
    Each of several equal rows has its own result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = _classifier(dictionaries)
        for batch in batches:
            found = [classify(t.as_py()) for t in batch.column("text")]
            lang, score = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), lang, score], names=["id", "lang_pred", "score"])

    source = docs.select(F.col(id_col).alias("id"), plain_letters(F.col(text_col)).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(run, f"id {id_type}, lang_pred string, score double")
    accepted = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_margin)
    return found.select(F.col("id").alias(id_col), "lang_pred", "score", accepted.alias("accepted"))


def keep_identified(
    docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", min_margin: float = MIN_MARGIN
) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language ``identify_language`` accepts."""
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = _classifier(dictionaries)
        for batch in batches:
            found = [classify(t.as_py()) for t in batch.column(batch.num_columns - 1)]
            kept = pa.array([lang != UNDETERMINED and score >= min_margin for lang, score in found], pa.bool_())
            rows = batch.select(list(range(batch.num_columns - 1))).filter(kept)
            yield pa.RecordBatch.from_arrays(rows.columns, names=schema.names)

    return docs.select("*", plain_letters(F.col(text_col)).alias("letters only")).mapInArrow(run, schema)


def is_held_out(id_col: str = "doc_id") -> F.Column:
    """Whether a document belongs to the quarter that is never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def identify_language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of the whole ``documents`` table, learned from three quarters of its labels."""
    docs = spark.read.parquet(os.path.join(base_dir, "documents.parquet"))
    held_out = F.coalesce(is_held_out(), F.lit(False))
    found = identify_language(docs, fit_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
