"""CSV files, plain or in ZIP archives, read by many tasks in bounded memory.

A quoted text may hold line breaks, so a line is not always a row and a file can't be
cut just anywhere. Plain files are dealt out as byte ranges. A first pass counts the
quote marks of every range; their running total says whether a range begins inside a
quoted text. Then each task finds the first true end of a row by itself, and reads on
past the end of its range to finish its last row.

An archive names its members in a directory at its end. The members are dealt out, and
each task reads only the bytes of its own.
"""

from __future__ import annotations

import sys
import zipfile
from collections.abc import Iterator, Mapping
from typing import IO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.csv as pacsv
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage_counted

CSV_BLOCK_BYTES = 16 * 1024 * 1024
#: Bytes of a plain file that one task reads.
RANGE_BYTES = 64 * 1024 * 1024
#: Read at a time to find the end of a row.
STEP_BYTES = 64 * 1024


def open_file(path: str) -> pa.NativeFile:
    """A file by the path that Spark lists it under."""
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    store, inner = fs.FileSystem.from_uri(quote(path, safe="/:@"))
    return store.open_input_file(inner)


def _row_ends(data: bytes, quoted: int) -> np.ndarray:
    """Where rows end, after their line break; ``quoted`` is 1 if the data begins inside a quoted text."""
    codes = np.frombuffer(data, np.uint8)
    breaks = np.flatnonzero(codes == 10)
    marks = np.flatnonzero(codes == 34)
    return breaks[(np.searchsorted(marks, breaks) + quoted) % 2 == 0] + 1


def _first_row(file: pa.NativeFile) -> bytes:
    """The header line."""
    data = b""
    while True:
        more = file.read_at(STEP_BYTES, len(data))
        data += more
        ends = _row_ends(data, 0)
        if len(ends) or not more:
            return data[: ends[0]] if len(ends) else data


def _rows_of_range(file: pa.NativeFile, start: int, end: int, quoted: int) -> bytes:
    """The rows that begin in [start, end), whole; without the header line."""
    # the byte before the range tells whether a row begins right at its start
    first = max(start - 1, 0)
    data = file.read_at(end - first, first)
    quoted ^= start > 0 and data[:1] == b'"'
    ends = _row_ends(data, quoted)
    if not len(ends) or ends[0] == len(data):
        return b""
    pieces = [data[ends[0] :]]
    quoted ^= data.count(b'"') & 1
    finished = ends[-1] == len(data)
    while not finished and (more := file.read_at(STEP_BYTES, end)):
        ends = _row_ends(more, quoted)
        finished = len(ends) > 0
        pieces.append(more[: ends[0]] if finished else more)
        quoted ^= more.count(b'"') & 1
        end += len(more)
    return b"".join(pieces)


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        odd = []
        for row in batch.to_pylist():
            marks = 0
            with open_file(row["path"]) as file:
                for at in range(row["start"], row["end"], CSV_BLOCK_BYTES):
                    marks += file.read_at(min(CSV_BLOCK_BYTES, row["end"] - at), at).count(b'"')
            odd.append(marks % 2)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(odd, pa.int32())], names=["path", "start", "end", "odd"])


def _parsed(file: IO[bytes], headers: list[str], names: list[str], columns: list[str] | None = None) -> Iterator[pa.RecordBatch]:
    """The columns under ``headers`` as text called ``names``; ``columns`` are the file's own if its header line is gone.

    A row may be up to CSV_BLOCK_BYTES long. An empty field is NULL, a quoted empty one is empty text.
    """
    batches = pacsv.open_csv(
        file,
        read_options=pacsv.ReadOptions(block_size=CSV_BLOCK_BYTES, column_names=columns),
        parse_options=pacsv.ParseOptions(newlines_in_values=True),
        convert_options=pacsv.ConvertOptions(
            include_columns=headers,
            column_types={h: pa.string() for h in headers},
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )
    for batch in batches:
        yield pa.RecordBatch.from_arrays(batch.columns, names=names)


def _header_names(header: bytes) -> list[str]:
    return pacsv.read_csv(pa.BufferReader(header), parse_options=pacsv.ParseOptions(newlines_in_values=True)).column_names if header.strip() else []


def csv_rows(spark: SparkSession, path: str, headers: Mapping[str, str] | None = None) -> DataFrame:
    """All rows of the CSV files under ``path`` as text columns.

    ``headers`` maps each wanted column to its name in the header line, which every file
    has; without it all columns of the first file come. A text that holds a quote mark must
    itself be quoted, with the mark doubled.
    """
    files = spark.read.format("binaryFile").load(path).select("path", F.col("length").alias("size")).where("size > 0")
    starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(RANGE_BYTES))
    ranges = files.select("path", "size", F.explode(starts).alias("start"))
    ranges, count = cut_lineage_counted(ranges.select("path", "start", F.least("size", F.col("start") + RANGE_BYTES).alias("end")))
    if headers is None:
        first = ranges.where("start = 0").orderBy("path").limit(1).mapInArrow(_read_names, "name string").collect()
        headers = {row["name"]: row["name"] for row in first}
    names, wanted = list(headers), list(headers.values())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file:
                    data = _rows_of_range(file, row["start"], row["end"], row["quoted"])
                    if data:
                        yield from _parsed(pa.BufferReader(data), wanted, names, _header_names(_first_row(file)))

    marked = ranges.repartition(max(count, 1)).mapInArrow(_count_quotes, "path string, start bigint, end bigint, odd int")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    quoted = F.coalesce(F.sum("odd").over(before) % 2, F.lit(0)).cast("int")
    placed = marked.select("path", "start", "end", quoted.alias("quoted")).repartition(max(count, 1))
    return placed.mapInArrow(read, T.StructType([T.StructField(n, T.StringType()) for n in names]))


def _read_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The names in the header line."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with open_file(path) as file:
                yield pa.RecordBatch.from_arrays([pa.array(_header_names(_first_row(file)), pa.string())], names=["name"])


def zipped_csv_rows(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The named columns, as text, of all CSV files in the ZIP archives under ``path``; archives may have any size."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path).select("path")

    def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_file(path) as file, zipfile.ZipFile(file) as archive:
                    found = [m.filename for m in archive.infolist() if m.filename.lower().endswith(".csv") and m.file_size]
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(found), pa.string()), pa.array(found, pa.string())], names=["path", "member"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file, zipfile.ZipFile(file) as archive, archive.open(row["member"]) as member:
                    yield from _parsed(member, columns, columns)

    members, count = cut_lineage_counted(archives.mapInArrow(list_members, "path string, member string"))
    text = T.StructType([T.StructField(n, T.StringType()) for n in columns])
    return members.repartition(max(count, 1)).mapInArrow(unpack, text)


def typed(text: DataFrame, schema: T.StructType, timestamp_format: str | None = None) -> DataFrame:
    """Text columns in the types of ``schema``; what doesn't fit is NULL."""

    def value(field: T.StructField) -> Column:
        if isinstance(field.dataType, T.TimestampType) and timestamp_format:
            return F.to_timestamp(F.col(f"`{field.name}`"), timestamp_format).alias(field.name)
        return F.col(f"`{field.name}`").try_cast(field.dataType).alias(field.name)

    return text.select(*[value(f) for f in schema.fields])


def inferred_schema(text: DataFrame) -> T.StructType:
    """For each text column the first of int, bigint, double, date and timestamp that every value fits, else text; one pass."""
    types = [T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType(), T.TimestampType()]
    # a date is no longer than its ten characters, else its time would get lost
    fits = lambda c, t: c.try_cast(t).isNotNull() & (F.length(c) <= 10 if isinstance(t, T.DateType) else F.lit(True))
    misfits = lambda c, t: F.count_if(c.isNotNull() & ~fits(c, t))
    columns = [F.col(f"`{name}`") for name in text.columns]
    found = text.agg(*[F.struct(F.count(c), *(misfits(c, t) for t in types)) for c in columns]).collect()[0] if columns else []
    fitting = ([t for t, bad in zip(types, bads) if bad == 0] if values else [] for values, *bads in found)
    return T.StructType([T.StructField(name, next(iter(own), T.StringType())) for name, own in zip(text.columns, fitting)])


# Python workers get these functions with the job; they need no installed copy of the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
