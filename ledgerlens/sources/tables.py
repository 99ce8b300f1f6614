"""Readers for the raw tables and for CSV inputs."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .csv_files import csv_rows, inferred_schema, typed, zipped_csv_rows
from .schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def table_paths(base_dir: str, *names: str) -> list[str]:
    return [table_path(base_dir, n) for n in names]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw table (a Parquet file or folder) with its explicit schema.

    Column pruning and filter pushdown reach the Parquet reader through the
    plan; nothing here forces columns to be read.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def scan_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """A catalog table by name, or a Parquet path."""
    if "/" in name_or_path or name_or_path.endswith(".parquet"):
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    index_col: str | None = None,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """CSV files with a header line each: one file, a folder or a glob, dealt to many tasks also within a file.

    With an explicit schema the columns are found by name, or by the header that ``headers``
    gives for a column; without one all columns come, and one pass over the values finds
    their types. Quoted texts keep their line breaks. An empty field is NULL, a quoted
    empty one is empty text, and what doesn't fit its type is NULL. An unnamed leading
    column (a saved row index) is renamed to ``index_col``.
    """
    if schema is None:
        text = csv_rows(spark, path)
        df = typed(text, inferred_schema(text))
    else:
        df = typed(csv_rows(spark, path, {n: (headers or {}).get(n, n) for n in schema.fieldNames()}), schema)
    if index_col is not None and df.columns and df.columns[0] == "":
        df = df.toDF(index_col, *df.columns[1:])
    return df


def scan_csv_zip(spark: SparkSession, path: str, schema: T.StructType, timestamp_format: str | None = None) -> DataFrame:
    """CSV files with a header line inside ZIP archives, one archive or a folder (glob) of many.

    Archives may have any size: each member is read by a task of its own, piece by piece.
    An empty field is NULL, a quoted empty one is empty text. Timestamps are parsed on read.
    """
    return typed(zipped_csv_rows(spark, path, schema.fieldNames()), schema, timestamp_format)


def import_csv(spark: SparkSession, path: str, base_dir: str, name: str) -> DataFrame:
    """Make CSV files the table ``name`` of ``base_dir``, which the reports read; it must not exist yet.

    ``path`` is a file, folder or glob; one that ends in ``.zip`` means archives.
    """
    scan = scan_csv_zip if path.endswith(".zip") else scan_csv
    scan(spark, path, SCHEMAS[name]).write.mode("errorifexists").parquet(table_path(base_dir, name))
    return read_table(spark, base_dir, name)
