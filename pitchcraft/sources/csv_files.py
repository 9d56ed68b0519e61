"""Typed tables from folders of CSV files.

Every file begins with its own header line, and columns are found by name there, so
files may order them differently or hold more.  Spark reads all files with the same
header in one scan.  Records may span lines, which is why one task reads a whole file:
exports are best kept as many files of a few hundred MB at most.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchcraft.sources.csv_lines import NULL_TEXTS, typed_value

BLANKS = " \t"
HEADER_READERS = 16


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """The paths of all files of a folder, without hidden ones such as ``_SUCCESS``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(f.getPath().toString() for f in found
                  if f.isFile() and f.getPath().getName()[0] not in "_.")


def header_names(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The column names in a file's first line; none for an empty file.

    Only that line is read.  Files may be compressed, and a byte-order mark is skipped.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        text = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
    finally:
        stream.close()
    names = next(csv.reader([(line or "").removeprefix("﻿")]), [])
    return tuple(n.strip() for n in names)


def _typed(text: Column, name: str, dtype: T.DataType) -> Column:
    text = F.trim(text, F.lit(BLANKS))
    text = F.when(~text.isin(*NULL_TEXTS), text)
    value, readable = typed_value(text, dtype)
    if isinstance(dtype, T.StringType):
        return value.alias(name)
    refused = F.raise_error(F.concat(F.lit(f"{name} cannot be read as {dtype.simpleString()}: "), text))
    return F.when(readable, value).otherwise(refused.cast(dtype)).alias(name)


def read_csv_folder(spark: SparkSession, folder: str, schema: T.StructType, required: Sequence[str] = ()) -> DataFrame:
    """All records of all CSV files of a folder, with the columns of ``schema``.

    Fields may be in double quotes, where a doubled quote stands for one quote and
    commas, backslashes and line breaks are text.  Spaces and tabs around a field go,
    and a field that is then empty or ``NA`` is NULL.  A column that a file lacks is NULL
    for its records.  Timestamps without an offset are in the session's time zone.

    Raises ``ValueError`` for a folder without files and for a file whose header lacks a
    ``required`` column or names a wanted one twice.  A record with another number of
    fields than the header, or a field that its column's type cannot hold, fails the job:
    half a season is not a season.
    """
    files = data_files(spark, folder)
    if not files:
        raise ValueError(f"{folder} has no CSV files")
    with ThreadPoolExecutor(HEADER_READERS) as readers:
        headers = list(readers.map(lambda f: header_names(spark, f), files))
    layouts = defaultdict(list)
    for file, names in zip(files, headers):
        lacking = [c for c in required if c not in names]
        if lacking:
            raise ValueError(f"the header of {file} lacks {', '.join(lacking)}")
        repeated = [c for c in schema.names if names.count(c) > 1]
        if repeated:
            raise ValueError(f"the header of {file} repeats {', '.join(repeated)}")
        layouts[names].append(file)

    def read(names: tuple[str, ...], own: list[str]) -> DataFrame:
        raw = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
        records = (spark.read.schema(raw).option("header", True).option("multiLine", True).option("escape", '"')
                   .option("mode", "FAILFAST").csv(own))
        return records.select(*[
            _typed(F.col(f"c{names.index(f.name)}"), f.name, f.dataType) if f.name in names
            else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])

    return reduce(DataFrame.unionByName, [read(names, own) for names, own in layouts.items()])
