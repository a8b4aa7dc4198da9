"""Readers for delimited text and nested JSON feeds.

Raw feeds arrive as comma files (empty and ``NA`` are null), semicolon files
with a decimal comma, Latin-1 files, and sets of files that share a name
pattern. All readers bind columns by name and never infer types from data:
identifiers stay text, and declared numeric columns are converted with
``try_cast`` so a malformed field becomes null instead of failing the job.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LATIN1 = "ISO-8859-1"
# Bytes from which only the beginning of a file is read for its first line.
LARGE_FILE = 1024 * 1024


def _text_schema(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def cast_declared(df: DataFrame, types: dict[str, str], decimal_comma: bool = False) -> DataFrame:
    """Cast text columns named in ``types``; others stay text.

    With ``decimal_comma`` the fractional types read ``1.234,5`` as 1234.5.
    ``Inf``, ``-Inf`` and ``NaN`` are accepted for doubles.
    """
    out = []
    for name in df.columns:
        c = F.col(name)
        t = types.get(name)
        if t is None:
            out.append(c)
            continue
        if decimal_comma and t in ("double", "float") or (decimal_comma and t.startswith("decimal")):
            c = F.translate(F.regexp_replace(c, r"\.", ""), ",", ".")
        out.append(c.try_cast(t).alias(name))
    return df.select(*out)


def read_delimited_text(
    spark: SparkSession,
    path: str | list[str],
    sep: str = ",",
    encoding: str = "UTF-8",
    null_values: tuple[str, ...] = ("", "NA"),
    header_names: list[str] | None = None,
) -> DataFrame:
    """Read a delimited file set with a header, every column as text.

    ``null_values`` lists the tokens read as null (the first goes to the
    reader, the rest are mapped with ``nullif``).
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
    )
    if header_names is not None:
        reader = reader.schema(_text_schema(header_names)).option("enforceSchema", False)
    if null_values:
        reader = reader.option("nullValue", null_values[0])
    df = reader.csv(path)
    extra = [v for v in null_values[1:]]
    if extra:
        df = df.select(
            *[
                F.when(F.col(c).isin(extra), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
                if isinstance(df.schema[c].dataType, T.StringType)
                else F.col(c)
                for c in df.columns
            ]
        )
    return df


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    types: dict[str, str] | None = None,
    columns: list[str] | None = None,
    encoding: str = "UTF-8",
    null_values: tuple[str, ...] = ("", "NA"),
) -> DataFrame:
    """Comma file(s) with a header; ``types`` declares column types by name.

    ``columns`` keeps only the named columns (the rest are skipped).
    """
    df = read_delimited_text(spark, path, ",", encoding, null_values)
    if columns is not None:
        df = df.select(*columns)
    return cast_declared(df, types or {})


def read_csv_locale(
    spark: SparkSession,
    path: str | list[str],
    types: dict[str, str] | None = None,
    columns: list[str] | None = None,
    encoding: str = "UTF-8",
    null_values: tuple[str, ...] = ("", "NA"),
) -> DataFrame:
    """Semicolon file(s) with a decimal comma, as spreadsheet exports write them."""
    df = read_delimited_text(spark, path, ";", encoding, null_values)
    if columns is not None:
        df = df.select(*columns)
    return cast_declared(df, types or {}, decimal_comma=True)


def scan_file_set(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    pattern: str,
    sep: str = ",",
    encoding: str = "UTF-8",
    null_values: tuple[str, ...] = ("", "NA"),
    name_column: str | None = "arquivo",
) -> DataFrame:
    """Read every file below ``root`` whose name matches the regex ``pattern``.

    Each file is parsed with its own header, which must carry the declared
    columns in the declared order: a file with another layout fails the job
    rather than having its columns silently shifted. Columns are read as text
    and converted to the declared types with ``try_cast``. ``name_column``
    receives the file name, as the feed names its source file.
    """
    names = [f.name for f in schema.fields if f.name != name_column]
    df = (
        spark.read.schema(_text_schema(names))
        .option("header", True)
        .option("enforceSchema", False)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .option("nullValue", null_values[0] if null_values else None)
        .csv(root)
    )
    file_name = F.col("_metadata.file_name")
    df = df.where(file_name.rlike(pattern))
    extra = list(null_values[1:])
    cols = []
    for f in schema.fields:
        if f.name == name_column:
            cols.append(file_name.alias(name_column))
            continue
        c = F.col(f.name)
        if extra:
            c = F.when(c.isin(extra), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def list_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every file below ``path``, none of which is opened.

    ``file`` is its path as ``_metadata.file_path`` gives it, ``size`` its length in
    bytes and ``modified`` the time it was last written, in milliseconds since 1970.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select(
        F.col("_metadata.file_path").alias("file"), F.col("length").alias("size"), F.unix_millis("modificationTime").alias("modified")
    )


def first_lines(spark: SparkSession, files: dict[str, int], large: int = LARGE_FILE) -> dict[str, str]:
    """The first line of each file (path to size in bytes), except empty files.

    Small files are read in one pass that keeps one line of each. Of files of
    ``large`` bytes or more, a task each reads the beginning only. That is one job
    for each kind, whatever the number of files.
    """
    found = {}
    small = [file for file, size in files.items() if 0 < size < large]
    if small:
        lines = spark.read.text(small).select("value", "_metadata.file_path", F.monotonically_increasing_id().alias("place"))
        first = lines.groupBy("file_path").agg(F.min_by("value", "place").alias("value"))
        found = {row["file_path"]: row["value"] for row in first.collect()}
    rest = [file for file, size in files.items() if size >= large]
    if rest:
        # A session of its own, so that these settings hold for this read alone: no file is split or shares a task.
        session = spark.newSession()
        for setting in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
            session.conf.set(setting, str(2**42))
        lines = session.read.text(rest).select("value", "_metadata.file_path")
        found |= {row["file_path"]: row["value"] for row in lines.rdd.mapPartitions(lambda rows: islice(rows, 1)).collect()}
    return {unquote(file): line.removeprefix("\ufeff").rstrip("\r") for file, line in found.items()}


def number_of_fields(record: Column, sep: str) -> Column:
    """How many fields a record of a delimited file has; separators within quotes do not count."""
    bare = F.regexp_replace(record, r'"(?:[^"]|"")*"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(sep), F.lit(""))) + 1


def scan_by_header(
    spark: SparkSession,
    path: str | list[str],
    columns: list[str],
    null_values: tuple[str, ...] = ("", "NA"),
    semicolon_encoding: str = LATIN1,
    file_column: str | None = None,
    damaged_column: str | None = None,
) -> DataFrame:
    """The named columns, as text, of every file below ``path``, each file read by its own header.

    Files may differ in the order of their columns and in having more of them; a
    file without one of ``columns`` fails the call. A header with semicolons marks
    a file in ``semicolon_encoding``, others are comma files in UTF-8. Quoted
    fields may hold line breaks, so one task reads a whole file, compressed or
    not: a large feed should arrive as many files.

    ``file_column`` receives the path of each row's file. ``damaged_column`` is
    null for records with as many fields as their header. For others it holds the
    record's text, its number of fields and that of the header (``record``,
    ``fields``, ``expected``), and the columns hold the fields in their places.

    The driver gets the first line of each file and nothing else. Files with
    equal headers are one scan.
    """
    found = {unquote(row["file"]): row["size"] for row in list_files(spark, path).collect()}
    headers = first_lines(spark, found)
    layouts = defaultdict(list)
    for file in found:
        if file in headers:
            layouts[headers[file]].append(file)
    extra = [F.lit(None).cast("string").alias(file_column)] if file_column else []
    if damaged_column:
        extra.append(F.lit(None).cast("struct<record: string, fields: int, expected: int>").alias(damaged_column))
    scans = [spark.createDataFrame([], _text_schema(columns)).select("*", *extra)]
    for header, same_layout in layouts.items():
        sep = ";" if ";" in header else ","
        names = next(csv.reader([header], delimiter=sep))
        missing = set(columns) - set(names)
        if missing:
            raise ValueError(f"{same_layout[0]} has no column {', '.join(sorted(missing))}")
        # Columns nobody asked for are only counted, so their names need not be readable or unique.
        read = [name if name in columns else f"unread {n}" for n, name in enumerate(names)]
        reader = spark.read.option("header", True).option("multiLine", True).option("sep", sep)
        reader = reader.option("escape", '"').option("encoding", semicolon_encoding if sep == ";" else "UTF-8")
        extra = [F.col("_metadata.file_path").alias(file_column)] if file_column else []
        if damaged_column:
            read.append("damaged record")
            reader = reader.option("columnNameOfCorruptRecord", "damaged record")
            record = F.col("damaged record")
            parts = (record.alias("record"), number_of_fields(record, sep).alias("fields"), F.lit(len(names)).alias("expected"))
            extra.append(F.when(record.isNotNull(), F.struct(*parts)).alias(damaged_column))
        scans.append(reader.schema(_text_schema(read)).csv(same_layout).select(*columns, *extra))
    rows = reduce(DataFrame.unionByName, scans)
    filled = [F.when(~F.col(c).isin(*null_values), F.col(c)).alias(c) for c in columns]
    return rows.select(*filled, *[c for c in (file_column, damaged_column) if c])


def flatten_struct(df: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Select nested struct leaves under new names (``alias -> a.b.c``).

    A null struct anywhere on the path gives a null leaf.
    """
    return df.select(*[F.col(p).alias(alias) for alias, p in paths.items()])


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | None = None, array: bool = True) -> DataFrame:
    """Nested JSON records: one JSON array per file (``array``), or one object per line."""
    reader = spark.read.option("multiLine", array)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
