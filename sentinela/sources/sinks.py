"""Writers for the tables the dashboards and analysts consume.

Comma files write null as ``NA``; semicolon files use a decimal comma. Every
writer returns the path it wrote, and :func:`reload_csv` reads a written file
back with the same conventions, so a job can hand on its durable result
instead of its lineage.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.config import run_dir
from sentinela.sources.text_files import cast_declared, read_delimited_text
from sentinela.operators.joins import with_column_max


def _is_fractional(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType, T.DecimalType))


def plain_number(number: Column) -> Column:
    """A floating-point number as text without an exponent: ``8.13E-4`` becomes ``0.000813``."""
    text = number.cast("string")
    full = F.regexp_replace(F.format_string("%.40f", number), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), full).otherwise(text)


def escaped(text: Column, null_value: str) -> Column:
    """Text that survives a line-based file: line breaks and a text equal to the null mark get a backslash."""
    marked = text
    for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        marked = F.replace(marked, F.lit(plain), F.lit(written))
    return F.when(text == null_value, F.lit("\\" + null_value)).otherwise(marked)


def unescaped(text: Column, null_value: str) -> Column:
    """The text that :func:`escaped` was given."""
    plain = F.replace(text, F.lit("\\\\"), F.lit("\0"))
    for written, original in (("\\n", "\n"), ("\\r", "\r"), ("\0", "\\")):
        plain = F.replace(plain, F.lit(written), F.lit(original))
    return F.when(text == "\\" + null_value, F.lit(null_value)).when(text.contains("\\"), plain).otherwise(text)


def format_for_text(df: DataFrame, decimal_comma: bool, null_value: str = "NA", only: list[str] | None = None) -> DataFrame:
    """Render every column, or ``only`` those named, as text: dates ``yyyy-MM-dd``, infinities ``Inf``/``-Inf``.

    With ``decimal_comma`` fractional numbers use ``,`` as the decimal mark;
    no thousands mark and no exponent is written.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if only is not None and f.name not in only:
            cols.append(c)
        elif _is_fractional(f.dataType):
            txt = c.cast("string")
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                txt = (
                    F.when(c == float("inf"), F.lit("Inf"))
                    .when(c == float("-inf"), F.lit("-Inf"))
                    .when(F.isnan(c), F.lit("NaN"))
                    .otherwise(plain_number(c.cast("double")))
                )
            if decimal_comma:
                txt = F.translate(txt, ".", ",")
            cols.append(txt.alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.date_format(c, "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, T.BinaryType):
            cols.append(F.hex(c).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(escaped(c, null_value).alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


@contextmanager
def open_partition_files(spark: SparkSession, most: int):
    """While the block runs, a task that writes partitions keeps up to ``most`` files open and sorts no rows.

    Otherwise Spark sorts the rows of each task by partition, which takes memory, or
    disk, for all of them. Rows of further partitions are still sorted.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(most))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def gather_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df`` in one partition, moved as one row per group of ``keys``.

    Each group carries its keys once and its other columns as arrays, which compress
    well: the one task reads about a third of what single rows take. Groups must be small.
    """
    values = [c for c in df.columns if c not in keys]
    groups = df.groupBy(*keys).agg(F.collect_list(F.struct(*values)).alias("rows"))
    moved = groups.select(*keys, *[F.col(f"rows.{c}").alias(c) for c in values]).repartition(1)
    return moved.select(*keys, F.inline(F.arrays_zip(*values))).select(*df.columns)


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ",",
    decimal_comma: bool = False,
    null_value: str = "NA",
    single_file: bool = False,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    encoding: str = "UTF-8",
    grouped_by: list[str] | None = None,
) -> str:
    """Write ``df`` as delimited text with a header.

    ``single_file`` gathers the rows into one file; use it only for report
    tables whose size is bounded (states by weeks, classes by days). The
    finished rows are shuffled to one writer (``repartition(1)``), so the
    stage that computes them keeps its parallelism; ``coalesce(1)`` would run
    that whole stage in a single task. For larger tables ``grouped_by`` names
    columns that many rows share (see :func:`gather_groups`).
    """
    if single_file and grouped_by:
        rows = gather_groups(format_for_text(df, decimal_comma, null_value, grouped_by), grouped_by)
        out = format_for_text(rows, decimal_comma, null_value, [c for c in df.columns if c not in grouped_by])
    else:
        out = format_for_text(df, decimal_comma, null_value)
        if single_file:
            out = out.repartition(1)
    writer = (
        out.write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("nullValue", null_value)
        .option("emptyValue", '""')
        .option("encoding", encoding)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.csv(path)
    return path


def write_semicolon(df: DataFrame, path: str, **kwargs) -> str:
    """Semicolon file with a decimal comma and ``NA`` for null."""
    return write_csv(df, path, sep=";", decimal_comma=True, **kwargs)


def reload_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    decimal_comma: bool = False,
    null_value: str = "NA",
) -> DataFrame:
    """Read a file written by :func:`write_csv` back into ``schema``."""
    df = read_delimited_text(spark, path, sep, "UTF-8", (null_value,))
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    df = df.select(
        *[
            unescaped(F.col(f.name), null_value).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in schema.fields
        ]
    )
    binary = [f.name for f in schema.fields if isinstance(f.dataType, T.BinaryType)]
    if binary:
        df = df.withColumns({b: F.unhex(F.col(b)) for b in binary})
        for b in binary:
            types.pop(b)
    return cast_declared(df, types, decimal_comma=decimal_comma).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields]
    )


def write_and_reload(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    sep: str = ",",
    decimal_comma: bool = False,
    single_file: bool = False,
    grouped_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as text and return the written table read back."""
    write_csv(df, path, sep=sep, decimal_comma=decimal_comma, single_file=single_file, grouped_by=grouped_by)
    return reload_csv(spark, path, df.schema, sep=sep, decimal_comma=decimal_comma)


def with_snapshot_date(df: DataFrame, date_col: str, name: str = "snapshot_date") -> DataFrame:
    """Attach the latest ``date_col`` of the whole table to every row.

    The maximum comes from the distinct dates (bounded by the calendar) and is
    joined back by date, so no row moves and no value passes through the driver.
    """
    return with_column_max(df, date_col, name)


def write_dated_snapshot(
    df: DataFrame, root: str, date_col: str, name: str = "snapshot_date", fmt: str = "csv", staging: str | None = None
) -> DataFrame:
    """Write ``df`` under ``root/<name>=<latest date>``, replacing only that snapshot.

    Earlier snapshots in ``root`` are kept (dynamic partition overwrite).
    ``df`` is computed once: it is first written to ``staging`` (a fresh
    folder below the shared folder unless given), and the latest date, the
    snapshot and the returned rows all come from that written copy, so the
    inputs of ``df`` are not read again. Returns the rows with the snapshot
    date attached.
    """
    spark = df.sparkSession
    staging = staging or run_dir(spark, "dated_snapshot")
    df.write.mode("overwrite").parquet(staging)
    stamped = with_snapshot_date(spark.read.parquet(staging), date_col, name)
    if fmt == "csv":
        write_csv(stamped, root, partition_by=[name], mode="overwrite")
    else:
        (
            stamped.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(name)
            .parquet(root)
        )
    return stamped


def text_lines(spark: SparkSession, path: str, header: str | None = None) -> DataFrame:
    """Data lines of written text files as one ``line`` column.

    ``header`` is the header text the writer put on top of every file; lines
    equal to it are dropped.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    if header is not None:
        lines = lines.where(F.col("line") != header)
    return lines.select("line")
