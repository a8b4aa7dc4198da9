"""Municipal test counts kept per notification file, so that a refresh reads only what changed.

Each refresh lists the files with their size and time of writing and compares
them with the list of the refresh before. New and changed files are read and
counted; the counts of all others are taken as they are, and those of files that
are gone drop out with their entry in the list.

A refresh first writes its counts into a folder of its own and then the list that
names them. A refresh that stops halfway leaves the last complete list in force,
so the next one starts from there and counts nothing twice. Only one refresh of a
store may run at a time.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types

from sentinela.config import ANALYSIS_START, DEFAULT_AS_OF, run_dir
from sentinela.functions import classify as K
from sentinela.operators import filters
from sentinela.plans import incremental as I
from sentinela.plans import testing as T
from sentinela.plans.raw_files import NOTIFICATION_COLUMNS, NOTIFICATION_NULLS
from sentinela.plans.registry import REGISTRY_SCHEMA
from sentinela.sources import sinks
from sentinela.sources.store import folder_names, path_exists
from sentinela.sources.text_files import list_files, read_json_records, scan_by_header

LIST_SCHEMA = "file string, size bigint, modified bigint, counted_in string"
FILE_COUNTS_SCHEMA = types.StructType([types.StructField("file", types.StringType()), *I.COUNT_STORE_SCHEMA.fields])
# Folders of counts that may build up before a refresh gathers them into one.
MOST_FOLDERS = 50


class FileCounts:
    """Test counts per notification file and day below ``root``."""

    def __init__(self, spark: SparkSession, root: str, most_folders: int = MOST_FOLDERS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.most_folders = most_folders

    def _last_list(self) -> str | None:
        names = folder_names(self.spark, f"{self.root}/lists")
        return next((n for n in reversed(names) if path_exists(self.spark, f"{self.root}/lists/{n}/_SUCCESS")), None)

    def files(self) -> DataFrame:
        """The files counted by the last complete refresh, and the folder that holds the counts of each."""
        last = self._last_list()
        if last is None:
            return self.spark.createDataFrame([], LIST_SCHEMA)
        return self.spark.read.schema(LIST_SCHEMA).parquet(f"{self.root}/lists/{last}")

    def refresh(self, path: str | list[str], start=ANALYSIS_START) -> list[str]:
        """Take in the files below ``path`` as they are now. Returns the files that were read."""
        known = self.files()
        # Listed once: a file that changes while it is read keeps its earlier size and time here, so it is read next time.
        listed = self.spark.createDataFrame(list_files(self.spark, path).collect(), "file string, size bigint, modified bigint")
        same = listed.join(known, listed.columns)
        changed = listed.join(known, listed.columns, "left_anti")
        new = [row["file"] for row in changed.select("file").orderBy("file").collect()]
        if not new and same.count() == known.count():
            return []
        batch = uuid.uuid4().hex
        counts = [self._count(new, start)] if new else []
        if same.select("counted_in").distinct().count() >= self.most_folders:
            counts.append(self._counts_of(same))
            same = same.withColumn("counted_in", F.lit(batch))
        for part in counts:
            part.write.mode("append").parquet(f"{self.root}/counts/{batch}")
        number = int((self._last_list() or "0").split("-")[0]) + 1
        taken = same.unionByName(changed.withColumn("counted_in", F.lit(batch)))
        taken.write.parquet(f"{self.root}/lists/{number:09d}-{batch}")
        return new

    def _count(self, files: list[str], start) -> DataFrame:
        rows = scan_by_header(
            self.spark, [unquote(file) for file in files], NOTIFICATION_COLUMNS, NOTIFICATION_NULLS, file_column="file", damaged_column="damaged"
        ).where("damaged is null")
        kept = T.kept_notifications(rows, start, None).withColumn("dia", F.col("data"))
        days = T._week_group_counts(kept, K.test_type_two_way("tipoTeste"), ["file", "dia"], True)
        return days.select(*FILE_COUNTS_SCHEMA.names)

    def _counts_of(self, files: DataFrame) -> DataFrame:
        folders = [row["counted_in"] for row in files.select("counted_in").distinct().collect()]
        if not folders:
            return self.spark.createDataFrame([], FILE_COUNTS_SCHEMA)
        counts = self.spark.read.schema(FILE_COUNTS_SCHEMA).parquet(*[f"{self.root}/counts/{name}" for name in folders])
        folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        counts = counts.select("*", folder.alias("counted_in"))
        return counts.join(files.select("file", "counted_in"), ["file", "counted_in"], "left_semi").drop("counted_in")

    def table(self, registry: DataFrame, start=ANALYSIS_START, as_of=DEFAULT_AS_OF) -> DataFrame:
        """The weekly municipal test table over all files of the last complete refresh."""
        days = filters.date_range(self._counts_of(self.files()), "_ultimo", start, as_of)
        return I.municipal_table_from_counts(days.groupBy(*I.COUNT_KEYS).agg(*I.combine_counts()), registry)


def tests_refresh_new_files(
    spark: SparkSession, notification_files: str | list[str], registry_file: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Weekly municipal test table, published as a comma file, reading only files that are new or changed.

    The counts are kept in ``out_dir``; without one, every run starts anew and
    reads all files. Records with too few or too many fields are not counted.
    """
    out_dir = out_dir or run_dir(spark, "tests_refresh_new_files")
    counts = FileCounts(spark, f"{out_dir}/by_file")
    counts.refresh(notification_files)
    registry = read_json_records(spark, registry_file, types.StructType.fromDDL(REGISTRY_SCHEMA))
    return sinks.write_and_reload(spark, counts.table(registry, as_of=as_of), f"{out_dir}/testes_municipios.csv")
