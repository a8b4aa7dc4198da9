"""Defaults shared by the pipelines and helpers for the shared work folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

# First day of the analysis period for notifications and severe cases.
ANALYSIS_START = dt.date(2020, 3, 1)
# Default reference date ("today") of the refresh; results never depend on the wall clock.
DEFAULT_AS_OF = dt.date(2022, 1, 16)
# Severe-case weekly report keeps weeks starting on or after this day.
SEVERE_REPORT_START = dt.date(2020, 4, 1)
# Default week range of the reports (inclusive week_start dates).
DEFAULT_WEEK_LO = dt.date(2020, 3, 1)
DEFAULT_WEEK_HI = dt.date(2021, 12, 26)
# Value of the state selector that keeps every row.
ALL_STATES = "Todos"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables, outputs of the jobs and streaming checkpoints live
    below it, so every executor can read them and lineage can be cut by a
    written table. The setting is read from the session and never invented
    here: a job that writes fails fast when the cluster names no folder.
    """
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            value = None
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its local disk is the shared folder.
        import tempfile

        value = tempfile.mkdtemp(prefix="sentinela-")
        spark.sparkContext.setCheckpointDir(value)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs"
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    import uuid

    return f"{shared_dir(spark)}/sentinela/{job}/{uuid.uuid4().hex}"
