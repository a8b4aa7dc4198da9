"""Outputs without reference SQL: approximations against exact answers, written
files read back, snapshots, extracts and the validation split."""

from __future__ import annotations

import glob
import os

from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from sentinela.config import shared_dir
from sentinela.plans import jobs
from sentinela.plans import quality as Q
from sentinela.plans import raw_files
from sentinela.plans import testing as T
from sentinela.sources import sinks
from sentinela.sources.tables import Tables
from tests.compare import assert_same_rows


def test_reporting_municipalities_within_five_percent(spark, sf001):
    approx = jobs.reporting_municipalities_approx(spark, sf001)
    rows = T.kept_notifications(Tables(spark, sf001).test_notifications)
    exact = rows.groupBy(F.date_sub("data", F.dayofweek("data") - 1).alias("week_start"), "estado").agg(
        F.count_distinct("municipioIBGE").alias("exact")
    )
    got = {(r.week_start, r.estado): r.municipios for r in approx.collect()}
    want = {(r.week_start, r.estado): r.exact for r in exact.collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_delay_quantiles_within_one_percent_of_rank(spark, sf001):
    approx = {r.estado: r for r in jobs.notification_delay_quantiles_approx(spark, sf001).collect()}
    rows = Q.with_delay(T.kept_notifications(Tables(spark, sf001).test_notifications)).select("estado", "atraso")
    exact_n = {r.estado: r.n for r in rows.groupBy("estado").agg(F.count(F.lit(1)).alias("n")).collect()}
    w = Window.partitionBy("estado").orderBy("atraso")
    ranked = rows.withColumn("rk", F.row_number().over(w)).collect()
    by_state: dict = {}
    for r in ranked:
        by_state.setdefault(r.estado, []).append(r.atraso)
    for uf, values in by_state.items():
        a = approx[uf]
        n = len(values)
        assert a.notificacoes == exact_n[uf] == n
        for q, v in ((0.5, a.atraso_p50), (0.9, a.atraso_p90)):
            target = q * n
            lo = next(i for i, x in enumerate(values) if x == v) + 1
            hi = n - next(i for i, x in enumerate(reversed(values)) if x == v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (uf, q, v)


def test_semicolon_export_round_trip(spark, sf001):
    lines = jobs.export_semicolon_csv(spark, sf001)
    weekly = jobs._state_weekly(Tables(spark, sf001))
    assert lines.count() == weekly.count()
    sample = lines.limit(50).collect()
    assert all(len(r.line.split(";")) == len(weekly.columns) for r in sample)
    assert any("," in r.line for r in sample)
    # Reading the written file with the same conventions gives the input rows.
    folder = sorted(glob.glob(f"{shared_dir(spark)}/sentinela/export_semicolon_csv/*/evolucao_uf.csv"), key=os.path.getmtime)[-1]
    back = sinks.reload_csv(spark, folder, weekly.schema, sep=";", decimal_comma=True)
    assert_same_rows(back, weekly.columns, weekly.collect())


def test_infinities_and_nulls_survive_text(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, float("inf"), None, "a;b"), (2, float("-inf"), 1.5, None), (3, 1e-7, 12345678.25, "ç")],
        "k bigint, x double, y double, s string",
    )
    back = sinks.write_and_reload(spark, df, str(tmp_path / "t.csv"), sep=";", decimal_comma=True)
    assert_same_rows(back, df.columns, df.collect())


def test_dated_snapshots_keep_earlier_ones(spark, tmp_path):
    root = str(tmp_path / "snap")
    first = spark.createDataFrame([("1", "2021-01-01")], "id string, d string").withColumn("d", F.col("d").cast("date"))
    second = spark.createDataFrame([("1", "2021-02-01")], "id string, d string").withColumn("d", F.col("d").cast("date"))
    sinks.write_dated_snapshot(first, root, "d", fmt="parquet")
    sinks.write_dated_snapshot(second, root, "d", fmt="parquet")
    sinks.write_dated_snapshot(second, root, "d", fmt="parquet")
    parts = sorted(os.path.basename(p) for p in glob.glob(f"{root}/snapshot_date=*"))
    assert parts == ["snapshot_date=2021-01-01", "snapshot_date=2021-02-01"]
    assert spark.read.parquet(root).count() == 2


def test_municipality_summary_snapshot_named_by_latest_date(spark, sf001, tmp_path):
    out = str(tmp_path / "summary")
    df = jobs.municipality_summary(spark, sf001, out_dir=out)
    latest = df.agg(F.max("data_ultima_atualizacao")).collect()[0][0]
    assert os.path.isdir(f"{out}/resumo_municipios/snapshot_date={latest.isoformat()}")


def test_extract_named_after_state(spark, sf001, tmp_path):
    out = str(tmp_path / "export")
    df = jobs.tests_export(spark, sf001, uf="SP", out_dir=out)
    assert os.path.isdir(f"{out}/testes_sp.csv")
    assert {r.uf for r in df.select("uf").distinct().collect()} == {"SP"}
    assert df.where(F.col("tipo_teste").isNull()).count() == 0


def test_validation_split_is_complete(spark, sf001, tmp_path):
    out = str(tmp_path / "valid")
    quarantined = jobs.notifications_validate(spark, sf001, out_dir=out)
    total = Tables(spark, sf001).test_notifications.count()
    clean_rows = jobs.validated_clean(spark, out)
    clean = clean_rows.count()
    assert clean + quarantined.count() == total
    assert clean_rows.columns == Tables(spark, sf001).test_notifications.columns
    counts = {r.reason: r.linhas for r in spark.read.parquet(f"{out}/reason_counts").collect()}
    assert sum(counts.values()) == quarantined.count()
    assert set(counts) <= {"bad_date", "date_out_of_range", "bad_municipality"}


def test_validation_on_odd_rows(spark, odd_dir, tmp_path):
    out = str(tmp_path / "valid_odd")
    quarantined = jobs.notifications_validate(spark, odd_dir, out_dir=out)
    raw = Tables(spark, odd_dir).test_notifications
    assert jobs.validated_clean(spark, out).count() + quarantined.count() == raw.count()
    assert quarantined.columns == ["notificacao_id", "arquivo", "reason"]
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_validation_without_quarantined_rows(spark, tmp_path):
    # Made-up notifications that all pass the checks.
    tables = tmp_path / "tables"
    rows = [(1, "dados-a.csv", "2021-05-02", "3550308"), (2, "dados-a.csv", "2021-05-03T10:00:00Z", "3304557")]
    spark.createDataFrame(rows, "notificacao_id bigint, arquivo string, dataNotificacao string, municipioIBGE string").write.parquet(
        str(tables / "test_notifications.parquet")
    )
    out = str(tmp_path / "valid_none")
    quarantined = jobs.notifications_validate(spark, str(tables), out_dir=out)
    assert quarantined.count() == 0
    assert quarantined.columns == ["notificacao_id", "arquivo", "reason"]
    assert jobs.validated_clean(spark, out).count() == 2


def test_validation_and_quarantine_write_their_partitions_without_sorting(spark, sf0001, tmp_path, monkeypatch):
    setting, before, seen = "spark.sql.maxConcurrentOutputFileWriters", "0", []
    write = DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        seen.append((os.path.basename(path), spark.conf.get(setting)))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    jobs.notifications_validate(spark, sf0001, out_dir=str(tmp_path))
    files = str(tmp_path / "files")
    spark.read.parquet(f"{sf0001}/test_notifications.parquet").write.option("header", True).csv(files)
    raw_files.notification_records_quarantine(spark, files, out_dir=str(tmp_path))
    assert seen == [("checked", "2"), ("reason_counts", before), ("registros", "2")]
    assert spark.conf.get(setting) == before


def test_rows_gathered_by_group_come_back_unchanged(spark, tmp_path):
    names = F.when(F.col("id") % 7 > 0, F.concat(F.lit("São; \"x\"\n"), (F.col("id") % 7).cast("string")))
    day = F.date_add(F.lit("2021-01-03").cast("date"), (F.col("id") / 7).cast("int"))
    df = spark.range(0, 3000, numPartitions=8).select(
        names.alias("nome"), day.alias("dia"), F.when(F.col("id") % 5 > 0, F.col("id") * 0.5).alias("x")
    )
    df = df.union(df.limit(10))
    path = str(tmp_path / "groups.csv")
    back = sinks.write_and_reload(spark, df, path, sep=";", decimal_comma=True, single_file=True, grouped_by=["nome"])
    assert len(glob.glob(f"{path}/part-*")) == 1
    assert_same_rows(back, df.columns, df.collect())


def test_municipal_extract_moves_one_row_per_series(spark, sf0001, tmp_path, monkeypatch):
    frame = type(spark.range(1))
    moved, repartition = [], frame.repartition

    def counted(self, number, *columns):
        moved.append(self.count())
        return repartition(self, number, *columns)

    monkeypatch.setattr(frame, "repartition", counted)
    table = jobs.tests_municipality_export(spark, sf0001, out_dir=str(tmp_path))
    monkeypatch.undo()
    assert moved == [table.select("municipio_ibge", "tipo_teste").distinct().count()]
    assert moved[0] < table.count()


def test_single_file_output_is_one_file_from_many_partitions(spark, tmp_path):
    df = spark.range(0, 1000, numPartitions=8).select(F.col("id"), (F.col("id") * 0.5).alias("x"))
    path = str(tmp_path / "one.csv")
    back = sinks.write_and_reload(spark, df, path, sep=";", decimal_comma=True, single_file=True)
    parts = [p for p in glob.glob(f"{path}/part-*") if not p.endswith(".crc")]
    assert len(parts) == 1
    assert back.count() == 1000
    assert back.agg(F.sum("x")).collect()[0][0] == df.agg(F.sum("x")).collect()[0][0]
