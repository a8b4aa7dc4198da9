"""Jobs over raw files: any layout, separator and compression gives the table of the same rows."""

from __future__ import annotations

import csv
import gzip
import json

import pytest

from sentinela.plans import jobs, raw_files
from sentinela.plans import testing as T
from sentinela.sources.text_files import scan_by_header
from tests.compare import assert_same_rows


def _write(path, names, rows, sep=",", encoding="utf-8", opener=open):
    with opener(path, "wt", encoding=encoding, newline="") as out:
        writer = csv.DictWriter(out, names, delimiter=sep, extrasaction="ignore", lineterminator="\n")
        writer.writeheader()
        writer.writerows(rows)


def test_text_is_unchanged_whatever_the_layout(spark, tmp_path):
    # Made-up fields with everything that a delimited file has to protect.
    texts = ["a\nb", "c\r\nd", 'say "x"', " outer ", "x;y,z", "São", "back\\slash", "0012", "'", "#1"]
    rows = [{"id": n, "text": t, "more": "é"} for n, t in enumerate(texts)]
    _write(tmp_path / "a b%.csv", ["id", "text"], rows)
    _write(tmp_path / "b.csv.gz", ["more", "text", "id"], rows, opener=gzip.open)
    _write(tmp_path / "c.csv", ["text", "more", "id"], rows, ";", "latin-1")
    (tmp_path / "empty.csv").write_text("")
    _write(tmp_path / "nulls.csv", ["text", "id"], [{"id": "", "text": "NA"}])
    got = scan_by_header(spark, str(tmp_path), ["id", "text"]).collect()
    expected = [(str(n), t) for n, t in enumerate(texts)] * 3 + [(None, None)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_a_file_without_a_needed_column_fails(spark, tmp_path):
    _write(tmp_path / "a.csv", ["id"], [{"id": 1}])
    with pytest.raises(ValueError, match="no column text"):
        scan_by_header(spark, str(tmp_path), ["id", "text"])


def test_municipal_table_from_files(spark, tmp_path):
    # Made-up notifications of two municipalities, one of them silent.
    day = {"dataNotificacao": "2021-03-03", "municipioIBGE": "2500001", "tipoTeste": "RT-PCR", "evolucaoCaso": "null"}
    rows = [{**day, "resultadoTeste": r, "classificacaoFinal": c} for r, c in (("Positivo", ""), ("Negativo", "Confirmação"), ("null", ""))]
    names = raw_files.NOTIFICATION_COLUMNS
    (tmp_path / "in").mkdir()
    _write(tmp_path / "in" / "one.csv", names, rows)
    _write(tmp_path / "in" / "two.csv", names[::-1], rows, ";", "latin-1")
    place = {"microrregiao": {"mesorregiao": {"UF": {"sigla": "PB"}}}}
    registry = [{"id": 2500001, "nome": "Água", **place}, {"id": 2500002, "nome": "NA", **place}]
    (tmp_path / "registry.json").write_text(json.dumps(registry))
    got = raw_files.tests_refresh_from_files(spark, str(tmp_path / "in"), str(tmp_path / "registry.json"), out_dir=str(tmp_path / "out"))
    counts = got.select("municipio", "uf", "tipo_teste", *T.COUNT_COLUMNS).collect()
    assert sorted(map(tuple, counts)) == [("NA", "PB", *[None] * 6), ("Água", "PB", "RT-PCR", 6, 2, 2, 0, 4)]


def test_severe_analysis_writes_the_weekly_tables(spark, sf0001, tmp_path):
    files = []
    for table in ("severe_cases", "health_facilities", "legal_natures"):
        files.append(str(tmp_path / table))
        source = spark.read.parquet(f"{sf0001}/{table}.parquet")
        source.write.option("header", True).option("sep", ";").option("escape", '"').csv(files[-1])
    out = str(tmp_path / "out")
    got = raw_files.severe_analysis_from_extract(spark, *files, encoding="UTF-8", out_dir=out)
    for table, job in ((got, jobs.severe_enriched), ("semana_diagnostico", jobs.severe_by_diagnosis), ("semana_gestao", jobs.severe_by_management)):
        found = spark.read.parquet(f"{out}/{table}") if isinstance(table, str) else table
        want = job(spark, sf0001)
        assert_same_rows(found, want.columns, want.collect())
