"""Refreshes that read only new files, first lines of files, and damaged records. All rows are made up for the tests."""

from __future__ import annotations

import gzip
import json
from pathlib import Path
from urllib.parse import unquote

import pytest

from sentinela.plans import file_refresh, raw_files
from sentinela.plans.file_refresh import FileCounts
from sentinela.sources.text_files import first_lines, list_files

HEADER = ",".join(raw_files.NOTIFICATION_COLUMNS)


def notifications(path: Path, results: list[str], day: str = "2021-03-03", more: str = "") -> None:
    lines = [f"{day},2500001,RT-PCR,{result},null,{more}" for result in results]
    path.write_text("\n".join([HEADER, *lines, ""]))


@pytest.fixture
def registry(spark, tmp_path) -> str:
    path = tmp_path / "registry.json"
    path.write_text(json.dumps([{"id": 2500001, "nome": "Areal", "microrregiao": None}]))
    return str(path)


def totals(table) -> list[tuple]:
    return sorted((str(r.week_start), r.testes_total, r.testes_positivos) for r in table.collect())


def test_only_new_and_changed_files_are_read(spark, tmp_path, registry):
    files = tmp_path / "in"
    files.mkdir()
    for n in range(4):
        notifications(files / f"{n}.csv", ["Positivo", "Negativo"])
    counts = FileCounts(spark, str(tmp_path / "out" / "by_file"), most_folders=2)
    names = lambda found: [Path(f).name for f in found]
    assert names(counts.refresh(str(files))) == ["0.csv", "1.csv", "2.csv", "3.csv"]
    assert names(counts.refresh(str(files))) == []
    # A changed file, a new one with a week of its own, and one that is gone.
    notifications(files / "1.csv", ["Positivo"] * 5)
    notifications(files / "new.csv", ["Negativo"], "2021-05-05")
    (files / "3.csv").unlink()
    assert names(counts.refresh(str(files))) == ["1.csv", "new.csv"]
    table = file_refresh.tests_refresh_new_files(spark, str(files), registry, out_dir=str(tmp_path / "out"))
    want = [("2021-02-28", 9, 7), ("2021-05-02", 1, 0)]
    assert totals(table) == want
    # Folders of counts are gathered once there are many, which changes no count.
    notifications(files / "0.csv", ["Positivo", "Negativo"], more="x")
    assert names(counts.refresh(str(files))) == ["0.csv"]
    assert counts.files().select("counted_in").distinct().count() == 1
    assert totals(file_refresh.tests_refresh_new_files(spark, str(files), registry, out_dir=str(tmp_path / "out"))) == want
    for path in files.iterdir():
        path.unlink()
    assert counts.refresh(str(files)) == [] and counts.files().count() == 0


def test_a_stopped_refresh_counts_nothing_twice(spark, tmp_path, registry, monkeypatch):
    files = tmp_path / "in"
    files.mkdir()
    notifications(files / "a.csv", ["Positivo"])
    counts = FileCounts(spark, str(tmp_path / "out" / "by_file"))
    counts.refresh(str(files))
    notifications(files / "b.csv", ["Positivo"] * 2)
    # The refresh stops after it has written its counts and before its list.
    with monkeypatch.context() as patch:
        patch.setattr(counts, "_last_list", iter([counts._last_list()]).__next__)
        with pytest.raises(StopIteration):
            counts.refresh(str(files))
    assert counts.files().count() == 1
    assert totals(file_refresh.tests_refresh_new_files(spark, str(files), registry, out_dir=str(tmp_path / "out"))) == [("2021-02-28", 3, 3)]


def test_first_lines_of_small_and_large_files(spark, tmp_path):
    for n in range(30):
        (tmp_path / f"{n} é%.csv").write_text(f"header {n}\r\nrow\n" + "x\n" * 100 * (n % 2))
    with gzip.open(tmp_path / "z.gz", "wt") as out:
        out.write("﻿packed\nrow\n")
    (tmp_path / "empty").write_text("")
    found = {r.file: r.size for r in list_files(spark, str(tmp_path)).collect()}
    lines = first_lines(spark, {unquote(f): size for f, size in found.items()}, large=200)
    assert {Path(f).name: line for f, line in lines.items()} == {f"{n} é%.csv": f"header {n}" for n in range(30)} | {"z.gz": "packed"}


def test_damaged_records_are_set_aside(spark, tmp_path):
    files = tmp_path / "in"
    files.mkdir()
    names = raw_files.RECORD_COLUMNS
    good = ["7", "f", "2021-03-03", "2021-03-04 10:00:00.5", "", "SP", '"a;""b""\n c"', "", "", "", "30"]
    (files / "a.txt").write_text("\n".join(";".join(r) for r in (names, good, good[:9], [*good, "x"], ["8"], good)) + "\n")
    # Another order of columns, and one that nobody asked for.
    (files / "b.txt").write_text("\n".join(",".join(r) for r in ([*names[::-1], "more"], ["41", *[""] * 8, "g", "9", "m"], ["42", "x"])))
    got = raw_files.notification_records_quarantine(spark, str(files), "UTF-8", str(tmp_path / "out"))
    text = ";".join(good)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [
            ("f", 7, 9, "faltam campos", ";".join(good[:9])), ("f", 7, 12, "sobram campos", text + ";x"),
            (None, 8, 1, "faltam campos", "8"), (None, None, 2, "faltam campos", "42,x"),
        ],
        key=str,
    )
    clean = spark.read.parquet(str(tmp_path / "out" / "registros" / "tabela=notificacoes"))
    rows = sorted((r.notificacao_id, r.arquivo, r.tipoTeste, r.estado, r.idade, r.registro) for r in clean.collect())
    assert rows == [(7, "f", 'a;"b"\n c', "SP", 30, None)] * 2 + [(9, "g", None, None, 41, None)]
