"""Readers: nested JSON registry, semicolon files with decimal comma, Latin-1 text, typed comma files."""

from __future__ import annotations

from pyspark.sql import functions as F

from sentinela.plans import registry as R
from sentinela.sources import text_files as TF
from sentinela.sources.tables import Tables
from tests.compare import assert_same_rows


def test_registry_from_json_feed(spark, sf001, tmp_path):
    reg = Tables(spark, sf001).municipality_registry
    want = R.municipality_dimension(reg)
    lines_path = str(tmp_path / "municipios.jsonl")
    reg.coalesce(1).write.json(lines_path)
    by_line = TF.read_json_records(spark, lines_path, reg.schema, array=False)
    assert_same_rows(R.municipality_dimension(by_line), want.columns, want.collect())
    # The same records as one JSON array, as the registry service returns them.
    records = [r.value for r in spark.read.text(lines_path).collect()]
    array_path = tmp_path / "municipios.json"
    array_path.write_text("[\n" + ",\n".join(records) + "\n]\n", encoding="utf-8")
    as_array = TF.read_json_records(spark, str(array_path), reg.schema)
    assert_same_rows(R.municipality_dimension(as_array), want.columns, want.collect())


def test_locale_reader_decimal_comma_and_tokens(spark, tmp_path):
    p = tmp_path / "x.csv"
    # Made-up spreadsheet export: decimal comma, thousands dots, Inf and NA tokens.
    p.write_text("id;valor;nome\n1;1.234,5;a\n2;Inf;b\n3;NA;\n4;abc;d\n", encoding="utf-8")
    df = TF.read_csv_locale(spark, str(p), {"id": "bigint", "valor": "double"})
    got = sorted((r.id, r.valor, r.nome) for r in df.collect())
    assert got[0] == (1, 1234.5, "a") and got[1] == (2, float("inf"), "b")
    assert got[2] == (3, None, None) and got[3] == (4, None, "d")


def test_latin1_reader_keeps_accents(spark, tmp_path):
    p = tmp_path / "l.csv"
    p.write_bytes("uf;nome\nSP;São Paulo\nPB;João Pessoa\n".encode("latin-1"))
    df = TF.read_csv_locale(spark, str(p), encoding=TF.LATIN1, null_values=("",))
    assert sorted(r.nome for r in df.collect()) == ["João Pessoa", "São Paulo"]


def test_comma_reader_keeps_only_named_columns(spark, tmp_path):
    p = tmp_path / "c.csv"
    p.write_text("ibge,state,pop2019,extra\n2500001,PB,NA,x\n2500002,PB,1200,y\n", encoding="utf-8")
    df = TF.read_csv(spark, str(p), {"pop2019": "bigint"}, columns=["ibge", "state", "pop2019"])
    assert df.columns == ["ibge", "state", "pop2019"]
    assert sorted((r.ibge, r.pop2019) for r in df.collect()) == [("2500001", None), ("2500002", 1200)]
    assert dict(df.dtypes)["ibge"] == "string"
    assert df.where(F.col("pop2019").isNull()).count() == 1
