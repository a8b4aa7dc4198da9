"""Jobs that start from the raw files as their publishers deliver them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types

from sentinela.config import ANALYSIS_START, DEFAULT_AS_OF, run_dir
from sentinela.plans import severe as S
from sentinela.plans import testing as T
from sentinela.plans.registry import REGISTRY_SCHEMA
from sentinela.sources import sinks
from sentinela.sources.text_files import LATIN1, cast_declared, read_json_records, scan_by_header

NOTIFICATION_COLUMNS = ["dataNotificacao", "municipioIBGE", "tipoTeste", "resultadoTeste", "evolucaoCaso", "classificacaoFinal"]
NOTIFICATION_NULLS = ("", "null")

# The fields of a whole notification record.
RECORD_COLUMNS = [
    "notificacao_id", "arquivo", "dataNotificacao", "recebido_em", "municipioIBGE", "estado",
    "tipoTeste", "resultadoTeste", "evolucaoCaso", "classificacaoFinal", "idade",
]
RECORD_TYPES = {"notificacao_id": "bigint", "recebido_em": "timestamp", "idade": "int"}

CASE_COLUMNS = ["caso_id", *S.DATE_COLUMNS, "SG_UF_NOT", "CO_UNI_NOT", "CLASSI_FIN", "HOSPITAL", "UTI"]
FACILITY_COLUMNS = ["CO_CNES", "NO_FANTASIA", "CO_NATUREZA_JUR"]
NATURE_COLUMNS = ["CO_NATUREZA_JUR", "DS_NATUREZA_JUR"]
CODE_TYPES = {**S.EXTRACT_TYPES, "CO_NATUREZA_JUR": "int"}


def tests_refresh_from_files(
    spark: SparkSession,
    notification_files: str | list[str],
    registry_file: str,
    as_of=DEFAULT_AS_OF,
    start=ANALYSIS_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Weekly municipal test table from notification files and the registry's JSON feed, published as a comma file.

    Every file below ``notification_files`` counts, comma or semicolon separated,
    compressed or not. ``registry_file`` holds one JSON array of municipalities.
    """
    notifications = scan_by_header(spark, notification_files, NOTIFICATION_COLUMNS, NOTIFICATION_NULLS)
    registry = read_json_records(spark, registry_file, types.StructType.fromDDL(REGISTRY_SCHEMA))
    table = T.tests_municipality_week(notifications, registry, start, as_of, file_pattern=None)
    out_dir = out_dir or run_dir(spark, "tests_refresh_from_files")
    return sinks.write_and_reload(spark, table, f"{out_dir}/testes_municipios.csv")


def notification_records_quarantine(
    spark: SparkSession, notification_files: str | list[str], encoding: str = LATIN1, out_dir: str | None = None
) -> DataFrame:
    """Split the records of notification files by whether they have as many fields as their header.

    All files are parsed once. Typed rows go to ``registros/tabela=notificacoes``,
    and records with missing or surplus fields to ``registros/tabela=quarentena``,
    with their text as it stands in the file. Returns the quarantine: file name
    and id as the record gives them, its number of fields, reason and text.
    """
    rows = scan_by_header(spark, notification_files, RECORD_COLUMNS, ("",), encoding, damaged_column="damaged")
    fields = F.col("damaged.fields")
    reason = F.when(fields < F.col("damaged.expected"), "faltam campos").otherwise("sobram campos")
    table = cast_declared(rows, RECORD_TYPES).select(
        *RECORD_COLUMNS,
        fields.alias("campos"),
        F.when(fields.isNotNull(), reason).alias("motivo"),
        F.col("damaged.record").alias("registro"),
        F.when(fields.isNull(), "notificacoes").otherwise("quarentena").alias("tabela"),
    )
    path = f"{out_dir or run_dir(spark, 'notification_records_quarantine')}/registros"
    with sinks.open_partition_files(spark, 2):
        table.write.mode("overwrite").partitionBy("tabela").parquet(path)
    return spark.read.schema(table.schema).parquet(path).where("tabela = 'quarentena'").select(
        "arquivo", "notificacao_id", "campos", "motivo", "registro"
    )


def severe_analysis_from_extract(
    spark: SparkSession,
    case_files: str,
    facility_files: str,
    legal_nature_files: str,
    uf: str = "RJ",
    encoding: str = LATIN1,
    out_dir: str | None = None,
) -> DataFrame:
    """Severe cases with facility and management from the three raw semicolon files.

    The cases are parsed once and written to ``casos_graves``; the weekly tables
    ``semana_diagnostico`` and ``semana_gestao`` (of state ``uf``) beside it are
    counted from there. Returns the written cases.
    """
    cases, facilities, natures = (
        cast_declared(scan_by_header(spark, path, columns, semicolon_encoding=encoding), CODE_TYPES)
        for path, columns in (
            (case_files, CASE_COLUMNS),
            (facility_files, FACILITY_COLUMNS),
            (legal_nature_files, NATURE_COLUMNS),
        )
    )
    out_dir = out_dir or run_dir(spark, "severe_analysis_from_extract")
    S.severe_enriched(cases, facilities, natures).write.mode("overwrite").parquet(f"{out_dir}/casos_graves")
    enriched = spark.read.parquet(f"{out_dir}/casos_graves")
    S.severe_by_diagnosis(enriched).write.mode("overwrite").parquet(f"{out_dir}/semana_diagnostico")
    S.management_of_enriched(enriched, uf).write.mode("overwrite").parquet(f"{out_dir}/semana_gestao")
    return enriched
