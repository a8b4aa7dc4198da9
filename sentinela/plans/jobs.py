"""Jobs: each runs one pipeline over a folder of input tables.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
report defaults, and returns a DataFrame. Jobs whose output is a published
table write it below the shared folder (``spark.checkpoint.dir``) in the
format its consumers read, then return the written table read back: the
caller gets the durable result, and a lost executor recomputes from the
written files instead of the whole lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.config import ALL_STATES, ANALYSIS_START, DEFAULT_AS_OF, DEFAULT_WEEK_HI, DEFAULT_WEEK_LO, run_dir
from sentinela.plans import comparison as C
from sentinela.plans import evolution as E
from sentinela.plans import incremental as I
from sentinela.plans import quality as Q
from sentinela.plans import registry as R
from sentinela.plans import severe as S
from sentinela.plans import situation, transmission
from sentinela.plans import testing as T
from sentinela.sources import sinks
from sentinela.sources.store import path_exists
from sentinela.sources.tables import Tables


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or run_dir(spark, job)


# ---------------------------------------------------------------- registry


def municipality_dimension(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten the nested registry and publish it as a semicolon file with a header."""
    df = R.municipality_dimension(Tables(spark, tables_dir).municipality_registry)
    path = f"{_out(spark, 'municipality_dimension', out_dir)}/municipios.csv"
    sinks.write_semicolon(df, path, single_file=True)
    return sinks.reload_csv(spark, path, df.schema, sep=";", decimal_comma=True)


def population_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.population_by_state(Tables(spark, tables_dir).population_estimates)


def population_lookup_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.population_lookup_gaps(t.municipality_registry, t.population_estimates)


# ----------------------------------------------------------------- testing


def _municipal(t: Tables, start, as_of, file_pattern=T.NOTIFICATION_FILE_PATTERN) -> DataFrame:
    return T.tests_municipality_week(t.test_notifications, t.municipality_registry, start, as_of, file_pattern)


def _state_week(t: Tables, start=ANALYSIS_START, as_of=DEFAULT_AS_OF, refreshed: str | None = None) -> DataFrame:
    """The state test table: that of the refresh published under ``refreshed``, or computed from the notifications."""
    if refreshed:
        return published_table(t.spark, refreshed, "tests_state_week", T.STATE_SCHEMA)
    return T.tests_state_week(_municipal(t, start, as_of), start, as_of)


def tests_municipality_week(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    start=ANALYSIS_START,
    file_pattern: str = T.NOTIFICATION_FILE_PATTERN,
    out_dir: str | None = None,
) -> DataFrame:
    """Weekly municipal test table from the source files matching ``file_pattern``, published as a comma file."""
    df = _municipal(Tables(spark, tables_dir), start, as_of, file_pattern)
    path = f"{_out(spark, 'tests_municipality_week', out_dir)}/testes_municipios.csv"
    return sinks.write_and_reload(spark, df, path)


def tests_municipality_week_keep_unknown(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, start=ANALYSIS_START) -> DataFrame:
    t = Tables(spark, tables_dir)
    return T.tests_municipality_week_keep_unknown(t.test_notifications, t.municipality_registry, start, as_of)


def tests_municipality_week_by_file(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, start=ANALYSIS_START, out_dir: str | None = None
) -> DataFrame:
    """Per-file weekly counts, published as a semicolon file with decimal comma."""
    t = Tables(spark, tables_dir)
    df = T.tests_municipality_week_by_file(t.test_notifications, t.municipality_registry, start, as_of)
    path = f"{_out(spark, 'tests_municipality_week_by_file', out_dir)}/testes_municipios_arquivo.csv"
    return sinks.write_and_reload(spark, df, path, sep=";", decimal_comma=True)


def tests_state_week(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, start=ANALYSIS_START, out_dir: str | None = None
) -> DataFrame:
    """State table of closed weeks, published as a semicolon file with decimal comma."""
    df = _state_week(Tables(spark, tables_dir), start, as_of)
    path = f"{_out(spark, 'tests_state_week', out_dir)}/testes_estados.csv"
    return sinks.write_and_reload(spark, df, path, sep=";", decimal_comma=True, single_file=True)


def tests_week_type(spark: SparkSession, tables_dir: str, uf: str = ALL_STATES, lo=DEFAULT_WEEK_LO, hi=DEFAULT_WEEK_HI, as_of=DEFAULT_AS_OF, refreshed: str | None = None) -> DataFrame:
    return T.tests_week_type(_state_week(Tables(spark, tables_dir), as_of=as_of, refreshed=refreshed), uf, lo, hi)


def tests_pcr_by_state(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """All-time RT-PCR counts per state, published as a comma file."""
    df = T.tests_pcr_by_state(_municipal(Tables(spark, tables_dir), ANALYSIS_START, as_of))
    path = f"{_out(spark, 'tests_pcr_by_state', out_dir)}/testes_pcr_uf.csv"
    return sinks.write_and_reload(spark, df, path, single_file=True)


def tests_kpis(spark: SparkSession, tables_dir: str, uf: str = ALL_STATES, lo=DEFAULT_WEEK_LO, hi=DEFAULT_WEEK_HI, as_of=DEFAULT_AS_OF, refreshed: str | None = None) -> DataFrame:
    return T.tests_kpis(tests_week_type(spark, tables_dir, uf, lo, hi, as_of, refreshed))


def tests_kpis_formatted(spark: SparkSession, tables_dir: str, uf: str = ALL_STATES, lo=DEFAULT_WEEK_LO, hi=DEFAULT_WEEK_HI, as_of=DEFAULT_AS_OF, refreshed: str | None = None) -> DataFrame:
    return T.tests_kpis_formatted(tests_kpis(spark, tables_dir, uf, lo, hi, as_of, refreshed))


def tests_kpis_resulted(spark: SparkSession, tables_dir: str, uf: str = ALL_STATES, lo=DEFAULT_WEEK_LO, hi=DEFAULT_WEEK_HI, as_of=DEFAULT_AS_OF, refreshed: str | None = None) -> DataFrame:
    return T.tests_kpis_resulted(tests_week_type(spark, tables_dir, uf, lo, hi, as_of, refreshed))


def tests_pcr_outcomes(spark: SparkSession, tables_dir: str, uf: str = ALL_STATES, lo=DEFAULT_WEEK_LO, hi=DEFAULT_WEEK_HI, as_of=DEFAULT_AS_OF, refreshed: str | None = None) -> DataFrame:
    return T.tests_pcr_outcomes(tests_week_type(spark, tables_dir, uf, lo, hi, as_of, refreshed))


def tests_positivity_matrix(spark: SparkSession, tables_dir: str, uf: str = ALL_STATES, lo=DEFAULT_WEEK_LO, hi=DEFAULT_WEEK_HI, as_of=DEFAULT_AS_OF, refreshed: str | None = None) -> DataFrame:
    return T.tests_positivity_matrix(_state_week(Tables(spark, tables_dir), as_of=as_of, refreshed=refreshed), uf, lo, hi)


def tests_export(
    spark: SparkSession,
    tables_dir: str,
    uf: str = ALL_STATES,
    lo=DEFAULT_WEEK_LO,
    hi=DEFAULT_WEEK_HI,
    out_dir: str | None = None,
    as_of=DEFAULT_AS_OF,
    refreshed: str | None = None,
) -> DataFrame:
    """Extract of the state table for one selection, written as a semicolon file named by the state."""
    df = T.tests_export(_state_week(Tables(spark, tables_dir), as_of=as_of, refreshed=refreshed), uf, lo, hi)
    path = f"{_out(spark, 'tests_export', out_dir)}/{T.export_file_name(uf)}"
    return sinks.write_and_reload(spark, df, path, sep=";", decimal_comma=True, single_file=True)


def tests_municipality_export(
    spark: SparkSession, tables_dir: str, uf: str = ALL_STATES, as_of=DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Municipal test table of one state or all, written as a semicolon file named by the state."""
    df = T.tests_municipality_export(_municipal(Tables(spark, tables_dir), ANALYSIS_START, as_of), uf, as_of)
    path = f"{_out(spark, 'tests_municipality_export', out_dir)}/{T.export_file_name(uf)}"
    series = ["municipio_ibge", "municipio", "uf", "tipo_teste"]
    return sinks.write_and_reload(spark, df, path, sep=";", decimal_comma=True, single_file=True, grouped_by=series)


def tests_age_band_week(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, start=ANALYSIS_START) -> DataFrame:
    """Weekly test counts and positivity by age band and test type, over closed weeks."""
    t = Tables(spark, tables_dir)
    return T.tests_age_band_week(t.test_notifications, t.municipality_registry, start, as_of)


def tests_week_bounds(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, refreshed: str | None = None) -> DataFrame:
    return T.tests_week_bounds(_state_week(Tables(spark, tables_dir), as_of=as_of, refreshed=refreshed))


def test_type_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.test_type_classes(Tables(spark, tables_dir).test_notifications)


def epi_week_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.epi_week_calendar(Tables(spark, tables_dir).test_notifications)


def tests_vs_incidence_state_week(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, refreshed: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    weekly = E.evolution_state_week(t.state_daily_cases, t.population_estimates)
    return T.tests_vs_incidence_state_week(_state_week(t, as_of=as_of, refreshed=refreshed), weekly)


def testing_dashboard_series(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, refreshed: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """All chart series of the testing dashboard, published as a semicolon file.

    They come from the state table of the refresh published under ``refreshed``;
    without one, the state table is built and stored first.
    """
    root = _out(spark, "testing_dashboard_series", out_dir)
    if refreshed:
        stored = _state_week(Tables(spark, tables_dir), refreshed=refreshed)
    else:
        stored = tests_state_week(spark, tables_dir, as_of, out_dir=root)
    df = T.testing_dashboard_series(stored)
    return sinks.write_and_reload(spark, df, f"{root}/series_testes.csv", sep=";", decimal_comma=True, single_file=True)


# ----------------------------------------------------------------- quality


def notifications_validate(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, start=ANALYSIS_START, out_dir: str | None = None
) -> DataFrame:
    """Split notifications into a clean table and a quarantine with reasons.

    The raw rows are read and checked once: every row is written with its
    reason to ``checked``, partitioned by ``status``, so ``checked/status=clean``
    is the clean table and ``checked/status=quarantine`` the quarantine (the
    full rows, for inspection). ``reason_counts`` (rows per reason) is computed
    from the quarantine partition alone. Returns the written quarantine as
    (notificacao_id, arquivo, reason).
    """
    root = _out(spark, "notifications_validate", out_dir)
    checked = Q.with_status(Q.with_reason(Tables(spark, tables_dir).test_notifications, start, as_of))
    with sinks.open_partition_files(spark, 2):
        checked.write.mode("overwrite").partitionBy("status").parquet(f"{root}/checked")
    quarantined = Q.quarantine(_status_rows(spark, root, checked, Q.QUARANTINE))
    quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("linhas")).coalesce(1).write.mode("overwrite").parquet(
        f"{root}/reason_counts"
    )
    return quarantined


def _status_rows(spark: SparkSession, root: str, checked: DataFrame | None, status: str) -> DataFrame:
    """Rows of one status partition; no rows when the run wrote none of that status."""
    path = f"{root}/checked/status={status}"
    if path_exists(spark, path):
        return spark.read.parquet(path)
    schema = (checked if checked is not None else spark.read.parquet(f"{root}/checked")).drop("status").schema
    return spark.createDataFrame([], schema)


def validated_clean(spark: SparkSession, root: str) -> DataFrame:
    """The clean notifications written by :func:`notifications_validate` under ``root``."""
    return _status_rows(spark, root, None, Q.CLEAN).drop("reason")


def unknown_municipality_notifications(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.unknown_municipality_notifications(t.test_notifications, t.municipality_registry, ANALYSIS_START, as_of)


def notification_delay_week(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Q.notification_delay_week(Tables(spark, tables_dir).test_notifications, ANALYSIS_START, as_of)


def reporting_municipalities_approx(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Q.reporting_municipalities_approx(Tables(spark, tables_dir).test_notifications, ANALYSIS_START, as_of)


def notification_delay_quantiles_approx(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Q.notification_delay_quantiles_approx(Tables(spark, tables_dir).test_notifications, ANALYSIS_START, as_of)


def notifications_nowcast_week(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Notifications of each state and week so far, and the number expected once late ones arrive."""
    return Q.notifications_nowcast_week(Tables(spark, tables_dir).test_notifications, ANALYSIS_START, as_of)


def case_feeds_reconcile(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly cases per state from the state, municipal, place and notification feeds side by side."""
    t = Tables(spark, tables_dir)
    return C.case_feeds_reconcile(
        t.state_daily_cases, t.city_daily_cases, t.place_daily_cases, t.test_notifications, t.municipality_registry, as_of=as_of
    )


# --------------------------------------------------------------- evolution


def _state_weekly(t: Tables) -> DataFrame:
    return E.evolution_state_week(t.state_daily_cases, t.population_estimates)


def evolution_state_week(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly state evolution, published as a semicolon file with decimal comma."""
    df = _state_weekly(Tables(spark, tables_dir))
    path = f"{_out(spark, 'evolution_state_week', out_dir)}/evolucao_uf.csv"
    return sinks.write_and_reload(spark, df, path, sep=";", decimal_comma=True, single_file=True)


def evolution_municipality_week(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly municipal evolution, published as a semicolon file with decimal comma."""
    t = Tables(spark, tables_dir)
    df = E.evolution_municipality_week(t.city_daily_cases, t.population_estimates)
    path = f"{_out(spark, 'evolution_municipality_week', out_dir)}/evolucao_municipios.csv"
    return sinks.write_and_reload(spark, df, path, sep=";", decimal_comma=True)


def evolution_trend(spark: SparkSession, tables_dir: str, lo=DEFAULT_WEEK_LO, hi=DEFAULT_WEEK_HI) -> DataFrame:
    return E.evolution_trend(_state_weekly(Tables(spark, tables_dir)), lo, hi)


def evolution_peak_matrix(spark: SparkSession, tables_dir: str, lo=DEFAULT_WEEK_LO, hi=DEFAULT_WEEK_HI) -> DataFrame:
    return E.evolution_peak_matrix(_state_weekly(Tables(spark, tables_dir)), lo, hi)


def evolution_trend_labels(spark: SparkSession, tables_dir: str, lo=DEFAULT_WEEK_LO, hi=DEFAULT_WEEK_HI) -> DataFrame:
    return E.evolution_trend_labels(_state_weekly(Tables(spark, tables_dir)), lo, hi)


def evolution_map_frame(spark: SparkSession, tables_dir: str, hi=DEFAULT_WEEK_HI) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.evolution_map_frame(_state_weekly(t), t.state_shapes, hi)


def evolution_state_trend_map(spark: SparkSession, tables_dir: str, hi=DEFAULT_WEEK_HI) -> DataFrame:
    return E.evolution_state_trend_map(_state_weekly(Tables(spark, tables_dir)), hi)


def evolution_municipal_alternate_weeks(
    spark: SparkSession, tables_dir: str, prefix: str = "2", lo=DEFAULT_WEEK_LO, hi=DEFAULT_WEEK_HI
) -> DataFrame:
    t = Tables(spark, tables_dir)
    municipal = E.evolution_municipality_week(t.city_daily_cases, t.population_estimates)
    return E.evolution_municipal_alternate_weeks(municipal, prefix, lo, hi)


def municipality_size_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.municipality_size_class(Tables(spark, tables_dir).place_daily_cases)


def evolution_size_class(spark: SparkSession, tables_dir: str, prefix: str = "2", out_dir: str | None = None) -> DataFrame:
    """Daily size-class series with 7-row means, published as a semicolon file with decimal comma."""
    df = E.evolution_size_class(Tables(spark, tables_dir).place_daily_cases, prefix)
    path = f"{_out(spark, 'evolution_size_class', out_dir)}/evolucao_porte.csv"
    return sinks.write_and_reload(spark, df, path, sep=";", decimal_comma=True, single_file=True)


def evolution_size_class_by_region(spark: SparkSession, tables_dir: str, prefix: str | None = None) -> DataFrame:
    """Daily size-class series per region (region of each municipality from the population table)."""
    t = Tables(spark, tables_dir)
    return E.evolution_size_class(t.place_daily_cases, prefix, E.city_regions(t.population_estimates))


def municipality_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-municipality summary, saved as a comma snapshot named after its latest update."""
    df = E.municipality_summary(Tables(spark, tables_dir).city_daily_cases)
    root = f"{_out(spark, 'municipality_summary', out_dir)}/resumo_municipios"
    stamped = sinks.write_dated_snapshot(df, root, "data_ultima_atualizacao")
    # The folder keeps earlier snapshots; the result is this run's alone.
    latest = stamped.agg(F.max("snapshot_date")).first()[0]
    if latest is None:
        return stamped.drop("snapshot_date")
    return sinks.reload_csv(spark, f"{root}/snapshot_date={latest}", df.schema)


def dated_snapshot_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Municipal summary rows stamped with their snapshot date, written to that date's partition."""
    df = E.municipality_summary(Tables(spark, tables_dir).city_daily_cases).select("ibge_id", "data_ultima_atualizacao")
    root = f"{_out(spark, 'dated_snapshot_write', out_dir)}/snapshots"
    stamped = sinks.write_dated_snapshot(df, root, "data_ultima_atualizacao", fmt="parquet")
    written = spark.read.parquet(root)
    # This run's snapshot date, from the staged copy (one row: the maximum).
    latest = stamped.select(F.col("snapshot_date").alias("_latest")).distinct()
    this_snapshot = written.join(
        F.broadcast(latest), F.col("snapshot_date").cast("date") == F.col("_latest"), "left_semi"
    )
    return this_snapshot.select("ibge_id", "data_ultima_atualizacao", F.col("snapshot_date").cast("date"))


def export_semicolon_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the weekly state table as one semicolon file and return its data lines."""
    df = _state_weekly(Tables(spark, tables_dir))
    path = f"{_out(spark, 'export_semicolon_csv', out_dir)}/evolucao_uf.csv"
    sinks.write_semicolon(df, path, single_file=True)
    return sinks.text_lines(spark, path, header=";".join(df.columns))


# ------------------------------------------------------------------ severe


def _enriched(t: Tables) -> DataFrame:
    return S.severe_enriched(t.severe_cases, t.health_facilities, t.legal_natures)


def severe_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _enriched(Tables(spark, tables_dir))


def severe_by_diagnosis(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly counts by state and diagnosis, written as a Parquet counts table."""
    df = S.severe_by_diagnosis(S.severe_cases_from(Tables(spark, tables_dir).severe_cases))
    path = f"{_out(spark, 'severe_by_diagnosis', out_dir)}/casos_graves_semana_diagnostico"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def severe_dense_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.severe_dense_counts(S.severe_cases_from(Tables(spark, tables_dir).severe_cases))


def severe_outcome_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly deaths and in-hospital fatality per state and diagnosis class."""
    return S.severe_outcome_week(S.severe_cases_from(Tables(spark, tables_dir).severe_cases))


def severe_by_management(spark: SparkSession, tables_dir: str, uf: str = "RJ") -> DataFrame:
    t = Tables(spark, tables_dir)
    return S.severe_by_management(t.severe_cases, t.health_facilities, t.legal_natures, uf)


def severe_care_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting times of severe cases for hospital and intensive care, per state and management."""
    t = Tables(spark, tables_dir)
    return S.severe_care_delays(t.severe_cases, t.health_facilities, t.legal_natures)


def municipality_situation(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current situation of every municipality in one table."""
    t = Tables(spark, tables_dir)
    return situation.municipality_situation(
        t.municipality_registry, t.population_estimates, t.city_daily_cases, t.test_notifications, as_of
    )


def reproduction_number_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reproduction number of every municipality and state."""
    return transmission.reproduction_number_day(Tables(spark, tables_dir).place_daily_cases)


def facility_management(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return S.facility_management(t.health_facilities, t.legal_natures)


def facility_join_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return S.facility_join_misses(t.severe_cases, t.health_facilities)


# ------------------------------------------------------------- incremental

# Default split points of the incremental jobs: receipt time and feed date.
DEFAULT_RECEIPT_CUT = "2021-07-01T00:00:00Z"
DEFAULT_REVISION_CUT = "2021-01-01"


def tests_municipality_week_merge(
    spark: SparkSession,
    tables_dir: str,
    cut: str = DEFAULT_RECEIPT_CUT,
    as_of=DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the municipal test table from rows received before ``cut``, then merge the rest.

    With an ``out_dir`` that earlier runs used, only notifications received since
    the last merged one are read and added. Nothing is merged twice.
    """
    t = Tables(spark, tables_dir)
    store = I.MunicipalTestStore(spark, _out(spark, "tests_municipality_week_merge", out_dir), ANALYSIS_START, as_of)
    if store.merged_to() is None:
        store.merge_new(t.test_notifications, cut)
    store.merge_new(t.test_notifications)
    return store.table(t.municipality_registry)


def evolution_state_week_upsert(
    spark: SparkSession, tables_dir: str, cut: str = DEFAULT_REVISION_CUT, out_dir: str | None = None
) -> DataFrame:
    """Build the state evolution from days before ``cut``, then apply the whole feed as a revision.

    With an ``out_dir`` that earlier runs used, the feed revises the table stored there.
    """
    t = Tables(spark, tables_dir)
    store = I.StateEvolutionStore(spark, _out(spark, "evolution_state_week_upsert", out_dir))
    daily = t.state_daily_cases
    if not store.weekly.exists():
        store.revise(daily.where(F.col("date") < F.lit(cut).cast("date")), t.population_estimates)
    store.revise(daily, t.population_estimates)
    return store.table().select("week_start", "uf", "casos", "obitos", "incidencia_variacao", "mortalidade_variacao")


# ---------------------------------------------------------------- refresh

REFRESH_TABLES = ["tests_municipality_week", "tests_state_week", "evolution_state_week", "evolution_municipality_week"]


def refresh_all(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the four published tables from the current inputs.

    All four go to a new version folder; the state test table is built from
    the municipal table just written. The version is published (a record in
    ``_published``) only after every table is written, so a failed step
    leaves the previously published outputs as they were.
    """
    import datetime as dt
    import uuid

    root = _out(spark, "refresh_all", out_dir)
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    vdir = f"{root}/versions/{version}"
    t = Tables(spark, tables_dir)
    municipal = _municipal(t, ANALYSIS_START, as_of)
    paths = {name: f"{vdir}/{name}" for name in REFRESH_TABLES}
    sinks.write_csv(municipal, paths["tests_municipality_week"])
    written_municipal = sinks.reload_csv(spark, paths["tests_municipality_week"], municipal.schema)
    state = T.tests_state_week(written_municipal, ANALYSIS_START, as_of)
    sinks.write_semicolon(state, paths["tests_state_week"], single_file=True)
    sinks.write_semicolon(_state_weekly(t), paths["evolution_state_week"], single_file=True)
    sinks.write_semicolon(
        E.evolution_municipality_week(t.city_daily_cases, t.population_estimates), paths["evolution_municipality_week"]
    )
    spark.range(1).select(
        F.lit(version).alias("version"), F.current_timestamp().alias("published_at")
    ).coalesce(1).write.mode("overwrite").json(f"{root}/_published/{version}")
    counts = None
    for name in REFRESH_TABLES:
        sep = "," if name == "tests_municipality_week" else ";"
        c = sinks.read_delimited_text(spark, paths[name], sep).agg(F.count(F.lit(1)).alias("linhas"))
        c = c.select(F.lit(name).alias("tabela"), "linhas")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def published_table(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """A table of the latest refresh published under ``root``."""
    version = published_version(spark, root).first()
    if version is None or version["version"] is None:
        raise ValueError(f"no refresh is published under {root}")
    path = f"{root}/versions/{version['version']}/{name}"
    municipal = name == "tests_municipality_week"
    return sinks.reload_csv(spark, path, schema, sep="," if municipal else ";", decimal_comma=not municipal)


def published_version(spark: SparkSession, root: str) -> DataFrame:
    """One row: the latest published refresh version under ``root``."""
    if not path_exists(spark, f"{root}/_published"):
        return spark.createDataFrame([], "version string, published_at timestamp")
    recs = spark.read.schema("version string, published_at timestamp").json(f"{root}/_published/*")
    return recs.agg(F.max_by("version", "published_at").alias("version"), F.max("published_at").alias("published_at"))
