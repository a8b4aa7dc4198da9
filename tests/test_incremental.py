"""Incremental jobs end equal to a full rebuild, and a rerun changes nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types

from sentinela.plans import incremental as I
from sentinela.plans import jobs
from sentinela.plans import evolution as E
from sentinela.plans import testing as T
from sentinela.sources.store import GroupStore
from sentinela.sources.tables import Tables
from tests.compare import assert_same_rows


def test_merge_equals_full_build_and_rerun_is_noop(spark, sf001):
    t = Tables(spark, sf001)
    full = T.tests_municipality_week(t.test_notifications, t.municipality_registry)
    store = I.MunicipalTestStore(spark, tempfile.mkdtemp(prefix="run-"))
    cuts = [None, "2020-09-01T00:00:00Z", "2021-07-01T12:30:00Z", None]
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        assert store.merge_received(t.test_notifications, lo, hi)
    # The same batch again is recognised and skipped.
    assert not store.merge_received(t.test_notifications, "2020-09-01T00:00:00Z", "2021-07-01T12:30:00Z")
    got = store.table(t.municipality_registry)
    assert_same_rows(got, full.columns, full.collect())
    last = store.last_received().collect()[0][0]
    assert last == t.test_notifications.agg(F.max("recebido_em")).collect()[0][0]


def test_upsert_equals_full_build(spark, sf001):
    t = Tables(spark, sf001)
    full = jobs.evolution_state_week(spark, sf001)
    store = I.StateEvolutionStore(spark, tempfile.mkdtemp(prefix="run-"))
    daily = t.state_daily_cases
    assert store.apply("early", daily.where(F.col("date") < F.lit("2021-01-01").cast("date")), t.population_estimates)
    assert store.apply("all", daily, t.population_estimates)
    assert not store.apply("all", daily, t.population_estimates)
    got = store.table().select(*full.columns)
    assert_same_rows(got, full.columns, full.collect())


def test_upsert_revision_touches_only_changed_states(spark, sf001):
    t = Tables(spark, sf001)
    daily = t.state_daily_cases
    store = I.StateEvolutionStore(spark, tempfile.mkdtemp(prefix="run-"))
    store.apply("base", daily, t.population_estimates)
    # A made-up correction: one SP day gets 1000 more cases.
    day = daily.where("state = 'SP'").agg(F.max("date")).collect()[0][0]
    revised = daily.where((F.col("state") == "SP") & (F.col("date") == F.lit(day))).withColumn(
        "newCases", F.col("newCases") + 1000
    )
    store.apply("fix", revised, t.population_estimates)
    expected = E.evolution_state_week(
        daily.where(~((F.col("state") == "SP") & (F.col("date") == F.lit(day)))).unionByName(revised),
        t.population_estimates,
    )
    assert_same_rows(store.table().select(*expected.columns), expected.columns, expected.collect())
    changed = spark.read.parquet(f"{store.root}/_changes/fix").collect()
    assert [r["uf"] for r in changed] == ["SP"]


def test_refresh_all_counts_match_single_jobs(spark, sf001):
    got = {r["tabela"]: r["linhas"] for r in jobs.refresh_all(spark, sf001).collect()}
    assert got["tests_municipality_week"] == jobs.tests_municipality_week(spark, sf001).count()
    assert got["tests_state_week"] == jobs.tests_state_week(spark, sf001).count()
    assert got["evolution_state_week"] == jobs.evolution_state_week(spark, sf001).count()
    assert got["evolution_municipality_week"] == jobs.evolution_municipality_week(spark, sf001).count()


def test_merge_job_equals_full_build_on_odd_rows_and_reruns(spark, sf001, odd_dir, tmp_path):
    for name, tables in [("sf", sf001), ("odd", odd_dir)]:
        t = Tables(spark, tables)
        full = T.tests_municipality_week(t.test_notifications, t.municipality_registry)
        out = str(tmp_path / f"merge_{name}")
        got = jobs.tests_municipality_week_merge(spark, tables, out_dir=out)
        assert_same_rows(got, full.columns, full.collect())
        # Both batches are committed already: a rerun into the same folder changes nothing.
        again = jobs.tests_municipality_week_merge(spark, tables, out_dir=out)
        assert_same_rows(again, full.columns, full.collect())


def test_upsert_job_equals_full_build_on_odd_rows(spark, sf001, odd_dir, tmp_path):
    for name, tables in [("sf", sf001), ("odd", odd_dir)]:
        full = jobs.evolution_state_week(spark, tables)
        got = jobs.evolution_state_week_upsert(spark, tables, out_dir=str(tmp_path / f"upsert_{name}"))
        assert_same_rows(got, got.columns, full.select(*got.columns).collect())


def _copy_tables(spark, source, target, names, change):
    for name in names:
        change(name, Tables(spark, source).__getattr__(name)).write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_merge_job_adds_what_arrived_since_the_last_run(spark, sf001, tmp_path):
    names, out = ["test_notifications", "municipality_registry"], str(tmp_path / "out")
    early = lambda name, df: df.where("recebido_em < '2021-09-01'") if name == names[0] else df
    _copy_tables(spark, sf001, str(tmp_path / "early"), names, early)
    jobs.tests_municipality_week_merge(spark, str(tmp_path / "early"), as_of="2021-06-30", out_dir=out).count()
    got = jobs.tests_municipality_week_merge(spark, sf001, out_dir=out)
    t = Tables(spark, sf001)
    full = T.tests_municipality_week(t.test_notifications, t.municipality_registry)
    assert_same_rows(got, full.columns, full.collect())


def test_stopped_merge_is_finished_with_its_own_bounds(spark, sf001, monkeypatch):
    t = Tables(spark, sf001)
    store = I.MunicipalTestStore(spark, tempfile.mkdtemp(prefix="run-"))
    early = t.test_notifications.where("recebido_em < '2021-05-01'")
    write = I.GroupStore.add_groups

    def stop_after_writing(self, *args):
        write(self, *args[:3], spark.range(1).select(F.raise_error(F.lit("stopped")).alias("batch_id")))

    monkeypatch.setattr(I.GroupStore, "add_groups", stop_after_writing)
    try:
        store.merge_new(early)
        raise AssertionError("the commit should fail")
    except Exception as error:
        assert "stopped" in str(error)
    monkeypatch.setattr(I.GroupStore, "add_groups", write)
    store.merge_new(t.test_notifications)
    full = T.tests_municipality_week(t.test_notifications, t.municipality_registry)
    assert_same_rows(store.table(t.municipality_registry), full.columns, full.collect())


def test_upsert_job_applies_revised_and_new_days_on_a_rerun(spark, sf001, tmp_path):
    names, out = ["state_daily_cases", "population_estimates"], str(tmp_path / "out")
    # The made-up earlier feed ends in June and misses some cases.
    old = lambda name, df: (
        df.where("date < '2021-06-01'").withColumn("newCases", F.greatest(F.col("newCases") - 3, F.lit(0)))
        if name == names[0]
        else df
    )
    _copy_tables(spark, sf001, str(tmp_path / "old"), names, old)
    jobs.evolution_state_week_upsert(spark, str(tmp_path / "old"), out_dir=out).count()
    got = jobs.evolution_state_week_upsert(spark, sf001, out_dir=out)
    full = jobs.evolution_state_week(spark, sf001)
    assert_same_rows(got, got.columns, full.select(*got.columns).collect())


def test_reports_from_a_published_refresh_equal_computed_ones(spark, sf001, tmp_path):
    root = str(tmp_path / "published")
    jobs.refresh_all(spark, sf001, out_dir=root).count()
    for job in (jobs.tests_week_type, jobs.tests_kpis, jobs.tests_kpis_resulted, jobs.tests_pcr_outcomes, jobs.tests_week_bounds):
        stored, computed = job(spark, sf001, refreshed=root), job(spark, sf001)
        assert_same_rows(stored, computed.columns, computed.collect())
        assert "test_notifications" not in stored._jdf.queryExecution().executedPlan().toString()


def test_summary_returns_its_own_snapshot(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    earlier = lambda name, df: df.where("date < '2021-06-01'")
    _copy_tables(spark, sf001, str(tmp_path / "old"), ["city_daily_cases"], earlier)
    first = jobs.municipality_summary(spark, str(tmp_path / "old"), out_dir=out)
    second = jobs.municipality_summary(spark, sf001, out_dir=out)
    assert second.count() == second.select("ibge_id").distinct().count() and first.count() > 0


def test_failed_refresh_leaves_the_published_version(spark, sf001, tmp_path, monkeypatch):
    root = str(tmp_path / "published")
    jobs.refresh_all(spark, sf001, out_dir=root).count()
    before = jobs.published_version(spark, root).first()
    assert before.published_at.year > 2000

    def fail(*args):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(jobs.E, "evolution_municipality_week", fail)
    try:
        jobs.refresh_all(spark, sf001, out_dir=root)
        raise AssertionError("the refresh should fail")
    except RuntimeError:
        pass
    assert jobs.published_version(spark, root).first() == before
    assert jobs.tests_week_bounds(spark, sf001, refreshed=root).count() == 1


def test_a_merge_reads_only_the_partitions_it_touches(spark, tmp_path):
    schema = types.StructType.fromDDL("k int, n bigint, p string")
    store = GroupStore(spark, str(tmp_path), schema, ["p", "k"], "p")
    rows = spark.createDataFrame([(k, k, None if k == 9 else f"p{k}") for k in range(10)], schema)
    store.add_groups("first", rows, [F.sum("n").alias("n")])
    touched = store.read_partitions_of(rows.where("k = 3"))
    assert "PartitionFilters: [isnotnull(p" in touched._jdf.queryExecution().toString() or "PartitionFilters: [p" in touched._jdf.queryExecution().toString()
    # The files of all other partitions are made unreadable: a merge that opened one would fail.
    kept = {}
    for path in (tmp_path / "table").rglob("*.parquet"):
        if path.parent.name not in ("p=p3", "p=__HIVE_DEFAULT_PARTITION__"):
            kept[path] = path.read_bytes()
            path.write_bytes(b"broken")
    store.add_groups("second", rows.where("k in (3, 9)"), [F.sum("n").alias("n")])
    for path, content in kept.items():
        path.write_bytes(content)
    for path in (tmp_path / "table").rglob(".*.crc"):
        path.unlink()
    assert {r.k: r.n for r in store.read().collect()} == {k: k for k in range(10)} | {3: 6, 9: 18}
