"""Physical plans stay inside the JVM and pair no rows wholesale."""

from __future__ import annotations

import contextlib
import io

import pytest

from sentinela.plans import jobs

PURE_JOBS = [
    "evolution_trend",
    "evolution_trend_labels",
    "evolution_peak_matrix",
    "evolution_map_frame",
    "evolution_state_trend_map",
    "evolution_municipal_alternate_weeks",
    "evolution_size_class_by_region",
    "municipality_size_class",
    "population_by_state",
    "population_lookup_gaps",
    "tests_municipality_week_keep_unknown",
    "tests_week_type",
    "tests_kpis",
    "tests_kpis_formatted",
    "tests_kpis_resulted",
    "tests_pcr_outcomes",
    "tests_positivity_matrix",
    "tests_week_bounds",
    "test_type_classes",
    "epi_week_calendar",
    "tests_vs_incidence_state_week",
    "unknown_municipality_notifications",
    "notification_delay_week",
    "reporting_municipalities_approx",
    "notification_delay_quantiles_approx",
    "severe_enriched",
    "severe_dense_counts",
    "severe_by_management",
    "facility_management",
    "facility_join_misses",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_plan_has_no_python_or_pairing_nodes(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for node in FORBIDDEN:
        assert node not in text, f"{name}: {node}"


def test_notification_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    text = plan_text(jobs.tests_week_type(spark, sf0001))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "dataNotificacao" in line]
    assert scan and "idade" not in scan[0] and "recebido_em" not in scan[0]
    assert "PushedFilters: [IsNotNull(arquivo)" in text


def _subtree(lines: list[str], i: int) -> list[str]:
    """Lines of the plan node at ``i`` and all nodes below it."""
    depth = len(lines[i]) - len(lines[i].lstrip(" +-:|"))
    out = [lines[i]]
    for line in lines[i + 1 :]:
        if len(line) - len(line.lstrip(" +-:|")) <= depth:
            break
        out.append(line)
    return out


@pytest.mark.parametrize("name", ["severe_by_management", "facility_join_misses"])
def test_cases_counted_before_facility_lookup(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("simple")
    lines = [line for line in buf.getvalue().splitlines() if line.strip()]
    joins = [i for i, line in enumerate(lines) if "Join" in line and "CO_CNES" in line]
    assert joins, name
    below = _subtree(lines, joins[0])
    scan = [j for j, line in enumerate(below) if "FileScan" in line and "severe_cases" in line]
    assert scan, name
    # Between the facility join and the case scan there is an aggregate of the cases.
    assert any("HashAggregate" in line for line in below[1 : scan[0]]), "\n".join(below)
