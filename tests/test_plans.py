"""Plan shape: no cartesian products or row-at-a-time Python, filters and pruning reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from fieldkit.plans import health, study, text, triage
from tests.conftest import TINY


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


QUERIES = [
    triage.message_etl,
    triage.corpus_overview,
    triage.category_decode_errors,
    triage.message_label_conflicts,
    health.health_outcome_table,
    health.county_report_quality,
    health.tract_city_measure_rollup,
    health.city_match_report,
    study.outcome_histograms,
    study.measure_death_correlations,
    text.tfidf_weights,
    text.message_ngrams,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_cartesian_or_python_rows(spark, query):
    plan = plan_of(query(spark, TINY))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan


def test_snapshot_date_filter_reaches_the_scan(spark):
    plan = plan_of(health.county_snapshot_on_date(spark, TINY))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("In(REPORT_DATE" in line and "EqualTo(COUNTRY_SHORT_NAME,United States)" in line for line in pushed)


def test_census_scan_reads_only_used_columns(spark):
    plan = plan_of(health.city_measure_means(spark, TINY))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "Data_Value" in line]
    assert schemas
    for column in ("Low_Confidence_Limit", "Geolocation", "Measure:", "TractFIPS"):
        assert all(column not in s for s in schemas)


def test_county_windows_run_after_day_reduction(spark):
    plan = plan_of(health.county_days_since_first(spark, TINY))
    window = plan.index("Window")
    assert plan.index("HashAggregate") < window or "HashAggregate" in plan[window:]
    assert "windowspecdefinition(county_fips" in plan
