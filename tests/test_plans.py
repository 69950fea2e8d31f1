"""Physical plans: filters and projections reach the scan, figures scan once, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from pulseboard.operators.engagement import answer_histories
from pulseboard.plans import analytics
from pulseboard.sources import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def scans_of(text: str, table: str) -> int:
    """Number of scan nodes reading ``table`` in a formatted plan."""
    return len(re.findall(rf"Location: InMemoryFileIndex \[[^\]]*/{table}\.parquet\]", text))


ANALYTIC_JOBS = [
    "weekly_team_metrics", "team_kpis", "team_dashboard", "workload_band", "week_labels", "enrich_responses",
    "filter_lookback", "collapse_small_teams", "team_comparison", "mood_heatmap", "team_trends", "early_warning",
    "response_rate", "org_dashboard_summary", "company_weekly_metrics", "weekly_participation",
    "approx_weekly_respondents", "approx_mood_quantiles", "audit_checkins", "latest_responses", "dedupe_weekly",
    "already_submitted", "resolve_tokens", "validate_answers", "pseudonymize", "validate_names", "validate_emails",
]


@pytest.mark.parametrize("name", ANALYTIC_JOBS)
def test_no_python_in_plan(spark, sf0001, name):
    text = plan(getattr(analytics, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_lookback_filter_is_pushed_to_the_scan(spark, sf0001):
    text = plan(analytics.filter_lookback(spark, sf0001))
    assert "GreaterThanOrEqual(submitted_at,2024-12-16T00:00)" in text


def test_weekly_metrics_read_only_needed_columns(spark, sf0001):
    text = plan(analytics.weekly_team_metrics(spark, sf0001))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "anon_token" not in schema and "id:" not in schema
    assert "partial_avg" in text


def test_already_submitted_prunes_to_one_week(spark, sf0001):
    text = plan(analytics.already_submitted(spark, sf0001))
    assert "GreaterThanOrEqual(submitted_at,2024-12-30T00:00)" in text and "LessThan(submitted_at,2025-01-06T00:00)" in text


@pytest.mark.parametrize("name", ["team_kpis", "team_dashboard", "org_dashboard_summary", "team_trends", "mood_heatmap"])
def test_figures_scan_responses_once(spark, sf0001, name):
    text = plan(getattr(analytics, name)(spark, sf0001))
    assert scans_of(text, "responses") == 1, text


def test_top_k_per_team_is_limited_before_the_shuffle(spark, sf0001):
    text = plan(analytics.latest_responses(spark, sf0001))
    assert "WindowGroupLimit" in text


def test_dimension_join_is_broadcast(spark, sf0001):
    text = plan(analytics.enrich_responses(spark, sf0001))
    assert "BroadcastHashJoin" in text


@pytest.mark.parametrize("name", [
    "collapse_small_teams", "mood_heatmap", "team_trends", "early_warning", "response_rate",
    "org_dashboard_summary", "company_weekly_metrics", "approx_mood_quantiles",
])
def test_responses_are_aggregated_before_any_join(spark, sf0001, name):
    lines = getattr(analytics, name)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = [len(re.match(r"[\s:+-]*", line).group()) for line in lines]
    scans = [i for i, line in enumerate(lines) if "Relation" in line and "workload#" in line]
    assert scans
    for at in scans:
        above, level = [], depth[at]
        for i in range(at, -1, -1):
            if depth[i] < level:
                above.append(lines[i][depth[i]:].split()[0])
                level = depth[i]
        assert next(node for node in above if node in ("Join", "Aggregate")) == "Aggregate"


def test_admin_scopes_are_made_without_comparing_or_moving_them(spark, sf001):
    text = analytics.visible_teams(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    above = text[: text.index("Join Cross")] if "Join Cross" in text else text[: text.index("Join Inner\n")]
    assert "Aggregate" not in above and "Join" not in above


def test_answer_histories_are_shuffled_by_person_only(spark, sf001):
    t = Tables(spark, sf001)
    text = plan(answer_histories(t.responses, t.roster_history, analytics.REPORT_AS_OF))
    assert not re.search(r"hashpartitioning\(anon_token#\d+, (cut|week)", text)
