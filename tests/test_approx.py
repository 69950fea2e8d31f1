"""Approximate figures stay within their stated error bounds against exact brute-force counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pulseboard.plans import analytics

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_respondent_estimates_within_five_percent(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    est = analytics.approx_weekly_respondents(spark, base)
    exact = analytics.weekly_participation(spark, base).select("team", "week_start", "respondents")
    joined = exact.join(est, ["team", "week_start"], "full_outer")
    assert joined.where(F.col("respondents").isNull() | F.col("respondents_est").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("respondents_est") - F.col("respondents")) / F.col("respondents"))).first()[0]
    assert worst <= 0.05


@pytest.mark.parametrize("folder", FOLDERS)
def test_mood_quartiles_within_rank_bound(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = {r["company"]: r for r in analytics.approx_mood_quantiles(spark, base).collect()}
    moods = analytics.enrich_responses(spark, base).where(F.col("mood").between(1, 5))
    hist = moods.groupBy("company", "mood").count().collect()
    by_company: dict = {}
    for r in hist:
        by_company.setdefault(r["company"], {})[r["mood"]] = r["count"]
    assert set(got) == set(by_company)
    for company, counts in by_company.items():
        n = sum(counts.values())
        assert got[company]["n"] == n
        for q, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            value = got[company][col]
            below = sum(c for m, c in counts.items() if m < value)
            upto = below + counts.get(value, 0)
            target, slack = q * n, 0.01 * n
            # Some row holding this value has a rank within the slack of the target.
            assert below - slack <= target <= upto + slack, (company, col, value)
