"""Suspect labels and case forecasts on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from fieldkit.operators.cohort import case_forecast


def test_forecast_carries_the_last_increase_on(spark):
    day = dt.date(2020, 6, 1)

    def at(county, back, cases):
        return county, day - dt.timedelta(back), 50 - back, cases

    # A steady county whose later rows are known, one that stopped reporting, one with a single report, one that starts later.
    rows = [at(1, back, 1000 - 10 * back) for back in range(-5, 30)] + [at(2, 20, 100), at(2, 4, 260), at(3, 1, 7), at(4, -2, 5), at(1, 31, None)]
    aligned = spark.createDataFrame(rows, "county_fips long, report_date date, days_since int, cases long")
    found = {(r["county_fips"], (r["report_date"] - day).days): (r["expected_cases"], r["cases"]) for r in case_forecast(aligned, day).collect()}
    assert set(found) == {(county, ahead) for county in (1, 2, 3) for ahead in range(1, 15)}
    assert found[1, 5] == (pytest.approx(1050), 1050) and found[1, 6] == (pytest.approx(1060), None)
    assert found[2, 1][0] == pytest.approx(310) and found[3, 14][0] == 7
