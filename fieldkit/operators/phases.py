"""Phases of exponential growth: where a county's case curve changed its pace."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "county_fips long, phase int, start_day int, end_day int, daily_growth double, total_error double"


def line_errors(x: np.ndarray, y: np.ndarray, least: int) -> np.ndarray:
    """Squared error of the best line through rows i to j - 1, as a matrix; infinite for fewer than ``least`` rows."""
    x, y = x - x.mean(), y - y.mean()
    n, sx, sy, sxx, sxy, syy = (
        np.subtract.outer(total, total).T for total in (np.append(0.0, np.cumsum(v)) for v in (np.ones(len(x)), x, y, x * x, x * y, y * y))
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        error = (syy - sy**2 / n) - (sxy - sx * sy / n) ** 2 / (sxx - sx**2 / n)
    return np.where(n >= least, np.maximum(error, 0), np.inf)


def best_cuts(x: np.ndarray, y: np.ndarray, phases: int, least: int) -> list[int]:
    """Borders 0 = c0 < c1 < ... = n of the phases with the smallest total error, by dynamic programming."""
    cost = line_errors(x, y, least)
    total, origin = cost[0], []
    for _ in range(phases - 1):
        through = total[:, None] + cost
        origin.append(through.argmin(axis=0))
        total = through.min(axis=0)
    cuts = [len(x)]
    for before in reversed(origin):
        cuts.append(int(before[cuts[-1]]))
    return [0, *cuts[::-1]]


def turning_points(aligned: DataFrame, phases: int = 4, least: int = 14) -> DataFrame:
    """Phases of each county's case curve, with the slope of the logarithm of its cases on the day in each.

    ``aligned`` has one row per county and day, so a county is one small group
    however many reports it sent. Counties with under ``least`` days with cases are left out.
    """

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("days_since")
        x, y = rows["days_since"].to_numpy(np.float64), np.log(rows["cases"].to_numpy(np.float64))
        count = min(phases, len(x) // least)
        if count == 0:
            return pd.DataFrame(columns=[field.split()[0] for field in SCHEMA.split(", ")])
        found, error = [], 0.0
        cuts = best_cuts(x, y, count, least)
        for phase, (first, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True), 1):
            days, values = x[first:end] - x[first:end].mean(), y[first:end] - y[first:end].mean()
            slope = (days @ values) / (days @ days)
            error += ((values - slope * days) ** 2).sum()
            found.append((rows["county_fips"].iloc[0], phase, int(x[first]), int(x[end - 1]), slope))
        return pd.DataFrame([(*row, round(error, 4)) for row in found], columns=[field.split()[0] for field in SCHEMA.split(", ")])

    curve = aligned.where((F.col("days_since") >= 0) & (F.col("cases") > 0)).select("county_fips", "days_since", "cases")
    return curve.groupBy("county_fips").applyInPandas(cut, SCHEMA)
