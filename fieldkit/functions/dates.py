"""Report-date parsing: ISO 'YYYY-MM-DD' or US 'M/D/YYYY', nothing else."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
US_SHAPE = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\\z"


def parse_report_date(raw: Column) -> Column:
    """The calendar date written in ``raw``, or NULL when it is not a real date in either form.

    Surrounding spaces make a value unreadable; so do impossible dates such as 02/30/2020.
    """
    return F.when(raw.rlike(ISO_SHAPE), F.try_to_date(raw, "yyyy-MM-dd")).when(
        raw.rlike(US_SHAPE), F.try_to_date(raw, "M/d/yyyy")
    )


def raw_spellings(day: dt.date) -> list[str]:
    """Every accepted spelling of ``day``, for a filter Parquet can push down."""
    m, d, y = day.month, day.day, day.year
    us = {f"{mm}/{dd}/{y:04d}" for mm in (str(m), f"{m:02d}") for dd in (str(d), f"{d:02d}")}
    return sorted({day.isoformat(), *us})
