"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _session_tz() -> str:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return "UTC"
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def utc_wallclock(c: Column) -> Column:
    """A timestamp whose rendering in the session zone shows the UTC wall clock."""
    tz = _session_tz()
    if tz in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        return c
    return F.to_utc_timestamp(c, tz)


def utc_date_text(c: Column) -> Column:
    """UTC calendar date as 'yyyy-MM-dd' (four-digit year, sorts as a date)."""
    return F.date_format(utc_wallclock(c), "yyyy-MM-dd")


def utc_time_text(c: Column) -> Column:
    """UTC time of day as 'HH-mm-ss'."""
    return F.date_format(utc_wallclock(c), "HH-mm-ss")


def utc_year(c: Column) -> Column:
    return F.year(utc_wallclock(c))


def utc_quarter_text(c: Column) -> Column:
    """UTC calendar quarter as 'YYYY-Qn'."""
    w = utc_wallclock(c)
    return F.format_string("%04d-Q%d", F.year(w), F.quarter(w))


def utc_month_text(c: Column) -> Column:
    """UTC calendar month as 'YYYY-MM'."""
    return F.date_format(utc_wallclock(c), "yyyy-MM")


def utc_day(c: Column) -> Column:
    """UTC calendar day as a date."""
    return F.to_date(utc_wallclock(c))
