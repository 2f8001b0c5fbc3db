"""Run dates: ``yyyyMMdd`` integers, landing folders and calendar weeks."""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_run_date(value) -> _dt.date:
    """Accept a date, an ISO string, a ``yyyyMMdd`` int/str or a ``yyyy/MM/dd`` folder."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value).strip()
    if "/" in text:
        return _dt.datetime.strptime(text, "%Y/%m/%d").date()
    if "-" in text:
        return _dt.date.fromisoformat(text)
    return _dt.datetime.strptime(text, "%Y%m%d").date()


def run_date_int(value) -> int:
    """The run date as the ``yyyyMMdd`` integer stored in ``_run_date``."""
    day = parse_run_date(value)
    return day.year * 10000 + day.month * 100 + day.day


def day_folder(value) -> str:
    """The landing folder ``yyyy/MM/dd`` of a run date."""
    return parse_run_date(value).strftime("%Y/%m/%d")


def run_date_to_date(run_date: Column) -> Column:
    """A ``yyyyMMdd`` int column as a DATE."""
    return F.to_date(run_date.cast("string"), "yyyyMMdd")


def folder_to_run_date(load_day: Column) -> Column:
    """A ``yyyy/MM/dd`` folder column as the ``yyyyMMdd`` int run date."""
    return F.regexp_replace(load_day, "/", "").try_cast("int")


def week_start(day: Column) -> Column:
    """The Monday on or before ``day`` (a DATE column)."""
    # dayofweek: Sunday=1 .. Saturday=7, so Monday is 0 days back and Sunday 6.
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def epoch_day(epoch_ms: Column) -> Column:
    """Whole UTC days since 1970-01-01 of an epoch-millisecond column; NULL beyond any calendar."""
    return F.floor(epoch_ms / F.lit(86_400_000)).try_cast("int")
