"""The daily jobs: read, transform, write a day's partitions, check them.

``standardise_job`` loads one landing folder into the standardised table and
``curate_job`` ranks one standardised day into the curated table.  Each
writes only its run date's partitions and then evaluates its layer's check
suite on what was stored; a failed or erroring check fails the job but the
written rows stay.  ``run_task`` starts either job by name and ISO date.
``run_stage`` is the same write-and-check frame for any user source and
chain of transformations.  ``backfill`` loads many days in three passes
instead of one job per day.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.dates import folder_to_run_date, parse_run_date, run_date_int
from visitlens.functions.referrer import DEFAULT_RULES, Rule
from visitlens.plans.curate import curate_days
from visitlens.plans.standardise import standardise, standardise_by_folder
from visitlens.quality.checks import CURATED_SUITE, ERROR, FAIL, PASS, STANDARDISED_SUITE, Check, evaluate, evaluate_by_day
from visitlens.schemas import RUN_DATE
from visitlens.sinks.tables import write_partitions
from visitlens.sources.folders import folders_matching
from visitlens.sources.landing import (
    FILE_NAME,
    LINE,
    LOAD_DAY,
    envelopes_from_lines,
    folder_lines,
    good_envelopes_from_lines,
    is_bad_line,
    read_landing_lines,
)
from visitlens.sources.tables import read_table

log = logging.getLogger(__name__)


class JobFailed(RuntimeError):
    """A job wrote its partitions but a check did not pass, or nothing was written."""

    def __init__(self, message: str, result: "JobResult | None" = None):
        super().__init__(message)
        self.result = result


class UnknownTaskError(ValueError):
    """``run_task`` was given a task name it does not know."""


@dataclass
class JobResult:
    task: str
    run_date: int
    rows_written: int
    report: list = field(default_factory=list)

    @property
    def gate(self) -> str:
        outcomes = {r["outcome"] for r in self.report}
        return ERROR if ERROR in outcomes else FAIL if FAIL in outcomes else PASS


def _finish(result: JobResult) -> JobResult:
    """Fail on evaluation errors first, then failed checks, then an empty write."""
    if result.gate == ERROR:
        names = sorted(r["check_name"] for r in result.report if r["outcome"] == ERROR)
        raise JobFailed(f"{result.task} {result.run_date}: checks could not be evaluated: {names}", result)
    if result.gate == FAIL:
        names = sorted(r["check_name"] for r in result.report if r["outcome"] == FAIL)
        raise JobFailed(f"{result.task} {result.run_date}: checks failed: {names}", result)
    if result.rows_written == 0:
        raise JobFailed(
            f"{result.task} {result.run_date}: no rows were written; stored rows of the day were kept", result
        )
    return result


def run_stage(
    frame: DataFrame,
    table: str,
    run_date,
    suite: Sequence[Check],
    steps: Sequence[Callable[[DataFrame], DataFrame]] = (),
    location: str | None = None,
    partition_by: Sequence[str] = (RUN_DATE,),
    task: str = "stage",
    fmt: str = "parquet",
) -> JobResult:
    """Apply ``steps`` to ``frame``, replace the run date's partitions of ``table``, check them."""
    out = reduce(lambda df, step: df.transform(step), steps, frame)
    written = write_partitions(out, table, location=location, partition_by=partition_by, fmt=fmt)
    stored = read_table(frame.sparkSession, table, run_date)
    report = evaluate(stored, suite).collect()
    return _finish(JobResult(task, run_date_int(run_date), written, report))


def _day_lines(spark: SparkSession, source, run_date) -> DataFrame:
    """Readable lines of one landing folder from a line table or a landing root path."""
    if isinstance(source, str):
        return read_landing_lines(spark, source, run_date)
    return folder_lines(source, run_date)


def standardise_job(
    spark: SparkSession,
    source,
    run_date,
    table: str,
    location: str | None = None,
    mask_salt: str | None = None,
    quarantine_table: str | None = None,
    quarantine_location: str | None = None,
    fmt: str = "parquet",
    suite: Sequence[Check] = STANDARDISED_SUITE,
    partition_by: Sequence[str] = (RUN_DATE,),
) -> JobResult:
    """Load one landing folder into the standardised table and check the day with ``suite``.

    ``source`` is a landing root path or a frame of lines (load_day, file_name,
    line).  With ``quarantine_table``, unreadable lines are stored there with
    their position instead of becoming all-NULL rows.
    """
    day_lines = _day_lines(spark, source, run_date)
    if quarantine_table is not None:
        envelopes = good_envelopes_from_lines(day_lines)
        store_quarantine(day_lines, run_date, quarantine_table, quarantine_location)
    else:
        envelopes = envelopes_from_lines(day_lines)
    frame = standardise(envelopes, run_date, mask_salt=mask_salt)
    return run_stage(frame, table, run_date, suite, location=location, partition_by=partition_by,
                     task="standardise", fmt=fmt)


QUARANTINE_COLUMNS = (LOAD_DAY, FILE_NAME, "line_no", LINE)


def quarantined_lines(day_lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor readable envelopes, with their position."""
    line_no = F.col("line_no") if "line_no" in day_lines.columns else F.lit(None).cast("int")
    bad = day_lines.where(is_bad_line(F.col(LINE)))
    return bad.select(F.col(LOAD_DAY), F.col(FILE_NAME), line_no.alias("line_no"), F.col(LINE))


def store_quarantine(day_lines: DataFrame, run_date, table: str, location: str | None = None) -> int:
    """Replace the run date's quarantine rows; a day without bad lines clears its old ones."""
    spark = day_lines.sparkSession
    day = run_date_int(run_date)
    rows = quarantined_lines(day_lines).withColumn(RUN_DATE, F.lit(day))
    written = write_partitions(rows, table, location=location)
    if written == 0 and spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({RUN_DATE} = {day})")
    return written


def curate_job(
    spark: SparkSession,
    source_table: str,
    run_date,
    table: str,
    location: str | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    fmt: str = "parquet",
    suite: Sequence[Check] = CURATED_SUITE,
    partition_by: Sequence[str] = (RUN_DATE,),
) -> JobResult:
    """Rank one standardised day's sources into the curated table and check the day.

    Rules with labels of their own need a ``suite`` that allows those labels.
    """
    day = read_table(spark, source_table, run_date)
    frame = curate_days(day, rules)
    return run_stage(frame, table, run_date, suite, location=location, partition_by=partition_by, task="curate",
                     fmt=fmt)


@dataclass(frozen=True)
class JobConfig:
    """Where a job reads and writes, and the checks, rules and partitions it uses.

    ``rules`` with labels of their own need a ``curated_suite`` that allows those labels.
    """

    landing: object
    standardised_table: str
    curated_table: str
    standardised_location: str | None = None
    curated_location: str | None = None
    fmt: str = "parquet"
    rules: Sequence[Rule] = DEFAULT_RULES
    standardised_suite: Sequence[Check] = STANDARDISED_SUITE
    curated_suite: Sequence[Check] = CURATED_SUITE
    standardised_partitions: Sequence[str] = (RUN_DATE,)
    curated_partitions: Sequence[str] = (RUN_DATE,)


def run_task(spark: SparkSession, task: str, execution_date: str, config: JobConfig) -> JobResult:
    """Start a job by task name ('standardise' or 'curate') and ISO run date."""
    day = dt.date.fromisoformat(execution_date)
    if task == "standardise":
        return standardise_job(spark, config.landing, day, config.standardised_table, config.standardised_location,
                               fmt=config.fmt, suite=config.standardised_suite,
                               partition_by=config.standardised_partitions)
    if task == "curate":
        return curate_job(spark, config.standardised_table, day, config.curated_table, config.curated_location,
                          rules=config.rules, fmt=config.fmt, suite=config.curated_suite,
                          partition_by=config.curated_partitions)
    raise UnknownTaskError(f"unknown task {task!r}; expected 'standardise' or 'curate'")


def daily_load(spark: SparkSession, run_date, config: JobConfig) -> tuple[JobResult, JobResult]:
    """Standardise then curate one day; curation never starts when standardisation fails."""
    iso = parse_run_date(run_date).isoformat()
    standardised = run_task(spark, "standardise", iso, config)
    curated = run_task(spark, "curate", iso, config)
    return standardised, curated


# ------------------------------------------------------------------ many days

@dataclass
class BackfillResult:
    days: list[int]
    standardised_rows: int
    curated_rows: int
    failures: dict[int, list[str]]


class BackfillFailed(RuntimeError):
    def __init__(self, message: str, result: BackfillResult):
        super().__init__(message)
        self.result = result


def _day_failures(report: DataFrame) -> dict[int, list[str]]:
    bad = report.where(F.col("outcome") != PASS).select(RUN_DATE, "check_name").collect()
    out: dict[int, list[str]] = {}
    for row in bad:
        out.setdefault(row[RUN_DATE], []).append(row["check_name"])
    return {day: sorted(names) for day, names in out.items()}


# Listed with a day's failed checks when its folder gave no rows.
NO_ROWS = "rows_written"


def landing_days(spark: SparkSession, source) -> list[int]:
    """Run dates of every landing folder, also of one with nothing readable in it."""
    if isinstance(source, str):
        folders = folders_matching(spark, os.path.join(source, "[0-9]" * 4, "[0-9]" * 2, "[0-9]" * 2))
        return sorted(int("".join(path.rsplit("/", 3)[1:])) for path in folders)
    days = source.select(folder_to_run_date(F.col(LOAD_DAY)).alias(RUN_DATE)).distinct()
    return sorted(r[RUN_DATE] for r in days.collect())


def _with_days_noted(frame: DataFrame, days: Sequence[int]) -> tuple[DataFrame, Callable[[], set[int]]]:
    """``frame``, and a function that tells, once it was written, which of ``days`` had rows.

    The days are noted as bits while the rows pass by, so nothing is read twice.
    """

    def place(day: int) -> int:
        return (day // 10000 * 12 + day // 100 % 100) * 31 + day % 100

    if not days:
        return frame, set
    first, width = place(min(days)), 62
    here = F.expr(f"({RUN_DATE} div 10000 * 12 + {RUN_DATE} div 100 % 100) * 31 + {RUN_DATE} % 100 - {first}")
    parts = range(0, place(max(days)) - first + 1, width)
    bit = F.when(here.between(0, parts[-1] + width - 1), F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(here, F.lit(width)).cast("int")))
    noted = Observation()
    frame = frame.observe(noted, *[F.bit_or(F.when(here.between(k, k + width - 1), bit)).alias(f"from_{k}")
                                   for k in parts])

    def seen() -> set[int]:
        bits = noted.get
        at = {day: place(day) - first for day in days}
        return {day for day, i in at.items() if (bits.get(f"from_{i // width * width}") or 0) >> i % width & 1}

    return frame, seen


def standardise_days(
    spark: SparkSession,
    source,
    table: str,
    location: str | None = None,
    days: Sequence[int] | None = None,
) -> tuple[list[int], int, dict[int, list[str]]]:
    """Standardise many folders in one job, each folder its own run-date partition, and check
    every day in one grouped scan.  Returns the days, rows written and per-day failures.

    A day whose folder gives no rows fails, while rows stored for it earlier stay.
    """
    landed = landing_days(spark, source)
    run_days = landed if days is None else sorted(set(days) & set(landed))
    wanted = [dt.date(d // 10000, d // 100 % 100, d % 100).strftime("%Y/%m/%d") for d in run_days]
    all_lines = read_landing_lines(spark, source) if isinstance(source, str) else folder_lines(source)
    if days is not None:
        all_lines = all_lines.where(F.col(LOAD_DAY).isin(*wanted))
    frame = standardise_by_folder(envelopes_from_lines(all_lines, keep=(LOAD_DAY,)))
    frame, filled = _with_days_noted(frame, run_days)
    written = write_partitions(frame, table, location=location)
    day_frame = spark.createDataFrame([(d,) for d in run_days], f"{RUN_DATE} int")
    stored = spark.read.table(table).where(F.col(RUN_DATE).isin(*run_days))
    failures = _day_failures(evaluate_by_day(stored, STANDARDISED_SUITE, days=day_frame))
    for day in set(run_days) - filled():
        failures.setdefault(day, []).append(NO_ROWS)
    return run_days, written, failures


def curate_many(
    spark: SparkSession,
    source_table: str,
    days: Sequence[int],
    table: str,
    location: str | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    suite: Sequence[Check] = CURATED_SUITE,
) -> tuple[int, dict[int, list[str]]]:
    """Curate many days of the standardised table in one job and check every day."""
    source = spark.read.table(source_table).where(F.col(RUN_DATE).isin(*days))
    written = write_partitions(curate_days(source, rules), table, location=location)
    day_frame = spark.createDataFrame([(d,) for d in days], f"{RUN_DATE} int")
    stored = spark.read.table(table).where(F.col(RUN_DATE).isin(*days))
    report = evaluate_by_day(stored, suite, days=day_frame)
    return written, _day_failures(report)


def backfill(
    spark: SparkSession,
    config: JobConfig,
    days: Sequence[int] | None = None,
    raise_on_failure: bool = True,
    days_per_pass: int | None = None,
) -> BackfillResult:
    """Standardise and curate every landed day (or ``days``), each day replacing only its own
    partitions.  Failed days are reported together after both tables are written.

    With ``days_per_pass``, days are loaded in consecutive groups of that many, each group
    committed before the next starts, so a failure part way through a long history repeats
    only the group it stopped in.  Groups replace disjoint partitions, so the result is the
    same as one pass.
    """
    if days_per_pass is None:
        groups = [days]
    else:
        if days is None:
            days = landing_days(spark, config.landing)
        ordered = sorted(days)
        groups = [ordered[i:i + days_per_pass] for i in range(0, len(ordered), days_per_pass)]
    run_days: list[int] = []
    std_rows = cur_rows = 0
    failures: dict[int, list[str]] = {}
    for group in groups:
        group_days, written, std_failures = standardise_days(
            spark, config.landing, config.standardised_table, config.standardised_location, group
        )
        curated, cur_failures = curate_many(
            spark, config.standardised_table, group_days, config.curated_table, config.curated_location,
            config.rules, config.curated_suite
        )
        run_days += group_days
        std_rows += written
        cur_rows += curated
        for source in (std_failures, cur_failures):
            for day, names in source.items():
                failures.setdefault(day, []).extend(names)
    result = BackfillResult(sorted(run_days), std_rows, cur_rows, failures)
    for day, names in sorted(failures.items()):
        log.warning("backfill: run date %s failed checks %s; its written rows stay", day, names)
    if failures and raise_on_failure:
        raise BackfillFailed(f"backfill: {len(failures)} day(s) failed their checks: {sorted(failures)}", result)
    return result
