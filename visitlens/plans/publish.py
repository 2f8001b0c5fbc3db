"""Publish a day's ranking only after its standardised rows have passed their checks.

New rows are first written aside, where readers of the published table cannot see
them, and checked there.  Days that pass are ranked into the published table.
Rows of days that fail are set aside with the day's check report, and whatever
was published for such a day before stays.  Each day is judged on its own.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.dates import run_date_int
from visitlens.functions.referrer import DEFAULT_RULES, Rule
from visitlens.plans.curate import curate_days
from visitlens.quality.checks import PASS, STANDARDISED_SUITE, Check, evaluate_by_day, gate
from visitlens.schemas import RUN_DATE
from visitlens.sinks.tables import remove_days, remove_own_folder, table_exists, write_partitions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishTables:
    """The published ranking, the rows of failed days, every day's latest check report, and where all lie."""

    published: str
    set_aside: str
    reports: str
    location: str

    def path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"


@dataclass(frozen=True)
class PublishResult:
    published: list[int]
    failed: dict[int, list[str]]


def publish_days(spark: SparkSession, rows: DataFrame, tables: PublishTables,
                 suite: Sequence[Check] = STANDARDISED_SUITE, rules: Sequence[Rule] = DEFAULT_RULES,
                 days: Sequence[int] | None = None) -> PublishResult:
    """Check standardised ``rows`` day by day and publish the rankings of the days that pass.

    ``days`` names the days that were to be loaded; one of them without rows fails.
    Without it, the days are those of the rows.  A call that was stopped can be
    repeated.
    """
    aside = tables.path(f"unchecked-{uuid.uuid4().hex}")
    rows.write.partitionBy(RUN_DATE).parquet(aside)
    unchecked = spark.read.schema(rows.schema).parquet(aside)
    wanted = None if days is None else spark.createDataFrame([(run_date_int(d),) for d in days], f"{RUN_DATE} int")
    # Types are those of the rows as given; a file could have changed them on the way.
    write_partitions(evaluate_by_day(unchecked, suite, days=wanted), tables.reports, location=tables.path("reports"))
    if wanted is None:
        wanted = unchecked.select(RUN_DATE).distinct()
    report = spark.read.table(tables.reports).join(wanted, RUN_DATE, "left_semi")
    decisions = {r[RUN_DATE]: r for r in gate(report, by=[RUN_DATE]).collect()}
    passed = sorted(day for day, r in decisions.items() if r["gate"] == PASS)
    failed = {day: r["failed_checks"] for day, r in sorted(decisions.items()) if r["gate"] != PASS}
    if failed:
        write_partitions(unchecked.where(F.col(RUN_DATE).isin(*failed)), tables.set_aside,
                         location=tables.path("set_aside"))
        log.warning("publish: days %s failed their checks and were set aside", failed)
    write_partitions(curate_days(unchecked.where(F.col(RUN_DATE).isin(*passed)), rules), tables.published,
                     location=tables.path("published"))
    if table_exists(spark, tables.set_aside):
        remove_days(spark, tables.set_aside, passed)
    remove_own_folder(spark, aside)
    return PublishResult(passed, failed)
