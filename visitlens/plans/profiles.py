"""One stored profile per visitor, kept up to date by each day's load.

Two tables hold the state.  ``days`` has one summary per visitor and run date; a
day loaded again replaces its summaries.  ``profiles`` has the sum of a visitor's
summaries.  Summaries can be added in any order, so a new day is simply added to
the stored profiles.

A day that was loaded before cannot be taken out of a sum.  Then the profiles are
added up anew from ``days``, which also mends what a stopped merge left behind:
running the day again gives the same result as if nothing had happened.  A
visitor gone from a reloaded day keeps an empty summary there, so that the merge
still knows whose profile to correct.

Profiles are stored in buckets of visitors, and a merge rewrites the buckets that
its visitors fall into.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.dates import run_date_int
from visitlens.functions.referrer import DEFAULT_RULES, Rule, classify
from visitlens.schemas import RUN_DATE
from visitlens.sinks.tables import table_exists, write_partitions, write_partitions_staged
from visitlens.sources.tables import read_table

BUCKET = "bucket"
PROFILE_COLUMNS = ("distinct_id", "first_run_date", "last_run_date", "active_days", "events", "first_source",
                   "last_source")


@dataclass(frozen=True)
class ProfileTables:
    """Names of the two tables, the folder they are stored below, and the number of visitor buckets.

    One task writes a bucket, so there should be about one for every million visitors.
    The number must stay the same once the tables exist.
    """

    days: str
    profiles: str
    location: str
    buckets: int = 16


def _rank(descending: bool) -> Column:
    """Orders events, the wanted one smallest: by event time, emit time, run date and referrer.

    NULL times and referrers come last.  ``~x`` turns the order of whole numbers around.
    """
    parts = []
    for name in ("event_processed_timestamp", "airbyte_emitted_at_timestamp"):
        value = F.bitwise_not(F.col(name)) if descending else F.col(name)
        parts += [F.col(name).isNull().alias(f"no_{name}"), value.alias(name)]
    run_date = -F.col(RUN_DATE) if descending else F.col(RUN_DATE)
    return F.struct(*parts, run_date.alias("run_date"), F.col("referring_domain").isNull().alias("no_referrer"),
                    F.col("referring_domain").alias("referrer"))


def day_summaries(rows: DataFrame, run_date) -> DataFrame:
    """One summary per visitor of a day's standardised rows; rows without a visitor id do not count."""
    day = run_date_int(run_date)
    return (
        rows.where(F.col("distinct_id").isNotNull()).withColumn(RUN_DATE, F.lit(day))
        .groupBy("distinct_id")
        .agg(F.count(F.lit(1)).alias("events"), F.min(_rank(False)).alias("first_event"),
             F.min(_rank(True)).alias("last_event"))
        .withColumn(RUN_DATE, F.lit(day))
    )


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("distinct_id"), F.lit(buckets)).cast("int")


def _as_profiles(summaries: DataFrame) -> DataFrame:
    seen = F.col("events") > 0
    return summaries.select(
        "distinct_id", F.when(seen, F.col(RUN_DATE)).alias("first_run_date"),
        F.when(seen, F.col(RUN_DATE)).alias("last_run_date"), seen.cast("bigint").alias("active_days"), "events",
        "first_event", "last_event")


def _added_up(parts: DataFrame, buckets: int, rules: Sequence[Rule]) -> DataFrame:
    """One profile per visitor from any number of parts; each bucket is added up and written by one task."""
    profiles = parts.withColumn(BUCKET, _bucket(buckets)).repartition(BUCKET).groupBy(BUCKET, "distinct_id").agg(
        F.min("first_run_date").alias("first_run_date"), F.max("last_run_date").alias("last_run_date"),
        F.sum("active_days").alias("active_days"), F.sum("events").alias("events"),
        F.min("first_event").alias("first_event"), F.min("last_event").alias("last_event"))
    return profiles.select(
        "*", classify(F.col("first_event.referrer"), rules).alias("first_source"),
        classify(F.col("last_event.referrer"), rules).alias("last_source"))


def merge_day(spark: SparkSession, rows: DataFrame, run_date, tables: ProfileTables,
              rules: Sequence[Rule] = DEFAULT_RULES) -> int:
    """Merge one day's standardised rows into the profiles; return the visitors that the day touches.

    Merging a day again replaces what it gave before.  After a merge that was
    stopped, run the same day again; nothing has to be cleaned up first.
    """
    day = run_date_int(run_date)
    summaries = day_summaries(rows, day)
    stored = read_table(spark, tables.days, day) if table_exists(spark, tables.days) else None
    again = stored is not None and not stored.isEmpty()
    location = f"{tables.location.rstrip('/')}/days"
    if again:
        known = stored.select("distinct_id")
        summaries = summaries.join(known, "distinct_id", "full").select(
            "distinct_id", F.coalesce("events", F.lit(0)).alias("events"), "first_event", "last_event",
            F.lit(day).alias(RUN_DATE))
        touched = write_partitions_staged(summaries, tables.days, f"{location}_staging")
    else:
        touched = write_partitions(summaries, tables.days, location=location)
    if not touched:
        return 0
    summaries = read_table(spark, tables.days, day)
    changed = [r[BUCKET] for r in summaries.select(_bucket(tables.buckets).alias(BUCKET)).distinct().collect()]
    parts = _as_profiles(summaries)
    if again:
        parts = _as_profiles(spark.read.table(tables.days).where(_bucket(tables.buckets).isin(*changed)))
    elif table_exists(spark, tables.profiles):
        before = spark.read.table(tables.profiles).where(F.col(BUCKET).isin(*changed))
        parts = parts.unionByName(before.select(*parts.columns))
    location = f"{tables.location.rstrip('/')}/profiles"
    write_partitions_staged(_added_up(parts, tables.buckets, rules), tables.profiles, f"{location}_staging",
                            location=location, partition_by=(BUCKET,))
    return touched


def read_profiles(spark: SparkSession, tables: ProfileTables) -> DataFrame:
    """The profiles of all visitors who have events on some day."""
    return spark.read.table(tables.profiles).where("active_days > 0").select(*PROFILE_COLUMNS)
