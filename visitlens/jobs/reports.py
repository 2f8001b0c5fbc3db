"""Monitoring reports over the standardised table: volumes, lags, hot keys and top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.dates import epoch_day, run_date_to_date
from visitlens.functions.referrer import classify
from visitlens.jobs.common import LABEL_SQL, standardised
from visitlens.operators.ranking import top_k
from visitlens.plans.curate import LABEL, with_source
from visitlens.schemas import RUN_DATE

HOUR_MS = 3_600_000


def daily_visitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date: event rows, distinct visitors (NULL ids as one) and rows without an id."""
    df = standardised(spark, data_dir).select(RUN_DATE, "distinct_id")
    # Two explicit aggregation steps: per (day, visitor), then per day.  Both combine map-side,
    # so a visitor with a large share of the rows never gathers in one task.
    per_visitor = df.groupBy(RUN_DATE, "distinct_id").agg(F.count(F.lit(1)).alias("n"))
    return per_visitor.groupBy(RUN_DATE).agg(
        F.sum("n").cast("bigint").alias("events"),
        F.count(F.lit(1)).alias("visitors"),
        F.coalesce(F.sum(F.when(F.col("distinct_id").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias(
            "null_id_events"
        ),
    )


DAILY_VISITOR_COUNTS_SQL = """
SELECT _run_date, count(*) AS events,
       count(DISTINCT distinct_id) + max(CASE WHEN distinct_id IS NULL THEN 1 ELSE 0 END) AS visitors,
       count(*) FILTER (WHERE distinct_id IS NULL) AS null_id_events
FROM standardised_web_events GROUP BY _run_date
"""


def late_event_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per load day by how many calendar days the event precedes it (UTC)."""
    df = standardised(spark, data_dir)
    run_day = F.datediff(run_date_to_date(F.col(RUN_DATE)), F.lit("1970-01-01").cast("date"))
    lag = (run_day - epoch_day(F.col("event_processed_timestamp"))).cast("int")
    return df.select(RUN_DATE, lag.alias("lag_days")).groupBy(RUN_DATE, "lag_days").agg(
        F.count(F.lit(1)).alias("events")
    )


LATE_EVENT_LAG_REPORT_SQL = """
SELECT _run_date,
       CAST(date_diff('day', DATE '1970-01-01', strptime(CAST(_run_date AS VARCHAR), '%Y%m%d')::DATE)
            - floor(event_processed_timestamp / 86400000) AS INT) AS lag_days,
       count(*) AS events
FROM standardised_web_events GROUP BY ALL
"""


def unmatched_referrer_top_hosts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each day's ten most frequent referrer values that fall to 'other'."""
    df = with_source(standardised(spark, data_dir).select(RUN_DATE, "referring_domain"))
    counted = df.where(F.col(LABEL) == "other").groupBy(RUN_DATE, "referring_domain").agg(
        F.count(F.lit(1)).alias("events")
    )
    ranked = top_k(counted, [RUN_DATE], [F.col("events").desc(), F.col("referring_domain").asc_nulls_last()], k)
    return ranked.select(RUN_DATE, "position", "referring_domain", "events")


UNMATCHED_REFERRER_TOP_HOSTS_SQL = f"""
WITH c AS (
  SELECT _run_date, referring_domain, count(*) AS events FROM standardised_web_events
  WHERE {LABEL_SQL} = 'other' GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY _run_date ORDER BY events DESC, referring_domain ASC NULLS LAST) AS INT) AS position FROM c
)
SELECT _run_date, position, referring_domain, events FROM r WHERE position <= 10
"""


def top_pages_by_source(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each day's five most visited pages per traffic source."""
    df = with_source(standardised(spark, data_dir).select(RUN_DATE, "referring_domain", "current_url"))
    counted = df.where(F.col("current_url").isNotNull()).groupBy(RUN_DATE, LABEL, "current_url").agg(
        F.count(F.lit(1)).alias("events")
    )
    ranked = top_k(counted, [RUN_DATE, LABEL], [F.col("events").desc(), F.col("current_url").asc()], k)
    return ranked.select(RUN_DATE, LABEL, "position", "current_url", "events")


TOP_PAGES_BY_SOURCE_SQL = f"""
WITH c AS (
  SELECT _run_date, {LABEL_SQL} AS domain_of_interest, current_url, count(*) AS events
  FROM standardised_web_events WHERE current_url IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY _run_date, domain_of_interest ORDER BY events DESC, current_url) AS INT) AS position FROM c
)
SELECT _run_date, domain_of_interest, position, current_url, events FROM r WHERE position <= 5
"""


def hot_visitor_report(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The visitors with the most events each day and their share of the day's rows."""
    df = standardised(spark, data_dir).select(RUN_DATE, "distinct_id")
    # Day totals straight from the scan: map-side combining leaves one row per day and task,
    # so only the per-visitor counts shuffle event-scale data.
    totals = df.groupBy(RUN_DATE).agg(F.count(F.lit(1)).alias("day_rows"))
    per_visitor = df.where(F.col("distinct_id").isNotNull()).groupBy(RUN_DATE, "distinct_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    top = top_k(per_visitor, [RUN_DATE], [F.col("events").desc(), F.col("distinct_id").asc()], k)
    # Both sides are aggregates: at most k rows and one row per day.
    joined = top.join(totals, RUN_DATE)
    return joined.select(
        RUN_DATE, "position", "distinct_id", "events", (F.col("events") / F.col("day_rows")).cast("double").alias("share")
    )


HOT_VISITOR_REPORT_SQL = """
WITH c AS (SELECT _run_date, distinct_id, count(*) AS events FROM standardised_web_events GROUP BY ALL),
t AS (SELECT _run_date, sum(events) AS day_rows FROM c GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY _run_date ORDER BY events DESC, distinct_id) AS INT) AS position
      FROM c WHERE distinct_id IS NOT NULL)
SELECT r._run_date, position, distinct_id, events, events / day_rows AS share
FROM r JOIN t USING (_run_date) WHERE position <= 5
"""


def hourly_events_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct visitors per UTC event hour and source, all load days pooled."""
    df = standardised(spark, data_dir).where(F.col("event_processed_timestamp").isNotNull())
    hour = (F.floor(F.col("event_processed_timestamp") / HOUR_MS) * HOUR_MS).cast("bigint")
    labelled = df.select(hour.alias("hour_start"), classify(F.col("referring_domain")).alias(LABEL), "distinct_id")
    return labelled.groupBy("hour_start", LABEL).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("distinct_id").alias("visitors")
    )


HOURLY_EVENTS_BY_SOURCE_SQL = f"""
SELECT CAST(floor(event_processed_timestamp / 3600000) * 3600000 AS BIGINT) AS hour_start,
       {LABEL_SQL} AS domain_of_interest, count(*) AS events, count(DISTINCT distinct_id) AS visitors
FROM standardised_web_events WHERE event_processed_timestamp IS NOT NULL GROUP BY ALL
"""

# Characters removed from both ends before a near-miss comparison.
_EDGE_SPACE = r"^[ \t\n\r]+|[ \t\n\r]+$"


def referrer_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrers that fall to 'other' only because of case or stray white space."""
    df = with_source(standardised(spark, data_dir).select(RUN_DATE, "referring_domain"))
    # The dotted capital I is the one letter that would become two characters.
    cleaned = F.lower(F.translate(F.regexp_replace(F.col("referring_domain"), _EDGE_SPACE, ""), "\u0130", "i"))
    misses = df.where(F.col(LABEL) == "other").withColumn("would_be", classify(cleaned)).where(
        F.col("would_be") != "other"
    )
    # would_be is a function of the referrer, so grouping by it keeps one row per referrer
    # and the aggregation hash-based.
    return misses.groupBy(RUN_DATE, "referring_domain", "would_be").agg(F.count(F.lit(1)).alias("events")).select(
        RUN_DATE, "referring_domain", "events", "would_be"
    )


REFERRER_NEAR_MISSES_SQL = f"""
WITH o AS (
  SELECT _run_date, referring_domain,
         lower(regexp_replace(referring_domain, '^[ \\t\\n\\r]+|[ \\t\\n\\r]+$', '', 'g')) AS cleaned
  FROM standardised_web_events WHERE {LABEL_SQL} = 'other'
), w AS (SELECT *, {LABEL_SQL.replace('referring_domain', 'cleaned')} AS would_be FROM o)
SELECT _run_date, referring_domain, count(*) AS events, any_value(would_be) AS would_be
FROM w WHERE would_be <> 'other' GROUP BY _run_date, referring_domain
"""


# ------------------------------------------------------------------ bounded-memory estimates

# HyperLogLog++ relative standard deviation: 0.5% keeps every day well inside a 2% error
# at 48 KiB of registers per group.
APPROX_RSD = 0.005
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per run date (HyperLogLog++, bounded memory per day)."""
    df = standardised(spark, data_dir)
    return df.groupBy(RUN_DATE).agg(
        F.approx_count_distinct("distinct_id", APPROX_RSD).cast("double").alias("approx_visitors")
    )


def approx_visitors_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per day and source, a visitor counting under every source used."""
    df = with_source(standardised(spark, data_dir).select(RUN_DATE, "distinct_id", "referring_domain"))
    return df.groupBy(RUN_DATE, LABEL).agg(
        F.approx_count_distinct("distinct_id", APPROX_RSD).cast("double").alias("approx_visitors")
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of extraction delay (emit time minus event time) per day."""
    df = standardised(spark, data_dir)
    delay = (F.col("airbyte_emitted_at_timestamp") - F.col("event_processed_timestamp")).alias("delay")
    known = df.select(RUN_DATE, delay).where(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return known.groupBy(RUN_DATE).agg(q.alias("q")).select(
        RUN_DATE,
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )
