"""Visitor behaviour: sessions and identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.dates import epoch_day
from visitlens.functions.referrer import DEFAULT_LABELS, classify
from visitlens.jobs.common import LABEL_SQL, LATEST_ORDER_SQL, standardised
from visitlens.operators.components import connected_components
from visitlens.operators.dedup import latest_per_visitor
from visitlens.operators.ranking import dense_rank_by
from visitlens.operators.sessions import sessionize
from visitlens.operators.transitions import page_steps
from visitlens.plans.curate import LABEL
from visitlens.schemas import RUN_DATE, STANDARDISED_COLUMNS


def sessionize_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's sessions across load days (30 minutes of inactivity ends one), with the
    traffic source of the first event."""
    df = standardised(spark, data_dir).where(
        F.col("distinct_id").isNotNull() & F.col("event_processed_timestamp").isNotNull()
    )
    # An exact repeated row is one event delivered twice.
    events = df.select(*STANDARDISED_COLUMNS).withColumn("entry_label", classify(F.col("referring_domain")))
    return sessionize(events, "distinct_id", "event_processed_timestamp", "entry_label", label_values=DEFAULT_LABELS,
                      distinct_rows=True)


SESSIONIZE_VISITORS_SQL = f"""
WITH e AS (
  SELECT DISTINCT * FROM standardised_web_events
  WHERE distinct_id IS NOT NULL AND event_processed_timestamp IS NOT NULL
), g AS (
  SELECT distinct_id, event_processed_timestamp AS t, {LABEL_SQL} AS lab,
         CASE WHEN event_processed_timestamp - lag(event_processed_timestamp) OVER w > 1800000
              OR lag(event_processed_timestamp) OVER w IS NULL THEN 1 ELSE 0 END AS s
  FROM e WINDOW w AS (PARTITION BY distinct_id ORDER BY event_processed_timestamp)
), n AS (
  SELECT *, sum(s) OVER (PARTITION BY distinct_id ORDER BY t, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT distinct_id, min(t) AS session_start, max(t) AS session_end, count(*) AS events,
       min(lab) FILTER (WHERE t = first_t) AS entry_source
FROM (SELECT *, min(t) OVER (PARTITION BY distinct_id, sid) AS first_t FROM n)
GROUP BY distinct_id, sid
"""


def page_transitions_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors go from one page to another in a session, by UTC day and source of its start."""
    df = standardised(spark, data_dir).where(
        F.col("distinct_id").isNotNull() & F.col("event_processed_timestamp").isNotNull()
    )
    # An exact repeated row is one event delivered twice.
    events = df.select(*STANDARDISED_COLUMNS).distinct().withColumn("source", classify(F.col("referring_domain")))
    steps = page_steps(events, "distinct_id", "event_processed_timestamp", "current_url", "source")
    day = F.col("session_start") - F.pmod(F.col("session_start"), F.lit(86_400_000))
    return steps.groupBy(day.alias("day_start"), "entry_source", F.col("from_page").alias("from_url"),
                         F.col("to_page").alias("to_url")).agg(F.sum("steps").alias("steps"))


PAGE_TRANSITIONS_BY_SOURCE_SQL = f"""
WITH e AS (
  SELECT DISTINCT * FROM standardised_web_events
  WHERE distinct_id IS NOT NULL AND event_processed_timestamp IS NOT NULL
), g AS (
  SELECT distinct_id AS v, event_processed_timestamp AS t, current_url AS u, {LABEL_SQL} AS lab,
         coalesce(event_processed_timestamp - lag(event_processed_timestamp) OVER (
           PARTITION BY distinct_id ORDER BY event_processed_timestamp) > 1800000, true) AS opens
  FROM e
), n AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY v ORDER BY t RANGE UNBOUNDED PRECEDING) AS sid FROM g
), s AS (
  SELECT v, sid, min(t) AS first_t, arg_min(lab, (t, lab)) AS lab FROM n GROUP BY ALL
), p AS (
  SELECT v, sid, u, lead(u) OVER (PARTITION BY v, sid ORDER BY t, u) AS w FROM n WHERE u IS NOT NULL
)
SELECT first_t - ((first_t % 86400000) + 86400000) % 86400000 AS day_start, s.lab AS entry_source, u AS from_url,
       w AS to_url, count(*) AS steps
FROM p JOIN s USING (v, sid) WHERE w IS NOT NULL GROUP BY ALL
"""


def identity_stitch_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor ids and device ids seen on the same row, linked into identity clusters."""
    df = standardised(spark, data_dir)
    links = df.select(F.col("distinct_id").alias("a"), F.col("device_id").alias("b"))
    # Ids seen without a partner on any row are clusters of their own.
    nodes = df.select(F.col("distinct_id").alias("node")).union(df.select(F.col("device_id").alias("node")))
    clusters = connected_components(links, "a", "b", nodes=nodes)
    return clusters.select(
        F.col("node").alias("identity"), F.col("component").alias("cluster_id"),
        F.col("component_size").alias("cluster_size"),
    )


IDENTITY_STITCH_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT distinct_id AS a, device_id AS b FROM standardised_web_events
  WHERE distinct_id IS NOT NULL AND device_id IS NOT NULL
), n AS (
  SELECT distinct_id AS v FROM standardised_web_events WHERE distinct_id IS NOT NULL
  UNION SELECT device_id FROM standardised_web_events WHERE device_id IS NOT NULL
), u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
r(v, w) AS (SELECT v, v FROM n UNION SELECT r.v, u.b FROM r JOIN u ON u.a = r.w)
SELECT v AS identity, min(w) AS cluster_id, count(*) AS cluster_size FROM r GROUP BY v
"""


def people_ranking_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's sources ranked by people: all devices and the account of one person count once."""
    events = standardised(spark, data_dir).where(F.col("distinct_id").isNotNull()).select(
        RUN_DATE, "distinct_id", "referring_domain", "event_processed_timestamp", "airbyte_emitted_at_timestamp")
    person = identity_stitch_components(spark, data_dir).select(
        F.col("identity").alias("distinct_id"), F.col("cluster_id").alias("person"))
    # One row a visitor and day is left before people are looked up, so a busy visitor is no hot key.
    visitors = latest_per_visitor(events).join(person, "distinct_id")
    ids = visitors.groupBy(RUN_DATE, "person").agg(F.count(F.lit(1)).alias("ids"))
    kept = latest_per_visitor(visitors, visitor="person").join(ids, [RUN_DATE, "person"])
    counts = kept.groupBy(RUN_DATE, classify(F.col("referring_domain")).alias(LABEL)).agg(
        F.count(F.lit(1)).alias("people"), F.sum("ids").alias("visitor_ids"))
    return dense_rank_by(counts, "people", [RUN_DATE]).select(RUN_DATE, LABEL, "people", "rank", "visitor_ids")


PEOPLE_RANKING_BY_SOURCE_SQL = f"""
WITH p AS ({IDENTITY_STITCH_COMPONENTS_SQL}), e AS (
  SELECT s.*, cluster_id AS person FROM standardised_web_events s JOIN p ON identity = distinct_id
), k AS (
  SELECT *, row_number() OVER (PARTITION BY _run_date, person ORDER BY {LATEST_ORDER_SQL}) AS rn FROM e
), n AS (SELECT _run_date, person, count(DISTINCT distinct_id) AS ids FROM e GROUP BY ALL), c AS (
  SELECT _run_date, {LABEL_SQL} AS domain_of_interest, count(*) AS people, CAST(sum(ids) AS BIGINT) AS visitor_ids
  FROM k JOIN n USING (_run_date, person) WHERE rn = 1 GROUP BY ALL
)
SELECT _run_date, domain_of_interest, people,
       CAST(dense_rank() OVER (PARTITION BY _run_date ORDER BY people DESC) AS INT) AS rank, visitor_ids
FROM c
"""


def bounce_rate_by_entry_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of session start and entry source: sessions, single-event sessions (bounces),
    bounce rate, events per session and mean session length."""
    sessions = sessionize_visitors(spark, data_dir)
    # The UTC calendar day from epoch arithmetic, whatever the session's time zone.
    day = F.date_format(F.date_from_unix_date(epoch_day(F.col("session_start"))), "yyyyMMdd").cast("int")
    return (
        sessions.withColumn("session_day", day)
        .groupBy("session_day", "entry_source")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("events") == 1).alias("bounces"),
            F.sum("events").cast("bigint").alias("events"),
            F.sum(F.col("session_end") - F.col("session_start")).cast("bigint").alias("total_ms"),
        )
        .select(
            "session_day", "entry_source", "sessions", "bounces",
            (F.col("bounces") / F.col("sessions")).alias("bounce_rate"),
            (F.col("events") / F.col("sessions")).alias("events_per_session"),
            (F.col("total_ms") / F.col("sessions")).alias("mean_session_ms"),
        )
    )


BOUNCE_RATE_BY_ENTRY_SOURCE_SQL = f"""
WITH s AS ({SESSIONIZE_VISITORS_SQL})
SELECT CAST(strftime(make_timestamp(session_start * 1000), '%Y%m%d') AS INT) AS session_day, entry_source,
       count(*) AS sessions, count(*) FILTER (WHERE events = 1) AS bounces,
       count(*) FILTER (WHERE events = 1) / count(*) AS bounce_rate,
       sum(events) / count(*) AS events_per_session,
       sum(session_end - session_start) / count(*) AS mean_session_ms
FROM s GROUP BY ALL
"""
