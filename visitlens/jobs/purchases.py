"""What leads to purchases: the source each one is credited to, the way there, and each source's share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.epoch import lenient_long
from visitlens.functions.referrer import DEFAULT_LABELS, classify
from visitlens.jobs.common import LABEL_SQL, records
from visitlens.jobs.sql import lenient_long_sql
from visitlens.operators.asof import with_latest_before
from visitlens.operators.funnel import step_times
from visitlens.operators.journeys import removal_credit, step_counts

DIRECT = "direct traffic"
PURCHASE = "buy_click"
#: Events that lead to a purchase, in order.
FUNNEL = ("$mp_web_page_view", "item_view", "wallet_connect", PURCHASE)
DAY_MS = 86_400_000
#: A visit older than this has nothing to do with a purchase.
MEMORY_MS = 7 * DAY_MS


def timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered events with a visitor and a time; redelivered copies are still in it.

    Columns: _airbyte_ab_id, load_day, distinct_id, event_time, event, source.
    """
    payload = F.col("_airbyte_data")
    events = records(spark, data_dir).select(
        "_airbyte_ab_id", "load_day", payload["distinct_id"].alias("distinct_id"),
        lenient_long(payload["processed_time"]).alias("event_time"), payload["event"].alias("event"),
        classify(payload["referring_domain"]).alias("source"))
    return events.where("distinct_id IS NOT NULL AND event_time IS NOT NULL")


# One row per delivered record, copies removed.
TIMED_EVENTS_SQL = f"""
SELECT _airbyte_ab_id, load_day, distinct_id, event_time, event, {LABEL_SQL} AS source FROM (
  SELECT DISTINCT _airbyte_ab_id, load_day, _airbyte_data.distinct_id AS distinct_id, _airbyte_data.event AS event,
         _airbyte_data.referring_domain AS referring_domain,
         {lenient_long_sql('_airbyte_data.processed_time')} AS event_time
  FROM web_event_records)
WHERE distinct_id IS NOT NULL AND event_time IS NOT NULL
"""


def purchase_source_last_non_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the source of the visitor's latest visit that was not direct, at most seven days back."""
    events = timed_events(spark, data_dir)
    # Copies of a touch change nothing, so only purchases have to be told apart by their ids.
    bought = events.where(F.col("event") == PURCHASE).select(
        "_airbyte_ab_id", "load_day", "distinct_id", F.col("event_time").alias("purchase_time")).distinct()
    touches = events.where(F.col("source") != DIRECT).withColumnRenamed("event_time", "purchase_time")
    found = with_latest_before(bought, touches, "distinct_id", "purchase_time", "source", MEMORY_MS, "touch_time")
    return found.withColumn("source", F.coalesce("source", F.lit(DIRECT)))


PURCHASE_SOURCE_LAST_NON_DIRECT_SQL = f"""
WITH e AS ({TIMED_EVENTS_SQL}), p AS (SELECT * FROM e WHERE event = '{PURCHASE}'), m AS (
  SELECT p._airbyte_ab_id, p.load_day, p.distinct_id, p.event_time AS purchase_time, t.source,
         t.event_time AS touch_time, row_number() OVER (PARTITION BY p._airbyte_ab_id
           ORDER BY t.event_time DESC NULLS LAST, t.source) AS n
  FROM p LEFT JOIN e t ON t.distinct_id = p.distinct_id AND t.source <> '{DIRECT}'
    AND t.event_time <= p.event_time AND t.event_time >= p.event_time - {MEMORY_MS}
)
SELECT _airbyte_ab_id, load_day, distinct_id, purchase_time, coalesce(source, '{DIRECT}') AS source, touch_time
FROM m WHERE n = 1
"""


def purchase_funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors who get to each of four steps from page view to purchase, by day and source of the first.

    A step counts from its first event strictly after the step before.
    """
    events = timed_events(spark, data_dir)
    first = events.where(F.col("event") == FUNNEL[0]).groupBy("distinct_id", "event_time").agg(
        F.min("source").alias("source")).groupBy("distinct_id").agg(
        F.min(F.struct("event_time", "source")).alias("first"))
    first = first.select("distinct_id", F.col("first.event_time").alias("start"), F.col("first.source").alias("source"))
    reached = step_times(first, events, "distinct_id", "event_time", [F.col("event") == x for x in FUNNEL[1:]], "start")
    day = F.col("start") - F.pmod(F.col("start"), F.lit(DAY_MS))
    steps = ["start", *(f"step_{i}" for i in range(2, len(FUNNEL) + 1))]
    counts = reached.groupBy(day.alias("day_start"), F.col("source").alias("domain_of_interest")).agg(
        *[F.count(x).alias(x) for x in steps])
    rows = F.array(*[F.struct(F.lit(i).alias("step"), F.col(x).alias("visitors")) for i, x in enumerate(steps, 1)])
    return counts.select("day_start", "domain_of_interest", F.inline(rows))


PURCHASE_FUNNEL_BY_SOURCE_SQL = f"""
WITH e AS ({TIMED_EVENTS_SQL}),
a AS (SELECT distinct_id, min(event_time) AS t1 FROM e WHERE event = '{FUNNEL[0]}' GROUP BY 1),
s AS (SELECT a.*, (SELECT min(source) FROM e WHERE e.distinct_id = a.distinct_id AND event_time = t1
                   AND event = '{FUNNEL[0]}') AS source FROM a),
b AS (SELECT s.*, (SELECT min(event_time) FROM e WHERE e.distinct_id = s.distinct_id AND event_time > t1
                   AND event = '{FUNNEL[1]}') AS t2 FROM s),
c AS (SELECT b.*, (SELECT min(event_time) FROM e WHERE e.distinct_id = b.distinct_id AND event_time > t2
                   AND event = '{FUNNEL[2]}') AS t3 FROM b),
d AS (SELECT c.*, (SELECT min(event_time) FROM e WHERE e.distinct_id = c.distinct_id AND event_time > t3
                   AND event = '{FUNNEL[3]}') AS t4 FROM c),
g AS (SELECT t1 - ((t1 % {DAY_MS}) + {DAY_MS}) % {DAY_MS} AS day_start, source AS domain_of_interest,
             [count(t1), count(t2), count(t3), count(t4)] AS n FROM d GROUP BY 1, 2)
SELECT day_start, domain_of_interest, CAST(step AS INT) AS step, n[step] AS visitors
FROM g, range(1, 5) AS r(step)
"""


def purchase_credit_by_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's share of the purchases, by how many would be lost if no journey led through it."""
    events = timed_events(spark, data_dir).select(
        "_airbyte_ab_id", "distinct_id", "event_time", "event", "source").distinct()
    counts = step_counts(events, "distinct_id", ["event_time", "_airbyte_ab_id"], "source",
                         F.col("event") == PURCHASE, DEFAULT_LABELS)
    # At most one row for each pair of labels.
    credit = removal_credit({(r["source"], r["target"]): r["steps"] for r in counts.collect()})
    return spark.createDataFrame([(label, *values) for label, values in credit.items()],
                                 "domain_of_interest string, removal_effect double, credit double")
