"""Traffic-source attribution queries over the standardised table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.functions.dates import folder_to_run_date, run_date_to_date, week_start
from visitlens.functions.epoch import lenient_long
from visitlens.functions.referrer import DEFAULT_RULES, classify, label_sets, matches, rules_from_frame
from visitlens.jobs.common import (
    CURATED_DAYS_SQL,
    DEFAULT_RUN_DATE,
    LABEL_SQL,
    LATEST_ORDER_SQL,
    records,
    rules,
    standardised,
)
from visitlens.jobs.sql import lenient_long_sql
from visitlens.operators.dedup import (
    WHOLE_ROW_TIES,
    earliest_event_order,
    first_per_key,
    latest_event_order,
    latest_per_visitor,
)
from visitlens.operators.ranking import count_by, dense_rank_by, sort_by_rank
from visitlens.plans.curate import COUNT, LABEL, curate, curate_days, rank_sources, with_source
from visitlens.schemas import CURATED_COLUMNS, RUN_DATE, STANDARDISED_COLUMNS
from visitlens.sources.tables import for_run_date


# ------------------------------------------------------------------ curation

def curate_transform(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The curate transformation as a library call on one day's frame: no catalog, write or check."""
    return curate(for_run_date(standardised(spark, data_dir), run_date), run_date)


CURATE_TRANSFORM_SQL = f"SELECT * FROM ({CURATED_DAYS_SQL}) WHERE _run_date = {DEFAULT_RUN_DATE}"


def curate_pooled_frame(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The curate transformation on the whole table: visitors pool across days, stamped with one date."""
    return curate(standardised(spark, data_dir), run_date)


CURATE_POOLED_FRAME_SQL = f"""
WITH kept AS (
  SELECT *, row_number() OVER (PARTITION BY distinct_id ORDER BY {LATEST_ORDER_SQL}) AS rn
  FROM standardised_web_events
), counted AS (
  SELECT {LABEL_SQL} AS domain_of_interest, count(*) AS unique_events FROM kept WHERE rn = 1 GROUP BY ALL
)
SELECT domain_of_interest, unique_events,
       CAST(dense_rank() OVER (ORDER BY unique_events DESC) AS INT) AS rank,
       CAST({DEFAULT_RUN_DATE} AS INT) AS _run_date
FROM counted
"""


def curate_many_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run date curated on its own, in one pass over the table."""
    return curate_days(standardised(spark, data_dir))


CURATE_MANY_DAYS_SQL = CURATED_DAYS_SQL


def sort_by_rank_report(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """One day's ranking ordered by rank descending, smallest source first."""
    day = curate_days(for_run_date(standardised(spark, data_dir), run_date))
    return sort_by_rank(day)


SORT_BY_RANK_SQL = CURATE_TRANSFORM_SQL


def curate_with_rule_set(spark: SparkSession, data_dir: str, rule_set: str = "channels") -> DataFrame:
    """Curate every day with a rule set from the rules table in place of the four fixed labels."""
    chosen = rules_from_frame(rules(spark, data_dir), rule_set)
    if rule_set not in chosen:
        raise ValueError(f"rule set {rule_set!r} is not in the rules table")
    ranked = rank_sources(standardised(spark, data_dir), rules=chosen[rule_set], label="label")
    return ranked.select(RUN_DATE, "label", COUNT, "rank")


def rule_label_sql(rule_set: str) -> str:
    # Label of the first matching rule of one set, for DuckDB.
    return f"""(SELECT r.label FROM referrer_rules r WHERE r.rule_set = '{rule_set}' AND (
        r.match_kind = 'fallback'
        OR (r.match_kind = 'equals' AND s.referring_domain = r.pattern)
        OR (r.match_kind = 'contains' AND contains(s.referring_domain, r.pattern)))
      ORDER BY r.rule_order LIMIT 1)"""


CURATE_WITH_RULE_SET_SQL = f"""
WITH kept AS (
  SELECT *, row_number() OVER (PARTITION BY _run_date, distinct_id ORDER BY {LATEST_ORDER_SQL}) AS rn
  FROM standardised_web_events
), labelled AS (
  SELECT s._run_date, {rule_label_sql('channels')} AS label FROM kept s WHERE rn = 1
), counted AS (SELECT _run_date, label, count(*) AS unique_events FROM labelled GROUP BY ALL)
SELECT CAST(_run_date AS INT) AS _run_date, label, unique_events,
       CAST(dense_rank() OVER (PARTITION BY _run_date ORDER BY unique_events DESC) AS INT) AS rank
FROM counted
"""


def first_touch_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per source by their earliest event of the day instead of their latest."""
    ranked = rank_sources(standardised(spark, data_dir), first_touch=True)
    return ranked.select(*CURATED_COLUMNS)


FIRST_TOUCH_SOURCE_COUNTS_SQL = f"""
WITH kept AS (
  SELECT *, row_number() OVER (PARTITION BY _run_date, distinct_id ORDER BY
    event_processed_timestamp ASC NULLS LAST, airbyte_emitted_at_timestamp ASC NULLS LAST,
    referring_domain ASC NULLS LAST) AS rn
  FROM standardised_web_events
), counted AS (
  SELECT _run_date, {LABEL_SQL} AS domain_of_interest, count(*) AS unique_events FROM kept WHERE rn = 1 GROUP BY ALL
)
SELECT domain_of_interest, unique_events,
       CAST(dense_rank() OVER (PARTITION BY _run_date ORDER BY unique_events DESC) AS INT) AS rank,
       CAST(_run_date AS INT) AS _run_date
FROM counted
"""


def source_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's share of the day's curated visitors."""
    day = curate_days(standardised(spark, data_dir))
    visitors = F.sum(COUNT).over(Window.partitionBy(RUN_DATE))
    return day.select(
        RUN_DATE, LABEL, COUNT, visitors.alias("visitors"), (F.col(COUNT) / visitors).cast("double").alias("share")
    )


SOURCE_SHARE_BY_DAY_SQL = f"""
SELECT _run_date, domain_of_interest, unique_events,
       CAST(sum(unique_events) OVER (PARTITION BY _run_date) AS BIGINT) AS visitors,
       unique_events / sum(unique_events) OVER (PARTITION BY _run_date) AS share
FROM ({CURATED_DAYS_SQL})
"""


def rank_change_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's source ranks next to the previous calendar day's."""
    day = curate_days(standardised(spark, data_dir)).select(RUN_DATE, LABEL, "rank")
    # The ranking is aggregated (a few rows per day), so a window over each source's days is
    # small; the previous row counts only when it is the previous calendar day.
    by_day = Window.partitionBy(LABEL).orderBy(RUN_DATE)
    date = run_date_to_date(F.col(RUN_DATE))
    previous_day = F.lag(date).over(by_day)
    prev_rank = F.when(previous_day == F.date_sub(date, 1), F.lag("rank").over(by_day))
    return day.select(
        RUN_DATE, LABEL, "rank", prev_rank.alias("prev_rank"),
        (prev_rank - F.col("rank")).cast("int").alias("rank_change"),
    )


RANK_CHANGE_DAY_OVER_DAY_SQL = f"""
WITH d AS (SELECT _run_date, domain_of_interest, rank,
                  strptime(CAST(_run_date AS VARCHAR), '%Y%m%d')::DATE AS day FROM ({CURATED_DAYS_SQL}))
SELECT a._run_date, a.domain_of_interest, a.rank, b.rank AS prev_rank,
       CAST(b.rank - a.rank AS INT) AS rank_change
FROM d a LEFT JOIN d b ON b.domain_of_interest = a.domain_of_interest AND b.day = a.day - INTERVAL 1 DAY
"""


def source_ranking_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources ranked by visitors within each device family and day."""
    df = standardised(spark, data_dir).select(
        RUN_DATE, "distinct_id", "device", "referring_domain", "event_processed_timestamp",
        "airbyte_emitted_at_timestamp",
    )
    kept = latest_per_visitor(df, extra_ties=("device",))
    counted = count_by(with_source(kept), [RUN_DATE, "device", LABEL], COUNT)
    return dense_rank_by(counted, COUNT, within=(RUN_DATE, "device")).select(
        RUN_DATE, "device", LABEL, COUNT, "rank"
    )


SOURCE_RANKING_BY_DEVICE_SQL = f"""
WITH kept AS (
  SELECT *, row_number() OVER (PARTITION BY _run_date, distinct_id ORDER BY {LATEST_ORDER_SQL}, device ASC NULLS LAST) AS rn
  FROM standardised_web_events
), counted AS (
  SELECT _run_date, device, {LABEL_SQL} AS domain_of_interest, count(*) AS unique_events FROM kept WHERE rn = 1 GROUP BY ALL
)
SELECT _run_date, device, domain_of_interest, unique_events,
       CAST(dense_rank() OVER (PARTITION BY _run_date, device ORDER BY unique_events DESC) AS INT) AS rank
FROM counted
"""


def weekly_source_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources ranked by visitors per calendar week (Monday start), each visitor once per week."""
    df = standardised(spark, data_dir).withColumn("week_start", week_start(run_date_to_date(F.col(RUN_DATE))))
    order = latest_event_order()
    order.insert(2, F.col(RUN_DATE).desc())
    kept = first_per_key(
        df.select("week_start", RUN_DATE, "distinct_id", "referring_domain", "event_processed_timestamp",
                  "airbyte_emitted_at_timestamp"),
        ["week_start", "distinct_id"],
        order,
    )
    counted = count_by(with_source(kept), ["week_start", LABEL], COUNT)
    return dense_rank_by(counted, COUNT, within=("week_start",)).select("week_start", LABEL, COUNT, "rank")


WEEKLY_SOURCE_RANKING_SQL = f"""
WITH w AS (
  SELECT *, CAST(date_trunc('week', strptime(CAST(_run_date AS VARCHAR), '%Y%m%d')) AS DATE) AS week_start
  FROM standardised_web_events
), kept AS (
  SELECT *, row_number() OVER (PARTITION BY week_start, distinct_id ORDER BY
    event_processed_timestamp DESC NULLS LAST, airbyte_emitted_at_timestamp DESC NULLS LAST,
    _run_date DESC, referring_domain ASC NULLS LAST) AS rn
  FROM w
), counted AS (
  SELECT week_start, {LABEL_SQL} AS domain_of_interest, count(*) AS unique_events FROM kept WHERE rn = 1 GROUP BY ALL
)
SELECT week_start, domain_of_interest, unique_events,
       CAST(dense_rank() OVER (PARTITION BY week_start ORDER BY unique_events DESC) AS INT) AS rank
FROM counted
"""


def returning_visitors_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's curated visitors per source split into new, returning and unknown."""
    df = standardised(spark, data_dir).select(
        RUN_DATE, "distinct_id", "referring_domain", "event_processed_timestamp", "airbyte_emitted_at_timestamp"
    )
    kept = with_source(latest_per_visitor(df))
    # Every (day, visitor) pair of the table has exactly one kept row, so a visitor's first day
    # is the earliest day among its kept rows: a window over at most one row per day and visitor.
    first_day = F.min(RUN_DATE).over(Window.partitionBy("distinct_id"))
    typed = kept.withColumn(
        "visitor_type",
        F.when(F.col("distinct_id").isNull(), F.lit("unknown"))
        .when(first_day < F.col(RUN_DATE), F.lit("returning"))
        .otherwise(F.lit("new")),
    )
    return count_by(typed, [RUN_DATE, LABEL, "visitor_type"], "visitors")


RETURNING_VISITORS_BY_SOURCE_SQL = f"""
WITH kept AS (
  SELECT *, row_number() OVER (PARTITION BY _run_date, distinct_id ORDER BY {LATEST_ORDER_SQL}) AS rn
  FROM standardised_web_events
), first_day AS (
  SELECT distinct_id, min(_run_date) AS d FROM standardised_web_events WHERE distinct_id IS NOT NULL GROUP BY 1
)
SELECT k._run_date, {LABEL_SQL.replace('referring_domain', 'k.referring_domain')} AS domain_of_interest,
       CASE WHEN k.distinct_id IS NULL THEN 'unknown' WHEN f.d < k._run_date THEN 'returning' ELSE 'new' END AS visitor_type,
       count(*) AS visitors
FROM kept k LEFT JOIN first_day f ON f.distinct_id = k.distinct_id
WHERE k.rn = 1
GROUP BY ALL
"""


# ------------------------------------------------------------------ dedup

def dedup_latest_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's latest whole event row per run date."""
    kept = latest_per_visitor(standardised(spark, data_dir), extra_ties=WHOLE_ROW_TIES)
    return kept.select(*STANDARDISED_COLUMNS)


DEDUP_LATEST_PER_VISITOR_SQL = f"""
SELECT distinct_id, device_id, referring_domain, current_url, device, event_processed_timestamp,
       airbyte_emitted_at_timestamp, _run_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY _run_date, distinct_id ORDER BY {LATEST_ORDER_SQL},
         current_url ASC NULLS LAST, device ASC NULLS LAST, device_id ASC NULLS LAST) AS rn
  FROM standardised_web_events
) WHERE rn = 1
"""


def latest_event_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's latest event over all run dates, with its traffic source."""
    order = latest_event_order(WHOLE_ROW_TIES)
    order.insert(2, F.col(RUN_DATE).desc())
    kept = first_per_key(standardised(spark, data_dir), ["distinct_id"], order)
    return with_source(kept.select(*STANDARDISED_COLUMNS))


LATEST_EVENT_ALL_TIME_SQL = f"""
SELECT distinct_id, device_id, referring_domain, current_url, device, event_processed_timestamp,
       airbyte_emitted_at_timestamp, _run_date, {LABEL_SQL} AS domain_of_interest
FROM (
  SELECT *, row_number() OVER (PARTITION BY distinct_id ORDER BY
         event_processed_timestamp DESC NULLS LAST, airbyte_emitted_at_timestamp DESC NULLS LAST, _run_date DESC,
         referring_domain ASC NULLS LAST, current_url ASC NULLS LAST, device ASC NULLS LAST,
         device_id ASC NULLS LAST) AS rn
  FROM standardised_web_events
) WHERE rn = 1
"""


# ------------------------------------------------------------------ counting without dedup

def count_events_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows per run date and source, visitors not deduplicated."""
    df = standardised(spark, data_dir).select(RUN_DATE, "referring_domain")
    return count_by(with_source(df), [RUN_DATE, LABEL], "event_count")


COUNT_EVENTS_BY_SOURCE_SQL = f"""
SELECT _run_date, {LABEL_SQL} AS domain_of_interest, count(*) AS event_count
FROM standardised_web_events GROUP BY ALL
"""


def dense_rank_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's sources dense-ranked by event count."""
    counted = count_events_by_source(spark, data_dir)
    return dense_rank_by(counted, "event_count", within=(RUN_DATE,))


DENSE_RANK_SOURCES_SQL = f"""
SELECT *, CAST(dense_rank() OVER (PARTITION BY _run_date ORDER BY event_count DESC) AS INT) AS rank
FROM ({COUNT_EVENTS_BY_SOURCE_SQL})
"""


# ------------------------------------------------------------------ referrer rules

def _distinct_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardised(spark, data_dir).select("referring_domain").distinct()


def classify_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct referrer value with its traffic source."""
    return with_source(_distinct_referrers(spark, data_dir))


CLASSIFY_REFERRER_SQL = f"SELECT DISTINCT referring_domain, {LABEL_SQL} AS domain_of_interest FROM standardised_web_events"


def classify_with_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct referrer labelled by every rule set of the rules table."""
    rule_sets = rules_from_frame(rules(spark, data_dir))
    referrers = _distinct_referrers(spark, data_dir)
    return referrers.select("referring_domain", F.inline(label_sets(F.col("referring_domain"), rule_sets))).select(
        "rule_set", "referring_domain", "label"
    )


CLASSIFY_WITH_RULE_TABLE_SQL = """
WITH refs AS (SELECT DISTINCT referring_domain FROM standardised_web_events),
sets AS (SELECT DISTINCT rule_set FROM referrer_rules)
SELECT sets.rule_set, refs.referring_domain,
  (SELECT r.label FROM referrer_rules r WHERE r.rule_set = sets.rule_set AND (
      r.match_kind = 'fallback'
      OR (r.match_kind = 'equals' AND refs.referring_domain = r.pattern)
      OR (r.match_kind = 'contains' AND contains(refs.referring_domain, r.pattern)))
   ORDER BY r.rule_order LIMIT 1) AS label
FROM sets, refs
"""


def match_referrer_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The direct-traffic test and both substring tests on every distinct referrer value."""
    text = F.col("referring_domain")
    direct, opensea, abc = DEFAULT_RULES[0], DEFAULT_RULES[1], DEFAULT_RULES[2]
    return _distinct_referrers(spark, data_dir).select(
        "referring_domain",
        matches(text, direct).alias("is_direct"),
        matches(text, opensea).alias("has_opensea"),
        matches(text, abc).alias("has_abc"),
    )


MATCH_REFERRER_PATTERNS_SQL = """
SELECT DISTINCT referring_domain,
  coalesce(referring_domain = '$direct', false) AS is_direct,
  coalesce(contains(referring_domain, 'opensea'), false) AS has_opensea,
  coalesce(contains(referring_domain, 'abc'), false) AS has_abc
FROM standardised_web_events
"""


def filter_run_date(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """One run date's rows of the standardised table, all columns unchanged."""
    return for_run_date(standardised(spark, data_dir), run_date)


FILTER_RUN_DATE_SQL = f"SELECT * FROM standardised_web_events WHERE _run_date = {DEFAULT_RUN_DATE}"


# ------------------------------------------------------------------ cohorts

RETENTION_DAYS = 7


def visitor_retention_by_first_source(spark: SparkSession, data_dir: str, days: int = RETENTION_DAYS) -> DataFrame:
    """Visitors first seen on each run date, by the source of their first event that day, and how
    many of them come back on a later run date within ``days`` days."""
    df = standardised(spark, data_dir).where(F.col("distinct_id").isNotNull()).select(
        RUN_DATE, "distinct_id", "referring_domain", "event_processed_timestamp", "airbyte_emitted_at_timestamp"
    )
    # One first-touch row per visitor and day: the only shuffle of event rows.
    touches = with_source(first_per_key(df, [RUN_DATE, "distinct_id"], earliest_event_order()), name="first_source")
    # A visitor's visit days in order: the first is the cohort day, the next says whether they came back.
    visits = Window.partitionBy("distinct_id").orderBy(RUN_DATE)
    day = run_date_to_date(F.col(RUN_DATE))
    cohort = touches.select(
        RUN_DATE, "first_source",
        F.row_number().over(visits).alias("visit"),
        (F.datediff(F.lead(day).over(visits), day) <= days).alias("returned"),
    ).where(F.col("visit") == 1)
    return cohort.groupBy(RUN_DATE, "first_source").agg(
        F.count(F.lit(1)).alias("new_visitors"),
        F.count_if(F.coalesce(F.col("returned"), F.lit(False))).alias("returned_visitors"),
    ).withColumn("retention", F.col("returned_visitors") / F.col("new_visitors"))


VISITOR_RETENTION_BY_FIRST_SOURCE_SQL = f"""
WITH seen AS (
  SELECT DISTINCT distinct_id, _run_date, strptime(CAST(_run_date AS VARCHAR), '%Y%m%d')::DATE AS day
  FROM standardised_web_events WHERE distinct_id IS NOT NULL
), first AS (SELECT distinct_id, min(_run_date) AS first_run, min(day) AS first_day FROM seen GROUP BY 1),
back AS (
  SELECT DISTINCT s.distinct_id FROM seen s JOIN first f USING (distinct_id)
  WHERE s.day > f.first_day AND s.day <= f.first_day + INTERVAL {RETENTION_DAYS} DAY
), touch AS (
  SELECT e.*, row_number() OVER (PARTITION BY e._run_date, e.distinct_id ORDER BY
    event_processed_timestamp ASC NULLS LAST, airbyte_emitted_at_timestamp ASC NULLS LAST,
    referring_domain ASC NULLS LAST) AS rn
  FROM standardised_web_events e JOIN first f ON f.distinct_id = e.distinct_id AND f.first_run = e._run_date
)
SELECT t._run_date, {LABEL_SQL.replace('referring_domain', 't.referring_domain')} AS first_source,
       count(*) AS new_visitors, count(b.distinct_id) AS returned_visitors,
       count(b.distinct_id) / count(*) AS retention
FROM touch t LEFT JOIN back b ON b.distinct_id = t.distinct_id
WHERE t.rn = 1 GROUP BY ALL
"""

# ------------------------------------------------------------------ source mixing

def multi_source_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date: visitors, how many arrived from more than one traffic source that day, and
    their share, i.e. how much event-level and visitor-level attribution can differ."""
    labels = sorted(set(r.label for r in DEFAULT_RULES))
    bit = F.create_map(*[x for i, label in enumerate(labels) for x in (F.lit(label), F.lit(1 << i))])
    rows = with_source(standardised(spark, data_dir).where(F.col("distinct_id").isNotNull()))
    # A bit per source keeps the per-visitor aggregation hash-based.
    per_visitor = rows.groupBy(RUN_DATE, "distinct_id").agg(
        F.bit_or(bit[F.col(LABEL)]).alias("sources")
    )
    return per_visitor.groupBy(RUN_DATE).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.bit_count("sources") > 1).alias("multi_source_visitors"),
    ).withColumn("share", F.col("multi_source_visitors") / F.col("visitors"))


MULTI_SOURCE_VISITORS_SQL = f"""
WITH v AS (
  SELECT _run_date, distinct_id, count(DISTINCT {LABEL_SQL}) AS n FROM standardised_web_events
  WHERE distinct_id IS NOT NULL GROUP BY ALL
)
SELECT _run_date, count(*) AS visitors, count(*) FILTER (WHERE n > 1) AS multi_source_visitors,
       count(*) FILTER (WHERE n > 1) / count(*) AS share
FROM v GROUP BY _run_date
"""


def source_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date, visitors by the source of their latest event that day and the source they had
    on their previous visit day; first visits have a NULL previous source."""
    df = standardised(spark, data_dir).where(F.col("distinct_id").isNotNull()).select(
        RUN_DATE, "distinct_id", "referring_domain", "event_processed_timestamp", "airbyte_emitted_at_timestamp"
    )
    kept = with_source(latest_per_visitor(df))
    # At most one kept row per visitor and day, so each window holds one visitor's visit days.
    previous = F.lag(LABEL).over(Window.partitionBy("distinct_id").orderBy(RUN_DATE))
    return count_by(kept.withColumn("previous_source", previous), [RUN_DATE, "previous_source", LABEL], "visitors")


SOURCE_SWITCHES_SQL = f"""
WITH kept AS (
  SELECT *, row_number() OVER (PARTITION BY _run_date, distinct_id ORDER BY {LATEST_ORDER_SQL}) AS rn
  FROM standardised_web_events WHERE distinct_id IS NOT NULL
), l AS (SELECT _run_date, distinct_id, {LABEL_SQL} AS domain_of_interest FROM kept WHERE rn = 1)
SELECT _run_date, previous_source, domain_of_interest, count(*) AS visitors FROM (
  SELECT _run_date, lag(domain_of_interest) OVER (PARTITION BY distinct_id ORDER BY _run_date) AS previous_source,
         domain_of_interest FROM l)
GROUP BY ALL
"""


def source_mix_by_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources ranked by visitors within each browser family and load day, from the delivered
    records (the standardised layout does not keep the browser)."""
    payload = F.col("_airbyte_data")
    rows = records(spark, data_dir).select(
        folder_to_run_date(F.col("load_day")).alias(RUN_DATE),
        payload.getField("distinct_id").alias("distinct_id"),
        payload.getField("referring_domain").alias("referring_domain"),
        lenient_long(payload.getField("processed_time")).alias("event_processed_timestamp"),
        lenient_long(F.col("_airbyte_emitted_at")).alias("airbyte_emitted_at_timestamp"),
        payload.getField("browser").alias("browser"),
    )
    kept = latest_per_visitor(rows, extra_ties=("browser",))
    counted = count_by(with_source(kept), [RUN_DATE, "browser", LABEL], COUNT)
    return dense_rank_by(counted, COUNT, within=(RUN_DATE, "browser")).select(RUN_DATE, "browser", LABEL, COUNT, "rank")


SOURCE_MIX_BY_BROWSER_SQL = f"""
WITH r AS (
  SELECT CAST(replace(load_day, '/', '') AS INT) AS _run_date, _airbyte_data.distinct_id AS distinct_id,
         _airbyte_data.referring_domain AS referring_domain, _airbyte_data.browser AS browser,
         {lenient_long_sql('_airbyte_data.processed_time')} AS event_processed_timestamp,
         {lenient_long_sql('_airbyte_emitted_at')} AS airbyte_emitted_at_timestamp
  FROM web_event_records
), kept AS (
  SELECT *, row_number() OVER (PARTITION BY _run_date, distinct_id ORDER BY {LATEST_ORDER_SQL},
         browser ASC NULLS LAST) AS rn FROM r
), counted AS (
  SELECT _run_date, browser, {LABEL_SQL} AS domain_of_interest, count(*) AS unique_events FROM kept WHERE rn = 1
  GROUP BY ALL
)
SELECT _run_date, browser, domain_of_interest, unique_events,
       CAST(dense_rank() OVER (PARTITION BY _run_date, browser ORDER BY unique_events DESC) AS INT) AS rank
FROM counted
"""


def referrer_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date, rule set and rule: the events whose first matching rule it is, to spot rules
    that never fire or are shadowed by earlier ones."""
    rows = rules(spark, data_dir)
    rule_sets = rules_from_frame(rows)
    # The same rules, each labelled with its own id, say which rule matched first.
    ids = rules_from_frame(rows.withColumn("label", F.col("rule_id").cast("string")))
    text = F.col("referring_domain")
    fired = F.array(*[
        F.struct(F.lit(name).alias("rule_set"), classify(text, ids[name]).cast("bigint").alias("rule_id"))
        for name in sorted(rule_sets)
    ])
    events = standardised(spark, data_dir).select(RUN_DATE, F.inline(fired))
    counted = count_by(events, [RUN_DATE, "rule_set", "rule_id"], "events")
    return counted.join(rows.select("rule_id", "label"), "rule_id").select(
        RUN_DATE, "rule_set", "rule_id", "label", "events"
    )


REFERRER_RULE_COVERAGE_SQL = """
WITH sets AS (SELECT DISTINCT rule_set FROM referrer_rules),
fired AS (
  SELECT s._run_date, sets.rule_set,
    (SELECT r.rule_id FROM referrer_rules r WHERE r.rule_set = sets.rule_set AND (
        r.match_kind = 'fallback'
        OR (r.match_kind = 'equals' AND s.referring_domain = r.pattern)
        OR (r.match_kind = 'contains' AND contains(s.referring_domain, r.pattern)))
     ORDER BY r.rule_order LIMIT 1) AS rule_id
  FROM standardised_web_events s, sets
)
SELECT f._run_date, f.rule_set, f.rule_id, r.label, count(*) AS events
FROM fired f JOIN referrer_rules r USING (rule_id)
GROUP BY ALL
"""


ACTIVE_WINDOWS = (1, 7, 28)
ALL_SOURCES = "all"


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date and source, and in total: distinct visitors of the last 1, 7 and 28 days."""
    rows = standardised(spark, data_dir).where(F.col("distinct_id").isNotNull())
    seen = with_source(latest_per_visitor(rows)).select(
        F.unix_date(run_date_to_date(F.col(RUN_DATE))).alias("day"), "distinct_id",
        F.explode(F.array(F.col(LABEL), F.lit(ALL_SOURCES))).alias(LABEL))
    # A visitor seen on a day counts until the window ends or they are seen again, so each day
    # a visitor was seen adds one to a running count and takes one off later.
    following = F.lead("day").over(Window.partitionBy("distinct_id", LABEL).orderBy("day"))
    spans = seen.withColumn("next", following)
    ends = [F.struct(F.least(F.col("day") + days, F.coalesce("next", F.col("day") + days)).alias("day"),
                     *(F.lit(-int(w == days)).alias(f"d{w}") for w in ACTIVE_WINDOWS)) for days in ACTIVE_WINDOWS]
    begin = F.struct(F.col("day"), *(F.lit(1).alias(f"d{w}") for w in ACTIVE_WINDOWS))
    changes = spans.select(LABEL, F.inline(F.array(begin, *ends)))
    # Days that are reported, for every source; they change nothing themselves.
    labels = [*sorted({r.label for r in DEFAULT_RULES}), ALL_SOURCES]
    reported = rows.select(RUN_DATE).distinct().select(
        F.explode(F.array(*map(F.lit, labels))).alias(LABEL), F.unix_date(run_date_to_date(F.col(RUN_DATE))).alias("day"),
        *(F.lit(0).alias(f"d{w}") for w in ACTIVE_WINDOWS), RUN_DATE)
    per_day = changes.withColumn(RUN_DATE, F.lit(None).cast("int")).unionByName(reported).groupBy(LABEL, "day").agg(
        *(F.sum(f"d{w}").alias(f"d{w}") for w in ACTIVE_WINDOWS), F.max(RUN_DATE).alias(RUN_DATE))
    so_far = Window.partitionBy(LABEL).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = per_day.select(RUN_DATE, LABEL, *(F.sum(f"d{w}").over(so_far).alias(f"visitors_{w}d")
                                                for w in ACTIVE_WINDOWS))
    return counted.where(F.col(RUN_DATE).isNotNull() & (F.col("visitors_28d") > 0))


ROLLING_ACTIVE_VISITORS_SQL = f"""
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY _run_date, distinct_id ORDER BY {LATEST_ORDER_SQL}) AS rn
  FROM standardised_web_events WHERE distinct_id IS NOT NULL
), seen AS (
  SELECT _run_date, strptime(CAST(_run_date AS VARCHAR), '%Y%m%d')::DATE AS d, distinct_id,
         unnest([{LABEL_SQL}, 'all']) AS domain_of_interest
  FROM latest WHERE rn = 1
), days AS (SELECT DISTINCT _run_date, d FROM seen)
SELECT days._run_date, domain_of_interest,
       count(DISTINCT distinct_id) FILTER (WHERE days.d = seen.d) AS visitors_1d,
       count(DISTINCT distinct_id) FILTER (WHERE days.d - seen.d < 7) AS visitors_7d,
       count(DISTINCT distinct_id) AS visitors_28d
FROM days JOIN seen ON seen.d <= days.d AND days.d - seen.d < 28 GROUP BY ALL
"""
