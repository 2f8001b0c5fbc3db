"""Sessions: a visitor's events split where the gap to the previous event exceeds a limit.

A plain window over each visitor would put every event of a heavy visitor
(a monitoring bot, say) in one task.  Instead events are cut into
(visitor, time bucket) groups, and only small summaries cross buckets:

1. inside each bucket, ``lag`` marks the events that follow a long gap and a
   running count numbers the segments they open;
2. each segment is aggregated where it lies (first time, last time, events,
   label at the first time), with no shuffle;
3. per visitor, segments in time order are stitched into sessions: a bucket's
   first segment continues the previous segment's session unless the gap
   between them is long, and sessions are summed from their segments.

One shuffle moves the events; everything after it works on segments.  No
task holds more than one bucket of one visitor's events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_MS = 30 * 60 * 1000
BUCKET_MS = 60 * 60 * 1000


def apart(later: str, earlier: str, gap_ms: int) -> Column:
    """Whether two times are more than the gap apart, also when their difference fits no long."""
    return F.coalesce(F.try_subtract(F.col(later), F.col(earlier)) > gap_ms, F.lit(True))


def sessionize(
    events: DataFrame,
    key: str,
    time: str,
    label: str,
    gap_ms: int = GAP_MS,
    bucket_ms: int = BUCKET_MS,
    label_values: Sequence[str] | None = None,
    distinct_rows: bool = False,
) -> DataFrame:
    """One row per session: key, session_start, session_end, events, entry_source.

    A gap of exactly ``gap_ms`` continues the session.  ``entry_source`` is the
    smallest ``label`` among the events at the session's first time.  When
    every label is one of ``label_values``, labels are coded as numbers, so
    every aggregation stays a hash aggregation.  With ``distinct_rows``, rows
    repeated in every column count once.
    """
    if distinct_rows:
        events = events.distinct()
    ordered = None
    lab = F.col(label)
    if label_values is not None:
        ordered = sorted(set(label_values), key=lambda v: v.encode("utf-8"))
        lab = F.create_map(*[x for i, v in enumerate(ordered) for x in (F.lit(v), F.lit(i))])[lab]
    # One row per key and time: a key with a tenth of all events is mostly summed up where it is read.
    ev = events.select(F.col(key).alias("k"), F.col(time).alias("t"), lab.alias("lab")).groupBy("k", "t").agg(
        F.min("lab").alias("lab"), F.count(F.lit(1)).alias("n")
    ).withColumn("b", F.floor(F.col("t") / F.lit(bucket_ms)))

    in_bucket = Window.partitionBy("k", "b").orderBy("t")
    before = F.lag("t").over(in_bucket)
    ev = ev.withColumn("before", before).withColumn("opens", F.col("before").isNotNull() & apart("t", "before", gap_ms))
    ev = ev.withColumn(
        "seg", F.sum(F.col("opens").cast("int")).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    )
    is_first = F.col("opens") | F.col("before").isNull()
    segments = ev.groupBy("k", "b", "seg").agg(
        F.min("t").alias("first_t"), F.min(F.when(is_first, F.col("lab"))).alias("first_lab"),
        F.max("t").alias("last_t"), F.sum("n").alias("n")
    )

    by_time = Window.partitionBy("k").orderBy("b", "seg")
    segments = segments.withColumn("prev_last", F.lag("last_t").over(by_time))
    starts = (F.col("seg") > 0) | F.col("prev_last").isNull() | apart("first_t", "prev_last", gap_ms)
    segments = segments.withColumn("starts", starts).withColumn(
        "session_start",
        F.last(F.when(F.col("starts"), F.col("first_t")), ignorenulls=True).over(
            by_time.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    sessions = segments.groupBy("k", "session_start").agg(
        F.max("last_t").alias("session_end"),
        F.sum("n").cast("bigint").alias("events"),
        F.min(F.when(F.col("starts"), F.col("first_lab"))).alias("entry_source"),
    )
    entry = F.col("entry_source")
    if ordered is not None:
        entry = F.array(*[F.lit(v) for v in ordered])[entry.cast("int")]
    return sessions.select(F.col("k").alias(key), "session_start", "session_end", "events", entry.alias("entry_source"))
