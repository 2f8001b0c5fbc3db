"""Steps from page to next page inside sessions.

Events are cut into (visitor, time bucket) groups, as for sessions.  A group
finds the steps between its own pages.  Its segments, the stretches without a
long gap, are then put in order per visitor: that tells which session each
belongs to, and adds the steps from one group's last page to the next one's first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.operators.sessions import BUCKET_MS, GAP_MS, apart


def page_steps(events: DataFrame, key: str, time: str, page: str, label: str, gap_ms: int = GAP_MS,
               bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Steps between consecutive pages of a session: session_start, entry_source, from_page, to_page, steps.

    A session's pages are its events with a ``page``, by time and then by page.
    Events without a page keep a session going but are no step.  ``entry_source`` is
    the smallest ``label`` at the session's first time.  Rows are counts per key and
    session, so the caller may sum them up further.
    """
    rows = events.select(F.col(key).alias("k"), F.col(time).alias("t"), F.col(page).alias("page"),
                         F.col(label).alias("lab"), F.floor(F.col(time) / F.lit(bucket_ms)).alias("b"))
    in_bucket = Window.partitionBy("k", "b").orderBy("t", "page")
    rows = rows.withColumn("before", F.lag("t").over(in_bucket))
    opens = F.col("before").isNotNull() & apart("t", "before", gap_ms)
    rows = rows.withColumn("seg", F.count_if(opens).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))

    viewed = F.when(F.col("page").isNotNull(), F.struct("t", "page"))
    segments = rows.groupBy("k", "b", "seg").agg(
        F.min(F.struct("t", "lab")).alias("first"), F.max("t").alias("last_t"),
        F.min(viewed)["page"].alias("first_page"), F.max(viewed)["page"].alias("last_page"))
    segments = segments.withColumn("first_t", F.col("first.t"))
    by_time = Window.partitionBy("k").orderBy("b", "seg")
    segments = segments.withColumn("prev_last", F.lag("last_t").over(by_time))
    starts = (F.col("seg") > 0) | F.col("prev_last").isNull() | apart("first_t", "prev_last", gap_ms)
    segments = segments.withColumn("session", F.last(F.when(starts, F.col("first")), ignorenulls=True).over(
        by_time.rowsBetween(Window.unboundedPreceding, 0)))
    in_session = Window.partitionBy("k", "session.t").orderBy("b", "seg").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn("page_before", F.last("last_page", ignorenulls=True).over(in_session))

    following = F.lead("page").over(Window.partitionBy("k", "b", "seg").orderBy("t", "page"))
    inside = rows.where("page IS NOT NULL").select("k", "b", "seg", "page", following.alias("next"))
    inside = inside.where("next IS NOT NULL").groupBy("k", "b", "seg", "page", "next").agg(
        F.count(F.lit(1)).alias("steps"))
    inside = inside.join(segments.select("k", "b", "seg", "session"), ["k", "b", "seg"])
    between = segments.where("page_before IS NOT NULL AND first_page IS NOT NULL").select(
        "session", F.col("page_before").alias("page"), F.col("first_page").alias("next"), F.lit(1).alias("steps"))
    return inside.select(*between.columns).unionByName(between).select(
        F.col("session.t").alias("session_start"), F.col("session.lab").alias("entry_source"),
        F.col("page").alias("from_page"), F.col("next").alias("to_page"), F.col("steps").cast("bigint").alias("steps"))
