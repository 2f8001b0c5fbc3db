"""As-of lookup: for each event, the latest earlier row of another frame with the same key.

A plain join would pair every event with every earlier row of its key, and a
plain window would put all rows of a heavy key in one task.  Here rows are cut
into (key, time bucket) groups.  Each group looks among its own rows first, and
one row per bucket carries the latest value from before the bucket, so only that
small summary is ordered per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MS = 60 * 60 * 1000


def with_latest_before(
    events: DataFrame,
    lookups: DataFrame,
    key: str,
    time: str,
    value: str,
    max_age_ms: int,
    found_time: str = "found_time",
    bucket_ms: int = BUCKET_MS,
) -> DataFrame:
    """``events`` with the ``value`` and time of their key's latest lookup row, at most ``max_age_ms`` old.

    A lookup at the event's own time counts.  Of several at one time the smallest
    value is taken.  Both columns are NULL where nothing is found.  Rows of either
    frame without a key or time find nothing; such events stay.
    """
    bucket = F.floor(F.col("t") / F.lit(bucket_ms)).alias("b")
    nothing = F.lit(None).cast(f"struct<t:bigint,v:{lookups.schema[value].dataType.simpleString()}>")

    touches = (
        lookups.where(F.col(key).isNotNull() & F.col(time).isNotNull())
        .select(F.col(key).alias("k"), F.col(time).cast("bigint").alias("t"), F.col(value).alias("v"))
        .groupBy("k", "t").agg(F.min("v").alias("v"))
        .select("k", bucket, "t", F.struct("t", "v").alias("touch"))
    )
    asked = events.select(F.struct("*").alias("event"), F.col(key).alias("k"), F.col(time).cast("bigint").alias("t"))
    asked = asked.select("k", bucket, "t", "event")

    # The latest touch of each bucket, and from it the latest before each bucket that asks.
    by_bucket = touches.select("k", "b", "touch").unionByName(
        asked.select("k", "b", nothing.alias("touch"))).groupBy("k", "b").agg(F.max("touch").alias("touch"))
    earlier = Window.partitionBy("k").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_bucket.select("k", "b", F.last("touch", ignorenulls=True).over(earlier).alias("touch"))

    no_event = F.lit(None).cast(asked.schema["event"].dataType).alias("event")
    rows = (
        carried.where(F.col("touch").isNotNull())
        .select("k", "b", F.lit(None).cast("bigint").alias("t"), F.lit(0).alias("turn"), "touch", no_event)
        .unionByName(touches.select("k", "b", "t", F.lit(1).alias("turn"), "touch", no_event))
        .unionByName(asked.select("k", "b", "t", F.lit(2).alias("turn"), nothing.alias("touch"), "event"))
    )
    so_far = Window.partitionBy("k", "b").orderBy(F.col("t").asc_nulls_first(), "turn").rowsBetween(
        Window.unboundedPreceding, 0)
    found = rows.select("t", "event", "turn", F.last("touch", ignorenulls=True).over(so_far).alias("touch"))
    fresh = F.try_subtract(F.col("t"), F.col("touch.t")) <= max_age_ms
    return found.where("turn = 2").select(
        "event.*", F.when(fresh, F.col("touch.v")).alias(value), F.when(fresh, F.col("touch.t")).alias(found_time))
