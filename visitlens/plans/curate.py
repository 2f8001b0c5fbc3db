"""Standardised events to the ranked traffic sources of the curated layer.

Each visitor counts once, by the latest event: dedup (one shuffle on run date
and visitor, with a map-side top-1 so hot visitors stay cheap), classify the
referrer, count per source (partial aggregation) and dense-rank the sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.dates import run_date_int
from visitlens.functions.referrer import DEFAULT_RULES, Rule, classify
from visitlens.operators.dedup import earliest_per_visitor, latest_per_visitor
from visitlens.operators.ranking import count_by, dense_rank_by, sort_by_rank
from visitlens.schemas import CURATED_COLUMNS, RUN_DATE

LABEL = "domain_of_interest"
COUNT = "unique_events"


def with_source(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, name: str = LABEL) -> DataFrame:
    """Add the traffic source of each row's referrer."""
    return df.withColumn(name, classify(F.col("referring_domain"), rules))


def rank_sources(
    df: DataFrame,
    within: Sequence[str] = (RUN_DATE,),
    rules: Sequence[Rule] = DEFAULT_RULES,
    label: str = LABEL,
    first_touch: bool = False,
) -> DataFrame:
    """Visitors per source and their dense rank, each visitor counted once per ``within`` group.

    Columns: ``within``, ``label``, unique_events, rank.
    """
    pick = earliest_per_visitor if first_touch else latest_per_visitor
    kept = pick(df.select(*within, "distinct_id", "referring_domain", "event_processed_timestamp",
                          "airbyte_emitted_at_timestamp"), within=within)
    counted = count_by(with_source(kept, rules, label), [*within, label], COUNT)
    return dense_rank_by(counted, COUNT, within=within)


def curate_days(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Curate every run date of ``df`` on its own, in one pass."""
    return rank_sources(df, within=(RUN_DATE,), rules=rules).select(*CURATED_COLUMNS)


def curate(df: DataFrame, run_date, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """The curate transformation on one frame, stamped with ``run_date``.

    The frame is taken as one pool: visitors are grouped by id alone, so a
    frame holding several days counts each visitor once overall.  The result
    comes sorted by rank descending, smallest source first.
    """
    ranked = rank_sources(df, within=(), rules=rules)
    stamped = ranked.select(LABEL, COUNT, "rank", F.lit(run_date_int(run_date)).alias(RUN_DATE))
    return sort_by_rank(stamped)
