"""The two layers' transformations and the daily jobs built on them."""

from visitlens.plans.curate import curate, curate_days, rank_sources
from visitlens.plans.jobs import (
    JobConfig,
    JobFailed,
    UnknownTaskError,
    backfill,
    curate_job,
    daily_load,
    run_stage,
    run_task,
    standardise_job,
)
from visitlens.plans.standardise import flatten, standardise, standardise_by_folder

__all__ = [
    "JobConfig",
    "JobFailed",
    "UnknownTaskError",
    "backfill",
    "curate",
    "curate_days",
    "curate_job",
    "daily_load",
    "flatten",
    "rank_sources",
    "run_stage",
    "run_task",
    "standardise",
    "standardise_by_folder",
    "standardise_job",
]
