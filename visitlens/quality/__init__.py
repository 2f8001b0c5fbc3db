"""Data-quality checks as DataFrame operators.

A suite is a list of checks scoped to one table and, usually, one run date.
``evaluate`` turns a suite into a report DataFrame with one row per check
(check_name, column_name, observed, outcome), computing every metric of the
suite in a single aggregation, so the data is scanned once.  ``enforce``
raises when the report holds an error or a failure.
"""

from visitlens.quality.checks import (
    CURATED_SUITE,
    STANDARDISED_SUITE,
    Check,
    DataQualityError,
    enforce,
    evaluate,
    evaluate_by_day,
    gate,
    suite_from_frame,
)

__all__ = [
    "CURATED_SUITE",
    "STANDARDISED_SUITE",
    "Check",
    "DataQualityError",
    "enforce",
    "evaluate",
    "evaluate_by_day",
    "gate",
    "suite_from_frame",
]
