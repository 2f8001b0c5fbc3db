"""Column expressions: epoch casts, referrer rules, run dates and masking."""

from visitlens.functions.dates import (
    day_folder,
    parse_run_date,
    run_date_int,
    run_date_to_date,
    week_start,
)
from visitlens.functions.epoch import lenient_long
from visitlens.functions.masking import salted_sha256
from visitlens.functions.referrer import (
    DEFAULT_RULES,
    Rule,
    classify,
    matches,
    rules_from_frame,
)

__all__ = [
    "DEFAULT_RULES",
    "Rule",
    "classify",
    "day_folder",
    "lenient_long",
    "matches",
    "parse_run_date",
    "rules_from_frame",
    "run_date_int",
    "run_date_to_date",
    "salted_sha256",
    "week_start",
]
